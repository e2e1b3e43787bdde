"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All stages but the last preserve the input columns.
See ``edgemate.llm`` and each stage's operator for edge case handling.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from edgemate.llm.exact_dedup import drop_exact_duplicates
from edgemate.llm.queries import (
    build_packing_plan,
    read_documents,
    read_training_labels,
)
from edgemate.llm.simhash import drop_near_duplicates
from edgemate.llm.substring_dedup import drop_repeated_passages
from edgemate.llm.toxicity import drop_toxic, fit_toxicity
from edgemate.plans.scratch import materialize


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the clause grammar model on the ``labels`` table and drop documents it flags as toxic."""
    model = fit_toxicity(docs, read_training_labels(spark, sf_dir, "toxic"))
    return drop_toxic(docs, model)


def dedup_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    return drop_exact_duplicates(docs, keep="largest")


def dedup_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of linked SimHash fingerprints, keep the document with the smallest id."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def dedup_substrings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document and recompute ``n_chars`` if present."""
    deduped = drop_repeated_passages(docs)
    if "n_chars" not in docs.columns:
        return deduped
    return deduped.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2,048-token sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", filter_toxicity),
    ("exact_dedup", dedup_exact),
    ("simhash_near_dedup", dedup_near),
    ("substring_dedup", dedup_substrings),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the shared directory."""
    (_, first_stage), *remaining_stages = STAGES
    stage_output = materialize(
        first_stage(spark, read_documents(spark, sf_dir), sf_dir)
    )
    for _, stage in remaining_stages:
        with stage_output as docs:
            stage_output = materialize(stage(spark, docs.df, sf_dir))
    return stage_output.df
