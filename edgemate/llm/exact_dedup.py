"""Exact deduplication: find candidates by 128-bit hash, then verify them by comparing bytes.

Only texts whose hash occurs more than once are shuffled. Map-side aggregation combines duplicates
first, so each text is sent over the network once per task however many copies it has.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, sha2, substring, unhex

from edgemate.llm.frames import (
    ROW_KEY_COLUMNS,
    Corpus,
    lower_ascii,
    find_duplicate_rows,
)
from edgemate.plans.joins import lookup
from edgemate.plans.scratch import SizedFrame, materialize

KeepStrategy = Literal["smallest", "largest"]
Normalizer = Callable[[Column], Column]

HASH_BYTES = 16
_KEEP_AGGREGATES = {"smallest": F.min, "largest": F.max}


def find_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    normalize: Normalizer = lower_ascii,
    hash_bytes: int = HASH_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Rows whose texts are byte-identical after ``normalize`` form a duplicate group, and ``keep``
    selects which id to retain. ``hash_bytes`` does not affect the result: a shorter hash only
    produces more candidates to compare.

    Null and empty texts form one group. A null id is retained only if its group has no other id.
    Rows with the same id and text all count toward ``group_size`` and get the same ``kept`` flag.
    """
    flagged_df = _flag_duplicates(
        Corpus.of(docs, _make_binary_normalizer(normalize)), keep, normalize, hash_bytes
    )
    return flagged_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    normalize: Normalizer = lower_ascii,
) -> DataFrame:
    """Return exactly one unmodified row per group, as defined by ``find_exact_duplicates``."""
    corpus = Corpus.of(docs, _make_binary_normalizer(normalize))
    flagged_df = _flag_duplicates(corpus, keep, normalize, HASH_BYTES)
    return corpus.without(
        materialize(flagged_df.filter("NOT kept").select(*ROW_KEY_COLUMNS))
    )


def _make_binary_normalizer(normalize: Normalizer) -> Normalizer:
    return lambda text: normalize(coalesce(text, lit(""))).cast("binary")


def _flag_duplicates(
    corpus: Corpus, keep: KeepStrategy, normalize: Normalizer, hash_bytes: int
) -> DataFrame:
    if keep not in _KEEP_AGGREGATES:
        raise ValueError(
            f"keep must be one of {sorted(_KEEP_AGGREGATES)}, not {keep!r}"
        )
    content = _make_binary_normalizer(normalize)(col("text"))
    digests = materialize(
        corpus.rows.select(
            *ROW_KEY_COLUMNS, "doc_id", unhex(sha2(content, 256)).alias("sha256")
        )
    )
    hashed_df = digests.df.withColumn("hash", substring("sha256", 1, hash_bytes))
    candidate_keys = find_duplicate_rows(
        SizedFrame(hashed_df.select(*ROW_KEY_COLUMNS, "hash"), digests.rows), "hash"
    )
    candidate_keys = SizedFrame(
        candidate_keys.df if corpus.unique else candidate_keys.df.distinct(),
        candidate_keys.rows,
    )
    candidates_df = lookup(
        corpus.rows.select(*ROW_KEY_COLUMNS, "doc_id", "text"),
        candidate_keys,
        ROW_KEY_COLUMNS,
    )
    candidates_df = candidates_df.withColumn("content", content).drop("text")

    def aggregate_by_content(df: DataFrame) -> DataFrame:
        keep_id = _KEEP_AGGREGATES[keep]("doc_id").alias("keep_id")
        return df.groupBy("hash", "content").agg(
            keep_id, expr("count(*) AS group_size")
        )

    groups = materialize(
        aggregate_by_content(candidates_df).selectExpr(
            "hash",
            "keep_id",
            "group_size",
            "count(*) OVER (PARTITION BY hash) > 1 AS collides",
        ),
        collisions="count_if(collides)",
    )
    confirmed_groups = SizedFrame(
        groups.df.filter("NOT collides").drop("collides"), groups.rows
    )
    assignments_df = lookup(hashed_df, confirmed_groups, ["hash"], "left")
    if groups.metrics["collisions"]:
        # A colliding hash does not identify a single group, so join these rows on content as well.
        colliding_hashes = SizedFrame(
            groups.df.filter("collides").select("hash"), groups.metrics["collisions"]
        )
        colliding_df = lookup(candidates_df, colliding_hashes, ["hash"], "semi")
        resolved_df = colliding_df.join(
            aggregate_by_content(colliding_df), ["hash", "content"]
        )
        resolved_df = resolved_df.withColumn(
            "sha256", unhex(sha2("content", 256))
        ).drop("content")
        assignments_df = lookup(
            assignments_df, colliding_hashes, ["hash"], "anti"
        ).unionByName(resolved_df)
    return assignments_df.selectExpr(
        *ROW_KEY_COLUMNS,
        "doc_id",
        "if(group_size IS NULL, doc_id, keep_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "group_size IS NULL OR doc_id <=> keep_id AS kept",
        "lower(hex(sha256)) AS text_sha256",
    )
