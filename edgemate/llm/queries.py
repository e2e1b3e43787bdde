"""Ready-made jobs over a folder that holds ``documents.parquet`` and ``labels.parquet``.

Each applies one operator to the whole table and reports per document, with digests in place of
bulky results. Vocabulary files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from edgemate.llm import toxicity
from edgemate.llm.bpe import BytePairCodec
from edgemate.llm.exact_dedup import find_exact_duplicates
from edgemate.llm.frames import select_id_and_text
from edgemate.llm.labelled import held_out, get_training_labels
from edgemate.llm.line_dedup import remove_repeated_lines
from edgemate.llm.packing import pack_pieces, tokenize_into_pieces
from edgemate.llm.quality import fit_quality
from edgemate.llm.simhash import simhash_near_duplicates
from edgemate.llm.substring_dedup import remove_repeated_passages
from edgemate.llm.token_files import read_token_files, write_token_files
from edgemate.llm.tokenizing import get_tokenizer_path
from edgemate.plans.scratch import create_scratch_folder

LINE_DEDUP_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id,
        string_split(coalesce(text, ''), chr(10)) AS parts
    FROM documents
), lines AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (
        SELECT row_no, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM split
    )
), common AS (
    SELECT key, max(doc_id) AS keeper FROM lines
    WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5
), judged AS (
    SELECT *, coalesce(doc_id <> keeper, false) AS dropped FROM lines LEFT JOIN common USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged GROUP BY row_no, doc_id
"""

EXACT_DEDUP_SQL = """
WITH lowered AS (
    SELECT doc_id, translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents
)
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id IS NOT DISTINCT FROM max(doc_id) OVER equal AS kept, sha256(content) AS text_sha256
FROM lowered WINDOW equal AS (PARTITION BY content)
"""


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Read the training labels from ``column``, excluding the held-out third."""
    return get_training_labels(spark.read.parquet(f"{data_dir}/labels.parquet"), column)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines found in five or more documents; return counts and a text digest."""
    cleaned = remove_repeated_lines(select_id_and_text(read_documents(spark, data_dir)))
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def token_file_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token files and read them back; return each document's offset, length and checksum."""
    token_dir = output_dir or create_scratch_folder(spark, "tokens").path
    write_token_files(
        read_documents(spark, data_dir),
        token_dir,
        get_tokenizer_path("byte_bpe_50k.json"),
    )
    tokenized_docs = read_token_files(spark, token_dir)
    return tokenized_docs.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash and the smallest id that it reaches in steps of up to three bits."""
    return simhash_near_duplicates(read_documents(spark, data_dir))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group identical texts, ignoring ASCII case, and mark each group's largest id as kept."""
    return find_exact_duplicates(read_documents(spark, data_dir), keep="largest")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document."""
    cleaned = remove_repeated_passages(
        select_id_and_text(read_documents(spark, data_dir))
    )
    return cleaned.selectExpr(
        "doc_id",
        "n_removed_words > 0 AS has_repeat",
        "n_removed_words",
        "removed_spans",
        "text",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the clause grammar's lexicon to the toxic labels and score every document."""
    docs = read_documents(spark, data_dir)
    model = toxicity.fit_toxicity(docs, read_training_labels(spark, data_dir, "toxic"))
    return _predict(docs, model.score(), toxicity.THRESHOLD)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; return digests of the token ids and decoded bytes."""
    codec = BytePairCodec.load(spark, get_tokenizer_path("byte_bpe_50k.tiktoken"))
    return codec.round_trip(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(ids AS ARRAY<STRING>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the quality classifier to the quality labels and score every document."""
    docs = read_documents(spark, data_dir)
    model = fit_quality(docs, read_training_labels(spark, data_dir, "quality"))
    return _predict(docs, model.score(), 0.5)


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return each document chunk's token id checksum and position in a packed sequence."""
    pieces = tokenize_into_pieces(docs, get_tokenizer_path("word_bpe_49k.json"))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens, splitting only longer documents."""
    return build_packing_plan(read_documents(spark, data_dir))


def _predict(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
