"""Tests for the built-in jobs and the pipeline on provided, edge-case and empty tables."""

import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from edgemate.llm import queries

JOBS = [
    queries.line_dedup,
    queries.token_file_round_trip,
    queries.simhash_dedup,
    queries.exact_dedup,
    queries.substring_dedup,
    queries.toxicity_scores,
    queries.bpe_round_trip,
    queries.quality_scores,
    queries.best_fit_packing,
    corpus_pipeline.run,
]


def write_tables(folder, rows, labels=()):
    texts = [text for _, text in rows]
    documents = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array(texts, pa.string()),
        "n_chars": pa.array([text and len(text) or None for text in texts], pa.int64()),
        "score": pa.array(["a clashing name"] * len(rows), pa.string()),
    }
    schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    pq.write_table(pa.table(documents), folder / "documents.parquet")
    pq.write_table(
        pa.Table.from_pylist(list(labels), schema), folder / "labels.parquet"
    )
    return str(folder)


@pytest.mark.parametrize(
    ("job", "label", "least_recall"),
    [
        (queries.toxicity_scores, "toxic", 0.85),
        (queries.quality_scores, "quality", 0.95),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, tables, tmp_path, job, label, least_recall
):
    labels = pq.read_table(f"{tables}/labels.parquet").to_pylist()
    held_out = {
        r["doc_id"]: r[label]
        for r in labels
        if zlib.crc32(b"%d" % r["doc_id"]) % 3 == 1
    }
    flipped_labels = [
        r | {label: 1 - r[label]} if r["doc_id"] in held_out else r for r in labels
    ]
    rows = queries.read_documents(spark, tables).select("doc_id", "text").collect()
    predictions = job(spark, write_tables(tmp_path, rows, flipped_labels)).collect()
    assert len(predictions) == len(rows)
    for true_label in (0, 1):
        class_rows = [
            row for row in predictions if held_out.get(row.doc_id) == true_label
        ]
        assert all(row.held_out for row in class_rows)
        assert sum(
            row.predicted == true_label for row in class_rows
        ) >= least_recall * len(class_rows)


def test_empty_tables_give_empty_results(session, tmp_path):
    folder = write_tables(tmp_path, [])
    with ThreadPoolExecutor(4) as pool:
        for result in pool.map(lambda job: job(session, folder).toArrow(), JOBS):
            assert result.num_rows == 0 and "doc_id" in result.schema.names
