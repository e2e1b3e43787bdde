"""Lineage truncation that tolerates executor loss.

Iterative jobs write each step as Parquet under the shared ``spark.checkpoint.dir``. Unlike caching,
this keeps query plans short, and unlike ``checkpoint()``, it gives the optimizer accurate size
statistics. Row counts are collected during the write and drive later broadcast decisions.
"""

import tempfile
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from pathlib import Path
from typing import Any, Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from edgemate.sources.folders import TemporaryFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"

_DICTIONARY = "parquet.enable.dictionary"
# Vertex ids and random priorities rarely repeat within a page, so dictionary encoding only adds
# overhead.
_SCRATCH_OPTIONS = {
    _DICTIONARY: "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

_roots: dict[tuple[str, str], str] = {}
_roots_lock = threading.Lock()
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


class Releasable:
    """A context manager that releases any scratch space it holds on exit."""

    def release(self) -> None:
        """Release the scratch space. DataFrames that read from it must not be used afterwards."""

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self.release()


@dataclass(frozen=True)
class SizedFrame(Releasable):
    """A DataFrame with a guaranteed upper bound on its row count."""

    df: DataFrame
    rows: int


@dataclass(frozen=True)
class MaterializedFrame(SizedFrame):
    """A DataFrame written to scratch space; ``rows`` is the exact row count."""

    metrics: dict[str, Any]
    folder: TemporaryFolder

    def release(self) -> None:
        self.folder.remove()


def _get_shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not spark.sparkContext._jsc.isLocal():
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    # In local mode all tasks run in a single process, so any local folder is shared.
    return Path(tempfile.gettempdir()).as_uri()


def create_scratch_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """Allocate a temporary folder on shared storage.

    It is removed when the enclosing scope exits, or at application exit if there is no scope.
    """
    if scope_path := _scope.get():
        return TemporaryFolder(spark, scope_path, label)
    with _roots_lock:
        shared_folder = _get_shared_folder(spark)
        root_key = (spark.sparkContext.applicationId, shared_folder)
        if root_key not in _roots:
            root = TemporaryFolder(spark, shared_folder, "edgemate")
            root.remove_at_exit()
            _roots[root_key] = root.path
    return TemporaryFolder(spark, _roots[root_key], label)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Release all scratch space allocated in the block on exit. Write results before exiting."""
    with create_scratch_folder(spark, "scope") as path:
        token = _scope.set(path)
        try:
            yield
        finally:
            _scope.reset(token)


def write_counted(
    df: DataFrame,
    path: str,
    options: dict[str, str] | None = None,
    partition_by: Sequence[str] = (),
    **metrics: str,
) -> dict[str, Any]:
    """Write a new Parquet folder; return the row count as ``rows`` and the given SQL aggregates."""
    observation = Observation()
    aggregates = {"rows": "count(*)"} | metrics
    observed = df.observe(
        observation, *(expr(f"{e} AS `{n}`") for n, e in aggregates.items())
    )
    observed.write.options(**(options or {})).parquet(
        path, partitionBy=partition_by or None
    )
    return observation.get


def materialize(
    df: DataFrame, spark: SparkSession | None = None, **metrics: str
) -> MaterializedFrame:
    """Write a DataFrame to scratch space, computing any named SQL aggregates in the same pass.

    The result is bound to ``spark`` if provided, otherwise to the session of ``df``.
    """
    spark = spark or df.sparkSession
    folder = create_scratch_folder(spark, "step")
    # Graph names repeat, so enable dictionary encoding for string columns. Parquet falls back
    # automatically for high-cardinality strings.
    dict_options = {
        f"{_DICTIONARY}#{c}": "true" for c, dtype in df.dtypes if dtype == "string"
    }
    stats = write_counted(df, folder.path, _SCRATCH_OPTIONS | dict_options, **metrics)
    materialized_df = spark.read.schema(df.schema).parquet(folder.path)
    return MaterializedFrame(materialized_df, stats["rows"], stats, folder)
