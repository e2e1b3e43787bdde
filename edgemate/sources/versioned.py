"""Versioned Parquet tables with exactly-once batch writes.

Each batch is written to a new subfolder and is committed by Spark's success marker. Nothing is
renamed, overwritten or deleted, so a job can stop at any point and readers only see complete
batches. Large batches are hash-bucketed by key, and lookups prune buckets that cannot match. A
batch therefore writes only its own rows and reads at most one bucket per key and subfolder.
"""

import math
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from edgemate import settings
from edgemate.plans.members import filter_keys
from edgemate.plans.scratch import SizedFrame, create_scratch_folder, write_counted
from edgemate.sources import folders

# Tiered compaction: every 16 batches are merged into one folder, then every 16 of those, and so on.
# This keeps both read and write amplification logarithmic in the number of batches.
_MERGE_EVERY = 16
_COMMITTED_PART_PATTERN = re.compile(
    rf"(.*/(\d+)-(\d+)-(?:(\d+)x)?\w+)/{folders.SUCCESS_MARKER}"
)
# Number of hash slots. A key's bucket is its slot modulo the bucket count.
_SLOTS = 1 << 20
_FEW_PER_BUCKET = 8


class _Part(NamedTuple):
    first: int
    last: int
    buckets: int
    folder: str


class VersionedTable:
    """A table with one row per ``key``, where later versions supersede earlier ones.

    With ``append_only``, the caller guarantees that no row is updated, so reads skip deduplication.
    ``lookup_by`` sets the lookup columns, which must be the key or a subset of it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        append_only: bool = False,
        lookup_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._schema = StructType.fromDDL(f"{schema}, _version BIGINT")
        self._columns = self._schema.names[:-1]
        self._values = [column for column in self._columns if column not in key]
        self._append_only = append_only or not key
        self._lookup_by = list(lookup_by or key)

    def _parts(self, before: int | None = None) -> list[_Part]:
        """Return the fewest committed parts covering versions below ``before``, oldest first."""
        markers = folders.glob(self.spark, f"{self.path}/*/{folders.SUCCESS_MARKER}")
        matches = filter(None, map(_COMMITTED_PART_PATTERN.fullmatch, markers))
        committed = [_Part(int(m[2]), int(m[3]), int(m[4] or 1), m[1]) for m in matches]
        selected = []
        for part in sorted(committed, key=lambda part: (-part.last, part.first)):
            if before is None or part.last < before:
                selected.append(part)
                before = part.first
        return selected[::-1]

    def _scan(self, parts: Sequence[_Part]) -> DataFrame:
        return self._scan_folders([part.folder for part in parts])

    def _scan_folders(self, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _typed(self, columns: Sequence[str]) -> list[str]:
        return [
            f"CAST({c} AS {self._schema[c].dataType.simpleString()})" for c in columns
        ]

    @property
    def _slot(self) -> str:
        return f"pmod(xxhash64({', '.join(self._typed(self._lookup_by))}), {_SLOTS})"

    def _folders_with(self, wanted: SizedFrame, parts: Sequence[_Part]) -> list[str]:
        """Return bucket paths for the ``wanted`` keys, or whole parts if pruning saves little."""
        prunable = [
            p
            for p in parts
            if p.buckets > 1 and wanted.rows < _FEW_PER_BUCKET * p.buckets
        ]
        paths = [part.folder for part in parts if part not in prunable]
        if prunable:
            slots = wanted.df.selectExpr(self._slot).distinct().toArrow()[0].to_numpy()
            for part in prunable:
                needed = {
                    f"{part.folder}/_bucket={bucket}"
                    for bucket in set(slots % part.buckets)
                }
                paths += sorted(
                    needed & set(folders.glob(self.spark, f"{part.folder}/_bucket=*"))
                )
        return paths

    def _newest(self, rows: DataFrame) -> DataFrame:
        if self._append_only:
            return rows
        latest = (
            expr(f"max_by({c}, _version) AS {c}") for c in [*self._values, "_version"]
        )
        return rows.groupBy(*self.key).agg(*latest)

    def _write(self, rows: DataFrame, first: int, last: int, buckets: int = 1) -> int:
        buckets = (
            min(buckets, settings.shuffle_partitions(self.spark)) if self.key else 1
        )
        folder = f"{self.path}/{first:010d}-{last:010d}-{buckets}x{uuid4().hex}"
        output_df = rows.selectExpr(*self._typed(self._schema.names))
        partition_by = []
        if buckets > 1:
            partition_by = ["_bucket"]
            # Unlike a repartition, a rebalance lets Spark split a bucket skewed by a hot key.
            bucketed_df = output_df.withColumn(
                "_bucket", expr(f"{self._slot} % {buckets}")
            )
            output_df = bucketed_df.hint("rebalance", "_bucket")
        return write_counted(
            output_df, folder, folders.SUCCESS_MARKER_OPTIONS, partition_by
        )["rows"]

    def next_version(self) -> int:
        parts = self._parts()
        return parts[-1].last + 1 if parts else 0

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current snapshot, or the snapshot preceding version ``before``."""
        parts = self._parts(before)
        if self._append_only or len(parts) < 2:
            return self._scan(parts).drop("_version")
        # The oldest part holds most of the table, so anti-join it rather than aggregate it.
        changed_df = self._newest(self._scan(parts[1:]))
        unchanged_df = self._scan(parts[:1]).join(
            self._scan(parts[1:]), self.key, "anti"
        )
        return unchanged_df.unionByName(changed_df).select(*self._columns)

    def history(self) -> DataFrame:
        """Return current rows and superseded rows not yet compacted away, without a shuffle."""
        return self._scan(self._parts()).drop("_version")

    def read_keys(self, wanted: SizedFrame, before: int) -> DataFrame:
        """Like ``read``, for the ``wanted`` keys. Small lookups open few files and do not shuffle.

        Other keys are filtered out during the scan, regardless of the lookup size.
        """
        df = self._scan_folders(self._folders_with(wanted, self._parts(before)))
        return self._newest(filter_keys(df, wanted, self._lookup_by)).select(
            *self._columns
        )

    def written_in(self, version: int) -> DataFrame:
        """Return the rows written in ``version``."""
        last_part_df = self._scan(self._parts(version + 1)[-1:])
        return last_part_df.filter(f"_version = {version}").drop("_version")

    def beside_stored(self, rows: SizedFrame, before: int) -> DataFrame:
        """Left-join stored values onto ``rows`` as ``old_<column>``, null for new keys."""
        old_columns = (f"{column} AS old_{column}" for column in self._values)
        # An unbucketed table is small, so joining it directly is faster than filtering it first.
        parts = self._parts(before)
        is_small = all(part.buckets == 1 for part in parts)
        stored_df = (
            self._newest(self._scan(parts))
            if is_small
            else self.read_keys(rows, before)
        )
        return rows.df.join(
            stored_df.selectExpr(*self.key, *old_columns), self.key, "left"
        )

    def upsert(self, version: int, rows: DataFrame | SizedFrame) -> int:
        """Write ``rows`` as ``version`` and return the row count, or 0 if it is already committed.

        Expects one row per key. A ``SizedFrame`` is bucketed by the target rows per task, while a
        plain DataFrame gets one bucket per shuffle partition.
        """
        if version < self.next_version():
            return 0
        buckets = _SLOTS
        if isinstance(rows, SizedFrame):
            rows, buckets = rows.df, max(
                1, math.ceil(rows.rows / settings.task_rows(self.spark))
            )
        versioned_df = rows.withColumn("_version", lit(version))
        row_count = self._write(versioned_df, version, version, buckets)
        span = 1
        while version and version % (span * _MERGE_EVERY) == 0:
            span *= _MERGE_EVERY
        if span > 1:
            recent = [part for part in self._parts() if part.first > version - span]
            compacted_df = self._newest(self._scan(recent))
            buckets = math.ceil(
                (self._scan(recent).count() + 1) / settings.task_rows(self.spark)
            )
            self._write(compacted_df, recent[0].first, version, buckets)
        return row_count

    def insert_new(self, version: int, rows: SizedFrame) -> None:
        """Insert the ``rows`` whose keys are not already in the table."""
        new_df = rows.df.join(self.read_keys(rows, version), self.key, "anti")
        self.upsert(version, SizedFrame(new_df, rows.rows))

    def add(self, version: int, increments: SizedFrame) -> None:
        """Add ``increments`` (one row per key) to the stored counters."""
        sums = (
            f"{column} + coalesce(old_{column}, 0) AS {column}"
            for column in self._values
        )
        totals_df = self.beside_stored(increments, version).selectExpr(*self.key, *sums)
        self.upsert(version, SizedFrame(totals_df, increments.rows))

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's contents with ``rows``."""
        version = self.next_version()
        self._write(rows.withColumn("_version", lit(version)), 0, version, _SLOTS)


@contextmanager
def scratch_table(
    spark: SparkSession,
    schema: StructType,
    key: Sequence[str],
    append_only: bool = False,
) -> Iterator[VersionedTable]:
    """Yield a temporary table for loop state with few updates per iteration; delete it on exit."""
    with create_scratch_folder(spark, "table") as path:
        schema_ddl = ", ".join(
            f"{field.name} {field.dataType.simpleString()}" for field in schema
        )
        yield VersionedTable(spark, path, schema_ddl, key, append_only)
