"""Distributed global sorting and row numbering, and Arrow functions over bounded blocks of rows."""

import math
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from edgemate import settings
from edgemate.plans.scratch import SizedFrame, materialize

_MIN_BLOCKS = 4


def get_initial_block_size(frame: SizedFrame) -> int:
    """Return a first-pass block size that splits the input and stays within the task row limit."""
    limit = settings.task_rows(frame.df.sparkSession)
    return max(1, min(limit, math.ceil(frame.rows / _MIN_BLOCKS)))


def fits_one_task(frame: SizedFrame) -> bool:
    return frame.rows <= settings.task_rows(frame.df.sparkSession)


def _with_sort_keys(df: DataFrame, order: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Compute the SQL expressions ``order`` once per row, rather than once per comparison.

    Existing columns are used directly as sort keys, so they are not shuffled twice.
    """
    sort_columns = [e if e in df.columns else f"_order{i}" for i, e in enumerate(order)]
    sort_key_exprs = (
        f"{e} AS {name}"
        for name, e in zip(sort_columns, order, strict=True)
        if name != e
    )
    return df.selectExpr("*", *sort_key_exprs), sort_columns


def sort_globally(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition and sort by the SQL expressions ``order``.

    The input partition id breaks ties, so a skewed sort key still spreads across partitions.
    """
    keyed_df, sort_columns = _with_sort_keys(df, [*order, "spark_partition_id()"])
    sorted_df = keyed_df.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns[:-1]
    )
    return sorted_df.drop(*set(sort_columns) - set(df.columns))


def with_position(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``position``, which increases with ``order`` but has gaps. Materialize before use."""
    return sort_globally(df, order).withColumn(
        "position", monotonically_increasing_id()
    )


def number_rows(
    df: DataFrame, order: Sequence[str], name: str, start: int = 1
) -> SizedFrame:
    """Assign consecutive row numbers in ascending ``order``.

    Each range partition is numbered independently and offset by the sizes of the preceding ones.
    """
    partitioned = materialize(
        with_position(df, order).withColumn("_split", spark_partition_id())
    )
    offsets = (
        partitioned.df.groupBy("_split")
        .agg(expr("count(*) AS size"), expr("min(position) AS lowest"))
        .selectExpr(
            "_split", "sum(size) OVER (ORDER BY _split) - size - lowest AS _shift"
        )
    )
    # Safe to broadcast: there is one offset per shuffle partition, regardless of the row count.
    with_offsets = partitioned.df.join(broadcast(offsets), "_split")
    row_number = expr(f"position + _shift + {start} AS {name}")
    return SizedFrame(with_offsets.select(row_number, *df.columns), partitioned.rows)


def build_keyed_schema(
    df: DataFrame, keys: Sequence[str], columns_ddl: str
) -> StructType:
    """Build a schema with the key columns of ``df`` followed by the columns in ``columns_ddl``."""
    return StructType(
        [df.schema[key] for key in keys] + StructType.fromDDL(columns_ddl).fields
    )


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.Table], pa.Table],
    schema: StructType,
    block_rows: int,
) -> DataFrame:
    """Apply ``func`` to each block of at most ``block_rows`` consecutive rows of a partition."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in batches:
            batch_table = pa.Table.from_batches([batch])
            buffer = (
                batch_table
                if buffer is None
                else pa.concat_tables([buffer, batch_table])
            )
            while buffer.num_rows >= block_rows:
                yield from func(buffer.slice(0, block_rows)).to_batches()
                buffer = buffer.slice(block_rows)
        if buffer:
            yield from func(buffer).to_batches()

    return df.mapInArrow(process_partition, schema)
