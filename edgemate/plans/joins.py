"""Joins of a large, skewed DataFrame with a lookup table that has few rows per key.

A table that is known to be small is broadcast. A larger one is shuffled, and hot keys that would
overload a task (hubs, giant components, a dominant graph) are salted across several tasks.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    inline,
    spark_partition_id,
    struct,
)

from edgemate import settings
from edgemate.plans.scratch import SizedFrame, MaterializedFrame, materialize

_SAMPLE_FRACTION = 0.01
_SAMPLES_PER_TASK = 200
# A key must be sampled at least this often before it counts as hot.
_MIN_HOT_KEY_SAMPLES = 20


def union_all(frames: Sequence[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union by column name, keeping duplicates; ``fill_missing`` fills missing columns with nulls."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), frames)


def broadcast_if_small(table: SizedFrame) -> DataFrame:
    """Add a broadcast hint if the table is small enough. Intended for joins without key skew."""
    can_broadcast = table.rows <= settings.broadcast_rows(table.df.sparkSession)
    return broadcast(table.df) if can_broadcast else table.df


@dataclass
class HotKeyCache:
    """Caches the hot keys detected in the first shuffle join of a loop over shrinking input.

    A key that is not hot initially cannot overload a task later, because its row count only
    decreases. For the same reason, ``sampled`` may be a superset of the rows if that is cheaper.
    """

    found: DataFrame | None = None
    sampled: DataFrame | None = None


def prepare_lookup_table(df: DataFrame, max_rows: int) -> SizedFrame:
    """Materialize and count a lookup table, unless ``max_rows`` is small enough to broadcast."""
    can_broadcast = max_rows <= settings.broadcast_rows(df.sparkSession)
    return SizedFrame(df, max_rows) if can_broadcast else materialize(df)


def lookup(
    rows: DataFrame,
    table: SizedFrame,
    on: Sequence[str],
    how: str = "inner",
    hubs: HotKeyCache | None = None,
) -> DataFrame:
    """Join ``rows`` with ``table`` on the columns ``on``; ``how`` is inner, left, semi or anti."""
    return _join(rows, table, list(on), [{}], how, hubs or HotKeyCache())


def join_vertices(
    rows: DataFrame,
    table: SizedFrame,
    keys: Sequence[str] = (),
    how: str = "inner",
    ends: Sequence[str] = ("src", "dst"),
    hubs: HotKeyCache | None = None,
) -> DataFrame:
    """Join each endpoint column in ``ends`` to a table with one row per ``keys`` and ``id``.

    Value columns are prefixed, so ``degree`` becomes ``src_degree`` and ``dst_degree``. With
    ``how="anti"``, a row is kept only if none of its endpoints is in the table.
    """
    on = [*keys, "id"]
    value_columns = [column for column in table.df.columns if column not in on]
    rename_maps = [
        {"id": endpoint} | {column: f"{endpoint}_{column}" for column in value_columns}
        for endpoint in ends
    ]
    return _join(rows, table, on, rename_maps, how, hubs or HotKeyCache())


def _join(
    rows: DataFrame,
    table: SizedFrame,
    on: list[str],
    rename_maps: list[dict],
    how: str,
    hubs: HotKeyCache,
) -> DataFrame:
    """Join ``table`` once per rename map, which maps its columns to their output names."""
    join_columns = [
        [rename_map.get(column, column) for column in on] for rename_map in rename_maps
    ]
    joined = rows
    broadcast_limit = settings.broadcast_rows(rows.sparkSession)
    if table.rows <= broadcast_limit:
        for rename_map, columns in zip(rename_maps, join_columns, strict=True):
            joined = joined.join(
                broadcast(_rename_columns(table.df, rename_map)), columns, how
            )
    else:
        num_partitions = settings.shuffle_partitions(rows.sparkSession)
        key_structs = [
            struct(
                *(
                    col(column).alias(name)
                    for column, name in zip(columns, on, strict=True)
                )
            )
            for columns in join_columns
        ]
        if hubs.found is None:
            sample = sample_for_skew(rows if hubs.sampled is None else hubs.sampled)
            hubs.found = _find_hot_keys(sample.select(inline(array(*key_structs))), on)
        hot_keys = broadcast(hubs.found)
        salts = F.expr("explode(sequence(0, coalesce(_ways, 1) - 1))")
        salted_table = (
            table.df.join(hot_keys, on, "left").withColumn("_salt", salts).drop("_ways")
        )
        if table.rows <= broadcast_limit * num_partitions:
            salted_table = salted_table.hint("shuffle_hash")
        # Salt by input partition id, which is stable across task retries and spreads duplicate rows.
        joined = joined.withColumn("_split", spark_partition_id())
        for rename_map, columns in zip(rename_maps, join_columns, strict=True):
            # A null join key never matches, so its rows can go to any partition.
            has_null_key = " OR ".join(f"{column} IS NULL" for column in columns)
            joined = (
                joined.join(_rename_columns(hot_keys, rename_map), columns, "left")
                .withColumn(
                    "_salt",
                    F.expr(f"if({has_null_key}, _split, _split % coalesce(_ways, 1))"),
                )
                .join(
                    _rename_columns(salted_table, rename_map), [*columns, "_salt"], how
                )
                .drop("_ways", "_salt")
            )
        joined = joined.drop("_split")
    return joined.select(*dict.fromkeys(rows.columns + joined.columns))


def _rename_columns(df: DataFrame, rename_map: dict[str, str]) -> DataFrame:
    return df.toDF(*(rename_map.get(column, column) for column in df.columns))


def with_group_aggregates(
    rows: DataFrame | SizedFrame,
    on: Sequence[str],
    aggregates: Mapping[str, tuple[str, str]],
    keep: str = "true",
    sampled: DataFrame | None = None,
) -> MaterializedFrame:
    """Add group aggregates to each row, using one shuffle where a join would need two.

    ``aggregates`` maps each new column to ``min``, ``max`` or ``sum`` and a SQL expression. The
    result is filtered by the predicate ``keep``. Hot groups are salted and their partial aggregates
    merged. Pass ``sampled`` for skew detection if it is cheaper than sampling the full input.
    """
    on = list(on)
    hot_keys = _find_hot_keys(sample_for_skew(rows) if sampled is None else sampled, on)
    rows = rows.df if isinstance(rows, SizedFrame) else rows
    with_salt_counts = rows.withColumn("_split", spark_partition_id()).join(
        broadcast(hot_keys), on, "left"
    )
    salted = with_salt_counts.selectExpr(*rows.columns, "pmod(hash(*), _ways) AS _salt")
    window = f"OVER (PARTITION BY {', '.join(on)}, _salt)"
    partial_exprs = (
        f"{agg_func}({expr}) {window} AS {name}"
        for name, (agg_func, expr) in aggregates.items()
    )
    aggregated = salted.selectExpr("*", *partial_exprs).filter(
        f"_salt IS NOT NULL OR ({keep})"
    )
    materialized = materialize(aggregated, hot="count(_salt)")
    result = materialized.df
    if materialized.metrics["hot"]:
        partial_aggs = (
            result.filter("_salt IS NOT NULL")
            .select(*on, "_salt", *aggregates)
            .distinct()
        )
        merge_exprs = (
            F.expr(f"{agg_func}({name}) AS _{name}")
            for name, (agg_func, _) in aggregates.items()
        )
        merged = broadcast(partial_aggs.groupBy(*on).agg(*merge_exprs))
        final_columns = {name: coalesce(f"_{name}", name) for name in aggregates}
        result = result.join(merged, on, "left").withColumns(final_columns).filter(keep)
    return replace(materialized, df=result.select(*rows.columns, *aggregates))


def sample_for_skew(rows: DataFrame | SizedFrame) -> DataFrame:
    """Sample a target number of rows per task if the row count is known, else a fixed fraction."""
    if not isinstance(rows, SizedFrame):
        return rows.sample(_SAMPLE_FRACTION, seed=0)
    sample_size = _SAMPLES_PER_TASK * settings.shuffle_partitions(rows.df.sparkSession)
    return rows.df.sample(sample_size / max(sample_size, rows.rows), seed=0)


def _find_hot_keys(sampled: DataFrame, on: list[str]) -> DataFrame:
    """Return the keys with over half an average partition's rows, and the salt count for each.

    There are therefore at most twice as many hot keys as shuffle partitions. Sampling only affects
    load balancing: an undetected hot key is still processed correctly.
    """
    num_partitions = settings.shuffle_partitions(sampled.sparkSession)
    counts = sampled.groupBy(*on).agg(F.expr("count(*) AS _count"))
    threshold = counts.agg(
        F.expr(
            f"greatest({_MIN_HOT_KEY_SAMPLES}, sum(_count) DIV {2 * num_partitions})"
        )
    )
    num_salts = ceil(2 * col("_count") / threshold.scalar()).cast("int")
    hot_keys = (
        counts.select(*on, num_salts.alias("_ways")).filter("_ways > 2").toArrow()
    )
    hot_keys_df = sampled.sparkSession.createDataFrame(hot_keys)
    return hot_keys_df if hot_keys else hot_keys_df.limit(0)
