"""Standard document table representation and DataFrame helpers shared by the operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    length,
    lit,
    lower,
    octet_length,
    translate,
    when,
    xxhash64,
)

from edgemate.operators.components import component_roots
from edgemate.plans.joins import lookup
from edgemate.plans.scratch import SizedFrame, MaterializedFrame, materialize

ROW_KEY_COLUMNS = ["id", "variant"]
# Sentinel ``id`` for rows with a null ``doc_id``, chosen so that they sort last.
NO_ID = 2**63 - 1
# A small struct in an array takes about half the memory of a row in a hash table.
_ITEMS_PER_ROW = 2
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete each step's shuffle files as soon as the step is materialized.

    Otherwise, the files accumulate on executor disks until garbage collection triggers cleanup.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only, and replace null with an empty string."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    # ``lower`` is many times faster than ``translate`` and gives the same result on pure ASCII.
    lowered = when(octet_length(text) == length(text), lower(text))
    return coalesce(lowered, translate(text, letters.upper(), letters), lit(""))


@dataclass(frozen=True)
class Corpus:
    """Documents with a row key for joining operator results back to the input.

    ``rows`` contains the key columns ``id`` and ``variant``, plus ``doc_id``, ``text``, and all
    other input columns, aliased to avoid name collisions. Rows share a key only if they have the
    same id and text. When ids are ``unique``, ``variant`` is a constant and adds no shuffle cost.
    """

    rows: DataFrame
    names: dict[str, str]
    unique: bool

    @classmethod
    def of(
        cls, docs: DataFrame, normalize: Callable[[Column], Column] | None = None
    ) -> "Corpus":
        """Assign row keys to the documents. ``normalize`` maps equivalent texts to one value."""
        aliases = [
            name.lower() if name.lower() in ("doc_id", "text") else f"carried_{i}"
            for i, name in enumerate(docs.columns)
        ]
        text = col("text").cast("string")
        df = docs.toDF(*aliases).withColumns(
            {"doc_id": col("doc_id").cast("long"), "text": text}
        )
        df = df.withColumn("id", coalesce("doc_id", lit(NO_ID)))
        has_unique_ids = df.selectExpr("count(*) = count(DISTINCT id)").first()[0]
        variant = (
            expr("0L")
            if has_unique_ids
            else xxhash64(normalize(text) if normalize else text)
        )
        original_names = dict(zip(aliases, docs.columns, strict=True))
        return cls(df.withColumn("variant", variant), original_names, has_unique_ids)

    def texts(self) -> DataFrame:
        return self.rows.select(*ROW_KEY_COLUMNS, "text")

    def restore(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Select the input columns under their original names, followed by ``extra_cols``."""
        original_names = {
            alias: name
            for alias, name in self.names.items()
            if name.lower() not in extra_cols
        }
        return df.select(*original_names, *extra_cols).toDF(
            *original_names.values(), *extra_cols
        )

    def without(self, excluded: SizedFrame) -> DataFrame:
        """Return the documents whose key is not in ``excluded``, deduplicated by key."""
        remaining_df = lookup(
            self.rows,
            SizedFrame(excluded.df.select(*ROW_KEY_COLUMNS), excluded.rows),
            ROW_KEY_COLUMNS,
            "anti",
        )
        if self.unique:
            return self.restore(remaining_df)
        duplicate_keys = materialize(
            self.rows.groupBy(*ROW_KEY_COLUMNS)
            .count()
            .filter("count > 1")
            .drop("count")
        )
        deduped_df = lookup(
            remaining_df, duplicate_keys, ROW_KEY_COLUMNS, "semi"
        ).dropDuplicates(ROW_KEY_COLUMNS)
        return self.restore(
            lookup(remaining_df, duplicate_keys, ROW_KEY_COLUMNS, "anti").unionByName(
                deduped_df
            )
        )

    def gather(
        self, items_df: DataFrame, output_col: str, agg_expr: Column
    ) -> MaterializedFrame:
        """Group ``items_df`` by row key and compute ``agg_expr`` as the array ``output_col``."""
        # Deduplicate first, so a heavily repeated row does not overload a single task.
        items_df = items_df if self.unique else items_df.distinct()
        # A document's items are spread across tasks, so map-side aggregation would combine nothing.
        grouped_df = (
            items_df.repartition(*ROW_KEY_COLUMNS)
            .groupBy(*ROW_KEY_COLUMNS)
            .agg(agg_expr.alias(output_col))
        )
        return materialize(grouped_df, items=f"sum(size({output_col}))")


def join_collected_sets(
    df: DataFrame, sets: MaterializedFrame, how: str = "left"
) -> DataFrame:
    """Join the result of ``Corpus.gather``, counting its items toward the broadcast threshold."""
    effective_rows = sets.rows + (sets.metrics["items"] or 0) // _ITEMS_PER_ROW
    return lookup(df, SizedFrame(sets.df, effective_rows), ROW_KEY_COLUMNS, how)


def find_duplicate_rows(frame: SizedFrame, *columns: str) -> MaterializedFrame:
    """Return the rows that match at least one other row on all of ``columns``."""
    counts_df = frame.df.groupBy(*columns).count()
    with materialize(counts_df.filter("count > 1").drop("count")) as duplicate_keys:
        return materialize(lookup(frame.df, duplicate_keys, columns, "semi"))


def min_key_aggregates() -> list[Column]:
    """Aggregates for the key with the smallest id."""
    return [expr("min(id) AS id"), expr("min_by(variant, id) AS variant")]


def find_component_representatives(
    edges: SizedFrame, nodes_df: DataFrame
) -> MaterializedFrame:
    """Map each node in ``edges`` to the document key with the smallest id in its component.

    ``edges`` has the columns ``src`` and ``dst``, and ``nodes_df`` maps each ``node`` to a document
    key. The result has the columns ``node``, ``leader_id`` and ``leader_variant``.
    """
    with component_roots(edges) as roots:
        node_roots = SizedFrame(roots.df.selectExpr("id AS node", "root"), roots.rows)
        members_df = lookup(
            nodes_df.select("node", *ROW_KEY_COLUMNS), node_roots, ["node"]
        )
        with materialize(
            members_df.groupBy("root").agg(*min_key_aggregates())
        ) as representatives:
            joined_df = lookup(node_roots.df, representatives, ["root"])
            return materialize(
                joined_df.selectExpr(
                    "node", "id AS leader_id", "variant AS leader_variant"
                )
            )
