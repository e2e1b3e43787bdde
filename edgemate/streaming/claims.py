"""Incremental validation of claimed matchings as their pairs arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from edgemate.operators.edges import HAS_BOTH_ENDS, distinct_pairs
from edgemate.operators.verify import VIOLATION_COUNT_COLUMNS
from edgemate.plans.joins import prepare_lookup_table, union_all
from edgemate.plans.scratch import SizedFrame, materialize
from edgemate.sources.versioned import VersionedTable
from edgemate.streaming.job import StreamJob

_ROW_COUNTS = VIOLATION_COUNT_COLUMNS[:2]
_FAULTS = VIOLATION_COUNT_COLUMNS[2:]
_ENDPOINT_COLUMNS = ["src", "dst"]


class VerifyClaims(StreamJob):
    """Maintain each claim's ``faults`` and running ``verdicts`` from ``claim, src, dst`` rows.

    Spark's state store counts each pair and vertex per claim, so violations are detected across
    batches. A vertex violation stores the vertex id in both ``src`` and ``dst``. The graph is
    stored once at setup, keyed by edge, so batches can avoid a full scan.
    """

    def __init__(self, spark: SparkSession, folder: str, edges: DataFrame):
        super().__init__(spark, folder)
        self._graph = VersionedTable(
            spark, f"{folder}/graph", "src BIGINT, dst BIGINT", _ENDPOINT_COLUMNS, True
        )
        self._graph.upsert(0, SizedFrame(distinct_pairs(edges), edges.count()))
        self.faults = VersionedTable(
            spark,
            f"{folder}/faults",
            "claim STRING, kind STRING, src BIGINT, dst BIGINT",
            ["claim", "kind", "src", "dst"],
            append_only=True,
        )
        counts_ddl = ", ".join(f"{column} BIGINT" for column in VIOLATION_COUNT_COLUMNS)
        self.verdicts = VersionedTable(
            spark,
            f"{folder}/verdicts",
            f"claim STRING, {counts_ddl}, valid BOOLEAN",
            ["claim"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        def build_key_sql(kind: str, src: str = "0L", dst: str = "0L") -> str:
            return f"named_struct('kind', '{kind}', 'src', {src}, 'dst', {dst})"

        pair_keys = (
            build_key_sql("pair_rows"),
            build_key_sql("pair", "least(src, dst)", "greatest(src, dst)"),
            build_key_sql("vertex", "src", "src"),
            build_key_sql("vertex", "dst", "dst"),
        )
        keys_sql = f"if({HAS_BOTH_ENDS}, array({', '.join(pair_keys)}), array({build_key_sql('null_rows')}))"
        keys_df = stream.selectExpr("claim", f"inline({keys_sql})")
        return keys_df.groupBy(*keys_df.columns).agg(expr("count(*) AS total"))

    def apply(self, batch: SizedFrame, version: int) -> None:
        self.faults.insert_new(version, materialize(self._faults_among(batch)))
        updates_df = union_all(
            [batch.df, self.faults.written_in(version)], fill_missing=True
        )
        counts_df = updates_df.groupBy("claim").agg(
            *(expr(f"max(if(kind = '{c}', total, 0)) AS {c}") for c in _ROW_COUNTS),
            *(expr(f"count_if(kind = '{c}') AS {c}") for c in _FAULTS),
        )
        merged_df = self.verdicts.beside_stored(
            SizedFrame(counts_df, batch.rows), version
        ).selectExpr(
            "claim",
            *(f"greatest({c}, old_{c}) AS {c}" for c in _ROW_COUNTS),
            *(f"{c} + coalesce(old_{c}, 0) AS {c}" for c in _FAULTS),
        )
        is_valid = expr(f"null_rows + {' + '.join(_FAULTS)} = 0")
        self.verdicts.upsert(
            version, SizedFrame(merged_df.withColumn("valid", is_valid), batch.rows)
        )

    def _faults_among(self, totals: SizedFrame) -> DataFrame:
        pairs_df = totals.df.filter("kind = 'pair'")
        lookup_keys = prepare_lookup_table(
            pairs_df.select(*_ENDPOINT_COLUMNS).distinct(), totals.rows
        )
        known_edges_df = self._graph.read_keys(lookup_keys, 1)
        violations = {
            "duplicate_pairs": pairs_df.filter("total > 1"),
            "foreign_pairs": pairs_df.join(known_edges_df, _ENDPOINT_COLUMNS, "anti"),
            "shared_vertices": totals.df.filter("kind = 'vertex' AND total > 1"),
        }
        violation_dfs = [
            df.withColumn("kind", lit(kind)) for kind, df in violations.items()
        ]
        return union_all(violation_dfs).drop("total")
