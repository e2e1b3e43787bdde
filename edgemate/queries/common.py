"""Input loaders, output folder handling and DuckDB SQL fragments shared across jobs."""

import logging

from pyspark.sql import SparkSession

from edgemate.operators.claims import Claims
from edgemate.operators.graph import Graph
from edgemate.plans.scratch import create_scratch_folder
from edgemate.sources.tables import read_table

log = logging.getLogger(__name__)

GRAPH_KEYS = ("graph_name",)


def load_social_graph(spark: SparkSession, data_dir: str) -> Graph:
    return Graph.from_rows(read_table(spark, data_dir, "social_edges"))


def load_suite_graphs(spark: SparkSession, data_dir: str) -> Graph:
    return Graph.from_rows(read_table(spark, data_dir, "suite_edges"), GRAPH_KEYS)


def load_social_claims(spark: SparkSession, data_dir: str) -> Claims:
    return Claims(
        read_table(spark, data_dir, "claimed_pairs"), load_social_graph(spark, data_dir)
    )


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if provided, otherwise a new scratch folder."""
    folder = output_dir or create_scratch_folder(spark, "output").path
    log.info("writing to %s", folder)
    return folder


ENDPOINTS_NOT_NULL = "src IS NOT NULL AND dst IS NOT NULL"
CANONICAL_PAIR = "least(src, dst) AS src, greatest(src, dst) AS dst"

SOCIAL_CTES = f"""
social_rows AS (SELECT src, dst FROM social_edges WHERE {ENDPOINTS_NOT_NULL}),
social_pairs AS (SELECT DISTINCT {CANONICAL_PAIR} FROM social_rows),
row_degrees AS (
    SELECT id, count(*) AS degree
    FROM (SELECT unnest([src, dst]) AS id FROM social_rows) GROUP BY id
),
edges AS (SELECT * FROM social_pairs WHERE src < dst),
arcs AS (SELECT src AS id, dst AS neighbor FROM edges UNION ALL SELECT dst, src FROM edges)"""

SUITE_CTES = f"""
graphs AS (SELECT DISTINCT graph_name FROM suite_edges),
suite_rows AS (SELECT * FROM suite_edges WHERE {ENDPOINTS_NOT_NULL}),
row_degrees AS (
    SELECT graph_name, id, count(*) AS degree
    FROM (SELECT graph_name, unnest([src, dst]) AS id FROM suite_rows) GROUP BY ALL
),
edges AS (SELECT DISTINCT graph_name, {CANONICAL_PAIR} FROM suite_rows WHERE src <> dst),
arcs AS (
    SELECT graph_name, src AS id, dst AS neighbor FROM edges
    UNION ALL SELECT graph_name, dst, src FROM edges
)"""

CLAIMS_CTES = f"""{SOCIAL_CTES},
claims AS (
    SELECT claim, count(*) AS size, row_number() OVER (ORDER BY count(*) DESC, claim) AS standing
    FROM claimed_pairs GROUP BY claim
),
claim_rows AS (SELECT claim, {CANONICAL_PAIR} FROM claimed_pairs WHERE {ENDPOINTS_NOT_NULL}),
claim_ends AS (SELECT claim, unnest([src, dst]) AS id FROM claim_rows),
claim_edges AS (SELECT DISTINCT * FROM claim_rows SEMI JOIN edges USING (src, dst)),
sound AS (
    SELECT claim, src, dst FROM (
        SELECT *, count(*) OVER (PARTITION BY claim, id) AS uses
        FROM (SELECT *, unnest([src, dst]) AS id FROM claim_edges)
    ) GROUP BY ALL HAVING max(uses) = 1
),
sound_mates AS (
    SELECT claim, src AS id, dst AS mate FROM sound UNION ALL SELECT claim, dst, src FROM sound
),
fault_counts AS (
    SELECT claim, size,
        (SELECT count(*) FROM claim_rows r WHERE r.claim = c.claim) AS pair_rows,
        (SELECT count(*) FROM (SELECT * FROM claim_rows GROUP BY ALL HAVING count(*) > 1) r
         WHERE r.claim = c.claim) AS duplicate_pairs,
        (SELECT count(DISTINCT (src, dst)) FROM claim_rows r ANTI JOIN social_pairs USING (src, dst)
         WHERE r.claim = c.claim) AS foreign_pairs,
        (SELECT count(*) FROM (SELECT * FROM claim_ends GROUP BY ALL HAVING count(*) > 1) r
         WHERE r.claim = c.claim) AS shared_vertices
    FROM claims c
)"""

CHANGES_CTES = f"""
counted AS (
    SELECT DISTINCT event_id, event_ts, arrived_ts, kind, {CANONICAL_PAIR} FROM edge_changes
    WHERE kind IN ('add', 'remove') AND event_ts IS NOT NULL AND src <> dst
),
decided AS (
    SELECT src, dst, kind = 'add' AS present, event_id AS last_event_id,
           count(*) OVER (PARTITION BY src, dst) AS changes
    FROM counted
    QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY event_ts DESC, event_id DESC) = 1
)"""

CHANGED_GRAPH_CTES = f"""{SOCIAL_CTES}, {CHANGES_CTES},
current_edges AS (
    SELECT src, dst, last_event_id FROM edges FULL JOIN decided USING (src, dst)
    WHERE present IS NOT FALSE
)"""


def parsed_lines_sql(table: str, allow_extra_fields: bool = False) -> str:
    """Build a subquery that parses each line into ``status``, ``src`` and ``dst``."""
    return rf"""(
    SELECT * REPLACE (if(status = 'edge', src, NULL) AS src, if(status = 'edge', dst, NULL) AS dst)
    FROM (
        SELECT *, regexp_replace(raw_line, '\r$', '') AS line, string_split(line, ',') AS fields,
            try_cast(fields[1] AS BIGINT) AS src, try_cast(fields[2] AS BIGINT) AS dst,
            CASE WHEN line = '' THEN 'empty'
                 WHEN len(fields) {"<" if allow_extra_fields else "<>"} 2 THEN 'field_count'
                 WHEN NOT regexp_full_match(fields[1], '[+-]?[0-9]+')
                   OR NOT regexp_full_match(fields[2], '[+-]?[0-9]+') THEN 'not_integer'
                 WHEN src IS NULL OR dst IS NULL THEN 'out_of_range'
                 ELSE 'edge' END AS status
        FROM {table}))"""


def random_priority_sql(seed: str, round_no: str) -> str:
    return f"('0x' || substr(md5(concat_ws(':', {seed}, {round_no}, src, dst)), 1, 15))::BIGINT"


def proposal_rounds_cte(
    name: str, edges_sql: str, order_by: str, max_rounds: int = 1_000_000
) -> str:
    """Build a recursive CTE ``name`` of the edges matched (``won``) or remaining in round ``r``.

    ``edges_sql`` selects a graph key ``g``, ``src``, ``dst`` and a pass-through ``tag`` column.
    Each round matches the edges that rank first by ``order_by`` at both endpoints.
    """
    return f"""
{name} AS (
    SELECT *, 0 AS r, false AS won FROM ({edges_sql}) AS given (g, src, dst, tag)
    UNION ALL (
        WITH ranked AS MATERIALIZED (
            SELECT *, row_number() OVER (ORDER BY {order_by}) AS k
            FROM {name} WHERE NOT won AND r < {max_rounds}
        ),
        best AS (
            SELECT g, id, min(k) AS k FROM (SELECT g, unnest([src, dst]) AS id, k FROM ranked)
            GROUP BY ALL
        ),
        gone AS (SELECT * FROM best QUALIFY count(*) OVER (PARTITION BY k) = 2)
        SELECT e.g, src, dst, tag, r + 1, a.k IS NOT NULL
        FROM ranked e
        LEFT JOIN gone a ON a.g = e.g AND a.id = src LEFT JOIN gone b ON b.g = e.g AND b.id = dst
        WHERE coalesce(a.k, b.k, e.k) = e.k
    )
)"""


def luby_rounds_cte(edges_sql: str, seed: str = "42", max_rounds: int = 50) -> str:
    """Build the ``luby`` CTE using ``proposal_rounds_cte``, highest random priority first.

    Priorities are regenerated each round and are reproducible across engines.
    """
    order_by = f"{random_priority_sql(seed, 'r + 1')} DESC, src DESC, dst DESC"
    return proposal_rounds_cte("luby", edges_sql, order_by, max_rounds)


def connected_components_cte(edges_sql: str) -> str:
    """Build a recursive CTE ``reach`` whose ``label`` is the smallest id reachable from ``node``.

    ``edges_sql`` selects a graph key ``g``, ``node`` and ``neighbor``, in both directions.
    """
    return f"""
links AS MATERIALIZED (SELECT * FROM ({edges_sql}) AS given (g, node, neighbor)),
reach (g, node, label) USING KEY (g, node) AS (
    SELECT DISTINCT g, node, node FROM links
    UNION ALL (
        SELECT l.g, l.neighbor, min(fresh.label)
        FROM reach fresh JOIN links l USING (g, node)
        JOIN recurring.reach held ON held.g = l.g AND held.node = l.neighbor
        WHERE fresh.label < held.label GROUP BY ALL
    )
)"""
