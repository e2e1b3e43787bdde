"""Jobs that validate, compare and improve claimed matchings (claims) of the social graph."""

from pyspark.sql import DataFrame, SparkSession

from edgemate.operators import augment, changes, claims, edges, verify
from edgemate.operators.claims import CLAIM_KEYS
from edgemate.operators.graph import contract_pairs
from edgemate.queries.common import (
    CLAIMS_CTES,
    connected_components_cte,
    load_social_claims,
)
from edgemate.sources.tables import read_table


def _read_edges_and_pairs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "social_edges"), read_table(
        spark, data_dir, "claimed_pairs"
    )


def matched_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a lookup table from each matched vertex to its mate, per claim."""
    return edges.matched_vertices(
        read_table(spark, data_dir, "claimed_pairs"), CLAIM_KEYS
    )


MATCHED_VERTICES_SQL = f"""
WITH {CLAIMS_CTES}
SELECT claim, src AS id, dst AS mate FROM claim_rows UNION SELECT claim, dst, src FROM claim_rows"""


def merge_matchings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all claims by pair, counting total occurrences and distinct claims."""
    merged_df = edges.aggregate_pair_lists(
        read_table(spark, data_dir, "claimed_pairs"), "claim"
    )
    return merged_df.withColumnRenamed("lists", "claims")


MERGE_MATCHINGS_SQL = f"""
WITH {CLAIMS_CTES}
SELECT src, dst, count(*) AS copies, count(DISTINCT claim) AS claims FROM claim_rows GROUP BY ALL"""


def common_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs in each claim that also exist in the graph."""
    edges_df, pairs_df = _read_edges_and_pairs(spark, data_dir)
    return edges.common_edges(pairs_df, edges_df, CLAIM_KEYS)


COMMON_EDGES_SQL = f"""
WITH {CLAIMS_CTES} SELECT DISTINCT * FROM claim_rows SEMI JOIN social_pairs USING (src, dst)"""


def duplicate_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs that are duplicated within a claim."""
    return verify.duplicate_edges(
        read_table(spark, data_dir, "claimed_pairs"), CLAIM_KEYS
    )


DUPLICATE_EDGES_SQL = f"""
WITH {CLAIMS_CTES} SELECT *, count(*) AS copies FROM claim_rows GROUP BY ALL HAVING copies > 1"""


def foreign_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claimed pairs that do not exist in the graph."""
    return verify.foreign_edges(*_read_edges_and_pairs(spark, data_dir), CLAIM_KEYS)


FOREIGN_EDGES_SQL = f"""
WITH {CLAIMS_CTES} SELECT DISTINCT * FROM claim_rows ANTI JOIN social_pairs USING (src, dst)"""


def overmatched_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices that appear more than once within a claim."""
    return verify.overmatched_vertices(
        read_table(spark, data_dir, "claimed_pairs"), CLAIM_KEYS
    )


OVERMATCHED_VERTICES_SQL = f"""
WITH {CLAIMS_CTES} SELECT *, count(*) AS degree FROM claim_ends GROUP BY ALL HAVING degree > 1"""


def verify_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each claim, returning its size and the first failed check, if any."""
    return verify.verify_matching(*_read_edges_and_pairs(spark, data_dir), CLAIM_KEYS)


VERIFY_MATCHING_SQL = f"""
WITH {CLAIMS_CTES}
SELECT claim, reason = 'ok' AS valid, reason, size FROM (
    SELECT *, CASE WHEN size > pair_rows THEN 'missing_end'
                   WHEN duplicate_pairs > 0 THEN 'duplicate_edge'
                   WHEN foreign_pairs > 0 THEN 'not_in_graph'
                   WHEN shared_vertices > 0 THEN 'shared_vertex' ELSE 'ok' END AS reason
    FROM fault_counts
)"""


def uncovered_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check maximality by returning the edges that could still be added to each claim."""
    return claims.uncovered_edges(load_social_claims(spark, data_dir))


UNCOVERED_EDGES_SQL = f"""
WITH {CLAIMS_CTES}
SELECT * FROM (SELECT unnest((SELECT list(claim) FROM claims)) AS claim, src, dst FROM edges) e
ANTI JOIN claim_ends a ON a.claim = e.claim AND a.id = src
ANTI JOIN claim_ends b ON b.claim = e.claim AND b.id = dst"""


def matching_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each claim's size with the upper bound of half the graph's vertex count."""
    return verify.matching_quality(*_read_edges_and_pairs(spark, data_dir), CLAIM_KEYS)


MATCHING_QUALITY_SQL = f"""
WITH {CLAIMS_CTES}
SELECT claim, size, v // 2 AS upper_bound, size / nullif(v // 2, 0) AS ratio,
       2 * size = v AS perfect
FROM (
    SELECT claim, count(src) AS size, (SELECT count(*) FROM row_degrees) AS v
    FROM claims LEFT JOIN (SELECT DISTINCT * FROM claim_rows) USING (claim) GROUP BY claim
)"""


def claim_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all claims and rank the valid ones by size."""
    return claims.claim_leaderboard(load_social_claims(spark, data_dir))


CLAIM_LEADERBOARD_SQL = f"""
SELECT claim, size, valid,
       if(valid, rank() OVER (PARTITION BY valid ORDER BY size DESC), NULL)::INT AS place,
       if(valid, size / max(size) OVER (PARTITION BY valid), NULL) AS share_of_best,
       if(valid, coalesce(addable, 0), NULL) AS addable_edges
FROM ({VERIFY_MATCHING_SQL})
LEFT JOIN (SELECT claim, count(*) AS addable FROM ({UNCOVERED_EDGES_SQL}) GROUP BY claim)
USING (claim)"""


def coverage_by_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of vertices that each claim matches, per degree bucket."""
    return claims.coverage_by_degree(load_social_claims(spark, data_dir))


COVERAGE_BY_DEGREE_SQL = f"""
WITH {CLAIMS_CTES},
bands AS (SELECT id, 1::BIGINT << floor(log2(count(*)))::INT AS degree_band FROM arcs GROUP BY id)
SELECT claim, degree_band, count(*) AS vertices, count(mate) AS matched,
       count(mate) / count(*) AS matched_share
FROM (SELECT unnest((SELECT list(claim) FROM claims)) AS claim, * FROM bands)
LEFT JOIN sound_mates USING (claim, id) GROUP BY claim, degree_band"""


def matching_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare claims pairwise, counting shared pairs and vertices whose mate differs."""
    return claims.matching_diff(load_social_claims(spark, data_dir))


MATCHING_DIFF_SQL = f"""
WITH {CLAIMS_CTES},
sizes AS (
    SELECT claim, count(src) AS pairs FROM claims LEFT JOIN sound USING (claim) GROUP BY claim
),
met AS (
    SELECT a.claim AS one, b.claim AS other, count(*) FILTER (a.mate = b.mate) // 2 AS same,
           count(*) FILTER (a.mate <> b.mate) AS changed
    FROM sound_mates a JOIN sound_mates b USING (id) GROUP BY ALL
)
SELECT a.claim AS claim_a, b.claim AS claim_b, coalesce(same, 0) AS shared,
       a.pairs - shared AS only_a, b.pairs - shared AS only_b,
       coalesce(changed, 0) AS changed_vertices
FROM sizes a JOIN sizes b ON a.claim < b.claim LEFT JOIN met ON one = a.claim AND other = b.claim"""


def augmentable_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs in each claim that lie on an augmenting path of length 3."""
    return claims.augmentable_pairs(load_social_claims(spark, data_dir))


AUGMENTABLE_PAIRS_SQL = f"""
WITH {CLAIMS_CTES}
SELECT m.claim, least(m.id, m.mate) AS src, greatest(m.id, m.mate) AS dst,
       count(*) FILTER (m.id < m.mate) AS src_free, count(*) FILTER (m.id > m.mate) AS dst_free
FROM sound_mates m JOIN arcs USING (id)
ANTI JOIN sound_mates taken ON taken.claim = m.claim AND taken.id = neighbor
GROUP BY 1, 2, 3 HAVING src_free > 0 AND dst_free > 0 AND count(DISTINCT neighbor) > 1"""


def repair_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make each claim a valid, maximal matching, preserving its non-conflicting pairs."""
    return claims.repair_matching(load_social_claims(spark, data_dir))


def combine_best_matchings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the two largest claims into a matching at least as large as either."""
    return claims.combine_best_matchings(load_social_claims(spark, data_dir))


_TOP_TWO_CLAIMS_SQL = (
    "SELECT 0, id, mate FROM sound_mates JOIN claims USING (claim) WHERE standing <= 2"
)

COMBINE_BEST_MATCHINGS_SQL = f"""
WITH RECURSIVE {CLAIMS_CTES}, {connected_components_cte(_TOP_TWO_CLAIMS_SQL)}
SELECT src, dst, claim FROM sound JOIN claims USING (claim) JOIN reach ON node = src
WHERE standing <= 2 QUALIFY standing = if(avg(standing) OVER (PARTITION BY label) <= 1.5, 1, 2)"""


def contract_matched_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract each pair of the largest claim into one vertex and return the weighted graph."""
    social_claims = load_social_claims(spark, data_dir)
    return contract_pairs(social_claims.graph, social_claims.stored_matching())


CONTRACT_MATCHED_PAIRS_SQL = f"""
WITH {CLAIMS_CTES},
mates AS (SELECT id, mate FROM sound_mates JOIN claims USING (claim) WHERE standing = 1)
SELECT least(x, y) AS src, greatest(x, y) AS dst, count(*) AS weight FROM (
    SELECT least(src, a.mate) AS x, least(dst, b.mate) AS y
    FROM edges LEFT JOIN mates a ON a.id = src LEFT JOIN mates b ON b.id = dst
) WHERE x <> y GROUP BY ALL"""


def augment_short_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Augment the largest claim until no augmenting path of length 1 or 3 remains."""
    social_claims = load_social_claims(spark, data_dir)
    graph = social_claims.graph
    initial_matching = social_claims.stored_matching()
    initial_mates = graph.mates(initial_matching.df).withColumnRenamed(
        "mate", "start_mate"
    )
    return edges.with_mates(
        initial_mates, augment.augment_short_paths(graph, initial_matching).df
    )


def rematch_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the largest claim from the change feed, preserving pairs whose edge still exists."""
    social_claims = load_social_claims(spark, data_dir)
    changes_df = read_table(spark, data_dir, "edge_changes")
    return changes.rematch_after_changes(
        social_claims.graph, social_claims.stored_matching(), changes_df
    )
