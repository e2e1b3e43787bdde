"""Score, compare and repair claimed matchings of a single graph.

A claim is a named, unvalidated list of pairs, stored as ``claim, src, dst`` rows. Its *valid* pairs
(``Claims.sound``) are the distinct pairs that are graph edges and share no vertex with another
such pair.

To evaluate every claim against every edge, each vertex gets a bitmask of the claims that cover it.
A single pass over the edges then handles a page of 64 claims.
"""

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit, when

from edgemate.operators.components import find_components
from edgemate.operators.edges import (
    canonical_edges,
    drop_null_endpoints,
    explode_endpoints,
    simple_edges,
)
from edgemate.operators.graph import Graph
from edgemate.operators.greedy import greedy_matching
from edgemate.operators.proposals import mutual_pairs
from edgemate.operators.verify import verify_matching
from edgemate.plans.blocks import number_rows
from edgemate.plans.joins import join_vertices, lookup, union_all
from edgemate.plans.members import filter_vertices
from edgemate.plans.scratch import SizedFrame, MaterializedFrame, materialize

CLAIM_KEYS = ("claim",)
_MASK_BITS = 64


def filter_valid_pairs(
    edges: DataFrame, pairs: DataFrame, keys: tuple[str, ...] = ()
) -> DataFrame:
    """Return each list's valid pairs, with ``src < dst``, given the ``edges`` of a simple graph."""
    in_graph = simple_edges(pairs, keys).join(edges, ["src", "dst"], "semi")
    unique_endpoints = (
        explode_endpoints(in_graph, *keys)
        .groupBy(*keys, "id")
        .agg(expr("count(*) AS uses"), expr("min(neighbor) AS neighbor"))
        .filter("uses = 1")
    )
    return mutual_pairs(unique_endpoints, keys)


@dataclass(frozen=True)
class Claims:
    """A set of claimed matchings and the graph they refer to."""

    rows: DataFrame
    graph: Graph

    @cached_property
    def names(self) -> SizedFrame:
        """Lookup table from ``claim`` to its zero-based ``claim_no``, assigned in name order."""
        return number_rows(
            self.rows.select("claim").distinct(), CLAIM_KEYS, "claim_no", start=0
        )

    @cached_property
    def sound(self) -> MaterializedFrame:
        """The valid pairs of all claims."""
        return materialize(
            filter_valid_pairs(self.graph.edges.df, self.rows, CLAIM_KEYS)
        )

    def largest(self, count: int) -> list[str]:
        """Return the names of the top ``count`` claims by row count, breaking ties by name."""
        sizes = self.rows.groupBy("claim").count()
        return [row.claim for row in sizes.orderBy(desc("count"), "claim").take(count)]

    def only(self, names: list[str]) -> "Claims":
        return Claims(self.rows.filter(col("claim").isin(names)), self.graph)

    def stored_matching(self) -> SizedFrame:
        """Return the valid pairs of the largest claim, for use as an initial matching."""
        valid_pairs = self.only(self.largest(1)).sound
        return SizedFrame(valid_pairs.df.drop("claim"), valid_pairs.rows)

    def for_each_claim(self, df: DataFrame) -> DataFrame:
        """Replicate each row of ``df`` once per ``claim``, like a cross join with the claim names."""
        claim_numbers = expr(f"explode(sequence(0L, {self.names.rows - 1}L))")
        return self._named(df.withColumn("claim_no", claim_numbers))

    def _named(self, df: DataFrame) -> DataFrame:
        return lookup(df, self.names, ["claim_no"]).drop("claim_no")

    def _numbered(self, df: DataFrame) -> DataFrame:
        return lookup(df, self.names, CLAIM_KEYS).drop("claim")

    def _as_masks(self, pairs: DataFrame) -> DataFrame:
        """Encode each ``claim`` as a ``page`` of 64 claims and a single-bit ``mask`` within it."""
        page_expr = f"claim_no DIV {_MASK_BITS}"
        bit_expr = f"int(claim_no % {_MASK_BITS})"
        mask_expr = f"shiftleft(1L, {bit_expr}) AS mask"
        return self._numbered(pairs).selectExpr(
            f"{page_expr} AS page", "src", "dst", mask_expr
        )

    @cached_property
    def sound_masks(self) -> MaterializedFrame:
        """One row per valid pair and ``page``, with a ``mask`` of the claims it is valid in."""
        claimed_pairs = self._as_masks(canonical_edges(self.rows, CLAIM_KEYS))
        in_graph = (
            claimed_pairs.unionByName(self._paged_edges().withColumn("mask", lit(0)))
            .groupBy("src", "dst", "page")
            .agg(expr("bit_or(mask) AS mask"), expr("bool_or(mask = 0) AS is_edge"))
            .filter("is_edge AND mask <> 0")
        )
        with materialize(in_graph.drop("is_edge")) as pairs, self._disputes(
            pairs.df
        ) as conflicts:
            joined = join_vertices(pairs.df, conflicts, ["page"], "left")
            mask_expr = (
                "mask & ~(coalesce(src_mask, 0) | coalesce(dst_mask, 0)) AS mask"
            )
            return materialize(
                joined.selectExpr("page", "src", "dst", mask_expr).filter("mask <> 0")
            )

    def _disputes(self, masked_pairs: DataFrame) -> MaterializedFrame:
        """Return a ``mask`` per ``page`` and ``id`` of the claims with multiple pairs at that vertex."""
        endpoints = explode_endpoints(masked_pairs, "page", "mask")
        has_conflict = expr("sum(bit_count(mask)) > bit_count(bit_or(mask)) AS twice")
        with materialize(
            endpoints.groupBy("page", "id")
            .agg(has_conflict)
            .filter("twice")
            .drop("twice")
        ) as conflicts:
            conflicting_endpoints = filter_vertices(
                endpoints, conflicts, ["page"], "semi", ["id"]
            )
            usage_counts = (
                self._claims_in(conflicting_endpoints, "mask")
                .groupBy("page", "id", "bit")
                .count()
            )
            mask_expr = expr("bit_or(shiftleft(1L, bit)) AS mask")
            return materialize(
                usage_counts.filter("count > 1").groupBy("page", "id").agg(mask_expr)
            )

    def _masked_edges(self, masked_pairs: DataFrame) -> DataFrame:
        """Return one row per edge and ``page``, with masks of the claims covering each endpoint."""
        endpoints = explode_endpoints(masked_pairs, "page", "mask")
        vertex_masks = materialize(
            endpoints.groupBy("page", "id").agg(expr("bit_or(mask) AS mask"))
        )
        joined = join_vertices(self._paged_edges(), vertex_masks, ["page"], "left")
        return joined.fillna(0, ["src_mask", "dst_mask"])

    def _paged_edges(self) -> DataFrame:
        last_page = max(math.ceil(self.names.rows / _MASK_BITS) - 1, 0)
        return self.graph.edges.df.selectExpr(
            "*", f"explode(sequence(0L, {last_page}L)) AS page"
        )

    def _claims_in(self, df: DataFrame, mask_expr: str) -> DataFrame:
        """Explode the SQL expression ``mask_expr`` into one row per set bit, with its ``claim_no``."""
        last_bit = max(min(self.names.rows, _MASK_BITS) - 1, 0)
        return (
            df.selectExpr("*", f"explode(sequence(0, {last_bit})) AS bit")
            .filter(f"bit_get({mask_expr}, bit) = 1")
            .withColumn("claim_no", expr(f"page * {_MASK_BITS} + bit"))
        )

    def edges_free_of(self, pairs: DataFrame) -> DataFrame:
        """Return, for each claim, the edges with neither endpoint covered by its ``pairs``."""
        uncovered = self._claims_in(
            self._masked_edges(self._as_masks(pairs)), "~(src_mask | dst_mask)"
        )
        return self._named(uncovered).select("claim", "src", "dst")

    def free_neighbors(self) -> DataFrame:
        """Return each claim's valid pairs that have unmatched neighbors at both endpoints.

        ``src_free`` and ``dst_free`` count those neighbors. ``same`` is true when both endpoints
        have exactly one and it is the same vertex. A page's counts are packed into a single row
        to avoid shuffling one row per claim.
        """
        bits = range(max(min(self.names.rows, _MASK_BITS), 1))
        endpoints = self._masked_edges(self.sound_masks.df).selectExpr(
            "page",
            "stack(2, src, dst, src_mask & ~dst_mask, dst, src, dst_mask & ~src_mask)"
            " AS (id, neighbor, mask)",
        )
        agg_exprs = ["bit_or(mask) AS any"]
        agg_exprs += [
            f"count_if(bit_get(mask, {bit}) = 1) AS free{bit}" for bit in bits
        ]
        agg_exprs += [
            f"bit_or(neighbor * bit_get(mask, {bit})) AS only{bit}" for bit in bits
        ]
        counts = (
            endpoints.filter("mask <> 0")
            .groupBy("page", "id")
            .agg(*map(expr, agg_exprs))
        )
        # If a claim's bit is set in ``lone``, its value is the only unmatched neighbor's id, not a count.
        single_neighbor_mask = " | ".join(
            f"shiftleft(bigint(free{bit} = 1), {bit})" for bit in bits
        )
        values_sql = ", ".join(
            f"if(free{bit} = 1, only{bit}, free{bit})" for bit in bits
        )
        packed_exprs = (
            "any",
            f"{single_neighbor_mask} AS lone",
            f"array({values_sql}) AS values",
        )
        neighbor_stats = materialize(counts.selectExpr("page", "id", *packed_exprs))
        pairs = join_vertices(self.sound_masks.df, neighbor_stats, ["page"])
        return self._named(
            self._claims_in(pairs, "mask & src_any & dst_any")
        ).selectExpr(
            *("claim", "src", "dst"),
            "if(bit_get(src_lone, bit) = 1, 1, src_values[bit]) AS src_free",
            "if(bit_get(dst_lone, bit) = 1, 1, dst_values[bit]) AS dst_free",
            "bit_get(src_lone & dst_lone, bit) = 1 AND src_values[bit] = dst_values[bit] AS same",
        )

    def overlaps(self) -> DataFrame:
        """Count the ``shared`` valid pairs and ``common`` vertices for all claim numbers ``a <= b``.

        Pairs and vertices are first aggregated by the set of claims containing them, so only those
        few distinct sets are exploded.
        """
        numbered_pairs = self._numbered(self.sound.df)
        pairs_and_vertices = numbered_pairs.selectExpr(
            "claim_no", "stack(3, src, dst, src, NULL, dst, NULL) AS (id, mate)"
        )
        claim_sets = (
            pairs_and_vertices.groupBy("id", "mate")
            .agg(expr("sort_array(collect_list(claim_no)) AS holders"))
            .groupBy("holders")
            .agg(
                expr("count(mate) AS shared"), expr("count_if(mate IS NULL) AS common")
            )
        )
        overlap_counts = claim_sets.selectExpr(
            "*", "posexplode(holders) AS (at, a)"
        ).selectExpr(
            "a",
            "explode(slice(holders, at + 1, size(holders))) AS b",
            "shared",
            "common",
        )
        zero_counts = self.names.df.selectExpr(
            "claim_no AS a",
            f"explode(sequence(claim_no, {self.names.rows - 1})) AS b",
            "0L AS shared",
            "0L AS common",
        )
        agg_exprs = (
            expr(f"sum({column}) AS {column}") for column in ("shared", "common")
        )
        return (
            union_all([overlap_counts, zero_counts]).groupBy("a", "b").agg(*agg_exprs)
        )


def uncovered_edges(claims: Claims) -> DataFrame:
    """Return the edges that could be added to each claim. A valid claim with none is maximal."""
    return claims.edges_free_of(drop_null_endpoints(claims.rows))


def claim_leaderboard(claims: Claims) -> DataFrame:
    """Return each claim's ``size`` and validity, and rank the valid claims by size.

    Valid claims get a ``place`` (shared on ties), ``share_of_best`` and an ``addable_edges`` count.
    """
    validation = materialize(
        verify_matching(claims.graph.edges.df, claims.rows, CLAIM_KEYS)
    )
    results = validation.df
    passed = SizedFrame(validation.df.filter("valid"), validation.rows)
    valid_claims = Claims(lookup(claims.rows, passed, CLAIM_KEYS, "semi"), claims.graph)
    # N rows yield at most sqrt(2N) distinct sizes, so a single-partition window is safe here.
    size_window = "OVER (ORDER BY size DESC)"
    rankings = (
        results.filter("valid")
        .groupBy("valid", "size")
        .agg(expr("count(*) AS tied"))
        .selectExpr(
            "valid",
            "size",
            f"int(1 + sum(tied) {size_window} - tied) AS place",
            f"size / max(size) {size_window} AS share_of_best",
        )
    )
    addable_counts = (
        uncovered_edges(valid_claims).groupBy("claim").agg(expr("count(*) AS addable"))
    )
    return (
        results.join(rankings, ["valid", "size"], "left")
        .join(addable_counts, "claim", "left")
        .selectExpr(
            "claim",
            "size",
            "valid",
            "place",
            "share_of_best",
            "if(valid, coalesce(addable, 0), NULL) AS addable_edges",
        )
    )


def coverage(claims: Claims, band_expr: str) -> DataFrame:
    """Count total and matched vertices per claim and ``band_expr``, a SQL expression on ``degree``."""
    degrees = claims.graph.degrees
    bands = SizedFrame(
        degrees.df.selectExpr("id", f"{band_expr} AS band"), degrees.rows
    )
    band_sizes = claims.for_each_claim(
        bands.df.groupBy("band").agg(expr("count(*) AS vertices"))
    )
    covered = lookup(explode_endpoints(claims.sound.df, "claim"), bands, ["id"])
    matched_counts = covered.groupBy("claim", "band").agg(expr("count(*) AS matched"))
    return band_sizes.join(matched_counts, ["claim", "band"], "left").fillna(0)


def coverage_by_degree(claims: Claims) -> DataFrame:
    """Return the fraction of vertices each claim covers, per power-of-two ``degree_band``."""
    return coverage(claims, "shiftleft(1L, length(bin(degree)) - 1)").selectExpr(
        "claim",
        "band AS degree_band",
        "vertices",
        "matched",
        "matched / vertices AS matched_share",
    )


def matching_diff(claims: Claims) -> DataFrame:
    """Compare claims pairwise: count shared and exclusive valid pairs, and vertices whose mate differs."""
    overlaps = materialize(claims.overlaps()).df
    self_overlaps = overlaps.filter("a = b").selectExpr(
        "a AS claim_no", "shared AS size"
    )
    sizes = self_overlaps.join(claims.names.df, "claim_no").withColumnRenamed(
        "claim_no", "id"
    )
    joined = join_vertices(
        overlaps.filter("a < b"), SizedFrame(sizes, claims.names.rows), ends=["a", "b"]
    )
    return joined.selectExpr(
        "a_claim AS claim_a",
        "b_claim AS claim_b",
        "shared",
        "a_size - shared AS only_a",
        "b_size - shared AS only_b",
        "common - 2 * shared AS changed_vertices",
    )


def augmentable_pairs(claims: Claims) -> DataFrame:
    """Return the valid pairs on a length-3 augmenting path, with their unmatched neighbor counts."""
    return claims.free_neighbors().filter("NOT same").drop("same")


def repair_matching(claims: Claims) -> DataFrame:
    """Extend each claim's valid pairs to a maximal matching.

    Returns one row per claim and vertex, with its ``kept_mate`` and its ``mate`` after the repair.
    """
    residual_graph = Graph.from_simple(
        materialize(claims.edges_free_of(claims.sound.df)), CLAIM_KEYS
    )
    residual_matching = greedy_matching(residual_graph)
    added_pairs = residual_matching.pairs.selectExpr(
        "claim", "src", "dst", "false AS kept"
    )
    pairs = claims.sound.df.withColumn("kept", lit(True)).unionByName(added_pairs)
    endpoints = explode_endpoints(pairs, *CLAIM_KEYS, "kept", other="mate")
    matched = SizedFrame(endpoints, 2 * (claims.sound.rows + residual_matching.size))
    all_vertices = claims.for_each_claim(claims.graph.vertices)
    unmatched = filter_vertices(all_vertices, matched, CLAIM_KEYS, "anti", ["id"])
    mates = union_all([matched.df, unmatched], fill_missing=True)
    return mates.selectExpr("claim", "id", "if(kept, mate, NULL) AS kept_mate", "mate")


def combine_best_matchings(claims: Claims) -> DataFrame:
    """Merge the valid pairs of the two largest claims into a matching no smaller than either.

    Their union consists of paths and cycles. Each of these components keeps the pairs of the
    ``claim`` that contributes more pairs to it. Ties go to the larger claim.
    """
    top_claims = claims.largest(2)
    valid_pairs = claims.only(top_claims).sound
    component_members = find_components(
        SizedFrame(valid_pairs.df.drop("claim"), valid_pairs.rows)
    ).members
    weight = when(col("claim").isin(top_claims[:1]), 1).otherwise(-1)
    labeled_pairs = join_vertices(
        valid_pairs.df.withColumn("weight", weight), component_members, ends=["src"]
    )
    winners = materialize(
        labeled_pairs.groupBy("src_root").agg(expr("sum(weight) >= 0 AS first_leads"))
    )
    selected_pairs = lookup(labeled_pairs, winners, ["src_root"]).filter(
        "first_leads = (weight > 0)"
    )
    return selected_pairs.select("src", "dst", "claim")
