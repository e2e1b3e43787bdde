"""Greedy matching: visit the edges in a fixed order and take each one whose ends are free.

The result is exactly that of a sequential scan, but no machine sees the whole list. The sorted
edges are cut into bounded blocks, and every vertex is owned by the first block that mentions it.
All blocks are scanned at once, each deciding the edges that depend on no earlier block. Matched
vertices leave, and the next pass scans the rest.

A pass settles the whole first block and every edge that comes first at both its ends. So the
passes are limited both by the number of blocks and by the order's longest chain of dependencies,
which is polylogarithmic for a random order (Blelloch, Fineman and Shun, 2012). Where a long chain
stalls the passes, the edges are settled slice by slice, so those that wait are not read again and
again. A large graph starts with the head of the order, whose pairs remove most edges unsorted.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import replace
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, least, lit, percentile_approx
from pyspark.sql.pandas.types import to_arrow_schema

from edgemate import settings
from edgemate.functions import kernels
from edgemate.functions.draws import DEFAULT_SEED, portable_random_sql
from edgemate.operators.edges import CANONICAL_EDGE_EXPRS, filter_rankable_edges
from edgemate.operators.graph import Graph, as_graph, drop_matched
from edgemate.operators.rounds import Matching
from edgemate.plans.blocks import get_initial_block_size, with_position
from edgemate.plans.concurrent import map_concurrently
from edgemate.plans.joins import HotKeyCache, join_vertices, lookup, union_all
from edgemate.plans.members import filter_vertices
from edgemate.plans.scratch import SizedFrame, MaterializedFrame, materialize

log = logging.getLogger(__name__)

# The head doubles each time, and is only cut off while it would fill a task.
_INITIAL_PREFIX_FRACTION = 1 / 8
# The same heads as shares of a graph's edge ends, counted from its lowest degree upward.
_PREFIX_BOUNDARIES = (0, 1 / 16, 3 / 16, 7 / 16)
_SAMPLE_ROWS = 10_000
# A pass has stalled if it leaves more than this share of its edges.
_STALL_THRESHOLD = 3 / 4
_MAX_SLICES = 32
# Blocks that have thinned out to this share are cut anew.
_SPARSE_FRACTION = 1 / 4
_MAX_POSITION = 2**63 - 1


def ordered_matching(
    edges: DataFrame | SizedFrame,
    order: Sequence[str],
    keys: Sequence[str] = (),
    *carried: str,
) -> Matching:
    """The ``keys``, ends and ``carried`` columns of the rows that a scan in ``order`` takes.

    ``order`` lists SQL expressions, and any ties that it leaves fall either way. Rows may repeat
    and have any direction; self-loops and rows with a null end are never taken. The scan counts as
    one of ``rounds``, or none without edges, however many passes the task limit makes of it.
    """
    if isinstance(edges, SizedFrame):
        live = SizedFrame(edges.df.where("src <> dst"), edges.rows)
    else:
        live = materialize(edges.where("src <> dst"))
    columns = [*keys, "src", "dst", *carried]
    limit = settings.task_rows(live.df.sparkSession)
    nothing = live.df.limit(0).select(*columns)
    taken, head_share = [], _INITIAL_PREFIX_FRACTION
    on_disk = isinstance(edges, MaterializedFrame)
    while head_share < 1 and head_share * live.rows >= limit:
        with (
            live
            if on_disk or isinstance(live, MaterializedFrame)
            else materialize(live.df)
        ) as whole:
            found = _sort_and_match(
                _filter_lowest_fraction(whole, order[0], head_share),
                order,
                keys,
                columns,
            )
            live = materialize(_drop_adjacent_edges(whole.df, found, keys))
        taken, head_share = taken + found, 2 * head_share
    with live:
        taken += _sort_and_match(live.df, order, keys, columns) if live.rows else []
    return _as_matching(taken, nothing)


def _as_matching(taken: list[MaterializedFrame], nothing: DataFrame) -> Matching:
    pairs = union_all([nothing, *(part.df for part in taken)])
    size = sum(p.rows for p in taken)
    return Matching(pairs, size, min(size, 1), SizedFrame(nothing, 0), tuple(taken))


def _sort_and_match(
    rows: DataFrame, order: Sequence[str], keys: Sequence[str], columns: Sequence[str]
) -> list[MaterializedFrame]:
    in_order = materialize(
        with_position(rows, [*keys, *order]).select(*columns, "position")
    )
    return _match_remaining_edges(in_order, keys, get_initial_block_size(in_order))


def _match_low_degree_first(
    edges: SizedFrame,
    degrees: SizedFrame,
    ties: Sequence[str],
    keys: Sequence[str],
    *carried: str,
) -> Matching:
    """``ordered_matching`` by ``priority``, the smaller degree of the ends, and then by ``ties``.

    The head of that order is the edges of each graph's lowest vertices. So it can be cut off before
    any degree is looked up, and the edges that its pairs remove are never shuffled.
    """
    columns = [*keys, "src", "dst", *carried]
    limit = settings.task_rows(edges.df.sparkSession)
    order = ["priority", *ties]
    taken = []
    live = edges
    hubs = HotKeyCache(sampled=edges.df)

    def ranked(rows: DataFrame) -> DataFrame:
        counted = join_vertices(rows, degrees, keys, hubs=hubs)
        return counted.withColumn("priority", least("src_degree", "dst_degree"))

    if _INITIAL_PREFIX_FRACTION * live.rows >= limit:
        with _compute_endpoint_degree_cdf(degrees, keys) as shares:
            placed = lookup(degrees.df, shares, [*keys, "degree"])
            for low, high in pairwise(_PREFIX_BOUNDARIES):
                if 2 * (high - low) * live.rows < limit:
                    break
                band = SizedFrame(
                    placed.where(f"below >= {low} AND below < {high}"), degrees.rows
                )
                ends = live.df.selectExpr(
                    "*", "stack(2, src, true, dst, false) AS (id, at_src)"
                )
                touching = filter_vertices(ends, band, keys, "semi", ["id"]).drop("id")
                head = ranked(touching).where("at_src = (src_degree <= dst_degree)")
                if found := _sort_and_match(head, order, keys, columns):
                    with live:
                        taken, live = taken + found, materialize(
                            _drop_adjacent_edges(live.df, found, keys)
                        )
    with live:
        rest = ranked(live.df)
        taken += _sort_and_match(rest, order, keys, columns) if live.rows else []
    return _as_matching(taken, rest.limit(0).select(*columns))


def _compute_endpoint_degree_cdf(
    degrees: SizedFrame, keys: Sequence[str]
) -> MaterializedFrame:
    """Per graph and ``degree``, the share of edge ends at vertices ``below`` that degree.

    N edges make at most 2 sqrt(N) different degrees, so one task can add up those of a graph.
    """
    graph = f"PARTITION BY {', '.join(keys) or 'NULL'}"
    below = (
        f"(sum(ends) OVER ({graph} ORDER BY degree) - ends) / sum(ends) OVER ({graph})"
    )
    counts = degrees.df.groupBy(*keys, "degree").agg(expr("sum(degree) AS ends"))
    return materialize(counts.selectExpr(*keys, "degree", f"{below} AS below"))


def _drop_adjacent_edges(
    edges: DataFrame, taken: list[MaterializedFrame], keys: Sequence[str]
) -> DataFrame:
    """The edges that touch none of the ``taken`` ones."""
    if not taken:
        return edges
    pairs = SizedFrame(
        union_all([part.df for part in taken]), sum(part.rows for part in taken)
    )
    return drop_matched(edges, pairs, keys)


def _match_remaining_edges(
    live: MaterializedFrame, keys: Sequence[str], block_rows: int
) -> list[MaterializedFrame]:
    """The edges taken from ``live``, which has its ``position`` in the order and is used up."""
    limit = settings.task_rows(live.df.sparkSession)
    taken = []
    cut_rows = live.rows
    while live.rows > block_rows:
        with live as scanned:
            taken.append(materialize(_scan_blocks(live.df, keys, block_rows)))
            live, block_rows = (
                materialize(_drop_adjacent_edges(live.df, taken[-1:], keys)),
                limit,
            )
        log.info("a pass took %d edges and left %d", taken[-1].rows, live.rows)
        if live.rows > max(limit, _STALL_THRESHOLD * scanned.rows):
            return taken + _match_in_slices(live, keys, limit)
        if limit < live.rows < _SPARSE_FRACTION * cut_rows:
            with live:
                live, cut_rows = (
                    materialize(with_position(live.df, ["position"])),
                    live.rows,
                )
    with live:
        return (
            [*taken, materialize(_scan_blocks(live.df, keys, _MAX_POSITION))]
            if live.rows
            else taken
        )


def _match_in_slices(
    live: MaterializedFrame, keys: Sequence[str], limit: int
) -> list[MaterializedFrame]:
    """Slices wait for each other only within a graph, so large graphs are settled side by side."""
    borders = {-1, _MAX_POSITION}
    with live:
        if keys:
            spans = (
                "min(position) - 1 AS low",
                "max(position) AS high",
                "count(*) AS size",
            )
            large = live.df.groupBy(*keys).agg(
                expr(f"struct({', '.join(spans)}) AS _span")
            )
            for low, high, _ in (
                large.select("_span.*").where(f"size > {limit}").collect()
            ):
                borders |= {low, high}

        def settle(span: tuple[int, int]) -> list[MaterializedFrame]:
            rows = _between(live.df, *span)
            return _match_sequentially(
                SizedFrame(rows, rows.count() if keys else live.rows), keys, limit
            )

        found = map_concurrently(
            live.df.sparkSession, settle, pairwise(sorted(borders))
        )
    return [part for parts in found for part in parts]


def _match_sequentially(
    live: SizedFrame, keys: Sequence[str], limit: int
) -> list[MaterializedFrame]:
    count = min(_MAX_SLICES, math.ceil(live.rows / limit))
    taken = []
    shares = [part / count for part in range(1, count)]
    cuts = (
        live.df.agg(percentile_approx("position", shares)).first()[0] if shares else []
    )
    for span in pairwise([-1, *cuts, _MAX_POSITION] if count else []):
        taken += _match_remaining_edges(
            materialize(_drop_adjacent_edges(_between(live.df, *span), taken, keys)),
            keys,
            limit,
        )
    return taken


def _between(edges: DataFrame, low: int, high: int) -> DataFrame:
    return edges.where(f"position > {low} AND position <= {high}")


def _filter_lowest_fraction(edges: SizedFrame, leading: str, share: float) -> DataFrame:
    """About the lowest ``share`` of the rows by ``leading``. Any cut gives the same matching."""
    sample = edges.df.sample(min(1.0, _SAMPLE_ROWS / edges.rows), seed=0)
    lowest = sample.selectExpr(f"{leading} AS cut").orderBy("cut")
    cut = (
        lowest.limit(math.ceil(share * min(_SAMPLE_ROWS, edges.rows)))
        .agg(F.max("cut"))
        .scalar()
    )
    return edges.df.where(coalesce(expr(leading) <= cut, lit(True)))


def _scan_blocks(edges: DataFrame, keys: Sequence[str], block_rows: int) -> DataFrame:
    blocks = edges.withColumn("block", expr(f"position DIV {block_rows}"))
    owners = (
        blocks.selectExpr(*keys, "block", "explode(array(src, dst)) AS id")
        .groupBy(*keys, "id")
        .agg(expr("min(block) AS owner"))
    )
    # Timestamps arrive in the session's time zone but must be returned in UTC.
    declared = to_arrow_schema(blocks.schema)

    def scan(block, owned):
        return kernels.greedy_match_block(block.sort_by("position"), owned, keys).cast(
            declared
        )

    grouped = blocks.groupBy("block").cogroup(
        owners.toDF(*owners.columns).groupBy("owner")
    )
    return grouped.applyInArrow(scan, blocks.schema).drop("block", "position")


def priority_matching(
    edges: DataFrame, priority: str = "priority", keys: Sequence[str] = ()
) -> Matching:
    """Greedy matching by ascending (priority, src, dst); a pair counts with its lowest priority."""
    pairs = (
        filter_rankable_edges(edges, priority)
        .selectExpr(*keys, *CANONICAL_EDGE_EXPRS, priority)
        .groupBy(*keys, "src", "dst")
        .agg(expr(f"min({priority}) AS {priority}"))
    )
    return ordered_matching(pairs, [priority, "src", "dst"], keys, priority)


def greedy_matching(
    edges: DataFrame | Graph, seed: int = DEFAULT_SEED, keep_orientation: bool = False
) -> Matching:
    """Low-degree-first matching, which serves the vertices with few choices before they lose them.

    An edge's ``priority`` is the smaller degree of its ends, counted once over the input rows, and
    a portable draw breaks ties. Pairs have ``src < dst`` unless ``keep_orientation`` asks for a
    direction that the input has.
    """
    graph = as_graph(edges)
    candidates = SizedFrame(
        graph.pairs.df.where("src < dst").drop("copies"), graph.edge_count
    )
    ties = [portable_random_sql(seed, 0), "src", "dst"]
    matching = _match_low_degree_first(
        candidates, graph.row_degrees, ties, graph.keys, "priority", "forward"
    )
    as_given = ("if(forward, src, dst) AS src", "if(forward, dst, src) AS dst")
    ends = as_given if keep_orientation else ("src", "dst")
    return replace(
        matching, pairs=matching.pairs.selectExpr(*graph.keys, *ends, "priority")
    )


def min_degree_first_matching(graph: Graph) -> Matching:
    """Greedy matching by the smaller and then the larger number of neighbours of an edge's ends.

    It finds a few more pairs than ``greedy_matching``, but no other engine can repeat its ties.
    """
    ties = ["greatest(src_degree, dst_degree)", "xxhash64(src, dst)", "src", "dst"]
    return _match_low_degree_first(graph.edges, graph.degrees, ties, graph.keys)
