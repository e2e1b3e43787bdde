"""Random-proposal matching on a basket co-occurrence graph.

Any two items that share a basket form an edge. A basket of n items implies about n * n / 2 edges,
so edges are never materialized: the state is the membership table, and only each item's best
proposal is shuffled. Large baskets are split into tiles to distribute the work across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from edgemate.functions.draws import DEFAULT_SEED, portable_random_sql
from edgemate.operators.edges import explode_endpoints
from edgemate.operators.luby import MAX_ROUNDS
from edgemate.operators.proposals import highest_offer, mutual_pairs
from edgemate.plans.joins import lookup, prepare_lookup_table, union_all
from edgemate.plans.scratch import SizedFrame, materialize

# Expected number of items along one side of a tile.
_TILE_SIZE = 256


def match_within_baskets(
    memberships: DataFrame, max_rounds: int = MAX_ROUNDS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Match items (``id``) that share a ``basket``, returning ``src < dst`` and ``matched_round``.

    Produces the same pairs as running ``luby_matching`` on the explicit edge list.
    """
    active = materialize(memberships.select("basket", "id").dropna().distinct())
    round_results = [
        active.df.limit(0).selectExpr("id AS src", "id AS dst", "0 AS matched_round")
    ]
    for round_no in range(1, max_rounds + 1):
        basket_sizes = (
            active.df.groupBy("basket")
            .agg(expr("count(*) AS items"))
            .filter("items > 1")
        )
        with prepare_lookup_table(basket_sizes, active.rows) as baskets:
            eligible = lookup(active.df, baskets, ["basket"])
            new_pairs = materialize(
                mutual_pairs(
                    highest_offer(
                        _get_best_candidates(_build_tiles(eligible), seed, round_no)
                    )
                )
            )
            round_results.append(
                new_pairs.df.withColumn("matched_round", lit(round_no))
            )
            if not new_pairs.rows:
                break
            matched = SizedFrame(explode_endpoints(new_pairs.df), 2 * new_pairs.rows)
            with active:
                active = materialize(
                    lookup(eligible.drop("items"), matched, ["id"], "anti")
                )
    active.release()
    return union_all(round_results)


def _build_tiles(memberships: DataFrame) -> DataFrame:
    """Split each basket into tiles of ``askers`` and ``others`` that cover every item pair."""
    with_bucket_count = memberships.selectExpr(
        "basket", "id", f"int(ceil(items / {_TILE_SIZE})) AS strips"
    )
    replicated = with_bucket_count.selectExpr(
        "basket",
        "id",
        "int(pmod(xxhash64(id), strips)) AS own",
        "explode(sequence(0, strips - 1)) AS met",
    )
    stack_expr = "stack(2, own, met, id, NULL, met, own, NULL, id) AS (down, across, asker, other)"
    return (
        replicated.selectExpr("basket", stack_expr)
        .groupBy("basket", "down", "across")
        .agg(
            expr("collect_list(asker) AS askers"), expr("collect_list(other) AS others")
        )
    )


def _get_best_candidates(tiles: DataFrame, seed: int, round_no: int) -> DataFrame:
    """Return the neighbour with the highest random priority for each item in a tile's ``askers``."""
    priority = portable_random_sql(
        seed, round_no, "least(id, other)", "greatest(id, other)"
    )
    proposal_expr = f"other -> struct({priority} AS draw, other AS neighbor)"
    return (
        tiles.selectExpr("explode(askers) AS id", "others")
        .filter("others <> array(id) AND size(others) > 0")
        .selectExpr(
            "id",
            f"array_max(transform(array_remove(others, id), {proposal_expr})) AS best",
        )
        .select("id", "best.*")
    )
