"""Filter a large DataFrame by a key set that is too large to broadcast.

Dense ids are packed into a bitmap that fits the memory budget of a broadcast lookup table, which
avoids shuffling the DataFrame. Sparse keys require a shuffle join. For a semi join, a bounded-size
Bloom filter first removes nearly all non-matching rows. The result is exact in both cases.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import BooleanType, IntegralType, StringType

from edgemate import settings
from edgemate.plans.joins import HotKeyCache, join_vertices, lookup
from edgemate.plans.scratch import SizedFrame

# Number of 64-bit words that use as much memory as one broadcast row.
_WORDS_PER_ROW = 12
# With four bits set per key, this keeps the false positive rate below 1%.
_HASHED_KEYS_PER_WORD = 4


@dataclass(frozen=True)
class _Bitmap:
    """A bitmap of the keys in ``members``, in pages of 64 words. Only non-zero words are stored.

    The last key column is the bit index. If ``hashed_words`` is set, keys are instead hashed into
    a Bloom filter with that many words.
    """

    members: DataFrame
    hashed_words: int = 0

    def _placed(
        self, rows: DataFrame, on: Sequence[str]
    ) -> tuple[DataFrame, list[str]]:
        """Add each key's ``_page``, ``_slot`` and ``_bits``; also return the page key columns."""
        *group_cols, id_col = on
        word_index, bit_exprs = f"shiftright(bigint({id_col}), 6)", [id_col]
        if self.hashed_words:
            hash_inputs = (f"bigint({c})" if _is_integral(rows, c) else c for c in on)
            group_cols = []
            hash_expr = f"xxhash64({', '.join(hash_inputs)})"
            word_index = f"pmod({hash_expr}, {self.hashed_words})"
            bit_exprs = [
                f"shiftright({hash_expr}, {shift})" for shift in (40, 46, 52, 58)
            ]
        mask = " | ".join(f"shiftleft(1L, int({bit} & 63))" for bit in bit_exprs)
        position = (
            f"shiftright({word_index}, 6) AS _page",
            f"int({word_index} & 63) AS _slot",
        )
        return rows.selectExpr("*", *position, f"{mask} AS _bits"), [
            *group_cols,
            "_page",
        ]

    def filter(
        self, rows: DataFrame, probe_keys: Sequence[Sequence[str]], how: str
    ) -> DataFrame:
        """Return rows with all (semi) or none (anti) of their ``probe_keys`` in the bitmap."""
        members_df, page_keys = self._placed(self.members, self.members.columns)
        words_df = members_df.groupBy(*page_keys, "_slot").agg(
            expr("bit_or(_bits) AS word")
        )
        pages_df = words_df.groupBy(*page_keys).agg(
            expr("bit_or(shiftleft(1L, _slot)) AS _used"),
            expr("sort_array(collect_list(struct(_slot, word))).word AS _words"),
        )
        word_expr = "_words[bit_count(_used & ~shiftleft(-1L, _slot))]"
        found = f"if(bit_get(_used, _slot) = 1, ({word_expr} & _bits) = _bits, false)"
        for on in probe_keys:
            probe_df, page_keys = self._placed(rows, on)
            joined = probe_df.join(broadcast(pages_df), page_keys, "left")
            rows = joined.filter(found if how == "semi" else f"NOT ({found})").select(
                *rows.columns
            )
        return rows


def _is_integral(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, IntegralType)


def _is_hash_compatible(
    rows: DataFrame, column: str, members: DataFrame, member_col: str
) -> bool:
    """Return whether values that match in a join on these columns always have the same hash."""
    dtype = rows.schema[column].dataType
    same_type = dtype == members.schema[member_col].dataType and dtype in (
        StringType(),
        BooleanType(),
    )
    return same_type or (
        _is_integral(rows, column) and _is_integral(members, member_col)
    )


def _sifted(
    rows: DataFrame, members: SizedFrame, probe_keys: Sequence[Sequence[str]], how: str
) -> tuple[DataFrame, bool]:
    """Prefilter rows without shuffling them; return the result and whether it is already exact."""
    limit = settings.broadcast_rows(rows.sparkSession)
    key_count = members.rows
    if key_count <= limit:
        return rows, False
    *group_cols, id_col = members.df.columns
    if _is_integral(members.df, id_col) and all(
        _is_integral(rows, on[-1]) for on in probe_keys
    ):
        page_key = ", ".join([*group_cols, f"shiftright(bigint({id_col}), 12)"])
        stats_df = members.df.selectExpr(
            "count(*)", f"approx_count_distinct(xxhash64({page_key}))"
        )
        ((key_count, page_count),) = stats_df.collect()
        if page_count + min(key_count, 64 * page_count) / _WORDS_PER_ROW <= limit:
            return _Bitmap(members.df).filter(rows, probe_keys, how), True
    word_count = min(key_count // _HASHED_KEYS_PER_WORD + 1, limit * _WORDS_PER_ROW)
    col_pairs = (
        pair for on in probe_keys for pair in zip(on, members.df.columns, strict=True)
    )
    compatible = all(
        _is_hash_compatible(rows, left, members.df, right) for left, right in col_pairs
    )
    if how == "semi" and word_count > 0 and compatible:
        rows = _Bitmap(members.df, word_count).filter(rows, probe_keys, how)
    return rows, False


def filter_keys(rows: DataFrame, table: SizedFrame, on: Sequence[str]) -> DataFrame:
    """Semi join ``rows`` with ``table`` using the join keys ``on``."""
    members = SizedFrame(table.df.select(*on), table.rows)
    left, is_exact = _sifted(rows, members, [on], "semi")
    return (
        left
        if is_exact
        else lookup(left, members, on, "semi", HotKeyCache(sampled=rows))
    )


def filter_vertices(
    rows: DataFrame,
    table: SizedFrame,
    keys: Sequence[str],
    how: str,
    ends: Sequence[str] = ("src", "dst"),
    hubs: HotKeyCache | None = None,
) -> DataFrame:
    """Return rows with all (``how="semi"``) or none (``"anti"``) of their ``ends`` in ``table``."""
    members = SizedFrame(table.df.select(*keys, "id"), table.rows)
    rows, is_exact = _sifted(
        rows, members, [[*keys, endpoint] for endpoint in ends], how
    )
    return rows if is_exact else join_vertices(rows, members, keys, how, ends, hubs)


def join_vertices_prefiltered(
    rows: DataFrame,
    table: SizedFrame,
    keys: Sequence[str],
    ends: Sequence[str] = ("src", "dst"),
) -> DataFrame:
    """Run a selective inner ``join_vertices``, prefiltering to avoid shuffling unmatched rows."""
    members = SizedFrame(table.df.select(*keys, "id"), table.rows)
    rows, _ = _sifted(rows, members, [[*keys, endpoint] for endpoint in ends], "semi")
    return join_vertices(rows, table, keys, ends=ends)
