"""The edge file format: headerless text with one ``src,dst`` per line."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

EDGE = "edge"
EMPTY = "empty"
PAIR_AS_LINE = "concat(src, ',', dst)"

_ID_TYPES = {32: "INT", 64: "BIGINT"}
_EDGE_LINE_PATTERN = r"\A[+-]?[0-9]++,[+-]?[0-9]++(,|\z)"


@dataclass(frozen=True)
class LineFormat:
    """Parsing options: the id width and whether extra fields and empty lines are allowed."""

    id_bits: int = 64
    extra_fields: bool = False
    empty_lines: bool = True

    def __post_init__(self):
        if self.id_bits not in _ID_TYPES:
            raise ValueError(f"id_bits must be 32 or 64, not {self.id_bits}")

    @property
    def is_bad(self) -> str:
        """SQL predicate matching the parsed lines that this format rejects."""
        valid_statuses = [EDGE, EMPTY] if self.empty_lines else [EDGE]
        return f"status NOT IN ({', '.join(map(repr, valid_statuses))})"


MATCHER_FORMAT = LineFormat()
VERIFIER_FORMAT = LineFormat(extra_fields=True, empty_lines=False)


def parse_lines(
    lines: DataFrame, column: str = "raw_line", line_format: LineFormat = MATCHER_FORMAT
) -> DataFrame:
    """Parse text lines, adding ``status``, ``src`` and ``dst`` without failing on malformed input.

    ``status`` is the first of empty, field_count, not_integer and out_of_range that applies, or
    edge otherwise; ids are null for non-edges. One trailing CR is stripped and nothing else is
    trimmed. Spark's CSV reader is not used because it accepts quotes, spaces and missing fields.
    """
    id_type = _ID_TYPES[line_format.id_bits]
    comma_count = "octet_length(_line) - octet_length(replace(_line, ',', ''))"
    format_check = f"""
        CASE WHEN _line = '' THEN '{EMPTY}'
             WHEN {comma_count} {"<" if line_format.extra_fields else "<>"} 1 THEN 'field_count'
             WHEN _line NOT RLIKE r'{_EDGE_LINE_PATTERN}' THEN 'not_integer' END"""

    def parse_id_sql(field_no: int) -> str:
        field = f"substring_index(substring_index(_line, ',', {field_no}), ',', -1)"
        return f"if(_fault IS NULL, bigint(try_cast({field} AS {id_type})), NULL)"

    without_cr = (
        rf"if(endswith({column}, '\r'), left({column}, length({column}) - 1), {column})"
    )
    in_range = "_first IS NOT NULL AND _second IS NOT NULL"
    status = f"coalesce(_fault, if({in_range}, '{EDGE}', 'out_of_range'))"
    endpoints = f"if({in_range}, _first, NULL), if({in_range}, _second, NULL)"
    return (
        lines.withColumn("_line", expr(without_cr))
        .withColumn("_fault", expr(format_check))
        .selectExpr(
            "*", f"{parse_id_sql(1)} AS _first", f"{parse_id_sql(2)} AS _second"
        )
        # The generator blocks predicate pushdown, which would repeat the parsing in every filter.
        .selectExpr(
            *lines.columns, f"stack(1, {status}, {endpoints}) AS (status, src, dst)"
        )
    )
