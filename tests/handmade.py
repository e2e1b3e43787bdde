"""A small dataset of edge cases. All names and malformed lines are synthetic test data."""

import itertools
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from edgemate.sources.tables import SCHEMAS
from tests import brute
from tests.brute import HIGHEST, LOWEST

NAN = float("nan")
_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "STRING": pa.string(),
    "DOUBLE": pa.float64(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}
_rng = random.Random(7)

_SOCIAL_ROWS = [
    *brute.random_rows(1, vertices=70, rows=110),
    *brute.path(range(100, 112)),
    *brute.cycle(range(200, 205)),
    *brute.cycle(range(300, 303)),
    (400, 400),
    (401, None),
    *[(0, HIGHEST)] * 60,
]
_EDGES = sorted(brute.simple(_SOCIAL_ROWS))
_VERTEX_IDS = sorted(brute.degrees(_SOCIAL_ROWS))

_SUITE_GRAPHS = {
    "": brute.random_rows(2, vertices=30, rows=40),
    "../dense": list(itertools.combinations(range(35), 2)),
    "two sides*": list(itertools.product(range(33), range(100, 136))),
    "_ring": brute.cycle(range(-15, 16)),
    "Ring": brute.cycle(range(30)) + [(3, 3), (4, 3)],
    "sternförmig": [(HIGHEST, leaf) for leaf in range(9)] + [(LOWEST, 20)],
    "loops": [(1, 1), (1, 1)],
    "nulls": [(None, 1), (2, None)],
}

_GRAPH_FILES = {
    "plain": [f"{a},{b}" for a, b in brute.path(range(30))]
    + ["5,4", "7,7", "+0008,-0"],
    "Plain": ["1,2\r", "\r", "", "3,2\r", "-2147483648,2147483647"],
    "wide/ids": [f"{LOWEST},{HIGHEST}", "1,2147483648", f"{'0' * 40}2,3"],
    "": ["4,4"],
    ".blank": ["", ""],
    "marked": ["\ufeff1,2", "3,4"],
    "inner cr": ["1,2\r3,4"],
    "third field": ["1,2,x", "3,4,"],
    "junk": ["1,2\r\r", "1,2\u2028", "١,٢", f"1,{HIGHEST + 1}", "5,6"],
    "more junk": [" ", "1, 2", "+,1", ",", "9"],
}
_MATCHING_FILES = {
    "good": ["1,0", "2,3,extra\r"],
    "plain": ["1,2"],
    "twice": ["1,2", "+2,01"],
    "stray": ["1,5", "5,6"],
    "shared": ["1,2", "2,3"],
    "loop": ["7,7"],
    "gap": ["1,2", ""],
}


def _make_claims():
    """Build more claimed matchings than fit in one bitmask, most of them valid."""
    claims = {f"c{n:02}": brute.scan(_rng.sample(_EDGES, n + 1)) for n in range(64)}
    maximal_matching = sorted(brute.greedy(_SOCIAL_ROWS))
    return claims | {
        "full": maximal_matching,
        "Full": [(b, a) for a, b in maximal_matching],
        "": [(None, None)],
        "it's/odd": [(400, 400)],
        "z padded": brute.scan(_EDGES[::3]) * 3 + [(5, None), (0, 999), *_EDGES[-4:]],
    }


def _make_changes():
    start = datetime(1969, 12, 30, tzinfo=UTC)
    pairs = _rng.sample(_EDGES, 50)
    pairs += [(_rng.choice(_VERTEX_IDS), _rng.randrange(500, 520)) for _ in range(20)]
    pairs += [(7, 7), (None, 7), *sorted(brute.greedy(_SOCIAL_ROWS))[::3]]
    rows = []
    for event_id in _rng.sample(range(-100, 400), 220):
        event_time = start + timedelta(hours=6 * _rng.randrange(16))
        delay = timedelta(
            days=_rng.choice([0, 0, 1, 3]), microseconds=_rng.randrange(2)
        )
        op = _rng.choice(["add", "remove"] * 6 + ["Add", None])
        edge = _rng.sample(_rng.choice(pairs), 2)
        rows.append(
            (
                event_id,
                event_time if event_id % 29 else None,
                event_time + delay,
                op,
                *edge,
            )
        )
    return rows + rows[::9]


def _make_line_rows(files):
    rows = [(name, line) for name, lines in files.items() for line in lines]
    return [(3 * index, *row) for index, row in enumerate(rows)]


def _make_keyed_rows(rows_by_name):
    return [(name, *row) for name, rows in rows_by_name.items() for row in rows]


def _numbered(rows):
    return [(index, *row) for index, row in enumerate(rows)][::-1]


_PRIORITIES = [0.0, -0.0, 0.5, 0.5, 1.0, -3.0, float("inf"), NAN, None]

TABLES = {
    "social_edges": _SOCIAL_ROWS,
    "suite_edges": _make_keyed_rows(_SUITE_GRAPHS),
    "priority_edges": [(*row, _rng.choice(_PRIORITIES)) for row in _SOCIAL_ROWS],
    "claimed_pairs": _make_keyed_rows(_make_claims()),
    "edge_changes": _make_changes(),
    "edge_lines": _make_line_rows(_GRAPH_FILES),
    "matching_lines": _make_line_rows(_MATCHING_FILES),
    "compute_requests": _numbered(
        (
            graph,
            _rng.choice([f"{graph}-{algorithm}", f"{algorithm} ü", "..", ""]),
            algorithm,
        )
        for graph in [*_GRAPH_FILES, "absent"]
        for algorithm in ("GREEDY", "luby", None, " luby")
    ),
    "verify_requests": _numbered(
        itertools.product(
            ["plain", "Plain", "third field", "absent"], [*_MATCHING_FILES, "none"]
        )
    ),
    "vertex_clusters": [
        (vertex, _rng.choice([LOWEST, 1, 2, None]))
        for vertex in _rng.choices(_VERTEX_IDS, k=90)
    ]
    + [(999, 3)],
    "blocked_vertices": [(0,), (0,), (None,), (999,), (105,)],
    "orders": [(order, _rng.choice([*range(8), HIGHEST, None])) for order in range(30)],
    "lineitem": [
        (
            _rng.choice([0, _rng.randrange(33), _rng.randrange(33)]),
            _rng.choice([*range(40), HIGHEST, LOWEST, None]),
            _rng.choice([40.9, 41.0, 46.0, 50.0, NAN, None]),
        )
        for _ in range(200)
    ],
}


def write_tables(folder, tables):
    """Write every table in SCHEMAS to Parquet. Tables that are not provided are written empty."""
    for name, columns in SCHEMAS.items():
        fields = [column.split() for column in columns.split(", ")]
        schema = pa.schema(
            [(field, _ARROW_TYPES[sql_type]) for field, sql_type in fields]
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)
