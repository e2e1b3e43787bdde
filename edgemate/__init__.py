"""Maximal matching, verification and profiling of large edge tables on PySpark."""

from edgemate.jobs.match_files import (
    MatchOptions,
    MatchRequest,
    match_file,
    match_files,
)
from edgemate.jobs.verify_files import verify_file, verify_files
from edgemate.operators.components import (
    bipartite_sides,
    connected_components,
    is_bipartite,
)
from edgemate.operators.graph import Graph
from edgemate.operators.greedy import (
    greedy_matching,
    ordered_matching,
    priority_matching,
)
from edgemate.operators.luby import luby_matching
from edgemate.operators.rounds import Matching
from edgemate.operators.verify import matching_quality, uncovered_edges, verify_matching
from edgemate.sources.text import (
    MalformedFileError,
    read_edges,
    read_pairs,
    write_matching,
)

__all__ = [
    "Graph",
    "MalformedFileError",
    "MatchOptions",
    "MatchRequest",
    "Matching",
    "bipartite_sides",
    "connected_components",
    "greedy_matching",
    "is_bipartite",
    "luby_matching",
    "match_file",
    "match_files",
    "matching_quality",
    "ordered_matching",
    "priority_matching",
    "read_edges",
    "read_pairs",
    "uncovered_edges",
    "verify_file",
    "verify_files",
    "verify_matching",
    "write_matching",
]
