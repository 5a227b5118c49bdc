"""polyscan: triangle and quadrilateral search over large undirected graphs on Spark.

Operators take edge DataFrames with integral `src` and `dst` columns and
return lazy DataFrames; Spark plans, distributes and writes everything.
"""

from polyscan.operators.graph import adjacency, arcs, degrees, oriented_edges, simple_edges, symmetrize
from polyscan.operators.quadrilaterals import (
    count_four_cycles,
    count_quadrilaterals,
    quadrilateral_shapes,
    quadrilaterals,
)
from polyscan.operators.triangles import (
    count_triangles,
    edge_support,
    k4_cliques,
    triangles,
    triangles_per_vertex,
)

__all__ = [
    "adjacency",
    "arcs",
    "count_four_cycles",
    "count_quadrilaterals",
    "count_triangles",
    "degrees",
    "edge_support",
    "k4_cliques",
    "oriented_edges",
    "quadrilateral_shapes",
    "quadrilaterals",
    "simple_edges",
    "symmetrize",
    "triangles",
    "triangles_per_vertex",
]
