"""Jobs over the contact graph table `edges` (src, dst; raw and dirty).

Each job takes the session and the folder holding the tables and returns
a lazy DataFrame; jobs that must leave files behind write them to a new
folder under the session's output root first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from polyscan.functions.columns import format_ids
from polyscan.operators import approx, chance, components as comp, cores, densest, metrics, multigraph, quadrilaterals as quads, triangles as tri, truss
from polyscan.operators.graph import degrees, simple_edges as clean, symmetrize
from polyscan.sources.tables import fresh_path, table, write_replacing

HUB = 100


def _edges(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "edges").select("src", "dst")


def simple_edges(spark: SparkSession, folder: str) -> DataFrame:
    """The contact table as a simple undirected edge set (src < dst)."""
    return clean(_edges(spark, folder))


def symmetrize_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-null contact row in both directions, nothing deduplicated."""
    return symmetrize(_edges(spark, folder))


def vertex_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Simple degree of every vertex."""
    return degrees(clean(_edges(spark, folder)))


def degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How many vertices have each simple degree."""
    return metrics.degree_distribution(_edges(spark, folder))


def count_wedges(spark: SparkSession, folder: str) -> DataFrame:
    """All wedges a naive listing would generate, and the largest degree."""
    return tri.wedge_totals(_edges(spark, folder))


def edges_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """One-row profile of nulls, loops, repeats, simple edges and vertices in the contact table."""
    return metrics.edges_quality(_edges(spark, folder))


def approx_distinct_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of the distinct ids named in src or dst."""
    return metrics.approx_distinct_vertices(_edges(spark, folder))


def triangles(spark: SparkSession, folder: str) -> DataFrame:
    """Every triangle once, whatever the hub's degree."""
    return tri.triangles(_edges(spark, folder))


def count_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """Triangle count, from intersection sizes, without listing."""
    return tri.count_triangles(_edges(spark, folder))


def triangles_multigraph(spark: SparkSession, folder: str) -> DataFrame:
    """Triangle rows without cleaning: loops add (a,a,a) and (a,a,b) rows."""
    return multigraph.triangles_multigraph(_edges(spark, folder))


def quadrilaterals(spark: SparkSession, folder: str) -> DataFrame:
    """Each four-vertex set holding a 4-cycle, once (a 4-clique is one set)."""
    return quads.quadrilaterals(_edges(spark, folder))


def count_quadrilaterals(spark: SparkSession, folder: str) -> DataFrame:
    """Number of quadrilateral sets, as 4-cycles minus twice the 4-cliques."""
    return quads.count_quadrilaterals(_edges(spark, folder))


def count_four_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """4-cycles and 4-cliques; cycles - 2 * k4 is the quadrilateral count."""
    return quads.cycle_and_clique_counts(_edges(spark, folder)).select("cycles", "k4")


def k4_cliques(spark: SparkSession, folder: str) -> DataFrame:
    """Every 4-clique once, found at its lowest-ranked vertex."""
    return tri.k4_cliques(_edges(spark, folder))


def quadrilateral_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Each quadrilateral with its edge count (4, 5, 6) and 4-cycle count (1 or 3)."""
    return quads.quadrilateral_shapes(_edges(spark, folder))


def quadrilaterals_per_vertex(spark: SparkSession, folder: str) -> DataFrame:
    """Number of quadrilateral sets containing each vertex."""
    return quads.quadrilaterals_per_vertex(_edges(spark, folder))


def triangles_per_vertex(spark: SparkSession, folder: str) -> DataFrame:
    """Triangles through each vertex with a simple edge, zeros included."""
    return tri.triangles_per_vertex(_edges(spark, folder))


def local_clustering_coefficient(spark: SparkSession, folder: str) -> DataFrame:
    """Degree, triangles and local clustering coefficient of every vertex."""
    return metrics.local_clustering(_edges(spark, folder))


def global_transitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Triangles, wedges and 3T / W for the whole graph."""
    return metrics.global_transitivity(_edges(spark, folder))


def average_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """Mean local clustering coefficient over vertices with a simple edge."""
    return metrics.average_clustering(_edges(spark, folder))


def edge_triangle_support(spark: SparkSession, folder: str) -> DataFrame:
    """Triangles through each simple edge, zeros included."""
    return tri.edge_support(_edges(spark, folder))


def k_truss_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Truss number of every simple edge, by repeated bulk peeling."""
    return truss.truss_numbers(_edges(spark, folder))


def k_truss_subgraph(spark: SparkSession, folder: str) -> DataFrame:
    """Edges of the 4-truss."""
    return truss.k_truss(_edges(spark, folder), 4)


def top_vertices_by_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 vertices in the most triangles, ties by smaller id."""
    return metrics.top_vertices_by_triangles(_edges(spark, folder), 100)


def format_triangle_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each triangle as text 'v1,v2,v3'."""
    return tri.triangles(_edges(spark, folder)).select(format_ids(("v1", "v2", "v3")).alias("value"))


def triangles_through_vertex(spark: SparkSession, folder: str, vertex: int = HUB) -> DataFrame:
    """Triangles through one vertex, as adjacent pairs of its neighbours."""
    return tri.triangles_through(_edges(spark, folder), vertex)


def triangles_to_table(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """List the triangles and write them as a Parquet table, replacing it on success."""
    target = path or fresh_path(spark, "triangles")
    return write_replacing(tri.triangles(_edges(spark, folder)), target)


def approx_triangle_count(spark: SparkSession, folder: str) -> DataFrame:
    """Triangle count within 10 %, from edges sampled by how many triangles they could hold."""
    return approx.approx_triangle_count(_edges(spark, folder))


def approx_quadrilateral_count(spark: SparkSession, folder: str) -> DataFrame:
    """Quadrilateral count within 10 %, from a sample of wedges."""
    return approx.approx_quadrilateral_count(_edges(spark, folder))


def approx_global_transitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Transitivity from an estimated triangle count and the exact wedge count."""
    return approx.approx_global_transitivity(_edges(spark, folder))


def approx_triangles_per_vertex(spark: SparkSession, folder: str) -> DataFrame:
    """Per-vertex triangle estimates from one edge sample."""
    return approx.approx_triangles_per_vertex(_edges(spark, folder))


def connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """Component of every vertex, named after its smallest vertex."""
    return comp.connected_components(_edges(spark, folder))


def triangle_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Members of each overlapping community of triangles that share edges."""
    return comp.triangle_communities(_edges(spark, folder))


def core_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """The deepest core that each vertex belongs to."""
    return cores.core_numbers(_edges(spark, folder))


def motif_significance(spark: SparkSession, folder: str) -> DataFrame:
    """Triangles and quadrilaterals of the contact graph beside what its degrees would give by chance."""
    return chance.motif_significance(_edges(spark, folder))


def densest_subgraph(spark: SparkSession, folder: str) -> DataFrame:
    """Members of a group with at least 95 % of the most connections per member that any group has."""
    return densest.densest_subgraph(_edges(spark, folder))
