"""Graph jobs. An edge list is a text file of whitespace-separated id pairs, or Parquet with ``src`` and ``dst``."""

from pyspark.sql import SparkSession

from datalathe.jobs.output import Output, Report, collect_first_row, collect_rows
from datalathe.operators.graph.betweenness import betweenness
from datalathe.operators.graph.bridges import bridges
from datalathe.operators.graph.components import connected_components
from datalathe.operators.graph.distances import diameter_bounds, distance_histogram
from datalathe.operators.graph.pagerank import pagerank
from datalathe.operators.graph.structure import (
    Graph,
    index_adjacency_lists,
    with_endpoint_properties,
)
from datalathe.plans import networks
from datalathe.sources.graphs import (
    read_graphml_properties,
    read_edge_list,
    read_graphml,
)
from datalathe.sources.tables import is_parquet


def analyse_network(
    spark: SparkSession,
    out: Output,
    *,
    edges: str,
    hub_degree: int = networks.HUB_DEGREE_THRESHOLD,
) -> Report:
    """Build a simple graph from an edge list, and write its hubs, connected components and PageRank."""
    graph = Graph(out.table("edges", _read_graph(spark, edges).edges))
    out.table("hubs", networks.hubs(graph, hub_degree))
    out.table("pagerank", pagerank(graph))
    components_df = out.table("components", connected_components(graph))
    counts_df = components_df.selectExpr(
        "count(*) AS vertices", "count_if(vertex = component) AS components"
    )
    return {"edges": graph.edges.count(), **collect_first_row(counts_df)}


def measure_paths(
    spark: SparkSession, out: Output, *, edges: str, sources: int = 256
) -> Report:
    """Write a graph's distance histogram and betweenness centrality, and report its diameter bounds."""
    graph = _read_graph(spark, edges)
    out.table("distances", distance_histogram(graph))
    out.table("betweenness", betweenness(graph, sources))
    return {"diameter": collect_first_row(diameter_bounds(graph))}


def find_bridges(spark: SparkSession, out: Output, *, edges: str) -> Report:
    """Flag a graph's bridge edges, and report the ten whose removal would disconnect the most vertices."""
    edges_df = out.table("edges", bridges(_read_graph(spark, edges)))
    top_bridges_df = (
        edges_df.filter("is_bridge")
        .orderBy(edges_df.cut_off.desc(), "low_vertex", "high_vertex")
        .limit(10)
    )
    totals = collect_first_row(
        edges_df.selectExpr("count(*) AS edges", "count_if(is_bridge) AS bridges")
    )
    return totals | {
        "most_critical": collect_rows(
            top_bridges_df.select("low_vertex", "high_vertex", "cut_off")
        )
    }


def rank_influencers(
    spark: SparkSession,
    out: Output,
    *,
    edges: str,
    ego_rank: float = networks.EGO_PAGERANK_THRESHOLD,
    influencer_rank: float = networks.INFLUENCER_PAGERANK_THRESHOLD,
) -> Report:
    """Remove the ego users, and write the ranked vertices and the edges of the largest remaining component."""
    subgraph = networks.find_influencers(
        _read_graph(spark, edges), ego_rank, influencer_rank
    )
    out.table("edges", subgraph.edges)
    vertices_df = out.table("vertices", subgraph.vertices)
    return collect_first_row(
        vertices_df.selectExpr(
            "count(*) AS vertices", "count_if(is_influencer) AS influencers"
        )
    )


def index_graph(spark: SparkSession, out: Output, *, lists: str) -> Report:
    """Write vertex ids and undirected edges from JSON Lines adjacency lists like {"name": "Ann", "knows": ["Bo"]}."""
    reader = spark.read.schema("name STRING, knows ARRAY<STRING>")
    adjacency_df = (
        reader.parquet(lists)
        if is_parquet(lists)
        else reader.json(lists, mode="FAILFAST")
    )
    graph = index_adjacency_lists(adjacency_df, "name", "knows")
    return {
        "vertices": out.table("names", graph.names).count(),
        "edges": out.table("edges", graph.edges).count(),
    }


def load_graphml(
    spark: SparkSession,
    out: Output,
    *,
    files: str,
    vertex_schema: str = "",
    edge_schema: str = "",
) -> Report:
    """Load GraphML files with the properties in the given schemas, and report all properties the files declare."""
    graph = read_graphml(spark, files, vertex_schema, edge_schema)
    out.table(
        "edges",
        with_endpoint_properties(graph.edges, out.table("vertices", graph.vertices)),
    )
    properties = read_graphml_properties(spark, files)
    return {
        "vertex_properties": sorted(properties["node"]),
        "edge_properties": sorted(properties["edge"]),
    }


def _read_graph(spark: SparkSession, path: str) -> Graph:
    return Graph.simplify(
        spark.read.parquet(path) if is_parquet(path) else read_edge_list(spark, path)
    )
