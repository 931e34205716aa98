"""Graph structure, centrality and shortest-path queries for the friendship network and the power grid."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from datalathe.operators.graph.betweenness import betweenness
from datalathe.operators.graph.bridges import bridges
from datalathe.operators.graph.components import connected_components
from datalathe.operators.graph.distances import diameter_bounds, distance_histogram
from datalathe.operators.graph.pagerank import pagerank
from datalathe.operators.graph.structure import Graph
from datalathe.runtime import checkpoint
from datalathe.sources.tables import load_table

HUB_DEGREE_THRESHOLD = 10
EGO_PAGERANK_THRESHOLD = 0.002
INFLUENCER_PAGERANK_THRESHOLD = 0.0005


class InfluencerGraph(NamedTuple):
    """The ranked ``vertices`` and the ``edges`` of the largest component after removing ego users."""

    vertices: DataFrame
    edges: DataFrame


def hubs(graph: Graph, degree_threshold: int = HUB_DEGREE_THRESHOLD) -> DataFrame:
    """Return the vertices whose degree exceeds ``degree_threshold``."""
    return graph.degrees().filter(col("degree") > degree_threshold)


def find_influencers(
    graph: Graph,
    ego_threshold: float = EGO_PAGERANK_THRESHOLD,
    influencer_threshold: float = INFLUENCER_PAGERANK_THRESHOLD,
) -> InfluencerGraph:
    """Identify influencers by PageRank, excluding ego users.

    Ego users, the seeds from which the network was collected, would dominate any ranking. Remove them (PageRank of at
    least ``ego_threshold``) and recompute PageRank on the largest remaining connected component.
    """
    graph = Graph(checkpoint(graph.edges))
    non_ego = (
        pagerank(graph)
        .filter(col("pagerank") < ego_threshold)
        .selectExpr("vertex", "pagerank AS first_pagerank")
    )
    component_vertices = checkpoint(
        connected_components(graph.subgraph(non_ego)).filter("in_largest")
    )
    component = graph.subgraph(component_vertices)
    if component_vertices.isEmpty():
        # With no edges, every vertex is a singleton component; break the tie by lowest vertex id.
        ranked = non_ego.orderBy("vertex").limit(1).withColumn("pagerank", lit(1.0))
    else:
        ranked = non_ego.join(pagerank(component).drop("degree"), "vertex")
    return InfluencerGraph(
        ranked.withColumn("is_influencer", col("pagerank") > influencer_threshold),
        component.edges,
    )


def network_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each network's raw edge list to a simple undirected graph."""
    return _load_all_networks(spark, data_dir).edges


def network_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degree and PageRank of every vertex within its network."""
    return pagerank(_load_all_networks(spark, data_dir))


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's connected component and its size, flagging the largest component per network."""
    return connected_components(_load_all_networks(spark, data_dir))


def network_diameter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bounds on each network's diameter, with a witness pair of distant vertices."""
    return diameter_bounds(_load_all_networks(spark, data_dir))


def network_bridges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each edge is a bridge, how many vertices its removal disconnects and which components it joins."""
    return bridges(_load_all_networks(spark, data_dir))


def power_grid_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations with more than ten power lines."""
    return hubs(_load_network(spark, data_dir, "power"))


def power_grid_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the betweenness centrality of each station and line in the power grid."""
    return betweenness(_load_network(spark, data_dir, "power"))


def friend_distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of user pairs at each shortest-path distance."""
    return distance_histogram(_load_network(spark, data_dir, "friends"))


def friend_influencers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove ego users, re-rank the largest remaining component and flag its influencers."""
    return find_influencers(_load_network(spark, data_dir, "friends")).vertices


def _load_all_networks(spark: SparkSession, data_dir: str) -> Graph:
    return Graph.simplify(load_table(spark, data_dir, "network_edges"), by=["network"])


def _load_network(spark: SparkSession, data_dir: str, name: str) -> Graph:
    return Graph.simplify(
        load_table(spark, data_dir, "network_edges").filter(col("network") == name)
    )
