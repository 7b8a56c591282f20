"""Route-network jobs: airport importance, connected parts and reach from the hub."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.operators import network
from flightlens.plans.common import ensure_checkpoint_dir, flights


def airport_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of airports over routes weighted by flights (ranks sum to 1)."""
    ensure_checkpoint_dir(spark)
    f = flights(spark, tables_dir)
    return network.pagerank(network.airport_nodes(f), network.route_edges(f))


def route_network_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected parts of the undirected route network, named by their smallest code."""
    ensure_checkpoint_dir(spark)
    f = flights(spark, tables_dir)
    return network.connected_components(network.airport_nodes(f), network.route_edges(f))


def hops_from_hub(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fewest flight legs from the busiest origin airport to every reachable airport."""
    ensure_checkpoint_dir(spark)
    f = flights(spark, tables_dir)
    hub = network.busiest_origin(f)
    if hub is None:
        return spark.createDataFrame([], "airport string, hops int")
    return network.hops_from(network.route_edges(f), hub).select("airport", F.col("hops").cast("int"))
