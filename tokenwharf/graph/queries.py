"""Entry points for the graph analyses. Each takes a SparkSession and the directory of the input tables."""

from pyspark.sql import DataFrame, SparkSession

from tokenwharf.graph import communities, components, pagerank, tracing
from tokenwharf.sources.tables import InputTables


def address_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group addresses into connected components, separating isolated clusters from the main network."""
    return components.address_components(InputTables(spark, data_dir).transfers())


def address_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank centrality of each address in the transfer network."""
    return pagerank.address_pagerank(InputTables(spark, data_dir).transfers())


def address_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the largest component into communities of addresses that transact mostly with each other."""
    return communities.address_communities(InputTables(spark, data_dir).transfers())


def trace_minted_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every address that minted tokens could have reached, with the earliest block and minimum hop count."""
    return tracing.trace_mints(InputTables(spark, data_dir).transfers())
