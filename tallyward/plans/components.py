"""Connected components of a graph given as an edge list.

This is the alternating large-star, small-star method of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). The number of edges never grows, and long chains take a logarithmic number of iterations.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, greatest, least, lit, pmod, when

from tallyward.plans.lineage import checkpoint
from tallyward.plans.shapes import explode_rows
from tallyward.session import parallelism


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return every ``node`` connected to another, with the smallest node of its component as ``root``.

    ``raw_edges`` has two columns of the same type. Edge direction and duplicates are ignored.
    """
    edges = checkpoint(_canonicalise_edges(raw_edges))
    # Run small-star first to reduce dense components to about one edge per node, before later steps double the edges.
    edges = checkpoint(_small_star(edges))
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    roots = edges.select("low", "low").toDF("high", "low").distinct()
    return edges.unionByName(roots).toDF("node", "root")


def with_group_minimum(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Add ``minimum``, the smallest ``value`` among the rows with the same ``key``.

    Groups are salted by a hash of the value. Only the partial minima are combined in one task, and the result
    is joined back on key and salt, so a group of any size is distributed across the cluster.
    """
    salted_df = rows.withColumn(
        "slice", pmod(F.hash(value), lit(parallelism(rows.sparkSession)))
    )
    minima = (
        salted_df.groupBy(key, "slice")
        .agg(F.min(value).alias("minimum"))
        .withColumn("minimum", F.min("minimum").over(Window.partitionBy(key)))
    )
    return salted_df.join(minima, [key, "slice"]).drop("slice")


def _canonicalise_edges(raw_edges: DataFrame) -> DataFrame:
    edges = raw_edges.toDF("one", "other").filter(col("one") != col("other"))
    return edges.select(
        greatest("one", "other").alias("high"), least("one", "other").alias("low")
    ).distinct()


def _both_ways(edges: DataFrame) -> DataFrame:
    high, low = col("high"), col("low")
    return edges.select(
        explode_rows(
            [{"node": high, "neighbour": low}, {"node": low, "neighbour": high}]
        )
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect the larger neighbours of every node to the minimum of that node and its neighbours."""
    return (
        with_group_minimum(_both_ways(edges), "node", "neighbour")
        .filter(col("neighbour") > col("node"))
        .select(col("neighbour").alias("high"), least("node", "minimum").alias("low"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the minimum of those neighbours."""
    source_node = when(col("low") == col("minimum"), col("high")).otherwise(col("low"))
    return _canonicalise_edges(
        with_group_minimum(edges, "high", "low").select(source_node, "minimum")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is a root or has a root as its only neighbour."""
    has_smaller_neighbour = bool_or(col("neighbour") < col("node"))
    nodes = (
        _both_ways(edges)
        .groupBy("node")
        .agg((has_smaller_neighbour & (count("*") > 1)).alias("unsettled"))
    )
    return nodes.filter("unsettled").isEmpty()
