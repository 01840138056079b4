"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation and a join, so no task collects a node's adjacency list, regardless of its degree.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.frames import join_skewed, stack_rows
from blotter.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `component`, the smallest node reachable from it. These root nodes are omitted.

    `edges` has two columns of the same orderable type. Edge direction, duplicates, self-loops and edges with a null
    endpoint are ignored. Each iteration is materialized to shared storage, so losing an executor costs at most one
    iteration.
    """
    valid_edges = edges.toDF("one", "other").filter(F.col("one") != F.col("other"))
    directed_edges = valid_edges.select(
        F.greatest("one", "other").alias("node"),
        F.least("one", "other").alias("parent"),
    )
    parent_edges = materialize(directed_edges.distinct())
    while not _is_star_forest(parent_edges):
        parent_edges = materialize(_small_star(_large_star(parent_edges)))
    return parent_edges.withColumnRenamed("parent", "component")


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the `component` of each row's `node`. An isolated node is its own component."""
    return join_skewed(df, components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "parent")
    return join_skewed(edges, min_neighbours, "parent", "left").select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = join_skewed(edges, _min_neighbours(edges), "node")
    return joined.select(
        child.alias("node"), F.col("lowest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = [
        {"end": F.col("node"), "has_parent": F.lit(True)},
        {"end": F.col("parent"), "has_parent": F.lit(False)},
    ]
    has_extra_edges = F.bool_or("has_parent") & (F.count("*") > 1)
    return (
        edges.select(stack_rows(endpoints))
        .groupBy("end")
        .agg(has_extra_edges.alias("open"))
        .filter("open")
        .count()
        == 0
    )
