"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm.frames import stored
from offerlens.operators.relational import lookup


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label each ``key`` in the edges (``a``, ``b``) with its smallest reachable key, ``component``.

    The smallest key of each component is omitted from the output. Every step is an aggregation or a
    join that adaptive query execution can split, so no task has to hold an entire component. Even a
    chain converges in a logarithmic number of iterations.
    """
    edges = pairs.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")
    )
    edges = stored(edges.filter(F.col("node") != F.col("parent")).distinct())
    while not _is_star_forest(edges):
        edges = stored(_link_to_grandparents(stored(_link_to_min_parent(edges))))
    return edges.toDF("key", "component")


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _link_to_min_parent(edges: DataFrame) -> DataFrame:
    """Link each node and its other parents to its minimum parent (small-star step)."""
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = lookup(edges, _get_min_parents(edges), "node")
    return joined.select(child.alias("node"), F.col("lowest").alias("parent"))


def _link_to_grandparents(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if any (large-star step)."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = lookup(edges, grandparents, "parent", "left")
    return joined.select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "key")
    )
    degrees = endpoints.groupBy("key").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("is_child") == 1) & (F.col("n") > 1)).count() == 0
