"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size rather than with its diameter, and a
node's neighbours are never collected into a list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tallyhouse.session import materialize


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each node to the root (smallest node) of its connected component.

    ``input_edges`` has two columns, the endpoints of an undirected edge. Returns ``node`` and
    ``parent``, with no rows for the roots themselves.
    """
    endpoints = input_edges.columns
    edges = input_edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("parent")
    )
    edges = materialize(edges.filter(col("node") != col("parent")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's own minimum parent, if it has one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = edges.join(grandparents, "parent", "left")
    return joined.select("node", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's minimum parent."""
    node = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    joined = edges.join(_get_min_parents(edges), "node")
    return joined.select(node.alias("node"), col("lowest").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has degree 1."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("has_parent", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("has_parent").alias("child"), count("*").alias("n")
    )
    return degrees.filter((col("child") == 1) & (col("n") > 1)).isEmpty()
