"""Connected components of large graphs: contract bounded partitions locally, then merge them."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, least

from tallyhouse.llm.tasks import hash_bucket
from tallyhouse.operators.components import find_connected_components


def find_component_roots(
    links: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Map each linked ``node`` to its ``parent``, the smallest node in its connected component.

    ``links`` is an edge list with two integer columns and is read twice. Root nodes get no row.
    """

    def contract_partition(partition: pa.Table) -> pa.Table:
        endpoints = np.stack(
            [partition["node"].to_numpy(), partition["parent"].to_numpy()]
        )
        nodes, indices = np.unique(endpoints, return_inverse=True)
        return pa.table(
            {"node": nodes, "parent": nodes[label_components(len(nodes), *indices)]}
        )

    node_cols = links.columns
    edges = links.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("parent")
    )
    edges = edges.filter("node != parent")
    num_partitions = max(1, math.ceil(edges.count() / links_per_task))
    grouped = edges.withColumn("part", hash_bucket(num_partitions, "node")).groupBy(
        "part"
    )
    return find_connected_components(
        grouped.applyInArrow(contract_partition, "node long, parent long")
    )


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node, numbered from 0, with the smallest node in its connected component."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
