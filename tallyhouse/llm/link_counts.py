"""Count each set's similar partners without materializing the pairs.

Each cell is split into blocks, and every pair of blocks, including self-pairs, is compared in its
own tile. Two sets may share several cells, so a pair is counted only in the lowest-numbered one.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    sequence,
)

from tallyhouse.llm.arrays import find_sorted_matches, sizes_to_parent_indices
from tallyhouse.llm.tasks import map_rows, hash_bucket


def count_partners(cells: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return ``n_partners``, the sum of its partners' ``copies``, for each ``doc_id`` that has any.

    ``sets`` has one row per ``doc_id``, with its ``tokens`` and ``copies``. ``cells`` has one row
    per ``cell`` and member, with the cell's block count in ``tiles``.
    """

    def count_tile_partners(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (cell, low, high), tile_rows in groupby(rows, lambda row: row[:3]):
            *_, blocks, doc_ids, copies, token_bytes, cell_lists = zip(*tile_rows)
            tokens = [np.frombuffer(buffer, np.uint64) for buffer in token_bytes]
            earlier_cells = [
                np.array([c for c in cell_ids if c < cell], int)
                for cell_ids in cell_lists
            ]
            sides = np.array(doc_ids if low == high else blocks)
            copies = np.array(copies)
            for probe_idx, is_partner in enumerate(
                _find_new_partners(tokens, earlier_cells, percent)
            ):
                if n_partners := int(
                    copies[is_partner & (sides != sides[probe_idx])].sum()
                ):
                    yield doc_ids[probe_idx], n_partners

    # Each collected list is bounded by the set's signature count.
    cells_by_doc = cells.groupBy("doc_id").agg(collect_list("cell").alias("cells"))
    block = hash_bucket(col("tiles"), "cell", "doc_id").alias("block")
    other_block = explode(sequence(lit(0), col("tiles") - 1)).alias("other")
    block_pair = {"low": least("block", "other"), "high": greatest("block", "other")}
    tile_keys = "cell", *block_pair
    tiled_sets = (
        cells.select("cell", "doc_id", block, other_block)
        .withColumns(block_pair)
        .join(sets.join(cells_by_doc, "doc_id"), "doc_id")
        .select(*tile_keys, "block", "doc_id", "copies", "tokens", "cells")
        .repartition(*tile_keys)
        .sortWithinPartitions(*tile_keys)
    )
    partial_counts = map_rows(
        tiled_sets, count_tile_partners, "doc_id long, n_partners long"
    )
    return partial_counts.groupBy("doc_id").agg(F.sum("n_partners").alias("n_partners"))


def _find_new_partners(
    sets: Sequence[np.ndarray], earlier_cells: Sequence[np.ndarray], percent: int
) -> Iterator[np.ndarray]:
    """For each set, yield a mask of the similar sets that share none of its earlier cells.

    Sets are encoded as their symmetric difference from the first, which keeps near-duplicates small.
    """
    sizes = np.array([len(tokens) for tokens in sets])
    deltas = [np.setxor1d(tokens, sets[0], assume_unique=True) for tokens in sets]
    delta_sizes = np.array([len(delta) for delta in deltas])
    for probe_idx, (overlap, n_shared_cells) in enumerate(
        zip(_iter_intersection_sizes(deltas), _iter_intersection_sizes(earlier_cells))
    ):
        distance = delta_sizes + delta_sizes[probe_idx] - 2 * overlap
        total_size = sizes + sizes[probe_idx]
        yield (n_shared_cells == 0) & (
            100 * (total_size - distance) >= percent * (total_size + distance)
        )


def _iter_intersection_sizes(sets: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
    """For each set, yield its intersection size with every set, using an inverted index."""
    values = np.concatenate(sets)
    order = np.argsort(values)
    values = values[order]
    set_indices = sizes_to_parent_indices([len(members) for members in sets])[order]
    for members in sets:
        yield np.bincount(
            set_indices[find_sorted_matches(values, members)[1]], minlength=len(sets)
        )
