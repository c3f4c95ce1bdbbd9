"""Group documents by the Jaccard similarity of their word shingles, with no false negatives.

Sets that share a prefix signature are candidates, but candidate pairs are never materialized.
Signatures with the same minimum document id form a *cell*. Each set is sent once to each of its
cells, where a task verifies just enough pairs to connect all similar sets.
"""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.llm.arrays import sizes_to_offsets, sizes_to_parent_indices
from tallyhouse.llm.components import find_component_roots
from tallyhouse.llm.link_counts import count_partners
from tallyhouse.llm.prefix_signatures import compute_signatures
from tallyhouse.llm.shingle_sets import build_shingle_sets
from tallyhouse.llm.tasks import (
    Materializer,
    arrow_schema,
    to_record_batch,
    map_rows,
    hash_bucket,
    work_tables,
)
from tallyhouse.operators.tasks import Batches
from tallyhouse.session import materialize

_SIGNATURE_SCHEMA = "signature long, doc_id long, weight int"
# A set's weight is its token count plus this overhead, which also bounds the sets per tile.
_SET_WEIGHT = 256
_REPEAT_CHUNK_SIZE = 1 << 14


def find_similar_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    tile_weight: int = 1 << 20,
    block_bytes: int = 4 << 20,
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each (``doc_id``, ``text``) row.

    Text is split on ASCII whitespace, with A-Z lower-cased. A document's set holds the hashes of
    its distinct shingles of ``shingle_words`` words; a shorter document is a single shingle. Two
    documents are linked if their Jaccard similarity is at least ``percent``, and ``component_id``
    is the smallest ``doc_id`` in the connected component.

    A null text, or one without words, has an empty set and no links. A row with a null id has no
    links and a null component. Rows that share an id are each compared by their own text and share
    a component. Other columns are ignored.

    ``count_links`` adds ``n_links``, the number of other directly linked rows. This requires all
    pairwise comparisons within a group of near-duplicates, whereas grouping alone needs few.

    A task holds about ``block_bytes`` of text at a time, or twice ``tile_weight`` tokens; larger
    cells are split into tiles. Neither setting affects the result.
    """
    if not (0 < percent <= 100 and shingle_words > 0):
        raise ValueError(
            "Shingles need a word, and the similarity is 1 to 100 percent."
        )
    with work_tables(docs.sparkSession) as store:
        rows = store(build_shingle_sets(docs, shingle_words, percent, block_bytes))
        candidates = rows.filter("digest IS NOT NULL")
        min_id = F.min("doc_id").alias("doc_id")
        tokens = any_value("tokens").alias("tokens")
        sets = store(
            candidates.groupBy("digest").agg(
                min_id, tokens, F.sum("repeats").alias("copies")
            )
        )
        canonical_ids = sets.selectExpr("digest", "doc_id AS other_id")
        duplicate_links = candidates.join(canonical_ids, "digest").select(
            "doc_id", "other_id"
        )

        cells = _build_cells(sets, percent, tile_weight, store)
        links = _verify_candidates(
            _assign_overlapping_tiles(cells), sets, percent
        ).union(duplicate_links)
        roots = find_component_roots(store(links))
        if not (large_cells := cells.filter("tiles > 1")).isEmpty():
            tiles = _assign_residual_tiles(
                _with_components(large_cells, roots), tile_weight, store
            )
            if not (
                residual_links := store(_verify_candidates(tiles, sets, percent))
            ).isEmpty():
                roots = find_component_roots(residual_links.union(roots))
        if count_links:
            rows = _with_link_counts(rows, sets, percent, tile_weight, store)
        return materialize(
            _explode_repeats(_with_components(rows.drop("digest", "tokens"), roots))
        )


def find_spanning_links(
    sets: list[np.ndarray], percent: int
) -> Iterator[tuple[int, int]]:
    """Yield index pairs that form a spanning forest of the similarity graph.

    Each set is compared with the unvisited sets. Sets are stored as their symmetric difference from
    the first, which preserves distances and keeps near-duplicates small.
    """
    sizes = np.array([len(tokens) for tokens in sets])
    diffs = [np.setxor1d(tokens, sets[0], assume_unique=True) for tokens in sets]
    diff_sizes = np.array([len(diff) for diff in diffs])
    vocabulary, token_ids = np.unique(np.concatenate(diffs), return_inverse=True)
    diffs = np.split(token_ids, sizes_to_offsets(diff_sizes)[1:-1])
    in_probe = np.zeros(len(vocabulary), bool)

    unvisited = np.ones(len(sets), bool)
    set_idx = sizes_to_parent_indices(diff_sizes)
    stack = []
    while unvisited.any():
        probe = stack.pop() if stack else int(unvisited.argmax())
        unvisited[probe] = False
        in_probe[diffs[probe]] = True
        overlap = np.bincount(set_idx[in_probe[token_ids]], minlength=len(sets))
        in_probe[diffs[probe]] = False
        distance = diff_sizes + diff_sizes[probe] - 2 * overlap
        total = sizes + sizes[probe]
        is_similar = unvisited & (
            100 * (total - distance) >= percent * (total + distance)
        )
        for neighbour in np.flatnonzero(is_similar).tolist():
            stack.append(neighbour)
            yield probe, neighbour
        unvisited &= ~is_similar
        if 2 * diff_sizes[unvisited].sum() < len(set_idx):
            token_ids = token_ids[unvisited[set_idx]]
            set_idx = set_idx[unvisited[set_idx]]


def _build_cells(
    sets: DataFrame, percent: int, tile_weight: int, store: Materializer
) -> DataFrame:
    """Return the members of each ``cell``, with their ``weight`` and its number of ``tiles``."""
    schema = arrow_schema(_SIGNATURE_SCHEMA)

    def emit_signatures(batches: Batches) -> Batches:
        for batch in batches:
            token_sets = [
                np.frombuffer(raw, np.uint64) for raw in batch["tokens"].to_pylist()
            ]
            signatures = [
                compute_signatures(tokens, percent).view(np.int64)
                for tokens in token_sets
            ]
            row_idx = sizes_to_parent_indices(
                [len(row_signatures) for row_signatures in signatures]
            )
            weights = np.array([len(tokens) + _SET_WEIGHT for tokens in token_sets])[
                row_idx
            ]
            yield to_record_batch(
                [np.concatenate(signatures), batch["doc_id"].take(row_idx), weights],
                schema,
            )

    index = store(
        sets.select("doc_id", "tokens").mapInArrow(emit_signatures, _SIGNATURE_SCHEMA)
    )
    id_bounds = F.min("doc_id").alias("cell"), F.max("doc_id").alias("last")
    shared_signatures = index.groupBy("signature").agg(*id_bounds).filter("cell < last")
    members = store(
        index.join(shared_signatures, "signature")
        .select("cell", "doc_id", "weight")
        .distinct()
    )
    num_tiles = ceil(F.sum("weight") / tile_weight).alias("tiles")
    return members.join(members.groupBy("cell").agg(num_tiles), "cell")


def _assign_overlapping_tiles(cells: DataFrame) -> DataFrame:
    """Hash each member into up to two tiles, which connects near-duplicates in linear time."""
    buckets = (
        hash_bucket(col("tiles"), "cell", "doc_id", lit(salt)) for salt in range(2)
    )
    tile = explode(array_distinct(array(*buckets))).alias("tile")
    return cells.select("cell", "doc_id", col("doc_id").alias("component_id"), tile)


def _assign_residual_tiles(
    members: DataFrame, tile_weight: int, store: Materializer
) -> DataFrame:
    """Assign tiles pairing each member outside a cell's largest component with all its members."""
    members = store(members)
    component_weights = members.groupBy("cell", "component_id").agg(
        F.sum("weight").alias("weight")
    )
    main_weight = F.max("weight")
    layout = component_weights.groupBy("cell").agg(
        F.max(struct("weight", "component_id"))["component_id"].alias("main"),
        ceil(main_weight / tile_weight).alias("main_blocks"),
        ceil((F.sum("weight") - main_weight) / tile_weight).alias("stray_blocks"),
    )
    residual_blocks = col("stray_blocks")
    main_blocks = col("main_blocks")
    is_main = col("component_id") == col("main")
    block = when(
        is_main, residual_blocks + hash_bucket(main_blocks, "doc_id")
    ).otherwise(hash_bucket(residual_blocks, "doc_id"))
    other_blocks = sequence(
        lit(0),
        when(is_main, residual_blocks).otherwise(residual_blocks + main_blocks) - 1,
    )
    replicated = members.join(layout.filter(residual_blocks > 0), "cell").withColumn(
        "other", explode(other_blocks)
    )
    tile = least(block, "other") * (residual_blocks + main_blocks) + greatest(
        block, "other"
    )
    return replicated.select("cell", "doc_id", "component_id", tile.alias("tile"))


def _verify_candidates(tiles: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return links that connect the components of similar sets within each tile."""

    def verify_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, tile in groupby(rows, lambda row: row[:2]):
            _, _, components, buffers = zip(*tile)
            token_sets = [np.frombuffer(buffer, np.uint64) for buffer in buffers]
            for left, right in find_spanning_links(token_sets, percent):
                if components[left] != components[right]:
                    yield components[left], components[right]

    tile_tokens = tiles.join(sets, "doc_id").select(
        "cell", "tile", "component_id", "tokens"
    )
    partitioned = tile_tokens.repartition("cell", "tile").sortWithinPartitions(
        "cell", "tile"
    )
    return map_rows(partitioned, verify_partition, "doc_id long, other_id long")


def _with_link_counts(
    rows: DataFrame,
    sets: DataFrame,
    percent: int,
    tile_weight: int,
    store: Materializer,
) -> DataFrame:
    """Add ``n_links``. Rows pruned from the candidates still link to their own duplicates."""
    # Different sets may share an id, so assign unique surrogate ids.
    sets = store(sets.withColumn("doc_id", monotonically_increasing_id()))
    partner_counts = count_partners(
        _build_cells(sets, percent, tile_weight, store), sets, percent
    )
    n_links = zeroifnull("n_partners") + col("copies") - 1
    link_counts = sets.join(partner_counts, "doc_id", "left").select(
        "digest", n_links.alias("n_links")
    )
    n_duplicates = when(
        isnotnull("doc_id") & (col("n_shingles") > 0), col("repeats") - 1
    )
    pruned_rows = rows.filter("digest IS NULL").withColumn(
        "n_links", zeroifnull(n_duplicates)
    )
    return rows.join(link_counts, "digest").unionByName(pruned_rows)


def _explode_repeats(rows: DataFrame) -> DataFrame:
    """Replicate each row ``repeats`` times, exploding in two steps to keep the arrays small."""
    remaining = explode(sequence("repeats", lit(1), lit(-_REPEAT_CHUNK_SIZE)))
    copy_number = explode(sequence(lit(1), least("repeats", lit(_REPEAT_CHUNK_SIZE))))
    return (
        rows.withColumn("repeats", remaining)
        .withColumn("repeats", copy_number)
        .drop("repeats")
    )


def _with_components(rows: DataFrame, roots: DataFrame) -> DataFrame:
    labelled = rows.join(roots.toDF("doc_id", "component_id"), "doc_id", "left")
    return labelled.withColumn("component_id", coalesce("component_id", "doc_id"))
