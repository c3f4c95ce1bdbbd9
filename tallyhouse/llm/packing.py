"""Pack documents into fixed-capacity sequences using shortest-pack-first histogram packing.

The method follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021).
Only the length histogram is collected to the driver, so the plan size is independent of the corpus
size. Each piece is assigned a slot in the plan by its rank among pieces of the same length.
"""

import heapq
import math
from collections import Counter
from collections.abc import Mapping
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    row_number,
    rpad,
    sort_array,
    struct,
)

from tallyhouse.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
)
from tallyhouse.llm.tasks import (
    arrow_schema,
    to_record_batch,
    hash_bucket,
    to_arrow_table,
    slice_texts_by_size,
)
from tallyhouse.llm.tokens import SLICE_BYTES, Encoder, Encoding
from tallyhouse.operators.tasks import Batches
from tallyhouse.session import materialize

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLOT_SCHEMA = (
    "length long, first_rank long, end_rank long, repeats long, "
    "first_sequence long, first_offset long"
)

# The piece lengths in a sequence, longest first, and the number of sequences with that layout.
Pattern = tuple[tuple[int, ...], int]


def tokenize_into_pieces(
    docs: DataFrame, encoding: Encoding, capacity: int = 2048, id_bytes: int = 4
) -> DataFrame:
    """Tokenize each ``text`` and split its ids, end id included, into pieces of up to ``capacity``.

    Returns ``doc_id``, ``start`` (the token offset in the document), ``length``, ``doc_tokens``
    and ``ids``, as little-endian unsigned integers of ``id_bytes`` each; an id that overflows
    fails the job. Null or empty text yields only the end id. Every row is treated as a document,
    even if its ``doc_id`` is null or duplicated. Other columns are ignored.
    """
    schema = arrow_schema(_PIECE_SCHEMA)

    def tokenize_batches(batches: Batches) -> Batches:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(encoding)
            for row_slice in slice_texts_by_size(batch["text"], SLICE_BYTES):
                ids, bounds = encoder.encode(batch["text"][row_slice])
                if int(ids.max()) >> 8 * id_bytes:
                    raise ValueError(
                        f"The id {ids.max()} does not fit {id_bytes} bytes."
                    )
                doc_lengths = np.diff(bounds)
                piece_counts = -(-doc_lengths // capacity)
                doc_indices = sizes_to_parent_indices(piece_counts)
                starts = (
                    concat_ranges(np.zeros_like(piece_counts), piece_counts) * capacity
                )
                lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)
                doc_ids = batch["doc_id"][row_slice].take(doc_indices)
                pieces = to_binary_array(
                    ids.astype(f"<u{id_bytes}", copy=False), sizes_to_offsets(lengths)
                )
                yield to_record_batch(
                    [doc_ids, starts, lengths, doc_lengths[doc_indices], pieces], schema
                )

    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    return texts.mapInArrow(tokenize_batches, _PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, pieces_per_part: int = 1 << 12
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    ``pieces`` requires ``doc_id``, ``start`` and a ``length`` from 1 to ``capacity``. Existing
    ``sequence_id`` and ``offset`` columns are replaced; all others are preserved. The order of
    equal-length pieces is determined by ``doc_id`` and ``start``, so packing is deterministic.
    Empty input produces no sequences.

    Lengths can be heavily skewed, so each is ranked in hash buckets of about ``pieces_per_part``.
    """
    pieces = materialize(pieces)
    histogram = pieces.groupBy("length").count().limit(capacity + 1).collect()
    if not all(length and 0 < length <= capacity for length, _ in histogram):
        raise ValueError(f"Every piece must have 1 to {capacity} ids.")
    spark = pieces.sparkSession
    # At most two patterns per length, each with fewer than sqrt(2 * capacity) distinct lengths.
    slots = _broadcast_integers(
        spark, _slots(plan_patterns(dict(histogram), capacity)), _SLOT_SCHEMA
    )
    part_counts = [
        (length, math.ceil(count / pieces_per_part)) for length, count in histogram
    ]
    part_counts = _broadcast_integers(spark, part_counts, "length long, parts long")
    assigned_pieces = (
        _rank_within_length(pieces.drop("sequence_id", "offset"), part_counts)
        .join(slots, "length")
        .filter("first_rank <= rank AND rank < end_rank")
    )
    return assigned_pieces.selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) div repeats AS sequence_id",
        "first_offset + (rank - first_rank) % repeats * length AS offset",
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = 2048, id_bytes: int = 4
) -> DataFrame:
    """Return each sequence's padded ``ids``, with the ``doc_ids`` and ``lengths`` of its pieces."""
    pieces = sort_array(collect_list(struct("offset", "length", "doc_id", "ids")))
    ids = aggregate(
        pieces["ids"], lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return packed.groupBy("sequence_id").agg(
        rpad(ids, id_bytes * capacity, lit(pad_id.to_bytes(id_bytes, "little"))).alias(
            "ids"
        ),
        pieces["doc_id"].alias("doc_ids"),
        pieces["length"].alias("lengths"),
    )


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Assign lengths, longest first, to the shortest packs with room, opening new ones as needed."""
    packs: list[tuple[int, tuple[int, ...], int]] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and packs and packs[0][0] + length <= capacity:
            used, lengths, count = heapq.heappop(packs)
            n_assigned = min(count, remaining)
            heapq.heappush(packs, (used + length, (*lengths, length), n_assigned))
            if count > n_assigned:
                heapq.heappush(packs, (used, lengths, count - n_assigned))
            remaining -= n_assigned
        # Fill each new pack with as many pieces of this length as fit. Otherwise a frequent short
        # length would open more packs than all the shorter pieces could fill.
        max_repeats = capacity // length
        for repeats, count in (max_repeats, remaining // max_repeats), (
            remaining % max_repeats,
            1,
        ):
            if repeats and count:
                heapq.heappush(packs, (repeats * length, (length,) * repeats, count))
    return [(lengths, count) for _, lengths, count in sorted(packs, reverse=True)]


def _slots(patterns: list[Pattern]) -> list[tuple]:
    """Return a slot row for each length in each pattern, with the range of piece ranks it holds."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for lengths, count in patterns:
        offset = 0
        for length, run in groupby(lengths):
            repeats = len(list(run))
            first_rank = next_rank[length]
            next_rank[length] += repeats * count
            slots.append(
                (length, first_rank, next_rank[length], repeats, sequence_id, offset)
            )
            offset += repeats * length
        sequence_id += count
    return slots


def _broadcast_integers(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    """Broadcast a packing plan table. Its size depends on the capacity, not on the corpus."""
    schema = arrow_schema(ddl)
    columns = np.array(rows, np.int64).reshape(-1, len(schema)).T
    return broadcast(spark.createDataFrame(to_arrow_table(columns, schema)))


def _rank_within_length(pieces: DataFrame, part_counts: DataFrame) -> DataFrame:
    """Return each ``piece`` with its ``length`` and 0-based ``rank`` among pieces of that length."""
    part = hash_bucket(col("parts"), "piece.doc_id", "piece.start").alias("part")
    with_part_counts = pieces.select(struct("*").alias("piece"), "length").join(
        part_counts, "length"
    )
    bucketed = with_part_counts.select("piece", "length", part)
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("part"))
    part_sizes = bucketed.groupBy("length", "part").count()
    part_offsets = part_sizes.select(
        "length", "part", (running_total - col("count")).alias("before")
    )
    part_window = Window.partitionBy("length", "part").orderBy(
        "piece.doc_id", "piece.start"
    )
    rank = col("before") + row_number().over(part_window) - 1
    return bucketed.join(part_offsets, ["length", "part"]).select(
        "piece", "length", rank.alias("rank")
    )
