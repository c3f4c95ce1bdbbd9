"""Convert documents to shingle sets ordered by corpus-wide shingle frequency.

Documents are hash-partitioned into blocks. Each block sends its pre-aggregated shingle counts to
the buckets that sum them, and receives a one-byte frequency level per shingle. Even a hot shingle
found in a third of all documents is therefore shuffled only once per block, and no global shingle
table is ever joined or broadcast.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from tallyhouse.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    find_run_starts,
)
from tallyhouse.llm.prefix_signatures import (
    allowed_misses,
    counts_to_levels,
    to_ordered_tokens,
)
from tallyhouse.llm.tasks import (
    arrow_schema,
    hash_bucket,
    estimate_bucket_count,
    to_arrow_table,
    slice_texts_by_size,
)
from tallyhouse.llm.words import NON_WHITESPACE, Words

_REQUEST_SCHEMA = "bucket int, sender int, keys binary, counts binary"
_REPLY_SCHEMA = "sender int, bucket int, levels binary"
_SHINGLE_SET_SCHEMA = (
    "doc_id long, repeats long, n_shingles long, digest binary, tokens binary"
)


def build_shingle_sets(
    docs: DataFrame, width: int, percent: int, block_bytes: int
) -> DataFrame:
    """Return ``doc_id``, ``repeats``, ``n_shingles``, ``digest`` and ``tokens`` per distinct row.

    ``tokens`` is the ordered shingle set and ``digest`` is its hash. Both are null if the set
    cannot have a partner at ``percent`` similarity: it is empty, its id is null, or too many of its
    shingles occur in no other document.
    """
    texts = _deduplicate_with_counts(
        docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    )
    n_buckets = estimate_bucket_count(texts, block_bytes)
    request_schema, reply_schema, set_schema = map(
        arrow_schema, (_REQUEST_SCHEMA, _REPLY_SCHEMA, _SHINGLE_SET_SCHEMA)
    )

    def count_shingles(block: pa.Table) -> pa.Table:
        shingles, _ = _extract_distinct_shingles(block["text"], width)
        keys, counts = np.unique(
            _build_count_keys(shingles, n_buckets), return_counts=True
        )
        bucket_starts = find_run_starts(keys >> 32)
        bounds = np.append(bucket_starts, len(keys))
        sender = pa.repeat(block["block"][0], len(bucket_starts))
        packed = (
            to_binary_array(values.astype(np.uint32), bounds)
            for values in (keys, counts)
        )
        return to_arrow_table(
            [keys[bucket_starts] >> 32, sender, *packed], request_schema
        )

    def compute_levels(requests: pa.Table) -> pa.Table:
        (keys, bounds), (counts, _) = flatten_bytes(requests["keys"]), flatten_bytes(
            requests["counts"]
        )
        _, key_indices = np.unique(keys.view(np.uint32), return_inverse=True)
        levels = counts_to_levels(np.bincount(key_indices, counts.view(np.uint32)))[
            key_indices
        ]
        routing_columns = (requests[name].to_numpy() for name in ("sender", "bucket"))
        return to_arrow_table(
            [*routing_columns, to_binary_array(levels, bounds // 4)], reply_schema
        )

    def build_ordered_sets(block: pa.Table, replies: pa.Table) -> pa.Table:
        shingles, bounds = _extract_distinct_shingles(block["text"], width)
        _, key_indices = np.unique(
            _build_count_keys(shingles, n_buckets), return_inverse=True
        )
        levels = flatten_bytes(replies.sort_by("bucket")["levels"])[0][key_indices]
        doc_ids = block["doc_id"].combine_chunks()
        sizes = np.diff(bounds)
        singleton_counts = np.diff(sizes_to_offsets(levels == 0)[bounds])
        is_candidate = (sizes > 0) & (
            singleton_counts <= allowed_misses(sizes, percent)
        )
        digests = [None] * len(block)
        tokens = [None] * len(block)
        for row in np.flatnonzero(
            is_candidate & doc_ids.is_valid().to_numpy(zero_copy_only=False)
        ):
            doc_slice = slice(bounds[row], bounds[row + 1])
            tokens[row] = to_ordered_tokens(
                shingles[doc_slice], levels[doc_slice]
            ).tobytes()
            digests[row] = xxhash.xxh3_128_digest(tokens[row])
        return to_arrow_table(
            [doc_ids, block["repeats"].to_numpy(), sizes, digests, tokens], set_schema
        )

    # Repartition once so that both passes over the blocks reuse the same shuffle.
    partitioned_texts = texts.withColumn(
        "block", hash_bucket(n_buckets, "doc_id", "text")
    ).repartition("block")
    blocks = partitioned_texts.groupBy("block")
    replies = (
        blocks.applyInArrow(count_shingles, _REQUEST_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(compute_levels, _REPLY_SCHEMA)
    )
    return blocks.cogroup(replies.groupBy("sender")).applyInArrow(
        build_ordered_sets, _SHINGLE_SET_SCHEMA
    )


def _deduplicate_with_counts(texts: DataFrame) -> DataFrame:
    """Deduplicate rows and record each row's occurrence count in ``repeats``.

    Duplicates would otherwise all hash to the same block. If ``doc_id`` is already unique, the
    aggregation is skipped to avoid shuffling the texts.
    """
    if texts.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return texts.withColumn("repeats", lit(1).cast("long"))
    return texts.groupBy("doc_id", "text").agg(count("*").alias("repeats"))


def _extract_distinct_shingles(
    texts: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    sets = []
    for row_slice in slice_texts_by_size(texts):
        shingles, bounds = Words.of(texts[row_slice], NON_WHITESPACE).shingles(width)
        for doc_shingles in np.split(shingles, bounds[1:-1]):
            doc_shingles.sort()
            sets.append(doc_shingles[find_run_starts(doc_shingles)])
    return np.concatenate(sets), sizes_to_offsets(
        [len(doc_shingles) for doc_shingles in sets]
    )


def _build_count_keys(shingles: np.ndarray, n_buckets: int) -> np.ndarray:
    """Build aggregation keys from each shingle's bucket (high bits) and its low 32 hash bits.

    The few shingles whose keys collide are counted together. This can only overestimate their
    frequency and loses no matches: any token order is valid as long as all sets use the same one.
    """
    return ((shingles >> 32) * np.uint64(n_buckets) >> 32 << 32) | (
        shingles & 0xFFFFFFFF
    )
