"""Find benchmark passages in documents by Wu-Manber multi-pattern search over words.

Implements Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994), with benchmark
windows as patterns and words as symbols. Documents are never shuffled: the lookup tables are sent
to the tasks, for one bounded bucket of the benchmark at a time.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    col,
    concat,
    greatest,
    lit,
    sort_array,
    struct,
)

from tallyhouse.llm.arrays import (
    find_sorted_matches,
    to_list_array,
    mix64,
    sizes_to_parent_indices,
    concat_ranges,
)
from tallyhouse.llm.tasks import hash_bucket, estimate_bucket_count, map_text_to_struct
from tallyhouse.llm.words import ALPHANUMERIC, Words
from tallyhouse.session import materialize

_MATCHES_SCHEMA = (
    "n_words long, spans array<struct<start: long, end: long>>, items array<string>"
)
_LANE_WORDS = 128


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    bytes_per_pass: int = 8 << 20,
) -> DataFrame:
    """Flag the word spans of each ``text`` that match a window of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text`` columns. Words are runs of ASCII letters, digits and
    non-ASCII characters, with A-Z lower-cased. A window is ``window`` consecutive words of an
    item; a shorter item is a single window, and an item without words has none.

    Returns every row of ``docs``, including duplicates, with these columns added or replaced:

    - ``n_words``: the word count, 0 for a null or empty text;
    - ``hit_spans``: the matched word ranges, zero-based and end-exclusive;
    - ``n_hit``: the number of words covered by those ranges;
    - ``item_ids``: the distinct matched item ids, as sorted strings. An item with a null id
      contributes spans but is not listed.

    The corpus is scanned once for every ``bytes_per_pass`` of benchmark text.
    """
    if not 0 < window < 256:
        raise ValueError("A window has 1 to 255 words.")
    items = benchmark.select(
        *(col(name).cast("string") for name in ("item_id", "text"))
    )
    items = items.distinct()
    num_passes = estimate_bucket_count(items, bytes_per_pass)
    for pass_idx in range(num_passes):
        bucket = items.filter(
            hash_bucket(num_passes, "item_id", "text") == pass_idx
        ).toArrow()
        matches = map_text_to_struct(
            col("text"), _BenchmarkMatcher(bucket, window).search, _MATCHES_SCHEMA
        )
        spans = matches["spans"]
        item_ids = matches["items"]
        if pass_idx:
            docs = materialize(docs)
            spans = concat("hit_spans", spans)
            item_ids = concat("item_ids", item_ids)
        docs = docs.withColumns(
            {
                "n_words": matches["n_words"],
                "hit_spans": sort_array(spans),
                "item_ids": sort_array(array_distinct(array_compact(item_ids))),
            }
        )
    return docs.withColumn("n_hit", _span_union_length(col("hit_spans")))


def _span_union_length(spans: Column) -> Column:
    """Return the length of the union of sorted spans. Spans from different passes may overlap."""

    def make_state(total: Column, max_end: Column) -> Column:
        return struct(
            total.cast("long").alias("total"), max_end.cast("long").alias("reach")
        )

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        return make_state(
            acc["total"] + max_end - greatest(acc["reach"], span["start"]), max_end
        )

    return aggregate(spans, make_state(lit(0), lit(0)), merge_span)["total"]


class _BenchmarkMatcher:
    """Match texts against a subset of the benchmark items.

    Each window length has its own index, so that one short item does not shorten every shift.
    """

    def __init__(self, items: pa.Table, window: int):
        words = Words.of(items["text"], ALPHANUMERIC)
        self._item_ids = items["item_id"].combine_chunks()
        self._vocabulary = words.spelled().unique()
        symbols = self._symbols(words)
        lengths = np.minimum(words.counts, window)
        self._tables = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_idx = np.flatnonzero(lengths == length)
            window_counts = words.counts[item_idx] - length + 1
            starts = concat_ranges(words.bounds[item_idx], window_counts)
            self._tables.append(
                _WindowIndex(
                    symbols,
                    starts,
                    item_idx[sizes_to_parent_indices(window_counts)],
                    length,
                )
            )

    def _symbols(self, words: Words) -> np.ndarray:
        """Encode words as benchmark vocabulary ids. Out-of-vocabulary words share one extra id."""
        word_ids = pc.index_in(words.spelled(), value_set=self._vocabulary)
        return word_ids.fill_null(len(self._vocabulary)).to_numpy().view(np.uint32)

    def search(self, texts: pa.Array) -> list:
        words = Words.of(texts, ALPHANUMERIC)
        symbols = self._symbols(words)
        # Pad each text with one extra position so that spans never merge across texts.
        hit_mask = np.zeros(len(symbols) + len(texts), bool)
        matches = [np.zeros((0, 2), np.int64)]
        for table in self._tables:
            starts, windows = table.occurrences(symbols)
            text_idx = words.text_of(starts)
            in_bounds = starts + table.length <= words.bounds[text_idx + 1]
            for offset in range(table.length):
                hit_mask[(starts + text_idx)[in_bounds] + offset] = True
            matches.append(table.items_of(text_idx[in_bounds], windows[in_bounds]))
        padded_bounds = words.bounds + np.arange(len(words.bounds))
        span_bounds = np.flatnonzero(np.diff(hit_mask, prepend=False)).reshape(-1, 2)
        text_idx = np.searchsorted(padded_bounds, span_bounds[:, 0], side="right") - 1
        spans = pa.StructArray.from_arrays(
            span_bounds.T - padded_bounds[text_idx], ["start", "end"]
        )
        item_text_idx, item_idx = np.unique(np.concatenate(matches), axis=0).T
        item_ids = to_list_array(
            self._item_ids.take(item_idx), item_text_idx, len(texts)
        )
        return [words.counts, to_list_array(spans, text_idx, len(texts)), item_ids]


class _WindowIndex:
    """Shift table and suffix buckets for the distinct windows of one length."""

    def __init__(
        self, symbols: np.ndarray, starts: np.ndarray, item_idx: np.ndarray, length: int
    ):
        self.length = length
        self._symbols = symbols
        self._block = min(3, (length + 1) // 2)
        self._bits = max(16, len(symbols).bit_length() + 3)

        patterns = symbols[starts[:, None] + np.arange(length)]
        _, first_idx, window_ids = np.unique(
            patterns, axis=0, return_index=True, return_inverse=True
        )
        window_order = np.argsort(window_ids)
        self._item_windows = window_ids[window_order]
        self._items = item_idx[window_order]
        self._starts = starts[first_idx]

        max_shift = length - self._block + 1
        self._shifts = np.full(1 << self._bits, max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            self._shifts[self._slots(symbols, self._starts + length - 1 - shift)] = (
                shift
            )
        keys = self._bucket_keys(symbols, self._starts)
        self._bucketed = np.argsort(keys)
        self._keys = keys[self._bucketed]

    def occurrences(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and window id of each match in a symbol sequence."""
        starts = self._possible_ends(text) - self.length + 1
        candidate_idx, entry_idx = find_sorted_matches(
            self._keys, self._bucket_keys(text, starts)
        )
        starts = starts[candidate_idx]
        windows = self._bucketed[entry_idx]
        for offset in range(self.length):
            is_match = (
                text[starts + offset] == self._symbols[self._starts[windows] + offset]
            )
            starts = starts[is_match]
            windows = windows[is_match]
        return starts, windows

    def items_of(self, text_idx: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Map window matches to (text index, item index) pairs."""
        text_idx, windows = np.divmod(
            np.unique(text_idx * len(self._keys) + windows), len(self._keys)
        )
        match_idx, entry_idx = find_sorted_matches(self._item_windows, windows)
        return np.column_stack([text_idx[match_idx], self._items[entry_idx]])

    def _possible_ends(self, text: np.ndarray) -> np.ndarray:
        """Return the positions with zero shift. The scan is vectorized, one cursor per chunk."""
        cursors = np.arange(self.length - 1, len(text), _LANE_WORDS)
        limits = np.minimum(cursors + _LANE_WORDS, len(text))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slots(text, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_bounds = cursors < limits
            cursors = cursors[in_bounds]
            limits = limits[in_bounds]
        return np.concatenate(candidate_ends)

    def _slots(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the shift table slot of the block ending at each position."""
        return _hash_windows(symbols, ends - self._block + 1, self._block) >> (
            64 - self._bits
        )

    def _bucket_keys(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Build window lookup keys: the last block's slot (high bits) and a prefix hash (low)."""
        bucket = self._slots(symbols, starts + self.length - 1) << (64 - self._bits)
        return bucket | (
            _hash_windows(symbols, starts, self.length - self._block) >> self._bits
        )


def _hash_windows(symbols: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = np.ones(len(starts), np.uint64)
    for offset in range(length):
        hashes = mix64(hashes + symbols[starts + offset])
    return hashes
