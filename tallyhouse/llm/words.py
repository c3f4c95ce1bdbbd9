"""Tokenize a batch of texts and hash the words without creating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tallyhouse.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    mix64,
    concat_ranges,
)

_SPACE = ord(" ")
_LONG_WORD = 32
_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def _build_translation_table(separators: bytes) -> bytes:
    """Build a translation table that lowercases A-Z and maps each separator to a space."""
    return (
        bytes(range(256))
        .lower()
        .translate(bytes.maketrans(separators, b" " * len(separators)))
    )


# Words are runs of ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)
# Words are runs of anything but ASCII whitespace.
NON_WHITESPACE = _build_translation_table(b" \t\n\v\f\r")


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. Text ``i`` spans word indices ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, translation_table: bytes) -> "Words":
        raw, offsets = flatten_bytes(texts)
        # A space after each text separates words; the padding allows an 8-byte read at any word.
        padded = np.insert(raw, offsets[1:], _SPACE).tobytes() + b" " * 8
        data = np.frombuffer(padded.translate(translation_table), np.uint8)
        word_boundaries = np.flatnonzero(np.diff(data != _SPACE, prepend=False))
        starts = word_boundaries[0::2].copy()
        ends = word_boundaries[1::2].copy()
        text_starts = offsets + np.arange(len(offsets))
        return cls(
            data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def spelled(self) -> pa.Array:
        return to_binary_array(
            self.data[self.data != _SPACE], sizes_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        sizes = self.ends - self.starts
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        hashes = mix64(chunks[self.starts] & _BYTE_MASKS[np.minimum(sizes, 8)])
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD, 8):
            remaining = sizes[pending] - offset
            chunk = (
                chunks[self.starts[pending] + offset]
                & _BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] + chunk)
            pending = pending[remaining > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return mix64(hashes + sizes.astype(np.uint64))

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles in order, and each text's offsets.

        A non-empty text with fewer than ``width`` words produces one shingle of all its words.
        """
        hashes, word_counts = self.hashes(), self.counts
        shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
        offsets = sizes_to_offsets(shingle_counts)
        window_hashes, short_texts = hashes.copy(), {}
        for step in range(1, width):
            text_indices = np.flatnonzero(word_counts == step)
            short_texts[step] = text_indices, window_hashes[self.bounds[text_indices]]
            window_hashes[:-step] = mix64(window_hashes[:-step]) + hashes[step:]
        shingles = window_hashes[concat_ranges(self.bounds[:-1], shingle_counts)]
        for text_indices, text_hashes in short_texts.values():
            shingles[offsets[text_indices]] = text_hashes
        return shingles, offsets
