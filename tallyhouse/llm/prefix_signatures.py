"""Prefix-filter signatures for set similarity joins: token combinations from an extended prefix.

Implements the partitioned k-wise scheme of Wang et al., "Local Similarity Search for Unstructured
Text" (2016). A token packs a shingle's frequency level into the high bits and its hash into the low
bits, so rare tokens sort first. Tokens are partitioned into classes. A rare token is a signature by
itself. In a class of frequent tokens, a signature is a combination of k tokens, and the prefix is
extended by the k - 1 tokens that can match without forming one.
"""

import numpy as np

from tallyhouse.llm.arrays import (
    mix64,
    sizes_to_parent_indices,
    concat_ranges,
    find_run_starts,
)

# Frequency thresholds at which shingles are indexed in pairs and in triples, respectively.
COMBINATION_COUNTS = 64, 4096

_LEVEL_SHIFT = 58
# Each level is partitioned into about one class per 2 ** 3 tokens in the set.
_CLASS_SIZE_BITS = 3


def counts_to_levels(counts: np.ndarray) -> np.ndarray:
    """Quantize counts into frequency levels, two per doubling. Only a count of 1 has level 0."""
    return np.minimum(2 * np.log2(counts), 63).astype(np.uint8)


def to_ordered_tokens(shingles: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Convert shingles to tokens sorted in the global order, rarest first."""
    return np.sort(
        levels.astype(np.uint64) << _LEVEL_SHIFT | shingles >> (64 - _LEVEL_SHIFT)
    )


def allowed_misses(size, percent: int):
    """Return how many of a set's tokens a partner may lack at ``percent`` Jaccard similarity."""
    return size * (100 - percent) // 100


def compute_signatures(tokens: np.ndarray, percent: int) -> np.ndarray:
    """Compute signatures such that sets with at least ``percent`` Jaccard similarity share one.

    Larger sets use more classes to limit the number of combinations. A pair is matched using the
    larger set's classes, so each set also emits signatures for every class count up to that of its
    largest possible partner.
    """
    max_misses = allowed_misses(len(tokens), percent)
    min_bits, max_bits = (
        max(size.bit_length() - 1 - _CLASS_SIZE_BITS, 0)
        for size in (len(tokens), len(tokens) * 100 // percent)
    )
    signatures = [
        _prefix_combinations(tokens, max_misses, bits)
        for bits in range(min_bits, max_bits + 1)
    ]
    sorted_signatures = np.sort(np.concatenate(signatures))
    return sorted_signatures[find_run_starts(sorted_signatures)]


def _prefix_combinations(
    tokens: np.ndarray, max_misses: int, class_bits: int
) -> np.ndarray:
    levels = tokens >> _LEVEL_SHIFT
    classes = tokens >> (_LEVEL_SHIFT - class_bits)
    widths = 1 + np.searchsorted(
        counts_to_levels(np.array(COMBINATION_COUNTS)), levels, side="right"
    )
    # If no combination is shared, each token after the first k - 1 in its class implies a miss.
    rank_in_class = np.arange(len(tokens)) - np.searchsorted(classes, classes)
    guaranteed_misses = np.cumsum(rank_in_class >= widths - 1)
    prefix_len = min(
        np.searchsorted(guaranteed_misses, max_misses, side="right") + 1, len(tokens)
    )

    last_indices = np.flatnonzero(levels[:prefix_len] > 0)
    class_ends = np.searchsorted(
        classes[:prefix_len], classes[:prefix_len], side="right"
    )
    hashes, signatures = tokens[last_indices], []
    for width in range(1, len(COMBINATION_COUNTS) + 2):
        is_complete = widths[last_indices] == width
        signatures.append(hashes[is_complete])
        hashes = hashes[~is_complete]
        last_indices = last_indices[~is_complete]
        n_extensions = class_ends[last_indices] - last_indices - 1
        hashes = hashes[sizes_to_parent_indices(n_extensions)]
        last_indices = concat_ranges(last_indices + 1, n_extensions)
        hashes = mix64(hashes) + tokens[last_indices]
    if guaranteed_misses[-1] <= max_misses:
        # Similar sets can lack a shared combination only if both are too short to guarantee one.
        # Fall back to single-token signatures from the standard prefix for these sets.
        signatures.append(tokens[: max_misses + 1][levels[: max_misses + 1] > 0])
    return np.concatenate(signatures)
