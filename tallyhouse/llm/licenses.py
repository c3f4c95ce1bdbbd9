"""Detect license texts in documents using winnowing fingerprints and banded alignment.

Templates are fingerprinted as in Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for
Document Fingerprinting" (2003). An inverted index of the fingerprints yields candidate templates
and positions in each document, and a banded local alignment verifies each candidate.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.llm.arrays import find_sorted_matches, sizes_to_parent_indices
from tallyhouse.llm.license_texts import TEMPLATES
from tallyhouse.llm.tasks import map_text_to_struct
from tallyhouse.llm.words import ALPHANUMERIC, Words

# Any run of GRAM_WORDS + WINNOW_GRAMS - 1 words shared with a template contains a fingerprint.
GRAM_WORDS, WINNOW_GRAMS = 3, 4
# Shorter templates are license names and must match exactly: one word can change the license.
NAME_WORDS = 12
MAX_TEMPLATE_WORDS = (1 << 19) - 1

_MATCHES_SCHEMA = (
    "matches array<struct<license: string, coverage: double, start: long, end: long>>"
)
_MAX_BAND_WIDTH = 32
_FILTER_BITS = 22
# Each alignment cell packs its score, matched word count and start position into one integer.
_MATCHED, _POINT = 1 << 21, 1 << 42


class Alignment(NamedTuple):
    """The number of template words matched in order between word offsets ``start`` and ``end``."""

    matched: int
    start: int
    end: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_coverage: float = 0.7,
) -> DataFrame:
    """Add or replace ``license_matches`` with the templates found in each row's full ``text``.

    ``templates`` are (license, text) pairs with at least three words per text. Matching ignores
    case, punctuation and line breaks. Each match has the ``license``, its ``coverage`` (the
    fraction of template words matched), and ``start`` and ``end`` in code points, end exclusive.
    Coverage must be at least ``min_coverage``, or 1 for templates shorter than ``NAME_WORDS`` words.

    Overlaps are resolved by the highest count of matched minus missed words, then by template
    order. Matches are sorted by position. Null or empty text has no matches.
    """
    scanner = _LicenseScanner(templates, min_coverage)
    scan_result = map_text_to_struct(col("text"), scanner.scan, _MATCHES_SCHEMA)
    return docs.withColumn("license_matches", scan_result["matches"])


def winnow(gram_hashes: np.ndarray) -> np.ndarray:
    """Return the distinct positions of each window's minimum hash, taking the rightmost on ties."""
    windows = sliding_window_view(gram_hashes, min(WINNOW_GRAMS, len(gram_hashes)))[
        :, ::-1
    ]
    return np.unique(
        np.arange(len(windows)) + windows.shape[1] - 1 - windows.argmin(axis=1)
    )


def align(
    template: np.ndarray, words: np.ndarray, min_shift: int, max_shift: int
) -> Alignment:
    """Return the best banded local alignment of ``template`` against ``words``.

    Template word ``i`` may align with positions ``i + min_shift`` to ``i + max_shift``. A match
    scores 2; a substitution, deletion or insertion costs 1.
    """
    band_offsets = np.arange(max_shift - min_shift + 1)
    positions = np.arange(min_shift, max_shift + len(template))
    in_bounds = (positions >= 0) & (positions < len(words))
    band_words = words[positions.clip(0, len(words) - 1)]
    cells, best_cell, end = band_offsets.copy(), 0, 0
    for row, word in enumerate(template):
        band = slice(row, row + len(band_offsets))
        is_match = in_bounds[band] & (band_words[band] == word)
        deletion_cells = cells[1:] - _POINT
        cells = np.where(cells < _POINT, band_offsets + row, cells)
        cells += np.where(is_match, 2 * _POINT + _MATCHED, -_POINT)
        cells[:-1] = np.maximum(cells[:-1], deletion_cells)
        cells = (
            np.maximum.accumulate(cells + band_offsets * _POINT) - band_offsets * _POINT
        )
        best_offset = int(cells.argmax())
        if cells[best_offset] // _POINT > best_cell // _POINT:
            best_cell = int(cells[best_offset])
            end = row + best_offset + 1
    return Alignment(
        best_cell % _POINT // _MATCHED,
        min_shift + best_cell % _MATCHED,
        min_shift + end,
    )


class _LicenseScanner:
    def __init__(self, templates: Sequence[tuple[str, str]], min_coverage: float):
        words = Words.of(
            pa.array([text for _, text in templates], pa.string()), ALPHANUMERIC
        )
        if not templates or words.counts.min() < GRAM_WORDS:
            raise ValueError(f"Templates of at least {GRAM_WORDS} words are needed.")
        if words.counts.sum() > MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"The templates have more than {MAX_TEMPLATE_WORDS} words."
            )
        self._licenses = [name for name, _ in templates]
        self._templates = np.split(words.hashes(), words.bounds[1:-1])
        is_name = words.counts < NAME_WORDS
        self._needed = np.where(is_name, 1, min_coverage)
        self._bands = np.where(
            is_name, 0, np.minimum(words.counts // 3, _MAX_BAND_WIDTH)
        )

        gram_hashes, bounds = words.shingles(GRAM_WORDS)
        winnowed_positions = [
            winnow(hashes) for hashes in np.split(gram_hashes, bounds[1:-1])
        ]
        fingerprint_counts = np.array(
            [len(positions) for positions in winnowed_positions]
        )
        # Require half the fingerprint hits expected if missed words were randomly distributed.
        self._votes = fingerprint_counts * self._needed**GRAM_WORDS / 2
        template_indices = sizes_to_parent_indices(fingerprint_counts)
        positions = np.concatenate(winnowed_positions)
        fingerprints = gram_hashes[bounds[template_indices] + positions]
        order = np.argsort(fingerprints)
        self._fingerprints = fingerprints[order]
        self._postings = np.stack([template_indices, positions])[:, order]
        self._filter = np.zeros(1 << _FILTER_BITS, bool)
        self._filter[fingerprints >> (64 - _FILTER_BITS)] = True

    def scan(self, texts: pa.Array) -> list:
        words = Words.of(texts, ALPHANUMERIC)
        hashes = words.hashes()
        matches_by_text = [[] for _ in range(len(texts))]
        for text_idx, template_idx, min_shift, max_shift in self._candidates(words):
            text_hashes = hashes[words.bounds[text_idx] : words.bounds[text_idx + 1]]
            alignment = align(
                self._templates[template_idx], text_hashes, min_shift, max_shift
            )
            if (
                alignment.matched / len(self._templates[template_idx])
                >= self._needed[template_idx]
            ):
                matches_by_text[text_idx].append((template_idx, alignment))
        return [
            [
                self._report(words, i, matches) if matches else []
                for i, matches in enumerate(matches_by_text)
            ]
        ]

    def _candidates(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, template index, min shift, max shift) for bands with enough hits."""
        gram_hashes, bounds = words.shingles(GRAM_WORDS)
        gram_indices = np.flatnonzero(self._filter[gram_hashes >> (64 - _FILTER_BITS)])
        probe_indices, posting_indices = find_sorted_matches(
            self._fingerprints, gram_hashes[gram_indices]
        )
        template_indices, positions = self._postings[:, posting_indices]
        text_indices = (
            np.searchsorted(bounds, gram_indices[probe_indices], side="right") - 1
        )
        shifts = gram_indices[probe_indices] - bounds[text_indices] - positions
        order = np.lexsort([shifts, template_indices, text_indices])
        text_indices = text_indices[order]
        template_indices = template_indices[order]
        shifts = shifts[order]

        key_changes = np.diff(text_indices, prepend=-1) | np.diff(
            template_indices, prepend=-1
        )
        run_starts = np.flatnonzero(
            key_changes | (np.diff(shifts, prepend=0) > self._bands[template_indices])
        )
        votes = np.diff(run_starts, append=len(text_indices))
        has_min_votes = votes >= self._votes[template_indices[run_starts]]
        for first, last in zip(
            run_starts[has_min_votes], (run_starts + votes - 1)[has_min_votes]
        ):
            band_width = int(self._bands[template_indices[first]])
            # Repetitive text produces long runs of hits, so split each run into bounded bands.
            for low in range(shifts[first], shifts[last] + 1, 2 * band_width + 1):
                high = min(low + 2 * band_width, int(shifts[last]))
                yield text_indices[first], template_indices[
                    first
                ], low - band_width, high + band_width

    def _report(
        self, words: Words, text_idx: int, alignments: list[tuple[int, Alignment]]
    ) -> list[tuple]:
        def priority_key(match: tuple[int, Alignment]) -> tuple:
            return len(self._templates[match[0]]) - 2 * match[1].matched, match

        first_byte = words.text_starts[text_idx]
        first_word = words.bounds[text_idx]
        is_char_start = (
            words.data[first_byte : words.text_starts[text_idx + 1]] & 0xC0 != 0x80
        )
        code_point_offsets = np.cumsum(is_char_start) - 1
        is_covered = np.zeros(words.bounds[text_idx + 1] - first_word, bool)
        matches = []
        for template_idx, (matched, start, end) in sorted(alignments, key=priority_key):
            if not is_covered[start:end].any():
                is_covered[start:end] = True
                byte_span = (
                    words.starts[first_word + start],
                    words.ends[first_word + end - 1],
                )
                span = code_point_offsets[np.subtract(byte_span, first_byte)].tolist()
                coverage = matched / len(self._templates[template_idx])
                matches.append((self._licenses[template_idx], coverage, *span))
        return sorted(matches, key=lambda match: match[2])
