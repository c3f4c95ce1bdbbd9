import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.license_texts import TEMPLATES
from tallyhouse.llm.licenses import WINNOW_GRAMS, align, scan_licenses, winnow
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    make_df,
    random_words,
    with_conflicting_columns,
)

MIT = max((text for name, text in TEMPLATES if name == "MIT"), key=len)
SYMBOLS_STRATEGY = st.lists(st.integers(0, 3), min_size=1, max_size=12)


def collect_license_matches(spark, texts: list) -> list[list[tuple]]:
    rows = scan_licenses(documents(spark, texts)).collect()
    return [
        [(m.license, m.coverage, row.text[m.start : m.end]) for m in row[-1]]
        for row in rows
    ]


def brute_force_alignment_score(template: list[int], words: list[int]) -> int:
    """Return the Smith-Waterman local alignment score, computed over the full matrix."""
    best_score, prev_row = 0, [0] * (len(words) + 1)
    for symbol in template:
        row = [0]
        for i, word in enumerate(words):
            row.append(
                max(
                    0,
                    prev_row[i] + (2 if word == symbol else -1),
                    prev_row[i + 1] - 1,
                    row[-1] - 1,
                )
            )
        best_score, prev_row = max(best_score, *row), row
    return best_score


@settings(deadline=None, database=None)
@given(SYMBOLS_STRATEGY, SYMBOLS_STRATEGY)
def test_wide_band_finds_optimal_local_alignment(template, words):
    num_matched, start, end = align(
        np.array(template), np.array(words), -len(template), len(words)
    )
    assert brute_force_alignment_score(
        template, words[start:end] if num_matched else []
    ) == brute_force_alignment_score(template, words)
    assert (
        brute_force_alignment_score(template, words)
        <= 2 * num_matched
        <= 2 * min(end - start, len(template))
    )


@settings(deadline=None, database=None)
@given(SYMBOLS_STRATEGY)
def test_winnow_selects_minimum_hash_in_every_window(hashes):
    selected_indices = set(winnow(np.array(hashes)).tolist())
    for start in range(max(len(hashes) - WINNOW_GRAMS + 1, 1)):
        window = hashes[start : start + WINNOW_GRAMS]
        assert min(window) in {
            ngram_hash
            for i, ngram_hash in enumerate(window, start)
            if i in selected_indices
        }


def test_each_template_matches_only_its_own_license(spark):
    texts = [f"é😀 before. {text.upper()} after" for _, text in TEMPLATES]
    expected = [[(name, 1.0, text.upper().rstrip("."))] for name, text in TEMPLATES]
    assert collect_license_matches(spark, texts) == expected


def test_edited_notice_matches_with_partial_coverage(spark):
    rng, words = random.Random(0), MIT.split()
    edited_words = (
        words[:5]
        + apply_random_edits(rng, words[5:30], 4)
        + words[36:60]
        + random_words(rng, 5)
        + words[60:]
    )
    notice = "\n# ".join(edited_words)
    texts = [
        "filler " * 200_000 + notice,
        " ".join(words[:30]),
        " ".join(sorted(words)),
    ]
    ((name, coverage, span),), *other_matches = collect_license_matches(spark, texts)
    assert (name, span, other_matches) == ("MIT", notice.rstrip("."), [[], []])
    assert 0.85 < coverage < 0.92


def test_license_names_require_full_match_and_may_repeat(spark):
    texts = ["Apache License, Version 1.0", "All rights reserved. " * 3, f"{MIT} {MIT}"]
    assert [len(matches) for matches in collect_license_matches(spark, texts)] == [
        0,
        3,
        2,
    ]


def test_edge_case_rows_are_preserved_with_no_matches(spark):
    docs = with_conflicting_columns(
        make_df(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]),
        "license_matches",
    )
    assert [row.license_matches for row in scan_licenses(docs).collect()] == [
        []
    ] * docs.count()
    assert not scan_licenses(documents(spark, [])).collect()
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(docs, [("MIT", "MIT")])


def test_spdx_tags_identify_license(spark):
    names = list(dict(TEMPLATES))
    tags = [f"SPDX-License-Identifier: {name}" for name in names]
    matches = collect_license_matches(
        spark, [f"// {tag}\nint main() {{}}" for tag in tags]
    )
    assert matches == [[(name, 1.0, tag)] for name, tag in zip(names, tags)]
    assert collect_license_matches(
        spark, ["SPDX-License-Identifier: Unheard-Of", "MIT"]
    ) == [[], []]
