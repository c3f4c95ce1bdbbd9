import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tallyhouse.llm.components import find_component_roots
from tallyhouse.llm.jaccard_join import find_similar_groups, find_spanning_links
from tallyhouse.llm.prefix_signatures import compute_signatures, to_ordered_tokens
from tallyhouse.llm.shingle_sets import build_shingle_sets
from tests.checks import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    make_df,
    random_words,
    brute_force_components,
    with_conflicting_columns,
)


def brute_force_jaccard_join(
    rows: list[tuple], width: int, percent: int
) -> list[tuple]:
    """Return the id, shingle count, link count and component id for each row."""

    def to_shingles(text: str | None) -> set:
        words = (text or "").encode().lower().split()
        return {
            tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
        } - {()}

    ids = [doc_id for doc_id, _ in rows]
    sets = [to_shingles(text) for _, text in rows]
    links = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(sets), 2)
        if None not in (ids[i], ids[j]) and (overlap := len(left & right))
        if 100 * overlap >= percent * (len(left) + len(right) - overlap)
    ]
    labels = brute_force_components(ids, [(ids[i], ids[j]) for i, j in links])
    degrees = Counter(node for link in links for node in link)
    return [
        (doc_id, len(sets[i]), degrees[i], labels[doc_id])
        for i, doc_id in enumerate(ids)
    ]


@pytest.mark.parametrize("percent", [50, 80, 90, 100])
@pytest.mark.parametrize("levels", [(2, 8), (12, 14), (24, 25), (2, 60), (20, 60)])
def test_sets_at_threshold_share_a_signature(percent, levels):
    rng = np.random.default_rng(percent)
    for union_size in [*range(1, 70), 127, 140, 270, 1100]:
        tokens = to_ordered_tokens(
            rng.integers(2**64, size=union_size, dtype="u8"),
            rng.integers(*levels, union_size),
        )
        max_diff = union_size * (100 - percent) // 100
        for diff_indices in (
            np.arange(max_diff),
            rng.permutation(min(2 * max_diff, union_size))[:max_diff],
        ):
            for split in 0, max_diff // 2:
                left = np.delete(tokens, diff_indices[:split])
                right = np.delete(tokens, diff_indices[split:])
                assert np.intersect1d(
                    compute_signatures(left, percent),
                    compute_signatures(right, percent),
                ).size


def test_single_shared_frequent_token_yields_no_candidate_pair():
    rng = np.random.default_rng(0)
    sets = [
        np.append(np.uint64(0), rng.integers(2**64, size=20_000, dtype="u8"))
        for _ in range(2)
    ]
    for level, expected_overlap in (2, 1), (14, 0), (30, 0):
        left, right = (
            compute_signatures(
                to_ordered_tokens(hashes, np.full(len(hashes), level)), 90
            )
            for hashes in sets
        )
        assert np.intersect1d(left, right).size == expected_overlap
        assert len(left) < 3 * len(sets[0])


def test_near_duplicates_yield_spanning_tree_instead_of_all_pairs():
    sets = [np.append(np.arange(100), 100 + i) for i in range(300)]
    assert len(list(find_spanning_links(sets, 90))) == 299


@pytest.mark.parametrize(
    "width, percent, tile_weight", [(3, 90, 1 << 20), (5, 80, 1500)]
)
def test_groups_and_link_counts_match_brute_force(spark, width, percent, tile_weight):
    rng, texts = random.Random(width), []
    for length in 30, 64, 130:
        base = chain = random_words(rng, length)
        texts += [apply_random_edits(rng, base, rng.randint(0, 4)) for _ in range(90)]
        texts += [chain := apply_random_edits(rng, chain, 1) for _ in range(25)]
    texts += [random_words(rng, rng.randint(1, 40), vocabulary=2) for _ in range(150)]
    texts += [
        long_doc := random_words(rng, 30_000),
        apply_random_edits(rng, long_doc, 100),
    ]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS * 2,
        "A\tb",
        "a b\n",
        "a b a",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        (None, "a b"),
        (0, texts[0]),
        (900, "one"),
        (900, "a b a"),
    ]

    docs = with_conflicting_columns(
        make_df(spark, rows), "component_id", "block", "tokens", "n_links"
    )
    result = find_similar_groups(
        docs, width, percent, tile_weight, block_bytes=100_000, count_links=True
    )
    assert_same_rows(result, brute_force_jaccard_join(rows, width, percent))


def test_duplicate_rows_are_shingled_once_and_preserved_in_output(spark):
    docs = make_df(
        spark,
        [(7, "a b c d")] * 40_000 + [(None, "a b c d")] * 16_384 + [(3, "A B C D")],
    )
    assert build_shingle_sets(docs, 3, 90, block_bytes=1000).count() == 3
    result = find_similar_groups(docs, 3, 90)
    expected = [(7, 2, 3, 40_000), (None, 2, None, 16_384), (3, 2, 3, 1)]
    assert_same_rows(result.groupBy(result.columns).count(), expected)


@pytest.mark.parametrize("count_links", [False, True])
def test_empty_input(spark, count_links):
    result = find_similar_groups(documents(spark, []), count_links=count_links)
    assert result.columns == [
        "doc_id",
        "n_shingles",
        *["n_links"] * count_links,
        "component_id",
    ]
    assert not result.collect()


def test_components_merge_across_partitions(spark):
    ids = random.Random(0).sample(range(1000), 30)
    links = [*zip(ids[:20], ids[1:20]), *zip(ids[20:], ids[21:])]
    result = find_component_roots(
        make_df(spark, links, "a long, b long"), links_per_task=10
    )
    expected = [
        pair
        for pair in brute_force_components(ids, links).items()
        if pair[0] != pair[1]
    ]
    assert_same_rows(result, expected)
