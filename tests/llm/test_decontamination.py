import random
import re

import pytest

from tallyhouse.llm.decontamination import find_contamination
from tests.checks import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    random_words,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def reference_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(
    text: str | None, items: list[tuple], window: int
) -> tuple:
    words = reference_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, reference_words(item_text)) for item_id, item_text in items
    ):
        size = min(window, len(item_words))
        ngrams = {
            tuple(item_words[i : i + size])
            for i in range(len(item_words) - size + 1)
            if size
        }
        for i in range(len(words)):
            if tuple(words[i : i + size]) in ngrams:
                hit_positions.update(range(i, i + size))
                matched_ids.add(item_id)
    return len(words), len(hit_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize(
    "window, vocabulary, per_pass", [(10, 2, 1 << 20), (4, 6, 900)]
)
def test_contamination_matches_brute_force(spark, window, vocabulary, per_pass):
    rng = random.Random(window)
    passages = [
        " ".join(random_words(rng, rng.randint(3, 30), vocabulary)) for _ in range(25)
    ]
    items = [
        *enumerate(passages + EDGE_CASE_TEXTS),
        (0, passages[0]),
        (100, passages[1]),
        (None, "no id"),
    ]
    texts = [
        " ".join(random_words(rng, rng.randint(1, 300), vocabulary)) for _ in range(60)
    ]
    texts += [
        passages[2].upper().replace(" ", ",\n"),
        "No, ID",
        "w0 pad " * 30_000 + passages[3],
    ]
    rows = [*enumerate(texts + EDGE_CASE_TEXTS), (None, passages[4]), (0, texts[0])]

    docs = with_conflicting_columns(
        make_df(spark, rows), "n_hit", "hit_spans", "item_id", "item_ids"
    )
    result = find_contamination(
        docs, make_df(spark, items, ITEM_SCHEMA), window, per_pass
    )
    expected = [
        (doc_id, "extra", *brute_force_contamination(text, items, window))
        for doc_id, text in rows
    ]
    assert_same_rows(
        result.select("doc_id", "item_id", "n_words", "n_hit", "item_ids"), expected
    )


def test_spans_do_not_cross_document_boundaries(spark):
    docs = documents(spark, ["x a b c", "a b c y a b c a b", "c"])
    result = find_contamination(
        docs.coalesce(1), make_df(spark, [(1, "a b c")], ITEM_SCHEMA)
    ).collect()
    assert [row.hit_spans for row in result] == [[(1, 4)], [(0, 3), (4, 7)], []]


def test_empty_tables(spark):
    result = find_contamination(
        documents(spark, ["a b"]), make_df(spark, [], ITEM_SCHEMA)
    )
    assert result.select("n_words", "n_hit", "item_ids").collect() == [(2, 0, [])]
    assert not find_contamination(
        documents(spark, []), make_df(spark, [(1, "a")], ITEM_SCHEMA)
    ).collect()
