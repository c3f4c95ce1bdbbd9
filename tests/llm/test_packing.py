import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
    plan_patterns,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    random_words,
    with_conflicting_columns,
)


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 10**12) | st.integers(1, 5)))
def test_patterns_cover_histogram_with_bounded_pattern_count(histogram):
    patterns = plan_patterns(histogram, 64)
    packed_counts = Counter()
    for lengths, count in patterns:
        assert sum(lengths) <= 64
        for length in lengths:
            packed_counts[length] += count
    assert packed_counts == histogram
    assert len(patterns) <= 2 * len(histogram)


def test_length_is_assigned_to_shortest_pack():
    assert sorted(plan_patterns({8: 1, 6: 1, 2: 1}, 10)) == [((6, 2), 1), ((8,), 1)]


def test_repeated_short_length_fills_packs():
    assert plan_patterns({3: 3001}, 10) == [((3, 3, 3), 1000), ((3,), 1)]


@pytest.mark.parametrize("pieces_per_part", [4096, 7])
def test_sequences_contain_every_token_exactly_once(
    spark, encoding, token_ids, pieces_per_part
):
    rng = random.Random(0)
    texts = [" ".join(random_words(rng, rng.randint(1, 60))) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, "long " * 20_000, *["the same short text"] * 200]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    docs = with_conflicting_columns(make_df(spark, rows), "start", "length", "ids")
    pieces = with_conflicting_columns(
        tokenize_into_pieces(docs, encoding, 64), "offset", "rank", "part", "piece"
    )
    packed = pack_pieces(pieces, 64, pieces_per_part)

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed, 50256, 64).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    sequence_lengths, actual = Counter(), Counter()
    for piece in packed.orderBy("offset").collect():
        assert (piece.offset, piece.rank) == (
            sequence_lengths[piece.sequence_id],
            "extra",
        )
        sequence_lengths[piece.sequence_id] += piece.length
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[piece.offset :][
            : piece.length
        ]
        actual[piece.doc_id, piece.start, piece.doc_tokens, *ids.tolist()] += 1
    assert actual == Counter(
        (doc_id, start, len(ids), *ids[start : start + 64])
        for doc_id, ids in ((doc_id, token_ids(text)) for doc_id, text in rows)
        for start in range(0, len(ids), 64)
    )
    for sequence_id, row in sequences.items():
        padding = np.frombuffer(row.ids, "<u4")[sequence_lengths[sequence_id] :]
        assert padding.tolist() == [50256] * (64 - sequence_lengths[sequence_id])
    assert sequence_lengths.total() > 0.97 * 64 * len(sequences)


def test_empty_input_produces_no_sequences(spark, encoding):
    assert not assemble_sequences(
        pack_pieces(tokenize_into_pieces(documents(spark, []), encoding)), 0
    ).collect()


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="1 to 8"):
        pack_pieces(
            make_df(spark, [(1, 0, 9)], "doc_id long, start long, length long"), 8
        )
