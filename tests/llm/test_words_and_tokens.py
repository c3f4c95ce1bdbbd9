import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import tokens
from tallyhouse.llm.tokens import Encoder, Encoding
from tallyhouse.llm.words import ALPHANUMERIC, NON_WHITESPACE, Words

FRAGMENTS = [
    *"aB's1 \n\t\r.,_<|>é×ß語😀\x00\x1c\x7f\x85\xa0\u2003\u3000",
    "  ",
    "'ll",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from([*FRAGMENTS, "the", "x" * 15]), max_size=25
).map("".join)
TEXT_BATCH_STRATEGY = st.lists(
    st.none() | TEXT_STRATEGY | st.text(max_size=12), max_size=6
)


def encode_to_lists(encoder: Encoder, texts: list) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.mark.parametrize(
    "rule, pattern",
    [
        (ALPHANUMERIC, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
        (NON_WHITESPACE, rb"[^\x20\x09-\x0D]+"),
    ],
    ids=["alphanumeric", "non_blank"],
)
@settings(deadline=None, database=None)
@given(texts=TEXT_BATCH_STRATEGY)
def test_shingle_hashes_match_iff_words_match(rule, pattern, texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:], rule)
    expected = [re.findall(pattern, (text or "").encode().lower()) for text in texts]
    assert words.spelled().to_pylist() == sum(expected, [])
    assert words.counts.tolist() == list(map(len, expected))

    shingles = [
        tuple(doc_words[i : i + 3])
        for doc_words in expected
        if doc_words
        for i in range(max(len(doc_words) - 2, 1))
    ]
    hashes = words.shingles(3)[0].tolist()
    assert (
        len(set(shingles))
        == len(set(hashes))
        == len(set(zip(shingles, hashes, strict=True)))
    )


@pytest.fixture(scope="module")
def encoder(encoding):
    return Encoder(encoding)


@settings(max_examples=600, deadline=None, database=None)
@given(texts=TEXT_BATCH_STRATEGY)
def test_per_word_encoding_matches_full_text_encoding(encoder, token_ids, texts):
    assert encode_to_lists(encoder, texts) == list(map(token_ids, texts))


def test_cache_eviction_does_not_change_token_ids(encoding, token_ids, monkeypatch):
    monkeypatch.setattr(tokens, "_CACHED_WORDS", 20)
    encoder = Encoder(encoding)
    rng = np.random.default_rng(0)
    for _ in range(10):
        text = " ".join(map(str, rng.integers(100, size=30)))
        assert encode_to_lists(encoder, [text, ""]) == [token_ids(text), [1]]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    encoding = Encoding.load("word_bpe_49k.json", end_id=7)
    texts = ["It's  Two,\nlines", " ", "ab"]
    tokenizer = Tokenizer.from_str(encoding.definition)
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert encode_to_lists(Encoder(encoding), texts) == expected
