from collections import Counter

import pytest

from tallyhouse.llm.language import identify_languages, learn_profiles
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    with_conflicting_columns,
)

LABELLED_TEXTS = [
    (
        "en",
        "The weather is fine and the children are playing with their friends in the garden.",
    ),
    ("en", "She thought that nothing would change."),
    ("de", "Das Wetter ist schön und die Kinder spielen mit ihren Freunden im Garten."),
    ("de", None),
    ("es", "El tiempo es bueno y los niños juegan con sus amigos en el jardín."),
    ("xx", "123"),
    (None, "zzz zzz zzz"),
]
LABELLED_SCHEMA = "lang string, text string"
TEST_PROFILE_SIZE = 60


def reference_profile(text: str) -> list[str]:
    words = "".join(char if char.isalpha() else " " for char in text.lower()).split()
    counts = Counter(
        f" {word} "[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) + 3 - n)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[
        :TEST_PROFILE_SIZE
    ]


def brute_force(text: str | None) -> tuple:
    if not (doc_profile := reference_profile(text or "")):
        return "und", 0.0

    def rank_distance(language: str) -> int:
        lang_profile = reference_profile(
            " ".join(text or "" for label, text in LABELLED_TEXTS if label == language)
        )
        return sum(
            (
                abs(lang_profile.index(ngram) - rank)
                if ngram in lang_profile
                else TEST_PROFILE_SIZE
            )
            for rank, ngram in enumerate(doc_profile)
        )

    best_language = min(["de", "en", "es"], key=rank_distance)
    return best_language, pytest.approx(
        1 - rank_distance(best_language) / (len(doc_profile) * TEST_PROFILE_SIZE)
    )


def test_predictions_match_brute_force(spark):
    texts = [
        "the thing with them",
        "DIE KINDER",
        "los niños",
        "los niños",
        "語",
        *EDGE_CASE_TEXTS,
    ]
    texts.append("the children " * 6_000 + "die Kinder spielen im Garten " * 20_000)
    profiles = learn_profiles(
        make_df(spark, LABELLED_TEXTS, LABELLED_SCHEMA), TEST_PROFILE_SIZE
    )
    result = identify_languages(
        with_conflicting_columns(documents(spark, texts), "score", "lang"), profiles
    )
    predictions = [(row.lang_pred, row.score) for row in result.collect()]
    assert predictions == list(map(brute_force, texts))
    assert [predictions[i][0] for i in (0, 1, 2, -1)] == ["en", "de", "es", "de"]


def test_empty_tables(spark):
    profiles = learn_profiles(make_df(spark, [], LABELLED_SCHEMA))
    assert identify_languages(documents(spark, ["words"]), profiles).first()[2:] == (
        "und",
        0.0,
    )
    assert not identify_languages(documents(spark, []), profiles).collect()
