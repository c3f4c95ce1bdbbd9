"""Identify languages by rank-order profiles of character n-grams.

Implements Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994). A profile ranks the most
frequent n-grams of one to three characters. Each document is assigned the language whose profile
has the smallest out-of-place distance from its own.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from tallyhouse.llm.tasks import (
    arrow_schema,
    to_record_batch,
    map_text_to_struct,
    slice_texts_by_size,
)
from tallyhouse.operators.tasks import Batches

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_NGRAM_COUNT_SCHEMA = "lang string, gram long, count long"
# An n-gram's code points are bit-packed into one integer; a space marks a word boundary.
_CODE_BITS = 21
_WORD_BOUNDARY = ord(" ")
_CHARS_PER_CHUNK = 1 << 16


@dataclass(frozen=True)
class LanguageProfiles:
    """``ranks[g, l]`` is the rank of ``grams[g]`` in ``languages[l]``, or -1 if unranked."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def classify(self, text: str) -> tuple[str, float]:
        grams, counts = count_ngrams(text)
        if not (len(grams) and self.languages):
            return UNDETERMINED, 0.0
        doc_profile = grams[np.argsort(-counts, kind="stable")[: self.size]]
        gram_idx = np.minimum(
            np.searchsorted(self.grams, doc_profile), len(self.grams) - 1
        )
        matched_idx = np.flatnonzero(self.grams[gram_idx] == doc_profile)
        ranks = self.ranks[gram_idx[matched_idx]]
        distances = np.where(
            ranks < 0, self.size, np.abs(ranks - matched_idx[:, None])
        ).sum(axis=0)
        best_idx = distances.argmin()
        distance = (
            distances[best_idx] + (len(doc_profile) - len(matched_idx)) * self.size
        )
        return self.languages[best_idx], 1 - distance / (len(doc_profile) * self.size)


def learn_profiles(labelled: DataFrame, size: int = 400) -> LanguageProfiles:
    """Build a profile per ``lang`` from the ``size`` most frequent n-grams in its ``text``.

    Rows with a null language or no letters are ignored, and duplicate rows count each time.
    Frequency ties are broken by length, then by code points. Raises ``ValueError`` if there are
    more than ``MAX_LANGUAGES`` languages.
    """
    schema = arrow_schema(_NGRAM_COUNT_SCHEMA)

    def count_by_language(batches: Batches) -> Batches:
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                partial_counts = [
                    count_ngrams(" ".join(_decode_texts(texts[chunk])))
                    for chunk in slice_texts_by_size(texts)
                ]
                grams, counts = _merge_ngram_counts(partial_counts)
                yield to_record_batch(
                    [pa.repeat(language, len(grams)), grams, counts], schema
                )

    frequency_window = Window.partitionBy("lang").orderBy(desc("count"), "gram")
    top_ngrams = (
        labelled.select(col("lang").cast("string"), col("text").cast("string"))
        .filter("lang IS NOT NULL")
        .mapInArrow(count_by_language, _NGRAM_COUNT_SCHEMA)
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("rank", row_number().over(frequency_window))
        .filter(col("rank") <= size)
        .limit(MAX_LANGUAGES * size + 1)
        .toArrow()
    )
    languages, language_idx = np.unique(
        top_ngrams["lang"].to_numpy(), return_inverse=True
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")
    grams, gram_idx = np.unique(top_ngrams["gram"].to_numpy(), return_inverse=True)
    ranks = np.full((len(grams), len(languages)), -1, np.min_scalar_type(-size))
    ranks[gram_idx, language_idx] = top_ngrams["rank"].to_numpy() - 1
    return LanguageProfiles(languages.tolist(), grams, ranks, size)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add or replace ``lang_pred`` and ``score``, based only on each row's full ``text``.

    The score is 1 for profiles that agree in every rank and 0 for those with no n-gram in common.
    Ties go to the language that sorts first. A text that is null or has no letters is ``und`` with
    score 0, as is every text if no language was learned.
    """
    prediction = predict_language(col("text"), profiles)
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def predict_language(text: Column, profiles: LanguageProfiles) -> Column:
    """Return a struct of ``lang_pred`` and ``score``, as defined in ``identify_languages``."""

    def classify(texts: pa.Array) -> list:
        return list(zip(*map(profiles.classify, _decode_texts(texts))))

    return map_text_to_struct(text, classify, "lang_pred string, score double")


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams of the lower-cased runs of letters, and their counts."""
    padded = f" {text.lower()}  "
    starts = range(0, len(padded) - 2, _CHARS_PER_CHUNK)
    partial_counts = [
        _count_chunk_ngrams(padded[start : start + _CHARS_PER_CHUNK + 2])
        for start in starts
    ]
    return (
        partial_counts[0]
        if len(partial_counts) == 1
        else _merge_ngram_counts(partial_counts)
    )


def _count_chunk_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Count the n-grams that start before the last two characters."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(codes.view("<U1"))
    codes = np.where(is_letter, codes, _WORD_BOUNDARY).astype(np.int64)
    bigrams = codes[:-2] << _CODE_BITS | codes[1:-1]
    trigrams = bigrams << _CODE_BITS | codes[2:]
    # N-grams that contain no letter or span two words are zeroed, then dropped after counting.
    first_is_letter = is_letter[:-2]
    second_is_letter = is_letter[1:-1]
    grams = np.concatenate(
        [
            [0],
            codes[:-2] * first_is_letter,
            bigrams * (first_is_letter | second_is_letter),
            trigrams * second_is_letter,
        ]
    )
    grams, counts = np.unique(grams, return_counts=True)
    return grams[1:], counts[1:]


def _merge_ngram_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    grams, counts = map(np.concatenate, zip(*partial_counts))
    grams, gram_idx = np.unique(grams, return_inverse=True)
    return grams, np.bincount(gram_idx, counts, len(grams)).astype(np.int64)


def _decode_texts(texts: pa.Array) -> list[str]:
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    return [(text or b"").decode(errors="replace") for text in raw_texts]
