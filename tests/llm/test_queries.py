"""Tests for the named queries against the provided tables."""

import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import queries
from tests.checks import assert_same_rows
from tests.llm.test_sanitization import PATTERNS, brute_force


@pytest.fixture(scope="module")
def folder(data_folders) -> str:
    return data_folders["sf0.01"]


@pytest.fixture(scope="module")
def docs(folder) -> list[dict]:
    return pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pylist()


@pytest.mark.parametrize(
    "name",
    [
        "benchmark_contamination",
        "similar_documents",
        "url_verdicts",
        "web_archive_records",
    ],
)
def test_query_matches_reference_sql(spark, folder, name):
    with duckdb.connect() as connection:
        for table in "documents", "benchmark", "pages":
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        expected = connection.sql(queries.get_query_sql(name)).to_arrow_table()
    result_df = getattr(queries, name)(spark, folder)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


def test_predicts_languages_of_held_out_documents(spark, folder, docs):
    rows = (
        queries.document_languages(spark, folder)
        .filter("held_out")
        .sort("doc_id")
        .collect()
    )
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 3 == 1]
    assert [row.doc_id for row in rows] == [doc["doc_id"] for doc in held_out]
    assert (
        np.mean([row.lang_pred == doc["lang"] for row, doc in zip(rows, held_out)])
        > 0.98
    )


def test_token_records_cover_entire_corpus(spark, folder, docs, token_ids):
    expected, start = [], 0
    for doc in docs:
        ids = np.array([*token_ids(doc["text"])[:-1], 2], "<u4")
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(queries.token_records(spark, folder), expected)


def test_detects_licenses_mentioned_in_text(spark, folder, docs):
    license_phrases = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "the MIT License",
    }
    expected = [
        (
            doc["doc_id"],
            ",".join(
                spdx_id
                for spdx_id, phrase in license_phrases.items()
                if phrase in doc["text"]
            ),
        )
        for doc in docs
    ]
    assert_same_rows(
        queries.document_licenses(spark, folder).select("doc_id", "licenses"), expected
    )


def test_packing_covers_entire_corpus_with_little_padding(
    spark, folder, docs, token_ids
):
    expected = [
        (doc["doc_id"], start, len(piece), zlib.crc32(piece), len(ids))
        for doc in docs
        for ids in [np.array(token_ids(doc["text"]), "<u4")]
        for start in range(0, len(ids), 2048)
        for piece in [ids[start : start + 2048]]
    ]
    pieces = queries.packed_sequences(spark, folder).collect()
    assert_same_rows([piece[:5] for piece in pieces], expected)
    sequence_ids = {piece.sequence_id for piece in pieces}
    assert sum(piece.length for piece in pieces) > 0.99 * 2048 * len(sequence_ids)


def test_pii_digests_match_brute_force(spark, folder, docs):
    rows = queries.personal_data_spans(spark, folder).sort("doc_id").collect()
    for row, doc in zip(rows, docs, strict=True):
        spans = brute_force(doc["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == pii_type for span in spans) for pii_type in PATTERNS)
        assert row[:6] == (
            doc["doc_id"],
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
        assert row.spans.startswith(serialized_spans)
