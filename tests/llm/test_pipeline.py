"""End-to-end pipeline tests on synthetic documents. The email address in them is fictitious."""

import base64
import random
import string
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from tallyhouse.session import materialize
from tests.llm.corpora import apply_random_edits, make_df, with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = (
    "score",
    "lang_pred",
    "component_id",
    "place",
    "row",
    "n_hit",
    "spans",
    "sanitized_text",
)

RNG = random.Random(0)
WORDS = "the quick brown fox jumps over a lazy dog while seven wizards make jam".split()
BASE = RNG.choices(WORDS, k=200)
PASSAGE = " ".join(RNG.choices(WORDS, k=12))


def random_text(num_words: int) -> str:
    return " ".join(RNG.choices(WORDS, k=num_words))


TEXTS = {
    1: " ".join(BASE),
    2: " ".join(BASE),
    3: " ".join(apply_random_edits(RNG, BASE, 2)),
    4: f"{random_text(30)} {PASSAGE.upper()} {random_text(30)}",
    5: "the fox jumps to fox@den.test",
    6: None,
    7: "",
    8: "12345 !!",
    10: random_text(40_000),
    11: "the dog",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    benchmark_df = make_df(
        spark, [(1, PASSAGE), (2, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{path}/benchmark.parquet")
    make_df(spark, [], DOCUMENT_SCHEMA).write.parquet(f"{path}/documents.parquet")
    return str(path)


def test_each_stage_produces_expected_output(spark, folder, token_ids):
    rows = [
        (doc_id, text, "en", "web", len(text or "")) for doc_id, text in TEXTS.items()
    ]
    rows += [
        rows[-1],
        (12, random_text(20), None, None, None),
        (None, random_text(20), "en", "web", 0),
    ]
    rows += [rows[-1]]
    rows += [(9, "語語語 語語", None, "web", 6)]
    docs = with_conflicting_columns(
        make_df(spark, rows, DOCUMENT_SCHEMA), *CONFLICTING_COLUMNS
    )
    input_dtypes, doc_ids_by_stage = docs.dtypes, []
    *filters, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filters:
        docs = materialize(stage(spark, docs, folder))
        assert docs.dtypes == input_dtypes
        doc_ids_by_stage.append(sorted(row.doc_id or 0 for row in docs.collect()))
    assert doc_ids_by_stage == [
        [0, 0, 1, 2, 3, 4, 5, 10, 11, 11, 12],
        [0, 1, 4, 5, 10, 11, 12],
        *[[0, 1, 5, 10, 11, 12]] * 2,
    ]

    final_docs = {row.doc_id: row for row in docs.collect()}
    assert final_docs[5][:5] == (5, "the fox jumps to [EMAIL]", "en", "web", 24)
    assert all(row[:5] in rows or row.doc_id == 5 for row in final_docs.values())
    assert {value for row in final_docs.values() for value in row[5:]} == {"extra"}
    packed_tokens = defaultdict(list)
    for piece in pack(spark, docs, folder).sort("start").collect():
        packed_tokens[piece.doc_id] += np.frombuffer(piece.ids, "<u2").tolist()
    assert packed_tokens == {
        doc_id: token_ids(row.text) for doc_id, row in final_docs.items()
    }


@pytest.mark.parametrize("label", [None, "en"])
def test_filters_out_latin_gibberish_and_unknown_languages(spark, data_folders, label):
    rng = random.Random(1)
    sf_dir = data_folders["sf0.01"]
    # The gibberish and the Finnish and Polish sentences are synthetic test data.
    unsupported_texts = [
        " ".join("".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(200)),
        base64.b64encode(rng.randbytes(900)).decode(),
        rng.randbytes(600).hex(" "),
        "Aamulla kävelimme järven rantaan ja katselimme kuinka aurinko nousi hitaasti metsän takaa",
        "Wczoraj wieczorem poszliśmy nad rzekę żeby zobaczyć jak księżyc wschodzi nad lasem",
    ]
    clean_df = spark.read.parquet(f"{sf_dir}/documents.parquet")
    unsupported_df = make_df(
        spark,
        [(-1, text, label, "web", len(text)) for text in unsupported_texts],
        DOCUMENT_SCHEMA,
    )
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, clean_df.unionByName(unsupported_df), sf_dir
    )
    assert filtered_df.filter("doc_id = -1").count() == 0
    assert filtered_df.count() == clean_df.count()


def test_empty_input_produces_no_pieces(spark, folder):
    assert not corpus_pipeline.run(spark, folder).collect()


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    input_dir = str(tmp_path / "data")
    output_dir = tmp_path / "stages"
    calls = []
    for name in "documents", "benchmark":
        make_df(spark, [(1, "a"), (2, "b"), (3, "c")]).write.parquet(
            f"{input_dir}/{name}.parquet"
        )

    def make_filter_stage(condition: str):
        def stage(spark, docs, sf_dir):
            calls.append(condition)
            return docs.filter(condition)

        return stage

    first_stage = ("first", make_filter_stage("doc_id > 1"))
    failing_condition = "assert_true(doc_id < 3, 'stopped') IS NULL"
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, ("second", make_filter_stage(failing_condition))],
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run_pipeline(spark, input_dir, str(output_dir))
    assert [path.name for path in output_dir.iterdir() if path.is_dir()] == ["first"]

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, ("second", make_filter_stage("doc_id < 3"))],
    )
    assert corpus_pipeline.run_pipeline(spark, input_dir, str(output_dir)) == {
        "first": 2,
        "second": 1,
    }
    assert calls == ["doc_id > 1", failing_condition, "doc_id < 3"]
    assert spark.read.parquet(str(output_dir / "second")).collect() == [(2, "b")]

    make_df(spark, [(4, "d")]).write.mode("append").parquet(
        f"{input_dir}/benchmark.parquet"
    )
    with pytest.raises(ValueError, match="other input"):
        corpus_pipeline.run_pipeline(spark, input_dir, str(output_dir))


def test_rejects_stage_directory_of_unknown_origin(spark, folder, tmp_path):
    (tmp_path / "packing").mkdir()
    with pytest.raises(ValueError, match="other input"):
        corpus_pipeline.run_pipeline(spark, folder, str(tmp_path))
