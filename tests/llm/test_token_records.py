import random

import numpy as np
import pytest

from tallyhouse.llm import token_records
from tallyhouse.llm.token_records import CorruptRecordError, read_records, write_records
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    random_words,
    with_conflicting_columns,
)

RNG = random.Random(0)
TEXTS = [
    *(" ".join(random_words(RNG, RNG.randint(1, 80))) for _ in range(200)),
    *EDGE_CASE_TEXTS,
    "ab " * 50_000,
]
ROWS = [(None, "no id"), (-5, "twice"), (-5, "twice"), *enumerate(TEXTS)]


@pytest.fixture(scope="module")
def folder(spark, encoding, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "with space %41"
    docs = with_conflicting_columns(
        make_df(spark, RNG.sample(ROWS, len(ROWS))), "shard", "start"
    )
    write_records(docs, str(path), encoding)
    return path


def test_records_round_trip_in_doc_id_order(spark, folder, token_ids):
    start = 0
    records = sorted(
        read_records(spark, str(folder)).collect(), key=lambda row: row.start
    )
    for (doc_id, text), record in zip(ROWS, records, strict=True):
        assert record == (doc_id, start, np.array(token_ids(text), "<u4").tobytes())
        start += len(record.ids) // 4
    assert len(list(folder.glob("*.records"))) == len(list(folder.glob("*.index"))) > 1


def test_shuffle_order_is_determined_by_seed(spark, folder):
    baseline, same_seed, different_seed = (
        read_records(spark, str(folder), seed).collect() for seed in (1, 1, 2)
    )
    assert baseline == same_seed != different_seed
    assert len(baseline) == len(ROWS) and set(baseline) == set(different_seed)


def test_detects_corruption_or_truncation_at_any_offset():
    record = token_records.serialize_record(7, np.array([1, 70_000, 3]))
    assert token_records.deserialize_record(record)[1].tolist() == [1, 70_000, 3]
    for offset in range(len(record)):
        for corrupt_record in (
            record[:offset],
            record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :],
        ):
            with pytest.raises(CorruptRecordError):
                token_records.deserialize_record(corrupt_record)


def test_write_fails_if_output_directory_exists(spark, folder, encoding):
    with pytest.raises(FileExistsError):
        write_records(documents(spark, ["a"]), str(folder), encoding)


def test_empty_input_produces_no_records(spark, encoding, tmp_path):
    write_records(documents(spark, []), str(tmp_path / "out"), encoding)
    assert not read_records(spark, str(tmp_path / "out")).collect()
