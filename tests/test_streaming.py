"""Each stream must produce the same table regardless of batching, input order and restarts."""

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import schemas
from tallyhouse.plans.ingest import lake_batches
from tallyhouse.queries import load_sql_statements
from tallyhouse.queries.common import SNAPSHOT_SUMMARY, flatten_snapshots
from tallyhouse.sinks.table import Table
from tallyhouse.sinks.versions import VersionedFolder
from tallyhouse.sources.tables import DataFolder
from tallyhouse.streaming.jobs import STREAMING_JOBS
from tallyhouse.streaming.runner import run_available_now
from tallyhouse.streaming.snapshots import stream_presence_sessions
from tests.checks import assert_same_rows, run_sql, collect_tuples
from tests.rows import (
    CATALOG,
    ADVERSARIAL_BODIES,
    A,
    SOURCE_B,
    make_arrow_table,
    utc_ts,
    make_record,
    make_response,
    make_snapshot,
    write_tables,
)

# Maps each job to its reference query and the tables it reads as streams.
CASES = {
    "ingest": ("stream_ingest_responses", ["status_responses"]),
    "health": ("stream_poll_health", ["status_responses"]),
    "lag": ("stream_delivery_lag", ["status_responses", "incoming_snapshots"]),
    "openings": ("stream_daily_counters", ["status_snapshots"]),
    "status": ("stream_current_status", ["status_snapshots"]),
    "unseen": ("stream_dedupe_snapshots", ["incoming_snapshots"]),
    "presence": ("stream_client_presence", ["status_snapshots"]),
    "alerts": ("stream_backlog_alerts", ["status_snapshots"]),
}
VIEWS = {
    "ingest": lake_batches,
    "unseen": lambda df: flatten_snapshots(df, *SNAPSHOT_SUMMARY),
}
NUM_PARTS = 3


@pytest.fixture(scope="module")
def interrupted_tables(spark, data_folders, tmp_path_factory):
    """Run every job on shuffled input batches and then an empty one, restarting it for each.

    The second run fails just after its first publish, before Spark commits the micro-batch.
    """
    targets_to_fail = set()
    original_publish = VersionedFolder.publish

    def publish_then_fail(folder, write):
        original_publish(folder, write)
        if target := next(
            (path for path in list(targets_to_fail) if folder.path.startswith(path)),
            None,
        ):
            targets_to_fail.remove(target)
            raise InterruptedError

    def run_with_restarts(job: str, root: Path) -> Table:
        target = str(root / "target")
        batches_by_folder = {}
        for source in Path(data_folders["awkward"]).iterdir():
            source_table = pq.read_table(source)
            if source.stem in CASES[job][1]:
                (root / source.name).mkdir()
                shuffled_indices = random.Random(job).sample(
                    range(len(source_table)), len(source_table)
                )
                batches = [
                    source_table.take(shuffled_indices[batch_index::NUM_PARTS])
                    for batch_index in range(NUM_PARTS)
                ]
                batches_by_folder[root / source.name] = [
                    *batches,
                    source_table.slice(0, 0),
                ]
            else:
                pq.write_table(source_table, root / source.name)
        for batch_index in range(NUM_PARTS + 1):
            for folder, batches in batches_by_folder.items():
                pq.write_table(batches[batch_index], folder / f"{batch_index}.parquet")
            writer = STREAMING_JOBS[job](DataFolder(spark, str(root)), target)
            if batch_index == 1:
                targets_to_fail.add(target)
                with pytest.raises(StreamingQueryException, match="InterruptedError"):
                    run_available_now(writer)
            run_available_now(writer)
        return Table(spark, target)

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=4
    ) as pool:
        patch.setattr(VersionedFolder, "publish", publish_then_fail)
        return {
            job: pool.submit(run_with_restarts, job, tmp_path_factory.mktemp(job))
            for job in CASES
        }


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_output_is_invariant_to_batching_order_and_restarts(
    interrupted_tables, data_folders, job
):
    expected = run_sql(data_folders["awkward"], load_sql_statements()[CASES[job][0]])
    output_df = interrupted_tables[job].result().read()
    actual_df = VIEWS[job](output_df) if job in VIEWS else output_df
    assert_same_rows(actual_df.select(*expected.column_names), expected)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes one snapshot file, runs a job and opens its output table."""
    input_dir = tmp_path / "status_snapshots.parquet"
    target = str(tmp_path / "target")
    input_dir.mkdir()
    catalog = make_arrow_table(CATALOG, schemas.COUNTER_SOURCE)
    pq.write_table(catalog, tmp_path / "counter_sources.parquet")

    def run_batch(job: str, *rows: dict) -> Table:
        file_name = f"{len(list(input_dir.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(rows, schemas.SNAPSHOT), input_dir / file_name)
        run_available_now(STREAMING_JOBS[job](DataFolder(spark, str(tmp_path)), target))
        return Table(spark, target)

    return run_batch


def test_rewrites_only_partitions_whose_first_snapshot_changes(deliver):
    initial_table = deliver(
        "openings",
        *(make_snapshot("Alba", f"03-0{day} 06:00", [(A, 1)]) for day in (8, 9)),
    )
    late_snapshots = [
        make_snapshot("Alba", "03-08 07:00", [(A, 2)]),
        make_snapshot("Alba", "03-09 05:00", [(A, 3)]),
    ]
    updated_table = deliver("openings", *late_snapshots)
    assert collect_tuples(updated_table.read().orderBy("date").select(A)) == [
        (1,),
        (3,),
    ]
    assert (
        updated_table.read(["2024-03-08"]).inputFiles()
        == initial_table.read(["2024-03-08"]).inputFiles()
    )


@pytest.mark.parametrize("job", ["status", "openings", "presence", "alerts"])
def test_micro_batch_write_amplification_is_bounded(deliver, job):
    deliver(
        job,
        *(
            make_snapshot(f"client {n}", "03-08 06:00", [(A, 100)])
            for n in range(10_000)
        ),
    )
    table = deliver(
        job,
        *(make_snapshot(f"client {n}", "03-08 05:00", [(A, 200)]) for n in range(100)),
    )
    assert (
        100
        <= sum(pq.read_table(folder).num_rows for folder in table.newest_folders)
        <= 200
    )
    assert table.read().count() == 10_000


def test_ingest_stream_tolerates_adversarial_bodies(spark, tmp_path):
    bodies = [*ADVERSARIAL_BODIES, [make_record("Alba")]]
    responses = [
        make_response(n, "03-09 06:00", body, firm=n) for n, body in enumerate(bodies)
    ]
    tables = DataFolder(spark, write_tables(tmp_path, status_responses=responses))
    run_available_now(STREAMING_JOBS["ingest"](tables, str(tmp_path / "lake")))
    assert Table(spark, str(tmp_path / "lake")).read().count() == len(bodies)


def test_rejects_versioned_table_as_streaming_source(spark, tmp_path):
    Table(spark, str(tmp_path)).replace(spark.range(1))
    with pytest.raises(ValueError, match="cannot be streamed"):
        DataFolder(spark, {"status_snapshots": str(tmp_path)}).snapshot_stream()


def test_late_snapshot_merges_two_sessions(deliver):
    initial_table = deliver(
        "presence",
        make_snapshot("Alba", "03-01 00:00"),
        make_snapshot("Alba", "03-04 00:00"),
    )
    assert initial_table.read().count() == 2
    merged_df = (
        deliver("presence", make_snapshot("Alba", "03-02 12:00"))
        .read()
        .drop("ended_in")
    )
    assert collect_tuples(merged_df) == [
        ("Alba", utc_ts("03-01 00:00"), utc_ts("03-04 00:00"), 3)
    ]


def test_late_readings_merge_extend_and_split_alerts(deliver):
    def run_alerts(*counts_by_day: tuple[int, int]) -> list[tuple]:
        rows = (
            make_snapshot("Alba", f"03-0{day} 06:00", [(A, n)])
            for day, n in counts_by_day
        )
        alerts_df = deliver("alerts", *rows).read().orderBy("opened_at")
        return collect_tuples(alerts_df.select("opened_at", "closed_at", "peak"))

    ts_by_day = {day: utc_ts(f"03-0{day} 06:00") for day in range(1, 8)}
    assert run_alerts((1, 100), (2, 49), (3, 120)) == [
        (ts_by_day[1], ts_by_day[2], 100),
        (ts_by_day[3], None, 120),
    ]
    assert run_alerts((2, 50), (5, 300)) == [(ts_by_day[1], None, 300)]
    assert run_alerts((6, 110), (7, 0)) == [(ts_by_day[1], ts_by_day[7], 300)]
    assert run_alerts((4, 0)) == [
        (ts_by_day[1], ts_by_day[4], 120),
        (ts_by_day[5], ts_by_day[7], 300),
    ]


@pytest.mark.usefixtures("many_partitions")
def test_alerts_span_dense_and_sparse_hours_with_edge_case_rows(
    deliver, tmp_path_factory
):
    # The names and counts are synthetic.
    rng = random.Random(7)
    counts = [None, -1, 0, 0, 49, 49, 50, 99, 100, 300]
    rows = [
        make_snapshot(
            name,
            f"03-01 {hour:02}:{minute:02}",
            list(zip((A, SOURCE_B), rng.choices(counts, k=2))),
        )
        for name in ("Alba", "Brisa", "Cedro", "", None)
        for hour in range(24)
        for minute in rng.sample(range(60), rng.choice([0, 1, 2, 8, 9, 30]))
    ]
    edge_case_rows = [
        make_snapshot("Alba", "03-01 12:30:30", pairs)
        for pairs in (None, [], [None, (None, 500)])
    ]
    rows += [*edge_case_rows, make_snapshot("Alba", None, [(A, 500)]), *rows[::5]]
    folder = write_tables(tmp_path_factory.mktemp("hours"), status_snapshots=rows)
    expected = run_sql(folder, load_sql_statements()["stream_backlog_alerts"])
    assert_same_rows(
        deliver("alerts", *rows).read().select(*expected.column_names), expected
    )


def test_presence_sessions_reject_max_gap_under_one_day(spark, tmp_path):
    with pytest.raises(ValueError, match="at least a day"):
        stream_presence_sessions(
            spark.range(0), str(tmp_path), max_gap=timedelta(hours=6)
        )
