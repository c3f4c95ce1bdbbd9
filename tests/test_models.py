"""Tests for the ML models: accuracy on held-out days and no leakage of future data."""

import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tallyhouse.models.anomalies import detect_anomalous_days
from tallyhouse.models.dropout import predict_dropout_risk
from tallyhouse.models.forecast import forecast_backlog
from tallyhouse.models.segments import segment_clients_by_workload
from tallyhouse.queries import analytics
from tallyhouse.schemas import REPORT_SOURCES
from tallyhouse.sources.tables import DataFolder
from tests.checks import assert_same_rows, select, collect_tuples
from tests.rows import QUEUES, A, SOURCE_B, utc_ts, make_dataframe, make_snapshot


@pytest.mark.parametrize("folder", ["sf0.01", "awkward"])
def test_segments_have_low_inertia_and_correct_centroid_distances(
    spark, data_folders, folder
):
    data_dir = data_folders[folder]
    clients, reading_counts, segments, distances = zip(
        *collect_tuples(analytics.client_workload_segments(spark, data_dir))
    )
    profiles, counts = np.zeros((2, len(clients), len(REPORT_SOURCES)))
    means_sql = (
        "SELECT client, source, avg(ln(1 + greatest(value, 0))), count(*) FROM readings"
    )
    for client, source, mean, count in select(data_dir, f"{means_sql} GROUP BY ALL"):
        index = clients.index(client), REPORT_SOURCES.index(source)
        profiles[index], counts[index] = mean, count
    segments = np.array(segments)
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(5)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)

    assert (
        list(reading_counts) == counts.sum(axis=1).tolist() and min(reading_counts) > 0
    )
    assert distances == pytest.approx(
        centroid_distances[range(len(clients)), segments], abs=1e-9
    )
    assert (centroid_distances.argmin(axis=1) == segments).mean() >= 0.9
    assert (
        np.square(distances).sum()
        <= 0.6 * np.square(profiles - profiles.mean(axis=0)).sum()
    )
    assert (np.diff(centroids.sum(axis=1)) >= 0).all()


def test_fewer_profiles_than_segments(spark):
    df = make_dataframe(
        spark,
        [make_snapshot(name, "03-01 06:00", [(A, 3)]) for name in ("Alba", "Brisa")],
    )
    assert_same_rows(
        segment_clients_by_workload(df, [A, SOURCE_B]),
        [("Alba", 1, 0, 0.0), ("Brisa", 1, 0, 0.0)],
    )


@pytest.mark.parametrize("folder", ["sf0.01", "awkward"])
def test_forecast_outperforms_previous_day_baseline(spark, data_folders, folder):
    rows = collect_tuples(
        analytics.next_day_backlog_forecast(spark, data_folders[folder])
    )
    expected_sql = """
        SELECT client, now.date, past.backlog, now.backlog
        FROM backlogs now JOIN backlogs past USING (client)
        WHERE now.opens AND past.opens AND past.date = now.date - 1 AND now.date >= '2024-10-18'"""
    assert_same_rows(
        [row[:4] for row in rows], select(data_folders[folder], expected_sql)
    )
    previous, actual, predicted = np.log1p(np.array([row[2:] for row in rows]).T)
    assert np.isfinite(predicted).all() and predicted.min() >= 0
    assert np.linalg.norm(predicted - actual) <= 0.9 * np.linalg.norm(previous - actual)


def test_forecast_does_not_leak_same_day_or_future_data(spark, data_folders):
    snapshots_df = DataFolder(spark, data_folders["sf0.001"]).snapshots()
    masked_df = snapshots_df.withColumn(
        "counters", when(col("ingestion_ts") < utc_ts("10-21 00:00"), col("counters"))
    )
    assert_same_rows(
        *(
            forecast_backlog(df, QUEUES, date(2024, 10, 18))
            .filter("date <= '2024-10-21'")
            .drop("actual")
            for df in (snapshots_df, masked_df)
        )
    )


@pytest.mark.parametrize("first_day", [1, 3])
def test_forecast_with_minimal_history(spark, first_day):
    df = make_dataframe(
        spark,
        [make_snapshot("Alba", f"03-0{day} 06:00", [(A, 7)]) for day in (1, 2, 3)],
    )
    latest_row = max(
        collect_tuples(forecast_backlog(df, [A], date(2024, 3, first_day)))
    )
    assert latest_row == ("Alba", date(2024, 3, 3), 7, 7, pytest.approx(7))


def test_dropout_risk_meets_auc_threshold(spark, data_folders):
    rows = collect_tuples(analytics.client_dropout_risk(spark, data_folders["sf0.1"]))
    dropout_scores, retained_scores = (
        np.array([row[3] for row in rows if row[2] is label]) for label in (True, False)
    )
    assert len(dropout_scores) >= 100 and len(retained_scores) >= 100
    assert (np.sign(dropout_scores[:, None] - retained_scores).mean() + 1) / 2 >= 0.8


def test_dropout_risk_does_not_leak_data_after_scoring_date(spark, data_folders):
    data_dir = data_folders["sf0.01"]
    history_df = (
        DataFolder(spark, data_dir)
        .snapshots()
        .filter(col("ingestion_ts") < utc_ts("10-18 00:00"))
    )
    as_of_scores_df = predict_dropout_risk(history_df, date(2024, 10, 17))
    full_scores_df = analytics.client_dropout_risk(spark, data_dir)
    assert_same_rows(
        as_of_scores_df.drop("dropped_out"), full_scores_df.drop("dropped_out")
    )


@pytest.mark.parametrize("folder", ["sf0.001", "awkward"])
def test_scored_clients_and_labels_match_reference_sql(spark, data_folders, folder):
    rows = collect_tuples(analytics.client_dropout_risk(spark, data_folders[folder]))
    expected_sql = """
        SELECT client, max(date) FILTER (date BETWEEN '2024-10-11' AND '2024-10-17') AS last_seen,
            NOT bool_or(date BETWEEN '2024-10-25' AND '2024-10-31')
        FROM client_days GROUP BY client HAVING last_seen IS NOT NULL"""
    assert_same_rows(
        [row[:3] for row in rows], select(data_folders[folder], expected_sql)
    )
    assert all(0 <= row[3] <= 1 for row in rows)


def test_queue_mix_change_is_anomalous_but_uniform_spike_is_not(spark):
    rng = random.Random(1)
    queues = QUEUES[:5]
    rows = []
    for client, baselines in (
        ("Alba", [40, 40, 400, 4000, 40]),
        ("Brisa", [4000, 40, 40, 40, 400]),
    ):
        for day in range(1, 31):
            scale = 50 if day == 10 else rng.uniform(0.5, 2)
            counts = [
                int(scale * baseline * rng.uniform(0.8, 1.2)) for baseline in baselines
            ]
            if (client, day) == ("Alba", 20):
                counts[0] *= 100
            if (client, day) == ("Brisa", 25):
                counts[0] //= 20
            rows.append(
                make_snapshot(client, f"03-{day:02} 06:00", list(zip(queues, counts)))
            )
    anomalies_df = detect_anomalous_days(make_dataframe(spark, rows), queues).select(
        "rank", "client", "date", "source"
    )
    anomaly_date = date(2024, 3, 20)
    assert_same_rows(
        anomalies_df,
        [
            (1, "Alba", anomaly_date, queues[0]),
            (2, "Brisa", anomaly_date + timedelta(5), queues[0]),
        ],
    )


def test_detects_queue_and_cumulative_counter_spikes_with_one_week_of_history(spark):
    rng = random.Random(2)
    sources = [*QUEUES[:4], "scans"]
    rows = []
    for client in "Alba", "Brisa", "Cedro", "Duna":
        scans = 0
        for day in range(1, 8):
            counts = [rng.randint(35, 45) for _ in range(4)]
            counts[0] *= 200 if (client, day) == ("Alba", 4) else 1
            scans += 5_000 if (client, day) == ("Brisa", 3) else 10
            rows.append(
                make_snapshot(
                    client, f"03-0{day} 06:00", list(zip(sources, [*counts, scans]))
                )
            )
    anomalies_df = detect_anomalous_days(
        make_dataframe(spark, rows), sources, ["scans"]
    ).select("client", "date", "source")
    assert_same_rows(
        anomalies_df,
        [("Alba", date(2024, 3, 4), QUEUES[0]), ("Brisa", date(2024, 3, 3), "scans")],
    )


@pytest.mark.parametrize("folder", ["sf0.01", "awkward"])
def test_anomalous_days_match_reference_sql(spark, data_folders, folder):
    expected_sql = """
        WITH measures AS (
            SELECT client, date, source, CASE
                WHEN kind <> 'total' THEN value
                WHEN value < lag(value) OVER days THEN value / (date - lag(date) OVER days)
                ELSE (value - lag(value) OVER days) / (date - lag(date) OVER days)
            END AS measure
            FROM daily_values
            WINDOW days AS (PARTITION BY client, source ORDER BY date) QUALIFY measure IS NOT NULL
        ), lifts AS (
            SELECT *, ln(1 + greatest(measure, 0)) AS level,
                level - median(level) OVER (PARTITION BY client, source) AS lift
            FROM measures
        ), departures AS (
            SELECT *, abs(lift - median(lift) OVER (PARTITION BY client, date)) AS departure
            FROM lifts
        ), spreads AS (
            SELECT *, count(*) OVER own AS known,
                1.2533 * avg(departure) OVER (PARTITION BY source) AS pooled,
                (known * 1.4826 * median(departure) OVER own + 7 * pooled) / (known + 7) AS spread
            FROM departures WINDOW own AS (PARTITION BY client, source)
        )
        SELECT client, date, max(departure / greatest(spread, 0.35)) AS score
        FROM spreads GROUP BY ALL HAVING score >= 5"""
    ranked = sorted(
        collect_tuples(analytics.unusual_client_days(spark, data_folders[folder]))
    )
    assert_same_rows(
        [row[1:4] for row in ranked], select(data_folders[folder], expected_sql)
    )
    assert [row[0] for row in ranked] == list(range(1, len(ranked) + 1))
    assert [row[3] for row in ranked] == sorted(
        (row[3] for row in ranked), reverse=True
    )
