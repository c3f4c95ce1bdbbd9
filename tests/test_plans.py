"""Physical plan properties that the jobs rely on at scale."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from tallyhouse.analytics.counters import build_value_history
from tallyhouse.audits.identity import build_name_history
from tallyhouse.audits.polling import find_undersized_batches
from tallyhouse.operators.readings import (
    explode_readings,
    extract_readings,
    with_previous_values,
)
from tallyhouse.plans.report import ReportOptions, build_carried_rows
from tallyhouse.queries import analytics, get_named_queries, reports
from tallyhouse.sources.tables import DataFolder
from tallyhouse.streaming.alerts import AlertRule, find_alerts
from tests.checks import collect_tuples
from tests.rows import A


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def data(data_folders) -> str:
    return data_folders["sf0.001"]


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_report_uses_one_pruned_scan_and_one_pre_aggregated_shuffle(
    spark, data, plan_of
):
    plan = plan_of(reports.daily_counters_madrid_days(spark, data))
    assert (
        extract_operators(plan).count("Scan")
        == extract_operators(plan).count("Exchange")
        == 1
    )
    assert "partial_min" in plan and "Python" not in plan
    assert (
        "PushedFilters: [IsNotNull(clientAccount.tradeName), IsNotNull(ingestion_ts)]"
        in plan
    )
    assert "ReadSchema: struct<clientAccount:struct<tradeName:string>,counters:" in plan


def test_carried_rows_push_down_date_range_filter(spark, data, plan_of):
    madrid_options = ReportOptions(date(2024, 10, 28), "Europe/Madrid")
    plan = plan_of(
        build_carried_rows(DataFolder(spark, data).snapshots(), madrid_options)
    )
    pushed_filters = re.findall(r"PushedFilters: .*", plan)
    assert len(pushed_filters) == 2
    assert all(
        "GreaterThanOrEqual(ingestion_ts" in line and "LessThan(" in line
        for line in pushed_filters
    )


@pytest.mark.parametrize(
    "name",
    [
        "client_reporting_gaps",
        "daily_client_movement",
        "report_change_feed",
        "shared_trade_names",
    ],
)
def test_presence_queries_prune_counters_column(spark, data, plan_of, name):
    assert "counters" not in plan_of(get_named_queries()[name](spark, data))


@pytest.mark.parametrize(
    "name", ["rejected_responses", "ingest_batch_receipts", "polling_outages"]
)
def test_response_body_is_parsed_once(spark, data, plan_of, name):
    assert plan_of(get_named_queries()[name](spark, data)).count("parseJson") == 1


@pytest.mark.parametrize(
    "name", ["report_change_feed", "backfill_carried_rows", "status_at_report_runs"]
)
def test_report_runs_are_matched_by_equi_joins(spark, data, plan_of, name):
    operators = extract_operators(plan_of(get_named_queries()[name](spark, data)))
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(operators)


def test_find_alerts_scans_readings_once(spark, data, plan_of):
    readings_df = extract_readings(DataFolder(spark, data).snapshots(), [A])
    operators = extract_operators(
        plan_of(find_alerts(explode_readings(readings_df, [A]), AlertRule([A])))
    )
    assert operators.count("Scan") == 1 and "Union" not in operators


def test_top_clients_apply_partial_window_limit_before_shuffle(spark, data, plan_of):
    assert "row_number(), 20, Partial" in plan_of(
        analytics.top_backlog_clients(spark, data)
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "job",
    [
        lambda df: build_value_history(df, [A]),
        lambda df: with_previous_values(extract_readings(df, [A]), [A]),
        lambda df: find_undersized_batches(df, below=2),
        lambda df: build_name_history(
            df.withColumn("clientAccount", col("changing_account"))
        ),
    ],
    ids=["runs", "nearest", "recent", "ordinal"],
)
def test_skewed_key_is_distributed_across_partitions(spark, job):
    skewed_df = spark.range(30_000).selectExpr(
        "1L AS partnership_id",
        "1L AS firm_id",
        "named_struct('tradeName', 'Sin nombre') AS clientAccount",
        "named_struct('tradeName', string(id)) AS changing_account",
        f"array(named_struct('source', '{A}', 'count', id)) AS counters",
        "timestamp_seconds(id * 15) AS ingestion_ts",
    )
    partition_ids = [
        row[-1]
        for row in collect_tuples(
            job(skewed_df).withColumn("task", spark_partition_id())
        )
    ]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 4
