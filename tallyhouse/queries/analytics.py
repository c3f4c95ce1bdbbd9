"""Named queries for counter and client analytics and models."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import backlog, counters, distributions, firms, presence
from tallyhouse.models import anomalies, dropout, forecast, segments
from tallyhouse.queries.common import TODAY
from tallyhouse.session import new_work_folder
from tallyhouse.sinks.outputs import publish_table
from tallyhouse.sources.tables import DataLocation, DataFolder

FORECAST_DAYS = 14


def opening_vs_previous_closing(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Find opening values that differ from the previous day's closing value."""
    tables = DataFolder(spark, data)
    return counters.find_overnight_differences(
        tables.snapshots(), tables.catalog().sources
    )


def daily_counter_changes(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return each reported value with its daily and weekly change and seven-day moving average."""
    tables = DataFolder(spark, data)
    return counters.compute_daily_changes(tables.snapshots(), tables.catalog().sources)


def intraday_counter_range(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return each counter's first, last, minimum and maximum value per client and day."""
    tables = DataFolder(spark, data)
    return counters.compute_intraday_ranges(
        tables.snapshots(), tables.catalog().sources
    )


def time_weighted_counters(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute each counter's time-weighted daily mean."""
    tables = DataFolder(spark, data)
    return counters.compute_time_weighted_means(
        tables.snapshots(), tables.catalog().sources
    )


def monthly_counter_usage(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute each partnership's monthly usage from running totals, handling counter resets."""
    tables = DataFolder(spark, data)
    return counters.compute_monthly_usage(
        tables.snapshots(), tables.catalog().running_totals
    )


def counter_value_history(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Publish each counter's value history with validity intervals."""
    tables = DataFolder(spark, data)
    history = counters.build_value_history(tables.snapshots(), tables.catalog().sources)
    return publish_table(history, new_work_folder(spark))


def sync_error_episodes(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Find the periods in which a client's bank connection reported errors."""
    return counters.find_fault_episodes(DataFolder(spark, data).snapshots())


def backlog_rollup(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Roll up the daily backlog by counter, by area and overall."""
    tables = DataFolder(spark, data)
    return backlog.rollup(tables.snapshots(), tables.catalog().queue_areas)


def top_backlog_clients(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the top 20 clients by backlog for each day."""
    tables = DataFolder(spark, data)
    return backlog.rank_top_clients(tables.snapshots(), tables.catalog().queues)


def counter_spikes(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Detect queues that spike far above the client's recent baseline."""
    tables = DataFolder(spark, data)
    return backlog.detect_spikes(tables.snapshots(), tables.catalog().queues)


def counter_trends(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute the linear trend of each client's queues."""
    tables = DataFolder(spark, data)
    return backlog.compute_trends(tables.snapshots(), tables.catalog().queues)


def backlog_age(
    spark: SparkSession, data: DataLocation, today: date = TODAY
) -> DataFrame:
    """Compute how long each open queue has been non-empty."""
    tables = DataFolder(spark, data)
    return backlog.compute_backlog_ages(
        tables.snapshots(), tables.catalog().queues, today
    )


def weekly_backlog_flow(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute backlog inflow and outflow per client, queue and week."""
    tables = DataFolder(spark, data)
    return backlog.compute_weekly_flow(tables.snapshots(), tables.catalog().queues)


def backlog_source_combinations(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Find sets of queues that are frequently long for the same client on the same day."""
    tables = DataFolder(spark, data)
    return backlog.find_frequent_long_queue_sets(
        tables.snapshots(), tables.catalog().queues
    )


def firm_daily_backlog(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute each firm's daily backlog across all its partnerships."""
    tables = DataFolder(spark, data)
    return firms.compute_firm_workload(tables.snapshots(), tables.catalog().queues)


def backlog_hidden_by_shared_names(
    spark: SparkSession, data: DataLocation
) -> DataFrame:
    """Compute the backlog that the report omits when partnerships share a name."""
    tables = DataFolder(spark, data)
    return firms.compute_unreported_backlog(tables.snapshots(), tables.catalog().queues)


def counter_correlations(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute correlations between counters across clients and days."""
    tables = DataFolder(spark, data)
    return distributions.compute_correlations(
        tables.snapshots(), tables.catalog().sources
    )


def approx_counter_quantiles(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Estimate each counter's weekly median and tail quantiles using a sketch."""
    tables = DataFolder(spark, data)
    return distributions.compute_weekly_quantiles(
        tables.snapshots(), tables.catalog().sources
    )


def client_reporting_gaps(
    spark: SparkSession, data: DataLocation, today: date = TODAY
) -> DataFrame:
    """Find ranges of consecutive days on which a client has no snapshot."""
    return presence.find_reporting_gaps(DataFolder(spark, data).snapshots(), today)


def daily_client_movement(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Report the active, new, returning and churned clients for each day."""
    return presence.compute_daily_client_churn(DataFolder(spark, data).snapshots())


def client_cohort_retention(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute the share of each weekly cohort of new clients still reporting in later weeks."""
    return presence.compute_cohort_retention(DataFolder(spark, data).snapshots())


def approx_active_clients(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Store daily client sketches and estimate active clients over 1, 7 and 28 days."""
    sketches = presence.build_daily_sketches(DataFolder(spark, data).snapshots())
    return presence.estimate_active_clients(
        publish_table(sketches, new_work_folder(spark))
    )


def client_workload_segments(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Cluster clients into five segments with similar counters."""
    tables = DataFolder(spark, data)
    return segments.segment_clients_by_workload(
        tables.snapshots(), tables.catalog().sources
    )


def next_day_backlog_forecast(
    spark: SparkSession, data: DataLocation, today: date = TODAY
) -> DataFrame:
    """Forecast the day-ahead backlog for the last two weeks, training on earlier data."""
    tables = DataFolder(spark, data)
    forecast_start = today - timedelta(FORECAST_DAYS - 1)
    return forecast.forecast_backlog(
        tables.snapshots(), tables.catalog().queues, forecast_start
    )


def client_dropout_risk(
    spark: SparkSession, data: DataLocation, today: date = TODAY
) -> DataFrame:
    """Return each client's predicted dropout risk as of two weeks ago, with the actual outcome."""
    return dropout.predict_dropout_risk(
        DataFolder(spark, data).snapshots(), today - dropout.HORIZON
    )


def unusual_client_days(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Detect the days on which a client's counter mix deviates most from its baseline."""
    tables = DataFolder(spark, data)
    catalog = tables.catalog()
    return anomalies.detect_anomalous_days(
        tables.snapshots(), catalog.sources, catalog.running_totals
    )
