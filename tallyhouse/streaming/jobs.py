"""Registry of streaming jobs by name, each wired to its ``DataFolder`` input tables."""

from collections.abc import Callable

from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.plans.report import ReportOptions
from tallyhouse.sources.tables import DataFolder
from tallyhouse.streaming.alerts import AlertRule, backlog_alerts
from tallyhouse.streaming.responses import stream_ingest, delivery_lag, poll_health
from tallyhouse.streaming.snapshots import (
    current_status,
    stream_daily_openings,
    stream_presence_sessions,
    stream_deduplicated_snapshots,
)

STREAMING_JOBS: dict[str, Callable[[DataFolder, str], DataStreamWriter]] = {
    "ingest": lambda data, path: stream_ingest(data.response_stream(), path),
    "health": lambda data, path: poll_health(data.response_stream(), path),
    "lag": lambda data, path: delivery_lag(
        data.response_stream(), data.arrival_stream(), path
    ),
    "openings": lambda data, path: stream_daily_openings(
        data.snapshot_stream(), path, ReportOptions()
    ),
    "status": lambda data, path: current_status(
        data.snapshot_stream(), path, ReportOptions()
    ),
    "unseen": lambda data, path: stream_deduplicated_snapshots(
        data.arrival_stream(), data.snapshots(), path
    ),
    "presence": lambda data, path: stream_presence_sessions(
        data.snapshot_stream(), path
    ),
    "alerts": lambda data, path: backlog_alerts(
        data.snapshot_stream(), path, AlertRule(data.catalog().queues)
    ),
}
