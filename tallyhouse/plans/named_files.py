"""Refresh a small bucket's compacted table, raw export and daily report, each as a single file."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tallyhouse import schemas
from tallyhouse.drift import conform_to_schema
from tallyhouse.plans.compaction import compact_folder
from tallyhouse.plans.exports import export_raw_csv, export_report_csv
from tallyhouse.plans.report import ReportOptions, daily_report
from tallyhouse.sources.tables import read_table


@dataclass(frozen=True)
class NamedFiles:
    compacted: str
    raw: str
    report: str


def publish_named_files(
    spark: SparkSession, bucket: str, folder: str, options: ReportOptions
) -> NamedFiles | None:
    """Write ``<folder>_grouped/single.parquet``, and from it the two dated CSV files in ``out``.

    Each file replaces its earlier version in one step, and nothing else in the bucket is touched.
    A folder without rows writes nothing and gives None. One task joins the parts of each file, so
    large buckets are better served by the folders that ``compact`` and the exports write otherwise.
    """
    key = compact_folder(spark, bucket, folder, single_file=True).file_path
    if key is None:
        return None
    compacted_path = f"{bucket}/{key}"
    output_dir = f"{bucket}/out"
    today = options.today
    snapshots = read_table(spark, compacted_path)
    report = daily_report(conform_to_schema(snapshots, schemas.REPORT_INPUT), options)
    return NamedFiles(
        compacted_path,
        export_raw_csv(snapshots, output_dir, today, single_file=True).path,
        export_report_csv(report, output_dir, today, single_file=True).path,
    )
