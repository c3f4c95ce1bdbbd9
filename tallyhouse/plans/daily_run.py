"""The end-to-end daily pipeline: ingest, compact, report and export."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.plans.compaction import CompactionReceipt, compact_folder
from tallyhouse.plans.exports import (
    ExportReceipt,
    export_report_csv,
    export_report_sheet,
)
from tallyhouse.plans.ingest import STATUS_FOLDER, IngestReceipt, ingest, open_lake
from tallyhouse.plans.report import ReportOptions, daily_report
from tallyhouse.session import cached
from tallyhouse.sinks.sheet import SheetReceipt
from tallyhouse.sources.tables import read_table


@dataclass(frozen=True)
class RunReceipt:
    ingest: IngestReceipt
    compaction: CompactionReceipt
    csv: ExportReceipt
    sheet: SheetReceipt


def run_daily_pipeline(
    responses: DataFrame,
    bucket: str,
    export_dir: str,
    sheet_path: str,
    options: ReportOptions,
    folder: str = STATUS_FOLDER,
) -> RunReceipt:
    """Process raw responses into a CSV export under ``export_dir`` and the tab at ``sheet_path``.

    Each stage is idempotent and publishes only complete output, so the pipeline can safely be rerun
    after a failure at any point.
    """
    if not (bucket and export_dir and sheet_path):
        raise ValueError(
            "The bucket, the export folder and the sheet must all be named."
        )
    spark = responses.sparkSession
    lake = open_lake(spark, f"{bucket}/{folder}")
    ingest_receipt = ingest(responses, lake)
    compaction_receipt = compact_folder(spark, bucket, folder)
    compacted_key = compaction_receipt.file_path
    snapshots = (
        read_table(spark, f"{bucket}/{compacted_key}") if compacted_key else lake.read()
    )
    with cached(daily_report(snapshots, options)) as report:
        csv_receipt = export_report_csv(report, export_dir, options.today)
        return RunReceipt(
            ingest_receipt,
            compaction_receipt,
            csv_receipt,
            export_report_sheet(report, sheet_path),
        )
