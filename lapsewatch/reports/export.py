"""Export reports as CSV files for spreadsheet users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators.copies import replicate_rows
from lapsewatch.plans.watched import on_day_or_within
from lapsewatch.reports.layout import SUBSCRIPTIONS, Report
from lapsewatch.settings import DEFAULT_SETTINGS, Settings
from lapsewatch.sinks.csv_files import ROWS_PER_FILE, read_csv, write_csv
from lapsewatch.sinks.scratch import OutputPath, resolve_output_folder
from lapsewatch.sinks.versions import DatedVersionStore
from lapsewatch.sources.tables import TableSource, Tables


def labelled_report_export(
    spark: SparkSession,
    source: TableSource,
    settings: Settings = DEFAULT_SETTINGS,
    target: OutputPath = None,
    report: Report = SUBSCRIPTIONS,
    rows_per_file: int = ROWS_PER_FILE,
    days: int | None = None,
) -> DataFrame:
    """Export a report as CSV files with Russian column headers, and return the exported rows.

    Rows are sorted ascending by end time, then by the remaining columns. The result is read back
    from the files, with ``line_no`` giving each row's position. If ``days`` is set, the report
    covers items that end within that many days instead of on the due day.
    """
    lines = report.lines(
        Tables.open(spark, source), settings, on_day_or_within(settings, days)
    )
    rows = replicate_rows(lines.select(report.item_id, *report.cells, "copies"))
    sort_cols = dict.fromkeys(["end_ts", *report.cells, report.item_id, "copy_no"])
    sorted_rows = rows.orderBy(*sort_cols).select(*report.cells)

    store = DatedVersionStore(
        resolve_output_folder(spark, target, "export"), "run_date"
    )[settings.today]
    with store.draft() as folder:
        write_csv(sorted_rows, report.labels, folder, rows_per_file)
    return read_csv(folder, sorted_rows.schema, report.labels)
