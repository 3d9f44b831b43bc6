"""Backfill missed daily runs.

An exact-day report includes each item on one day only, so a skipped run loses its notices.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.dates import due_between, start_of_day
from lapsewatch.operators.joins import union_by_name
from lapsewatch.plans.recipients import join_customer_directory
from lapsewatch.plans.register import get_candidate_items
from lapsewatch.settings import DEFAULT_SETTINGS, Settings
from lapsewatch.sinks.scratch import OutputPath, resolve_output_folder
from lapsewatch.sinks.versions import FULL, PATCH, VersionStore
from lapsewatch.sources.tables import TableSource, Tables

DAYS_PER_BATCH = 31

_NOTICE_COLUMNS = {
    "run_date": "date",
    "kind": "string",
    "customer_id": "bigint",
    "item_id": "bigint",
    "end_ts": "timestamp_ntz",
    "legal_name": "string",
    "account_code": "string",
    "group_emails": "string",
}


def missed_days_backfill(
    spark: SparkSession,
    source: TableSource,
    settings: Settings = DEFAULT_SETTINGS,
    target: OutputPath = None,
    first_run: date = DEFAULT_SETTINGS.today,
    last_run: date = DEFAULT_SETTINGS.days_ahead(DAYS_PER_BATCH - 1),
    days_per_batch: int = DAYS_PER_BATCH,
) -> DataFrame:
    """Write the notices for each run from ``first_run`` to ``last_run``, partitioned by run date.

    Each batch covers multiple dates in one pass over the tables and publishes them atomically. A
    restart processes only the missing dates. Because a published date is never recomputed, the
    bounds are never derived from the current time, and the CLI requires both.
    """
    if last_run < first_run:
        raise ValueError(f"last_run {last_run} is before first_run {first_run}")
    tables = Tables.open(spark, source)
    store = VersionStore(resolve_output_folder(spark, target, "backfill"))

    published_partitions = {
        name for version in store.published() for name in version.folder.names()
    }
    requested_dates = (
        first_run + timedelta(days=n) for n in range((last_run - first_run).days + 1)
    )
    missing_dates = [
        day
        for day in requested_dates
        if _partition_dir_name(day) not in published_partitions
    ]
    for start in range(0, len(missing_dates), days_per_batch):
        run_dates = missing_dates[start : start + days_per_batch]
        _publish(build_notices(tables, settings, run_dates), run_dates, store)

    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _NOTICE_COLUMNS.items()
    )
    notices = union_by_name(
        spark.read.schema(schema).parquet(version.folder.path)
        for version in store.live()
    )
    return notices.filter(F.col("run_date").between(first_run, last_run)).select(
        *_NOTICE_COLUMNS
    )


def _partition_dir_name(run_date: date) -> str:
    return f"run_date={run_date}"


def build_notices(
    tables: Tables, settings: Settings, run_dates: Sequence[date]
) -> DataFrame:
    """Build the notices for ``run_dates``, which must be sorted in ascending order."""
    shift = timedelta(days=settings.day_shift)
    first_due = run_dates[0] + shift
    last_due = run_dates[-1] + shift
    # Backdate ``now``, since a notice is still required if its item has expired in the meantime.
    backdated_settings = replace(
        settings, now=start_of_day(run_dates[0]) - timedelta(days=1)
    )
    items = (
        get_candidate_items(
            tables,
            backdated_settings,
            lambda end: due_between(end, first_due, last_due),
        )
        .withColumn("run_date", F.date_sub("due_date", settings.day_shift))
        .filter(F.col("run_date").isin(*run_dates))
    )
    return join_customer_directory(items, tables, settings.codes).select(
        *_NOTICE_COLUMNS
    )


def _publish(
    notices: DataFrame, run_dates: Sequence[date], store: VersionStore
) -> None:
    with store.draft(kind=PATCH if store.latest() else FULL) as folder:
        # Rebalance so that small partitions get one file and skewed ones are split across tasks.
        rebalanced = notices.hint("rebalance", "run_date")
        rebalanced.write.mode("append").partitionBy("run_date").parquet(folder.path)
        # Create partition directories for dates without notices too, to mark them as processed.
        for run_date in run_dates:
            (folder / _partition_dir_name(run_date)).create()
