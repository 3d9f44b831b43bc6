"""Streaming jobs that alert staff to subscription changes as they arrive."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.dates import date_of, day_number, due_date
from lapsewatch.functions.text import empty_as_null
from lapsewatch.operators.intervals import merge_intervals
from lapsewatch.operators.joins import skew_join
from lapsewatch.operators.scans import WindowScan, scan_groups
from lapsewatch.plans.recipients import build_customer_directory
from lapsewatch.settings import DEFAULT_SETTINGS, Settings
from lapsewatch.sinks.keyed import KeyedTable, build_range_filter
from lapsewatch.sinks.scratch import OutputPath, materialized, resolve_output_folder
from lapsewatch.sinks.versions import PATCH, VersionStore
from lapsewatch.sources.tables import Tables
from lapsewatch.streaming.feed import (
    FeedFolder,
    Pace,
    deduplicate_changes,
    create_empty_feed,
    read_feed,
    run_batches,
)


def stream_due_alerts(
    spark: SparkSession,
    source: FeedFolder,
    settings: Settings = DEFAULT_SETTINGS,
    target: OutputPath = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Alert staff to changes that make a subscription expire too soon for a daily run to report it.

    Each change is evaluated independently and raises at most one alert, even if redelivered. Every
    micro-batch appends a version to the ``alerts`` table in ``target``, so a mailer only needs to
    track the last version it sent. Returns the full table.
    """
    tables = Tables.open(spark, source)
    job_folder = resolve_output_folder(spark, target, "due-alerts")
    outbox = VersionStore(job_folder / "alerts")
    directory = build_customer_directory(tables, settings.codes)
    directory = materialized(
        directory.select("customer_id", "legal_name", "group_emails")
    )

    def filter_expiring(changes: DataFrame) -> DataFrame:
        expiring = (
            changes.filter("change_type <> 'D' AND parent_subscription_id IS NULL")
            .filter("end_ts > changed_ts")
            .withColumn(
                "days_left", F.datediff(due_date("end_ts"), date_of("changed_ts"))
            )
            .filter(F.col("days_left") <= settings.day_shift)
        )
        return expiring.select(
            "change_id",
            "subscription_id",
            "customer_id",
            "changed_ts",
            "end_ts",
            "days_left",
        )

    def append_alerts(batch: DataFrame, version: int) -> None:
        outbox.publish(skew_join(batch, directory, "customer_id"), version, PATCH)

    outbox.start_from(
        skew_join(filter_expiring(create_empty_feed(spark)), directory, "customer_id")
    )
    new_changes = deduplicate_changes(filter_expiring(read_feed(spark, source, pace)))
    run_batches(new_changes, job_folder, pace, outbox, append_alerts)
    return outbox.read_all()


def stream_customer_change_bursts(
    spark: SparkSession,
    source: FeedFolder,
    target: OutputPath = None,
    pace: Pace = Pace(),
    pause: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Sessionize each customer's changes into bursts separated by gaps longer than ``pause``.

    Each new change starts as a single-change burst. Every micro-batch is merged with the stored
    bursts within ``pause`` of it, so an arbitrarily late change can extend a burst or merge two.
    Spark's session windows would have to drop late changes or re-emit the full result on every
    trigger, and would process all of a customer's changes in one task.
    """
    job_folder = resolve_output_folder(spark, target, "change-bursts")
    bursts = KeyedTable(job_folder / "bursts", ["customer_id", "first_ts"])

    def to_bursts(changes: DataFrame) -> DataFrame:
        return changes.filter("customer_id IS NOT NULL").selectExpr(
            "change_id",
            "customer_id",
            "changed_ts AS first_ts",
            "changed_ts AS last_ts",
            "1L AS change_count",
            "bigint(change_type = 'D') AS delete_count",
            "IF(change_type = 'D', NULL, end_ts) AS earliest_end_ts",
        )

    def add_open_until_day(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "open_until_day", day_number(F.col("last_ts") + F.lit(pause))
        )

    def merge_bursts(df: DataFrame, scan: WindowScan) -> DataFrame:
        aggregations = {
            "change_count": F.sum,
            "delete_count": F.sum,
            "earliest_end_ts": F.min,
        }
        return merge_intervals(df, scan, "first_ts", "last_ts", pause, **aggregations)

    def upsert_bursts(batch: DataFrame, version: int) -> None:
        min_day = batch.agg(F.min(day_number("first_ts"))).first()[0]
        predicate = build_range_filter(batch, "customer_id") & (
            F.col("open_until_day") >= min_day
        )
        bounds = batch.groupBy("customer_id").agg(
            (F.min("first_ts") - F.lit(pause)).alias("since"),
            (F.max("last_ts") + F.lit(pause)).alias("until"),
        )
        affected = skew_join(
            bursts.read(lambda df: df.filter(predicate)), bounds, "customer_id"
        )
        affected = affected.filter("last_ts >= since AND first_ts <= until").select(
            *batch.columns
        )
        affected = materialized(affected)
        merged = scan_groups(affected.unionByName(batch), ["customer_id"], merge_bursts)
        bursts.change(
            add_open_until_day(merged),
            removals=add_open_until_day(affected),
            number=version,
        )

    bursts.start_from(
        add_open_until_day(to_bursts(create_empty_feed(spark)).drop("change_id"))
    )
    new_bursts = deduplicate_changes(to_bursts(read_feed(spark, source, pace))).drop(
        "change_id"
    )
    run_batches(new_bursts, job_folder, pace, bursts.versions, upsert_bursts)
    return bursts.read().drop("open_until_day")


def stream_replaced_subscriptions(
    spark: SparkSession,
    source: FeedFolder,
    target: OutputPath = None,
    pace: Pace = Pace(),
    within: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Match each deleted subscription to those inserted on its device up to ``within`` later.

    A match indicates a service change rather than churn. Either change may arrive first, so each
    micro-batch is joined with itself and with the stored changes for its devices on nearby days.
    This is a regular batch join, so a skewed device can be split across tasks. Every micro-batch
    appends a version to the ``pairs`` table in ``target``. Returns the full table.
    """
    job_folder = resolve_output_folder(spark, target, "replacements")
    pairs = VersionStore(job_folder / "pairs")
    history = KeyedTable(
        job_folder / "changes", ["change_id", "day"], ["day", "device_id", "change_id"]
    )

    def process_batch(batch: DataFrame, version: int) -> None:
        # The history is written last. After a failure between the two writes, the replayed batch
        # skips the pairs it has already published.
        if not pairs.reached(version):
            predicate = build_range_filter(batch, "day") & build_range_filter(
                batch, "device_id"
            )
            previous = history.read(lambda df: df.filter(predicate))
            new_delete_pairs = find_replacements(
                batch, batch.unionByName(previous), within
            )
            pairs.publish(
                new_delete_pairs.union(find_replacements(previous, batch, within)),
                version,
                PATCH,
            )
        history.change(batch, number=version)

    empty_df = _explode_join_days(
        _select_deletes_and_inserts(create_empty_feed(spark)), within
    )
    history.start_from(empty_df)
    pairs.start_from(find_replacements(empty_df, empty_df, within))
    new_changes = deduplicate_changes(
        _select_deletes_and_inserts(read_feed(spark, source, pace))
    )
    run_batches(
        _explode_join_days(new_changes, within),
        job_folder,
        pace,
        history.versions,
        process_batch,
    )
    return pairs.read_all()


def _select_deletes_and_inserts(changes: DataFrame) -> DataFrame:
    filtered = changes.filter("change_type IN ('D', 'I')").dropna(
        subset=["customer_id", "device_id"]
    )
    service = empty_as_null("service_name").alias("service")
    id_columns = ["change_id", "customer_id", "device_id", "subscription_id"]
    return filtered.select(*id_columns, "change_type", "changed_ts", service)


def _explode_join_days(changes: DataFrame, within: timedelta) -> DataFrame:
    """Add the ``day`` join key: an insert's own day, or each day of a delete's match window."""
    window_end = F.when(
        F.col("change_type") == "D", F.col("changed_ts") + F.lit(within)
    )
    days = F.sequence(
        day_number("changed_ts"), day_number(F.coalesce(window_end, "changed_ts"))
    )
    return changes.withColumn("day", F.explode(days))


def find_replacements(
    deletes: DataFrame, inserts: DataFrame, within: timedelta
) -> DataFrame:
    """Join the delete events in ``deletes`` to the events in ``inserts`` that replace them."""
    join_keys = ["customer_id", "device_id", "day"]
    old = deletes.filter("change_type = 'D'").selectExpr(*join_keys, "struct(*) AS old")
    new = inserts.filter("change_type = 'I'").selectExpr(*join_keys, "struct(*) AS new")
    deleted_ts = F.col("old.changed_ts")
    return (
        skew_join(old, new, join_keys)
        .filter(F.col("new.changed_ts").between(deleted_ts, deleted_ts + F.lit(within)))
        .filter("old.subscription_id <> new.subscription_id")
        .selectExpr(
            "old.change_id AS delete_change_id",
            "new.change_id AS insert_change_id",
            "customer_id",
            "device_id",
            "old.changed_ts AS deleted_ts",
            "new.changed_ts AS inserted_ts",
            "old.service AS old_service",
            "new.service AS new_service",
        )
    )
