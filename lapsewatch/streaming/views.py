"""Streaming jobs that incrementally maintain a stored table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.changes.mirror import Mirror, latest_changes
from lapsewatch.functions.dates import (
    day_number,
    due_date,
    ends_after,
    first_run_date,
    truncate_to_hour,
)
from lapsewatch.operators.joins import union_by_name
from lapsewatch.settings import DEFAULT_SETTINGS, Settings
from lapsewatch.sinks.keyed import KeyedTable, build_range_filter
from lapsewatch.sinks.scratch import OutputPath, materialized, resolve_output_folder
from lapsewatch.sinks.versions import VersionStore
from lapsewatch.sources.tables import Tables
from lapsewatch.streaming.feed import (
    FeedFolder,
    Pace,
    deduplicate_changes,
    create_empty_feed,
    read_feed,
    run_batches,
)


def stream_subscription_mirror(
    spark: SparkSession,
    source: FeedFolder,
    target: OutputPath = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain a live mirror of the subscriptions table, tolerating out-of-order changes.

    The mirror is initialized from the extract. Spark's state store holds the latest change per
    subscription, so a micro-batch never reads the mirror and upserts only the affected rows.
    """
    output_dir = resolve_output_folder(spark, target, "mirror")
    mirror = Mirror(output_dir / "subscriptions")
    mirror.start_from(Tables.open(spark, source).raw("subscriptions"))
    latest_changes_df = latest_changes(read_feed(spark, source, pace))
    run_batches(
        latest_changes_df, output_dir, pace, mirror.table.versions, mirror.store
    )
    return mirror.rows()


def stream_expiry_calendar(
    spark: SparkSession,
    source: FeedFolder,
    settings: Settings = DEFAULT_SETTINGS,
    target: OutputPath = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain the current subscription count per due date, alongside the count in the extract.

    A narrow mirror stores each subscription's end timestamp, and a micro-batch reads only the key
    ranges it affects. When an end changes, the old due date is decremented and the new incremented.
    """
    output_dir = resolve_output_folder(spark, target, "expiry-calendar")
    calendar = VersionStore(output_dir / "calendar")
    mirror = Mirror(output_dir / "ends", ["parent_subscription_id", "end_ts"])

    def is_upcoming_expiry(prefix: str = "") -> Column:
        return F.isnull(f"{prefix}parent_subscription_id") & ends_after(
            f"{prefix}end_ts", settings.now
        )

    def build_deltas(
        df: DataFrame, start_delta: int, current_delta: int, prefix: str = ""
    ) -> DataFrame:
        return df.filter(
            is_upcoming_expiry(prefix) & ~F.col(f"{prefix}deleted")
        ).select(
            due_date(f"{prefix}end_ts").alias("due_date"),
            F.lit(start_delta).alias("start_count"),
            F.lit(current_delta).alias("current_count"),
        )

    def publish_totals(count_dfs: list[DataFrame], version: int) -> None:
        sum_exprs = (
            F.sum(name).alias(name) for name in ("start_count", "current_count")
        )
        totals_df = union_by_name(count_dfs).groupBy("due_date").agg(*sum_exprs)
        calendar.publish(
            totals_df.filter("start_count > 0 OR current_count > 0"), version
        )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        updates_df = materialized(mirror.news(batch_df))
        # Write the mirror last to keep replays idempotent. After a failure between the two writes,
        # the replayed batch derives the same updates and skips the already published calendar.
        if not calendar.reached(version):
            delta_dfs = [
                build_deltas(updates_df, 0, -1, prefix="old."),
                build_deltas(updates_df, 0, 1),
            ]
            publish_totals([calendar.current().read(), *delta_dfs], version)
        mirror.store(updates_df, version)

    mirror.start_from(
        Tables.open(spark, source).raw("subscriptions").filter(is_upcoming_expiry())
    )
    if not calendar.reached(0):
        publish_totals([build_deltas(mirror.table.read(), 1, 1)], 0)
    changes_df = read_feed(spark, source, pace).select(
        "subscription_id", "change_id", "change_type", "changed_ts", *mirror.values
    )
    run_batches(changes_df, output_dir, pace, mirror.table.versions, process_batch)
    return calendar.current().read()


def stream_hourly_changes(
    spark: SparkSession,
    source: FeedFolder,
    settings: Settings = DEFAULT_SETTINGS,
    target: OutputPath = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Count changes per hour and type, including how many arrived too late for their next daily run.

    Daily runs start at the time of day of ``settings.now``.
    """
    output_dir = resolve_output_folder(spark, target, "hourly-changes")
    key_columns = ["hour_start", "change_type"]
    hourly_table = KeyedTable(output_dir / "hours", key_columns)
    run_time = settings.now.time()
    missed_run = first_run_date("received_ts", run_time) > first_run_date(
        "changed_ts", run_time
    )

    def build_unit_counts(changes_df: DataFrame) -> DataFrame:
        return changes_df.select(
            truncate_to_hour("changed_ts").alias("hour_start"),
            "change_type",
            day_number("changed_ts").alias("day"),
            F.lit(1).cast("long").alias("change_count"),
            missed_run.cast("long").alias("missed_run_count"),
            F.col("received_ts").alias("last_received_ts"),
        )

    def upsert_counts(batch_df: DataFrame, version: int) -> None:
        day_filter = build_range_filter(batch_df, "day")
        stored_df = hourly_table.read(lambda df: df.filter(day_filter))
        affected_df = stored_df.join(
            batch_df.select(*key_columns).distinct(), key_columns, "left_semi"
        )
        totals_df = (
            batch_df.unionByName(affected_df)
            .groupBy(*key_columns, "day")
            .agg(
                F.sum("change_count").alias("change_count"),
                F.sum("missed_run_count").alias("missed_run_count"),
                F.max("last_received_ts").alias("last_received_ts"),
            )
        )
        hourly_table.change(totals_df, number=version)

    hourly_table.start_from(build_unit_counts(create_empty_feed(spark)))
    feed_df = read_feed(spark, source, pace)
    events_df = feed_df.select("change_id", "change_type", "changed_ts", "received_ts")
    run_batches(
        build_unit_counts(deduplicate_changes(events_df)),
        output_dir,
        pace,
        hourly_table.versions,
        upsert_counts,
    )
    return hourly_table.read().drop("day")
