"""Subscription history and point-in-time queries built from the change feed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsewatch.functions.dates import (
    due_between,
    due_date,
    first_run_date,
    timestamp_ntz_lit,
)
from lapsewatch.operators.joins import union_by_name
from lapsewatch.operators.scans import (
    WindowScan,
    first_after,
    last_before,
    scan_groups,
    sum_before,
)
from lapsewatch.settings import DEFAULT_SETTINGS, Settings
from lapsewatch.sinks.scratch import materialized
from lapsewatch.sources.schemas import CHANGE_FEED_TABLE
from lapsewatch.sources.tables import TableSource, Tables


def subscription_end_history(spark: SparkSession, source: TableSource) -> DataFrame:
    """Build the SCD Type 2 history of each subscription's end timestamp.

    A version is closed when ``end_ts`` changes or the subscription is deleted. The version from
    the extract has a null ``valid_from``, and the current version has a null ``valid_to``.
    """
    tables = Tables.open(spark, source)
    # Extract rows have null ordering columns, so they sort before all changes.
    order_cols = ["changed_ts", "change_id"]
    extract_df = tables["subscriptions"].selectExpr(
        "subscription_id", "true AS present", "end_ts"
    )
    changes_df = tables[CHANGE_FEED_TABLE].selectExpr(
        "subscription_id",
        *order_cols,
        "change_type <> 'D' AS present",
        "IF(change_type = 'D', NULL, end_ts) AS end_ts",
    )

    def build_versions(events_df: DataFrame, scan: WindowScan) -> DataFrame:
        state = F.struct("present", "end_ts")
        events_df = scan.along(events_df.distinct(), order_cols, was=last_before(state))
        transitions_df = events_df.filter(
            "present <> coalesce(was.present, false) OR NOT end_ts <=> was.end_ts"
        )
        transitions_df = scan.along(
            transitions_df.drop("was"),
            order_cols,
            earlier=sum_before(F.expr("int(present)")),
            valid_to=first_after("changed_ts"),
        )
        return transitions_df.filter("present").selectExpr(
            "subscription_id",
            "int(earlier + 1) AS version_no",
            "end_ts",
            "changed_ts AS valid_from",
            "valid_to",
        )

    return scan_groups(
        union_by_name([extract_df, changes_df]), ["subscription_id"], build_versions
    )


def change_feed_conflicts(spark: SparkSession, source: TableSource) -> DataFrame:
    """Find inconsistent change events, which indicate that the feed drops or reorders events.

    ``problem`` is the first match among ``unknown_type``, ``insert_of_existing``,
    ``update_of_missing``, ``delete_of_missing`` and ``overtaken`` (the subscription's next change
    arrived before this one).
    """
    tables = Tables.open(spark, source)
    order_cols = ["changed_ts", "change_id"]
    changes_df = tables[CHANGE_FEED_TABLE].select(
        "change_id", "subscription_id", "change_type", "changed_ts", "received_ts"
    )
    extract_df = tables["subscriptions"].select("subscription_id").distinct()
    extract_df = extract_df.join(
        changes_df.select("subscription_id").distinct(), "subscription_id", "semi"
    )
    problem_expr = """CASE
        WHEN change_type NOT IN ('I', 'U', 'D') THEN 'unknown_type'
        WHEN change_type = 'I' AND existed THEN 'insert_of_existing'
        WHEN change_type = 'U' AND existed IS NOT TRUE THEN 'update_of_missing'
        WHEN change_type = 'D' AND existed IS NOT TRUE THEN 'delete_of_missing'
        WHEN next_received_ts < received_ts THEN 'overtaken' END AS problem"""

    def flag_conflicts(events_df: DataFrame, scan: WindowScan) -> DataFrame:
        return scan.along(
            events_df.distinct(),
            order_cols,
            existed=last_before(F.col("change_type") != "D"),
            next_received_ts=first_after("received_ts"),
        ).selectExpr(*changes_df.columns, problem_expr)

    events_df = union_by_name(
        [extract_df.selectExpr("subscription_id", "'I' AS change_type"), changes_df]
    )
    flagged_df = scan_groups(
        materialized(events_df), ["subscription_id"], flag_conflicts
    )
    return flagged_df.filter("problem IS NOT NULL")


def due_subscriptions_as_known(
    spark: SparkSession,
    source: TableSource,
    settings: Settings = DEFAULT_SETTINGS,
    runs: int = 31,
) -> DataFrame:
    """Replay point-in-time subscription notices for ``runs`` daily runs starting today.

    Each run sees only the changes received by then, and all runs are computed in a single pass.
    Changes are first deduplicated to the latest one per subscription and first run that sees them,
    so each window partition holds at most ``runs`` rows.
    """
    tables = Tables.open(spark, source)
    last_run_offset = timedelta(days=runs - 1)
    is_due = F.isnull("parent_subscription_id") & due_between(
        "end_ts", settings.due_day, settings.due_day + last_run_offset
    )
    extract_df = tables["subscriptions"].filter(is_due)
    changes_df = (
        tables[CHANGE_FEED_TABLE]
        .filter(
            F.col("received_ts") <= timestamp_ntz_lit(settings.now + last_run_offset)
        )
        .withColumn(
            "end_ts", F.when(is_due & (F.col("change_type") != "D"), F.col("end_ts"))
        )
    )
    next_run_date = first_run_date("received_ts", settings.now.time())
    known_from = F.greatest(next_run_date, F.lit(settings.today))
    arrival_window = Window.partitionBy("subscription_id").orderBy("known_from")
    return (
        union_by_name([extract_df, changes_df])
        .groupBy("subscription_id", known_from.alias("known_from"))
        .agg(
            F.max(F.struct("changed_ts", "change_id", "customer_id", "end_ts")).alias(
                "arrived"
            )
        )
        .withColumns(
            {
                "seen": F.max("arrived").over(arrival_window),
                "known_until": F.lead("known_from").over(arrival_window),
            }
        )
        .withColumn("run_date", F.date_sub(due_date("seen.end_ts"), settings.day_shift))
        .filter(
            "run_date >= known_from AND (known_until IS NULL OR run_date < known_until)"
        )
        .select("run_date", "subscription_id", "seen.customer_id", "seen.end_ts")
    )
