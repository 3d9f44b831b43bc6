"""Reconcile notices with subscription changes and maintain the notice ledger."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.changes.mirror import latest_changes, with_changes
from lapsewatch.functions.dates import due_date, due_on_day, due_within
from lapsewatch.operators.copies import count_rows_by_id
from lapsewatch.operators.joins import semi_join, prefilter_by_keys, union_by_name
from lapsewatch.settings import DEFAULT_SETTINGS, LATER_NOW, Settings
from lapsewatch.sinks.scratch import OutputPath, materialized, resolve_output_folder
from lapsewatch.sinks.versions import VersionStore
from lapsewatch.sources.schemas import CHANGE_FEED_TABLE
from lapsewatch.sources.tables import TableSource, Tables

# Subscription columns that determine whether a notice is sent and who receives it.
_NOTICE_VALUE_COLUMNS = ("customer_id", "parent_subscription_id", "end_ts")


def notice_corrections(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find today's subscription notices that are invalid or missing according to the change feed.

    ``correction`` is either ``missed`` or the reason to retract the notice: ``deleted``,
    ``open_ended``, ``extended``, ``shortened`` or ``now_child``.
    """
    tables = Tables.open(spark, source)
    is_due = F.isnull("parent_subscription_id") & due_on_day("end_ts", settings.due_day)
    state = F.struct(is_due.eqNullSafe(True).alias("due"), "customer_id", "end_ts")
    extract_df = tables["subscriptions"].select(
        "subscription_id", *_NOTICE_VALUE_COLUMNS
    )
    candidate_ids_df = (
        union_by_name([extract_df, tables[CHANGE_FEED_TABLE]])
        .filter(is_due)
        .select("subscription_id")
    )
    candidate_ids_df = materialized(candidate_ids_df.distinct())
    old_df = count_rows_by_id(extract_df, "subscription_id", "copies", candidate_ids_df)
    old_df = old_df.select("subscription_id", state.alias("old"))
    changes_df = prefilter_by_keys(
        tables[CHANGE_FEED_TABLE], candidate_ids_df, "subscription_id"
    )
    new_df = semi_join(
        latest_changes(changes_df, _NOTICE_VALUE_COLUMNS),
        candidate_ids_df,
        "subscription_id",
    ).select("subscription_id", F.when(~F.col("deleted"), state).alias("new"))
    correction_expr = (
        F.when(F.col("new.due"), "missed")
        .when(F.isnull("new"), "deleted")
        .when(F.isnull("new.end_ts"), "open_ended")
        .when(due_date("new.end_ts") > settings.due_day, "extended")
        .when(due_date("new.end_ts") < settings.due_day, "shortened")
        .otherwise("now_child")
    )
    return (
        new_df.join(old_df, "subscription_id", "left")
        .filter("(old.due IS TRUE) <> (new.due IS TRUE)")
        .withColumn("correction", correction_expr)
        .selectExpr(
            "subscription_id",
            "correction",
            "IF(new.due, new.customer_id, old.customer_id) AS customer_id",
            "old.end_ts AS old_end_ts",
            "new.end_ts AS new_end_ts",
        )
    )


def merge_run(
    ledger: VersionStore, subscriptions_df: DataFrame, settings: Settings
) -> None:
    """Upsert a run's due subscriptions into the ledger and close all unmatched entries.

    Entries are keyed by ``subscription_id`` and ``end_ts``. Runs must be merged in date order. The
    new ledger version replaces the previous one only after it is fully written.
    """
    key_cols = ["subscription_id", "end_ts"]
    entries_df = (
        subscriptions_df.filter("parent_subscription_id IS NULL")
        .filter(due_within("end_ts", settings.now, settings.day_shift))
        .select(*key_cols, "customer_id")
        .withColumns(
            {
                "first_run": F.lit(settings.today),
                "last_run": F.lit(settings.today),
                "found": F.lit(True),
            }
        )
    )
    if ledger.latest():
        entries_df = union_by_name(
            [entries_df, ledger.current().read().withColumn("found", F.lit(False))]
        )
    ledger.publish(
        entries_df.groupBy(*key_cols).agg(
            F.expr("max_by(customer_id, found) AS customer_id"),
            F.expr("min(first_run) AS first_run"),
            F.expr("max(last_run) AS last_run"),
            F.expr("IF(bool_or(found), 'open', 'closed') AS status"),
        )
    )


def notice_ledger_run(
    spark: SparkSession,
    source: TableSource,
    settings: Settings = DEFAULT_SETTINGS,
    target: OutputPath = None,
) -> DataFrame:
    """Merge today's run into the notice ledger. Intended to be scheduled daily.

    The ledger records every notice so that none is issued twice, and marks those that no longer
    apply as ``closed``. Returns the persisted ledger.
    """
    ledger = VersionStore(resolve_output_folder(spark, target, "ledger"))
    merge_run(ledger, Tables.open(spark, source)["subscriptions"], settings)
    return ledger.current().read()


def notice_ledger_merge(
    spark: SparkSession,
    source: TableSource,
    settings: Settings = DEFAULT_SETTINGS,
    target: OutputPath = None,
    later_now: datetime = LATER_NOW,
) -> DataFrame:
    """Initialize a notice ledger from two runs, before and after applying the change feed.

    The first run reads the extract at ``settings.now``, and the second reads the updated
    subscriptions at ``later_now``. Returns the persisted ledger.
    """
    tables = Tables.open(spark, source)
    later_settings = settings.on_later_day(later_now)
    ledger = VersionStore(resolve_output_folder(spark, target, "ledger"))
    merge_run(ledger, tables["subscriptions"], settings)
    merge_run(ledger, with_changes(tables, _NOTICE_VALUE_COLUMNS), later_settings)
    return ledger.current().read()
