"""Upcoming expiries and reminders by due date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsewatch.functions.dates import (
    days_left,
    due_between,
    due_by,
    explode_date_range,
)
from lapsewatch.plans.recipients import join_customer_directory
from lapsewatch.plans.register import (
    ITEM_KINDS,
    get_live_items,
    filter_known_customers,
    get_candidate_items,
)
from lapsewatch.settings import DEFAULT_SETTINGS, YEAR_AHEAD_DAYS, Settings
from lapsewatch.sources.tables import TableSource, Tables


def live_expiry_items(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return all unexpired items tracked by the five reports, once per customer and end time.

    ``notice_date`` is the date on which the item appears in the exact-day reports.
    """
    items = get_live_items(Tables.open(spark, source), settings)
    return items.withColumn("notice_date", F.date_sub("due_date", settings.day_shift))


def expiry_calendar(
    spark: SparkSession,
    source: TableSource,
    settings: Settings = DEFAULT_SETTINGS,
    days: int = YEAR_AHEAD_DAYS,
) -> DataFrame:
    """Count items and customers due per kind and date over the next ``days`` days, zero-filled."""
    tables = Tables.open(spark, source)
    last_day = settings.days_ahead(days)
    counts_per_customer = (
        get_candidate_items(tables, settings, lambda end: due_by(end, last_day))
        .groupBy("kind", "due_date", "customer_id")
        .agg(F.count("*").alias("item_count"))
    )
    date_spine = (
        spark.range(1, numPartitions=1)
        .select(F.explode(F.lit(list(ITEM_KINDS))).alias("kind"))
        .select("kind", explode_date_range(settings.today, last_day).alias("due_date"))
        .withColumn("item_count", F.lit(0))
    )
    cumulative_window = Window.partitionBy("kind").orderBy("due_date")
    return (
        filter_known_customers(counts_per_customer, tables)
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("kind", "due_date")
        .agg(
            F.sum("item_count").alias("item_count"),
            F.count("customer_id").alias("customer_count"),
        )
        .withColumn("running_count", F.sum("item_count").over(cumulative_window))
    )


def reminder_ladder(
    spark: SparkSession,
    source: TableSource,
    settings: Settings = DEFAULT_SETTINGS,
    look_aheads: Sequence[int] = (120, 90, 60, 30, 7),
) -> DataFrame:
    """Summarize items due in exactly N days per customer and kind, with the reminder recipients.

    N takes each value in ``look_aheads``; all are computed in a single pass over the tables.
    """
    tables = Tables.open(spark, source)
    first_day, last_day = map(settings.days_ahead, (min(look_aheads), max(look_aheads)))
    reminders = (
        get_candidate_items(
            tables, settings, lambda end: due_between(end, first_day, last_day)
        )
        .withColumn("days_left", days_left("end_ts", settings.today))
        .filter(F.col("days_left").isin(*look_aheads))
        .groupBy("days_left", "customer_id", "kind")
        .agg(F.count("*").alias("item_count"), F.min("end_ts").alias("first_end_ts"))
    )
    return join_customer_directory(reminders, tables, settings.codes).select(
        "days_left",
        "customer_id",
        "kind",
        "legal_name",
        "item_count",
        "first_end_ts",
        "group_emails",
    )
