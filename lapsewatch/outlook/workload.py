"""Upcoming expirations aggregated by staff group and by mailbox."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsewatch.functions.dates import due_between
from lapsewatch.functions.text import parse_recipients_or_default
from lapsewatch.operators.joins import union_by_name
from lapsewatch.plans.recipients import get_staff_memberships, join_customer_directory
from lapsewatch.plans.register import (
    due_on_or_before_day,
    filter_known_customers,
    get_candidate_items,
)
from lapsewatch.settings import DEFAULT_SETTINGS, Mail, Settings
from lapsewatch.sources.tables import TableSource, Tables


def group_workload_totals(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count items and customers per staff group and due month, without double counting in totals.

    Both sides are rolled up per customer before the join. Each customer then contributes exactly
    one row to each total, so no distinct count is needed and large customers do not cause skew.
    """
    tables = Tables.open(spark, source)
    monthly_counts = (
        get_candidate_items(tables, settings)
        .withColumn("due_month", F.trunc("due_date", "month"))
        .groupingSets(
            [["customer_id", "due_month"], ["customer_id"]], "customer_id", "due_month"
        )
        .agg(F.count("*").alias("item_count"))
    )
    customer_groups = (
        get_staff_memberships(tables, settings.codes)
        .selectExpr("customer_id", "explode(array(group_id, NULL)) AS group_id")
        .distinct()
    )
    customer_counts = filter_known_customers(monthly_counts, tables).join(
        customer_groups, "customer_id"
    )
    # Guarantees a grand total row even when the input is empty.
    grand_total_seed = spark.sql("SELECT 0L AS item_count")
    grain = """CASE
        WHEN group_id IS NULL AND due_month IS NULL THEN 'all'
        WHEN group_id IS NULL THEN 'month'
        WHEN due_month IS NULL THEN 'group'
        ELSE 'group_month' END AS grain"""
    return (
        union_by_name([customer_counts, grand_total_seed])
        .groupBy("group_id", "due_month")
        .agg(
            F.sum("item_count").alias("item_count"),
            F.count("customer_id").alias("customer_count"),
        )
        .selectExpr(grain, "*")
    )


def top_customers_per_group(
    spark: SparkSession,
    source: TableSource,
    settings: Settings = DEFAULT_SETTINGS,
    top_n: int = 5,
) -> DataFrame:
    """Return each staff group's top customers by items due by the due day, with their share.

    Spark limits each task to ``top_n`` rows per group before the shuffle for the ranking window.
    """
    tables = Tables.open(spark, source)
    item_counts = (
        get_candidate_items(tables, settings, due_on_or_before_day(settings))
        .groupBy("customer_id")
        .agg(F.count("*").alias("item_count"))
    )
    members = get_staff_memberships(tables, settings.codes).join(
        filter_known_customers(item_counts, tables), "customer_id"
    )
    group_totals = members.groupBy("group_id").agg(
        F.sum("item_count").alias("group_items")
    )
    rank_window = Window.partitionBy("group_id").orderBy(
        F.desc("item_count"), "customer_id"
    )
    return (
        members.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .join(group_totals, "group_id")
        .selectExpr(
            "group_id",
            "place",
            "group_name",
            "customer_id",
            "item_count",
            "item_count / group_items AS share",
        )
    )


def mailbox_notice_load(
    spark: SparkSession,
    source: TableSource,
    settings: Settings = DEFAULT_SETTINGS,
    mail: Mail = Mail(),
    runs: int = 31,
) -> DataFrame:
    """Count items and customers per mailbox for each of the next ``runs`` daily runs.

    End dates cluster on a few days, so this lets staff anticipate peak load. Items without a valid
    email address are attributed to the fallback mailbox, ``mail.desk``.
    """
    tables = Tables.open(spark, source)
    last_due_day = settings.days_ahead(settings.day_shift + runs - 1)
    customer_counts = (
        get_candidate_items(
            tables,
            settings,
            lambda end: due_between(end, settings.due_day, last_due_day),
        )
        .groupBy(
            "customer_id", F.date_sub("due_date", settings.day_shift).alias("run_date")
        )
        .agg(F.count("*").alias("item_count"))
    )
    return (
        join_customer_directory(customer_counts, tables, settings.codes)
        .withColumn(
            "mailbox", F.explode(parse_recipients_or_default("group_emails", mail.desk))
        )
        .groupBy("mailbox", "run_date")
        .agg(
            F.sum("item_count").alias("item_count"),
            F.count("*").alias("customer_count"),
        )
    )
