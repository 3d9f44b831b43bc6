"""Service coverage periods, survival analysis and subscription run-off."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsewatch.functions.dates import (
    date_of,
    due_date,
    first_run_date,
    timestamp_ntz_lit,
)
from lapsewatch.operators.copies import count_distinct_rows
from lapsewatch.plans.terms import get_coverage_periods
from lapsewatch.plans.watched import get_top_level_subscriptions
from lapsewatch.settings import DEFAULT_SETTINGS, YEAR_AHEAD_DAYS, Settings
from lapsewatch.sources.tables import TableSource, Tables


def service_coverage_periods(spark: SparkSession, source: TableSource) -> DataFrame:
    """Merge adjacent or overlapping terms into continuous periods per customer and service.

    Terms one second apart are adjacent. ``period_end`` is when coverage ends, or null if open-ended.
    """
    return get_coverage_periods(Tables.open(spark, source))


def service_survival(
    spark: SparkSession,
    source: TableSource,
    settings: Settings = DEFAULT_SETTINGS,
    horizons: Sequence[int] = (30, 120, 365, 730, 1095),
) -> DataFrame:
    """Estimate the share of customers who retain each service through each horizon (Kaplan-Meier).

    Ongoing periods are right-censored: they count as at risk for their duration so far, not as
    lapses. Periods are pre-aggregated by duration, so a service has at most one row per day of the
    horizon.
    """
    now = timestamp_ntz_lit(settings.now)
    duration_days = F.datediff(
        F.least("period_end", now).cast("date"), date_of("period_begin")
    )
    survival_factor = F.expr("IF(days <= horizon_days, 1 - lapses / lasting, 1)")
    at_risk_window = Window.partitionBy("service_name").orderBy(F.desc("days"))
    return (
        get_coverage_periods(Tables.open(spark, source))
        .filter(F.col("period_begin") < now)
        .groupBy(
            "service_name",
            F.least(duration_days, F.lit(max(horizons) + 1)).alias("days"),
        )
        .agg(
            F.count("*").alias("periods"),
            F.count_if(F.col("period_end") <= now).alias("lapses"),
        )
        .withColumn("lasting", F.sum("periods").over(at_risk_window))
        .withColumn("horizon_days", F.explode(F.lit(sorted(set(horizons)))))
        .groupBy("service_name", "horizon_days")
        .agg(
            F.expr("sum(IF(days >= horizon_days, periods, 0)) AS at_risk"),
            F.expr("sum(IF(days <= horizon_days, lapses, 0)) AS lapsed_count"),
            F.product(survival_factor).alias("survival"),
        )
    )


def running_subscriptions_by_day(
    spark: SparkSession,
    source: TableSource,
    settings: Settings = DEFAULT_SETTINGS,
    days: int = YEAR_AHEAD_DAYS,
) -> DataFrame:
    """Count active subscriptions and customers per service at the start of each upcoming day.

    Uses a running sum of deltas to avoid exploding subscriptions into one row per day. Each
    subscription emits +1 on its first day and -1 after its last, and does the same for the customer
    count over the days not covered by that customer's earlier subscriptions.
    """

    def get_day_offset(ts_column: str, default: int) -> Column:
        offset = F.datediff(first_run_date(ts_column, time.min), F.lit(settings.today))
        return F.greatest(
            F.lit(0), F.least(F.coalesce(offset, F.lit(default)), F.lit(days + 1))
        )

    intervals_df = (
        Tables.open(spark, source)["subscriptions"]
        .filter("service_name IS NOT NULL")
        .withColumns(
            {
                "since": get_day_offset("begin_ts", 0),
                "until": get_day_offset("end_ts", days + 1),
            }
        )
        # Collapse empty intervals into one null row per service, so the service stays in the result.
        .selectExpr(
            "service_name",
            "IF(since < until, struct(subscription_id, customer_id, since, until), NULL) AS run",
        )
        .select("service_name", "run.*")
        .distinct()
    )
    # Identical intervals are pre-aggregated, so the date range bounds each window partition's size.
    customer_window = Window.partitionBy("service_name", "customer_id").orderBy(
        "since", "until"
    )
    covered_until = F.max("until").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    deltas_df = (
        count_distinct_rows(intervals_df.drop("subscription_id"))
        .withColumns(
            {
                "covered": covered_until,
                "known": F.expr("bigint(customer_id IS NOT NULL)"),
            }
        )
        .selectExpr(
            "service_name",
            """stack(4,
                since, copies, 0L,
                until, -copies, 0L,
                greatest(since, covered), 0L, known,
                greatest(until, covered), 0L, -known) AS (day, running, customers)""",
        )
        .groupBy("service_name", F.expr("coalesce(day, 0) AS day"))
        .agg(
            F.expr(
                "struct(sum(running) AS running, sum(customers) AS customers) AS step"
            )
        )
    )
    cumulative_window = "OVER (PARTITION BY service_name ORDER BY day)"
    return (
        deltas_df.groupBy("service_name")
        .agg(F.expr("map_from_entries(collect_list(struct(day, step))) AS steps"))
        .withColumn("day", F.expr(f"explode(sequence(0, {days}))"))
        .select(
            "service_name",
            F.date_add(F.lit(settings.today), "day").alias("calendar_date"),
            F.expr(
                f"sum(coalesce(steps[day].running, 0)) {cumulative_window} AS running_count"
            ),
            F.expr(
                f"sum(coalesce(steps[day].customers, 0)) {cumulative_window} AS customer_count"
            ),
        )
    )


def short_terms_without_notice(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count terms that begin after their notice date and may get no notice, per service and year."""
    is_short_term = (
        F.datediff(due_date("end_ts"), date_of("begin_ts")) < settings.day_shift
    )
    return (
        get_top_level_subscriptions(Tables.open(spark, source))
        .filter("end_ts > begin_ts")
        .select(
            "subscription_id",
            "service_name",
            F.year(due_date("end_ts")).alias("due_year"),
            is_short_term.alias("short"),
        )
        .distinct()
        .groupBy("service_name", "due_year")
        .agg(
            F.count("*").alias("subscription_count"),
            F.count_if("short").alias("short_count"),
        )
        .withColumn("short_share", F.expr("short_count / subscription_count"))
    )
