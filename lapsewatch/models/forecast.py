"""Forecast the number of subscriptions that expire per service in each month of a year."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.dates import due_by, due_date
from lapsewatch.operators.copies import count_distinct_rows
from lapsewatch.plans.watched import get_top_level_subscriptions
from lapsewatch.settings import DEFAULT_SETTINGS, Settings
from lapsewatch.sinks.scratch import materialized
from lapsewatch.sources.tables import TableSource, Tables

# The two-year expiry count at which the per-service and pooled forecasts have equal weight.
HALF_CREDIBILITY = 20_000


def _build_projection_sql(same_month: str, last_year: str, two_years: str) -> str:
    """Build SQL for a month's expected expiries as a fraction of the past two years' total.

    The annual total extrapolates last year's growth linearly, and is allocated to the month by its
    share of the past two years.
    """
    next_year = f"greatest(3 * {last_year} - {two_years}, 0)"
    return (
        f"try_divide({next_year}, {two_years}) * try_divide({same_month}, {two_years})"
    )


def expiry_volume_forecast(
    spark: SparkSession,
    source: TableSource,
    settings: Settings = DEFAULT_SETTINGS,
    year: int | None = None,
) -> DataFrame:
    """Forecast a year of monthly expiries per service from earlier years, alongside actual counts.

    ``year`` defaults to the last full year, which makes the result a backtest. Trend and seasonality
    are estimated both per service and pooled across all services. The two forecasts are weighted by
    the service's volume, since estimates for a small service are mostly noise.
    """
    year = year or settings.today.year - 1
    due_col = due_date("end_ts")
    expiries_df = (
        get_top_level_subscriptions(Tables.open(spark, source))
        .filter(F.isnotnull("service_name") & due_by("end_ts", date(year, 12, 31)))
        .select(
            "subscription_id",
            "service_name",
            F.least(year - F.year(due_col), F.lit(3)).alias("years_back"),
            F.month(due_col).alias("due_in"),
        )
        .distinct()
    )
    monthly_df = materialized(
        count_distinct_rows(expiries_df.drop("subscription_id"))
        .withColumn("month", F.expr("explode(sequence(1, 12))"))
        .groupBy("service_name", "month")
        .agg(
            F.expr(
                "sum(IF(years_back = 0 AND due_in = month, copies, 0)) AS actual_count"
            ),
            F.expr(
                "sum(IF(years_back IN (1, 2) AND due_in = month, copies, 0)) AS same_month"
            ),
            F.expr("sum(IF(years_back = 1, copies, 0)) AS last_year"),
            F.expr("sum(IF(years_back IN (1, 2), copies, 0)) AS two_years"),
            F.expr("bool_or(years_back > 0) AS has_history"),
        )
        .filter("has_history")
    )
    measure_cols = ("same_month", "last_year", "two_years")
    pooled_df = monthly_df.groupBy("month").agg(
        F.expr(_build_projection_sql(*(f"sum({name})" for name in measure_cols))).alias(
            "common"
        )
    )
    credibility_sql = f"two_years / (two_years + {HALF_CREDIBILITY})"
    blended_sql = f"{credibility_sql} * {_build_projection_sql(*measure_cols)} + (1 - {credibility_sql}) * common"
    return monthly_df.join(pooled_df, "month").selectExpr(
        "service_name",
        f"make_date({year}, month, 1) AS due_month",
        "actual_count",
        f"coalesce(two_years * ({blended_sql}), 0) AS forecast_count",
    )
