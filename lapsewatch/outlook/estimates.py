"""Approximate planning metrics from mergeable sketches, whose size does not grow with the data."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations
from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsewatch.functions.dates import days_left, due_between
from lapsewatch.operators.heavy import KeyHistogram
from lapsewatch.operators.joins import union_by_name
from lapsewatch.plans.register import ITEM_KINDS, due_on_or_before_day, get_live_items
from lapsewatch.plans.watched import any_time, get_expiring_subscriptions
from lapsewatch.settings import DEFAULT_SETTINGS, YEAR_AHEAD_DAYS, Settings
from lapsewatch.sources.tables import TableSource, Tables

# Sketches of 2**14 entries have a standard error of 0.8%, and are nearly exact for small sets.
SKETCH_SIZE_LOG2 = 14


def approx_customers_in_lookahead(
    spark: SparkSession,
    source: TableSource,
    settings: Settings = DEFAULT_SETTINGS,
    days: int = YEAR_AHEAD_DAYS,
) -> DataFrame:
    """Estimate, for each of the next ``days`` days, the customers due in the look-ahead after it.

    Builds one HyperLogLog sketch per due date. With the dates split into blocks as long as the
    look-ahead window, any window is a suffix of one block plus a prefix of the next, so each
    estimate merges two cumulative sketches instead of ``day_shift`` daily ones.
    """
    window_days = settings.day_shift
    if window_days < 1:
        raise ValueError("the look-ahead must be at least one day")
    tomorrow = settings.days_ahead(1)
    last_day = settings.days_ahead(days + window_days)
    items = get_live_items(
        Tables.open(spark, source),
        settings,
        lambda end: due_between(end, tomorrow, last_day),
    ).select(days_left("end_ts", tomorrow).alias("day"), "customer_id")
    day_spine = spark.range(days + window_days, numPartitions=1).selectExpr(
        "int(id) AS day"
    )

    block_window = Window.partitionBy(F.expr(f"day div {window_days}"))
    return (
        union_by_name([items, day_spine])
        .groupBy("day")
        .agg(F.hll_sketch_agg("customer_id", SKETCH_SIZE_LOG2).alias("sketch"))
        .withColumn("head", F.hll_union_agg("sketch").over(block_window.orderBy("day")))
        .withColumn(
            "tail", F.hll_union_agg("sketch").over(block_window.orderBy(F.desc("day")))
        )
        .selectExpr(
            f"stack(2, day, tail, day - {window_days - 1}, head) AS (first_day, sketch)"
        )
        .filter(F.col("first_day").between(0, days))
        .groupBy(F.date_add(F.lit(settings.today), "first_day").alias("calendar_date"))
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customer_estimate")
        )
    )


def approx_report_overlap(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the customers in the union and intersection of each report pair by the due day.

    Theta sketches support intersection, so all pairs are computed in a single pass.
    """
    sketches = get_live_items(
        Tables.open(spark, source), settings, due_on_or_before_day(settings)
    ).agg(
        *(
            F.expr(
                f"theta_sketch_agg(IF(kind = '{kind}', customer_id, NULL), {SKETCH_SIZE_LOG2})"
            ).alias(kind)
            for kind in ITEM_KINDS
        )
    )
    pair_exprs = (
        f"""named_struct(
            'first_kind', '{first}',
            'second_kind', '{second}',
            'in_either', theta_sketch_estimate(theta_union({first}, {second}, {SKETCH_SIZE_LOG2})),
            'in_both', theta_sketch_estimate(theta_intersection({first}, {second})))"""
        for first, second in combinations(sorted(ITEM_KINDS), 2)
    )
    return sketches.selectExpr(f"inline(array({', '.join(pair_exprs)}))").selectExpr(
        "first_kind",
        "second_kind",
        "in_either AS either_estimate",
        "least(in_both, in_either) AS both_estimate",
    )


def approx_days_left_quantiles(
    spark: SparkSession,
    source: TableSource,
    settings: Settings = DEFAULT_SETTINGS,
    percentages: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate percentiles of days to expiry per service, to help choose a look-ahead.

    The rank error is at most 0.01 percentage points.
    """
    quantiles = F.percentile_approx(
        "days_left", [pct / 100 for pct in percentages], 10_000
    )
    return (
        get_expiring_subscriptions(Tables.open(spark, source), settings, any_time)
        .filter("service_name IS NOT NULL")
        .withColumn("days_left", days_left("end_ts", settings.today))
        .select("subscription_id", "service_name", "days_left")
        .distinct()
        .groupBy("service_name")
        .agg(F.count("*").alias("subscription_count"), quantiles.alias("days_left"))
        .withColumn("pct", F.lit(list(percentages)))
        .selectExpr(
            "service_name", "subscription_count", "inline(arrays_zip(pct, days_left))"
        )
        .select("service_name", "pct", "subscription_count", "days_left")
    )


def approx_heavy_customers(
    spark: SparkSession,
    source: TableSource,
    settings: Settings = DEFAULT_SETTINGS,
    percent: float = 1,
) -> DataFrame:
    """Return customers that account for at least ``percent`` of upcoming subscription expiries.

    A fixed-size sketch prunes nearly all customers, so only the remaining candidates are shuffled
    and counted. The sketch has no false negatives, and the returned counts are exact.
    """
    expiries = get_expiring_subscriptions(
        Tables.open(spark, source), settings, any_time
    )
    expiries = expiries.select("customer_id").dropna()
    sketch = KeyHistogram.of(expiries, ["customer_id"], buckets=ceil(1000 / percent))
    min_rows = ceil(sketch.total * percent / 100)
    is_candidate = sketch.above(min_rows - 1)
    return (
        expiries.filter(F.lit(False) if is_candidate is None else is_candidate)
        .groupBy("customer_id")
        .agg(F.count("*").alias("row_estimate"))
        .filter(F.col("row_estimate") >= min_rows)
        .withColumn("total_rows", F.lit(sketch.total).cast("bigint"))
    )
