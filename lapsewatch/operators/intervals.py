"""Interval merging and overlap detection within groups. A null end means open-ended."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.operators.copies import replicate_rows
from lapsewatch.operators.scans import WindowScan, max_before, scan_groups, sum_before
from lapsewatch.sinks.scratch import materialized

# Sentinel later than any database timestamp, with enough headroom to add to without overflow.
_MAX_TIMESTAMP_SQL = "CAST('200000-01-01' AS TIMESTAMP_NTZ)"


def merge_intervals(
    df: DataFrame,
    scan: WindowScan,
    begin: str,
    end: str,
    max_gap: timedelta,
    **aggregations: Callable[[str], Column],
) -> DataFrame:
    """Merge intervals that overlap or are at most ``max_gap`` apart (gaps and islands).

    ``aggregations`` maps each column to keep to an aggregate function that can be reapplied to its
    partial results, such as ``sum`` or ``min``.
    """

    def aggregate_by_begin(intervals: DataFrame) -> DataFrame:
        agg_exprs = (
            agg_func(name).alias(name) for name, agg_func in aggregations.items()
        )
        return intervals.groupBy(*scan.keys, begin).agg(
            F.max(end).alias(end), *agg_exprs
        )

    starts = aggregate_by_begin(
        df.withColumn(end, F.coalesce(end, F.expr(_MAX_TIMESTAMP_SQL)))
    )
    starts = scan.along(starts, [begin], _reach=max_before(end))
    is_continuation = F.col(begin) <= F.col("_reach") + F.lit(max_gap)
    starts = starts.withColumn(
        "_opens", F.when(is_continuation, None).otherwise(F.col(begin))
    )
    starts = scan.along(starts, [begin], _opened=max_before("_opens"))
    merged = aggregate_by_begin(
        starts.withColumn(begin, F.coalesce("_opens", "_opened"))
    )
    return merged.withColumn(end, F.nullif(end, F.expr(_MAX_TIMESTAMP_SQL)))


def find_overlapping_intervals(
    df: DataFrame, keys: Sequence[str], id_col: str, begin: str, end: str
) -> DataFrame:
    """Return overlapping pairs of non-empty, half-open intervals within groups of non-null keys.

    The result has the keys, ``first_id`` < ``second_id``, ``overlap_begin`` and ``overlap_end``.
    When ranked by begin, the later intervals that overlap a given one have consecutive ranks: they
    are those that begin before it ends. A sweep line counts them, and an equi-join on rank fetches
    them. The cost scales with the number of overlaps, and disjoint intervals are never compared.
    """

    def sweep_intervals(intervals: DataFrame, scan: WindowScan) -> DataFrame:
        events = intervals.distinct().selectExpr(
            *keys,
            id_col,
            f"stack(2, {begin}, 1, coalesce({end}, {_MAX_TIMESTAMP_SQL}), -1) AS (_at, _step)",
        )
        events = scan.along(
            events,
            ["_at", "_step", id_col],
            _begun=sum_before(F.expr("greatest(_step, 0)")),
            _running=sum_before("_step"),
        )
        return events.groupBy(*keys, id_col).agg(
            F.expr(
                f"struct({id_col} AS id, min(_at) AS since, max(_at) AS until) AS span"
            ),
            F.expr("min(_begun) AS rank"),
            F.expr("max(_begun) - min(_begun) - 1 AS copies"),
            F.expr("bool_or(_step = 1 AND _running > 0) AS begins_inside"),
        )

    ranked = scan_groups(df.select(*keys, id_col, begin, end), keys, sweep_intervals)
    overlapping = materialized(ranked.filter("copies > 0 OR begins_inside"))
    earlier = replicate_rows(overlapping).selectExpr(
        *keys, "span AS a", "rank + 1 + copy_no AS rank"
    )
    later = overlapping.filter("begins_inside").selectExpr(*keys, "span AS b", "rank")
    return earlier.join(later, [*keys, "rank"]).selectExpr(
        *keys,
        "least(a.id, b.id) AS first_id",
        "greatest(a.id, b.id) AS second_id",
        "b.since AS overlap_begin",
        f"nullif(least(a.until, b.until), {_MAX_TIMESTAMP_SQL}) AS overlap_end",
    )
