"""Running aggregates over ordered groups of any size.

A window function processes a whole group in one task. :class:`SlicedWindowScan` computes the same
results with a parallel prefix scan: it range-partitions the rows into even slices, scans each
independently, and combines the results with partial aggregates from the other slices.
:func:`scan_groups` detects skew and slices only the groups that need it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lapsewatch.operators.heavy import detect_skew_with_count
from lapsewatch.session import task_count
from lapsewatch.sinks.scratch import materialized

# The sorts and aggregates around a scan use about 1 KB of task memory per row.
ROWS_PER_TASK = 200_000


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over preceding or following rows that can be merged across slices."""

    value: Column | str
    # Computes the aggregate for each row of an ordered window.
    per_row: Callable[[Column | str, WindowSpec], Column]
    # Computes the partial aggregate of a whole slice, given each row's sort key.
    per_slice: Callable[[Column | str, Column], Column]
    # Merges a row's slice-local result with the carry from other slices; null is the identity.
    combine: Callable[[Column, Column], Column]


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_before(value: Column | str) -> RunningAggregate:
    """Return the running sum of the preceding rows, which is 0 for the first row."""
    return RunningAggregate(
        value,
        lambda values, window: F.sum(values).over(_preceding_rows(window)),
        lambda values, sort_key: F.sum(values),
        lambda local, carry: F.zeroifnull(local) + F.zeroifnull(carry),
    )


def max_before(value: Column | str) -> RunningAggregate:
    """Return the running maximum of the preceding rows."""
    return RunningAggregate(
        value,
        lambda values, window: F.max(values).over(_preceding_rows(window)),
        lambda values, sort_key: F.max(values),
        F.greatest,
    )


def last_before(value: Column | str) -> RunningAggregate:
    """Return the last non-null value in the preceding rows."""
    return RunningAggregate(
        value,
        lambda values, window: F.last(values, ignorenulls=True).over(
            _preceding_rows(window)
        ),
        lambda values, sort_key: F.max_by(
            values, F.when(F.isnotnull(values), sort_key)
        ),
        F.coalesce,
    )


def first_after(column: str) -> RunningAggregate:
    """Return the first non-null value in the following rows."""
    return RunningAggregate(
        column,
        lambda name, window: F.expr(f"lead({name}) IGNORE NULLS").over(window),
        lambda name, sort_key: F.min_by(name, F.when(F.isnotnull(name), sort_key)),
        F.coalesce,
    )


@dataclass(frozen=True)
class WindowScan:
    """Scans each group in a single task. Use for groups whose size is bounded or was measured."""

    keys: Sequence[str]

    def along(
        self, df: DataFrame, order_by: Sequence[str], **aggregates: RunningAggregate
    ) -> DataFrame:
        """Add running aggregate columns, with each group sorted ascending by ``order_by``."""
        window = Window.partitionBy(*self.keys).orderBy(*order_by)
        return df.withColumns(
            {
                name: agg.combine(agg.per_row(agg.value, window), F.lit(None))
                for name, agg in aggregates.items()
            }
        )

    def numbered(
        self, df: DataFrame, order_by: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add a 1-based row number within each group; tied rows get consecutive numbers."""
        zero_indexed = self.along(df, order_by, **{output_col: sum_before(F.lit(1))})
        return zero_indexed.withColumn(output_col, F.col(output_col) + 1)


class SlicedWindowScan(WindowScan):
    """Range-partitions each group across as many tasks as its size requires."""

    def along(
        self, df: DataFrame, order_by: Sequence[str], **aggregates: RunningAggregate
    ) -> DataFrame:
        # Range boundaries are sampled, so materialize the slices to give both reads the same ones.
        partitioned = df.repartitionByRange(*self.keys, *order_by)
        partitioned = partitioned.selectExpr(
            "*", "spark_partition_id() AS _slice", "0 AS _group"
        )
        # Wrapping the keys in a struct makes the join null-safe and supports an empty key list.
        slices = materialized(partitioned).withColumn(
            "_group", F.struct("_group", *self.keys)
        )
        slice_keys = ["_group", "_slice"]

        sort_key = F.struct(*order_by)
        partial_aggs = slices.groupBy(*slice_keys).agg(
            *(
                agg.per_slice(agg.value, sort_key).alias(name)
                for name, agg in aggregates.items()
            )
        )
        # Each group has at most one row per slice here; keep only groups spanning multiple slices.
        group_window = Window.partitionBy("_group")
        carry_exprs = (
            agg.per_row(name, group_window.orderBy("_slice")).alias(name)
            for name, agg in aggregates.items()
        )
        carries = partial_aggs.select(
            *slice_keys,
            F.struct(*carry_exprs).alias("_far"),
            F.count("*").over(group_window).alias("_slices"),
        ).filter("_slices > 1")

        slice_window = Window.partitionBy(*slice_keys).orderBy(*order_by)
        result_cols = {
            name: agg.combine(
                agg.per_row(agg.value, slice_window), F.col(f"_far.{name}")
            )
            for name, agg in aggregates.items()
        }
        scanned = slices.join(carries, slice_keys, "left").withColumns(result_cols)
        return scanned.drop(*slice_keys, "_far", "_slices")


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, WindowScan], DataFrame],
) -> DataFrame:
    """Apply ``transform(df, scan)``, which must process each group of ``keys`` independently.

    One pass over the key columns finds the skewed groups, which use a :class:`SlicedWindowScan`.
    The rest are shuffled by group once, and every aggregate and scan in ``transform`` reuses that
    shuffle. ``df`` is read more than once, so it should be a plain table scan.
    """
    is_skewed, row_count = detect_skew_with_count(df, keys)
    if is_skewed is None:
        return transform(_repartition_by_group(df, keys, row_count), WindowScan(keys))
    unskewed_result = transform(
        _repartition_by_group(df.filter(~is_skewed), keys, row_count), WindowScan(keys)
    )
    return unskewed_result.unionByName(
        transform(df.filter(is_skewed), SlicedWindowScan(keys))
    )


def _repartition_by_group(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by ``keys``, choosing the partition count for up to ``row_count`` rows.

    AQE sizes partitions by compressed bytes, which would put millions of narrow rows in one task.
    """
    if row_count <= ROWS_PER_TASK:
        return df.repartition(*keys)
    return df.repartition(
        max(task_count(df.sparkSession), ceil(row_count / ROWS_PER_TASK)), *keys
    )
