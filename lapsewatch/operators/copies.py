"""Represent duplicate rows as a single row with a count.

Where joins would multiply duplicates, jobs multiply the ``copies`` column instead and replicate the
rows only at the end, if at all. Duplicates are counted before any join: they compress so well that
adaptive query execution, which measures bytes, would not detect the skew they cause.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.operators.joins import prefilter_by_keys
from lapsewatch.operators.scans import SlicedWindowScan, sum_before
from lapsewatch.session import task_count

# Maximum number of copies of one row that a task generates per chunk.
COPIES_PER_CHUNK = 10_000
_MAX_IN_PLACE_COPIES = 100


def count_distinct_rows(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Return each distinct row with its number of occurrences."""
    return df.groupBy(*df.columns).agg(F.count("*").alias(count_col))


def count_rows_by_id(
    df: DataFrame, id_col: str, count_col: str, ids_df: DataFrame | None
) -> DataFrame:
    """Like :func:`count_distinct_rows`, but group by id and keep only the ids in ``ids_df``, if given.

    Rows with the same id must be identical. The aggregation and the filter share one shuffle, and
    need none if ``ids_df`` is small enough.
    """
    value_exprs = (
        F.expr(f"max({column}) AS {column}")
        for column in df.columns
        if column != id_col
    )
    counts_df = (
        prefilter_by_keys(df, ids_df, id_col)
        .groupBy(id_col)
        .agg(*value_exprs, F.expr(f"count(*) AS {count_col}"))
    )
    return (
        counts_df
        if ids_df is None
        else counts_df.join(ids_df.select(id_col).distinct(), id_col, "left_semi")
    )


def replicate_rows(df: DataFrame, chunk_size: int = COPIES_PER_CHUNK) -> DataFrame:
    """Replicate each row ``copies`` times, adding a zero-based ``copy_no``.

    Copies are distributed across tasks in chunks, so one row with a billion copies takes no longer
    than a billion rows.
    """
    chunks_df = (
        df.filter("copies > 0")
        .withColumn(
            "_first", F.expr(f"explode(sequence(0L, copies - 1, {chunk_size}))")
        )
        .repartition(task_count(df.sparkSession), *df.columns, "_first")
    )
    copy_no = F.expr(
        f"explode(sequence(_first, least(_first + {chunk_size}, copies) - 1))"
    )
    return chunks_df.withColumn("copy_no", copy_no).drop("_first", "copies")


def replicate_rows_in_place(materialized_df: DataFrame) -> DataFrame:
    """Like :func:`replicate_rows` for a materialized table, shuffling only rows with many copies."""
    low_count_df = materialized_df.filter(
        F.col("copies").between(1, _MAX_IN_PLACE_COPIES)
    )
    low_count_df = low_count_df.withColumn(
        "copy_no", F.expr("explode(sequence(0L, copies - 1))")
    ).drop("copies")
    return low_count_df.unionByName(
        replicate_rows(materialized_df.filter(F.col("copies") > _MAX_IN_PLACE_COPIES))
    )


def replicate_with_row_numbers(
    df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Replicate each row ``copies`` times (once if null), adding a one-based ``line_no`` per group.

    Rows are sorted before replication, and a running sum of ``copies`` gives each row's offset.
    """
    df = df.withColumn("copies", F.coalesce("copies", F.lit(1)))
    offsets_df = SlicedWindowScan(partition_cols).along(
        df, order_cols, line_no=sum_before("copies")
    )
    return (
        replicate_rows(offsets_df)
        .withColumn("line_no", F.expr("line_no + copy_no + 1"))
        .drop("copy_no")
    )
