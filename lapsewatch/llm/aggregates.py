"""Corpus-wide aggregations with bounded result sizes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.shipping import ship_library
from lapsewatch.session import shuffle_partitions

_FEWEST_BLOCK_VALUES = 16
_MOST_BLOCK_VALUES = 1 << 13
_BLOCK_SCHEMA = "block int, values binary"


def sum_arrays(
    df: DataFrame,
    map_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    shape: tuple[int, ...],
    dtype: type = np.float64,
) -> np.ndarray:
    """Sum the arrays that ``map_fn`` yields from each partition's record batches.

    Each task computes a partial sum and splits it into blocks. The blocks are shuffled and summed
    in parallel, so the driver collects only one array regardless of the number of tasks.
    """
    values_per_partition = prod(shape) // shuffle_partitions(df.sparkSession)
    block_size = min(
        max(values_per_partition, _FEWEST_BLOCK_VALUES), _MOST_BLOCK_VALUES
    )

    def to_record_batch(
        block_ids: list[int], blocks: list[np.ndarray]
    ) -> pa.RecordBatch:
        values = pa.array([block.tobytes() for block in blocks], pa.binary())
        return pa.record_batch(
            {"block": pa.array(block_ids, pa.int32()), "values": values}
        )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype)
        for array in map_fn(batches):
            total += array
        blocks = np.split(total.ravel(), range(block_size, total.size, block_size))
        nonzero_ids = [block_id for block_id, block in enumerate(blocks) if block.any()]
        yield to_record_batch(
            nonzero_ids, [blocks[block_id] for block_id in nonzero_ids]
        )

    def sum_block(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        values = (value for batch in batches for value in batch["values"])
        partial_sums = (np.frombuffer(value.as_buffer(), dtype) for value in values)
        yield to_record_batch([key[0].as_py()], [sum(partial_sums)])

    ship_library(df.sparkSession)
    partial_sums_df = df.mapInArrow(sum_partition, _BLOCK_SCHEMA)
    block_sums_df = partial_sums_df.groupBy("block").applyInArrow(
        sum_block, _BLOCK_SCHEMA
    )
    total = np.zeros(prod(shape), dtype)
    for block_id, values in block_sums_df.collect():
        total[block_id * block_size :][:block_size] = np.frombuffer(values, dtype)
    return total.reshape(shape)


def top_by_weight_condition(
    df: DataFrame, weight_col: str, limit: int, slots: str | None = None
) -> Column:
    """Return a threshold predicate that selects at most ``limit`` of the highest-weighted rows.

    ``df`` should be materialized and its weights must be positive. If ``slots`` names a column,
    each row counts that many times toward the limit. The threshold comes from a histogram with
    eight bins per power of two, which avoids sorting rows and treats equal weights identically.
    """
    weight_bin = F.floor(F.log2(weight_col) * 8)
    histogram = df.groupBy(weight_bin).agg(F.sum(slots or F.lit(1))).collect()
    cumulative_count = 0
    for bin_no, count in sorted(histogram, reverse=True):
        cumulative_count += count
        if cumulative_count > limit:
            return weight_bin > bin_no
    return F.lit(True)


def filter_top_by_weight(
    df: DataFrame, weight_col: str, limit: int, slots: str | None = None
) -> DataFrame:
    """Return the rows that satisfy :func:`top_by_weight_condition`."""
    return df.filter(top_by_weight_condition(df, weight_col, limit, slots))
