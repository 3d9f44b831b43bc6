"""Helpers for processing text with NumPy in slices of about one megabyte.

Vectorized code uses tens of bytes of memory per byte of text. Arrow batches are therefore sliced
so that a task's memory usage scales with its longest text rather than its partition size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lapsewatch.llm.rows import sanitize_text
from lapsewatch.llm.shipping import ship_library

Model = TypeVar("Model")

SLICE_BYTES = 1 << 20
# Added to each row's text size to bound the number of rows in a slice of very short texts.
_ROW_OVERHEAD_BYTES = 512


def _get_slice_bounds(texts: pa.Array, size: int) -> list[tuple[int, int]]:
    row_sizes = (
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES
    )
    starts = np.flatnonzero(
        np.diff((np.cumsum(row_sizes) - row_sizes) // size, prepend=-1)
    )
    return list(pairwise([*starts.tolist(), len(texts)]))


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices whose ``text`` column holds about ``size`` bytes."""
    for batch in batches:
        for start, end in _get_slice_bounds(batch["text"], size):
            yield batch.slice(start, end - start)


def apply_text_model(
    spark: SparkSession,
    model: Model,
    predict_fn: Callable[[Model, pa.Array], pa.Array],
    return_type: str,
) -> Column:
    """Apply ``predict_fn(model, texts)`` to the ``text`` column. The model must be bounded in size."""
    ship_library(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @F.arrow_udf(return_type)
    def apply_model(texts: pa.Array) -> pa.Array:
        bounds = _get_slice_bounds(texts, SLICE_BYTES)
        return pa.concat_arrays(
            [
                predict_fn(broadcast_model.value, texts[start:end])
                for start, end in bounds
            ]
        )

    return apply_model(sanitize_text())


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets plus the final end."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's position in its segment, given the lengths of consecutive segments."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that start a run of equal values along the last axis."""
    mask = np.ones(sorted_values.shape, bool)
    np.not_equal(sorted_values[..., 1:], sorted_values[..., :-1], out=mask[..., 1:])
    return mask
