"""Limit driver memory usage over a long series of jobs."""

from __future__ import annotations

import gc

import pyarrow as pa
from pyspark.sql import SparkSession


def release_unused_memory(spark: SparkSession) -> None:
    """Release the memory held by unreferenced plans, broadcasts and shuffles.

    Spark cleans these up only after a garbage collection, and triggers one itself only every 30
    minutes. Python's collector runs first because unreachable DataFrames keep their JVM plans alive.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    spark._jvm.System.gc()
