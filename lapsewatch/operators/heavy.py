"""Skewed key (heavy hitter) detection without counting every key.

Rows are counted per hash bucket in a single pass with a fixed-size result. A key cannot have more
rows than its bucket, so there are no false negatives; a small key that shares a bucket with a hot
key is just treated as skewed too (Estan and Varghese, "New directions in traffic measurement",
2002).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.session import shuffle_partitions

MAX_BUCKETS = 1 << 16

# Session config: groups with at most this many rows are never split, regardless of their share.
SMALL_GROUP_ROWS_CONF = "spark.lapsewatch.smallGroupRows"
_DEFAULT_SMALL_GROUP_ROWS = "5000"


@dataclass(frozen=True)
class KeyHistogram:
    """Row counts per hash bucket of a key."""

    bucket: Column
    counts: dict[int, int]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], buckets: int) -> KeyHistogram:
        bucket = F.pmod(F.xxhash64(*keys), F.lit(min(buckets, MAX_BUCKETS)))
        return cls(bucket, dict(df.groupBy(bucket).count().collect()))

    @property
    def total(self) -> int:
        return sum(self.counts.values())

    def above(self, threshold: float) -> Column | None:
        """Return a predicate for buckets with more than ``threshold`` rows, or None if none exist.

        Every key with more than ``threshold`` rows matches; false positives are possible.
        """
        heavy_buckets = [
            bucket for bucket, count in self.counts.items() if count > threshold
        ]
        return self.bucket.isin(heavy_buckets) if heavy_buckets else None


def detect_skew_with_count(
    df: DataFrame, keys: Sequence[str]
) -> tuple[Column | None, int]:
    """Return the :func:`detect_skewed_groups` predicate and the total row count in one pass."""
    spark = df.sparkSession
    num_tasks = min(max(shuffle_partitions(spark), 8), MAX_BUCKETS // 8)
    histogram = KeyHistogram.of(df, keys, buckets=8 * num_tasks)
    small_group_rows = int(
        spark.conf.get(SMALL_GROUP_ROWS_CONF, _DEFAULT_SMALL_GROUP_ROWS)
    )
    return (
        histogram.above(max(histogram.total / num_tasks, small_group_rows)),
        histogram.total,
    )


def detect_skewed_groups(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate for groups larger than the average task, or None if there is no skew."""
    return detect_skew_with_count(df, keys)[0]
