"""Joins and unions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from zlib import crc32

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.session import fits_broadcast

# Caps the Bloom filter at 16 MB, which gives a false positive rate of about 50% at 90 million keys.
_MAX_BITMAP_WORDS = 1 << 21


def skew_join(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join on integer keys, keeping the join eligible for AQE skew handling.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    the join's own shuffle and no downstream operator relies on the join's partitioning. An adjacent
    aggregate or join on the same key silently disables this and leaves the hot key in one task.
    XORing the keys on both sides with the same mask gives the same rows, under a partitioning
    unique to this join. Either side can still be broadcast if it is small enough.
    """
    key_aliases = {
        key: f"_other_{key}" for key in ([on] if isinstance(on, str) else on)
    }
    mask = crc32(" ".join([how, *other.columns]).encode())
    join_condition = F.expr(
        " AND ".join(f"({a} ^ {mask}) = ({b} ^ {mask})" for a, b in key_aliases.items())
    )
    return rows.join(other.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def semi_join(rows: DataFrame, known: DataFrame | None, key: str) -> DataFrame:
    """Return the rows whose ``key`` occurs at least once in ``known``, or all rows if it's None."""
    if known is None:
        return rows
    return skew_join(rows, known.select(key).distinct(), key, "left_semi")


def build_bloom_filter(known: DataFrame, *keys: str) -> Column:
    """Return a Bloom filter predicate matching every row whose ``keys`` occur in ``known``.

    ``known`` should be materialized. Applying the predicate requires no shuffle. The key hashes are
    stored in a bitmap of bounded size, so the false positive rate rises as it fills up.
    """
    num_words = min(known.count() // 2 + 1, _MAX_BITMAP_WORDS)
    hash_sql = f"xxhash64({', '.join(keys)})"
    word_index = F.expr(f"int(pmod(shiftright({hash_sql}, 6), {num_words}))")
    bit_mask = F.expr(f"shiftleft(1L, int({hash_sql} & 63))")
    zero_words = known.sparkSession.range(num_words).selectExpr(
        "int(id) AS word", "0L AS bit"
    )
    words = (
        zero_words.union(known.select(word_index, bit_mask))
        .groupBy("word")
        .agg(F.bit_or("bit").alias("bits"))
    )
    bitmap = words.agg(
        F.expr("sort_array(collect_list(struct(word, bits))).bits")
    ).scalar()
    return F.get(bitmap, word_index).bitwiseAND(bit_mask) != 0


def prefilter_by_keys(rows: DataFrame, known: DataFrame | None, key: str) -> DataFrame:
    """Apply a Bloom filter to rows that will be aggregated and then passed to :func:`semi_join`.

    Skipped if the known keys can be broadcast, since Spark then pushes the join down to the scan.
    """
    if known is None or fits_broadcast(known.select(key)):
        return rows
    return rows.filter(build_bloom_filter(known, key))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
