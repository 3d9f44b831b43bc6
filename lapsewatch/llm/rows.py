"""Helpers for identifying documents and joining per-document decisions back to the source table.

A document is keyed by its ``identity``: its id plus a hash of its text. This key also distinguishes
rows with null or duplicate ids, and it is stable across task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.sinks.scratch import materialize_with_count

IDENTITY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def sanitize_text(column: str = "text") -> Column:
    """Convert the column to valid UTF-8, replacing null with "" and invalid bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def row_identity() -> Column:
    """Build a row's composite key from ``doc_id`` and ``text``. Null ids compare equal in it."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64("text").alias("text_hash"))


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1) for reproducible sampling."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2.0**53


def select_identity_and_text(docs: DataFrame) -> DataFrame:
    """Select the ``identity`` and full sanitized ``text`` of every row."""
    return docs.select(row_identity().alias("identity"), sanitize_text().alias("text"))


def wrap_with_identity(docs: DataFrame) -> DataFrame:
    """Add ``identity`` and nest the input columns in a ``doc`` struct to avoid name collisions."""
    return docs.select(row_identity().alias("identity"), F.struct("*").alias("doc"))


def join_and_deduplicate(
    df: DataFrame, decisions: DataFrame, join_keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return one row of ``df`` per key in ``decisions``, with ``agg_exprs`` over its decisions.

    ``decisions`` has an entry for each copy of a row, so the duplicate keys are known up front.
    Only those rows are sorted and deduplicated; the rest need a single shuffle and a hash join.
    """
    is_duplicate = F.col("decisions") > 1
    per_key = decisions.groupBy(*join_keys).agg(
        F.count("*").alias("decisions"), *agg_exprs
    )
    per_key, num_duplicate_keys = materialize_with_count(per_key, is_duplicate)
    joined = df.join(per_key.hint("shuffle_hash"), list(join_keys))
    if not num_duplicate_keys:
        return joined
    return joined.filter(~is_duplicate).union(
        joined.filter(is_duplicate).dropDuplicates(list(join_keys))
    )


def keep_by_identity(docs: DataFrame, selected: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each ``identity`` in ``selected``."""
    return join_and_deduplicate(
        wrap_with_identity(docs), selected, ["identity"]
    ).select("doc.*")


def exclude_by_identity(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, with all columns, whose ``identity`` is not in ``rejected``."""
    return (
        wrap_with_identity(docs)
        .join(rejected.select("identity"), "identity", "left_anti")
        .select("doc.*")
    )
