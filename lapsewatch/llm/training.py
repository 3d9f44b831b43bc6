"""Helpers for selecting and sampling classifier training data."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.llm.rows import deterministic_uniform, sanitize_text
from lapsewatch.operators.joins import prefilter_by_keys, skew_join
from lapsewatch.sinks.scratch import materialized, materialize_with_count

MAX_CLASSES = 1000
# Broadcast up to this many labels (about 30 MB in memory); use a shuffle join above that.
BROADCAST_LABELS = 500_000


@dataclass(frozen=True)
class Fold:
    """A hash-based fold: the documents where ``crc32(str(doc_id)) % of == remainder``."""

    remainder: int
    of: int

    def holds(self) -> Column:
        """Return whether a row's ``doc_id`` is in this fold. Null ids belong to no fold."""
        remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % self.of
        return remainder.eqNullSafe(self.remainder)


def join_labels(
    docs: DataFrame, labels: DataFrame, label_column: str, thinned: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for documents labelled 0 or 1 in ``label_column``.

    Null and conflicting labels are dropped. If there are too many labels to broadcast, the
    documents are shuffled once and the result is materialized. Models that only need a sample can
    avoid that with ``thinned``, which randomly downsamples the labels to broadcast size.
    """
    label = F.col(label_column).cast("int")
    binary_labels = labels.filter(label.isin(0, 1)).select(
        "doc_id", label.alias("label")
    )
    label_ranges = binary_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("top")
    )
    valid_labels, num_labels = materialize_with_count(
        label_ranges.filter("label = top").drop("top")
    )
    texts = docs.select("doc_id", "text")
    if num_labels > BROADCAST_LABELS and not thinned:
        return materialized(
            skew_join(
                prefilter_by_keys(texts, valid_labels, "doc_id"), valid_labels, "doc_id"
            )
        )
    return texts.join(
        F.broadcast(
            valid_labels.filter(
                deterministic_uniform("doc_id") * num_labels < BROADCAST_LABELS
            )
        ),
        "doc_id",
    )


def prepare_examples(examples: DataFrame, seed: int) -> DataFrame:
    """Return ``text``, ``label`` and the sampling key ``lot`` for labelled, non-empty rows."""
    return examples.filter("label IS NOT NULL AND text <> ''").select(
        sanitize_text().alias("text"),
        "label",
        deterministic_uniform(F.lit(seed), "doc_id", "text").alias("lot"),
    )


def count_by_label(examples: DataFrame) -> dict:
    """Return the row count for each ``label``, sorted by label."""
    class_counts = examples.groupBy("label").count().take(MAX_CLASSES + 1)
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"a classifier cannot learn more than {MAX_CLASSES} classes")
    return dict(sorted(class_counts))


def balanced_sample(examples: DataFrame, class_counts: Mapping, most: int) -> DataFrame:
    """Sample up to ``most`` rows of :func:`prepare_examples` output, split evenly across classes.

    Each class contributes its rows with the lowest ``lot``. Classes smaller than their quota are
    kept in full, and every class gets at least one row. The sample does not depend on partitioning.
    Only rows whose ``lot`` is low enough to plausibly be selected are materialized and ranked.
    """
    quota = max(most // len(class_counts), 1)
    padded_quota = quota + 5 * quota**0.5 + 10
    is_candidate = F.col("lot") < _lookup_by_label(
        {label: padded_quota / n for label, n in class_counts.items()}
    )
    # Duplicate rows share a sampling key and would otherwise all be selected together.
    candidates = materialized(examples.filter(is_candidate).distinct())
    rank = F.row_number().over(Window.partitionBy("label").orderBy("lot"))
    selected = candidates.select("label", "lot", rank.alias("place")).filter(
        F.col("place") <= quota
    )
    thresholds = dict(selected.groupBy("label").max("lot").collect())
    return candidates.filter(F.col("lot") <= _lookup_by_label(thresholds))


def class_weights(labels: np.ndarray, class_counts: Mapping) -> np.ndarray:
    """Weight each row of a binary-labelled sample by the inverse of its class's sampling rate."""
    return (
        np.array([class_counts[0], class_counts[1]])[labels]
        / np.bincount(labels)[labels]
    )


def _lookup_by_label(values: Mapping) -> Column:
    return F.create_map(*map(F.lit, chain.from_iterable(values.items())))[
        F.col("label")
    ]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def with_prediction(scores: DataFrame) -> DataFrame:
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
