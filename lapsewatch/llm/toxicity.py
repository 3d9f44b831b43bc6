"""Score toxicity as the margin between a toxic and a non-toxic Kneser-Ney language model.

Both models are estimated in Spark from the bigram counts of all labelled documents, without
sampling. A document's margin is the difference between its two per-word log-likelihoods. A logistic
regression fitted to the margins of labelled documents calibrates it into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from math import log

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.batches import run_start_mask, slice_batches
from lapsewatch.llm.kneser_ney import (
    UNITS_PER_NAT,
    extract_bigrams,
    extract_features,
    compute_margin_weights,
)
from lapsewatch.llm.rows import sanitize_text
from lapsewatch.llm.shipping import ship_library
from lapsewatch.llm.training import (
    balanced_sample,
    count_by_label,
    class_weights,
    sigmoid,
    prepare_examples,
    with_prediction,
)
from lapsewatch.llm.weight_table import MAX_COMMON_FEATURES, CommonWeights
from lapsewatch.operators.joins import skew_join
from lapsewatch.session import shuffle_partitions
from lapsewatch.sinks.scratch import (
    materialize_and_clean_up,
    materialized,
    scratch_scope,
)

CALIBRATION_ROWS = 4000
# Bigram counts are pre-aggregated over this many bytes of text before the shuffle.
_COUNT_SLICE_BYTES = 12 << 20
# Weights are looked up for at most this many words at a time, regardless of text length.
_WORDS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted model whose toxicity probability is ``sigmoid(slope * margin + intercept)``.

    ``weights`` is a scratch table in the shared folder, and ``common`` is its broadcast subset.
    """

    weights: DataFrame
    common: Broadcast
    slope: float = 0.0
    intercept: float = 0.0


def fit_toxicity_model(
    examples: DataFrame,
    common_features: int = MAX_COMMON_FEATURES,
    calibration_rows: int = CALIBRATION_ROWS,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on ``doc_id``, ``text`` and ``label`` (1 for toxic documents, otherwise 0).

    The language models are trained on all examples. Up to ``common_features`` of their weights are
    broadcast, which affects performance but never the scores. The logistic regression is fitted on
    at most ``calibration_rows`` rows. Rows without a label or text are ignored. Unless both classes
    are present, the model predicts the smoothed fraction of toxic rows (one third for empty input).
    """
    spark = examples.sparkSession
    ship_library(spark)
    examples = prepare_examples(examples, seed)
    class_counts = count_by_label(examples)
    weights = materialize_and_clean_up(
        lambda: compute_margin_weights(_count_bigrams(examples))
    )
    common = spark.sparkContext.broadcast(CommonWeights.of(weights, common_features))
    model = ToxicityModel(weights, common)
    if len(class_counts) < 2:
        return replace(
            model,
            intercept=log((class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 2)),
        )
    with scratch_scope():
        calibration_df = balanced_sample(examples, class_counts, calibration_rows)
        sample = _compute_margins(calibration_df, model, "label").toArrow()
    sample = sample.sort_by([("label", "ascending"), ("margin", "ascending")])
    labels = sample["label"].to_numpy()
    margins = sample["margin"].to_numpy()
    slope, intercept = _fit_logistic_regression(
        margins, labels, class_weights(labels, class_counts)
    )
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score``, ``predicted`` and ``margin`` (in nats per word) for every row.

    The score depends only on the text, which is not truncated. Null texts and texts with no words
    score 0, and a score of exactly 0.5 predicts 1. Duplicate rows and rows with a null id each get
    their own output row; empty input gives none.
    """
    logit = F.col("margin") * model.slope + model.intercept
    score = F.when(F.col("n_words") > 0, 0.5 + 0.5 * F.tanh(logit / 2)).otherwise(0.0)
    scored = with_prediction(
        _compute_margins(docs, model, "doc_id").withColumn("score", score)
    )
    return scored.select("doc_id", "score", "predicted", "margin")


def _count_bigrams(examples: DataFrame) -> DataFrame:
    """Count each distinct ``ngram`` in all examples (``pooled``) and in toxic ones (``toxic``).

    Partial counts are packed into arrays, which halves the shuffle size versus one row per count.
    """
    shards = 8 * shuffle_partitions(examples.sparkSession) + 1
    packed = examples.select("text", "label").mapInArrow(
        partial(_pack_partial_counts, shards=shards),
        "shard long, marked array<long>, times array<int>",
    )
    counts = packed.repartition("shard").select(
        "shard", F.inline(F.arrays_zip("marked", "times"))
    )
    return counts.groupBy("shard", F.shiftright("marked", 1).alias("ngram")).agg(
        F.sum("times").alias("pooled"),
        F.expr("sum(times * (marked & 1))").alias("toxic"),
    )


def _pack_partial_counts(
    batches: Iterator[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    """Pack bigram counts into one row per shard, with the label in the lowest bit of ``marked``."""

    def extract_labelled_bigrams(chunk: pa.RecordBatch) -> np.ndarray:
        bigrams, text_ids = extract_bigrams(chunk["text"])
        return bigrams << 1 | (chunk["label"].to_numpy() == 1)[text_ids]

    for batch in slice_batches(batches, _COUNT_SLICE_BYTES):
        occurrences = np.concatenate(
            [extract_labelled_bigrams(chunk) for chunk in slice_batches([batch])]
        )
        labelled_bigrams, counts = np.unique(occurrences, return_counts=True)
        shard_ids = (labelled_bigrams >> 1) % shards
        order = np.argsort(shard_ids, kind="stable")
        starts = np.flatnonzero(run_start_mask(shard_ids[order]))
        offsets = np.append(starts, len(order)).astype(np.int32)
        yield pa.record_batch(
            {
                "shard": shard_ids[order[starts]],
                "marked": pa.ListArray.from_arrays(offsets, labelled_bigrams[order]),
                "times": pa.ListArray.from_arrays(
                    offsets, counts.astype(np.int32)[order]
                ),
            }
        )


def _compute_margins(
    docs: DataFrame, model: ToxicityModel, passthrough_column: str
) -> DataFrame:
    """Return the integer ``passthrough_column``, ``n_words`` and ``margin`` for every row."""
    # Row ids are assigned when the terms are materialized, so they are stable in later steps.
    indexed_docs = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(passthrough_column).cast("long").alias("carried"),
        sanitize_text().alias("text"),
    )
    schema = "row long, carried long, n_words long, feature long, amount long"
    terms = materialized(
        indexed_docs.mapInArrow(
            partial(_compute_margin_terms, common=model.common), schema
        )
    )
    rare_terms = terms.filter("feature IS NOT NULL").select("row", "feature", "amount")
    joined = skew_join(rare_terms, model.weights.select("feature", "weight"), "feature")
    rare_sums = joined.groupBy("row").agg(F.expr("sum(amount * weight)").alias("rare"))
    nats = (F.col("amount") + F.zeroifnull("rare")) / UNITS_PER_NAT
    return (
        terms.filter("feature IS NULL")
        .join(rare_sums, "row", "left")
        .select(
            F.col("carried").alias(passthrough_column),
            "n_words",
            (nats / F.greatest("n_words", F.lit(1))).alias("margin"),
        )
    )


def _compute_margin_terms(
    batches: Iterator[pa.RecordBatch], common: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield each document's sum of broadcast weights and its counts of features left to join."""
    for batch in slice_batches(batches):
        bigrams, text_ids = extract_bigrams(batch["text"])
        weight_sums = np.zeros(len(batch), np.int64)
        for start in range(0, len(bigrams), _WORDS_PER_BATCH):
            chunk = slice(start, start + _WORDS_PER_BATCH)
            unique_bigrams, bigram_ids = np.unique(bigrams[chunk], return_inverse=True)
            features = extract_features(unique_bigrams)
            chunk_text_ids = text_ids[chunk]
            weights, needs_join = common.value.look_up(features)
            weight_sums += np.bincount(
                chunk_text_ids, weights.sum(axis=0)[bigram_ids], len(batch)
            ).astype(np.int64)
            feature_types, positions = np.nonzero(needs_join[:, bigram_ids])
            yield _build_rare_feature_batch(
                batch["row"],
                chunk_text_ids[positions],
                features[feature_types, bigram_ids[positions]],
            )
        yield pa.record_batch(
            {
                "row": batch["row"],
                "carried": batch["carried"],
                "n_words": np.bincount(text_ids, minlength=len(batch)),
                "feature": pa.nulls(len(batch), pa.int64()),
                "amount": weight_sums,
            }
        )


def _build_rare_feature_batch(
    row_ids: pa.Array, text_ids: np.ndarray, features: np.ndarray
) -> pa.RecordBatch:
    unique_features, feature_ids = np.unique(features, return_inverse=True)
    pairs, counts = np.unique(text_ids << 32 | feature_ids, return_counts=True)
    return pa.record_batch(
        {
            "row": row_ids.take(pairs >> 32),
            "carried": pa.nulls(len(pairs), pa.int64()),
            "n_words": pa.nulls(len(pairs), pa.int64()),
            "feature": unique_features[pairs & 0xFFFFFFFF],
            "amount": counts,
        }
    )


def _fit_logistic_regression(
    x: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit slope and intercept by Newton's method. Ridge keeps them finite on separable data."""
    scale = x.std() or 1.0
    design = np.column_stack([x / scale, np.ones(len(x))])
    weights = weights / weights.mean()
    ridge, coefs = 0.01, np.zeros(2)
    for _ in range(50):
        probs = sigmoid(design @ coefs)
        gradient = design.T @ (weights * (probs - labels)) + ridge * coefs
        hessian = design.T * (weights * probs * (1 - probs)) @ design + ridge * np.eye(
            2
        )
        coefs -= np.linalg.solve(hessian, gradient)
    return float(coefs[0] / scale), float(coefs[1])
