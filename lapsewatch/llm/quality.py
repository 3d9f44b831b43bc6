"""Classify document quality with a byte-level convolutional network.

A document is split into overlapping chunks, the network outputs a logit per chunk, and the sigmoid
of the mean logit is the document's probability. Scoring is a single pass with no shuffle.

Training partitions all chunks of all examples into shards of bounded size. The first shard
warm-starts the network, and the rest are processed in rounds: each task trains a replica on its
shard, and the averaged parameters initialise the next round (McDonald, Hall and Mann, "Distributed
training strategies for the structured perceptron", 2010).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.batches import (
    flatten_text_bytes,
    segment_ids,
    apply_text_model,
    segment_positions,
    slice_batches,
)
from lapsewatch.llm.byte_network import (
    CHUNK_BYTES,
    ByteNetwork,
    split_into_chunks,
    encode_chunks,
    train_network,
)
from lapsewatch.llm.rows import deterministic_uniform
from lapsewatch.llm.shipping import ship_library
from lapsewatch.llm.training import (
    balanced_sample,
    count_by_label,
    sigmoid,
    prepare_examples,
    with_prediction,
)
from lapsewatch.sinks.scratch import materialize_with_count, scratch_scope

TRAINING_STEPS = 700
_CHUNKS_PER_BATCH = 48
_TRAINING_ROUNDS = 3
# Weights are summed in fixed point at this precision, so their mean is independent of task order.
_WEIGHT_UNIT = 2.0**-32
_CHUNK_SCHEMA = "label int, lot double, chunk_no long, share double, chunk binary"


def fit_quality_model(
    examples_df: DataFrame,
    max_rows: int | None = None,
    *,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> ByteNetwork:
    """Train the classifier on ``doc_id``, ``text`` and ``label`` (1 for high quality, 0 for low).

    The full text of every row is used, and rows are weighted equally regardless of length. A shard
    holds at most about ``steps`` mini-batches of chunks: 10 MB by default. For a quick experiment,
    ``max_rows`` samples that many rows, half from each class. Rows without a label or text are
    ignored. Unless both classes are present, the model predicts the smoothed positive rate for all
    texts, which is 0.5 for empty input.
    """
    examples_df = prepare_examples(examples_df, seed)
    rng = np.random.default_rng(seed)
    label_counts = count_by_label(examples_df)
    network = ByteNetwork.untrained(
        rng, log((label_counts.get(1, 0) + 1) / (label_counts.get(0, 0) + 1))
    )
    if len(label_counts) < 2:
        return network

    ship_library(examples_df.sparkSession)
    with scratch_scope():
        chunks_df = _sample_with_weights(
            examples_df, label_counts, max_rows
        ).mapInArrow(_chunk_batches, _CHUNK_SCHEMA)
        chunks_df = chunks_df.withColumn(
            "lot", deterministic_uniform("lot", "chunk_no")
        ).drop("chunk_no")
        chunks_df, num_chunks = materialize_with_count(chunks_df)
        num_shards = ceil(num_chunks / (steps * _CHUNKS_PER_BATCH))
        shard_bounds = sorted(
            {
                0,
                *(
                    1 + (num_shards - 1) * i // _TRAINING_ROUNDS
                    for i in range(_TRAINING_ROUNDS + 1)
                ),
            }
        )
        for round_index, (start_shard, end_shard) in enumerate(pairwise(shard_bounds)):
            sharded_df = chunks_df.withColumn(
                "shard", (F.col("lot") * num_shards).cast("int") - start_shard
            )
            round_df = sharded_df.filter(
                F.col("shard").between(0, end_shard - start_shard - 1)
            )
            # Deduplicate: duplicate rows have the same ``lot`` and would skew a single shard.
            round_df = round_df.repartitionById(
                end_shard - start_shard, "shard"
            ).distinct()
            network = _train_and_average(
                network, round_df, steps, 0.5**round_index, seed
            )
    return network


def probabilities(network: ByteNetwork, texts: pa.Array) -> pa.Array:
    """Return the probability that each text is high quality, or 0 for an empty text."""
    chunks, chunk_counts = split_into_chunks(*flatten_text_bytes(texts))
    logits = network.logits(encode_chunks(chunks))
    mean_logits = np.bincount(
        segment_ids(chunk_counts), logits, len(texts)
    ) / np.maximum(chunk_counts, 1)
    return pa.array(np.where(chunk_counts > 0, sigmoid(mean_logits), 0.0))


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` for every row, based only on its text.

    Null or empty texts score 0, and long texts are not truncated. A score of exactly 0.5 predicts
    1. Duplicate rows and rows with a null id each produce an output row. Empty input returns no rows.
    """
    return with_prediction(
        docs.select("doc_id", _quality_score_column(docs, network).alias("score"))
    )


def drop_low_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Filter to the rows for which :func:`score_quality` predicts 1, keeping all columns."""
    return docs.filter(_quality_score_column(docs, network) >= 0.5)


def _quality_score_column(docs: DataFrame, network: ByteNetwork) -> Column:
    return apply_text_model(docs.sparkSession, network, probabilities, "double")


def _sample_with_weights(
    examples_df: DataFrame, label_counts: dict, max_rows: int | None
) -> DataFrame:
    """Return the training rows, with their inverse sampling rate as the sample weight ``share``."""
    if max_rows is None:
        return examples_df.withColumn("share", F.lit(1.0))
    sampled_df = balanced_sample(examples_df, label_counts, max_rows)
    sampled_counts = count_by_label(sampled_df)
    negative_weight, positive_weight = (
        label_counts[label] / sampled_counts.get(label, 1) for label in (0, 1)
    )
    return sampled_df.withColumn(
        "share", F.when(F.col("label") == 1, positive_weight).otherwise(negative_weight)
    )


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode texts into one row per chunk, splitting each text's sample weight evenly."""
    for batch in slice_batches(batches):
        chunks, chunk_counts = split_into_chunks(*flatten_text_bytes(batch["text"]))
        text_ids = segment_ids(chunk_counts)
        yield pa.record_batch(
            {
                "label": batch["label"].cast(pa.int32()).take(text_ids),
                "lot": batch["lot"].take(text_ids),
                "chunk_no": segment_positions(chunk_counts),
                "share": (batch["share"].to_numpy() / chunk_counts)[text_ids],
                "chunk": pa.array([chunk.tobytes() for chunk in chunks], pa.binary()),
            }
        )


def _train_and_average(
    network: ByteNetwork, chunks_df: DataFrame, steps: int, damping: float, seed: int
) -> ByteNetwork:
    """Train a replica on all chunks of each ``shard`` for at least ``steps``, then average them."""

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("lot", "ascending"), ("label", "ascending")])
        chunks = flatten_text_bytes(shard["chunk"].combine_chunks())[0].reshape(
            -1, CHUNK_BYTES
        )
        labels = shard["label"].to_numpy()
        sample_weights = shard["share"].to_numpy()
        num_samples = (
            max(steps, ceil(len(chunks) / _CHUNKS_PER_BATCH)) * _CHUNKS_PER_BATCH
        )
        rng = np.random.default_rng(seed)
        epoch_indices = [
            rng.permutation(len(chunks)) for _ in range(ceil(num_samples / len(chunks)))
        ]
        batch_indices = np.concatenate(epoch_indices)[:num_samples].reshape(
            -1, _CHUNKS_PER_BATCH
        )
        params = train_network(
            network,
            chunks,
            labels,
            sample_weights / sample_weights.mean(),
            batch_indices,
            damping,
        ).flat()
        quantised_params = np.rint(params / _WEIGHT_UNIT).astype(np.int64)
        return pa.table(
            {"place": np.arange(len(quantised_params)), "units": quantised_params}
        )

    params_df = chunks_df.groupBy("shard").applyInArrow(
        train_shard, "place long, units long"
    )
    mean_params = sorted(
        params_df.groupBy("place").agg(F.sum("units") / F.count("*")).collect()
    )
    return (
        network.with_flat(np.array(mean_params)[:, 1] * _WEIGHT_UNIT)
        if mean_params
        else network
    )
