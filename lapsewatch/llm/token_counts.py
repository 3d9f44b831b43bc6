"""Count tokens by tokenizing each distinct pre-token once instead of whole documents.

A *pre-token* is a span of text whose boundaries no vocabulary piece can cross, so a text's token
count is the sum of its pre-tokens' counts. Documents are reduced to pre-token frequencies, which
are then joined with the number of pieces per pre-token:

* Common pre-tokens are the hot keys of that join. A size-bounded lookup table of them is
  broadcast and joined map-side.
* The rest, a few percent of the text, are shuffled and merge-joined by pre-token.

Whether a pre-token is treated as common or rare affects only performance, never the counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.aggregates import filter_top_by_weight
from lapsewatch.llm.batches import segment_ids, slice_batches
from lapsewatch.llm.rows import IDENTITY_TYPE, select_identity_and_text
from lapsewatch.llm.shipping import ship_library
from lapsewatch.llm.vocabularies import loaded
from lapsewatch.operators.copies import replicate_rows
from lapsewatch.sinks.scratch import materialized, scratch_scope

MAX_COMMON_PRE_TOKENS = 1 << 19
# Longer pre-tokens take several slots, which caps the broadcast table at 20 MB by default.
_SLOT_BYTES = 32
_SLICE_BYTES = 4 << 20

# Each document has a summary row with a null pre-token, plus one row per distinct rare pre-token.
_PARTIAL_COUNT_SCHEMA = (
    f"identity {IDENTITY_TYPE}, pre_token string, amount long, n_bytes long"
)


def count_tokens(
    docs: DataFrame,
    model_file: str | PathLike[str],
    common: int = MAX_COMMON_PRE_TOKENS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, matching the tokenizer's ``encode``.

    ``model_file`` is a SentencePiece model or a ``tokenizers`` JSON file. No BOS or EOS token is
    added; one that appears literally in a text is counted as the tokenizer library would count it.
    Null and empty texts have zero bytes and tokens, and long texts are not truncated. Duplicate
    rows and rows with duplicate or null ids each get their own output row; empty input gives none.
    ``common`` limits the number of pre-tokens that are broadcast.
    """
    ship_library(docs.sparkSession)
    sc = docs.sparkSession.sparkContext
    model_bytes = Path(model_file).read_bytes()
    loaded(model_bytes)  # Fail fast on an unsupported model, before any task starts.
    model = sc.broadcast(model_bytes)
    texts = select_identity_and_text(docs)
    common_lookup = sc.broadcast(_find_common_pre_tokens(texts, model, common))

    partial_counts = texts.mapInArrow(
        partial(_count_common_tokens, model=model, known=common_lookup),
        _PARTIAL_COUNT_SCHEMA,
    )
    partition_key = F.when(F.isnull("pre_token"), F.xxhash64("identity")).otherwise(
        F.xxhash64("pre_token")
    )
    token_counts = (
        partial_counts.repartition(partition_key)
        .sortWithinPartitions("pre_token")
        .mapInArrow(partial(_count_rare_tokens, model=model), _PARTIAL_COUNT_SCHEMA)
    )
    totals = token_counts.groupBy("identity").agg(
        F.max("n_bytes").alias("n_bytes"),
        F.sum("amount").alias("tokens"),
        F.count("n_bytes").alias("copies"),
    )
    per_doc = totals.selectExpr(
        "identity.doc_id", "n_bytes", "tokens DIV copies AS n_tokens", "copies"
    )
    return replicate_rows(per_doc).drop("copy_no")


def _find_common_pre_tokens(
    texts: DataFrame, model: Broadcast, max_slots: int
) -> pa.Table:
    """Return ``pre_token`` and ``pieces`` for the pre-tokens most often repeated within a slice."""

    def count_repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 2 * _SLICE_BYTES):
            counts = pc.value_counts(loaded(model.value).pre_tokens(batch["text"])[0])
            frequencies = pa.record_batch(
                counts.flatten(), names=["pre_token", "times"]
            )
            yield frequencies.filter(pc.greater(frequencies["times"], 1))

    @F.arrow_udf("int")
    def count_pieces(pre_tokens: pa.Array) -> pa.Array:
        return pa.array(loaded(model.value).pieces(pre_tokens))

    slice_counts = texts.select("text").mapInArrow(
        count_repeated, "pre_token string, times long"
    )
    slots = F.greatest(F.ceil(F.octet_length("pre_token") / _SLOT_BYTES), F.lit(1))
    with scratch_scope():
        totals = materialized(
            slice_counts.groupBy("pre_token").agg((F.sum("times") / slots).alias("use"))
        )
        top_pre_tokens = filter_top_by_weight(
            totals.withColumn("slots", slots), "use", max_slots, "slots"
        )
        return top_pre_tokens.select(
            "pre_token", count_pieces("pre_token").alias("pieces")
        ).toArrow()


def _count_common_tokens(
    batches: Iterator[pa.RecordBatch], model: Broadcast, known: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield each document's token count from common pre-tokens and the frequency of rare ones."""
    for batch in slice_batches(batches, _SLICE_BYTES):
        pre_tokens, lengths = loaded(model.value).pre_tokens(batch["text"])
        encoded = pre_tokens.dictionary_encode()
        packed_keys = segment_ids(lengths) << 32 | encoded.indices.to_numpy()
        pairs, counts = np.unique(packed_keys, return_counts=True)
        row_ids, codes = pairs >> 32, pairs & 0xFFFFFFFF

        lookup_indices = pc.index_in(encoded.dictionary, known.value["pre_token"])
        piece_counts = (
            known.value["pieces"].take(lookup_indices).fill_null(0).to_numpy()[codes]
        )
        is_rare = piece_counts == 0
        yield pa.record_batch(
            {
                "identity": batch["identity"],
                "pre_token": pa.nulls(len(batch), pa.string()),
                "amount": np.bincount(
                    row_ids, counts * piece_counts, len(batch)
                ).astype(np.int64),
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
            }
        )
        yield pa.record_batch(
            {
                "identity": batch["identity"].take(row_ids[is_rare]),
                "pre_token": encoded.dictionary.take(codes[is_rare]),
                "amount": counts[is_rare],
                "n_bytes": pa.nulls(is_rare.sum(), pa.int64()),
            }
        )


def _count_rare_tokens(
    batches: Iterator[pa.RecordBatch], model: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Convert frequencies to token counts. Equal pre-tokens are adjacent and tokenized once."""
    for batch in batches:
        encoded = batch["pre_token"].dictionary_encode()
        piece_counts = pa.array(loaded(model.value).pieces(encoded.dictionary)).take(
            encoded.indices
        )
        token_counts = pc.multiply(batch["amount"], piece_counts.fill_null(1))
        yield batch.set_column(
            batch.schema.get_field_index("amount"), "amount", token_counts
        )
