"""Two interpolated Kneser-Ney language models, one per class, with shared backoff counts.

Each order discounts its counts and redistributes the discounted mass to the next lower order (Chen
and Goodman, "An empirical study of smoothing techniques for language modeling", 1998). Bigrams back
off to word continuation counts, words to stem continuation counts, and stems to a uniform
distribution, so an unseen inflection of a known insult is still detected. In each order, for class c:

    P_c(n-gram) = (kept_c[n-gram] + freed[context] * below_c) / mass_c[context]

Here ``kept`` is the n-gram's mass after discounting, ``freed`` is the backoff weight, ``below`` is
the lower-order probability and ``mass`` is the normalizer.

Two independent models would differ by chance on every rare n-gram, and that noise would outweigh
the few informative words. An n-gram therefore gets class-specific counts (the ``own`` column) only
if they deviate significantly from the lower-order prediction. Every other n-gram has one pooled
count, split between the classes according to the lower order. A bigram seen only once gives all its
mass to the backoff.

A pooled count scales both probabilities by the same factor, so log P_1 - log P_0 is exactly a
constant plus the *weights* of a word's context and of its class-specific n-grams. The models are
estimated with joins and aggregations, and the weight table grows with the training data.
"""

from __future__ import annotations

from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.batches import segment_ids, run_start_mask
from lapsewatch.llm.words import HashedWords
from lapsewatch.operators.joins import skew_join, union_by_name
from lapsewatch.sinks.scratch import materialized

STEM_LETTERS = 5
# A word ID packs a stem hash followed by a surface-form hash. A bigram ID packs two word IDs.
STEM_BITS = 20
FORM_BITS = 11
WORD_BITS = STEM_BITS + FORM_BITS
WORD_MASK = (1 << WORD_BITS) - 1
# Feature ID offset for each feature type.
_ANY_WORD, _STEMS, _WORDS, _CONTEXTS, _BIGRAMS = (
    kind << WORD_BITS for kind in range(-4, 1)
)

DISCOUNT = 0.75
# Class-specific counts must reach this G-statistic and change the class odds by at least this factor.
SIGNIFICANCE_THRESHOLD = 19.5
MIN_CLASS_RATIO = 4.0
# Weights are fixed-point integers at this scale, so their sums do not depend on summation order.
UNITS_PER_NAT = 1 << 24

_CLASSES = (0, 1)
_TOTAL_EXPRS = {"total_0": "sum(pooled - toxic)", "total_1": "sum(toxic)"}
_NORMALIZER_EXPRS = {
    "freed": "1 - sum(share)",
    "mass_0": "1 - sum(share) + sum(kept_0)",
    "mass_1": "1 - sum(share) + sum(kept_1)",
}
_NGRAM_WEIGHT_EXPR = "ln((lift_1 + freed) / (lift_0 + freed))"


def extract_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's bigram ID and text index. The first word of a text has context 0."""
    hashed = HashedWords.of(texts, STEM_LETTERS)
    words = hashed.stems >> (64 - STEM_BITS) << FORM_BITS | hashed.hashes >> (
        64 - FORM_BITS
    )
    words = words.astype(np.int64)
    text_idx = segment_ids(hashed.counts)
    return (
        np.where(run_start_mask(text_idx), 0, np.roll(words, 1)) << WORD_BITS | words,
        text_idx,
    )


def extract_features(bigrams: np.ndarray) -> np.ndarray:
    """Return one column per bigram, holding the features whose weights sum to its log P_1 - log P_0."""
    words = bigrams & WORD_MASK
    contexts = bigrams >> WORD_BITS
    constant = np.full_like(words, _ANY_WORD)
    stems = words >> FORM_BITS
    return np.stack(
        [constant, _STEMS + stems, _WORDS + words, _CONTEXTS + contexts, bigrams]
    )


def compute_margin_weights(bigrams: DataFrame) -> DataFrame:
    """Return each ``feature`` with a nonzero ``weight``, along with its usage count in ``use``.

    ``bigrams`` has one row per distinct ``ngram``, with its ``pooled`` and ``toxic`` counts.
    """
    counts = materialized(_aggregate_counts(bigrams))
    # Decimal sums are exact, so the counts do not depend on row order.
    words = _select_feature_range(counts, _WORDS).selectExpr(
        "ngram",
        "pooled",
        "toxic * 0.001 AS toxic",
        f"shiftright(ngram, {FORM_BITS}) AS stem",
    )
    stems = words.groupBy(F.col("stem").alias("ngram")).agg(
        *_sum_columns("pooled", "toxic")
    )
    uniform_probs = {f"below_{c}": F.lit(2.0**-STEM_BITS) for c in _CLASSES}
    stems, stem_constant = _build_unigram_order(stems.withColumns(uniform_probs))
    words, word_constant = _build_unigram_order(
        _add_backoff_probabilities(words, stems, "stem", 2.0**-FORM_BITS)
    )
    class_specific_bigrams, contexts = _build_bigram_order(counts, words)

    word_total = words.agg(F.lit(0).alias("ngram"), *_sum_columns("pooled"))
    return union_by_name(
        [
            _to_feature_weights(
                word_total, _ANY_WORD, F.lit(stem_constant + word_constant)
            ),
            _to_feature_weights(
                stems.filter("own"), _STEMS, F.expr(_NGRAM_WEIGHT_EXPR)
            ),
            _to_feature_weights(
                words.filter("own"), _WORDS, F.expr(_NGRAM_WEIGHT_EXPR)
            ),
            _to_feature_weights(
                contexts, _CONTEXTS, F.expr("ln(mass_0 / mass_1)"), key="context"
            ),
            _to_feature_weights(
                class_specific_bigrams, _BIGRAMS, F.expr(_NGRAM_WEIGHT_EXPR)
            ),
        ]
    )


def _aggregate_counts(bigrams: DataFrame) -> DataFrame:
    """Compute context totals, continuation counts and repeated-bigram counts in one aggregation."""

    def build_count_struct(feature: Column, pooled: Column, toxic: Column) -> Column:
        counts = pooled.cast("long").alias("pooled"), toxic.alias("toxic")
        return F.struct(feature.alias("feature"), *counts)

    ngram = F.col("ngram")
    pooled = F.col("pooled")
    toxic = F.col("toxic")
    # Each distinct bigram adds one to its word's continuation count, split proportionally between
    # the classes in thousandths.
    toxic_per_mille = F.expr("(2000 * toxic + pooled) DIV (2 * pooled)")
    count_structs = F.array(
        build_count_struct(_CONTEXTS + F.shiftright(ngram, WORD_BITS), pooled, toxic),
        build_count_struct(
            _WORDS + ngram.bitwiseAND(WORD_MASK), F.lit(1), toxic_per_mille
        ),
        build_count_struct(_BIGRAMS + ngram, pooled, toxic),
    )
    feature_counts = bigrams.select(F.inline(count_structs)).filter(
        f"feature < {_BIGRAMS} OR pooled > 1"
    )
    return feature_counts.groupBy("feature").agg(*_sum_columns("pooled", "toxic"))


def _select_feature_range(
    counts: DataFrame, feature_offset: int, bits: int = WORD_BITS
) -> DataFrame:
    in_range = counts.filter(
        F.col("feature").between(feature_offset, feature_offset + (1 << bits) - 1)
    )
    return in_range.select(
        (F.col("feature") - feature_offset).alias("ngram"), "pooled", "toxic"
    )


def _build_unigram_order(counts: DataFrame) -> tuple[DataFrame, float]:
    """Estimate an order whose n-grams share one context, and return it with that context's weight."""

    def collect_aggregates(
        df: DataFrame, exprs: dict[str, str], default: float
    ) -> dict[str, float]:
        aggregates = df.agg(*_to_aliased_columns(exprs)).first().asDict()
        return {
            name: default if value is None else value
            for name, value in aggregates.items()
        }

    def with_literals(df: DataFrame, values: dict[str, float]) -> DataFrame:
        return df.withColumns({name: F.lit(value) for name, value in values.items()})

    counts = materialized(counts)
    discounted = _apply_discount(
        with_literals(counts, collect_aggregates(counts, _TOTAL_EXPRS, default=0.0)),
        F.lit(True),
    )
    normalizers = collect_aggregates(discounted, _NORMALIZER_EXPRS, default=1.0)
    return with_literals(discounted, normalizers), log(
        normalizers["mass_0"] / normalizers["mass_1"]
    )


def _build_bigram_order(
    counts: DataFrame, words: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the bigrams with class-specific counts, and the contexts of all repeated bigrams."""
    context_totals = _select_feature_range(counts, _CONTEXTS).selectExpr(
        "ngram AS context", "pooled - toxic AS total_0", "toxic AS total_1"
    )
    repeated_bigrams = _select_feature_range(counts, _BIGRAMS, 2 * WORD_BITS)
    bigrams = repeated_bigrams.withColumn("context", F.shiftright("ngram", WORD_BITS))
    bigrams = skew_join(bigrams, context_totals, "context").drop("context")
    bigrams = _add_backoff_probabilities(
        bigrams.withColumn("word", F.expr(f"ngram & {WORD_MASK}")), words, "word"
    )
    # Duplicate documents inflate bigram counts but not word continuation counts, so a bigram may
    # only be class-specific if its word already discriminates between the classes.
    is_discriminative = _exceeds_class_ratio(F.col("below_0"), F.col("below_1"))
    context = F.shiftright("ngram", WORD_BITS).alias("context")
    class_specific_ngram = F.when(F.col("own"), F.col("ngram")).alias("ngram")
    # Only the totals of a context's pooled bigrams are needed, so aggregate them into one row.
    sums = _sum_columns("pooled", "share", "kept_0", "kept_1", "lift_0", "lift_1")
    aggregated = materialized(
        _apply_discount(bigrams, is_discriminative)
        .groupBy(context, class_specific_ngram)
        .agg(*sums)
    )
    contexts = materialized(
        aggregated.groupBy("context").agg(
            *_to_aliased_columns(_NORMALIZER_EXPRS), *_sum_columns("pooled")
        )
    )
    class_specific_bigrams = skew_join(
        aggregated.filter("ngram IS NOT NULL"), contexts.drop("pooled"), "context"
    )
    return class_specific_bigrams, contexts


def _apply_discount(ngrams: DataFrame, allow_class_specific: Column) -> DataFrame:
    """Add each n-gram's mass after discounting: pooled (``share``), per class, and as a ``lift``.

    The lift is the ratio of that mass to the n-gram's lower-order probability.
    """
    pooled = F.col("pooled").cast("double")
    toxic = F.col("toxic").cast("double")
    counts = pooled - toxic, toxic
    totals, backoff_probs = (
        [F.col(f"{name}_{c}") for c in _CLASSES] for name in ("total", "below")
    )
    pooled_lift = pooled / (totals[0] * backoff_probs[0] + totals[1] * backoff_probs[1])
    ratios = [
        _clamp_positive(counts[c])
        / _clamp_positive(pooled_lift * totals[c] * backoff_probs[c])
        for c in _CLASSES
    ]
    g_statistic = 2 * (counts[0] * F.ln(ratios[0]) + counts[1] * F.ln(ratios[1]))
    is_class_specific = (
        allow_class_specific
        & (g_statistic >= SIGNIFICANCE_THRESHOLD)
        & _exceeds_class_ratio(*ratios)
    )

    def compute_lift(c: int) -> Column:
        class_lift = counts[c] / _clamp_positive(totals[c]) / backoff_probs[c]
        return F.when(F.col("own"), class_lift).otherwise(pooled_lift) * (
            1 - DISCOUNT / pooled
        )

    return (
        ngrams.withColumns(
            {
                "own": is_class_specific,
                "share": (pooled - DISCOUNT) / (totals[0] + totals[1]),
            }
        )
        .withColumns({f"lift_{c}": compute_lift(c) for c in _CLASSES})
        .withColumns(
            {f"kept_{c}": F.col(f"lift_{c}") * backoff_probs[c] for c in _CLASSES}
        )
    )


def _add_backoff_probabilities(
    counts: DataFrame, lower_order: DataFrame, key: str, scale: float = 1.0
) -> DataFrame:
    """Add ``below_0`` and ``below_1``: the probability of ``key`` in ``lower_order``, times ``scale``."""
    backoff_probs = (
        (F.expr(f"(kept_{c} + freed * below_{c}) / mass_{c}") * scale).alias(
            f"below_{c}"
        )
        for c in _CLASSES
    )
    return skew_join(
        counts, lower_order.select(F.col("ngram").alias(key), *backoff_probs), key
    ).drop(key)


def _to_feature_weights(
    df: DataFrame, feature_offset: int, weight_nats: Column, key: str = "ngram"
) -> DataFrame:
    return df.select(
        (F.col(key).cast("long") + feature_offset).alias("feature"),
        F.rint(weight_nats * UNITS_PER_NAT).cast("long").alias("weight"),
        F.col("pooled").alias("use"),
    ).filter("weight <> 0")


def _exceeds_class_ratio(left: Column, right: Column) -> Column:
    return F.greatest(left, right) >= MIN_CLASS_RATIO * F.least(left, right)


def _clamp_positive(count: Column) -> Column:
    return F.greatest(count, F.lit(1e-9))


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _to_aliased_columns(exprs: dict[str, str]) -> list[Column]:
    return [F.expr(expr).cast("double").alias(name) for name, expr in exprs.items()]
