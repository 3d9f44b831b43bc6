"""Mix sources to target weights by systematic sampling, using only DataFrame operations.

Within a source, each document gets an interval of a cumulative sum whose length is its expected
number of copies. The intervals are shifted by one random offset, and a document is sampled once
for each integer in its interval (Madow, "On the theory of systematic sampling, II", 1949). Its copy
count is therefore the expected count rounded up or down. Because documents are sorted by size, a
source's sampled word count differs from its target by less than the size of its largest document.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.rows import (
    row_identity,
    join_and_deduplicate,
    deterministic_uniform,
    sanitize_text,
    wrap_with_identity,
)
from lapsewatch.operators.scans import SlicedWindowScan, sum_before
from lapsewatch.sinks.scratch import materialized

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Decimal sums are exact, so the sample does not depend on how the rows are partitioned.
_DECIMAL_TYPE = "decimal(18, 12)"


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling settings for a data mix."""

    # Either a mapping by source name, where unlisted sources get weight 0, or a sequence assigned
    # round-robin to the sources in code point order, with the null source last.
    weights: Mapping[str | None, float] | Sequence[float]
    # Target word count of the mix, as a multiple of the corpus word count.
    volume: float = 1.0
    # Maximum copies per document. A capped source's shortfall is redistributed to the others.
    max_repeats: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.volume, self.max_repeats) < 0:
            raise ValueError(
                "a recipe needs weights, and none of its numbers may be negative"
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many copies of each row to sample. ``docs`` must also have a ``source`` column.

    Returns ``doc_id``, ``size`` in words, the source's ``source_size`` and ``target``, ``taken``
    (words sampled), ``copies``, ``source`` and ``identity``. A null source is treated as its own
    source. Null or empty texts have size 0 and are sampled at their source's rate; long texts are
    not truncated. Ties on size are broken by a seeded hash, so reruns are deterministic. Duplicate
    rows and rows with duplicate or null ids are each sampled. Empty input returns no rows.
    """
    word_count = F.regexp_count(sanitize_text(), F.lit(_WORD_PATTERN)).cast("long")
    sizes_df = materialized(
        docs.select(
            row_identity().alias("identity"),
            _null_safe_source_key(),
            word_count.alias("size"),
        )
    )
    sources_df = materialized(
        sizes_df.groupBy("origin").agg(F.sum("size").alias("source_size"))
    )
    targets_df = materialized(
        _with_targets(_with_weights(sources_df, config.weights), config)
    )

    expected_copies = F.zeroifnull(F.try_divide("target", "source_size")).cast(
        _DECIMAL_TYPE
    )
    expected_df = sizes_df.join(targets_df, "origin").withColumns(
        {
            "expected": expected_copies,
            "lot": deterministic_uniform(F.lit(config.seed), "identity"),
        }
    )
    cumulative_df = SlicedWindowScan(["origin"]).along(
        expected_df, ["size", "lot", "identity"], before=sum_before("expected")
    )
    offset = deterministic_uniform(F.lit(config.seed), "origin")
    start = F.col("before") + offset.cast(_DECIMAL_TYPE)
    copies = (F.floor(start + F.col("expected")) - F.floor(start)).cast("int")
    return cumulative_df.select(
        "identity.doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * copies).alias("taken"),
        copies.alias("copies"),
        "origin.source",
        "identity",
    )


def mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Resample ``docs`` to the copy counts from :func:`plan_mix`, keeping all columns.

    ``copy_no`` numbers a document's copies from 1, and overwrites any column of that name.
    """
    plan_df = plan_mix(docs, config).select(
        "identity", _null_safe_source_key(), "copies"
    )
    keyed_df = wrap_with_identity(docs).select(
        "identity", _null_safe_source_key("doc.source"), "doc"
    )
    joined_df = join_and_deduplicate(
        keyed_df, plan_df, ["identity", "origin"], F.sum("copies").alias("copies")
    )
    exploded_df = joined_df.filter("copies > 0").withColumn(
        "no", F.explode(F.sequence(F.lit(1), "copies"))
    )
    numbered_doc = F.col("doc").withField("copy_no", F.col("no"))
    return exploded_df.select(numbered_doc.alias("doc")).select("doc.*")


def _null_safe_source_key(source_col: str = "source") -> Column:
    """Return the source as a null-safe join key that also sorts nulls last."""
    name = F.col(source_col).cast("string")
    return F.struct(name.isNull().alias("unnamed"), name.alias("source")).alias(
        "origin"
    )


def _with_weights(
    sources_df: DataFrame, weights: Mapping | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        names = F.array(
            *(F.lit(name).cast("string") for name in weights if name is not None)
        )
        values = F.array(
            *(F.lit(float(weights[name])) for name in weights if name is not None)
        )
        weight_map = F.map_from_arrays(
            names.cast("array<string>"), values.cast("array<double>")
        )
        mapped_weight = F.zeroifnull(F.try_element_at(weight_map, "origin.source"))
        weight = F.when(F.col("origin.unnamed"), float(weights.get(None, 0))).otherwise(
            mapped_weight
        )
        return sources_df.withColumn("weight", weight.cast(_DECIMAL_TYPE))
    weight_index = (F.col("ahead") % len(weights)).cast("int")
    weight = F.lit([float(value) for value in weights])[weight_index]
    ranked_df = SlicedWindowScan([]).along(
        sources_df, ["origin"], ahead=sum_before(F.lit(1))
    )
    return ranked_df.withColumn("weight", weight.cast(_DECIMAL_TYPE)).drop("ahead")


def _with_targets(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the word budget by weight, capping each source at its ceiling (water-filling).

    Sources saturate in order of ceiling-to-weight ratio. For each source, assuming that exactly
    the preceding sources are saturated gives a candidate rate in words per unit of weight. No
    candidate is too high, and the first unsaturated source's is exact, so the maximum is correct.
    """
    sources_df = materialized(
        sources_df.withColumn("ceiling", F.col("source_size") * config.max_repeats)
    )
    word_budget = (sources_df.agg(F.sum("source_size")).first()[0] or 0) * config.volume
    weighted_df = sources_df.filter("weight > 0").withColumn(
        "room", F.expr("double(ceiling) / weight")
    )
    cumulative_df = SlicedWindowScan([]).along(
        weighted_df,
        ["room", "origin"],
        given=sum_before("ceiling"),
        spent=sum_before("weight"),
    )
    total_weight = weighted_df.agg(F.sum("weight")).scalar()
    candidate_rate = (F.lit(float(word_budget)) - F.col("given")) / (
        total_weight - F.col("spent")
    ).cast("double")
    words_per_weight = (
        cumulative_df.select(candidate_rate.alias("share"))
        .agg(F.max("share"))
        .first()[0]
        or 0.0
    )
    target = F.least(
        F.col("ceiling").cast("double"),
        F.col("weight").cast("double") * words_per_weight,
    )
    return sources_df.select("origin", "source_size", target.alias("target"))
