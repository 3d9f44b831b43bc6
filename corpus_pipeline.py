"""Build a training mix from a raw corpus: filter, deduplicate, decontaminate and weight.

Each stage reads the output of the previous stage. Its result is materialized as Parquet in the
shared checkpoint directory, so losing an executor recomputes at most part of one stage.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS OUTPUT

Every stage accepts nulls, duplicate rows, extra columns of any name and empty input. See the
underlying operator for how each case is handled.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.llm.decontamination import drop_contaminated
from lapsewatch.llm.exact_dedup import drop_copies
from lapsewatch.llm.mixing import mix
from lapsewatch.llm.quality import drop_low_quality
from lapsewatch.llm.queries import SOURCE_MIX_CONFIG, quality_model, read_table
from lapsewatch.llm.simhash import drop_near_duplicates
from lapsewatch.memory import release_unused_memory
from lapsewatch.session import build_session
from lapsewatch.sinks.scratch import materialize_and_clean_up

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_memory_cleanup(stage: Stage) -> Stage:
    """Release unused memory before a stage runs, so usage does not accumulate across stages."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        release_unused_memory(spark)
        return stage(spark, docs, sf_dir)

    return run_stage


@_with_memory_cleanup
def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the corpus and its ``labels``."""
    return drop_low_quality(docs, quality_model(spark, sf_dir))


@_with_memory_cleanup
def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, ignoring whitespace differences."""
    return drop_copies(docs)


@_with_memory_cleanup
def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (SimHash Hamming distance of at most 2)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


@_with_memory_cleanup
def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


@_with_memory_cleanup
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times so every source gets its target share of words."""
    return mix(docs, SOURCE_MIX_CONFIG)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training mix for ``documents`` in ``sf_dir``: input columns plus ``copy_no``."""

    def run_stages(num_stages: int) -> DataFrame:
        if num_stages == 0:
            return read_table(spark, sf_dir, "documents")
        _, stage = STAGES[num_stages - 1]
        # The input is one of the stage's intermediate tables, deleted once the output is written.
        return materialize_and_clean_up(
            lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the mix")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
