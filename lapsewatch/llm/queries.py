"""Entry points that run each operator on a full table, given a session and a corpus directory."""

from __future__ import annotations

import os
from os import PathLike
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.llm.byte_network import ByteNetwork
from lapsewatch.llm.decontamination import flag_contaminated
from lapsewatch.llm.exact_dedup import find_exact_duplicates
from lapsewatch.llm.language_id import fit_language_model, identify_languages
from lapsewatch.llm.mixing import MixConfig, plan_mix
from lapsewatch.llm.pii import BASE_PII_TYPES, detect_pii, format_spans
from lapsewatch.llm.quality import fit_quality_model, score_quality
from lapsewatch.llm.simhash import find_near_duplicates
from lapsewatch.llm.token_counts import count_tokens
from lapsewatch.llm.toxicity import fit_toxicity_model, score_toxicity
from lapsewatch.llm.training import Fold, join_labels
from lapsewatch.llm.warc import read_archive, write_archive
from lapsewatch.sinks.scratch import OutputPath, create_scratch_folder
from lapsewatch.sources.tables import table_path

CorpusPath = str | PathLike[str]

TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
SOURCE_MIX_CONFIG = MixConfig(weights=(1, 2, 3), volume=1.0, max_repeats=3)
LANGUAGE_TEST_FOLD = Fold(remainder=0, of=5)
QUALITY_TEST_FOLD = Fold(remainder=1, of=3)
TOXICITY_TEST_FOLD = Fold(remainder=0, of=5)


def read_table(spark: SparkSession, corpus: CorpusPath, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(corpus, table_name))


def token_counts(
    spark: SparkSession,
    corpus: CorpusPath,
    tokenizer_dir: str | PathLike[str] | None = None,
) -> DataFrame:
    """Count bytes and tokens per document, flagging documents that exceed the context window."""
    model_file = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counts = count_tokens(read_table(spark, corpus, "documents"), model_file)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def exact_copies(spark: SparkSession, corpus: CorpusPath) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, corpus, "documents")).drop(
        "identity"
    )


def source_mix(spark: SparkSession, corpus: CorpusPath) -> DataFrame:
    """Compute how many words each document contributes to a data mix the size of the corpus."""
    return plan_mix(read_table(spark, corpus, "documents"), SOURCE_MIX_CONFIG).drop(
        "identity"
    )


def near_duplicates(spark: SparkSession, corpus: CorpusPath) -> DataFrame:
    """Return each document's SimHash (three-word shingles) and cluster (Hamming distance <= 2)."""
    return find_near_duplicates(read_table(spark, corpus, "documents")).drop("identity")


def languages(spark: SparkSession, corpus: CorpusPath) -> DataFrame:
    """Predict each document's language. The ``held_out`` fifth is excluded from training."""
    docs = read_table(spark, corpus, "documents")
    examples = docs.filter(~LANGUAGE_TEST_FOLD.holds()).selectExpr(
        "doc_id", "text", "lang AS label"
    )
    return _with_held_out_flag(
        identify_languages(docs, fit_language_model(examples)), LANGUAGE_TEST_FOLD
    )


def archived_pages(
    spark: SparkSession, corpus: CorpusPath, target: OutputPath = None
) -> DataFrame:
    """Write the pages as WARC archives, then read them back and return the record metadata."""
    pages = read_table(spark, corpus, "pages")
    archive = write_archive(pages, target or create_scratch_folder(spark).path)
    return read_archive(spark, archive).drop("url", "payload", "file")


def quality_model(spark: SparkSession, corpus: CorpusPath) -> ByteNetwork:
    """Fit the quality classifier on the labelled documents outside its test fold."""
    return fit_quality_model(
        _load_training_examples(spark, corpus, "quality", QUALITY_TEST_FOLD)
    )


def quality_scores(spark: SparkSession, corpus: CorpusPath) -> DataFrame:
    """Score each document's quality. The ``held_out`` third is excluded from training."""
    scores = score_quality(
        read_table(spark, corpus, "documents"), quality_model(spark, corpus)
    )
    return _with_held_out_flag(scores, QUALITY_TEST_FOLD)


def toxicity_scores(spark: SparkSession, corpus: CorpusPath) -> DataFrame:
    """Score each document's toxicity. The ``held_out`` fifth is excluded from training."""
    model = fit_toxicity_model(
        _load_training_examples(spark, corpus, "toxic", TOXICITY_TEST_FOLD)
    )
    scores = score_toxicity(read_table(spark, corpus, "documents"), model)
    return _with_held_out_flag(scores, TOXICITY_TEST_FOLD)


def pii_spans(spark: SparkSession, corpus: CorpusPath) -> DataFrame:
    """Return each document's PII spans, plus span counts and a digest for the base PII types."""

    def filter_spans(*type_names: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*type_names))

    base_types = [pii_type.name for pii_type in BASE_PII_TYPES]
    return detect_pii(read_table(spark, corpus, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(name)).cast("long").alias(f"n_{name}")
            for name in base_types
        ),
        F.sha2(format_spans(filter_spans(*base_types)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, corpus: CorpusPath) -> DataFrame:
    """Flag documents that contain a benchmark item and report which item matched."""
    docs = read_table(spark, corpus, "documents")
    benchmark = read_table(spark, corpus, "benchmark")
    return flag_contaminated(docs, benchmark)


def _load_training_examples(
    spark: SparkSession, corpus: CorpusPath, label_column: str, test_fold: Fold
) -> DataFrame:
    labels = read_table(spark, corpus, "labels").filter(~test_fold.holds())
    return join_labels(read_table(spark, corpus, "documents"), labels, label_column)


def _with_held_out_flag(scores: DataFrame, test_fold: Fold) -> DataFrame:
    return scores.select(
        "doc_id", test_fold.holds().alias("held_out"), *scores.columns[1:]
    )
