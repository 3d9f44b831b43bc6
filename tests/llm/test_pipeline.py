import gc
import random
import time

import pytest

import corpus_pipeline
from lapsewatch.llm.queries import read_table
from lapsewatch.sinks.scratch import materialized
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, prose, words
from tests.support import make_df

EXPECTED_REMOVED_IDS = {
    "quality_classifier": set(range(200, 230)),
    "exact_dedup": {300},
    "simhash_near_dedup": {302},
    "benchmark_decontamination": {303},
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write clean documents plus synthetic junk, duplicates and benchmark leaks to filter out."""
    rng = random.Random(1)
    folder = tmp_path_factory.mktemp("corpus")
    benchmark_text = prose(rng, 30)
    long_text = prose(rng, 6000)
    texts = {n: prose(rng, 100) for n in range(90)}
    texts |= {
        n: "### ".join(words(rng, 100))
        for n in EXPECTED_REMOVED_IDS["quality_classifier"]
    }
    texts |= {
        300: texts[0].replace(" ", "", 1),
        301: long_text,
        302: f"{long_text} end",
    }
    texts |= {303: f"{prose(rng, 50)} {benchmark_text}"}
    rows = [(n, text, "ab"[n % 2]) for n, text in texts.items()] + [
        (*r, None) for r in EDGE_CASE_ROWS
    ]
    labels = [(n, int(n < 200)) for n in texts if n < 300]
    for name, df in {
        "documents": make_documents_df(spark, rows, "source string"),
        "labels": make_df(
            spark, [*labels, (None, 0), (301, None)], "doc_id long, quality int"
        ),
        "benchmark": make_df(spark, [(1, benchmark_text)], "item_id long, text string"),
    }.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def collect_regular_ids(docs_df):
    return {
        row.doc_id
        for row in docs_df.filter("doc_id BETWEEN 0 AND 999").select("doc_id").collect()
    }


def test_each_stage_removes_only_expected_documents(spark, corpus):
    docs_df = read_table(spark, corpus, "documents")
    *filter_stages, (_, mix_sources) = corpus_pipeline.STAGES
    assert [name for name, _ in filter_stages] == list(EXPECTED_REMOVED_IDS)
    for name, stage in filter_stages:
        filtered_df = materialized(stage(spark, docs_df, corpus))
        assert filtered_df.dtypes == docs_df.dtypes
        assert (
            collect_regular_ids(filtered_df)
            == collect_regular_ids(docs_df) - EXPECTED_REMOVED_IDS[name]
        ), name
        docs_df = filtered_df
    mixed_df = mix_sources(spark, docs_df, corpus).filter("source IS NOT NULL")
    # The very long text's source holds nearly all the words, so the others hit the repeat cap.
    assert mixed_df.count() == 3 * len(collect_regular_ids(docs_df))


def test_empty_corpus_returns_no_rows(spark, corpus, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, corpus, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_stage_garbage_collects_stale_query_plans(spark, corpus, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "drop_copies", lambda docs: docs)
    docs_df = read_table(spark, corpus, "documents")
    stale_df = spark.range(10)
    plan_ref = spark._jvm.java.lang.ref.WeakReference(stale_df._jdf)
    # Simulate the plan of a long-running job: it is in a reference cycle and has survived a GC.
    stale_df.itself = stale_df
    gc.collect()
    spark._jvm.System.gc()
    del stale_df
    for _ in range(10):
        corpus_pipeline.remove_copies(spark, docs_df, corpus)
        if plan_ref.refersTo(None):
            break
        time.sleep(0.5)
    assert plan_ref.refersTo(None)
