import re
import tracemalloc
from unittest.mock import patch

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewatch.llm import training
from lapsewatch.llm.aggregates import filter_top_by_weight, sum_arrays
from lapsewatch.llm.batches import slice_batches
from lapsewatch.llm.rows import sanitize_text
from lapsewatch.llm.training import (
    balanced_sample,
    count_by_label,
    join_labels,
    prepare_examples,
)
from lapsewatch.llm.words import HashedWords
from tests.llm.corpus import LONG_TEXT, make_documents_df
from tests.support import assert_same_rows, make_df


def test_slice_batches_preserves_rows_and_bounds_size():
    texts = ["x" * size for size in (0, 9000, 10, 10, 3000, 0, 3000)]
    batch = pa.record_batch({"text": texts})
    chunks = [
        chunk["text"].to_pylist()
        for chunk in slice_batches([batch.slice(0, 0), batch], size=4000)
    ]
    assert sum(chunks, []) == texts
    assert all(chunk and len("".join(chunk[:-1])) < 4000 for chunk in chunks)


def test_word_hashes_are_independent_of_position():
    texts = ["Ёж, ёж_2 📡b", "", "…", LONG_TEXT, "B ЁЖ"]
    expected = [re.findall(r"[^\W_]+", text.lower()) for text in texts]
    actual = HashedWords.of(pa.array(texts))
    assert actual.counts.tolist() == [len(tokens) for tokens in expected]
    pairs = set(zip(sum(expected, []), actual.hashes.tolist(), strict=True))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text("ab .語のカ", max_size=20), max_size=4), st.integers(1, 9))
def test_tokenization_is_independent_of_window_boundaries(texts, window_size):
    expected = [re.findall("[語の]|[abカ]+", text) for text in texts]
    reference = HashedWords.of(pa.array(sum(expected, []), pa.string()), stem_letters=2)
    with patch("lapsewatch.llm.words._WINDOW", window_size):
        actual = HashedWords.of(pa.array(texts, pa.string()), stem_letters=2)
    assert actual.counts.tolist() == [len(tokens) for tokens in expected]
    assert np.array_equal(
        [actual.hashes, actual.stems], [reference.hashes, reference.stems]
    )


def test_tokenizing_large_text_has_bounded_peak_memory():
    texts = pa.array([10 * LONG_TEXT])
    tracemalloc.start()
    HashedWords.of(texts)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 10 * texts.nbytes


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    invalid_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert (
        invalid_df.select(sanitize_text().cast("binary")).first()[0] == "a�b".encode()
    )


def test_sum_arrays_aggregates_across_partitions(spark):
    def count_ids(batches):
        for batch in batches:
            yield np.bincount(
                batch["id"].to_numpy() % 20_000, minlength=30_000
            ).reshape(3, -1)

    total = sum_arrays(
        spark.range(50_000, numPartitions=4), count_ids, (3, 10_000), np.int64
    )
    assert (total == [[3], [2], [0]]).all()


def test_filter_top_by_weight_never_exceeds_limit(spark):
    df = make_df(spark, zip([100, 50, 7, 7, 7, 1]), "weight long")
    assert [
        filter_top_by_weight(df, "weight", limit).count() for limit in (0, 4, 5, 9)
    ] == [0, 2, 5, 6]
    assert filter_top_by_weight(df, "weight", 160, slots="weight").count() == 2


def test_join_labels_drops_missing_and_conflicting_labels(spark):
    docs_df = make_documents_df(spark, [(n, "text") for n in (1, 2, 3, 4, None)])
    label_rows = [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (None, 0), (9, 0)]
    labels_df = make_df(spark, label_rows, "doc_id long, toxic int")
    assert_same_rows(join_labels(docs_df, labels_df, "toxic"), [(1, "text", 1)])


def test_join_labels_downsamples_above_broadcast_limit_only_when_requested(
    spark, monkeypatch
):
    monkeypatch.setattr(training, "BROADCAST_LABELS", 100)
    docs_df = spark.range(1000).selectExpr(
        "id AS doc_id", "'text' AS text", "id % 2 AS toxic"
    )
    assert join_labels(docs_df, docs_df, "toxic").count() == 1000
    assert 70 < join_labels(docs_df, docs_df, "toxic", thinned=True).count() < 130


def test_balanced_sample_is_bounded_and_keeps_all_minority_rows(spark):
    rows = [(n, f"text {n}", "rare" if n < 20 else "common") for n in range(3000)]
    examples_df = prepare_examples(
        make_documents_df(spark, rows, "label string"), seed=0
    )
    sample_counts = count_by_label(
        balanced_sample(examples_df, count_by_label(examples_df), most=200)
    )
    assert sample_counts == {"common": 100, "rare": 20}
