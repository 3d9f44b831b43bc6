import random
import zlib
from dataclasses import astuple, replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lapsewatch.llm import queries, training
from lapsewatch.llm.batches import flatten_text_bytes
from lapsewatch.llm.byte_network import (
    CHUNK_BYTES,
    FILTER_WIDTH,
    ByteNetwork,
    split_into_chunks,
    encode_chunks,
)
from lapsewatch.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    probabilities,
    score_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    prose,
    read_sample_rows,
    words,
)
from tests.support import assert_same_rows, sample_folder, collect_tuples


def junk(rng, count):
    """Generate low-quality text: either symbols after each word or a few repeated words."""
    if rng.random() < 0.5:
        return " ".join(word + rng.choice("#$%") * 3 for word in words(rng, count))
    return " ".join(word for word in words(rng, count // 20) for _ in range(20))


def make_examples(seed, count):
    rng = random.Random(seed)
    return [
        (n, (prose if n % 3 else junk)(rng, 100), int(n % 3 > 0)) for n in range(count)
    ]


@pytest.fixture(scope="module")
def network(spark):
    rows = [*make_examples(0, 300), (900, None, 1), (901, "unlabelled", None)]
    return fit_quality_model(
        make_documents_df(spark, rows, "label int"), max_rows=200, steps=150
    )


@pytest.mark.parametrize("size", [0, 1, CHUNK_BYTES, CHUNK_BYTES + 1, 544, 545, 3000])
def test_chunks_cover_every_filter_window(size):
    text = prose(random.Random(size), 1000)[:size].encode()
    chunks, counts = split_into_chunks(
        *flatten_text_bytes(pa.array([b"before", text, b"after"]).slice(1, 1))
    )
    unpadded = [chunk.tobytes().rstrip(b"\xff") for chunk in chunks]
    assert counts.tolist() == [len(unpadded)] and all(
        chunk in text for chunk in unpadded
    )
    assert all(
        any(text[n : n + FILTER_WIDTH] in chunk for chunk in unpadded)
        for n in range(size)
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = replace(ByteNetwork.untrained(rng), output=rng.normal(size=16))
    symbols = encode_chunks(
        split_into_chunks(
            *flatten_text_bytes(pa.array([row[1] for row in make_examples(1, 7)]))
        )[0]
    )
    labels = rng.integers(0, 2, len(symbols))

    def compute_loss(name, step):
        logits = replace(network, **{name: getattr(network, name) + step}).logits(
            symbols
        )
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, grad in vars(network.gradient(symbols, labels)).items():
        step = 1e-3 * grad / np.linalg.norm(grad)
        loss_delta = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert loss_delta == pytest.approx((grad * step).sum(), rel=0.02), name


def test_drops_unseen_low_quality_rows_and_preserves_columns(spark, network):
    docs_df = make_documents_df(spark, make_examples(2, 90), "label int")
    assert_same_rows(
        drop_low_quality(docs_df, network), collect_tuples(docs_df.filter("label = 1"))
    )


def test_score_uses_full_text_not_just_prefix(network):
    rng = random.Random(3)
    texts = [prose(rng, 2000) + junk(rng, 20_000), junk(rng, 2000) + prose(rng, 20_000)]
    junk_suffix_score, junk_prefix_score = probabilities(
        network, pa.array(texts)
    ).to_pylist()
    assert junk_suffix_score < 0.5 < junk_prefix_score


def test_training_is_independent_of_row_order(spark, network):
    shuffled_df = make_documents_df(
        spark, make_examples(0, 300)[::-1], "label int"
    ).repartition(5)
    retrained = fit_quality_model(shuffled_df, max_rows=200, steps=150)
    assert all(map(np.array_equal, astuple(retrained), astuple(network)))


def make_unseen_chars(count):
    """Return distinct control and uppercase characters, which never occur in synthetic prose."""
    return [chr(code) for code in (*range(1, 32), *range(65, 91))][:count]


def get_learned_chars(network, markers):
    untrained = ByteNetwork.untrained(np.random.default_rng(0))
    is_updated = (
        np.abs(network.byte_vectors - untrained.byte_vectors).max(axis=1) > 1e-6
    )
    return [marker for marker in markers if is_updated[ord(marker)]]


def test_training_uses_every_chunk_of_long_example(spark):
    markers = make_unseen_chars(30)
    rows = [
        *make_examples(4, 30),
        (900, "".join(marker * 600 for marker in markers), 0),
    ]
    network = fit_quality_model(make_documents_df(spark, rows, "label int"), steps=30)
    assert get_learned_chars(network, markers) == markers


def test_training_uses_every_labelled_row_of_large_corpus(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(training, "BROADCAST_LABELS", 1000)
    rng = random.Random(5)
    markers = make_unseen_chars(30)
    train_ids = [n for n in range(60_000) if zlib.crc32(b"%d" % n) % 3 != 1]
    texts = [*(marker * 200 for marker in markers), *(prose(rng, 5) for _ in train_ids)]
    rows = [(n, text, n % 2) for n, text in zip(train_ids, texts)]
    table = pa.table(list(zip(*rows)), names=["doc_id", "text", "quality"])
    for name in ("documents", "labels"):
        pq.write_table(table, tmp_path / f"{name}.parquet")
    assert get_learned_chars(queries.quality_model(spark, tmp_path), markers) == markers


def test_shard_averaged_model_is_deterministic_and_accurate(spark):
    train_rows = make_examples(6, 9000)
    test_rows = make_examples(7, 90)
    network = fit_quality_model(
        make_documents_df(spark, train_rows, "label int"), steps=80
    )
    retrained = fit_quality_model(
        make_documents_df(spark, train_rows[::-1], "label int").repartition(5), steps=80
    )
    assert all(map(np.array_equal, astuple(retrained), astuple(network)))
    scores = probabilities(
        network, pa.array([text for _, text, _ in test_rows])
    ).to_pylist()
    assert [int(score >= 0.5) for score in scores] == [label for *_, label in test_rows]


def test_handles_edge_case_rows(spark, network):
    actual = collect_tuples(
        score_quality(make_documents_df(spark, EDGE_CASE_ROWS), network)
    )
    for (doc_id, text), (actual_id, score, predicted) in zip(
        EDGE_CASE_ROWS, actual, strict=True
    ):
        assert actual_id == doc_id and predicted == (score >= 0.5)
        assert 0 < score <= 1 if text else score == 0
    assert probabilities(network, pa.array([""])).to_pylist() == [0]
    assert score_quality(make_documents_df(spark, []), network).isEmpty()


@pytest.mark.parametrize(
    ("rows", "share"), [([], 0.5), ([(1, "a", 0), (2, "b", 0)], 0.25)]
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, rows, share):
    network = fit_quality_model(make_documents_df(spark, rows, "label int"))
    assert probabilities(network, pa.array(["any text"])).to_pylist() == [
        pytest.approx(share)
    ]


def test_held_out_recall_on_sample_data(spark):
    labels = {row["doc_id"]: row["quality"] for row in read_sample_rows("labels")}
    scored_rows = queries.quality_scores(spark, sample_folder("sf0.01")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scored_rows
    )
    for label, min_recall in ((0, 0.85), (1, 0.98)):
        predictions = [
            row.predicted
            for row in scored_rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0
