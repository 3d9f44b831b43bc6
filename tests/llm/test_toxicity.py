import random
import zlib
from dataclasses import replace

import numpy as np
import pytest

from lapsewatch.llm import queries
from lapsewatch.llm.kneser_ney import DISCOUNT, FORM_BITS, WORD_BITS
from lapsewatch.llm.toxicity import fit_toxicity_model, score_toxicity
from lapsewatch.llm.weight_table import CommonWeights
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    prose,
    read_sample_rows,
    words,
)
from tests.llm.plain_models import ReferenceModels
from tests.support import assert_same_rows, sample_folder

# Synthetic placeholders for real insults.
INSULTS = ["grokzy", "grokzed", "vexmup", "bzyqk"]


def abusive(rng, count, insults=INSULTS):
    tokens = words(rng, count)
    for position in rng.sample(range(count), count // 25):
        tokens[position] = rng.choice(insults)
    return " ".join(tokens)


def make_examples(seed, count):
    rng = random.Random(seed)
    return [
        (n, (prose if n % 5 else abusive)(rng, 100), int(n % 5 == 0))
        for n in range(count)
    ]


@pytest.fixture(scope="module")
def training_rows():
    rows = make_examples(0, 400)
    # A third of the rows duplicate one toxic text; its neutral words must not be learned as toxic.
    rows += [(n, rows[0][1], 1) for n in range(500, 700)]
    # Add bigram context: an insult is non-toxic when it directly follows "quoting".
    rows += [(n, "quoting vexmup", 0) for n in range(700, 730)]
    return rows + [(n, f"quoting others {rows[5][1]}", 1) for n in range(730, 760)]


@pytest.fixture(scope="module")
def model(spark, training_rows):
    rows = [*training_rows, (900, None, 1), (901, "x", None)]
    return fit_toxicity_model(
        make_documents_df(spark, rows, "label int"), common_features=20
    )


def score_texts(spark, model, texts, column="score"):
    scores_df = score_toxicity(make_documents_df(spark, list(enumerate(texts))), model)
    return [row[column] for row in sorted(scores_df.collect())]


def test_models_reduce_to_standard_kneser_ney_when_classes_agree():
    a, b = 1 << FORM_BITS, 2 << FORM_BITS
    models = ReferenceModels(
        stems=({1: (1, 1), 2: (2, 1)}, (3, 2)),
        words=({a: (1, 1), b: (2, 1)}, (3, 2)),
        bigrams={a: ({b: (3, 1)}, (4, 1))},
    )
    backoff_weight = 2 * DISCOUNT / 5
    stem_prob = (3 - DISCOUNT) / 5 + backoff_weight / 2 ** (WORD_BITS - FORM_BITS)
    word_prob = (3 - DISCOUNT) / 5 + backoff_weight * stem_prob / 2**FORM_BITS
    bigram_prob = (4 - DISCOUNT) / 5 + (1 + DISCOUNT) / 5 * word_prob
    actual = [models.probabilities(a, b), models.probabilities(b, b)]
    assert np.allclose(actual, [[bigram_prob] * 2, [word_prob] * 2])


def test_probabilities_sum_to_one_when_classes_differ():
    a = 1 << FORM_BITS
    b = 2 << FORM_BITS
    unseen = 3 << FORM_BITS
    models = ReferenceModels(
        stems=({1: (900, 60), 2: (0, 30)}, (1000, 100)),
        words=({a: (900, 60), b: (0, 29), b + 1: (0, 1)}, (1000, 100)),
        bigrams={a: ({a: (500, 20), b: (0, 40)}, (520, 61))},
    )
    probs = np.array([models.probabilities(a, word) for word in range(a, unseen + 1)])
    num_other_words = 2**WORD_BITS - (unseen - a)
    assert np.allclose(probs[:-1].sum(axis=0) + num_other_words * probs[-1], 1)
    assert probs[b - a, 1] > 100 * probs[b - a, 0] > 0


def test_margins_match_reference_models(spark, model, training_rows):
    _, texts, labels = zip(*training_rows)
    reference = ReferenceModels.fitted(texts, labels)
    assert reference.stems.own and any(
        context.own for context in reference.after.values()
    )
    texts = [
        *texts[::10],
        *(text for _, text, _ in make_examples(3, 30)),
        "wholly new words",
    ]
    expected = [reference.margin(text) for text in texts]
    assert score_texts(spark, model, texts, "margin") == pytest.approx(
        expected, abs=1e-6
    )


def test_margins_are_independent_of_broadcast_size(spark, model):
    texts = [text for _, text, _ in make_examples(4, 30)]
    expected = score_texts(spark, model, texts, "margin")
    num_weights = model.weights.count()
    assert num_weights > 10 * len(model.common.value.features)
    for limit in (0, num_weights):
        broadcast_weights = spark.sparkContext.broadcast(
            CommonWeights.of(model.weights, limit)
        )
        assert (
            score_texts(
                spark, replace(model, common=broadcast_weights), texts, "margin"
            )
            == expected
        )


def test_classifies_unseen_documents(spark, model):
    rows = make_examples(1, 100)
    scores_df = score_toxicity(make_documents_df(spark, rows, "label int"), model)
    assert_same_rows(
        scores_df.select("doc_id", "predicted"), [(n, label) for n, _, label in rows]
    )


def test_detects_unseen_inflections_and_toxicity_at_end_of_long_text(spark, model):
    rng = random.Random(2)
    texts = [
        abusive(rng, 200, ["GROKZING!"]),
        prose(rng, 3000) + " " + abusive(rng, 20_000),
    ]
    assert min(score_texts(spark, model, texts)) > 0.5


def test_handles_edge_case_rows(spark, model):
    scores_df = score_toxicity(make_documents_df(spark, EDGE_CASE_ROWS), model)
    expected = [
        (doc_id, 0, bool((text or "").strip())) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(scores_df.selectExpr("doc_id", "predicted", "score > 0"), expected)
    assert score_texts(spark, model, [None, "", "?"]) == [0, 0, 0]
    assert score_toxicity(make_documents_df(spark, []), model).isEmpty()


def test_empty_training_set_predicts_non_toxic(spark):
    model = fit_toxicity_model(make_documents_df(spark, [], "label int"))
    assert score_texts(spark, model, ["any text"]) == pytest.approx([1 / 3])


def test_held_out_recall_on_sample_data(spark):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows("labels", "sf0.1")
    }
    scored_rows = queries.toxicity_scores(spark, sample_folder("sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored_rows
    )
    for label, min_recall in ((0, 0.99), (1, 0.9)):
        predictions = [
            row.predicted
            for row in scored_rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0
