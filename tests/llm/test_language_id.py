import random
import zlib

import numpy as np
import pytest

from lapsewatch.llm import queries
from lapsewatch.llm.language_id import fit_language_model, identify_languages
from lapsewatch.llm.string_kernel import LandmarkKernel, ngram_spectrum
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, prose, read_sample_rows
from tests.support import assert_same_rows, sample_folder, collect_tuples

ALPHABETS = {"aa": "etaoinshrdlu", "bb": "etaoinkvzjéü", "cc": "оеаинтсрвл"}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    languages = ["aa"] * 200 + ["bb"] * 30 + ["cc"] * 5
    rows = [
        (n, prose(rng, 40, ALPHABETS[lang]), lang) for n, lang in enumerate(languages)
    ]
    rows += [(500, "no label", None), (501, None, "dd"), (502, "1234", "dd")]
    return fit_language_model(
        make_documents_df(spark, rows, "label string"), max_rows=90, landmarks=20
    )


def test_spectrum_contains_distinct_byte_ngrams():
    data = " ab é ab    ".encode()
    expected = {
        data[start : start + size]
        for size in range(1, 5)
        for start in range(len(data) - 3)
    }
    assert ngram_spectrum("Ab, É 12 ab!").tolist() == sorted(
        int.from_bytes(g, "big") for g in expected
    )


def test_kernel_is_normalized_ngram_overlap():
    rng = random.Random(0)
    landmarks, spectra = (
        [ngram_spectrum(prose(rng, n + 1)) for n in range(count)] for count in (30, 8)
    )
    expected = [
        [len({*a} & {*b}) / (len(a) * len(b)) ** 0.5 for b in landmarks]
        for a in spectra
    ]
    assert np.allclose(LandmarkKernel(landmarks).against(spectra), expected)


def test_classifies_unseen_texts_including_rare_languages(spark, model):
    rng = random.Random(1)
    languages = [*ALPHABETS] * 20
    rows = [(n, prose(rng, 25, ALPHABETS[lang])) for n, lang in enumerate(languages)]
    assert model.languages == ("aa", "bb", "cc")
    result_df = identify_languages(make_documents_df(spark, rows), model)
    assert_same_rows(result_df.drop("score"), enumerate(languages))


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    rng = random.Random(2)
    text = "that is it " * 3000 + prose(rng, 300, ALPHABETS["cc"])
    assert (
        identify_languages(make_documents_df(spark, [(1, text)]), model)
        .first()
        .lang_pred
        == "cc"
    )


def test_handles_edge_case_rows(spark, model):
    actual = collect_tuples(
        identify_languages(make_documents_df(spark, EDGE_CASE_ROWS), model)
    )
    for (doc_id, text), (actual_id, language, score) in zip(
        EDGE_CASE_ROWS, actual, strict=True
    ):
        has_letter = any(map(str.isalpha, text or ""))
        assert actual_id == doc_id and (language != "und") == has_letter == (
            0 < score <= 1
        )


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_model(make_documents_df(spark, [], "label string"))
    assert collect_tuples(
        identify_languages(make_documents_df(spark, [(1, "text")]), model)
    ) == [(1, "und", 0.0)]
    assert identify_languages(make_documents_df(spark, []), model).isEmpty()


def test_held_out_accuracy_on_sample_data(spark):
    labels = {row["doc_id"]: row["lang"] for row in read_sample_rows("documents")}
    predictions = queries.languages(spark, sample_folder("sf0.01")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(predictions) == len(labels) and np.mean(is_correct) >= 0.98
