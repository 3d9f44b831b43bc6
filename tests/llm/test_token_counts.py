import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewatch.llm import queries
from lapsewatch.llm.token_counts import count_tokens
from lapsewatch.llm.vocabularies import SentencePieceTokenizer, loaded
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, prose, read_sample_rows
from tests.support import assert_same_rows, sample_folder

FRAGMENTS = [
    *" \n\r\t▁.,;()'1é日📡",
    "  ",
    " " * 17,
    "<s>",
    "</s>",
    "<0x0A>",
    "the",
    "ing",
    "Ёж",
]
ADDED_TOKENS = ["<|endoftext|>", "<|startoftext|>", "<|EndOfText|>", "<|", "'ll"]


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def encode(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=str(model_file)).encode


@pytest.fixture(scope="module")
def model(model_file):
    return SentencePieceTokenizer(model_file.read_bytes())


@settings(max_examples=400, deadline=None, database=None)
@given(
    text=st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map(
        "".join
    )
)
def test_sentencepiece_pre_tokenization_preserves_token_count(model, encode, text):
    pre_tokens, counts = model.pre_tokens(pa.array([text]))
    assert counts.tolist() == [len(pre_tokens)]
    assert model.pieces(pre_tokens).sum() == len(encode(text))


@pytest.mark.parametrize("common", [0, 50])
def test_counts_are_independent_of_broadcast_size(spark, model_file, encode, common):
    rng = random.Random(0)
    rows = [(n, prose(rng, n)) for n in range(60)] + EDGE_CASE_ROWS
    expected = [
        (n, len((text or "").encode()), len(encode(text or ""))) for n, text in rows
    ]
    assert_same_rows(
        count_tokens(make_documents_df(spark, rows), model_file, common), expected
    )


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def json_file(request):
    return Path(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture(scope="module")
def json_model(json_file):
    return loaded(json_file.read_bytes())


@pytest.fixture(scope="module")
def json_count(json_file):
    tokenizer = tokenizers.Tokenizer.from_file(str(json_file))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@settings(max_examples=400, deadline=None, database=None)
@given(
    parts=st.lists(
        st.sampled_from(FRAGMENTS + ADDED_TOKENS) | st.text(max_size=3), max_size=25
    )
)
def test_json_pre_tokenization_preserves_token_count(json_model, json_count, parts):
    pre_tokens, counts = json_model.pre_tokens(pa.array(["".join(parts)]))
    assert counts.tolist() == [len(pre_tokens)]
    assert json_model.pieces(pre_tokens).sum() == json_count("".join(parts))


def test_counts_match_json_tokenizer_on_edge_case_rows(spark, json_file, json_count):
    rows = [(1, " and ".join(ADDED_TOKENS * 900)), *EDGE_CASE_ROWS]
    expected = [(n, len((text or "").encode()), json_count(text)) for n, text in rows]
    assert_same_rows(
        count_tokens(make_documents_df(spark, rows), json_file, common=50), expected
    )


def test_rejects_tokenizer_without_pre_tokenizer():
    with pytest.raises(ValueError, match="pre-tokenizer"):
        loaded(tokenizers.Tokenizer(tokenizers.models.BPE()).to_str().encode())


def test_empty_input_returns_no_rows(spark, model_file):
    assert count_tokens(make_documents_df(spark, []), model_file).isEmpty()


def test_counts_match_sentencepiece_on_sample_data(spark, encode):
    row_token_counts = [
        (row, len(encode(row["text"]))) for row in read_sample_rows("documents")
    ]
    expected = [
        (row["doc_id"], len(row["text"].encode()), n, n > 4096)
        for row, n in row_token_counts
    ]
    assert_same_rows(queries.token_counts(spark, sample_folder("sf0.01")), expected)
