import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewatch.llm import queries
from lapsewatch.llm.decontamination import (
    SearchConfig,
    lcs_length,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from lapsewatch.llm.latent_space import NUM_TERMS, CorpusProfile, LatentSpace, Passages
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    prose,
    read_sample_rows,
    words,
)
from tests.support import assert_same_rows, make_df, sample_folder, collect_tuples

SMALL_SEARCH = SearchConfig(rank=24)


def make_benchmark_df(spark, rows, extra_schema=""):
    return make_df(spark, rows, f"item_id long, text string{extra_schema}")


def replace_random_words(rng, text, fraction):
    """Replace the given fraction of the text's words with random words."""
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), int(fraction * len(tokens))):
        tokens[index] = words(rng, 1, "bcfgkmpw")[0]
    return " ".join(tokens)


def embed_in_prose(rng, text):
    return f"{prose(rng, rng.randrange(80))} {text} {prose(rng, rng.randrange(80))}"


@settings(max_examples=200, deadline=None, database=None)
@given(*[st.lists(st.integers(0, 4), max_size=80)] * 2)
def test_lcs_length_matches_dynamic_programming(a, b):
    lengths = [0] * (len(b) + 1)
    for x in a:
        prev_row = lengths[:]
        for n, y in enumerate(b):
            lengths[n + 1] = (
                prev_row[n] + 1 if x == y else max(prev_row[n + 1], lengths[n])
            )
    assert lcs_length(a, b) == lengths[-1]


def test_latent_space_approximates_exact_svd(spark):
    rng = random.Random(0)
    topics = [prose(rng, 32) for _ in range(6)]
    texts = [replace_random_words(rng, topic, 0.1) for topic in topics * 20]
    corpus = CorpusProfile.of(
        make_documents_df(spark, list(enumerate(texts[:60]))), 1000, seed=0
    )
    terms = Passages.of_texts(pa.array(texts)).terms()
    space = LatentSpace.fitted(corpus, terms[60:], rank=6, seed=0)

    matrix = (
        np.array([np.bincount(row, minlength=NUM_TERMS) for row in terms]) * corpus.idf
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    svd_energy = np.linalg.eigvalsh(matrix @ matrix.T)[-6:].sum()
    assert 0.98 * svd_energy < (space.embed(terms) ** 2).sum() < 1.001 * svd_energy


def test_latent_space_covers_all_terms_in_large_corpus(spark):
    rng = random.Random(4)
    rare_texts = [f"rare{n} " + prose(rng, 20) for n in range(40)]
    texts = [*(prose(rng, 5000) for _ in range(300)), *rare_texts]
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    corpus = CorpusProfile.of(docs_df, SearchConfig.sample_passages, seed=0)
    query_terms = Passages.of_texts(pa.array([prose(rng, 32)])).terms()
    space = LatentSpace.fitted(corpus, query_terms, rank=6, seed=0)
    corpus_terms = np.unique(Passages.of_texts(pa.array(texts)).terms())
    assert space.term_vectors[corpus_terms[corpus_terms > 0]].any(axis=1).all()


def test_long_text_chunks_contain_each_passage_once():
    passages = Passages.of_texts(pa.array(["a few words", LONG_TEXT, "", "the end"]))
    chunks = list(passages.parts())
    assert len(chunks) > 1
    assert np.array_equal(
        np.vstack([chunk.terms() for chunk in chunks]), passages.terms()
    )
    assert np.array_equal(np.hstack([chunk.start for chunk in chunks]), passages.start)


def test_finds_leak_in_cjk_text_without_spaces(spark):
    rng = random.Random(5)
    ideographs = [chr(0x4E00 + n) for n in range(2000)]
    item, prefix, suffix = ("".join(rng.choices(ideographs, k=40)) for _ in range(3))
    docs_df = make_documents_df(
        spark, [(1, prefix + item + suffix), (2, prefix + suffix)]
    )
    leaks_df = find_leaks(docs_df, make_benchmark_df(spark, [(7, item)]), SMALL_SEARCH)
    assert_same_rows(leaks_df.select("doc_id", "item_id", "match"), [(1, 7, "copy")])


def test_recall_against_brute_force_with_more_probes_than_dimensions(spark):
    rng = random.Random(1)
    items = [prose(rng, rng.randint(15, 60)) for _ in range(200)]
    contaminated_texts = [
        embed_in_prose(rng, replace_random_words(rng, item, rng.choice([0, 0.15, 0.3])))
        for item in items
    ]
    texts = contaminated_texts + [prose(rng, 150) for _ in range(100)]
    expected = {
        (doc_id, item_id)
        for doc_id, text in enumerate(map(str.split, texts))
        for item_id, item in enumerate(map(str.split, items))
        if lcs_length(item, text) >= SearchConfig.copy_share * len(item)
    }
    leaks_df = find_leaks(
        make_documents_df(spark, list(enumerate(texts))),
        make_benchmark_df(spark, enumerate(items)),
    )
    actual = set(collect_tuples(leaks_df.select("doc_id", "item_id")))
    assert actual <= expected and len(actual) >= 0.97 * len(expected) >= 194


def test_classifies_match_types_across_benchmark_blocks(spark):
    rng = random.Random(2)
    items = [(n, prose(rng, size), None) for n, size in enumerate([30, 400, 6])]
    items += [
        (3, prose(rng, 40), "zyx wvu"),
        (4, items[0][1], None),
        (5, "two words", None),
    ]
    paraphrase_template = " ".join(
        word if n % 2 else "{}" for n, word in enumerate(items[3][1].split())
    )
    texts = [
        ",\n".join(items[0][1].upper().split()),
        " ".join(items[1][1].split()[100:135]),
        items[2][1],
        paraphrase_template.format(*words(rng, 20)) + " wvu zyx",
        paraphrase_template.format(*words(rng, 20)) + " wrong answer",
        " ".join(sorted(items[0][1].split())),
        "two words",
        " ".join(items[1][1].split()[198:218]),
    ]
    docs_df = make_documents_df(
        spark, [(n, embed_in_prose(rng, text)) for n, text in enumerate(texts)]
    )
    leaks_df = find_leaks(
        docs_df,
        make_benchmark_df(spark, items, ", answer string"),
        SearchConfig(24, block_bytes=2000),
    )
    expected = [(0, 0, "copy"), (1, 1, "excerpt"), (2, 2, "copy"), (3, 3, "paraphrase")]
    assert_same_rows(
        leaks_df.select("doc_id", "item_id", "match"), [*expected, (7, 1, "excerpt")]
    )


def test_drop_contaminated_handles_edge_cases_and_leak_at_end_of_long_text(spark):
    item = prose(random.Random(3), 20, "bcfgkmpw")
    long_item = " ".join(map(str, range(5000)))
    contaminated_rows = [
        (1, f"{LONG_TEXT} {item}"),
        (None, item),
        (9008, item),
        (9008, item),
        (2, long_item),
    ]
    benchmark_df = make_benchmark_df(
        spark, [(None, item), (1, None), (2, ""), (3, long_item)]
    )
    clean_df = drop_contaminated(
        make_documents_df(spark, EDGE_CASE_ROWS + contaminated_rows),
        benchmark_df,
        SMALL_SEARCH,
    )
    assert_same_rows(clean_df, collect_tuples(make_documents_df(spark, EDGE_CASE_ROWS)))


@pytest.mark.parametrize("empty", ["documents", "benchmark"])
def test_empty_input_flags_no_contamination(spark, empty):
    rows = {
        "documents": [(1, "a b c d e f")],
        "benchmark": [(1, "a b c d e f")],
        empty: [],
    }
    docs_df = make_documents_df(spark, rows["documents"])
    benchmark_df = make_benchmark_df(spark, rows["benchmark"])
    expected = [(n, False, 0, None, None, 0.0) for n, _ in rows["documents"]]
    assert_same_rows(flag_contaminated(docs_df, benchmark_df, SMALL_SEARCH), expected)


def test_sample_data_leaks_match_substring_search(spark):
    def normalize_text(row):
        return " ".join(["", *re.findall(r"[^\W_]+", row["text"].lower()), ""])

    items = [normalize_text(row) for row in read_sample_rows("benchmark")]
    texts = {
        row["doc_id"]: normalize_text(row) for row in read_sample_rows("documents")
    }
    expected = [(n, any(item in text for item in items)) for n, text in texts.items()]
    result_df = queries.benchmark_leaks(spark, sample_folder("sf0.01"))
    assert_same_rows(result_df.select("doc_id", "contaminated"), expected)
