import random
from collections import Counter
from fractions import Fraction
from itertools import cycle
from math import ceil, floor

import pytest

from lapsewatch.llm.mixing import MixConfig, mix, plan_mix
from lapsewatch.session import overridden
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, prose
from tests.support import assert_same_rows, get_final_plan, collect_tuples

RECIPE = MixConfig(weights=(1, 2, 3))
SOURCES = ["hot"] * 12 + ["B", "a", "a", "é", "Ｚ", "𐐷", "", None, None]


def corpus():
    rng = random.Random(0)
    rows = [
        (n, prose(rng, rng.randint(0, 40)), rng.choice(SOURCES)) for n in range(600)
    ]
    return [*rows, (700, None, "wordless"), (701, "tiny", "tiny")]


def reference_targets(sizes, weights, total_words):
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = Fraction(total_words - sum(capped.values()), sum(uncapped.values()))
        over_cap = {
            name: 3 * sizes[name]
            for name in uncapped
            if scale * uncapped[name] > 3 * sizes[name]
        }
        if not over_cap:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= over_cap


@pytest.fixture(scope="module")
def plan(spark):
    return plan_mix(make_documents_df(spark, corpus(), "source string"), RECIPE)


def test_each_source_is_within_one_document_of_target(plan):
    sizes = Counter()
    for _, text, source in corpus():
        sizes[source] += len((text or "").split())
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(
        sizes, dict(zip(sorted_sources, cycle([1, 2, 3]))), sizes.total()
    )
    assert targets["tiny"] == 3

    sampled_words, rows = Counter(), plan.collect()
    for row in rows:
        sampled_words[row.source] += row.taken
        rate = targets[row.source] / max(sizes[row.source], 1)
        assert (row.source_size, row.taken) == (
            sizes[row.source],
            row.size * row.copies,
        )
        assert row.target == pytest.approx(float(targets[row.source]))
        assert floor(rate) <= row.copies <= ceil(rate) <= 3
    assert sorted(row.doc_id for row in rows) == [row[0] for row in corpus()]
    assert all(
        abs(sampled_words[source] - target) < 40 for source, target in targets.items()
    )


def test_sampling_is_independent_of_partitioning_and_uses_no_python_udfs(
    spark, plan, sliced
):
    with overridden(spark, {"spark.sql.shuffle.partitions": "5"}):
        rerun_df = plan_mix(
            make_documents_df(spark, corpus()[::-1], "source string"), RECIPE
        ).drop("identity")
        assert_same_rows(rerun_df, collect_tuples(plan.drop("identity")))
    assert not any(
        name in get_final_plan(rerun_df)
        for name in ("Python", "Arrow", "SinglePartition")
    )


def test_named_weights_on_edge_case_rows(spark):
    rows = [(*row, "odd") for row in EDGE_CASE_ROWS] + [
        (1, "unwanted", "other"),
        (2, "no source", None),
    ]
    docs_df = make_documents_df(spark, rows, "source string")
    mixed_df = mix(docs_df, MixConfig({"odd": 1, None: 1}, volume=5, max_repeats=2))
    assert mixed_df.columns == docs_df.columns
    expected_counts = Counter(row for row in rows * 2 if row[2] != "other")
    expected = [
        (*row, n + 1) for row, copies in expected_counts.items() for n in range(copies)
    ]
    assert_same_rows(mixed_df.select("doc_id", "text", "source", "copy_no"), expected)


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(make_documents_df(spark, [], "source string"), RECIPE).isEmpty()


@pytest.mark.parametrize("weights", [(), (1, -1), {}])
def test_config_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        MixConfig(weights)
