import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from lapsewatch.llm.popcount_join import Resolution, find_close_pairs
from lapsewatch.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    compute_simhash,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, prose, words
from tests.support import assert_same_rows, make_df, collect_tuples

MASK_64_BITS = 2**64 - 1


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text)
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [tokens[n : n + 3] for n in range(max(len(tokens) - 2, bool(tokens)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), seed=42)
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(a, b):
    return ((a ^ b) & MASK_64_BITS).bit_count()


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "one\x0bTWO",
        "a b c",
        "a b c d",
        "É é\x1cx\xa0y z",
        prose(random.Random(1), 40_000),
    ],
    ids=len,
)
def test_fingerprint_matches_reference_implementation(text):
    assert compute_simhash(text.encode()) & MASK_64_BITS == reference_fingerprint(text)


def test_point_encodes_popcount_of_each_segment(spark):
    fingerprints_df = make_df(spark, [(0b1010_0000_1111_0100,), (-1,)], "f long")
    points_df = fingerprints_df.select(
        Resolution(segment_bits=4, bands=4).point(F.col("f"))
    )
    assert_same_rows(points_df, [(0b0011_0000_1111_0001,), (-1,)])


@pytest.mark.parametrize(("distance", "cell_points"), [(2, 32), (2, 1), (3, 4)])
def test_range_join_finds_all_pairs_regardless_of_cell_density(
    spark, distance, cell_points
):
    rng = random.Random(distance)
    fingerprints = {0, -1}
    for centre in [0, *(rng.getrandbits(64) for _ in range(5))]:
        for _ in range(60):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(0, 3))
            )
            fingerprints.add(((centre ^ flip_mask) + 2**63) % 2**64 - 2**63)
    expected = [
        pair
        for pair in combinations(sorted(fingerprints), 2)
        if hamming_distance(*pair) <= distance
    ]
    pairs_df = find_close_pairs(
        make_df(spark, zip(fingerprints), "fingerprint long"), distance, cell_points
    )
    assert_same_rows(pairs_df, expected)


def test_connected_components_match_brute_force(spark):
    rng, rows = random.Random(0), list(EDGE_CASE_ROWS)
    edited_words = words(rng, 600)
    for n in rng.sample(range(200), 120):
        edited_words[rng.randrange(600)] = f"edit{n}"
        rows.append((n, " ".join(edited_words)))
    rows += [(n, "a third of all rows") for n in range(300, 360)]

    fingerprints = [
        compute_simhash((text or "").encode()) & MASK_64_BITS for _, text in rows
    ]
    clusters = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if (
            hamming_distance(fingerprints[a], fingerprints[b]) <= 2
            and b not in clusters[a]
        ):
            merged = clusters[a] | clusters[b]
            for member in merged:
                clusters[member] = merged
    expected = []
    for (doc_id, _), fingerprint, cluster in zip(rows, fingerprints, clusters):
        min_doc_id = min(
            (rows[n][0] for n in cluster if rows[n][0] is not None), default=None
        )
        expected.append(
            (doc_id, f"{fingerprint:016x}", min_doc_id, doc_id == min_doc_id)
        )
    assert any(
        hamming_distance(fingerprints[a], fingerprints[b]) > 2
        for a, members in enumerate(clusters)
        for b in members
    )
    assert_same_rows(
        find_near_duplicates(make_documents_df(spark, rows)).drop("identity"), expected
    )


def test_keeps_one_row_per_component_and_preserves_schema(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduped_df,
        {
            row
            for row in collect_tuples(docs_df)
            if (row[1] or "").strip() or row[0] == 9001
        },
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).isEmpty()
