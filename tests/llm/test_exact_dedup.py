import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from lapsewatch.llm.exact_dedup import DedupIndex, drop_copies, find_exact_duplicates
from lapsewatch.llm.hash_directory import KEY_BITS, HashDirectory
from lapsewatch.llm.rows import exclude_by_identity
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, make_documents_df, prose
from tests.support import assert_same_rows, collect_tuples

ROWS = [
    *((n, prose(random.Random(n % 40), 12) + " " * (n % 3)) for n in range(100)),
    *((n, "a third of all rows") for n in range(100, 160)),
    (200, "Case matters"),
    (201, "case matters"),
    (202, "case\xa0matters"),
    (203, "ca se\x0bmat\x0cters"),
    (204, LONG_TEXT + "."),
    (205, "a row without an id"),
    *EDGE_CASE_ROWS,
]


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", row[1] or "")].append(row)
    for content, group in groups.items():
        canonical = min(
            group, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0])
        )
        digest = hashlib.sha256(content.encode()).hexdigest()
        yield from (
            (row[0], canonical[0], len(group), row == canonical, digest)
            for row in group
        )


@pytest.mark.parametrize(
    "key_bits", [KEY_BITS, 2], ids=["no collisions", "long chains"]
)
def test_duplicate_groups_and_canonical_rows_match_brute_force(spark, key_bits):
    result_df = find_exact_duplicates(make_documents_df(spark, ROWS), key_bits=key_bits)
    assert_same_rows(result_df.drop("identity"), brute_force_dedup(ROWS))


def test_dedup_keeps_one_row_per_group_and_preserves_schema(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_copies(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df, {row for row in collect_tuples(docs_df) if row[1]}
    )


def test_temporary_index_stores_content_only_for_candidate_duplicates(
    spark, monkeypatch
):
    rows = [(n, f"text {n % 990}") for n in range(1000)]
    original_with_entries = DedupIndex.with_entries
    stored_contents = []

    def spy_with_entries(*args):
        index = original_with_entries(*args)
        stored_contents.extend(
            content for (content,) in collect_tuples(index.rows().select("content"))
        )
        return index

    monkeypatch.setattr(DedupIndex, "with_entries", spy_with_entries)
    docs_df = spark.range(1000, numPartitions=4).selectExpr(
        "id AS doc_id", "concat('text ', id % 990) AS text"
    )
    assert_same_rows(
        find_exact_duplicates(docs_df).drop("identity"), brute_force_dedup(rows)
    )
    distinct_contents = set(filter(None, stored_contents))
    assert len(stored_contents) == 1000
    assert {b"text%d" % n for n in range(10)} <= distinct_contents and len(
        distinct_contents
    ) < 100


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).isEmpty()


def test_persisted_index_detects_duplicates_in_new_documents(spark, tmp_path):
    find_exact_duplicates(
        make_documents_df(spark, ROWS[:160]),
        tmp_path / "index",
        bucket_bytes=200,
        key_bits=5,
    )
    index = DedupIndex.open(spark, tmp_path / "index")
    assert index.directory.buckets > 8
    assert index.rows().filter("content IS NOT NULL").count() == 41
    new_rows = [
        (1, "athird of allrows"),
        (2, "a third of all Rows"),
        (3, ROWS[7][1]),
        (4, None),
    ]
    assert_same_rows(
        index.known(make_documents_df(spark, new_rows)).select("doc_id"), [(1,), (3,)]
    )


@pytest.mark.parametrize(
    "key_bits", [KEY_BITS, 7], ids=["no collisions", "long chains"]
)
def test_incremental_loads_split_buckets_and_extend_collision_chains(
    spark, tmp_path, key_bits
):
    rows = [(n, f"text {n}") for n in range(400)]
    find_exact_duplicates(
        make_documents_df(spark, rows[:60]), tmp_path, key_bits=key_bits
    )
    initial_index = DedupIndex.open(spark, tmp_path)
    incremental_df = make_documents_df(spark, [*rows[40:300], (None, None)])
    initial_index.extended(incremental_df, bucket_bytes=10).extended(incremental_df)
    (tmp_path / "000003-stopped" / "buckets").mkdir(parents=True)

    index = DedupIndex.open(spark, tmp_path)
    assert len(index.generations) == 3
    assert index.directory.buckets > initial_index.directory.buckets
    chain_positions = collect_tuples(
        index.rows().filter("content IS NOT NULL").select("key", "place")
    )
    assert len(chain_positions) == len(set(chain_positions)) == 301
    assert_same_rows(
        index.known(make_documents_df(spark, rows)).select("doc_id"), zip(range(300))
    )
    with pytest.raises(FileExistsError):
        find_exact_duplicates(incremental_df, tmp_path)


def test_edge_case_rows_are_unseen_until_added_to_empty_index(spark, tmp_path):
    empty_df = make_documents_df(spark, [])
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    find_exact_duplicates(empty_df, tmp_path)
    index = DedupIndex.open(spark, tmp_path)
    unseen_df = exclude_by_identity(docs_df, index.known(docs_df))
    assert_same_rows(unseen_df, collect_tuples(docs_df))
    index = index.extended(drop_copies(unseen_df)).extended(empty_df)
    assert exclude_by_identity(docs_df, index.known(docs_df)).isEmpty()


def test_directory_growth_preserves_existing_splits():
    initial = HashDirectory.grown(np.array([9, 9, 1, 1]), capacity=10)
    expanded = HashDirectory.grown(
        np.array([9, 0, 9, 0, 30, 30, 1, 1]), capacity=40, start=initial
    )
    assert expanded.slots.tolist() == [0, 0, 1, 1, 2, 3, 4, 4]


def test_directory_doubles_to_split_only_overflowing_buckets():
    directory = HashDirectory.grown(np.array([9, 9, 1, 1, 2, 2, 2, 2]), capacity=10)
    assert directory.slots.tolist() == [0, 1, 2, 2, 3, 3, 3, 3]
    assert directory.local_depths().tolist() == [3, 3, 2, 1]
    assert (
        HashDirectory.from_local_depths(directory.local_depths()).slots
        == directory.slots
    ).all()
    assert directory.bucket_of(np.array([0, (1 << KEY_BITS) - 1])).tolist() == [0, 3]


def test_directory_stops_growing_when_splitting_cannot_help():
    assert HashDirectory.grown(np.array([1, 1, 1, 1]), capacity=4).depth == 0
    assert HashDirectory.grown(np.array([0, 0, 0, 99]), capacity=4).slots.tolist() == [
        0,
        0,
        1,
        2,
    ]
