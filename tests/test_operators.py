"""Compare the generic operators with brute-force Python reference implementations."""

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from lapsewatch.operators.copies import replicate_rows
from lapsewatch.operators.edits import find_one_edit_pairs
from lapsewatch.operators.graph import connected_components, find_nearest_sources
from lapsewatch.operators.heavy import detect_skewed_groups
from lapsewatch.operators.hierarchy import summarize_ancestors, traverse_to_roots
from lapsewatch.operators.intervals import find_overlapping_intervals
from lapsewatch.operators.joins import build_bloom_filter, skew_join
from lapsewatch.operators.scans import (
    WindowScan,
    SlicedWindowScan,
    first_after,
    last_before,
    max_before,
    scan_groups,
    sum_before,
)
from lapsewatch.session import overridden
from lapsewatch.sinks.scratch import get_checkpoint_folder
from tests.support import (
    assert_same_rows,
    parse_ts,
    get_final_plan,
    make_df,
    collect_tuples,
)


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark):
    facts_df = spark.range(60_000, numPartitions=12).selectExpr(
        "IF(id % 3 = 0, 0, id % 1000) AS key", "xxhash64(id) AS payload"
    )
    counts_df = spark.range(2000).groupBy(F.expr("id % 1000 AS key")).count()
    names_df = spark.range(1000).selectExpr("id AS key", "string(id) AS name")
    low_threshold_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }

    def count_skew_joins(join_fn):
        joined_df = join_fn(join_fn(facts_df, counts_df, "key"), names_df, "key")
        return get_final_plan(
            joined_df.groupBy("key", "name", "count").max("payload")
        ).count("skew=true")

    with overridden(spark, low_threshold_conf):
        assert count_skew_joins(skew_join) == 2
        assert count_skew_joins(lambda left, right, key: left.join(right, key)) == 0


def test_skew_join_handles_extreme_and_null_keys_without_collisions(spark):
    ids_df = make_df(
        spark, [(-(2**63),), (-1,), (0,), (2**63 - 1,), (None,)], "id long"
    )
    joined_df = skew_join(ids_df, ids_df.selectExpr("id", "id AS same"), "id", "left")
    assert_same_rows(joined_df, [(value, value) for (value,) in collect_tuples(ids_df)])


def test_replicate_rows_distributes_copies_across_partitions(spark):
    replicated_df = replicate_rows(
        make_df(spark, [("a", 5000), ("b", 1), ("c", 0)], "name string, copies long"),
        70,
    )
    assert_same_rows(replicated_df, [("b", 0), *(("a", n) for n in range(5000))])
    if spark.sparkContext.defaultParallelism > 3:
        assert (
            max(
                Counter(
                    collect_tuples(replicated_df.select(F.spark_partition_id()))
                ).values()
            )
            < 2500
        )


def test_detects_only_skewed_groups(spark, sliced):
    uniform_df = spark.range(9000).selectExpr("id AS key")
    assert detect_skewed_groups(uniform_df, ["key"]) is None
    skewed_df = uniform_df.selectExpr("IF(key % 3 = 0, NULL, key) AS key")
    flagged_df = skewed_df.filter(detect_skewed_groups(skewed_df, ["key"]))
    assert flagged_df.filter("key IS NULL").count() == 3000
    assert flagged_df.count() < 3300


@pytest.mark.parametrize("kind", [WindowScan, SlicedWindowScan])
def test_running_aggregates(spark, sliced, kind):
    rng = random.Random(1)
    # Non-null values are sparse enough that some slices contain only nulls.
    rows = [
        (
            rng.choice(["big"] * 8 + [None, None, "small"]),
            n,
            rng.choice([n % 17, *[None] * 25]),
        )
        for n in range(400)
    ]
    expected = []
    for key, position, value in rows:
        earlier = [v for k, p, v in rows if k == key and p < position and v is not None]
        later = [v for k, p, v in rows if k == key and p > position and v is not None]
        nearest = (earlier or [None])[-1], (later or [None])[0]
        expected.append(
            (key, position, value, sum(earlier), max(earlier, default=None), *nearest)
        )

    result_df = kind(["key"]).along(
        make_df(spark, rows, "key string, place long, value long"),
        ["place"],
        total=sum_before("value"),
        greatest=max_before("value"),
        previous=last_before("value"),
        following=first_after("value"),
    )
    assert_same_rows(result_df, expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = spark.range(-10_000, 10_000).filter(
        build_bloom_filter(spark.range(-500, 500), "id")
    )
    assert filtered_df.filter("id BETWEEN -500 AND 499").count() == 1000
    assert filtered_df.count() < 2000


def test_global_row_numbering_avoids_single_partition(spark, sliced):
    numbered_df = SlicedWindowScan([]).numbered(
        spark.range(999).selectExpr("id div 3 AS v"), ["v"], "n"
    )
    assert_same_rows(numbered_df, [(n // 3, n + 1) for n in range(999)])
    assert "SinglePartition" not in get_final_plan(numbered_df)


def test_scan_partition_size_stays_bounded_as_input_grows(spark, monkeypatch):
    monkeypatch.setattr("lapsewatch.operators.scans.ROWS_PER_TASK", 500, raising=False)

    def number_with_partition_id(df, scan):
        return scan.numbered(df, ["id"], "n").select(F.spark_partition_id(), "n")

    for row_count in (5000, 20_000):
        input_df = spark.range(row_count).selectExpr("id", "id div 4 AS key")
        partition_ids, row_numbers = zip(
            *collect_tuples(scan_groups(input_df, ["key"], number_with_partition_id))
        )
        assert Counter(row_numbers) == dict.fromkeys((1, 2, 3, 4), row_count // 4)
        assert max(Counter(partition_ids).values()) < 750


def test_finds_overlapping_intervals_in_one_large_group(spark, sliced):
    rng = random.Random(2)
    start = parse_ts("2024-01-01")
    far_future = parse_ts("9999-01-01")
    begins = [start + timedelta(days=rng.randrange(150)) for _ in range(200)]
    rows = [
        (
            0,
            n,
            begin,
            None if n % 50 == 0 else begin + timedelta(days=rng.randint(1, 4)),
        )
        for n, begin in enumerate(begins)
    ]
    expected = []
    for (_, a, a_begin, a_end), (_, b, b_begin, b_end) in combinations(rows, 2):
        overlap_begin = max(a_begin, b_begin)
        overlap_end = min(a_end or far_future, b_end or far_future)
        if overlap_begin < overlap_end:
            expected.append(
                (
                    0,
                    a,
                    b,
                    overlap_begin,
                    None if overlap_end == far_future else overlap_end,
                )
            )
    intervals_df = make_df(
        spark, rows * 2, "key int, id long, a timestamp_ntz, z timestamp_ntz"
    )
    assert_same_rows(
        find_overlapping_intervals(intervals_df, ["key"], "id", "a", "z"), expected
    )


@pytest.fixture(scope="module")
def parents():
    """Return a node-to-parent mapping.

    Includes a deep chain, a deep orphan chain, a long cycle with a long tail, a self-loop
    and a random graph.
    """
    rng = random.Random(3)
    return {
        **{n: n - 1 if n else None for n in range(40)},
        **{n: n - 1 for n in range(100, 120)},
        **{200 + n: 200 + (n + 7) % 150 for n in range(150)},
        **{n: n + 1 if n < 469 else 260 for n in range(400, 470)},
        500: 500,
        **{n: rng.choice([None, *range(600, 705)]) for n in range(600, 700)},
    }


def walk_ancestors(node, parents):
    """Return the path of distinct nodes from ``node`` upward and the parent where traversal stops."""
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    return path, node


def test_traversal_distinguishes_roots_orphans_and_cycles(spark, parents):
    expected = []
    for node in parents:
        path, stop_node = walk_ancestors(node, parents)
        expected.append(
            (
                node,
                (
                    None
                    if stop_node in parents
                    else f"{path[-1]} {len(path) - 1} {stop_node}"
                ),
            )
        )
    result_df = traverse_to_roots(
        make_df(spark, [*parents.items()] * 2, "node long, parent long")
    )
    outcome_expr = (
        "IF(open, NULL, concat_ws(' ', top, steps, coalesce(string(next), 'None')))"
    )
    assert_same_rows(result_df.selectExpr("node", outcome_expr), expected)


def test_summarize_ancestors_visits_each_cycle_node_once(spark, parents):
    rng = random.Random(4)
    weights = {node: rng.choice([None, None, *range(6)]) for node in parents}
    expected = []
    for node in parents:
        path, _ = walk_ancestors(node, parents)
        min_weight_node = min(
            (n for n in path if weights[n] is not None), key=weights.get, default=None
        )
        expected.append(
            (node, len(path) - 1, weights.get(min_weight_node), min_weight_node)
        )
    rows = [(node, parent, weights[node]) for node, parent in parents.items()]
    result_df = summarize_ancestors(
        make_df(spark, rows, "node long, parent long, weight int"), ["weight"]
    )
    result_df = result_df.selectExpr(
        "node", "steps", "lowest_weight.value", "lowest_weight.node AS at"
    )
    assert_same_rows(result_df, expected)


@pytest.fixture(scope="module")
def hubs():
    """Return hyperedges for a path with shuffled IDs, one large hub and a sparse random graph."""
    rng = random.Random(5)
    path = rng.sample(range(120), 120)
    random_hubs = [rng.sample(range(300, 400), rng.randint(1, 3)) for _ in range(70)]
    return [*zip(path, path[1:]), range(200, 260), *random_hubs]


def shortest_distances(start, hubs):
    distances, frontier, hops = {}, {start}, 0
    while frontier:
        distances.update(dict.fromkeys(frontier, hops))
        frontier = {
            n for hub in hubs if frontier.intersection(hub) for n in hub
        } - distances.keys()
        hops += 1
    return distances


def make_memberships_df(spark, hubs):
    rows = [(hub_id, node) for hub_id, hub in enumerate(hubs) for node in hub]
    return make_df(spark, rows * 2, "hub int, node long")


def test_connected_components(spark, hubs):
    component_ids = {
        node: min(shortest_distances(node, hubs)) for node in set().union(*hubs)
    }
    expected = [
        (node, component_id)
        for node, component_id in component_ids.items()
        if component_id != node
    ]
    assert_same_rows(
        connected_components(make_memberships_df(spark, hubs), ["hub"]), expected
    )


@pytest.mark.parametrize("spacing", [10, 70])
def test_nearest_sources_break_ties_by_lowest_id(spark, hubs, spacing):
    sources = [hub[0] for hub in hubs[:119:spacing]] + [230, 240, 310, 320, 330, 999]
    candidates_by_node = {}
    for source in sources:
        for node, hops in shortest_distances(source, hubs).items():
            candidates_by_node.setdefault(node, []).append((hops, source))
    expected = [
        (node, *min(candidates))
        for node, candidates in candidates_by_node.items()
        if node not in sources
    ]
    sources_df = make_df(spark, [(node,) for node in sources], "node long")
    assert_same_rows(
        find_nearest_sources(make_memberships_df(spark, hubs), ["hub"], sources_df),
        expected,
    )


def test_nearest_sources_converge_in_few_iterations_on_long_chain(spark):
    # The chain has parallel edges and a branch, and ends in a cycle. A second cycle is unreachable.
    chain = [(n, n + 1) for n in range(200)] + [(n, n + 1) for n in range(0, 200, 7)]
    hubs = [*chain, (100, 300), (200, 190), (400, 401), (401, 402), (402, 400)]
    expected = [
        (node, hops, 0) for node, hops in shortest_distances(0, hubs).items() if node
    ]
    checkpoints_before = len(get_checkpoint_folder(spark).names())
    result_df = find_nearest_sources(
        make_memberships_df(spark, hubs), ["hub"], make_df(spark, [(0,)], "node long")
    )
    assert_same_rows(result_df, expected)
    assert len(get_checkpoint_folder(spark).names()) - checkpoints_before < 30


def test_finds_pairs_with_edit_distance_one(spark):
    def is_one_edit_apart(a, b):
        shorter, longer = sorted((a, b), key=len)
        if len(shorter) == len(longer):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(longer[:n] + longer[n + 1 :] == shorter for n in range(len(longer)))

    texts = [
        "".join(letters)
        for size in range(1, 5)
        for letters in product("aя𐐷", repeat=size)
    ]
    texts += ["b" * 700, "b" * 701, "b" * 699 + "c", "c" + "b" * 698 + "c"]
    pairs_df = find_one_edit_pairs(
        make_df(spark, [*enumerate(texts)], "no long, word string"), "no", "word"
    )
    expected = [
        pair for pair in combinations(sorted(texts), 2) if is_one_edit_apart(*pair)
    ]
    assert_same_rows(
        pairs_df.selectExpr("first.word AS a", "second.word AS b"), expected
    )
