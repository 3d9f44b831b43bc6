"""Parent-child hierarchy traversal to any depth, handling missing parents and cycles.

Each iteration doubles the length of every unfinished path (pointer jumping; Wyllie, 1979), so a
depth of a thousand takes ten iterations, and the cost of each is bounded by the unfinished paths.

Input rows have ``node``, ``parent`` and any other columns; rows with the same ``node`` must be
exact duplicates. A *path* is an input row with these columns added:

- ``top``, the highest node reached, and ``steps``, the number of edges to it;
- ``next``, the parent of ``top``, and ``open``, whether that parent exists;
- ``lowest_<name>`` for each column named in ``lowest``: a struct of the minimum non-null ``value``
  on the path, with the ``steps`` to the nearest ``node`` that has it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.operators.joins import semi_join, skew_join, union_by_name
from lapsewatch.sinks.scratch import materialized, materialize_with_count


def traverse_to_roots(nodes: DataFrame) -> DataFrame:
    """Return the path from every node to its highest reachable ancestor.

    A path that reached a root has a null ``next``, and one that is still ``open`` starts on or
    below a cycle. Any other path stopped at a missing parent.
    """
    finished_paths, cyclic_paths, _ = _traverse_ancestors(nodes, lowest=())
    return finished_paths.union(cyclic_paths)


def summarize_ancestors(nodes: DataFrame, lowest: Sequence[str] = ()) -> DataFrame:
    """Return each node with its distinct ancestor count, ``steps``, and its ``lowest_`` structs.

    A path that enters a cycle visits each node of the cycle exactly once.
    """
    paths, cyclic_paths, cyclic_count = _traverse_ancestors(nodes, [*lowest, "parent"])
    if cyclic_count:
        cycle_members = _resolve_cycles(cyclic_paths, lowest)
        # With the cycles removed, a descendant's path stops at a missing parent: its entry point.
        descendants = cyclic_paths.select(*nodes.columns).join(
            cycle_members.select("node"), "node", "left_anti"
        )
        entry_paths, _, _ = _traverse_ancestors(descendants, lowest)
        paths = union_by_name(
            [paths, cycle_members, _extend_paths(entry_paths, cycle_members, lowest)]
        )
    return paths.select(*nodes.columns, "steps", *(f"lowest_{name}" for name in lowest))


def _traverse_ancestors(
    nodes: DataFrame, lowest: Sequence[str]
) -> tuple[DataFrame, DataFrame, int]:
    """Return the finished paths, the cyclic paths, and the number of cyclic paths."""
    parents = nodes.selectExpr("node AS parent", "true AS open").distinct()
    children = skew_join(
        nodes.filter("parent IS NOT NULL").distinct(), parents, "parent", "left"
    )
    initial_paths = union_by_name(
        [children, nodes.filter("parent IS NULL").distinct()]
    ).selectExpr(
        *nodes.columns,
        "node AS top",
        "0L AS steps",
        "parent AS next",
        "open IS NOT NULL AS open",
        *(
            f"{_min_candidate_sql(name, '0L', 'node')} AS lowest_{name}"
            for name in lowest
        ),
    )
    paths, open_count = materialize_with_count(initial_paths, F.col("open"))
    finished_paths = paths.filter("NOT open")
    extensions = paths
    prev_open_count = None
    # Depths are contiguous, so if an iteration finishes no path, all remaining paths are cyclic.
    while open_count not in (0, prev_open_count):
        prev_open_count = open_count
        extended = _extend_paths(paths.filter("open"), extensions, lowest)
        extended, open_count = materialize_with_count(extended, F.col("open"))
        paths = extended.drop("last_leg")
        finished_paths = finished_paths.union(paths.filter("NOT open"))
        # The next iteration can only reach nodes that some path reached in this one.
        extensions = paths.union(
            extended.filter("NOT open").select("last_leg.*").distinct()
        )
    return finished_paths, paths.filter("open"), open_count


def _min_candidate_sql(value: str, steps: str, node: str) -> str:
    return f"IF({value} IS NULL, NULL, struct({value} AS value, {steps} AS steps, {node} AS node))"


def _extend_paths(
    paths: DataFrame, extensions: DataFrame, lowest: Sequence[str]
) -> DataFrame:
    """Extend each path with the path in ``extensions`` that starts at its ``next`` node.

    An extension that finishes the path is also returned as the struct ``last_leg``.
    """
    updates = {name: f"up.{name}" for name in ("top", "next", "open")}
    updates["steps"] = "steps + 1 + up.steps"
    for min_col in (f"lowest_{name}" for name in lowest):
        ancestor_min = _min_candidate_sql(
            f"up.{min_col}.value",
            f"steps + 1 + up.{min_col}.steps",
            f"up.{min_col}.node",
        )
        updates[min_col] = f"least({min_col}, {ancestor_min})"
    joined = skew_join(
        paths, extensions.selectExpr("node AS next", "struct(*) AS up"), "next"
    )
    return joined.selectExpr(
        *(f"{updates.get(name, name)} AS {name}" for name in paths.columns),
        "IF(up.open, NULL, up) AS last_leg",
    )


def _resolve_cycles(cyclic_paths: DataFrame, lowest: Sequence[str]) -> DataFrame:
    """Return the paths that start on a cycle, truncated before they revisit their start node.

    Only the minimum node of a cycle is the minimum parent on its own path, and the distance at
    which it recurs gives the cycle length. Every node on a cycle is the ``next`` of some path. Once
    the cycle lengths sum to the number of distinct ``next`` nodes, all of those are on a cycle.
    """
    while True:
        cycles = cyclic_paths.filter("lowest_parent.value = node").selectExpr(
            "node AS loop", "lowest_parent.steps + 1 AS size"
        )
        reached_nodes = cyclic_paths.select("next").distinct().selectExpr("-1 AS size")
        if union_by_name([cycles, reached_nodes]).agg(F.sum("size")).first()[0] == 0:
            break
        cyclic_paths = materialized(
            _extend_paths(cyclic_paths, cyclic_paths, [*lowest, "parent"]).drop(
                "last_leg"
            )
        )

    cycle_members = semi_join(
        cyclic_paths, cyclic_paths.selectExpr("next AS node"), "node"
    )
    cycle_members = skew_join(
        cycle_members.withColumn("loop", F.col("lowest_parent.value")), cycles, "loop"
    )
    return materialized(cycle_members.withColumn("steps", F.col("size") - 1))
