"""Graph algorithms over nodes that are connected by membership of the same *hub* (hyperedge).

Each input row assigns ``node`` to the hub identified by the integer columns ``hub_cols``. Hubs are
never expanded into pairwise edges, so a hub with a million members costs only a million rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.operators.joins import skew_join, union_by_name
from lapsewatch.sinks.scratch import materialize_with_count


def find_shared_hubs(memberships: DataFrame, hub_cols: Sequence[str]) -> DataFrame:
    """Return distinct memberships of multi-node hubs, with the hub's minimum node as ``first``."""
    shared_hubs = (
        memberships.groupBy(*hub_cols)
        .agg(F.min("node").alias("first"), F.max("node").alias("last"))
        .filter("first < last")
    )
    return (
        skew_join(memberships, shared_hubs, hub_cols)
        .select(*hub_cols, "node", "first")
        .distinct()
    )


def connected_components(memberships: DataFrame, hub_cols: Sequence[str]) -> DataFrame:
    """Label each ``node`` with ``component``, the minimum node of its connected component.

    The minimum node itself is omitted from the result.
    """
    star_edges = find_shared_hubs(memberships, hub_cols).filter("node > first")
    return connected_components_from_edges(
        star_edges.selectExpr("node AS high", "first AS low")
    )


def connected_components_from_edges(input_edges: DataFrame) -> DataFrame:
    """Compute :func:`connected_components` from edges between ``high`` and a smaller node ``low``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected components in
    MapReduce and beyond" (2014). These steps never add edges, and they halve long paths.
    """

    def find_min_neighbours(edges: DataFrame, key_alias: str) -> DataFrame:
        return edges.groupBy(F.col("high").alias(key_alias)).agg(
            F.min("low").alias("lowest")
        )

    edges, changed_count = materialize_with_count(input_edges.select("high", "low"))
    while changed_count:
        large_star = skew_join(
            edges, find_min_neighbours(edges, "low"), "low", "left"
        ).selectExpr(
            "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
        )
        small_star = skew_join(
            large_star, find_min_neighbours(large_star, "high"), "high"
        ).selectExpr(
            "IF(low = lowest, high, low) AS high",
            "lowest AS low",
            "moved OR low > lowest AS moved",
        )
        edges, changed_count = materialize_with_count(
            small_star.groupBy("high", "low").agg(F.bool_or("moved").alias("moved")),
            F.col("moved"),
        )
    return edges.selectExpr("high AS node", "low AS component")


def find_nearest_sources(
    memberships: DataFrame, hub_cols: Sequence[str], sources: DataFrame
) -> DataFrame:
    """Return the nearest ``source`` and its ``hops`` for each reachable non-source ``node``.

    ``sources`` must be distinct. Ties go to the smallest source. Each node tracks its shortest
    *route* so far. Every iteration propagates newly improved routes through their hubs and along
    *jumps*: shortcuts through unbranched chains that double in length each iteration (pointer
    jumping). The number of iterations is therefore logarithmic in the length of a chain. A node is
    dropped from the working set once its route is final.
    """
    source_routes = sources.selectExpr(
        "node", "struct(0 AS hops, node AS source) AS route"
    )
    initial_state = skew_join(
        find_shared_hubs(memberships, hub_cols), source_routes, "node", "left"
    )
    state, improved_count = materialize_with_count(
        initial_state.select(
            *hub_cols, "node", "route", F.isnotnull("route").alias("fresh")
        ),
        F.col("fresh"),
    )
    jumps, extendable_count = materialize_with_count(
        _find_chain_edges(state, hub_cols), F.isnotnull("onward")
    )

    frontiers: list[DataFrame] = []
    while improved_count:
        # A route is final once its hop count is at most the number of completed iterations.
        unsettled = state.filter(f"route IS NULL OR route.hops > {len(frontiers)}")
        hub_routes = (
            state.filter("fresh").groupBy(*hub_cols).agg(F.min("route").alias("route"))
        )
        candidates = skew_join(
            unsettled.drop("route"), hub_routes.withColumn("length", F.lit(1)), hub_cols
        )
        if frontiers:
            endpoint_routes = _select_shortest_routes(frontiers).withColumnRenamed(
                "node", "far"
            )
            candidates = union_by_name(
                [candidates, skew_join(jumps, endpoint_routes, "far")]
            )
        best_candidate = F.expr(
            "min(struct(route.hops + length AS hops, route.source)) AS offer"
        )
        with_candidates = skew_join(
            unsettled, candidates.groupBy("node").agg(best_candidate), "node", "left"
        )
        best_route = F.least("route", "offer")
        is_improved = ~best_route.eqNullSafe(F.col("route"))
        updated = with_candidates.select(
            *hub_cols, "node", best_route.alias("route"), is_improved.alias("fresh")
        )
        state, improved_count = materialize_with_count(updated, F.col("fresh"))
        frontiers.append(state.filter("fresh"))
        if improved_count and extendable_count:
            jumps, extendable_count = materialize_with_count(
                _double_jumps(jumps), F.isnotnull("onward")
            )
    return _select_shortest_routes(frontiers or [state.filter("fresh")]).select(
        "node", "route.*"
    )


def _select_shortest_routes(frontiers: Sequence[DataFrame]) -> DataFrame:
    return union_by_name(frontiers).groupBy("node").agg(F.min("route").alias("route"))


def _find_chain_edges(memberships: DataFrame, hub_cols: Sequence[str]) -> DataFrame:
    """Return the jumps of ``length`` 1 that start or end at an interior node of a chain.

    An interior node is a non-source node with exactly two neighbours, each connected through
    two-member hubs. A jump leaves ``node`` via its neighbour ``step`` and ends at ``far``. If
    ``far`` is an interior node, the jump can be extended via the neighbour ``onward``.
    """
    endpoint_xor = F.expr("IF(count(*) = 2, min(node) ^ max(node), NULL) AS both")
    hub_endpoints = memberships.groupBy(*hub_cols).agg(endpoint_xor)
    edges = skew_join(memberships.filter("route IS NULL"), hub_endpoints, hub_cols)
    edges = edges.selectExpr("node", "node ^ both AS step").distinct()
    interior_nodes = (
        edges.groupBy("node")
        .agg(F.expr("IF(count(*) = 2, min(step), NULL) AS a"), F.max("step").alias("b"))
        .filter("a < b")
    )
    incident_edges = interior_nodes.selectExpr(
        "stack(4, a, node, b, b, node, a, node, a, NULL, node, b, NULL) AS (node, step, onward)"
    )
    return incident_edges.groupBy("node", "step").agg(
        F.col("step").alias("far"),
        F.lit(1).alias("length"),
        F.max("onward").alias("onward"),
    )


def _double_jumps(jumps: DataFrame) -> DataFrame:
    """Extend each jump with its successor, capping the length to avoid overflow in cycles."""
    successors = jumps.selectExpr(
        "node AS far", "step AS onward", "struct(far, length, onward) AS rest"
    )
    extended = skew_join(jumps, successors, ["far", "onward"]).selectExpr(
        "node",
        "step",
        "rest.far",
        "length + rest.length AS length",
        f"IF(length < {1 << 28}, rest.onward, NULL) AS onward",
    )
    return extended.unionByName(jumps.filter("onward IS NULL"))
