"""Segment customers by their mix of expiring items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.operators.copies import count_distinct_rows
from lapsewatch.operators.joins import skew_join
from lapsewatch.operators.kmeans import (
    exact_weighted_sum,
    fit_k_means,
    nearest_centroid,
)
from lapsewatch.operators.scans import SlicedWindowScan
from lapsewatch.plans.register import (
    ITEM_KINDS,
    counts_by_kind,
    filter_known_customers,
    get_candidate_items,
)
from lapsewatch.settings import DEFAULT_SETTINGS, Settings
from lapsewatch.sinks.scratch import materialized, materialize_with_count
from lapsewatch.sources.tables import TableSource, Tables

_COUNT_COLUMNS = [f"{kind}_count" for kind in ITEM_KINDS]


def customer_expiry_segments(
    spark: SparkSession,
    source: TableSource,
    settings: Settings = DEFAULT_SETTINGS,
    segments: int = 5,
) -> DataFrame:
    """Cluster customers into segments with k-means, to distribute the renewal workload.

    A customer's feature vector holds ``ln(1 + items)`` for each kind of item, and ``distance`` is
    its Euclidean distance from the segment centroid. Customers with identical counts are clustered
    as one weighted point, so the cost of an iteration does not grow with the number of customers.
    The result is deterministic regardless of how the input is partitioned.
    """
    tables = Tables.open(spark, source)
    item_counts_df = (
        get_candidate_items(tables, settings)
        .groupBy("customer_id")
        .agg(*counts_by_kind())
    )
    customers_df = materialized(filter_known_customers(item_counts_df, tables))
    profiles_df, profile_count = materialize_with_count(
        count_distinct_rows(customers_df.select(*_COUNT_COLUMNS), "weight")
    )
    if profile_count <= segments:
        profiles_df = SlicedWindowScan([]).numbered(
            profiles_df, _COUNT_COLUMNS, "segment"
        )
    else:
        points_df = profiles_df.withColumn(
            "point", F.array(*map(F.log1p, _COUNT_COLUMNS))
        )
        profiles_df = points_df.withColumn(
            "segment", nearest_centroid(fit_k_means(points_df, segments))["cluster"] + 1
        )

    mean_exprs = (
        exact_weighted_sum(F.log1p(name)).cast("double") / F.sum("weight")
        for name in _COUNT_COLUMNS
    )
    centroids_df = profiles_df.groupBy("segment").agg(
        F.array(*mean_exprs).alias("centre")
    )
    squared_distance_sql = " + ".join(
        f"pow(log1p({name}) - centre[{i}], 2)" for i, name in enumerate(_COUNT_COLUMNS)
    )
    assignments_df = profiles_df.join(centroids_df, "segment").selectExpr(
        *_COUNT_COLUMNS,
        "int(segment) AS segment",
        f"round(sqrt({squared_distance_sql}), 10) AS distance",
    )
    return skew_join(customers_df, assignments_df, _COUNT_COLUMNS).selectExpr(
        "customer_id",
        f"{' + '.join(_COUNT_COLUMNS)} AS item_count",
        "segment",
        "distance",
    )
