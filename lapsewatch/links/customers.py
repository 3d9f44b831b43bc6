"""Link related customers by shared documents, shared devices or near-duplicate names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.text import normalize_name
from lapsewatch.operators.edits import find_one_edit_pairs
from lapsewatch.operators.graph import connected_components, find_nearest_sources
from lapsewatch.operators.joins import skew_join, union_by_name
from lapsewatch.plans.recipients import build_recipient_lists
from lapsewatch.plans.register import filter_known_customers
from lapsewatch.settings import DEFAULT_SETTINGS, Settings
from lapsewatch.sinks.scratch import materialized
from lapsewatch.sources.tables import TableSource, Tables

# Document and device IDs can collide, so the key includes the entity type.
_SHARED_ENTITY_KEY = ("is_device", "thing_id")


def _get_customer_memberships(tables: Tables) -> DataFrame:
    """Map each customer (``node``) to the documents it is a party to and the devices it owns."""
    parties_df = tables["doc_parties"].selectExpr(
        "0 AS is_device", "doc_id AS thing_id", "customer_id"
    )
    owners_df = tables["device_owners"].selectExpr(
        "1 AS is_device", "device_id AS thing_id", "customer_id"
    )
    memberships_df = filter_known_customers(
        union_by_name([parties_df, owners_df]).distinct(), tables
    )
    return memberships_df.withColumnRenamed("customer_id", "node")


def _get_customer_nodes(tables: Tables) -> DataFrame:
    return tables["customers"].selectExpr("customer_id AS node").distinct()


def linked_customer_clusters(spark: SparkSession, source: TableSource) -> DataFrame:
    """Cluster customers that share documents or devices, directly or transitively.

    Each cluster is identified by its lowest ``customer_id``. The operator's own companies are party
    to most contracts, but they are not customers and so create no links.
    """
    tables = Tables.open(spark, source)
    components_df = connected_components(
        _get_customer_memberships(tables), _SHARED_ENTITY_KEY
    )
    sizes_df = components_df.groupBy("component").agg(F.count("*").alias("followers"))
    clustered_df = (
        _get_customer_nodes(tables)
        .join(components_df, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    return skew_join(clustered_df, sizes_df, "component", "left").selectExpr(
        "node AS customer_id",
        "component AS cluster_id",
        "1 + coalesce(followers, 0) AS cluster_size",
    )


def nearest_routed_customer(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """For each customer without a staff address, find the nearest linked customer that has one.

    ``hops`` is the number of shared documents and devices on the path. Both ``hops`` and the
    suggested ``group_emails`` are null if no such customer is reachable.
    """
    tables = Tables.open(spark, source)
    routed_df = materialized(
        build_recipient_lists(tables, settings.codes)
        .selectExpr("customer_id AS node", "group_emails")
        .filter("group_emails IS NOT NULL")
    )
    nearest_df = find_nearest_sources(
        _get_customer_memberships(tables), _SHARED_ENTITY_KEY, routed_df
    )
    suggestions_df = skew_join(
        nearest_df, routed_df.withColumnRenamed("node", "source"), "source"
    )
    return (
        _get_customer_nodes(tables)
        .join(routed_df, "node", "left_anti")
        .join(suggestions_df, "node", "left")
        .selectExpr(
            "node AS customer_id", "hops", "source AS via_customer_id", "group_emails"
        )
    )


def misspelled_legal_names(spark: SparkSession, source: TableSource) -> DataFrame:
    """Find all pairs of normalized legal names with an edit distance of one.

    Such a typo splits one company's expiries across two entities.
    """
    names_df = materialized(
        Tables.open(spark, source)["customers"]
        .select("customer_id", normalize_name("legal_name").alias("name_key"))
        .distinct()
        .groupBy("name_key")
        .agg(F.min("customer_id").alias("name_id"), F.count("*").alias("accounts"))
    ).filter("name_key IS NOT NULL")
    return find_one_edit_pairs(names_df, "name_id", "name_key").selectExpr(
        "first.name_key AS first_key",
        "second.name_key AS second_key",
        "first.accounts AS first_accounts",
        "second.accounts AS second_accounts",
    )
