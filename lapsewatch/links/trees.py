"""Traverse full document and subscription hierarchies. The reports only look one level deep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.dates import add_one_second
from lapsewatch.operators.copies import count_rows_by_id
from lapsewatch.operators.hierarchy import summarize_ancestors, traverse_to_roots
from lapsewatch.operators.joins import skew_join
from lapsewatch.plans.watched import get_active_documents, within_days
from lapsewatch.settings import DEFAULT_SETTINGS, Settings
from lapsewatch.sinks.scratch import materialized
from lapsewatch.sources.tables import TableSource, Tables


def document_roots(spark: SparkSession, source: TableSource) -> DataFrame:
    """Trace every document to its root contract.

    The ``status`` is ``rooted``, ``orphan`` if an ancestor is missing, or ``loop`` if the path has
    a cycle. Only rooted documents have a ``root_id`` and a ``depth``.
    """
    documents_df = Tables.open(spark, source)["billing_docs"]
    return traverse_to_roots(
        documents_df.selectExpr("doc_id AS node", "parent_doc_id AS parent")
    ).selectExpr(
        "node AS doc_id",
        "CASE WHEN next IS NULL THEN 'rooted' WHEN open THEN 'loop' ELSE 'orphan' END AS status",
        "IF(next IS NULL, top, NULL) AS root_id",
        "int(IF(next IS NULL, steps, NULL)) AS depth",
    )


def expiring_contract_trees(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize the active descendant documents of each contract ending in the look-ahead window.

    An inactive document is excluded along with its entire subtree. ``outliving_count`` is the
    number of documents that remain in effect after the contract ends.
    """
    documents_df = get_active_documents(Tables.open(spark, source), settings.codes)
    nodes_df = documents_df.filter(
        F.isnotnull("parent_doc_id") | within_days(settings)("end_ts")
    )
    nodes_df = nodes_df.selectExpr(
        "doc_id AS node", "parent_doc_id AS parent", "end_ts"
    )
    contracts_df = nodes_df.filter("parent IS NULL").selectExpr(
        "node AS top", "end_ts AS contract_end"
    )

    ends_after_contract = F.isnull("end_ts") | (
        F.col("end_ts") > add_one_second("contract_end")
    )
    return (
        skew_join(
            traverse_to_roots(nodes_df).filter("next IS NULL"),
            contracts_df.distinct(),
            "top",
        )
        .groupBy(F.col("top").alias("contract_id"), "contract_end")
        .agg(
            F.expr("count_if(steps > 0) AS document_count"),
            F.expr("int(max(steps)) AS max_depth"),
            F.count_if(ends_after_contract).alias("outliving_count"),
        )
        .withColumnRenamed("contract_end", "end_ts")
    )


def subscription_effective_ends(spark: SparkSession, source: TableSource) -> DataFrame:
    """Compute each add-on's effective end: the earliest end among itself and its ancestors.

    ``ended_by_id`` is the subscription with that end. Ties are resolved in favor of the nearest.
    """
    nodes_df = Tables.open(spark, source)["subscriptions"].selectExpr(
        "subscription_id AS node", "parent_subscription_id AS parent", "end_ts"
    )
    # Most subscriptions have no add-ons and can be excluded from the traversal.
    add_ons_df = nodes_df.filter("parent IS NOT NULL")
    linked_ids_df = add_ons_df.selectExpr("explode(array(node, parent)) AS node")
    nodes_df = materialized(
        count_rows_by_id(nodes_df, "node", "copies", linked_ids_df).drop("copies")
    )
    return (
        summarize_ancestors(nodes_df, lowest=["end_ts"])
        .filter("parent IS NOT NULL")
        .selectExpr(
            "node AS subscription_id",
            "int(steps) AS ancestor_count",
            "end_ts",
            "lowest_end_ts.value AS effective_end_ts",
            "lowest_end_ts.node AS ended_by_id",
        )
    )
