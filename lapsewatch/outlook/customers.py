"""Upcoming expiries per customer and per legal entity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.text import normalize_name
from lapsewatch.operators.joins import skew_join
from lapsewatch.plans.register import ITEM_KINDS, counts_by_kind, get_candidate_items
from lapsewatch.settings import DEFAULT_SETTINGS, Settings
from lapsewatch.sources.tables import TableSource, Tables


def customer_next_expiry(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each customer's next item to expire and the number of unexpired items per kind."""
    tables = Tables.open(spark, source)
    upcoming_expiries = (
        get_candidate_items(tables, settings)
        .groupBy("customer_id")
        .agg(
            F.min(F.struct("end_ts", "kind", "item_id")).alias("next"),
            *counts_by_kind(),
        )
    )
    customers = tables["customers"].select("customer_id").distinct()
    return customers.join(upcoming_expiries, "customer_id", "left").selectExpr(
        "customer_id",
        "next.end_ts AS next_end_ts",
        "next.kind AS next_kind",
        "next.item_id AS next_item_id",
        *(f"coalesce({kind}_count, 0) AS {kind}_count" for kind in ITEM_KINDS),
    )


def legal_entity_expiries(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize upcoming expiries per legal entity, grouping accounts by normalized name.

    Names are compared on letters and digits only. An item shared by several accounts of an entity
    is counted once. ``legal_name`` is taken from the account with the lowest ``customer_id``.
    """
    tables = Tables.open(spark, source)
    accounts = (
        tables["customers"]
        .select(
            "customer_id", "legal_name", normalize_name("legal_name").alias("name_key")
        )
        .filter("name_key IS NOT NULL")
        .distinct()
    )
    legal_entities = accounts.groupBy("name_key").agg(
        F.min_by("legal_name", "customer_id").alias("legal_name"),
        F.count("*").alias("account_count"),
    )
    upcoming_expiries = (
        skew_join(get_candidate_items(tables, settings), accounts, "customer_id")
        .select("name_key", "kind", "item_id", "end_ts")
        .distinct()
        .groupBy("name_key")
        .agg(F.count("*").alias("item_count"), F.min("end_ts").alias("first_end_ts"))
    )
    return legal_entities.join(upcoming_expiries, "name_key")
