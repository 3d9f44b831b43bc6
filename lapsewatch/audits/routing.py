"""Checks for notices that have no recipient or are routed only through a loose name match."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.text import extends_prefix
from lapsewatch.operators.joins import skew_join
from lapsewatch.plans.recipients import staff_groups, get_staff_memberships
from lapsewatch.plans.register import due_on_or_before_day, get_candidate_items
from lapsewatch.settings import DEFAULT_SETTINGS, Settings
from lapsewatch.sources.tables import TableSource, Tables

# Uppercase Latin letters and their Cyrillic homoglyphs.
LATIN_TWINS = "AOKMYP"
CYRILLIC_TWINS = "АОКМУР"


def unrouted_customers(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find customers with items due on or before the due day but no staff address to notify.

    ``reason`` is ``no_group``, ``no_staff_group`` or ``no_address`` (none of the customer's staff
    groups has an address).
    """
    tables = Tables.open(spark, source)
    route_counts_df = (
        skew_join(
            tables["group_members"],
            staff_groups(tables, settings.codes),
            "group_id",
            "left",
        )
        .groupBy("customer_id")
        .agg(
            F.count("group_name").alias("staff"),
            F.count("group_code").alias("addresses"),
        )
    )
    reason_expr = """CASE
        WHEN staff IS NULL THEN 'no_group'
        WHEN staff = 0 THEN 'no_staff_group'
        ELSE 'no_address' END AS reason"""
    unrouted_df = (
        tables["customers"]
        .select("customer_id", "legal_name")
        .distinct()
        .join(route_counts_df, "customer_id", "left")
        .filter("coalesce(addresses, 0) = 0")
        .selectExpr("customer_id", "legal_name", reason_expr)
    )
    due_counts_df = (
        get_candidate_items(tables, settings, due_on_or_before_day(settings))
        .groupBy("customer_id")
        .agg(F.count("*").alias("item_count"), F.min("end_ts").alias("first_end_ts"))
    )
    return unrouted_df.join(due_counts_df, "customer_id")


def misnamed_staff_groups(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find groups with malformed names that affect routing, and count the customers in each.

    A ``loose_match`` is treated as a staff group even though no underscore follows its prefix. A
    ``missed`` group fails to match only because of leading spaces, lowercase letters or Latin
    homoglyphs. ``sole_count`` is the number of members that belong to no other staff group.
    """
    tables = Tables.open(spark, source)
    group_name = F.col("group_name")
    prefixes = settings.codes.staff_prefixes
    is_well_formed = reduce(
        or_, (group_name.startswith(f"{prefix}_") for prefix in prefixes)
    )
    normalized_name = F.translate(
        F.upper(F.ltrim(group_name)), LATIN_TWINS, CYRILLIC_TWINS
    )
    problem_expr = (
        F.when(is_well_formed, None)
        .when(extends_prefix(group_name, prefixes), "loose_match")
        .when(extends_prefix(normalized_name, prefixes), "missed")
    )
    misnamed_df = (
        tables["manager_groups"]
        .select("group_id", "group_name", problem_expr.alias("problem"))
        .filter("problem IS NOT NULL")
    )

    grouped_memberships = get_staff_memberships(tables, settings.codes).groupBy(
        "customer_id"
    )
    members_df = (
        skew_join(tables["group_members"], misnamed_df, "group_id")
        .drop("group_name")
        .distinct()
    )
    counts_df = (
        members_df.join(
            grouped_memberships.agg(F.count("*").alias("staff")), "customer_id", "left"
        )
        .groupBy("group_id")
        .agg(
            F.expr("count(*) AS member_count"),
            F.expr(
                "count_if(coalesce(staff, 0) = IF(problem = 'missed', 0, 1)) AS sole_count"
            ),
        )
    )
    return misnamed_df.join(counts_df, "group_id", "left").fillna(
        {"member_count": 0, "sole_count": 0}
    )
