"""Look up the staff groups responsible for each customer, and their email addresses.

Jobs that need only a few customers pass ``among``, a materialized DataFrame with their
``customer_id`` values, to avoid building recipient lists for all other customers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.text import LIST_SEPARATOR, extends_prefix
from lapsewatch.operators.copies import count_distinct_rows, count_rows_by_id
from lapsewatch.operators.joins import semi_join, prefilter_by_keys, skew_join
from lapsewatch.settings import BillingCodes
from lapsewatch.sources.tables import Tables


def staff_groups(tables: Tables, codes: BillingCodes) -> DataFrame:
    return tables["manager_groups"].filter(
        extends_prefix(F.col("group_name"), codes.staff_prefixes)
    )


def get_staff_memberships(
    tables: Tables, codes: BillingCodes, among: DataFrame | None = None
) -> DataFrame:
    """Return one row per customer and staff group, with the group's columns and ``copies``."""
    members = count_distinct_rows(
        prefilter_by_keys(tables["group_members"], among, "customer_id")
    )
    members = semi_join(members, among, "customer_id")
    return skew_join(members, staff_groups(tables, codes), "group_id")


def _collect_descending(column: str) -> Column:
    """Concatenate non-null values in descending order, repeating each ``copies`` times."""
    repeated_expr = f"repeat({column} || '{LIST_SEPARATOR}', copies - 1) || {column}"
    return F.expr(
        f"listagg({repeated_expr}, '{LIST_SEPARATOR}') WITHIN GROUP (ORDER BY {column} DESC)"
    )


def build_recipient_lists(
    tables: Tables, codes: BillingCodes, among: DataFrame | None = None
) -> DataFrame:
    """Build ``group_names`` and ``group_emails`` for each customer with a staff group.

    The two lists are sorted independently. Duplicate memberships are collapsed into counts first,
    so a customer contributes at most one row per staff group.
    """
    return (
        get_staff_memberships(tables, codes, among)
        .groupBy("customer_id")
        .agg(
            _collect_descending("group_name").alias("group_names"),
            _collect_descending("group_code").alias("group_emails"),
        )
    )


def build_customer_directory(
    tables: Tables, codes: BillingCodes, among: DataFrame | None = None
) -> DataFrame:
    """Return one row per customer: name, account code, recipient lists and ``customer_copies``."""
    customers = count_rows_by_id(
        tables["customers"], "customer_id", "customer_copies", among
    )
    return customers.join(
        build_recipient_lists(tables, codes, among), "customer_id", "left"
    )


def join_customer_directory(
    df: DataFrame, tables: Tables, codes: BillingCodes, among: DataFrame | None = None
) -> DataFrame:
    """Inner join the customer directory, dropping rows with an unknown ``customer_id``."""
    return skew_join(df, build_customer_directory(tables, codes, among), "customer_id")
