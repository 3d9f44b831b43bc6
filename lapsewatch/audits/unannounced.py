"""Completeness check for expiries that the reports silently omit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.dates import ends_after, ends_at_or_after
from lapsewatch.operators.hierarchy import traverse_to_roots
from lapsewatch.operators.joins import skew_join, union_by_name
from lapsewatch.plans import watched
from lapsewatch.plans.register import due_on_or_before_day, get_live_items
from lapsewatch.settings import DEFAULT_SETTINGS, BillingCodes, Settings
from lapsewatch.sources.tables import TableSource, Tables


def unannounced_expiries(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find items that expire by the due day but are missing from every report, with the reason.

    An addendum can have a ``missing_contract`` or an ``inactive_contract``, or be a
    ``deep_addendum`` nested under another addendum. These exclude both its own end date and the
    end-date attribute of its root contract. A subscription can have a ``missing_document``. An
    attribute code or main-address flag can be a ``misspelled_code``, and a device attribute is
    ``hidden`` if it has no display value. Any other item is reported as ``no_customer``. If
    several reasons apply, the first in this order takes precedence.
    """
    tables = Tables.open(spark, source)
    is_due = due_on_or_before_day(settings)
    expected_df = _get_expected_items(tables, settings.codes)
    reported_df = get_live_items(tables, settings, is_due)
    is_upcoming = F.when(
        F.col("kind").startswith("device"), ends_at_or_after("end_ts", settings.now)
    )
    is_upcoming = is_upcoming.otherwise(ends_after("end_ts", settings.now))
    return (
        union_by_name([expected_df.filter(is_upcoming & is_due("end_ts")), reported_df])
        .groupBy("kind", "item_id", "end_ts")
        .agg(
            F.expr("count(customer_id) AS customers"),
            F.expr("IF(bool_or(fault IS NULL), 'no_customer', min(fault)) AS reason"),
        )
        .filter("customers = 0")
        .drop("customers")
    )


def _get_expected_items(tables: Tables, codes: BillingCodes) -> DataFrame:
    """Return every end date a user would expect to be monitored, with its ``fault`` if any."""

    def select_items(
        kind: str, df: DataFrame, id_col: str, end_col: str, fault: Column
    ) -> DataFrame:
        return df.withColumn("fault", fault).selectExpr(
            f"'{kind}' AS kind", f"{id_col} AS item_id", f"{end_col} AS end_ts", "fault"
        )

    def matches_normalized(column: str, code: str) -> Column:
        return F.upper(F.trim(column)) == code.upper()

    def flag_misspelled(column: str, code: str) -> Column:
        return F.when(F.col(column) != code, "misspelled_code")

    documents_df = (
        tables["billing_docs"].select("doc_id", "parent_doc_id", "state_id").distinct()
    )
    documents_df = documents_df.selectExpr(
        "doc_id", "struct(parent_doc_id, state_id) AS doc"
    )
    parents_df = documents_df.withColumnRenamed("doc_id", "contract_id")
    active_df = watched.get_active_documents(tables, codes).select(
        "doc_id", "contract_id", "end_ts"
    )
    active_df = skew_join(active_df.distinct(), parents_df, "contract_id", "left")
    contract_fault = (
        F.when(F.isnull("doc"), "missing_contract")
        .when(F.isnotnull("doc.parent_doc_id"), "deep_addendum")
        .when(
            ~F.col("doc.state_id").eqNullSafe(codes.active_state), "inactive_contract"
        )
    )
    attrs_df = tables["doc_attrs"].filter(
        matches_normalized("attr_code", codes.contract_end_attr)
    )
    attrs_df = attrs_df.distinct().withColumnRenamed("doc_id", "top_id")
    inherited_attrs_df = skew_join(
        skew_join(active_df, _find_chain_roots(tables), "doc_id"), attrs_df, "top_id"
    )
    attr_fault = F.coalesce(
        contract_fault, flag_misspelled("attr_code", codes.contract_end_attr)
    )
    subscriptions_df = watched.get_top_level_subscriptions(tables).select(
        "subscription_id", "doc_id", "end_ts"
    )
    subscriptions_df = skew_join(
        subscriptions_df.distinct(), documents_df, "doc_id", "left"
    )
    subscription_fault = F.when(F.isnull("doc"), "missing_document")
    is_physical = F.col("addr_type_id") == codes.physical_address_type
    addresses_df = tables["device_addresses"].filter(
        is_physical & matches_normalized("is_main", "Y")
    )
    device_attrs_df = watched.get_device_end_attrs(tables, codes)
    device_attr_fault = F.when(F.isnull("display_value"), "hidden")
    return union_by_name(
        [
            select_items("contract", active_df, "doc_id", "end_ts", contract_fault),
            select_items(
                "contract_attr", inherited_attrs_df, "doc_id", "date_value", attr_fault
            ),
            select_items(
                "subscription",
                subscriptions_df,
                "subscription_id",
                "end_ts",
                subscription_fault,
            ),
            select_items(
                "device",
                addresses_df,
                "device_id",
                "end_ts",
                flag_misspelled("is_main", "Y"),
            ),
            select_items(
                "device_attr",
                device_attrs_df,
                "device_id",
                "date_value",
                device_attr_fault,
            ),
        ]
    )


def _find_chain_roots(tables: Tables) -> DataFrame:
    """Map each ``doc_id`` to its root ``top_id``, even if the root is missing. Excludes cycles."""
    traversal_df = traverse_to_roots(
        tables["billing_docs"].selectExpr("doc_id AS node", "parent_doc_id AS parent")
    )
    return traversal_df.filter("NOT open").selectExpr(
        "node AS doc_id", "coalesce(next, top) AS top_id"
    )
