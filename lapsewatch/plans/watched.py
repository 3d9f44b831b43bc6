"""The five kinds of monitored end date, each filtered to those that have not yet passed.

``due`` is an additional predicate on the end time and is applied at the scan. Documents and
subscriptions must end strictly after now; device addresses and attributes may also end exactly now.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.dates import (
    due_on_day,
    due_within,
    ends_after,
    ends_at_or_after,
)
from lapsewatch.operators.copies import count_rows_by_id
from lapsewatch.operators.joins import semi_join, prefilter_by_keys, skew_join
from lapsewatch.settings import BillingCodes, Settings
from lapsewatch.sources.tables import Tables

# Builds a filter condition from the name of an end timestamp column.
DuePredicate = Callable[[str], Column]


def any_time(end: str) -> Column:
    return F.isnotnull(end)


def on_due_day(settings: Settings) -> DuePredicate:
    return lambda end: due_on_day(end, settings.due_day)


def within_days(settings: Settings, days: int | None = None) -> DuePredicate:
    return lambda end: due_within(
        end, settings.now, settings.day_shift if days is None else days
    )


def on_day_or_within(settings: Settings, days: int | None) -> DuePredicate:
    return on_due_day(settings) if days is None else within_days(settings, days)


def get_active_documents(tables: Tables, codes: BillingCodes) -> DataFrame:
    """Return active documents, with ``contract_id`` set to the direct parent or else ``doc_id``."""
    active_docs = tables["billing_docs"].filter(F.col("state_id") == codes.active_state)
    return active_docs.withColumn("contract_id", F.coalesce("parent_doc_id", "doc_id"))


def get_active_contracts(tables: Tables, codes: BillingCodes) -> DataFrame:
    return get_active_documents(tables, codes).filter("parent_doc_id IS NULL")


def get_contract_attr_ends(tables: Tables, codes: BillingCodes) -> DataFrame:
    """Return the end-date attribute values as ``contract_id`` and ``end_ts``."""
    attrs = tables["doc_attrs"].filter(F.col("attr_code") == codes.contract_end_attr)
    return attrs.selectExpr("doc_id AS contract_id", "date_value AS end_ts").dropna()


def get_documents_due_by_own_end(
    tables: Tables, settings: Settings, due: DuePredicate
) -> DataFrame:
    """Return distinct ``contract_id``, ``doc_id`` and ``end_ts`` of due active documents."""
    documents = get_active_documents(tables, settings.codes)
    documents = documents.filter(ends_after("end_ts", settings.now) & due("end_ts"))
    return documents.select("contract_id", "doc_id", "end_ts").distinct()


def get_due_contract_attr_ends(
    tables: Tables, settings: Settings, due: DuePredicate
) -> DataFrame:
    end_dates = get_contract_attr_ends(tables, settings.codes)
    return end_dates.filter(
        ends_after("end_ts", settings.now) & due("end_ts")
    ).distinct()


def get_undated_documents(tables: Tables, codes: BillingCodes) -> DataFrame:
    """Return active documents without the ``end_ts`` column, for joining to contract end dates."""
    return (
        get_active_documents(tables, codes).select("contract_id", "doc_id").distinct()
    )


def join_contract_parties(
    documents: DataFrame,
    tables: Tables,
    codes: BillingCodes,
    among: DataFrame | None = None,
) -> DataFrame:
    """Add ``contract_code`` and return one row per contract party, as ``customer_id``.

    Documents whose ``contract_id`` is not an active contract are dropped, including nested addenda.
    The contract's own end date is ignored, since an addendum can end later. For a small set of
    documents, pass ``among``, a materialized DataFrame with their ``contract_id`` values.
    """
    contracts = get_active_contracts(tables, codes)
    contracts = contracts.selectExpr("contract_id", "doc_code AS contract_code")
    contracts = count_rows_by_id(contracts, "contract_id", "copies", among).drop(
        "copies"
    )
    parties = tables["doc_parties"].selectExpr("doc_id AS contract_id", "customer_id")
    parties = prefilter_by_keys(parties, among, "contract_id").distinct()
    with_contracts = skew_join(documents, contracts, "contract_id")
    return skew_join(
        with_contracts, semi_join(parties, among, "contract_id"), "contract_id"
    )


def get_top_level_subscriptions(tables: Tables) -> DataFrame:
    return tables["subscriptions"].filter("parent_subscription_id IS NULL")


def get_expiring_subscriptions(
    tables: Tables, settings: Settings, due: DuePredicate
) -> DataFrame:
    return get_top_level_subscriptions(tables).filter(
        ends_after("end_ts", settings.now) & due("end_ts")
    )


def get_main_addresses(tables: Tables, codes: BillingCodes) -> DataFrame:
    is_physical = F.col("addr_type_id") == codes.physical_address_type
    return tables["device_addresses"].filter(is_physical).filter("is_main = 'Y'")


def get_device_end_attrs(tables: Tables, codes: BillingCodes) -> DataFrame:
    return tables["device_attrs"].filter(
        F.col("attr_type_id").isin(*codes.device_end_attr_types)
    )


def get_due_device_address_ends(
    tables: Tables, settings: Settings, due: DuePredicate = any_time
) -> DataFrame:
    """Return ``device_id`` and ``end_ts`` of due main physical addresses."""
    end_dates = get_main_addresses(tables, settings.codes).select("device_id", "end_ts")
    return end_dates.filter(ends_at_or_after("end_ts", settings.now) & due("end_ts"))


def get_due_device_attr_ends(
    tables: Tables, settings: Settings, due: DuePredicate = any_time
) -> DataFrame:
    """Return ``device_id`` and ``end_ts`` of due end-date attributes with a ``display_value``."""
    attrs = get_device_end_attrs(tables, settings.codes).filter(
        "display_value IS NOT NULL"
    )
    end_dates = attrs.selectExpr("device_id", "date_value AS end_ts")
    return end_dates.filter(ends_at_or_after("end_ts", settings.now) & due("end_ts"))
