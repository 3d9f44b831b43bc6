"""Build the lines of the five expiry reports, with duplicates stored as a ``copies`` count.

Due items are a small fraction of the source tables, so a report is built in two steps. The first
finds and materializes the IDs of the due items. The second looks up only the documents, customers
and groups they reference, and can be shared by several reports. With accurate size statistics for
the due items, Spark filters the large tables without a shuffle if the set is small enough, and
falls back to a shuffle otherwise.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.dates import ends_after
from lapsewatch.functions.text import fill_missing
from lapsewatch.operators.copies import count_distinct_rows, count_rows_by_id
from lapsewatch.operators.joins import (
    semi_join,
    prefilter_by_keys,
    skew_join,
    union_by_name,
)
from lapsewatch.plans import watched
from lapsewatch.plans.recipients import join_customer_directory
from lapsewatch.plans.watched import DuePredicate
from lapsewatch.settings import BillingCodes, Settings
from lapsewatch.sinks.scratch import materialized
from lapsewatch.sources.tables import Tables


class DueItems(NamedTuple):
    """The due items of one report, before the detail columns are joined."""

    # A materialized DataFrame with ``customer_id`` and ``doc_id``, for :func:`join_report_details`.
    rows: DataFrame
    # Expressions to apply after the details are joined: ``copies`` and any display overrides.
    shown: dict[str, Column]


def get_document_texts(tables: Tables, among: DataFrame) -> DataFrame:
    doc_texts = tables["billing_docs"].select("doc_id", "doc_code", "remark")
    return count_rows_by_id(doc_texts, "doc_id", "doc_copies", among)


def join_report_details(
    df: DataFrame, tables: Tables, codes: BillingCodes
) -> DataFrame:
    """Left join document columns and inner join customer columns, dropping unknown customers."""
    with_documents = skew_join(
        df, get_document_texts(tables, among=df), "doc_id", "left"
    )
    return join_customer_directory(with_documents, tables, codes, among=df)


def due_contracts(tables: Tables, settings: Settings, due: DuePredicate) -> DueItems:
    documents = materialized(
        watched.get_documents_due_by_own_end(tables, settings, due)
    )
    return _build_contract_lines(documents, documents, tables, settings)


def due_contracts_by_attr(
    tables: Tables, settings: Settings, due: DuePredicate
) -> DueItems:
    end_dates = materialized(watched.get_due_contract_attr_ends(tables, settings, due))
    documents = semi_join(
        watched.get_undated_documents(tables, settings.codes), end_dates, "contract_id"
    )
    return _build_contract_lines(
        skew_join(documents, end_dates, "contract_id"), end_dates, tables, settings
    )


def _build_contract_lines(
    documents: DataFrame, among: DataFrame, tables: Tables, settings: Settings
) -> DueItems:
    output_exprs = {"remark": fill_missing("remark"), "copies": F.lit(1)}
    if not settings.corrections.fix_addendum_account:
        # Legacy behavior: an addendum shows its contract's number in the account column.
        output_exprs["account_code"] = F.expr(
            "IF(doc_id = contract_id, account_code, contract_code)"
        )
    with_parties = watched.join_contract_parties(
        documents, tables, settings.codes, among
    )
    return DueItems(materialized(with_parties), output_exprs)


def due_subscriptions(
    tables: Tables, settings: Settings, due: DuePredicate
) -> DueItems:
    expiring = watched.get_expiring_subscriptions(tables, settings, due).selectExpr(
        "customer_id",
        "subscription_id",
        "doc_id",
        "device_label AS device_name",
        "service_name",
        "end_ts",
    )
    copies = F.expr("subscription_copies * coalesce(doc_copies, 0) * customer_copies")
    return DueItems(
        materialized(count_distinct_rows(expiring, "subscription_copies")),
        {"copies": copies},
    )


def due_devices(tables: Tables, settings: Settings, due: DuePredicate) -> DueItems:
    return _build_device_lines(
        watched.get_due_device_address_ends(tables, settings), tables, settings, due
    )


def due_devices_by_attr(
    tables: Tables, settings: Settings, due: DuePredicate
) -> DueItems:
    return _build_device_lines(
        watched.get_due_device_attr_ends(tables, settings), tables, settings, due
    )


def _build_device_lines(
    end_dates: DataFrame, tables: Tables, settings: Settings, due: DuePredicate
) -> DueItems:
    """Build one line per owner, device, due end date and active subscription document.

    A line is repeated for each *live row* of its owner and device, that is, each combination of an
    owner row, a customer row and an upcoming end date, whether due or not. Devices whose
    subscriptions are all inactive are the exception. This fan-out can be large, so it is computed
    by multiplying counts and is never produced by a join.
    """
    due_end_dates = materialized(
        count_distinct_rows(end_dates.filter(due("end_ts")), "end_copies")
    )
    device_names = prefilter_by_keys(tables["devices"], due_end_dates, "device_id")
    devices = (
        prefilter_by_keys(end_dates, due_end_dates, "device_id")
        .groupBy("device_id")
        .agg(
            F.count("*").alias("live_ends"), F.count_if(due("end_ts")).alias("due_ends")
        )
        .join(due_end_dates.select("device_id").distinct(), "device_id", "left_semi")
        .join(semi_join(device_names, due_end_dates, "device_id"), "device_id", "left")
    )
    owned_devices = skew_join(
        _get_owner_documents(due_end_dates, tables, settings), devices, "device_id"
    )

    live_rows_sql = "owner_copies * customer_copies * live_ends"
    copies_sql = f"""owner_copies * customer_copies * end_copies * CASE
        WHEN active_subscriptions > 0 THEN {live_rows_sql} * doc_subscriptions * coalesce(doc_copies, 1)
        WHEN inactive_subscriptions > 0 THEN 1
        ELSE {live_rows_sql} END"""
    output_exprs = {
        "doc_code": fill_missing("doc_code"),
        "remark": fill_missing("remark"),
        "live_rows": F.expr(live_rows_sql),
        "copies": F.expr(copies_sql),
    }
    return DueItems(
        materialized(skew_join(owned_devices, due_end_dates, "device_id")), output_exprs
    )


def _get_owner_documents(
    devices: DataFrame, tables: Tables, settings: Settings
) -> DataFrame:
    """Return one row per owner, device and ``doc_id`` of the owner's active subscriptions on it.

    An owner with no active subscription gets one row with a null ``doc_id``. Owners and
    subscriptions are unioned and aggregated instead of outer-joined: skewed partitions on the
    nullable side of an outer join cannot be split, and a device can have any number of
    subscriptions.
    """
    is_active = F.isnull("end_ts")
    if settings.corrections.count_future_subscriptions:
        is_active |= ends_after("end_ts", settings.now)
    owner_keys = ["customer_id", "device_id"]
    subscriptions = tables["subscriptions"].select(
        *owner_keys,
        is_active.alias("active"),
        F.when(is_active, F.col("doc_id")).alias("doc_id"),
    )
    owners = tables["device_owners"].withColumn("owned", F.lit(True))
    doc_counts = (
        prefilter_by_keys(union_by_name([owners, subscriptions]), devices, "device_id")
        .groupBy(*owner_keys, "doc_id")
        .agg(
            F.expr("count_if(owned) AS owner_rows"),
            F.expr("count_if(active) AS doc_subscriptions"),
            F.expr("count_if(NOT active) AS inactive_rows"),
        )
    )
    doc_counts = semi_join(doc_counts, devices, "device_id")
    owner_counts = (
        doc_counts.groupBy(*owner_keys)
        .agg(
            F.expr("sum(owner_rows) AS owner_copies"),
            F.expr("sum(doc_subscriptions) AS active_subscriptions"),
            F.expr("sum(inactive_rows) AS inactive_subscriptions"),
        )
        .filter("owner_copies > 0")
    )
    owner_documents = skew_join(doc_counts, owner_counts, owner_keys)
    # The last condition filters nothing out. It makes both consumers of doc_counts require the same
    # columns, so Spark reuses a single scan and shuffle of the subscriptions.
    return owner_documents.filter(
        "doc_subscriptions > 0 OR (active_subscriptions = 0 AND owner_rows + inactive_rows > 0)"
    )
