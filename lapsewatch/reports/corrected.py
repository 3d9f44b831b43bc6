"""Contract and device reports without their legacy quirks, plus a join fan-out diagnostic."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.dates import ends_after
from lapsewatch.functions.text import fill_missing
from lapsewatch.operators.joins import semi_join, skew_join, union_by_name
from lapsewatch.plans import watched
from lapsewatch.plans.recipients import join_customer_directory
from lapsewatch.plans.report_lines import get_document_texts, join_report_details
from lapsewatch.reports.layout import CONTRACTS, CONTRACTS_BY_ATTR, DEVICES_BY_ATTR
from lapsewatch.session import run_concurrently
from lapsewatch.settings import DEFAULT_SETTINGS, Corrections, Settings
from lapsewatch.sinks.scratch import materialized
from lapsewatch.sources.tables import TableSource, Tables


def expiring_contracts_corrected(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Merge both contract reports into one row per customer and document, with the correct account.

    ``own_end_ts`` and ``attr_end_ts`` show which of the two dates made the document due.
    """
    tables = Tables.open(spark, source)
    by_own_end, by_attr_end = run_concurrently(
        spark,
        lambda report: report.findings(tables, settings).rows,
        [CONTRACTS, CONTRACTS_BY_ATTR],
    )
    due_documents = (
        union_by_name(
            [by_own_end.withColumnRenamed("end_ts", "own_end_ts"), by_attr_end]
        )
        .groupBy("customer_id", "doc_id", "contract_id")
        .agg(
            F.min("own_end_ts").alias("own_end_ts"),
            F.min("end_ts").alias("attr_end_ts"),
        )
    )
    return join_report_details(due_documents, tables, settings.codes).select(
        "customer_id",
        "doc_id",
        "contract_id",
        "account_code",
        "doc_code",
        "own_end_ts",
        "attr_end_ts",
        "group_emails",
    )


def expiring_devices_corrected(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the deduplicated device report, treating subscriptions as active until they end."""
    tables = Tables.open(spark, source)
    owner_keys = ["customer_id", "device_id"]
    end_dates = watched.get_due_device_address_ends(
        tables, settings, watched.on_due_day(settings)
    )
    end_dates = materialized(end_dates.distinct())
    owners = materialized(
        semi_join(tables["device_owners"].distinct(), end_dates, "device_id")
    )

    active_subscriptions = tables["subscriptions"].filter(
        F.isnull("end_ts") | ends_after("end_ts", settings.now)
    )
    owner_docs = active_subscriptions.select(*owner_keys, "doc_id").distinct()
    owner_docs = materialized(skew_join(owner_docs, owners, owner_keys, "left_semi"))
    with_docs = skew_join(
        owner_docs, get_document_texts(tables, among=owner_docs), "doc_id"
    )
    without_docs = owners.join(
        with_docs.select(*owner_keys).distinct(), owner_keys, "left_anti"
    )

    lines = join_customer_directory(
        union_by_name([with_docs, without_docs]), tables, settings.codes, among=owners
    )
    device_names = semi_join(tables["devices"], end_dates, "device_id")
    due_devices = skew_join(end_dates, device_names, "device_id", "left")
    return lines.join(due_devices, "device_id").select(
        *owner_keys,
        "end_ts",
        "doc_id",
        "legal_name",
        fill_missing("doc_code").alias("doc_code"),
        fill_missing("remark").alias("remark"),
        "device_name",
        "group_emails",
    )


def device_report_fanout(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return owner-device pairs with multiple device attribute report rows, and the fan-out factors.

    Only the factors are computed; the duplicate rows themselves are never generated.
    """
    legacy_settings = replace(settings, corrections=Corrections())
    return (
        DEVICES_BY_ATTR.lines(Tables.open(spark, source), legacy_settings)
        .groupBy(
            "customer_id",
            "device_id",
            "live_rows",
            F.expr("owner_copies * customer_copies * due_ends AS due_rows"),
            F.expr("active_subscriptions AS open_subscriptions"),
            F.expr("inactive_subscriptions AS dated_subscriptions"),
        )
        .agg(F.sum("copies").alias("report_rows"))
        .filter("report_rows > 1")
    )
