"""Reports on renewed terms, expiring terms that need follow-up, and overlapping renewals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.operators.intervals import find_overlapping_intervals
from lapsewatch.plans.recipients import build_customer_directory
from lapsewatch.plans.terms import (
    GRACE_DAYS,
    LINE_KEYS,
    get_expiring_billed_terms,
    get_line_terms,
    get_term_outcomes,
)
from lapsewatch.plans.watched import within_days
from lapsewatch.settings import DEFAULT_SETTINGS, Settings
from lapsewatch.sources.tables import TableSource, Tables


def subscription_renewals(
    spark: SparkSession, source: TableSource, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Match each dated term to the next term of the same service on the same device, if any.

    ``gap_days`` runs from the term's due date to the successor's first day and is negative for an
    early start. A gap of at most ``grace_days`` counts as ``renewed``.
    """
    return get_term_outcomes(Tables.open(spark, source), grace_days).select(
        "subscription_id",
        "customer_id",
        "service_name",
        "end_ts",
        "successor_id",
        "gap_days",
        "renewed",
    )


def expiring_without_renewal(
    spark: SparkSession,
    source: TableSource,
    settings: Settings = DEFAULT_SETTINGS,
    grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """Return the call list of customers with unrenewed subscriptions ending in the look-ahead window."""
    tables = Tables.open(spark, source)
    expiring_df = get_expiring_billed_terms(tables, settings)
    outcomes_df = get_term_outcomes(tables, grace_days, among=expiring_df)
    renewed_df = outcomes_df.filter(within_days(settings)("end_ts")).filter("renewed")
    service_counts_df = (
        expiring_df.join(
            renewed_df.select("subscription_id", "renewed"), "subscription_id", "left"
        )
        .groupBy("customer_id", F.expr("IF(renewed, NULL, service_name) AS service"))
        .agg(
            F.expr("count_if(renewed IS NULL) AS open_count"),
            F.expr("count(renewed) AS settled_count"),
            F.expr("min(IF(renewed, NULL, end_ts)) AS first_end_ts"),
        )
    )
    customer_counts_df = service_counts_df.groupBy("customer_id").agg(
        F.expr("sum(open_count) AS open_count"),
        F.expr("sum(settled_count) AS settled_count"),
        F.expr("min(first_end_ts) AS first_end_ts"),
        F.expr(
            "listagg(service, '; ') WITHIN GROUP (ORDER BY service) AS service_names"
        ),
    )
    return (
        customer_counts_df.filter("open_count > 0")
        .join(
            build_customer_directory(tables, settings.codes, among=expiring_df),
            "customer_id",
        )
        .select(
            "customer_id", "legal_name", *customer_counts_df.columns[1:], "group_emails"
        )
    )


def overlapping_subscriptions(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return pairs of overlapping terms for the same service and device, with the overlap interval.

    Adjacent terms do not count as overlapping.
    """
    terms_df = get_line_terms(Tables.open(spark, source))
    overlaps_df = find_overlapping_intervals(
        terms_df, LINE_KEYS, "subscription_id", "begin_ts", "end_ts"
    )
    return overlaps_df.select(
        "first_id", "second_id", "customer_id", "overlap_begin", "overlap_end"
    )
