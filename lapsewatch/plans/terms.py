"""Model subscriptions as service terms: time intervals that can be disjoint, adjacent or overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.dates import ONE_SECOND, date_of, due_date
from lapsewatch.operators.intervals import merge_intervals
from lapsewatch.operators.joins import semi_join, build_bloom_filter
from lapsewatch.operators.scans import (
    WindowScan,
    first_after,
    last_before,
    max_before,
    scan_groups,
    sum_before,
)
from lapsewatch.plans.watched import (
    get_expiring_subscriptions,
    get_top_level_subscriptions,
    within_days,
)
from lapsewatch.settings import Settings
from lapsewatch.sinks.scratch import materialized
from lapsewatch.sources.tables import Tables

# A service line is the sequence of terms for one customer, device and service.
LINE_KEYS = ("customer_id", "device_id", "service_name")

# A term counts as renewed if the next one begins at most this many days after its due date.
GRACE_DAYS = 30


def get_service_terms(tables: Tables) -> DataFrame:
    """Return top-level subscriptions with a customer, a service name and a positive duration."""
    return (
        get_top_level_subscriptions(tables)
        .filter(
            "customer_id IS NOT NULL AND service_name IS NOT NULL AND begin_ts IS NOT NULL"
        )
        .filter("end_ts IS NULL OR end_ts > begin_ts")
        .select(*LINE_KEYS, "subscription_id", "begin_ts", "end_ts")
    )


def get_line_terms(tables: Tables) -> DataFrame:
    return get_service_terms(tables).filter("device_id IS NOT NULL")


def get_coverage_periods(tables: Tables) -> DataFrame:
    """Return the continuous periods in which a customer has a service on at least one device."""

    def merge_terms(terms: DataFrame, scan: WindowScan) -> DataFrame:
        terms = terms.distinct().withColumn("subscription_count", F.lit(1))
        return merge_intervals(
            terms, scan, "begin_ts", "end_ts", ONE_SECOND, subscription_count=F.sum
        )

    terms = get_service_terms(tables).drop("device_id")
    return scan_groups(
        terms, ["customer_id", "service_name"], merge_terms
    ).withColumnsRenamed({"begin_ts": "period_begin", "end_ts": "period_end"})


def get_term_outcomes(
    tables: Tables,
    grace_days: int = GRACE_DAYS,
    history: bool = False,
    among: DataFrame | None = None,
) -> DataFrame:
    """Return terms that have an end date, with ``successor_id``, ``gap_days`` and ``renewed``.

    The successor is the first term in the service line that begins strictly later. With
    ``history``, each term also gets ``earlier_terms`` and ``earlier_end_ts``: the count and latest
    end of the terms that began strictly before it. If ``among``, a materialized DataFrame, is
    given, a Bloom filter restricts the input to its service lines, plus a few false positives.
    """

    def add_successors(terms: DataFrame, scan: WindowScan) -> DataFrame:
        order_cols = ["begin_ts", "subscription_id"]
        history_aggs = (
            {"terms": sum_before(F.lit(1)), "reach": max_before("end_ts")}
            if history
            else {}
        )
        terms = scan.along(
            terms.distinct(),
            order_cols,
            prior_begin=max_before("begin_ts"),
            **history_aggs,
        )
        # Among terms tied on begin_ts, the first represents them all: only it can be a successor.
        is_head = F.expr("NOT begin_ts <=> prior_begin")
        terms = terms.withColumn(
            "head", F.when(is_head, F.struct(*order_cols, *history_aggs))
        )
        prior_head_aggs = {"earlier_head": last_before("head")} if history else {}
        terms = scan.along(
            terms, order_cols, successor=first_after("head"), **prior_head_aggs
        )
        if history:
            head = F.coalesce("head", "earlier_head")
            terms = terms.withColumns(
                {"earlier_terms": head.terms, "earlier_end_ts": head.reach}
            )
        return terms.filter("end_ts IS NOT NULL").drop(
            "prior_begin", "head", *history_aggs, *prior_head_aggs
        )

    terms = get_line_terms(tables)
    if among is not None:
        terms = materialized(terms.filter(build_bloom_filter(among, *LINE_KEYS)))
    return (
        scan_groups(terms, LINE_KEYS, add_successors)
        .withColumn("successor_id", F.col("successor.subscription_id"))
        .withColumn(
            "gap_days", F.datediff(date_of("successor.begin_ts"), due_date("end_ts"))
        )
        .withColumn(
            "renewed", F.coalesce(F.col("gap_days") <= grace_days, F.lit(False))
        )
        .drop("successor")
    )


def get_expiring_billed_terms(tables: Tables, settings: Settings) -> DataFrame:
    """Materialize the distinct subscriptions with a document that end in the look-ahead window."""
    expiring = get_expiring_subscriptions(tables, settings, within_days(settings))
    expiring = expiring.select(
        *LINE_KEYS, "subscription_id", "doc_id", "end_ts"
    ).distinct()
    return materialized(
        semi_join(expiring, tables["billing_docs"], "doc_id").drop("doc_id")
    )
