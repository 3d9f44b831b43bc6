"""Consistency checks for end dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.dates import due_date, ends_after, add_one_second
from lapsewatch.functions.text import parse_date
from lapsewatch.operators.joins import skew_join
from lapsewatch.plans import watched
from lapsewatch.settings import DEFAULT_SETTINGS, Settings
from lapsewatch.sources.tables import TableSource, Tables


def document_attributes_wide(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Pivot date attributes to one row per document, keeping the latest date for each attribute.

    A document is flagged ``ambiguous`` if any of these attributes has multiple distinct values.
    """
    tables = Tables.open(spark, source)
    attr_codes = {
        "attr_end_ts": settings.codes.contract_end_attr,
        "sign_ts": "SIGN_DATE",
        "review_ts": "REVIEW_DATE",
    }
    pivot_exprs = {
        column: F.when(F.col("attr_code") == code, F.col("date_value"))
        for column, code in attr_codes.items()
    }
    attrs_df = (
        tables["doc_attrs"]
        .filter(F.col("attr_code").isin(*attr_codes.values()))
        .groupBy("doc_id")
        .agg(
            *(F.max(expr).alias(column) for column, expr in pivot_exprs.items()),
            F.greatest(
                *(F.min(expr) < F.max(expr) for expr in pivot_exprs.values())
            ).alias("ambiguous"),
        )
    )
    documents_df = (
        tables["billing_docs"].groupBy("doc_id").agg(F.max("end_ts").alias("end_ts"))
    )
    return documents_df.join(attrs_df, "doc_id", "left").fillna({"ambiguous": False})


def contract_date_conflicts(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find active contracts whose due dates differ between the two contract reports.

    ``day_gap`` is the number of days from the contract's own due date to the earliest due date
    derived from its end-date attribute.
    """
    tables = Tables.open(spark, source)
    due_date_col = due_date("end_ts")
    grouped_contracts = watched.get_active_contracts(tables, settings.codes).groupBy(
        "contract_id"
    )
    grouped_attrs = watched.get_contract_attr_ends(tables, settings.codes).groupBy(
        "contract_id"
    )
    problem_expr = """CASE
        WHEN first_attr_date < last_attr_date THEN 'several_attr_days'
        WHEN own_due_date IS NULL THEN 'no_own_end'
        WHEN first_attr_date < own_due_date THEN 'attr_earlier'
        WHEN first_attr_date > own_due_date THEN 'attr_later' END AS problem"""
    return (
        grouped_contracts.agg(F.max(due_date_col).alias("own_due_date"))
        .join(
            grouped_attrs.agg(
                F.min(due_date_col).alias("first_attr_date"),
                F.max(due_date_col).alias("last_attr_date"),
            ),
            "contract_id",
        )
        .selectExpr(
            "contract_id AS doc_id",
            problem_expr,
            "own_due_date",
            "first_attr_date",
            "last_attr_date",
            "datediff(first_attr_date, own_due_date) AS day_gap",
        )
        .filter("problem IS NOT NULL")
    )


def subscriptions_outliving_cover(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find active subscriptions that run past the end of their document or device's main address.

    ``cover`` identifies whichever of the two ends first. A device is covered until its last main
    address ends, or indefinitely if any of its main addresses is open-ended.
    """
    tables = Tables.open(spark, source)
    document_ends_df = (
        tables["billing_docs"]
        .filter("end_ts IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("end_ts").alias("document_end"))
    )
    address_ends_df = (
        watched.get_main_addresses(tables, settings.codes)
        .groupBy("device_id")
        .agg(F.expr("IF(bool_or(end_ts IS NULL), NULL, max(end_ts)) AS address_end"))
        .filter("address_end IS NOT NULL")
    )
    active_df = tables["subscriptions"].filter(
        F.isnull("end_ts") | ends_after("end_ts", settings.now)
    )
    active_df = active_df.select(
        "subscription_id", "customer_id", "doc_id", "device_id", "end_ts"
    )
    active_df = skew_join(active_df.distinct(), document_ends_df, "doc_id", "left")
    return (
        skew_join(active_df, address_ends_df, "device_id", "left")
        .withColumn("cover_end_ts", F.least("document_end", "address_end"))
        .filter("cover_end_ts IS NOT NULL")
        .filter(F.isnull("end_ts") | (F.col("end_ts") > add_one_second("cover_end_ts")))
        .selectExpr(
            "subscription_id",
            "customer_id",
            "end_ts",
            "IF(cover_end_ts = document_end, 'document', 'address') AS cover",
            "cover_end_ts",
        )
    )


def device_attr_display_audit(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find device end-date attributes with a missing, unparseable or mismatched display value.

    The report skips ``hidden`` attributes entirely. In the other cases, the value displayed to
    staff differs from the stored date that notices use.
    """
    problem_expr = """CASE
        WHEN display_value IS NULL THEN IF(date_value IS NULL, NULL, 'hidden')
        WHEN shown_date IS NULL THEN 'unreadable'
        WHEN date_value IS NULL THEN 'no_date'
        WHEN shown_date <> DATE(date_value) THEN 'differs' END"""
    return (
        watched.get_device_end_attrs(Tables.open(spark, source), settings.codes)
        .withColumn("shown_date", parse_date("display_value"))
        .withColumn("problem", F.expr(problem_expr))
        .filter("problem IS NOT NULL")
        .distinct()
    )
