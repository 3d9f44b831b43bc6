"""Recipient lists and row counts per customer, per report and per mailbox."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.digest.rendering import section_lines
from lapsewatch.digest.sections import ALL_SECTIONS, Section
from lapsewatch.functions.text import parse_recipients_or_default
from lapsewatch.plans.recipients import build_recipient_lists
from lapsewatch.reports.layout import SUBSCRIPTIONS, Report
from lapsewatch.settings import DEFAULT_SETTINGS, Mail, Settings
from lapsewatch.sources.tables import TableSource, Tables


def customer_recipient_lists(
    spark: SparkSession, source: TableSource, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the names and email addresses of the staff groups responsible for each customer.

    The two lists are sorted independently, in descending order, so they do not align by position.
    """
    return build_recipient_lists(Tables.open(spark, source), settings.codes)


def report_counts_by_recipients(
    spark: SparkSession,
    source: TableSource,
    settings: Settings = DEFAULT_SETTINGS,
    report: Report = SUBSCRIPTIONS,
) -> DataFrame:
    """Count the non-null values in each report column, grouped by recipient string."""
    non_null_counts = (
        F.expr(f"sum(IF({col_name} IS NULL, 0, copies)) AS {col_name}_count")
        for col_name in report.cells
        if col_name != "group_emails"
    )
    lines_df = report.lines(Tables.open(spark, source), settings)
    return (
        lines_df.filter("group_emails IS NOT NULL")
        .groupBy("group_emails")
        .agg(*non_null_counts)
    )


def report_mailboxes(
    spark: SparkSession,
    source: TableSource,
    settings: Settings = DEFAULT_SETTINGS,
    mail: Mail = Mail(),
    sections: Sequence[Section] = ALL_SECTIONS,
) -> DataFrame:
    """Count the rows and customers that each mailbox receives in each report.

    Rows without a valid address are attributed to the fallback address, ``mail.desk``.
    """
    return (
        section_lines(spark, source, settings, sections)
        .groupBy("section_no", "customer_id", "group_emails")
        .agg(F.sum("copies").alias("row_count"))
        .filter("row_count > 0")
        .withColumn(
            "mailbox", F.explode(parse_recipients_or_default("group_emails", mail.desk))
        )
        .groupBy("section_no", "mailbox")
        .agg(
            F.sum("row_count").alias("row_count"), F.count("*").alias("customer_count")
        )
    )
