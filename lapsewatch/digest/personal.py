"""Per-recipient digests that contain only that recipient's rows. Prefer these at scale."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.digest.rendering import ROW_ORDER, section_lines
from lapsewatch.digest.sections import ALL_SECTIONS, INTRO, NO_DATA, Section, of_section
from lapsewatch.functions.html import escaped
from lapsewatch.functions.text import parse_recipients_or_default
from lapsewatch.operators.copies import replicate_with_row_numbers
from lapsewatch.operators.joins import union_by_name
from lapsewatch.settings import DEFAULT_SETTINGS, Mail, Settings
from lapsewatch.sinks.outbox import Outbox
from lapsewatch.sinks.scratch import OutputPath, materialized
from lapsewatch.sources.tables import TableSource

RECIPIENT_CHANNEL = "recipients"
MAILBOX_CHANNEL = "mailboxes"
ROWS_PER_PAGE = 500


def _build_headers(mail: Mail, settings: Settings) -> dict[str, Column]:
    values = {
        "subject": mail.subject,
        "sender": mail.sender,
        "day_shift": settings.day_shift,
    }
    return {name: F.lit(value) for name, value in values.items()}


def recipient_digests(
    spark: SparkSession,
    source: TableSource,
    settings: Settings = DEFAULT_SETTINGS,
    target: OutputPath = None,
    mail: Mail = Mail(),
    sections: Sequence[Section] = ALL_SECTIONS,
) -> DataFrame:
    """Publish one digest per recipient string to the outbox and return the numbered lines.

    Rows without recipients go to ``mail.desk``. Writes two tables: ``envelope``, with one row per
    recipient, and ``lines``.
    """
    rows_df = materialized(
        section_lines(spark, source, settings, sections)
        .drop("customer_id")
        .withColumnRenamed("group_emails", "recipient")
        .fillna({"recipient": mail.desk})
    )
    recipients_df = rows_df.groupBy("recipient").agg(
        F.collect_set("section_no").alias("filled")
    )

    has_rows = F.array_contains("filled", F.col("section_no"))
    opening = of_section(section.opening for section in sections)
    header_parts = [
        F.when(F.col("section_no") == 1, INTRO.format(day_shift=settings.day_shift)),
        F.concat(opening, escaped(F.col("recipient")), F.lit("<br>")),
        F.when(has_rows, "<table>").otherwise(NO_DATA),
        F.when(has_rows, of_section(section.table_header for section in sections)),
    ]
    layout = F.array(*header_parts, F.lit(None), F.when(has_rows, "</table>"))
    template_df = (
        recipients_df.withColumn(
            "section_no", F.expr(f"explode(sequence(1, {len(sections)}))")
        )
        .select("recipient", "section_no", F.posexplode(layout).alias("part", "html"))
        .filter("html IS NOT NULL")
    )
    lines_df = union_by_name(
        [template_df, rows_df.withColumn("part", F.lit(len(header_parts)))]
    )
    lines_df = replicate_with_row_numbers(
        lines_df, ["recipient"], ["section_no", "part", *ROW_ORDER]
    )
    lines_df = lines_df.select("recipient", "line_no", "html")

    envelope_df = recipients_df.select("recipient").withColumns(
        _build_headers(mail, settings)
    )
    outbox = Outbox(spark, target, RECIPIENT_CHANNEL)
    outbox.publish(settings.today, {"envelope": envelope_df, "lines": lines_df})
    return outbox.read("lines", settings.today).drop("run_date")


def mailbox_digest_pages(
    spark: SparkSession,
    source: TableSource,
    settings: Settings = DEFAULT_SETTINGS,
    target: OutputPath = None,
    mail: Mail = Mail(),
    sections: Sequence[Section] = ALL_SECTIONS,
    rows_per_page: int = ROWS_PER_PAGE,
) -> DataFrame:
    """Paginate each mailbox's report rows into HTML tables small enough to email.

    Publishes the pages to the outbox as the ``pages`` table. No more than one page is aggregated
    into a single value, regardless of how many rows a mailbox receives.
    """
    group_keys = ["mailbox", "section_no"]
    rows_df = (
        materialized(
            section_lines(spark, source, settings, sections).drop("customer_id")
        )
        .withColumn(
            "mailbox", F.explode(parse_recipients_or_default("group_emails", mail.desk))
        )
        .drop("group_emails")
    )

    def page_number(line_no: str) -> Column:
        return F.expr(f"int(({line_no} - 1) div {rows_per_page} + 1)")

    page_counts_df = rows_df.groupBy(*group_keys).agg(
        page_number("sum(copies)").alias("page_count")
    )
    table_html = F.concat(
        of_section(f"<table>{section.table_header}" for section in sections),
        F.expr("listagg(html) WITHIN GROUP (ORDER BY line_no)"),
        F.lit("</table>"),
    )
    pages_df = (
        replicate_with_row_numbers(rows_df, group_keys, ROW_ORDER)
        .groupBy(*group_keys, page_number("line_no").alias("page_no"))
        .agg(
            F.count("*").cast("int").alias("row_count"), table_html.alias("table_html")
        )
        .join(page_counts_df, group_keys)
        .select(*group_keys, "page_no", "page_count", "row_count", "table_html")
    )

    outbox = Outbox(spark, target, MAILBOX_CHANNEL)
    outbox.publish(
        settings.today, {"pages": pages_df.withColumns(_build_headers(mail, settings))}
    )
    return outbox.read("pages", settings.today).select(*pages_df.columns)
