"""Detect notices that were missed, duplicated or misrouted due to changes between two extracts.

Each item's notice is sent on a single day. If its end date or assigned staff change around that
day, the notice is skipped, sent twice, or sent to staff no longer responsible for the customer.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.extracts.later import open_later
from lapsewatch.functions.dates import due_between
from lapsewatch.functions.text import parse_recipients_or_default
from lapsewatch.operators.joins import skew_join, union_by_name
from lapsewatch.plans.recipients import build_recipient_lists
from lapsewatch.plans.register import (
    ITEM_KINDS,
    device_items,
    document_items,
    get_live_items,
    filter_known_customers,
    get_candidate_items,
)
from lapsewatch.session import run_concurrently
from lapsewatch.settings import DEFAULT_SETTINGS, LATER_NOW, Mail, Settings
from lapsewatch.sinks.outbox import Outbox
from lapsewatch.sinks.scratch import OutputPath, materialized, scratch_scope
from lapsewatch.sources.tables import TableSource, Tables

HANDOVER_CHANNEL = "handover"


def snapshot_differences(
    spark: SparkSession,
    source: TableSource,
    settings: Settings = DEFAULT_SETTINGS,
    later: TableSource | None = None,
    later_now: datetime = LATER_NOW,
) -> DataFrame:
    """Return the contracts, addresses and attributes whose end date moved across a notice day.

    A due date has *passed* if its notice day is before the later extract. The ``effect`` is
    ``skipped`` if the new due date has passed and the old one either had not or did not exist, and
    ``repeated`` if only the old one had passed. Subscriptions are covered by a separate feed.
    """
    first_pending_due_date = settings.on_later_day(later_now).due_day
    extracts = Tables.open(spark, source), open_later(spark, source, later)

    def load_items(tables: Tables) -> DataFrame:
        items_df = get_candidate_items(
            tables, settings, finders=(document_items, device_items)
        )
        items_df = filter_known_customers(items_df.drop("end_ts"), tables)
        kind_no = F.array_position(F.lit(list(ITEM_KINDS)), F.col("kind"))
        return items_df.withColumns(
            {"kind_no": kind_no, "due_day": F.unix_date("due_date")}
        )

    old_df = load_items(extracts[0])
    new_df = materialized(load_items(extracts[1]))
    item_keys = ["kind_no", "item_id"]
    changed_df = materialized(
        union_by_name(
            [
                old_df.withColumn("is_new", F.lit(False)),
                new_df.withColumn("is_new", F.lit(True)),
            ]
        )
        .groupBy(*item_keys, "due_day", "due_date")
        .agg(F.min("is_new").alias("is_new"), F.max("is_new").alias("in_new"))
        .filter("is_new = in_new")
    )
    old_dates_df = (
        changed_df.filter("NOT is_new")
        .groupBy(*item_keys)
        .agg(F.min("due_date").alias("old_due_date"))
    )

    new_date_passed = F.col("due_date") < first_pending_due_date
    old_date_passed = (F.col("old_due_date") < first_pending_due_date).eqNullSafe(True)
    effects_df = (
        skew_join(changed_df.filter("is_new"), old_dates_df, item_keys, "left")
        .filter(new_date_passed != old_date_passed)
        .withColumn("effect", F.when(new_date_passed, "skipped").otherwise("repeated"))
    )
    columns = [
        "kind",
        "item_id",
        "customer_id",
        "due_date AS new_due_date",
        "old_due_date",
    ]
    affected_df = skew_join(
        new_df.drop("due_date"), effects_df, [*item_keys, "due_day"]
    )
    affected_df = materialized(affected_df.selectExpr(*columns, "effect").distinct())
    recipients_df = build_recipient_lists(
        extracts[1], settings.codes, among=affected_df
    ).drop("group_names")
    return skew_join(affected_df, recipients_df, "customer_id", "left")


def notice_handover(
    spark: SparkSession,
    source: TableSource,
    settings: Settings = DEFAULT_SETTINGS,
    target: OutputPath = None,
    mail: Mail = Mail(),
    later: TableSource | None = None,
    later_now: datetime = LATER_NOW,
) -> DataFrame:
    """Notify newly assigned staff of upcoming expiries whose only notice was sent to others.

    Returns one row per already notified item and mailbox that is now responsible for it but did not
    receive the notice. The ``cause`` is ``new_staff`` if the customer already had the item, and
    ``new_customer`` otherwise. The rows are published to the outbox as the ``notices`` table, under
    the date of the later extract.
    """
    extracts = Tables.open(spark, source), open_later(spark, source, later)
    run_settings = settings, settings.on_later_day(later_now)

    def is_already_notified(end_col: str) -> Column:
        return due_between(
            end_col, run_settings[1].today, run_settings[1].due_day - timedelta(days=1)
        )

    def get_item_mailboxes(extract: tuple[Tables, Settings]) -> DataFrame:
        tables, extract_settings = extract
        items_df = materialized(
            get_live_items(tables, extract_settings, is_already_notified)
        )
        recipients_df = build_recipient_lists(
            tables, extract_settings.codes, among=items_df
        )
        joined_df = skew_join(items_df, recipients_df, "customer_id", "left")
        mailbox = F.explode(parse_recipients_or_default("group_emails", mail.desk))
        return materialized(
            joined_df.select(*items_df.columns, mailbox.alias("mailbox"))
        )

    outbox = Outbox(spark, target, HANDOVER_CHANNEL)
    with scratch_scope():
        old_df, new_df = run_concurrently(
            spark, get_item_mailboxes, zip(extracts, run_settings)
        )
        notice_keys = ["kind", "item_id", "due_date"]
        old_owners_df = old_df.select(
            *notice_keys, "customer_id", F.lit("new_staff").alias("cause")
        ).distinct()
        # Materialize so that each join gets its own shuffle, in which skewed keys can be split.
        notified_mailboxes_df = materialized(
            old_df.select(*notice_keys, "mailbox").distinct()
        )
        sent_notices_df = materialized(
            notified_mailboxes_df.select(*notice_keys).distinct()
        )
        handover_df = (
            new_df.join(
                notified_mailboxes_df, notified_mailboxes_df.columns, "left_anti"
            )
            .join(sent_notices_df, notice_keys, "left_semi")
            .join(old_owners_df, [*notice_keys, "customer_id"], "left")
            .select(
                "mailbox",
                "kind",
                "customer_id",
                "item_id",
                "end_ts",
                F.date_sub("due_date", settings.day_shift).alias("notice_date"),
                F.coalesce("cause", F.lit("new_customer")).alias("cause"),
            )
        )
        headers = {"subject": F.lit(mail.subject), "sender": F.lit(mail.sender)}
        outbox.publish(later_now.date(), {"notices": handover_df.withColumns(headers)})
    return outbox.read("notices", later_now.date()).select(*handover_df.columns)
