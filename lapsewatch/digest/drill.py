"""A failure recovery drill for the outbox."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from functools import partial
from uuid import uuid4

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.digest.daily import DAILY_CHANNEL, daily_digest_run
from lapsewatch.digest.message import digest_summary
from lapsewatch.session import run_concurrently
from lapsewatch.settings import DEFAULT_SETTINGS, Mail, Settings
from lapsewatch.sinks.outbox import Outbox
from lapsewatch.sinks.scratch import OutputPath, resolve_output_folder
from lapsewatch.sources.tables import TableSource

_INJECTED_FAILURE_MESSAGE = "stopped on purpose by the outbox drill"


def outbox_rerun_after_stop(
    spark: SparkSession,
    source: TableSource,
    settings: Settings = DEFAULT_SETTINGS,
    target: OutputPath = None,
    mail: Mail = Mail(),
    incorrect_day_shift: int = 90,
) -> DataFrame:
    """Verify that interrupted runs and reruns are safe on a given file system.

    Runs the daily job for today with an incorrect look-ahead and for tomorrow with the correct one.
    Today's job is then rerun twice: once with a failure injected mid-write, and once to completion.
    All runs write to a new outbox under ``target``. Returns a summary of its final contents.
    """
    folder = resolve_output_folder(spark, target, "outbox") / f"drill-{uuid4().hex}"
    run_digest = partial(daily_digest_run, spark, source, target=folder.path, mail=mail)
    outbox = Outbox(spark, folder.path, DAILY_CHANNEL)
    tomorrow_settings = replace(settings, now=settings.now + timedelta(days=1))
    run_concurrently(
        spark,
        run_digest,
        [replace(settings, day_shift=incorrect_day_shift), tomorrow_settings],
    )

    today_partition = outbox.dates[settings.today]
    committed_version = today_partition.current().folder.name
    try:
        # The subject is only evaluated when the envelope is written with the rest of the message.
        run_digest(
            settings,
            mail=replace(
                mail, subject=F.raise_error(_INJECTED_FAILURE_MESSAGE).cast("string")
            ),
        )
    except SparkRuntimeException as error:
        if _INJECTED_FAILURE_MESSAGE not in str(error):
            raise
    if today_partition.current().folder.name != committed_version:
        raise RuntimeError(f"a stopped run replaced the message of {settings.today}")

    run_digest(settings)
    return digest_summary(outbox).select(
        "run_date", "section_no", "day_shift", "heading", "row_count", "mailing_list"
    )
