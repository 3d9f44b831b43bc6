"""Tests for jobs that persist state between runs."""

from dataclasses import replace

import pytest

from lapsewatch import Tables
from lapsewatch.audits import unmatched_references
from lapsewatch.changes import notice_ledger_merge
from lapsewatch.changes.notices import merge_run
from lapsewatch.settings import DEFAULT_SETTINGS
from lapsewatch.sinks.folders import Folder
from lapsewatch.sinks.versions import VersionStore


def test_closed_notice_reopens_when_it_reappears(spark, handmade, tmp_path):
    ledger = VersionStore(Folder(spark, tmp_path))
    subscription_df = Tables.open(spark, handmade)["subscriptions"].filter(
        "subscription_id = 7"
    )
    states = []
    for day, batch_df in enumerate(
        [subscription_df, subscription_df.limit(0), subscription_df], 1
    ):
        merge_run(
            ledger,
            batch_df,
            replace(DEFAULT_SETTINGS, now=DEFAULT_SETTINGS.now.replace(day=day)),
        )
        (entry,) = ledger.current().read().collect()
        states.append((entry.first_run.day, entry.last_run.day, entry.status))
    assert states == [(1, 1, "open"), (1, 1, "closed"), (1, 3, "open")]
