"""Compare deterministic jobs with their reference SQL definitions."""

import pytest

from lapsewatch.catalog import JOBS
from lapsewatch.definitions import has_definition
from tests.awkward import generate_edge_case_tables
from tests.support import assert_matches_definition, sample_folder, write_tables

JOBS_WITH_DEFINITION = [name for name in JOBS if has_definition(name)]
REPORT_AND_REGISTER_JOBS = [
    "expiring_contracts",
    "expiring_contracts_by_attr",
    "expiring_subscriptions",
    "expiring_devices",
    "expiring_devices_by_attr",
    "live_expiry_items",
]
SCAN_JOBS = [
    "change_feed_conflicts",
    "mailbox_digest_pages",
    "overlapping_subscriptions",
    "recipient_digests",
    "service_coverage_periods",
    "stream_customer_change_bursts",
    "subscription_end_history",
    "subscription_renewals",
]


@pytest.mark.parametrize("name", REPORT_AND_REGISTER_JOBS)
def test_matches_definition_on_sample_data(spark, name):
    folder = sample_folder("sf0.01")
    assert assert_matches_definition(JOBS[name](spark, folder), name, folder) > 0


@pytest.fixture(scope="module")
def lopsided(tmp_path_factory):
    """Write skewed tables.

    A third of the terms share one service line, and a third of the changes share one subscription.
    """
    tables = generate_edge_case_tables(seed=2)
    tables["subscriptions"] = [
        (
            (row[0], 1, 1, row[3], None, row[5], "Internet", *row[7:])
            if row[0] % 3 == 0
            else row
        )
        for row in tables["subscriptions"]
    ]
    tables["subscription_changes"] = [
        (*row[:4], 260, *row[5:]) if row[0] % 3 == 0 else row
        for row in tables["subscription_changes"]
    ]
    return write_tables(tmp_path_factory.mktemp("lopsided"), **tables)


@pytest.mark.parametrize("name", SCAN_JOBS)
def test_matches_definition_when_skewed_groups_are_sliced(
    spark, lopsided, sliced, name
):
    assert assert_matches_definition(JOBS[name](spark, lopsided), name, lopsided) > 0
