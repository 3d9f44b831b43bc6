"""Tests that compare two small, hand-checked extracts. All names and addresses are synthetic."""

from datetime import date

import pytest

from lapsewatch import extracts
from tests.support import assert_same_rows, parse_ts, write_tables

CUSTOMERS = [(1, "Alpha", "1"), (2, "Beta", "2"), (3, "Gamma", "3")]
# PASSED is the last end timestamp whose notice date precedes the later extract.
# OPEN is the first whose notice date does not.
PASSED = "2024-05-30 23:59:58"
OPEN = "2024-05-30 23:59:59"


def make_addresses(*device_ends):
    return [(device, 1, "Y", end) for device, end in device_ends]


def test_detects_end_date_changes_that_skip_or_repeat_a_notice(spark, tmp_path):
    shared_tables = {
        "customers": CUSTOMERS,
        "device_owners": [(n, 1) for n in range(9)],
    }
    march, july = "2024-03-01", "2024-07-01"
    before = make_addresses((1, OPEN), (2, PASSED), (3, march), (4, OPEN))
    before += make_addresses((6, "2024-04-30"), (7, march), (7, OPEN))
    after = make_addresses((1, PASSED), (2, OPEN), (3, PASSED), (4, july), (5, PASSED))
    after += make_addresses((6, "2024-04-29 23:59:59"), (7, july), (8, OPEN))
    staff_tables = {
        "manager_groups": [(1, "АО_1", "new@example.org")],
        "group_members": [(1, 1)],
    }
    result_df = extracts.snapshot_differences(
        spark,
        write_tables(tmp_path / "earlier", **shared_tables, device_addresses=before),
        later=write_tables(
            tmp_path / "later", **shared_tables, **staff_tables, device_addresses=after
        ),
    )
    expected_diffs = [
        (1, date(2024, 5, 30), date(2024, 5, 31), "skipped"),
        (2, date(2024, 5, 31), date(2024, 5, 30), "repeated"),
        (5, date(2024, 5, 30), None, "skipped"),
        (7, date(2024, 7, 1), date(2024, 3, 1), "repeated"),
    ]
    assert_same_rows(
        result_df,
        [("device", n, 1, *diff, "new@example.org") for n, *diff in expected_diffs],
    )


def test_handover_sends_notices_only_to_mailboxes_not_yet_notified(spark, tmp_path):
    addresses = make_addresses(
        (1, PASSED), (1, OPEN), (1, "2024-02-01 08:59:59"), (2, PASSED), (3, PASSED)
    )
    earlier = write_tables(
        tmp_path / "earlier",
        customers=CUSTOMERS,
        manager_groups=[(1, "АО_1", "old@example.org")],
        group_members=[(1, 1), (2, 1)],
        device_owners=[(1, 1), (2, 1), (3, 1), (4, 1)],
        device_addresses=addresses,
    )
    later = write_tables(
        tmp_path / "later",
        customers=CUSTOMERS,
        manager_groups=[
            (1, "АО_1", " OLD@example.org"),
            (2, "АО_2", "new@example.org"),
        ],
        group_members=[(1, 1), (1, 2), (2, 1)],
        device_owners=[(1, 1), (2, 2), (3, 3), (4, 1)],
        device_addresses=addresses + make_addresses((4, PASSED)),
    )
    notice = parse_ts(PASSED), date(2024, 1, 31)
    assert_same_rows(
        extracts.notice_handover(
            spark, earlier, target=tmp_path / "outbox", later=later
        ),
        [
            ("new@example.org", "device", 1, 1, *notice, "new_staff"),
            ("desk@billing.example", "device", 3, 3, *notice, "new_customer"),
        ],
    )
    assert [path.name for path in (tmp_path / "outbox").glob("*/*")] == [
        "run_date=2024-02-01"
    ]
