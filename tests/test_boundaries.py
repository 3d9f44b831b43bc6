"""Boundary tests with hand-computed results and a row on each side of every boundary. All data is synthetic."""

from datetime import date

from lapsewatch import audits, changes, outlook, terms
from tests.handmade import (
    DUE_TS,
    END_CODE,
    END_TYPE,
    NOW,
    change,
    make_document,
    make_subscription,
)
from tests.support import assert_same_rows, parse_ts


def test_unannounced_expiries_cover_every_kind_and_reason(result_of):
    result_df = result_of(
        audits.unannounced_expiries,
        customers=[(1, "Alpha", "1")],
        billing_docs=[
            *(
                make_document(n, parent, end=DUE_TS)
                for n, parent in [(10, None), (11, 10), (12, 11)]
            ),
            make_document(13, parent=12),
            make_document(14, parent=10, state=2, end=DUE_TS),
            *(
                make_document(n, parent, end=DUE_TS)
                for n, parent in [(20, None), (21, 20), (31, 30), (41, 40)]
            ),
            make_document(30, state=3),
            make_document(50),
            make_document(51, parent=50),
            make_document(60, parent=60, end=DUE_TS),
            make_document(70, end=NOW),
            make_document(71, end="2024-04-30 23:59:59"),
        ],
        doc_parties=[(10, 1), (20, 99), (30, 1), (50, 1)],
        doc_attrs=[
            *((n, END_CODE, DUE_TS) for n in (10, 20, 30, 40)),
            (50, f" {END_CODE.lower()}", DUE_TS),
            (10, END_CODE.lower(), DUE_TS),
        ],
        subscriptions=[
            make_subscription(1, DUE_TS, doc=10),
            make_subscription(2, DUE_TS, doc=999),
            make_subscription(3, DUE_TS, doc=10, customer=99),
            make_subscription(4, DUE_TS, parent=1),
            make_subscription(5, NOW),
        ],
        device_owners=[(1, 1), (2, 1)],
        device_addresses=[
            (1, 1, "Y", DUE_TS),
            (2, 1, "y ", DUE_TS),
            (3, 1, "Y", NOW),
            (4, 2, "Y", DUE_TS),
        ],
        device_attrs=[
            (1, END_TYPE, DUE_TS, "set"),
            (2, END_TYPE, DUE_TS, ""),
            (3, END_TYPE, NOW, "set"),
        ],
    )
    shared_contract_reasons = {
        12: "deep_addendum",
        20: "no_customer",
        21: "no_customer",
        31: "inactive_contract",
        41: "missing_contract",
    }
    reasons_by_kind = {
        "contract": shared_contract_reasons | {60: "deep_addendum"},
        "contract_attr": shared_contract_reasons
        | {13: "deep_addendum", 50: "misspelled_code", 51: "misspelled_code"},
        "subscription": {2: "missing_document", 3: "no_customer"},
        "device": {2: "misspelled_code", 3: "no_customer"},
        "device_attr": {2: "hidden", 3: "no_customer"},
    }
    expected = [
        (kind, *item)
        for kind, reasons in reasons_by_kind.items()
        for item in reasons.items()
    ]
    assert_same_rows(result_df.drop("end_ts"), expected)


def test_survival_includes_lapse_at_horizon_and_censors_at_current_time(result_of):
    periods = [
        ("2023-01-01", "2023-01-31"),  # lapsed after 30 days
        ("2023-12-01", NOW),  # lapsed after 31 days, exactly at NOW
        ("2023-12-02", "2024-01-01 09:00:01"),  # censored after 30 days
        ("2023-01-01", None),  # censored after 365 days
        (NOW, None),  # excluded: did not start before NOW
    ]
    rows = [
        make_subscription(n, end, begin, customer=n)
        for n, (begin, end) in enumerate(periods)
    ]
    rows.append(make_subscription(9, "2020-01-02", "2020-01-01", service="Gone"))
    assert_same_rows(
        result_of(terms.service_survival, subscriptions=rows),
        [
            ("Net", 30, 4, 1, 3 / 4),
            *(("Net", days, 1, 2, 3 / 4 * 1 / 2) for days in (120, 365)),
            *(("Net", days, 0, 2, 3 / 4 * 1 / 2) for days in (730, 1095)),
            *(("Gone", days, 0, 1, 0.0) for days in (30, 120, 365, 730, 1095)),
        ],
    )


def test_daily_counts_include_subscriptions_active_at_start_of_day(result_of):
    rows = [
        make_subscription(1, "2024-01-03", begin="2024-01-02"),
        make_subscription(2, "2024-01-03 00:00:01", begin="2024-01-02 00:00:01"),
        make_subscription(3, "2024-01-02 00:00:01", parent=1),
        make_subscription(4, None, begin="2024-12-31", customer=None),
        make_subscription(5, "2024-02-01", begin="2024-03-01", service="net"),
        make_subscription(6, None, service=""),
    ]
    daily_counts_df = result_of(
        terms.running_subscriptions_by_day, subscriptions=rows * 2
    )
    assert daily_counts_df.count() == 2 * 366
    assert_same_rows(
        daily_counts_df.filter("running_count + customer_count <> 0"),
        [
            ("Net", date(2024, 1, 1), 1, 1),
            ("Net", date(2024, 1, 2), 2, 1),
            ("Net", date(2024, 1, 3), 1, 1),
            ("Net", date(2024, 12, 31), 1, 0),
        ],
    )


def test_due_subscriptions_use_latest_change_received_by_run_start(result_of):
    result_df = result_of(
        changes.due_subscriptions_as_known,
        subscriptions=[
            make_subscription(1, "2024-04-29 23:59:59"),
            make_subscription(2, "2024-05-02"),
            make_subscription(3, "2024-05-02"),
            make_subscription(5, "2024-05-02", parent=1),
            make_subscription(6, "2024-05-30 23:59:58"),
            make_subscription(7, "2024-05-30 23:59:59"),
        ],
        subscription_changes=[
            change(1, "U", make_subscription(1, "2024-05-05", customer=2)),
            change(
                2,
                "D",
                make_subscription(2, "2024-05-02"),
                received="2024-01-03 09:00:00",
            ),
            change(
                3,
                "D",
                make_subscription(3, "2024-05-02"),
                received="2024-01-03 09:00:01",
            ),
            change(4, "U", make_subscription(4, "2024-05-09"), made="2024-01-04"),
            change(5, "U", make_subscription(4, "2024-05-10"), made="2024-01-04"),
            change(6, "I", make_subscription(4, "2024-05-11"), received="2024-01-06"),
        ],
    )
    expected_notices = [(1, 1, 1), (6, 1, 2), (3, 3, 1), (11, 4, 1), (31, 6, 1)]
    assert_same_rows(
        result_df.drop("end_ts"),
        [(date(2024, 1, day), *ids) for day, *ids in expected_notices],
    )


def test_notice_corrections_cover_every_reason(result_of):
    later = "2024-04-30 23:59:59"
    earlier = "2024-04-29 23:59:58"
    same_day = "2024-04-29 23:59:59"
    result_df = result_of(
        changes.notice_corrections,
        subscriptions=[
            *(make_subscription(n, DUE_TS) for n in range(1, 9)),
            make_subscription(9, None),
        ],
        subscription_changes=[
            change(1, "D", make_subscription(1, DUE_TS)),
            change(2, "U", make_subscription(2, None, parent=1, customer=2)),
            change(3, "U", make_subscription(3, later, parent=1)),
            change(4, "U", make_subscription(4, earlier)),
            change(5, "U", make_subscription(5, DUE_TS, parent=1)),
            change(6, "U", make_subscription(6, same_day)),
            change(7, "D", make_subscription(7, DUE_TS)),
            change(8, "I", make_subscription(7, DUE_TS)),
            change(9, "U", make_subscription(9, DUE_TS, customer=2)),
            change(10, "I", make_subscription(10, DUE_TS)),
        ],
    )
    assert_same_rows(
        result_df,
        [
            (1, "deleted", 1, parse_ts(DUE_TS), None),
            (2, "open_ended", 1, parse_ts(DUE_TS), None),
            (3, "extended", 1, parse_ts(DUE_TS), parse_ts(later)),
            (4, "shortened", 1, parse_ts(DUE_TS), parse_ts(earlier)),
            (5, "now_child", 1, parse_ts(DUE_TS), parse_ts(DUE_TS)),
            (9, "missed", 2, None, parse_ts(DUE_TS)),
            (10, "missed", 1, None, parse_ts(DUE_TS)),
        ],
    )


def test_misnamed_staff_groups_flag_loose_matches_and_near_misses(result_of):
    names = [
        "АО_right",
        "КМ-loose",
        " aо_mixed",
        "YPП_latin",
        "АО",
        "\tАО_tab",
        None,
        "УРПx",
    ]
    result_df = result_of(
        audits.misnamed_staff_groups,
        manager_groups=[(n, name, None) for n, name in enumerate(names)],
        group_members=[(1, 0), (1, 1), (2, 1), (2, 1), (2, 2), (3, 2), (3, 3), (3, 4)],
    )
    expected_problems = {
        1: ("loose_match", 2, 1),
        2: ("missed", 2, 1),
        3: ("missed", 1, 1),
        7: ("loose_match", 0, 0),
    }
    assert_same_rows(
        result_df, [(n, names[n], *problem) for n, problem in expected_problems.items()]
    )


def test_flags_subscriptions_exceeding_earliest_coverage_end_by_over_one_second(
    result_of,
):
    past = "2023-01-01"
    just_after = "2024-04-30 00:00:01.000001"
    result_df = result_of(
        audits.subscriptions_outliving_cover,
        billing_docs=[make_document(1, state=3, end=DUE_TS), make_document(2)],
        device_addresses=[
            (1, 1, "Y", past),
            (1, 1, "Y", DUE_TS),
            (2, 1, "Y", past),
            (2, 1, "N", None),
            (3, 1, "Y", past),
            (3, 1, "Y", None),
        ],
        subscriptions=[
            make_subscription(1, "2024-04-30 00:00:01", doc=1),
            make_subscription(2, just_after, doc=1, device=1, parent=1),
            make_subscription(3, None, doc=1, device=2),
            make_subscription(4, None, doc=2, device=3),
            make_subscription(5, NOW, device=2),
        ],
    )
    expected = [
        (2, 1, parse_ts(just_after), "document", parse_ts(DUE_TS)),
        (3, 1, None, "address", parse_ts(past)),
    ]
    assert_same_rows(result_df, expected)


def test_term_counts_as_renewed_if_successor_starts_within_grace_period(result_of):
    def term(n, begin, end, **kwargs):
        return make_subscription(n, end, begin, doc=1, **kwargs)

    result_df = result_of(
        terms.expiring_without_renewal,
        customers=[(1, "Alpha", "1"), (2, "Beta", "2")],
        billing_docs=[make_document(1)],
        subscriptions=[
            term(1, "2023-01-01", "2024-01-31 23:59:59", device=1),
            term(2, "2024-03-02", None, device=1),
            term(3, "2023-01-01", "2024-02-01", device=2, service="TV"),
            term(4, "2024-03-03", None, device=2, service="TV"),
            term(5, None, DUE_TS),
            term(6, None, "2024-04-30 00:00:01", customer=2),
        ],
    )
    assert_same_rows(
        result_df, [(1, "Alpha", 2, 1, parse_ts("2024-02-01"), "Net; TV", None)]
    )


def test_counts_notices_per_mailbox_for_upcoming_runs(result_of):
    end_timestamps = [
        "2024-04-29 23:59:58",
        "2024-04-29 23:59:59",
        DUE_TS,
        "2024-05-30 23:59:58",
        "2024-05-30 23:59:59",
    ]
    result_df = result_of(
        outlook.mailbox_notice_load,
        customers=[(1, "Alpha", "1"), (2, "Beta", "2")],
        manager_groups=[(1, "АО_1", "A@example.org, a@example.org")],
        group_members=[(1, 1)],
        billing_docs=[make_document(1)],
        subscriptions=[
            *(make_subscription(n, end, doc=1) for n, end in enumerate(end_timestamps)),
            make_subscription(9, DUE_TS, doc=1, customer=2),
        ],
    )
    assert_same_rows(
        result_df,
        [
            ("a@example.org", date(2024, 1, 1), 2, 1),
            ("a@example.org", date(2024, 1, 31), 1, 1),
            ("desk@billing.example", date(2024, 1, 1), 1, 1),
        ],
    )


def test_detects_every_change_feed_conflict_type(result_of):
    operations = [("I", 1), ("U", 2), ("D", 3), ("x", 4), ("D", 5), ("I", 5), ("U", 6)]
    change_feed = [
        change(change_id, op, make_subscription(n, None))
        for change_id, (op, n) in enumerate(operations, 1)
    ]
    change_feed.append(
        change(
            8,
            "U",
            make_subscription(6, None),
            made="2024-01-01 10:00",
            received="2024-01-03",
        )
    )
    result_df = result_of(
        changes.change_feed_conflicts,
        subscriptions=[make_subscription(n, None) for n in (1, 5, 6)],
        subscription_changes=change_feed * 2,
    )
    expected_problems = [
        "insert_of_existing",
        "update_of_missing",
        "delete_of_missing",
        "unknown_type",
    ]
    assert_same_rows(
        result_df.select("change_id", "problem"),
        [*enumerate(expected_problems, 1), (8, "overtaken")],
    )
