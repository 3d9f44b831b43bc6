import csv
from collections import Counter
from dataclasses import replace
from datetime import date
from itertools import product

import pytest

from lapsewatch import BillingCodes, Corrections, Settings, Tables, reports
from lapsewatch.plans.register import get_live_items
from lapsewatch.plans.watched import on_due_day
from lapsewatch.reports.stored import run_stored_query
from lapsewatch.settings import DEFAULT_SETTINGS
from tests.support import (
    parse_ts,
    get_final_plan,
    sample_folder,
    collect_tuples,
    write_tables,
)

DUE = parse_ts("2024-04-30")
NOON = parse_ts("2024-04-30 12:00")
EVE = parse_ts("2024-04-29 23:59:59")
LAST = parse_ts("2024-04-30 23:59:58")
MISSING_LABEL = "Отсутствует"
BOTH_GROUPS = ("КМ-South, АО_North", "z@example.org, a@example.org")
SOUTH = ("КМ-South", "a@example.org")
NOBODY = (None, None)

ROUTER_ROW = (1, 100, "Alpha", "ACC-1", "C10", "L10", "Router", DUE, *BOTH_GROUPS)
SWITCH_ROW = (
    2,
    101,
    "Beta",
    "ACC-2",
    MISSING_LABEL,
    MISSING_LABEL,
    "Switch",
    DUE,
    *SOUTH,
)
MODEM_ROW = (
    3,
    102,
    "Gamma",
    "ACC-3",
    MISSING_LABEL,
    MISSING_LABEL,
    "Modem",
    DUE,
    *NOBODY,
)


def settings_with_corrections(**corrections):
    return replace(DEFAULT_SETTINGS, corrections=Corrections(**corrections))


def test_expiring_contracts_include_only_direct_addenda_of_ended_contracts(
    spark, handmade
):
    assert collect_tuples(reports.expiring_contracts(spark, handmade)) == [
        (1, 10, "Alpha", "ACC-1", "C10", "L10", EVE, *BOTH_GROUPS),
        (2, 20, "Beta", "C14", "A20", MISSING_LABEL, DUE, *SOUTH),
        (3, 11, "Gamma", "ACC-3", "C11", MISSING_LABEL, LAST, *NOBODY),
    ]


def test_ended_addendum_inherits_attribute_date_from_parent_contract(spark, handmade):
    assert collect_tuples(reports.expiring_contracts_by_attr(spark, handmade)) == [
        (2, 12, "Beta", "ACC-2", "C12", "L12", NOON, *SOUTH),
        (2, 22, "Beta", "C12", "A22", "L22", NOON, *SOUTH),
    ]


def test_excludes_add_ons_and_subscriptions_without_document(spark, handmade):
    assert collect_tuples(reports.expiring_subscriptions(spark, handmade)) == [
        (2, 7, "Beta", "ACC-2", "C11", None, "Switch", "VPN", DUE, *SOUTH)
    ]


def test_device_rows_repeat_per_active_address_unless_all_subscriptions_have_end_dates(
    spark, handmade
):
    report = reports.expiring_devices(spark, handmade)
    assert collect_tuples(report) == [
        ROUTER_ROW,
        ROUTER_ROW,
        SWITCH_ROW,
        MODEM_ROW,
        MODEM_ROW,
    ]


def test_device_row_counts_match_expected_join_fanout(spark, tmp_path):
    owners = []
    addresses = []
    subscriptions = []
    expected = Counter()
    cases = product((1, 2), (1, 2), (0, 1, 2), (0, 3), (0, 1, 3), (0, 2))
    for device_id, (
        customer_id,
        n_owners,
        n_due,
        n_later,
        n_open_ended,
        n_dated,
    ) in enumerate(cases):
        owners += [(device_id, customer_id)] * n_owners
        addresses += [
            (device_id, 1, "Y", end_ts)
            for end_ts in [DUE] * n_due + [parse_ts("2025-01-01")] * n_later
        ]
        for end_ts in [None] * n_open_ended + [DUE] * n_dated:
            subscriptions.append(
                (len(subscriptions), customer_id, device_id, *[None] * 5, end_ts)
            )
        # Customer 2 appears twice in the customers table, so the ID is also its row count.
        due_rows, active_rows = (
            n_owners * customer_id * n_addresses
            for n_addresses in (n_due, n_due + n_later)
        )
        fanout = (
            active_rows * n_open_ended
            if n_open_ended
            else 1 if n_dated else active_rows
        )
        expected[device_id] = due_rows * fanout
    source = write_tables(
        tmp_path,
        customers=[(1, None, None), (2, None, None), (2, None, None)],
        device_owners=owners,
        device_addresses=addresses,
        subscriptions=subscriptions,
    )
    assert (
        Counter(
            row[1] for row in collect_tuples(reports.expiring_devices(spark, source))
        )
        == expected
    )


def test_device_attributes_require_monitored_type_and_text_value(spark, handmade):
    modem_row = (*MODEM_ROW[:7], EVE, *NOBODY)
    assert collect_tuples(reports.expiring_devices_by_attr(spark, handmade)) == [
        ROUTER_ROW,
        modem_row,
    ]


def test_fix_addendum_account_reports_correct_account(spark, handmade):
    report = reports.expiring_contracts(
        spark, handmade, settings_with_corrections(fix_addendum_account=True)
    )
    assert [row[3] for row in collect_tuples(report)] == ["ACC-1", "ACC-2", "ACC-3"]


def test_corrections_deduplicate_device_rows_and_count_future_subscriptions(
    spark, handmade
):
    settings = settings_with_corrections(dedupe=True, count_future_subscriptions=True)
    switch_row = (*SWITCH_ROW[:4], "C11", *SWITCH_ROW[5:])
    assert collect_tuples(reports.expiring_devices(spark, handmade, settings)) == [
        ROUTER_ROW,
        switch_row,
        MODEM_ROW,
    ]


def test_current_time_boundary_is_inclusive_for_devices_and_exclusive_for_contracts(
    spark, handmade
):
    settings = Settings(DUE, day_shift=0)
    assert [
        row[1]
        for row in collect_tuples(reports.expiring_contracts(spark, handmade, settings))
    ] == [11]
    assert collect_tuples(
        reports.expiring_devices_by_attr(spark, handmade, settings)
    ) == [ROUTER_ROW]


def test_billing_codes_are_configurable(spark, handmade):
    settings = replace(
        DEFAULT_SETTINGS, codes=BillingCodes(active_state=2, staff_prefixes=("КМ",))
    )
    assert collect_tuples(
        reports.contracts_ending_within(spark, handmade, settings, days=200)
    ) == [(1, 13, "Alpha", "ACC-1", "C13", "L13", DUE, *SOUTH)]


@pytest.mark.parametrize(
    ("report", "column"),
    [
        (reports.subscriptions_ending_within, "end_ts"),
        (reports.devices_ending_within, "customer_id"),
    ],
)
def test_rows_are_sorted_across_partitions(spark, sliced, report, column):
    values = report(spark, sample_folder("sf0.001")).toArrow()[column].to_pylist()
    assert len(set(values)) > 10 and values == sorted(values)


def test_due_date_and_code_filters_are_pushed_down(spark, handmade):
    plan = get_final_plan(
        get_live_items(
            Tables.open(spark, handmade), DEFAULT_SETTINGS, on_due_day(DEFAULT_SETTINGS)
        )
    )
    for filter_args in (
        "attr_code,END_DATE_OF_CONTRACT",
        "state_id,1",
        "is_main,Y",
        "addr_type_id,1",
    ):
        assert f"EqualTo({filter_args})" in plan
    for end_column in ("end_ts", "date_value"):
        assert f"GreaterThanOrEqual({end_column},2024-04-29T23:59:59)" in plan
        assert f"LessThan({end_column},2024-04-30T23:59:59)" in plan
    for slow_operator in ("Cartesian", "NestedLoop", "Python", "SinglePartition"):
        assert slow_operator not in plan


def test_stored_queries_use_bind_parameters(spark, handmade):
    query = "SELECT customer_id FROM {customers} WHERE legal_name = :name"
    assert collect_tuples(
        run_stored_query(spark, handmade, query, {"name": "Beta"})
    ) == [(2,)]
    # Simulated SQL injection attempt.
    assert (
        collect_tuples(
            run_stored_query(spark, handmade, query, {"name": "' OR '' = '"})
        )
        == []
    )
