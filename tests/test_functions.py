import random
from datetime import date, time, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from lapsewatch.functions import dates, text
from lapsewatch.settings import DEFAULT_SETTINGS, Settings
from tests.support import parse_ts, make_df, collect_tuples


def values(spark, inputs, data_type, expression):
    df = make_df(spark, [(value,) for value in inputs], f"value {data_type}")
    return [result for (result,) in collect_tuples(df.select(expression))]


def test_date_predicate_boundaries(spark):
    # Columns: after now, at or after now, due on the due day, due within the look-ahead.
    expected = {
        "2024-01-01 08:59:59": (False, False, False, False),
        "2024-01-01 09:00:00": (False, True, False, False),
        "2024-04-29 23:59:58.999999": (True, True, False, True),
        "2024-04-29 23:59:59": (True, True, True, True),
        "2024-04-30 00:00:00": (True, True, True, True),
        "2024-04-30 00:00:01": (True, True, True, False),
        "2024-04-30 23:59:58.999999": (True, True, True, False),
        "2024-04-30 23:59:59": (True, True, False, False),
    }
    result_df = make_df(
        spark, [(parse_ts(end),) for end in expected], "end timestamp_ntz"
    ).select(
        dates.ends_after("end", DEFAULT_SETTINGS.now),
        dates.ends_at_or_after("end", DEFAULT_SETTINGS.now),
        dates.due_on_day("end", DEFAULT_SETTINGS.due_day),
        dates.due_within("end", DEFAULT_SETTINGS.now, DEFAULT_SETTINGS.day_shift),
    )
    assert collect_tuples(result_df) == list(expected.values())


def test_due_on_day_range_predicate_matches_due_date(spark):
    rng, day = random.Random(0), date(2024, 3, 10)
    end_timestamps = [
        dates.start_of_day(day)
        + timedelta(rng.randint(-1, 2), milliseconds=250 * rng.randint(-9, 9))
        for _ in range(300)
    ]
    expected = [(end + dates.ONE_SECOND).date() for end in end_timestamps]
    assert (
        values(spark, end_timestamps, "timestamp_ntz", dates.due_date("value"))
        == expected
    )
    due_flags = values(
        spark, end_timestamps, "timestamp_ntz", dates.due_on_day("value", day)
    )
    assert due_flags == [due == day for due in expected]


def test_run_includes_arrivals_at_exact_start_time(spark):
    arrivals = [
        parse_ts("2024-01-05 08:59"),
        parse_ts("2024-01-05 09:00"),
        parse_ts("2024-01-05 09:00:00.000001"),
    ]
    run_dates = values(
        spark, arrivals, "timestamp_ntz", dates.first_run_date("value", time(9))
    )
    assert [run_date.day for run_date in run_dates] == [5, 5, 6]


def test_staff_names_require_cyrillic_prefix_and_at_least_one_more_character(spark):
    cases = {
        "АО_x": True,
        "АОx": True,
        "КМ\n": True,
        "АО": False,
        "AO_x": False,
        " УРП_": False,
    }
    predicate = text.extends_prefix(
        F.col("value"), DEFAULT_SETTINGS.codes.staff_prefixes
    )
    assert values(spark, cases, "string", predicate) == list(cases.values())


def test_normalize_name_keeps_only_letters_and_digits(spark):
    cases = {"ООО «Луч-2»": "ооолуч2", "й A²": "иa", "« »": None, None: None}
    assert values(spark, cases, "string", text.normalize_name("value")) == list(
        cases.values()
    )


def test_parse_recipients_splits_trims_and_lowercases_ascii_only(spark):
    # The addresses are synthetic.
    cases = {" A@x , a@X,GRP-1,Ё@x": ["a@x", "Ё@x"], "GRP-1": ["desk"], None: ["desk"]}
    actual = values(
        spark, cases, "string", text.parse_recipients_or_default("value", "desk")
    )
    assert actual == list(cases.values())


def test_parse_date_requires_exact_format_and_valid_date(spark):
    cases = {
        " 29.02.2024 ": date(2024, 2, 29),
        "01.01.0001 23:59:59": date(1, 1, 1),
        "29.02.2023": None,
        "01.01.0000": None,
        "01.01.2024 24:00:00": None,
        "01.01.2024\n": None,
        "1.1.2024": None,
    }
    assert values(spark, cases, "string", text.parse_date("value")) == list(
        cases.values()
    )


def test_settings_reject_time_zone_and_negative_day_shift():
    with pytest.raises(ValueError, match="time zone"):
        Settings(DEFAULT_SETTINGS.now.replace(tzinfo=timezone.utc))
    with pytest.raises(ValueError, match="day_shift"):
        Settings(DEFAULT_SETTINGS.now, day_shift=-1)
