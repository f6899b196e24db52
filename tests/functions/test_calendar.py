"""Tests for wall-clock date and time expressions in a session time zone with DST."""

from datetime import date, datetime

from pyspark.sql.functions import array

from spokewise.functions import calendar
from tests.tables import evaluate_expression

NEW_YORK_DST_GAP = datetime(2023, 3, 12, 2, 30)
TIMES = [
    NEW_YORK_DST_GAP,
    datetime(2024, 12, 30),
    datetime(2023, 1, 1, 23, 59, 59),
    datetime(1969, 12, 31, 23, 1),
]


def test_calendar_features_match_python_datetime(spark):
    features = array(*calendar.calendar_features("t").values())
    assert evaluate_expression(spark, features, "t timestamp_ntz", TIMES) == [
        [
            t.hour,
            t.weekday(),
            (t.month + 2) // 3,
            t.month,
            t.year,
            t.timetuple().tm_yday,
            t.day,
            t.isocalendar().week,
        ]
        for t in TIMES
    ]


def test_epoch_hour_round_trip_truncates_to_hour(spark):
    actual = evaluate_expression(
        spark,
        calendar.from_epoch_hour(calendar.to_epoch_hour("t")),
        "t timestamp_ntz",
        TIMES,
    )
    assert actual == [time.replace(minute=0, second=0) for time in TIMES]


def test_combine_date_time_returns_null_for_invalid_input(spark):
    day = date(2023, 3, 12)
    cases = [
        (day, "2:30"),
        (day, "24:00"),
        (day, "8.30"),
        (day, "8:5"),
        (day, None),
        (None, "8:30"),
    ]
    assert (
        evaluate_expression(
            spark, calendar.combine_date_time("d", "t"), "d date, t string", cases
        )
        == [NEW_YORK_DST_GAP] + [None] * 5
    )


def test_seconds_between_ignores_dst_transitions(spark):
    cases = [(datetime(2023, 3, 12, 1), datetime(2023, 3, 12, 4, 0, 0, 500_000))]
    assert evaluate_expression(
        spark,
        calendar.seconds_between("a", "b"),
        "a timestamp_ntz, b timestamp_ntz",
        cases,
    ) == [10800.5]


def test_from_epoch_seconds_uses_utc(spark):
    actual = evaluate_expression(
        spark, calendar.from_epoch_seconds("s"), "s double", [1678588200.0, 1e18, None]
    )
    assert actual == [NEW_YORK_DST_GAP, None, None]


def test_in_period_is_half_open_and_strictly_between_is_exclusive(spark):
    days = [datetime(2024, 1, day) for day in (1, 2, 3)]
    bounds = ("2024-01-01", "2024-01-03")
    assert evaluate_expression(
        spark, calendar.in_period("t", *bounds), "t timestamp_ntz", days
    ) == [True, True, False]
    assert evaluate_expression(
        spark, calendar.strictly_between("t", *bounds), "t timestamp_ntz", days
    ) == [False, True, False]


def test_name_ordinal_matches_full_names_ignoring_case_and_accents(spark):
    names = [" MIÉRCOLES ", "sabado", "lun", None]
    assert evaluate_expression(
        spark, calendar.name_ordinal("x", calendar.WEEKDAY_NAMES), "x string", names
    ) == [3, 6, None, None]
