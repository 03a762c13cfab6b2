"""Test row-level expressions against Python's datetime and synthetic strings, some deliberately malformed."""

import random
from datetime import UTC, datetime, timedelta

from halfstar.frames import select_columns, create_small_df
from halfstar.functions import calendar
from halfstar.functions.numeric import double, floor_power_of_two
from halfstar.functions.parsing import parse_decimal, parse_integer, release_year

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def evaluate_expression(spark, expression, values, data_type):
    df = select_columns(
        create_small_df(spark, [(value,) for value in values], f"x {data_type}"),
        "x",
        result=expression,
    )
    return dict(df.collect())


def test_calendar_features_match_python_datetime(spark):
    edge_cases = [
        -43_201,
        -43_200,
        -1,
        0,
        947_073_599,
        947_073_600,
        947_289_599,
        947_289_600,
        1_009_756_800,
        2**31,
    ]
    timestamps = edge_cases + random.Random(1).sample(range(-(10**10), 10**11), 2000)
    features = (calendar.week_ts("x"), calendar.week_of_year("x"), calendar.year("x"))
    date_expr = calendar.utc_date("timestamp_seconds(x)")
    for ts, actual in evaluate_expression(
        spark, f"struct({', '.join(features)}, {date_expr})", timestamps, "bigint"
    ).items():
        dt = EPOCH + timedelta(seconds=ts)
        week_start = dt.replace(hour=0, minute=0, second=0) - timedelta(
            days=dt.isoweekday() % 7
        )
        nearest_sunday = (
            week_start
            if dt - week_start < timedelta(days=3.5)
            else week_start + timedelta(days=7)
        )
        week = (dt.timetuple().tm_yday - 1) // 7 + 1
        assert tuple(actual) == (nearest_sunday.timestamp(), week, dt.year, dt.date())


def test_calendar_features_handle_extreme_timestamps(spark):
    features = f"struct({calendar.week_ts('x')}, {calendar.week_of_year('x')}, {calendar.year('x')})"
    actual = evaluate_expression(
        spark, features, [2**63 - 1, -(2**63), 1_700_000_000_000, None], "bigint"
    )
    assert tuple(actual[2**63 - 1]) == (2**63 - 1 - 55_807, 49, None)
    assert tuple(actual[-(2**63)]) == (None, 4, None)
    assert actual[1_700_000_000_000][2] == 55_840
    assert tuple(actual[None]) == (None, None, None)


def test_parse_integer_accepts_only_plain_integers(spark):
    valid = {
        "7": 7,
        " -007 ": -7,
        "0" * 40 + "1": 1,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid = dict.fromkeys(
        ["", "-", "+1", "1.0", "1e3", "\t1", "1\n", "1 1", "１", str(2**63)]
    )
    assert (
        evaluate_expression(spark, parse_integer("x"), valid | invalid, "string")
        == valid | invalid
    )


def test_parse_decimal_accepts_only_plain_finite_decimals(spark):
    valid = {"4": 4.0, " 03.50 ": 3.5, "-1.25": -1.25}
    invalid = dict.fromkeys(
        ["", ".5", "5.", "3,5", "1e1", "4d", "NaN", "Infinity", "9" * 400]
    )
    assert (
        evaluate_expression(spark, parse_decimal("x"), valid | invalid, "string")
        == valid | invalid
    )


def test_release_year_is_parsed_from_title_suffix(spark):
    expected = {
        "A (1999)": 1999,
        "B (1950) (2001) ": 2001,
        "(1984) C": None,
        "D (99)": None,
        None: None,
    }
    assert evaluate_expression(spark, release_year("x"), expected, "string") == expected


def test_floor_power_of_two_avoids_logarithm_rounding_errors(spark):
    expected = {1: 1, 3: 2, 8: 8, 2**60 - 1: 2**59, 2**60: 2**60}
    assert (
        evaluate_expression(spark, floor_power_of_two("x"), expected, "bigint")
        == expected
    )


def test_double_literals_preserve_full_precision(spark):
    values = [0.1 + 0.2, -1e-300, float("inf"), None]
    assert list(spark.sql(f"SELECT {', '.join(map(double, values))}").first()) == values
