"""Tests for column expressions on edge cases where Spark built-ins are lenient, fail or behave differently."""

from datetime import date, timedelta
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import col

from starloom.functions import dates, geo, logic, numbers, text
from starloom.schemas import DEGREES
from starloom.sources.literals import create_arrow_dataframe


@pytest.fixture
def check(spark):
    """Return a helper asserting that a column function maps each key of ``cases`` to its value."""

    def assert_maps(column_func, cases: dict, data_type: str = "string") -> None:
        input_df = create_arrow_dataframe(
            spark, [(value,) for value in cases], f"value {data_type}"
        )
        results = [
            result for (result,) in input_df.select(column_func("value")).collect()
        ]
        assert dict(zip(cases, results, strict=True)) == cases

    return assert_maps


def test_is_blank_matches_only_null_empty_or_spaces(check):
    check(
        text.is_blank,
        {
            None: True,
            "": True,
            "   ": True,
            "\t": False,
            "\n": False,
            "\u00a0": False,
            " a ": False,
        },
    )


def test_text_normalization_preserves_accents_and_tabs(check):
    check(
        text.fold_spacing,
        {"  Mill   LANE ": "mill lane", "ÖD\tWeg": "öd\tweg", None: None},
    )


def test_phone_normalization_returns_null_for_placeholders(check):
    check(
        text.dialled_number,
        {
            "(020) 555-01": "02055501",
            "000-000": None,
            "٥٥٥": None,
            "": None,
            None: None,
        },
    )


def test_url_host(check):
    check(
        text.url_host,
        {
            "https://A.example/x://y": "A.example",
            "http://a.example": "a.example",
            "a.example/x": "",
        },
    )


def test_date_format_check_ignores_calendar_validity(check):
    malformed = [
        None,
        "",
        "2021-2-28",
        "2021-02-28\n",
        " 2021-02-28",
        "2021-02-28T00:00",
        "٢٠٢١-٠٢-٢٨",
    ]
    check(
        dates.lacks_date_shape,
        {"2021-02-28": False, "2021-02-30": False} | dict.fromkeys(malformed, True),
    )


def test_date_parsing_accepts_only_valid_iso_dates(check):
    valid_cases = {
        day.isoformat(): day
        for day in (date.min, date(1582, 10, 10), date(2008, 2, 29), date.max)
    }
    check(
        dates.real_date,
        valid_cases
        | dict.fromkeys(
            [None, "2009-02-29", "0000-01-01", "2021", "2021-02-28 ", "today"]
        ),
    )


def test_leading_date_ignores_timezone_offset(check):
    valid_cases = dict.fromkeys(
        ["2021-02-28", "2021-02-28T23:30:00-09:00", "2021-02-28T00:00:00.000Z"],
        "2021-02-28",
    )
    check(
        dates.leading_date,
        valid_cases
        | dict.fromkeys([None, "", "junk", "12:30:00", "2021-02-30T00:00:00Z"]),
    )


def test_completed_years_matches_reference_implementation(spark):
    def expected_years(start: date, end: date) -> int:
        if end < start:
            return -expected_years(end, start)
        return end.year - start.year - ((end.month, end.day) < (start.month, start.day))

    days = [
        date(year, 2, 27) + timedelta(days=offset)
        for year in (1, 2008, 2009, 2012, 9999)
        for offset in range(4)
    ]
    pairs = list(product([*days, date(2008, 12, 31), date(2009, 1, 1)], repeat=2))
    years_df = create_arrow_dataframe(spark, pairs, "start date, end date").select(
        dates.completed_years("start", "end")
    )
    assert [value for (value,) in years_df.collect()] == [
        expected_years(*pair) for pair in pairs
    ]


def test_date_keys_round_trip_as_utc_midnight_epoch_seconds(check):
    keys = {
        date(2008, 2, 29): 1204243200,
        date(1969, 12, 31): -86400,
        date.max: 253402214400,
    }
    check(dates.date_key, keys, "date")
    invalid_keys = dict.fromkeys([None, 1, 253402300800, 86400 * 2**40, -(2**63)])
    check(
        dates.day_of_key, {key: day for day, key in keys.items()} | invalid_keys, "long"
    )


def test_day_names_are_padded(check):
    check(
        dates.padded_day_name,
        {date(2006, 1, 1): "Sunday   ", date(2006, 1, 4): "Wednesday"},
        "date",
    )


def test_to_integer_accepts_only_valid_integers(check):
    invalid_cases = dict.fromkeys([None, "", "12b", "1.0", " 7", "2147483648", "true"])
    check(
        numbers.to_integer,
        {"12": 12, "-2147483648": -(2**31), "007": 7} | invalid_cases,
    )


def test_decimals_round_half_away_from_zero(check):
    rounded = {
        "1.0000005": "1.000001",
        "-1.0000005": "-1.000001",
        " 4.8e1 ": "48",
        "1e-9999999": "0",
        ".5": "0.5",
    }
    invalid_cases = dict.fromkeys(
        [None, "", "48,25", "NaN", "1d", "\t1", "1000", "999.9999995", "1e9999999"]
    )
    check(
        lambda column: numbers.to_decimal(column, DEGREES),
        {key: Decimal(rounded[key]) for key in rounded} | invalid_cases,
    )


def test_decimal_overflow_flags_only_numeric_values(check):
    cases = {
        "999.9999994": False,
        "-999.9999995": True,
        "1e400": True,
        "Infinity": False,
        "north": False,
    }
    check(lambda column: numbers.overflows_decimal(column, DEGREES), cases)


def test_great_circle_distances(spark):
    coordinate_pairs = [
        (10.0, 20.0, 10.0, 20.0),
        (0.0, 179.5, 0.0, -179.5),
        (12.0, 0.0, -12.0, 180.0),
        (None, 0.0, 0.0, 0.0),
    ]
    coordinates_df = create_arrow_dataframe(
        spark, coordinate_pairs, "a double, b double, c double, d double"
    )
    distances_m = [
        value
        for (value,) in coordinates_df.select(geo.great_circle_m(*"abcd")).collect()
    ]
    assert distances_m == [
        0,
        pytest.approx(111_195, abs=1),
        pytest.approx(20_015_087, abs=1),
        None,
    ]


def test_labels_skip_false_and_null_conditions(check):
    def build_conditions(column: str):
        return {"positive": col(column) > 0, "even": col(column) % 2 == 0}

    check(
        lambda column: logic.first_matching_label(build_conditions(column), "other"),
        {2: "positive", -2: "even", None: "other"},
        "int",
    )
    check(
        lambda column: logic.all_matching_labels(build_conditions(column)),
        {2: "positive,even", -1: None, None: None},
        "int",
    )
