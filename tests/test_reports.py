"""Tests for reports against hand-computed results on a star schema with four registrations."""

from datetime import date

import pytest

from starloom.jobs import discover_jobs
from tests.builders import write_tables
from tests.comparing import collect_sorted_rows

BORN = date(2008, 1, 1)
FRIDAY = date(2020, 1, 31)
SATURDAY = date(2020, 2, 1)
A_YEAR_ON = date(2021, 2, 1)
# (user UUID, location key, registration date, age at registration)
FACTS = [
    ("a", 1, FRIDAY, 10),
    ("b", 1, SATURDAY, 12),
    ("c", 1, SATURDAY, 20),
    ("d", 2, A_YEAR_ON, 14),
]

# (report name, filter condition, expected rows)
EXPECTED = [
    (
        "registrations_by_year",
        "true",
        [(2020, 3, 14.0, 10, 20), (2021, 1, 14.0, 14, 14)],
    ),
    (
        "daily_registration_trend",
        "full_date IN ('2020-02-07', '2020-02-08', '2021-02-01')",
        [
            (date(2020, 2, 7), 0, 2, 3),
            (date(2020, 2, 8), 0, 0, 3),
            (A_YEAR_ON, 1, 1, 4),
        ],
    ),
    (
        "monthly_growth_by_country",
        "month(month_start) = 2",
        [
            ("Examplia", SATURDAY, 2, 1, 0, 2.0, None),
            ("Examplia", A_YEAR_ON, 1, 0, 2, None, 0.5),
        ],
    ),
    (
        "weekday_registration_pivot",
        "year = 2020",
        [(2020, 1, 3, 0, 0, 0, 0, 1, 2, 0, 2 / 3)],
    ),
    (
        "birth_cohort_matrix",
        "true",
        [(2008, 2020, 3, 4, 0.75), (2008, 2021, 1, 4, 1.0)],
    ),
    ("address_signup_bursts", "true", [(1, 3, SATURDAY, 3)]),
    (
        "geography_rollup",
        "level = 'total' OR city = 'Southby'",
        [
            ("city", "Examplia", None, "Southby", 1, 1, 14.0),
            ("total", None, None, None, 4, 2, 14.0),
        ],
    ),
    (
        "top_cities_per_country",
        "true",
        [
            ("Examplia", 1, None, "Northby", 3, 0.75),
            ("Examplia", 2, None, "Southby", 1, 0.25),
        ],
    ),
    (
        "age_percentiles_by_country",
        "true",
        [pytest.approx(("Examplia", 4, 11.5, 13, 15.5, 19.1, (56 / 3) ** 0.5))],
    ),
    (
        "demographic_cube",
        "rolled_up = 6 AND registrations > 1",
        [(6, None, None, "0-12", 2, 0.5)],
    ),
]


@pytest.fixture(scope="module")
def star(tmp_path_factory) -> str:
    date_rows = [
        {
            "date_key": day.toordinal(),
            "full_date": day,
            "year": day.year,
            "quarter": 1,
            "day_of_week": f"{day:%A}".ljust(9),
            "is_weekend": day == SATURDAY,
        }
        for day in (BORN, FRIDAY, SATURDAY, A_YEAR_ON)
    ]
    fact_rows = [
        {
            "user_uuid": uuid,
            "location_key": location_key,
            "dob_date_key": BORN.toordinal(),
            "reg_date_key": reg_date.toordinal(),
            "age_at_registration": age,
        }
        for uuid, location_key, reg_date, age in FACTS
    ]
    cities = enumerate(["Northby", "Southby"], 1)
    return write_tables(
        tmp_path_factory.mktemp("reports"),
        dim_users=[
            {"user_uuid": uuid, "gender": "other", "nationality": "XA"}
            for uuid in "abcd"
        ],
        dim_locations=[
            {"location_key": key, "country": "Examplia", "city": city}
            for key, city in cities
        ],
        dim_dates=date_rows,
        fact_user_registrations=fact_rows,
    )


@pytest.mark.parametrize(
    ("report", "condition", "rows"), EXPECTED, ids=[name for name, *_ in EXPECTED]
)
def test_report_returns_expected_rows(spark, star, report, condition, rows):
    assert (
        collect_sorted_rows(discover_jobs()[report](spark, star).filter(condition))
        == rows
    )
