"""Tests that sketch-based estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from starloom.functions.duckdb_sql import BIRTH_DATE, REGISTRATION_DATE, is_blank
from starloom.plans.sketches import estimates
from tests.comparing import run_query, collect_sorted_rows


@pytest.fixture(params=["large", "awkward"])
def data_dir(request, data_dirs) -> str:
    return data_dirs[request.param]


def test_distinct_users(spark, data_dir):
    exact_rows = run_query(
        data_dir,
        f"""
        SELECT day, count(*) FILTER (run_date = day), count(DISTINCT known) FILTER (run_date = day),
               count(DISTINCT known) FILTER (run_date > day - 7), count(DISTINCT known)
        FROM (SELECT DISTINCT run_date AS day FROM landed_users)
        JOIN (SELECT run_date, CASE WHEN NOT {is_blank("uuid")} THEN uuid END AS known FROM landed_users)
        ON run_date <= day
        GROUP BY day ORDER BY day
        """,
    )
    for approx_row, exact_row in zip(
        collect_sorted_rows(estimates.approx_distinct_users(spark, data_dir)),
        exact_rows,
        strict=True,
    ):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_age_quantiles(spark, data_dir):
    age_days_expr = f"{REGISTRATION_DATE} - {BIRTH_DATE}"
    sql = f"SELECT nationality, list_sort(list({age_days_expr})) FROM landed_users WHERE {age_days_expr} IS NOT NULL GROUP BY 1"
    exact_ages = dict(run_query(data_dir, sql))
    groups = estimates.approx_age_quantiles(spark, data_dir).collect()
    assert {group.nationality: group.records for group in groups} == {
        nationality: len(exact_ages[nationality]) for nationality in exact_ages
    }
    for group in groups:
        ages = exact_ages[group.nationality]
        for column, quantile in estimates.AGE_QUANTILES.items():
            lower_rank = bisect_left(ages, group[column])
            upper_rank = bisect_right(ages, group[column])
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (quantile + 0.005) * len(ages) + 1
                and upper_rank >= (quantile - 0.005) * len(ages) - 1
            )


def test_hot_keys(spark, data_dir):
    unpivot_sql = (
        "UNPIVOT landed_users ON uuid, email, phone, cell, street_name, postcode, city"
    )
    exact_rows = run_query(
        data_dir, f"SELECT name, value, count(*) FROM ({unpivot_sql}) GROUP BY ALL"
    )
    exact_counts = {(column, value): count for column, value, count in exact_rows}
    [(total,)] = run_query(data_dir, "SELECT count(*) FROM landed_users")
    approx_counts = {
        (column, value): count
        for column, value, count in collect_sorted_rows(
            estimates.approx_hot_keys(spark, data_dir)
        )
    }
    assert approx_counts.keys() >= {
        key for key, count in exact_counts.items() if count >= 0.005 * total
    }
    for key, estimate in approx_counts.items():
        assert (
            exact_counts[key] >= 0.004 * total
            and abs(estimate - exact_counts[key]) <= 0.001 * total
        )


def test_known_user_filter_has_no_false_negatives(spark, data_dir):
    is_known_expr = "uuid IN (SELECT user_uuid FROM dim_users)"
    exact_rows = sorted(
        run_query(
            data_dir,
            f"SELECT uuid, count(*), {is_known_expr} FROM landed_users WHERE uuid NOT NULL GROUP BY uuid",
        )
    )
    approx_rows = collect_sorted_rows(
        estimates.approx_known_user_filter(spark, data_dir)
    )
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    membership_pairs = [
        (exact_row[2], approx_row[2])
        for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True)
    ]
    assert (True, False) not in membership_pairs
    assert membership_pairs.count((False, True)) <= max(
        10, 0.02 * sum(not is_known for is_known, _ in membership_pairs)
    )
