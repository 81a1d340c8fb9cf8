"""End-to-end tests for the daily load, from API responses to the run ledger."""

import os
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest

from starloom.plans.warehouse.daily import DailyLoad
from starloom.plans.warehouse.star import Warehouse
from starloom.schemas import API_RESPONSES_SCHEMA
from starloom.sources.landing import LandingFolder
from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    DAY_4,
    DAY_5,
    make_response_body,
    make_df,
    make_response,
    user,
)
from tests.comparing import collect_sorted_rows

USERS_BY_RUN_DATE = {
    DAY_1: [user("a"), user("a")],
    DAY_2: [user("a", street_number=None), user("b", street_number=2)],
    DAY_3: [],
    DAY_4: [user("b", phone=None), user("c", latitude="north")],
    DAY_5: [user("a", username="renamed", street_number=5), user("c", street_number=2)],
}


def make_daily_load(spark, base_dir: Path, **options) -> DailyLoad:
    return DailyLoad(
        LandingFolder(spark, base_dir / "landing"),
        Warehouse(spark, base_dir / "warehouse"),
        **options,
    )


def make_responses_df(spark, users_by_date: dict):
    return make_df(
        spark,
        [
            make_response(run_date.day, make_response_body(*users), run_date)
            for run_date, users in users_by_date.items()
        ],
        API_RESPONSES_SCHEMA,
    )


def snapshot_warehouse(warehouse: Warehouse) -> list[list[tuple]]:
    return [
        collect_sorted_rows(table.read().drop("finished_at"))
        for table in (*warehouse.tables.values(), warehouse.ledger)
    ]


@pytest.fixture(scope="module")
def caught_up(spark, tmp_path_factory) -> DailyLoad:
    job = make_daily_load(spark, tmp_path_factory.mktemp("week"))
    job.catch_up(
        reversed(USERS_BY_RUN_DATE), make_responses_df(spark, USERS_BY_RUN_DATE)
    )
    return job


def test_ledger_records_each_run_outcome(caught_up):
    assert collect_sorted_rows(
        caught_up.warehouse.ledger.read().drop("finished_at", "undeleted_batches")
    ) == [
        (DAY_1, 2, "blocked", "dq_no_duplicate_uuid", 0, 0, 0, 0),
        (DAY_2, 2, "loaded", None, 2, 2, 7_670, 1),
        (DAY_3, 0, "empty", "no response holds a user", 2, 2, 7_670, 1),
        (
            DAY_4,
            2,
            "failed",
            "1 record(s) break the limits of dim_locations",
            3,
            2,
            7_670,
            1,
        ),
        (DAY_5, 2, "loaded", None, 3, 3, 7_670, 3),
    ]


def test_catch_up_matches_sequential_daily_runs(spark, caught_up, tmp_path):
    job = make_daily_load(spark, tmp_path)
    for run_date in USERS_BY_RUN_DATE:
        job.run(run_date, make_responses_df(spark, USERS_BY_RUN_DATE))
    assert snapshot_warehouse(job.warehouse) == snapshot_warehouse(caught_up.warehouse)


def test_rerun_loads_corrected_batch_but_not_duplicate_batch(spark, tmp_path):
    job = make_daily_load(spark, tmp_path)
    invalid, corrected = (
        {DAY_1: [user("a", street_name=None, username=name)]}
        for name in (None, "robin7")
    )
    outcomes = [
        job.run(DAY_1, make_responses_df(spark, batch)).outcome
        for batch in (invalid, invalid, corrected)
    ]
    assert outcomes == ["failed", "failed", "loaded"]
    assert collect_sorted_rows(
        job.warehouse.ledger.read(), "user_rows", "location_rows"
    ) == [(0, 1), (0, 1), (1, 2)]


def test_rerun_with_extended_date_dimension_loads_previously_dropped_facts(
    spark, tmp_path
):
    responses_df = make_responses_df(
        spark,
        {
            DAY_1: [
                user("elder", dob_date="2005-12-31"),
                user("nomad", street_name=None),
            ]
        },
    )
    job = make_daily_load(spark, tmp_path)
    job.run(DAY_1, responses_df)
    replace(job, first_day=date(2005, 1, 1)).run(DAY_1, responses_df)
    assert collect_sorted_rows(
        job.warehouse.ledger.read(), "fact_rows", "location_rows"
    ) == [(0, 2), (1, 2)]


def test_late_arriving_batch_does_not_overwrite_newer_user_records(spark, tmp_path):
    users_by_date = {
        DAY_1: [user("a", phone="1"), user("b", phone="1")],
        DAY_2: [user("a", phone="2")],
    }
    job = make_daily_load(spark, tmp_path)
    responses_df = make_responses_df(spark, users_by_date)
    late_ts = datetime(2027, 3, 1, 9, 30)
    job.run(DAY_2, responses_df)
    for path in Path(job.landing.batch_path(DAY_2)).iterdir():
        os.utime(path, (0, 0))
    result = replace(job, as_of=late_ts).run(DAY_1, responses_df)

    users_df = job.warehouse.users.read()
    facts_df = job.warehouse.facts.read()
    on_time_ts = datetime(2026, 6, 9)
    assert collect_sorted_rows(users_df, "user_uuid", "phone", "updated_at") == [
        ("a", "2", on_time_ts),
        ("b", "1", late_ts),
    ]
    assert collect_sorted_rows(facts_df, "user_uuid", "current_age", "created_at") == [
        ("a", 18, on_time_ts),
        ("b", 19, late_ts),
    ]
    assert result.undeleted == (job.landing.batch_path(DAY_2),)
    assert collect_sorted_rows(job.warehouse.ledger.read(), "undeleted_batches") == [
        (None,),
        result.undeleted,
    ]


def test_failed_assertion_blocks_run_before_star_tables_are_created(spark, tmp_path):
    assertions = {
        "has_phones": "SELECT COUNT(phone) > 0 FROM staging_users",
        "is_large": "SELECT false",
    }
    job = make_daily_load(spark, tmp_path, assertions=assertions)
    result = job.run(DAY_1, make_responses_df(spark, {DAY_1: [user("a")]}))
    assert (result.outcome, result.cause) == ("blocked", "is_large")
    assert not any(table.exists() for table in job.warehouse.star.values())


def test_expired_batches_are_deleted_even_if_run_raises(spark, tmp_path):
    job = make_daily_load(spark, tmp_path)
    job.landing.land_run(DAY_1, make_df(spark, [user("a")]))
    for path in Path(job.landing.batch_path(DAY_1)).iterdir():
        os.utime(path, (0, 0))
    with pytest.raises(Exception, match="body"):
        job.run(DAY_2, make_responses_df(spark, USERS_BY_RUN_DATE).drop("body"))
    assert job.landing.run_dates() == []


def test_run_date_is_required(spark, tmp_path):
    with pytest.raises(ValueError):
        make_daily_load(spark, tmp_path).run(
            None, make_responses_df(spark, USERS_BY_RUN_DATE)
        )
