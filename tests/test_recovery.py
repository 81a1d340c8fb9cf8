"""Tests for recovering valid records from previously skipped runs."""

from datetime import datetime

from starloom.plans.warehouse.backfill import load_runs, filter_loadable_runs
from starloom.plans.warehouse.recovery import recover_runs
from starloom.schemas import LANDED_USERS_SCHEMA
from tests.builders import DAY_1, DAY_2, DAY_3, DAY_4, make_df, landed, user
from tests.comparing import collect_sorted_rows

LATE_TIMESTAMP = datetime(2027, 3, 1, 9, 30)
RUNS = {
    DAY_1: [user("older", phone="1")],
    DAY_2: [
        *(user(uuid, phone="2") for uuid in ("older", "newer", "new", "new")),
        user("odd", dob_date="2009-02-29"),
    ],
    DAY_3: [user("newer", phone="3")],
    DAY_4: [user(None)],
}


def test_recovery_preserves_newer_values_and_is_idempotent(spark, warehouse):
    landed_df = make_df(spark, landed(RUNS), LANDED_USERS_SCHEMA)
    load_runs(warehouse, filter_loadable_runs(warehouse, landed_df))
    recover_runs(warehouse, landed_df, LATE_TIMESTAMP)

    users = collect_sorted_rows(
        warehouse.users.read(), "user_uuid", "phone", "updated_at"
    )
    assert users == [
        ("new", "2", LATE_TIMESTAMP),
        ("newer", "3", datetime(2026, 6, 10)),
        ("older", "2", LATE_TIMESTAMP),
    ]
    assert collect_sorted_rows(
        warehouse.facts.read().filter("registration_id = 3"),
        "user_uuid",
        "current_age",
        "created_at",
    ) == [("new", 19, LATE_TIMESTAMP)]
    assert collect_sorted_rows(
        warehouse.unsound_records.read(), "record_id", "reasons"
    ) == [
        (5, "duplicate_uuid"),
        (6, "impossible_dates"),
        (8, "blank_uuid,user_limits"),
    ]
    assert collect_sorted_rows(warehouse.recovered_runs.read()) == [
        (DAY_2, 3, LATE_TIMESTAMP),
        (DAY_4, 0, LATE_TIMESTAMP),
    ]

    tables = [*warehouse.star.values(), *warehouse.logs]
    folders_before = [table.folders() for table in tables]
    recover_runs(warehouse, landed_df, datetime(2027, 4, 1))
    assert [table.folders() for table in tables] == folders_before
