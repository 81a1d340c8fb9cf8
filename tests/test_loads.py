"""Tests for star schema loads: stored rows, rejected rows, idempotency and failure recovery."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from starloom.errors import DuplicateKeyError
from starloom.plans.quality.integrity import foreign_key_orphans
from starloom.plans.warehouse.backfill import filter_loadable_runs
from starloom.plans.warehouse.batch import Batch
from starloom.plans.warehouse.dimensions import (
    CALENDAR_START_DATE,
    CALENDAR_END_DATE,
    fill_calendar,
)
from starloom.plans.warehouse.load import load_batch, load_dimensions, load_facts
from starloom.plans.warehouse.maintenance import delete_users, merge_location_variants
from starloom.plans.warehouse.repairs import prune_locations, restore_missing_dates
from starloom.plans.warehouse.star import Warehouse
from starloom.schemas import LANDED_USERS_SCHEMA
from tests.builders import DAY_1, DAY_2, DAY_3, make_df, landed, user
from tests.comparing import collect_sorted_rows

FIRST_BATCH = [
    user("leap", latitude="1.0000005"),
    user(
        "neighbour", city="Southby", dob_date="2010-06-15", registered_date="2008-01-01"
    ),
    user("elder", street_number=1, dob_date="1990-01-01"),
    user("nomad", street_number=None),
    user("impossible", street_number=1, registered_date="2021-02-30"),
    user("nameless", street_number=2, username=None),
    user("lost", street_number=3, latitude="1000"),
]
SECOND_BATCH = [
    user("leap", username="renamed", phone=None, street_number=99),
    user("nomad", street_number=None),
]


def snapshot_star_tables(warehouse: Warehouse) -> dict[str, list[tuple]]:
    return {
        name: collect_sorted_rows(table.read())
        for name, table in warehouse.star.items()
    }


@pytest.fixture(scope="module")
def first_batch(spark) -> Batch:
    return Batch.of_run(make_df(spark, FIRST_BATCH), DAY_1)


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory, first_batch) -> Warehouse:
    """Return a shared warehouse with the first batch loaded. Tests that modify it should use ``branch``."""
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("loaded"))
    load_batch(warehouse, first_batch)
    return warehouse


@pytest.fixture
def branch(spark, loaded) -> Warehouse:
    return Warehouse.branch_of(spark, loaded.path)


def test_facts_contain_date_keys_and_completed_years(loaded):
    assert collect_sorted_rows(loaded.facts.read()) == [
        (1, "leap", 2, 1204243200, 1614470400, 12, 18, 12, datetime(2026, 6, 8)),
        (2, "neighbour", 2, 1276560000, 1199145600, -2, 15, -2, datetime(2026, 6, 8)),
    ]


def test_location_deduplication_ignores_city_and_prefers_lowest_uuid(loaded):
    shared_location_df = loaded.locations.read().filter("street_number = 12")
    assert collect_sorted_rows(
        shared_location_df, "location_key", "city", "latitude"
    ) == [(2, "Northby", Decimal("1.000001"))]


def test_rejected_records_are_logged_with_reasons(loaded):
    assert collect_sorted_rows(loaded.rejected_users.read()) == [
        (DAY_1, "nameless", "username:not_null")
    ]
    assert collect_sorted_rows(loaded.rejected_locations.read()) == [
        (DAY_1, "lost", "latitude:out_of_range")
    ]
    assert dict(
        collect_sorted_rows(loaded.rejected_facts.read(), "uuid", "reasons")
    ) == {
        "elder": "birth_outside_calendar",
        "impossible": "invalid_date",
        "lost": "latitude:out_of_range",
        "nameless": "username:not_null",
        "nomad": "incomplete_address",
    }


def test_date_dimension_covers_21_years(loaded):
    days = collect_sorted_rows(loaded.dates.read())
    assert (len(days), sum(day[-1] for day in days), days[-1][0]) == (
        7_670,
        2_191,
        1798675200,
    )
    assert days[0] == (1136073600, date(2006, 1, 1), 2006, 1, 1, 1, "Sunday   ", True)


@pytest.mark.parametrize("buckets", [None, 3])
def test_user_upsert_preserves_username_and_existing_fact(
    spark, as_if_large, loaded, branch, buckets
):
    if buckets:
        branch.users.bucket("user_uuid", buckets)
    load_batch(branch, Batch.of_run(make_df(spark, SECOND_BATCH), DAY_2))
    before = snapshot_star_tables(loaded)
    after = snapshot_star_tables(branch)
    updated_df = branch.users.read().filter(col("updated_at").cast("date") == DAY_2)
    expected = [("leap", "robin7", None), ("nomad", "robin7", "020-555-0101")]
    assert collect_sorted_rows(updated_df, "user_uuid", "username", "phone") == expected
    assert (
        len(after["dim_users"]) == 6
        and len(set(after["dim_users"]) & set(before["dim_users"])) == 4
    )
    assert after["fact_user_registrations"] == before["fact_user_registrations"]
    assert after["dim_locations"][:-2] == before["dim_locations"]
    assert [location[:2] for location in after["dim_locations"][-2:]] == [
        (5, 99),
        (6, None),
    ]


def test_reloading_same_batch_is_noop(spark, loaded):
    tables = [*loaded.star.values(), *loaded.logs]
    before = [table.folders() for table in tables]
    load_batch(
        Warehouse(spark, loaded.path),
        Batch.of_run(make_df(spark, FIRST_BATCH[::-1]), DAY_1),
    )
    assert [table.folders() for table in tables] == before


def test_load_with_task_retries_and_restart_matches_clean_load(
    spark, warehouse, loaded, first_batch
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made to fail")

    records_df = first_batch.records.coalesce(2)
    flaky_batch = replace(
        first_batch,
        records=records_df.mapInArrow(fail_first_attempt, records_df.schema),
    )
    load_dimensions(warehouse, flaky_batch)
    location_folders = warehouse.locations.folders()
    load_batch(Warehouse(spark, warehouse.path), flaky_batch)
    assert warehouse.locations.folders() == location_folders
    assert snapshot_star_tables(warehouse) == snapshot_star_tables(loaded)


def test_load_facts_fails_before_dimensions_are_loaded(warehouse, first_batch):
    fill_calendar(warehouse.dates, CALENDAR_START_DATE, CALENDAR_END_DATE)
    with pytest.raises(Exception, match="not in its dimension"):
        load_facts(warehouse, first_batch)
    assert not warehouse.facts.exists()


def test_batch_rejects_duplicate_uuids(spark):
    with pytest.raises(DuplicateKeyError):
        Batch.of_run(make_df(spark, [user("a"), user("a")]), DAY_1)


def test_skipped_runs_are_logged_with_all_reasons(spark, warehouse):
    runs = {
        DAY_1: [user("a")],
        DAY_2: [user("a"), user("a", title="x" * 51)],
        DAY_3: [user("a", dob_date="2009-02-29")],
    }
    assert filter_loadable_runs(
        warehouse, make_df(spark, landed(runs), LANDED_USERS_SCHEMA)
    ).run_sizes == {DAY_1: 1}
    expected_skipped = [
        (DAY_2, 2, "dq_no_duplicate_uuid,user_limits"),
        (DAY_3, 1, "impossible_dates"),
    ]
    assert collect_sorted_rows(warehouse.skipped_runs.read()) == expected_skipped


def test_interrupted_deletion_leaves_no_orphaned_facts(spark, branch, monkeypatch):
    def failing_replace(*_):
        raise OSError("made to fail")

    monkeypatch.setattr(branch.users, "replace", failing_replace)
    with pytest.raises(OSError):
        delete_users(branch, spark.sql("SELECT 'leap' AS user_uuid"))
    assert collect_sorted_rows(branch.facts.read(), "user_uuid") == [("neighbour",)]
    assert foreign_key_orphans(spark, branch.path).isEmpty()


def test_deleted_user_is_removed_from_rejection_logs(spark, loaded, branch):
    branch.rejected_facts.adopt(*loaded.rejected_facts.folders())
    delete_users(branch, spark.sql("SELECT 'elder' AS user_uuid"))
    assert collect_sorted_rows(branch.rejected_facts.read(), "uuid") == [
        ("impossible",),
        ("lost",),
        ("nameless",),
        ("nomad",),
    ]
    assert branch.sizes() == loaded.sizes() | {"dim_users": 5}


def test_merging_and_pruning_locations_preserves_facts_and_adds_no_orphans(
    spark, data_dirs
):
    warehouse = Warehouse.branch_of(spark, data_dirs["awkward"])
    sizes_before = warehouse.sizes()
    orphans_before = collect_sorted_rows(foreign_key_orphans(spark, warehouse.path))
    merged_count = (
        merge_location_variants(warehouse)
        .filter("location_key <> surviving_key")
        .count()
    )
    pruned_count = prune_locations(warehouse).count()
    assert merged_count and pruned_count
    assert warehouse.sizes() == sizes_before | {
        "dim_locations": sizes_before["dim_locations"] - merged_count - pruned_count
    }
    assert (
        collect_sorted_rows(foreign_key_orphans(spark, warehouse.path))
        == orphans_before
    )


def test_restore_missing_dates_recreates_original_rows(loaded, branch):
    branch.dates.replace(branch.dates.read().filter("date_key <> 1204243200"))
    restore_missing_dates(branch)
    assert collect_sorted_rows(branch.dates.read()) == collect_sorted_rows(
        loaded.dates.read()
    )
