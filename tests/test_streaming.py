"""Tests for streaming jobs restarted after each micro-batch, covering late data, duplicates and batch replays."""

from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from starloom.functions.duckdb_sql import ADDRESS_COLUMNS
from starloom.plans.landing.erasure import erase_users
from starloom.plans.warehouse.batch import Batch
from starloom.plans.warehouse.dimensions import merge_users
from starloom.plans.warehouse.maintenance import delete_users
from starloom.schemas import (
    API_RESPONSES_SCHEMA,
    DIM_LOCATIONS_SCHEMA,
    EXTRACTED_USERS_SCHEMA,
    LANDED_USERS_SCHEMA,
    LANDING_BATCH_SCHEMA,
    USER_DELETIONS_SCHEMA,
)
from starloom.sources.tables import StoredTable
from starloom.streaming import erasures, loads, monitors, responses
from starloom.streaming.duckdb_sql import UNKNOWN_ADDRESSES
from starloom.streaming.runtime import create_streaming_session
from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    make_response_body,
    make_df,
    landed,
    make_response,
    user,
    write_parquet,
)
from tests.comparing import run_query, assert_matches_sql, collect_sorted_rows


class MicroBatchRunner:
    """Runs a streaming job one micro-batch at a time, resuming from the same checkpoint."""

    def __init__(
        self, spark, folder: Path, schema: StructType, job: Callable, *job_args
    ):
        self._spark = create_streaming_session(spark)
        self._columns = schema
        self._job = lambda stream_df: job(stream_df, *job_args)
        self._inbox = folder / "inbox"
        self._checkpoint = folder / "checkpoint"
        self._delivered = 0

    def deliver(self, *rows: dict) -> None:
        write_parquet(
            self._inbox / f"{self._delivered}.parquet", list(rows), self._columns
        )
        self._delivered += 1
        self._resume()

    def replay_last(self) -> None:
        """Replay the last micro-batch, simulating a crash between the job's writes and Spark's checkpoint commit."""
        for commit_file in (self._checkpoint / "commits").glob(
            f"*{self._delivered - 1}*"
        ):
            commit_file.unlink()
        assert self._resume() == self._delivered - 1

    def _resume(self) -> int:
        writer = self._job(
            self._spark.readStream.schema(self._columns).parquet(str(self._inbox))
        )
        query = (
            writer.option("checkpointLocation", str(self._checkpoint))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return query.lastProgress.batchId


@pytest.fixture
def table(spark, tmp_path) -> Callable[[str, StructType], StoredTable]:
    return lambda name, schema: StoredTable(spark, tmp_path / name, schema)


def test_landing_deduplicates_responses_within_and_across_batches(
    spark, tmp_path, landing
):
    runner = MicroBatchRunner(
        spark, tmp_path, API_RESPONSES_SCHEMA, responses.land_responses, landing
    )
    first_response = make_response(1, make_response_body(user("a")))
    runner.deliver(first_response, first_response)
    runner.deliver(
        first_response, make_response(2, make_response_body(user("a")), DAY_2)
    )
    runner.replay_last()
    assert collect_sorted_rows(
        landing.read(EXTRACTED_USERS_SCHEMA), "run_date", "uuid"
    ) == [(DAY_1, "a"), (DAY_2, "a")]


def test_users_can_be_erased_from_landing_folder_between_batches(
    spark, tmp_path, landing
):
    runner = MicroBatchRunner(
        spark, tmp_path, API_RESPONSES_SCHEMA, responses.land_responses, landing
    )
    multi_user_response = make_response(1, make_response_body(user("a"), user("b")))
    single_user_response = make_response(2, make_response_body(user("a")), DAY_2)
    runner.deliver(multi_user_response, single_user_response)
    report_df = erase_users(
        landing, LANDING_BATCH_SCHEMA, spark.sql("SELECT 'a' AS user_uuid")
    )
    assert collect_sorted_rows(
        report_df, "run_date", "rows_removed", "rows_still_held"
    ) == [(DAY_1, 1, 0), (DAY_2, 0, 1)]
    runner.deliver(
        multi_user_response,
        make_response(3, make_response_body(user("c"))),
        make_response(4, make_response_body(user("d")), DAY_2),
    )
    assert collect_sorted_rows(
        landing.read(EXTRACTED_USERS_SCHEMA), "run_date", "uuid"
    ) == [(DAY_1, "b"), (DAY_1, "c"), (DAY_2, "d")]
    assert collect_sorted_rows(
        spark.read.parquet(*landing.retired_paths()), "uuid"
    ) == [("a",)]


def test_error_rates_deduplicate_responses_and_write_only_changed_windows(
    spark, tmp_path, table
):
    def make_timed_response(minute: int, status: int) -> dict:
        requested_at = datetime(2026, 6, 8, 1, minute)
        return make_response(
            minute,
            None,
            http_status=status,
            elapsed_ms=minute,
            requested_at=requested_at,
        )

    windows = table("windows", responses.ERROR_WINDOWS_SCHEMA)
    runner = MicroBatchRunner(
        spark, tmp_path, API_RESPONSES_SCHEMA, responses.watch_error_rates, windows
    )
    runner.deliver(make_timed_response(10, 200), make_timed_response(10, 200))
    folders_before = windows.folders()
    runner.deliver(make_timed_response(20, 500), make_timed_response(10, 200))
    runner.replay_last()
    assert [
        (start.minute, *metrics)
        for _, start, *metrics in collect_sorted_rows(windows.read())
    ] == [
        *((minute, 1, 0, 0.0, 10.0, 10) for minute in (0, 5)),
        (10, 2, 1, 0.5, 15.0, 20),
        *((minute, 1, 1, 1.0, 20.0, 20) for minute in (15, 20)),
    ]
    assert (
        windows.folders()[:-1] == folders_before
        and spark.read.parquet(windows.folders()[-1]).count() == 3
    )


def test_late_failure_merges_two_outage_sessions(spark, tmp_path, table):
    def make_failed_response(minute: int) -> dict:
        return make_response(
            minute,
            None,
            http_status=None,
            requested_at=datetime(2026, 6, 8) + timedelta(minutes=minute),
        )

    slots = table("slots", responses.FAILURE_SLOTS_SCHEMA)
    runner = MicroBatchRunner(
        spark, tmp_path, API_RESPONSES_SCHEMA, responses.watch_failures, slots
    )
    runner.deliver(make_failed_response(1), make_failed_response(13))
    assert collect_sorted_rows(
        responses.sessionize_outages(slots.read()), "failures"
    ) == [(1,), (1,)]
    runner.deliver(make_failed_response(7), make_failed_response(13))
    runner.replay_last()
    assert collect_sorted_rows(
        responses.sessionize_outages(slots.read()), "failures"
    ) == [(3,)]


def test_quality_counts_are_published_after_each_batch(spark, tmp_path, table):
    counters = table("counters", monitors.QUALITY_COUNTERS_SCHEMA)
    report = table("report", monitors.RUN_QUALITY_SCHEMA)
    runner = MicroBatchRunner(
        spark, tmp_path, LANDED_USERS_SCHEMA, monitors.watch_quality, counters, report
    )
    first_record, duplicate_record = landed({DAY_1: [user("a"), user("a")]})
    runner.deliver(first_record)
    runner.replay_last()
    assert collect_sorted_rows(report.read()) == [(DAY_1, 1, 0, 0, 0, 0, True)]
    runner.deliver(duplicate_record)
    assert collect_sorted_rows(report.read()) == [(DAY_1, 2, 0, 1, 0, 0, False)]


def test_late_record_sets_username_without_overwriting_other_columns(
    spark, as_if_large, tmp_path, warehouse, table
):
    quarantine = table("quarantine", loads.QUARANTINED_RECORDS_SCHEMA)
    runner = MicroBatchRunner(
        spark, tmp_path, LANDED_USERS_SCHEMA, loads.upsert_users, warehouse, quarantine
    )
    runs = {
        DAY_1: [user("a", username="first", phone="1")],
        DAY_2: [user("a", username="second", phone=None), user("b", phone="2")],
        DAY_3: [user("a", email=" ")],
    }
    older_record, newer_record, other_user_record, invalid_record = landed(runs)
    runner.deliver(newer_record, other_user_record)
    runner.deliver(older_record, invalid_record)
    runner.replay_last()
    users = collect_sorted_rows(
        warehouse.users.read(), "user_uuid", "username", "phone"
    )
    assert users == [("a", "first", None), ("b", "robin7", "2")]
    assert collect_sorted_rows(quarantine.read(), "record_id", "reasons") == [
        (4, "missing_required")
    ]


def test_upsert_ordering_survives_user_table_rewrites(
    spark, tmp_path, warehouse, table
):
    quarantine = table("quarantine", loads.QUARANTINED_RECORDS_SCHEMA)
    runner = MicroBatchRunner(
        spark, tmp_path, LANDED_USERS_SCHEMA, loads.upsert_users, warehouse, quarantine
    )
    older_record, newer_record, other_user_record = landed(
        {DAY_1: [user("a", phone="1")], DAY_2: [user("a", phone="2"), user("b")]}
    )
    runner.deliver(newer_record, other_user_record)
    delete_users(warehouse, spark.sql("SELECT 'b' AS user_uuid"))
    merge_users(warehouse, Batch.of_run(make_df(spark, [user("c", phone="3")]), DAY_3))
    warehouse.users.bucket("user_uuid", 2)
    folders_before = warehouse.users.folders()
    runner.deliver(older_record)
    assert collect_sorted_rows(warehouse.users.read(), "user_uuid", "phone") == [
        ("a", "2"),
        ("c", "3"),
    ]
    assert (
        warehouse.users.folders()[:-1] == folders_before
        and spark.read.parquet(warehouse.users.folders()[-1]).count() == 1
    )


def test_remainder_of_run_split_across_batches_is_skipped(spark, tmp_path, warehouse):
    runner = MicroBatchRunner(
        spark, tmp_path, LANDED_USERS_SCHEMA, loads.load_star, warehouse
    )
    for record in landed({DAY_1: [user("a", phone="1"), user("a", phone="2")]}):
        runner.deliver(record)
    assert collect_sorted_rows(warehouse.users.read(), "phone") == [("1",)]
    assert collect_sorted_rows(warehouse.skipped_runs.read()) == [
        (DAY_1, 1, "run_already_taken")
    ]


def test_replayed_run_adds_no_rows_to_star_schema(spark, tmp_path, warehouse):
    runner = MicroBatchRunner(
        spark, tmp_path, LANDED_USERS_SCHEMA, loads.load_star, warehouse
    )
    runner.deliver(
        *landed({DAY_1: [user("a"), user("b", street_name=None)], DAY_2: [user(None)]})
    )
    runner.replay_last()
    assert list(warehouse.sizes().values()) == [2, 2, 7_670, 1]
    assert collect_sorted_rows(warehouse.skipped_runs.read()) == [
        (DAY_2, 1, "dq_no_null_uuid,user_limits")
    ]


def test_new_address_is_emitted_by_first_batch_containing_it(
    spark, as_if_large, tmp_path, table
):
    new_addresses = table("announced", monitors.NEW_ADDRESSES_SCHEMA)
    locations_df = make_df(
        spark, [user("stored", latitude=None, longitude=None)], DIM_LOCATIONS_SCHEMA
    )
    runner = MicroBatchRunner(
        spark,
        tmp_path,
        LANDED_USERS_SCHEMA,
        monitors.announce_addresses,
        locations_df,
        new_addresses,
    )
    records = landed(
        {DAY_1: [user("a", street_number=number) for number in (12, 1, None, 1, 2)]}
    )
    runner.deliver(*records[:3])
    assert collect_sorted_rows(new_addresses.read(), "street_number", "record_id") == [
        (1, 2)
    ]
    runner.deliver(*records[3:])
    runner.replay_last()
    assert collect_sorted_rows(new_addresses.read(), "street_number", "record_id") == [
        (1, 2),
        (2, 5),
    ]


def test_erasure_alert_is_emitted_once_regardless_of_arrival_order(
    spark, as_if_large, tmp_path
):
    monitor = erasures.ErasureMonitor(spark, tmp_path / "erasures")

    def job(events_df):
        return monitor.watch(
            events_df.filter("record_id IS NOT NULL"),
            events_df.filter("deletion_id IS NOT NULL"),
        )

    runner = MicroBatchRunner(
        spark, tmp_path, StructType([*LANDED_USERS_SCHEMA, *USER_DELETIONS_SCHEMA]), job
    )
    early_record, late_record = landed({DAY_2: [user("a"), user("b")]})
    late_request, early_request = (
        {
            "deletion_id": deletion_id,
            "user_uuid": uuid,
            "requested_at": datetime(2026, 6, 8),
        }
        for deletion_id, uuid in enumerate("ab", 1)
    )
    runner.deliver(early_record, early_request)
    runner.deliver(late_record, late_request, late_request, early_request)
    runner.replay_last()
    assert collect_sorted_rows(monitor.alerts.read(), "deletion_id", "record_id") == [
        (1, 1),
        (2, 2),
    ]


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_each_new_address_in_landed_users_is_emitted_once(spark, data_dirs, tables):
    new_addresses_df = monitors.stream_new_addresses(spark, data_dirs[tables])
    assert_matches_sql(
        new_addresses_df.drop("record_id"), data_dirs[tables], UNKNOWN_ADDRESSES
    )
    assert set(collect_sorted_rows(new_addresses_df)) <= set(
        run_query(
            data_dirs[tables], f"SELECT {ADDRESS_COLUMNS}, record_id FROM landed_users"
        )
    )
