"""Tests for the landing folder and its staging, retention and erasure jobs."""

import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from starloom.errors import EmptyExtractError
from starloom.plans.ingest.extract import extract_run
from starloom.plans.landing.erasure import erase_users
from starloom.plans.landing.retention import apply_retention
from starloom.schemas import (
    API_RESPONSES_SCHEMA,
    DATE,
    DOUBLE,
    INT,
    LANDED_USERS_SCHEMA,
    LONG,
    STAGING_USERS_SCHEMA,
    TEXT,
    schema,
)
from starloom.sources.landing import LandingFolder
from starloom.sources.storage import Workspace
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
from tests.comparing import collect_sorted_rows

NOW = datetime(2026, 7, 1)


@pytest.fixture
def own_landing(spark) -> LandingFolder:
    return LandingFolder.inside(spark, Workspace(spark, "test"))


def land(landing: LandingFolder, uuids_by_date: dict) -> None:
    records = landed(
        {
            run_date: [user(uuid) for uuid in uuids]
            for run_date, uuids in uuids_by_date.items()
        }
    )
    landing.land(make_df(landing.spark, records, LANDED_USERS_SCHEMA))


def read_landed_rows(landing: LandingFolder) -> list[tuple]:
    return collect_sorted_rows(landing.read(LANDED_USERS_SCHEMA), "run_date", "uuid")


def list_batch_files(landing: LandingFolder, run_date) -> list[Path]:
    return sorted(
        Path(landing.batch_path(run_date).removeprefix("file:")).glob("*.parquet")
    )


def age(landing: LandingFolder, run_date, file_age: timedelta) -> None:
    mtime = (NOW - file_age).replace(tzinfo=UTC).timestamp()
    for path in list_batch_files(landing, run_date):
        os.utime(path, (mtime, mtime))


def test_rerun_overwrites_only_its_own_run_date(spark, landing):
    land(landing, {DAY_1: "ab", DAY_2: "c"})
    other_files = list_batch_files(landing, DAY_2)
    extract_run(
        make_df(
            spark,
            [make_response(1, make_response_body(user("d")))],
            API_RESPONSES_SCHEMA,
        ),
        DAY_1,
        landing,
    )
    assert read_landed_rows(landing) == [(DAY_1, "d"), (DAY_2, "c")]
    assert list_batch_files(landing, DAY_2) == other_files and other_files[
        0
    ].name.endswith(".snappy.parquet")


def test_record_ids_continue_from_other_batches(spark, landing):
    land(landing, {DAY_1: "ab"})
    for _ in range(2):
        extract_run(
            make_df(
                spark,
                [make_response(1, make_response_body(user("c")), DAY_2)],
                API_RESPONSES_SCHEMA,
            ),
            DAY_2,
            landing,
        )
        assert collect_sorted_rows(
            landing.read(LANDED_USERS_SCHEMA), "record_id", "uuid"
        ) == [(1, "a"), (2, "b"), (3, "c")]


def test_interrupted_append_resumes_without_duplicates(spark, landing, monkeypatch):
    records_df = make_df(
        spark, landed({DAY_1: [user("a")], DAY_2: [user("b")]}), LANDED_USERS_SCHEMA
    )
    original_move = landing.folder.move

    def fail_on_second_day(source: str, destination: str) -> None:
        if str(DAY_2) in destination:
            raise OSError("made to fail")
        original_move(source, destination)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(landing.folder, "move", fail_on_second_day)
        landing.append(records_df, "first")
    assert read_landed_rows(landing) == [(DAY_1, "a")]
    landing.append(records_df, "first")
    assert read_landed_rows(landing) == [(DAY_1, "a"), (DAY_2, "b")]


def test_empty_extract_raises_and_preserves_existing_batch(spark, landing):
    land(landing, {DAY_1: "a"})
    with pytest.raises(EmptyExtractError):
        landing.land_run(DAY_1, make_df(spark, []))
    with pytest.raises(EmptyExtractError):
        extract_run(
            make_df(spark, [make_response(1, '{"results": []}')], API_RESPONSES_SCHEMA),
            DAY_1,
            landing,
        )
    assert read_landed_rows(landing) == [(DAY_1, "a")]


@pytest.mark.parametrize("run_date", [None, "2026-06-08", datetime(2026, 6, 8)])
def test_land_run_rejects_invalid_run_date(spark, landing, run_date):
    with pytest.raises(ValueError):
        landing.land_run(run_date, make_df(spark, [user("a")]))


def test_read_conformed_handles_schema_drift_across_batches(landing):
    batches = {
        DAY_1: ({"number": 1.0, "city": "Northby"}, schema(number=DOUBLE, city=TEXT)),
        DAY_2: ({"number": 2}, schema(number=LONG)),
        DAY_3: (
            {"city": "Southby", "extra": 1},
            schema(city=TEXT, extra=INT, number=INT),
        ),
    }
    for run_date, (row, batch_schema) in batches.items():
        write_parquet(
            Path(landing.batch_path(run_date)) / "part.parquet", [row], batch_schema
        )
    conformed_df = landing.read_conformed(schema(run_date=DATE, number=INT, city=TEXT))
    assert conformed_df.dtypes == [
        ("run_date", "date"),
        ("number", "int"),
        ("city", "string"),
    ]
    assert collect_sorted_rows(conformed_df) == [
        (DAY_1, 1, "Northby"),
        (DAY_2, 2, None),
        (DAY_3, None, "Southby"),
    ]


def test_retention_expires_only_batches_older_than_three_days(own_landing):
    land(own_landing, {DAY_1: "a", DAY_2: "b"})
    age(own_landing, DAY_1, timedelta(days=3))
    age(own_landing, DAY_2, timedelta(days=3, seconds=1))
    assert [
        (batch.expired, batch.deleted) for batch in apply_retention(own_landing, NOW)
    ] == [(False, False), (True, True)]
    assert read_landed_rows(own_landing) == [(DAY_1, "a")] and not list_batch_files(
        own_landing, DAY_2
    )
    assert not any(batch.expired for batch in apply_retention(own_landing, NOW))


def test_retention_soft_deletes_expired_batches_in_external_folder(landing):
    land(landing, {DAY_1: "a"})
    age(landing, DAY_1, timedelta(days=4))
    assert [
        (batch.expired, batch.deleted) for batch in apply_retention(landing, NOW)
    ] == [(True, False)]
    assert read_landed_rows(landing) == [] and list_batch_files(landing, DAY_1)
    assert landing.retired_paths() == [landing.batch_path(DAY_1)]

    land(landing, {DAY_1: "b"})
    assert read_landed_rows(landing) == [(DAY_1, "b")] and landing.retired_paths() == []


def test_retention_is_noop_for_missing_folder(landing):
    assert apply_retention(landing, NOW) == []


def test_erasure_rewrites_only_affected_batches(spark, own_landing):
    land(own_landing, {DAY_1: ["a", "a", "A", None], DAY_2: "b", DAY_3: "a"})
    unaffected_files = list_batch_files(own_landing, DAY_2)
    deletions_df = make_df(
        spark,
        [{"user_uuid": uuid} for uuid in ("a", "a", None)],
        schema(user_uuid=TEXT),
    )
    report = collect_sorted_rows(
        erase_users(own_landing, LANDED_USERS_SCHEMA, deletions_df)
    )
    assert report == [
        (DAY_1, 4, 2, 1, 2, 0),
        (DAY_2, 1, 0, 0, 1, 0),
        (DAY_3, 1, 1, 1, 0, 0),
    ]
    assert read_landed_rows(own_landing) == [(DAY_1, None), (DAY_1, "A"), (DAY_2, "b")]
    assert list_batch_files(
        own_landing, DAY_2
    ) == unaffected_files and not list_batch_files(own_landing, DAY_3)
