"""Tests for the CLI across the warehouse lifecycle: loading, reporting, erasure, export and maintenance."""

from functools import partial

import pytest

from starloom import cli
from starloom.schemas import (
    API_RESPONSES_SCHEMA,
    LANDED_USERS_SCHEMA,
    USER_DELETIONS_SCHEMA,
)
from tests.builders import (
    DAY_1,
    DAY_2,
    make_response_body,
    make_df,
    landed,
    make_response,
    user,
    write_parquet,
)


def starloom(*args) -> int:
    return cli.main([str(arg) for arg in args])


def test_unsuccessful_daily_run_exits_nonzero_and_is_recorded_in_ledger(
    warehouse, tmp_path, capsys
):
    write_parquet(
        tmp_path / "log.parquet",
        [make_response(1, make_response_body(user(None)))],
        API_RESPONSES_SCHEMA,
    )
    date_args = ("--run-date", DAY_1, "--through", DAY_2)
    assert (
        starloom(
            "daily",
            "--warehouse",
            warehouse.path,
            *date_args,
            "--responses",
            tmp_path / "log.parquet"
        )
        == 1
    )
    assert [line.split("\t")[1] for line in capsys.readouterr().out.splitlines()] == [
        "blocked",
        "empty",
    ]
    starloom(
        "sql",
        "SELECT cause FROM run_ledger WHERE outcome = 'blocked'",
        "--data-dir",
        warehouse.path,
    )
    assert "dq_no_null_uuid" in capsys.readouterr().out


def test_backfill_is_idempotent_and_recover_processes_skipped_runs(
    spark, warehouse, landing, capsys
):
    users_by_date = {
        DAY_1: [user("a"), user("nomad", street_name=None)],
        DAY_2: [user("b", email=None), user("c")],
    }
    landing.land(make_df(spark, landed(users_by_date), LANDED_USERS_SCHEMA))
    path_args = ("--warehouse", warehouse.path, "--landing", landing.folder.path)
    for _ in range(2):
        starloom("backfill", *path_args)
    assert (
        capsys.readouterr().out
        == "1 facts added from 1 runs\n0 facts added from 1 runs\n"
    )
    appended_tables = (
        warehouse.locations,
        warehouse.rejected_facts,
        warehouse.skipped_runs,
    )
    assert [table.count() for table in appended_tables] == [2, 1, 1]
    starloom("recover", *path_args, "--as-of", "2026-06-20T08:00")
    assert capsys.readouterr().out == "1 sound records in 1 skipped runs\n"


def test_erase_fails_while_retired_batch_contains_user(
    spark, warehouse, landing, tmp_path, capsys
):
    warehouse.users.create()
    landing.land(make_df(spark, landed({DAY_1: [user("a")]}), LANDED_USERS_SCHEMA))
    write_parquet(
        tmp_path / "requests.parquet", [{"user_uuid": "a"}], USER_DELETIONS_SCHEMA
    )
    path_args = ("--warehouse", warehouse.path, "--landing", landing.folder.path)
    assert (
        starloom("erase", *path_args, "--requests", tmp_path / "requests.parquet") == 1
    )
    assert "0 of 1 landed records removed, 1 still held" in capsys.readouterr().out


def test_passes_settings_to_job(spark, data_dirs, tmp_path):
    settings = ("--set", "first=2030-01-01", "--set", "last=2030-01-03")
    starloom(
        "run",
        "dim_dates_load",
        "--data-dir",
        data_dirs["empty"],
        *settings,
        "--output",
        tmp_path / "days"
    )
    assert spark.read.parquet(str(tmp_path / "days")).count() == 3


@pytest.mark.parametrize(
    "arguments",
    [
        "daily --warehouse {folder} --url https://users.example",
        "daily --warehouse {folder} --url https://users.example --run-date 2026-06-08 --through 2026-06-07",
        "tidy --warehouse {folder}",
        "run no_such_job --data-dir {folder}",
        "run dim_dates_load --data-dir {folder} --set no_such_setting=1",
        "run dim_dates_load --data-dir {folder} --set first=soon",
    ],
)
def test_rejects_invalid_arguments(spark, tmp_path, arguments):
    with pytest.raises(SystemExit) as exc_info:
        starloom(*(arg.format(folder=tmp_path) for arg in arguments.split()))
    assert exc_info.value.code == 2
