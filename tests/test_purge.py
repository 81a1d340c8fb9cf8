"""Tests for purging deleted users from the API response log. Bodies are synthetic, and some are deliberately malformed."""

import json

import pytest

from starloom.plans.ingest.duckdb_sql import PURGED_RESPONSES
from starloom.plans.ingest.purge import purge_log, response_log_erasure
from starloom.schemas import API_RESPONSES_SCHEMA
from starloom.sources.tables import StoredTable
from tests.builders import make_df, make_response
from tests.comparing import run_query, assert_matches_sql, collect_sorted_rows

PURGED_RECORD = '{"login": {"uuid": "gone"}}'
RETAINED_RECORD = '{"login": {"uuid": "Gone"}, "note": "gone ]", "n": 1.50e0}'
PURGE_CASES = [
    (
        f'{{"info": {{"results": [1]}}, "results": [{PURGED_RECORD}, {RETAINED_RECORD}, 7, {PURGED_RECORD}]}}',
        f'{{"info": {{"results": [1]}}, "results": [{RETAINED_RECORD},7]}}',
    ),
    (' {"results" : [ {"login": {"uuid": "g\\u006fne"}} ] } ', ' {"results" : [] } '),
    (f'{{"results": [{PURGED_RECORD}', None),
    (f'{{"other": [{PURGED_RECORD}]}}', None),
    *(
        (body, body)
        for body in (
            None,
            "",
            '{"results": [{"login": {"uuid": "gone',
            json.dumps({"results": [PURGED_RECORD]}),
        )
    ),
]


def test_purge_removes_only_deleted_users_and_is_idempotent(
    spark, as_if_large, tmp_path
):
    input_df, expected_df = (
        make_df(
            spark,
            [
                make_response(response_id, body, http_status=500)
                for response_id, body in enumerate(bodies)
            ]
            * 2,
            API_RESPONSES_SCHEMA,
        )
        for bodies in zip(*PURGE_CASES)
    )
    log = StoredTable(spark, tmp_path, API_RESPONSES_SCHEMA)
    deletions_df = spark.sql("FROM VALUES 'gone', null AS rows (user_uuid)")
    log.append(input_df)
    folders_before = log.folders()
    purge_log(log, deletions_df)
    assert collect_sorted_rows(log.read()) == collect_sorted_rows(expected_df)
    assert (
        purge_log(log, deletions_df).isEmpty()
        and log.unused_folders() == folders_before
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_erasure_job_matches_sql_and_removes_all_deleted_users(
    spark, data_dirs, tables
):
    result_df = response_log_erasure(spark, data_dirs[tables])
    assert_matches_sql(result_df.drop("body"), data_dirs[tables], PURGED_RESPONSES)
    deleted_uuids = {
        uuid
        for (uuid,) in run_query(
            data_dirs[tables], "SELECT user_uuid FROM user_deletions"
        )
    } - {None}
    bodies = dict(
        run_query(data_dirs[tables], "SELECT response_id, body FROM api_responses")
    )

    def is_retained(record) -> bool:
        login = isinstance(record, dict) and record.get("login")
        return not (isinstance(login, dict) and login.get("uuid") in deleted_uuids)

    for row in result_df.collect():
        if row.action == "purged":
            original_body = json.loads(bodies[row.response_id])
            assert json.loads(row.body) == original_body | {
                "results": list(filter(is_retained, original_body["results"]))
            }
        else:
            assert row.body == (
                bodies[row.response_id] if row.action == "kept" else None
            )
