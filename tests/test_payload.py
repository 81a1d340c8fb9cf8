"""Tests for flattening API response bodies into records. Payloads are synthetic, and some are deliberately malformed."""

import json

from starloom.plans.ingest.drift import count_json_paths
from starloom.plans.ingest.payload import flatten_users, landed_users, explode_results
from starloom.plans.ingest.triage import find_cast_failures, triage
from starloom.schemas import (
    API_RESPONSES_SCHEMA,
    LANDING_BATCH_SCHEMA,
    TEXT,
    USER_COLUMNS,
    schema,
)
from starloom.sources.tables import StoredTable
from tests.builders import make_response_body, make_df, nested, make_response, user
from tests.comparing import collect_sorted_rows

EMPTY_USER_ROW = dict.fromkeys(USER_COLUMNS) | {"postcode": "None"}


def flatten(spark, *records) -> list[dict]:
    responses_df = make_df(
        spark,
        [make_response(1, json.dumps({"results": records}))],
        API_RESPONSES_SCHEMA,
    )
    return [
        row.asDict()
        for row in flatten_users(responses_df)
        .orderBy("position")
        .select(USER_COLUMNS)
        .collect()
    ]


def test_flatten_preserves_all_values_of_complete_record(spark):
    raw_user = user(
        "a", dob_date="2008-02-29T23:00:00.000Z", postcode=40100, street_number="12"
    )
    assert flatten(spark, nested(raw_user) | {"picture": {"large": "dropped"}}) == [
        user("a")
    ]


def test_missing_and_null_objects_flatten_to_nulls(spark):
    records = [
        {"login": {"uuid": "a"}, "name": {}},
        {"location": None},
        {"location": {"postcode": None}},
        {},
    ]
    assert flatten(spark, *records) == [
        EMPTY_USER_ROW | {"uuid": "a"},
        *[EMPTY_USER_ROW] * 3,
    ]


def test_type_mismatch_nulls_only_affected_fields(spark):
    mistyped = nested(user("a", street_number="12b", dob_date="junk")) | {
        "name": "Robin Tester"
    }
    null_fields = dict.fromkeys(
        ["street_number", "dob_date", "title", "first_name", "last_name"]
    )
    assert flatten(spark, mistyped, 7, nested(user("b"))) == [
        user("a", **null_fields),
        EMPTY_USER_ROW,
        user("b"),
    ]


def test_schema_mismatch_does_not_affect_other_records_in_body(spark):
    invalid_records = [
        [{"gender": "x"}],
        "",
        True,
        {"name": [{"first": "x"}]},
        {"location": {"street": [1, {"name": "x"}]}},
    ]
    bodies = [
        {"results": [invalid_record, nested(user("a"))]}
        for invalid_record in invalid_records
    ]
    bodies.append(
        {"seal": {"a": 1}, "fault": "none", "results": [None, nested(user("a"))]}
    )
    responses_df = make_df(
        spark,
        [
            make_response(response_id, json.dumps(body))
            for response_id, body in enumerate(bodies)
        ],
        API_RESPONSES_SCHEMA,
    )
    records = (
        flatten_users(responses_df)
        .orderBy("response_id", "position")
        .select(USER_COLUMNS)
        .collect()
    )
    assert [record.asDict() for record in records] == [EMPTY_USER_ROW, user("a")] * len(
        bodies
    )


def test_body_with_trailing_content_yields_no_records(spark):
    suffixes = ["", " {}", ",{}", "]}", '],"other":[0', '],"values":[{"results":[{}]}']
    responses = [
        make_response(response_id, '{"results":[{}]}' + suffix)
        for response_id, suffix in enumerate(suffixes)
    ]
    assert collect_sorted_rows(
        flatten_users(make_df(spark, responses, API_RESPONSES_SCHEMA)), "response_id"
    ) == [(0,)]


def test_json_like_strings_are_not_parsed(spark):
    user_with_braces = user(
        "a", title='{"gender": "x"}', first_name='a,"{b', last_name="{"
    )
    assert flatten(
        spark, json.dumps(nested(user("quoted"))), nested(user_with_braces)
    ) == [EMPTY_USER_ROW, user_with_braces]


def test_duplicate_and_failed_responses_are_not_landed(spark):
    first_response = make_response(1, make_response_body(user("a"), user("b")))
    later_response = make_response(3, make_response_body(user("a")))
    responses_df = make_df(
        spark,
        [
            later_response,
            first_response,
            first_response,
            make_response(2, make_response_body(user("c")), http_status=500),
        ],
        API_RESPONSES_SCHEMA,
    )
    records_df = landed_users(responses_df)
    assert sorted(records_df.dtypes) == sorted(
        (field.name, field.dataType.simpleString()) for field in LANDING_BATCH_SCHEMA
    )
    assert [
        uuid for _, uuid in collect_sorted_rows(records_df, "record_id", "uuid")
    ] == ["a", "b", "a"]


def test_record_ids_increase_regardless_of_response_ids_and_sizes(spark, as_if_large):
    sizes = {-(2**63): 2, 7: 10_005, 8: 2, 10**15: 3, 2**63 - 1: 1}
    responses = [
        make_response(response_id, json.dumps({"results": [0] * size}, separators=",:"))
        for response_id, size in sizes.items()
    ]
    records = collect_sorted_rows(
        landed_users(make_df(spark, responses, API_RESPONSES_SCHEMA), 50),
        "record_id",
        "response_id",
        "position",
    )
    assert [record[1:] for record in records] == [
        (response_id, position)
        for response_id, size in sizes.items()
        for position in range(size)
    ]
    assert records[0][0] == 50 and len({record[0] for record in records}) == len(
        records
    )


def test_json_numbers_preserve_original_formatting(spark):
    location = '{"postcode": 12345678.0, "street": {"number": 12.50}}'
    template = (
        r'{"results": [{"email": "\": 1.50,", "location": %s, "dob": {"age": %s}}]}'
    )
    # Only the first age is a valid JSON number, so the other bodies are malformed.
    bodies = [template % (location, age) for age in ("1e3", "1.", "01.5")]
    responses_df = make_df(
        spark,
        [make_response(*id_and_body) for id_and_body in enumerate(bodies)],
        API_RESPONSES_SCHEMA,
    )
    assert collect_sorted_rows(flatten_users(responses_df), "postcode", "email") == [
        ("12345678.0", '": 1.50,')
    ]
    assert collect_sorted_rows(
        find_cast_failures(responses_df), "column_name", "raw_value"
    ) == [("dob_age", "1e3"), ("street_number", "12.50")]


def test_duplicate_json_paths_are_counted_once_per_record(spark):
    body = '{"results": [{"a.b": 1, "a": {"b": 2}}, {"c": 1, "c": 2}]}'
    path_counts_df = count_json_paths(
        explode_results(make_df(spark, [make_response(1, body)], API_RESPONSES_SCHEMA))
    )
    assert collect_sorted_rows(path_counts_df, "path", "records") == [
        ("a", 1),
        ("a.b", 1),
        ("c", 1),
    ]


def test_unusable_responses_are_quarantined_with_their_bodies(spark, tmp_path):
    unusable = {
        "empty": '{"results": []}',
        "malformed": '{"results": [{}]} cut',
        "no_results": '{"error": "busy"}',
    }
    bodies = [make_response_body(user("a")), *unusable.values()]
    triage(
        make_df(
            spark,
            [make_response(*id_and_body) for id_and_body in enumerate(bodies)],
            API_RESPONSES_SCHEMA,
        ),
        tmp_path,
    )
    assert (
        dict(
            collect_sorted_rows(
                StoredTable(spark, tmp_path, schema(outcome=TEXT, body=TEXT)).read()
            )
        )
        == unusable
    )
