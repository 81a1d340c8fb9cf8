"""Tests for API fetching. Transports and responses are stubbed, so no test uses the network."""

import io
import urllib.error
import urllib.request
from dataclasses import replace

import pytest
from pyspark import TaskContext

from starloom.operators.sizes import get_shuffle_partitions
from starloom.plans.ingest.fetch import (
    api_live_fetch,
    build_daily_requests,
    fetch,
    summarize_requests,
    with_page_size,
)
from starloom.sources.literals import create_arrow_dataframe
from starloom.sources.service import ApiResponse, Client, http_get
from tests.builders import DAY_1, DAY_2
from tests.comparing import run_query, collect_sorted_rows

EMPTY_RESULTS_BODY = '{"results": []}'
TWO_USERS_BODY = '{"results": [{}, {}]}'


def make_stub_client(responses_by_url: dict[str, list]) -> Client:
    """Create a client that returns each URL's responses in attempt order and times out once they are exhausted."""

    def transport(request, attempt, timeout_s):
        if attempt > len(responses_by_url[request["url"]]):
            raise TimeoutError(f"no answer within {timeout_s:.0f} s")
        return responses_by_url[request["url"]][attempt - 1]

    return Client(transport, first_pause_s=0)


def make_requests_df(spark, urls):
    rows = [(request_id, DAY_1, url) for request_id, url in enumerate(urls)]
    return create_arrow_dataframe(
        spark, rows, "request_id long, run_date date, url string"
    )


def test_retries_requests_until_records_are_returned(spark, warehouse):
    responses_by_url = {
        "healthy": [ApiResponse(200, TWO_USERS_BODY)],
        "flaky": [
            ApiResponse(503, TWO_USERS_BODY),
            ApiResponse(200, "<html>"),
            ApiResponse(200, EMPTY_RESULTS_BODY),
            ApiResponse(200, TWO_USERS_BODY),
        ],
        "down": [],
    }
    calls_df = fetch(
        make_requests_df(spark, responses_by_url),
        make_stub_client(responses_by_url),
        warehouse.call_log,
    )
    outcomes = collect_sorted_rows(
        summarize_requests(calls_df), "request_id", "attempts", "succeeded", "records"
    )
    assert outcomes == [(0, 1, True, 2), (1, 4, True, 2), (2, 4, False, 0)]
    assert set(
        collect_sorted_rows(calls_df.filter("url = 'down'"), "transport_error")
    ) == {("TimeoutError: no answer within 10 s",)}


def test_refetch_retries_only_failed_requests(spark, warehouse):
    responses_by_url = {
        "healthy": [ApiResponse(200, TWO_USERS_BODY)] * 2,
        "recovering": [ApiResponse(503)] * 4 + [ApiResponse(200, TWO_USERS_BODY)],
    }
    for _ in range(2):
        calls_df = fetch(
            make_requests_df(spark, responses_by_url),
            make_stub_client(responses_by_url),
            warehouse.call_log,
        )
    assert collect_sorted_rows(
        summarize_requests(calls_df), "request_id", "attempts", "records"
    ) == [(0, 1, 2), (1, 5, 2)]
    assert len(set(collect_sorted_rows(calls_df, "response_id"))) == 6


def test_total_attempts_are_unlimited_unless_capped(spark, warehouse, caplog):
    requests_df = create_arrow_dataframe(
        spark,
        [(2**63 - 1, DAY_1, "down")],
        "request_id long, run_date date, url string",
    )
    client = replace(make_stub_client({"down": []}), retries=59)
    for max_attempts in (None, None, 120):
        calls_df = fetch(
            requests_df, replace(client, give_up_after=max_attempts), warehouse.call_log
        )
    assert collect_sorted_rows(calls_df, "attempt", "response_id") == [
        (attempt, attempt) for attempt in range(1, 121)
    ]
    assert "giving up on 1 request(s)" in caplog.text


def test_request_ids_do_not_collide_across_run_dates_at_high_volume(spark):
    large_df, small_df = (
        build_daily_requests(spark, "https://a.example", *args)
        for args in ((DAY_1, 10**7 + 5), (DAY_2, 10))
    )
    assert (
        large_df.count() == 10**7 + 5
        and large_df.join(small_df, "request_id").isEmpty()
    )


def test_live_fetch_makes_one_full_page_call_per_request(spark, data_dirs):
    client = Client(
        lambda request, attempt, timeout_s: ApiResponse(200, TWO_USERS_BODY)
    )
    calls = api_live_fetch(spark, data_dirs["small"], client).collect()
    expected_ids = run_query(
        data_dirs["small"], "SELECT DISTINCT request_id FROM api_responses"
    )
    assert sorted((call.request_id,) for call in calls) == sorted(expected_ids)
    assert all(
        call.url.endswith("?results=1000") and call.records == 2 for call in calls
    )


def test_calls_are_distributed_across_all_tasks_even_for_small_input(spark):
    n_tasks = get_shuffle_partitions(spark)
    client = Client(
        lambda *_: ApiResponse(200, str(TaskContext.get().partitionId())),
        retries=0,
        tasks=n_tasks,
    )
    requests_df = (
        build_daily_requests(spark, "https://a.example", DAY_1, 100)
        .repartition(2)
        .dropDuplicates(["request_id"])
    )
    assert len({call.body for call in client.call(requests_df).collect()}) == n_tasks


def test_page_size_overrides_existing_query_parameter(spark):
    expected_by_url = {
        "https://a.example/api": "https://a.example/api?results=1000",
        "https://a.example/?results=5": "https://a.example/?results=1000",
        "https://a.example/?results=5&nat=xa#top": "https://a.example/?nat=xa&results=1000",
    }
    assert (
        dict(
            collect_sorted_rows(
                make_requests_df(spark, expected_by_url).select(
                    "url", with_page_size("url")
                )
            )
        )
        == expected_by_url
    )


def test_daily_requests_require_run_date_and_positive_call_count(spark):
    for run_date, n_calls in ((None, 1), (DAY_1, 0)):
        with pytest.raises(ValueError):
            build_daily_requests(spark, "https://a.example", run_date, n_calls)


def test_http_error_is_returned_as_response(monkeypatch):
    def raise_http_error(url, timeout):
        assert timeout == 10
        raise urllib.error.HTTPError(
            url, 429, "slow down", {}, io.BytesIO("später".encode())
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    assert http_get({"url": "https://a.example"}, 1, 10) == ApiResponse(429, "später")


def test_rejects_file_urls():
    with pytest.raises(ValueError):
        http_get({"url": "file:///made/up"}, 1, 10)
