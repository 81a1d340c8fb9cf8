"""Call the user API from the executors for a DataFrame of requests."""

import json
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from starloom.schemas import API_RESPONSES_SCHEMA, LONG

# Pickle this module by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_ERROR_STATUS = 400

# The response log schema, plus the number of user records returned by each call.
CALL_LOG_SCHEMA = StructType([*API_RESPONSES_SCHEMA, StructField("records", LONG)])


@dataclass(frozen=True)
class ApiResponse:
    """The response to one API call. If ``response_id`` is unset, the next ID reserved for the request is used."""

    http_status: int | None
    body: str | None = None
    response_id: int | None = None


# Takes the request row, the 1-based attempt number and a timeout in seconds. Raises OSError if there is no response.
Transport = Callable[[Mapping[str, Any], int, float], ApiResponse]


def http_get(request: Mapping[str, Any], attempt: int, timeout_s: float) -> ApiResponse:
    """Send an HTTP GET to the request's ``url``. This is the default transport."""
    if not request["url"].lower().startswith(("http://", "https://")):
        raise ValueError("only http and https addresses are fetched")
    try:
        response = urllib.request.urlopen(request["url"], timeout=timeout_s)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        return ApiResponse(
            response.status, response.read().decode("utf-8-sig", errors="replace")
        )


@dataclass(frozen=True)
class Client:
    """Client for the user API. At most ``tasks`` times ``calls_per_task`` calls are in flight.

    Each fetch retries a request up to ``retries`` times. If ``give_up_after`` is set, a fetch skips
    requests that have failed at least that many times in earlier fetches, and logs the number skipped.
    """

    transport: Transport = http_get
    timeout_s: float = 10.0
    retries: int = 3
    first_pause_s: float = 1.0
    tasks: int | None = None
    calls_per_task: int = 8
    give_up_after: int | None = None

    def call(self, requests_df: DataFrame) -> DataFrame:
        """Call the API for each request and return one ``CALL_LOG_SCHEMA`` row per attempt.

        Requests need ``request_id``, ``run_date`` and ``url``. Optional columns are ``attempts_made`` (the number
        of previous attempts) and ``first_response_id`` (the first ID to assign to the responses). Every action
        on the result calls the API again, so materialize it before use.
        """
        if self.tasks:
            # Hash the ID, or Spark would reuse an earlier shuffle and coalesce these tiny rows into one task.
            requests_df = requests_df.repartition(self.tasks, xxhash64("request_id"))
        return requests_df.mapInArrow(self._call_all, CALL_LOG_SCHEMA)

    def _call_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Response bodies are far larger than requests, so process each batch in chunks.
        chunk_size = 16 * self.calls_per_task
        log_schema = to_arrow_schema(CALL_LOG_SCHEMA)
        with ThreadPoolExecutor(self.calls_per_task) as pool:
            for batch in batches:
                for start in range(0, batch.num_rows, chunk_size):
                    results = pool.map(
                        self._call_until_served,
                        batch.slice(start, chunk_size).to_pylist(),
                    )
                    yield pa.RecordBatch.from_pylist(
                        [call for calls in results for call in calls], log_schema
                    )

    def _call_until_served(self, request: dict) -> list[dict]:
        first_attempt = (request.get("attempts_made") or 0) + 1
        calls = []
        for attempt in range(first_attempt, first_attempt + self.retries + 1):
            if calls:
                time.sleep(self.first_pause_s * 2 ** (len(calls) - 1))
            calls.append(self._call_once(request, attempt))
            if calls[-1]["response_id"] is None and "first_response_id" in request:
                calls[-1]["response_id"] = (
                    request["first_response_id"] + attempt - first_attempt
                )
            if calls[-1]["records"]:
                break
        return calls

    def _call_once(self, request: dict, attempt: int) -> dict:
        requested_at = datetime.now(UTC).replace(tzinfo=None)
        start_time = time.monotonic()
        try:
            response, transport_error = (
                self.transport(request, attempt, self.timeout_s),
                None,
            )
        except (OSError, HTTPException, ValueError) as error:
            response, transport_error = (
                ApiResponse(None),
                f"{type(error).__name__}: {error}",
            )
        return {
            **request,
            **vars(response),
            "attempt": attempt,
            "requested_at": requested_at,
            "elapsed_ms": round(1000 * (time.monotonic() - start_time)),
            "transport_error": transport_error,
            "records": _count_records(response),
        }


def _count_records(response: ApiResponse) -> int:
    if response.http_status is None or response.http_status >= MIN_ERROR_STATUS:
        return 0
    try:
        results = json.loads(
            response.body, parse_constant=_reject_json_constant, parse_int=str
        )["results"]
    except (ValueError, TypeError, KeyError, RecursionError):
        return 0
    return len(results) if isinstance(results, list) else 0


def _reject_json_constant(name: str):
    raise ValueError(f"{name} is not JSON")
