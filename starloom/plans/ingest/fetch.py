"""Send API requests and store the responses in a log for downstream steps."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    equal_null,
    lit,
    regexp_replace,
    struct,
    when,
)

from starloom.operators.numbering import number_rows
from starloom.sources.catalog import read_table
from starloom.sources.landing import require_run_date
from starloom.sources.service import CALL_LOG_SCHEMA, Client
from starloom.sources.storage import Workspace
from starloom.sources.tables import StoredTable

log = logging.getLogger(__name__)

RECORDS_PER_CALL = 1_000


def with_page_size(url: Column | str, page_size: int = RECORDS_PER_CALL) -> Column:
    """Return the URL with its ``results`` query parameter set to ``page_size``."""
    base_url = regexp_replace(
        regexp_replace(url, "(?<=[?&])results=[^&#]*&?|#.*", ""), "[?&]$", ""
    )
    return concat(
        base_url,
        when(base_url.contains("?"), "&").otherwise("?"),
        lit(f"results={page_size}"),
    )


def build_daily_requests(
    spark: SparkSession, url: str, run_date: date, num_calls: int
) -> DataFrame:
    """Build one run date's requests to a URL. Request ids are deterministic across reruns."""
    if num_calls < 1:
        raise ValueError("a day has at least one call")
    # Using the maximum date ordinal as the stride prevents id collisions between run dates.
    first_id = require_run_date(run_date).toordinal()
    stride = date.max.toordinal()
    return spark.range(first_id, first_id + num_calls * stride, stride).select(
        col("id").alias("request_id"),
        lit(run_date).alias("run_date"),
        with_page_size(lit(url)).alias("url"),
    )


def fetch(requests: DataFrame, client: Client, call_log: StoredTable) -> DataFrame:
    """Send the requests that have not yet succeeded, append every response to the log, and return the full log.

    The API returns different users on every call, so all downstream steps must read the stored
    responses. A request that failed in an earlier fetch is retried, continuing from its last attempt number.
    """
    history = summarize_requests(call_log.read()).selectExpr(
        "request_id", "attempts AS attempts_made", "succeeded"
    )
    pending = requests.join(history, "request_id", "left").filter(
        ~equal_null("succeeded", lit(True))
    )
    if client.give_up_after:
        retries_exhausted = coalesce("attempts_made", lit(0)) >= client.give_up_after
        if num_exhausted := pending.filter(retries_exhausted).count():
            log.warning(
                "giving up on %d request(s) that have failed %d times",
                num_exhausted,
                client.give_up_after,
            )
        pending = pending.filter(~retries_exhausted)
    # Reserve a response id for every possible attempt of each request, starting after the maximum id in the log.
    max_id = call_log.read().agg(F.max("response_id")).first()[0] or 0
    first_id = max_id + 1 + (col("first_response_id") - 1) * (client.retries + 1)
    numbered = number_rows(pending, ["request_id"], "first_response_id").withColumn(
        "first_response_id", first_id
    )
    call_log.append(client.call(numbered))
    return call_log.read()


def summarize_requests(calls: DataFrame) -> DataFrame:
    """Aggregate a call log by request: ``attempts``, ``succeeded``, the first successful ``response_id`` and ``records``."""
    has_records = col("records") > 0
    return calls.groupBy("request_id").agg(
        F.max("attempt").alias("attempts"),
        bool_or(has_records).alias("succeeded"),
        F.min(when(has_records, col("response_id"))).alias("response_id"),
        F.sum("records").alias("records"),
    )


def api_live_fetch(
    spark: SparkSession, data_dir: str, client: Client | None = None
) -> DataFrame:
    """Fetch one full page from the live API for the URL of each logged request.

    Returns the stored call log without response bodies. An unreachable host produces a row with
    its ``transport_error`` and no records.
    """
    responses = read_table(spark, data_dir, "api_responses")
    first_calls = responses.groupBy("request_id").agg(
        F.min(struct("run_date", "url")).alias("first")
    )
    requests = first_calls.select(
        "request_id", "first.run_date", with_page_size("first.url").alias("url")
    )
    client = client or Client(retries=0, tasks=spark.sparkContext.defaultParallelism)
    call_log = StoredTable(
        spark, Workspace(spark, "fetch") / "call_log", CALL_LOG_SCHEMA
    )
    return fetch(requests, client, call_log).drop("body")
