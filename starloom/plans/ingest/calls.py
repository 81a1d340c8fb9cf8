"""Reliability and retry effectiveness metrics for API hosts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    col,
    count,
    count_if,
    struct,
    when,
)

from starloom.functions.text import url_host
from starloom.plans.ingest.payload import call_succeeded, results
from starloom.sources.catalog import read_table


def compute_retry_outcomes(responses: DataFrame) -> DataFrame:
    """Count requests by outcome per run date and host, and sum the time spent on attempts that returned no records.

    A request is attributed to the date and host of its first attempt. Response bodies are evaluated
    map-side, so only a few small values per attempt are shuffled.
    """
    has_records = when(call_succeeded(), array_size(results()) > 0).eqNullSafe(True)
    attempts = responses.withColumns(
        {"host": url_host("url"), "served": has_records}
    ).select(
        "response_id",
        "request_id",
        "attempt",
        "run_date",
        "host",
        "elapsed_ms",
        "served",
    )
    requests = (
        attempts.distinct()
        .groupBy("request_id")
        .agg(
            F.min(struct("attempt", "response_id", "run_date", "host", "served")).alias(
                "first"
            ),
            bool_or("served").alias("served"),
            count("*").alias("attempts"),
            F.sum(when(col("served"), 0).otherwise(col("elapsed_ms"))).alias(
                "wasted_ms"
            ),
        )
    )
    return requests.groupBy("first.run_date", "first.host").agg(
        count("*").alias("requests"),
        F.sum("attempts").alias("attempts"),
        count_if("first.served").alias("served_at_once"),
        count_if(col("served") & ~col("first.served")).alias("served_on_retry"),
        count_if(~col("served")).alias("never_served"),
        F.sum("wasted_ms").alias("wasted_ms"),
    )


def retry_yield_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per day and host, how many logged requests succeeded on the first attempt, on a retry, or never."""
    return compute_retry_outcomes(read_table(spark, data_dir, "api_responses"))
