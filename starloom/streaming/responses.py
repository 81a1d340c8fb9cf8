"""Streaming jobs that ingest users from API responses and monitor the API's health."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, isnull, lag, window
from pyspark.sql.streaming import DataStreamWriter

from starloom.functions.text import url_host
from starloom.operators.broadcasts import KeySet, adaptive_broadcast_join
from starloom.plans.ingest.extract import get_next_record_id
from starloom.plans.ingest.payload import call_succeeded, landed_users
from starloom.schemas import (
    DOUBLE,
    EXTRACTED_USERS_SCHEMA,
    INT,
    LONG,
    TEXT,
    TIME,
    schema,
)
from starloom.sources.catalog import read_table
from starloom.sources.landing import LandingFolder
from starloom.sources.storage import ScratchTables
from starloom.sources.tables import WriteStep, StoredTable
from starloom.streaming.replay import Replay
from starloom.streaming.runtime import (
    deduplicate_stream,
    for_each_micro_batch,
    upsert_aggregate,
)

WINDOW_DURATION = "15 minutes"
SLIDE_DURATION = "5 minutes"
# Maximum gap between a host's consecutive failures within the same outage.
OUTAGE_GAP = "6 minutes"

ERROR_WINDOWS_SCHEMA = schema(
    host=TEXT,
    window_start=TIME,
    responses=LONG,
    failures=LONG,
    failure_rate=DOUBLE,
    avg_elapsed_ms=DOUBLE,
    max_elapsed_ms=INT,
)
FAILURE_SLOTS_SCHEMA = schema(
    host=TEXT, slot=TIME, started_at=TIME, ended_at=TIME, failures=LONG, unanswered=LONG
)


def land_responses(responses: DataFrame, landing: LandingFolder) -> DataStreamWriter:
    """Append each response's users to the landing folder exactly once. Other writers must wait until the stream stops.

    Processed response IDs are tracked in a table inside the folder, so response bodies never enter a state store.
    """
    processed_ids = StoredTable(
        landing.spark, landing.folder / "_responses", schema(response_id=LONG)
    )

    def ingest_batch(batch_df: DataFrame, step: WriteStep) -> None:
        if processed_ids.has_applied(step):
            return
        with ScratchTables(landing.spark, "increment") as scratch:
            # Spark rereads a micro-batch, bodies included, on each use. Staging it lets most steps read only the IDs.
            calls = scratch.keep(batch_df)
            if processed_ids.exists():
                existing_ids = KeySet(
                    calls.select("response_id"), calls.count()
                ).touched(processed_ids.read())
                calls = adaptive_broadcast_join(
                    calls, existing_ids, ["response_id"], "left_anti", ["response_id"]
                )
            # Write the IDs last: once they are committed, a retry cannot tell which responses were new.
            landing.append(
                landed_users(calls, get_next_record_id(landing)),
                "-".join(step).replace(" ", "-"),
            )
            processed_ids.append(calls.select("response_id").distinct(), step)

    return for_each_micro_batch(responses.filter(call_succeeded()), ingest_batch)


def watch_error_rates(responses: DataFrame, windows: StoredTable) -> DataStreamWriter:
    """Maintain a table of per-host failure rates and latency over sliding windows (``ERROR_WINDOWS_SCHEMA``)."""
    calls = responses.select(
        "response_id",
        url_host("url").alias("host"),
        "requested_at",
        "elapsed_ms",
        (~call_succeeded()).alias("failed"),
    )
    window_metrics = (
        deduplicate_stream(calls, "response_id")
        .groupBy(
            "host",
            window("requested_at", WINDOW_DURATION, SLIDE_DURATION)["start"].alias(
                "window_start"
            ),
        )
        .agg(
            count("*").alias("responses"),
            count_if("failed").alias("failures"),
            (count_if("failed") / count("*")).alias("failure_rate"),
            avg("elapsed_ms").alias("avg_elapsed_ms"),
            F.max("elapsed_ms").alias("max_elapsed_ms"),
        )
    )
    return upsert_aggregate(window_metrics, ["host", "window_start"], windows)


def watch_failures(responses: DataFrame, slots: StoredTable) -> DataStreamWriter:
    """Maintain a ``FAILURE_SLOTS_SCHEMA`` table from which :func:`sessionize_outages` can derive outages at any time.

    A slot is a tumbling window of length ``OUTAGE_GAP``, so all its failures belong to the same outage.
    Unlike a session window, this avoids skew by spreading a failing host's rows across many tasks.
    """
    failed_calls = responses.filter(~call_succeeded()).select(
        "response_id", url_host("url").alias("host"), "requested_at", "http_status"
    )
    slot_metrics = (
        deduplicate_stream(failed_calls, "response_id")
        .groupBy("host", window("requested_at", OUTAGE_GAP)["start"].alias("slot"))
        .agg(
            F.min("requested_at").alias("started_at"),
            F.max("requested_at").alias("ended_at"),
            count("*").alias("failures"),
            count_if(isnull("http_status")).alias("unanswered"),
        )
    )
    return upsert_aggregate(slot_metrics, ["host", "slot"], slots)


def sessionize_outages(slots: DataFrame) -> DataFrame:
    """Merge failure slots at most ``OUTAGE_GAP`` apart into outages, first within each day and then across days."""
    daily_outages = _merge_intervals(
        slots.withColumn("day", col("slot").cast("date")), "host", "day"
    )
    return _merge_intervals(daily_outages, "host")


def stream_extract_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the response log into a landing folder and return the landed records."""
    replay = Replay(spark, "stream-extract").feed(
        read_table(spark, data_dir, "api_responses")
    )
    landing = LandingFolder.inside(spark, replay.workspace)
    replay.run(lambda responses: land_responses(responses, landing))
    return landing.read(EXTRACTED_USERS_SCHEMA)


def stream_fetch_error_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the response log through :func:`watch_error_rates` and return the final windows."""
    replay = Replay(spark, "stream-errors").feed(
        read_table(spark, data_dir, "api_responses").drop("body")
    )
    windows = StoredTable(
        spark, replay.workspace / "error_windows", ERROR_WINDOWS_SCHEMA
    )
    replay.run(lambda responses: watch_error_rates(responses, windows))
    return windows.read()


def stream_fetch_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the response log through :func:`watch_failures` and return each host's outages."""
    replay = Replay(spark, "stream-outages").feed(
        read_table(spark, data_dir, "api_responses").drop("body")
    )
    slots = StoredTable(spark, replay.workspace / "failure_slots", FAILURE_SLOTS_SCHEMA)
    replay.run(lambda responses: watch_failures(responses, slots))
    return sessionize_outages(slots.read())


def _merge_intervals(intervals: DataFrame, *partition_cols: str) -> DataFrame:
    window_spec = Window.partitionBy(*partition_cols).orderBy("started_at")
    is_new_outage = col("started_at") > lag("ended_at").over(window_spec) + expr(
        f"INTERVAL {OUTAGE_GAP}"
    )
    return (
        intervals.withColumn("after_a_break", is_new_outage)
        .withColumn("outage", count_if("after_a_break").over(window_spec))
        .groupBy(*partition_cols, "outage")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("failures").alias("failures"),
            F.sum("unanswered").alias("unanswered"),
        )
        .drop("outage")
    )
