"""Join landed records to deletion requests to detect when the API redelivers an erased user."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    isnotnull,
    isnull,
    unix_date,
)
from pyspark.sql.streaming import DataStreamWriter

from starloom.operators.broadcasts import adaptive_broadcast_join
from starloom.schemas import DATE, LONG, TEXT, TIME, USER_DELETIONS_SCHEMA, schema
from starloom.session import run_in_parallel
from starloom.sources.catalog import read_tables
from starloom.sources.storage import materialize
from starloom.sources.tables import WriteStep, StoredTable
from starloom.streaming.replay import Replay
from starloom.streaming.runtime import for_each_micro_batch

ALERT_WINDOW_DAYS = 7

DELIVERIES_SCHEMA = schema(
    record_id=LONG, user_uuid=TEXT, run_date=DATE, extracted_at=TIME
)
ALERTS_SCHEMA = schema(
    deletion_id=LONG,
    record_id=LONG,
    user_uuid=TEXT,
    requested_at=TIME,
    run_date=DATE,
    extracted_at=TIME,
)


class ErasureMonitor:
    """Maintains ``alerts`` under ``path``: one per record delivered within a week after its user's deletion request.

    Either side of the join can arrive arbitrarily late, so state can never be evicted. A stream-stream
    join would shuffle every record into its state store and keep it indefinitely. Instead, history is appended
    to two Parquet tables, and each micro-batch is joined against the other side's table.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.alerts = StoredTable(spark, f"{path}/alerts", ALERTS_SCHEMA)
        self._deliveries = StoredTable(spark, f"{path}/deliveries", DELIVERIES_SCHEMA)
        self._requests = StoredTable(spark, f"{path}/requests", USER_DELETIONS_SCHEMA)

    def watch(self, records: DataFrame, deletions: DataFrame) -> DataStreamWriter:
        """Build the alerting job from a stream of landed records and a stream of deletion requests."""
        deliveries = records.withColumn("user_uuid", col("uuid")).select(
            DELIVERIES_SCHEMA.names
        )
        events = deliveries.unionByName(
            deletions.select(USER_DELETIONS_SCHEMA.names), allowMissingColumns=True
        )
        return for_each_micro_batch(events.filter(isnotnull("user_uuid")), self._take)

    def _take(self, batch_df: DataFrame, step: WriteStep) -> None:
        existing_requests = self._requests.read()
        batch_requests = (
            batch_df.filter(isnotnull("deletion_id"))
            .select(USER_DELETIONS_SCHEMA.names)
            .distinct()
        )
        new_requests = materialize(
            batch_requests.join(existing_requests, "deletion_id", "left_anti")
        )
        new_deliveries = batch_df.filter(isnull("deletion_id")).select(
            DELIVERIES_SCHEMA.names
        )
        # Lets the scan skip files whose deliveries all predate the new requests.
        is_recent = (
            col("extracted_at") >= new_requests.agg(F.min("requested_at")).scalar()
        )

        delivery_alerts = _join_deliveries_to_requests(
            new_deliveries, existing_requests.unionByName(new_requests)
        )
        request_alerts = _join_deliveries_to_requests(
            self._deliveries.read().filter(is_recent), new_requests
        )
        # Write alerts first: once the batch is in the history tables, a retry cannot tell which rows were new.
        self.alerts.append(delivery_alerts.unionByName(request_alerts), step)
        run_in_parallel(
            batch_df.sparkSession,
            lambda: self._deliveries.append(new_deliveries, step),
            lambda: self._requests.append(new_requests, step),
        )


def stream_erased_user_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived records and deletion requests through :class:`ErasureMonitor` and return the alerts."""
    landed, deletions = read_tables(spark, data_dir, "landed_users", "user_deletions")
    records = landed.select("record_id", "run_date", "extracted_at", "uuid")
    replay = Replay(spark, "stream-alerts").feed(records).feed(deletions)
    monitor = ErasureMonitor(spark, replay.workspace / "erasures")
    replay.run(monitor.watch)
    return monitor.alerts.read()


def _join_deliveries_to_requests(
    deliveries: DataFrame, requests: DataFrame
) -> DataFrame:
    requested_at = col("requested_at")
    in_window = col("extracted_at").between(
        requested_at, requested_at + expr(f"INTERVAL {ALERT_WINDOW_DAYS} DAYS")
    )
    # Bin the range join by week: a request can only match deliveries in its own week or the next.
    binned_requests = requests.withColumn(
        "week",
        explode(array(_week_bucket("requested_at"), _week_bucket("requested_at") + 1)),
    )
    deliveries = deliveries.withColumn("week", _week_bucket("extracted_at"))
    candidates = adaptive_broadcast_join(
        deliveries, binned_requests, ["user_uuid", "week"], "inner", ["record_id"]
    )
    return candidates.filter(in_window).select(ALERTS_SCHEMA.names)


def _week_bucket(timestamp_col: str) -> Column:
    return floor(unix_date(col(timestamp_col).cast("date")) / ALERT_WINDOW_DAYS)
