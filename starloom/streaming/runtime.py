"""Shared streaming utilities: session setup, deduplication and exactly-once writes to stored tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import DataStreamWriter

from starloom.session import create_child_session
from starloom.sources.tables import WriteStep, StoredTable

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE_CONF = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs an extra read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def create_streaming_session(spark: SparkSession) -> SparkSession:
    """Create a session that keeps streaming state in RocksDB instead of on-heap, unless ``spark`` sets a provider."""
    return create_child_session(
        spark,
        (
            {}
            if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None)
            else ROCKSDB_STATE_STORE_CONF
        ),
    )


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, however far apart the duplicates arrive. Intended for narrow rows.

    Spark's streaming deduplication sends all rows for a key to one task. To limit skew, the duplicates
    from each input partition are first dropped in a separate task.
    """
    partially_deduped = stream.withColumn(
        "_origin", spark_partition_id()
    ).dropDuplicates([key, "_origin"])
    return partially_deduped.drop("_origin").dropDuplicates([key])


def for_each_micro_batch(
    stream: DataFrame, batch_handler: Callable[[DataFrame, WriteStep], None]
) -> DataStreamWriter:
    """Call ``batch_handler`` with each micro-batch and a ``WriteStep`` that makes its writes idempotent on retry."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so it survives restarts and changes with a new checkpoint.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_handler(batch_df, WriteStep(f"stream {query_id}", str(batch_id)))

    return stream.writeStream.foreachBatch(process_batch)


def upsert_aggregate(
    aggregate_df: DataFrame,
    key: Sequence[str],
    table: StoredTable,
    then: Callable[[WriteStep], None] | None = None,
) -> DataStreamWriter:
    """Keep a table in sync with a streaming aggregation by upserting the groups updated in each micro-batch.

    The optional ``then`` callback runs after each upsert to publish results derived from the table.
    """

    def upsert_batch(batch_df: DataFrame, step: WriteStep) -> None:
        if table.has_applied(step):
            # Evaluate the batch even on a retry, because that is what commits the aggregation state.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            table.patch(batch_df, key, step)
        if then:
            then(step)

    return for_each_micro_batch(aggregate_df, upsert_batch).outputMode("update")
