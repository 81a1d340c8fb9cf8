"""Replay stored tables through a streaming job to rebuild its output or test checkpoint recovery."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from starloom.operators.sizes import estimate_size_in_bytes, get_shuffle_partitions
from starloom.sources.storage import Folder, Workspace
from starloom.streaming.runtime import create_streaming_session

NUM_MICRO_BATCHES = 3

# Each partition has its own state store and Spark never coalesces them, so the partition count follows the input size.
_BYTES_PER_PARTITION = 8 * 2**20


class Replay:
    """Replays tables, unchanged, as file source streams in micro-batches.

    The job is stopped after each micro-batch and restarted from its checkpoint.
    """

    def __init__(
        self, spark: SparkSession, job_name: str, increments: int = NUM_MICRO_BATCHES
    ):
        self.workspace = Workspace(spark, job_name)
        self._spark = create_streaming_session(spark)
        self._increments = increments
        self._input_bytes = 0
        self._feeds: list[tuple[StructType, list[str]]] = []

    def feed(self, df: DataFrame, in_order_of: str | None = None) -> "Replay":
        """Add an input, split into batches round-robin or partitioned and ordered by the ``in_order_of`` column."""
        pending_dir = self.workspace / f"pending-{len(self._feeds)}"
        if in_order_of:
            df.write.partitionBy(in_order_of).parquet(pending_dir)
        else:
            batched_df = df.withColumn(
                "increment", monotonically_increasing_id() % self._increments
            )
            batched_df.write.partitionBy("increment").parquet(pending_dir)
        self._input_bytes += estimate_size_in_bytes(df)
        self._feeds.append(
            (
                df.schema,
                [
                    name
                    for name in Folder(self._spark, pending_dir).names()
                    if "=" in name
                ],
            )
        )
        return self

    def run(self, job: Callable[..., DataStreamWriter]) -> None:
        """Run all micro-batches through ``job``, which is called with one stream per input."""
        num_partitions = max(
            self._spark.sparkContext.defaultParallelism,
            self._input_bytes // _BYTES_PER_PARTITION,
        )
        self._spark.conf.set(
            "spark.sql.shuffle.partitions",
            min(num_partitions, get_shuffle_partitions(self._spark)),
        )
        for batch_index in range(self._increments):
            streams = [
                self._deliver(input_index, batch_index)
                for input_index in range(len(self._feeds))
            ]
            writer = job(*streams).option(
                "checkpointLocation", self.workspace / "checkpoint"
            )
            writer.trigger(availableNow=True).start().awaitTermination()

    def _deliver(self, input_index: int, batch_index: int) -> DataFrame:
        schema, partitions = self._feeds[input_index]
        source_dir = Folder(self._spark, self.workspace / f"inbox-{input_index}")
        source_dir.create()
        for partition_index, partition in enumerate(partitions):
            if partition_index * self._increments // len(partitions) == batch_index:
                self.workspace.move(
                    f"pending-{input_index}/{partition}",
                    f"inbox-{input_index}/{partition}",
                )
        return (
            self._spark.readStream.schema(schema)
            .parquet(source_dir.path)
            .select(schema.names)
        )
