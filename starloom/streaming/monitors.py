"""Streaming jobs that monitor landed records for data quality issues and new addresses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, when
from pyspark.sql.streaming import DataStreamWriter

from starloom.functions.logic import all_of, all_not_null
from starloom.operators.broadcasts import KeySet
from starloom.plans.quality.gate import REQUIRED_FIELDS, record_faults
from starloom.schemas import (
    ADDRESS_COLUMNS,
    DATE,
    DATE_COLUMNS,
    BOOLEAN,
    INT,
    LONG,
    TEXT,
    schema,
)
from starloom.sources.catalog import read_table, read_tables
from starloom.sources.storage import materialize
from starloom.sources.tables import WriteStep, StoredTable
from starloom.streaming.replay import Replay
from starloom.streaming.runtime import for_each_micro_batch, upsert_aggregate

QUALITY_COUNTERS_SCHEMA = schema(
    run_date=DATE,
    whole_run=BOOLEAN,
    uuid=TEXT,
    records=LONG,
    blank_uuids=LONG,
    missing_required=LONG,
    bad_dates=LONG,
)
RUN_QUALITY_SCHEMA = schema(
    run_date=DATE,
    records=LONG,
    blank_uuids=LONG,
    repeated_uuids=LONG,
    missing_required=LONG,
    bad_dates=LONG,
    passed=BOOLEAN,
)
NEW_ADDRESSES_SCHEMA = schema(
    street_number=INT, street_name=TEXT, postcode=TEXT, record_id=LONG
)


def watch_quality(
    records: DataFrame, counters: StoredTable, report: StoredTable
) -> DataStreamWriter:
    """Publish per-run quality metrics (``RUN_QUALITY_SCHEMA``) after every micro-batch, even for incomplete runs.

    A single aggregation counts each record at two grains: per run, and per UUID within the run. Only run totals
    and duplicate UUIDs are emitted from state to ``counters``, so a micro-batch never rereads every UUID.
    """
    checks = record_faults()
    quality_counts = (
        records.withColumns(checks)
        .withColumn("whole_run", explode(lit([True, False])))
        .groupBy(
            "run_date", "whole_run", when(~col("whole_run"), col("uuid")).alias("uuid")
        )
        .agg(
            count("*").alias("records"),
            *(count_if(name).alias(name) for name in checks),
        )
        .filter(col("whole_run") | (col("records") > 1))
    )

    def publish_report(step: WriteStep) -> None:
        report.replace(_aggregate_run_quality(counters.read()), step)

    return upsert_aggregate(
        quality_counts, ["run_date", "whole_run", "uuid"], counters, then=publish_report
    )


def announce_addresses(
    records: DataFrame, locations: DataFrame, announced: StoredTable
) -> DataStreamWriter:
    """Append each complete address that is not yet in ``locations`` or ``announced``.

    The output table also serves as the deduplication state.
    """

    def append_new_addresses(batch_df: DataFrame, step: WriteStep) -> None:
        batch_addresses = materialize(
            batch_df.groupBy(ADDRESS_COLUMNS).agg(F.min("record_id").alias("record_id"))
        )
        existing = (
            locations.filter(all_not_null(ADDRESS_COLUMNS))
            .select(ADDRESS_COLUMNS)
            .unionByName(announced.read().select(ADDRESS_COLUMNS))
        )
        candidates = KeySet(
            batch_addresses.select(ADDRESS_COLUMNS), at_most=batch_addresses.count()
        ).touched(existing)
        announced.append(
            batch_addresses.join(candidates.distinct(), ADDRESS_COLUMNS, "left_anti"),
            step,
        )

    return for_each_micro_batch(
        records.filter(all_not_null(ADDRESS_COLUMNS)).select(
            NEW_ADDRESSES_SCHEMA.names
        ),
        append_new_addresses,
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived records through :func:`watch_quality` and return the final report."""
    landed = read_table(spark, data_dir, "landed_users").select(
        "run_date", "uuid", *REQUIRED_FIELDS, *DATE_COLUMNS
    )
    replay = Replay(spark, "stream-quality").feed(landed)
    counters = StoredTable(
        spark, replay.workspace / "counters", QUALITY_COUNTERS_SCHEMA
    )
    report = StoredTable(spark, replay.workspace / "run_quality", RUN_QUALITY_SCHEMA)
    replay.run(lambda records: watch_quality(records, counters, report))
    return report.read()


def stream_new_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived records through :func:`announce_addresses` and return all new addresses."""
    landed, locations = read_tables(spark, data_dir, "landed_users", "dim_locations")
    replay = Replay(spark, "stream-addresses").feed(
        landed.select(NEW_ADDRESSES_SCHEMA.names)
    )
    new_addresses = StoredTable(
        spark, replay.workspace / "new_addresses", NEW_ADDRESSES_SCHEMA
    )
    replay.run(lambda records: announce_addresses(records, locations, new_addresses))
    return new_addresses.read()


def _aggregate_run_quality(counters: DataFrame) -> DataFrame:
    is_run_total = col("whole_run")
    run_metrics = counters.groupBy("run_date").agg(
        *(
            F.max(when(is_run_total, col(name))).alias(name)
            for name in ("records", *record_faults())
        ),
        count_if(~is_run_total).alias("repeated_uuids"),
    )
    passed = all_of(col(name) == 0 for name in ("repeated_uuids", *record_faults()))
    return run_metrics.withColumn("passed", passed).select(RUN_QUALITY_SCHEMA.names)
