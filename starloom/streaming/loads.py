"""Streaming warehouse loads, either by complete run or by individual records in any order."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, concat_ws, lit, struct
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructField, StructType

from starloom.functions.logic import all_matching_labels, any_of
from starloom.operators.broadcasts import KeySet
from starloom.operators.merge import first_per_key
from starloom.plans.ingest.extract import collect_run_dates
from starloom.plans.quality.gate import record_faults
from starloom.plans.warehouse.backfill import (
    filter_valid_runs,
    load_runs,
    star_rejection_rules,
)
from starloom.plans.warehouse.star import Warehouse
from starloom.schemas import (
    DATE,
    LONG,
    TEXT,
    TIME,
    USER_ATTRIBUTES,
    USER_COLUMNS,
    USER_CONSTRAINTS,
    schema,
)
from starloom.session import run_in_parallel
from starloom.sources.catalog import read_table
from starloom.sources.tables import WriteStep, StoredTable
from starloom.streaming.replay import Replay
from starloom.streaming.runtime import for_each_micro_batch

# The columns of a landed record that the user dimension needs.
USER_RECORDS_SCHEMA = schema(
    record_id=LONG,
    run_date=DATE,
    extracted_at=TIME,
    uuid=TEXT,
    username=TEXT,
    **dict.fromkeys(USER_ATTRIBUTES, TEXT),
)
QUARANTINED_RECORDS_SCHEMA = StructType(
    [*USER_RECORDS_SCHEMA, StructField("reasons", TEXT)]
)


def load_star(runs: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Validate and load each run streamed from the landing folder. Micro-batches must contain complete runs.

    The quality gate can only validate a run as a whole, so records for a run date seen in an earlier
    micro-batch are rejected and logged in ``skipped_runs`` for later recovery.
    """

    def load_batch(batch_df: DataFrame, step: WriteStep) -> None:
        if warehouse.staging.has_applied(step):
            return
        prefix = f"{step.writer} took "
        writers = [
            applied.writer
            for applied in warehouse.staging.applied_steps()
            if applied.writer.startswith(prefix)
        ]
        is_processed = col("run_date").isin(
            [date.fromisoformat(writer.removeprefix(prefix)) for writer in writers]
        )
        # Spark rereads all columns of a micro-batch on each use. Staging it enables column pruning for each loader.
        staged = warehouse.staging.replace(batch_df.select("run_date", *USER_COLUMNS))
        load_runs(
            warehouse,
            filter_valid_runs(
                warehouse,
                staged,
                {**star_rejection_rules(), "run_already_taken": is_processed},
            ),
        )
        warehouse.staging.note(
            step,
            *(
                WriteStep(f"{prefix}{run_date}")
                for run_date in collect_run_dates(staged)
            ),
        )

    return for_each_micro_batch(runs, load_batch)


def upsert_users(
    records: DataFrame, warehouse: Warehouse, quarantine: StoredTable
) -> DataStreamWriter:
    """Upsert individual records into the user dimension. The result is independent of arrival order.

    Records that lack a required value or violate a constraint go to ``quarantine`` (``QUARANTINED_RECORDS_SCHEMA``).
    Each micro-batch writes a patch containing only the users in that batch.
    """
    checks = record_faults()
    required_checks = {
        "blank_uuid": checks["blank_uuids"],
        "missing_required": checks["missing_required"],
    }
    is_invalid = any_of([*required_checks.values(), USER_CONSTRAINTS.broken])
    reasons = concat_ws(
        ",", all_matching_labels(required_checks), USER_CONSTRAINTS.reasons
    )

    def upsert_valid_records(
        valid_df: DataFrame, max_keys: int, step: WriteStep
    ) -> None:
        batch_keys = KeySet(valid_df.selectExpr("uuid AS user_uuid"), max_keys)
        merged = _merge_user_records(
            batch_keys.touched(warehouse.users.read(hidden=True)), valid_df
        )
        warehouse.users.patch(merged, ["user_uuid"], step)

    def process_batch(batch_df: DataFrame, step: WriteStep) -> None:
        run_in_parallel(
            warehouse.spark,
            lambda: upsert_valid_records(
                batch_df.filter(~is_invalid), batch_df.count(), step
            ),
            lambda: quarantine.append(
                batch_df.filter(is_invalid).withColumn("reasons", reasons), step
            ),
        )

    return for_each_micro_batch(
        records.select(USER_RECORDS_SCHEMA.names), process_batch
    )


def stream_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived runs into the star schema and return each user with their first registration fact."""
    warehouse = Warehouse.branch_of(spark, data_dir)
    replay = Replay(spark, "stream-star", increments=2)
    replay.feed(read_table(spark, data_dir, "landed_users"), in_order_of="run_date")
    replay.run(lambda runs: load_star(runs, warehouse))
    facts = warehouse.facts.read().selectExpr(
        "user_uuid",
        "registration_id",
        "created_at AS fact_created_at",
        "age_at_registration",
    )
    first_facts = first_per_key(facts, ["user_uuid"], ["registration_id"]).drop(
        "registration_id"
    )
    users = warehouse.users.read().select(
        "user_uuid", "username", "email", "updated_at"
    )
    return users.join(first_facts, "user_uuid", "left")


def stream_dim_users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived records out of order into the user dimension and return the updated dimension."""
    warehouse = Warehouse.branch_of(spark, data_dir, "dim_users")
    replay = Replay(spark, "stream-users").feed(
        read_table(spark, data_dir, "landed_users").select(USER_RECORDS_SCHEMA.names)
    )
    quarantine = StoredTable(
        spark, replay.workspace / "quarantine", QUARANTINED_RECORDS_SCHEMA
    )
    replay.run(lambda records: upsert_users(records, warehouse, quarantine))
    return warehouse.users.read()


def _merge_user_records(existing_users: DataFrame, records: DataFrame) -> DataFrame:
    """Return the earliest username and latest attributes for each user in ``records``.

    Nulls sort first, so an existing username with a null ``username_from`` is preserved.
    """
    sort_key = struct("run_date", "record_id")
    updates = records.withColumns(
        {
            "user_uuid": col("uuid"),
            "updated_at": col("extracted_at"),
            "username_from": sort_key,
            "values_from": sort_key,
        }
    )
    return (
        existing_users.withColumn("delivered", lit(False))
        .union(updates.select(*existing_users.columns, lit(True)))
        .groupBy("user_uuid")
        .agg(
            F.min(struct("username_from", "username")).alias("earliest"),
            F.max(struct("values_from", *USER_ATTRIBUTES, "updated_at")).alias(
                "latest"
            ),
            bool_or("delivered").alias("delivered"),
        )
        .filter("delivered")
        .select("user_uuid", "earliest.*", "latest.*")
        .select(existing_users.columns)
    )
