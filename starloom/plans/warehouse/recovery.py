"""Recover skipped runs by loading their valid records later, without overwriting data from newer runs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count_if,
    isnotnull,
    isnull,
    lit,
    nullif,
)

from starloom.functions.logic import all_matching_labels
from starloom.operators.merge import first_per_key
from starloom.plans.ingest.extract import collect_run_dates
from starloom.plans.quality.gate import validate_records
from starloom.plans.warehouse.backfill import (
    load_runs,
    filter_loadable_runs,
    star_rejection_rules,
)
from starloom.plans.warehouse.batch import Batch, row_hash
from starloom.plans.warehouse.star import Warehouse
from starloom.schemas import RECOVERED_RUNS_SCHEMA, INVALID_RECORDS_SCHEMA
from starloom.sources.catalog import read_table
from starloom.sources.literals import create_arrow_dataframe
from starloom.sources.storage import materialize

# Default recovery timestamp for the runs in an export.
RECOVERY_TIME = datetime(2026, 7, 1, 9, 30)


def recover_runs(warehouse: Warehouse, landed_df: DataFrame, as_of: datetime) -> Batch:
    """Load and return the valid landed records of the warehouse's ``skipped_runs``, with ``as_of`` as the load time.

    Invalid records go to ``unsound_records`` with their rejection reasons, and each run is logged in
    ``recovered_runs``. Recovery is idempotent.
    """
    skipped_df = landed_df.filter(
        col("run_date").isin(collect_run_dates(warehouse.skipped_runs.read()))
    )
    reasons = nullif(
        concat_ws(",", "reasons", all_matching_labels(star_rejection_rules())), lit("")
    )
    validated_df = materialize(
        validate_records(skipped_df).withColumn("reasons", reasons)
    )
    run_stats = validated_df.groupBy("run_date").agg(
        count_if(isnull("reasons")).alias("records"),
        bit_xor(row_hash(validated_df)).alias("checksum"),
    )
    run_stats = sorted(run_stats.collect())
    valid_batch = Batch.of_runs(
        validated_df.filter(isnull("reasons")).drop("reasons"), run_stats, as_of
    )
    load_runs(warehouse, valid_batch)

    invalid_batch = Batch.of_runs(
        validated_df.filter(isnotnull("reasons")), run_stats
    ).due_for(warehouse.unsound_records)
    if invalid_batch.steps:
        warehouse.unsound_records.append(
            invalid_batch.records.select(INVALID_RECORDS_SCHEMA.names),
            *invalid_batch.steps
        )
    unlogged_batch = valid_batch.due_for(warehouse.recovered_runs)
    if unlogged_batch.steps:
        log_df = create_arrow_dataframe(
            warehouse.spark,
            [(*run, as_of) for run in unlogged_batch.run_sizes.items()],
            RECOVERED_RUNS_SCHEMA,
        )
        warehouse.recovered_runs.append(log_df.coalesce(1), *unlogged_batch.steps)
    return valid_batch


def blocked_run_recovery(
    spark: SparkSession, data_dir: str, as_of: datetime = RECOVERY_TIME
) -> DataFrame:
    """Load the fully valid archived runs, recover the rest at ``as_of``, and return the recovered users as stored."""
    warehouse = Warehouse.branch_of(spark, data_dir)
    landed_df = read_table(spark, data_dir, "landed_users")
    load_runs(warehouse, filter_loadable_runs(warehouse, landed_df))
    recovered_keys_df = (
        recover_runs(warehouse, landed_df, as_of)
        .records.selectExpr("uuid AS user_uuid")
        .distinct()
    )
    facts_df = warehouse.facts.read().selectExpr(
        "user_uuid", "registration_id", "created_at AS fact_created_at", "current_age"
    )
    return (
        warehouse.users.read()
        .select("user_uuid", "username", "email", "updated_at")
        .join(recovered_keys_df, "user_uuid", "left_semi")
        .join(
            first_per_key(facts_df, ["user_uuid"], ["registration_id"]).drop(
                "registration_id"
            ),
            "user_uuid",
            "left",
        )
    )
