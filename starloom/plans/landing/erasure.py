"""Erase users from the landing archive so that a backfill cannot reload them into the star schema."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import StructType

from starloom.operators.broadcasts import KeySet, adaptive_broadcast_join
from starloom.plans.ingest.purge import find_user_references
from starloom.plans.warehouse.star import REJECT_TABLES
from starloom.schemas import LANDED_USERS_SCHEMA
from starloom.sources.catalog import EXPORT_DATE, read_table, read_tables, list_tables
from starloom.sources.landing import LandingFolder
from starloom.sources.storage import Workspace, materialize

# Tables with flattened user-level data, mapped to their user ID column.
PII_TABLES = {
    "dim_users": "user_uuid",
    "fact_user_registrations": "user_uuid",
    "staging_users": "uuid",
    "landed_users": "uuid",
    **dict.fromkeys(REJECT_TABLES, "uuid"),
}


def erase_users(
    landing: LandingFolder, schema: StructType, deletions: DataFrame
) -> DataFrame:
    """Delete all records of the users in ``deletions``, and return before and after counts for each run.

    ``schema`` must include all landed columns, including ``record_id``. A scan of the UUIDs finds the
    affected batches. Only those are rewritten, which resets their retention period.

    Batches left empty are retired, and retired batches are not rewritten. If their files cannot be
    deleted, the users' records count as ``rows_still_held`` rather than as removed: all counts reflect
    what is physically in storage.
    """
    deleted_users = deletions.selectExpr(
        "user_uuid AS uuid", "true AS erased"
    ).distinct()

    def read_with_erasure_flag(retired: bool) -> DataFrame:
        return adaptive_broadcast_join(
            landing.read(schema, retired=retired),
            deleted_users,
            ["uuid"],
            "left",
            ["record_id"],
        )

    def count_by_run(records: DataFrame) -> DataFrame:
        user_count = count_distinct(when(col("erased"), col("uuid"))).alias("users")
        row_counts = count("*").alias("rows"), count("erased").alias("hits")
        return materialize(records.groupBy("run_date").agg(*row_counts, user_count))

    active_records = read_with_erasure_flag(retired=False)
    counts_before = count_by_run(active_records)
    runs = counts_before.collect()
    if landing.retired_paths():
        counts_before = count_by_run(read_with_erasure_flag(retired=True))

    if dates_to_rewrite := [run.run_date for run in runs if 0 < run.hits < run.rows]:
        landing.land(
            active_records.filter(
                col("run_date").isin(dates_to_rewrite) & isnull("erased")
            ).select(schema.names)
        )
    for run in runs:
        if run.hits == run.rows:
            landing.retire(run.run_date)

    counts_after = count_by_run(read_with_erasure_flag(retired=True)).toDF(
        "run_date", "rows_after", "rows_still_held", "users_still_held"
    )
    reconciliation = counts_before.join(counts_after, "run_date", "left").fillna(0)
    return reconciliation.select(
        "run_date",
        col("rows").alias("rows_before"),
        (col("hits") - col("rows_still_held")).alias("rows_removed"),
        (col("users") - col("users_still_held")).alias("users_removed"),
        "rows_after",
        "rows_still_held",
    )


def landing_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the archived runs, erase users who requested deletion, and report record counts per run."""
    landed, deletions = read_tables(spark, data_dir, "landed_users", "user_deletions")
    landing = LandingFolder.inside(spark, Workspace(spark, "erasure"))
    landing.land(landed)
    return erase_users(landing, LANDED_USERS_SCHEMA, deletions).drop("rows_still_held")


def erasure_backlog(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """List users with pending deletion requests, where their data remains, and the days since their first request.

    The search includes retired landing batches, reject tables and response log bodies.
    """
    deletions = read_table(spark, data_dir, "user_deletions").distinct()
    requests_by_user = deletions.groupBy("user_uuid").agg(
        F.min("requested_at").alias("first_requested_at"), count("*").alias("requests")
    )
    existing_tables = list_tables(spark, data_dir)
    references = [
        read_table(spark, data_dir, table, retired=True).select(key, lit(table))
        for table, key in PII_TABLES.items()
        if table in existing_tables or table not in REJECT_TABLES
    ]
    if "api_responses" in existing_tables:
        log_references = find_user_references(
            read_table(spark, data_dir, "api_responses")
        )
        references.append(log_references.select("user_uuid", lit("api_responses")))
    references = reduce(DataFrame.union, references).toDF("user_uuid", "held_in")
    source_table = col("held_in")
    locations_by_user = (
        KeySet(deletions.select("user_uuid"), deletions.count())
        .touched(references)
        .groupBy("user_uuid")
        .agg(
            bool_or(source_table == "dim_users").alias("in_dim_users"),
            bool_or(source_table == "fact_user_registrations").alias("has_fact"),
            bool_or(source_table == "staging_users").alias("in_staging"),
            count_if(source_table == "landed_users").alias("landed_records"),
            bool_or(source_table.isin(*REJECT_TABLES)).alias("in_rejected_records"),
            bool_or(source_table == "api_responses").alias("in_response_log"),
        )
    )
    days_waiting = datediff(lit(as_of), col("first_requested_at").cast("date"))
    return requests_by_user.join(locations_by_user, "user_uuid").withColumn(
        "days_waiting", days_waiting
    )
