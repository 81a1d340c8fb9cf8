"""Repair referential integrity between facts and dimensions, since the storage does not enforce foreign keys."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    struct,
    when,
)

from starloom.functions.dates import day_of_key, start_of_day
from starloom.functions.logic import all_not_null
from starloom.operators.broadcasts import adaptive_broadcast_join
from starloom.operators.calendar import build_calendar_rows
from starloom.operators.merge import last_per_key
from starloom.plans.quality.gate import record_faults
from starloom.plans.warehouse.star import Warehouse
from starloom.schemas import (
    ADDRESS_COLUMNS,
    DIM_USERS_SCHEMA,
    USER_ATTRIBUTES,
    USER_CONSTRAINTS,
)
from starloom.session import run_in_parallel
from starloom.sources.catalog import read_tables
from starloom.sources.storage import materialize


def restore_missing_dates(warehouse: Warehouse) -> DataFrame:
    """Append and return the missing date dimension rows that facts reference, deriving each date from its key.

    Keys that do not fall on midnight, or whose date already exists under another key, are skipped.
    """
    dates_df = warehouse.dates.read()
    keys_df = warehouse.facts.read().select(
        explode(array("dob_date_key", "reg_date_key")).alias("date_key")
    )
    missing_df = (
        keys_df.distinct()
        .join(dates_df, "date_key", "left_anti")
        .select(day_of_key("date_key").alias("full_date"))
    )
    return warehouse.dates.append(
        build_calendar_rows(
            missing_df.dropna().join(dates_df, "full_date", "left_anti")
        )
    )


def restore_missing_users(
    warehouse: Warehouse, landed_df: DataFrame, deletions_df: DataFrame
) -> DataFrame:
    """Restore and return the missing users that facts reference, using each user's latest valid landed record.

    Users in ``deletions_df`` are excluded, because their facts should be deleted instead.
    """
    missing_keys_df = (
        warehouse.facts.read()
        .select("user_uuid")
        .distinct()
        .join(warehouse.users.read(), "user_uuid", "left_anti")
        .join(deletions_df.select("user_uuid").distinct(), "user_uuid", "left_anti")
    )
    violations = record_faults()
    valid_df = USER_CONSTRAINTS.fitting(
        landed_df.filter(~violations["blank_uuids"] & ~violations["missing_required"])
    )
    candidates_df = valid_df.selectExpr(
        "uuid AS user_uuid", "run_date", "record_id", "username", *USER_ATTRIBUTES
    )
    matched_df = adaptive_broadcast_join(
        candidates_df, missing_keys_df, ["user_uuid"], "left_semi", ["record_id"]
    )
    latest_df = last_per_key(matched_df, ["user_uuid"], ["run_date", "record_id"])
    audit_columns = {
        "updated_at": start_of_day("run_date"),
        "values_from": struct("run_date", "record_id"),
    }
    restored_df = materialize(
        latest_df.withColumns(audit_columns).select(
            *DIM_USERS_SCHEMA.names, "values_from"
        )
    )
    warehouse.users.replace(
        warehouse.users.read(hidden=True).unionByName(
            restored_df, allowMissingColumns=True
        )
    )
    return restored_df.select(DIM_USERS_SCHEMA.names)


def prune_locations(warehouse: Warehouse) -> DataFrame:
    """Delete and return unreferenced locations that have an incomplete address.

    Every load adds a location for each record with an incomplete address, but no lookup can ever match it.
    """
    locations_df = warehouse.locations.read()
    referenced_keys_df = warehouse.facts.read().select("location_key").distinct()
    incomplete_df = locations_df.filter(~all_not_null(ADDRESS_COLUMNS))
    in_use_df = incomplete_df.join(referenced_keys_df, "location_key", "left_semi")
    warehouse.locations.replace(
        locations_df.filter(all_not_null(ADDRESS_COLUMNS)).unionByName(in_use_df)
    )
    return incomplete_df.join(referenced_keys_df, "location_key", "left_anti")


def orphan_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore missing dates and users where possible, and count the orphaned and repaired facts per foreign key."""
    warehouse = Warehouse.branch_of(spark, data_dir)
    facts_df = warehouse.facts.read()
    users_df = warehouse.users.read()
    dates_df = warehouse.dates.read()
    new_users_df, new_dates_df = run_in_parallel(
        spark,
        lambda: restore_missing_users(
            warehouse, *read_tables(spark, data_dir, "landed_users", "user_deletions")
        ),
        lambda: restore_missing_dates(warehouse),
    )
    location_keys_df = warehouse.locations.read().select("location_key")
    count_dfs = [
        _count_repaired_orphans(
            facts_df,
            "user_uuid",
            users_df.select("user_uuid"),
            new_users_df.select("user_uuid"),
        ),
        # The address of a missing location cannot be recovered, so these orphans are only reported.
        _count_repaired_orphans(
            facts_df, "location_key", location_keys_df, location_keys_df.limit(0)
        ),
        _count_repaired_orphans(
            facts_df,
            "dob_date_key",
            dates_df.select("date_key"),
            new_dates_df.select("date_key"),
        ),
        _count_repaired_orphans(
            facts_df,
            "reg_date_key",
            dates_df.select("date_key"),
            new_dates_df.select("date_key"),
        ),
    ]
    return reduce(DataFrame.unionByName, count_dfs)


def unreachable_location_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune unreferenced rows with incomplete addresses from the location dimension and return them."""
    return prune_locations(
        Warehouse.branch_of(spark, data_dir, "dim_locations", "fact_user_registrations")
    )


def _count_repaired_orphans(
    facts_df: DataFrame,
    key: str,
    stored_keys_df: DataFrame,
    restored_keys_df: DataFrame,
) -> DataFrame:
    orphans_df = (
        facts_df.filter(isnotnull(key))
        .groupBy(key)
        .count()
        .join(stored_keys_df.toDF(key), key, "left_anti")
    )
    return orphans_df.join(
        restored_keys_df.toDF(key).withColumn("restored", lit(True)), key, "left"
    ).select(
        lit(key).alias("column_name"),
        coalesce(F.sum("count"), lit(0)).alias("orphaned_facts"),
        coalesce(F.sum(when(col("restored"), col("count"))), lit(0)).alias(
            "mended_facts"
        ),
        count("restored").alias("restored_rows"),
    )
