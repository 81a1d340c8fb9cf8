"""Previews of a load's changes, and the SCD Type 2 history that the Type 1 user dimension does not keep."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull

from starloom.functions.logic import first_matching_label, all_not_null
from starloom.functions.text import is_blank
from starloom.operators.merge import diff_column_values, last_per_key, versions
from starloom.operators.skew import salted_join
from starloom.plans.warehouse.dimensions import build_location_key_lookup
from starloom.schemas import ADDRESS_COLUMNS, USER_ATTRIBUTES
from starloom.sources.catalog import read_table, read_tables
from starloom.sources.storage import Workspace
from starloom.sources.tables import overwrite_table


def build_daily_snapshots(records: DataFrame, columns: list[str]) -> DataFrame:
    """Return ``columns`` from the latest record per ``uuid`` and run, excluding blank UUIDs."""
    records_with_uuid = records.filter(~is_blank("uuid")).select(
        "uuid", "run_date", "record_id", *columns
    )
    return last_per_key(records_with_uuid, ["uuid", "run_date"], ["record_id"]).drop(
        "record_id"
    )


def conflict_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load, reporting each staged row's user and location actions and whether its fact already exists."""
    staged, users, locations, facts = read_tables(
        spark,
        data_dir,
        "staging_users",
        "dim_users",
        "dim_locations",
        "fact_user_registrations",
    )
    addresses = (
        staged.filter(all_not_null(ADDRESS_COLUMNS))
        .groupBy(ADDRESS_COLUMNS)
        .agg(F.min("uuid").alias("first_uuid"))
        .join(build_location_key_lookup(locations), ADDRESS_COLUMNS, "left")
    )
    location_actions = {
        "incomplete": ~all_not_null(ADDRESS_COLUMNS),
        "match": isnotnull("location_key"),
        "insert": col("uuid") == col("first_uuid"),
    }
    return (
        salted_join(
            staged.select("uuid", *ADDRESS_COLUMNS),
            addresses,
            ADDRESS_COLUMNS,
            "left",
            ["uuid"],
        )
        .withColumn(
            "location_action",
            first_matching_label(location_actions, otherwise="shared"),
        )
        .join(
            users.selectExpr("user_uuid AS uuid", "'update' AS user_action"),
            "uuid",
            "left",
        )
        .join(
            facts.selectExpr("user_uuid AS uuid", "true AS fact_exists").distinct(),
            "uuid",
            "left",
        )
        .fillna({"user_action": "insert", "fact_exists": False})
        .select("uuid", "user_action", "location_action", "location_key", "fact_exists")
    )


def user_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged column-level changes to existing users, and whether the merge would apply each one."""
    staged, users = read_tables(spark, data_dir, "staging_users", "dim_users")
    batch = staged.withColumnRenamed("uuid", "user_uuid")
    change_kinds = {"set": isnull("old_value"), "cleared": isnull("new_value")}
    return (
        diff_column_values(users, batch, ["user_uuid"], ["username", *USER_ATTRIBUTES])
        .withColumn(
            "change_kind", first_matching_label(change_kinds, otherwise="changed")
        )
        .withColumn("overwritten", col("column_name").isin(USER_ATTRIBUTES))
    )


def user_history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of archived users' attributes, with each version's validity dates."""
    snapshots = build_daily_snapshots(
        read_table(spark, data_dir, "landed_users"), USER_ATTRIBUTES
    )
    history = versions(
        snapshots.withColumnRenamed("uuid", "user_uuid"),
        ["user_uuid"],
        "run_date",
        USER_ATTRIBUTES,
    )
    return overwrite_table(history, Workspace(spark, "history") / "user_history")
