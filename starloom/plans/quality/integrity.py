"""Audits of the star schema's constraints: column limits, unique keys and foreign keys."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starloom.operators.constraints import key_statistics, find_orphans
from starloom.schemas import ADDRESS_COLUMNS, STAR_CONSTRAINTS
from starloom.sources.catalog import read_table

# Key columns by table and key name: the star schema's unique keys, plus columns often wrongly assumed to be unique.
AUDITED_KEYS = {
    "dim_users": {"user_uuid": ["user_uuid"], "username": ["username"]},
    "dim_locations": {"location_key": ["location_key"], "address": ADDRESS_COLUMNS},
    "dim_dates": {"date_key": ["date_key"], "full_date": ["full_date"]},
    "fact_user_registrations": {
        "registration_id": ["registration_id"],
        "user_uuid": ["user_uuid"],
    },
    "staging_users": {"address": ADDRESS_COLUMNS},
    "landed_users": {"uuid": ["uuid"]},
}

# Maps each fact table foreign key to the dimension and column it references.
FOREIGN_KEYS = {
    "user_uuid": ("dim_users", "user_uuid"),
    "location_key": ("dim_locations", "location_key"),
    "dob_date_key": ("dim_dates", "date_key"),
    "reg_date_key": ("dim_dates", "date_key"),
}


def constraint_precheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every archived value that would violate a user or location dimension constraint."""
    return STAR_CONSTRAINTS.violations(
        read_table(spark, data_dir, "landed_users"), ["record_id", "run_date"]
    )


def unique_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null rows, duplicate values and surplus rows for each audited key."""
    audits = []
    for table, keys in AUDITED_KEYS.items():
        df = read_table(spark, data_dir, table)
        audits += [
            key_statistics(df, columns).select(
                lit(table).alias("table_name"), lit(key).alias("key_name"), "*"
            )
            for key, columns in keys.items()
        ]
    return reduce(DataFrame.unionByName, audits)


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fact table's orphaned foreign keys and the dimension each one references."""
    facts = read_table(spark, data_dir, "fact_user_registrations")
    orphan_dfs = [
        find_orphans(
            facts,
            column,
            read_table(spark, data_dir, table),
            parent_key,
            "registration_id",
        ).select(
            "registration_id",
            "user_uuid",
            lit(column).alias("column_name"),
            lit(table).alias("parent_table"),
        )
        for column, (table, parent_key) in FOREIGN_KEYS.items()
    ]
    return reduce(DataFrame.unionByName, orphan_dfs)
