"""Resolve tables by name in a data directory, the input of every ``(spark, data_dir)`` job.

The directory can contain exports (one ``<name>.parquet`` per table), live warehouse tables, or a mix of both.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom import schemas
from starloom.errors import MissingTableError
from starloom.sources.landing import LandingFolder
from starloom.sources.storage import Folder
from starloom.sources.tables import StoredTable

# Default snapshot date of an export, used when a job is not given one.
EXPORT_DATE = date(2026, 7, 1)

# Name of the landing folder within a warehouse.
LANDING_TABLE = "landed_users"

DECLARED_SCHEMAS = {
    "api_responses": schemas.API_RESPONSES_SCHEMA,
    LANDING_TABLE: schemas.LANDED_USERS_SCHEMA,
    "staging_users": schemas.STAGING_USERS_SCHEMA,
    "dim_users": schemas.DIM_USERS_SCHEMA,
    "dim_locations": schemas.DIM_LOCATIONS_SCHEMA,
    "dim_dates": schemas.DIM_DATES_SCHEMA,
    "fact_user_registrations": schemas.FACT_USER_REGISTRATIONS_SCHEMA,
    "user_deletions": schemas.USER_DELETIONS_SCHEMA,
    "landing_files": schemas.LANDING_FILES_SCHEMA,
    "reviewed_pairs": schemas.REVIEWED_PAIRS_SCHEMA,
    "quality_rules": schemas.QUALITY_RULES_SCHEMA,
    "rejected_users": schemas.REJECTED_RECORDS_SCHEMA,
    "rejected_locations": schemas.REJECTED_RECORDS_SCHEMA,
    "rejected_facts": schemas.REJECTED_RECORDS_SCHEMA,
    "unsound_records": schemas.INVALID_RECORDS_SCHEMA,
    "recovered_runs": schemas.RECOVERED_RUNS_SCHEMA,
    "unpublished_rows": schemas.UNPUBLISHED_ROWS_SCHEMA,
    "skipped_runs": schemas.SKIPPED_RUNS_SCHEMA,
    "run_ledger": schemas.RUN_LEDGER_SCHEMA,
}


def shallow_clone_table(target: StoredTable, data_dir: str, name: str) -> None:
    """Initialize ``target`` as a shallow clone of the named table. The source is never copied or modified."""
    root = Folder(target.spark, data_dir)
    if _is_warehouse_table(root, name):
        target.branch_from(
            StoredTable(target.spark, root / name, DECLARED_SCHEMAS[name])
        )
    else:
        target.adopt(root / f"{name}.parquet")


def read_table(
    spark: SparkSession, data_dir: str, name: str, retired: bool = False
) -> DataFrame:
    """Read a table, with its declared schema if it has one. ``retired`` includes a landing folder's retired files."""
    root = Folder(spark, data_dir)
    schema = DECLARED_SCHEMAS.get(name)
    if not _is_warehouse_table(root, name):
        return (spark.read.schema(schema) if schema else spark.read).parquet(
            root / f"{name}.parquet"
        )
    if name == LANDING_TABLE:
        return LandingFolder(spark, root / name).read(schema, retired=retired)
    return StoredTable(spark, root / name, schema).read()


def list_tables(spark: SparkSession, data_dir: str) -> set[str]:
    """Return the names of the data model's tables that exist in the directory."""
    return {
        name.removesuffix(".parquet") for name in Folder(spark, data_dir).names()
    } & DECLARED_SCHEMAS.keys()


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def create_views(spark: SparkSession, data_dir: str) -> None:
    """Register each data model table in the directory as a temporary view for SQL queries."""
    for name in list_tables(spark, data_dir):
        read_table(spark, data_dir, name).createOrReplaceTempView(name)


def _is_warehouse_table(root: Folder, name: str) -> bool:
    """Return True for a warehouse table and False for an export. Raise ``MissingTableError`` if it is neither."""
    if root.holds(f"{name}.parquet"):
        return False
    if name in DECLARED_SCHEMAS and root.holds(name):
        return True
    raise MissingTableError(f"{root.path} holds no table {name}")
