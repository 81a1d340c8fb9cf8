"""Load the three dimensions. Records passed to a loader must satisfy its dimension's constraints."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, max_by, min_by, struct

from starloom.functions.dates import real_date
from starloom.functions.logic import all_not_null
from starloom.functions.numbers import to_decimal
from starloom.operators.calendar import build_missing_calendar_rows
from starloom.operators.constraints import Limits
from starloom.operators.merge import rows_to_insert, upsert
from starloom.operators.numbering import assign_surrogate_keys
from starloom.plans.warehouse.batch import Batch
from starloom.plans.warehouse.star import Warehouse
from starloom.schemas import (
    ADDRESS_COLUMNS,
    DATE_COLUMNS,
    LOCATION_COLUMNS,
    LOCATION_CONSTRAINTS,
    RECORD_REF_SCHEMA,
    REJECTED_RECORDS_SCHEMA,
    USER_ATTRIBUTES,
    USER_CONSTRAINTS,
    USER_LINEAGE_SCHEMA,
)
from starloom.session import run_in_parallel
from starloom.sources.catalog import EXPORT_DATE, read_table, read_tables
from starloom.sources.tables import WriteStep, StoredTable

# Date range that every load populates. Users born or registered outside the calendar get no fact row.
CALENDAR_START_DATE = date(2006, 1, 1)
CALENDAR_END_DATE = date(2026, 12, 31)

_ARRIVAL_ORDER = ["run_date", "uuid"]


def merge_users(warehouse: Warehouse, batch: Batch) -> DataFrame:
    """Upsert the batch into the user dimension.

    Attributes, including nulls, and ``updated_at`` come from the latest run, so rows written by a later
    run are not overwritten. ``username`` is never updated once set. Returns the dimension with each row's
    merge ``action`` and, for new users, the run date in ``loaded_on``.
    """
    existing = warehouse.users.read(hidden=True).withColumn(
        "loaded_on", lit(None).cast("date")
    )
    batch_keys = batch.keys("user_uuid")
    update_columns = [*USER_ATTRIBUTES, "updated_at", "values_from"]
    incoming = _deduplicate_users(batch)
    merged = upsert(
        batch_keys.touched(existing),
        incoming,
        ["user_uuid"],
        update_columns,
        version="values_from.run_date",
    )
    unchanged = batch_keys.untouched(existing).withColumn("action", lit("kept"))
    return warehouse.users.replace(merged.unionByName(unchanged), *batch.steps).drop(
        *USER_LINEAGE_SCHEMA.names
    )


def add_locations(warehouse: Warehouse, batch: Batch) -> DataFrame:
    """Append a location for each new address and return the inserted rows with their run date in ``loaded_on``.

    Values come from the earliest run's record, with ties broken by the smallest uuid. Incomplete
    addresses never match, so each record with one inserts a separate location.
    """
    existing = warehouse.locations.read()
    candidate_matches = batch.keys(*ADDRESS_COLUMNS).touched(existing)
    new_locations = rows_to_insert(
        candidate_matches,
        batch.records.select(*_ARRIVAL_ORDER, *LOCATION_COLUMNS),
        ADDRESS_COLUMNS,
        _ARRIVAL_ORDER,
    )
    coordinates = {
        name: to_decimal(name, decimal_type)
        for name, decimal_type in LOCATION_CONSTRAINTS.decimals.items()
    }
    with_keys = assign_surrogate_keys(
        new_locations, existing, "location_key", _ARRIVAL_ORDER
    ).withColumns(coordinates)
    inserts = with_keys.select(
        "location_key", *LOCATION_COLUMNS, col("run_date").alias("loaded_on")
    )
    return warehouse.locations.append(inserts, *batch.steps)


def fill_calendar(
    calendar: StoredTable, first: date | None, last: date | None, *steps: WriteStep
) -> DataFrame:
    """Append any missing dates from ``first`` to ``last`` to the calendar and return the inserted rows."""
    missing = build_missing_calendar_rows(calendar.read(), first, last)
    return missing if missing.isEmpty() else calendar.append(missing, *steps)


def quarantine_invalid_records(
    batch: Batch, limits: Limits, rejected: StoredTable
) -> None:
    """Append records that violate the constraints to ``rejected``, with all their rejection reasons."""
    rejected.append(
        limits.misfits(batch.records).select(REJECTED_RECORDS_SCHEMA.names),
        *batch.steps
    )


def build_location_key_lookup(locations: DataFrame) -> DataFrame:
    """Map each complete address to its ``location_key``, using the smallest key for duplicate addresses."""
    return (
        locations.filter(all_not_null(ADDRESS_COLUMNS))
        .groupBy(ADDRESS_COLUMNS)
        .agg(F.min("location_key").alias("location_key"))
    )


def dim_users_upsert(
    spark: SparkSession, data_dir: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Upsert the staged batch into the user dimension, quarantining rows that violate its constraints."""
    warehouse = Warehouse.branch_of(spark, data_dir, "dim_users")
    staged = read_table(spark, data_dir, "staging_users")
    batch = Batch.of_run(staged.select("uuid", "username", *USER_ATTRIBUTES), run_date)
    merged, _ = run_in_parallel(
        spark,
        lambda: merge_users(warehouse, batch.fitting(USER_CONSTRAINTS)),
        lambda: quarantine_invalid_records(
            batch, USER_CONSTRAINTS, warehouse.rejected_users
        ),
    )
    return merged.drop("loaded_on")


def dim_locations_load(
    spark: SparkSession, data_dir: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Add the staged batch's new addresses to the location dimension. ``stored_key`` is null for inserted rows."""
    warehouse = Warehouse.branch_of(spark, data_dir, "dim_locations")
    batch = Batch.of_run(
        read_table(spark, data_dir, "staging_users").select("uuid", *LOCATION_COLUMNS),
        run_date,
    )
    existing = warehouse.locations.read().selectExpr(
        "location_key", "location_key AS stored_key", *LOCATION_COLUMNS
    )
    inserted, _ = run_in_parallel(
        spark,
        lambda: add_locations(warehouse, batch.fitting(LOCATION_CONSTRAINTS)),
        lambda: quarantine_invalid_records(
            batch, LOCATION_CONSTRAINTS, warehouse.rejected_locations
        ),
    )
    return existing.unionByName(inserted.drop("loaded_on"), allowMissingColumns=True)


def dim_dates_load(
    spark: SparkSession,
    data_dir: str,
    first: date = CALENDAR_START_DATE,
    last: date = CALENDAR_END_DATE,
) -> DataFrame:
    """Fill calendar gaps from ``first`` to ``last`` and return the full calendar with an ``is_new`` flag."""
    calendar = Warehouse.branch_of(spark, data_dir, "dim_dates").dates
    existing = calendar.read().withColumn("is_new", lit(False))
    return existing.unionByName(
        fill_calendar(calendar, first, last).withColumn("is_new", lit(True))
    )


def calendar_extend_to_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the calendar to cover all birth and registration dates in the archive and return the inserted rows."""
    date_strings = read_table(spark, data_dir, "landed_users").select(
        explode(array(*DATE_COLUMNS)).alias("text")
    )
    min_date, max_date = (
        date_strings.select(real_date("text").alias("day"))
        .agg(F.min("day"), F.max("day"))
        .first()
    )
    return fill_calendar(
        Warehouse.branch_of(spark, data_dir, "dim_dates").dates, min_date, max_date
    )


def surrogate_key_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys, in first-seen order, to archived addresses not in the location dimension."""
    landed, existing = read_tables(spark, data_dir, "landed_users", "dim_locations")
    new_addresses = (
        landed.filter(all_not_null(ADDRESS_COLUMNS))
        .groupBy(ADDRESS_COLUMNS)
        .agg(F.min("run_date").alias("first_run_date"))
        .join(build_location_key_lookup(existing), ADDRESS_COLUMNS, "left_anti")
    )
    return assign_surrogate_keys(
        new_addresses, existing, "location_key", ["first_run_date", *ADDRESS_COLUMNS]
    )


def _deduplicate_users(batch: Batch) -> DataFrame:
    users = batch.records.withColumn("loaded_on", col("run_date"))
    if batch.spans_runs:
        earliest = min_by(struct("username", "loaded_on"), "run_date").alias("earliest")
        latest = max_by(struct(*USER_ATTRIBUTES, "run_date"), "run_date").alias(
            "latest"
        )
        users = (
            users.groupBy("uuid")
            .agg(earliest, latest)
            .select("uuid", "earliest.*", "latest.*")
        )
    return users.withColumns(
        {
            "user_uuid": col("uuid"),
            "updated_at": batch.load_time,
            "username_from": lit(None).cast(RECORD_REF_SCHEMA),
            "values_from": struct("run_date", lit(None)).cast(RECORD_REF_SCHEMA),
        }
    )
