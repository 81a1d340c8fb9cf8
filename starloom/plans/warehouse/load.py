"""Load one batch into the star schema: the dimensions in parallel, then the facts.

Records that violate a constraint are quarantined and the rest are loaded. Each table commits
the batch's write steps atomically with its rows. This makes the load idempotent: a restart from
any process skips the completed tables and produces the same result as an uninterrupted load.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starloom.plans.warehouse.batch import Batch
from starloom.plans.warehouse.dimensions import (
    CALENDAR_START_DATE,
    CALENDAR_END_DATE,
    add_locations,
    fill_calendar,
    merge_users,
    quarantine_invalid_records,
)
from starloom.plans.warehouse.facts import add_facts
from starloom.plans.warehouse.lookups import with_address
from starloom.plans.warehouse.star import Warehouse
from starloom.schemas import (
    ADDRESS_COLUMNS,
    LOCATION_CONSTRAINTS,
    STAR_CONSTRAINTS,
    USER_CONSTRAINTS,
)
from starloom.session import run_in_parallel
from starloom.sources.catalog import EXPORT_DATE, read_table
from starloom.sources.storage import Workspace


def load_batch(warehouse: Warehouse, batch: Batch) -> DataFrame:
    """Run the batch's pending dimension and fact loads and return the inserted facts."""
    load_dimensions(warehouse, batch)
    return load_facts(warehouse, batch)


def load_dimensions(warehouse: Warehouse, batch: Batch) -> None:
    """Load the user, location and date dimensions, skipping tables that have already committed the batch."""
    writes = {
        warehouse.users: lambda: merge_users(
            warehouse, batch.fitting(USER_CONSTRAINTS)
        ),
        warehouse.locations: lambda: add_locations(
            warehouse, batch.fitting(LOCATION_CONSTRAINTS)
        ),
        warehouse.dates: lambda: fill_calendar(
            warehouse.dates, CALENDAR_START_DATE, CALENDAR_END_DATE, *batch.steps
        ),
        warehouse.rejected_users: lambda: quarantine_invalid_records(
            batch, USER_CONSTRAINTS, warehouse.rejected_users
        ),
        warehouse.rejected_locations: lambda: quarantine_invalid_records(
            batch, LOCATION_CONSTRAINTS, warehouse.rejected_locations
        ),
    }
    warehouse.ensure()
    run_in_parallel(
        warehouse.spark,
        *(
            write
            for table, write in writes.items()
            if not table.has_applied(*batch.steps)
        )
    )


def load_facts(warehouse: Warehouse, batch: Batch) -> DataFrame:
    """Append and return the batch's new facts. The dimensions must be loaded first."""
    batch = batch.for_calendar(CALENDAR_START_DATE, CALENDAR_END_DATE)
    if warehouse.facts.has_applied(*batch.steps):
        return warehouse.facts.read().limit(0)
    return add_facts(warehouse, batch, STAR_CONSTRAINTS)


def fact_registrations_load(
    spark: SparkSession, data_dir: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Load the staged batch into the star schema and return all facts, with addresses joined to the new rows."""
    warehouse = Warehouse.branch_of(spark, data_dir)
    existing = warehouse.facts.read().withColumn("is_new", lit(False))
    inserted = load_batch(
        warehouse, Batch.of_run(read_table(spark, data_dir, "staging_users"), run_date)
    )
    enriched = with_address(inserted, warehouse.locations.read()).withColumn(
        "is_new", lit(True)
    )
    keys = ["registration_id", "user_uuid", "location_key"]
    return existing.unionByName(enriched, allowMissingColumns=True).select(
        *keys, *ADDRESS_COLUMNS, *existing.drop(*keys).columns
    )


def star_first_load(
    spark: SparkSession, data_dir: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Run an initial load of the staged batch into an empty warehouse and return its facts."""
    warehouse = Warehouse(spark, Workspace(spark, "warehouse").path)
    load_batch(
        warehouse, Batch.of_run(read_table(spark, data_dir, "staging_users"), run_date)
    )
    return warehouse.facts.read()
