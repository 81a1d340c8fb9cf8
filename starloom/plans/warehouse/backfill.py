"""Backfills that load many archived runs at once, with the same result as loading them day by day.

Runs are processed in bulk: one scan validates them all, and one merge per table applies the valid ones.
Each table skips runs it has already loaded, so backfills are idempotent.
"""

import logging
from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from starloom.functions.dates import real_date
from starloom.functions.logic import any_of
from starloom.plans.quality.gate import batch_faults, get_failed_checks
from starloom.plans.warehouse.batch import Batch, row_hash, build_run_step
from starloom.plans.warehouse.dimensions import (
    CALENDAR_START_DATE,
    CALENDAR_END_DATE,
    add_locations,
    fill_calendar,
    merge_users,
)
from starloom.plans.warehouse.facts import add_facts
from starloom.plans.warehouse.lookups import with_address, with_dates
from starloom.plans.warehouse.star import Warehouse
from starloom.schemas import (
    ADDRESS_COLUMNS,
    DATE_COLUMNS,
    LOCATION_COLUMNS,
    LOCATION_CONSTRAINTS,
    SKIPPED_RUNS_SCHEMA,
    USER_CONSTRAINTS,
)
from starloom.session import run_in_parallel
from starloom.sources.catalog import read_table
from starloom.sources.literals import create_arrow_dataframe

log = logging.getLogger(__name__)


def filter_valid_runs(
    warehouse: Warehouse,
    records: DataFrame,
    rejection_rules: Mapping[str, Column],
    as_of: datetime | None = None,
) -> Batch:
    """Return the runs that pass the quality gate and have no record matching any of ``rejection_rules``.

    Other runs are skipped entirely and recorded once, with their reasons, in the warehouse's ``skipped_runs``.
    """
    valid_runs, skipped_runs = [], {}
    for run in sorted(
        batch_faults(
            records, "run_date", also=rejection_rules, row_hash=row_hash(records)
        ).collect()
    ):
        if reasons := ",".join(
            get_failed_checks(run) + [rule for rule in rejection_rules if run[rule]]
        ):
            log.warning("skipping the run of %s: %s", run.run_date, reasons)
            if not warehouse.skipped_runs.has_applied(build_run_step(run)):
                skipped_runs[build_run_step(run)] = (run.run_date, run.records, reasons)
        else:
            valid_runs.append(run)
    if skipped_runs:
        entries = create_arrow_dataframe(
            warehouse.spark, skipped_runs.values(), SKIPPED_RUNS_SCHEMA
        )
        warehouse.skipped_runs.append(entries.coalesce(1), *skipped_runs)
    return Batch.of_runs(records, valid_runs, as_of)


def star_rejection_rules() -> dict[str, Column]:
    """Return the star schema's rules applied on top of the quality gate. Each is true for an invalid record."""
    return {
        "impossible_dates": any_of(real_date(name).isNull() for name in DATE_COLUMNS),
        "user_limits": USER_CONSTRAINTS.broken,
        "location_limits": LOCATION_CONSTRAINTS.broken,
    }


def filter_loadable_runs(
    warehouse: Warehouse, records: DataFrame, as_of: datetime | None = None
) -> Batch:
    """Return the runs that pass the quality gate, have only valid dates and satisfy both dimensions' constraints."""
    return filter_valid_runs(warehouse, records, star_rejection_rules(), as_of)


def load_runs(warehouse: Warehouse, valid_batch: Batch) -> DataFrame:
    """Load each table's pending runs from :func:`filter_loadable_runs`, dimensions first, and return the new facts."""
    warehouse.ensure()
    if valid_batch.run_sizes:
        pending = {
            merge_users: valid_batch.due_for(warehouse.users),
            add_locations: valid_batch.due_for(warehouse.locations),
        }
        loads = [
            partial(loader, warehouse, batch)
            for loader, batch in pending.items()
            if batch.run_sizes
        ]
        run_in_parallel(
            warehouse.spark,
            *loads,
            partial(
                fill_calendar, warehouse.dates, CALENDAR_START_DATE, CALENDAR_END_DATE
            ),
        )
    pending_facts = valid_batch.for_calendar(
        CALENDAR_START_DATE, CALENDAR_END_DATE
    ).due_for(warehouse.facts)
    if not pending_facts.run_sizes:
        return warehouse.facts.read().limit(0)
    return add_facts(
        warehouse, pending_facts, within=(CALENDAR_START_DATE, CALENDAR_END_DATE)
    )


def dim_users_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the user dimension from the archived runs that are valid for it, and return the dimension."""
    warehouse = Warehouse.branch_of(spark, data_dir, "dim_users")
    landed = read_table(spark, data_dir, "landed_users").drop(*LOCATION_COLUMNS)
    merge_users(
        warehouse,
        filter_valid_runs(warehouse, landed, {"user_limits": USER_CONSTRAINTS.broken}),
    )
    return warehouse.users.read()


def dim_locations_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the location dimension from the archived runs that are valid for it, and return the inserted rows."""
    warehouse = Warehouse.branch_of(spark, data_dir, "dim_locations")
    landed = read_table(spark, data_dir, "landed_users")
    return add_locations(
        warehouse,
        filter_valid_runs(
            warehouse, landed, {"location_limits": LOCATION_CONSTRAINTS.broken}
        ),
    )


def fact_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the star schema from the valid archived runs, and return the new facts with their address and dates."""
    warehouse = Warehouse.branch_of(spark, data_dir)
    new_facts = load_runs(
        warehouse,
        filter_loadable_runs(warehouse, read_table(spark, data_dir, "landed_users")),
    )
    facts_with_dates = with_dates(new_facts, warehouse.dates.read())
    return with_address(
        facts_with_dates, warehouse.locations.read(), count_in=new_facts
    ).select(
        "user_uuid",
        *ADDRESS_COLUMNS,
        "dob_date",
        "registered_date",
        "age_at_registration",
        "current_age",
        "registered_years",
        "created_at",
    )
