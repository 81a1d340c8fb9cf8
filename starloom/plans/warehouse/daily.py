"""The daily job: land, stage, validate and merge responses into the star schema, then apply landing retention."""

import logging
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from starloom.plans.ingest.extract import extract_runs, collect_run_dates
from starloom.plans.landing.retention import RETENTION_DAYS, apply_retention
from starloom.plans.landing.staging import stage_runs
from starloom.plans.quality.assertions import check_assertions
from starloom.plans.quality.gate import batch_faults, get_failed_checks
from starloom.plans.warehouse.batch import Batch, row_hash
from starloom.plans.warehouse.dimensions import (
    CALENDAR_START_DATE,
    CALENDAR_END_DATE,
    add_locations,
    fill_calendar,
    merge_users,
)
from starloom.plans.warehouse.facts import add_facts
from starloom.plans.warehouse.star import STAR_TABLES, Warehouse
from starloom.schemas import LOCATION_CONSTRAINTS, RUN_LEDGER_SCHEMA, USER_CONSTRAINTS
from starloom.session import run_in_parallel
from starloom.sources.catalog import read_table
from starloom.sources.landing import LandingFolder, require_run_date
from starloom.sources.literals import create_arrow_dataframe
from starloom.sources.storage import Workspace
from starloom.sources.tables import StoredTable

log = logging.getLogger(__name__)

_TABLE_CONSTRAINTS = {
    "dim_users": USER_CONSTRAINTS,
    "dim_locations": LOCATION_CONSTRAINTS,
}

_Loader = Callable[[Warehouse, Batch], DataFrame]
# Rows inserted per run date, with one counter per table in STAR_TABLES order.
_AddedRowCounts = list[Counter[date]]


class RunResult(NamedTuple):
    """The result of a run. ``cause`` is set unless ``outcome`` is ``loaded``.

    An ``empty`` run had no records and a ``blocked`` run failed the quality gate; neither changes the star schema.
    A ``failed`` run has a record that violates a dimension's constraints: the dimensions in ``unfit`` and the
    fact table are left unchanged, and the other tables are loaded. ``undeleted`` lists expired landing batches
    whose files still exist and must be deleted by the storage owner.
    """

    run_date: date
    records: int
    outcome: str
    cause: str | None = None
    unfit: tuple[str, ...] = ()
    undeleted: tuple[str, ...] = ()


@dataclass(frozen=True)
class DailyLoad:
    """The daily load job for one landing folder and one warehouse.

    ``assertions`` adds checks to the quality gate: named SELECT statements over ``staging_users`` and ``dim_users``.
    ``as_of`` is the timestamp (UTC) for the audit columns and defaults to midnight on each run date.
    """

    landing: LandingFolder
    warehouse: Warehouse
    first_day: date = CALENDAR_START_DATE
    last_day: date = CALENDAR_END_DATE
    days_to_keep: int = RETENTION_DAYS
    assertions: Mapping[str, str] = field(default_factory=dict)
    as_of: datetime | None = None

    def run(self, run_date: date, responses: DataFrame) -> RunResult:
        """Load the logged responses for one date and record the result in the warehouse's run ledger.

        Rerunning a date is safe: tables that already loaded an identical batch are skipped, and
        users written by a later run are not reverted. Landing retention is applied regardless of
        the outcome, and unexpected errors are re-raised.
        """
        return self.catch_up([run_date], responses)[0]

    def catch_up(
        self, run_dates: Iterable[date], responses: DataFrame
    ) -> list[RunResult]:
        """Load several dates with one write per star schema table, giving the same result as sequential runs.

        If an earlier attempt crashed after writing a table, the ledger shows its final row count for every date.
        """
        run_dates = sorted(set(map(require_run_date, run_dates)))
        if self.assertions and len(run_dates) > 1:
            # Run sequentially, because an assertion may query users loaded by the previous run.
            return [self.run(run_date, responses) for run_date in run_dates]
        try:
            results, row_counts, insert_counts = self._run(run_dates, responses)
        except Exception:
            log.exception("the load of %s stopped", ", ".join(map(str, run_dates)))
            raise
        finally:
            apply_retention(self.landing, _utc_now(), self.days_to_keep)
        undeleted = tuple(self.landing.retired_paths())
        results = [result._replace(undeleted=undeleted) for result in results]
        self._enter_in_ledger(results, row_counts, insert_counts)
        return results

    def _run(
        self, run_dates: list[date], responses: DataFrame
    ) -> tuple[list[RunResult], list[int], _AddedRowCounts]:
        spark = self.warehouse.spark
        warehouse = self.warehouse
        landed, row_counts = run_in_parallel(
            spark,
            lambda: extract_runs(responses, run_dates, self.landing),
            warehouse.sizes,
        )
        staged = stage_runs(self.landing, landed, warehouse.staging)

        rejection_rules = {
            name: constraints.broken for name, constraints in _TABLE_CONSTRAINTS.items()
        }
        run_stats = batch_faults(
            staged, "run_date", also=rejection_rules, row_hash=row_hash(staged)
        ).collect()
        results_by_date = {run.run_date: self._result_of(run) for run in run_stats}
        results = [
            results_by_date.get(day)
            or RunResult(day, 0, "empty", "no response holds a user")
            for day in run_dates
        ]

        accepted_runs = sorted(
            run
            for run in run_stats
            if results_by_date[run.run_date].outcome != "blocked"
        )
        insert_counts = (
            self._merge(staged, accepted_runs)
            if accepted_runs
            else [Counter() for _ in STAR_TABLES]
        )
        return results, list(row_counts.values()), insert_counts

    def _result_of(self, stats: Row) -> RunResult:
        if failed_checks := get_failed_checks(stats) + self._unmet_assertions():
            return RunResult(
                stats.run_date, stats.records, "blocked", ", ".join(failed_checks)
            )
        if failed_dimensions := tuple(
            name for name in _TABLE_CONSTRAINTS if stats[name]
        ):
            cause = ", ".join(
                f"{stats[name]} record(s) break the limits of {name}"
                for name in failed_dimensions
            )
            return RunResult(
                stats.run_date, stats.records, "failed", cause, failed_dimensions
            )
        return RunResult(stats.run_date, stats.records, "loaded")

    def _unmet_assertions(self) -> list[str]:
        if not self.assertions:
            return []

        def read_warehouse_table(session: SparkSession, name: str) -> DataFrame:
            return Warehouse(session, self.warehouse.path).tables[name].read()

        results = check_assertions(
            self.warehouse.spark, self.assertions, read_warehouse_table
        )
        return [result.check_name for result in results if not result.passed]

    def _merge(self, staged: DataFrame, accepted_runs: list[Row]) -> _AddedRowCounts:
        warehouse = self.warehouse

        def build_valid_batch(*dimensions: str) -> Batch:
            runs = [
                run
                for run in accepted_runs
                if not any(run[name] for name in dimensions)
            ]
            return Batch.of_runs(staged, runs, self.as_of)

        def load(table: StoredTable, loader: _Loader, batch: Batch) -> Counter[date]:
            pending = batch.due_for(table)
            if not pending.run_sizes:
                return Counter()
            # File statistics let the scan skip files that contain no inserted rows.
            inserted = loader(warehouse, pending).filter("loaded_on IS NOT NULL")
            return Counter(dict(inserted.groupBy("loaded_on").count().collect()))

        warehouse.ensure()
        user_counts, location_counts, date_count = run_in_parallel(
            warehouse.spark,
            lambda: load(warehouse.users, merge_users, build_valid_batch("dim_users")),
            lambda: load(
                warehouse.locations, add_locations, build_valid_batch("dim_locations")
            ),
            lambda: fill_calendar(
                warehouse.dates, self.first_day, self.last_day
            ).count(),
        )
        fact_counts = load(
            warehouse.facts,
            add_facts,
            build_valid_batch(*_TABLE_CONSTRAINTS).for_calendar(
                self.first_day, self.last_day
            ),
        )
        return [
            user_counts,
            location_counts,
            Counter({accepted_runs[0].run_date: date_count}),
            fact_counts,
        ]

    def _enter_in_ledger(
        self,
        results: list[RunResult],
        row_counts: list[int],
        insert_counts: _AddedRowCounts,
    ) -> None:
        entries = []
        for run_date, record_count, outcome, cause, _, undeleted in results:
            if cause:
                log.warning("the run of %s is %s: %s", run_date, outcome, cause)
            row_counts = [
                count + inserted[run_date]
                for count, inserted in zip(row_counts, insert_counts, strict=True)
            ]
            entries.append(
                (
                    run_date,
                    record_count,
                    outcome,
                    cause,
                    *row_counts,
                    _utc_now(),
                    ",".join(undeleted) or None,
                )
            )
        self.warehouse.ledger.append(
            create_arrow_dataframe(
                self.warehouse.spark, entries, RUN_LEDGER_SCHEMA
            ).coalesce(1)
        )


def daily_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for every date in the response log and return the run ledger."""
    responses = read_table(spark, data_dir, "api_responses")
    job = DailyLoad(
        LandingFolder.inside(spark, Workspace(spark, "daily")),
        Warehouse.branch_of(spark, data_dir),
    )
    job.catch_up(collect_run_dates(responses), responses)
    return job.warehouse.ledger.read().drop("cause", "finished_at", "undeleted_batches")


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
