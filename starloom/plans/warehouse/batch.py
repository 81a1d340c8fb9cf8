"""The batch of records and run metadata passed to the warehouse loaders."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import bit_xor, col, expr, lit

from starloom.functions.dates import start_of_day
from starloom.operators.broadcasts import KeySet
from starloom.operators.constraints import Limits, require_unique
from starloom.schemas import USER_COLUMNS
from starloom.session import run_in_parallel
from starloom.sources.landing import require_run_date
from starloom.sources.tables import WriteStep, StoredTable


@dataclass(frozen=True)
class Batch:
    """Flattened user records from one or more runs, identified by ``run_date``. UUIDs are unique within a run.

    ``run_sizes`` holds an upper bound on each run's record count, taken at validation, and ``run_tokens``
    holds a fingerprint of its content. Each table commits these idempotency tokens atomically with
    the data, so a duplicate delivery is skipped and a corrected one is loaded. ``as_of`` is the load
    timestamp (UTC) and defaults to midnight on each run date.
    """

    records: DataFrame
    run_sizes: Mapping[date, int]
    run_tokens: Mapping[date, str]
    as_of: datetime | None = None

    @classmethod
    def of_run(
        cls, staged: DataFrame, run_date: date, as_of: datetime | None = None
    ) -> "Batch":
        """Build a single-run batch from staged records. Raises on duplicate UUIDs."""
        records = staged.withColumn("run_date", lit(require_run_date(run_date)))
        row_count, (checksum,) = run_in_parallel(
            staged.sparkSession,
            lambda: require_unique(staged, ["uuid"]),
            staged.agg(bit_xor(row_hash(staged))).first,
        )
        return cls(
            records, {run_date: row_count}, {run_date: f"{row_count}:{checksum}"}, as_of
        )

    @classmethod
    def of_runs(
        cls, records: DataFrame, runs: list[Row], as_of: datetime | None = None
    ) -> "Batch":
        """Build a batch from validated runs, each a row with ``run_date``, ``records`` and ``checksum``."""
        sizes = {run.run_date: run.records for run in runs}
        return cls(
            records,
            sizes,
            {run.run_date: build_run_step(run).token for run in runs},
            as_of,
        ).only(sizes)

    @property
    def steps(self) -> list[WriteStep]:
        """The write steps that a table records to mark these runs as applied."""
        return [
            WriteStep(day.isoformat(), token) for day, token in self.run_tokens.items()
        ]

    @property
    def spans_runs(self) -> bool:
        """Whether the batch has multiple runs, and so may have several records per user."""
        return len(self.run_sizes) > 1

    @property
    def load_time(self) -> Column:
        """The load timestamp for a record's audit columns."""
        return (
            lit(self.as_of.isoformat()).cast("timestamp_ntz")
            if self.as_of
            else start_of_day("run_date")
        )

    def only(self, run_dates: Iterable[date]) -> "Batch":
        """Filter the batch to the given run dates."""
        sizes = {day: self.run_sizes[day] for day in run_dates}
        tokens = {day: self.run_tokens[day] for day in sizes}
        return Batch(
            self.records.filter(col("run_date").isin(list(sizes))),
            sizes,
            tokens,
            self.as_of,
        )

    def due_for(self, table: StoredTable) -> "Batch":
        """Filter the batch to the runs not yet applied to ``table``."""
        return self.only(
            day
            for day, step in zip(self.run_tokens, self.steps)
            if not table.has_applied(step)
        )

    def for_calendar(self, start: date, end: date) -> "Batch":
        """Add the calendar range to the run tokens, since a loaded run can yield more facts under a different range."""
        return replace(
            self,
            run_tokens={
                day: f"{token} for {start}/{end}"
                for day, token in self.run_tokens.items()
            },
        )

    def fitting(self, constraints: Limits) -> "Batch":
        """Filter out records that violate the constraints."""
        return replace(self, records=constraints.fitting(self.records))

    def keys(self, *columns: str) -> KeySet:
        """Return key values for filtering a stored table. ``uuid`` is renamed ``user_uuid``, as in the star schema."""
        keys = self.records.withColumnRenamed("uuid", "user_uuid").select(*columns)
        return KeySet(keys, at_most=sum(self.run_sizes.values()))


def row_hash(records: DataFrame) -> Column:
    """Hash the user columns present in ``records``."""
    # xxhash64 skips nulls, so include the column names to detect a value moving to another column.
    hash_args = ", ".join(
        f"'{name}', {name}" for name in USER_COLUMNS if name in records.columns
    )
    return expr(f"xxhash64({hash_args})")


def build_run_step(run: Row) -> WriteStep:
    """Build the write step that identifies a run by its ``run_date``, ``records`` count and row hash ``checksum``."""
    return WriteStep(run.run_date.isoformat(), f"{run.records}:{run.checksum}")
