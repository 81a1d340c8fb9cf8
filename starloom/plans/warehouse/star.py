"""The warehouse directory: star schema tables and the logs of data rejected or skipped during loads."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.schemas import USER_LINEAGE_SCHEMA
from starloom.session import run_in_parallel
from starloom.sources.catalog import DECLARED_SCHEMAS, shallow_clone_table
from starloom.sources.literals import create_arrow_dataframe
from starloom.sources.service import CALL_LOG_SCHEMA
from starloom.sources.storage import Workspace
from starloom.sources.tables import StoredTable

STAR_TABLES = ("dim_users", "dim_locations", "dim_dates", "fact_user_registrations")
# Log tables that identify individual users by a ``uuid`` column.
REJECT_TABLES = (
    "rejected_users",
    "rejected_locations",
    "rejected_facts",
    "unsound_records",
    "unpublished_rows",
)


class Warehouse:
    """The tables under a warehouse directory. Instantiating this class does not create them."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.staging = self._table("staging_users")
        self.star = {name: self._table(name) for name in STAR_TABLES}
        self.users, self.locations, self.dates, self.facts = self.star.values()
        self.tables = {"staging_users": self.staging, **self.star}

        self.record_logs = [self._table(name) for name in REJECT_TABLES]
        self.rejected_users, self.rejected_locations, self.rejected_facts = (
            self.record_logs[:3]
        )
        self.unsound_records, self.unpublished_rows = self.record_logs[3:]
        self.skipped_runs = self._table("skipped_runs")
        self.recovered_runs = self._table("recovered_runs")
        self.ledger = self._table("run_ledger")
        self.logs = [
            *self.record_logs,
            self.skipped_runs,
            self.recovered_runs,
            self.ledger,
        ]

        self.call_log = StoredTable(
            spark, f"{self.path}/api_responses", CALL_LOG_SCHEMA
        )

    @classmethod
    def branch_of(
        cls, spark: SparkSession, data_dir: str, *table_names: str
    ) -> "Warehouse":
        """Shallow clone the given tables (default: all star tables) into a warehouse in a new workspace.

        No data is copied, and changes to the clone do not affect the source tables in ``data_dir``.
        """
        warehouse = cls(spark, Workspace(spark, "warehouse").path)
        for name in table_names or STAR_TABLES:
            shallow_clone_table(warehouse.tables[name], data_dir, name)
        return warehouse

    def ensure(self) -> None:
        """Create any missing staging and star tables, leaving existing tables unchanged."""
        run_in_parallel(
            self.spark,
            *(table.create for table in self.tables.values() if not table.exists()),
        )

    def sizes(self) -> dict[str, int]:
        """Return the row count of each star table."""
        counts = run_in_parallel(
            self.spark, *(table.count for table in self.star.values())
        )
        return dict(zip(self.star, counts, strict=True))

    def describe(self) -> DataFrame:
        """Return one row per column of each existing staging and star table, with its stored type and row count."""
        existing_tables = [
            name for name, table in self.tables.items() if table.exists()
        ]
        columns_per_table = run_in_parallel(
            self.spark, *(partial(self._columns, name) for name in existing_tables)
        )
        return create_arrow_dataframe(
            self.spark,
            [column for columns in columns_per_table for column in columns],
            "table_name string, column_name string, position int, data_type string, row_count bigint",
        )

    def _columns(self, name: str) -> list[tuple]:
        stored_df = self.spark.read.parquet(*self.tables[name].folders())
        fields = [
            field
            for field in stored_df.schema
            if field.name in self.tables[name].schema.names
        ]
        row_count = self.tables[name].count()
        return [
            (name, field.name, position, field.dataType.simpleString(), row_count)
            for position, field in enumerate(fields, 1)
        ]

    def _table(self, name: str) -> StoredTable:
        hidden_schema = USER_LINEAGE_SCHEMA if name == "dim_users" else None
        return StoredTable(
            self.spark, f"{self.path}/{name}", DECLARED_SCHEMAS[name], hidden_schema
        )


def ensure_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the missing tables in a warehouse that has only the user and date dimensions, and describe it.

    Table creation is idempotent. It runs a second time here, as it would on every later load.
    """
    warehouse = Warehouse.branch_of(spark, data_dir, "dim_users", "dim_dates")
    warehouse.ensure()
    warehouse.ensure()
    return warehouse.describe()
