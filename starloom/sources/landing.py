"""The landing folder: one batch of Snappy Parquet per run date, in ``run_date=YYYY-MM-DD/`` partitions."""

import logging
import uuid
from collections import defaultdict
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    raise_error,
    regexp_extract,
    unix_millis,
)
from pyspark.sql.types import StructType

from starloom.errors import EmptyExtractError, MissingBatchError
from starloom.session import run_in_parallel
from starloom.sources.literals import create_arrow_dataframe
from starloom.sources.storage import Folder, Workspace

log = logging.getLogger(__name__)

_BATCH_PREFIX = "run_date="
_RETIRED_MARKER = "_RETIRED"
_INCOMING, _DRAFT = "_incoming", ".draft"


def require_run_date(run_date: date | None) -> date:
    """Validate that ``run_date`` is a plain date, so that a batch is never written under an inferred date."""
    if not isinstance(run_date, date) or isinstance(run_date, datetime):
        raise ValueError(f"a run date is required, not {run_date!r}")
    return run_date


def batch_name(run_date: date) -> str:
    """Return the partition directory name for a run date."""
    return f"{_BATCH_PREFIX}{run_date.isoformat()}"


class LandingFolder:
    """Reads and writes the batches at ``path``. Pass the ``workspace`` if the folder was created inside one."""

    def __init__(
        self, spark: SparkSession, path: str, workspace: Workspace | None = None
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._workspace = workspace

    @classmethod
    def inside(
        cls, spark: SparkSession, workspace: Workspace, name: str = "landing"
    ) -> "LandingFolder":
        """Return a new landing folder owned by the current run's workspace."""
        return cls(spark, workspace / name, workspace)

    def land(self, df: DataFrame) -> None:
        """Write the records partitioned by ``run_date``, using dynamic partition overwrite.

        Matching partitions are replaced once the write succeeds. Other partitions are unchanged.
        """
        _partitioned_writer(df).option("partitionOverwriteMode", "dynamic").mode(
            "overwrite"
        ).parquet(self.folder.path)

    def append(self, df: DataFrame, write_id: str) -> None:
        """Append records to their date partitions. Idempotent for a given ``write_id``.

        Records are staged in a temporary directory, committed by renaming it to ``write_id``, and then moved
        into place file by file. A retry finds the committed directory and moves any remaining files.
        """
        staging_dir = f"{_INCOMING}/{write_id}"
        if not self.folder.holds(staging_dir):
            temp_dir = f"{_INCOMING}/{uuid.uuid4().hex}{_DRAFT}"
            _partitioned_writer(df).parquet(self.folder / temp_dir)
            self.folder.move(temp_dir, staging_dir)
        staged = LandingFolder(self.spark, self.folder / staging_dir)
        for day in staged._stored_dates():
            self._batch(day).create()
            for name in filter(_is_data_file, staged._batch(day).names()):
                self.folder.move(
                    f"{staging_dir}/{batch_name(day)}/{name}",
                    f"{batch_name(day)}/{name}",
                )

    def land_run(self, run_date: date, df: DataFrame) -> None:
        """Overwrite the batch for one run date. An empty extract raises an error and keeps the existing batch."""
        require_run_date(run_date)
        if df.isEmpty():
            raise EmptyExtractError(f"the extract of {run_date} has no records")
        self.land(df.withColumn("run_date", lit(run_date)))

    def run_dates(self) -> list[date]:
        """Return the dates that have a readable batch, in ascending order."""
        return [day for day in self._stored_dates() if self._live_paths(day)]

    def read(
        self,
        schema: StructType,
        run_dates: Iterable[date] | None = None,
        retired: bool = False,
    ) -> DataFrame:
        """Read the given batches (default: all) with a declared schema that may include ``run_date``.

        Set ``retired`` to include files that are still in storage but no longer available to loads.
        """
        run_dates = self._stored_dates() if run_dates is None else run_dates
        paths = [
            path
            for day in run_dates
            for path in ([self.batch_path(day)] if retired else self._live_paths(day))
        ]
        if not paths:
            return create_arrow_dataframe(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
            .select(*schema.names)
        )

    def read_run(self, run_date: date, schema: StructType) -> DataFrame:
        """Read the batch for one run date. Raise ``MissingBatchError`` if it is missing or fully retired."""
        if self.stamp(require_run_date(run_date)) is None or not self._live_paths(
            run_date
        ):
            raise MissingBatchError(f"{self.folder.path} holds no batch for {run_date}")
        return self.read(schema, [run_date])

    def read_conformed(self, schema: StructType) -> DataFrame:
        """Read all batches and conform them to ``schema``, handling schema drift in types and columns.

        Each batch's schema is inferred from its files, and batches with the same schema share one scan.
        Columns are cast to the declared types, and missing columns are filled with null.
        """
        run_dates = self.run_dates()
        stored_schemas = run_in_parallel(
            self.spark, *(partial(self._stored_schema, day) for day in run_dates)
        )
        dates_by_schema = defaultdict(list)
        for day, stored_schema in zip(run_dates, stored_schemas, strict=True):
            dates_by_schema[stored_schema.add("run_date", "date")].append(day)
        scans = [
            _conform_to_schema(self.read(stored_schema, days), schema)
            for stored_schema, days in dates_by_schema.items()
        ]
        return reduce(
            DataFrame.unionByName, scans, create_arrow_dataframe(self.spark, [], schema)
        )

    def stamp(self, run_date: date) -> str | None:
        """Return a batch version token, or None if absent. It relies on Spark's file names being unique per write."""
        return self._batch(run_date).first_file()

    def modification_times(self) -> dict[date, datetime]:
        """Return the latest file modification time of each batch in UTC, without opening any files."""
        paths = [self.batch_path(day) for day in self.run_dates()]
        if not paths:
            return {}
        files_df = self.spark.read.format("binaryFile").load(paths)
        run_date_col = regexp_extract(
            "path", f"/{_BATCH_PREFIX}([^/]+)/[^/]+$", 1
        ).cast("date")
        latest_mtimes = (
            files_df.groupBy(run_date_col)
            .agg(F.max(unix_millis("modificationTime")))
            .collect()
        )
        return {
            day: datetime(1970, 1, 1) + timedelta(milliseconds=millis)
            for day, millis in latest_mtimes
        }

    def retire(self, run_date: date) -> bool:
        """Retire a batch and return whether its files were physically deleted.

        Files are deleted only if the current run created the folder. Otherwise, or if the delete fails,
        the batch is soft-deleted: a marker excludes it from reads, and it appears in :meth:`retired_paths`.
        """
        path = self.batch_path(run_date)
        try:
            if self._workspace and self._workspace.remove(path):
                return True
        except Py4JJavaError as error:
            log.warning("could not delete %s: %s", path, error.java_exception)
        # The marker lists the retired files, so records that a stream later appends to the partition are still read.
        batch = self._batch(run_date)
        marker = _RETIRED_MARKER + (
            f"-{uuid.uuid4().hex}" if batch.holds(_RETIRED_MARKER) else ""
        )
        batch.publish_text(marker, "\n".join(filter(_is_data_file, batch.names())))
        return False

    def retired_paths(self) -> list[str]:
        """List retired paths for the storage owner to delete: whole batches, or single files if newer ones exist."""
        paths = []
        for day in self._stored_dates():
            if files := [
                self._batch(day) / name for name in sorted(self._retired_files(day))
            ]:
                paths += files if self._live_paths(day) else [self.batch_path(day)]
        return paths

    def abandoned_paths(self) -> list[str]:
        """List temporary directories left by failed appends. They are safe to delete while no stream is running."""
        incoming = Folder(self.spark, self.folder / _INCOMING)
        return [incoming / name for name in incoming.names() if name.endswith(_DRAFT)]

    def batch_path(self, run_date: date) -> str:
        """Return the partition path for a run date."""
        return self.folder / batch_name(run_date)

    def _stored_dates(self) -> list[date]:
        days = []
        for name in self.folder.names():
            try:
                day = date.fromisoformat(name.removeprefix(_BATCH_PREFIX))
            except ValueError:
                continue
            if name == batch_name(day):
                days.append(day)
        return days

    def _batch(self, run_date: date) -> Folder:
        return Folder(self.spark, self.batch_path(run_date))

    def _retired_files(self, run_date: date) -> set[str]:
        """Return the names of a batch's retired files. An empty marker retires all of its files."""
        if not self.folder.holds(f"{batch_name(run_date)}/{_RETIRED_MARKER}"):
            return set()
        batch = self._batch(run_date)
        markers = [
            batch.read_text(name)
            for name in batch.names()
            if name.startswith(_RETIRED_MARKER)
        ]
        return {
            name
            for marker in markers
            for name in marker.splitlines() or filter(_is_data_file, batch.names())
        }

    def _live_paths(self, run_date: date) -> list[str]:
        if not (retired := self._retired_files(run_date)):
            return [self.batch_path(run_date)]
        batch = self._batch(run_date)
        return [
            batch / name
            for name in filter(_is_data_file, batch.names())
            if name not in retired
        ]

    def _stored_schema(self, run_date: date) -> StructType:
        return self.spark.read.parquet(self.batch_path(run_date)).schema


def _partitioned_writer(df: DataFrame) -> DataFrameWriter:
    validated_df = df.withColumn(
        "run_date", coalesce("run_date", raise_error("every record needs a run date"))
    )
    return validated_df.write.partitionBy("run_date").option("compression", "snappy")


def _is_data_file(name: str) -> bool:
    return not name.startswith(("_", "."))


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    missing_columns = {
        name: lit(None) for name in schema.names if name not in df.columns
    }
    casts = [
        col(field.name).try_cast(field.dataType).alias(field.name) for field in schema
    ]
    return df.withColumns(missing_columns).select(casts)
