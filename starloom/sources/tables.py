"""Versioned Parquet tables with atomic writes.

Plain Parquet cannot be overwritten while it is being read, and a failed append leaves partial
data behind. Each write therefore goes to a new directory under ``data/`` and is committed only
when a manifest under ``versions/`` lists that directory. Concurrent writers are not supported.

Small upserts into a large table use a merge-on-read *patch*: a directory of rows that override
rows with the same key at read time, until the next rewrite compacts them into the base data.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import IntegerType, StructField, StructType

from starloom.operators.merge import last_per_key
from starloom.sources.buckets import BucketSpec
from starloom.sources.literals import create_arrow_dataframe
from starloom.sources.storage import Folder

# Merge the patches into one at this threshold to limit the number of directories a read has to open.
PATCHES_PER_MERGE = 32

_PATCH_NUMBER = StructField("_patch", IntegerType())


class WriteStep(NamedTuple):
    """Idempotency key that ensures a write is applied only once across retries.

    A table stores the latest ``token`` for each ``writer``, such as the batch ID for a streaming query.
    """

    writer: str
    token: str = "done"


class _TableVersion(NamedTuple):
    number: int
    folders: list[str]
    steps: dict[str, str]
    buckets: tuple[str, int] | None = None
    patches: Sequence[str] = ()
    patch_key: Sequence[str] = ()

    def has_applied(self, steps: Sequence[WriteStep]) -> bool:
        return bool(steps) and all(
            self.steps.get(writer) == token for writer, token in steps
        )


class StoredTable:
    """A versioned Parquet table at ``path``. Reads return no rows until the first write.

    ``hidden`` defines internal metadata columns. They are read only on request, but every write must include them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        hidden: StructType | None = None,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = schema
        self._whole_schema = StructType([*schema, *(hidden or ())])
        self._last_seen = _TableVersion(0, [], {})

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._current().number > 0

    def has_applied(self, *steps: WriteStep) -> bool:
        """Return whether all the given steps have been committed, or False if none are given."""
        return self._current().has_applied(steps)

    def applied_steps(self) -> list[WriteStep]:
        """Return the latest committed step for each writer."""
        return [WriteStep(*step) for step in self._current().steps.items()]

    def folders(self) -> list[str]:
        """Return the current version's Parquet directories. Other tools can read them directly after compaction."""
        version = self._current()
        return self._located([*version.folders, *version.patches])

    def read(self, hidden: bool = False) -> DataFrame:
        """Return a snapshot of the current version, unaffected by later writes."""
        version = self._current()
        schema = self._whole_schema if hidden else self.schema
        if not version.folders:
            base_df = create_arrow_dataframe(self.spark, [], schema)
        elif version.buckets:
            base_df = BucketSpec(*version.buckets).read(
                self.spark, self._located(version.folders)[0], schema
            )
        else:
            base_df = self.spark.read.schema(schema).parquet(
                *self._located(version.folders)
            )
        if not version.patches:
            return base_df
        patches = self._patch_rows(schema)
        key = struct(*version.patch_key)
        unchanged = base_df.join(
            patches.select(key.alias("_patched")), key == col("_patched"), "left_anti"
        )
        return unchanged.union(
            last_per_key(patches, version.patch_key, [_PATCH_NUMBER.name]).select(
                schema.names
            )
        )

    def count(self) -> int:
        """Return the row count."""
        return self.read().count()

    def create(self) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.exists():
            self.replace(self.read(hidden=True))

    def adopt(self, *parquet_paths: str) -> None:
        """Initialize the table from existing Parquet data, which is never copied or modified."""
        self._start_from(parquet_paths)

    def branch_from(self, source: "StoredTable") -> None:
        """Initialize the table as a shallow clone of ``source``, which is never copied or modified."""
        version = source._current()
        self._start_from(
            source._located(version.folders),
            source._located(version.patches),
            version.patch_key,
        )

    def append(self, rows: DataFrame, *steps: WriteStep) -> DataFrame:
        """Append rows, dropping any bucketing. See :meth:`replace` for ``steps`` and the return value."""
        return self._write(
            rows,
            steps,
            lambda v, folder: v._replace(folders=[*v.folders, folder], buckets=None),
        )

    def patch(self, rows: DataFrame, key: Sequence[str], *steps: WriteStep) -> None:
        """Upsert rows by ``key`` using null-safe equality, without rewriting the base data."""
        patch_df = rows.withColumn(_PATCH_NUMBER.name, lit(self._current().number))
        self._write(
            patch_df,
            steps,
            lambda v, folder: v._replace(
                patches=[*v.patches, folder], patch_key=list(key)
            ),
        )
        if len(self._current().patches) >= PATCHES_PER_MERGE:
            latest = last_per_key(
                self._patch_rows(self._whole_schema), key, [_PATCH_NUMBER.name]
            )
            self._write(latest, (), lambda v, folder: v._replace(patches=[folder]))

    def note(self, *steps: WriteStep) -> None:
        """Mark the steps as applied in a metadata-only commit."""
        current = self._current()
        self._publish(
            current._replace(
                number=current.number + 1, steps=current.steps | dict(steps)
            )
        )

    def replace(self, rows: DataFrame, *steps: WriteStep) -> DataFrame:
        """Overwrite the table with ``rows``, which may be derived from the table itself.

        This is a no-op if ``steps`` have already been applied. Returns the written rows as read back
        from storage, including any columns outside the table schema. Those serve as metadata for
        the write and are not exposed by :meth:`read`.
        """
        return self._rewrite(rows, steps, self._current().buckets)

    def bucket(self, key: str, num_buckets: int) -> None:
        """Rewrite the table bucketed by ``key`` so that joins on that key do not shuffle it.

        :meth:`replace` preserves the bucketing. Rows derived from the table are already partitioned by bucket,
        so that needs no shuffle either.
        """
        self._rewrite(
            self.read(hidden=True).repartition(num_buckets, key), (), (key, num_buckets)
        )

    def compact(self) -> None:
        """Compact appends and patches into larger files, or one file per bucket if the table is bucketed."""
        version = self._current()
        if version.buckets:
            self.bucket(*version.buckets)
        elif len(version.folders) > 1 or version.patches:
            self.replace(self.read(hidden=True))

    def unused_folders(self) -> list[str]:
        """List directories left by old versions and uncommitted writes. Safe to delete while no job is running."""
        data_dir = Folder(self.spark, f"{self.path}/data")
        return sorted(
            {data_dir / name for name in data_dir.names()} - set(self.folders())
        )

    def _patch_rows(self, schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(StructType([*schema, _PATCH_NUMBER]))
        return reader.parquet(*self._located(self._current().patches))

    def _start_from(
        self,
        folders: Sequence[str],
        patches: Sequence[str] = (),
        patch_key: Sequence[str] = (),
    ) -> None:
        if self.exists():
            raise FileExistsError(f"the table at {self.path} exists already")
        folders, patches = (
            [Folder(self.spark, path).absolute() for path in paths]
            for paths in (folders, patches)
        )
        self._publish(_TableVersion(1, folders, {}, None, patches, patch_key))

    def _rewrite(
        self,
        rows: DataFrame,
        steps: Sequence[WriteStep],
        buckets: tuple[str, int] | None,
    ) -> DataFrame:
        return self._write(
            rows,
            steps,
            lambda v, folder: _TableVersion(v.number, [folder], v.steps, buckets),
            buckets,
        )

    def _write(
        self,
        rows: DataFrame,
        steps: Sequence[WriteStep],
        update_version: Callable[[_TableVersion, str], _TableVersion],
        buckets: tuple[str, int] | None = None,
    ) -> DataFrame:
        self._require_columns(rows.schema)
        current = self._current()
        if current.has_applied(steps):
            return create_arrow_dataframe(self.spark, [], rows.schema)
        folder = f"data/{current.number + 1:08d}-{uuid.uuid4().hex}"
        if buckets:
            BucketSpec(*buckets).write(rows, f"{self.path}/{folder}")
        else:
            rows.write.parquet(f"{self.path}/{folder}")
        self._publish(
            update_version(current, folder)._replace(
                number=current.number + 1, steps=current.steps | dict(steps)
            )
        )
        return self.spark.read.schema(rows.schema).parquet(f"{self.path}/{folder}")

    def _require_columns(self, input_schema: StructType) -> None:
        required = {field.simpleString() for field in self._whole_schema}
        if missing := required - {field.simpleString() for field in input_schema}:
            raise TypeError(f"rows for {self.path} lack {', '.join(sorted(missing))}")

    def _located(self, folders: Sequence[str]) -> list[str]:
        return [
            f"{self.path}/{name}" if name.startswith("data/") else name
            for name in folders
        ]

    @cached_property
    def _versions(self) -> Folder:
        return Folder(self.spark, f"{self.path}/versions")

    def _current(self) -> _TableVersion:
        # Version numbers are contiguous, so the directory is relisted only if another writer has committed one.
        if not self._last_seen.number or self._versions.holds(
            _version_file_name(self._last_seen.number + 1)
        ):
            if manifests := [
                name for name in self._versions.names() if name.endswith(".json")
            ]:
                self._last_seen = _TableVersion(
                    **json.loads(self._versions.read_text(manifests[-1]))
                )
        return self._last_seen

    def _publish(self, version: _TableVersion) -> None:
        self._versions.publish_text(
            _version_file_name(version.number), json.dumps(version._asdict())
        )
        self._last_seen = version


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and return the written rows as read back from storage."""
    return StoredTable(rows.sparkSession, path, rows.schema).replace(rows)


def _version_file_name(version_number: int) -> str:
    return f"{version_number:08d}.json"
