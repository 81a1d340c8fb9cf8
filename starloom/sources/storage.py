"""Directory and small-file helpers for Hadoop-compatible file systems, and the cluster's shared scratch space."""

import logging
import tempfile
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


class Folder:
    """A directory that may not exist yet. File names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def absolute(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._locate("")).toString()

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._locate(""))

    def holds(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._files.exists(self._locate(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.holds(""):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._locate(""))
        )

    def first_file(self) -> str | None:
        """Return the name of the first data file, or None if there are no data files."""
        matches = self._files.globStatus(self._locate("[!._]*"))
        return matches[0].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Never overwrites an existing file."""
        temp_name = f".{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._locate(temp_name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory, failing if the destination already exists."""
        if self.holds(new_name):
            raise FileExistsError(self / new_name)
        if not self._files.rename(self._locate(name), self._locate(new_name)):
            raise OSError(f"could not move {self / name} to {self / new_name}")

    def _locate(self, name: str):
        return self._hadoop_path(self / name)


class Workspace(Folder):
    """A unique directory in the shared scratch space for a single job run.

    This is the only location the library deletes from, because everything in it
    was created by the same run.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        super().__init__(
            spark,
            f"{get_shared_scratch_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}",
        )
        log.info("working in %s", self.path)

    def owns(self, path: str) -> bool:
        """Return whether the path is inside this workspace."""
        return path.startswith(self / "") and ".." not in path.removeprefix(
            self.path
        ).split("/")

    def remove(self, path: str) -> bool:
        """Recursively delete a path inside this workspace and return whether the deletion succeeded."""
        if not self.owns(path):
            raise PermissionError(f"{path} was not made by this run")
        return self._files.delete(self._hadoop_path(path), True)


class ScratchTables(Workspace):
    """Context manager for intermediate tables that are deleted when the ``with`` block exits.

    Unlike checkpoints, these tables are columnar and have accurate size statistics. Call
    :func:`materialize` inside the block on any result that is needed after it.
    """

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize the DataFrame as a Parquet table that survives executor loss."""
        path = self / uuid.uuid4().hex
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        ).parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.remove(self / "")


def get_shared_scratch_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not scratch_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        scratch_dir = tempfile.mkdtemp(prefix="starloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage so that it survives executor loss."""
    get_shared_scratch_dir(df.sparkSession)
    return df.checkpoint()
