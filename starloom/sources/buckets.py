"""Parquet directories bucketed by a key, so that a join on that key shuffles only the other side.

Spark tracks bucketing only in its catalog, so a directory is temporarily registered as an external
table while it is written or opened. Dropping the external table does not delete the files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.sources.storage import Folder


class BucketSpec(NamedTuple):
    """A bucketing specification: ``number`` buckets on the column ``key``."""

    key: str
    number: int

    def write(self, df: DataFrame, path: str) -> None:
        """Write a new bucketed directory. Tasks write one file per bucket they hold, so each should span few buckets."""
        path = Folder(df.sparkSession, path).absolute()
        with _temp_catalog_table(df.sparkSession) as name:
            df.write.bucketBy(self.number, self.key).saveAsTable(
                name, format="parquet", path=path
            )

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read a directory that was written with this bucket spec."""
        path = Folder(spark, path).absolute()
        bucket_clause = f"CLUSTERED BY (`{self.key}`) INTO {self.number} BUCKETS"
        with _temp_catalog_table(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet {bucket_clause} LOCATION :path",
                {"path": path},
            )
            return spark.table(name)


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    name = f"starloom_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
