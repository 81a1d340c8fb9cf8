"""Retention policy for landed data, which contains raw PII and is kept only long enough to rerun a recent load."""

import logging
from datetime import date, datetime, timedelta
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    left,
    length,
    lit,
    substring_index,
    when,
)

from starloom.functions.dates import start_of_day
from starloom.sources.catalog import EXPORT_DATE, read_table
from starloom.sources.landing import LandingFolder
from starloom.sources.storage import Workspace
from starloom.sources.tables import overwrite_table

log = logging.getLogger(__name__)

RETENTION_DAYS = 3

# File naming convention for landing folders with one file per run.
LANDING_FILE_PREFIX = "users_raw_"
LANDING_FILE_SUFFIX = ".parquet"


class BatchRetentionResult(NamedTuple):
    """Retention outcome for a batch. An ``expired`` batch is no longer read, even if it was not ``deleted``."""

    run_date: date
    modified_at: datetime
    expired: bool
    deleted: bool


def apply_retention(
    landing: LandingFolder, now: datetime, retention_days: int = RETENTION_DAYS
) -> list[BatchRetentionResult]:
    """Retire the batches whose files were last modified more than ``retention_days`` before ``now`` (UTC).

    Expiry uses modification times rather than run dates, so a late-arriving run gets the full retention period.
    A missing folder is treated as empty, and a batch that cannot be retired is retried on the next call.
    See :meth:`LandingFolder.retire` for when files are deleted.
    """
    results = []
    for run_date, modified_at in sorted(landing.modification_times().items()):
        is_expired = now - modified_at > timedelta(days=retention_days)
        results.append(
            BatchRetentionResult(
                run_date,
                modified_at,
                is_expired,
                is_expired and _try_to_retire(landing, run_date),
            )
        )
    log.info(
        "%d of %d landed batches expired, and %d were deleted",
        sum(batch.expired for batch in results),
        len(results),
        sum(batch.deleted for batch in results),
    )
    return results


def plan_expiry(
    listing: DataFrame,
    listed_on: date,
    plan_path: str,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Write the expired file paths to ``plan_path`` and return a summary per folder, without deleting anything.

    Assumes the listing was taken at midnight at the start of ``listed_on``.
    """
    file_name = substring_index("file_path", "/", -1)
    folder = left("file_path", length("file_path") - length(file_name) - 1)
    is_landing_file = file_name.startswith(LANDING_FILE_PREFIX) & file_name.endswith(
        LANDING_FILE_SUFFIX
    )
    is_expired = col("modified_at") < start_of_day(
        lit(listed_on - timedelta(days=retention_days))
    )
    overwrite_table(
        listing.filter(is_landing_file & is_expired).select("file_path"), plan_path
    )
    return listing.groupBy(folder.alias("folder")).agg(
        count_if(is_landing_file & is_expired).alias("expired_files"),
        F.sum(when(is_landing_file & is_expired, col("size_bytes")).otherwise(0)).alias(
            "expired_bytes"
        ),
        count_if(is_landing_file & ~is_expired).alias("kept_files"),
        F.sum(
            when(is_landing_file & ~is_expired, col("size_bytes")).otherwise(0)
        ).alias("kept_bytes"),
        count_if(~is_landing_file).alias("ignored_files"),
    )


def landing_expiry_plan(
    spark: SparkSession,
    data_dir: str,
    listed_on: date = EXPORT_DATE,
    path: str | None = None,
) -> DataFrame:
    """Report how many files and bytes retention would delete and keep in each folder of the storage listing.

    The list of expired files is written to ``path``, which defaults to a scratch workspace.
    """
    return plan_expiry(
        read_table(spark, data_dir, "landing_files"),
        listed_on,
        path or Workspace(spark, "expiry").path,
    )


def _try_to_retire(landing: LandingFolder, run_date: date) -> bool:
    try:
        return landing.retire(run_date)
    except (OSError, Py4JJavaError) as error:
        log.warning("could not retire the batch of %s: %s", run_date, error)
        return False
