"""Extract flat user records from API responses into the landing folder."""

import logging
from collections.abc import Container
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starloom.errors import EmptyExtractError
from starloom.plans.ingest.payload import landed_users
from starloom.schemas import EXTRACTED_USERS_SCHEMA, LANDED_USERS_SCHEMA
from starloom.sources.catalog import read_table
from starloom.sources.landing import LandingFolder, require_run_date
from starloom.sources.storage import Workspace

log = logging.getLogger(__name__)


def extract_run(responses: DataFrame, run_date: date, landing: LandingFolder) -> None:
    """Extract one run date. If it has no records, raise ``EmptyExtractError`` and leave the landing folder unchanged."""
    if not extract_runs(responses, [run_date], landing):
        raise EmptyExtractError(f"the responses of {run_date} hold no user records")


def extract_runs(
    responses: DataFrame, run_dates: list[date], landing: LandingFolder
) -> list[date]:
    """Extract several run dates in one pass and return those that had records. The rest are logged as failed."""
    previous_stamps = {
        run_date: landing.stamp(require_run_date(run_date)) for run_date in run_dates
    }
    first_id = get_next_record_id(landing, replacing=run_dates)
    landing.land(
        landed_users(responses.filter(col("run_date").isin(run_dates)), first_id)
    )
    written_dates = [
        run_date
        for run_date, stamp in previous_stamps.items()
        if landing.stamp(run_date) != stamp
    ]
    for run_date in sorted(previous_stamps.keys() - written_dates):
        log.warning(
            "the extract of %s failed: its responses hold no user records", run_date
        )
    return written_dates


def get_next_record_id(landing: LandingFolder, replacing: Container[date] = ()) -> int:
    """Return the maximum record id in the landing folder plus one, ignoring the run dates in ``replacing``."""
    retained_dates = [day for day in landing.run_dates() if day not in replacing]
    max_id = (
        landing.read(LANDED_USERS_SCHEMA, retained_dates)
        .agg(F.max("record_id"))
        .first()[0]
        if retained_dates
        else None
    )
    return (max_id or 0) + 1


def collect_run_dates(df: DataFrame) -> list[date]:
    """Collect the distinct run dates in ascending order. There is at most one per calendar day, and none may be null."""
    return sorted(
        require_run_date(row.run_date)
        for row in df.select("run_date").distinct().collect()
    )


def extract_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the logged responses into a landing folder, and return the records as read back from it."""
    landing = LandingFolder.inside(spark, Workspace(spark, "extract"))
    responses = read_table(spark, data_dir, "api_responses")
    extract_runs(responses, collect_run_dates(responses), landing)
    return landing.read(EXTRACTED_USERS_SCHEMA)
