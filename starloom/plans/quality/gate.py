"""The quality gate: five checks that an entire batch must pass before any of it is loaded into the warehouse."""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, when, xxhash64

from starloom.errors import QualityCheckError
from starloom.functions.dates import lacks_date_shape
from starloom.functions.logic import all_matching_labels, all_of, any_of
from starloom.functions.text import is_blank
from starloom.operators.broadcasts import adaptive_broadcast_join
from starloom.operators.calendar import fill_missing_days
from starloom.operators.checks import count_violations
from starloom.schemas import DATE_COLUMNS, USER_COLUMNS
from starloom.sources.catalog import read_table
from starloom.sources.storage import Workspace, materialize

REQUIRED_FIELDS = ("first_name", "last_name", "email")

# Maps each check to the ``batch_faults`` count column that must be zero.
CHECKS = {
    "dq_staging_not_empty": "empty",
    "dq_no_null_uuid": "blank_uuids",
    "dq_no_duplicate_uuid": "repeated_uuids",
    "dq_required_fields_present": "missing_required",
    "dq_valid_dates": "bad_dates",
}


@cache
def record_faults() -> dict[str, Column]:
    """Return the row-level checks as predicates that are true when a record fails."""
    return {
        "blank_uuids": is_blank("uuid"),
        "missing_required": any_of(map(is_blank, REQUIRED_FIELDS)),
        "bad_dates": any_of(map(lacks_date_shape, DATE_COLUMNS)),
    }


def batch_faults(
    records: DataFrame,
    *batch_cols: str,
    also: Mapping[str, Column] | None = None,
    row_hash: Column | None = None,
) -> DataFrame:
    """Count the violations of each check, grouped by ``batch_cols``, or over all records if none are given.

    The same scan evaluates the extra row-level rules in ``also`` and sums ``row_hash`` into ``checksum``.
    """
    counts = count_violations(
        records, batch_cols, "uuid", {**record_faults(), **(also or {})}, row_hash
    )
    return counts.withColumnRenamed("repeated_keys", "repeated_uuids").withColumn(
        "empty", (col("records") == 0).cast("long")
    )


def get_failed_checks(violation_counts: Row) -> list[str]:
    """Return the names of the failed checks for a :func:`batch_faults` row."""
    return [check for check, count_col in CHECKS.items() if violation_counts[count_col]]


def enforce_quality_gate(
    batch: DataFrame, also: Mapping[str, Column] | None = None
) -> Row:
    """Run all checks on a batch and return the counts, or raise :class:`QualityCheckError` with the failed checks."""
    violation_counts = batch_faults(batch, also=also).first()
    if failed_checks := get_failed_checks(violation_counts):
        raise QualityCheckError(failed_checks)
    return violation_counts


def build_gate_report(records: DataFrame) -> DataFrame:
    """Return one row per day and check. A day with no records between two runs fails as an empty batch."""
    daily_counts = (
        fill_missing_days(materialize(batch_faults(records, "run_date")), "run_date")
        .fillna({"empty": 1})
        .fillna(0)
    )
    return (
        daily_counts.select(
            "run_date",
            all_of(col(count_col) == 0 for count_col in CHECKS.values()).alias(
                "batch_passed"
            ),
            *(col(count_col).alias(check) for check, count_col in CHECKS.items()),
        )
        .unpivot(["run_date", "batch_passed"], list(CHECKS), "check_name", "violations")
        .select(
            "run_date",
            "check_name",
            "violations",
            (col("violations") == 0).alias("passed"),
            "batch_passed",
        )
    )


def validate_records(records: DataFrame) -> DataFrame:
    """Add a ``reasons`` column listing each record's validation failures, or null if it is valid.

    When records in a run share a uuid, all but the first are flagged as duplicates.
    """
    violations = record_faults()
    duplicate_keys = (
        records.filter(~violations["blank_uuids"])
        .groupBy("run_date", "uuid")
        .agg(F.min("record_id").alias("first_id"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    reasons = {
        "blank_uuid": violations["blank_uuids"],
        "duplicate_uuid": col("record_id") > col("first_id"),
        "missing_required": violations["missing_required"],
        "bad_date": violations["bad_dates"],
    }
    joined = adaptive_broadcast_join(
        records, duplicate_keys, ["run_date", "uuid"], "left", ["record_id"]
    )
    return joined.select(
        *records.columns, all_matching_labels(reasons).alias("reasons")
    )


def quarantine_records(records: DataFrame, path: str) -> DataFrame:
    """Quarantine invalid records individually, so that one bad record need not block its run.

    A single write to the new directory ``path`` creates two tables partitioned by run date, so each record is in
    exactly one: ``verdict=accepted`` or ``verdict=quarantined``. Returns both, with ``reasons`` and ``verdict``.
    """
    status = when(isnull("reasons"), "accepted").otherwise("quarantined")
    validated = validate_records(records).withColumn("verdict", status)
    validated.write.partitionBy("verdict", "run_date").parquet(path)
    return records.sparkSession.read.schema(validated.schema).parquet(path)


def repeated_uuids(records: DataFrame) -> DataFrame:
    """Return the uuids duplicated within a run. ``versions`` is 1 when the records are exact duplicates."""
    # Duplicates are rare, so find candidates by key hash first and shuffle full rows only for those.
    hashed = records.withColumn("_key", xxhash64("run_date", "uuid"))
    duplicate_hashes = hashed.groupBy("_key").count().filter(col("count") > 1)
    candidates = adaptive_broadcast_join(
        hashed, duplicate_hashes, ["_key"], "left_semi", ["record_id"]
    )
    versions = candidates.groupBy("run_date", *USER_COLUMNS).agg(
        count("*").alias("copies"),
        F.min("record_id").alias("first_id"),
        F.max("record_id").alias("last_id"),
    )
    groups = versions.groupBy("run_date", "uuid").agg(
        F.sum("copies").alias("records"),
        count("*").alias("versions"),
        F.min("first_id").alias("first_record_id"),
        F.max("last_id").alias("last_record_id"),
    )
    return groups.filter(col("records") > 1)


def staging_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the check results for each archived run and whether it would pass the quality gate."""
    return build_gate_report(read_table(spark, data_dir, "landed_users"))


def row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the archived records into accepted and quarantined, and return each one's status and failure reasons."""
    landed = read_table(spark, data_dir, "landed_users")
    validated = quarantine_records(landed, Workspace(spark, "quarantine") / "records")
    return validated.select(
        "record_id",
        "run_date",
        (col("verdict") == "accepted").alias("accepted"),
        "reasons",
    )


def duplicate_uuid_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate uuids in each archived run, distinguishing exact duplicates from conflicting records."""
    return repeated_uuids(read_table(spark, data_dir, "landed_users"))
