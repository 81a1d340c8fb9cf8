"""Load the registration fact table and track rejected records."""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    raise_error,
    when,
)

from starloom.functions.dates import completed_years, real_date
from starloom.functions.logic import first_matching_label, all_not_null
from starloom.functions.text import is_blank
from starloom.operators.calendar import with_date_key
from starloom.operators.constraints import Limits
from starloom.operators.merge import first_per_key
from starloom.operators.numbering import assign_surrogate_keys
from starloom.operators.skew import salted_join
from starloom.plans.warehouse.batch import Batch
from starloom.plans.warehouse.dimensions import (
    CALENDAR_START_DATE,
    CALENDAR_END_DATE,
    build_location_key_lookup,
)
from starloom.plans.warehouse.star import Warehouse
from starloom.schemas import ADDRESS_COLUMNS, REJECTED_RECORDS_SCHEMA
from starloom.session import run_in_parallel
from starloom.sources.catalog import EXPORT_DATE, read_tables
from starloom.sources.storage import Workspace, materialize
from starloom.sources.tables import overwrite_table


def add_facts(
    warehouse: Warehouse,
    batch: Batch,
    limits: Limits | None = None,
    within: tuple[date, date] | None = None,
) -> DataFrame:
    """Append a fact for each user without one, using their earliest valid record.

    The dimensions must already be loaded from the same batch. Records that violate ``limits``, have an
    incomplete address, or have a date outside the calendar or the ``within`` range are written to
    the warehouse's ``rejected_facts``. Facts are insert-only: later runs do not update their location
    or ages. Returns the inserted facts with their run date in ``loaded_on``.
    """
    calendar = warehouse.dates.read()
    if within:
        calendar = calendar.filter(col("full_date").between(*within))
    existing = batch.keys("user_uuid").touched(warehouse.facts.read())
    candidates = _with_parsed_dates(
        batch.records.join(_users_with_fact(existing), "uuid", "left_anti")
    )
    for date_column, key_column in (
        ("born", "dob_date_key"),
        ("registered", "reg_date_key"),
    ):
        candidates = with_date_key(candidates, date_column, calendar, key_column)
    rejection_reason = _rejection_reason(isnull("dob_date_key"), isnull("reg_date_key"))
    if limits:
        rejection_reason = coalesce(limits.reasons, rejection_reason)
    columns = [
        "run_date",
        "uuid",
        *ADDRESS_COLUMNS,
        "born",
        "registered",
        "dob_date_key",
        "reg_date_key",
    ]
    validated = materialize(
        candidates.select(*columns, rejection_reason.alias("reasons"))
    )
    rejected = validated.filter(isnotnull("reasons")).select(
        REJECTED_RECORDS_SCHEMA.names
    )
    facts, _ = run_in_parallel(
        warehouse.spark,
        lambda: _build_new_facts(
            warehouse, batch, validated.filter(isnull("reasons")).drop("reasons")
        ),
        lambda: warehouse.rejected_facts.append(rejected, *batch.steps),
    )
    # Write the facts last, so a batch committed to the fact table is known to be fully loaded.
    return warehouse.facts.append(facts, *batch.steps)


def fact_rejects(
    spark: SparkSession,
    data_dir: str,
    first: date = CALENDAR_START_DATE,
    last: date = CALENDAR_END_DATE,
) -> DataFrame:
    """Write and return the archived records that fail fact validation, each with its first rejection reason."""
    landed, facts = read_tables(
        spark, data_dir, "landed_users", "fact_user_registrations"
    )
    date_or_address_reason = _rejection_reason(
        ~col("born").between(first, last), ~col("registered").between(first, last)
    )
    reason = when(is_blank("uuid"), "blank_uuid").otherwise(date_or_address_reason)
    validated = _with_parsed_dates(landed).select(
        "record_id", "run_date", "uuid", reason.alias("reason")
    )
    rejected = validated.dropna(subset="reason")
    fact_users = _users_with_fact(facts).withColumn("has_fact", lit(True))
    flagged = salted_join(
        rejected, fact_users, ["uuid"], "left", ["record_id"], count_in=landed
    ).fillna({"has_fact": False})
    return overwrite_table(
        flagged.select(*rejected.columns, "has_fact"),
        Workspace(spark, "rejects") / "fact_rejects",
    )


def fact_recover_dropped(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Rebuild facts that are missing only because the birth or registration date is outside the calendar.

    Unlike in a loaded fact, ``registered_years`` is the time since registration.
    """
    landed, facts = read_tables(
        spark, data_dir, "landed_users", "fact_user_registrations"
    )
    parsed = _with_parsed_dates(landed).select(
        "uuid", "run_date", "record_id", *ADDRESS_COLUMNS, "born", "registered"
    )
    earliest = first_per_key(
        parsed.filter(~is_blank("uuid")).dropna(), ["uuid"], ["run_date", "record_id"]
    )
    in_calendar = col("born").between(CALENDAR_START_DATE, CALENDAR_END_DATE) & col(
        "registered"
    ).between(CALENDAR_START_DATE, CALENDAR_END_DATE)
    return (
        earliest.filter(~in_calendar)
        .join(_users_with_fact(facts), "uuid", "left_anti")
        .select(
            col("uuid").alias("user_uuid"),
            "record_id",
            *ADDRESS_COLUMNS,
            col("born").alias("dob_date"),
            col("registered").alias("registered_date"),
            completed_years("born", "registered").alias("age_at_registration"),
            completed_years("born", lit(as_of)).alias("current_age"),
            completed_years("registered", lit(as_of)).alias("registered_years"),
        )
    )


def _build_new_facts(
    warehouse: Warehouse, batch: Batch, valid_records: DataFrame
) -> DataFrame:
    """Look up the user and location keys and compute the measures. An unresolved foreign key fails the load."""
    valid_batch = replace(batch, records=valid_records)
    users = (
        valid_batch.keys("user_uuid")
        .touched(warehouse.users.read())
        .select("user_uuid")
    )
    locations = valid_batch.keys(*ADDRESS_COLUMNS).touched(warehouse.locations.read())

    earliest = (
        first_per_key(valid_records, ["uuid"], ["run_date"])
        if batch.spans_runs
        else valid_records
    )
    with_user_key = earliest.join(users, col("uuid") == col("user_uuid"), "left")
    resolved = salted_join(
        with_user_key,
        build_location_key_lookup(locations),
        ADDRESS_COLUMNS,
        "left",
        ["uuid"],
        count_in=valid_records,
    )
    age_at_registration = completed_years("born", "registered")
    facts = resolved.select(
        *(
            _require_key(key)
            for key in ("user_uuid", "location_key", "dob_date_key", "reg_date_key")
        ),
        age_at_registration.alias("age_at_registration"),
        completed_years("born", batch.load_time.cast("date")).alias("current_age"),
        # Existing facts also store age at registration here. fact_age_refresh recomputes it as years since registration.
        age_at_registration.alias("registered_years"),
        batch.load_time.alias("created_at"),
        col("run_date").alias("loaded_on"),
    )
    return assign_surrogate_keys(
        facts, warehouse.facts.read(), "registration_id", ["loaded_on", "user_uuid"]
    )


def _require_key(key: str) -> Column:
    missing_key_error = raise_error(
        f"the {key} of a new fact is not in its dimension; load that first"
    )
    return coalesce(key, missing_key_error).alias(key)


def _rejection_reason(
    birth_out_of_range: Column, registration_out_of_range: Column
) -> Column:
    return first_matching_label(
        {
            "invalid_date": ~all_not_null(["born", "registered"]),
            "incomplete_address": ~all_not_null(ADDRESS_COLUMNS),
            "birth_outside_calendar": birth_out_of_range,
            "registration_outside_calendar": registration_out_of_range,
        }
    )


def _with_parsed_dates(records: DataFrame) -> DataFrame:
    return records.withColumns(
        {"born": real_date("dob_date"), "registered": real_date("registered_date")}
    )


def _users_with_fact(facts: DataFrame) -> DataFrame:
    return facts.select(col("user_uuid").alias("uuid")).distinct()
