"""Maintenance jobs that modify rows from the insert-only load: delete users, refresh ages and merge locations.

Each job writes the facts before the dimension, so a failure between the writes leaves no orphaned facts.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, equal_null, lit, struct, when

from starloom.functions.dates import completed_years
from starloom.functions.logic import all_not_null
from starloom.functions.text import fold_spacing
from starloom.operators.broadcasts import adaptive_broadcast_join
from starloom.operators.skew import salted_join
from starloom.plans.warehouse.lookups import with_dates
from starloom.plans.warehouse.star import Warehouse
from starloom.schemas import ADDRESS_COLUMNS, LOCATION_COLUMNS
from starloom.sources.catalog import EXPORT_DATE, read_table
from starloom.sources.storage import materialize


def delete_users(warehouse: Warehouse, deletions: DataFrame) -> None:
    """Delete users by ``user_uuid`` from the star schema, staging and the rejected-record logs.

    Locations are retained because other users may share them.
    """
    uuids_to_delete = deletions.select("user_uuid").distinct()
    for table in (
        warehouse.facts,
        warehouse.users,
        warehouse.staging,
        *warehouse.record_logs,
    ):
        if table.exists():
            existing = table.read(hidden=True)
            key = "uuid" if "uuid" in table.schema.names else "user_uuid"
            remaining = adaptive_broadcast_join(
                existing,
                uuids_to_delete.toDF(key),
                [key],
                "left_anti",
                table.schema.names,
            )
            table.replace(remaining.select(existing.columns))


def refresh_ages(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Recompute ``current_age`` and ``registered_years`` (years since registration) as of the given date.

    A measure is left unchanged if its date is not in the calendar. Returns the facts with
    ``age_changed`` and ``years_changed`` flags.
    """
    facts = warehouse.facts.read()
    current_age = coalesce(completed_years("dob_date", lit(as_of)), "current_age")
    registered_years = coalesce(
        completed_years("registered_date", lit(as_of)), "registered_years"
    )
    change_flags = {
        "age_changed": ~equal_null(current_age, "current_age"),
        "years_changed": ~equal_null(registered_years, "registered_years"),
    }
    refreshed = with_dates(facts, warehouse.dates.read()).withColumns(change_flags)
    refreshed = refreshed.withColumns(
        {"current_age": current_age, "registered_years": registered_years}
    )
    return warehouse.facts.replace(refreshed.select(*facts.columns, *change_flags))


def merge_location_variants(warehouse: Warehouse) -> DataFrame:
    """Deduplicate locations by address, ignoring case and spacing, and remap facts to the surviving keys.

    Locations with an incomplete address are merged only if every attribute matches. Returns each
    original ``location_key`` with its ``surviving_key`` (the smallest in its group) and ``group_size``.
    """
    locations = warehouse.locations.read()
    facts = warehouse.facts.read()
    is_complete = all_not_null(ADDRESS_COLUMNS)
    normalized_address = struct(
        "street_number", fold_spacing("street_name"), fold_spacing("postcode")
    )
    dedup_key = struct(
        when(is_complete, normalized_address),
        when(~is_complete, struct(*LOCATION_COLUMNS)),
    )
    with_dedup_key = locations.select("location_key", dedup_key.alias("place"))
    groups = with_dedup_key.groupBy("place").agg(
        F.min("location_key").alias("surviving_key"), count("*").alias("group_size")
    )
    key_mapping = materialize(
        salted_join(with_dedup_key, groups, ["place"], "inner", ["location_key"]).drop(
            "place"
        )
    )

    duplicates = key_mapping.filter(col("location_key") != col("surviving_key")).drop(
        "group_size"
    )
    remapped_facts = adaptive_broadcast_join(
        facts, duplicates, ["location_key"], "left", ["registration_id"]
    )
    remapped_facts = remapped_facts.withColumn(
        "location_key", coalesce("surviving_key", "location_key")
    )
    warehouse.facts.replace(remapped_facts.select(facts.columns))
    deduplicated = adaptive_broadcast_join(
        locations, duplicates, ["location_key"], "left_anti", ["location_key"]
    )
    warehouse.locations.replace(deduplicated)
    return key_mapping


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the deletion requests and return the remaining users with their username and registration ID."""
    warehouse = Warehouse.branch_of(
        spark, data_dir, "dim_users", "fact_user_registrations"
    )
    delete_users(warehouse, read_table(spark, data_dir, "user_deletions"))
    facts = (
        warehouse.facts.read()
        .groupBy("user_uuid")
        .agg(F.min("registration_id").alias("registration_id"))
    )
    return (
        warehouse.users.read()
        .select("user_uuid", "username")
        .join(facts, "user_uuid", "full")
    )


def fact_age_refresh(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Refresh the ages in the fact table and return them with change flags."""
    refreshed = refresh_ages(
        Warehouse.branch_of(spark, data_dir, "dim_dates", "fact_user_registrations"),
        as_of,
    )
    return refreshed.select(
        "registration_id",
        "user_uuid",
        "current_age",
        "registered_years",
        "age_changed",
        "years_changed",
    )


def location_variant_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate locations and return each location's surviving key and number of remapped facts."""
    warehouse = Warehouse.branch_of(
        spark, data_dir, "dim_locations", "fact_user_registrations"
    )
    fact_counts_before = warehouse.facts.read().groupBy("location_key").count()
    key_mapping = merge_location_variants(warehouse)
    remapped_count = when(col("location_key") != col("surviving_key"), col("count"))
    return key_mapping.join(fact_counts_before, "location_key", "left").select(
        *key_mapping.columns, coalesce(remapped_count, lit(0)).alias("facts_moved")
    )
