"""Registration reports by demographic, and the denormalized user profile mart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping_id

from starloom.functions.logic import first_matching_label
from starloom.operators.merge import first_per_key
from starloom.plans.warehouse.lookups import with_address, with_dates
from starloom.plans.warehouse.star import STAR_TABLES
from starloom.sources.catalog import read_tables
from starloom.sources.storage import Workspace
from starloom.sources.tables import overwrite_table


def demographic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registrations by gender, nationality and age band, including all subtotals.

    ``rolled_up`` is the grouping ID, a bitmask of the rolled-up columns: 4 for gender, 2 for nationality, 1 for age band.
    """
    facts, users = read_tables(spark, data_dir, "fact_user_registrations", "dim_users")
    age = col("age_at_registration")
    age_bands = {
        "invalid": age < 0,
        "0-12": age <= 12,
        "13-15": age <= 15,
        "16-17": age <= 17,
        "18+": age >= 18,
    }
    dimensions = ["gender", "nationality", "age_band"]
    facts_with_age_band = facts.withColumn("age_band", first_matching_label(age_bands))
    group_counts = (
        facts_with_age_band.join(users, "user_uuid", "left").groupBy(dimensions).count()
    )
    return (
        group_counts.cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("count").alias("registrations"),
        )
        .select("rolled_up", *dimensions, "registrations")
        .withColumn("share", col("registrations") / facts.agg(count("*")).scalar())
    )


def user_profiles(
    users: DataFrame, locations: DataFrame, calendar: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return one row per user with registration, location and date columns, which are null where unmatched."""
    location_columns = ["city", "state", "country", "postcode", "latitude", "longitude"]
    date_columns = ["dob_date", "registered_date", "registered_on_weekend"]
    enriched = with_address(
        with_dates(facts, calendar), locations, location_columns, count_in=facts
    )
    registrations = enriched.select(
        "user_uuid",
        "registration_id",
        "age_at_registration",
        *location_columns,
        *date_columns
    )
    user_details = users.select(
        "user_uuid",
        "username",
        "first_name",
        "last_name",
        "gender",
        "email",
        "nationality",
    )
    return user_details.join(
        first_per_key(registrations, ["user_uuid"], ["registration_id"]),
        "user_uuid",
        "left",
    )


def user_profile_mart(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Overwrite the table at ``path`` with :func:`user_profiles` and return the written table."""
    profiles = user_profiles(*read_tables(spark, data_dir, *STAR_TABLES))
    return overwrite_table(profiles, path or Workspace(spark, "mart") / "user_profiles")
