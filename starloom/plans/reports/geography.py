"""Registration reports by geography."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    grouping,
    isnotnull,
    percentile,
    row_number,
    sqrt,
    try_divide,
)

from starloom.functions.logic import first_matching_label, all_not_null
from starloom.sources.catalog import read_tables

PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up registrations, locations and mean age by city, state, country and total; ``level`` is the row's grain."""
    facts, locations = read_tables(
        spark, data_dir, "fact_user_registrations", "dim_locations"
    )
    per_location = facts.groupBy("location_key").agg(
        F.count("*").alias("count"),
        F.sum("age_at_registration").alias("age_sum"),
        F.count("age_at_registration").alias("ages"),
    )
    rollup_column_by_level = {"total": "country", "country": "state", "state": "city"}
    levels = {
        level: grouping(column) == 1 for level, column in rollup_column_by_level.items()
    }
    return (
        per_location.join(locations, "location_key", "left")
        .rollup("country", "state", "city")
        .agg(
            first_matching_label(levels, otherwise="city").alias("level"),
            F.sum("count").alias("registrations"),
            F.count("location_key").alias("locations"),
            try_divide(F.sum("age_sum"), F.sum("ages")).alias("avg_age"),
        )
        .select(
            "level", "country", "state", "city", "registrations", "locations", "avg_age"
        )
    )


def top_cities_per_country(
    spark: SparkSession, data_dir: str, top_n: int = 5
) -> DataFrame:
    """Return each country's ``top_n`` cities by registrations, with their share of the country total."""
    facts, locations = read_tables(
        spark, data_dir, "fact_user_registrations", "dim_locations"
    )
    cities = (
        facts.groupBy("location_key")
        .count()
        .join(locations.filter(all_not_null(["country", "city"])), "location_key")
        .groupBy("country", "state", "city")
        .agg(F.sum("count").alias("registrations"))
    )
    # Join the totals instead of computing them in the window, so each task can keep only its local top N rows.
    totals = cities.groupBy("country").agg(F.sum("registrations").alias("total"))
    rank_window = Window.partitionBy("country").orderBy(
        desc("registrations"), "city", asc_nulls_last("state")
    )
    top_cities = cities.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
    share = col("registrations") / col("total")
    return top_cities.join(totals, "country").select(
        "country",
        "place",
        "state",
        "city",
        "registrations",
        share.alias("country_share"),
    )


def age_percentiles_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles and standard deviation of age at registration per country, using a histogram."""
    facts, locations = read_tables(
        spark, data_dir, "fact_user_registrations", "dim_locations"
    )
    histogram = (
        facts.filter(isnotnull("age_at_registration"))
        .groupBy("location_key", col("age_at_registration").cast("double").alias("age"))
        .count()
        .join(locations, "location_key", "left")
        .groupBy("country", "age")
        .agg(F.sum("count").alias("count"))
    )
    age = col("age")
    count = col("count")
    country_window = Window.partitionBy("country")
    sum_squared_deviations = F.sum(count * (age - col("mean")) ** 2)
    return (
        histogram.withColumn(
            "mean",
            F.sum(age * count).over(country_window) / F.sum(count).over(country_window),
        )
        .groupBy("country")
        .agg(
            F.sum(count).alias("registrations"),
            *(
                percentile(age, fraction, count).alias(name)
                for name, fraction in PERCENTILES.items()
            ),
            sqrt(try_divide(sum_squared_deviations, F.sum(count) - 1)).alias(
                "stddev_age"
            ),
        )
    )
