"""Time series reports on registrations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    min_by,
    month,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
    year,
)

from starloom.functions.dates import DAY_NAMES
from starloom.functions.text import normalize_text
from starloom.operators.calendar import (
    cumulative_aggregate,
    fill_missing_days,
    rolling_aggregate,
)
from starloom.sources.catalog import read_tables
from starloom.sources.storage import materialize


def registrations_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registrations per year with mean, min and max age at registration. Unmatched dates get a null year."""
    facts, calendar = read_tables(
        spark, data_dir, "fact_user_registrations", "dim_dates"
    )
    age = col("age_at_registration")
    daily_stats = facts.groupBy(col("reg_date_key").alias("date_key")).agg(
        count("*").alias("registrations"),
        F.sum(age).alias("age_sum"),
        count(age).alias("ages"),
        F.min(age).alias("min_age"),
        F.max(age).alias("max_age"),
    )
    return (
        daily_stats.join(calendar, "date_key", "left")
        .groupBy("year")
        .agg(
            F.sum("registrations").alias("registrations"),
            try_divide(F.sum("age_sum"), F.sum("ages")).alias("avg_age"),
            F.min("min_age").alias("min_age"),
            F.max("max_age").alias("max_age"),
        )
    )


def daily_registration_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily registration counts with a rolling 7-day sum and a running total."""
    counts = (
        _count_daily_registrations(spark, data_dir)
        .groupBy("full_date")
        .agg(F.sum("count").alias("count"))
    )
    daily = materialize(fill_missing_days(counts, "full_date").fillna(0))
    return (
        daily.toDF("full_date", "registrations")
        .join(
            rolling_aggregate(daily, "full_date", "count", F.sum, days=7).toDF(
                "full_date", "last_7_days"
            ),
            "full_date",
        )
        .join(
            cumulative_aggregate(daily, "full_date", "count", F.sum).toDF(
                "full_date", "running_total"
            ),
            "full_date",
        )
    )


def monthly_growth_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly registrations per country, with month-over-month and year-over-year ratios."""
    facts, locations, calendar = read_tables(
        spark, data_dir, "fact_user_registrations", "dim_locations", "dim_dates"
    )
    monthly_counts = (
        facts.groupBy("location_key", col("reg_date_key").alias("date_key"))
        .count()
        .join(locations, "location_key", "left")
        .groupBy("country", "date_key")
        .agg(F.sum("count").alias("count"))
        .join(calendar, "date_key")
        .groupBy("country", trunc("full_date", "month").alias("month_start"))
        .agg(F.sum("count").alias("registrations"))
    )
    month_window = Window.partitionBy("country").orderBy(
        year("month_start") * 12 + month("month_start")
    )
    lagged_counts = {
        name: coalesce(
            F.sum("registrations").over(month_window.rangeBetween(-lag, -lag)), lit(0)
        )
        for name, lag in (("previous_month", 1), ("previous_year", 12))
    }
    return monthly_counts.withColumns(lagged_counts).withColumns(
        {
            "month_ratio": try_divide("registrations", "previous_month"),
            "year_ratio": try_divide("registrations", "previous_year"),
        }
    )


def weekday_registration_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot quarterly registrations by day of the week and add the weekend share."""

    def count_registrations_if(condition):
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        _count_daily_registrations(spark, data_dir)
        .withColumn("day_name", normalize_text("day_of_week"))
        .groupBy("year", "quarter")
        .agg(
            F.sum("count").alias("registrations"),
            *(
                count_registrations_if(col("day_name") == name).alias(name)
                for name in map(str.lower, DAY_NAMES)
            ),
            (count_registrations_if(col("is_weekend")) / F.sum("count")).alias(
                "weekend_share"
            ),
        )
    )


def birth_cohort_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registrations by birth year and registration year, with the cumulative share of each birth cohort."""
    facts, calendar = read_tables(
        spark, data_dir, "fact_user_registrations", "dim_dates"
    )
    cohort_window = Window.partitionBy("birth_year")
    running_total = F.sum("registrations").over(
        cohort_window.orderBy("registration_year")
    )
    return (
        facts.groupBy("dob_date_key", "reg_date_key")
        .count()
        .join(
            calendar.selectExpr("date_key AS dob_date_key", "year AS birth_year"),
            "dob_date_key",
        )
        .join(
            calendar.selectExpr(
                "date_key AS reg_date_key", "year AS registration_year"
            ),
            "reg_date_key",
        )
        .groupBy("birth_year", "registration_year")
        .agg(F.sum("count").alias("registrations"))
        .withColumn("cohort_size", F.sum("registrations").over(cohort_window))
        .withColumn("cumulative_share", running_total / col("cohort_size"))
    )


def address_signup_bursts(
    spark: SparkSession, data_dir: str, window_days: int = 7, min_signups: int = 3
) -> DataFrame:
    """Find locations with at least ``min_signups`` within ``window_days`` days, and their earliest peak window."""
    window = (
        Window.partitionBy("location_key")
        .orderBy(unix_date("full_date"))
        .rangeBetween(1 - window_days, 0)
    )
    peaks = (
        _count_daily_registrations(spark, data_dir, "location_key")
        .filter(isnotnull("location_key"))
        .withColumn("in_stretch", F.sum("count").over(window))
        .groupBy("location_key")
        .agg(
            F.max("in_stretch").alias("peak_registrations"),
            min_by("full_date", struct(-col("in_stretch"), "full_date")).alias(
                "peak_end"
            ),
            F.sum("count").alias("registrations"),
        )
    )
    return peaks.filter(col("peak_registrations") >= min_signups)


def _count_daily_registrations(
    spark: SparkSession, data_dir: str, *group_columns: str
) -> DataFrame:
    """Count facts by registration date and ``group_columns``, then inner join the date dimension."""
    facts, calendar = read_tables(
        spark, data_dir, "fact_user_registrations", "dim_dates"
    )
    return (
        facts.groupBy(*group_columns, col("reg_date_key").alias("date_key"))
        .count()
        .join(calendar, "date_key")
    )
