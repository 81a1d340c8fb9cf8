"""Calendar dimensions and gap-free daily time series."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    col,
    date_add,
    date_from_unix_date,
    dayofmonth,
    explode,
    isnotnull,
    least,
    lit,
    month,
    quarter,
    sequence,
    unix_date,
    weekday,
    year,
)

from starloom.functions.dates import date_key, padded_day_name

_DAYS_PER_TASK = 100_000

AggregateFn = Callable[[Column | str], Column]


def build_date_range(
    spark: SparkSession,
    start_date: date | None,
    end_date: date | None,
    date_col: str = "full_date",
) -> DataFrame:
    """Return one row per day from ``start_date`` to ``end_date`` inclusive, or no rows if either is missing."""
    num_days = (
        max((end_date - start_date).days + 1, 0) if start_date and end_date else 0
    )
    offsets_df = spark.range(num_days, numPartitions=num_days // _DAYS_PER_TASK + 1)
    return offsets_df.select(
        date_add(date_literal(start_date), col("id").cast("int")).alias(date_col)
    )


def date_literal(value: date | None) -> Column:
    """Create a date literal. Casting from a string keeps dates before 1583 in the proleptic Gregorian calendar."""
    return lit(value and value.isoformat()).cast("date")


def build_calendar_rows(days: DataFrame) -> DataFrame:
    """Build a calendar dimension row for each ``full_date``."""
    return days.select(
        date_key("full_date").alias("date_key"),
        "full_date",
        year("full_date").alias("year"),
        month("full_date").alias("month"),
        dayofmonth("full_date").alias("day"),
        quarter("full_date").alias("quarter"),
        padded_day_name("full_date").alias("day_of_week"),
        (weekday("full_date") >= 5).alias("is_weekend"),
    )


def build_missing_calendar_rows(
    calendar_df: DataFrame, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Build rows for dates in the range that are missing from the calendar dimension."""
    return build_calendar_rows(
        build_date_range(calendar_df.sparkSession, start_date, end_date).join(
            calendar_df, "full_date", "left_anti"
        )
    )


def with_date_key(
    df: DataFrame, date_col: str, calendar_df: DataFrame, key_col: str
) -> DataFrame:
    """Add the calendar key for ``date_col`` as ``key_col``, or null if the date is not in the calendar.

    The lookup is broadcast. It has one 12-byte row per day in years 1 to 9999, so at most 3.7 million rows.
    """
    lookup_df = (
        calendar_df.filter(year("full_date").between(1, 9999))
        .groupBy("full_date")
        .agg(F.min("date_key"))
    )
    return df.join(broadcast(lookup_df.toDF(date_col, key_col)), date_col, "left")


def fill_missing_days(daily_df: DataFrame, date_col: str) -> DataFrame:
    """Add a row of nulls for each missing date between the earliest and latest. Expects one row per day."""
    min_day = F.min(unix_date(date_col))
    max_day = F.max(unix_date(date_col))
    # Split the range into chunks first so that no single array has to hold every date.
    chunks_df = daily_df.agg(
        sequence(min_day, max_day, lit(1_000)).alias("starts"), max_day.alias("last")
    ).select(explode("starts").alias("start"), "last")
    epoch_days_df = chunks_df.select(
        explode(sequence("start", least(col("start") + 999, "last"))).alias("number")
    )
    return epoch_days_df.select(date_from_unix_date("number").alias(date_col)).join(
        daily_df, date_col, "left"
    )


def rolling_aggregate(
    daily_df: DataFrame,
    date_col: str,
    value_col: str,
    agg_fn: AggregateFn,
    days: int,
    lag: int = 0,
) -> DataFrame:
    """Aggregate ``value_col`` over a rolling period of ``days`` days ending ``lag`` days before each date.

    Each row is exploded to the dates it contributes to, which avoids a window function. The result
    includes dates absent from the input if any row contributes to them.
    """
    day_offset = explode(lit(list(range(lag, lag + days))))
    exploded_df = daily_df.select(date_col, value_col, day_offset.alias("_ahead"))
    return exploded_df.groupBy(date_add(date_col, "_ahead").alias(date_col)).agg(
        agg_fn(value_col).alias(value_col)
    )


def cumulative_aggregate(
    daily_df: DataFrame, date_col: str, value_col: str, agg_fn: AggregateFn
) -> DataFrame:
    """Aggregate ``value_col`` up to and including each date. Expects one row per day.

    ``agg_fn`` must be associative, such as a sum or a sketch union. The window is partitioned by year,
    and each partition starts with a carry-forward row that aggregates all prior years.
    """
    with_year_df = daily_df.select(year(date_col).alias("_year"), date_col, value_col)
    yearly_df = with_year_df.groupBy("_year").agg(agg_fn(value_col).alias(value_col))
    carry_forward_df = (
        yearly_df.withColumn("_last", with_year_df.agg(F.max("_year")).scalar())
        .filter(col("_year") < col("_last"))
        .select(explode(sequence(col("_year") + 1, "_last")).alias("_year"), value_col)
        .groupBy("_year")
        .agg(agg_fn(value_col).alias(value_col))
    )
    cumulative_window = (
        Window.partitionBy("_year")
        .orderBy(asc_nulls_first(date_col))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        with_year_df.unionByName(carry_forward_df, allowMissingColumns=True)
        .select(date_col, agg_fn(value_col).over(cumulative_window).alias(value_col))
        .filter(isnotnull(date_col))
    )
