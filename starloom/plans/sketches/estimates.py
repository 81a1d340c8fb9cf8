"""Approximate distinct user counts, age quantiles, hot keys and a Bloom filter pre-check for known users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    when,
)

from starloom.functions.dates import real_date
from starloom.functions.text import is_blank
from starloom.operators.calendar import cumulative_aggregate, rolling_aggregate
from starloom.operators.sketches import (
    build_bloom_filter,
    find_frequent_values,
    probe_bloom_filter,
)
from starloom.sources.catalog import read_table, read_tables
from starloom.sources.storage import Workspace
from starloom.sources.tables import overwrite_table

# 2^14 registers: at most 16 KB per run, with a standard error of 0.8%.
SKETCH_PRECISION = 14

AGE_QUANTILES = {"p10_days": 0.1, "p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

LOOKUP_COLUMNS = ["uuid", "email", "phone", "cell", "street_name", "postcode", "city"]


def build_run_sketches(records: DataFrame) -> DataFrame:
    """Return each run's ``records`` count and a HyperLogLog ``sketch`` of its users, which stores no raw UUIDs."""
    user_uuid = when(~is_blank("uuid"), col("uuid"))
    return records.groupBy("run_date").agg(
        count("*").alias("records"),
        hll_sketch_agg(user_uuid, SKETCH_PRECISION).alias("sketch"),
    )


def estimate_distinct_users(run_sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct users using only the per-run sketches."""

    def with_estimate(sketches: DataFrame, output_column: str) -> DataFrame:
        return sketches.withColumn(output_column, hll_sketch_estimate("sketch")).drop(
            "sketch"
        )

    rolling_sketches = rolling_aggregate(
        run_sketches, "run_date", "sketch", hll_union_agg, days=7
    )
    cumulative_sketches = cumulative_aggregate(
        run_sketches, "run_date", "sketch", hll_union_agg
    )
    return (
        with_estimate(run_sketches, "users_day")
        .join(with_estimate(rolling_sketches, "users_7_days"), "run_date")
        .join(with_estimate(cumulative_sketches, "users_to_date"), "run_date")
    )


def approx_distinct_users(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Store a sketch of each archived run and estimate distinct users from the sketches.

    The sketches are written to ``path`` (default: the scratch workspace) and can outlive the landed files.
    """
    run_sketches = build_run_sketches(read_table(spark, data_dir, "landed_users"))
    return estimate_distinct_users(
        overwrite_table(run_sketches, path or Workspace(spark, "run-summaries").path)
    )


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of registration age in days per nationality, over all archived records with valid dates."""
    age_days = datediff(real_date("registered_date"), real_date("dob_date"))
    quantiles = percentile_approx(
        "days", list(AGE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        read_table(spark, data_dir, "landed_users")
        .select("nationality", age_days.alias("days"))
        .groupBy("nationality")
        .agg(
            count("days").alias("records"),
            *(quantiles[i].alias(name) for i, name in enumerate(AGE_QUANTILES)),
        )
        .filter(col("records") > 0)
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find lookup column values, such as placeholders, that occur in at least ``min_share`` of archived records."""
    return find_frequent_values(
        read_table(spark, data_dir, "landed_users"),
        LOOKUP_COLUMNS,
        min_share,
        error=min_share / 6,
    )


def approx_known_user_filter(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Store a Bloom filter of the user dimension and flag the archived UUIDs that may already exist in it.

    The filter is written to ``path`` (default: the scratch workspace).
    """
    landed, users = read_tables(spark, data_dir, "landed_users", "dim_users")
    bloom_filter = overwrite_table(
        build_bloom_filter(users, "user_uuid"),
        path or Workspace(spark, "known-users").path,
    )
    uuid_counts = (
        landed.filter(isnotnull("uuid"))
        .groupBy("uuid")
        .agg(count("*").alias("records"))
    )
    return probe_bloom_filter(uuid_counts, "uuid", bloom_filter, "maybe_known")
