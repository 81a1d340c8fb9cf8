"""Per-run monitors for timeliness, volume, distribution drift and load reconciliation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    greatest,
    isnotnull,
    lit,
    log,
    make_dt_interval,
    median,
    struct,
    when,
)

from starloom.functions.logic import first_matching_label, all_not_null
from starloom.functions.text import is_blank
from starloom.operators.broadcasts import adaptive_broadcast_join
from starloom.operators.calendar import fill_missing_days, rolling_aggregate
from starloom.operators.skew import salted_join
from starloom.plans.warehouse.lookups import with_address
from starloom.schemas import ADDRESS_COLUMNS, USER_ATTRIBUTES
from starloom.sources.catalog import read_table, read_tables
from starloom.sources.storage import materialize

BASELINE_DAYS = 7
# A run is anomalous if its record count is above or below the baseline by more than this factor.
VOLUME_TOLERANCE = 2

# Maximum time allowed between a run's first and last record.
MAX_RUN_MINUTES = 120

DRIFT_ATTRIBUTES = ["gender", "title", "nationality"]
DRIFT_THRESHOLD = 0.2
# Added to every count to keep the PSI finite when a category is missing from one side.
_SMOOTHING = 0.5


def run_volume_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag missed, low-volume and high-volume days against the prior week's median, and count new users per day."""
    landed, dim_users = read_tables(spark, data_dir, "landed_users", "dim_users")
    user_uuid = when(~is_blank("uuid"), col("uuid")).alias("user_uuid")
    user_counts = materialize(landed.groupBy("run_date", user_uuid).count())
    volumes = user_counts.groupBy("run_date").agg(
        F.sum("count").alias("records"), count("user_uuid").alias("users")
    )
    new_user_counts = (
        user_counts.groupBy("user_uuid")
        .agg(F.min("run_date").alias("run_date"))
        .join(dim_users, "user_uuid", "left_anti")
        .groupBy("run_date")
        .agg(count("user_uuid").alias("new_users"))
    )
    runs = materialize(volumes.join(new_user_counts, "run_date", "left"))
    baselines = rolling_aggregate(
        runs, "run_date", "records", median, BASELINE_DAYS, lag=1
    ).toDF("run_date", "baseline")
    record_count = col("records")
    baseline = col("baseline")
    status_rules = {
        "missed": record_count == 0,
        "low": record_count < baseline / VOLUME_TOLERANCE,
        "high": record_count > baseline * VOLUME_TOLERANCE,
    }
    daily_volumes = (
        fill_missing_days(runs, "run_date")
        .fillna(0)
        .join(baselines, "run_date", "left")
    )
    return daily_volumes.withColumn(
        "status", first_matching_label(status_rules, otherwise="ok")
    )


def run_timeliness(
    spark: SparkSession, data_dir: str, run_minutes: int = MAX_RUN_MINUTES
) -> DataFrame:
    """Flag runs that started after their run date or were still extracting records after ``run_minutes``."""
    landed = read_table(spark, data_dir, "landed_users").select(
        "run_date", "extracted_at", "record_id"
    )
    start_times = landed.groupBy("run_date").agg(
        F.min("extracted_at").alias("started_at")
    )
    deadline = col("started_at") + make_dt_interval(mins=lit(run_minutes))
    runs = (
        adaptive_broadcast_join(
            landed, start_times, ["run_date"], "inner", ["record_id"]
        )
        .groupBy("run_date")
        .agg(
            count("*").alias("records"),
            F.min("extracted_at").alias("started_at"),
            F.max("extracted_at").alias("finished_at"),
            datediff(F.min("extracted_at").cast("date"), "run_date").alias("days_late"),
            count_if(col("extracted_at") > deadline).alias("overdue_records"),
        )
    )
    status_rules = {"late": col("days_late") > 0, "overran": col("overdue_records") > 0}
    return runs.withColumn(
        "status", first_matching_label(status_rules, otherwise="on_time")
    )


def compute_population_stability(
    df: DataFrame, batch_col: str, population: DataFrame, attributes: list[str]
) -> DataFrame:
    """Compute the smoothed population stability index (PSI) of each batch and attribute against ``population``.

    With smoothed counts a and b, and totals A and B, the PSI is sum((a/A - b/B) * ln(a/b)): the
    ln(B/A) term cancels because both distributions sum to one. The sums are first computed for
    an empty batch, which requires only the population, and then corrected for the categories
    present in each batch. This avoids a cross join between batches and population categories.
    """
    observed = (
        df.unpivot(batch_col, attributes, "attribute", "value")
        .groupBy(batch_col, "attribute", "value")
        .count()
    )
    expected = (
        population.unpivot([], attributes, "attribute", "value")
        .groupBy("attribute", "value")
        .count()
    )
    # Wrap the value in a struct to make the join null-safe.
    category = struct("value").alias("category")
    observed = observed.select(
        batch_col, "attribute", category, col("count").alias("in_batch")
    )
    expected = expected.select(
        "attribute", category, col("count").alias("in_population")
    )

    def build_psi_terms(batch_count: Column) -> dict[str, Column]:
        a = batch_count + _SMOOTHING
        b = coalesce("in_population", lit(0)) + _SMOOTHING
        return {
            "categories": lit(1),
            "a": a,
            "b": b,
            "a_log": a * log(a / b),
            "b_log": b * log(a / b),
        }

    base_terms = build_psi_terms(lit(0))
    batch_terms = build_psi_terms(col("in_batch"))
    base_aggs = [F.sum(term).alias(f"base_{name}") for name, term in base_terms.items()]
    base_sums = expected.groupBy("attribute").agg(*base_aggs)
    in_population = isnotnull("in_population")
    base_contributions = {
        name: when(in_population, term).otherwise(0)
        for name, term in base_terms.items()
    }
    sums = (
        observed.join(expected, ["attribute", "category"], "left")
        .groupBy(batch_col, "attribute")
        .agg(
            *(
                F.sum(batch_terms[name] - base_contributions[name]).alias(name)
                for name in batch_terms
            )
        )
        .join(base_sums, "attribute", "left")
        .withColumns(
            {name: col(name) + coalesce(f"base_{name}", lit(0)) for name in batch_terms}
        )
    )
    psi = greatest(col("a_log") / col("a") - col("b_log") / col("b"), lit(0.0))
    return sums.select(batch_col, "attribute", "categories", psi.alias("psi"))


def attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag runs whose gender, title or nationality distribution has drifted from the user dimension."""
    landed, dim_users = read_tables(spark, data_dir, "landed_users", "dim_users")
    psi_df = compute_population_stability(
        landed, "run_date", dim_users, DRIFT_ATTRIBUTES
    )
    return psi_df.withColumn("drifted", col("psi") > DRIFT_THRESHOLD)


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per archived run, the records whose user, attributes, address and fact row exist in the warehouse."""
    landed, users, locations, facts = read_tables(
        spark,
        data_dir,
        "landed_users",
        "dim_users",
        "dim_locations",
        "fact_user_registrations",
    )
    locations = locations.filter(all_not_null(ADDRESS_COLUMNS))
    attributes = struct(*USER_ATTRIBUTES)
    address = struct(*ADDRESS_COLUMNS)

    # Each user should have one fact row. Aggregate by user so that extra rows cannot fan out the join.
    fact_addresses = (
        with_address(facts, locations)
        .groupBy("user_uuid")
        .agg(collect_set(address).alias("homes"))
    )
    user_lookup = users.select("user_uuid", attributes.alias("stored")).join(
        fact_addresses, "user_uuid", "full"
    )
    known_addresses = (
        locations.select(ADDRESS_COLUMNS).distinct().withColumn("is_place", lit(True))
    )
    joined = salted_join(
        landed,
        user_lookup.withColumnRenamed("user_uuid", "uuid"),
        ["uuid"],
        "left",
        ["record_id"],
    ).select(
        "run_date",
        "record_id",
        *ADDRESS_COLUMNS,
        (col("stored") == attributes).alias("is_current"),
        isnotnull("homes").alias("has_fact"),
        array_contains("homes", address).alias("is_home"),
    )
    return (
        salted_join(
            joined,
            known_addresses,
            ADDRESS_COLUMNS,
            "left",
            ["record_id"],
            count_in=landed,
        )
        .groupBy("run_date")
        .agg(
            count("*").alias("records"),
            count("is_current").alias("known_user"),
            count_if("is_current").alias("current_user_values"),
            count("is_place").alias("known_address"),
            count_if("has_fact").alias("with_fact"),
            count_if(col("is_home") & col("is_place")).alias("fact_at_same_address"),
        )
    )
