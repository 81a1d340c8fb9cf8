"""Profiling and plausibility audits for data issues that pass the quality gate but matter to warehouse consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    ifnull,
    isnotnull,
    length,
    lit,
    min_by,
    nullif,
    regexp_extract,
    split,
    struct,
    trim,
    when,
)

from starloom.functions.dates import completed_years, real_date
from starloom.functions.logic import all_matching_labels, all_not_null
from starloom.functions.text import normalize_text
from starloom.schemas import ADDRESS_COLUMNS, USER_COLUMNS
from starloom.sources.catalog import read_table

MAX_PLAUSIBLE_AGE = 120

# A non-empty local part, one @, and a domain of two or more labels, with no spaces, tabs or line breaks.
_EMAIL_PATTERN = r"\A[^@ \t\r\n]++@([^@. \t\r\n]++(?:\.[^@. \t\r\n]++)++)\z"


def profile_columns(df: DataFrame, batch_col: str, columns: list[str]) -> DataFrame:
    """Profile each column as a string, per batch: null, blank and distinct counts, maximum length and mode."""
    string_df = df.selectExpr(
        batch_col, *(f"CAST({name} AS STRING) AS {name}" for name in columns)
    )
    value_counts = (
        string_df.unpivot(batch_col, columns, "column_name", "value")
        .groupBy(batch_col, "column_name", "value")
        .count()
    )
    count, value = col("count"), col("value")
    most_frequent = F.min(
        when(value.isNotNull(), struct((-count).alias("rank"), value))
    )
    return value_counts.groupBy(batch_col, "column_name").agg(
        F.sum(count).alias("records"),
        F.sum(when(value.isNull(), count).otherwise(0)).alias("null_count"),
        F.sum(when(trim(value) == "", count).otherwise(0)).alias("blank_count"),
        F.count(value).alias("distinct_count"),
        F.max(length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        coalesce(-most_frequent["rank"], lit(0)).alias("top_count"),
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every user column of every archived run."""
    return profile_columns(
        read_table(spark, data_dir, "landed_users"), "run_date", USER_COLUMNS
    )


def date_plausibility_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List archived records whose dates are valid but conflict with each other, the run date or the reported ages."""
    parsed = read_table(spark, data_dir, "landed_users").withColumns(
        {"born": real_date("dob_date"), "registered": real_date("registered_date")}
    )
    age = completed_years("born", "run_date")
    findings = all_matching_labels(
        {
            "registered_before_birth": col("registered") < col("born"),
            "registered_after_run": col("registered") > col("run_date"),
            f"older_than_{MAX_PLAUSIBLE_AGE}": age > MAX_PLAUSIBLE_AGE,
            "dob_age_mismatch": col("dob_age") != age,
            "registered_age_mismatch": col("registered_age")
            != completed_years("registered", "run_date"),
        }
    )
    findings_array = when(all_not_null(["born", "registered"]), split(findings, ","))
    return parsed.select(
        "record_id", "run_date", "uuid", explode(findings_array).alias("finding")
    )


def address_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List addresses with conflicting city, state or country values. The location dimension keeps only the first."""
    geo_cols = ["city", "state", "country"]
    variants = (
        read_table(spark, data_dir, "landed_users")
        .filter(all_not_null(ADDRESS_COLUMNS))
        .groupBy(*ADDRESS_COLUMNS, *geo_cols)
        .agg(
            F.count("*").alias("holders"),
            F.min(struct("run_date", "record_id")).alias("arrival"),
        )
    )
    first_variant = min_by(struct(*geo_cols, "holders"), "arrival")
    addresses = variants.groupBy(ADDRESS_COLUMNS).agg(
        F.sum("holders").alias("records"),
        F.count("*").alias("variants"),
        *(first_variant[name].alias(f"first_{name}") for name in geo_cols),
        (F.sum("holders") - first_variant["holders"]).alias("overruled_records"),
    )
    return addresses.filter(col("variants") > 1)


def email_shape_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users and shared emails per domain in ``dim_users``. Missing and malformed emails have a null domain."""
    users = read_table(spark, data_dir, "dim_users")
    emails = users.groupBy(normalize_text("email").alias("email")).count()
    domains = emails.groupBy(
        regexp_extract(ifnull("email", lit("")), _EMAIL_PATTERN, 1).alias("domain")
    ).agg(
        F.sum("count").alias("users"),
        F.count("email").alias("distinct_emails"),
        count_if(isnotnull("email") & (col("count") > 1)).alias("shared_emails"),
    )
    return domains.withColumns(
        {
            "domain": nullif("domain", lit("")),
            "user_share": col("users") / users.agg(F.count("*")).scalar(),
        }
    )
