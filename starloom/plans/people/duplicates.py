"""Rule-based detection of potentially duplicate or linked accounts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    struct,
    when,
)

from starloom.functions.logic import any_of
from starloom.functions.text import dialled_number, normalize_text, is_blank
from starloom.operators.broadcasts import adaptive_broadcast_join
from starloom.operators.components import connected_components
from starloom.operators.merge import last_per_key
from starloom.operators.similarity import find_similar_pairs
from starloom.operators.skew import salted_join
from starloom.schemas import MISSING_POSTCODE
from starloom.sources.catalog import read_table
from starloom.sources.storage import materialize


def username_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shared usernames, ignoring case and surrounding spaces, and the most recently updated account for each."""
    # The minimum of this sort key is the latest update, with ties broken by the smallest UUID.
    recency_key = struct(
        (expr("TIMESTAMP_NTZ '1970-01-01'") - col("updated_at")).alias("age"),
        "user_uuid",
    )
    username_variants = (
        read_table(spark, data_dir, "dim_users")
        .filter(~is_blank("username"))
        .groupBy("username")
        .agg(count("*").alias("accounts"), F.min(recency_key).alias("latest"))
    )
    username_stats = username_variants.groupBy(
        normalize_text("username").alias("username_key")
    ).agg(
        F.sum("accounts").alias("accounts"),
        count("*").alias("spellings"),
        F.min("latest")["user_uuid"].alias("latest_user_uuid"),
    )
    return username_stats.filter(col("accounts") > 1)


def fuzzy_duplicate_users(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Find pairs of archived accounts with the same birth date and postcode, and names within ``max_edits`` edits.

    Only the latest record of each account is compared.
    """
    match_columns = ["first_name", "last_name", "dob_date", "postcode"]
    records = read_table(spark, data_dir, "landed_users").filter(~is_blank("uuid"))
    accounts = (
        last_per_key(
            records.select("uuid", "run_date", "record_id", *match_columns),
            ["uuid"],
            ["run_date", "record_id"],
        )
        .filter(
            ~any_of(map(is_blank, match_columns))
            & (col("postcode") != MISSING_POSTCODE)
        )
        .withColumn(
            "name",
            concat_ws(" ", normalize_text("first_name"), normalize_text("last_name")),
        )
    )
    pairs = find_similar_pairs(
        accounts, "uuid", ["dob_date", "postcode"], "name", max_edits
    )
    return pairs.withColumnsRenamed(
        {"left_key": "left_uuid", "right_key": "right_uuid"}
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the accounts in ``dim_users`` that are transitively linked by shared emails or phone numbers.

    Accounts that share a contact are linked only to the one with the smallest UUID. This gives the same
    connected components as linking every pair, with one edge per account and contact.
    """
    users = read_table(spark, data_dir, "dim_users")
    exploded_contacts = users.select(
        col("user_uuid").alias("source"), explode(_contact_keys()).alias("contact")
    )
    contacts = materialize(exploded_contacts.dropna())
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(F.min("source").alias("target"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    candidate_edges = adaptive_broadcast_join(
        contacts, shared_contacts.drop("holders"), ["contact"], "inner", ["source"]
    )
    edges = candidate_edges.filter(col("source") != col("target"))

    members = connected_components(edges).toDF("user_uuid", "cluster_uuid")
    cluster_sizes = members.groupBy("cluster_uuid").agg(
        count("*").alias("cluster_size")
    )
    clustered_users = salted_join(
        members, cluster_sizes, ["cluster_uuid"], "inner", ["user_uuid"]
    )
    return users.join(clustered_users, "user_uuid", "left").select(
        "user_uuid",
        coalesce("cluster_uuid", "user_uuid").alias("cluster_uuid"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def _contact_keys() -> Column:
    """Return an account's email and phone join keys. Emails are prefixed so an all-digit one cannot match a phone."""
    email = when(~is_blank("email"), concat(lit("mailto:"), normalize_text("email")))
    return array(email, dialled_number("phone"), dialled_number("cell"))
