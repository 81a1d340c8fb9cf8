"""User address changes, which the fact table does not capture because each row keeps its original location."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lag, struct, when

from starloom.functions.geo import great_circle_m, is_valid_coordinate
from starloom.functions.logic import all_not_null
from starloom.functions.numbers import to_double
from starloom.plans.warehouse.changes import build_daily_snapshots
from starloom.schemas import ADDRESS_COLUMNS
from starloom.sources.catalog import read_table


def user_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per move between two complete addresses, with the distance if both have valid coordinates."""
    users_with_address = read_table(spark, data_dir, "landed_users").filter(
        all_not_null(ADDRESS_COLUMNS)
    )
    snapshots = build_daily_snapshots(
        users_with_address, [*ADDRESS_COLUMNS, "country", "latitude", "longitude"]
    )
    location = struct(
        "run_date",
        struct(*ADDRESS_COLUMNS).alias("address"),
        "country",
        "latitude",
        "longitude",
    )
    origin = ("old_latitude", "old_longitude")
    destination = ("new_latitude", "new_longitude")
    moves = (
        snapshots.select("uuid", location.alias("new"))
        .withColumn(
            "old", lag("new").over(Window.partitionBy("uuid").orderBy("new.run_date"))
        )
        .filter(col("old.address") != col("new.address"))
        .withColumns(
            {
                name: to_double(name.replace("_", "."))
                for name in (*origin, *destination)
            }
        )
    )
    distance_m = when(
        is_valid_coordinate(*origin) & is_valid_coordinate(*destination),
        great_circle_m(*origin, *destination),
    )
    return moves.select(
        "uuid",
        col("new.run_date").alias("moved_on"),
        col("old.run_date").alias("previous_run_date"),
        col("old.address.postcode").alias("from_postcode"),
        col("new.address.postcode").alias("to_postcode"),
        col("old.country").alias("from_country"),
        col("new.country").alias("to_country"),
        (distance_m / 1_000).alias("distance_km"),
    )
