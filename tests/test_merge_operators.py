"""Tests for merges, surrogate keys, skew-resistant joins and date series on generic tables."""

from datetime import date, timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, when

from starloom.operators import broadcasts
from starloom.operators.broadcasts import KeySet, adaptive_broadcast_join
from starloom.operators.calendar import (
    cumulative_aggregate,
    build_date_range,
    fill_missing_days,
)
from starloom.operators.merge import rows_to_insert, upsert, versions
from starloom.operators.numbering import assign_surrogate_keys, number_rows
from starloom.operators.skew import salted_join
from starloom.sources.literals import create_arrow_dataframe
from tests.comparing import get_physical_plan, collect_sorted_rows

ITEMS_SCHEMA = "key int, name string, price int"


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where 50% of rows have key 0 and 10% have a null key."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 10 != 1, col("id") % 701)
    return spark.range(40_000).withColumn("key", key)


def max_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_upsert_overwrites_update_columns_even_with_null(spark):
    target_df = create_arrow_dataframe(
        spark, [(1, "old", 10), (2, "old", 20), (3, None, None)], ITEMS_SCHEMA
    )
    source_df = create_arrow_dataframe(
        spark, [(1, "new", None), (3, "new", 30), (4, None, None)], ITEMS_SCHEMA
    )
    assert collect_sorted_rows(upsert(target_df, source_df, ["key"], ["price"])) == [
        (1, "old", None, "updated"),
        (2, "old", 20, "kept"),
        (3, None, 30, "updated"),
        (4, None, None, "inserted"),
    ]


def test_rows_with_null_keys_are_always_inserted(spark):
    target_df = create_arrow_dataframe(
        spark, [(1, "a", 0), (None, "a", 0)], ITEMS_SCHEMA
    )
    source_df = create_arrow_dataframe(
        spark,
        [(1, "a", 1), (2, "a", 3), (2, "a", 2), (None, "a", 4), (None, "a", 4)],
        ITEMS_SCHEMA,
    )
    assert collect_sorted_rows(
        rows_to_insert(target_df, source_df, ["key", "name"], ["price"])
    ) == [*[(None, "a", 4)] * 2, (2, "a", 2)]


def test_reverting_to_earlier_values_creates_new_version(spark):
    snapshots = [(1, None, 1), (1, None, 2), (1, "b", 3), (1, None, 5)]
    history_df = versions(
        create_arrow_dataframe(spark, snapshots, "key int, name string, day int"),
        ["key"],
        "day",
        ["name"],
    )
    assert collect_sorted_rows(history_df) == [
        (1, 1, None, 1, 3),
        (1, 2, "b", 3, 5),
        (1, 3, None, 5, None),
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_globally_ordered_across_partitions(
    spark, as_if_large, partitions
):
    numbered_df = number_rows(
        spark.range(5_000).repartition(partitions), [desc("id")], "place"
    )
    assert collect_sorted_rows(numbered_df) == [
        (row_number, 5_000 - row_number) for row_number in range(1, 5_001)
    ]
    assert max_partition_fraction(numbered_df) < 0.4


@pytest.mark.parametrize(
    ("stored_keys", "new_keys"), [([], [1, 2]), ([3, 40], [41, 42])]
)
def test_surrogate_keys_continue_from_max_existing_key(spark, stored_keys, new_keys):
    target_df = create_arrow_dataframe(
        spark, [(key,) for key in stored_keys], "key long"
    )
    assert collect_sorted_rows(
        assign_surrogate_keys(spark.range(2), target_df, "key", ["id"])
    ) == list(zip(new_keys, range(2), strict=True))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, skewed, how):
    right_df = spark.range(600).selectExpr("id % 500 AS key", "id AS value")
    assert collect_sorted_rows(
        salted_join(skewed, right_df, ["key"], how, ["id"])
    ) == collect_sorted_rows(skewed.join(right_df, "key", how))


def test_salted_join_reduces_partition_skew(spark, as_if_large, skewed):
    right_df = spark.range(500).selectExpr("id AS key")
    assert max_partition_fraction(skewed.join(right_df, "key", "left")) > 0.5
    assert (
        max_partition_fraction(salted_join(skewed, right_df, ["key"], "left", ["id"]))
        < 0.35
    )


def test_salted_join_rejects_full_join_and_mismatched_key_types(spark, skewed):
    with pytest.raises(ValueError):
        salted_join(skewed, skewed, ["key"], "full", ["id"])
    with pytest.raises(TypeError):
        salted_join(
            skewed,
            spark.range(1).selectExpr("int(id) AS key"),
            ["key"],
            "inner",
            ["id"],
        )


def test_small_key_set_splits_target_without_shuffle(spark, as_if_large):
    target_df = spark.range(1_000)
    keys = KeySet(spark.range(995, 1_005), at_most=10)
    matched_df = keys.touched(target_df)
    unmatched_df = keys.untouched(target_df)
    assert (
        collect_sorted_rows(unmatched_df) + collect_sorted_rows(matched_df)
        == collect_sorted_rows(target_df)
        and matched_df.count() == 5
    )
    assert "hashpartitioning" not in get_physical_plan(matched_df) + get_physical_plan(
        unmatched_df
    )


def test_key_set_avoids_column_name_collisions(spark, as_if_large):
    target_df = spark.range(10).selectExpr("id", "id AS _wanted")
    assert collect_sorted_rows(
        KeySet(target_df.filter("id = 3").select("id"), at_most=1).touched(target_df)
    ) == [(3, 3)]


def test_large_key_set_is_not_broadcast(spark, as_if_large):
    target_df = spark.range(1_000)
    keys = KeySet(spark.range(5), at_most=10**7)
    assert (keys.touched(target_df).count(), keys.untouched(target_df).count()) == (
        1_000,
        0,
    )
    assert "Broadcast" not in get_physical_plan(keys.touched(target_df))


@pytest.mark.parametrize(
    ("limit", "threshold", "shuffles"),
    [(10**6, 1, False), (10**3, 1, True), (10**6, -1, True)],
)
def test_adaptive_join_broadcasts_only_when_enabled_and_within_limit(
    spark, as_if_large, monkeypatch, limit, threshold, shuffles
):
    monkeypatch.setattr(broadcasts, "MAX_BROADCAST_BYTES", limit)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    unmatched_df = adaptive_broadcast_join(
        spark.range(103), spark.range(100), ["id"], "left_anti", ["id"]
    )
    assert ("hashpartitioning" in get_physical_plan(unmatched_df)) == shuffles
    assert collect_sorted_rows(unmatched_df) == [(100,), (101,), (102,)]


def test_date_range_uses_proleptic_gregorian_calendar(spark):
    assert collect_sorted_rows(
        build_date_range(spark, date(1582, 10, 4), date(1582, 10, 15))
    ) == [(date(1582, 10, day),) for day in range(4, 16)]


def test_running_total_carries_across_empty_years(spark):
    counts = {
        date(2019, 12, 31): 1,
        date(2020, 1, 1): 2,
        date(2023, 5, 1): 4,
        date(2023, 5, 3): 8,
    }
    daily_df = create_arrow_dataframe(spark, counts.items(), "day date, count long")
    expected_totals = list(zip(counts, accumulate(counts.values()), strict=True))
    assert (
        collect_sorted_rows(cumulative_aggregate(daily_df, "day", "count", F.sum))
        == expected_totals
    )

    all_days = [
        min(counts) + timedelta(days=offset)
        for offset in range((max(counts) - min(counts)).days + 1)
    ]
    assert collect_sorted_rows(fill_missing_days(daily_df, "day")) == [
        (day, counts.get(day)) for day in all_days
    ]
