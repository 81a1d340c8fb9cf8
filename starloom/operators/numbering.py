"""Consecutive row numbers, running totals and surrogate keys, without shuffling to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from starloom.sources.storage import materialize


def number_rows(
    rows: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based row number as the first column. Deterministic if ``order_by`` has no ties.

    Rows are range-partitioned, then sorted and numbered within each partition. Only per-partition
    statistics are collected, to compute the offsets. The sorted rows are materialized because
    recomputing them could sample different range boundaries.
    """
    partitioned = materialize(
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_counter": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.min("_counter"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_row_number = 1
    for partition_id, first_counter, row_count in partition_stats:
        offsets[partition_id] = next_row_number - first_counter
        next_row_number += row_count
    row_number = col("_counter") + expr(
        f"array({', '.join(map(str, offsets))})[_range]"
    )
    return partitioned.select(row_number.alias(name), *rows.columns)


def total_before(
    rows: DataFrame, order_by: Sequence[str], amount: str, name: str
) -> DataFrame:
    """Add a running total of ``amount`` that excludes the current row. Only per-partition sums are collected."""
    partitioned = materialize(
        rows.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    partition_sums = dict(partitioned.groupBy("_range").agg(F.sum(amount)).collect())
    offsets = accumulate(
        (
            partition_sums.get(index, 0)
            for index in range(max(partition_sums, default=0))
        ),
        initial=0,
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = (
        F.sum(amount).over(window)
        - col(amount)
        + expr(f"array({', '.join(map(str, offsets))})[_range]")
    )
    return partitioned.select(*rows.columns, total.alias(name))


def assign_surrogate_keys(
    new_rows: DataFrame, existing: DataFrame, key: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Assign surrogate keys to the new rows in the given order, starting after the maximum existing ``key``."""
    max_key = coalesce(existing.agg(F.max(key)).scalar(), lit(0))
    return number_rows(new_rows, order_by, key).withColumn(key, col(key) + max_key)
