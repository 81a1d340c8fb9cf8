"""Deduplication, upserts and change detection for keyed tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    equal_null,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from starloom.functions.logic import all_not_null


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key. Uses an aggregation instead of a window to reduce hot keys before the shuffle."""
    return _pick_per_key(df, key_cols, order_by, min_by)


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key."""
    return _pick_per_key(df, key_cols, order_by, max_by)


def upsert(
    target_df: DataFrame,
    batch_df: DataFrame,
    key_cols: Sequence[str],
    update_cols: Sequence[str],
    version: str | None = None,
) -> DataFrame:
    """Merge the batch into the target and tag each row with an ``action``: inserted, updated or kept.

    Both sides must have the same columns and one row per key. Matched rows take ``update_cols`` from
    the batch, including nulls, and keep their other values. A target row is left unchanged if its
    ``version`` column is greater than that of the batch row.
    """
    value_cols = [name for name in target_df.columns if name not in key_cols]
    joined_df = target_df.select(*key_cols, struct(*value_cols).alias("old")).join(
        batch_df.select(*key_cols, struct(*value_cols).alias("new")),
        list(key_cols),
        "full",
    )
    is_new, use_batch = isnull("old"), isnotnull("new")
    if version:
        use_batch &= ~coalesce(
            col(f"old.{version}") > col(f"new.{version}"), lit(False)
        )
    merged_cols = {
        name: when(
            use_batch if name in update_cols else is_new, col(f"new.{name}")
        ).otherwise(col(f"old.{name}"))
        for name in value_cols
    }
    action = when(is_new, "inserted").when(use_batch, "updated").otherwise("kept")
    return joined_df.withColumns(merged_cols).select(
        *target_df.columns, action.alias("action")
    )


def rows_to_insert(
    target_df: DataFrame,
    batch_df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the first batch row for each key that is not already in the target (insert-if-absent).

    As with a SQL unique constraint, keys containing a null never conflict, so all such rows are returned.
    """
    has_key = all_not_null(key_cols)
    deduplicated_df = first_per_key(batch_df.filter(has_key), key_cols, order_by)
    unmatched_df = deduplicated_df.join(
        target_df.filter(has_key).select(*key_cols).distinct(),
        list(key_cols),
        "left_anti",
    )
    return batch_df.filter(~has_key).unionByName(unmatched_df)


def diff_column_values(
    target_df: DataFrame,
    batch_df: DataFrame,
    key_cols: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Return one row per matched key and changed column, with ``column_name``, ``old_value`` and ``new_value``."""
    joined_df = target_df.alias("old").join(batch_df.alias("new"), list(key_cols))
    comparisons = [
        struct(
            lit(name).alias("column_name"),
            col(f"old.{name}").alias("old_value"),
            col(f"new.{name}").alias("new_value"),
        )
        for name in compare_cols
    ]
    return joined_df.select(*key_cols, inline(array(*comparisons))).filter(
        ~equal_null("old_value", "new_value")
    )


def versions(
    snapshots_df: DataFrame,
    key_cols: Sequence[str],
    as_of_col: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Build SCD Type 2 history from snapshots, with ``valid_from`` and an exclusive ``valid_to``.

    A new version starts when a tracked column differs from the key's previous snapshot. Expects one
    snapshot per key and ``as_of_col`` value, which bounds each window partition regardless of how
    often the key was delivered.
    """
    key_window = Window.partitionBy(*key_cols).orderBy(as_of_col)
    tracked_values = struct(*tracked_cols)
    changes_df = snapshots_df.withColumn(
        "_opens", ~equal_null(tracked_values, lag(tracked_values).over(key_window))
    ).filter("_opens")
    return changes_df.select(
        *key_cols,
        row_number().over(key_window).alias("version"),
        *tracked_cols,
        col(as_of_col).alias("valid_from"),
        lead(as_of_col).over(key_window).alias("valid_to"),
    )


def _pick_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str], agg_fn
) -> DataFrame:
    value_struct = struct(*(name for name in df.columns if name not in key_cols))
    deduplicated_df = df.groupBy(*key_cols).agg(
        agg_fn(value_struct, struct(*order_by)).alias("_picked")
    )
    return deduplicated_df.select(*key_cols, "_picked.*").select(*df.columns)
