"""Deduplication for wide tables with few duplicates, without shuffling the unique rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct

from starloom.operators.broadcasts import KeySet


def deduplicate_by_key(
    df: DataFrame, key: str, prefer: Column | None = None
) -> DataFrame:
    """Return one row per ``key``, keeping the row with the highest ``prefer`` value.

    Without ``prefer`` an arbitrary row is kept, so omit it only for exact duplicates.
    Duplicate keys are counted eagerly, using only the key column.
    """
    duplicate_keys = (
        df.select(key).groupBy(key).count().filter(col("count") > 1).select(key)
    )
    num_duplicate_keys = duplicate_keys.count()
    if not num_duplicate_keys:
        return df
    key_set = KeySet(duplicate_keys, num_duplicate_keys, however_small=True)
    candidates = key_set.touched(df)
    if prefer is None:
        return key_set.untouched(df).union(candidates.dropDuplicates([key]))
    deduplicated = candidates.groupBy(key).agg(max_by(struct("*"), prefer).alias("row"))
    return key_set.untouched(df).union(deduplicated.select("row.*"))
