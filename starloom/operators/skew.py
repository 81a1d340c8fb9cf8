"""Salted joins and repartitioning for skewed keys.

Spark's adaptive skew handling does not apply when a join reuses the partitioning of an
aggregation, as most lookups here do. Skewed keys are therefore detected by counting and
salted explicitly. All other keys join as usual, and the result matches the unsalted join.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from starloom.operators.sizes import is_broadcastable, get_shuffle_partitions

# Caps the broadcast list of skewed keys. Any key beyond the cap holds under 1/2000 of the rows.
MAX_SKEWED_KEYS = 2_000
MIN_ROWS_PER_SALT_BUCKET = 1_000
SALT_BUCKETS_PER_PARTITION = 8

_KEY_HASH = "_key_hash"
_SLICES = "_slices"
_SALT = "_salt"


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    salt_cols: Sequence[str],
    count_in: DataFrame | None = None,
) -> DataFrame:
    """Run an ``inner``, ``left``, ``left_semi`` or ``left_anti`` join, salting keys that are skewed on the left.

    Left rows of a skewed key are hashed into salt buckets by ``salt_cols``, which should vary among them,
    and the key's right rows are replicated to each bucket. If ``left`` is expensive to compute, pass a
    cheaper DataFrame with the same key distribution as ``count_in``.

    Keys are counted eagerly, unless Spark is going to broadcast ``right`` anyway.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"repeating right rows would change the result of a {how} join"
        )
    on = list(on)
    validate_key_types(left, right, on)
    skewed_keys = (
        None
        if is_broadcastable(right)
        else _find_skewed_keys(left if count_in is None else count_in, on)
    )
    if skewed_keys is None:
        return left.join(right, on, how)
    salted_left = _with_salt(left, on, skewed_keys, pmod(F.hash(*salt_cols), _SLICES))
    replicated_right = _with_salt(
        right, on, skewed_keys, explode(sequence(lit(0), col(_SLICES) - 1))
    )
    return salted_left.join(replicated_right, [*on, _SALT], how).drop(_SALT)


def salted_repartition(
    df: DataFrame, num_partitions: int, keys: Sequence[str], salt_cols: Sequence[str]
) -> DataFrame:
    """Repartition by ``keys``, spreading skewed keys across partitions by a hash of ``salt_cols``."""
    skewed_keys = _find_skewed_keys(df, keys) if num_partitions > 1 else None
    if skewed_keys is None:
        return df.repartition(num_partitions, *keys)
    salted = _with_salt(df, keys, skewed_keys, pmod(F.hash(*salt_cols), _SLICES))
    return salted.repartition(num_partitions, *keys, _SALT).drop(_SALT)


def validate_key_types(
    left: DataFrame, right: DataFrame, columns: Sequence[str]
) -> None:
    """Raise ``TypeError`` if the join key types differ, since equal keys would then hash differently."""
    mismatched = [
        name
        for name in columns
        if left.schema[name].simpleString() != right.schema[name].simpleString()
    ]
    if mismatched:
        raise TypeError(
            f"{', '.join(mismatched)} must have the same type on both sides"
        )


def _find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return each skewed key's hash and salt bucket count, or None. A hash collision only salts an extra key."""
    top_keys = (
        df.groupBy(xxhash64(*keys).alias(_KEY_HASH))
        .count()
        .filter(col("count") >= 2 * MIN_ROWS_PER_SALT_BUCKET)
        .orderBy(desc("count"))
        .limit(MAX_SKEWED_KEYS)
        .collect()
    )
    if not top_keys:
        return None
    max_buckets = SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    values = (
        f"({key_hash}L, {min(max_buckets, math.ceil(count / MIN_ROWS_PER_SALT_BUCKET))})"
        for key_hash, count in top_keys
    )
    return df.sparkSession.sql(f"VALUES {', '.join(values)}").toDF(_KEY_HASH, _SLICES)


def _with_salt(
    df: DataFrame, keys: Sequence[str], skewed_keys: DataFrame, salt: Column
) -> DataFrame:
    return (
        df.withColumn(_KEY_HASH, xxhash64(*keys))
        .join(broadcast(skewed_keys), _KEY_HASH, "left")
        .fillna({_SLICES: 1})
        .withColumn(_SALT, salt)
        .drop(_KEY_HASH, _SLICES)
    )
