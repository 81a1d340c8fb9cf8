"""Broadcast joins that avoid shuffling a large table when the other side is known to be small.

Spark's size estimates assume that a filtered aggregate is as large as its input, so these helpers
use row counts or measured sizes instead. Above the size limit, or when broadcasts are disabled for
the session, they fall back to a shuffle with the same result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, to_json, xxhash64

from starloom.operators.sizes import get_broadcast_threshold, is_broadcastable
from starloom.operators.skew import validate_key_types, salted_join
from starloom.sources.storage import materialize

MAX_BROADCAST_BYTES = 128 * 2**20
# Per-row overhead in a broadcast hash table, excluding string data.
BYTES_PER_ROW = 64


def adaptive_broadcast_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    how: str,
    row_id_cols: Sequence[str],
) -> DataFrame:
    """Join to a table that is usually small but unbounded, such as deletion requests or duplicate keys.

    The right side is materialized and measured eagerly. If it is too large to broadcast, this falls
    back to :func:`~starloom.operators.skew.salted_join`.
    """
    limit_bytes = _broadcast_limit(right_df.sparkSession)
    if limit_bytes and not is_broadcastable(right_df):
        right_df = materialize(right_df)
        (size_bytes,) = right_df.agg(
            F.sum(octet_length(to_json(struct("*"))) + BYTES_PER_ROW)
        ).first()
        if (size_bytes or 0) <= limit_bytes:
            return left_df.join(broadcast(right_df), list(on), how)
    return salted_join(left_df, right_df, on, how, row_id_cols)


class KeySet:
    """The keys of a batch with no more than ``at_most`` rows. ``keys_df`` must contain only the key columns.

    Spark cannot broadcast either side of a full outer join or the left side of an anti join, so
    merging a daily batch would shuffle years of history. :meth:`touched` and :meth:`untouched`
    split the target table during the scan using 8-byte key hashes. Every row is treated as touched
    if the batch is too large to broadcast, or if the target is too small to benefit and
    ``however_small`` is not set.
    """

    def __init__(self, keys_df: DataFrame, at_most: int, however_small: bool = False):
        self._keys = keys_df
        self._however_small = however_small
        self._fits = at_most * BYTES_PER_ROW < _broadcast_limit(keys_df.sparkSession)

    def touched(self, target_df: DataFrame) -> DataFrame:
        """Return all target rows that match a batch key. May include false positives."""
        return (
            self._filter(target_df, "left_semi")
            if self._pays_off(target_df)
            else target_df
        )

    def untouched(self, target_df: DataFrame) -> DataFrame:
        """Return the remaining target rows, which are guaranteed not to match any batch key."""
        return (
            self._filter(target_df, "left_anti")
            if self._pays_off(target_df)
            else target_df.limit(0)
        )

    def _pays_off(self, target_df: DataFrame) -> bool:
        return self._fits and (self._however_small or not is_broadcastable(target_df))

    def _filter(self, target_df: DataFrame, how: str) -> DataFrame:
        validate_key_types(target_df, self._keys, self._keys.columns)
        key_hash = xxhash64(*self._keys.columns)
        key_hashes_df = self._keys.select(key_hash.alias("_wanted"))
        return target_df.join(
            broadcast(key_hashes_df), key_hash == key_hashes_df["_wanted"], how
        )


def _broadcast_limit(spark: SparkSession) -> int:
    return MAX_BROADCAST_BYTES if get_broadcast_threshold(spark) > 0 else 0
