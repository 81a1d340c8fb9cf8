"""Probabilistic summaries of large columns: a table-backed Bloom filter and frequent-items sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    count,
    equal_null,
    expr,
    inline,
    isnotnull,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

# Each key sets six bits of one 64-bit word. Four keys per word give about 0.4% false positives.
KEYS_PER_WORD = 4
BITS_PER_KEY = 6

# Number of tasks that merge the scan's partial sketches before the final single-task merge.
_MERGE_FAN_IN = 64


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter of the keys, as rows of ``word`` index, ``bits`` and the filter's size in ``words``.

    The filter is a table, so it is built and probed in parallel and never has to fit in one machine's memory.
    """
    num_words = df.count() // KEYS_PER_WORD + 1
    return (
        df.groupBy(_word_index(key, num_words).alias("word"))
        .agg(bit_or(_bit_mask(key)).alias("bits"))
        .withColumn("words", lit(num_words).cast("long"))
    )


def probe_bloom_filter(
    df: DataFrame, key: str, bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``: false if the key is definitely not in the filter, else true. Keys must be distinct."""
    first_row = bloom_filter.first()
    joined = df.withColumn(
        "word", _word_index(key, first_row.words if first_row else 1)
    ).join(bloom_filter, "word", "left")
    mask = _bit_mask(key)
    return joined.select(
        *df.columns, equal_null(col("bits").bitwiseAND(mask), mask).alias(output_col)
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float, error: float
) -> DataFrame:
    """Find the string values that occur in at least a ``min_support`` fraction of the rows.

    Returns ``column_name``, ``value`` and ``estimated_records``. Estimates are off by at most ``error``
    times the row count, and no value with a frequency below ``min_support - error`` is reported.
    One scan builds a frequent-items sketch per column; only sketches are shuffled, never values.
    """
    # The sketch overestimates by at most 3.5 / max_tracked of the rows, and never underestimates.
    max_tracked = math.ceil(3.5 / error)
    num_candidates = math.ceil(1 / (min_support - error)) + 1
    partial_sketches = df.groupBy(spark_partition_id() % _MERGE_FAN_IN).agg(
        count("*").alias("_rows"),
        *(
            call_function("approx_top_k_accumulate", col(name), lit(max_tracked)).alias(
                name
            )
            for name in columns
        ),
    )
    merged = call_function("approx_top_k_combine", col("sketch"), lit(max_tracked))
    top_k = call_function("approx_top_k_estimate", merged, lit(num_candidates))
    return (
        partial_sketches.unpivot("_rows", list(columns), "column_name", "sketch")
        .groupBy("column_name")
        .agg(F.sum("_rows").alias("_rows"), top_k.alias("top"))
        .select("column_name", "_rows", inline("top"))
        .filter(
            isnotnull("item") & (col("count") >= col("_rows") * (min_support - 1e-12))
        )
        .select(
            "column_name",
            col("item").alias("value"),
            col("count").alias("estimated_records"),
        )
    )


def _word_index(key: str, num_words: int) -> Column:
    return pmod(xxhash64(key), lit(num_words))


def _bit_mask(key: str) -> Column:
    # Each 6-bit chunk of a second hash selects one bit of the word.
    bits = (
        f"shiftleft(1L, int(shiftright(xxhash64(`{key}`, 1), {6 * i}) & 63))"
        for i in range(BITS_PER_KEY)
    )
    return expr(" | ".join(bits))
