"""An exact edit-distance self-join that avoids all-pairs comparison within large blocks.

If two strings are at most k edits apart and the longer is split into k + 1 segments, one segment is
unchanged and occurs in the other string at nearly the same offset (Li, Deng, Wang and Feng,
"Pass-Join", VLDB 2012). Removing it from both leaves two shorter strings that are again at most k
edits apart. An oversized candidate group is therefore split by shared segment, and split again
where a segment is frequent, such as a popular first name. No matching pair is missed.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    levenshtein,
    lit,
    reverse,
    sequence,
    struct,
    substr,
    substring,
    xxhash64,
)

from starloom.operators.broadcasts import adaptive_broadcast_join
from starloom.operators.skew import salted_join
from starloom.sources.storage import materialize

MAX_GROUP_ENTRIES = 128


def find_similar_pairs(
    df: DataFrame,
    key: str,
    block_cols: Sequence[str],
    text_col: str,
    max_edits: int,
    max_group: int = MAX_GROUP_ENTRIES,
) -> DataFrame:
    """Find all pairs of rows with equal ``block_cols`` whose ``text_col`` values are at most ``max_edits`` apart.

    ``key`` must be unique and all columns non-null. Returns ``left_key`` < ``right_key``, ``block_cols`` and ``distance``.
    """
    members = _drop_singleton_blocks(
        df.select(col(key).alias("_key"), *block_cols, col(text_col).alias("_text")),
        block_cols,
    )
    text_counts = members.groupBy(*block_cols, "_text").count()
    exact_matches = text_counts.filter(col("count") > 1).withColumns(
        {"_other": col("_text"), "distance": lit(0)}
    )
    fuzzy_matches = _find_similar_texts(
        text_counts.drop("count"), block_cols, max_edits, max_group
    )
    matches = materialize(fuzzy_matches.unionByName(exact_matches.drop("count")))

    left = adaptive_broadcast_join(
        members, matches, [*block_cols, "_text"], "inner", ["_key"]
    )
    right = members.withColumnsRenamed({"_key": "_partner", "_text": "_other"})
    pairs = salted_join(left, right, [*block_cols, "_other"], "inner", ["_key"])
    return pairs.filter((col("distance") > 0) | (col("_key") < col("_partner"))).select(
        least("_key", "_partner").alias("left_key"),
        greatest("_key", "_partner").alias("right_key"),
        *block_cols,
        "distance",
    )


def _drop_singleton_blocks(members: DataFrame, block_cols: Sequence[str]) -> DataFrame:
    """Drop rows whose blocking key is unique, which is most of them."""
    hashed = materialize(members.withColumn("_block", xxhash64(*block_cols)))
    multi_row_blocks = hashed.groupBy("_block").count().filter(col("count") > 1)
    return materialize(
        adaptive_broadcast_join(
            hashed, multi_row_blocks, ["_block"], "left_semi", ["_key"]
        ).drop("_block")
    )


def _find_similar_texts(
    texts: DataFrame, block_cols: Sequence[str], max_edits: int, max_group: int
) -> DataFrame:
    """Return the distinct pairs of unequal strings in each block that are at most ``max_edits`` apart."""
    entries = _build_candidate_groups(texts, block_cols, max_edits, max_group)
    longer = entries.filter(isnull("_shortfall")).select("_group", *block_cols, "_text")
    shorter = (
        entries.filter(isnotnull("_shortfall"))
        .withColumnRenamed("_text", "_other")
        .drop("_rest")
    )
    return (
        longer.join(shorter, ["_group", *block_cols])
        .filter((col("_shortfall") > 0) | (col("_text") < col("_other")))
        .select(
            *block_cols,
            "_text",
            "_other",
            levenshtein("_text", "_other", max_edits).alias("distance"),
        )
        .filter(col("distance") > 0)
        .distinct()
    )


def _build_candidate_groups(
    texts: DataFrame, block_cols: Sequence[str], max_edits: int, max_group: int
) -> DataFrame:
    """Assign strings to candidate groups so that every matching pair shares a group.

    Each string gets one entry as the longer of a pair (``_shortfall`` null), and one as the shorter for
    each possible length difference. ``_rest`` is the string with the group's shared segments removed.
    """
    length_diffs = array(lit(None), *(lit(diff) for diff in range(max_edits + 1)))
    entries = texts.select(
        "*", explode(length_diffs).alias("_shortfall"), col("_text").alias("_rest")
    )
    entries = entries.withColumn("_group", xxhash64(*block_cols, _longer_length()))
    finalized = []
    while True:
        group_sizes = (
            entries.filter(_longer_length() > max_edits).groupBy("_group").count()
        )
        oversized_groups = materialize(group_sizes.filter(col("count") > max_group))
        if oversized_groups.isEmpty():
            return reduce(DataFrame.unionByName, finalized, entries)
        flagged = materialize(
            adaptive_broadcast_join(
                entries, oversized_groups, ["_group"], "left", ["_text"]
            )
        )
        finalized.append(flagged.filter(isnull("count")).drop("count"))
        entries = _split_by_segment(
            _trim_common_affixes(flagged.filter(isnotnull("count")).drop("count")),
            max_edits,
        )


def _trim_common_affixes(entries: DataFrame) -> DataFrame:
    """Trim each group's common prefix and suffix, since segments within them would not split the group."""
    remainder = col("_rest")
    prefix_length = _common_prefix_length(remainder)
    suffix_length = least(
        _common_prefix_length(reverse(remainder)),
        F.min(F.length(remainder)) - prefix_length,
    )
    affix_lengths = entries.groupBy("_group").agg(
        prefix_length.alias("_head"), suffix_length.alias("_tail")
    )
    trimmed = substring(
        remainder, col("_head") + 1, F.length(remainder) - col("_head") - col("_tail")
    )
    joined = adaptive_broadcast_join(
        entries, affix_lengths, ["_group"], "inner", ["_text"]
    )
    return joined.withColumn("_rest", trimmed).drop("_head", "_tail")


def _common_prefix_length(text: Column) -> Column:
    """Aggregate to the length of the longest common prefix. Comparing the min and max strings is sufficient."""
    min_text, max_text = F.min(text), F.max(text)
    lengths = sequence(lit(0), F.length(min_text))
    return array_max(
        F.filter(
            lengths, lambda length: F.left(min_text, length) == F.left(max_text, length)
        )
    )


def _split_by_segment(entries: DataFrame, max_edits: int) -> DataFrame:
    # Segment i can be assumed to have at most i edits before it and the rest after it, which bounds its shift.
    segment_shifts = [
        struct(lit(segment).alias("_segment"), lit(shift).alias("_shift"))
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
    ]
    segment = col("_segment")
    shift = col("_shift")
    is_valid_shift = coalesce(
        F.abs(shift + col("_shortfall")) <= max_edits - segment, shift == 0
    )
    start = (segment * _longer_length() / (max_edits + 1)).cast("int") + shift
    end = ((segment + 1) * _longer_length() / (max_edits + 1)).cast("int") + shift
    subgroup_cols = {
        "_group": xxhash64(
            "_group", segment, substring("_rest", start + 1, end - start)
        ),
        "_rest": concat(F.left("_rest", start), substr("_rest", end + 1)),
    }
    return (
        entries.select("*", inline(array(*segment_shifts)))
        .filter(is_valid_shift & (start >= 0) & (end <= F.length("_rest")))
        .withColumns(subgroup_cols)
        .drop("_segment", "_shift")
    )


def _longer_length() -> Column:
    return F.length("_rest") + coalesce("_shortfall", lit(0))
