"""Build a suffix array with longest common prefixes (LCP) over a table of sequences, using only DataFrame operations.

The input has a unique long ``sequence`` id and ``symbols``, an array of longs. Every step works on
one row per suffix, and no task holds more than one sequence or one bounded block of the array.
"""

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    coalesce,
    col,
    element_at,
    expr,
    greatest,
    lag,
    last,
    lead,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
    zip_with,
)

from starloom.operators.numbering import number_rows
from starloom.operators.sizes import get_shuffle_partitions
from starloom.operators.skew import salted_join
from starloom.sources.storage import ScratchTables


def build_suffix_array(sequences: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Return each suffix's ``sequence``, ``offset``, 1-based array ``index`` and ``lcp`` with the previous suffix.

    Equal suffixes are adjacent, in an order that depends only on their sequences.
    """
    ordered = number_rows(
        _prefix_doubling_ranks(sequences, scratch), ["ranks", "sequence"], "index"
    )
    return scratch.keep(_with_lcp(ordered, sequences, scratch))


def with_lcp_intervals(suffixes: DataFrame, depths: list[int]) -> DataFrame:
    """Add an ``interval_<depth>`` column per depth: the first index of the suffix's LCP interval at that depth.

    Suffixes share this value if and only if their first ``depth`` symbols are equal.
    """
    block_count = 4 * get_shuffle_partitions(suffixes.sparkSession)
    block = expr(f"index div {suffixes.count() // block_count + 1}")
    latest_starts = {
        f"interval_{depth}": F.max(when(col("lcp") < depth, col("index")).otherwise(0))
        for depth in depths
    }
    window = (
        Window.partitionBy(block)
        .orderBy("index")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    starts = {}

    # An interval may span many blocks, so carry the start of each open interval forward into later blocks.
    summaries = (
        suffixes.groupBy(block)
        .agg(*(start.alias(name) for name, start in latest_starts.items()))
        .collect()
    )
    for name, start in latest_starts.items():
        start_by_block = {summary[0]: summary[name] for summary in summaries}
        carried = accumulate(
            (start_by_block.get(block_id, 0) for block_id in range(block_count)),
            max,
            initial=0,
        )
        starts[name] = greatest(
            start.over(window), expr(f"array({', '.join(map(str, carried))})")[block]
        )
    return suffixes.withColumns(starts)


def _prefix_doubling_ranks(sequences: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Compute the ``ranks`` of each suffix's first 1, 2, 4, ... symbols. These arrays sort in suffix order.

    A prefix is ranked by the pair of ranks of its halves, among all distinct pairs. A sequence
    is excluded from further iterations once the prefix length reaches its length.
    """
    max_length = sequences.agg(F.max(size("symbols"))).first()[0] or 0
    suffixes = sequences.select(
        "sequence", size("symbols").alias("size"), posexplode("symbols")
    )
    active = suffixes.selectExpr(
        "sequence", "size", "pos AS offset", "array(col) AS ranks"
    )
    window = Window.partitionBy("sequence").orderBy("offset")
    pair_cols = ["head", "tail"]
    finished = []
    depth = 1
    while depth < max_length:
        # A tail past the end of the sequence sorts first.
        head = element_at("ranks", -1)
        paired = scratch.keep(
            active.withColumns(
                {"head": head, "tail": lead(head, depth, -(2**63)).over(window)}
            )
        )
        finished.append(paired.filter(col("size") <= depth).drop(*pair_cols))
        paired = paired.filter(col("size") > depth)
        pair_ranks = (
            paired.select(*pair_cols)
            .distinct()
            .orderBy(*pair_cols)
            .withColumn("rank", monotonically_increasing_id())
        )
        ranked = salted_join(
            paired, scratch.keep(pair_ranks), pair_cols, "inner", ["sequence", "offset"]
        )
        active = ranked.select(
            "sequence",
            "size",
            "offset",
            array_append("ranks", col("rank")).alias("ranks"),
        )
        depth *= 2
    for finished_df in finished:
        active = active.union(finished_df)
    return scratch.keep(active)


def _with_lcp(
    ordered: DataFrame, sequences: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Compute the LCP of adjacent suffixes, comparing symbols only for irreducible LCP values.

    If an adjacent pair results from dropping a common first symbol from another adjacent pair, its LCP
    is one less. The remaining, irreducible values sum to O(n log n) (Kärkkäinen et al., 2009), and the
    number of matching ranks bounds how many symbols have to be fetched.
    """
    previous = ordered.select(
        (col("index") + 1).alias("index"),
        struct("sequence", "offset", "ranks").alias("other"),
    )
    num_equal_ranks = size(
        F.filter(
            zip_with("ranks", "other.ranks", lambda a, b: a == b),
            lambda is_equal: is_equal,
        )
    )
    window = Window.partitionBy("sequence").orderBy("offset")
    alignment = struct(
        "other.sequence", (col("other.offset") - col("offset")).alias("shift")
    )
    reducible = (lag("agreeing").over(window) > 0) & (
        lag(alignment).over(window) == alignment
    )
    neighbours = scratch.keep(
        ordered.join(previous, "index", "left")
        .withColumns(
            {
                "agreeing": greatest(num_equal_ranks, lit(0)),
                "other": col("other").dropFields("ranks"),
            }
        )
        .drop("ranks")
        .withColumn("reducible", coalesce(reducible, lit(False)))
    )

    def with_prefix(df: DataFrame, qualifier: str, output_col: str) -> DataFrame:
        prefix = F.slice(
            "symbols", col(f"{qualifier}offset") + 1, expr("shiftleft(1, agreeing) - 1")
        )
        lookup = sequences.select(col("sequence").alias("holder"), "symbols")
        return df.join(lookup, col(f"{qualifier}sequence") == col("holder")).select(
            *df.columns, prefix.alias(output_col)
        )

    unresolved = neighbours.filter(~col("reducible") & (col("agreeing") > 1))
    mismatches = array_append(
        zip_with("mine", "theirs", lambda a, b: ~a.eqNullSafe(b)), True
    )
    compared = with_prefix(
        with_prefix(unresolved, "", "mine"), "other.", "theirs"
    ).select("index", (array_position(mismatches, True) - 1).alias("compared"))
    match_end = when(
        ~col("reducible"), col("offset") + coalesce("compared", "agreeing")
    )
    lcp = last(match_end, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("offset")
    return neighbours.join(compared, "index", "left").select(
        "sequence", "offset", "index", lcp.alias("lcp")
    )
