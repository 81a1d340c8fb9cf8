"""Deduplicate runs of lines using a suffix array over line ids. No Python code runs on the executors.

A unique line cannot be part of a repeated run, so only repeated lines are assigned ids. Consecutive
repeated lines form *segments*, and each distinct segment is one input sequence of the suffix array. A
longest common prefix (LCP) interval holds all occurrences of a run, and its minimum LCP is the length
they share. The first occurrence in the corpus is kept, and that many lines are removed from the others.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    lit,
    md5,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from starloom.llm.corpus import deduplicate_documents, join_edits
from starloom.llm.suffix_array import with_lcp_intervals, build_suffix_array
from starloom.operators.skew import salted_join
from starloom.sources.storage import ScratchTables, materialize

# Identify each line by two 64-bit hashes, since a single hash would collide on a large corpus.
_DIGEST_COLUMNS = ["hash", "second_hash"]


def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = 1,
    long_line_bytes: int = 30,
    runs_column: str | None = None,
) -> DataFrame:
    """Remove lines that duplicate earlier lines in the corpus, preserving all document columns.

    By default, every line with an earlier occurrence is removed, regardless of length. Occurrences are
    ordered by document id, then line number. Lines are compared exactly, against the original input.
    Blank lines are kept and do not interrupt a run.

    With a larger ``min_lines``, lines shorter than ``long_line_bytes`` are kept however often they repeat,
    unless they belong to a run of at least ``min_lines`` lines that also starts at an earlier position.

    If ``runs_column`` is set, that column lists the maximal runs of removed lines as ``start`` (zero-based)
    and ``lines``. Null and empty texts are unchanged. Rows with a null id are ignored, duplicate ids
    count once, and empty input returns no rows.
    """
    docs = deduplicate_documents(docs)
    with ScratchTables(docs.sparkSession, "lines") as scratch:
        edits = materialize(
            _group_into_runs(
                _find_duplicate_lines(
                    _build_line_sequences(docs, long_line_bytes, scratch),
                    min_lines,
                    scratch,
                )
            )
        )
    docs_with_edits = join_edits(
        docs.select(col("doc_id").cast("long"), struct("*").alias("row")), edits
    )
    text = when(col("runs").isNull(), col("row.text")).otherwise(
        _remove_line_runs(col("row.text"), col("runs"))
    )
    columns = {name: col("row")[name] for name in docs.columns} | {"text": text}
    if runs_column:
        columns[runs_column] = coalesce("runs", array())
    return docs_with_edits.select(
        *(column.alias(name) for name, column in columns.items())
    )


def _build_line_sequences(
    docs: DataFrame, long_line_bytes: int, scratch: ScratchTables
) -> DataFrame:
    """Return one row per segment: ``doc_id``, line ``numbers``, line ids as ``symbols``, and a ``digest`` of the ids.

    Long lines are assigned odd ids.
    """
    line = col("line")
    line_key = ["doc_id", "number"]
    lines = scratch.keep(
        docs.select(col("doc_id").cast("long"), "text")
        .select(
            "doc_id",
            posexplode(
                F.filter(_numbered_lines(), lambda entry: entry["line"].rlike(r"\S"))
            ),
        )
        .select("doc_id", col("pos").alias("position"), "col.*")
        .select(
            *line_key,
            "position",
            xxhash64(line).alias("hash"),
            xxhash64(lit(0), line).alias("second_hash"),
            (octet_length(line) >= long_line_bytes).cast("long").alias("is_long"),
        )
    )
    repeated = (
        lines.groupBy(*_DIGEST_COLUMNS, "is_long").count().filter(col("count") > 1)
    )
    line_ids = scratch.keep(
        repeated.select(
            *_DIGEST_COLUMNS,
            (2 * monotonically_increasing_id() + col("is_long")).alias("id"),
        )
    )
    segment_id = col("position") - row_number().over(
        Window.partitionBy("doc_id").orderBy("position")
    )
    return scratch.keep(
        salted_join(lines, line_ids, _DIGEST_COLUMNS, "inner", line_key)
        .withColumn("stretch", segment_id)
        .groupBy("doc_id", "stretch")
        .agg(sort_array(collect_list(struct("number", "id"))).alias("lines"))
        .select(
            "doc_id",
            col("lines.number").alias("numbers"),
            col("lines.id").alias("symbols"),
        )
        .withColumn("digest", unhex(md5(col("symbols").cast("string"))))
    )


def _numbered_lines() -> Column:
    return transform(
        split("text", "\n"),
        lambda line, number: struct(number.alias("number"), line.alias("line")),
    )


def _find_duplicate_lines(
    segments: DataFrame, min_lines: int, scratch: ScratchTables
) -> DataFrame:
    """Return the ``doc_id`` and ``number`` of each line to remove."""
    location = struct("doc_id", col("numbers")[0].alias("number"))
    sequences = scratch.keep(
        segments.groupBy("digest", "symbols")
        .agg(F.min(location).alias("first_place"))
        .withColumn("sequence", monotonically_increasing_id())
    )
    suffix_locations = sequences.select(
        "sequence", "first_place", posexplode("symbols").alias("offset", "id")
    )
    depths = sorted({1, min_lines})
    suffixes = with_lcp_intervals(build_suffix_array(sequences, scratch), depths).join(
        suffix_locations, ["sequence", "offset"]
    )
    intervals = [
        expr(f"struct({depth} AS depth, interval_{depth} AS interval)")
        for depth in depths
    ]
    interval_members = scratch.keep(
        suffixes.select(
            "sequence", "offset", "id", "lcp", "first_place", inline(array(*intervals))
        )
        .filter((col("depth") == min_lines) | (col("id") % 2 == 1))
        .select(
            "sequence",
            "depth",
            "interval",
            "lcp",
            struct("first_place.*", "offset").alias("place"),
        )
    )
    duplicate_offsets = _find_duplicate_offsets(interval_members, min_lines, scratch)
    duplicates_by_digest = scratch.keep(
        sequences.join(duplicate_offsets, "sequence", "left").select(
            "digest", "first_place", "copied"
        )
    )

    # Only a segment's first occurrence is in the suffix array. In later occurrences, every run is a duplicate.
    offsets = sequence(lit(0), size("symbols") - 1)
    eligible_offsets = F.filter(
        offsets,
        lambda offset: (size("symbols") >= min_lines)
        | (col("symbols")[offset] % 2 == 1),
    )
    offsets_to_remove = when(location == col("first_place"), col("copied")).otherwise(
        eligible_offsets
    )
    return salted_join(
        segments, duplicates_by_digest, ["digest"], "inner", ["doc_id"]
    ).select(
        "doc_id",
        explode(
            transform(offsets_to_remove, lambda offset: col("numbers")[offset])
        ).alias("number"),
    )


def _find_duplicate_offsets(
    interval_members: DataFrame, min_lines: int, scratch: ScratchTables
) -> DataFrame:
    """Return the offsets in each ``sequence`` that duplicate an earlier run, given the LCP interval members."""
    min_lcp = F.min(when(col("lcp") >= col("depth"), col("lcp"))).alias("lines")
    runs = interval_members.groupBy("depth", "interval").agg(
        F.min("place").alias("original"), min_lcp
    )
    runs = scratch.keep(runs.filter(col("lines").isNotNull()))

    # Suffixes of a duplicate run are also duplicates, so emit only the offsets that earlier ones have not covered.
    offset = col("place.offset")
    stop = offset + when(col("lines") >= min_lines, col("lines")).otherwise(1)
    preceding_rows = (
        Window.partitionBy("sequence")
        .orderBy(offset, "depth")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        salted_join(interval_members, runs, ["depth", "interval"], "inner", ["place"])
        .filter(col("place") != col("original"))
        .withColumn("start", greatest(offset, F.max(stop).over(preceding_rows)))
        .filter(col("start") < stop)
        .groupBy("sequence")
        .agg(flatten(collect_list(sequence("start", stop - 1))).alias("copied"))
    )


def _group_into_runs(lines: DataFrame) -> DataFrame:
    """Group each document's consecutive line numbers into a sorted array of ``runs``."""
    return (
        lines.withColumn(
            "run",
            col("number")
            - row_number().over(Window.partitionBy("doc_id").orderBy("number")),
        )
        .groupBy("doc_id", "run")
        .agg(F.min("number").alias("start"), count("*").cast("int").alias("lines"))
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("start", "lines"))).alias("runs"))
    )


def _remove_line_runs(text: Column, runs: Column) -> Column:
    """Remove the given runs of lines from the text and rejoin the remaining lines."""

    def get_remaining_lines(lines: Column) -> Column:
        starts = array_prepend(
            transform(runs, lambda run: run["start"] + run["lines"]), 0
        )
        stops = array_append(runs["start"], size(lines))
        return flatten(
            zip_with(
                starts,
                stops,
                lambda start, stop: F.slice(lines, start + 1, stop - start),
            )
        )

    # Bind the lines to a lambda argument so the text is split once rather than once per run.
    return array_join(transform(array(split(text, "\n")), get_remaining_lines)[0], "\n")
