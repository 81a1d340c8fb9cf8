"""Exact substring deduplication: remove all long repeated strings using suffix arrays over a prefix-free parse.

A suffix array of the whole corpus would be several times its size, and nearly all of it would only
show that a string is unique, so it is built in *shards*. A string's *anchor* is its minimizer: the
fixed-length substring with the smallest rolling hash. Equal strings have equal anchors, so all strings
with the same anchor form a shard that can be sorted independently. Consecutive strings usually share an
anchor and are grouped into a *segment*. Only segment digests are shuffled at first; the bytes are then
fetched once per distinct segment, and only for shards in which the anchor occurs more than once.
Such a shard is highly repetitive text, which :mod:`starloom.llm.prefix_free` suffix-sorts.

A shard that is too large for one task, such as one for a widely quoted passage, is recursively
resharded with a longer anchor, up to the full string length.
"""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)
from xxhash import xxh3_128_digest

from starloom.llm.arrays import (
    bounded_slices,
    get_string_buffers,
    run_start_mask,
    concat_ranges,
    rolling_hashes,
)
from starloom.llm.corpus import Columns, deduplicate_documents, map_slices, join_edits
from starloom.llm.prefix_free import find_repeated_positions
from starloom.llm.words import python_values
from starloom.operators.skew import salted_join
from starloom.sources.storage import ScratchTables, materialize

# Number of strings per block when computing anchors, and bytes of small shards to sort in one batch.
_BLOCK = 2**14
_SORTED_BYTES = 2**17


class _Segment(NamedTuple):
    """A byte range of a text. A null ``digest`` marks a run of segments already seen in the same text."""

    start: int
    size: int
    digest: bytes | None = None
    copies: int = 0
    shard: int = 0
    anchors: int = 0


def remove_repeated_strings(
    docs: DataFrame, min_bytes: int = 400, shard_bytes: int = 2**21
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that also occurs elsewhere, within or across documents.

    Returns ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ranges, ``start`` inclusive and ``stop``
    exclusive) and ``kept``, the remaining bytes, which may end mid-character. All occurrences are removed,
    including the first and overlapping ones. Null and empty texts keep no bytes and have no spans. Null
    ids are dropped, duplicate ids count once, and empty input returns no rows. ``shard_bytes`` limits
    how much a task sorts at once and does not affect the result.
    """
    content = coalesce(col("text").cast("binary"), lit(b"")).alias("content")
    texts = deduplicate_documents(docs).select(
        col("doc_id").cast("long"), content, lit(1).alias("copies")
    )
    # A longer anchor makes smaller shards but more segments. For 400 bytes the sizes are 128, 368 and 400.
    anchor_sizes = sorted(
        {max(1, min_bytes * 8 // 25), max(1, min_bytes * 23 // 25), min_bytes}
    )
    with ScratchTables(docs.sparkSession, "substrings") as scratch:
        runs = _find_repeated_runs(texts, min_bytes, anchor_sizes, shard_bytes, scratch)
        covered = struct("start", (col("stop") + min_bytes - 1).alias("stop"))
        edits = materialize(
            runs.groupBy("doc_id").agg(
                sort_array(collect_list(covered)).alias("covered")
            )
        )
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary"
    return map_slices(
        join_edits(texts.drop("copies"), edits), _remove_spans, schema, by="content"
    )


def _find_repeated_runs(
    texts: DataFrame,
    width: int,
    anchor_sizes: list[int],
    shard_bytes: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``stop`` for each maximal run of offsets where repeated strings start."""
    segmented = scratch.keep(_segment_documents(texts, width, anchor_sizes[0]))
    segments = segmented.filter(col("digest").isNotNull())
    local_repeats = segmented.filter(col("digest").isNull())
    anchor_counts = segments.groupBy("shard").agg(
        F.sum(col("copies") * col("anchors")).alias("times")
    )
    candidate_shards = scratch.keep(
        anchor_counts.filter(col("times") > 1).select("shard")
    )
    segments = scratch.keep(
        salted_join(segments, candidate_shards, ["shard"], "left_semi", ["doc_id"])
    )

    unique_segments = scratch.keep(
        segments.groupBy("shard", "digest", "size")
        .agg(
            F.sum("copies").alias("total"),
            F.min(struct("doc_id", "start")).alias("place"),
        )
        .select("shard", "digest", "size", "total", "place.*")
    )
    skewed_shards = (
        unique_segments.groupBy("shard")
        .agg(F.sum("size").alias("bytes"))
        .filter(col("bytes") > shard_bytes)
    )
    skewed_shards = scratch.keep(
        skewed_shards.filter(lit(len(anchor_sizes) > 1)).select("shard")
    )
    if skewed_shards.count():
        regular, skewed = (
            salted_join(unique_segments, skewed_shards, ["shard"], how, ["digest"])
            for how in ("left_anti", "left_semi")
        )
        segment_docs = scratch.keep(
            _fetch_segment_content(skewed, texts, scratch).withColumn(
                "doc_id", monotonically_increasing_id()
            )
        )
        resharded_runs = _find_repeated_runs(
            segment_docs, width, anchor_sizes[1:], shard_bytes, scratch
        )
        resharded_runs = resharded_runs.join(
            segment_docs.select("doc_id", "digest"), "doc_id"
        ).drop("doc_id")
        runs = _sort_shards(
            _fetch_segment_content(regular, texts, scratch), width
        ).unionByName(resharded_runs)
    else:
        runs = _sort_shards(
            _fetch_segment_content(unique_segments, texts, scratch), width
        )

    occurrences = segments.select("digest", "doc_id", col("start").alias("base"))
    doc_runs = salted_join(
        occurrences, scratch.keep(runs), ["digest"], "inner", ["doc_id", "base"]
    )
    doc_runs = doc_runs.selectExpr(
        "doc_id", "base + start AS start", "base + stop AS stop"
    )
    return _merge_adjacent_runs(
        doc_runs.union(
            local_repeats.selectExpr("doc_id", "start", f"start + size - {width - 1}")
        )
    )


def _merge_adjacent_runs(runs: DataFrame) -> DataFrame:
    """Merge runs that continue across segment boundaries within a document."""
    window = (
        Window.partitionBy("doc_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_gap = col("stop") - F.sum(col("stop") - col("start")).over(window)
    grouped = runs.withColumn("skipped", cumulative_gap).groupBy("doc_id", "skipped")
    return grouped.agg(F.min("start").alias("start"), F.max("stop").alias("stop")).drop(
        "skipped"
    )


def _segment_documents(texts: DataFrame, width: int, anchor_size: int) -> DataFrame:
    """Return ``doc_id`` and the :class:`_Segment` fields per segment. Each ``width``-byte string lies in exactly one."""

    def segment_batch(batch: pa.RecordBatch) -> Columns:
        rows = zip(
            python_values(batch["content"]), python_values(batch["copies"]), strict=True
        )
        per_doc = [
            _segment_text(text, copies, width, anchor_size) for text, copies in rows
        ]
        columns = {
            name: [segment[i] for segments in per_doc for segment in segments]
            for i, name in enumerate(_Segment._fields)
        }
        return {
            "doc_id": np.repeat(batch["doc_id"].to_numpy(), list(map(len, per_doc))),
            **columns,
        }

    schema = "doc_id long, start long, size int, digest binary, copies long, shard long, anchors int"
    return map_slices(
        texts.select("doc_id", "content", "copies"), segment_batch, schema, by="content"
    )


def _segment_text(
    text: bytes, copies: int, width: int, anchor_size: int
) -> list[_Segment]:
    """Split a text into segments. Periodic text repeats a few segments, so each is listed once with its total ``copies``."""
    segments, counts = [], Counter()
    for base in range(0, len(text) - width + 1, _BLOCK):
        block = text[base : base + _BLOCK + width - 1]
        shards, anchor_counts, starts = _anchor_runs(
            np.frombuffer(block, np.uint8), width, anchor_size
        )
        ends = [start + width - 1 for start in starts[1:]] + [len(block)]
        for shard, anchor_count, start, end in zip(
            shards, anchor_counts, starts, ends, strict=True
        ):
            digest = xxh3_128_digest(block[start:end])
            if digest not in counts:
                segments.append(
                    _Segment(
                        base + start, end - start, digest, copies, shard, anchor_count
                    )
                )
            elif segments[-1].digest:
                segments.append(_Segment(base + start, end - start))
            else:
                segments[-1] = _Segment(
                    segments[-1].start, base + end - segments[-1].start
                )
            counts[digest] += 1
    return [
        (
            seg._replace(copies=copies * counts[seg.digest])
            if counts[seg.digest] > 1
            else seg
        )
        for seg in segments
    ]


def _anchor_runs(
    data: np.ndarray, width: int, anchor_size: int
) -> tuple[list[int], list[int], list[int]]:
    """Return the anchor hash, anchor occurrence count and start offset of each run of strings with equal anchors."""
    hashes = rolling_hashes(data, anchor_size)
    # Pack the position into each hash's low bits, so the minimum carries its position and ties go to the leftmost.
    position_mask = np.uint64(2 ** (_BLOCK + width).bit_length() - 1)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    window_size = width - anchor_size + 1
    while step := min(covered, window_size - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    changes = np.flatnonzero(run_start_mask(minima))
    shards = hashes[minima[changes] & position_mask].view(np.int64)
    starts = np.flatnonzero(run_start_mask(shards))
    return (
        shards[starts].tolist(),
        (np.append(starts[1:], len(changes)) - starts).tolist(),
        changes[starts].tolist(),
    )


def _fetch_segment_content(
    segments: DataFrame, texts: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Return ``shard``, ``digest``, ``copies`` and ``content`` for each distinct segment."""

    def extract_segments(batch: pa.RecordBatch) -> Columns:
        texts = python_values(batch["content"])
        requested = batch["wanted"].flatten()
        text_indices = np.repeat(np.arange(len(texts)), batch["wanted"].value_lengths())
        ranges = zip(
            text_indices,
            requested.field("start").to_numpy(),
            requested.field("size").to_numpy(),
            strict=True,
        )
        content = [
            texts[text_index][start : start + size]
            for text_index, start, size in ranges
        ]
        return {
            "content": content,
            **{name: requested.field(name) for name in ("shard", "digest", "copies")},
        }

    request = struct("shard", "digest", col("total").alias("copies"), "start", "size")
    requests = scratch.keep(
        segments.groupBy("doc_id").agg(collect_list(request).alias("wanted"))
    )
    sources = join_edits(texts.select("doc_id", "content"), requests).filter(
        col("wanted").isNotNull()
    )
    return map_slices(
        sources,
        extract_segments,
        "shard long, digest binary, copies long, content binary",
        by="content",
    )


def _sort_shards(segments: DataFrame, width: int) -> DataFrame:
    """Return ``digest``, ``start`` and ``stop`` for each run of offsets in a segment where repeated strings start."""

    def find_partition_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shards in _rebatch_by_shard(batches):
            data, offsets = get_string_buffers(shards["content"])
            repeated = find_repeated_positions(data, offsets, width)
            is_duplicate = shards["copies"].to_numpy() > 1
            repeated[
                concat_ranges(
                    offsets[:-1][is_duplicate],
                    np.diff(offsets)[is_duplicate] - width + 1,
                )
            ] = True
            bounds = np.union1d(np.flatnonzero(run_start_mask(repeated)), offsets)
            starts = bounds[:-1][repeated[bounds[:-1]]]
            stops = bounds[1:][repeated[bounds[:-1]]]
            segment_indices = np.searchsorted(offsets, starts, "right") - 1
            digests = shards["digest"].take(segment_indices)
            base = offsets[segment_indices]
            yield pa.record_batch(
                {"digest": digests, "start": starts - base, "stop": stops - base}
            )

    sorted_segments = segments.repartition("shard").sortWithinPartitions("shard")
    return sorted_segments.mapInArrow(
        find_partition_runs, "digest binary, start long, stop long"
    )


def _rebatch_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by shard into small batches without splitting a shard across batches."""
    pending = None
    for batch in batches:
        rows = pa.concat_batches([pending, batch]) if pending else batch
        shard_starts = np.flatnonzero(run_start_mask(rows["shard"].to_numpy()))
        for chunk in bounded_slices(
            np.diff(get_string_buffers(rows["content"])[1][shard_starts]), _SORTED_BYTES
        ):
            yield rows[shard_starts[chunk.start] : shard_starts[chunk.stop]]
        pending = rows[shard_starts[-1] :]
    if pending:
        yield pending


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    texts = python_values(batch["content"])
    all_spans = []
    cleaned = []
    for text, covered in zip(texts, batch["covered"].to_pylist(), strict=True):
        spans = []
        for span in covered or ():
            if spans and span["start"] <= spans[-1]["stop"]:
                spans[-1]["stop"] = span["stop"]
            else:
                spans.append(span)
        bounds = [0, *(bound for span in spans for bound in span.values()), len(text)]
        all_spans.append(spans)
        cleaned.append(
            b"".join(
                text[start:stop]
                for start, stop in zip(bounds[::2], bounds[1::2], strict=True)
            )
        )
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": list(map(len, texts)),
        "spans": all_spans,
        "kept": cleaned,
    }
