"""Detect benchmark contamination in documents, including copies with different numbers, names or units.

Texts are normalized into *templates*: words are lowercased, punctuation is removed, and numbers, units and
names are replaced with typed placeholders (slots). Sliding windows over both sides' templates are joined by hash.
Matches on the same diagonal, i.e. with the same offset between item and document, form an alignment. An
alignment is accepted if its slots are consistent: each slot value in the item maps to one value in the document.

Document windows are prefiltered with a Bloom filter of the benchmark windows before the join.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    arrays_zip,
    bit_or,
    bool_or,
    col,
    collect_list,
    collect_set,
    exists,
    expr,
    flatten,
    least,
    lit,
    max_by,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    try_divide,
    xxhash64,
)

from starloom.llm.arrays import run_start_mask, lengths_to_offsets, rolling_hashes
from starloom.llm.corpus import (
    Columns,
    deduplicate_documents,
    map_slices,
    select_texts,
    sanitized_text,
)
from starloom.llm.words import split_words_without_punctuation, hash_words
from starloom.operators.broadcasts import adaptive_broadcast_join
from starloom.sources.storage import ScratchTables, materialize

# English number words, and common units of measure and currency.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    dozen""".split()
UNITS = """mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch inches foot feet
    ft yard mile mg g kg gram kilogram ton tonne ounce oz pound lb ml l liter litre gallon cup second minute min hour h
    day week month year mph kph degree celsius fahrenheit percent cent dollar euro yen rupee usd eur gbp""".split()

_LITERAL, _NUMBER, _UNIT, _NAME = range(4)
# Token types masked in each variant. The first two do not rely on capitalization, which copies often lose.
_MASKING_VARIANTS = ((), (_NUMBER, _UNIT), (_NUMBER, _UNIT, _NAME))
# Maximum Bloom filter size in 64-bit words. A very large benchmark only raises the false positive rate.
_MAX_FILTER_WORDS = 2**22

_WINDOW_SCHEMA = "doc_id long, reading int, length long, start long, width int, template long, slots array<long>"


class _Template(NamedTuple):
    """Tokens for a batch of texts, with the hash of the original value for each placeholder."""

    tokens: np.ndarray
    is_slot: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_words: int = 13,
    min_coverage: float = 0.75,
    min_consistency: float = 0.8,
    min_item_words: int = 5,
) -> DataFrame:
    """Return one row per matching pair of document and benchmark item (``item_id``, ``text``).

    A pair matches if consistent alignments cover at least ``min_words`` words, or a ``min_coverage`` fraction,
    of the item's template. An alignment is consistent if at least a ``min_consistency`` fraction of its distinct
    slot value pairs can be mapped one-to-one. The output columns are ``doc_id``, ``item_id``, ``coverage`` and
    ``reparameterised``, which is true if the best match has a different value in any slot.

    All windows are considered, regardless of placeholder count. Because placeholders alone would match any
    list of measurements, a match must include a literal word from the item or cover its entire template.

    Items shorter than the window must match in full. Null texts, empty texts and items with fewer than
    ``min_item_words`` words never match. Duplicate items count once, and a null ``item_id`` is reported as
    null. Documents with a null id are ignored, duplicate ids count once, and either input may be empty.
    """
    items = benchmark.select("item_id", sanitized_text().alias("text")).withColumn(
        "item", xxhash64("text")
    )
    with ScratchTables(docs.sparkSession, "decontamination") as scratch:
        item_texts = items.select(col("item").alias("doc_id"), "text").distinct()
        item_windows = scratch.keep(
            _extract_windows(
                item_texts, list(range(min(min_item_words, window), window + 1))
            )
            .filter(col("width") == least("length", lit(window)))
            .toDF(
                "item",
                "reading",
                "item_length",
                "item_start",
                "width",
                "template",
                "item_slots",
            )
        )
        width_counts = dict(item_windows.groupBy("width").count().collect())
        bloom_filter = _build_bloom_filter(item_windows, sum(width_counts.values()))
        doc_windows = scratch.keep(
            _extract_windows(
                select_texts(docs), list(width_counts) or [window], bloom_filter
            )
        )
        joined = adaptive_broadcast_join(
            doc_windows,
            item_windows,
            ["template", "reading", "width"],
            "inner",
            ["doc_id", "start"],
        )

        covered_words = size(array_distinct(flatten(collect_set("covered"))))
        matches = (
            _compute_alignments(joined)
            .filter(col("consistency") >= min_consistency)
            .groupBy("doc_id", "item", "reading", "item_length")
            .agg(
                covered_words.alias("words"),
                bool_or("changed").alias("changed"),
                bool_or("literal").alias("literal"),
            )
            .withColumn("coverage", col("words") / col("item_length"))
            .filter((col("words") >= min_words) | (col("coverage") >= min_coverage))
            .filter(col("literal") | (col("coverage") == 1))
        )
        item_matches = adaptive_broadcast_join(
            scratch.keep(matches),
            items.select("item", "item_id"),
            ["item"],
            "inner",
            ["doc_id"],
        )
        changed = max_by("changed", struct("coverage", ~col("changed"))).alias(
            "reparameterised"
        )
        return materialize(
            item_matches.groupBy("doc_id", "item_id").agg(
                F.max("coverage").alias("coverage"), changed
            )
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 8, min_words: int = 13
) -> DataFrame:
    """Drop documents flagged by :func:`find_benchmark_matches`, preserving all columns."""
    contaminated = (
        find_benchmark_matches(docs, benchmark, window, min_words)
        .select("doc_id")
        .distinct()
    )
    return adaptive_broadcast_join(
        deduplicate_documents(docs), contaminated, ["doc_id"], "left_anti", ["doc_id"]
    )


def _compute_alignments(window_matches: DataFrame) -> DataFrame:
    """Aggregate window matches by diagonal. Each group's size is bounded by the item's word count."""

    def count_distinct(field: str) -> Column:
        return size(array_distinct(col("pairs")[field]))

    item_positions = sequence("item_start", col("item_start") + col("width") - 1)
    return (
        window_matches.groupBy(
            "doc_id", "item", "reading", "item_length", col("start") - col("item_start")
        )
        .agg(
            array_sort(array_distinct(flatten(collect_list(item_positions)))).alias(
                "covered"
            ),
            array_distinct(
                flatten(collect_list(arrays_zip("item_slots", "slots")))
            ).alias("pairs"),
            bool_or(size("slots") < col("width")).alias("literal"),
        )
        .withColumn(
            "changed", exists("pairs", lambda pair: pair["item_slots"] != pair["slots"])
        )
        .withColumn(
            "consistency",
            try_divide(
                least(count_distinct("item_slots"), count_distinct("slots")),
                size("pairs"),
            ),
        )
        .fillna({"consistency": 1.0})
    )


def _build_templates(texts: pa.Array) -> Iterator[_Template]:
    """Yield one template per masking variant. Adjacent slots of the same type ("1,250.50", "Mary Ann") are merged."""
    words = split_words_without_punctuation(texts)
    trimmed = pc.utf8_trim(words.vocabulary, "€£¥₹°")
    lowered = pc.utf8_lower(trimmed)
    initials = pc.utf8_slice_codeunits(trimmed, 0, 1)
    type_masks = {
        _NUMBER: pc.or_(
            pc.utf8_is_numeric(initials), pc.is_in(lowered, pa.array(NUMBER_WORDS))
        ),
        _UNIT: pc.is_in(lowered, pa.array([*UNITS, *(f"{unit}s" for unit in UNITS)])),
        _NAME: pc.utf8_is_title(trimmed),
    }
    types = np.select(
        [mask.to_numpy(zero_copy_only=False) for mask in type_masks.values()],
        list(type_masks),
        _LITERAL,
    )
    types = types.astype(np.uint8).take(words.codes)
    hashes = hash_words(lowered).take(words.codes)
    for masked_types in _MASKING_VARIANTS:
        placeholders = types * np.isin(types, masked_types, kind="sort")
        is_start = np.append(
            run_start_mask(placeholders) | (placeholders == _LITERAL), True
        )
        is_start[words.offsets] = True
        starts = np.flatnonzero(is_start[:-1])
        values = np.add.reduceat(hashes, starts)
        placeholders = placeholders[starts]
        is_slot = placeholders != _LITERAL
        offsets = np.searchsorted(starts, words.offsets)
        yield _Template(
            np.where(is_slot, placeholders, values), is_slot, values, offsets
        )


def _extract_windows(
    texts: DataFrame,
    widths: list[int],
    prefilter: Callable[[np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Extract windows and their slot values for each masking variant, optionally applying ``prefilter`` to the hashes."""

    def process_batch(batch: pa.RecordBatch) -> Columns:
        window_batches = [
            build_window_batch(batch["doc_id"], variant, template, width)
            for variant, template in enumerate(_build_templates(batch["text"]))
            for width in widths
        ]
        combined = pa.concat_batches(window_batches)
        return dict(zip(combined.column_names, combined.columns, strict=True))

    def build_window_batch(
        doc_ids: pa.Array, variant: int, template: _Template, width: int
    ) -> pa.RecordBatch:
        hashes = rolling_hashes(template.tokens, width)
        starts = prefilter(hashes) if prefilter else np.arange(len(hashes))
        doc_indices = np.searchsorted(template.offsets, starts, "right") - 1
        in_bounds = starts + width <= template.offsets[doc_indices + 1]
        starts = starts[in_bounds]
        doc_indices = doc_indices[in_bounds]
        positions = starts[:, None] + np.arange(width)
        is_slot = template.is_slot[positions]
        slot_values = template.values[positions[is_slot]].view(np.int64)
        return pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_indices),
                "reading": np.full(len(starts), variant, np.int32),
                "length": np.diff(template.offsets)[doc_indices],
                "start": starts - template.offsets[doc_indices],
                "width": np.full(len(starts), width, np.int32),
                "template": hashes[starts].view(np.int64),
                "slots": pa.ListArray.from_arrays(
                    lengths_to_offsets(is_slot.sum(1)), slot_values
                ),
            }
        )

    return map_slices(texts, process_batch, _WINDOW_SCHEMA)


def _build_bloom_filter(
    windows: DataFrame, num_windows: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function giving the indices of hashes that may be in ``windows``. Each hash sets three bits in one word."""
    index_bits = min(4 * num_windows + 1, _MAX_FILTER_WORDS - 1).bit_length()
    shifts = (20, 26, 32)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(template, {shift}) & 63))" for shift in shifts
    )
    nonzero_words = (
        windows.groupBy(shiftrightunsigned("template", 64 - index_bits))
        .agg(bit_or(expr(mask_sql)))
        .toArrow()
    )
    bitset = np.zeros(2**index_bits, np.uint64)
    bitset[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy().view(np.uint64)
    broadcast_bitset = windows.sparkSession.sparkContext.broadcast(bitset)

    def probe(hashes: np.ndarray) -> np.ndarray:
        candidates = np.arange(len(hashes))
        words = broadcast_bitset.value.take(
            (hashes >> np.uint64(64 - index_bits)).view(np.int64)
        )
        for shift in shifts:
            hits = np.flatnonzero(
                words >> (hashes >> np.uint64(shift) & np.uint64(63)) & np.uint64(1)
                != 0
            )
            candidates = candidates[hits]
            words = words[hits]
            hashes = hashes[hits]
        return candidates

    return probe
