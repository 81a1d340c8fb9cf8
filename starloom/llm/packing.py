"""Pack tokenized documents into training sequences with best-two-fit bin packing (Friesen and Langston, 1991).

Each sequence is filled greedily with the longest chunks that fit. Its shortest chunk is then
swapped for two unpacked chunks if that leaves less unused capacity.

Chunks of equal length are interchangeable, so the algorithm runs on the length histogram, which
has at most ``capacity`` entries regardless of corpus size, and repeats each pattern as often as
the counts allow. Spark then numbers the chunks by length and joins them to their slots. The result
is equivalent to packing the whole corpus at once and is independent of partitioning.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from starloom.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from starloom.llm.corpus import Columns, map_slices, select_texts
from starloom.llm.subwords import read_tokenizer, make_subword_encoder
from starloom.operators.numbering import number_rows
from starloom.sources.literals import create_arrow_dataframe
from starloom.sources.storage import ScratchTables, Workspace
from starloom.sources.tables import overwrite_table

SEQUENCE_TOKENS = 2_048

_SLOT_SCHEMA = "length long, first_place long, places long, per_sequence long, first_sequence long, first_offset long"


def pack_documents(
    docs: DataFrame, capacity: int = SEQUENCE_TOKENS, tokenizer: str | None = None
) -> DataFrame:
    """Run :func:`chunk_documents` and :func:`pack_chunks`, returning each chunk with its position and token ids."""
    chunks = overwrite_table(
        chunk_documents(docs, capacity, tokenizer),
        Workspace(docs.sparkSession, "pieces").path,
    )
    return pack_chunks(chunks.drop("ids"), capacity).join(
        chunks.select("doc_id", "piece", "ids"), ["doc_id", "piece"]
    )


def chunk_documents(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer: str | None = None,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). A null or empty text produces one chunk containing only ``eos_id``.
    Rows with a null id are dropped, rows are deduplicated by id, and empty input returns no rows.
    """
    encode = make_subword_encoder(docs.sparkSession, read_tokenizer(tokenizer), eos_id)

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        token_ids, offsets = encode(batch["text"])
        chunk_counts = -(-np.diff(offsets) // capacity)
        doc_idx = lengths_to_segment_ids(chunk_counts)
        chunk_idx = concat_ranges(0, chunk_counts)
        lengths = np.minimum(capacity, np.diff(offsets)[doc_idx] - chunk_idx * capacity)
        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": chunk_idx,
            "start": chunk_idx * capacity,
            "length": lengths,
            "ids": to_binary_array(token_ids, lengths_to_offsets(lengths)),
        }

    return map_slices(
        select_texts(docs),
        chunk_batch,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each chunk a 0-based ``sequence_id`` and an ``offset`` within that sequence.

    Requires ``doc_id``, ``piece`` and ``length``. All columns pass through, except that an existing
    ``sequence_id`` or ``offset`` is replaced. Chunks of equal length are assigned slots in ``doc_id``,
    ``piece`` order. Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    columns = [name for name in chunks.columns if name not in ("sequence_id", "offset")]
    valid_length = when(
        col("length").between(1, capacity), col("length").cast("long")
    ).alias("length")
    with ScratchTables(chunks.sparkSession, "packing") as scratch:
        staged = scratch.keep(
            chunks.select(valid_length, struct(*columns).alias("row"))
        )
        histogram = dict(staged.groupBy("length").count().collect())
        if None in histogram:
            raise ValueError(
                f"{histogram[None]} pieces have no length between 1 and {capacity}"
            )
        numbered = number_rows(staged, ["length", "row.doc_id", "row.piece"], "place")

    counts = np.array([histogram.get(length, 0) for length in range(capacity + 1)])
    # Each pattern repeats until too few chunks of one of its lengths remain, so capacity bounds the slot table's size.
    slots = broadcast(
        create_arrow_dataframe(chunks.sparkSession, _slots(counts), _SLOT_SCHEMA)
    )
    index_in_slot = col("place") - col("first_place")
    return (
        numbered.join(slots, "length")
        .filter(index_in_slot.between(0, col("places") - 1))
        .select(
            "row.*",
            expr("first_sequence + (place - first_place) div per_sequence").alias(
                "sequence_id"
            ),
            (
                col("first_offset")
                + index_in_slot % col("per_sequence") * col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate packed chunks' ``ids`` per sequence. Returns ``sequence_id``, ``ids`` and chunk start ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "ids")))
    sequences = packed_chunks.groupBy("sequence_id").agg(sorted_chunks.alias("parts"))
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    return sequences.select(
        "sequence_id", token_ids.alias("ids"), col("parts.offset").alias("offsets")
    )


def best_two_fit(counts: np.ndarray) -> Iterator[tuple[Counter, int]]:
    """Pack ``counts[n]`` chunks of each length ``n`` into sequences of ``len(counts) - 1`` tokens.

    Yields each packing pattern (chunk counts by length) and the number of sequences that use it.
    """
    remaining = counts.copy()
    while remaining.any():
        pattern = _fill_sequence(remaining.copy())
        n_sequences = min(
            int(remaining[length]) // n_chunks for length, n_chunks in pattern.items()
        )
        for length, n_chunks in pattern.items():
            remaining[length] -= n_chunks * n_sequences
        yield pattern, n_sequences


def _fill_sequence(remaining: np.ndarray) -> Counter:
    selected, free_space = [], len(remaining) - 1
    while len(candidates := np.flatnonzero(remaining[: free_space + 1])):
        selected.append(int(candidates[-1]))
        remaining[selected[-1]] -= 1
        free_space -= selected[-1]
    pair = (
        _find_best_fit_pair(remaining, free_space + selected[-1]) if free_space else []
    )
    return Counter(selected[:-1] + pair if sum(pair) > selected[-1] else selected)


def _find_best_fit_pair(remaining: np.ndarray, free_space: int) -> list[int]:
    """Return the two unpacked lengths with the largest sum within ``free_space``. Ties go to the most balanced pair."""
    lengths = np.repeat(np.arange(free_space), np.minimum(remaining[:free_space], 2))
    shorter_idx = (
        np.minimum(
            np.searchsorted(lengths, free_space - lengths, "right"),
            np.arange(len(lengths)),
        )
        - 1
    )
    totals = np.where(shorter_idx >= 0, lengths + lengths[shorter_idx], 0)
    if not totals.any():
        return []
    longer_idx = np.argmax(totals)
    return [int(lengths[longer_idx]), int(lengths[shorter_idx[longer_idx]])]


def _slots(counts: np.ndarray) -> Iterator[tuple[int, ...]]:
    """Yield a row per pattern and length, mapping chunk row numbers (1-based, in length order) to their positions."""
    next_row_number = (lengths_to_offsets(counts) + 1).tolist()
    next_sequence_id = 0
    for pattern, n_sequences in best_two_fit(counts):
        offset = 0
        for length, n_chunks in pattern.items():
            yield length, next_row_number[
                length
            ], n_chunks * n_sequences, n_chunks, next_sequence_id, offset
            next_row_number[length] += n_chunks * n_sequences
            offset += n_chunks * length
        next_sequence_id += n_sequences
