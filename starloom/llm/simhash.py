"""Near-duplicate detection by SimHash fingerprints and multi-index hashing.

Each fingerprint is split into segments. Two fingerprints within a given Hamming distance must be within
a smaller radius in some segment (Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing",
2012). The search therefore enumerates a small Hamming ball around each segment, looks up the candidates
indexed under those values, and verifies the distance over all 64 bits.

Each segment's index is partitioned into cells by its leading bits. Spark enumerates the part of a ball that
reaches other cells, and each cell's task enumerates the rest. Identical fingerprints are indexed once,
skewed cells are split into blocks, and each block emits a spanning forest instead of all matching pairs.
"""

from collections.abc import Iterator
from itertools import combinations, islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from starloom.llm.arrays import bounded_slices, concat_ranges
from starloom.llm.corpus import Columns, deduplicate_documents, map_slices, select_texts
from starloom.llm.words import python_values
from starloom.operators.broadcasts import adaptive_broadcast_join
from starloom.operators.components import connected_components
from starloom.operators.skew import salted_join
from starloom.sources.storage import ScratchTables, materialize

FINGERPRINT_BITS = 64
SEED = 42
# Limits how many shingles, Hamming ball values or candidate matches are held in memory at once.
_CHUNK_SIZE = 2**18


class _Segment(NamedTuple):
    """A bit range from ``shift`` upwards: ``inner_bits`` searched within a cell, then ``cell_bits`` for the cell id."""

    shift: int
    inner_bits: int
    cell_bits: int
    radius: int


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a signed long) and ``component_id`` for each document.

    Fingerprints are connected if at most ``max_distance`` bits differ, and ``component_id`` is the smallest id
    in the connected component. Null, empty and blank texts have fingerprint 0 and are matched like any other.
    Null ids are dropped, duplicate ids count once, and empty input returns no rows.
    """
    with ScratchTables(docs.sparkSession, "simhash") as scratch:
        fingerprints = scratch.keep(compute_fingerprints(docs, shingle_words))
        nodes = scratch.keep(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
        )
        components = connected_components(build_hamming_edges(nodes, max_distance))
        labels = nodes.join(components, "node", "left").select(
            "fingerprint", coalesce("component", "node").alias("component_id")
        )
        labelled = salted_join(
            fingerprints, labels, ["fingerprint"], "inner", ["doc_id"]
        )
        return materialize(labelled.select("doc_id", "fingerprint", "component_id"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the lowest-id document of each group from :func:`find_near_duplicate_groups`, with all its columns."""
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    duplicate_ids = groups.filter(col("doc_id") != col("component_id")).select("doc_id")
    return adaptive_broadcast_join(
        deduplicate_documents(docs), duplicate_ids, ["doc_id"], "left_anti", ["doc_id"]
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Compute each document's SimHash: the bits set in over half of the XXH64 hashes of its word shingles.

    Only ASCII letters are lowercased. A text shorter than ``shingle_words`` is treated as one shingle.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        texts = python_values(batch["text"].cast(pa.binary()))
        return {
            "doc_id": batch["doc_id"],
            "fingerprint": [_compute_simhash(text, shingle_words) for text in texts],
        }

    return map_slices(
        select_texts(docs), fingerprint_batch, "doc_id long, fingerprint long"
    )


def build_hamming_edges(
    nodes: DataFrame,
    max_distance: int,
    num_segments: int = 2,
    block_rows: int = 2**14,
    wave_rows: int = 2**18,
) -> DataFrame:
    """Return edges (``source``, ``target``) with the same connected components as all pairs within ``max_distance``.

    ``nodes`` is a materialized table of distinct ``fingerprint`` values, each with a unique ``node``. A higher
    ``num_segments`` shrinks the Hamming balls but yields more false positives. A task holds about ``block_rows``
    indexed fingerprints and ``wave_rows`` probes at once.
    """
    layout = _plan_segments(
        num_segments,
        max_distance,
        cell_bits=(2 * nodes.count() // block_rows).bit_length(),
    )
    cell_keys = ["segment", "cell"]
    lookups = nodes.select(
        "node",
        "fingerprint",
        inline(concat(*map(_probe_buckets, range(len(layout)), layout))),
    )
    skewed_cells = (
        lookups.groupBy(*cell_keys)
        .agg(
            ceil(count_if("home") / block_rows).alias("tables"),
            ceil(F.count("*") / wave_rows).alias("waves"),
        )
        .filter(greatest("tables", "waves") > 1)
    )
    lookups = adaptive_broadcast_join(
        lookups, skewed_cells, cell_keys, "left", ["node"]
    ).withColumns({name: greatest(name, lit(1)) for name in ("tables", "waves")})

    # Salt each cell into a grid of blocks: replicate an indexed fingerprint along one row and a probe along one column.
    def hash_salt(count_col: str) -> Column:
        return pmod(xxhash64("fingerprint"), col(count_col))

    def explode_salts(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    def build_block_edges(block: pa.Table) -> pa.Table:
        return _spanning_forest(
            block, layout[block["segment"][0].as_py()], max_distance
        )

    common_cols = [*cell_keys, "node", "fingerprint"]
    indexed = lookups.filter("home").select(
        *common_cols, lit(True), hash_salt("tables"), explode_salts("waves")
    )
    probes = lookups.select(
        *common_cols, lit(False), explode_salts("tables"), hash_salt("waves")
    )
    blocks = (
        indexed.union(probes)
        .toDF(*common_cols, "filed", "table", "wave")
        .groupBy(*cell_keys, "table", "wave")
    )
    return blocks.applyInArrow(build_block_edges, "source long, target long")


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    total = 0
    while len(chunk := np.fromiter(islice(hashes, _CHUNK_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8), bitorder="little")
            .reshape(-1, FINGERPRINT_BITS)
            .sum(0, np.int32)
        )
        total += len(chunk)
    return int.from_bytes(
        np.packbits(2 * bit_counts > total, bitorder="little"), "little", signed=True
    )


def _plan_segments(count: int, max_distance: int, cell_bits: int) -> list[_Segment]:
    """Choose segments and radii so that exceeding every radius takes ``max_distance + 1`` differing bits."""
    layout = []
    for index in range(count):
        start = FINGERPRINT_BITS * index // count
        stop = FINGERPRINT_BITS * (index + 1) // count
        leading_bits = min(cell_bits, stop - start - 1)
        layout.append(
            _Segment(
                start,
                stop - start - leading_bits,
                leading_bits,
                (max_distance - index) // count,
            )
        )
    return [segment for segment in layout if segment.radius >= 0]


def _hamming_ball_masks(bits: int, radius: int) -> list[int]:
    """Return all masks of width ``bits`` with at most ``radius`` bits set."""
    return [
        sum(1 << bit for bit in set_bits)
        for size in range(radius + 1)
        for set_bits in combinations(range(bits), size)
    ]


def _probe_buckets(index: int, segment: _Segment) -> Column:
    """Return the cells to probe for a fingerprint. Matching is symmetric, so cells after its own are skipped."""
    home = shiftrightunsigned(
        "fingerprint", segment.shift + segment.inner_bits
    ).bitwiseAND(2**segment.cell_bits - 1)
    masks = lit(
        np.array(_hamming_ball_masks(segment.cell_bits, segment.radius), np.int64)
    )
    cells = F.filter(
        transform(masks, lambda mask: home.bitwiseXOR(mask)), lambda cell: cell <= home
    )
    return transform(
        cells,
        lambda cell: struct(
            lit(index).alias("segment"),
            cell.alias("cell"),
            (cell == home).alias("home"),
        ),
    )


def _spanning_forest(block: pa.Table, segment: _Segment, max_distance: int) -> pa.Table:
    fingerprints = block["fingerprint"].to_numpy().view(np.uint64)
    nodes, node_indices = np.unique(block["node"].to_numpy(), return_inverse=True)
    roots = np.arange(len(nodes))
    for probe, match in _table_matches(
        fingerprints, block["filed"].to_numpy(), block["cell"][0].as_py(), segment
    ):
        within_distance = (
            np.bitwise_count(fingerprints[probe] ^ fingerprints[match]) <= max_distance
        )
        roots = _merge_components(
            roots,
            node_indices[probe[within_distance]],
            node_indices[match[within_distance]],
        )
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.table({"source": nodes[non_roots], "target": nodes[roots[non_roots]]})


def _table_matches(
    fingerprints: np.ndarray, is_indexed: np.ndarray, cell: int, segment: _Segment
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of probes and of the indexed fingerprints in their Hamming balls, in bounded chunks."""
    values = fingerprints >> np.uint64(segment.shift)
    keys = values & np.uint64(2**segment.inner_bits - 1)
    home_cells = (values >> np.uint64(segment.inner_bits)) & np.uint64(
        2**segment.cell_bits - 1
    )
    cell_distances = np.bitwise_count(home_cells ^ np.uint64(cell))
    order = np.argsort(keys)
    indexed_rows = order[is_indexed[order]]
    probes = order[~is_indexed[order]]
    if not len(indexed_rows):
        return
    unique_keys, starts, sizes = np.unique(
        keys[indexed_rows], return_index=True, return_counts=True
    )
    for distance in range(segment.radius + 1):
        masks = np.array(
            _hamming_ball_masks(segment.inner_bits, segment.radius - distance),
            np.uint64,
        )
        active_probes = probes[cell_distances[probes] == distance]
        for chunk in np.array_split(
            active_probes, 1 + len(active_probes) * len(masks) // _CHUNK_SIZE
        ):
            probe_keys = (masks[:, None] ^ keys[chunk]).ravel()
            key_indices = np.minimum(
                np.searchsorted(unique_keys, probe_keys), len(unique_keys) - 1
            )
            hits = np.flatnonzero(unique_keys[key_indices] == probe_keys)
            for part in bounded_slices(sizes[key_indices[hits]], _CHUNK_SIZE):
                matched = key_indices[hits[part]]
                yield np.repeat(
                    chunk[hits[part] % len(chunk)], sizes[matched]
                ), indexed_rows[concat_ranges(starts[matched], sizes[matched])]


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the given node pairs and return each node's root, the smallest node in its component."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
