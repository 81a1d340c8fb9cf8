"""Word vectors made of a word's own embedding and the summed embeddings of its character n-grams.

Words and n-grams are looked up in hash tables that also store their keys, so an unknown entry is never
mistaken for a known one. The tables are stored with the model weights, under ``word_*`` and ``gram_*``.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.arrays import (
    get_string_buffers,
    run_start_mask,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    rolling_hashes,
)
from starloom.llm.corpus import text_slices
from starloom.llm.learning import Weights, scatter_add_rows
from starloom.llm.words import Words, hash_words

NGRAM_SIZES = (3, 5, 7)
EMBEDDING_SIZE = 8
# The word embedding, the summed n-gram embedding and a constant bias feature.
VECTOR_SIZE = 2 * EMBEDDING_SIZE + 1
# A word or n-gram must occur in at least this many training texts to get an embedding.
MIN_DOC_FREQUENCY = 3

_SLOT_BITS = 21
_BATCH_BYTES = 2**16


class Spelling(NamedTuple):
    """Row indices into the word and n-gram embedding tables for each word of a vocabulary."""

    word_rows: np.ndarray
    gram_rows: np.ndarray
    gram_offsets: np.ndarray

    def of(self, word_ids: np.ndarray) -> "Spelling":
        """Select the entries at the given vocabulary indices."""
        lengths = self.gram_offsets[word_ids + 1] - self.gram_offsets[word_ids]
        grams = self.gram_rows[concat_ranges(self.gram_offsets[word_ids], lengths)]
        return Spelling(self.word_rows[word_ids], grams, lengths_to_offsets(lengths))


def init_embeddings(
    words: Words, labels: np.ndarray, rng: np.random.Generator
) -> Weights:
    """Initialize the hash tables and embeddings from training texts labelled 0 or 1.

    The first component of each embedding is initialized to how strongly its word or n-gram predicts
    label 1. This lets a network find the few discriminative words in a few hundred steps.
    """
    keys = dict.fromkeys(("word", "gram"), np.empty(0, np.uint64))
    for part in text_slices(words.vocabulary, _BATCH_BYTES):
        keys = {
            kind: _sorted_union(keys[kind], hashes)
            for kind, hashes in zip(keys, _keys(words.vocabulary[part]))
        }
    spelling = encode_vocabulary(
        _table("word", keys["word"]) | _table("gram", keys["gram"]), words.vocabulary
    )
    doc_counts = {
        kind: np.zeros((2, len(hashes) + 1), np.float32)
        for kind, hashes in keys.items()
    }
    for label, codes in zip(
        labels, np.split(words.codes, words.offsets[1:-1]), strict=True
    ):
        doc_features = spelling.of(codes)
        doc_counts["word"][label][doc_features.word_rows] += 1
        doc_counts["gram"][label][doc_features.gram_rows] += 1

    tables = {}
    for kind, scale in (("word", 4), ("gram", 1)):
        negative, positive = doc_counts[kind][:, 1:]
        scores = _wilson_evidence(negative, positive)
        frequent = np.flatnonzero(negative + positive >= MIN_DOC_FREQUENCY)
        frequent = frequent[
            np.lexsort(((negative + positive)[frequent], scores[frequent]))
        ]
        vectors = rng.normal(0, 0.01, (len(frequent) + 1, EMBEDDING_SIZE)).astype(
            np.float32
        )
        vectors[1:, 0] = scale * scores[frequent]
        tables |= {**_table(kind, keys[kind][frequent]), f"{kind}_vectors": vectors}
    return tables


def encode_vocabulary(tables: Weights, vocabulary: pa.Array) -> Spelling:
    """Map words and their n-grams to embedding rows. Unknown words map to row 0; unknown n-grams are dropped."""
    word_rows, gram_rows, gram_counts = [], [], []
    for part in text_slices(vocabulary, _BATCH_BYTES):
        word_keys, gram_keys, word_ids = _keys(vocabulary[part])
        rows = _lookup_rows(tables, "gram", gram_keys)
        word_rows.append(_lookup_rows(tables, "word", word_keys))
        gram_rows.append(rows[rows > 0])
        gram_counts.append(np.bincount(word_ids[rows > 0], minlength=len(word_keys)))
    return Spelling(
        np.concatenate(word_rows),
        np.concatenate(gram_rows),
        lengths_to_offsets(np.concatenate(gram_counts)),
    )


def word_vectors(tables: Weights, spelling: Spelling) -> np.ndarray:
    """Return one vector per word, followed by a zero vector for padding."""
    vectors = np.zeros((len(spelling.word_rows) + 1, VECTOR_SIZE), np.float32)
    words_with_grams = np.flatnonzero(np.diff(spelling.gram_offsets))
    grams = tables["gram_vectors"].take(spelling.gram_rows, 0)
    vectors[:-1, :EMBEDDING_SIZE] = tables["word_vectors"].take(spelling.word_rows, 0)
    vectors[words_with_grams, EMBEDDING_SIZE:-1] = np.add.reduceat(
        grams, spelling.gram_offsets[words_with_grams]
    )
    vectors[:-1, -1] = 1
    return vectors


def update_embeddings(tables: Weights, spelling: Spelling, deltas: np.ndarray) -> None:
    """Add each word vector's delta to its word and n-gram embeddings, in place."""
    word_updates = spelling.word_rows, deltas[:, :EMBEDDING_SIZE]
    gram_updates = spelling.gram_rows, np.repeat(
        deltas[:, EMBEDDING_SIZE:-1], np.diff(spelling.gram_offsets), 0
    )
    for kind, (rows, row_deltas) in (("word", word_updates), ("gram", gram_updates)):
        unique_rows, inverse = np.unique(rows, return_inverse=True)
        tables[f"{kind}_vectors"][unique_rows] += scatter_add_rows(
            inverse, row_deltas, len(unique_rows)
        )


def _keys(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashes of the lowercased words, their n-gram hashes in word order, and each n-gram's word index."""
    lowered = pc.utf8_lower(vocabulary)
    data, offsets = get_string_buffers(
        pc.binary_join_element_wise(" ", lowered, " ", "")
    )
    word_ids = lengths_to_segment_ids(np.diff(offsets))
    padded = np.append(data, np.zeros(max(NGRAM_SIZES), np.uint8))
    grams = np.stack(
        [rolling_hashes(padded, size)[: len(data)] for size in NGRAM_SIZES], 1
    )
    in_bounds = np.flatnonzero(
        (offsets[word_ids + 1] - np.arange(len(data)))[:, None] >= NGRAM_SIZES
    )
    return (
        hash_words(lowered),
        grams.ravel()[in_bounds],
        word_ids[in_bounds // len(NGRAM_SIZES)],
    )


def _hash_slot(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - _SLOT_BITS)).view(np.int64)


def _table(kind: str, keys: np.ndarray) -> Weights:
    """Build a hash table from keys to 1-based row indices. On a slot collision, the last key is kept."""
    slots = np.zeros(2**_SLOT_BITS, np.int32)
    slots[_hash_slot(keys)] = np.arange(1, len(keys) + 1)
    return {f"{kind}_slots": slots, f"{kind}_keys": np.append(np.uint64(0), keys)}


def _lookup_rows(tables: Weights, kind: str, keys: np.ndarray) -> np.ndarray:
    rows = tables[f"{kind}_slots"].take(_hash_slot(keys))
    return rows * (tables[f"{kind}_keys"].take(rows) == keys)


def _sorted_union(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    merged = np.sort(np.append(left, right))
    return merged[run_start_mask(merged)]


def _wilson_evidence(
    negative: np.ndarray, positive: np.ndarray, z: float = 3.0
) -> np.ndarray:
    """Score, from 0 to 1, how far the Wilson lower bound on each feature's positive rate exceeds the base rate."""
    total = np.maximum(negative + positive, 1)
    base_rate = positive.sum() / (negative.sum() + positive.sum() + 1)
    lower_bound = (
        positive + z * z / 2 - z * np.sqrt(positive * negative / total + z * z / 4)
    ) / (total + z * z)
    return np.maximum(lower_bound - base_rate, 0) / (1 - base_rate)
