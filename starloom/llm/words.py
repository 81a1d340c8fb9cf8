"""Batch tokenization with dictionary encoding, so each word is processed once per batch rather than per occurrence."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from starloom.llm.arrays import (
    HASH_BASE,
    to_binary_array,
    get_string_buffers,
    lengths_to_offsets,
    concat_ranges,
)

_ASCII_PUNCTUATION_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
# Typographic quotes, dashes and similar characters to trim from both ends of a word.
_UNICODE_PUNCTUATION = "«»‹›“”„‘’‚¡¿…–—·•。、，！？"


class Words(NamedTuple):
    """Dictionary-encoded texts. Text ``i`` consists of the words ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    vocabulary = encoded.dictionary
    codes = encoded.indices.to_numpy()
    offsets = word_lists.offsets.to_numpy()
    # Arrow emits an empty token for leading or trailing whitespace.
    empty_code = pc.index(vocabulary, "").as_py()
    if empty_code >= 0:
        empty_positions = np.flatnonzero(codes == empty_code)
        codes = np.delete(codes, empty_positions)
        offsets = offsets - np.searchsorted(empty_positions, offsets)
        vocabulary = pa.concat_arrays(
            [vocabulary[:empty_code], vocabulary[empty_code + 1 :]]
        )
        codes = codes - (codes > empty_code)
    return Words(vocabulary, codes.astype(np.int64), offsets.astype(np.int64))


def split_words_without_punctuation(texts: pa.Array) -> Words:
    """Split texts into words and strip punctuation. The vocabulary may contain duplicates."""
    data, offsets = get_string_buffers(texts)
    cleaned_data = np.frombuffer(
        data.tobytes().translate(_ASCII_PUNCTUATION_TO_SPACES), np.uint8
    )
    words = split_words(to_binary_array(cleaned_data, offsets).view(pa.string()))
    return words._replace(
        vocabulary=pc.utf8_trim(words.vocabulary, _UNICODE_PUNCTUATION)
    )


def python_values(strings: pa.Array) -> list:
    """Convert an Arrow array to a Python list, several times faster than ``to_pylist``."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each word."""
    return np.fromiter(
        map(xxh3_64_intdigest, python_values(words.cast(pa.binary()))),
        np.uint64,
        len(words),
    )


def hash_words_from_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit word hashes and per-text offsets without allocating a string for each word.

    Word boundaries match :func:`split_words`. A word's hash is the sum of the hashes of its 8-byte chunks.
    """
    data, offsets = get_string_buffers(pc.binary_join_element_wise(texts, " " * 8, ""))
    boundaries = np.flatnonzero(
        np.diff((data == ord(" ")) | (data - ord("\t") < 5), prepend=True)
    )
    starts, stops = boundaries[::2], boundaries[1::2]
    chunks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = _hash_word_chunks(chunks[starts], stops - starts)
    long_word_indices = np.flatnonzero(stops - starts > 8)
    extra_chunk_counts = (stops[long_word_indices] - starts[long_word_indices] - 1) >> 3
    chunk_starts = np.repeat(
        starts[long_word_indices], extra_chunk_counts
    ) + 8 * concat_ranges(1, extra_chunk_counts)
    extra_hashes = _hash_word_chunks(
        chunks[chunk_starts],
        np.repeat(stops[long_word_indices], extra_chunk_counts) - chunk_starts,
    )
    hashes[long_word_indices] += np.add.reduceat(
        extra_hashes, lengths_to_offsets(extra_chunk_counts)[:-1]
    )
    return hashes, np.searchsorted(starts, offsets)


def _hash_word_chunks(chunks: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
    """Hash each chunk and the remaining word length with the SplitMix64 finalizer, ignoring bytes past the word."""
    remaining_bytes = remaining_bytes.view(np.uint64)
    mixed = (
        chunks << 64 - 8 * np.minimum(remaining_bytes, 8)
    ) + remaining_bytes * HASH_BASE
    mixed = (mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ mixed >> 27) * 0x94D049BB133111EB
    return mixed ^ mixed >> 31
