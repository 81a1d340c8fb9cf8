"""Encode text as subword token ids using a ``tokenizers`` file.

Tokenizing every occurrence of a word is by far the most expensive step in jobs that need token
ids. A tokenizer that drops whitespace gives a word the same ids regardless of context, so each
Python worker caches ids per word. Any other tokenizer is run on whole texts.
"""

import functools
import json
import os
import re
from collections.abc import Callable
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from starloom.llm.arrays import lengths_to_offsets, concat_ranges
from starloom.llm.words import python_values, split_words

DEFAULT_TOKENIZER = "word_bpe_49k.json"
ID_TYPE = np.dtype("<u4")
# Limits worker memory. Once the cache is full, uncached words are tokenized again in each batch.
WORD_CACHE_SIZE = 650_000

# Pre-tokenizer pattern that splits text into contractions, letters, digits and symbols, and drops the rest.
_WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_LETTERS = "".join(letter for letter in map(chr, range(256)) if letter.isalpha())
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([!-&(-/:;?]*)")

EncodeFn = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition, defaulting to the word BPE in ``$TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


def make_subword_encoder(spark: SparkSession, definition: str, end_id: int) -> EncodeFn:
    """Build an executor-side function that maps texts to token ids and offsets, appending ``end_id`` to each text."""
    # A worker caches a broadcast value across tasks and releases it when unrelated work arrives.
    broadcast_state = spark.sparkContext.broadcast({"definition": definition})

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = _Encoder(state["definition"])
        ids, offsets = state["encoder"].encode(texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    return encode


class _Encoder:
    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _tokenizes_words_independently(json.loads(definition))
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._by_word:
            ids, lengths = _unpack_ids(
                [self._run(text) for text in python_values(texts)]
            )
            return ids, lengths_to_offsets(lengths)
        words = split_words(texts)
        get_cached = self._known.get
        encode_word = self._learn
        ids, lengths = _unpack_ids(
            [
                get_cached(word) or encode_word(word)
                for word in python_values(words.vocabulary)
            ]
        )
        starts = lengths_to_offsets(lengths)[words.codes]
        lengths = lengths[words.codes]
        return (
            ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[words.offsets],
        )

    def _run(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)

    def _learn(self, word: str) -> bytes:
        """Encode and cache a word. "Word," reuses the ids of "word", which is passed directly to the tokenizer's model."""
        match = _PLAIN_WORD.fullmatch(word)
        if not match:
            ids = self._run(word)
        elif match[2] or word != word.lower():
            parts = filter(None, (match[1].lower(), match[2]))
            ids = b"".join(
                [self._known.get(part) or self._learn(part) for part in parts]
            )
        else:
            tokens = self._tokenizer.model.tokenize(
                word if word.isascii() else word.translate(self._spellings)
            )
            ids = pack(f"<{len(tokens)}I", *[token.id for token in tokens])
        if len(self._known) < WORD_CACHE_SIZE and len(word) < 32:
            self._known[word] = ids
        return ids

    @functools.cached_property
    def _spellings(self) -> dict[int, str]:
        """Translation table from each letter to its pre-tokenized, byte-level form."""
        return {
            ord(letter): self._tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0]
            for letter in _LETTERS
        }


def _tokenizes_words_independently(definition: dict) -> bool:
    steps = (definition["pre_tokenizer"] or {}).get("pretokenizers", [])
    return (
        definition["normalizer"]
        == {"type": "Sequence", "normalizers": _LOWERCASE_NORMALIZERS}
        and [step["type"] for step in steps] == ["Split", "ByteLevel"]
        and steps[0]
        == {
            "type": "Split",
            "pattern": {"Regex": _WORD_SPLIT},
            "behavior": "Removed",
            "invert": True,
        }
        and not steps[1]["add_prefix_space"]
        and all(
            re.fullmatch(r"<\S+>", token["content"])
            for token in definition["added_tokens"]
        )
    )


def _unpack_ids(packed: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // ID_TYPE.itemsize
    return np.frombuffer(b"".join(packed), ID_TYPE), lengths
