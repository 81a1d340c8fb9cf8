"""Tests for substring deduplication and its underlying suffix sort against brute-force references."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.arrays import lengths_to_offsets
from starloom.llm.prefix_free import parse_texts, sort_suffixes
from starloom.llm.queries import repeated_string_removal
from starloom.llm.substrings import remove_repeated_strings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    load_sample_texts,
)


def brute_force_deduplicate_substrings(
    texts: dict, width: int
) -> dict[int, tuple[list, bytes]]:
    texts = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    window_counts = Counter(
        text[i : i + width]
        for text in texts.values()
        for i in range(len(text) - width + 1)
    )
    expected = {}
    for doc_id, text in texts.items():
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - width + 1):
            if window_counts[text[i : i + width]] > 1:
                duplicate_mask[i : i + width] = b"\1" * width
        kept_bytes = bytes(
            byte
            for byte, is_duplicate in zip(text, duplicate_mask, strict=True)
            if not is_duplicate
        )
        expected[doc_id] = [
            match.span() for match in re.finditer(b"\1+", duplicate_mask)
        ], kept_bytes
    return expected


def outcome(result_df) -> dict[int, tuple[list, bytes]]:
    return {
        doc_id: (list(map(tuple, row.spans)), bytes(row.kept))
        for doc_id, row in collect_by_doc_id(result_df).items()
    }


def concatenate_with_offsets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(texts), np.uint8), lengths_to_offsets(
        np.array(list(map(len, texts)))
    )


PASSAGES = [
    b"\0",
    b"\xff",
    b"ab",
    *(generate_text(seed, 25).encode() for seed in range(3)),
]


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.lists(st.sampled_from(PASSAGES), min_size=1, max_size=8).map(b"".join),
        min_size=1,
        max_size=5,
    )
)
def test_prefix_free_suffix_sort_matches_brute_force(texts):
    data, offsets = concatenate_with_offsets(texts)
    suffixes = [text[i:] for text in texts for i in range(len(text))]
    assert [
        suffixes[i] for i in sort_suffixes(data, offsets, np.arange(len(data)))
    ] == sorted(suffixes)


def test_repetitive_text_has_a_small_dictionary_and_parse():
    data, offsets = concatenate_with_offsets(
        [
            f"{generate_text(1, 200)} {i} {generate_text(2, 200)}".encode()
            for i in range(100)
        ]
    )
    parsed = parse_texts(data, offsets)
    assert len(parsed.dictionary) + len(parsed.parse) < len(data) / 8


def test_duplicates_require_min_length_and_do_not_span_document_boundaries(spark):
    long_text = generate_text(1, 200).replace("é", "e").replace("ü", "u")[:400]
    short_text = "q" + generate_text(2, 40)
    texts = [
        f"<{long_text}>",
        f"[{long_text}]",
        long_text[:399] + "!",
        short_text + long_text[:200],
        long_text[200:] + short_text,
    ]
    actual = outcome(remove_repeated_strings(documents(spark, texts)))
    assert actual[0] == ([(1, 401)], b"<>") and actual[1] == ([(1, 401)], b"[]")
    assert [actual[doc_id][0] for doc_id in (2, 3, 4)] == [[], [], []]


@pytest.mark.parametrize("width, shard_bytes", [(1, 2**21), (25, 2**21), (60, 150)])
def test_overlapping_duplicates_match_brute_force_even_with_split_shards(
    spark, width, shard_bytes
):
    rng = random.Random(width)
    source = generate_text(5, 300)

    def sample_excerpt() -> str:
        start = rng.randrange(len(source))
        passage = source[start : start + rng.randint(5, 120)]
        return rng.choice([passage, "ab" * rng.randint(1, 50), source[:55]])

    texts = {
        doc_id: generate_text(doc_id, 3).join(sample_excerpt() for _ in range(4))
        for doc_id in range(40)
    }
    result_df = remove_repeated_strings(documents(spark, texts), width, shard_bytes)
    assert outcome(result_df) == brute_force_deduplicate_substrings(texts, width)


def test_periodic_texts_match_brute_force_with_split_shards(spark):
    texts = {
        doc_id: f"{doc_id}<{'tick tock ' * (5 + doc_id)}>{generate_text(doc_id, 9)}{'tock ' * doc_id}"
        for doc_id in range(30)
    }
    assert outcome(
        remove_repeated_strings(documents(spark, texts), 50, shard_bytes=100)
    ) == brute_force_deduplicate_substrings(texts, 50)


def test_handles_edge_case_rows(odd_docs, as_if_large):
    assert outcome(
        remove_repeated_strings(odd_docs)
    ) == brute_force_deduplicate_substrings(EDGE_CASE_TEXTS, 400)


def test_handles_empty_input(no_docs):
    assert remove_repeated_strings(no_docs).collect() == []


def test_query_matches_brute_force(spark, data_dirs):
    expected = {
        doc_id: (
            sum(stop - start for start, stop in spans),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (spans, kept_bytes) in brute_force_deduplicate_substrings(
            load_sample_texts(spark, data_dirs["small"]), 400
        ).items()
    }
    rows = collect_by_doc_id(repeated_string_removal(spark, data_dirs["small"]))
    assert {
        doc_id: (row.n_removed, row.n_spans, row.kept_sha256)
        for doc_id, row in rows.items()
    } == expected


def test_query_flags_duplicates_and_returns_deduplicated_text(spark, tmp_path):
    passage = generate_text(1, 120)
    short_text = generate_text(2, 55)
    unique_text = generate_text(3, 300)
    assert len(short_text.encode()) < 400 <= len(passage.encode())
    # é and ü share their first UTF-8 byte, so the duplicate span ends mid-character.
    texts = [
        f"<{passage}>",
        f"({passage}é",
        f"[{passage}ü",
        passage,
        short_text,
        short_text,
        unique_text,
        "",
        None,
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = repeated_string_removal(spark, str(tmp_path))
    assert result_df.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
        "has_repeats",
        "text",
    ]
    rows = sorted(result_df.collect())
    assert [row.has_repeats for row in rows] == [True] * 4 + [False] * 5
    assert [row.text for row in rows] == [
        "<>",
        "(\ufffd",
        "[\ufffd",
        "",
        short_text,
        short_text,
        unique_text,
        "",
        "",
    ]
    assert rows[1].kept_sha256 == hashlib.sha256(b"(\xa9").hexdigest()
