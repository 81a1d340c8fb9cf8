"""Tests for tokenization, chunking and best-two-fit sequence packing."""

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starloom.llm.packing import (
    assemble_sequences,
    best_two_fit,
    pack_documents,
    pack_chunks,
)
from starloom.llm.queries import packed_sequences
from starloom.llm.subwords import read_tokenizer, make_subword_encoder
from starloom.sources.literals import create_arrow_dataframe
from tests.llm.corpora import EDGE_CASE_TEXTS, load_sample_texts

FRAGMENTS = [
    *" \n\t \x1f\x85.,!'-3ßÉµªİΣ̊̌漢😀",
    "J",
    "word",
    "'s",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def get_reference_token_ids(texts: dict) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for doc_id, text in texts.items()
    }


def get_packing_patterns(capacity: int, *lengths: int) -> list[list[int]]:
    plan = best_two_fit(np.bincount(lengths, minlength=capacity + 1))
    return [
        sorted(pattern.elements(), reverse=True)
        for pattern, count in plan
        for _ in range(count)
    ]


def assert_contiguous_packing(rows: list, capacity: int) -> None:
    end_offsets = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity and set(end_offsets) == set(
        range(len(end_offsets))
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(spark, name):
    tokenizer_json = read_tokenizer(Path(os.environ["TOKENIZER_DIR"], name))
    encode = make_subword_encoder(spark, tokenizer_json, end_id=0)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_matches_tokenizer(texts):
        ids, offsets = encode(pa.array(texts))
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0] for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_matches_tokenizer()


def test_replaces_shortest_chunk_with_better_fitting_pair():
    # Greedy packing alone would give 5 + 4, 4 + 3 + 2 and 2.
    assert get_packing_patterns(10, 5, 4, 4, 3, 2, 2) == [[5, 3, 2], [4, 4, 2]]


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=80))
def test_packs_each_chunk_once_within_capacity(lengths):
    sequences = get_packing_patterns(30, *lengths)
    assert (
        sorted(sum(sequences, [])) == sorted(lengths) and max(map(sum, sequences)) <= 30
    )


def test_packing_plan_size_is_bounded_for_large_chunk_counts():
    counts = np.append(0, np.random.default_rng(1).integers(0, 10**9, 256))
    assert sum(1 for _ in best_two_fit(counts)) < 3 * 256


def test_edge_case_documents_round_trip_through_packing(odd_docs):
    packed_df = pack_documents(odd_docs, capacity=500)
    sequences = {
        sequence_id: np.frombuffer(ids, "<u4").tolist()
        for sequence_id, ids, _ in assemble_sequences(packed_df).collect()
    }
    rows = packed_df.orderBy("piece").collect()
    restored = defaultdict(list)
    for row in rows:
        assert row.start == len(restored[row.doc_id]) == 500 * row.piece
        restored[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert restored == get_reference_token_ids(EDGE_CASE_TEXTS)
    assert_contiguous_packing(rows, 500)


def test_empty_input_returns_no_rows(no_docs):
    assert pack_documents(no_docs).collect() == []


def test_rejects_oversized_and_null_length_chunks(spark):
    chunks_df = create_arrow_dataframe(
        spark,
        [(1, 0, 11), (2, 0, None), (3, 0, 10)],
        "doc_id long, piece int, length long",
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_chunks(chunks_df, capacity=10)


def test_query_packing_is_near_optimal(spark, data_dirs):
    ids_by_doc = get_reference_token_ids(load_sample_texts(spark, data_dirs["small"]))
    rows = packed_sequences(spark, data_dirs["small"]).collect()
    assert {(row.doc_id, row.start): row.ids_crc32 for row in rows} == {
        (doc_id, start): zlib.crc32(np.array(token_ids[start : start + 2_048], "<u4"))
        for doc_id, token_ids in ids_by_doc.items()
        for start in range(0, len(token_ids), 2_048)
    }
    assert_contiguous_packing(rows, 2_048)
    assert (
        len({row.sequence_id for row in rows})
        <= sum(map(len, ids_by_doc.values())) / 2_048 + 2
    )
