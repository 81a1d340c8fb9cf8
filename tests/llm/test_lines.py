"""Tests comparing line deduplication and its distributed suffix array with brute-force implementations."""

import random
from os.path import commonprefix

import pytest

from corpus_pipeline import without_repeated_lines
from starloom.llm.lines import remove_repeated_lines
from starloom.llm.queries import repeated_line_removal
from starloom.llm.suffix_array import build_suffix_array
from starloom.sources.literals import create_arrow_dataframe
from starloom.sources.storage import ScratchTables
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    load_sample_texts,
)


def brute_force_deduplicate_lines(
    texts: dict, min_lines: int = 1, long_line_bytes: int = 30
) -> dict:
    seen, cleaned = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines, duplicate_indices = (text or "").split("\n"), set()
        nonblank_indices = [
            index for index, line in enumerate(lines) if line.encode().strip()
        ]
        for start, index in enumerate(nonblank_indices):
            for size in {
                min_lines,
                1 if len(lines[index].encode()) >= long_line_bytes else min_lines,
            }:
                run = tuple(lines[i] for i in nonblank_indices[start : start + size])
                if len(run) == size:
                    duplicate_indices.update(
                        nonblank_indices[start : start + size] if run in seen else ()
                    )
                    seen.add(run)
        cleaned[doc_id] = text and "\n".join(
            line for index, line in enumerate(lines) if index not in duplicate_indices
        )
    return cleaned


def collect_texts(df) -> dict:
    return {doc_id: row.text for doc_id, row in collect_by_doc_id(df).items()}


def test_suffix_array_is_sorted_with_correct_lcp_values(spark):
    rng = random.Random(3)
    sequences = [
        [rng.randint(-1, 1) for _ in range(rng.randint(1, 12))] for _ in range(25)
    ]
    sequences += [
        [1] * 20,
        [1] * 16,
        [0, 1] * 9,
        sequences[0] + sequences[1],
        sequences[0] + sequences[1],
    ]
    with ScratchTables(spark, "test") as scratch:
        sequences_df = create_arrow_dataframe(
            spark, enumerate(sequences), "sequence long, symbols array<long>"
        )
        rows = build_suffix_array(sequences_df, scratch).orderBy("index").collect()
    suffixes = [sequences[row.sequence][row.offset :] for row in rows]
    assert suffixes == sorted(
        symbols[offset:] for symbols in sequences for offset in range(len(symbols))
    )
    assert [row.lcp for row in rows] == [
        len(commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)
    ]


def test_keeps_only_first_occurrence_of_short_line(spark, tmp_path):
    # The copyright notice is synthetic test data.
    texts = [
        "one\nAll rights reserved.",
        "All rights reserved.\ntwo\nok\n\nthree\nok",
        "four\nAll rights reserved.",
    ]
    docs_df = documents(spark, texts)
    expected = {0: texts[0], 1: "two\nok\n\nthree", 2: "four"}
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_texts(repeated_line_removal(spark, str(tmp_path))) == expected
    assert (
        collect_texts(without_repeated_lines(spark, docs_df, str(tmp_path))) == expected
    )


def test_keeps_short_duplicate_lines_in_runs_below_min_lines(spark):
    notice = "All rights reserved by the makers of this page"
    texts = [
        f"Home\nAbout\nfirst\n{notice}\n}}",
        f"second\nHome\n\nAbout\nthird\n}}\nfourth\n{notice}",
        "About\nHome",
    ]
    rows = collect_by_doc_id(
        remove_repeated_lines(
            documents(spark, texts), min_lines=2, runs_column="removed_runs"
        )
    )
    assert [rows[doc_id].text for doc_id in range(3)] == [
        texts[0],
        "second\n\nthird\n}\nfourth",
        texts[2],
    ]
    assert list(map(tuple, rows[1].removed_runs)) == [(1, 1), (3, 1), (7, 1)]


@pytest.mark.parametrize("min_lines", [1, 3])
def test_overlapping_runs_match_brute_force(spark, min_lines):
    rng = random.Random(min_lines)
    lines = ["a", "b", "c", "d", "e", "", generate_text(1, 12), generate_text(2, 12)]
    texts = {
        doc_id: "\n".join(rng.choices([*lines, str(doc_id)], k=rng.randint(1, 14)))
        for doc_id in range(40)
    }
    texts |= {doc_id: texts[7] for doc_id in range(-3, 0)}
    assert collect_texts(
        remove_repeated_lines(documents(spark, texts), min_lines)
    ) == brute_force_deduplicate_lines(texts, min_lines)


def test_handles_edge_cases_and_preserves_other_columns(odd_docs, as_if_large):
    cleaned_df = remove_repeated_lines(odd_docs)
    assert collect_texts(cleaned_df) == brute_force_deduplicate_lines(EDGE_CASE_TEXTS)
    assert (
        cleaned_df.columns == odd_docs.columns and cleaned_df.first()["runs"] == "other"
    )


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeated_lines(no_docs).collect() == []


def test_query_matches_brute_force(spark, data_dirs):
    expected = brute_force_deduplicate_lines(
        load_sample_texts(spark, data_dirs["sample"])
    )
    assert collect_texts(repeated_line_removal(spark, data_dirs["sample"])) == expected
