"""Tests for detecting benchmark contamination in documents. All questions are synthetic."""

import re

import pytest

from starloom.llm.decontamination import find_benchmark_matches, drop_contaminated
from starloom.llm.queries import benchmark_contamination
from starloom.sources.literals import create_arrow_dataframe
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    make_edge_case_documents,
    generate_text,
    load_sample_texts,
)

QUESTION_TEMPLATE = "{0} walks {2} {3} and {1} walks twice as far as {4} does. How far ahead of {5} is {6} at the end?"
BENCHMARK_ITEM = QUESTION_TEMPLATE.format("Ada", "Ben", 3, "miles", "Ada", "Ada", "Ben")
LONG_BENCHMARK_ITEM = generate_text(77, 60)


def make_benchmark_df(spark, *items):
    return create_arrow_dataframe(spark, items, "item_id long, text string")


def test_detects_copies_and_consistent_template_substitutions(spark):
    passages = {
        1: BENCHMARK_ITEM,
        2: BENCHMARK_ITEM.upper().replace(" ", "!!\n"),
        3: QUESTION_TEMPLATE.format(
            "Mary Ann", "Öykü", "1,250.5", "km", "Mary Ann", "Mary Ann", "Öykü"
        ),
        4: QUESTION_TEMPLATE.format(
            "ada", "ben", "twelve", "yards", "ada", "ada", "ben"
        ).lower(),
        5: " ".join(LONG_BENCHMARK_ITEM.split()[20:35]),
        6: "what is the capital of france",
        # Non-matches: five distinct names make it a different question, and ten words of a long item are too few.
        7: QUESTION_TEMPLATE.format("Cy", "Di", 4, "km", "Ed", "Flo", "Gus"),
        8: " ".join(LONG_BENCHMARK_ITEM.split()[20:30]),
        9: "yes or no",
    }
    texts = {
        doc_id: f"{generate_text(doc_id, 40)} {passage} {generate_text(-doc_id, 40)}"
        for doc_id, passage in passages.items()
    }
    items = {
        10: BENCHMARK_ITEM,
        20: LONG_BENCHMARK_ITEM,
        30: "What is the capital of France?",
        40: "Yes or no",
    }
    benchmark_df = make_benchmark_df(spark, *items.items())
    assert collect_sorted_rows(
        find_benchmark_matches(documents(spark, texts), benchmark_df)
    ) == [
        (1, 10, 1.0, False),
        (2, 10, 1.0, False),
        (3, 10, 1.0, True),
        (4, 10, 1.0, True),
        (5, 20, 0.25, False),
        (6, 30, 1.0, False),
    ]


@pytest.mark.parametrize(("window", "min_words"), [(8, 13), (6, 8)])
def test_fully_matches_items_with_many_numbers_units_and_names(
    spark, window, min_words
):
    race_template = (
        "{} runs {} km in {} minutes. {} runs {} km in {} minutes. Who is faster?"
    )
    lengths, weights = (
        " ".join(f"{start + step} {unit}" for step in range(8))
        for start, unit in [(1, "m"), (9, "g")]
    )
    items = {
        10: race_template.format("Ada", 3, 20, "Ben", 5, 30),
        20: "Convert 5 km to miles",
        30: f"add up {lengths}",
    }
    items |= {40: "Ada 3 km, Ben 5 km, Cy 7 km"}
    passages = {
        1: race_template.format("Cy", 4, 25, "Di", 6, 40),
        2: "Convert 8 kg to pounds",
        3: f"add up {weights}",
        4: "Di 2 miles, Ed 4 miles, Flo 6 miles",
        # Reusing one name and number throughout makes it a different question; the list alone shares no word with item 30.
        5: race_template.format("Cy", 4, 4, "Cy", 4, 4),
        6: weights,
    }
    texts = {
        doc_id: f"{generate_text(doc_id, 40)} {passage} {generate_text(-doc_id, 40)}"
        for doc_id, passage in passages.items()
    }
    matches_df = find_benchmark_matches(
        documents(spark, texts),
        make_benchmark_df(spark, *items.items()),
        window,
        min_words,
    )
    # The second sentence of passage 5 is a consistent substitution on its own, so it matches when min_words is 8.
    partial_matches = [(5, 10, 8 / 17, True)] if min_words == 8 else []
    assert (
        collect_sorted_rows(matches_df)
        == [(doc_id, 10 * doc_id, 1.0, True) for doc_id in range(1, 5)]
        + partial_matches
    )


def test_matches_do_not_span_documents(spark):
    words = BENCHMARK_ITEM.split()
    docs_df = create_arrow_dataframe(
        spark,
        [(1, " ".join(words[:11])), (2, " ".join(words[11:]))],
        "doc_id long, text string",
    )
    assert (
        find_benchmark_matches(
            docs_df.coalesce(1), make_benchmark_df(spark, (1, BENCHMARK_ITEM))
        ).collect()
        == []
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark, as_if_large):
    docs_df = make_edge_case_documents(
        spark,
        EDGE_CASE_TEXTS
        | {50: f"{EDGE_CASE_TEXTS[5]} {BENCHMARK_ITEM}", 51: LONG_BENCHMARK_ITEM},
    )
    benchmark_df = make_benchmark_df(
        spark,
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (2, BENCHMARK_ITEM),
        (None, LONG_BENCHMARK_ITEM),
        (3, None),
        (4, ""),
        (5, "word"),
    )
    assert collect_sorted_rows(
        find_benchmark_matches(docs_df, benchmark_df), "doc_id", "item_id"
    ) == [(50, 1), (50, 2), (51, None)]
    cleaned_df = drop_contaminated(docs_df, benchmark_df)
    assert (
        collect_by_doc_id(cleaned_df).keys() == EDGE_CASE_TEXTS.keys()
        and cleaned_df.columns == docs_df.columns
    )


def test_returns_no_matches_when_either_input_is_empty(spark, odd_docs, no_docs):
    assert find_benchmark_matches(odd_docs, make_benchmark_df(spark)).collect() == []
    assert (
        find_benchmark_matches(
            no_docs, make_benchmark_df(spark, (1, BENCHMARK_ITEM), (2, None))
        ).collect()
        == []
    )


def test_query_flags_documents_containing_benchmark_items(spark, data_dirs):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize(row.text)
        for row in spark.read.parquet(
            f"{data_dirs['sample']}/benchmark.parquet"
        ).collect()
    ]
    texts = {
        doc_id: normalize(text)
        for doc_id, text in load_sample_texts(spark, data_dirs["sample"]).items()
    }
    actual = collect_by_doc_id(benchmark_contamination(spark, data_dirs["sample"]))
    assert {doc_id: row.contaminated for doc_id, row in actual.items()} == {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
