"""Tests for the corpus pipeline, running each stage on the output of the previous one."""

import corpus_pipeline
from starloom.sources.literals import create_arrow_dataframe
from starloom.sources.storage import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_edge_case_documents,
    generate_text,
)

# Synthetic toxic word, boilerplate line and benchmark question.
TOXIC_WORD = "grumwit"
BOILERPLATE_LINE = "This page was put together by nobody in particular"
QUESTION_TEMPLATE = "{0} buys {1} pears at the market and eats two of them on the way home. How many does {0} have left?"


def write_input_tables(spark, data_dir, docs, toxicity_labels: dict[int, int]) -> str:
    docs.write.parquet(f"{data_dir}/documents.parquet")
    create_arrow_dataframe(
        spark, toxicity_labels.items(), "doc_id long, toxic int"
    ).write.parquet(f"{data_dir}/labels.parquet")
    benchmark_df = create_arrow_dataframe(
        spark, [(1, QUESTION_TEMPLATE.format("Ada", 9))], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_applies_and_preserves_clean_documents(spark, tmp_path):
    labels = {doc_id: int(doc_id % 3 == 0) for doc_id in range(2_000, 2_150)}
    texts = {
        doc_id: f"{generate_text(doc_id, 60)} {TOXIC_WORD * label} {generate_text(doc_id * 7, 50)}"
        for doc_id, label in labels.items()
    }
    texts |= {
        20: f"{generate_text(20, 50)}\n{BOILERPLATE_LINE}",
        21: f"{BOILERPLATE_LINE}\n{generate_text(21, 50)}",
        30: generate_text(30, 3_000),
        31: f"{generate_text(30, 3_000)} more",
        40: f"{generate_text(40, 50)} {QUESTION_TEMPLATE.format('Ben', 14)}",
    }
    docs = make_edge_case_documents(spark, EDGE_CASE_TEXTS | texts)
    data_dir = write_input_tables(spark, tmp_path, docs, labels)
    expected_dtypes = docs.dtypes
    remaining_ids = {*EDGE_CASE_TEXTS, *texts}
    dropped_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        rows = collect_by_doc_id(docs)
        assert docs.dtypes == expected_dtypes
        dropped_by_stage.append(remaining_ids - rows.keys())
        remaining_ids = set(rows)
    assert dropped_by_stage == [
        {doc_id for doc_id, label in labels.items() if label},
        set(),
        {1, 2, 4, 31},
        {40},
    ]
    assert (rows[20].text, rows[21].text, rows[21].n_chars) == (
        texts[20],
        generate_text(21, 50),
        len(generate_text(21, 50)),
    )
    assert {
        row.doc_id
        for row in corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect()
    } == remaining_ids


def test_handles_empty_input(spark, tmp_path, no_docs):
    packed_df = corpus_pipeline.run(
        spark, write_input_tables(spark, tmp_path, no_docs, {})
    )
    assert packed_df.collect() == [] and {"doc_id", "sequence_id", "offset"} <= set(
        packed_df.columns
    )
