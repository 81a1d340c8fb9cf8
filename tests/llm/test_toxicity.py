"""Tests for the recurrent toxicity classifier's gradients and predictions."""

import numpy as np
import pytest

from starloom.llm.queries import document_toxicity
from starloom.llm.recurrent import compute_gradients, init_weights, window_logits
from starloom.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    make_labels_df,
    make_edge_case_documents,
    generate_text,
)
from tests.llm.numerics import assert_gradient

# Synthetic stand-ins for toxic words.
TOXIC_WORDS = ["grumwit", "snarfling", "blorthead"]


@pytest.fixture(scope="module")
def model(spark):
    labels = {doc_id: int(doc_id % 4 == 0) for doc_id in range(400)}
    texts = {
        doc_id: f"{generate_text(doc_id, doc_id % 150)} {TOXIC_WORDS[doc_id % 3] * label} {generate_text(-doc_id, doc_id % 70 + 1)}"
        for doc_id, label in labels.items()
    }
    edge_case_labels = {400: None, 401: 7, None: 1, 999: 1, 402: 1}
    docs = make_edge_case_documents(
        spark, texts | {400: "unlabelled", 401: "mislabelled", 402: None}
    )
    return fit_toxicity(
        docs, make_labels_df(spark, labels | edge_case_labels), TrainingConfig(steps=80)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: values.astype(float) for name, values in init_weights(5, 4, rng).items()
    }
    inputs = rng.standard_normal((7, 3, 5))
    labels = np.array([1, 0, 1])
    mask = np.arange(7)[:, None] < [7, 4, 1]

    def compute_loss() -> float:
        return np.logaddexp(
            0, window_logits(weights, inputs, mask) * (1 - 2 * labels)
        ).mean()

    weight_grads, input_grads = compute_gradients(weights, inputs, mask, labels)
    assert_gradient(compute_loss, inputs, input_grads)
    for name, values in weights.items():
        assert_gradient(compute_loss, values, weight_grads[name])


def test_detects_toxic_word_variants_anywhere_in_long_text(spark, model):
    words = generate_text(1_000, 5_000).split()
    insertions = {0: "grumwit", 79: "GRUMWIT!!", 95: "“snarfling”", 96: "blortheads"}
    insertions |= {2_500: "supergrumwit", 5_000: "grumwit."}
    texts = {
        position: " ".join([*words[:position], toxic_word, *words[position:]])
        for position, toxic_word in insertions.items()
    }
    scores = collect_by_doc_id(
        score_toxicity(documents(spark, texts | {-1: " ".join(words)}), model)
    )
    assert {doc_id for doc_id, row in scores.items() if row.score >= 0.5} == set(
        insertions
    )


def test_handles_edge_case_rows(odd_docs, model):
    scores = {
        doc_id: row.score
        for doc_id, row in collect_by_doc_id(score_toxicity(odd_docs, model)).items()
    }
    assert scores.keys() == EDGE_CASE_TEXTS.keys() and all(
        0 <= score < 0.5 for score in scores.values()
    )
    assert scores[0] == scores[1] == scores[2] == 0 and scores[-7] == pytest.approx(
        scores[4], rel=1e-4
    )


def test_drops_toxic_documents_and_preserves_columns(spark, model):
    docs = make_edge_case_documents(
        spark, {1: generate_text(1, 50), 2: f"{generate_text(2, 50)} grumwit", 3: None}
    )
    filtered_df = drop_toxic(docs, model)
    assert (
        set(collect_by_doc_id(filtered_df)) == {1, 3}
        and filtered_df.columns == docs.columns
    )


def test_scores_are_zero_without_training_examples_of_both_classes(
    spark, odd_docs, no_docs
):
    empty_model = fit_toxicity(no_docs, make_labels_df(spark, {3: 1}))
    assert {row.score for row in score_toxicity(odd_docs, empty_model).collect()} == {0}
    assert score_toxicity(no_docs, empty_model).collect() == []


def test_query_precision_and_recall_on_held_out_documents(spark, data_dirs):
    labels_df = spark.read.parquet(f"{data_dirs['large']}/labels.parquet")
    rows = (
        document_toxicity(spark, data_dirs["large"])
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives > 0.9 * sum(
        row.toxic for row in rows
    ) and true_positives > 0.9 * sum(row.predicted for row in rows)
