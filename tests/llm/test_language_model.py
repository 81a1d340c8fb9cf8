"""Tests for the self-attention model's probabilities and training, and for the unigram baseline."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from starloom.llm.arrays import lengths_to_offsets
from starloom.llm.attention import (
    ModelConfig,
    compute_gradients,
    init_weights,
    log_probabilities,
)
from starloom.llm.language_model import (
    PRIOR_OBSERVATIONS,
    LanguageModel,
    train_and_score_corpus,
    fit_language_model,
    log_lifts,
    score_ids,
    score_subwords,
)
from starloom.llm.queries import language_model_scores
from starloom.llm.unigram import unigram_scores
from starloom.llm.words import hash_words_from_texts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    load_sample_texts,
)
from tests.llm.numerics import assert_gradient

SHAPE = ModelConfig(context=8, width=4, hidden=6, classes=3, rows=6)
END = 5


@pytest.fixture
def model() -> LanguageModel:
    rng = np.random.default_rng(2)
    weights = {
        name: rng.normal(0, 0.7, initial.shape)
        for name, initial in init_weights(SHAPE, np.ones(3), 0).items()
    }
    classes = np.arange(6) // 2
    in_class_probs = np.array([0.25, 0.75] * 3)
    bigram_counts = np.tril(rng.integers(0, 30, (6, 6)))
    return LanguageModel(
        weights,
        np.arange(6),
        classes,
        np.log(in_class_probs),
        log_lifts(bigram_counts * 1.0, classes, in_class_probs),
    )


def brute_force_unigram_stats(texts: dict, is_training) -> dict:
    tokens_by_doc = {
        doc_id: [*(text or "").encode().lower().split(), None]
        for doc_id, text in texts.items()
    }
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_doc.items()
        if is_training(doc_id)
        for token in tokens
    )
    total = counts.total()
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)

    def compute_stats(tokens: list) -> tuple:
        score = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        return len(tokens), sum(token in counts for token in tokens), total, score

    return {
        doc_id: pytest.approx(compute_stats(tokens), 1e-9)
        for doc_id, tokens in tokens_by_doc.items()
    }


def extract_unigram_stats(rows: dict) -> dict:
    return {
        doc_id: (row.n_tokens, row.n_known, row.train_tokens, row.base_score)
        for doc_id, row in rows.items()
    }


@pytest.mark.parametrize("fast_exp2", [False, True])
def test_gradients_match_finite_differences(model, monkeypatch, fast_exp2):
    monkeypatch.setattr("starloom.llm.attention._HAS_FAST_EXP2", fast_exp2)
    rng = np.random.default_rng(3)
    inputs = rng.integers(0, 6, (4, 8))
    targets = rng.integers(0, 3, (4, 8))
    loss_mask = rng.random((4, 8)) < 0.7
    gradients = compute_gradients(model.weights, inputs, targets, loss_mask)
    for name, params in model.weights.items():
        assert_gradient(
            lambda: -log_probabilities(model.weights, inputs, targets)[
                loss_mask
            ].mean(),
            params,
            gradients[name],
        )


def test_predictions_sum_to_one_and_are_causal(model):
    inputs = np.array([[0, 1, 2, 3, 4, 5, 0, 1], [0, 1, 2, 0, 4, 5, 0, 1]])
    probs = np.exp(
        [
            log_probabilities(model.weights, inputs, np.full_like(inputs, target))
            for target in range(3)
        ]
    )
    assert np.allclose(probs.sum(0), 1)
    assert np.allclose(probs[:, 0, :3], probs[:, 1, :3])
    assert not np.allclose(probs[:, 0, 4:], probs[:, 1, 4:])


def test_in_class_probabilities_sum_to_one_for_every_previous_subword(model):
    assert np.allclose(
        np.exp(model.log_shares[:, None] + model.log_lifts).reshape(3, 2, 6).sum(1), 1
    )


def test_overlapping_windows_score_each_id_once(model):
    rng = np.random.default_rng(4)
    sequences = [
        [*rng.integers(0, END, length), END] for length in (0, 1, 6, 7, 8, 13, 14, 50)
    ]

    def brute_force_score(ids: list[int]) -> float:
        total = 0
        for pos, target in enumerate(ids):
            start = max(pos - 2, 0) // 6 * 6
            inputs = np.array([([END, *ids][start : pos + 1] + [0] * 8)[:8]])
            class_log_probs = log_probabilities(
                model.weights, inputs, np.full_like(inputs, target // 2)
            )
            total += (
                class_log_probs[0, pos - start]
                + model.log_shares[target]
                + model.log_lifts[target, ids[pos - 1]]
            )
        return total / math.log(10)

    scores = score_ids(
        model,
        np.concatenate(sequences),
        lengths_to_offsets(np.array(list(map(len, sequences)))),
    )
    assert scores == pytest.approx(list(map(brute_force_score, sequences)))


def test_training_learns_dependencies_beyond_bigrams(spark):
    # The word after "and" depends on the word before it, so the previous subword alone cannot predict it.
    pattern = "cat and dog red and blue "
    swapped = "cat and blue red and dog "
    docs_df = documents(
        spark,
        {doc_id: pattern * 1_000 for doc_id in range(400)}
        | {-1: pattern * 50, -2: swapped * 50},
    )
    scores = collect_by_doc_id(
        train_and_score_corpus(docs_df.coalesce(1), col("doc_id") >= 0)
    )
    assert (
        scores[-1].score > 100 * math.log10(0.5)
        and scores[-2].score < 5 * scores[-1].score
    )


def test_large_vocabulary_has_separate_embedding_and_bigram_counts_per_subword(spark):
    rng, end_id = np.random.default_rng(5), 3_000
    sequences = [
        np.append(ids, end_id)
        for ids in [
            np.arange(2_900),
            *rng.integers(0, 1_500, (8, 900)),
            np.arange(end_id),
        ]
    ]
    rows = [
        (doc_id, ids.astype(np.uint16).tobytes())
        for doc_id, ids in enumerate(sequences)
    ]
    subwords_df = spark.createDataFrame(rows, "doc_id long, ids binary").coalesce(2)
    model, gains = fit_language_model(subwords_df.filter("doc_id < 9"), end_id + 1)
    train_ids = np.concatenate(sequences[:9])
    assert len(set(model.rows[train_ids])) == len(set(train_ids)) == 2_901

    bigram_counts, class_counts = (
        Counter(zip(targets, np.roll(train_ids, 1)))
        for targets in (train_ids, model.classes[train_ids])
    )
    class_only_model = LanguageModel(*model[:3], *map(np.zeros_like, model[3:]))
    scores = collect_by_doc_id(score_subwords(subwords_df, model, gains))
    for doc_id, ids in enumerate(sequences):
        in_class_probs = [
            (
                bigram_counts[token_id, previous_id]
                + PRIOR_OBSERVATIONS * math.exp(model.log_shares[token_id])
            )
            / (class_counts[model.classes[token_id], previous_id] + PRIOR_OBSERVATIONS)
            for token_id, previous_id in zip(ids, np.roll(ids, 1))
        ]
        (class_score,) = score_ids(class_only_model, ids, np.array([0, len(ids)]))
        assert scores[doc_id].score == pytest.approx(
            class_score + np.log10(in_class_probs).sum()
        )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*"aé\0\b \t\r\x0e", "12345678", "87654321"])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes, offsets = hash_words_from_texts(pa.array(texts))
    words = [text.encode().split() for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, words))
    assert (
        len(set(zip(sum(words, []), hashes)))
        == len(set(hashes))
        == len(set(sum(words, [])))
    )


@pytest.mark.parametrize("broadcast_words", [0, 100])
def test_unigram_scores_match_brute_force_on_edge_cases(odd_docs, broadcast_words):
    actual = collect_by_doc_id(
        unigram_scores(
            odd_docs, col("doc_id") % 2 != 0, broadcast_words=broadcast_words
        )
    )
    assert extract_unigram_stats(actual) == brute_force_unigram_stats(
        EDGE_CASE_TEXTS, lambda doc_id: doc_id % 2
    )


def test_scores_edge_cases_with_empty_training_set(odd_docs):
    rows = collect_by_doc_id(train_and_score_corpus(odd_docs, lit(False)))
    assert (
        rows.keys() == EDGE_CASE_TEXTS.keys()
        and rows[0].n_subwords == rows[1].n_subwords == 1
    )
    assert all(
        row.score == pytest.approx(-row.n_subwords * math.log10(49_409), 1e-4)
        for row in rows.values()
    )
    unigram_rows = collect_by_doc_id(unigram_scores(odd_docs, lit(False)))
    assert extract_unigram_stats(unigram_rows) == brute_force_unigram_stats(
        EDGE_CASE_TEXTS, lambda _: False
    )


def test_empty_input_returns_no_rows(no_docs):
    assert (
        train_and_score_corpus(no_docs, lit(True)).collect()
        == unigram_scores(no_docs, lit(True)).collect()
        == []
    )


def test_query_matches_brute_force_and_generalises(spark, data_dirs):
    texts = load_sample_texts(spark, data_dirs["sample"])
    rows = collect_by_doc_id(language_model_scores(spark, data_dirs["sample"]))
    assert extract_unigram_stats(rows) == brute_force_unigram_stats(
        texts, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 10
    )
    held_out = [row for row in rows.values() if row.held_out]
    # Predicting each subword by its frequency alone gives about -2.5.
    assert (
        sum(row.score for row in held_out) / sum(row.n_subwords for row in held_out)
        > -2.1
    )
