"""Score texts with a causal self-attention language model trained on the corpus itself.

The model uses a class-factored softmax (Goodman, 2001): :mod:`starloom.llm.attention` predicts the class
of the next subword, and the subword's probability within that class is estimated from counts, conditioned
on the previous subword. Classes group subwords with similar predecessors. The product of the two factors
is a normalized distribution over all token ids.

Every subword seen in training has its own embedding and bigram counts. Bigrams of two common subwords are
counted in a dense matrix held by each task. All others go in a Spark table that is joined for scoring.

Training runs for one epoch over all training tokens. In each phase, every task starts from the shared
weights and trains on its partition of the phase's documents, and Spark averages the resulting weights
(McMahan et al., 2017). Early phases are small so that tasks synchronize before longer local training.
"""

from collections.abc import Callable, Iterator
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, pmod, xxhash64
from tokenizers import Tokenizer

from starloom.llm.arrays import (
    to_binary_array,
    get_string_buffers,
    lengths_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from starloom.llm.attention import (
    ModelConfig,
    compute_gradients,
    init_weights,
    log_probabilities,
)
from starloom.llm.corpus import Columns, map_slices, text_slices, select_texts
from starloom.llm.learning import Adam, SparseAdam, Weights, scatter_add_rows
from starloom.llm.subwords import read_tokenizer, make_subword_encoder
from starloom.operators.skew import salted_join
from starloom.sources.storage import ScratchTables, materialize

# (relative size, learning rate) for each training phase.
TRAINING_PHASES = ((1, 0.02), (3, 0.01), (12, 0.005), (48, 0.002))
SMOOTHING = 0.1
# Pseudocount given to the within-class unigram prior when smoothing bigram counts.
PRIOR_OBSERVATIONS = 8.0
# Tokens per minibatch, and bytes of packed token ids to unpack at a time.
_TOKENS_AT_ONCE, _BYTES_AT_ONCE = 4_096, 2**20
# Approximate number of partial results each task sums during tree aggregation.
_FAN_IN = 16
# Number of most frequent embedding rows that are treated as common.
_COMMON_ROWS = 1_024

_Documents = Iterator[tuple[np.ndarray, np.ndarray]]


class LanguageModel(NamedTuple):
    """Network weights, plus each token id's embedding row, class and within-class log probability.

    ``log_lifts[row, previous]`` is added to that log probability when the preceding token has row ``previous``.
    Bigrams outside that matrix use ``log_backoffs[class, previous]`` instead, plus their gain if seen in training.
    """

    weights: Weights
    rows: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray
    log_lifts: np.ndarray
    log_backoffs: np.ndarray = np.empty((0, 0))


def train_and_score_corpus(
    docs: DataFrame,
    train_filter: Column,
    tokenizer: str | None = None,
    config: ModelConfig = ModelConfig(),
) -> DataFrame:
    """Train on documents whose ``doc_id`` satisfies ``train_filter``, then score all with :func:`score_subwords`.

    Null and empty texts are scored on the end token alone. With no training documents, all token ids are equally
    likely. Rows with a null id are ignored, duplicate ids count once, and empty input returns no rows.
    """
    tokenizer_json = read_tokenizer(tokenizer)
    end_id = Tokenizer.from_str(tokenizer_json).get_vocab_size()
    with ScratchTables(docs.sparkSession, "language-model") as scratch:
        subwords = scratch.keep(tokenize_documents(docs, tokenizer_json, end_id))
        model, gains = fit_language_model(
            subwords.filter(train_filter), end_id + 1, config
        )
        return materialize(score_subwords(subwords, model, scratch.keep(gains)))


def tokenize_documents(docs: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    """Return ``doc_id`` and token ``ids``, packed in the smallest dtype and terminated by ``end_id``, the largest id."""
    encode = make_subword_encoder(docs.sparkSession, tokenizer_json, end_id)

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = encode(pc.ascii_lower(batch["text"]))
        return {
            "doc_id": batch["doc_id"],
            "ids": to_binary_array(ids.astype(np.min_scalar_type(end_id)), offsets),
        }

    return map_slices(select_texts(docs), tokenize_batch, "doc_id long, ids binary")


def fit_language_model(
    subwords: DataFrame,
    vocab_size: int,
    config: ModelConfig = ModelConfig(),
    seed: int = 0,
) -> tuple[LanguageModel, DataFrame]:
    """Fit a model and its rare bigram gains on the full materialized output of :func:`tokenize_documents`.

    The weights depend slightly on the input partitioning. Only unseen ids share an embedding row, the last one.
    """
    counts = _count_occurrences(subwords, vocab_size, lambda ids: ids, vocab_size)
    config = replace(
        config, rows=max(config.rows, _COMMON_ROWS + 1, np.count_nonzero(counts) + 1)
    )
    rows = np.minimum(np.argsort(np.argsort(-counts, kind="stable")), config.rows - 1)
    clipped_rows = np.minimum(rows, _COMMON_ROWS)
    matrix_dim = _COMMON_ROWS + 1
    bigram_counts = _count_occurrences(
        subwords,
        vocab_size,
        lambda ids: (current := clipped_rows[ids]) * matrix_dim + np.roll(current, 1),
        matrix_dim**2,
    )
    bigram_counts = bigram_counts.reshape(matrix_dim, matrix_dim)[:-1]
    row_classes = _assign_row_classes(subwords, rows, bigram_counts, config)
    classes = row_classes[rows]
    counts = counts + SMOOTHING
    class_counts = np.bincount(classes, counts, config.classes) + 1e-9
    within_class_probs = counts / class_counts[classes]

    weights = init_weights(config, class_counts / class_counts.sum(), seed)
    # Training does not use the lifts, so avoid sending them to the training tasks.
    model = LanguageModel(
        weights, rows, classes, np.log(within_class_probs), np.empty(0)
    )
    bucket = pmod(
        xxhash64("doc_id", lit(seed)), lit(sum(size for size, _ in TRAINING_PHASES))
    )
    first_bucket = 0
    for size, learning_rate in TRAINING_PHASES:
        model = _train_phase(
            subwords.filter(bucket.between(first_bucket, first_bucket + size - 1)),
            model,
            learning_rate,
        )
        first_bucket += size

    class_offsets = classes * config.rows
    row_probs = np.bincount(rows, within_class_probs, config.rows)
    totals = _count_occurrences(
        subwords,
        vocab_size,
        lambda ids: class_offsets[ids] + np.roll(rows[ids], 1),
        config.classes * config.rows,
    )
    totals = totals.reshape(config.classes, config.rows)
    common = slice(_COMMON_ROWS)
    lifts = log_lifts(
        bigram_counts[:, common],
        row_classes[common],
        row_probs[common],
        totals[:, common],
    )
    backoffs = -np.log1p(totals / PRIOR_OBSERVATIONS, dtype=np.float32)
    return model._replace(
        log_lifts=lifts, log_backoffs=backoffs
    ), _compute_bigram_gains(_extract_rare_bigrams(subwords, rows), row_probs)


def log_lifts(
    bigram_counts: np.ndarray,
    classes: np.ndarray,
    row_probs: np.ndarray,
    totals: np.ndarray | None = None,
) -> np.ndarray:
    """Compute the log lift on each row's within-class probability from ``bigram_counts[row, previous]``.

    ``totals[class, previous]`` holds the class counts. It is required if the classes have rows outside ``bigram_counts``.
    """
    totals = (
        scatter_add_rows(classes, bigram_counts, classes.max() + 1)
        if totals is None
        else totals
    )
    expected = row_probs[:, None] * (totals[classes] + PRIOR_OBSERVATIONS)
    observed = bigram_counts + PRIOR_OBSERVATIONS * row_probs[:, None]
    return np.log(
        np.divide(observed, expected, out=np.ones_like(observed), where=expected > 0),
        dtype=np.float32,
    )


def score_subwords(
    subwords: DataFrame, model: LanguageModel, gains: DataFrame
) -> DataFrame:
    """Score :func:`tokenize_documents` output, returning ``doc_id``, ``n_subwords`` and ``score`` (log10 probability).

    Consecutive windows overlap by a quarter. The overlap is used only as context, so each token is scored once.
    """

    def score_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = _unpack_ids(batch["ids"], len(model.rows))
        return {
            "doc_id": batch["doc_id"],
            "n_subwords": np.diff(offsets),
            "score": score_ids(model, ids, offsets),
        }

    scores = map_slices(
        subwords,
        score_batch,
        "doc_id long, n_subwords long, score double",
        "ids",
        _BYTES_AT_ONCE,
    )
    matched_bigrams = salted_join(
        _extract_rare_bigrams(subwords, model.rows),
        gains,
        ["pair"],
        "inner",
        ["doc_id"],
    )
    doc_gains = matched_bigrams.groupBy("doc_id").agg(F.sum("gain").alias("gain"))
    score = col("score") + coalesce("gain", lit(0.0))
    return scores.join(doc_gains, "doc_id", "left").select(
        "doc_id", "n_subwords", score.alias("score")
    )


def score_ids(model: LanguageModel, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the log10 probability of each document in a batch, excluding rare bigram gains."""
    current_rows = model.rows.take(ids)
    num_common = len(model.log_lifts)
    previous_rows = np.roll(current_rows, 1)
    lifts = model.log_lifts.take(current_rows * num_common + previous_rows, mode="clip")
    rare_positions = np.flatnonzero(
        np.maximum(current_rows, previous_rows) >= num_common
    )
    lifts[rare_positions] = model.log_backoffs[
        model.classes[ids[rare_positions]], previous_rows[rare_positions]
    ]
    scores = segment_sums(model.log_shares.take(ids) + lifts, offsets)
    for doc_indices, rows, targets, mask in _iter_window_batches(
        model, ids, offsets, overlap=len(model.weights["positions"]) // 4
    ):
        np.add.at(
            scores,
            doc_indices,
            np.vecdot(log_probabilities(model.weights, rows, targets), mask).astype(
                float
            ),
        )
    return scores / np.log(10)


def _iter_window_batches(
    model: LanguageModel,
    ids: np.ndarray,
    offsets: np.ndarray,
    overlap: int,
    shuffled: bool = False,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield minibatches of windows as (document indices, input rows, target classes, non-padding mask)."""
    context_len = len(model.weights["positions"])
    window_counts = np.maximum(
        -(-(np.diff(offsets) - overlap) // (context_len - overlap)), 1
    )
    doc_indices = lengths_to_segment_ids(window_counts)
    window_indices = concat_ranges(0, window_counts)
    starts = offsets[doc_indices] + window_indices * (context_len - overlap)
    target_starts = np.where(window_indices > 0, overlap, 0)
    lengths = np.minimum(offsets[doc_indices + 1] - starts, context_len)
    masks = np.tri(context_len + 1, context_len, -1, bool)
    # Every document ends with the end token, so it also serves as the start token of the next document.
    padded = np.concatenate([ids[-1:], ids, np.zeros(context_len, ids.dtype)])
    rows, targets = (
        sliding_window_view(lookup.take(padded), context_len)
        for lookup in (model.rows, model.classes)
    )

    order = (
        np.random.default_rng(len(ids)).permutation(len(starts))
        if shuffled
        else np.arange(len(starts))
    )
    for target_start in sorted({0, overlap}):
        group, batch_size = order[target_starts[order] == target_start], max(
            1, _TOKENS_AT_ONCE // context_len
        )
        for batch in (
            group[start : start + batch_size]
            for start in range(0, len(group), batch_size)
        ):
            yield doc_indices[batch], rows[starts[batch]], targets[
                starts[batch] + 1, target_start:
            ], masks[lengths[batch], target_start:]


def _train_phase(
    subwords: DataFrame, model: LanguageModel, learning_rate: float
) -> LanguageModel:
    def train_partition(documents: _Documents) -> np.ndarray:
        weights = {name: values.copy() for name, values in model.weights.items()}
        num_tokens = 0
        embeddings = weights["subwords"]
        local_indices = np.zeros(len(weights["subwords"]), np.int64)
        optimizer = Adam(weights)
        embedding_optimizer = SparseAdam(embeddings)
        for ids, offsets in documents:
            num_tokens += len(ids)
            for _, rows, *targets_and_mask in _iter_window_batches(
                model, ids, offsets, overlap=0, shuffled=True
            ):
                # Update only the embeddings used in this minibatch rather than the whole vocabulary.
                active_rows = np.flatnonzero(np.bincount(rows.ravel()) > 0)
                local_indices[active_rows] = np.arange(len(active_rows))
                gradients = compute_gradients(
                    weights | {"subwords": embeddings.take(active_rows, 0)},
                    local_indices.take(rows),
                    *targets_and_mask,
                )
                embedding_optimizer.step(
                    active_rows, gradients.pop("subwords"), learning_rate
                )
                optimizer.step(gradients, learning_rate)
        return num_tokens * np.concatenate([[1.0], *map(np.ravel, weights.values())])

    sizes = [values.size for values in model.weights.values()]
    totals = _sum_over_partitions(
        subwords, len(model.rows), train_partition, 1 + sum(sizes)
    )
    total_tokens, *weighted_sums = np.split(totals, np.cumsum([1, *sizes[:-1]]))
    if not total_tokens:
        return model
    means = (
        (weighted_sum / total_tokens).astype(np.float32)
        for weighted_sum in weighted_sums
    )
    return model._replace(
        weights={
            name: next(means).reshape(old.shape) for name, old in model.weights.items()
        }
    )


def _count_occurrences(
    subwords: DataFrame,
    vocab_size: int,
    bin_fn: Callable[[np.ndarray], np.ndarray],
    num_bins: int,
) -> np.ndarray:
    def count_partition(documents: _Documents) -> np.ndarray:
        counts = np.zeros(num_bins)
        for ids, _ in documents:
            np.add.at(counts, bin_fn(ids), 1.0)
        return counts

    return _sum_over_partitions(subwords, vocab_size, count_partition, num_bins)


def _sum_over_partitions(
    subwords: DataFrame,
    vocab_size: int,
    aggregate_fn: Callable[[_Documents], np.ndarray],
    size: int,
) -> np.ndarray:
    """Reduce each partition to a vector of ``size`` doubles, then sum the vectors by tree aggregation."""

    def vector_to_batches(vector: np.ndarray) -> Iterator[pa.RecordBatch]:
        if vector.any():
            yield pa.record_batch({"vector": [vector.tobytes()]})

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            ids[chunk_slice]
            for (ids,) in batches
            for chunk_slice in text_slices(ids, _BYTES_AT_ONCE)
        )
        yield from vector_to_batches(
            aggregate_fn(_unpack_ids(chunk, vocab_size) for chunk in chunks)
        )

    def sum_vectors(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        vectors = (
            np.frombuffer(vector.as_buffer())
            for batch in batches
            for vector in batch["vector"]
        )
        return sum(vectors, np.zeros(size))

    partial_sums = subwords.select("ids").mapInArrow(
        aggregate_partition, "vector binary"
    )
    num_partitions = subwords.rdd.getNumPartitions()
    while num_partitions > 1:
        num_partitions = -(-num_partitions // _FAN_IN)
        partial_sums = partial_sums.repartition(num_partitions).mapInArrow(
            lambda batches: vector_to_batches(sum_vectors(batches)), "vector binary"
        )
    return sum_vectors(partial_sums.toArrow().to_batches())


def _extract_rare_bigrams(subwords: DataFrame, rows: np.ndarray) -> DataFrame:
    """Return ``doc_id`` and ``pair`` for each bigram with a rare token. The high 32 bits hold the second token's row."""

    def process_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = _unpack_ids(batch["ids"], len(rows))
        is_rare = (rows >= _COMMON_ROWS).take(ids)
        positions = np.flatnonzero(is_rare | np.roll(is_rare, 1))
        bigrams = rows[ids[positions]] << 32 | rows[ids[positions - 1]]
        bigram_offsets = np.searchsorted(positions, offsets)
        return {
            "doc_id": batch["doc_id"],
            "pairs": pa.ListArray.from_arrays(bigram_offsets.astype(np.int32), bigrams),
        }

    doc_bigrams = map_slices(
        subwords, process_batch, "doc_id long, pairs array<long>", "ids", _BYTES_AT_ONCE
    )
    return doc_bigrams.select("doc_id", explode("pairs").alias("pair"))


def _compute_bigram_gains(bigrams: DataFrame, row_probs: np.ndarray) -> DataFrame:
    """Compute the ``gain`` per distinct ``pair``: how much its count adds to the second token's log10 probability."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for bigram_keys, counts in batches:
            prior = PRIOR_OBSERVATIONS * row_probs[bigram_keys.to_numpy() >> 32]
            yield pa.record_batch(
                {"pair": bigram_keys, "gain": np.log10(1 + counts.to_numpy() / prior)}
            )

    return (
        bigrams.groupBy("pair")
        .count()
        .mapInArrow(process_partition, "pair long, gain double")
    )


def _assign_row_classes(
    subwords: DataFrame,
    rows: np.ndarray,
    bigram_counts: np.ndarray,
    config: ModelConfig,
) -> np.ndarray:
    """Cluster common rows by ``bigram_counts``, then assign each rare row to the class that best fits its predecessors."""
    common_classes = _cluster_rows(bigram_counts, config.classes)
    centroids = (
        scatter_add_rows(common_classes, bigram_counts, config.classes) + SMOOTHING
    )
    log_centroids = np.log(centroids / centroids.sum(1, keepdims=True))

    def sum_log_likelihoods(documents: _Documents) -> np.ndarray:
        log_likelihoods = np.zeros((config.classes, config.rows))
        for ids, _ in documents:
            positions = np.flatnonzero((rows >= _COMMON_ROWS).take(ids))
            current_rows = rows[ids[positions]]
            previous_rows = np.minimum(rows[ids[positions - 1]], _COMMON_ROWS)
            for class_log_likelihoods, log_centroid in zip(
                log_likelihoods, log_centroids, strict=True
            ):
                np.add.at(
                    class_log_likelihoods,
                    current_rows,
                    log_centroid.take(previous_rows),
                )
        return log_likelihoods.ravel()

    log_likelihoods = _sum_over_partitions(
        subwords, len(rows), sum_log_likelihoods, config.classes * config.rows
    ).reshape(config.classes, config.rows)
    return np.concatenate(
        [common_classes, log_likelihoods[:, len(common_classes) :].argmax(0)]
    )


def _cluster_rows(
    bigram_counts: np.ndarray, num_classes: int, num_iterations: int = 20
) -> np.ndarray:
    """Assign rows with similar count distributions to the same class. Rows must be in descending frequency order."""
    centroids = bigram_counts[:num_classes]
    for _ in range(num_iterations):
        smoothed = centroids + SMOOTHING
        assignments = np.argmax(
            bigram_counts @ np.log(smoothed / smoothed.sum(1, keepdims=True)).T, 1
        )
        centroids = scatter_add_rows(assignments, bigram_counts, num_classes)
    # The network cannot distinguish members of a class, so give empty classes to the most frequent rows that share one.
    used_classes, first_indices = np.unique(
        assignments[bigram_counts.any(1)], return_index=True
    )
    empty_classes = np.setdiff1d(np.arange(num_classes), used_classes)
    candidate_rows = np.delete(np.flatnonzero(bigram_counts.any(1)), first_indices)
    assignments[candidate_rows[: len(empty_classes)]] = empty_classes[
        : len(candidate_rows)
    ]
    return assignments


def _unpack_ids(packed: pa.Array, vocab_size: int) -> tuple[np.ndarray, np.ndarray]:
    (data, offsets), dtype = get_string_buffers(packed), np.min_scalar_type(
        vocab_size - 1
    )
    return data.view(dtype).astype(np.int64), offsets // dtype.itemsize
