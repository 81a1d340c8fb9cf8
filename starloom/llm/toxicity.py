"""Toxicity scoring with a bidirectional gated recurrent network over word and character features.

Each word is represented by its own embedding concatenated with the sum of its character n-gram
embeddings, so unseen inflections and compounds still contribute. Texts are split into overlapping
windows and take the maximum window score, so one toxic passage flags a document of any length.

The network is trained on a bounded sample of labelled documents. Labels are document-level, so
each step backpropagates only through the document's highest-scoring window.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, octet_length, xxhash64

from starloom.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from starloom.llm.corpus import (
    deduplicate_documents,
    text_slices,
    select_texts,
    sanitized_text,
)
from starloom.llm.learning import Adam, Weights, bounded_sample, clean_labels, sigmoid
from starloom.llm.recurrent import compute_gradients, init_weights, window_logits
from starloom.llm.spelling import (
    VECTOR_SIZE,
    init_embeddings,
    update_embeddings,
    encode_vocabulary,
    word_vectors,
)
from starloom.llm.words import Words, split_words_without_punctuation
from starloom.sources.storage import ScratchTables

THRESHOLD = 0.5
WINDOW_WORDS, WINDOW_STEP = 96, 80
HIDDEN_SIZE = 12
_WINDOW_BATCH_SIZE = 256


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters, including per-class limits on sampled documents and bytes."""

    documents_per_class: int = 2_500
    bytes_per_class: int = 8 * 2**20
    steps: int = 200
    documents_per_step: int = 32
    rate: float = 0.02
    embedding_rate: float = 0.05
    seed: int = 0


def fit_toxicity(
    docs_df: DataFrame, labels_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Weights:
    """Train on the documents that ``labels_df`` (``doc_id``, ``label``) marks as toxic (1) or non-toxic (0).

    Null labels are ignored. Returns a dictionary of arrays that can be saved with ``numpy.savez``.
    The model is empty unless both classes have at least one example containing words.
    """
    texts_df = select_texts(docs_df)
    with ScratchTables(docs_df.sparkSession, "toxicity") as scratch:
        valid_labels_df = scratch.keep(
            clean_labels(labels_df).join(
                texts_df.select("doc_id"), "doc_id", "left_semi"
            )
        )
        non_toxic_df, toxic_df = (
            bounded_sample(
                valid_labels_df.filter(f"label = {label}"), config.documents_per_class
            )
            for label in (0, 1)
        )
        sample_df = scratch.keep(
            texts_df.join(broadcast(non_toxic_df.union(toxic_df)), "doc_id")
        )
        within_limit = col("size") <= config.bytes_per_class
        cumulative_size = F.sum("size").over(
            Window.partitionBy("label").orderBy(xxhash64("doc_id"), "doc_id")
        )
        sizes_df = (
            sample_df.withColumn("size", octet_length("text"))
            .filter(within_limit)
            .select("doc_id", cumulative_size.alias("size"))
        )
        examples = sample_df.join(
            broadcast(sizes_df.filter(within_limit)), "doc_id"
        ).toArrow()
    order = pc.sort_indices(examples["doc_id"])
    words = split_words_without_punctuation(
        examples["text"].take(order).combine_chunks()
    )
    # Arrow would otherwise retain the memory used for tokenization, several times the sample size.
    pa.default_memory_pool().release_unused()
    return train_network(words, examples["label"].take(order).to_numpy(), config)


def score_toxicity(docs_df: DataFrame, model: Weights) -> DataFrame:
    """Return each document's ``doc_id`` and a ``score`` from 0 to 1 that depends only on its full text.

    Null texts and texts without words score 0, as do all texts if the model is empty. Rows with a
    null id are dropped, duplicate ids are scored once, and empty input returns no rows.
    """
    return select_texts(docs_df).select(
        "doc_id",
        _score_text_column(docs_df.sparkSession, model, col("text")).alias("score"),
    )


def drop_toxic(
    docs_df: DataFrame, model: Weights, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents whose :func:`score_toxicity` score is below the threshold, with all their columns."""
    return deduplicate_documents(docs_df).filter(
        _score_text_column(docs_df.sparkSession, model, sanitized_text()) < threshold
    )


def train_network(words: Words, labels: np.ndarray, config: TrainingConfig) -> Weights:
    """Train the model on an in-memory sample of texts."""
    rng = np.random.default_rng(config.seed)
    indices_by_class = [
        np.flatnonzero((labels == label) & (np.diff(words.offsets) > 0))
        for label in (0, 1)
    ]
    if not all(map(len, indices_by_class)):
        return {}
    model = init_embeddings(words, labels, rng) | init_weights(
        VECTOR_SIZE, HIDDEN_SIZE, rng
    )
    encoded_vocab = encode_vocabulary(model, words.vocabulary)
    optimizer = Adam(model)
    # Toxic documents are rare. Oversampling to 25% of each batch gives enough signal without overstating their prevalence.
    class_batch_sizes = [
        config.documents_per_step - config.documents_per_step // 4,
        config.documents_per_step // 4,
    ]
    for step in range(config.steps):
        batch_indices = np.concatenate(
            list(map(rng.choice, indices_by_class, class_batch_sizes))
        )
        lengths = np.diff(words.offsets)[batch_indices]
        vocab_indices, codes = np.unique(
            words.codes[concat_ranges(words.offsets[batch_indices], lengths)],
            return_inverse=True,
        )
        vectors = word_vectors(model, encoded_vocab.of(vocab_indices))
        windows, _ = _find_max_logit_windows(
            model, vectors, codes, lengths_to_offsets(lengths)
        )
        weight_grads, input_grads = compute_gradients(
            model, vectors[windows], windows >= 0, labels[batch_indices]
        )
        decay = min(1.0, 2 * (1 - step / config.steps))
        optimizer.step(weight_grads, config.rate * decay)
        embedding_updates = -config.embedding_rate * decay * input_grads[windows >= 0]
        update_embeddings(
            model,
            encoded_vocab.of(vocab_indices[windows[windows >= 0]]),
            embedding_updates,
        )
    return model


def score_texts(model: Weights, texts: pa.Array) -> np.ndarray:
    """Compute toxicity scores for a batch of texts."""
    words = split_words_without_punctuation(texts)
    if not model or not len(words.codes):
        return np.zeros(len(texts))
    vectors = word_vectors(model, encode_vocabulary(model, words.vocabulary))
    _, logits = _find_max_logit_windows(model, vectors, words.codes, words.offsets)
    return sigmoid(logits.astype(np.float64)) * (np.diff(words.offsets) > 0)


def _score_text_column(spark: SparkSession, model: Weights, text_col: Column) -> Column:
    # The vocabulary comes from a bounded sample, which limits the broadcast size (about 30 MB by default).
    broadcast_model = spark.sparkContext.broadcast(model)

    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    score_texts(broadcast_model.value, texts[text_slice])
                    for text_slice in text_slices(texts)
                ]
            )
        )

    return toxicity(text_col)


def _find_max_logit_windows(
    model: Weights, vectors: np.ndarray, codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's highest-scoring window (a column of word codes padded with -1) and its logit."""
    lengths = np.diff(offsets)
    last_start = np.maximum(lengths - WINDOW_WORDS, 0)
    window_counts = -(-last_start // WINDOW_STEP) + 1
    text_ids = lengths_to_segment_ids(window_counts)
    positions = np.arange(WINDOW_WORDS)[:, None]
    padded_codes = np.append(codes, -1)
    starts = offsets[text_ids] + np.minimum(
        concat_ranges(0, window_counts) * WINDOW_STEP, last_start[text_ids]
    )

    def gather_windows(indices: np.ndarray) -> np.ndarray:
        return padded_codes[
            np.where(
                positions < lengths[text_ids[indices]], starts[indices] + positions, -1
            )
        ]

    batches = map(
        gather_windows,
        np.array_split(np.arange(len(starts)), -(-len(starts) // _WINDOW_BATCH_SIZE)),
    )
    logits = np.concatenate(
        [window_logits(model, vectors.take(batch, 0), batch >= 0) for batch in batches]
    )
    max_indices = np.lexsort((-logits, text_ids))[
        lengths_to_offsets(window_counts)[:-1]
    ]
    return gather_windows(max_indices), logits[max_indices]
