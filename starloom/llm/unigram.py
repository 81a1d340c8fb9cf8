"""A smoothed word unigram model, used as a baseline for language model scores.

Words are counted by their 64-bit hashes. The most frequent words would be hot keys in a join, so
they are looked up in a size-limited broadcast. All other words are joined to the counts table.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, floor, lit, log2

from starloom.llm.arrays import segment_sums
from starloom.llm.corpus import Columns, map_slices, text_slices, select_texts
from starloom.llm.words import Words, hash_words_from_texts
from starloom.operators.skew import salted_join
from starloom.sources.storage import ScratchTables, materialize


def unigram_scores(
    docs_df: DataFrame,
    train_filter: Column,
    smoothing: float = 0.1,
    broadcast_words: int = 2**20,
) -> DataFrame:
    """Count tokens in the documents whose ``doc_id`` satisfies ``train_filter``, then score all documents.

    Texts are split on ASCII whitespace, with A to Z lowercased and one end-of-text token added. Returns
    ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` and ``base_score``, the
    log10 probability with ``smoothing`` added to every count, including that of a single unknown token.
    A null or empty text has only the end-of-text token. Rows with a null id are dropped, duplicate ids
    count once, and empty input returns no rows. ``broadcast_words`` does not affect the result.
    """
    texts_df = select_texts(docs_df)
    with ScratchTables(docs_df.sparkSession, "unigram") as scratch:
        partial_counts_df = (
            texts_df.filter(train_filter)
            .select("text")
            .mapInArrow(_count_words, "word long, count long")
        )
        counts_df = scratch.keep(
            partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
        )
        n_end_tokens = texts_df.filter(train_filter).count()
        # Build a histogram of word frequencies with power-of-two buckets.
        buckets = (
            counts_df.groupBy(floor(log2("count")).alias("level"))
            .agg(count("*"), F.sum("count"))
            .collect()
        )
        n_train_tokens = n_end_tokens + sum(bucket[2] for bucket in buckets)
        vocab_size = bool(n_end_tokens) + sum(bucket[1] for bucket in buckets)
        min_level = next(
            n
            for n in range(65)
            if sum(n_words for level, n_words, _ in buckets if level >= n)
            <= broadcast_words
        )

        is_frequent = floor(log2("count")) >= min_level
        frequent_scores_df = scratch.keep(
            _score_frequent_words(
                texts_df, counts_df.filter(is_frequent).toArrow(), smoothing
            )
        )
        rare_df = frequent_scores_df.select("doc_id", explode("rare").alias("word"))
        rare_df = salted_join(
            rare_df, counts_df.filter(~is_frequent), ["word"], "inner", ["doc_id"]
        )
        rare_scores_df = rare_df.selectExpr(
            "doc_id",
            "0 AS words",
            "1 AS known",
            f"log10(count / {smoothing}D + 1) AS gain",
        )
        partial_scores_df = frequent_scores_df.drop("rare").unionByName(rare_scores_df)

        # Start every token at the unknown-token log probability, then add the gain for tokens seen in training.
        n_tokens = F.sum("words") + 1
        unknown_log_prob = math.log10(
            smoothing / (n_train_tokens + smoothing * (vocab_size + 1))
        )
        return materialize(
            partial_scores_df.groupBy("doc_id").agg(
                n_tokens.alias("n_tokens"),
                (F.sum("known") + int(n_end_tokens > 0)).alias("n_known"),
                lit(n_train_tokens).cast("long").alias("train_tokens"),
                (
                    n_tokens * unknown_log_prob
                    + F.sum("gain")
                    + math.log10(n_end_tokens / smoothing + 1)
                ).alias("base_score"),
            )
        )


def _tokenize_and_hash(texts: pa.Array) -> tuple[Words, np.ndarray]:
    hashes, offsets = hash_words_from_texts(pc.ascii_lower(texts))
    encoded = pa.array(hashes.view(np.int64)).dictionary_encode()
    return (
        Words(encoded.dictionary, encoded.indices.to_numpy(), offsets),
        encoded.dictionary.to_numpy(),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (texts,) in batches:
        tokenized = (
            _tokenize_and_hash(texts[text_slice]) for text_slice in text_slices(texts)
        )
        partial_counts = [
            pa.table({"word": hashes, "count": np.bincount(words.codes)})
            for words, hashes in tokenized
        ]
        batch_counts = (
            pa.concat_tables(partial_counts)
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        yield from batch_counts.rename_columns(["word", "count"]).to_batches()


def _score_frequent_words(
    texts_df: DataFrame, frequent_counts: pa.Table, smoothing: float
) -> DataFrame:
    frequent_counts = frequent_counts.sort_by("word")
    gains = np.log10(frequent_counts["count"].to_numpy() / smoothing + 1)
    # Append a zero-gain sentinel to keep searchsorted indices in bounds.
    broadcast_gains = texts_df.sparkSession.sparkContext.broadcast(
        (np.append(frequent_counts["word"], 2**63 - 1), np.append(gains, 0))
    )

    def score_batch(batch: pa.RecordBatch) -> Columns:
        (words, hashes), (keys, values) = (
            _tokenize_and_hash(batch["text"]),
            broadcast_gains.value,
        )
        order = np.argsort(hashes)
        positions = np.empty(len(hashes), np.int64)
        positions[order] = np.searchsorted(keys, hashes[order])
        token_gains = (values[positions] * (keys[positions] == hashes))[words.codes]
        rare_indices = np.flatnonzero(token_gains == 0)
        rare_offsets = np.searchsorted(rare_indices, words.offsets)
        return {
            "doc_id": batch["doc_id"],
            "words": np.diff(words.offsets),
            "known": np.diff(words.offsets - rare_offsets),
            "gain": segment_sums(token_gains, words.offsets),
            "rare": pa.ListArray.from_arrays(
                rare_offsets, hashes[words.codes[rare_indices]]
            ),
        }

    return map_slices(
        texts_df,
        score_batch,
        "doc_id long, words long, known long, gain double, rare array<long>",
    )
