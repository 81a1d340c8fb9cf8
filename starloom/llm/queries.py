"""Queries that run each operator on its full input table in a data directory, with production parameters."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    crc32,
    lit,
    lower,
    lpad,
    make_valid_utf8,
    min_by,
    sha2,
    size,
    struct,
    transform,
)

from starloom.llm.corpus import is_held_out, select_texts
from starloom.llm.decontamination import find_benchmark_matches
from starloom.llm.language_model import train_and_score_corpus
from starloom.llm.lines import remove_repeated_lines
from starloom.llm.packing import chunk_documents, pack_chunks
from starloom.llm.pii import pseudonymise
from starloom.llm.quality import score_quality
from starloom.llm.search import quantize, top_inner_products
from starloom.llm.simhash import find_near_duplicate_groups
from starloom.llm.substrings import remove_repeated_strings
from starloom.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity
from starloom.llm.unigram import unigram_scores
from starloom.sources.catalog import read_table, read_tables

log = logging.getLogger(__name__)

# One in N documents is held out: LABEL_FOLDS for the classifiers, TEXT_FOLDS for the language model.
LABEL_FOLDS, TEXT_FOLDS = 5, 10

# Spark config entry for the surrogate key. Spark redacts entries with "secret" in their name from its logs.
SURROGATE_KEY_SETTING = "spark.starloom.surrogates.secret"
_DEMO_KEY = "for trial runs only"


def training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and ``label_col`` (as ``label``) from the labels table, excluding held-out documents."""
    labels = read_table(spark, data_dir, "labels")
    return labels.filter(~is_held_out(LABEL_FOLDS)).select(
        "doc_id", col(label_col).alias("label")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality and flag which documents to keep, using source as the host and language as the path."""
    docs = read_table(spark, data_dir, "documents")
    labels = training_labels(spark, data_dir, "quality")
    scores = score_quality(docs, labels, host=col("source"), path=col("lang"))
    return scores.withColumns(
        {"keep": col("score") >= 0.5, "held_out": is_held_out(LABEL_FOLDS)}
    )


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings, returning per-document removal counts, remaining ``text`` and its digest.

    The digest is computed on the raw bytes. In ``text``, partially removed UTF-8 characters become U+FFFD.
    """
    return remove_repeated_strings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        _array_sum(transform("spans", lambda span: span["stop"] - span["start"])).alias(
            "n_removed"
        ),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        (size("spans") > 0).alias("has_repeats"),
        make_valid_utf8(col("kept").cast("string")).alias("text"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the match count and the highest-coverage item."""
    docs, benchmark = read_tables(spark, data_dir, "documents", "benchmark")
    best = min_by(
        struct("item_id", "coverage", "reparameterised"),
        struct(-col("coverage"), "item_id"),
    )
    matches = (
        find_benchmark_matches(docs, benchmark)
        .groupBy("doc_id")
        .agg(count("*").alias("n_items"), best.alias("best"))
    )
    return (
        select_texts(docs)
        .join(matches, "doc_id", "left")
        .select(
            "doc_id", col("best").isNotNull().alias("contaminated"), "n_items", "best.*"
        )
        .fillna({"n_items": 0, "coverage": 0.0, "reparameterised": False})
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates generated from the key in ``SURROGATE_KEY_SETTING``."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, _DEMO_KEY)
    if key == _DEMO_KEY:
        log.warning(
            "%s is not set, so anyone can test guesses against these surrogates",
            SURROGATE_KEY_SETTING,
        )
    pseudonymised = pseudonymise(read_table(spark, data_dir, "documents"), key.encode())
    return pseudonymised.withColumn("n_replaced", size("replacements"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for every 50th embedding, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding")).alias("vector")
    )
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under self-attention and unigram models, holding out 10% from both."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(TEXT_FOLDS)
    scores = unigram_scores(docs, ~held_out).join(
        train_and_score_corpus(docs, ~held_out), "doc_id"
    )
    metric_cols = [
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
    ]
    return scores.select("doc_id", held_out.alias("held_out"), *metric_cols)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a network trained without the labels of the 20% holdout set."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_toxicity(
        docs, fit_toxicity(docs, training_labels(spark, data_dir, "toxic"))
    )
    predicted = (col("score") >= THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        is_held_out(LABEL_FOLDS).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each chunk's position and a checksum of its token ids."""
    chunks = chunk_documents(read_table(spark, data_dir, "documents"))
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that duplicate earlier ones, and report the removed runs for each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = remove_repeated_lines(docs, runs_column="removed_runs")
    return cleaned.withColumn("n_removed_lines", _array_sum(col("removed_runs.lines")))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component of near duplicates."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)
