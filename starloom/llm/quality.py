"""Document quality scoring that combines a text classifier with a site-level prior.

A logistic regression scores each document from its text features. The scores, or labels where available,
are aggregated by path and host. A hierarchical model then shrinks each path towards its host and each
host towards the corpus mean, with stronger shrinkage for smaller groups. The between-site variance at
each level is estimated from the same aggregates by the method of moments (empirical Bayes). Finally,
the classifier's prior is replaced with a leave-one-out estimate for the document's path.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    log,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    tanh,
    try_parse_url,
    var_pop,
    xxhash64,
)

from starloom.llm.arrays import (
    get_string_buffers,
    run_start_mask,
    lengths_to_segment_ids,
    rolling_hashes,
    segment_sums,
)
from starloom.llm.corpus import Columns, map_slices, select_texts
from starloom.llm.learning import bounded_sample, clean_labels, sigmoid
from starloom.llm.words import split_words
from starloom.operators.broadcasts import adaptive_broadcast_join
from starloom.sources.storage import ScratchTables, materialize

# Byte classes whose frequencies are features: uppercase letters, digits, prose punctuation, other symbols and newlines.
BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:?'\"()-",
    b"!#$%&*+/<=>@[\\]^_`{|}~",
    b"\n",
)
# Quantiles used as knots in each feature's piecewise linear effect.
_KNOTS = (0.03, 0.25, 0.75, 0.95)
# Prior strength is a document pseudo-count between 1 and this cap, which applies when there is no between-site variance.
_MAX_PRIOR_STRENGTH = 1e9


class _HierarchicalPrior(NamedTuple):
    """The corpus-wide fraction of good documents, and the host and path prior strengths as document pseudo-counts."""

    mean: float
    host_strength: float
    path_strength: float


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return a URL's host, without a leading "www.", and its top-level directory. Each is null if missing."""
    host = regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")
    return host, nullif(
        regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]+)/", 1), lit("")
    )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    max_examples: int = 50_000,
) -> DataFrame:
    """Estimate the probability that each document is good, training on ``labels`` (``doc_id``, ``label`` 1 or 0).

    Returns that probability as ``score``, the classifier's ``text_score``, and the posterior fractions of good
    documents, ``host_quality`` and ``path_quality``. The classifier is fitted on at most ``max_examples``
    labelled documents; the site posteriors use all documents and all labels.

    A null host or path forms its own group. Null labels are ignored, and with no labels every score is
    0.5. Null text is scored as an empty string. Rows with a null id are dropped, rows are deduplicated
    by id, and empty input returns no rows.
    """
    texts = select_texts(
        docs, xxhash64(host).alias("host"), xxhash64(path).alias("path")
    )
    with ScratchTables(docs.sparkSession, "quality") as scratch:
        features = map_slices(
            texts,
            _extract_text_features,
            "doc_id long, host long, path long, statistics array<float>",
        )
        features = scratch.keep(features.join(clean_labels(labels), "doc_id", "left"))
        examples = bounded_sample(
            features.filter(col("label").isNotNull()), max_examples
        )
        predictions = scratch.keep(
            features.withColumn(
                "text_score",
                _sigmoid(
                    _fit_logistic_regression(
                        examples.select("statistics", "label").toArrow()
                    )
                ),
            )
            .withColumn("evidence", coalesce("label", "text_score"))
            .drop("statistics", "label")
        )
        sites, global_mean = _compute_site_posteriors(predictions, scratch)
        leave_one_out_good = (
            col("good") - col("evidence") + col("strength") * col("expected")
        )
        prior = leave_one_out_good / (col("documents") - 1 + col("strength"))
        score = _sigmoid(
            _logit(col("text_score")) + _logit(prior) - _logit(lit(global_mean))
        )
        joined = adaptive_broadcast_join(
            predictions, sites, ["host", "path"], "inner", ["doc_id"]
        )
        return materialize(
            joined.select(
                "doc_id",
                score.alias("score"),
                "text_score",
                "host_quality",
                "path_quality",
            )
        )


def _compute_site_posteriors(
    predictions: DataFrame, scratch: ScratchTables
) -> tuple[DataFrame, float]:
    """Return the host and path posteriors for each path, along with the corpus mean.

    ``expected`` and ``strength`` are the path's prior mean and pseudo-count, estimated from all other paths.
    """
    paths = scratch.keep(
        predictions.groupBy("host", "path").agg(
            count("*").cast("double").alias("documents"),
            F.sum("evidence").alias("good"),
            (var_pop("evidence") * count("*")).alias("scatter"),
        )
    )
    prior = _estimate_hierarchical_prior(paths)
    paths = _weight_paths(paths, prior.path_strength)
    hosts = paths.groupBy("host").agg(
        (F.sum("weight") + prior.host_strength).alias("host_weight"),
        (F.sum("weighted_good") + prior.host_strength * prior.mean).alias("host_good"),
    )
    leave_one_out_weight = col("host_weight") - col("weight")
    sites = adaptive_broadcast_join(
        paths, hosts, ["host"], "inner", ["path"]
    ).withColumns(
        {
            "host_quality": col("host_good") / col("host_weight"),
            "expected": (col("host_good") - col("weighted_good"))
            / leave_one_out_weight,
            "strength": 1 / (1 / prior.path_strength + 1 / leave_one_out_weight),
        }
    )
    path_quality = (col("good") + col("strength") * col("expected")) / (
        col("documents") + col("strength")
    )
    return scratch.keep(sites.withColumn("path_quality", path_quality)), prior.mean


def _weight_paths(paths: DataFrame, path_strength: float) -> DataFrame:
    """Weight each path's contribution to its host. The weight saturates at ``path_strength`` documents."""
    weight = 1 / (1 / col("documents") + 1 / path_strength)
    return paths.withColumns(
        {"weight": weight, "weighted_good": weight * col("good") / col("documents")}
    )


def _estimate_hierarchical_prior(paths: DataFrame) -> _HierarchicalPrior:
    n_paths, n_docs, n_good, within_ss = paths.agg(
        count("*"), *map(F.sum, ("documents", "good", "scatter"))
    ).first()
    if not n_paths:
        return _HierarchicalPrior(0.5, _MAX_PRIOR_STRENGTH, _MAX_PRIOR_STRENGTH)
    mean = n_good / n_docs
    # Add one maximum-variance pseudo-observation so this stays defined when every path has a single document.
    within_var = (within_ss + mean * (1 - mean)) / (n_docs - n_paths + 1)
    path_strength = _estimate_prior_strength(
        paths.select("host", "documents", "good"), within_var
    )
    hosts = (
        _weight_paths(paths, path_strength)
        .groupBy("host")
        .agg(F.sum("weight"), F.sum("weighted_good"))
    )
    return _HierarchicalPrior(
        mean,
        _estimate_prior_strength(hosts.withColumn("host", lit(0)), within_var),
        path_strength,
    )


def _estimate_prior_strength(groups: DataFrame, within_var: float) -> float:
    """Estimate the ratio of within-group to between-group variance (DerSimonian and Laird, 1986).

    ``groups`` has the columns (parent, size, good), in that order. Only groups that share a parent are compared.
    """
    size, good = col("size"), col("good")
    parents = (
        groups.toDF("parent", "size", "good")
        .groupBy("parent")
        .agg(
            (
                F.sum(good * good / size)
                - F.sum(good) ** 2 / F.sum(size)
                - (count("*") - 1) * within_var
            ).alias("excess"),
            (F.sum(size) - F.sum(size * size) / F.sum(size)).alias("scale"),
        )
    )
    excess, scale = parents.agg(F.sum("excess"), F.sum("scale")).first()
    return (
        min(max(within_var * scale / excess, 1.0), _MAX_PRIOR_STRENGTH)
        if excess > 1e-6 and scale > 1e-6
        else _MAX_PRIOR_STRENGTH
    )


def _extract_text_features(batch: pa.RecordBatch) -> Columns:
    """Compute document-level features that apply to any language with space-delimited words."""
    (data, offsets), words = get_string_buffers(batch["text"]), split_words(
        batch["text"]
    )
    byte_counts = np.maximum(np.diff(offsets), 1)
    word_counts = np.maximum(np.diff(words.offsets), 1)
    histograms = np.stack(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    doc_prefixes = lengths_to_segment_ids(np.diff(words.offsets)).astype(
        np.uint64
    ) << np.uint64(40)

    def mean_per_doc(word_values: np.ndarray) -> np.ndarray:
        return segment_sums(word_values, words.offsets) / word_counts

    def duplicate_ngram_fraction(n: int) -> np.ndarray:
        # Pad the end of each text so that n-grams never cross document boundaries.
        padded = np.insert(words.codes + 1, np.repeat(words.offsets[1:], n), 0)
        ngram_hashes = rolling_hashes(padded, n)[np.flatnonzero(padded)]
        return mean_per_doc(
            ~run_start_mask(np.sort(doc_prefixes | ngram_hashes >> np.uint64(24)))
        )

    features = [
        *(
            histograms[:, list(byte_class)].sum(1) / byte_counts
            for byte_class in BYTE_CLASSES
        ),
        np.log(word_counts),
        np.log1p(mean_per_doc(word_lengths)),
        mean_per_doc(word_lengths <= 3),
        duplicate_ngram_fraction(1),
        duplicate_ngram_fraction(3),
    ]
    vectors = pa.FixedSizeListArray.from_arrays(
        np.stack(features, 1, dtype=np.float32).ravel(), len(features)
    )
    passthrough = {name: batch[name] for name in ("doc_id", "host", "path")}
    return {**passthrough, "statistics": vectors.cast(pa.list_(pa.float32()))}


def _fit_logistic_regression(examples: pa.Table) -> Column:
    """Fit a ridge logistic regression, piecewise linear in each feature, and return its log-odds expression."""
    if not len(examples):
        return lit(0.0)
    labels = examples["label"].to_numpy()
    features = (
        pc.list_flatten(examples["statistics"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(labels), -1)
    )
    knots = np.vstack(
        [np.zeros(features.shape[1]), np.quantile(features, _KNOTS, axis=0)]
    )
    scales = np.tile(features.std(0) + 1e-3, len(knots))
    hinges = np.maximum(features[:, None] - knots, 0).reshape(len(labels), -1)
    means = hinges.mean(0)
    design_matrix = np.column_stack([np.ones(len(labels)), (hinges - means) / scales])

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(50):
        probs = sigmoid(design_matrix @ weights)
        hessian = (design_matrix.T * (probs * (1 - probs))) @ design_matrix + np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, design_matrix.T @ (labels - probs) - weights)
        weights += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break

    slopes = weights[1:] / scales
    terms = [
        f"{float(slope)!r}D * greatest(statistics[{index}] - {float(knot)!r}D, 0D)"
        for ((_, index), knot), slope in zip(np.ndenumerate(knots), slopes, strict=True)
    ]
    return expr(" + ".join(terms)) + float(weights[0] - slopes @ means)


def _sigmoid(logit: Column) -> Column:
    return tanh(logit / 2) / 2 + 0.5


def _logit(probability: Column) -> Column:
    return log(probability + 1e-9) - log(1 + 1e-9 - probability)
