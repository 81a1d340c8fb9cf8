"""Forward and backward passes of a causal self-attention network that predicts the next subword's class.

The model is a single-head transformer block: subword and position embeddings, masked attention
with a residual connection, and a feed-forward layer followed by a softmax over the classes. With a
single head, the query and key projections only appear as their product, which is learned directly.

``input_ids`` holds embedding indices with shape (windows, positions). ``targets`` may have fewer positions,
in which case it aligns with the last ones. Logits are base 2.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.introspect import opt_func_info

from starloom.llm.learning import Weights, init_weight_matrix, scatter_add_rows

# Clipping logits to this keeps their exponentials finite, and is much cheaper than subtracting each row's maximum.
_LOGIT_LIMIT = 36.0
# BLAS multiplies matrices of up to this many rows without first copying them into its own layout.
_CHUNK_ROWS = 512
_LN_2 = math.log(2)
# NumPy's exp2 is twice as fast as exp when it has SIMD support (e.g. AVX-512), and half as fast otherwise.
_HAS_FAST_EXP2 = any(
    "baseline" not in loop["current"]
    for loop in opt_func_info("^exp2$").get("exp2", {}).values()
)


@dataclass(frozen=True)
class ModelConfig:
    """Model dimensions. ``rows`` is the embedding table size, which training increases to one row per subword."""

    context: int = 16
    width: int = 16
    hidden: int = 32
    classes: int = 32
    rows: int = 1_024


class _ForwardPass(NamedTuple):
    inputs: np.ndarray
    queries: np.ndarray
    keys: np.ndarray
    attention: np.ndarray
    gathered: np.ndarray
    mixed: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray


def init_weights(config: ModelConfig, class_priors: np.ndarray, seed: int) -> Weights:
    """Initialize the weights so that the untrained model predicts the class priors."""
    rng = np.random.default_rng(seed)
    return {
        "subwords": rng.normal(0, 0.3, (config.rows, config.width)).astype(np.float32),
        "positions": rng.normal(0, 0.1, (config.context, config.width)).astype(
            np.float32
        ),
        "query_key": init_weight_matrix(rng, config.width, config.width)
        / config.width**0.5,
        "value": init_weight_matrix(rng, config.width, config.width),
        "hidden": init_weight_matrix(rng, config.width, config.hidden),
        "output": np.zeros((config.hidden, config.classes), np.float32),
        "bias": np.log2(class_priors, dtype=np.float32),
    }


def log_probabilities(
    weights: Weights, input_ids: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the natural log probability of each target, given the inputs up to its position."""
    exp_logits = _forward(weights, input_ids, targets.shape[1]).odds
    return np.log(
        exp_logits.take(_flat_target_indices(exp_logits, targets))
        / _row_sums(exp_logits)
    )


def compute_gradients(
    weights: Weights, input_ids: np.ndarray, targets: np.ndarray, loss_mask: np.ndarray
) -> Weights:
    """Compute gradients of the mean cross-entropy over positions in ``loss_mask``. Every position needs a target."""
    inputs, queries, keys, attention, context, residual, hidden, grad_logits = _forward(
        weights, input_ids, input_ids.shape[1]
    )
    loss_weights = loss_mask.astype(grad_logits.dtype) * (
        _LN_2 / int(np.count_nonzero(loss_mask))
    )
    grad_logits *= (loss_weights / _row_sums(grad_logits))[..., None]
    grad_logits.ravel()[_flat_target_indices(grad_logits, targets)] -= loss_weights
    grad_hidden = _chunked_matmul(grad_logits, weights["output"].T)
    grad_hidden *= hidden > 0
    grad_residual = _chunked_matmul(grad_hidden, weights["hidden"].T)
    grad_context = _chunked_matmul(grad_residual, weights["value"].T)

    grad_scores = grad_context @ keys
    grad_scores -= _row_sums(grad_context * context)[..., None]
    grad_scores *= attention
    grad_scores *= _LN_2
    grad_queries = grad_scores @ inputs
    grad_inputs = _chunked_matmul(grad_queries, weights["query_key"].T)
    grad_inputs += attention.mT @ grad_context
    grad_inputs += grad_scores.mT @ queries
    grad_inputs += grad_residual
    return {
        "subwords": scatter_add_rows(
            input_ids.ravel(),
            grad_inputs.reshape(input_ids.size, -1),
            len(weights["subwords"]),
        ),
        "positions": grad_inputs.sum(0),
        "query_key": _sum_outer_products(inputs, grad_queries),
        "value": _sum_outer_products(context, grad_residual),
        "hidden": _sum_outer_products(residual, grad_hidden),
        "output": _sum_outer_products(hidden, grad_logits),
        "bias": grad_logits.sum(0).sum(0),
    }


def _forward(
    weights: Weights, input_ids: np.ndarray, num_predictions: int
) -> _ForwardPass:
    inputs = weights["subwords"].take(input_ids, 0)
    inputs += weights["positions"]
    query_inputs = np.ascontiguousarray(inputs[:, -num_predictions:])
    keys = np.ascontiguousarray(inputs.mT)
    queries = _chunked_matmul(query_inputs, weights["query_key"])
    attention = _exponentiate(queries @ keys)
    attention *= np.tri(input_ids.shape[1], dtype=attention.dtype)[-num_predictions:]
    attention /= _row_sums(attention)[..., None]
    context = attention @ inputs
    residual = _chunked_matmul(context, weights["value"])
    residual += query_inputs
    hidden = _chunked_matmul(residual, weights["hidden"])
    hidden.clip(0, np.inf, out=hidden)
    logits = _chunked_matmul(hidden, weights["output"])
    logits += np.tile(weights["bias"], (num_predictions, 1))
    return _ForwardPass(
        inputs,
        queries,
        keys,
        attention,
        context,
        residual,
        hidden,
        _exponentiate(logits),
    )


def _exponentiate(logits: np.ndarray) -> np.ndarray:
    logits.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=logits)
    if _HAS_FAST_EXP2:
        return np.exp2(logits, out=logits)
    logits *= _LN_2
    return np.exp(logits, out=logits)


def _split_chunks(values: np.ndarray) -> np.ndarray:
    return values.reshape(
        -1, math.gcd(values.size // values.shape[-1], _CHUNK_ROWS), values.shape[-1]
    )


def _chunked_matmul(values: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return (_split_chunks(values) @ np.ascontiguousarray(matrix)).reshape(
        *values.shape[:-1], -1
    )


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum the outer products over all positions."""
    return (_split_chunks(left).mT @ _split_chunks(right)).sum(0)


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum the last axis with a matrix-vector product, since NumPy is slow at summing many short rows."""
    return (
        values.reshape(-1, values.shape[-1]) @ np.ones(values.shape[-1], values.dtype)
    ).reshape(values.shape[:-1])


def _flat_target_indices(scores: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each position's target in the flattened ``scores``."""
    return targets + np.arange(0, scores.size, scores.shape[-1]).reshape(targets.shape)
