"""A bidirectional GRU with attention pooling that outputs one logit per window of words.

``inputs`` has shape (steps, windows, features), and ``mask`` is true at non-padding steps. Both
directions are computed together along a leading axis of size two, and the three gates along another axis.
"""

from typing import NamedTuple

import numpy as np

from starloom.llm.learning import Weights, init_weight_matrix, sigmoid


class _StepCache(NamedTuple):
    before: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise a network with ``hidden_size`` units per direction.

    The gates have no bias terms, so one input feature should be constant.
    """
    return {
        "input": init_weight_matrix(rng, 3, 2, input_size, hidden_size),
        "recurrent": init_weight_matrix(rng, 3, 2, hidden_size, hidden_size) / 2,
        # Projects each hidden state to an attention score and a per-step logit.
        "readout": init_weight_matrix(rng, 2, hidden_size, 2) / 2,
        "bias": np.zeros(1, np.float32),
    }


def window_logits(weights: Weights, inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Run the forward pass and return one logit per window."""
    attention, step_logits = _attention_pool(
        weights, _compute_hidden_states(weights, _stack_bidirectional(inputs)), mask
    )
    return (attention * step_logits).sum(0) + weights["bias"]


def compute_gradients(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Return the gradients of the mean cross-entropy over windows with respect to the weights and the inputs."""
    inputs, cache = _stack_bidirectional(inputs), []
    states = _compute_hidden_states(weights, inputs, cache)
    attention, step_logits = _attention_pool(weights, states, mask)
    pooled = (attention * step_logits).sum(0)
    d_logit = ((sigmoid(pooled + weights["bias"]) - labels) / len(labels)).astype(
        states.dtype
    )
    d_readout = _stack_bidirectional(
        np.stack([attention * (step_logits - pooled), attention], -1) * d_logit[:, None]
    )
    d_states = d_readout @ weights["readout"].mT

    d_x_proj = np.empty((len(cache), 3, *states.shape[1:]), states.dtype)
    d_h_proj, d_state = np.empty_like(d_x_proj), 0
    for t, (prev_state, update, reset, h_proj, candidate) in reversed(
        list(enumerate(cache))
    ):
        d_state = d_state + d_states[t]
        d_candidate = d_state * update * (1 - candidate * candidate)
        d_update = d_state * (candidate - prev_state) * update * (1 - update)
        d_reset = d_candidate * h_proj * reset * (1 - reset)
        d_x_proj[t], d_h_proj[t] = (d_update, d_reset, d_candidate), (
            d_update,
            d_reset,
            d_candidate * reset,
        )
        d_state = d_state * (1 - update) + (d_h_proj[t] @ weights["recurrent"].mT).sum(
            0
        )

    d_weights = {
        "input": (inputs[:, None].mT @ d_x_proj).sum(0),
        "recurrent": (states[:-1, None].mT @ d_h_proj[1:]).sum(0),
        "readout": (states.mT @ d_readout).sum(0),
        "bias": d_logit.sum(keepdims=True),
    }
    d_inputs = (d_x_proj @ weights["input"].mT).sum(1)
    return d_weights, d_inputs[:, 0] + d_inputs[::-1, 1]


def _stack_bidirectional(values: np.ndarray) -> np.ndarray:
    return np.stack([values, values[::-1]], 1)


def _compute_hidden_states(
    weights: Weights, inputs: np.ndarray, cache: list[_StepCache] | None = None
) -> np.ndarray:
    states = np.empty(
        (*inputs.shape[:-1], weights["recurrent"].shape[-1]), inputs.dtype
    )
    state = np.zeros_like(states[0])
    for t, x in enumerate(inputs):
        x_proj = x @ weights["input"]
        h_proj = state @ weights["recurrent"]
        update, reset = sigmoid(x_proj[:2] + h_proj[:2])
        candidate = np.tanh(x_proj[2] + reset * h_proj[2])
        if cache is not None:
            cache.append(_StepCache(state, update, reset, h_proj[2], candidate))
        state = np.add(state, update * (candidate - state), out=states[t])
    return states


def _attention_pool(
    weights: Weights, states: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    readout = states @ weights["readout"]
    readout = readout[:, 0] + readout[::-1, 1]
    scores = np.where(mask, readout[..., 0], -1e9)
    attention = np.exp(scores - scores.max(0))
    return attention / attention.sum(0), readout[..., 1]
