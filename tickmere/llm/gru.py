"""Bidirectional GRU with attention pooling, and an Adam optimizer to train it.

Arrays have shape (step, feature, window), so every operation is vectorized over a batch of windows. Both
directions are computed together along a leading axis of size two.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    result = np.tanh(values * 0.5)
    result += 1
    result *= 0.5
    return result


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights. Gate order is update, reset, candidate; head order is attention, output."""
    return {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "recurrent": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "heads": rng.normal(0, 0.1, (2, 2, hidden_size)),
        "bias": np.full(1, -2.0),
    }


def _attention_pool(
    weights: Weights, states: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return attention weights, per-step outputs and logits. The output layer is linear, so it can precede pooling."""
    heads = weights["heads"] @ states
    scores, outputs = np.moveaxis(heads[:, 0] + heads[::-1, 1], 1, 0)
    scores = np.where(mask, scores, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    return attention, outputs, (attention * outputs).sum(axis=0) + weights["bias"]


def _compute_hidden_states(
    weights: Weights, inputs: np.ndarray, cache: list | None = None
) -> np.ndarray:
    hidden_size = weights["recurrent"].shape[-1]
    states = np.zeros((len(inputs) + 1, 2, hidden_size, inputs.shape[-1]), inputs.dtype)
    for step, state in enumerate(states[:-1]):
        input_proj = weights["input"] @ inputs[[step, -1 - step]]
        input_proj += weights["gate_bias"]
        hidden_proj = weights["recurrent"] @ state
        gates = sigmoid(
            input_proj[:, : 2 * hidden_size] + hidden_proj[:, : 2 * hidden_size]
        )
        update = gates[:, :hidden_size]
        reset = gates[:, hidden_size:]
        candidate = np.tanh(
            input_proj[:, 2 * hidden_size :] + reset * hidden_proj[:, 2 * hidden_size :]
        )
        np.add(state, update * (candidate - state), out=states[step + 1])
        if cache is not None:
            cache.append(
                (state, update, reset, candidate, hidden_proj[:, 2 * hidden_size :])
            )
    return states[1:]


def compute_logits(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return one logit per window. Steps where ``mask`` is false are padding and get zero attention weight."""
    return _attention_pool(weights, _compute_hidden_states(weights, inputs), mask)[2]


def compute_gradients(
    weights: Weights,
    inputs: np.ndarray,
    mask: np.ndarray,
    loss_grad_fn: Callable[[np.ndarray], np.ndarray],
) -> tuple[Weights, np.ndarray]:
    """Compute the loss gradients with respect to the weights and inputs using backpropagation through time."""
    cache: list = []
    states = _compute_hidden_states(weights, inputs, cache)
    attention, outputs, logits = _attention_pool(weights, states, mask)
    d_logits = loss_grad_fn(logits).astype(inputs.dtype)

    d_outputs = d_logits * attention
    d_heads = np.stack(
        [d_outputs * (outputs - (logits - weights["bias"])), d_outputs], axis=1
    )
    d_heads = np.stack([d_heads, d_heads[::-1]], axis=1)
    grads = {
        name: np.zeros_like(weights[name])
        for name in ("input", "recurrent", "gate_bias")
    }
    grads |= {
        "heads": (d_heads @ states.mT).sum(axis=0),
        "bias": d_logits.sum(keepdims=True),
    }

    d_inputs, d_state = np.zeros_like(inputs), 0
    for step, (prev_state, update, reset, candidate, hidden_proj) in reversed(
        list(enumerate(cache))
    ):
        d_state = d_state + weights["heads"].mT @ d_heads[step]
        d_candidate = d_state * update * (1 - candidate**2)
        d_update = d_state * (candidate - prev_state) * update * (1 - update)
        d_reset = d_candidate * hidden_proj * reset * (1 - reset)
        d_input_proj = np.concatenate([d_update, d_reset, d_candidate], axis=1)
        d_hidden_proj = np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
        grads["input"] += d_input_proj @ inputs[[step, -1 - step]].mT
        grads["recurrent"] += d_hidden_proj @ prev_state.mT
        grads["gate_bias"] += d_input_proj.sum(axis=2, keepdims=True)
        d_forward, d_backward = weights["input"].mT @ d_input_proj
        d_inputs[step] += d_forward
        d_inputs[-1 - step] += d_backward
        d_state = d_state * (1 - update) + weights["recurrent"].mT @ d_hidden_proj
    return grads, d_inputs


class Adam:
    """Adam optimizer (Kingma and Ba) with the default decay rates. Updates the weights in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *value.shape), value.dtype)
            for name, value in weights.items()
        }

    def step(self, grads: Weights, learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, grad in grads.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad * grad - second_moment)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-4)
            )
