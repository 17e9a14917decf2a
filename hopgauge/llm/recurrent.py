"""NumPy forward and backward passes for a bidirectional GRU with attention pooling.

Inputs have shape (steps, windows, features). Hidden states keep windows on the last axis so that
each gate is contiguous in memory.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]
LossGradient = Callable[[np.ndarray], np.ndarray]

_DIRECTIONS = (slice(None), slice(None, None, -1))


def init_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    """Initialise small random weights. Each direction's gate order is reset, update, candidate."""

    def sample_weights(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)

    return {
        "input": sample_weights(2, 3 * n_hidden, n_inputs),
        "recurrent": sample_weights(2, 3 * n_hidden, n_hidden) / 2,
        "gate_bias": np.zeros((2, 3 * n_hidden, 1), np.float32),
        "attention": np.zeros(2 * n_hidden, np.float32),
        "output": sample_weights(2 * n_hidden),
        "output_bias": np.zeros(1, np.float32),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    result = np.tanh(values * 0.5)
    result += 1
    result *= 0.5
    return result


def compute_window_logits(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return the logit for each window. ``mask`` is true for non-padding steps."""
    return _apply_attention_pooling(
        weights, _compute_hidden_states(weights, inputs, (None, None)), mask
    )[0]


def gradients(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, loss_grad_fn: LossGradient
) -> tuple[Weights, np.ndarray]:
    """Backpropagate the loss gradient from the logits and return weight and input gradients."""
    caches = ([], [])
    states = _compute_hidden_states(weights, inputs, caches)
    logits, attention, step_logits = _apply_attention_pooling(weights, states, mask)
    d_logits = loss_grad_fn(logits).astype(logits.dtype)
    d_step_logits = attention * d_logits
    d_scores = d_step_logits * (step_logits - (attention * step_logits).sum(axis=0))
    grads = {name: np.zeros_like(values) for name, values in weights.items()}
    grads["output_bias"] += d_logits.sum()
    grads["output"] += np.einsum("thw,tw->h", states, d_step_logits)
    grads["attention"] += np.einsum("thw,tw->h", states, d_scores)
    d_states = weights["output"][:, None] * d_step_logits[:, None]
    d_states += weights["attention"][:, None] * d_scores[:, None]
    d_inputs = np.zeros_like(inputs)
    for direction, d_direction_states in enumerate(np.split(d_states, 2, axis=1)):
        order = _DIRECTIONS[direction]
        d_state = 0
        for step, cache in zip(
            range(len(inputs))[order][::-1], reversed(caches[direction])
        ):
            prev_state, reset, update, candidate, hidden_proj = cache
            d_state = d_state + d_direction_states[step]
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_update = d_state * (prev_state - candidate) * update * (1 - update)
            d_reset = d_candidate * hidden_proj * reset * (1 - reset)
            d_input_proj = np.concatenate([d_reset, d_update, d_candidate])
            d_hidden_proj = np.concatenate([d_reset, d_update, d_candidate * reset])
            grads["input"][direction] += d_input_proj @ inputs[step]
            grads["recurrent"][direction] += d_hidden_proj @ prev_state.T
            grads["gate_bias"][direction] += d_input_proj.sum(axis=1, keepdims=True)
            d_inputs[step] += d_input_proj.T @ weights["input"][direction]
            d_state = (
                d_state * update + weights["recurrent"][direction].T @ d_hidden_proj
            )
    return grads, d_inputs


def _compute_hidden_states(
    weights: Weights, inputs: np.ndarray, caches: tuple
) -> np.ndarray:
    """Return the hidden states of both directions at every step.

    If a direction's entry in ``caches`` is a list, each step's activations are appended to it.
    """
    n_steps, n_windows, _ = inputs.shape
    n_hidden = weights["recurrent"].shape[-1]
    states = np.empty((n_steps, 2, n_hidden, n_windows), inputs.dtype)
    for direction, order in enumerate(_DIRECTIONS):
        state = np.zeros((n_hidden, n_windows), inputs.dtype)
        for step in range(n_steps)[order]:
            input_proj = weights["input"][direction] @ inputs[step].T
            input_proj += weights["gate_bias"][direction]
            hidden_proj = weights["recurrent"][direction] @ state
            gates = sigmoid(input_proj[: 2 * n_hidden] + hidden_proj[: 2 * n_hidden])
            reset, update = gates[:n_hidden], gates[n_hidden:]
            candidate = np.tanh(
                input_proj[2 * n_hidden :] + reset * hidden_proj[2 * n_hidden :]
            )
            if caches[direction] is not None:
                caches[direction].append(
                    (state, reset, update, candidate, hidden_proj[2 * n_hidden :])
                )
            state = states[step, direction] = candidate + update * (state - candidate)
    return states.reshape(n_steps, 2 * n_hidden, n_windows)


def _apply_attention_pooling(
    weights: Weights, states: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the pooled logits, the attention weights and the per-step logits before bias."""
    scores = np.where(mask, weights["attention"] @ states, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    step_logits = weights["output"] @ states
    return (
        (attention * step_logits).sum(axis=0) + weights["output_bias"],
        attention,
        step_logits,
    )


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights, damping: float) -> None:
        self._weights = weights
        self._damping = damping
        self._n_steps = 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, grads: Weights, learning_rate: float) -> None:
        """Apply one optimisation step using the given gradients."""
        self._n_steps += 1
        for name, grad in grads.items():
            self._means[name] += 0.1 * (grad - self._means[name])
            self._squares[name] += 0.01 * (grad**2 - self._squares[name])
            mean = self._means[name] / (1 - 0.9**self._n_steps)
            rms = np.sqrt(self._squares[name] / (1 - 0.99**self._n_steps))
            self._weights[name] -= learning_rate * mean / (rms + self._damping)
