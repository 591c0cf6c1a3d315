"""NumPy forward and backward passes for a bidirectional GRU with attention pooling.

Inputs have shape (step, window, feature). Internally the window (batch) axis comes last, so that each gate is
one contiguous slice, and both directions are computed together along a leading axis.
"""

from collections.abc import Mapping

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    """Initialise variance-preserving random weights. The gate order is update, reset, candidate."""
    shapes = {
        "input": (2, 3 * n_hidden, n_inputs),
        "recurrent": (2, 3 * n_hidden, n_hidden),
        "attention": (2 * n_hidden,),
        "output": (2 * n_hidden,),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)
        for name, shape in shapes.items()
    }
    return weights | {
        "gate_bias": np.zeros((2, 3 * n_hidden, 1), np.float32),
        "bias": np.zeros(1, np.float32),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


def logits(weights: Mapping[str, np.ndarray], inputs: np.ndarray) -> np.ndarray:
    """Run the forward pass and return one logit per window."""
    return _attention_pool(weights, _hidden_states(weights, inputs))[-1]


def gradients(
    weights: Mapping[str, np.ndarray], inputs: np.ndarray, labels: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate the mean log loss through time and return its gradients with respect to the weights and inputs."""
    cache = []
    states = _hidden_states(weights, inputs, cache)
    attention, step_logits, pooled_logits = _attention_pool(weights, states)
    d_logits = ((sigmoid(pooled_logits) - labels) / len(labels)).astype(inputs.dtype)
    d_step_logits = attention * d_logits
    d_scores = d_step_logits * (step_logits - (attention * step_logits).sum(0))
    d_states = (
        weights["output"][:, None] * d_step_logits[:, None]
        + weights["attention"][:, None] * d_scores[:, None]
    )
    d_states = _stack_directions(*np.split(d_states, 2, axis=1))

    d_state, d_input_proj, d_hidden_proj = 0, [], []
    for d_output, (prev_state, update, reset, candidate, hidden_proj) in zip(
        d_states[::-1], cache[::-1]
    ):
        d_state = d_state + d_output
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_update = d_state * (prev_state - candidate) * update * (1 - update)
        d_reset = d_candidate * hidden_proj * reset * (1 - reset)
        d_input_proj.append(np.concatenate([d_update, d_reset, d_candidate], axis=1))
        d_hidden_proj.append(
            np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
        )
        d_state = d_state * update + weights["recurrent"].mT @ d_hidden_proj[-1]
    d_input_proj = np.stack(d_input_proj[::-1])
    d_hidden_proj = np.stack(d_hidden_proj[::-1])

    d_weights = {
        "input": (d_input_proj @ _stack_directions(inputs, inputs)).sum(0),
        "recurrent": (d_hidden_proj @ np.stack([step[0] for step in cache]).mT).sum(0),
        "gate_bias": d_input_proj.sum((0, 3))[..., None],
        "attention": np.einsum("tfw,tw->f", states, d_scores),
        "output": np.einsum("tfw,tw->f", states, d_step_logits),
        "bias": d_logits.sum(keepdims=True),
    }
    d_inputs = d_input_proj.mT @ weights["input"]
    return d_weights, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) with the default decay rates. Updates ``weights`` in place."""

    def __init__(self, weights: Weights):
        self._weights, self._n_steps = weights, 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(self, d_weights: Weights, learning_rate: float) -> None:
        self._n_steps += 1
        learning_rate *= (1 - 0.999**self._n_steps) ** 0.5 / (1 - 0.9**self._n_steps)
        for name, gradient in d_weights.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )


def _stack_directions(forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    """Stack the forward sequence and the time-reversed backward sequence along a new direction axis."""
    return np.stack([forward, backward[::-1]], axis=1)


def _hidden_states(
    weights: Mapping[str, np.ndarray], inputs: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Return the hidden states of both directions, with shape (position, feature, window).

    If ``cache`` is given, each step's activations are appended to it for the backward pass.
    """
    (n_steps, n_windows, _), n_hidden = inputs.shape, weights["recurrent"].shape[-1]
    states = np.empty((n_steps, 2 * n_hidden, n_windows), inputs.dtype)
    state = np.zeros((2, n_hidden, n_windows), inputs.dtype)
    input_proj = np.empty((2, 3 * n_hidden, n_windows), inputs.dtype)
    for step in range(n_steps):
        np.matmul(weights["input"][0], inputs[step].T, out=input_proj[0])
        np.matmul(weights["input"][1], inputs[~step].T, out=input_proj[1])
        input_proj += weights["gate_bias"]
        hidden_proj = weights["recurrent"] @ state
        gates = sigmoid(input_proj[:, :-n_hidden] + hidden_proj[:, :-n_hidden])
        update = gates[:, :n_hidden]
        reset = gates[:, n_hidden:]
        candidate = np.tanh(
            input_proj[:, -n_hidden:] + reset * hidden_proj[:, -n_hidden:]
        )
        if cache is not None:
            cache.append((state, update, reset, candidate, hidden_proj[:, -n_hidden:]))
        state = candidate + update * (state - candidate)
        states[step, :n_hidden], states[~step, n_hidden:] = state
    return states


def _attention_pool(
    weights: Mapping[str, np.ndarray], states: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the attention weights, the per-step logits and the pooled logits.

    The output layer is linear, so it can be applied before pooling.
    """
    scores = weights["attention"] @ states
    step_logits = weights["output"] @ states
    attention = np.exp(scores - scores.max(0))
    attention /= attention.sum(0)
    return attention, step_logits, (attention * step_logits).sum(0) + weights["bias"]
