"""A gated recurrent layer in numpy, for many sequences at a time."""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def start_weights(random: np.random.Generator, **shapes: tuple[int, ...]) -> Weights:
    return {
        name: (random.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32) for name, shape in shapes.items()
    }


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def step(inputs: np.ndarray, state: np.ndarray, recurrent: np.ndarray) -> tuple[np.ndarray, ...]:
    """The next state, and the gates. ``inputs`` are projected to reset, update
    and candidate parts of the state's width."""
    width = state.shape[1]
    past = state @ recurrent
    gates = _sigmoid(inputs[:, : 2 * width] + past[:, : 2 * width])
    reset, update = gates[:, :width], gates[:, width:]
    candidate = np.tanh(inputs[:, 2 * width :] + reset * past[:, 2 * width :])
    return candidate + update * (state - candidate), reset, update, candidate, past[:, 2 * width :]


def forward(inputs: np.ndarray, state: np.ndarray, recurrent: np.ndarray) -> tuple[np.ndarray, list]:
    """States after each step of ``inputs`` (steps, sequences, 3 * width), and
    what ``backward`` needs."""
    states, kept = np.empty((*inputs.shape[:2], state.shape[1]), np.float32), []
    for t, now in enumerate(inputs):
        before = state
        state, *gates = step(now, state, recurrent)
        states[t] = state
        kept.append((before, *gates))
    return states, kept


def backward(gradient: np.ndarray, kept: list, recurrent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the projected inputs and the recurrent weights, given those
    of the states."""
    steps, sequences, width = gradient.shape
    to_inputs = np.empty((steps, sequences, 3 * width), np.float32)
    to_recurrent = np.zeros_like(recurrent)
    carried = np.zeros((sequences, width), np.float32)
    for t in range(steps - 1, -1, -1):
        before, reset, update, candidate, past = kept[t]
        now = gradient[t] + carried
        to_candidate = now * (1 - update) * (1 - candidate**2)
        to_update = now * (before - candidate) * update * (1 - update)
        to_reset = to_candidate * past * reset * (1 - reset)
        to_inputs[t] = np.concatenate([to_reset, to_update, to_candidate], 1)
        to_past = np.concatenate([to_reset, to_update, to_candidate * reset], 1)
        to_recurrent += before.T @ to_past
        carried = now * update + to_past @ recurrent.T
    return to_inputs, to_recurrent


class Adam:
    """Updates weights in place by their gradients."""

    def __init__(self, weights: Weights, rate: float):
        self.weights, self.rate, self.count = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def update(self, gradients: Weights) -> None:
        self.count += 1
        norm = np.sqrt(sum(float((g**2).sum()) for g in gradients.values()))
        scale = min(1.0, 5.0 / (norm + 1e-9))
        for name, gradient in gradients.items():
            gradient = gradient * scale
            self.mean[name] += 0.1 * (gradient - self.mean[name])
            self.square[name] += 0.01 * (gradient**2 - self.square[name])
            mean = self.mean[name] / (1 - 0.9**self.count)
            square = self.square[name] / (1 - 0.99**self.count)
            self.weights[name] -= self.rate * mean / (np.sqrt(square) + 1e-7)
