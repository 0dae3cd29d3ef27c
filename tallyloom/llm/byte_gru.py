"""A bidirectional GRU for per-byte classification, trained with backpropagation through time.

Texts are split into windows that are processed as a batch, so each time step is a few vectorized operations. The
window (batch) dimension is the last array axis. The activation is softsign, ``x / (1 + |x|)``, which has the shape
of the usual tanh at a fifth of its cost.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tallyloom.llm.training import optimize_with_adam

WINDOW_BYTES = 64
# Pads the last window of a text. This byte never occurs in UTF-8.
PAD_BYTE = 0xFF

_WINDOW_BATCH_SIZE = 1024
# Position order for the forward and backward directions.
_DIRECTIONS = (slice(None), slice(None, None, -1))


class _GruStep(NamedTuple):
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray
    state: np.ndarray


@dataclass(frozen=True)
class ByteGru:
    """GRU weights by direction. ``inputs`` and ``recurrent`` stack update gate, reset gate and candidate state rows."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, n_classes: int, hidden: int, rng: np.random.Generator
    ) -> "ByteGru":
        inputs = rng.normal(0, 0.3, (2, 3 * hidden, 256))
        # Bias update gates towards closed to retain long-range context; padding must leave a zero state unchanged.
        inputs[:, :hidden] -= 1
        inputs[:, :, PAD_BYTE] = 0
        recurrent, outputs = (
            rng.normal(0, hidden**-0.5, (2, n_rows, hidden))
            for n_rows in (3 * hidden, n_classes)
        )
        return cls(
            *(
                weights.astype(np.float32)
                for weights in (inputs, recurrent, outputs, np.zeros((n_classes, 1)))
            )
        )

    @classmethod
    def train(
        cls,
        texts_by_class: Sequence[Sequence[bytes]],
        hidden: int,
        steps: int,
        batch_windows: int,
        seed: int,
    ) -> "ByteGru":
        """Train a model to label each byte with its text's class. Classes are sampled uniformly, regardless of size."""
        rng = np.random.default_rng(seed)
        model = cls.untrained(len(texts_by_class), hidden, rng)
        class_windows = [split_into_windows(texts)[0] for texts in texts_by_class]
        windows = np.concatenate(class_windows, axis=1)
        sizes = np.array([group.shape[1] for group in class_windows])

        def compute_batch_gradients() -> list[np.ndarray]:
            labels = rng.integers(len(sizes), size=batch_windows)
            sampled_indices = (np.cumsum(sizes) - sizes)[labels] + rng.integers(
                sizes[labels]
            )
            return model.gradients(windows[:, sampled_indices], labels)

        optimize_with_adam(
            model.parameters(), compute_batch_gradients, steps, rate=0.15
        )
        return model

    def parameters(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.outputs, self.bias]

    def label_positions(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities with shape (position, class, window), set to zero at padded positions."""
        logits = (
            np.zeros((len(windows), len(self.bias), windows.shape[1]), self.bias.dtype)
            + self.bias
        )
        for direction, order in enumerate(_DIRECTIONS):
            for position_logits, step in zip(
                logits[order], self._scan(direction, windows[order])
            ):
                position_logits += self.outputs[direction] @ step.state
        return _softmax(logits, windows)

    def label_texts(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return each text's class probabilities averaged over its bytes, or all zeros for an empty text."""
        windows, text_ids = split_into_windows(texts)
        totals = np.zeros((len(texts), len(self.bias)))
        for start in range(0, len(text_ids), _WINDOW_BATCH_SIZE):
            batch = slice(start, start + _WINDOW_BATCH_SIZE)
            np.add.at(
                totals,
                text_ids[batch],
                self.label_positions(np.ascontiguousarray(windows[:, batch]))
                .sum(axis=0)
                .T,
            )
        return totals / totals.sum(axis=1, keepdims=True).clip(min=1e-9)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean per-byte cross-entropy with respect to each of ``parameters``."""
        scans = [
            self._scan(direction, windows[order])
            for direction, order in enumerate(_DIRECTIONS)
        ]
        traces = [_GruStep(*map(np.stack, zip(*scan))) for scan in scans]
        logits = self.bias + sum(
            w @ trace.state[order]
            for w, trace, order in zip(self.outputs, traces, _DIRECTIONS)
        )
        valid_mask = windows != PAD_BYTE
        grad_logits = _softmax(logits, windows)
        grad_logits[:, labels, np.arange(len(labels))] -= valid_mask
        grad_logits /= valid_mask.sum()
        grads_by_direction = [
            self._backpropagate(
                direction, windows[order], traces[direction], grad_logits[order]
            )
            for direction, order in enumerate(_DIRECTIONS)
        ]
        return [
            *map(np.stack, zip(*grads_by_direction)),
            grad_logits.sum(axis=(0, 2))[:, None],
        ]

    def _scan(self, direction: int, windows: np.ndarray) -> Iterator[_GruStep]:
        inputs = self.inputs[direction]
        recurrent = self.recurrent[direction]
        hidden = recurrent.shape[1]
        state = np.zeros((hidden, windows.shape[1]), inputs.dtype)
        for byte_ids in windows:
            input_proj = inputs.take(byte_ids, axis=1, mode="clip")
            hidden_proj = recurrent @ state
            prev_state = state
            gates = _softsign(input_proj[:-hidden] + hidden_proj[:-hidden])
            gates += 1
            gates *= 0.5
            candidate = _softsign(
                input_proj[-hidden:] + gates[hidden:] * hidden_proj[-hidden:]
            )
            state = prev_state + gates[:hidden] * (candidate - prev_state)
            yield _GruStep(prev_state, gates, hidden_proj[-hidden:], candidate, state)

    def _backpropagate(
        self,
        direction: int,
        windows: np.ndarray,
        trace: _GruStep,
        grad_logits: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the gradients of ``inputs``, ``recurrent`` and ``outputs`` for one direction."""
        update, reset = np.split(trace.gates, 2, axis=1)
        update_deriv, reset_deriv = np.split(
            0.5 * _softsign_derivative(2 * trace.gates - 1), 2, axis=1
        )
        # Derivatives of the new state with respect to the update gate, reset gate and candidate pre-activations.
        d_candidate = update * _softsign_derivative(trace.proposal)
        d_gates = [
            (trace.proposal - trace.before) * update_deriv,
            d_candidate * trace.recalled * reset_deriv,
        ]
        d_input_proj = np.concatenate([*d_gates, d_candidate], axis=1)
        d_hidden_proj = np.concatenate([*d_gates, d_candidate * reset], axis=1)

        grad_state = self.outputs[direction].T @ grad_logits
        for t in range(len(windows) - 1, 0, -1):
            grad_via_recurrent = self.recurrent[direction].T @ (
                d_hidden_proj[t] * np.tile(grad_state[t], (3, 1))
            )
            grad_state[t - 1] += grad_state[t] * (1 - update[t]) + grad_via_recurrent

        grad_state = np.tile(grad_state, (1, 3, 1))
        sum_axes = ([0, 2], [0, 2])
        grad_rows = (d_input_proj * grad_state).transpose(1, 0, 2)
        grad_inputs = np.array(
            [np.bincount(windows.ravel(), row.ravel(), 256) for row in grad_rows],
            grad_logits.dtype,
        )
        grad_inputs[:, PAD_BYTE] = 0
        grad_recurrent = np.tensordot(
            d_hidden_proj * grad_state, trace.before, sum_axes
        )
        return (
            grad_inputs,
            grad_recurrent,
            np.tensordot(grad_logits, trace.state, sum_axes),
        )


def split_into_windows(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the padded bytes with shape (position, window), and the index of each window's source text."""
    padded = [text + bytes([PAD_BYTE]) * (-len(text) % WINDOW_BYTES) for text in texts]
    text_ids = np.repeat(
        np.arange(len(texts)), [len(text) // WINDOW_BYTES for text in padded]
    )
    return (
        np.frombuffer(b"".join(padded), np.uint8).reshape(-1, WINDOW_BYTES).T,
        text_ids,
    )


def _softsign(x: np.ndarray) -> np.ndarray:
    """Apply softsign to ``x`` in place."""
    scale = np.abs(x)
    scale += 1
    x /= scale
    return x


def _softsign_derivative(activations: np.ndarray) -> np.ndarray:
    return (1 - np.abs(activations)) ** 2


def _softmax(logits: np.ndarray, windows: np.ndarray) -> np.ndarray:
    probs = np.exp(logits - logits.max(axis=1, keepdims=True))
    probs *= (windows != PAD_BYTE)[:, None] / probs.sum(axis=1, keepdims=True)
    return probs
