"""A bidirectional GRU that predicts a class distribution for every byte in a window.

Both directions are vectorised together: below, the axis of length 2 is the direction, and the axis of length 3 is the
update gate, reset gate and candidate. The activation is softsign, ``x / (1 + |x|)``, which is much cheaper than ``tanh``.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple, Self

import numpy as np

# Right-padding symbol. Its embedding is fixed at zero, so the backward hidden state stays zero across the padding.
PAD = 256
_SYMBOLS = PAD + 1


class _StepCache(NamedTuple):
    """Activations from one time step, cached for backpropagation."""

    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray


class Network(NamedTuple):
    """Model weights, or arrays of the same shapes such as their gradients."""

    embedding: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls,
        hidden_size: int,
        num_classes: int,
        rng: np.random.Generator,
        dtype: type = np.float32,
    ) -> Self:
        embedding = rng.normal(0, 0.1, (3, 2, _SYMBOLS, hidden_size))
        embedding[:, :, PAD] = 0
        recurrent = rng.normal(0, hidden_size**-0.5, (3, 2, hidden_size, hidden_size))
        output = rng.normal(0, hidden_size**-0.5, (2, num_classes, hidden_size))
        return cls(
            *(
                array.astype(dtype)
                for array in (embedding, recurrent, output, np.zeros((num_classes, 1)))
            )
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Map symbols of shape (position, window) to probabilities of shape (position, class, window); 0 on padding."""
        return self._classify(self._states(_bidirectional_indices(windows)), windows)

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> tuple[float, Self]:
        """Return the mean per-byte cross-entropy against window labels and its gradient, backpropagated through time."""
        symbols = _bidirectional_indices(windows)
        tape = []
        mask = windows != PAD
        states = self._states(symbols, tape)
        error = self._classify(states, windows)
        label_index = (slice(None), labels, np.arange(len(labels)))
        loss = -np.log(error[label_index][mask].clip(1e-30)).mean()
        error[label_index] -= mask
        error /= int(mask.sum())
        grad_logits = np.stack([error, error[::-1]], axis=1)
        grad_from_output = grad_logits.swapaxes(2, 3) @ self.output

        grad_inputs, grad_hidden_proj = np.empty(
            (2, len(tape), 3, *states.shape[1:]), states.dtype
        )
        grad_from_next = 0
        recurrent_transposed = self.recurrent.swapaxes(2, 3).copy()
        for step in reversed(range(len(tape))):
            (update, reset), hidden_proj, candidate = tape[step]
            grad_state = grad_from_next + grad_from_output[step]
            grad_input = grad_inputs[step]
            grad_input[2] = grad_state * update * (1 - np.abs(candidate)) ** 2
            grad_input[0], grad_input[1] = (
                grad_state * (candidate - states[step]),
                grad_input[2] * hidden_proj,
            )
            grad_input[:2] *= (
                2 * np.minimum(tape[step].gates, 1 - tape[step].gates) ** 2
            )
            grad_hidden_proj[step] = grad_input
            grad_hidden_proj[step, 2] *= reset
            grad_from_next = grad_state * (1 - update) + (
                grad_hidden_proj[step] @ recurrent_transposed
            ).sum(axis=0)

        grad_by_unit = grad_inputs.transpose(1, 4, 0, 2, 3).reshape(-1, symbols.size)
        grad_sums = np.array(
            [np.bincount(symbols.ravel(), row, 2 * _SYMBOLS) for row in grad_by_unit],
            states.dtype,
        )
        grad_embedding = grad_sums.reshape(3, -1, 2, _SYMBOLS).transpose(0, 2, 3, 1)
        grad_embedding[:, :, PAD] = 0
        grad_recurrent = (states[:-1, None].swapaxes(3, 4) @ grad_hidden_proj).sum(
            axis=0
        )
        grad_output = (grad_logits @ states[1:]).sum(axis=0)
        grad_bias = error.sum(axis=(0, 2))[:, None]
        return float(loss), Network(
            grad_embedding, grad_recurrent, grad_output, grad_bias
        )

    def _states(
        self, symbols: np.ndarray, tape: list[_StepCache] | None = None
    ) -> np.ndarray:
        """Return the initial hidden state and the state after each step, for every direction and window."""
        hidden_size = self.recurrent.shape[-1]
        embedding_table = self.embedding.reshape(3, 2 * _SYMBOLS, hidden_size)
        states = np.empty(
            (len(symbols) + 1, *symbols.shape[1:], hidden_size), embedding_table.dtype
        )
        states[0] = 0
        for step_symbols, state, next_state in zip(
            symbols, states, states[1:], strict=False
        ):
            inputs = embedding_table.take(step_symbols, axis=1)
            hidden_proj = state @ self.recurrent
            gates = _apply_activation(
                np.add(inputs[:2], hidden_proj[:2], out=inputs[:2])
            )
            gates += 1
            gates *= 0.5
            candidate = _apply_activation(
                np.add(inputs[2], gates[1] * hidden_proj[2], out=inputs[2])
            )
            np.subtract(candidate, state, out=next_state)
            next_state *= gates[0]
            next_state += state
            if tape is not None:
                tape.append(_StepCache(gates, hidden_proj[2], candidate))
        return states

    def _classify(self, states: np.ndarray, windows: np.ndarray) -> np.ndarray:
        direction_logits = self.output @ states[1:].swapaxes(2, 3)
        scores = direction_logits[:, 0] + direction_logits[::-1, 1]
        scores += self.bias
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores *= (windows != PAD)[:, None] / scores.sum(axis=1, keepdims=True)
        return scores


def fit(
    network: Network,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: Sequence[float],
) -> None:
    """Train the network in place with Adam, using one (windows, labels) batch per learning rate."""
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, (lr, batch) in enumerate(
        zip(learning_rates, batches, strict=False), start=1
    ):
        for weights, grad, m, v in zip(
            network,
            network.gradient(*batch)[1],
            first_moments,
            second_moments,
            strict=True,
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weights -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return embedding table indices of shape (time, direction, window)."""
    return np.stack([windows, windows[::-1] + _SYMBOLS], axis=1).astype(
        np.intp, order="C"
    )


def _apply_activation(values: np.ndarray) -> np.ndarray:
    denominator = np.abs(values)
    denominator += 1
    return np.divide(values, denominator, out=values)
