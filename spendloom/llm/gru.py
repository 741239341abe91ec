"""A bidirectional GRU (gated recurrent unit) network that predicts class probabilities for each byte in a window.

Windows are the columns of a (time, window) byte array, padded at the end with ``PADDING``.
"""

from collections.abc import Iterable
from typing import NamedTuple, Self

import numpy as np

PADDING = 256

_DIRECTIONS = (slice(None), slice(None, None, -1))
_RESET, _UPDATE, _CANDIDATE = range(3)
_MAX_GRADIENT_NORM = 1.0


class BiGru(NamedTuple):
    """The model weights, or their gradients, which have the same shapes.

    ``inputs`` has shape (direction, gate, byte, unit) and holds each byte's contribution to each gate, including the
    bias. The ``PADDING`` row stays zero, so the backward hidden state is still zero on reaching a window's last byte.
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(cls, units: int, n_classes: int, rng: np.random.Generator) -> Self:
        inputs = rng.normal(0, 0.3, (2, 3, PADDING + 1, units))
        inputs[:, :, PADDING] = 0
        recurrent = rng.normal(0, units**-0.5, (2, 3, units, units))
        output = rng.normal(0, units**-0.5, (2, n_classes, units))
        return cls(
            *(
                weights.astype(np.float32)
                for weights in (inputs, recurrent, output, np.zeros((n_classes, 1)))
            )
        )

    @property
    def units(self) -> int:
        """The hidden state size per direction."""
        return self.recurrent.shape[-1]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities with shape (time, class, window), set to zero at padded positions."""
        logits = np.tile(self.bias, (len(windows), 1, windows.shape[1]))
        for direction, order in enumerate(_DIRECTIONS):
            state = self._first_state(windows)
            for tokens, step_logits in zip(windows[order], logits[order]):
                state, _, _ = self._step(direction, tokens, state)
                step_logits += self.output[direction] @ state.T
        return _softmax(logits, windows)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> Self:
        """Compute the loss gradients using backpropagation through time.

        The loss is the mean cross-entropy over all bytes, with each byte taking its window's label.
        """
        caches = [
            self._trace(direction, windows[order])
            for direction, order in enumerate(_DIRECTIONS)
        ]
        states = [cache[0][1:][order] for cache, order in zip(caches, _DIRECTIONS)]
        logits = self.bias + sum(
            output @ state.transpose(0, 2, 1)
            for output, state in zip(self.output, states)
        )
        valid_mask = windows != PADDING
        d_logits = _softmax(logits, windows)
        d_logits[:, labels, np.arange(len(labels))] -= valid_mask
        d_logits /= int(valid_mask.sum())
        direction_grads = [
            self._backpropagate(
                direction, windows[order], d_logits[order], *caches[direction]
            )
            for direction, order in enumerate(_DIRECTIONS)
        ]
        d_inputs, d_recurrent = map(np.stack, zip(*direction_grads))
        d_output = np.stack([(d_logits @ state).sum(0) for state in states])
        return type(self)(
            d_inputs, d_recurrent, d_output, d_logits.sum((0, 2))[:, None]
        )

    def train(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        learning_rates: Iterable[float],
    ) -> None:
        """Run one Adam step with gradient clipping for each (windows, labels) batch and its learning rate."""
        first_moments, second_moments = (
            [np.zeros_like(weights) for weights in self] for _ in range(2)
        )
        for step, (lr, batch) in enumerate(zip(learning_rates, batches), 1):
            grads = self.gradients(*batch)
            clip_divisor = max(
                1.0,
                sum(np.square(grad).sum() for grad in grads) ** 0.5
                / _MAX_GRADIENT_NORM,
            )
            for weights, grad, m, v in zip(self, grads, first_moments, second_moments):
                m += 0.1 * (grad / clip_divisor - m)
                v += 0.01 * (np.square(grad / clip_divisor) - v)
                weights -= (
                    lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
                )

    def _first_state(self, windows: np.ndarray) -> np.ndarray:
        return np.zeros((windows.shape[1], self.units), self.recurrent.dtype)

    def _step(
        self, direction: int, tokens: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the next hidden state, the three gate activations and the candidate's reset-gated recurrent term."""
        gates = self.inputs[direction].take(tokens, axis=1)
        hidden_proj = state @ self.recurrent[direction]
        sigmoids = gates[:_CANDIDATE]
        candidate = gates[_CANDIDATE]
        gated_proj = hidden_proj[_CANDIDATE]
        sigmoids += hidden_proj[:_CANDIDATE]
        sigmoids *= 0.5
        np.tanh(sigmoids, out=sigmoids)
        sigmoids *= 0.5
        sigmoids += 0.5
        gated_proj *= gates[_RESET]
        candidate += gated_proj
        np.tanh(candidate, out=candidate)
        state = state - candidate
        state *= gates[_UPDATE]
        state += candidate
        return state, gates, gated_proj

    def _trace(self, direction: int, windows: np.ndarray) -> tuple[np.ndarray, ...]:
        """Run the forward pass and stack the ``_step`` outputs over time. The states start with the initial state."""
        states = [self._first_state(windows)]
        step_caches = []
        for tokens in windows:
            state, *cache = self._step(direction, tokens, states[-1])
            states.append(state)
            step_caches.append(cache)
        return np.stack(states), *map(np.stack, zip(*step_caches))

    def _backpropagate(
        self,
        direction: int,
        windows: np.ndarray,
        d_logits: np.ndarray,
        states: np.ndarray,
        gates: np.ndarray,
        gated_proj: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the gradients of ``inputs`` and ``recurrent`` for one direction."""
        (reset, update, candidate), h_prev, units = (
            gates.transpose(1, 0, 2, 3),
            states[:-1],
            self.units,
        )
        # Derivatives of each state with respect to its gate pre-activations; the backward pass scales them into
        # loss gradients.
        d_cand = (1 - update) * (1 - candidate**2)
        d_gates = np.stack(
            [
                d_cand * gated_proj * (1 - reset),
                (h_prev - candidate) * update * (1 - update),
                d_cand,
            ]
        )
        d_hidden_proj = np.concatenate([d_gates[:_CANDIDATE], [d_cand * reset]])
        d_states = d_logits.transpose(0, 2, 1) @ self.output[direction]
        recurrent_transposed = self.recurrent[direction].transpose(0, 2, 1).copy()
        d_next = 0
        for t in reversed(range(len(windows))):
            d_states[t] += d_next
            d_hidden_proj[:, t] *= d_states[t]
            d_next = d_states[t] * update[t] + (
                d_hidden_proj[:, t] @ recurrent_transposed
            ).sum(0)
        d_gates *= d_states
        flat_indices = (
            windows.reshape(-1, 1).astype(np.int64) * units + np.arange(units)
        ).ravel()
        d_inputs = np.stack(
            [
                np.bincount(flat_indices, d_gate.ravel(), (PADDING + 1) * units)
                for d_gate in d_gates
            ]
        )
        d_inputs = d_inputs.reshape(3, -1, units).astype(states.dtype)
        d_inputs[:, PADDING] = 0
        return d_inputs, h_prev.reshape(-1, units).T @ d_hidden_proj.reshape(
            3, -1, units
        )


def _softmax(logits: np.ndarray, windows: np.ndarray) -> np.ndarray:
    logits -= logits.max(1, keepdims=True)
    np.exp(logits, out=logits)
    logits *= (windows != PADDING)[:, None] / logits.sum(1, keepdims=True)
    return logits
