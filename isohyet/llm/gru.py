"""A bidirectional gated recurrent unit (GRU) byte classifier (Cho et al., 2014), in NumPy.

Windows are batched into an array of shape (time, window). Both directions advance in the same
step, so hidden states have shape (direction, window, unit). Gates add a leading axis for the reset
gate, update gate and candidate state.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Padding symbol for short windows. Its update gate stays closed, leaving the state unchanged.
PADDING = 256
_SYMBOLS = 257
_CLOSED_GATE_LOGIT = -30.0


class Step(NamedTuple):
    before: np.ndarray
    reset: np.ndarray
    update: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray
    state: np.ndarray


def _bidirectional_input_indices(windows: np.ndarray) -> np.ndarray:
    """Return row indices into the input table, with shape (time, direction, window)."""
    return np.stack([windows, windows[::-1] + _SYMBOLS], axis=1)


def _sigmoid_inplace(values: np.ndarray) -> np.ndarray:
    """Apply the sigmoid function in place."""
    np.exp(np.negative(values, out=values), out=values)
    values += 1
    return np.reciprocal(values, out=values)


class Network(NamedTuple):
    """GRU parameters. ``inputs`` holds per-byte gate inputs, combining embedding and bias."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def initial(
        cls, units: int, num_labels: int, rng: np.random.Generator
    ) -> "Network":
        inputs = rng.normal(0, 0.3, (3, 2 * _SYMBOLS, units))
        inputs[1] -= 1.5
        inputs[1, PADDING::_SYMBOLS] = _CLOSED_GATE_LOGIT
        recurrent = rng.normal(0, 0.5 / units**0.5, (3, 2, units, units))
        outputs = rng.normal(0, 1 / units**0.5, (2, num_labels, units))
        params = (inputs, recurrent, outputs, np.zeros(num_labels))
        return cls(*(param.astype(np.float32) for param in params))

    def _steps(self, windows: np.ndarray) -> Iterator[Step]:
        state = np.zeros(
            (2, windows.shape[1], self.inputs.shape[-1]), self.inputs.dtype
        )
        for symbols in _bidirectional_input_indices(windows):
            gates = self.inputs.take(symbols, axis=1)
            hidden_proj = state @ self.recurrent
            gates[:2] += hidden_proj[:2]
            reset, update = _sigmoid_inplace(gates[:2])
            candidate = gates[2]
            candidate += reset * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            prev_state = state
            state = state + update * (candidate - state)
            yield Step(prev_state, reset, update, hidden_proj[2], candidate, state)

    def _softmax(self, states: Iterable[np.ndarray]) -> np.ndarray:
        direction_logits = np.stack([self.outputs @ state.mT for state in states])
        scores = direction_logits[:, 0] + direction_logits[::-1, 1] + self.bias[:, None]
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities with shape (time, label, window). Padded positions are zero."""
        probabilities = self._softmax(step.state for step in self._steps(windows))
        return probabilities * (windows != PADDING)[:, None]

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> "Network":
        """Compute the gradient of mean per-byte cross-entropy by backpropagation through time."""
        steps = list(self._steps(windows))
        valid_mask = windows != PADDING
        errors = self._softmax(step.state for step in steps)
        errors[:, labels, np.arange(len(labels))] -= 1
        errors *= valid_mask[:, None] / valid_mask.sum()
        step_errors = np.stack([errors, errors[::-1]], axis=1)

        grads = Network(*map(np.zeros_like, self))
        grads.bias[:] = errors.sum(axis=(0, 2))
        d_carry, d_inputs = 0, []
        for step, error in zip(reversed(steps), step_errors[::-1]):
            grads.outputs[:] += error @ step.state
            d_state = d_carry + error.mT @ self.outputs
            d_candidate = d_state * step.update * (1 - step.proposal**2)
            d_update = (
                d_state
                * (step.proposal - step.before)
                * step.update
                * (1 - step.update)
            )
            d_reset = d_candidate * step.recalled * step.reset * (1 - step.reset)
            d_hidden_proj = np.stack([d_reset, d_update, d_candidate * step.reset])
            grads.recurrent[:] += step.before.mT @ d_hidden_proj
            d_carry = d_state * (1 - step.update) + (
                d_hidden_proj @ self.recurrent.mT
            ).sum(axis=0)
            d_inputs.append((d_reset, d_update, d_candidate))

        symbols = _bidirectional_input_indices(windows)[::-1].ravel()
        d_gates = np.array(d_inputs).swapaxes(0, 1)
        for gate, unit in np.ndindex(3, self.inputs.shape[-1]):
            unit_grads = d_gates[gate, ..., unit].ravel()
            grads.inputs[gate, :, unit] = np.bincount(symbols, unit_grads, 2 * _SYMBOLS)
        grads.inputs[:, PADDING::_SYMBOLS] = 0
        return grads


def train_with_adam(
    network: Network,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> Network:
    """Run one Adam step (Kingma and Ba, 2015) per learning rate, each on a (windows, labels) batch."""
    network = Network(*(param.copy() for param in network))
    exp_avgs, exp_avg_sqs = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step, (learning_rate, batch) in enumerate(
        zip(learning_rates, batches), start=1
    ):
        for param, grad, exp_avg, exp_avg_sq in zip(
            network, network.gradient(*batch), exp_avgs, exp_avg_sqs
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            denominator = np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-6
            param -= learning_rate * exp_avg / (1 - 0.9**step) / denominator
    return network
