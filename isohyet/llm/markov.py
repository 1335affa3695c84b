"""The scaled forward-backward algorithm for hidden Markov models (Rabiner, 1989).

Sequences are batched in order of descending length, so each time step takes only a few matrix
operations over the sequences that are still active.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from isohyet.llm.ragged import lengths_to_offsets


def _normalise(weights: np.ndarray, axis: int) -> np.ndarray:
    return weights / weights.sum(axis=axis, keepdims=True)


class Chain(NamedTuple):
    """The start, transition and emission probabilities of a hidden Markov model."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def initial(cls, symbol_counts: np.ndarray, n_states: int, seed: int) -> "Chain":
        """Initialise sticky states, perturbing the symbol frequencies of each to break symmetry."""
        noise = np.random.default_rng(seed).gamma(
            2, size=(len(symbol_counts), n_states)
        )
        emission = _normalise((symbol_counts[:, None] + 1) * noise, axis=0)
        return cls(
            np.full(n_states, 1 / n_states),
            0.95 * np.eye(n_states) + 0.05 / n_states,
            emission,
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray, prior: float) -> "Chain":
        """Run the Baum-Welch M-step on summed ``expected_counts``, with pseudocount ``prior``."""
        [start], transitions, emissions = np.split(
            counts + prior, [1, 1 + counts.shape[1]]
        )
        return cls(
            _normalise(start, 0), _normalise(transitions, 1), _normalise(emissions, 0)
        )

    @property
    def counts_shape(self) -> tuple[int, int]:
        n_symbols, n_states = self.emission.shape
        return 1 + n_states + n_symbols, n_states

    def _forward(
        self, symbols: np.ndarray, lengths: np.ndarray, longest_first: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the observed symbols, scaled forward probabilities and scale factors per step."""
        starts = lengths_to_offsets(lengths)[longest_first]
        ones = np.ones(len(self.start))
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        predicted = np.tile(self.start, (len(lengths), 1))
        for step, n_active in enumerate(active_counts.tolist()):
            observed = symbols[starts[:n_active] + step]
            alpha = predicted[:n_active] * self.emission.take(observed, axis=0)
            scale = alpha @ ones
            alpha /= scale[:, None]
            predicted = alpha @ self.transition
            yield observed, alpha, scale

    def log_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the exact log10 probability of each sequence."""
        longest_first = np.argsort(-lengths)
        totals = np.zeros(len(lengths))
        for _, _, scale in self._forward(symbols, lengths, longest_first):
            totals[: len(scale)] += np.log10(scale)
        return totals[np.argsort(longest_first)]

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return stacked expected start, transition and emission counts, one column per state."""
        steps = list(self._forward(symbols, lengths, np.argsort(-lengths)))
        transitions = np.zeros_like(self.transition)
        weighted_beta = np.empty((0, len(self.start)))
        for observed, state_probs, scale in reversed(steps):
            transitions += state_probs[: len(weighted_beta)].T @ weighted_beta
            beta = np.ones_like(state_probs)
            beta[: len(weighted_beta)] = weighted_beta @ self.transition.T
            state_probs *= beta
            weighted_beta = self.emission.take(observed, axis=0) * beta / scale[:, None]

        observations, posteriors, _ = zip(*steps)
        observed, gamma = np.concatenate(observations, dtype=np.intp), np.concatenate(
            posteriors
        )
        emissions = [
            np.bincount(observed, weights, len(self.emission)) for weights in gamma.T
        ]
        return np.vstack(
            [
                posteriors[0].sum(axis=0),
                transitions * self.transition,
                np.transpose(emissions),
            ]
        )
