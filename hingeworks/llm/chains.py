"""Scaled forward-backward algorithm, vectorized over a batch of sequences."""

from itertools import pairwise

import numpy as np

from hingeworks.llm import segments


class PackedSequences:
    """Sequences packed in time-major order, longest first, so each step is one matrix product.

    The forward and backward passes take packed ``potentials`` of shape (tokens, states) and update
    them in place. ``start`` and ``transitions`` must be positive but need not sum to 1, so the same
    code supports hidden Markov models and conditional random fields.
    """

    def __init__(self, lengths: np.ndarray):
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        step_offsets = segments.lengths_to_offsets(batch_sizes)
        length_ranks = np.empty(len(lengths), np.int64)
        length_ranks[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
        self._places = step_offsets[segments.positions(lengths)] + np.repeat(
            length_ranks, lengths
        )
        self._steps = list(pairwise(step_offsets.tolist()))
        self.first_tokens = slice(0, int(np.count_nonzero(lengths)))

    def by_step(self, values: np.ndarray) -> np.ndarray:
        """Reorder values from sequence-major order to the packed time-major layout."""
        packed = np.empty_like(values)
        packed[self._places] = values
        return packed

    def by_sequence(self, values: np.ndarray) -> np.ndarray:
        return values.take(self._places, axis=0)

    def forward(
        self, potentials: np.ndarray, start: np.ndarray, transitions: np.ndarray
    ) -> np.ndarray:
        """Overwrite ``potentials`` with filtered state probabilities and return per-token scales.

        A sequence's likelihood is the product of its scales; computing it directly would underflow.
        """
        scales = np.empty((len(potentials), 1))
        ones = np.ones((len(start), 1))
        previous = None
        for low, high in self._steps:
            current = potentials[low:high]
            current *= (
                start if previous is None else previous[: high - low].dot(transitions)
            )
            current /= current.dot(ones, out=scales[low:high])
            previous = current
        return scales[:, 0]

    def backward(self, filtered: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        """Overwrite the filtered probabilities from ``forward`` with smoothed posteriors.

        Returns the expected transition counts.
        """
        transition_sums = np.zeros_like(transitions)
        transposed = np.ascontiguousarray(transitions.T)
        for (low, high), (previous_low, _) in pairwise(reversed(self._steps)):
            previous = filtered[previous_low : previous_low + high - low]
            posterior_ratio = filtered[low:high] / previous.dot(transitions)
            transition_sums += previous.T.dot(posterior_ratio)
            previous *= posterior_ratio.dot(transposed)
        return transition_sums * transitions
