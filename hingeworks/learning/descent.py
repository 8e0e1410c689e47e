"""L-BFGS optimization of model weights (Liu and Nocedal, 1989)."""

from collections import deque

import numpy as np

HISTORY_SIZE = 10


def dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a single-threaded dot product. BLAS threading is slower for vectors of this size."""
    return np.einsum("i,i", left, right)


class StepwiseMinimizer:
    """Ask-and-tell minimizer: evaluate the objective at ``trial``, then ``report`` the result.

    The caller evaluates the objective, so multiple minimizers can share one pass over the data.
    """

    def __init__(
        self, start: np.ndarray, value: float, gradient: np.ndarray, trial: np.ndarray
    ):
        self.trial = trial
        self._point = start
        self._value = value
        self._gradient = gradient
        self._memory: deque[tuple[np.ndarray, np.ndarray, float]] = deque(
            maxlen=HISTORY_SIZE
        )

    def report(self, value: float, gradient: np.ndarray) -> None:
        """Accept ``trial`` and propose a new step if the objective decreased, else backtrack."""
        step = self.trial - self._point
        if value < self._value:
            grad_diff = gradient - self._gradient
            if (curvature := dot(step, grad_diff)) > 0:
                self._memory.append((step, grad_diff, curvature))
            self._point, self._value, self._gradient = self.trial, value, gradient
            self.trial = self._point - self._newton_step()
        else:
            self.trial = self._point + self._shortening(step, value) * step

    def _shortening(self, step: np.ndarray, value: float) -> float:
        """Compute the backtracking factor by quadratic interpolation, clipped to [0.1, 0.5]."""
        slope = dot(self._gradient, step)
        quad_coeff = value - self._value - slope
        return (
            float(np.clip(-slope / (2 * quad_coeff), 0.1, 0.5))
            if quad_coeff > 0
            else 0.5
        )

    def _newton_step(self) -> np.ndarray:
        direction = self._gradient.copy()
        alphas = []
        for step, grad_diff, curvature in reversed(self._memory):
            alphas.append(dot(step, direction) / curvature)
            direction -= alphas[-1] * grad_diff
        if self._memory:
            _, grad_diff, curvature = self._memory[-1]
            direction *= curvature / dot(grad_diff, grad_diff)
        for step, grad_diff, curvature in self._memory:
            direction += (alphas.pop() - dot(grad_diff, direction) / curvature) * step
        return direction
