"""Fitted linear model shared by training and scoring."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True, eq=False)
class LinearModel:
    """Linear classifier on unscaled features, with one ``weights`` row and intercept per margin.

    If ``classes`` is None, the model is binary and predicts 1 when its single margin is positive.
    Otherwise it is one-vs-rest and predicts the class with the largest margin (the first on ties).
    """

    weights: np.ndarray
    intercepts: np.ndarray
    classes: tuple[int, ...] | None = None

    @classmethod
    def of(cls, weights, intercepts, classes=None) -> "LinearModel":
        """Create a model from plain lists, such as those from ``to_lists`` or a table row."""
        return cls(
            np.array(weights, dtype=float, ndmin=2),
            np.array(intercepts, dtype=float, ndmin=1),
            None if classes is None else tuple(classes),
        )

    def to_lists(self) -> dict:
        return {
            "weights": self.weights.tolist(),
            "intercepts": self.intercepts.tolist(),
            "classes": None if self.classes is None else list(self.classes),
        }

    def decide(self, margins: np.ndarray) -> np.ndarray:
        """Return the predicted class for each row of margins."""
        if self.classes is None:
            return (margins[:, 0] > 0).astype(np.int32)
        return np.array(self.classes, dtype=np.int32)[margins.argmax(axis=1)]
