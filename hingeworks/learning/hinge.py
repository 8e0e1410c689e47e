"""Compute the hinge loss and gradient for multiple linear models in one pass over the samples.

The hinge loss penalizes samples with a signed margin below 1. It is smoothed over a small interval
around that point, so the magnitude of its slope (``force`` in ``HingeSums``) ranges from 0 to 1.
Summing slope * label sign * features over the samples gives the negative gradient of the loss
(``feature_pulls`` and ``intercept_pull``).
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np

from hingeworks.learning.blocks import Block
from hingeworks.learning.samples import Samples, Term

# Maximum number of weights broadcast per pass (64 MiB). Any more require additional passes.
MAX_SHARED_WEIGHTS = 2**23


class Hyperplane(NamedTuple):
    """One-vs-rest decision boundary for ``label``, trained on the samples in ``parts``."""

    weights: np.ndarray
    intercept: float
    label: int
    corner_width: float
    parts: tuple[int, ...]


class HingeSums(NamedTuple):
    """Loss and gradient sums for one hyperplane, kept as a flat array in tasks and checkpoints."""

    feature_pulls: np.ndarray
    intercept_pull: float
    force: float
    loss: float
    smoothed_loss: float
    wrong: float

    @classmethod
    def of(cls, flat_sums: np.ndarray) -> "HingeSums":
        return cls(flat_sums[:-_NUM_SCALAR_FIELDS], *flat_sums[-_NUM_SCALAR_FIELDS:])


_NUM_SCALAR_FIELDS = len(HingeSums._fields) - 1


def sum_hinges(samples: Samples, planes: Iterable[Hyperplane]) -> Iterator[np.ndarray]:
    """Yield each hyperplane's ``HingeSums`` as a flat array, in input order."""
    for batch in batched(planes, max(MAX_SHARED_WEIGHTS // samples.width, 1)):
        sums = samples.total(
            _hinge_terms,
            samples.width + _NUM_SCALAR_FIELDS,
            _stack_hyperplanes(batch),
            len(batch),
        )
        yield from (sums[(plane_id,)] for plane_id in range(len(batch)))


def _stack_hyperplanes(planes: Sequence[Hyperplane]) -> tuple:
    """Return the hyperplane indices for each part, followed by the other fields as arrays."""
    *fields, parts = zip(*planes)
    plane_ids_by_part = defaultdict(list)
    for plane_id, plane_parts in enumerate(parts):
        for part in plane_parts:
            plane_ids_by_part[part].append(plane_id)
    return dict(plane_ids_by_part), *map(np.array, fields)


def _hinge_terms(block: Block, planes: tuple) -> Iterator[Term]:
    plane_ids_by_part, weights, intercepts, labels, smoothing_widths = planes
    plane_ids = plane_ids_by_part.get(block.part)
    if not plane_ids:
        return
    features = block.rows.suited_to(len(plane_ids))
    margins = features.products(weights[np.ix_(plane_ids, features.columns)])
    margins += intercepts[plane_ids, None].astype(margins.dtype)
    smoothing = smoothing_widths[plane_ids, None].astype(margins.dtype)
    is_positive = labels[plane_ids, None] == block.labels
    signs = 2 * is_positive.astype(margins.dtype) - 1

    violation = 1 - signs * margins
    slope = np.clip(violation / smoothing + 0.5, 0, 1)
    signed_slope = slope * signs
    sums = HingeSums(
        feature_pulls=features.weighted_sums(signed_slope),
        intercept_pull=signed_slope.sum(axis=1),
        force=slope.sum(axis=1),
        loss=np.maximum(violation, 0).sum(axis=1),
        smoothed_loss=(slope * (violation + smoothing / 2 * (1 - slope))).sum(axis=1),
        wrong=((margins > 0) != is_positive).sum(axis=1),
    )
    output_indices = np.concatenate(
        [features.columns, weights.shape[1] + np.arange(_NUM_SCALAR_FIELDS)]
    )
    for plane_id, flat_sums in zip(plane_ids, np.column_stack(sums)):
        yield (plane_id,), output_indices, flat_sums
