"""Train multiple linear SVMs in shared passes over the data.

The objective matches Spark ML's ``LinearSVC``: mean hinge loss plus ``strength / 2`` times the
squared weights of the standardised features, with an unregularised intercept. ``LinearSVC`` scans
the data for one model at a time, so tuning 3 strengths on 5 folds of 4 classes takes 64 training
runs. Here one Spark job computes the gradient of every active model, so the whole search needs only
as many scans as a single model.
"""

from collections.abc import Hashable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np

from hingeworks.learning.descent import StepwiseMinimizer, dot
from hingeworks.learning.hinge import HingeSums, Hyperplane, sum_hinges
from hingeworks.learning.ledger import TrialStore
from hingeworks.learning.model import LinearModel
from hingeworks.learning.samples import Samples

# Width of the hinge smoothing used by the optimizer, in multiples of the tolerance. The smoothed
# minimum is within a sixteenth of the width of the true minimum, so the tolerance is attainable.
HINGE_SMOOTHING_WIDTH = 10
# Approximate loss curvature along a unit-variance feature. Affects convergence, not the optimum.
LOSS_CURVATURE = 0.05


@dataclass(frozen=True, eq=False)
class SvmSpec:
    """Configuration for one classifier, trained on the samples in ``parts``.

    Each iteration is one pass. Training stops early once the objective is provably within
    ``tolerance`` of its minimum. ``feature_factors`` multiplies the features, so IDF weighting or
    feature selection needs no second copy of the samples. A one-vs-rest model has one binary
    classifier for each of ``classes``, which defaults to the labels present in the data.
    """

    strength: float
    max_iterations: int
    parts: tuple[int, ...] = (0,)
    one_vs_rest: bool = False
    classes: tuple[int, ...] = ()
    standardize: bool = True
    feature_factors: np.ndarray | None = None
    tolerance: float = 0.01

    def __post_init__(self):
        if self.strength < 0 or self.tolerance <= 0:
            raise ValueError(
                "strength must not be negative, and tolerance must be positive"
            )


@dataclass(frozen=True)
class FitProgress:
    """Training summary for one binary classifier.

    ``objectives`` holds the best objective so far: at zero weights, then after each iteration.
    """

    samples: int
    wrong: int
    objectives: tuple[float, ...]
    lower_bound: float
    converged: bool

    @property
    def objective(self) -> float:
        return self.objectives[-1]

    @property
    def iterations(self) -> int:
        return len(self.objectives) - 1

    @property
    def train_error(self) -> float | None:
        return self.wrong / self.samples if self.samples else None


@dataclass(frozen=True)
class SvmFit:
    """A fitted model and the training summary for each of its binary classifiers."""

    model: LinearModel
    progress: tuple[FitProgress, ...]


def fit_svm(samples: Samples, spec: SvmSpec) -> SvmFit:
    return fit_svms(samples, {0: spec})[0]


def fit_svms(
    samples: Samples, specs: Mapping[Hashable, SvmSpec]
) -> dict[Hashable, SvmFit]:
    """Fit all ``specs`` in shared passes. The result has the same keys, in the same order."""
    fits = {
        name: fit
        for completed in iter_completed_fits(samples, specs)
        for name, fit in completed.items()
    }
    return {name: fits[name] for name in specs}


def iter_completed_fits(
    samples: Samples,
    specs: Mapping[Hashable, SvmSpec],
    trial_store: TrialStore | None = None,
) -> Iterator[dict[Hashable, SvmFit]]:
    """Like ``fit_svms``, but yield each classifier after the pass that completes it.

    Passes are checkpointed to ``trial_store``; stored passes are replayed instead of recomputed.
    """
    pending = {name: _build_trainers(samples, spec) for name, spec in specs.items()}
    trainers = {
        f"{name}:{trainer.label}": trainer
        for name, group in pending.items()
        for trainer in group
    }
    stored_passes = trial_store.past_passes() if trial_store else iter(())
    while pending:
        if active := {
            key: trainer for key, trainer in trainers.items() if not trainer.finished
        }:
            sums = next(stored_passes, None)
            if sums is None:
                hyperplanes = (trainer.trial() for trainer in active.values())
                sums = dict(zip(active, sum_hinges(samples, hyperplanes)))
                if trial_store:
                    trial_store.add_pass(sums)
            for key in active.keys() & sums.keys():
                active[key].learn(HingeSums.of(sums[key]))
        completed = [
            name
            for name, group in pending.items()
            if all(trainer.finished for trainer in group)
        ]
        if completed:
            yield {
                name: _build_svm_fit(pending.pop(name), specs[name])
                for name in completed
            }


@dataclass(frozen=True)
class _DualPoint:
    """A dual feasible point, whose ``value`` is a lower bound on the primal objective."""

    pull: np.ndarray
    force: float

    @property
    def value(self) -> float:
        return float(self.force - dot(self.pull, self.pull) / 2)

    def best_mix(self, other: "_DualPoint") -> "_DualPoint":
        """Return the convex combination of the two points with the highest dual value."""
        direction = other.pull - self.pull
        linear_gain = other.force - self.force
        step_size = np.clip(
            (linear_gain - dot(self.pull, direction))
            / max(dot(direction, direction), 1e-30),
            0,
            1,
        )
        return _DualPoint(
            self.pull + step_size * direction, self.force + step_size * linear_gain
        )


class _BinarySvmTrainer:
    """Trainer for a binary SVM that separates one label from all others.

    Optimizes over centred and scaled features, with the intercept as the last coordinate, and drops
    constant features. Tasks only receive weights in the original feature space.
    """

    def __init__(self, samples: Samples, spec: SvmSpec, label: int):
        self.spec = spec
        self.label = label
        self._width = samples.width
        moments = samples.moments(spec.parts)
        positive_moments = samples.moments(spec.parts, [label])
        num_negatives = moments.count - positive_moments.count
        self._columns, self._scale, self._penalties = _compute_feature_scaling(
            moments.deviation, spec
        )
        self._count, self._mean = moments.count, moments.mean[self._columns]
        self._best = np.zeros(len(self._columns) + 1)
        self._dual = _DualPoint(np.zeros(len(self._columns)), 0.0)

        if not positive_moments.count or not num_negatives:
            self._best[-1] = 1.0 if positive_moments.count else -1.0
            self._objectives, self._wrong = [0.0], 0
            return
        self._objectives = [1.0]
        self._wrong = positive_moments.count
        self._positive_pull = self._mean_pull(
            positive_moments.sums, positive_moments.count
        )
        self._negative_pull = -self._mean_pull(
            moments.sums - positive_moments.sums, num_negatives
        )
        neg_gradient = self._positive_pull + self._negative_pull
        self._descent = StepwiseMinimizer(
            self._best, 1.0, -neg_gradient, self._first_trial(neg_gradient)
        )

    @property
    def converged(self) -> bool:
        return bool(self._objectives[-1] - self._dual.value < self.spec.tolerance)

    @property
    def finished(self) -> bool:
        return self.converged or len(self._objectives) > self.spec.max_iterations

    def best(self) -> Hyperplane:
        """Return the hyperplane with the lowest objective so far."""
        return self._unscaled(self._best)

    def trial(self) -> Hyperplane:
        """Return the hyperplane to evaluate in the next pass."""
        return self._unscaled(self._descent.trial)

    def learn(self, sums: HingeSums) -> None:
        """Update the training state from the loss and gradient sums at the trial point."""
        trial_point = self._descent.trial
        penalty_gradient = np.append(self._penalties * trial_point[:-1], 0.0)
        penalty = dot(penalty_gradient, trial_point) / 2
        neg_gradient = self._mean_pull(sums.feature_pulls, sums.intercept_pull)

        objective = float(sums.loss / self._count + penalty)
        if objective < self._objectives[-1]:
            self._best, self._wrong = trial_point, int(sums.wrong)
        self._objectives.append(min(objective, self._objectives[-1]))
        if self.spec.strength:
            self._dual = self._dual.best_mix(
                self._dual_point(neg_gradient, sums.force / self._count)
            )
        self._descent.report(
            sums.smoothed_loss / self._count + penalty, penalty_gradient - neg_gradient
        )

    def progress(self) -> FitProgress:
        objectives = tuple(self._objectives)
        return FitProgress(
            self._count, self._wrong, objectives, self._dual.value, self.converged
        )

    def _unscaled(self, point: np.ndarray) -> Hyperplane:
        weights = np.zeros(self._width)
        weights[self._columns] = point[:-1] * self._scale
        intercept = point[-1] - dot(weights[self._columns], self._mean)
        smoothing_width = HINGE_SMOOTHING_WIDTH * self.spec.tolerance
        return Hyperplane(
            weights, intercept, self.label, smoothing_width, self.spec.parts
        )

    def _mean_pull(self, feature_sums: np.ndarray, weight_sum: float) -> np.ndarray:
        centred = feature_sums[self._columns] - weight_sum * self._mean
        return np.append(centred * self._scale, weight_sum) / self._count

    def _first_trial(self, neg_gradient: np.ndarray) -> np.ndarray:
        """Return an initial point with class means as close to margins ±1 as the penalty allows."""
        squares = neg_gradient[:-1] ** 2
        if not squares.any():
            return neg_gradient
        separation = squares.sum() / (1 - neg_gradient[-1] ** 2)
        penalty = np.average(self._penalties, weights=squares)
        return np.append(
            neg_gradient[:-1] / max(separation, penalty, 1e-9), neg_gradient[-1]
        )

    def _dual_point(self, neg_gradient: np.ndarray, mean_alpha: float) -> _DualPoint:
        """Build a dual feasible point, using per-sample loss slopes as dual variables (alphas).

        The alphas of the class with the smaller total are increased until both classes balance.
        """
        correction = (
            self._negative_pull if neg_gradient[-1] > 0 else self._positive_pull
        )
        mix_weight = neg_gradient[-1] / (neg_gradient[-1] - correction[-1])
        balanced = (1 - mix_weight) * neg_gradient[:-1] + mix_weight * correction[:-1]
        mean_alpha = (1 - mix_weight) * mean_alpha + mix_weight * abs(correction[-1])
        return _DualPoint(balanced / np.sqrt(self._penalties), mean_alpha)


def _compute_feature_scaling(
    stddev: np.ndarray, spec: SvmSpec
) -> tuple[np.ndarray, ...]:
    """Return the indices of the active features, their scales and their penalties at those scales.

    Unstandardised high-variance features are rescaled for optimization, with the penalty reduced to
    match. This preconditioning leaves the objective unchanged and needs far fewer passes.
    """
    factors = (stddev > 0) * (
        1.0 if spec.feature_factors is None else spec.feature_factors
    )
    columns = np.flatnonzero(factors)
    if spec.standardize:
        return columns, 1 / stddev[columns], np.full(len(columns), float(spec.strength))
    variance = (factors * stddev)[columns] ** 2
    preconditioner = (spec.strength + LOSS_CURVATURE) / (
        spec.strength + LOSS_CURVATURE * variance
    )
    return (
        columns,
        factors[columns] * np.sqrt(preconditioner),
        spec.strength * preconditioner,
    )


def _build_trainers(samples: Samples, spec: SvmSpec) -> list[_BinarySvmTrainer]:
    labels = samples.labels(spec.parts)
    if spec.one_vs_rest:
        return [
            _BinarySvmTrainer(samples, spec, label)
            for label in spec.classes or labels or [0]
        ]
    if not set(labels) <= {0, 1}:
        raise ValueError(f"a binary SVM needs labels 0 and 1, found {labels}")
    return [_BinarySvmTrainer(samples, spec, 1)]


def _build_svm_fit(trainers: list[_BinarySvmTrainer], spec: SvmSpec) -> SvmFit:
    weights, intercepts, labels, *_ = zip(*(trainer.best() for trainer in trainers))
    model = LinearModel.of(weights, intercepts, labels if spec.one_vs_rest else None)
    return SvmFit(model, tuple(trainer.progress() for trainer in trainers))
