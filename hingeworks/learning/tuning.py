"""Resumable SVM comparison and cross-validation, using shared passes over the data."""

import hashlib
import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, replace
from statistics import fmean

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hingeworks.concurrency import run_concurrently
from hingeworks.functions.sampling import TEST_PART
from hingeworks.learning.ledger import TrialStore, Scores, Trial
from hingeworks.learning.model import LinearModel
from hingeworks.learning.samples import ClusterSamples
from hingeworks.learning.svm import SvmSpec, fit_svms, iter_completed_fits
from hingeworks.operators import metrics, roc
from hingeworks.operators.rows import create_report_df
from hingeworks.storage.tables import store

log = logging.getLogger(__name__)

# Maps a model ID to the model and the parts to evaluate it on.
CandidateModels = Mapping[int, tuple[LinearModel, Collection[int]]]


@dataclass(frozen=True)
class SearchConfig:
    """Regularisation strengths to try, in order of preference, and cross-validation settings.

    Binary models are scored by ROC AUC and one-vs-rest models by accuracy. A fold with an undefined
    metric is skipped, or raises an error if ``strict`` is set. ``classes`` sets the classes of
    one-vs-rest models, which default to the labels present in the data.
    """

    strengths: tuple[float, ...]
    folds: int
    max_iterations: int
    one_vs_rest: bool = False
    strict: bool = False
    classes: tuple[int, ...] = ()

    @property
    def metric(self) -> str:
        return "accuracy" if self.one_vs_rest else "roc_area"

    def spec(self, strength: float) -> SvmSpec:
        return SvmSpec(
            strength,
            self.max_iterations,
            one_vs_rest=self.one_vs_rest,
            classes=self.classes,
        )


@dataclass(frozen=True)
class TuningResult:
    """Cross-validation results. ``scores[candidate][fold]`` is None if the metric is undefined."""

    search: SearchConfig
    fold_rows: list[int]
    scores: list[list[float | None]]
    refits: list[LinearModel]

    @property
    def means(self) -> list[float | None]:
        valid_scores = [
            [score for score in row if score is not None] for row in self.scores
        ]
        return [fmean(row) if row else None for row in valid_scores]

    @property
    def scored(self) -> bool:
        """Whether any fold could be scored. If not, ``best`` falls back to the first candidate."""
        return any(mean is not None for mean in self.means)

    @property
    def best(self) -> int:
        """The index of the candidate with the highest mean score; ties go to the first."""
        mean_scores = [-1 if mean is None else mean for mean in self.means]
        return mean_scores.index(max(mean_scores))

    @property
    def strength(self) -> float:
        return self.search.strengths[self.best]

    @property
    def model(self) -> LinearModel:
        """The best candidate, refitted on all folds."""
        return self.refits[self.best]

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a report with one row per candidate and fold."""
        metric = self.search.metric
        num_samples = sum(self.fold_rows)
        rows = [
            (
                candidate,
                fold,
                strength,
                num_samples,
                fold_size,
                score,
                mean,
                candidate == self.best,
            )
            for candidate, (strength, mean) in enumerate(
                zip(self.search.strengths, self.means)
            )
            for fold, (fold_size, score) in enumerate(
                zip(self.fold_rows, self.scores[candidate])
            )
        ]
        schema = f"""
            candidate int, fold int, strength double, samples bigint, fold_rows bigint,
            {metric} double, mean_{metric} double, chosen boolean
        """
        return create_report_df(spark, rows, schema)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write ``table`` to ``path``, with a ``scored`` column showing if any fold was scored."""
        store(self.table(spark).withColumn("scored", lit(self.scored)), path)


def cross_validate(
    samples: ClusterSamples, config: SearchConfig, ledger: str | None = None
) -> TuningResult:
    """Select a regularisation strength by cross-validation, ignoring parts that are not folds.

    Every candidate is also fitted on all folds during the same passes, which is cheaper than a
    separate training run for the best candidate.
    """
    folds = range(config.folds)
    _check_folds(samples, config)

    def get_trial_id(candidate: int, held_out: int) -> int:
        return candidate * (config.folds + 1) + held_out

    no_holdout = config.folds
    specs = {
        get_trial_id(candidate, held_out): replace(
            config.spec(strength),
            parts=tuple(fold for fold in folds if fold != held_out),
        )
        for candidate, strength in enumerate(config.strengths)
        for held_out in (*folds, no_holdout)
    }

    def evaluate(models: Mapping[int, LinearModel]) -> dict[int, Scores]:
        models_with_holdout = {
            n: (model, set(folds) - set(specs[n].parts)) for n, model in models.items()
        }
        scores = (accuracies if config.one_vs_rest else roc_areas)(
            samples, models_with_holdout
        )
        return {n: {config.metric: scores[n]} for n in models}

    trials = run_trials(samples, specs, evaluate, ledger)
    candidates = range(len(config.strengths))
    result = TuningResult(
        config,
        fold_rows=[samples.count([fold]) for fold in folds],
        scores=[
            [trials[get_trial_id(c, f)].scores[config.metric] for f in folds]
            for c in candidates
        ],
        refits=[trials[get_trial_id(c, no_holdout)].model for c in candidates],
    )
    log.info(
        "chose strength %s; mean %s: %s", result.strength, config.metric, result.means
    )
    return result


def compare_on_test_side(
    samples: ClusterSamples, specs: list[SvmSpec], ledger: str | None = None
) -> list[Trial]:
    """Fit ``specs`` on part 0 and compute ``train_error``, ``test_error`` and ``test_roc_area``."""

    def evaluate(models: Mapping[int, LinearModel]) -> dict[int, Scores]:
        group_cols = ["model", "part"]
        predictions_df = samples.predictions(
            {n: (m, (0, TEST_PART)) for n, m in models.items()}
        )
        accuracy_df = metrics.accuracy(
            metrics.to_class_pairs(predictions_df, group_cols), group_cols
        )
        binary_models = {
            n: (m, [TEST_PART]) for n, m in models.items() if m.classes is None
        }
        metric_jobs = accuracy_df.collect, lambda: roc_areas(samples, binary_models)
        accuracy_rows, auc_by_model = run_concurrently(samples.spark, metric_jobs)
        errors = {(row.model, row.part): row.error for row in accuracy_rows}
        return {
            n: {
                "train_error": errors.get((n, 0)),
                "test_error": errors.get((n, TEST_PART)),
                "test_roc_area": auc_by_model.get(n),
            }
            for n in models
        }

    trials = run_trials(samples, dict(enumerate(specs)), evaluate, ledger)
    return [trials[n] for n in range(len(specs))]


def run_trials(
    samples: ClusterSamples,
    specs: Mapping[int, SvmSpec],
    evaluate: Callable[[Mapping[int, LinearModel]], dict[int, Scores]],
    ledger: str | None = None,
) -> dict[int, Trial]:
    """Fit and evaluate classifiers, keyed by trial ID.

    If a ``ledger`` path is given, each model is checkpointed there with its scores as soon as it
    finishes, and trials that are already stored are not refitted.
    """

    def evaluate_fits(fits: dict) -> dict[int, Trial]:
        scores = evaluate({n: fit.model for n, fit in fits.items()})
        return {n: Trial(fit.model, scores[n]) for n, fit in fits.items()}

    if ledger is None:
        return evaluate_fits(fit_svms(samples, specs))

    trial_store = TrialStore(samples.spark, ledger, _describe_setup(samples, specs))
    trials = trial_store.finished_trials()
    pending_specs = {n: spec for n, spec in specs.items() if n not in trials}
    for fits in iter_completed_fits(samples, pending_specs, trial_store):
        completed_trials = evaluate_fits(fits)
        trial_store.add_trials(completed_trials)
        trials |= completed_trials
    return trials


def roc_areas(
    samples: ClusterSamples, contestants: CandidateModels
) -> dict[int, float | None]:
    """Return each binary model's ROC AUC on its parts, or None if either label is missing."""
    scores = dict.fromkeys(contestants)
    if num_rows := sum(samples.count(parts) for _, parts in contestants.values()):
        auc_df = roc.roc_area(samples.predictions(contestants), ["model"], num_rows)
        scores.update(auc_df.select("model", "roc_area").collect())
    return scores


def accuracies(
    samples: ClusterSamples, contestants: CandidateModels
) -> dict[int, float | None]:
    """Return each model's accuracy on its parts, or None if they contain no samples."""
    scores = dict.fromkeys(contestants)
    if any(samples.count(parts) for _, parts in contestants.values()):
        class_pairs_df = metrics.to_class_pairs(
            samples.predictions(contestants), ["model"]
        )
        scores.update(
            metrics.accuracy(class_pairs_df, ["model"])
            .select("model", "accuracy")
            .collect()
        )
    return scores


def _check_folds(samples: ClusterSamples, config: SearchConfig) -> None:
    for fold in range(config.folds):
        labels = samples.labels([fold])
        if len(labels) < (1 if config.one_vs_rest else 2):
            message = f"fold {fold} holds only the labels {labels}, so it has no {config.metric}"
            if config.strict:
                raise ValueError(message)
            log.warning("%s and doesn't count", message)


def _describe_setup(samples: ClusterSamples, specs: Mapping[int, SvmSpec]) -> str:
    """Return a fingerprint of the data and specs, which must match to reuse stored trials."""

    def spec_to_dict(spec: SvmSpec) -> dict:
        factors = spec.feature_factors
        digest = (
            None if factors is None else hashlib.sha256(factors.tobytes()).hexdigest()
        )
        return vars(spec) | {"feature_factors": digest}

    # Rows contain codes rather than their embeddings, so only the moments detect embedding changes.
    moments = samples.moments({part for part, _ in samples.counts()})
    weights = np.linspace(1, 2, samples.width)
    moments_fingerprint = (
        f"{moments.sums @ weights:.6g} {moments.squares @ weights:.6g}"
    )
    spec_dicts = {n: spec_to_dict(spec) for n, spec in specs.items()}
    return repr((samples.width, samples.checksum(), moments_fingerprint, spec_dicts))
