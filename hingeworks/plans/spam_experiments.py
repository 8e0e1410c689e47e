"""Offline experiments for interpreting and comparing spam models."""

import logging
from collections.abc import Sequence
from functools import partial
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame

from hingeworks.concurrency import run_concurrently
from hingeworks.functions.sampling import DEFAULT_SEED, TEST_PART, assign_fold_or_test
from hingeworks.learning.grouped import fit_per_group
from hingeworks.learning.svm import SvmSpec, fit_svm
from hingeworks.learning.tuning import SearchConfig, compare_on_test_side
from hingeworks.operators.rows import create_report_df
from hingeworks.operators.terms import TermHasher, inverse_document_frequency
from hingeworks.plans.text_classifier import TEXT_SEARCH, LabelledTexts
from hingeworks.storage.tables import store

log = logging.getLogger(__name__)

DEFAULT_REG_PARAM = 0.1


def bucket_weights(
    mail: LabelledTexts,
    hasher: TermHasher = TermHasher(),
    strength: float = DEFAULT_REG_PARAM,
) -> DataFrame:
    """Fit one SVM on all mail and return its weight per bucket. Bucket -1 is the intercept."""
    with mail.samples(hasher) as samples:
        fit = fit_svm(samples, TEXT_SEARCH.spec(strength))
        moments = samples.moments([0])
    weights = [fit.model.intercepts[0], *fit.model.weights[0]]
    sample_counts = [moments.count, *map(int, moments.nonzeros)]
    rows = [
        (bucket, weight, count, fit.progress[0].objective)
        for bucket, (weight, count) in enumerate(zip(weights, sample_counts), start=-1)
    ]
    schema = "bucket int, weight double, samples bigint, objective double"
    return create_report_df(samples.spark, rows, schema)


def fit_to_convergence(
    mail: LabelledTexts,
    output: str,
    hasher: TermHasher = TermHasher(),
    spec: SvmSpec = SvmSpec(DEFAULT_REG_PARAM, max_iterations=1000, tolerance=0.01),
) -> DataFrame:
    """Fit until the optimality gap is within tolerance; write objective history to ``output``."""
    with mail.samples(hasher) as samples:
        fit = fit_svm(samples, spec)
    model, (progress,) = fit.model, fit.progress
    if not progress.converged:
        gap = progress.objective - progress.lower_bound
        log.warning(
            "not converged after %d iterations: gap %.4g", progress.iterations, gap
        )

    objective_history = enumerate(progress.objectives)
    store(
        create_report_df(
            samples.spark, objective_history, "iteration int, objective double"
        ),
        f"{output}/objectives",
        converged=progress.converged,
        lower_bound=progress.lower_bound,
    )
    metrics = (
        progress.samples,
        progress.iterations,
        progress.objective,
        progress.train_error,
    )
    schema = """
        samples bigint, iterations int, objective double, train_error double,
        intercept double, weights array<double>
    """
    return create_report_df(
        samples.spark, [(*metrics, model.intercepts[0], model.weights[0])], schema
    )


def grid_search(
    mail: LabelledTexts,
    output: str,
    hasher: TermHasher = TermHasher(),
    search: SearchConfig = TEXT_SEARCH,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit one model per regularisation strength and compare them on the test split.

    Completed candidates are checkpointed in ``output``; a restart with the same path skips them.
    """
    specs = [search.spec(strength) for strength in search.strengths]
    with mail.samples(hasher, assign_fold_or_test([mail.key], seed)) as samples:
        trials = compare_on_test_side(samples, specs, ledger=f"{output}/candidates")
        counts = samples.count(), samples.count([0]), samples.count([TEST_PART])
    metric_names = "train_error", "test_error", "test_roc_area"
    rows = [
        (candidate, spec.strength, *counts, *map(trial.scores.get, metric_names))
        for candidate, (spec, trial) in enumerate(zip(specs, trials))
    ]
    schema = """
        candidate int, strength double, samples bigint, train_rows bigint, test_rows bigint,
        train_error double, test_error double, test_roc_area double
    """
    return create_report_df(samples.spark, rows, schema)


def compare_features(
    mail: LabelledTexts,
    bucket_counts: Sequence[int] = (1000, 2**14, 2**18),
    strength: float = DEFAULT_REG_PARAM,
    max_iterations: int = 100,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare test error and ROC AUC of raw counts and TF-IDF for each bucket count.

    Document frequencies come from the training split. Features are not standardised, since that
    would cancel out the IDF weighting.
    """
    unscaled_spec = partial(SvmSpec, strength, max_iterations, standardize=False)

    def compare_weightings(num_buckets: int) -> list[tuple]:
        with mail.samples(
            TermHasher(num_buckets), assign_fold_or_test([mail.key], seed)
        ) as samples:
            train_stats = samples.moments([0])
            overall_stats = samples.moments([0, TEST_PART])
            idf = inverse_document_frequency(train_stats.count, train_stats.nonzeros)
            trials = compare_on_test_side(
                samples, [unscaled_spec(), unscaled_spec(feature_factors=idf)]
            )
        counts = overall_stats.count, int(np.count_nonzero(overall_stats.nonzeros))
        return [
            (
                num_buckets,
                weighting,
                *counts,
                trial.scores["test_error"],
                trial.scores["test_roc_area"],
            )
            for weighting, trial in zip(("counts", "tfidf"), trials)
        ]

    spark = mail.rows.sparkSession
    results = run_concurrently(
        spark, [partial(compare_weightings, n) for n in bucket_counts]
    )
    schema = """
        bucket_count int, weighting string, samples bigint, used_buckets bigint,
        test_error double, test_roc_area double
    """
    return create_report_df(spark, chain.from_iterable(results), schema)


def fit_per_mailbox(
    mail: LabelledTexts,
    hasher: TermHasher = TermHasher(),
    strength: float = DEFAULT_REG_PARAM,
) -> DataFrame:
    """Fit a separate model for each ``mailbox`` that contains both labels."""
    vectors_df = hasher.vectors(mail.rows, mail.text)
    max_iterations = TEXT_SEARCH.max_iterations
    models_df = fit_per_group(
        vectors_df, "mailbox", mail.key, hasher.buckets, strength, max_iterations
    )
    return models_df.withColumnRenamed("positives", "spam_samples")
