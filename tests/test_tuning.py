import numpy as np
import pytest
from pyspark.sql.functions import col

from hingeworks.functions.sampling import TEST_PART
from hingeworks.learning.blocks import SparseCodec
from hingeworks.learning.holdout import tune_and_test
from hingeworks.learning.samples import ClusterSamples, TaskSamples
from hingeworks.learning.svm import SvmSpec, fit_svm
from hingeworks.learning.tuning import (
    SearchConfig,
    TuningResult,
    compare_on_test_side,
    cross_validate,
)
from hingeworks.storage.tables import VersionedTable
from tests.made_up import NUM_FEATURES, generate_counts_and_labels, make_sample_table
from tests.support import pairwise_roc_auc

SEARCH = SearchConfig(strengths=(0.01, 3.0), folds=3, max_iterations=5)


def make_cluster_samples(spark, features, labels, parts) -> ClusterSamples:
    df = spark.createDataFrame(make_sample_table(features, labels, parts)).repartition(
        3
    )
    return ClusterSamples(df, NUM_FEATURES, SparseCodec(), col("part"))


def fit_single_model(features, labels, spec):
    return fit_svm(
        TaskSamples(make_sample_table(features, labels), NUM_FEATURES, SparseCodec()),
        spec,
    ).model


@pytest.mark.parametrize("one_vs_rest", [False, True])
def test_cross_validation_matches_loop_over_candidates_and_folds(spark, one_vs_rest):
    features, labels = generate_counts_and_labels(450)
    labels = labels + one_vs_rest * (features[:, 5] > 1)
    folds = np.arange(450) % 3
    search = SearchConfig(SEARCH.strengths, 3, 5, one_vs_rest)
    with make_cluster_samples(spark, features, labels, folds) as samples:
        result = cross_validate(samples, search)

    for strength, scores in zip(search.strengths, result.scores):
        for fold, score in enumerate(scores):
            validation_mask = folds == fold
            model = fit_single_model(
                features[~validation_mask],
                labels[~validation_mask],
                search.spec(strength),
            )
            margins = features[validation_mask] @ model.weights.T + model.intercepts
            accuracy = (model.decide(margins) == labels[validation_mask]).mean()
            roc_auc = pairwise_roc_auc(margins[:, 0], labels[validation_mask])
            assert score == pytest.approx(accuracy if one_vs_rest else roc_auc)
    assert result.best == np.argmax(np.mean(result.scores, axis=1))
    refit_model = fit_single_model(features, labels, search.spec(result.strength))
    assert result.model.weights == pytest.approx(refit_model.weights, abs=1e-4)


def test_selects_first_candidate_on_tie():
    scores = [[None, None], [0.5, 1.0], [0.75, None]]
    assert TuningResult(SEARCH, [1, 1], scores, []).best == 1


def test_single_class_fold_is_logged_and_excluded(spark, caplog):
    features, labels = generate_counts_and_labels(90)
    folds = np.arange(90) % 3
    labels[folds == 1] = 0
    with make_cluster_samples(spark, features, labels, folds) as samples:
        result = cross_validate(samples, SEARCH)
    assert "fold 1 holds only the labels [0]" in caplog.text
    first_score, excluded_score, last_score = result.scores[0]
    assert excluded_score is None
    assert result.means[0] == pytest.approx((first_score + last_score) / 2)


def test_holdout_data_does_not_leak_into_training(spark):
    features, labels = generate_counts_and_labels(400)
    parts = np.arange(400) % 4 - 1
    holdout_mask = parts == TEST_PART
    with make_cluster_samples(spark, features, labels, parts) as samples:
        baseline = tune_and_test(samples, SEARCH)
    with make_cluster_samples(
        spark, features + 50 * holdout_mask[:, None], labels ^ holdout_mask, parts
    ) as samples:
        perturbed = tune_and_test(samples, SEARCH)

    model = baseline.tuning.model
    assert perturbed.tuning.model.weights == pytest.approx(model.weights, abs=1e-4)
    assert (baseline.train_rows, baseline.test_rows) == (300, 100)
    predictions = model.decide(
        features[holdout_mask] @ model.weights.T + model.intercepts
    )
    assert baseline.test_error == (predictions != labels[holdout_mask]).mean()


def count_passes(samples, stop_at=None) -> list[int]:
    """Record how many models each pass evaluates. Raise InterruptedError at pass index ``stop_at``."""
    samples.counts()
    model_counts = []

    def spy_total(contribute, size, trials, keys):
        if len(model_counts) == stop_at:
            raise InterruptedError
        model_counts.append(keys)
        return ClusterSamples.total(samples, contribute, size, trials, keys)

    samples.total = spy_total
    return model_counts


def test_resumed_search_skips_completed_passes(spark, output):
    features, labels = generate_counts_and_labels(300)
    folds = np.arange(300) % 3
    with make_cluster_samples(spark, features, labels, folds) as samples:
        baseline = cross_validate(samples, SEARCH)
        count_passes(samples, stop_at=3)
        with pytest.raises(InterruptedError):
            cross_validate(samples, SEARCH, ledger=output)

    for remaining_passes in (2, 0):
        with make_cluster_samples(spark, features, labels, folds) as samples:
            passes = count_passes(samples)
            resumed = cross_validate(samples, SEARCH, ledger=output)
        assert len(passes) == remaining_passes
        assert np.array(resumed.scores) == pytest.approx(np.array(baseline.scores))
        assert resumed.model.weights == pytest.approx(baseline.model.weights, abs=1e-4)

    with make_cluster_samples(
        spark, features[1:], labels[1:], folds[1:]
    ) as other_samples:
        with pytest.raises(ValueError, match="other samples or settings"):
            cross_validate(other_samples, SEARCH, ledger=output)


def test_completed_trial_is_checkpointed_immediately_and_not_refitted(spark, output):
    features, labels = generate_counts_and_labels(300)
    specs = [SvmSpec(0.1, max_iterations=1), SvmSpec(0.01, max_iterations=4)]
    with make_cluster_samples(
        spark, features, labels, np.arange(300) % 2 - 1
    ) as samples:
        baseline = compare_on_test_side(samples, specs)
        count_passes(samples, stop_at=2)
        with pytest.raises(InterruptedError):
            compare_on_test_side(samples, specs, ledger=output)
        (checkpoint_row,) = VersionedTable(spark, output).read_all().collect()
        assert (checkpoint_row.trial, checkpoint_row.scores) == (0, baseline[0].scores)

        passes = count_passes(samples)
        resumed = compare_on_test_side(samples, specs, ledger=output)
    assert passes == [1, 1]
    assert [trial.scores for trial in resumed] == [trial.scores for trial in baseline]


def test_checkpoint_rejects_swapped_labels_and_changed_feature_factors(spark, output):
    features, labels = generate_counts_and_labels(60)
    swapped_labels = labels.copy()
    parts = np.zeros(60, int)
    swapped_labels[[labels.argmin(), labels.argmax()]] = 1, 0

    def run_trial(labels, **spec_kwargs):
        with make_cluster_samples(spark, features, labels, parts) as samples:
            compare_on_test_side(samples, [SvmSpec(0.1, 1, **spec_kwargs)], output)

    run_trial(labels)
    with pytest.raises(ValueError, match="other samples or settings"):
        run_trial(swapped_labels)
    with pytest.raises(ValueError, match="other samples or settings"):
        run_trial(labels, feature_factors=np.arange(NUM_FEATURES))
