from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import concat, lit, monotonically_increasing_id

from hingeworks.learning import grouped, hinge
from hingeworks.learning import samples as samples_module
from hingeworks.learning.blocks import DenseCodec, SparseCodec
from hingeworks.learning.samples import ClusterSamples, TaskSamples
from hingeworks.learning.svm import SvmSpec, fit_svm, fit_svms
from tests.made_up import NUM_FEATURES, generate_counts_and_labels, make_sample_table
from tests.support import svm_objective


def make_task_samples(features, labels, parts=None) -> TaskSamples:
    return TaskSamples(
        make_sample_table(features, labels, parts), features.shape[1], SparseCodec()
    )


def compute_objective(fit, features, labels, spec) -> float:
    model = fit.model
    return svm_objective(
        features,
        labels,
        model.weights[0],
        model.intercepts[0],
        spec.strength,
        spec.standardize,
    )


@pytest.mark.parametrize("standardize", [True, False])
def test_optimum_matches_spark_ml(spark, standardize):
    features, labels = generate_counts_and_labels(400)
    spec = SvmSpec(0.1, 2000, standardize=standardize, tolerance=1e-4)
    fit = fit_svm(make_task_samples(features, labels), spec)

    df = spark.createDataFrame(pa.table({"label": labels, "features": list(features)}))
    spark_model = LinearSVC(regParam=0.1, maxIter=40, standardization=standardize).fit(
        df.coalesce(1).withColumn("features", array_to_vector("features"))
    )
    weights = spark_model.coefficients.toArray()
    spark_objective = svm_objective(
        features, labels, weights, spark_model.intercept, 0.1, standardize
    )

    (progress,) = fit.progress
    assert progress.converged
    assert progress.lower_bound <= spark_objective
    assert progress.objective == pytest.approx(spark_objective, abs=5e-4)
    assert fit.model.weights[0] == pytest.approx(weights, abs=0.03)


@settings(deadline=None, max_examples=150, database=None, derandomize=True)
@given(
    table=arrays(
        int, st.tuples(st.integers(2, 12), st.just(4)), elements=st.integers(0, 3)
    ),
    strength=st.sampled_from([0.01, 0.1, 1.0]),
    standardize=st.booleans(),
)
def test_fit_converges_with_valid_lower_bound_on_small_datasets(
    table, strength, standardize
):
    features = table[:, 1:].astype(float)
    labels = table[:, 0] % 2
    spec = SvmSpec(strength, 500, standardize=standardize)
    fit = fit_svm(make_task_samples(features, labels), spec)
    reference_fit = fit_svm(
        make_task_samples(features, labels),
        replace(spec, max_iterations=300, tolerance=1e-3),
    )

    (progress,) = fit.progress
    assert progress.converged
    assert progress.objective == pytest.approx(
        compute_objective(fit, features, labels, spec), abs=1e-9
    )
    assert progress.lower_bound <= reference_fit.progress[0].objective + 1e-9
    assert not fit.model.weights[0][features.std(axis=0) == 0].any()


def test_progress_metrics_match_returned_model():
    features, labels = generate_counts_and_labels(400)
    spec = SvmSpec(0.01, 4)
    fit = fit_svm(make_task_samples(features, labels), spec)
    (progress,) = fit.progress
    predictions = fit.model.decide(
        features @ fit.model.weights.T + fit.model.intercepts
    )

    assert (progress.samples, progress.iterations, progress.converged) == (
        400,
        4,
        False,
    )
    assert list(progress.objectives) == sorted(progress.objectives, reverse=True)
    assert progress.objective == pytest.approx(
        compute_objective(fit, features, labels, spec)
    )
    assert progress.wrong == (predictions != labels).sum()


@pytest.mark.parametrize("models_per_pass", [3, 100])
def test_batched_fits_match_individual_fits(monkeypatch, models_per_pass):
    monkeypatch.setattr(hinge, "MAX_SHARED_WEIGHTS", models_per_pass * NUM_FEATURES)
    features, labels = generate_counts_and_labels(600)
    parts = np.arange(600) % 3
    specs = {
        (s, p): SvmSpec(s, 6, parts=p) for s in (0.01, 1.0) for p in [(0,), (1, 2)]
    }
    for (strength, train_parts), fit in fit_svms(
        make_task_samples(features, labels, parts), specs
    ).items():
        train_mask = np.isin(parts, train_parts)
        expected = fit_svm(
            make_task_samples(features[train_mask], labels[train_mask]),
            SvmSpec(strength, 6),
        )
        assert fit.model.weights == pytest.approx(expected.model.weights, abs=1e-4)


def test_feature_factors_are_equivalent_to_scaling_features():
    features, labels = generate_counts_and_labels(300)
    factors = np.arange(NUM_FEATURES) % 3 * 0.75
    spec = SvmSpec(0.1, 8, standardize=False)
    weighted_fit = fit_svm(
        make_task_samples(features, labels), replace(spec, feature_factors=factors)
    )
    scaled_fit = fit_svm(make_task_samples(features * factors, labels), spec)
    assert weighted_fit.model.weights == pytest.approx(
        scaled_fit.model.weights * factors
    )


def test_fit_rejects_non_finite_features():
    with pytest.raises(ValueError, match="NaN or infinite"):
        fit_svm(
            make_task_samples(np.array([[1.0], [np.nan]]), np.array([0, 1])),
            SvmSpec(0.1, 5),
        )


def test_one_vs_rest_fits_observed_classes():
    labels = np.array([0, 2, 5] * 20)
    features = np.eye(6)[labels] + np.random.default_rng(0).random((60, 6)) / 10
    model = fit_svm(
        make_task_samples(features, labels), SvmSpec(0.0, 5, one_vs_rest=True)
    ).model
    assert model.classes == (0, 2, 5)
    assert list(model.decide(features @ model.weights.T + model.intercepts)) == list(
        labels
    )
    with pytest.raises(ValueError, match="needs labels 0 and 1"):
        fit_svm(make_task_samples(features, labels), SvmSpec(0.1, 5))


@pytest.mark.parametrize("dense", [False, True])
def test_distributed_fit_matches_single_task_fit(spark, monkeypatch, dense):
    monkeypatch.setattr(samples_module, "FAN_IN", 3)
    monkeypatch.setattr(samples_module, "MAX_COLLECTED_BYTES", 0)
    features, labels = generate_counts_and_labels(3000)
    sample_table = make_sample_table(features, labels)
    if dense:
        sample_table = sample_table.set_column(2, "features", pa.array(list(features)))
    partitioned_df = spark.createDataFrame(sample_table).repartition(11)
    with ClusterSamples(
        partitioned_df, NUM_FEATURES, DenseCodec() if dense else SparseCodec()
    ) as samples:
        fit = fit_svm(samples, SvmSpec(0.1, 3))
        moments = samples.moments([0])
    expected = fit_svm(make_task_samples(features, labels), SvmSpec(0.1, 3))
    assert fit.model.weights == pytest.approx(expected.model.weights, abs=1e-5)
    assert moments.deviation == pytest.approx(features.std(axis=0, ddof=1))
    assert list(moments.nonzeros) == list(np.count_nonzero(features, axis=0))


def test_training_tolerates_cache_eviction_and_unpersists_on_exit(spark):
    features, labels = generate_counts_and_labels(500)
    df = spark.createDataFrame(make_sample_table(features, labels)).repartition(4)
    spark.catalog.clearCache()
    with ClusterSamples(df, NUM_FEATURES, SparseCodec()) as samples:
        before = fit_svm(samples, SvmSpec(0.1, 2))
        spark.catalog.clearCache()
        after = fit_svm(samples, SvmSpec(0.1, 2))
        assert after.model.weights == pytest.approx(before.model.weights)
    with ClusterSamples(df, NUM_FEATURES, SparseCodec()) as samples:
        assert samples.count() == 500
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


@pytest.mark.parametrize("values_per_task", [1000, 10**9])
def test_fit_per_group_trains_each_group_independently(
    spark, monkeypatch, values_per_task
):
    monkeypatch.setattr(grouped, "VALUES_PER_TASK", values_per_task)
    monkeypatch.setattr(grouped, "GROUPS_PER_WAVE", 2)
    features, labels = generate_counts_and_labels(900)
    parts = np.repeat([0, 1, 2, 3, 4], [400, 280, 200, 19, 1])
    labels[parts == 2] = 1
    df = spark.createDataFrame(make_sample_table(features, labels, parts)).withColumns(
        {"box": concat(lit("box"), "part"), "id": monotonically_increasing_id()}
    )
    models_df = grouped.fit_per_group(df, "box", "id", NUM_FEATURES, 0.1, 4)
    models_by_group = {row.box: row for row in models_df.collect()}

    assert [models_by_group[f"box{part}"].trained for part in range(5)] == [
        True,
        True,
        False,
        True,
        False,
    ]
    for part in range(5):
        row, group_mask = models_by_group[f"box{part}"], parts == part
        assert (row.samples, row.positives) == (
            group_mask.sum(),
            labels[group_mask].sum(),
        )
        if row.trained:
            expected = fit_svm(
                make_task_samples(features[group_mask], labels[group_mask]),
                SvmSpec(0.1, 4),
            )
            assert row.weights == pytest.approx(expected.model.weights[0])
            assert row.train_error == expected.progress[0].train_error
        else:
            assert (row.intercept, row.weights, row.train_error) == (None, None, None)
