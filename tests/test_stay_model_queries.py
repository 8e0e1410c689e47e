"""Test code embedding and stay model queries against reference results and holdout metrics."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest

from hingeworks.operators import neighbours
from hingeworks.plans import stay_experiments
from hingeworks.queries import sql_parts, stay_codes, stay_encoding, stay_models
from hingeworks.storage.tables import load
from tests.support import (
    assert_same_table,
    check_cross_validation,
    data_folder,
    matrix,
    is_near_expected_proportion,
    run_sql,
)


@pytest.fixture
def stays(folder):
    """Return the feature matrix and class labels of the trainable stays."""
    feature_table = run_sql(stay_encoding.STAY_FEATURES_SQL, folder)
    return matrix(feature_table["features"]), feature_table["stay_class"].to_numpy()


def test_train_code_embeddings(spark):
    folder = data_folder("sf0.1")
    list_name = "secondary_diagnoses"
    actual = stay_codes.train_code_embeddings(spark, folder).toArrow()
    frequent_codes_sql = f"""
        WITH {sql_parts.code_lists("stays", "stay_id")}
        SELECT list_name, code, count(*) AS occurrences
        FROM (SELECT list_name, unnest(codes) AS code FROM code_lists)
        GROUP BY ALL HAVING occurrences >= 5
    """
    assert_same_table(
        actual.drop_columns("embedding"), run_sql(frequent_codes_sql, folder)
    )

    vectors = matrix(actual["embedding"])
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert vectors.shape[1] == 100 and np.isfinite(vectors).all()
    keys = enumerate(actual.select(["list_name", "code"]).to_pylist())
    index_by_code = {key["code"]: n for n, key in keys if key["list_name"] == list_name}
    code_lists = run_sql(f"SELECT {sql_parts.codes(list_name)} FROM stays", folder)[
        0
    ].to_pylist()
    pairs = (
        pair for codes in code_lists for pair in pairwise(map(index_by_code.get, codes))
    )
    left, right = np.array([pair for pair in pairs if None not in pair]).T

    def mean_cosine(left, right):
        return (vectors[left] * vectors[right]).sum(axis=1)[left != right].mean()

    shuffled_right = np.random.default_rng(0).permutation(right)
    assert mean_cosine(left, right) > mean_cosine(left, shuffled_right) + 0.02


def test_similar_learned_codes(spark, tmp_path, monkeypatch):
    folder = data_folder("sf0.001")
    embeddings_df = stay_codes.train_code_embeddings(spark, folder)
    pq.write_table(embeddings_df.toArrow(), tmp_path / "code_vectors.parquet")
    monkeypatch.setattr(stay_codes, "train_code_embeddings", lambda *_: embeddings_df)
    monkeypatch.setattr(neighbours, "CODES_PER_TILE", 32)
    actual = stay_codes.similar_learned_codes(spark, folder).toArrow()
    assert_same_table(actual, run_sql(stay_codes.NEAREST_CODES_SQL, str(tmp_path)))


def test_stay_feature_table(spark, folder):
    features_df = stay_encoding.stay_feature_table(spark, folder)
    actual = features_df.orderBy("file_name", "line_no").toArrow()
    # Alias the accepted records as `stays` so the shared SQL fragments read from them.
    cte_prefix = f"WITH {sql_parts.file_records()}, stays AS (FROM records)"
    expected_sql = f"""
        {cte_prefix} SELECT file_name, line_no, stay_id, {sql_parts.STAY_CLASS} AS stay_class,
                        (len(slots) + 500)::INT AS size, {sql_parts.ones("slots")} AS ones
        FROM {sql_parts.with_fitted_slots(sql_parts.TRAINABLE_STAYS)}
    """
    assert_same_table(actual.drop_columns("embedded"), run_sql(expected_sql, folder))

    code_lists_sql = f"""
        {cte_prefix} SELECT {", ".join(map(sql_parts.codes, sql_parts.CODE_LIST_COLUMNS))}
        FROM {sql_parts.TRAINABLE_STAYS} ORDER BY file_name, line_no
    """
    columns = run_sql(code_lists_sql, folder).to_pydict().values()
    for code_lists, means in zip(
        columns, np.hsplit(matrix(actual["embedded"]), 5), strict=True
    ):
        code_counts = Counter(code for codes in code_lists for code in codes)
        mean_by_codes = {}
        for codes, mean in zip(code_lists, means):
            assert mean.any() == any(code_counts[code] >= 5 for code in codes)
            assert (mean == mean_by_codes.setdefault(tuple(codes), mean)).all()


def test_classify_stay_length(spark, folder, learnable):
    rows = stay_models.classify_stay_length(spark, folder).collect()
    confusion = np.reshape([row.stays for row in rows], (4, 4))
    summary = rows[0]
    assert confusion.sum() == summary.test_rows and is_near_expected_proportion(
        summary.test_rows, summary.samples, 0.3
    )
    assert summary.test_error == pytest.approx(1 - confusion.trace() / confusion.sum())
    if learnable:
        assert summary.test_error < 0.45


def test_train_stay_one_vs_rest(spark, folder, learnable, stays):
    features, labels = stays
    actual = stay_models.train_stay_one_vs_rest(spark, folder).toArrow()
    weights = matrix(actual["weights"])
    predicted = (features @ weights.T + actual["intercept"].to_numpy()).argmax(axis=1)
    assert actual["class_samples"].to_pylist() == list(np.bincount(labels))
    assert actual["correct"].to_pylist() == list(
        np.bincount(labels, predicted == labels)
    )
    assert not weights[:, np.ptp(features, axis=0) == 0].any()
    if learnable:
        assert (predicted == labels).mean() > 0.55


def test_stay_cross_validation(spark, folder, learnable, stays):
    rows = stay_models.stay_cross_validation(spark, folder).collect()
    best_accuracy = check_cross_validation(
        rows, "accuracy", [1, 0.1, 0.01], 5, len(stays[1])
    )
    if learnable:
        assert best_accuracy > 0.55


def test_compare_stay_features(spark, folder, learnable, stays, monkeypatch):
    original_compare = stay_experiments.compare_on_test_side
    captured_totals = []

    def capture_feature_totals(samples, specs):
        totals = samples.moments([-1, 0]).sums
        captured_totals.extend(np.sort(totals[spec.feature_factors]) for spec in specs)
        return original_compare(samples, specs)

    monkeypatch.setattr(
        stay_experiments, "compare_on_test_side", capture_feature_totals
    )
    n_samples, n_features = stays[0].shape
    rows = stay_models.compare_stay_features(spark, folder).collect()
    expected_sizes = {
        "full": n_features,
        "codes": 500,
        "onehot": n_features - 500,
        "compact": 530,
    }
    assert {row.variant: row.size for row in rows} == expected_sizes
    assert all(
        row.samples == n_samples
        and is_near_expected_proportion(row.test_rows, n_samples, 0.3)
        for row in rows
    )
    if learnable:
        assert all(row.test_error < 0.45 for row in rows if row.variant != "onehot")

    compact = f"SELECT {sql_parts.one_hot_slots('2', recode=False)} FROM {sql_parts.TRAINABLE_STAYS}"
    compact = matrix(run_sql(compact, folder)[0]).sum(axis=0)
    full = stays[0].sum(axis=0)
    expected_totals = full, full[-500:], full[:-500], np.append(compact, full[-500:])
    for actual, expected in zip(captured_totals, expected_totals, strict=True):
        np.testing.assert_allclose(actual, np.sort(expected), atol=0.01)


def test_holdout_predictions_match_confusion_matrix(spark, folder, learnable, output):
    rows = stay_models.predict_held_out_stays(spark, folder, output).collect()
    test_rows = [row for row in rows if row.split == "test"]
    cells = load(spark, f"{output}/confusion").collect()
    assert Counter(
        (row.true_class, row.predicted_class) for row in test_rows
    ) == Counter(
        {(cell.true_class, cell.predicted_class): cell.stays for cell in cells}
    )
    assert len(rows) == cells[0].samples and is_near_expected_proportion(
        len(test_rows), len(rows), 0.3
    )
    assert all(len(row.margins) == 4 for row in test_rows)
    assert all(row.predicted_class == np.argmax(row.margins) for row in test_rows)
    assert all(
        row.margins is row.predicted_class is None
        for row in rows
        if row.split == "train"
    )
    assert {row.test_error for row in rows} == {cells[0].test_error}
    assert cells[0].test_error < 0.45 or not learnable


def test_stay_backtest(spark, folder, learnable):
    actual = stay_models.stay_backtest(spark, folder).toArrow()
    holdout_sql = f"""
        SELECT stay_id, {sql_parts.STAY_CLASS} AS true_class FROM {sql_parts.TRAINABLE_STAYS}
        WHERE epoch(discharged_at) >= epoch(TIMESTAMP '2025-06-01')
    """
    assert_same_table(
        actual.drop_columns("predicted_class"), run_sql(holdout_sql, folder)
    )
    assert set(actual["predicted_class"].to_pylist()) <= {0, 1, 2, 3}
    if learnable:
        assert (
            actual["true_class"].to_numpy() == actual["predicted_class"].to_numpy()
        ).mean() > 0.55


def test_publish_stay_model(spark, folder, learnable):
    actual = (
        stay_models.publish_stay_model(spark, folder).toPandas().set_index("event_id")
    )
    reference = (
        run_sql(stay_models.ADMISSION_SCORES_SQL, folder)
        .to_pandas()
        .set_index("event_id")
    )
    encoded = (
        run_sql(stay_encoding.ADMISSION_ACTIVE_INDICES_SQL, folder)
        .to_pandas()
        .set_index("event_id")
    )
    assert sorted(actual.index) == sorted(reference.index)
    assert actual.accepted.eq(encoded.accepted).all()
    assert (actual.accepted == actual.predicted_class.notna()).all()
    if learnable:
        assert actual.predicted_class.eq(reference.predicted_class).mean() > 0.55
