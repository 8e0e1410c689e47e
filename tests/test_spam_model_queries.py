"""Test text model training queries against NumPy reference results and holdout metrics."""

import numpy as np
import pytest

from hingeworks.plans import spam_experiments
from hingeworks.queries import mail_labels, mail_terms, spam_scoring, spam_training
from tests.support import (
    check_cross_validation,
    data_folder,
    is_near_expected_proportion,
    pairwise_roc_auc,
    run_sql,
    fetch_sql_rows,
    svm_objective,
)


@pytest.fixture
def mail(folder):
    """Return the file names, term counts and labels of the trainable messages."""
    columns = run_sql(mail_terms.MAIL_FEATURES_SQL, folder).to_pydict()
    counts = np.zeros((len(columns["label"]), 1000))
    for row, buckets, values in zip(counts, columns["buckets"], columns["counts"]):
        row[buckets] = values
    return np.array(columns["file_name"]), counts, np.array(columns["label"])


@pytest.fixture
def train_rows(spark, folder, mail):
    split_by_file = dict(mail_labels.split_mail_seeded(spark, folder).collect())
    return sum(split_by_file[name] == "train" for name in mail[0])


def smo_lower_bound(counts, labels, reg_param) -> float:
    """Return a tight lower bound on the SVM objective by maximising the dual with SMO."""
    scaled = counts / np.where(counts.std(axis=0) > 0, counts.std(axis=0, ddof=1), 1)
    signs = 2.0 * labels - 1
    kernel = scaled @ scaled.T / reg_param
    lower = np.minimum(signs, 0) / len(signs)
    upper = np.maximum(signs, 0) / len(signs)
    dual, grad = np.zeros(len(signs)), signs.copy()
    for _ in range(20_000):
        i = np.where(dual < upper, grad, -np.inf).argmax()
        j = np.where(dual > lower, grad, np.inf).argmin()
        curvature = max(kernel[i, i] + kernel[j, j] - 2 * kernel[i, j], 1e-12)
        step = min(
            upper[i] - dual[i],
            dual[j] - lower[j],
            max(grad[i] - grad[j], 0) / curvature,
        )
        dual[i] += step
        dual[j] -= step
        grad -= step * (kernel[i] - kernel[j])
    return dual @ signs - dual @ kernel @ dual / 2


def test_classify_mail(spark, folder, learnable, mail, train_rows):
    row = spam_training.classify_mail(spark, folder).first()
    assert row[:3] == (len(mail[0]), train_rows, len(mail[0]) - train_rows)
    if learnable:
        assert row.test_error < 0.3
        holdout = spam_training.predict_held_out_mail(spark, folder).toPandas()
        assert len(holdout) == row.test_rows
        assert (holdout.prediction != holdout.label).mean() == row.test_error


def test_classify_text_table(spark):
    actual = spam_training.classify_text_table(spark, data_folder("sf0.1")).toPandas()
    holdout = actual[actual.split == "test"]
    assert actual.doc_id.is_unique and is_near_expected_proportion(
        len(holdout), len(actual), 0.3
    )
    assert (actual.prediction == (actual.margin > 0)).all()
    assert pairwise_roc_auc(holdout.margin, holdout.label) > 0.7


def test_train_spam_svm(spark, folder, learnable, mail):
    _, counts, labels = mail
    actual = spam_training.train_spam_svm(spark, folder).toPandas()
    intercept, *weights = actual.weight
    assert list(actual.bucket) == list(range(-1, 1000))
    assert list(actual.samples) == [len(labels), *np.count_nonzero(counts, axis=0)]
    objective = svm_objective(counts, labels, np.array(weights), intercept, 0.1)
    assert actual.objective.to_numpy() == pytest.approx(objective, abs=1e-12)
    assert objective < (0.6 if learnable else 1)


def test_spam_svm_to_convergence(spark, folder, mail):
    _, counts, labels = mail
    row = spam_training.spam_svm_to_convergence(spark, folder).first()
    objective = svm_objective(counts, labels, np.array(row.weights), row.intercept, 0.1)
    assert row.objective == pytest.approx(objective)
    assert (
        row.train_error == ((counts @ row.weights + row.intercept > 0) != labels).mean()
    )
    assert row.objective - smo_lower_bound(counts, labels, 0.1) < 0.01


def test_spam_grid_search(spark, folder, learnable, train_rows):
    rows = spam_training.spam_grid_search(spark, folder).collect()
    assert [row.strength for row in rows] == [0.01, 0.1, 0.2, 0.5, 1]
    assert all(
        row.train_rows == train_rows == row.samples - row.test_rows for row in rows
    )
    if learnable:
        assert all(
            row.test_roc_area > 0.8 and row.train_error < row.test_error for row in rows
        )


def test_spam_cross_validation(spark, folder, learnable, mail):
    rows = spam_training.spam_cross_validation(spark, folder).collect()
    best_auc = check_cross_validation(
        rows, "roc_area", [0.01, 0.1, 0.2, 0.5, 1], 3, len(mail[0])
    )
    if learnable:
        assert 0.8 < best_auc < 0.98


def test_compare_text_features(spark, folder, learnable, mail, monkeypatch):
    original_compare = spam_experiments.compare_on_test_side
    factors_by_width = {}

    def capture_factors(samples, specs):
        factors_by_width[samples.width] = [spec.feature_factors for spec in specs]
        return original_compare(samples, specs)

    monkeypatch.setattr(spam_experiments, "compare_on_test_side", capture_factors)
    rows = spam_training.compare_text_features(spark, folder).collect()
    split_by_file = dict(mail_labels.split_mail_seeded(spark, folder).collect())
    train_counts = mail[1][[split_by_file[name] == "train" for name in mail[0]]]
    idf = np.log((len(train_counts) + 1) / (np.count_nonzero(train_counts, axis=0) + 1))
    assert factors_by_width[1000] == [None, pytest.approx(idf)]
    assert [row.bucket_count for row in rows] == [
        1000,
        1000,
        16384,
        16384,
        262144,
        262144,
    ]
    assert [row.weighting for row in rows] == ["counts", "tfidf"] * 3
    assert {row.samples for row in rows} == {len(mail[0])}
    assert rows[0].used_buckets == mail[1].any(axis=0).sum()
    if learnable:
        assert rows[0].used_buckets < rows[2].used_buckets < rows[4].used_buckets
        assert all(row.test_roc_area > 0.8 for row in rows)


def test_train_spam_per_mailbox(spark, folder, learnable, mail):
    names, counts, labels = mail
    mailbox_by_file = dict(
        fetch_sql_rows("SELECT file_name, mailbox FROM mail_files", folder)
    )
    mailboxes = np.array([mailbox_by_file[name] for name in names])
    rows = spam_training.train_spam_per_mailbox(spark, folder).collect()
    assert sorted(row.mailbox for row in rows) == sorted(set(mailboxes))
    misclassified = []
    for row in rows:
        mask = mailboxes == row.mailbox
        assert row[1:4] == (mask.sum(), labels[mask].sum(), len(set(labels[mask])) == 2)
        if row.trained:
            misclassified.append(
                (counts[mask] @ row.weights + row.intercept > 0) != labels[mask]
            )
            assert row.train_error == misclassified[-1].mean()
            assert not np.array(row.weights)[counts[mask].std(axis=0) == 0].any()
    if learnable:
        assert np.concatenate(misclassified).mean() < 0.25


def test_publish_spam_model(spark, folder, learnable):
    actual = (
        spam_training.publish_spam_model(spark, folder)
        .toPandas()
        .set_index("message_id")
    )
    scores = run_sql(spam_scoring.MESSAGE_SCORES_SQL, folder).to_pandas()
    latest_scores = scores[scores.model_id == scores.model_id.max()].set_index(
        "message_id"
    )
    assert sorted(actual.index) == sorted(latest_scores.index)
    assert np.isfinite(actual.margin).all()
    if learnable:
        assert actual.prediction.eq(latest_scores.prediction).mean() > 0.7
