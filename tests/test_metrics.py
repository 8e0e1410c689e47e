import math

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from hingeworks.operators import metrics, roc
from tests.support import create_df, pairwise_roc_auc, collect_sorted_tuples

SCORE_SCHEMA = "name string, margin double, label int"


@pytest.fixture(scope="module")
def groups():
    """Return margins and labels by group, covering several edge-case distributions."""
    rng = np.random.default_rng(0)
    labels = rng.integers(2, size=3000)
    margins = rng.normal(size=3000) + labels
    return {
        "smooth": (margins, labels),
        "few values": (np.rint(margins), labels),
        "one heavy tie": (np.where(rng.random(3000) < 0.4, 0.25, margins), labels),
        "narrow with outliers": (
            np.r_[1 + margins[2:] * 1e-12, math.inf, -math.inf],
            labels,
        ),
        "rare ones": (margins, (np.arange(3000) < 3).astype(int)),
        "signed zeros": (np.array([0.0, -0.0]), np.array([1, 0])),
        None: (margins[:5], np.ones(5, int)),
    }


@pytest.fixture(scope="module")
def scores(spark, groups):
    rows = [(name, *pair) for name, columns in groups.items() for pair in zip(*columns)]
    invalid_pairs = [(None, 1), (math.nan, 0), (1.0, None), (1.0, 2)]
    rows += [(name, *pair) for name in ("smooth", "none") for pair in invalid_pairs]
    return create_df(spark, SCORE_SCHEMA, rows)


def test_roc_auc_counts_tied_pairs_as_half(spark):
    df = create_df(
        spark,
        SCORE_SCHEMA,
        [("a", 0.9, 1), ("a", 0.5, 1), ("a", 0.5, 0), ("a", 0.1, 0)],
    )
    assert collect_sorted_tuples(roc.roc_area(df, [])) == [(2, 2, 0.875)]


@pytest.mark.parametrize(
    "area, slack", [(roc.roc_area, 1e-12), (roc.approx_roc_area, 0.005)]
)
def test_roc_auc_matches_pairwise_reference(scores, groups, area, slack):
    actual = {row.name: row for row in area(scores, ["name"]).collect()}
    assert actual.keys() == groups.keys()
    for name, (margins, labels) in groups.items():
        assert (actual[name].positives, actual[name].negatives) == (
            sum(labels),
            sum(1 - labels),
        )
        assert actual[name].roc_area == pytest.approx(
            pairwise_roc_auc(margins, labels), abs=slack
        )


def test_roc_auc_matches_spark_ml(scores):
    tied_df = scores.filter("name = 'one heavy tie'")
    expected = BinaryClassificationEvaluator(
        rawPredictionCol="margin", numBins=0
    ).evaluate(tied_df)
    assert roc.roc_area(tied_df, []).first().roc_area == pytest.approx(expected)


def test_roc_curve_matches_brute_force_at_every_threshold(scores, groups):
    curve_rows = roc.roc_curve(scores, ["name"]).collect()
    assert len(curve_rows) == sum(
        len(np.unique(margins)) for margins, _ in groups.values()
    )
    for row in curve_rows:
        margins, labels = groups[row.name]
        tp_mask, fp_mask = (
            margins[labels == label] >= row.threshold for label in (1, 0)
        )
        assert (row.true_pos, row.false_pos) == (tp_mask.sum(), fp_mask.sum())
        assert row.true_pos_rate == tp_mask.mean()
        assert row.false_pos_rate == (fp_mask.mean() if fp_mask.size else None)


@pytest.mark.parametrize("measure", [roc.roc_area, roc.roc_curve, roc.approx_roc_area])
def test_empty_input_returns_no_rows(spark, measure):
    assert measure(create_df(spark, SCORE_SCHEMA, []), ["name"]).collect() == []


@pytest.fixture(scope="module")
def pairs(spark):
    """Return class pairs where 2 appears only as a prediction and 3 only as a label."""
    rows = [(0, 0), (0, 1), (0, 2), (1, 1), (3, 1)]
    return metrics.to_class_pairs(create_df(spark, "label int, prediction int", rows))


def test_accuracy(pairs):
    assert collect_sorted_tuples(metrics.accuracy(pairs, [])) == [(5, 2, 0.4, 0.6)]


def test_confusion_matrix_is_square_and_counts_all_pairs(pairs):
    cells = [
        count
        for *_, count in collect_sorted_tuples(metrics.confusion_matrix(pairs, []))
    ]
    assert cells == [1, 1, 1, 0] + [0, 1, 0, 0] + [0, 0, 0, 0] + [0, 1, 0, 0]


def test_per_class_precision_recall_and_f1(pairs):
    assert collect_sorted_tuples(metrics.class_scores(pairs, [])) == [
        (0, 3, 1, 1, 1.0, 1 / 3, 0.5),
        (1, 1, 3, 1, 1 / 3, 1.0, 0.5),
        (2, 0, 1, 0, 0.0, 0.0, 0.0),
        (3, 1, 0, 0, 0.0, 0.0, 0.0),
    ]


def test_selects_first_candidate_on_tie_and_none_for_unscored_run(spark):
    rows = [
        (1, 0, None),
        (1, 1, 0.75),
        (1, 1, None),
        (1, 2, 0.75 + 1e-12),
        (2, 0, None),
    ]
    auc_df = create_df(spark, "run int, candidate int, area double", rows)
    selection_df = metrics.choose_candidates(auc_df, ["run"], "area").drop("mean_area")
    assert collect_sorted_tuples(selection_df) == [
        (1, 0, 0, False),
        (1, 1, 1, True),
        (1, 2, 1, False),
        (2, 0, 0, False),
    ]
