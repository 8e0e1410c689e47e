"""Hyperparameter tuning on a training set and evaluation on a held-out test set."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import chain, product

from pyspark.sql import DataFrame, SparkSession

from hingeworks.functions.sampling import TEST_PART
from hingeworks.learning.samples import ClusterSamples
from hingeworks.learning.tuning import SearchConfig, TuningResult, cross_validate
from hingeworks.operators.rows import create_report_df

log = logging.getLogger(__name__)

_SUMMARY_SCHEMA = """
    samples bigint, train_rows bigint, test_rows bigint, best_strength double, test_error double
"""


@dataclass(frozen=True)
class HoldoutResult:
    """Tuning result and the best model's test confusion matrix, keyed by (actual, predicted)."""

    tuning: TuningResult
    confusion: dict[tuple[int, int], int]

    @property
    def train_rows(self) -> int:
        return sum(self.tuning.fold_rows)

    @property
    def test_rows(self) -> int:
        return sum(self.confusion.values())

    @property
    def test_error(self) -> float | None:
        num_errors = sum(
            n
            for (actual, predicted), n in self.confusion.items()
            if actual != predicted
        )
        return num_errors / self.test_rows if self.test_rows else None

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return one row with the split sizes, best regularization strength and test error."""
        return create_report_df(spark, [self._figures()], _SUMMARY_SCHEMA)

    def matrix(
        self, spark: SparkSession, classes: Iterable[int], count_col: str
    ) -> DataFrame:
        """Return the confusion matrix over ``classes`` and any other observed classes.

        Every row also includes the summary columns.
        """
        all_classes = sorted({*classes, *chain.from_iterable(self.confusion)})
        metrics = self._figures()
        rows = [
            (*cell, self.confusion.get(cell, 0), *metrics)
            for cell in product(all_classes, all_classes)
        ]
        schema = f"true_class int, predicted_class int, {count_col} bigint, {_SUMMARY_SCHEMA}"
        return create_report_df(spark, rows, schema)

    def _figures(self) -> tuple:
        sizes = self.train_rows, self.test_rows
        return sum(sizes), *sizes, self.tuning.strength, self.test_error


def tune_and_test(
    samples: ClusterSamples, search_config: SearchConfig
) -> HoldoutResult:
    """Cross-validate on the training folds, then evaluate on the held-out ``TEST_PART``."""
    tuning_result = cross_validate(samples, search_config)
    predictions_df = samples.predictions({0: (tuning_result.model, [TEST_PART])})
    counts = predictions_df.groupBy("label", "prediction").count().collect()
    holdout = HoldoutResult(
        tuning_result,
        {(actual, predicted): count for actual, predicted, count in counts},
    )
    log.info(
        "train rows: %d, test rows: %d, test error: %s",
        holdout.train_rows,
        holdout.test_rows,
        holdout.test_error,
    )
    return holdout
