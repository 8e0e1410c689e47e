"""Helpers shared by the tests."""

import os
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hingeworks.operators.rows import create_report_df
from hingeworks.sources.tables import SCHEMAS


def start_spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a large UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@contextmanager
def settings(spark: SparkSession, changed: dict):
    """Override Spark session settings for the duration of a ``with`` block."""
    original_conf = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def data_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def create_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a multi-partition DataFrame from ``rows``."""
    return spark.createDataFrame(create_report_df(spark, rows, schema).toArrow())


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of input table ``name``; omitted columns are null."""
    columns = StructType.fromDDL(SCHEMAS[name]).names
    assert all(set(row) <= set(columns) for row in rows)
    return create_df(
        spark, SCHEMAS[name], [[row.get(column) for column in columns] for row in rows]
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def pairwise_roc_auc(margins, labels) -> float | None:
    margins = np.asarray(margins)
    labels = np.asarray(labels)
    pos = margins[labels == 1, None]
    neg = margins[labels == 0]
    return ((pos > neg) + 0.5 * (pos == neg)).mean() if pos.size and neg.size else None


def svm_objective(
    features, labels, weights, intercept, reg_param, standardize=True
) -> float:
    margins = features @ weights + intercept
    scale = features.std(axis=0, ddof=1) if standardize else 1
    hinge_loss = np.maximum(1 - np.where(labels, margins, -margins), 0).mean()
    return hinge_loss + reg_param / 2 * np.sum((weights * scale) ** 2)


def is_near_expected_proportion(count: int, total: int, proportion: float) -> bool:
    """Return whether ``count`` is within five standard deviations of its expected value.

    Uses the worst-case binomial standard deviation (p = 0.5).
    """
    return abs(count - proportion * total) <= 2.5 * total**0.5


def check_cross_validation(rows, metric, reg_params, num_folds, num_samples) -> float:
    """Check a cross-validation report and return the selected candidate's mean metric."""
    assert [(row.candidate, row.fold, row.strength) for row in rows] == [
        (candidate, fold, reg_param)
        for candidate, reg_param in enumerate(reg_params)
        for fold in range(num_folds)
    ]
    assert (
        sum(row.fold_rows for row in rows[:num_folds]) == rows[0].samples == num_samples
    )
    assert all(
        is_near_expected_proportion(row.fold_rows, num_samples, 1 / num_folds)
        for row in rows
    )
    means = np.nanmean(
        np.array([row[metric] for row in rows], float).reshape(-1, num_folds), axis=1
    )
    assert [row[f"mean_{metric}"] for row in rows] == pytest.approx(
        means.repeat(num_folds)
    )
    assert {row.candidate for row in rows if row.chosen} == {means.argmax()}
    return means.max()


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect all rows as sorted tuples, with nulls first."""
    rows = [tuple(row) for row in df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def matrix(list_column: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_column).to_numpy().reshape(len(list_column), -1)


@cache
def run_sql(sql: str, folder: str) -> pa.Table:
    """Run ``sql`` in DuckDB against views of the Parquet tables in ``folder``."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(sql: str, folder: str) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in run_sql(sql, folder).columns)))


def assert_matches_sql(result_df: DataFrame, sql: str, folder: str) -> None:
    assert_same_table(result_df.toArrow(), run_sql(sql, folder))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and small float differences."""
    assert _columns(actual) == _columns(expected)
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(actual[name], expected[name], name)


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        return (
            f"array<{format_type(dtype.value_type)}>"
            if pa.types.is_list(dtype)
            else str(dtype)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _assert_same_values(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray, name: str
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls differ in {name}"
    if pa.types.is_list(actual.type):
        _assert_same_values(
            pc.list_value_length(actual), pc.list_value_length(expected), name
        )
        _assert_same_values(pc.list_flatten(actual), pc.list_flatten(expected), name)
    elif pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual, expected, rtol=1e-9, atol=1e-12, err_msg=name
        )
    else:
        np.testing.assert_array_equal(
            actual.to_numpy(), expected.to_numpy(), err_msg=name
        )
