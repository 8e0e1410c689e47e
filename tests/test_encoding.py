import json
import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import Bucketizer, OneHotEncoder, VectorAssembler
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hingeworks.learning.model import LinearModel
from hingeworks.learning.records import samples_from_records
from hingeworks.operators import embeddings
from hingeworks.operators.embeddings import CodeVectors
from hingeworks.operators.encoding import (
    EncodingConfig,
    NumericFeature,
    OneHotLayout,
    Recode,
    RecordEncoder,
    RecordScorer,
)
from hingeworks.plans.stay_records import (
    STAY_ENCODING,
    build_compact_layout,
    stay_class,
    filter_trainable,
)
from hingeworks.sources.tables import read_table
from tests.support import data_folder, create_df, matrix, table, collect_sorted_tuples


def evaluate_column(spark, column_name, values, expr):
    stays_df = table(
        spark,
        "stays",
        [{"stay_id": n, column_name: value} for n, value in enumerate(values)],
    )
    return [row[1] for row in collect_sorted_tuples(stays_df.select("stay_id", expr))]


def test_length_of_stay_class_boundaries(spark):
    days = [-3, 11, 12, 41, 42, 69, 70, 900, None]
    assert evaluate_column(spark, "stay_days", days, stay_class()) == [
        0,
        0,
        1,
        1,
        2,
        2,
        3,
        3,
        None,
    ]


@pytest.mark.parametrize(
    "measure", build_compact_layout().encoding.measures, ids=lambda m: m.name
)
def test_boundary_value_maps_to_upper_bin(spark, measure):
    cases = [(None, 0), (math.nan, 0), (-math.inf, 0), (math.inf, len(measure.edges))]
    for lower_bin, edge in enumerate(measure.edges):
        cases += [(math.nextafter(edge, -math.inf), lower_bin), (edge, lower_bin + 1)]
    df = create_df(spark, f"{measure.name} double, expected int", cases)
    bin_col = build_compact_layout().encoding.categories()[measure.name]
    assert df.filter(~bin_col.eqNullSafe(col("expected"))).collect() == []


def test_albumin_above_threshold_is_recoded_to_low_bin(spark):
    bin_col = STAY_ENCODING.categories()["albumin"]
    values = [None, math.nan, 3.4, 3.5, 3.6, 5.2]
    assert evaluate_column(spark, "albumin", values, bin_col) == [0, 0, 1, 2, 1, 1]


@pytest.mark.parametrize(
    "values, width, slots",
    [
        ([0, 1, None, 100], 100, [0, 1, None, None]),
        ([0, 1], 1, [0, None]),
        ([0], 0, [None]),
    ],
)
def test_flag_one_hot_width_equals_max_value(spark, values, width, slots):
    stays_df = table(spark, "stays", [{"dementia": value} for value in values])
    layout = OneHotLayout.fit(stays_df, STAY_ENCODING)
    assert layout.widths["dementia"] == width
    assert (
        evaluate_column(spark, "dementia", values, layout.flag_slots()["dementia"])
        == slots
    )
    dense_vectors = evaluate_column(
        spark, "dementia", values, layout.arrays()["dementia"]
    )
    assert dense_vectors == [[float(i == slot) for i in range(width)] for slot in slots]


def test_out_of_range_flag_is_reported_and_has_no_active_index(spark):
    layout = OneHotLayout(replace(STAY_ENCODING, measures=()), (100, 2, 100, 100))
    values = [-(2**31), -1, 1, 2, 3, None, 2**31 - 1]
    invalid_flags = evaluate_column(
        spark, "constipation", values, layout.unforeseen_flag()
    )
    assert invalid_flags == ["constipation"] * 2 + [None] * 2 + ["constipation"] * 3
    active_indices = evaluate_column(spark, "constipation", values, layout.ones())
    assert active_indices == [[], [], [101], [], [], [], []]


def test_supports_custom_bin_edges_sentinels_and_recodes(spark):
    feature = NumericFeature("blood `sugar`", (5, 10), Recode(above=20, by=0))
    encoding = EncodingConfig(
        ("is.ill",), (feature,), (), missing_flag=0, missing_measure=7
    )
    layout = OneHotLayout(encoding, (1,))
    values = [(None, None), (1, 15), (1, 21)]
    df = create_df(spark, "a int, b int", values).toDF("is.ill", feature.name)
    assert collect_sorted_tuples(df.select(layout.ones())) == [([],), ([0, 2],), ([1],)]
    assert collect_sorted_tuples(df.select(*layout.encoding.filled().values())) == [
        (0, 7),
        (1, 15),
        (1, 21),
    ]
    assert OneHotLayout.from_dict(json.loads(json.dumps(layout.to_dict()))) == layout


@pytest.fixture(scope="module")
def stays(spark):
    return filter_trainable(read_table(spark, data_folder("sf0.001"), "stays"))


def test_active_indices_match_spark_ml_pipeline(stays):
    flag_cols = list(STAY_ENCODING.flags)
    numeric_cols = [m.name for m in STAY_ENCODING.measures]
    filled_df = stays.fillna(-1000, numeric_cols).fillna(100, flag_cols)
    filled_df = filled_df.withColumn(
        "albumin", F.expr("if(albumin > 3.5, 1.0, albumin)")
    )
    bin_cols = [f"{name}_bin" for name in numeric_cols]
    one_hot_cols = [f"{name}_block" for name in flag_cols + numeric_cols]
    splits = [[-math.inf, *m.edges, math.inf] for m in STAY_ENCODING.measures]
    stages = [
        Bucketizer(inputCols=numeric_cols, outputCols=bin_cols, splitsArray=splits),
        OneHotEncoder(inputCols=flag_cols + bin_cols, outputCols=one_hot_cols),
        VectorAssembler(inputCols=one_hot_cols, outputCol="vector"),
    ]
    expected_df = (
        Pipeline(stages=stages)
        .fit(filled_df)
        .transform(filled_df)
        .select("stay_id", "vector")
    )

    layout = OneHotLayout.fit(stays, STAY_ENCODING)
    actual = dict(collect_sorted_tuples(stays.select("stay_id", layout.ones())))
    for stay_id, vector in expected_df.collect():
        assert (layout.size, actual[stay_id]) == (
            vector.size,
            list(np.flatnonzero(vector.toArray())),
        )


@pytest.mark.parametrize("copy_bytes", [10**9, 20_000])
def test_training_and_scoring_match_dense_features(
    spark, stays, monkeypatch, copy_bytes
):
    vectors_df = read_table(spark, data_folder("sf0.001"), "code_vectors")
    layout = OneHotLayout.fit(stays, STAY_ENCODING)
    features_df = RecordEncoder(layout, CodeVectors(vectors_df)).with_features(
        stays, ["stay_id"]
    )
    features = matrix(features_df.orderBy("stay_id").toArrow()["features"])
    rng = np.random.default_rng(0)
    model = LinearModel.of(
        rng.normal(size=(3, features.shape[1])), rng.normal(size=3), [1, 4, 9]
    )
    margins = features @ model.weights.T + model.intercepts

    monkeypatch.setattr(embeddings, "MAX_COPY_BYTES", copy_bytes)
    encoder = RecordEncoder(layout, CodeVectors(vectors_df))
    scored = (
        RecordScorer(encoder, model)
        .predict(stays, ["stay_id"])
        .orderBy("stay_id")
        .toArrow()
    )
    assert matrix(scored["margins"]) == pytest.approx(margins)
    assert scored["predicted_class"].to_pylist() == list(model.decide(margins))

    with samples_from_records(stays, ["stay_id"], encoder) as samples:
        assert samples.moments([0]).deviation == pytest.approx(
            features.std(axis=0, ddof=1)
        )
        training_margins = (
            samples.predictions({0: (model, [0])}).toArrow()["margin"].to_numpy()
        )
    assert np.sort(training_margins) == pytest.approx(
        np.sort(margins.max(axis=1)), abs=1e-4
    )

    with pytest.raises(ValueError, match="the model has 5 slots"):
        RecordScorer(encoder, LinearModel.of(np.zeros((1, 5)), [0], [0]))
