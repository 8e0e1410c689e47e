"""Experiments for interpreting and comparing length-of-stay models with pretrained code vectors."""

from collections.abc import Iterable
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hingeworks.functions.sampling import (
    DEFAULT_SEED,
    TEST_PART,
    fold,
    assign_fold_or_test,
)
from hingeworks.learning.records import samples_from_records
from hingeworks.learning.svm import fit_svm
from hingeworks.learning.tuning import (
    SearchConfig,
    TuningResult,
    compare_on_test_side,
    cross_validate,
)
from hingeworks.operators import metrics
from hingeworks.operators.encoding import OneHotLayout
from hingeworks.operators.rows import create_report_df
from hingeworks.plans.stay_length import (
    STAY_SEARCH,
    DEFAULT_REG_PARAM,
    StayModel,
    fit_encoder_with_vectors,
)
from hingeworks.plans.stay_records import build_compact_layout, filter_trainable

_KEY_COLUMNS = ["stay_id"]


def fit_one_vs_rest_weights(
    stays: DataFrame, code_vectors: DataFrame, strength: float = 0.0
) -> DataFrame:
    """Fit one SVM per class on all trainable stays; return weights and correct prediction counts."""
    trainable_df = filter_trainable(stays)
    encoder = fit_encoder_with_vectors(trainable_df, code_vectors)
    with samples_from_records(trainable_df, _KEY_COLUMNS, encoder) as samples:
        model = fit_svm(samples, STAY_SEARCH.spec(strength)).model
        predictions_df = samples.predictions({0: (model, [0])})
        class_stats = metrics.accuracy(
            metrics.to_class_pairs(predictions_df), ["true_class"]
        ).collect()
    rows = [
        (stats.true_class, stats.pairs, encoder.size, intercept, weights, stats.correct)
        for stats, intercept, weights in zip(
            sorted(class_stats), model.intercepts, model.weights
        )
    ]
    schema = """
        stay_class int, class_samples bigint, size int,
        intercept double, weights array<double>, correct bigint
    """
    return create_report_df(stays.sparkSession, rows, schema)


def tune_reg_param(
    stays: DataFrame,
    code_vectors: DataFrame,
    output: str,
    search: SearchConfig = STAY_SEARCH,
    seed: int = DEFAULT_SEED,
) -> tuple[StayModel, TuningResult]:
    """Cross-validate on all trainable stays and refit the best candidate on the full dataset.

    Completed trials are checkpointed in ``output``; a restart with the same path skips them.
    """
    trainable_df = filter_trainable(stays)
    encoder = fit_encoder_with_vectors(trainable_df, code_vectors)
    with samples_from_records(
        trainable_df, _KEY_COLUMNS, encoder, fold(_KEY_COLUMNS, seed, search.folds)
    ) as samples:
        tuning = cross_validate(samples, search, ledger=f"{output}/trials")
    return StayModel(encoder, tuning.model), tuning


def compare_features(
    stays: DataFrame,
    code_vectors: DataFrame,
    strength: float = DEFAULT_REG_PARAM,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare test error across the full, codes-only, one-hot-only and compact feature sets.

    Samples are built once with the union of all features, then masked for each variant.
    """
    trainable_df = filter_trainable(stays)
    encoder = fit_encoder_with_vectors(trainable_df, code_vectors)
    merged_layout, compact_blocks = _merge_layouts(
        encoder.layout, build_compact_layout()
    )
    feature_blocks = np.repeat(
        list(merged_layout.widths), list(merged_layout.widths.values())
    )

    def build_feature_mask(blocks: Iterable[str], codes: bool) -> np.ndarray:
        code_mask = np.full(encoder.size - encoder.layout.size, codes)
        return np.append(np.isin(feature_blocks, list(blocks)), code_mask)

    variants = {
        "full": build_feature_mask(encoder.layout.widths, codes=True),
        "codes": build_feature_mask([], codes=True),
        "onehot": build_feature_mask(encoder.layout.widths, codes=False),
        "compact": build_feature_mask(compact_blocks, codes=True),
    }
    spec = STAY_SEARCH.spec(strength)
    specs = [replace(spec, feature_factors=mask) for mask in variants.values()]

    aliased_df = trainable_df.withColumns(
        {block: col(name) for block, name in compact_blocks.items()}
    )
    merged_encoder = replace(encoder, layout=merged_layout)
    with samples_from_records(
        aliased_df,
        _KEY_COLUMNS,
        merged_encoder,
        assign_fold_or_test(_KEY_COLUMNS, seed),
    ) as samples:
        trials = compare_on_test_side(samples, specs)
        counts = samples.count(), samples.count([TEST_PART])
    rows = [
        (name, int(mask.sum()), *counts, trial.scores["test_error"])
        for (name, mask), trial in zip(variants.items(), trials)
    ]
    schema = (
        "variant string, size int, samples bigint, test_rows bigint, test_error double"
    )
    return create_report_df(stays.sparkSession, rows, schema)


def _merge_layouts(
    base: OneHotLayout, other: OneHotLayout
) -> tuple[OneHotLayout, dict[str, str]]:
    """Return the merged layout and a mapping from each block of ``other`` to its source column.

    All flags of ``other``, and its measures not in ``base``, are added with an ``other_`` prefix.
    Both layouts must encode missing flags as all zeros.
    """
    encoding = base.encoding
    source_cols = {f"other_{name}": name for name in other.encoding.flags}
    flags = (*encoding.flags, *source_cols)
    measures = list(encoding.measures)
    for measure in other.encoding.measures:
        if measure in encoding.measures:
            source_cols[measure.name] = measure.name
        else:
            measures.append(replace(measure, name=f"other_{measure.name}"))
            source_cols[measures[-1].name] = measure.name
    merged_encoding = replace(encoding, flags=flags, measures=tuple(measures))
    return (
        OneHotLayout(merged_encoding, base.flag_widths + other.flag_widths),
        source_cols,
    )
