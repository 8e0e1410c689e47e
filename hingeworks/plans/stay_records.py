"""Feature encoding, validation and train/test splitting for hospital stay records."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from hingeworks.functions import sampling
from hingeworks.functions.categories import bin_lookup_sql
from hingeworks.operators.encoding import (
    EncodingConfig,
    NumericFeature,
    OneHotLayout,
    Recode,
)
from hingeworks.storage.tables import store

# Lower bounds, in days, of length-of-stay classes 1, 2 and 3.
STAY_CLASS_EDGES = (12, 42, 70)
STAY_CLASSES = (0, 1, 2, 3)

# Feature vector blocks in order, with clinical bin edges and missing-value sentinels.
# The edge at -999 puts the sentinel in a separate bin.
STAY_ENCODING = EncodingConfig(
    flags=("dementia", "constipation", "deafness", "visual_impairment"),
    measures=(
        NumericFeature("barthel", (-999, 20, 61, 91, 99)),
        NumericFeature("pfeiffer", (-999, 2, 4, 8)),
        NumericFeature("hemoglobin", (-999, 12)),
        NumericFeature("creatinine", (-999, 1.11)),
        NumericFeature("albumin", (-999, 3.5, 5.0), Recode(above=3.5, by=1.0)),
        NumericFeature("barthel_change", (-999, -20, 20)),
        NumericFeature("pfeiffer_change", (-999, -2, 2)),
    ),
    lists=(
        "primary_diagnoses",
        "secondary_diagnoses",
        "primary_procedures",
        "secondary_procedures",
        "external_causes",
    ),
    missing_flag=100,
    missing_measure=-1000,
)


def build_compact_layout(encoding: EncodingConfig = STAY_ENCODING) -> OneHotLayout:
    """Build a data-independent one-hot layout with two slots per flag and no recoding.

    The standard layout uses 100 slots for any flag with missing values, and its recoding puts
    normal and low albumin in the same bin.
    """
    measures = tuple(replace(measure, recode=None) for measure in encoding.measures)
    compact_encoding = replace(encoding, measures=measures, missing_flag=2)
    return OneHotLayout(compact_encoding, (2,) * len(encoding.flags))


def stay_class() -> Column:
    """Return the length-of-stay class (0 to 3), or null if ``stay_days`` is null."""
    return expr(bin_lookup_sql("stay_days", STAY_CLASS_EDGES, STAY_CLASSES))


def filter_encodable(
    stays: DataFrame,
    output: str | None = None,
    encoding: EncodingConfig = STAY_ENCODING,
) -> DataFrame:
    """Return stays with no negative flags, quarantining the rest under ``output`` if it is set."""
    return _quarantine_invalid_stays(
        stays, _negative_flag_reason(encoding), output, encoding
    )


def filter_trainable(
    stays: DataFrame,
    output: str | None = None,
    encoding: EncodingConfig = STAY_ENCODING,
) -> DataFrame:
    """Return stays with ``stay_days`` and no negative flags, adding their class as ``label``.

    If ``output`` is set, rejected stays are quarantined there.
    """
    missing_target_reason = when(isnull("stay_days"), "no stay_days")
    reason = coalesce(missing_target_reason, _negative_flag_reason(encoding))
    return _quarantine_invalid_stays(stays, reason, output, encoding).withColumn(
        "label", stay_class()
    )


def find_quality_issues(
    stays: DataFrame, encoding: EncodingConfig = STAY_ENCODING
) -> DataFrame:
    """Return one row per value that excludes a stay from training or would encode as missing."""
    checks = [("stay_days", "no_target", isnull("stay_days"))]
    for flag in encoding.flags:
        checks.append((flag, "negative_flag", col(flag) < 0))
        checks.append((flag, "looks_missing", col(flag) == encoding.missing_flag))
    for measure in encoding.measures:
        checks.append(
            (measure.name, "looks_missing", col(measure.name) < min(measure.edges))
        )

    issues = [
        when(
            failed,
            struct(lit(name).alias("column_name"), lit(problem).alias("problem")),
        )
        for name, problem, failed in checks
    ]
    return (
        stays.filter(coalesce(*issues).isNotNull())
        .select("stay_id", inline(array_compact(array(*issues))))
        .withColumn("blocking", col("problem") != "looks_missing")
    )


def split_stays(
    stays: DataFrame, output: str, seed: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Write a 70/30 train/test split of the stays and return both sets.

    The sets are the ``split=train`` and ``split=test`` partitions of a single version of ``sides``,
    so an interrupted run can't mix different splits. A new ``seed`` is generated if none is given.
    """
    seed = sampling.generate_seed() if seed is None else seed
    split_df = stays.withColumn("split", sampling.assign_split(["stay_id"], seed))
    stored_df = store(split_df, f"{output}/sides", partition_by=["split"], seed=seed)
    return stored_df.filter("split = 'train'"), stored_df.filter("split = 'test'")


def assign_splits_and_folds(
    stays: DataFrame, output: str, num_folds: int = 5, seed: int = sampling.DEFAULT_SEED
) -> DataFrame:
    """Write each labelled stay's ``portion`` (test set or fold) and return counts by class."""
    fold_or_test = sampling.assign_fold_or_test(["stay_id"], seed, num_folds)
    split_names = ["test", *(f"fold_{fold}" for fold in range(num_folds))]
    split_name = lit(split_names)[fold_or_test - sampling.TEST_PART]
    assignments = stays.filter("stay_days IS NOT NULL").select(
        "stay_id", stay_class().alias("stay_class"), split_name.alias("portion")
    )
    stored_df = store(assignments, f"{output}/portions", seed=seed)

    all_classes = stays.sparkSession.tvf.explode(lit(list(STAY_CLASSES))).toDF(
        "stay_class"
    )
    counts = [count_if(col("portion") == name).alias(name) for name in split_names]
    return (
        stored_df.unionByName(all_classes, allowMissingColumns=True)
        .groupBy("stay_class")
        .agg(*counts, count("portion").alias("class_total"))
        .unpivot(["stay_class", "class_total"], split_names, "portion", "stays")
        .select("stay_class", "portion", "stays", "class_total")
    )


def _negative_flag_reason(encoding: EncodingConfig) -> Column:
    return concat(encoding.negative_flag(), lit(" is negative"))


def _quarantine_invalid_stays(
    stays: DataFrame, reason: Column, output: str | None, encoding: EncodingConfig
):
    """Return stays with a null ``reason``, quarantining the rest under ``output`` if it is set.

    The quarantine write prunes numeric features and code lists to avoid scanning them.
    """
    if output:
        pruned_cols = *encoding.lists, *(measure.name for measure in encoding.measures)
        rejected_df = (
            stays.drop(*pruned_cols)
            .withColumn("reason", reason)
            .filter("reason IS NOT NULL")
        )
        store(rejected_df, f"{output}/rejected_stays")
    return stays.filter(reason.isNull())
