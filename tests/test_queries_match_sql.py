"""Compare every query expressible in SQL against its reference SQL."""

import re

import pytest

from hingeworks.queries import (
    forecasts,
    mail_labels,
    mail_terms,
    spam_scoring,
    stay_codes,
    stay_encoding,
    stay_files,
    stay_models,
    stay_preparation,
    tuning_log,
)
from tests.support import assert_matches_sql, get_executed_plan

REFERENCE_SQL_BY_QUERY = {
    mail_labels.attach_labels: mail_labels.FILE_LABELS_SQL,
    mail_labels.audit_labels: mail_labels.LABEL_PROBLEMS_SQL,
    mail_terms.tokenize_mail: mail_terms.MAIL_TOKENS_SQL,
    mail_terms.hashed_term_counts: mail_terms.TERM_COUNTS_SQL,
    mail_terms.hashed_term_counts_legacy: mail_terms.LEGACY_TERM_COUNTS_SQL,
    mail_terms.hashed_tfidf: mail_terms.TFIDF_SQL,
    mail_terms.mail_feature_table: mail_terms.MAIL_FEATURES_SQL,
    spam_scoring.score_mail: spam_scoring.MESSAGE_SCORES_SQL,
    spam_scoring.evaluate_spam_models: spam_scoring.MODEL_QUALITY_SQL,
    spam_scoring.explain_spam_buckets: spam_scoring.BUCKET_WORDS_SQL,
    tuning_log.roc_area_by_fold: tuning_log.FOLD_ROC_AUC_SQL,
    tuning_log.roc_curve: tuning_log.ROC_CURVE_SQL,
    tuning_log.select_best_candidate: tuning_log.BEST_CANDIDATES_SQL,
    stay_files.infer_stay_file_types: stay_files.INFERRED_TYPES_SQL,
    stay_files.merge_stay_files: stay_files.MERGED_STAYS_SQL,
    stay_preparation.validate_stays: stay_preparation.STAY_PROBLEMS_SQL,
    stay_preparation.fill_and_recode_stays: stay_preparation.FILLED_STAYS_SQL,
    stay_preparation.bin_stays: stay_preparation.STAY_BINS_SQL,
    stay_preparation.class_by_feature: stay_preparation.CLASS_SHARES_SQL,
    stay_preparation.stay_feature_drift: stay_preparation.FEATURE_DRIFT_SQL,
    stay_codes.tokenize_code_lists: stay_codes.CODE_ARRAYS_SQL,
    stay_codes.embed_code_lists: stay_codes.LIST_MEANS_SQL,
    stay_codes.code_coverage: stay_codes.CODE_COVERAGE_SQL,
    stay_codes.similar_codes: stay_codes.NEAREST_CODES_SQL,
    stay_encoding.onehot_measure_bins: stay_encoding.MEASURE_ONE_HOTS_SQL,
    stay_encoding.onehot_flags: stay_encoding.FLAG_SLOTS_SQL,
    stay_encoding.encode_stays_compact: stay_encoding.COMPACT_ACTIVE_INDICES_SQL,
    stay_encoding.encode_admissions: stay_encoding.ADMISSION_ACTIVE_INDICES_SQL,
    stay_encoding.assemble_stay_features: stay_encoding.STAY_FEATURES_SQL,
    stay_models.score_admissions: stay_models.ADMISSION_SCORES_SQL,
    stay_models.explain_stay_predictions: stay_models.BLOCK_CONTRIBUTIONS_SQL,
    forecasts.forecast_accuracy: forecasts.FORECAST_ACCURACY_SQL,
    forecasts.confusion_matrix: forecasts.CONFUSION_MATRIX_SQL,
    forecasts.class_precision_recall: forecasts.CLASS_SCORES_SQL,
}


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(spark, folder, query):
    result_df = query(spark, folder)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_executed_plan(result_df)
    )
    assert_matches_sql(result_df, REFERENCE_SQL_BY_QUERY[query], folder)
