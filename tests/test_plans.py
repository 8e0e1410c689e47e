"""Check the physical plan properties that queries need to scale to large tables."""

import re

import pytest

from hingeworks.queries import (
    forecasts,
    mail_labels,
    mail_terms,
    spam_scoring,
    stay_codes,
    stay_encoding,
    stay_preparation,
    tuning_log,
)
from tests.support import data_folder, get_executed_plan


def plan(spark, query) -> str:
    return get_executed_plan(query(spark, data_folder("sf0.001")))


@pytest.mark.parametrize(
    "query",
    [
        mail_labels.attach_labels,
        mail_labels.split_mail_seeded,
        mail_terms.tokenize_mail,
        mail_terms.hashed_term_counts,
        mail_terms.hashed_term_counts_legacy,
        stay_preparation.validate_stays,
        stay_preparation.bin_stays,
        stay_codes.embed_code_lists,
        stay_encoding.onehot_flags,
        stay_encoding.assemble_stay_features,
    ],
)
def test_row_wise_queries_do_not_shuffle(spark, query):
    assert not re.search(r"\bExchange ", plan(spark, query))


@pytest.mark.parametrize(
    "query",
    [
        mail_terms.tokenize_mail,
        mail_terms.hashed_term_counts,
        mail_terms.hashed_term_counts_legacy,
        mail_terms.approx_vocabulary_size,
        spam_scoring.score_mail,
        spam_scoring.explain_spam_buckets,
    ],
)
def test_texts_are_tokenized_once(spark, query):
    assert plan(spark, query).count("split(") == 1


@pytest.mark.parametrize("query", [tuning_log.roc_area_by_fold, tuning_log.roc_curve])
def test_margins_are_sorted_only_within_range_buckets(spark, query):
    sort_nodes = re.findall(r"Sort \[.*margin.*\]", plan(spark, query))
    assert sort_nodes and all("slice" in node for node in sort_nodes)


@pytest.mark.parametrize(
    "query, unread",
    [
        (mail_labels.attach_labels, "content"),
        (mail_labels.audit_labels, "content"),
        (stay_preparation.class_by_feature, "primary_diagnoses"),
        (forecasts.confusion_matrix, "hospital_id"),
    ],
)
def test_unused_columns_are_pruned(spark, query, unread):
    assert unread not in plan(spark, query)


@pytest.mark.parametrize(
    "query",
    [
        stay_preparation.validate_stays,
        stay_encoding.encode_stays_compact,
        stay_encoding.assemble_stay_features,
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(spark, capsys, query):
    query(spark, data_folder("sf0.001")).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert method_sizes and max(map(int, method_sizes)) < 8000
