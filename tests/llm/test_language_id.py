import random

import numpy as np
import pytest

from hingeworks.llm import language_id
from hingeworks.llm.language_id import (
    CrfTrainingConfig,
    identify_languages,
    filter_by_language_score,
    train_language_crf,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted_by_id,
    generate_text,
    create_texts_df,
)
from tests.support import create_df, get_executed_plan

RNG = random.Random(0)
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(RNG, 90, language), language)
        for language in ["aa"] * 300 + ["bb", "cc"] * 60
    ]
    edge_case_rows = [
        (None, "aa"),
        ("", "bb"),
        ("12 34", "cc"),
        ("no label", None),
        *[rows[0]] * 200,
    ]
    return create_df(spark, LABELLED_SCHEMA, rows + edge_case_rows)


@pytest.fixture(scope="module")
def field(labelled):
    return train_language_crf(labelled)


def test_identifies_language_of_held_out_texts_of_any_length(spark, field):
    cases = [
        (language, num_words)
        for language in SYLLABLES
        for num_words in (3, 5, 40, 20_000)
    ]
    texts = [
        generate_text(RNG, num_words, language).upper() for language, num_words in cases
    ]
    rows = collect_sorted_by_id(
        identify_languages(create_texts_df(spark, texts), field)
    )
    assert [row.lang_pred for row in rows] == [language for language, _ in cases]
    assert all(0.9 < row.score <= 1 for row in rows)


def test_segments_code_switched_text_at_language_boundaries(spark, field):
    text = f"{generate_text(RNG, 20)} 42 {generate_text(RNG, 70, 'bb')} {generate_text(RNG, 10, 'cc')}"
    (row,) = identify_languages(create_texts_df(spark, [text]), field).collect()
    assert [tuple(span) for span in row.spans] == [
        (0, 19, "aa"),
        (21, 90, "bb"),
        (91, 100, "cc"),
    ]
    assert (row.lang_pred, row.score) == ("bb", pytest.approx(0.7, abs=0.02))


def test_learned_transitions_assign_surrounding_language_to_unknown_word(spark, field):
    assert (field.transitions.argmax(axis=1) == np.arange(3)).all()
    texts = [
        f"{generate_text(RNG, 5, language)} qqq {generate_text(RNG, 5, language)}"
        for language in SYLLABLES
    ]
    rows = collect_sorted_by_id(
        identify_languages(create_texts_df(spark, texts), field)
    )
    assert [[span.language for span in row.spans] for row in rows] == [
        ["aa"],
        ["bb"],
        ["cc"],
    ]


def test_handles_edge_case_texts_and_column_name_collisions(spark, field):
    predictions_df = identify_languages(
        create_texts_df(spark, EDGE_CASE_TEXTS).selectExpr("*", "'x' AS score"), field
    )
    rows = collect_sorted_by_id(predictions_df)
    assert [i for i, row in enumerate(rows) if row.lang_pred == "und"] == [0, 1, 2, 5]
    assert all(
        (row.score, row.spans) == (0, []) for row in rows if row.lang_pred == "und"
    )
    assert all(
        0 <= row.score <= 1 for row in rows
    ) and "Exchange" not in get_executed_plan(predictions_df)
    assert identify_languages(create_texts_df(spark, []), field).collect() == []


def test_filter_drops_only_texts_without_dominant_language(spark, field):
    multilingual_text = " ".join(
        generate_text(RNG, 30, language) for language in SYLLABLES
    )
    docs_df = create_texts_df(
        spark, [None, "1 2", multilingual_text, generate_text(RNG, 9)]
    )
    docs_df = docs_df.selectExpr("*", "7 AS _score")
    assert (
        filter_by_language_score(docs_df, field).collect()
        == docs_df.filter("doc_id = 3").collect()
    )


def test_training_sample_is_bounded_balanced_and_independent_of_partitioning(labelled):
    config = CrfTrainingConfig(max_documents=90, max_characters=100)
    sample, multi_partition_sample = (
        language_id._sample_training_texts(
            labelled.repartition(n), "text", "lang", config
        )
        for n in (1, 5)
    )
    assert sample == multi_partition_sample and sample.num_rows <= 90
    assert max(map(len, sample["text"].to_pylist())) <= 100
    assert all(
        sample["language"].to_pylist().count(language) >= 10 for language in SYLLABLES
    )


def test_model_trained_without_labels_predicts_undetermined(spark):
    crf = train_language_crf(create_df(spark, LABELLED_SCHEMA, [("no label", None)]))
    (row,) = identify_languages(create_texts_df(spark, ["some words"]), crf).collect()
    assert (row.lang_pred, row.score, row.spans) == ("und", 0, [])


def test_duplicates_and_null_texts_do_not_reduce_sample_size(spark):
    rows = [
        (generate_text(RNG, 30, language), language)
        for language in SYLLABLES
        for _ in range(5)
    ]
    original_df = create_df(spark, LABELLED_SCHEMA, [*rows, (None, "aa")])
    duplicated_df = original_df.selectExpr("*", "explode(sequence(1, 5000)) AS copy")
    sample, duplicated_sample = (
        language_id._sample_training_texts(df, "text", "lang", CrfTrainingConfig())
        for df in (original_df, duplicated_df)
    )
    assert (
        sample.num_rows == duplicated_sample.num_rows == len(rows)
        and sample == duplicated_sample
    )
