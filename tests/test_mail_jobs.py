"""Test the mail jobs on small synthetic inputs, including malformed label lines."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length

from hingeworks.learning.svm import SvmSpec
from hingeworks.learning.tuning import SearchConfig
from hingeworks.operators.terms import TermHasher
from hingeworks.plans import mail_labels, spam, spam_experiments, spam_models
from hingeworks.plans.text_classifier import (
    LabelledTexts,
    TextModel,
    classify_texts,
    tune_and_refit,
)
from hingeworks.storage.tables import VersionedTable, load
from tests import made_up
from tests.support import (
    create_df,
    get_executed_plan,
    settings,
    table,
    collect_sorted_tuples,
)


def create_mail_files_df(spark, names):
    return table(
        spark, "mail_files", [{"file_name": name, "content": name} for name in names]
    )


def label_lines(spark, lines):
    return create_df(spark, "line_no bigint, line string", enumerate(lines))


@pytest.fixture(scope="module")
def mail(spark):
    files, lines = made_up.generate_mail(120)
    return table(spark, "mail_files", files), table(spark, "label_lines", lines)


def test_extracts_mail_ids_and_attaches_labels(spark):
    expected = {
        "TRAIN_1/TRAIN_007.eml": ("007", "missing", None),
        "TRAIN_7/x.eml": ("7", "labelled", 1),
        "TRAIN_7 (2).eml": ("7", "labelled", 1),
        "TRAIN_draft7.eml": ("", "labelled", -4),
        "train_7.eml": (None, "default", 0),
    }
    lines_df = label_lines(
        spark, ["7,0", "7,+1,checked", "7,spam", " 7,0", ",-4", "9,1"]
    )
    rows = mail_labels.attach_labels(
        create_mail_files_df(spark, expected), lines_df
    ).collect()
    assert {
        row.file_name: (row.mail_id, row.status, row.label) for row in rows
    } == expected


def test_strict_mode_error_identifies_unlabelled_file(spark):
    files_df = create_mail_files_df(spark, ["TRAIN_1", "TRAIN_2", "note"])
    lines = ["1,0", "2,1"]
    assert (
        mail_labels.attach_labels(
            files_df, label_lines(spark, lines), strict=True
        ).count()
        == 3
    )
    with pytest.raises(ValueError, match="1 mail files .* TRAIN_2 with id '2'"):
        mail_labels.attach_labels(files_df, label_lines(spark, lines[:1]), strict=True)


def test_read_label_file_keeps_last_valid_label_per_id(spark, tmp_path, output):
    lines = [
        "id,label",
        *(f"{n % 3},{n}" for n in range(300)),
        "0,oops",
        "",
        "1,2147483648",
    ]
    (tmp_path / "mail.label").write_text("\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 100}):
        labels_df = mail_labels.read_label_file(
            spark, str(tmp_path / "mail.label"), output
        )
    assert collect_sorted_tuples(labels_df) == [("0", 297), ("1", 298), ("2", 299)]
    rejected_df = load(spark, f"{output}/rejected_label_lines").select(
        "line_no", "line"
    )
    assert collect_sorted_tuples(rejected_df) == [
        (1, "id,label"),
        (302, "0,oops"),
        (303, ""),
        (304, "1,2147483648"),
    ]


def test_classify_mail_folder_end_to_end(spark, tmp_path, output, caplog):
    files, lines = made_up.generate_mail(120)
    made_up.write_mail(tmp_path, files, [*lines[1:], {"line": "1,7"}, {"line": "junk"}])

    with caplog.at_level("INFO", "hingeworks"):
        result = spam.classify_mail_folder(
            spark, f"{tmp_path}/mail", f"{tmp_path}/labels", output
        )
    report = result.holdout.summary(spark).first()
    assert (report.samples, report.test_error) == (118, 0)
    split_counts = dict(
        collect_sorted_tuples(result.predictions.groupBy("split").count())
    )
    assert split_counts == {"train": report.train_rows, "test": report.test_rows}
    assert "first rows of each side" in caplog.text and "test error: 0" in caplog.text

    assert collect_sorted_tuples(
        load(spark, f"{output}/rejected_files").select("file_name", "reason")
    ) == [
        ("box0/TRAIN_0.eml", "no label"),
        ("box1/TRAIN_1.eml", "label is not 0 or 1"),
    ]
    assert load(spark, f"{output}/rejected_label_lines").first().line == "junk"
    preview_by_split = load(spark, f"{output}/preview").groupBy("split")
    sizes_df = preview_by_split.agg(count("*"), F.max(length("content")))
    assert collect_sorted_tuples(sizes_df) == [("test", 20, 20), ("train", 20, 20)]

    with pytest.raises(FileNotFoundError, match="label file not found"):
        spam.classify_mail_folder(
            spark, f"{tmp_path}/mail", f"{tmp_path}/absent", output
        )


def test_classifier_supports_custom_column_names(spark):
    rows = [
        (n, "good fine" if n % 2 else "bad fine", n % 2 if n < 60 else 5)
        for n in range(70)
    ]
    reviews_df = create_df(spark, "id int, body string, liked int", rows)
    texts = LabelledTexts(reviews_df, "id", "body", "liked")
    result = classify_texts(texts, TermHasher(buckets=2**18))
    assert result.predictions.count() == 60
    unseen_df = create_df(spark, "id int, words string", [(1, "GOOD"), (2, "bad")])
    assert collect_sorted_tuples(
        result.model.score(unseen_df, "words").select("id", "prediction")
    ) == [(1, 1), (2, 0)]


def test_build_feature_table_is_idempotent(spark, mail, output):
    first_run_rows = collect_sorted_tuples(spam.build_feature_table(*mail, output))
    spam.build_feature_table(*mail, output)
    assert len(first_run_rows) == 120
    assert collect_sorted_tuples(load(spark, f"{output}/features")) == first_run_rows


def test_stored_features_and_raw_text_train_same_model(spark, mail, output):
    hasher = TermHasher(64, "legacy")
    search_config = SearchConfig((0.1,), folds=2, max_iterations=2)
    spam.build_feature_table(*mail, output, hasher)
    model, holdout = spam.classify_stored_features(spark, output, search_config)
    expected = classify_texts(spam.prepare_labelled_mail(*mail), hasher, search_config)
    assert (model.hasher, holdout.confusion) == (hasher, expected.holdout.confusion)
    assert model.linear.weights == pytest.approx(
        expected.model.linear.weights, abs=1e-5
    )


def test_published_model_scores_match_in_memory_model(spark, mail, output):
    hasher = TermHasher(64, "legacy")
    rows = [
        (1, "PRIZE offer"),
        (1, "PRIZE offer"),
        (2, "lunch"),
        (3, None),
        (4, ""),
        (5, " "),
    ]
    messages_df = create_df(spark, "message_id bigint, content string", rows)
    in_memory_model, tuning = tune_and_refit(spam.prepare_labelled_mail(*mail), hasher)

    model_path = spam.publish_model(*mail, output, hasher)
    predictions = collect_sorted_tuples(
        spam.score_with_published_model(messages_df, model_path, output)
    )
    assert predictions == collect_sorted_tuples(
        in_memory_model.score(messages_df.distinct(), "content")
    )
    assert predictions == collect_sorted_tuples(load(spark, f"{output}/predictions"))
    assert [prediction for *_, prediction in predictions[:2]] == [1, 0]
    loaded_model = TextModel.load(spark, model_path)
    assert (loaded_model.hasher, loaded_model.strength) == (hasher, tuning.strength)


def test_non_convergence_is_logged_and_recorded(spark, mail, output, caplog):
    spec = SvmSpec(0.1, max_iterations=2, tolerance=1e-6)
    texts = spam.prepare_labelled_mail(*mail)
    result = spam_experiments.fit_to_convergence(texts, output, spec=spec).first()
    objective_history = VersionedTable(spark, f"{output}/objectives")
    assert "not converged after 2 iterations" in caplog.text
    assert not objective_history.properties()["converged"]
    assert collect_sorted_tuples(objective_history.read())[::2] == [
        (0, 1.0),
        (2, result.objective),
    ]


def test_join_fallback_matches_inlined_model_scores(spark, monkeypatch):
    weights = [
        [((n + bucket) % 7 - 3) / 1024 for bucket in range(1000)] for n in range(3)
    ]
    model_rows = [
        {"model_id": n, "intercept": n - 1.0, "weights": weights[n]} for n in range(3)
    ]
    models_df = table(spark, "spam_models", model_rows)
    df = create_df(
        spark, "id int, text string", [(1, "a b a"), (1, "a b a"), (2, " "), (3, None)]
    )

    inlined_df = spam_models.score_with_every_model(df, ["id"], "text", models_df)
    monkeypatch.setattr(spam_models, "MAX_INLINED_WEIGHTS", 2000)
    joined_df = spam_models.score_with_every_model(df, ["id"], "text", models_df)
    assert "Join" in get_executed_plan(joined_df) and "Join" not in get_executed_plan(
        inlined_df
    )
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(inlined_df)
    assert collect_sorted_tuples(inlined_df.filter("id = 2")) == [
        (2, 0, -1.0, 0),
        (2, 1, 0.0, 0),
        (2, 2, 1.0, 1),
    ]


def test_unscored_search_is_flagged_or_raises_in_strict_mode(spark, output):
    inputs = create_mail_files_df(spark, [f"note{n}" for n in range(20)]), table(
        spark, "label_lines", []
    )
    spam.classify_mail(*inputs, output)
    assert {row.scored for row in load(spark, f"{output}/tuning").collect()} == {False}
    with pytest.raises(ValueError, match="holds only the labels"):
        spam.classify_mail(
            *inputs, output, search=SearchConfig((0.1,), 2, 1, strict=True)
        )
