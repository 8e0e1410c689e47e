"""Tests for the hospital stay jobs on small inputs. All patient records are synthetic."""

import random
from datetime import timedelta
from itertools import product

import pytest

from hingeworks.learning.skipgram import SkipGramConfig
from hingeworks.operators import joins
from hingeworks.plans import admissions, stay_files, stay_length, stay_records
from hingeworks.plans.stay_length import StayModel
from hingeworks.storage.tables import VersionedTable, load
from tests import made_up
from tests.made_up import START_TIME, make_stay_file_rows, stay_line
from tests.support import table, collect_sorted_tuples


@pytest.fixture(scope="module")
def delivered(spark):
    """Return 200 trainable records, including one duplicate, and three invalid lines."""
    stays = made_up.stays(199)
    edge_cases = [
        stays[0],
        {**stays[0], "stay_days": None},
        {**stays[0], "deafness": -1},
    ]
    lines = [*map(stay_line, stays + edge_cases), "cut;short"]
    return table(spark, "stay_file_lines", make_stay_file_rows("export.csv", lines))


def spy_on_model_method(method_name: str, monkeypatch) -> list[StayModel]:
    """Patch ``method_name`` and return a list that records each model it is called on."""
    models = []
    original_method = getattr(StayModel, method_name)

    def spy(model, *args):
        models.append(model)
        return original_method(model, *args)

    monkeypatch.setattr(StayModel, method_name, spy)
    return models


def test_end_to_end_job_trains_model_and_rejects_invalid_records(
    spark, delivered, output
):
    result = stay_length.classify_stay_length(delivered, output)
    cells = result.report(spark).collect()
    assert [cell[:2] for cell in cells] == list(product(range(4), repeat=2))
    assert sum(cell.stays for cell in cells) == cells[0].test_rows
    assert (cells[0].samples, cells[0].test_error) == (200, 0)

    assert load(spark, f"{output}/rejected_lines").first().line == "cut;short"
    reasons_df = load(spark, f"{output}/rejected_stays").select("line_no", "reason")
    assert collect_sorted_tuples(reasons_df) == [
        (202, "no stay_days"),
        (203, "deafness is negative"),
    ]


def test_job_fails_on_missing_required_column(spark, tmp_path, output):
    (tmp_path / "export.csv").write_text(made_up.STAY_HEADER.replace("albumin;", ""))
    with pytest.raises(ValueError, match="export.csv lacks the columns albumin"):
        stay_length.classify_stay_files(spark, f"{tmp_path}/export.csv", output)


def test_stored_encoder_matches_feature_table(spark, delivered, output):
    stay_length.build_feature_table(delivered, output)
    features_df = stay_length.build_feature_table(delivered, output)
    assert load(spark, f"{output}/features").count() == 200

    version = VersionedTable(spark, f"{output}/features").properties()[
        "encoder_version"
    ]
    encoder = stay_length.load_encoder(
        VersionedTable(spark, f"{output}/encoder"), version
    )
    assert (encoder.layout.flag_widths, features_df.first().size) == (
        (100, 1, 0, 1),
        624,
    )
    records_df = stay_records.filter_trainable(
        stay_files.parse_stay_records(delivered, output)
    )
    reencoded_df = encoder.with_embedded(records_df, ["line_no"]).withColumn(
        "ones", encoder.layout.ones()
    )
    columns = "line_no", "ones", "embedded"
    assert collect_sorted_tuples(
        reencoded_df.select(*columns)
    ) == collect_sorted_tuples(features_df.select(*columns))

    result = stay_length.classify_stored_features(spark, output)
    assert result.holdout.test_error == 0
    correct_df = result.predictions.filter(
        "split = 'test' AND predicted_class = true_class"
    )
    assert correct_df.count() == result.holdout.test_rows
    assert (
        result.model.predict(records_df, ["line_no"])
        .filter("predicted_class != label")
        .isEmpty()
    )


def test_feature_table_compresses_repeated_mean_embeddings(spark, output):
    rng = random.Random(0)
    columns = stay_records.STAY_ENCODING.lists
    code_lists = [
        ";".join(f"c{code}" for code in rng.sample(range(40), 3)) for _ in range(300)
    ]
    stays = [
        stay | {name: rng.choice(code_lists) for name in columns}
        for stay in made_up.stays(2000)
    ]
    lines_df = table(
        spark,
        "stay_file_lines",
        make_stay_file_rows("export.csv", [*map(stay_line, stays)]),
    )
    features_df = stay_length.build_feature_table(lines_df.coalesce(1), output)

    assert features_df.filter("size(array_remove(embedded, 0D)) = 500").count() == len(
        stays
    )
    assert load(spark, f"{output}/features").schema == features_df.schema
    distinct_means_bytes = len(columns) * len(code_lists) * 100 * 8
    assert (
        VersionedTable(spark, f"{output}/features").size_in_bytes(0)
        < 2.5 * distinct_means_bytes
    )


def test_published_model_predictions_match_in_memory_model(spark, output, monkeypatch):
    in_memory_models = spy_on_model_method("save", monkeypatch)
    shorter_stays_df = table(spark, "stays", made_up.stays(200)).filter(
        "stay_days < 70"
    )
    path = stay_length.publish_model(
        shorter_stays_df, output, embedding=SkipGramConfig(partitions=2)
    )
    metadata = (
        StayModel.load(spark, path).encoder.vectors.table.schema["embedding"].metadata
    )
    assert set(metadata["partitions"].values()) == {2}

    base_event = {
        "stay_id": 1,
        "constipation": 0,
        "deafness": 0,
        "visual_impairment": 1,
    }
    rows = [
        {**base_event, "event_id": 1, "primary_diagnoses": "d2;x0"},
        {**base_event, "event_id": 2, "primary_diagnoses": "never seen"},
        {**base_event, "event_id": 3, "constipation": None},
    ]
    events_df = table(spark, "admissions", rows * 2)
    scored_df = admissions.score_with_published_model(events_df, path, output)
    assert collect_sorted_tuples(scored_df) == collect_sorted_tuples(
        admissions.score_events(events_df, in_memory_models[0])
    )

    known, unknown, rejected = (
        load(spark, f"{output}/predictions").orderBy("event_id").collect()
    )
    assert (known.predicted_class, len(known.margins), unknown.accepted) == (2, 4, True)
    assert tuple(rejected) == (3, 1, False, None, None)
    rejected_df = load(spark, f"{output}/rejected_events").select("event_id", "flag")
    assert collect_sorted_tuples(rejected_df) == [(3, "constipation")]


def test_backtest_does_not_leak_future_stays_into_training(spark, monkeypatch):
    models = spy_on_model_method("predict", monkeypatch)
    stays = made_up.stays(200)
    for future_stay in stays[150:]:
        future_stay.update(deafness=7, secondary_procedures="new;new")
    stays[0]["discharged_at"] = None

    actual_df = stay_length.backtest(
        table(spark, "stays", stays), START_TIME + timedelta(days=150)
    )
    assert collect_sorted_tuples(actual_df) == [
        (n, n % 4, n % 4) for n in range(150, 200)
    ]
    assert models[0].encoder.layout.widths["deafness"] == 0
    assert models[0].encoder.vectors.table.filter("code = 'new'").count() == 0


def test_unseeded_split_is_persisted_and_differs_between_runs(spark, output):
    stays_df = table(spark, "stays", made_up.stays(200))
    train, test = (
        collect_sorted_tuples(split_df)
        for split_df in stay_records.split_stays(stays_df, output)
    )
    assert sorted(row[:-1] for row in train + test) == collect_sorted_tuples(stays_df)
    assert (
        collect_sorted_tuples(load(spark, f"{output}/sides").filter("split = 'test'"))
        == test
    )
    assert collect_sorted_tuples(stay_records.split_stays(stays_df, output)[1]) != test


@pytest.fixture(scope="module")
def deliveries():
    def make_export(file_name, day_offset, *stays):
        lines = [
            stay_line({"stay_id": stay_id, "stay_days": days})
            for stay_id, days in stays
        ]
        return make_stay_file_rows(
            file_name, lines, START_TIME + timedelta(days=day_offset)
        )

    return [
        make_export("z.csv", 0, (1, 10), (4, 40), (None, 0)),
        make_export("a.csv", 1, (1, 11), (2, 20), (4, 41), (4, 42)),
        make_export("b.csv", 1, (2, None)),
    ]


EXPECTED_MERGED_ROWS = [
    (1, None, 11, "updated"),
    (2, None, None, "updated"),
    (3, 9, 3, "kept"),
    (4, None, 42, "inserted"),
]


def merge(spark, files, output):
    existing_rows = [
        {"stay_id": n, "hospital_id": 9, "stay_days": n} for n in (1, 2, 3)
    ]
    stays_df = table(spark, "stays", existing_rows)
    lines_df = table(
        spark, "stay_file_lines", [line for file in files for line in file]
    )
    merged_df = stay_files.upsert_stays(stays_df, lines_df, output)
    return collect_sorted_tuples(
        merged_df.select("stay_id", "hospital_id", "stay_days", "origin")
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_upsert_replaces_entire_row_with_latest_record(
    spark, deliveries, output, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    assert merge(spark, deliveries, output) == EXPECTED_MERGED_ROWS
    assert load(spark, f"{output}/rejected_lines").first().reason == "no stay_id"


def test_upsert_is_order_independent_and_idempotent(spark, deliveries, output):
    for file in deliveries[2], deliveries[1], deliveries[0]:
        actual = merge(spark, [file], output)
    assert actual == EXPECTED_MERGED_ROWS == merge(spark, deliveries, output)


def test_failed_upsert_leaves_table_unchanged(spark, deliveries, output, monkeypatch):
    merge(spark, deliveries[:1], output)
    rows_before = collect_sorted_tuples(load(spark, f"{output}/stays"))
    failing_predicate = "assert_true(stay_id != 2, 'stopped') IS NULL"
    monkeypatch.setattr(
        stay_files, "_merge_versions", lambda df: df.filter(failing_predicate)
    )
    with pytest.raises(Exception, match="stopped"):
        merge(spark, deliveries, output)
    assert collect_sorted_tuples(load(spark, f"{output}/stays")) == rows_before


def test_upsert_rerun_writes_incrementally_and_picks_up_base_table_changes(
    spark, output
):
    def run_upsert(days: int, stay_ids: range, incoming_id: int):
        stays_df = table(
            spark, "stays", [{"stay_id": n, "stay_days": days} for n in stay_ids]
        )
        file_rows = make_stay_file_rows(
            f"{incoming_id}.csv", [stay_line({"stay_id": incoming_id, "stay_days": 99})]
        )
        merged_df = stay_files.upsert_stays(
            stays_df, table(spark, "stay_file_lines", file_rows), output
        )
        return collect_sorted_tuples(merged_df.groupBy("origin", "stay_days").count())

    run_upsert(1, range(50), incoming_id=3)
    assert run_upsert(1, range(50), 55) == [
        ("inserted", 99, 1),
        ("kept", 1, 49),
        ("updated", 99, 1),
    ]
    assert VersionedTable(spark, f"{output}/stays").read_all().count() == 52
    assert run_upsert(2, range(60), 55) == [("kept", 2, 58), ("updated", 99, 2)]
