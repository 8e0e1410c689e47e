"""End-to-end tests for the CLI. All mail and patient records are synthetic."""

import pyarrow.parquet as pq
import pytest

from hingeworks.cli import main
from hingeworks.storage.tables import VersionedTable, load
from tests import made_up


def test_help_lists_commands(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "classify-stays" in capsys.readouterr().out


def make_stream_source(source_dir: str, name: str, tmp_path) -> str:
    (tmp_path / name).mkdir()
    pq.write_table(
        pq.read_table(f"{source_dir}/{name}.parquet"), tmp_path / name / "1.parquet"
    )
    return str(tmp_path / name)


def test_mail_commands(spark, odd_folder, tmp_path, output, capsys):
    made_up.write_mail(tmp_path, *made_up.generate_mail(60))
    args = [f"{tmp_path}/mail", f"{tmp_path}/labels", output, "--buckets", "64"]

    main(["classify-mail", *args])
    assert "test_error" in capsys.readouterr().out
    main(["publish-spam-model", *args])
    model = capsys.readouterr().out.strip()
    arrivals_dir = make_stream_source(odd_folder, "mail_arrivals", tmp_path)
    for command in "score-mail", "stream-verdicts", "stream-spam-rate":
        main([command, arrivals_dir, model, output])
    assert load(spark, f"{output}/predictions").count() == 80
    assert spark.read.parquet(f"{output}/verdicts").count() == 80
    assert VersionedTable(spark, f"{output}/rates").read_all().count() > 0


def test_classify_stays_supports_column_mapping_and_missing_ids(
    spark, tmp_path, output, capsys
):
    header = made_up.STAY_HEADER.replace("stay_days", "Days")
    lines = [header, *map(made_up.stay_line, made_up.stays(80))]
    (tmp_path / "patients.csv").write_text(
        "\n".join(line.split(";", 2)[2] for line in lines)
    )
    main(
        [
            "classify-stays",
            f"{tmp_path}/patients.csv",
            output,
            "--column",
            "stay_days=Days",
        ]
    )
    assert capsys.readouterr().out.count(" 80|") == 16


def test_stay_commands(spark, odd_folder, tmp_path, output, capsys):
    stays_dir, admissions_dir = (
        make_stream_source(odd_folder, name, tmp_path)
        for name in ("stays", "admissions")
    )
    main(["publish-stay-model", stays_dir, output])
    model = capsys.readouterr().out.strip()
    main(["score-admissions", admissions_dir, model, output])
    assert load(spark, f"{output}/predictions").count() == 80
    main(["merge-stays", stays_dir, f"{odd_folder}/stay_file_lines.parquet", output])
    assert "inserted" in capsys.readouterr().out

    main(["stream-admissions", admissions_dir, model, f"{output}/live"])
    main(
        [
            "stream-forecast-error",
            stays_dir,
            f"{odd_folder}/stay_forecasts.parquet",
            f"{output}/live",
        ]
    )
    for name in "predictions", "monthly_error":
        assert load(spark, f"{output}/live/{name}").count() > 0


@pytest.mark.parametrize(
    "command, stored",
    [("stream-labels", "training_set"), ("stream-retraining", "model")],
)
def test_label_streams(spark, odd_folder, tmp_path, output, command, stored):
    source_dirs = [
        make_stream_source(odd_folder, name, tmp_path)
        for name in ("mail_files", "label_lines")
    ]
    main([command, *source_dirs, output])
    assert load(spark, f"{output}/{stored}").count() > 0
