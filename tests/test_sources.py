"""Tests for the source readers. All file contents, including malformed ones, are synthetic."""

import random
import re
from dataclasses import replace

import pytest
from pyarrow import fs

from hingeworks.sources import folders
from hingeworks.sources.delimited import (
    DelimitedFormat,
    infer_schema,
    infer_types,
    parse_files,
    parse_lines,
)
from hingeworks.sources.lines import read_lines
from tests.support import create_df, settings, collect_sorted_tuples

LAYOUT = DelimitedFormat("id int, level double, codes string")
HEADER = "id;level;codes"


def create_numbered_lines_df(spark, **files):
    rows = [
        (name, n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]
    return create_df(spark, "file_name string, line_no bigint, line string", rows)


@pytest.mark.parametrize("entries_per_task", [2, 20_000])
def test_read_folder_reads_all_files_recursively(
    spark, tmp_path, monkeypatch, entries_per_task
):
    monkeypatch.setattr(folders, "ENTRIES_PER_TASK", entries_per_task)
    contents = {
        "plain.eml": b"Subject\r\n\r\n  body \n",
        "re:hello.eml": b"a name that looks like a URI",
        "a/empty.eml": b"",
        "a/b/c/deep (2).eml": "größer 😀".encode(),
        "_drafts/.hidden": b"kept",
        "a/100% [x]+#?:.eml": b"odd name",
        "a/ñ.eml.gz": b"not compressed",
        "broken.eml": b"ok \xff\xfe end",
    }
    root = tmp_path / "my mail+é"
    for name, data in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(data)
    (root / "nothing inside").mkdir()

    files_df = folders.read_folder(spark, str(root))
    assert files_df.dtypes == [("file_name", "string"), ("content", "string")]
    assert dict(collect_sorted_tuples(files_df))["broken.eml"] == "ok �� end"
    expected = [
        (name, data.decode(errors="replace")) for name, data in contents.items()
    ]
    assert collect_sorted_tuples(files_df) == sorted(expected)


def test_non_local_filesystem_listing_matches_local(tmp_path):
    (tmp_path / "box" / "inner").mkdir(parents=True)
    (tmp_path / "box" / "a.eml").write_text("four")
    local = folders._DirectoryTree(fs.LocalFileSystem(), str(tmp_path))
    subtree = folders._DirectoryTree(
        fs.SubTreeFileSystem(str(tmp_path.parent), local.system), tmp_path.name
    )
    expected = [("box/a.eml", False, 4), ("box/inner", True, 0)]
    assert sorted(local.entries("box")) == sorted(subtree.entries("box")) == expected


def test_empty_folder_returns_no_rows(spark, tmp_path):
    assert folders.read_folder(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("read", [folders.read_folder, read_lines])
def test_missing_input_error_includes_description_and_path(spark, tmp_path, read):
    with pytest.raises(FileNotFoundError, match="label file not found: .*absent"):
        read(spark, str(tmp_path / "absent"), "label file")


@pytest.mark.parametrize("split_bytes", [97, 2**27])
def test_line_numbers_do_not_depend_on_splits(spark, tmp_path, split_bytes):
    files = {
        "a b+%20.txt": [f"line {n} é" * (n % 3) for n in range(200)],
        "long.txt": ["x" * 500, "", "last"],
    }
    for (name, lines), line_ending in zip(files.items(), ["\n", "\r\n"]):
        (tmp_path / name).write_bytes(line_ending.join(lines).encode())
    partition_conf = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.openCostInBytes": 0,
    }
    with settings(spark, partition_conf):
        lines_df = read_lines(spark, str(tmp_path))
    assert collect_sorted_tuples(lines_df) == collect_sorted_tuples(
        create_numbered_lines_df(spark, **files)
    )


def test_reads_hidden_files_but_skips_metadata_files(spark, tmp_path):
    content = f"\N{BYTE ORDER MARK}{HEADER}\r\n\n1;2;\uffff\rcut\n"
    for name in ("plain.csv", "_b é.csv", ".b.csv", "_SUCCESS", ".gone.crc"):
        (tmp_path / name).write_bytes(content.encode())
    names = [".b.csv", "_b é.csv", "plain.csv"]
    parsed = parse_files(spark, str(tmp_path), LAYOUT)
    assert collect_sorted_tuples(parsed.records) == [
        (name, 3, 1, 2.0, "\uffff") for name in names
    ]
    assert [row[:3] for row in collect_sorted_tuples(parsed.rejected)] == [
        (name, 4, "cut") for name in names
    ]
    assert read_lines(spark, str(tmp_path / ".b.csv")).count() == 4


def test_manifest_skips_directory_listing(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(folders, "_list_tree")
    for name in "abc":
        (tmp_path / name).write_text(name * 2)
    manifest_df = create_df(spark, "file_name string, size long", [("a", 2), ("c", 2)])
    files_df = folders.read_folder(spark, str(tmp_path), manifest=manifest_df)
    assert collect_sorted_tuples(files_df) == [("a", "aa"), ("c", "cc")]


def test_parses_nulls_quotes_and_numbers(spark):
    valid_cases = {
        '1;2.5;"A;B"': (1, 2.5, "A;B"),
        'NA;"NA";"NA"': (None, None, None),
        ";;": (None, None, None),
        '"";"";""': (None, None, ""),
        '"+7";-.5e1; a\\': (7, -5.0, " a\\"),
        '007;5.;"#\\"': (7, 5.0, "#\\"),
        "-2147483648;1; NA": (-2147483648, 1.0, " NA"),
    }
    parsed = parse_lines(
        create_numbered_lines_df(spark, f=[HEADER, *valid_cases, "", HEADER]), LAYOUT
    )
    assert [row[2:] for row in collect_sorted_tuples(parsed.records)] == list(
        valid_cases.values()
    )
    assert parsed.rejected.count() == 0


def test_invalid_lines_are_rejected_with_reason(spark):
    field_error = "wrong number of fields or stray quote"
    number_error = "malformed number"
    invalid_cases = {
        "1;2": field_error,
        "1;2;A;B": field_error,
        '1;2;"A;B': field_error,
        '1;2;A"B': field_error,
        '1;2;"A""B"': field_error,
        "1;2,5;A": number_error,
        "1;NaN;A": number_error,
        " 1;2;A": number_error,
        "1.0;2;A": number_error,
        "١;2;A": number_error,
        "2147483648;2;A": "number out of range",
        "NA;2;A": "no id",
    }
    parsed = parse_lines(
        create_numbered_lines_df(spark, f=[HEADER, *invalid_cases]),
        LAYOUT,
        required=["id"],
    )
    assert (
        dict(collect_sorted_tuples(parsed.rejected.select("line", "reason")))
        == invalid_cases
    )
    assert parsed.records.count() == 0


def test_parse_lines_matches_reference_parser_on_random_input(spark):
    def parse_line(line):
        fields, field, in_quotes = [], "", False
        for character in line + ";":
            in_quotes ^= character == '"'
            if character == ";" and not in_quotes:
                fields, field = [*fields, field], ""
            else:
                field += character
        if (
            field
            or len(fields) != 3
            or not all(re.fullmatch('"[^"]*"|[^"]*', f) for f in fields)
        ):
            return None
        return tuple(None if f in ("", "NA", '"NA"') else f.strip('"') for f in fields)

    rng = random.Random(0)
    tokens = ['"', '";"', '""', "NA", *";;;x \t\\#'\0\uffff\N{BYTE ORDER MARK}😀"]
    lines = ["".join(rng.choices(tokens, k=rng.randint(1, 8))) for _ in range(20_000)]
    parsed = parse_lines(
        create_numbered_lines_df(spark, f=["a;b;c", *lines]),
        DelimitedFormat("a string, b string, c string"),
    )
    expected = [
        ("f", n, *parse_line(line))
        for n, line in enumerate(lines, 2)
        if parse_line(line)
    ]
    assert len(expected) > 1000
    assert collect_sorted_tuples(parsed.records) == expected


def test_columns_are_resolved_by_header_name(spark):
    file_format = replace(LAYOUT, optional=("id",), header_names={"level": "Nivel"})
    parsed = parse_lines(
        create_numbered_lines_df(spark, f=['codes;extra;"Nivel"', "A;anything;1.5"]),
        file_format,
    )
    assert collect_sorted_tuples(parsed.records) == [("f", 2, None, 1.5, "A")]


def test_header_missing_required_column_raises(spark):
    with pytest.raises(ValueError, match="header of short lacks the columns level"):
        parse_lines(
            create_numbered_lines_df(spark, fine=[HEADER], short=["id;codes"]), LAYOUT
        )


def test_files_with_reordered_and_extra_columns_are_read_together(spark):
    lines_df = create_numbered_lines_df(
        spark, a=[HEADER, "1;2;A"], b=["codes;ward;level;id", "B;7;4;3", "1;2;A"]
    )
    parsed = parse_lines(lines_df, LAYOUT)
    assert collect_sorted_tuples(parsed.records) == [
        ("a", 2, 1, 2.0, "A"),
        ("b", 2, 3, 4.0, "B"),
    ]
    assert parsed.rejected.count() == 1
    inferred_df = parse_lines(lines_df, infer_schema(lines_df, LAYOUT)).records.select(
        "id", "ward"
    )
    assert (inferred_df.dtypes[1], collect_sorted_tuples(inferred_df)) == (
        ("ward", "int"),
        [(1, None), (3, 7)],
    )


def test_types_are_inferred_per_file(spark):
    lines_df = create_numbered_lines_df(
        spark,
        plain=[HEADER, "1;1;A", '"2";1e3;NA', HEADER, "cut;short"],
        wide=[HEADER, "2147483648;1,5;99999999999999999999", "1;2;"],
        blank=[HEADER],
    )
    assert collect_sorted_tuples(infer_types(lines_df, LAYOUT)) == [
        ("blank", "codes", "string", 0),
        ("blank", "id", "string", 0),
        ("blank", "level", "string", 0),
        ("plain", "codes", "string", 1),
        ("plain", "id", "int", 2),
        ("plain", "level", "double", 2),
        ("wide", "codes", "double", 1),
        ("wide", "id", "bigint", 2),
        ("wide", "level", "string", 2),
    ]


def test_schema_inference_matches_spark_csv_reader(spark, tmp_path):
    header = f"{HEADER};ward name;unused"
    (tmp_path / "a.csv").write_text(f'{header}\n1;2;"A;B";east;NA\n')
    (tmp_path / "b.csv").write_text(f"{header}\n3000000000;2.5;NA;7;NA\n")
    lines_df = read_lines(spark, str(tmp_path))
    actual_df = parse_lines(lines_df, infer_schema(lines_df, LAYOUT)).records.drop(
        "file_name", "line_no"
    )
    expected_df = spark.read.csv(
        str(tmp_path), sep=";", header=True, inferSchema=True, nullValue="NA"
    )
    assert (actual_df.dtypes, collect_sorted_tuples(actual_df)) == (
        expected_df.dtypes,
        collect_sorted_tuples(expected_df),
    )
