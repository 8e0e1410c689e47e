"""Check approximate and randomized queries against exact results and error bounds."""

import numpy as np
import pytest

from hingeworks.queries import (
    mail_labels,
    mail_terms,
    sql_parts,
    stay_preparation,
    tuning_log,
)
from hingeworks.storage.tables import load
from tests.support import (
    data_folder,
    is_near_expected_proportion,
    run_sql,
    fetch_sql_rows,
    collect_sorted_tuples,
)


@pytest.fixture(params=["sample", "odd"])
def folder(request, odd_folder):
    return data_folder("sf0.1") if request.param == "sample" else odd_folder


def test_approx_vocabulary_size(spark, folder):
    exact_sql = f"""
        SELECT if(grouping(mailbox), 'all', 'mailbox'), coalesce(mailbox, ''), count(*),
               sum(len(tokens))::BIGINT, len(list_distinct(flatten(list(tokens))))
        FROM (SELECT mailbox, {sql_parts.tokens("content")} AS tokens FROM mail_files)
        GROUP BY ROLLUP (mailbox) ORDER BY 1, 2
    """
    rows = fetch_sql_rows(exact_sql, folder)
    expected = [(*row[:4], pytest.approx(row[4], rel=0.05, abs=3)) for row in rows]
    assert (
        collect_sorted_tuples(mail_terms.approx_vocabulary_size(spark, folder))
        == expected
    )


def test_approx_roc_auc(spark, folder):
    rows = sorted(
        fetch_sql_rows(
            sql_parts.roc_auc_by_group("tuning_scores", "run_id, candidate"), folder
        )
    )
    expected = [(*row[:4], pytest.approx(row[4], abs=0.005)) for row in rows]
    assert collect_sorted_tuples(tuning_log.approx_roc_auc(spark, folder)) == expected


def test_approx_bin_edges(spark, folder):
    rows = stay_preparation.approx_bin_edges(spark, folder).collect()
    assert len({(row.column_name, row.quartile) for row in rows}) == 24
    for name, quartile, count, edge in rows:
        values = run_sql(f"SELECT {name}::DOUBLE FROM stays", folder)[0].to_numpy()
        values = values[values >= -999]
        assert count == len(values) and edge in values
        assert (values < edge).sum() <= (quartile / 4 + 0.001) * count + 1
        assert (values <= edge).sum() >= (quartile / 4 - 0.001) * count - 1


def test_split_mail_seeded(spark, folder):
    splits_pdf = mail_labels.split_mail_seeded(spark, folder).toPandas()
    files_pdf = run_sql("SELECT file_name, mailbox FROM mail_files", folder).to_pandas()
    assert sorted(splits_pdf.file_name) == sorted(files_pdf.file_name)
    for _, group in [
        (None, splits_pdf),
        *splits_pdf.merge(files_pdf).groupby("mailbox"),
    ]:
        assert is_near_expected_proportion(
            (group.split == "train").sum(), len(group), 0.7
        )


def test_preview_mail_split(spark, folder):
    split_by_file = dict(mail_labels.split_mail_seeded(spark, folder).collect())
    valid_files_sql = f"""
        WITH {sql_parts.LABELLED_FILES}
        SELECT file_name, content[:20], label FROM labelled_files
        WHERE label IN (0, 1) ORDER BY file_name
    """
    rows = [
        (split_by_file[name], name[:20], *rest)
        for name, *rest in fetch_sql_rows(valid_files_sql, folder)
    ]
    expected = [
        row
        for split in ("train", "test")
        for row in [r for r in rows if r[0] == split][:20]
    ]
    assert (
        list(map(tuple, mail_labels.preview_mail_split(spark, folder).collect()))
        == expected
    )


def test_split_stays_unseeded(spark, folder):
    splits_pdf = (
        stay_preparation.split_stays_unseeded(spark, folder)
        .orderBy("stay_id")
        .toPandas()
    )
    stays_pdf = run_sql("FROM stays ORDER BY stay_id", folder).to_pandas()
    assert splits_pdf[["stay_id", "stay_days"]].equals(
        stays_pdf[["stay_id", "stay_days"]]
    )
    for _, group in [
        (None, splits_pdf),
        *splits_pdf.groupby(stays_pdf.hospital_id.fillna(-1)),
    ]:
        assert is_near_expected_proportion(
            (group.split == "test").sum(), len(group), 0.3
        )


def test_split_and_fold_counts(spark, folder, output):
    rows = collect_sorted_tuples(
        stay_preparation.split_and_fold_counts(spark, folder, output)
    )
    classes = run_sql(f"SELECT {sql_parts.STAY_CLASS} FROM stays", folder).drop_null()
    class_counts = np.bincount(classes[0], minlength=4)
    assert len(rows) == 24
    for stay_class, split, count, total in rows:
        assert total == class_counts[stay_class]
        assert is_near_expected_proportion(
            count, total, 0.3 if split == "test" else 0.14
        )
    saved_counts_df = (
        load(spark, f"{output}/portions").groupBy("stay_class", "portion").count()
    )
    assert collect_sorted_tuples(saved_counts_df) == [row[:3] for row in rows if row[2]]
