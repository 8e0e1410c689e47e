from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col

from hingeworks.storage import filesystem, scratch
from hingeworks.storage.tables import KeyedTable, VersionedTable, load, store
from tests.support import create_df, collect_sorted_tuples


def fake_session(master: str, checkpoint_dir: str | None):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_root_uses_configured_checkpoint_dir():
    assert (
        scratch.get_scratch_root(fake_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(fake_session(master, None))


def test_local_session_reuses_temporary_scratch_root():
    session = fake_session("local[2]", None)
    assert scratch.get_scratch_root(session) == scratch.get_scratch_root(session)


def test_rerun_replaces_rows_and_retains_previous_version(spark, output):
    store(spark.range(3), output)
    assert collect_sorted_tuples(store(spark.range(2), output, note="again")) == [
        (0,),
        (1,),
    ]
    table = VersionedTable(spark, output)
    assert table.versions == [0, 1]
    assert table.properties() == {"note": "again"}
    assert table.read([0]).count() == 3
    assert table.read_all().count() == 5


def test_failed_write_preserves_previous_version(spark, output):
    store(spark.range(3), output)
    failing_df = spark.range(100, numPartitions=4).filter(
        assert_true(col("id") < 99).isNull()
    )
    with pytest.raises(Exception, match="is not true"):
        store(failing_df, output)
    assert load(spark, output).count() == 3
    assert store(spark.range(5), output).count() == 5


def test_write_to_existing_version_is_ignored(spark, output):
    VersionedTable(spark, output).write(spark.range(3), 7)
    VersionedTable(spark, output).write(spark.range(9), 7)
    assert VersionedTable(spark, output).read_all().count() == 3


def test_empty_table_preserves_schema(spark, output):
    stored_df = store(create_df(spark, "name string, sizes array<int>", []), output)
    assert (stored_df.dtypes, stored_df.count()) == (
        [("name", "string"), ("sizes", "array<int>")],
        0,
    )


def test_load_without_committed_version_raises(spark, output):
    with pytest.raises(FileNotFoundError, match="no finished write"):
        load(spark, output)


def test_atomic_create_does_not_overwrite_existing_file(spark, output):
    filesystem.create_file_atomically(spark, f"{output}/note", b"first")
    with pytest.raises(FileExistsError):
        filesystem.create_file_atomically(spark, f"{output}/note", b"second")
    assert filesystem.read(spark, f"{output}/note") == b"first"


def test_upsert_keeps_highest_rank_per_key_across_compactions_and_replays(
    spark, output
):
    def open_table():
        return KeyedTable(spark, output, ["key"], ["rank"], max_versions=2)

    batches = [
        [("a", 5, "a5"), (None, None, "first")],
        [("a", 3, "late"), ("b", None, "unranked")],
        [("b", 1, "b1"), (None, 1, None)],
        [("c", 1, "c1")],
    ]
    for version, rows in enumerate(batches):
        changes_df = create_df(spark, "key string, rank int, value string", rows)
        assert open_table().upsert(changes_df, version)
        assert not open_table().upsert(changes_df, version)

    expected = [(None, 1, None), ("a", 5, "a5"), ("b", 1, "b1"), ("c", 1, "c1")]
    assert (
        collect_sorted_tuples(open_table().read())
        == collect_sorted_tuples(load(spark, output))
        == expected
    )
    assert collect_sorted_tuples(open_table().read_unmerged()) == expected


def test_small_upserts_do_not_rewrite_large_table(spark, output):
    table = KeyedTable(spark, output, ["id"], ["rank"], sort_by="id", max_versions=3)
    table.upsert(spark.range(100_000).selectExpr("id", "0 AS rank"), 0)
    for version in range(1, 8):
        table.upsert(
            spark.range(version, version + 1).selectExpr("id", "1 AS rank"), version
        )

    versioned_table = VersionedTable(spark, output)
    assert versioned_table.read(versioned_table.versions[1:]).count() < 30
    assert (
        len({file.rpartition("/")[0] for file in table.read_unmerged().inputFiles()})
        <= 3
    )
    assert collect_sorted_tuples(table.read().groupBy("rank").count()) == [
        (0, 99_993),
        (1, 7),
    ]
