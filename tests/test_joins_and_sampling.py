import pytest
from pyspark.sql.functions import desc, lit, spark_partition_id

from hingeworks.functions import sampling
from hingeworks.operators import joins
from tests.support import (
    create_df,
    is_near_expected_proportion,
    get_executed_plan,
    settings,
    collect_sorted_tuples,
)


@pytest.fixture
def skewed(spark, monkeypatch):
    """Return a skewed DataFrame (1/3 one hot key, 1/3 null keys) and its lookup table."""
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 200)
    df = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    return df, spark.range(0, 20_000, 7).selectExpr("id AS key", "-id AS value")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, how):
    df, lookup_df = skewed
    salted_df = joins.lookup_join(df, lookup_df, ["key"], ["id"], how)
    assert "_salt" in get_executed_plan(salted_df)
    assert collect_sorted_tuples(salted_df) == collect_sorted_tuples(
        df.join(lookup_df, "key", how)
    )


def test_salting_reduces_partition_skew(spark, skewed):
    shuffle_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    with settings(spark, shuffle_conf):
        joined_df = joins.lookup_join(*skewed, ["key"], ["id"])
        partition_counts = joined_df.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < 30_000 / 4


def test_broadcasts_lookup_only_when_measured_size_is_small(spark, skewed):
    df, lookup_df = skewed
    lookup_df, size_bytes = joins.stage_lookup(
        lookup_df.withColumn("name", lit("é")), "test"
    )
    assert size_bytes == lookup_df.count() * (3 * joins.BYTES_PER_CELL + 2)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        broadcast_df = joins.lookup_join(
            df, lookup_df, ["key"], ["id"], lookup_bytes=size_bytes
        )
        sort_merge_df = joins.lookup_join(
            df, lookup_df, ["key"], ["id"], lookup_bytes=2**40
        )
        assert "SortMergeJoin" not in get_executed_plan(broadcast_df)
        assert "SortMergeJoin" in get_executed_plan(sort_merge_df)


@pytest.mark.parametrize(
    "budget, kept", [(0, []), (2, [900]), (3, [40, 40, 900]), (9, [1, 40, 40, 900])]
)
def test_split_by_frequency_respects_budget(spark, budget, kept):
    df = create_df(spark, "uses bigint", [(1,), (40,), (40,), (900,)])
    frequent_df, rare_df = joins.split_by_frequency(df, "uses", lit(1), budget)
    assert [frequency for (frequency,) in collect_sorted_tuples(frequent_df)] == kept
    assert collect_sorted_tuples(frequent_df.union(rare_df)) == collect_sorted_tuples(
        df
    )


def test_folds_and_test_split_have_expected_proportions(spark):
    fold_col = sampling.assign_fold_or_test(["id"], seed=5, folds=5)
    counts = dict(collect_sorted_tuples(spark.range(50_000).groupBy(fold_col).count()))
    assert is_near_expected_proportion(counts.pop(sampling.TEST_PART), 50_000, 0.3)
    assert sorted(counts) == [0, 1, 2, 3, 4]
    assert all(
        is_near_expected_proportion(count, 50_000, 0.14) for count in counts.values()
    )


def test_split_depends_on_seed_not_partitioning(spark):
    def collect_splits(df, seed):
        return collect_sorted_tuples(
            df.withColumn("side", sampling.assign_split(["id"], seed))
        )

    df = spark.range(500, numPartitions=1)
    assert collect_splits(df, 1) == collect_splits(
        df.repartition(7).sortWithinPartitions(desc("id")), 1
    )
    assert collect_splits(df, 1) != collect_splits(df, 2)


def test_salted_join_preserves_colliding_and_dotted_column_names(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    column_names = ["_salt", "_SALTS", "_hot_key", "a.b"]
    extra_exprs = [f"id + {i} AS `{name}`" for i, name in enumerate(column_names)]
    df = spark.range(3000).selectExpr("id", "id % 2 AS key", *extra_exprs)
    lookup_df = create_df(spark, "key long, _salt_ string", [(0, "even")])
    joined_df = joins.lookup_join(df, lookup_df, ["key"], ["id"])
    expected_df = df.join(lookup_df, "key", "left")
    assert "xxhash64" in get_executed_plan(joined_df)
    assert joined_df.columns == expected_df.columns and collect_sorted_tuples(
        joined_df
    ) == collect_sorted_tuples(expected_df)
