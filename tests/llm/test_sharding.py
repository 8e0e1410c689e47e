from collections import Counter

import pytest

from hingeworks.llm.sharding import (
    ShardTable,
    assign_shards,
    find_rows_to_move,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, uses_python_udf, create_texts_df
from tests.support import create_df, get_executed_plan, collect_sorted_tuples


def test_slots_are_assigned_round_robin_by_shard_preference():
    table = ShardTable([7, 2, 40], slots=31)
    preferences = {shard: list(table.preferences(shard)) for shard in (2, 7, 40)}
    assert all(sorted(slots) == list(range(31)) for slots in preferences.values())
    owners = {}
    for turn in range(31):
        shard = (2, 7, 40)[turn % 3]
        owners[[slot for slot in preferences[shard] if slot not in owners][0]] = shard
    assert table.owners == [owners[slot] for slot in range(31)]


def test_slots_are_balanced_and_shard_removal_reassigns_few():
    before = ShardTable(range(50))
    after = ShardTable(set(range(50)) - {13})
    sizes = Counter(before.owners).values()
    assert max(sizes) - min(sizes) <= 1
    extra_moves = sum(
        old not in (13, new) for old, new in zip(before.owners, after.owners)
    )
    assert extra_moves < 0.01 * before.slots


@pytest.mark.parametrize(
    "shards, slots", [([], 7), ([1], 9), ([1], 1), (range(9), 7), ([1], 2**31 - 1)]
)
def test_rejects_invalid_shard_and_slot_counts(shards, slots):
    with pytest.raises(ValueError):
        ShardTable(shards, slots)


def test_assign_shards_uses_broadcast_join(spark):
    table = ShardTable(range(5), slots=503)
    df = spark.range(5000).selectExpr("id AS doc_id", "'old' AS shard", "3 AS _slot")
    sharded_df = assign_shards(df, table)
    assert "BroadcastHashJoin" in get_executed_plan(
        sharded_df
    ) and "hashpartitioning" not in get_executed_plan(sharded_df)
    assert not uses_python_udf(sharded_df)
    rows = sharded_df.selectExpr("*", "xxhash64(0, string(doc_id)) AS hash").collect()
    assert all(
        row.shard == table.owners[row.hash % 503] and row["_slot"] == 3 for row in rows
    )
    assert all(
        850 < size < 1150 for size in Counter(row.shard for row in rows).values()
    )


def test_adding_shard_moves_proportional_share_of_rows(spark):
    df = spark.range(10_000).toDF("doc_id")
    moved = find_rows_to_move(
        df, ShardTable(range(9), 5003), ShardTable(range(10), 5003)
    ).collect()
    assert 850 < sum(row.new_shard == 9 for row in moved) <= len(moved) < 1250


def test_write_shards_preserves_edge_case_rows(spark, output):
    edge_case_df = create_df(
        spark,
        "doc_id long, text string",
        [(None, "a"), (None, "b"), *[(3, "one")] * 50],
    )
    docs_df = create_texts_df(spark, EDGE_CASE_TEXTS).union(edge_case_df)
    stored_df = write_shards(docs_df, ShardTable(range(4), 101), output)
    assert collect_sorted_tuples(
        stored_df.select("doc_id", "text")
    ) == collect_sorted_tuples(docs_df)
    assert (
        stored_df.select("doc_id", "shard").distinct().count()
        == len(EDGE_CASE_TEXTS) + 1
    )
    assert stored_df.filter("shard IS NULL").isEmpty()


def test_empty_input_produces_no_shards(spark, output):
    assert (
        write_shards(create_texts_df(spark, []), ShardTable([0], 2), output).collect()
        == []
    )
