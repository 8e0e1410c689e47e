import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit, xxhash64

from hingeworks.llm.mixing import MixtureConfig, assign_cyclic_weights
from hingeworks.operators import joins
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, uses_python_udf, words_of
from tests.support import create_df, settings, collect_sorted_tuples

DOCUMENT_SCHEMA = "doc_id long, source string, text string"
WEIGHTS = {"hot": 1, "mid": 2, "tiny": 3, "blank": 5, None: 2}


def generate_rows():
    rng = random.Random(0)
    sources = (
        ["hot"] * 300 + ["mid"] * 90 + ["tiny"] * 3 + ["unwanted"] * 5 + [None] * 120
    )
    rows = [
        (i, source, generate_text(rng, rng.randint(0, 40)))
        for i, source in enumerate(sources)
    ]
    edge_case_rows = [(1000 + i, "mid", text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    return [*rows, *edge_case_rows, (2000, "blank", None), (None, "hot", "no id")]


ROWS = generate_rows()


def redistribute_targets(source_sizes: Counter) -> dict:
    targets, remaining_budget, active_weights = (
        defaultdict(int),
        source_sizes.total(),
        dict(WEIGHTS),
    )
    while True:
        quotas = {
            s: Fraction(remaining_budget * w, sum(active_weights.values()))
            for s, w in active_weights.items()
        }
        capped_sources = [
            source
            for source, quota in quotas.items()
            if quota > 3 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | quotas
        for source in capped_sources:
            targets[source] = 3 * source_sizes[source]
            remaining_budget -= targets[source]
            del active_weights[source]


@pytest.fixture(scope="module")
def docs(spark):
    return create_df(spark, DOCUMENT_SCHEMA, ROWS).selectExpr(
        "*", "-1 AS size", "-2 AS _cut", "-3 AS group"
    )


@pytest.fixture(scope="module")
def weights(spark):
    return create_df(
        spark, "source string, weight double", [*WEIGHTS.items(), ("unwanted", None)]
    )


@pytest.fixture(scope="module")
def plan(docs, weights):
    return MixtureConfig().plan(docs, weights)


def test_plan_matches_sequential_sampling_of_each_source_in_hash_order(docs, plan):
    hash_by_id = dict(
        docs.select("doc_id", xxhash64(lit(0), "doc_id", "text")).collect()
    )
    source_sizes = Counter()
    for _, source, text in ROWS:
        source_sizes[source] += len(words_of(text))
    targets = redistribute_targets(source_sizes)
    remaining_budget = {
        source: int(targets[source] + Fraction(1, 2)) for source in source_sizes
    }
    sampled_counts = Counter()
    for doc_id, source, text in sorted(ROWS, key=lambda row: hash_by_id[row[0]]) * 3:
        num_words = min(remaining_budget[source], len(words_of(text)))
        remaining_budget[source] -= num_words
        sampled_counts[doc_id] += num_words

    rows = plan.collect()
    assert (
        len(rows) == len(ROWS)
        and not any(remaining_budget.values())
        and not uses_python_udf(plan)
    )
    for row in rows:
        assert (row.source_size, row.taken) == (
            source_sizes[row.source],
            sampled_counts[row.doc_id],
        )
        assert row.target == pytest.approx(float(targets[row.source]))


def test_mixture_word_counts_match_plan(docs, weights, plan):
    mixed_df = MixtureConfig().mix(docs, weights)
    assert sorted(mixed_df.columns) == sorted(
        [*docs.columns, "epoch"]
    ) and not uses_python_udf(mixed_df)
    text_by_id = {doc_id: text for doc_id, _, text in ROWS}
    word_counts = Counter()
    for row in mixed_df.collect():
        assert text_by_id[row.doc_id].startswith(row.text) and (
            row.size,
            row["_cut"],
        ) == (-1, -2)
        word_counts[row.doc_id] += len(words_of(row.text))
    assert dict(word_counts) == {
        row.doc_id: row.taken for row in plan.collect() if row.taken
    }


def test_plan_is_independent_of_partitioning_and_join_strategy(
    spark, docs, weights, plan, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert collect_sorted_tuples(
            MixtureConfig().plan(docs.repartition(5), weights)
        ) == collect_sorted_tuples(plan)


def test_duplicate_rows_are_truncated_equally(spark):
    docs_df = create_df(
        spark, DOCUMENT_SCHEMA, [(1, "a", "one two three four five")] * 2
    )
    mixed_df = MixtureConfig(share=1.5).mix(
        docs_df, assign_cyclic_weights(docs_df, [1])
    )
    text_counts = Counter(row.text for row in mixed_df.collect())
    assert text_counts == {"one two three four five": 2, "one two": 2}


def test_oversized_budget_uses_all_data_for_max_epochs(spark):
    docs_df = create_df(
        spark, DOCUMENT_SCHEMA, [(1, "a", "one two"), (2, "b", "three")]
    )
    plan_df = MixtureConfig(share=9, max_epochs=2).plan(
        docs_df, assign_cyclic_weights(docs_df, [1, 5])
    )
    assert collect_sorted_tuples(plan_df.select("doc_id", "taken")) == [(1, 4), (2, 2)]


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "src10", "src2", "\uffee", "\U0001f600", None]
    docs_df = create_df(
        spark, DOCUMENT_SCHEMA, [(0, source, "") for source in sources * 2]
    )
    assert dict(assign_cyclic_weights(docs_df, [1, 2, 3]).collect()) == dict(
        zip(sources, [1, 2, 3] * 3)
    )


def test_empty_input_produces_empty_mixture(spark, weights):
    empty_df = create_df(spark, DOCUMENT_SCHEMA, [])
    assert (
        MixtureConfig().plan(empty_df, assign_cyclic_weights(empty_df, [1])).collect()
        == []
    )
    assert MixtureConfig().mix(empty_df, weights).collect() == []
