import random

import pytest

from hingeworks.llm.top_k import quantize, top_k
from tests.support import create_df, collect_sorted_tuples

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def inner_product(left, right):
    return max(1 - 2**63, min(sum(a * b for a, b in zip(left, right)), 2**63 - 1))


def brute_force(queries, candidates, k, exclude_self=True):
    results = []
    for query_id, query in queries:
        scored = [
            (-inner_product(query, vector), key)
            for key, vector in candidates
            if not (exclude_self and key == query_id)
        ]
        ranked = enumerate(sorted(scored)[:k], 1)
        results += [(query_id, rank, key, -score) for rank, (score, key) in ranked]
    return sorted(results)


def test_batched_queries_match_brute_force(spark):
    rng = random.Random(0)
    rows = [(n, [rng.randint(-600, 600) for _ in range(8)]) for n in range(900)]
    queries_df = create_df(spark, VECTOR_SCHEMA, rows[::100])
    candidates_df = create_df(spark, VECTOR_SCHEMA, rows)
    result_df = top_k(queries_df, candidates_df, 7, block_queries=5)
    assert collect_sorted_tuples(result_df) == brute_force(rows[::100], rows, 7)


def test_ties_among_many_candidates_are_broken_by_id(spark):
    rng = random.Random(1)
    keys = [-(2**63), 2**63 - 1, *rng.sample(range(-(2**61), 2**61), 598)]
    rows = [
        (key, [9, 9] if n % 3 == 0 else [n % 7, n % 11]) for n, key in enumerate(keys)
    ]
    queries = [rows[0], rows[1], (5, [0, 0]), (6, [-1, 0])]
    result_df = top_k(
        create_df(spark, VECTOR_SCHEMA, queries),
        create_df(spark, VECTOR_SCHEMA, rows),
        4,
    )
    assert collect_sorted_tuples(result_df) == brute_force(queries, rows, 4)


def test_scores_beyond_double_precision_stay_exact(spark):
    rows = [(n, [2**30, n % 5]) for n in range(6)]
    df = create_df(spark, VECTOR_SCHEMA, rows)
    assert collect_sorted_tuples(top_k(df, df, 3, skip_own=False)) == brute_force(
        rows, rows, 3, False
    )


def test_large_magnitude_vectors_are_scored_without_overflow(spark):
    large_vectors = [
        [2**40, 1],
        [2**40, -(2**40)],
        [2**40 + 1, 2**40],
        [-(2**63), 2**63 - 1],
    ]
    rows = list(enumerate(large_vectors + [[n - 9, n % 4] for n in range(20)]))
    df = create_df(spark, VECTOR_SCHEMA, rows)
    assert collect_sorted_tuples(top_k(df, df, 2)) == brute_force(rows, rows, 2)


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(1, [1, 2]), (2, [3]), (3, []), (4, [1, 1, 5])]
    invalid_rows = [(1, [1, 2]), (2, [4]), (None, [9, 9]), (5, None), (6, [1, None])]
    df = create_df(spark, VECTOR_SCHEMA, valid_rows + invalid_rows).selectExpr(
        "*", "0 AS score", "0 AS id"
    )
    assert collect_sorted_tuples(top_k(df, df)) == brute_force(
        valid_rows, valid_rows, 10
    )


def test_empty_input_returns_no_rows_and_zero_k_is_rejected(spark):
    df = create_df(spark, VECTOR_SCHEMA, [(1, [1])])
    empty_df = create_df(spark, VECTOR_SCHEMA, [])
    assert (
        top_k(df, empty_df).count()
        == top_k(empty_df, df).count()
        == top_k(df, df).count()
        == 0
    )
    with pytest.raises(ValueError, match="at least 1"):
        top_k(df, df, 0)


def test_quantize_rounds_down_and_nulls_non_finite_or_out_of_range_values(spark):
    values = [0.5, -0.0001, float("nan"), float("-inf"), 1e30, None]
    (row,) = (
        create_df(spark, "x array<float>", [(values,)]).select(quantize("x")).collect()
    )
    assert row[0] == [512, -1, None, None, None, None]
