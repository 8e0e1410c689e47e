import itertools
import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hingeworks.llm import segments
from hingeworks.llm.chains import PackedSequences
from hingeworks.llm.components import connected_components
from hingeworks.llm.ordering import with_running_aggregates
from hingeworks.llm.texts import split_words, text_or_empty, with_computed_columns
from tests.llm.corpus import EDGE_CASE_TEXTS, words_of
from tests.support import create_df, get_executed_plan, settings, collect_sorted_tuples

NO_COALESCE_CONFIG = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_splits_words_on_ascii_whitespace_only():
    lengths, word_ids, vocabulary = split_words(
        pa.array([text or "" for text in EDGE_CASE_TEXTS])
    )
    assert lengths.tolist() == [len(words_of(text)) for text in EDGE_CASE_TEXTS]
    assert vocabulary.take(word_ids).to_pylist() == sum(
        map(words_of, EDGE_CASE_TEXTS), []
    )


def test_slices_respect_size_limit_except_for_oversized_items():
    slices = segments.slice_by_size(np.array([3, 3, 20, 0, 5, 1, 1]), 6)
    assert [(s.start, s.stop) for s in slices] == [(0, 2), (2, 3), (3, 6), (6, 7)]


def test_computed_columns_overwrite_existing_columns_and_are_evaluated_once(spark):
    input_df = create_df(
        spark, "text binary, n int, _results int", [(b"a\xffb", 7, 8), (None, 7, 8)]
    )
    lengths_df = with_computed_columns(
        input_df, text_or_empty("text"), "n long", lambda texts: [pc.utf8_length(texts)]
    )
    assert collect_sorted_tuples(lengths_df.select("n", "_results")) == [(0, 8), (3, 8)]
    assert get_executed_plan(lengths_df.filter("n > 0")).count("ArrowEvalPython") == 1


def test_running_sums_span_partitions_of_skewed_group(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 8 + ["a", None]), n, rng.randint(0, 9))
        for n in range(600)
    ]
    with settings(spark, NO_COALESCE_CONFIG):
        input_df = create_df(spark, "g string, n int, v int", rows)
        result_rows = with_running_aggregates(
            input_df, ["g"], ["n"], F.sum, before=col("v")
        ).collect()
    assert len(result_rows) == len(rows)
    for row in result_rows:
        preceding_values = [v for g, n, v in rows if g == row.g and n < row.n]
        assert row.before == (sum(preceding_values) if preceding_values else None)


def test_forward_backward_matches_sum_over_all_state_paths():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 5, 1, 3])
    start = rng.random(3)
    transitions = rng.random((3, 3))
    potentials = rng.random((lengths.sum(), 3))
    sequences = PackedSequences(lengths)
    state_probs = sequences.by_step(potentials)
    scales = sequences.by_sequence(sequences.forward(state_probs, start, transitions))
    transition_counts = sequences.backward(state_probs, transitions)

    expected_state_probs = np.zeros_like(potentials)
    expected_transition_counts = np.zeros((3, 3))
    for positions in filter(
        len, np.split(np.arange(lengths.sum()), np.cumsum(lengths))
    ):
        paths = np.array(list(itertools.product(range(3), repeat=len(positions))))
        weights = start[paths[:, 0]] * potentials[positions, paths].prod(axis=1)
        weights *= transitions[paths[:, :-1], paths[:, 1:]].prod(axis=1)
        assert scales[positions].prod() == pytest.approx(weights.sum())
        for path, weight in zip(paths, weights / weights.sum()):
            expected_state_probs[positions, path] += weight
            np.add.at(expected_transition_counts, (path[:-1], path[1:]), weight)
    np.testing.assert_allclose(sequences.by_sequence(state_probs), expected_state_probs)
    np.testing.assert_allclose(transition_counts, expected_transition_counts)


def test_connected_components_handles_long_path_star_and_duplicate_edges(spark):
    rng = random.Random(2)
    path = rng.sample(range(-50, 150), 200)
    edges = [
        *itertools.pairwise(path),
        *((900, n) for n in range(500, 700)),
        (7000, 7000),
    ] * 2
    rng.shuffle(edges)
    components_df = connected_components(
        create_df(spark, "a long, b long", edges).repartition(4)
    )
    expected = {n: -50 for n in range(-49, 150)} | {
        n: 500 for n in [*range(501, 700), 900]
    }
    assert collect_sorted_tuples(components_df) == sorted(expected.items())
