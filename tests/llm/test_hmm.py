import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from hingeworks.llm import hmm
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted_by_id,
    generate_text,
    create_texts_df,
    words_of,
)

RNG = random.Random(0)
TRAINING_TEXTS = [
    generate_text(RNG, 80, language) for language in list(SYLLABLES) * 60
] + EDGE_CASE_TEXTS
HELD_OUT_TEXTS = [generate_text(RNG, 80, language) for language in list(SYLLABLES) * 5]


def tokenize(text):
    return [*words_of(text), hmm.END]


TOKEN_COUNTS = Counter(token for text in TRAINING_TEXTS for token in tokenize(text))


@pytest.fixture(scope="module")
def model(spark):
    with pytest.MonkeyPatch.context() as monkeypatch:
        # Simulate a large corpus, where most words are too rare to be sent to the executors.
        monkeypatch.setattr(hmm, "SHIPPED_RARITY", 4000)
        return hmm.train_language_model(
            create_texts_df(spark, TRAINING_TEXTS).repartition(3)
        )


def log10_likelihood(model, text) -> float:
    """Run the forward algorithm one token at a time, in log space instead of with scaling."""
    tokens = tokenize(text)
    start, transitions, emissions = map(np.log, model.parameters)
    symbols, _ = model.alphabet.look_up(pa.array(tokens))
    log_alpha = None
    for token, symbol in zip(tokens, symbols):
        log_prior = (
            start
            if log_alpha is None
            else np.logaddexp.reduce(log_alpha[:, None] + transitions)
        )
        log_alpha = (
            log_prior
            + emissions[symbol]
            + math.log((TOKEN_COUNTS[token] + 1) / model.masses[symbol])
        )
    return np.logaddexp.reduce(log_alpha) / math.log(10)


def test_scores_match_brute_force(spark, model):
    texts = [
        *HELD_OUT_TEXTS,
        *EDGE_CASE_TEXTS,
        "never seen seen",
        generate_text(RNG, 30_000),
    ]
    docs_df = create_texts_df(spark, texts).selectExpr(
        "*", "'x' AS score", "7 AS _row", "8 AS word"
    )
    smoothed_total = TOKEN_COUNTS.total() + len(TOKEN_COUNTS) + 1
    assert (model.train_tokens, model.distinct_tokens) == (
        TOKEN_COUNTS.total(),
        len(TOKEN_COUNTS),
    )
    assert len(model.alphabet.words) < len(TOKEN_COUNTS) / 2
    for text, row in zip(
        texts, collect_sorted_by_id(hmm.score_texts(docs_df, model)), strict=True
    ):
        counts = [TOKEN_COUNTS[token] for token in tokenize(text)]
        assert (row.n_tokens, row.n_known) == (len(counts), np.count_nonzero(counts))
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 1) / smoothed_total) for c in counts)
        )
        assert row.score == pytest.approx(log10_likelihood(model, text), rel=1e-9)
        assert (row["_row"], row.word) == (7, 8)


def test_emission_and_transition_probabilities_sum_to_one(model):
    symbols, _ = model.alphabet.look_up(pa.array(TOKEN_COUNTS))
    prob_per_count = model.parameters.emissions / model.masses[:, None]
    known_word_mass = (np.array(list(TOKEN_COUNTS.values())) + 1) @ prob_per_count[
        symbols
    ]
    np.testing.assert_allclose(
        known_word_mass + prob_per_count[model.alphabet.own :].sum(axis=0), 1
    )
    np.testing.assert_allclose(model.parameters.transitions.sum(axis=1), 1)


def test_training_increases_likelihood_and_beats_unigram_baseline_on_held_out_text(
    spark, model
):
    assert model.log10_likelihoods == sorted(model.log10_likelihoods)
    words = " ".join(HELD_OUT_TEXTS[:3]).split()
    texts = [*HELD_OUT_TEXTS, " ".join(words), " ".join(RNG.sample(words, len(words)))]
    *held_out_rows, ordered_row, shuffled_row = collect_sorted_by_id(
        hmm.score_texts(create_texts_df(spark, texts), model)
    )
    assert all(row.score > row.base_score for row in held_out_rows)
    assert ordered_row.score > shuffled_row.score + 20


def test_model_is_independent_of_partitioning(spark):
    docs_df = create_texts_df(spark, TRAINING_TEXTS)
    single_partition_model, multi_partition_model = (
        hmm.train_language_model(docs_df.repartition(n), iterations=2) for n in (1, 5)
    )
    for params_a, params_b in zip(
        single_partition_model.parameters, multi_partition_model.parameters
    ):
        np.testing.assert_allclose(params_a, params_b)


def test_duplicate_rows_are_scored_independently(spark, model):
    docs_df = create_texts_df(spark, HELD_OUT_TEXTS[:1])
    first, second = hmm.score_texts(docs_df.union(docs_df), model).collect()
    assert first.score == pytest.approx(second.score)
    assert first.score == pytest.approx(log10_likelihood(model, HELD_OUT_TEXTS[0]))


def test_model_trained_on_empty_input_treats_all_words_as_unknown(spark):
    empty_model = hmm.train_language_model(create_texts_df(spark, []), iterations=1)
    assert hmm.score_texts(create_texts_df(spark, []), empty_model).collect() == []
    (row,) = hmm.score_texts(create_texts_df(spark, ["a b"]), empty_model).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0)
    assert -math.inf < row.score < 0
