"""A word-level hidden Markov language model, trained with Baum-Welch on the full corpus.

Texts are tokenized into ASCII-lowercased words followed by an end token. Frequent words have
dedicated emission symbols. Every other word is emitted through its spelling class, in proportion
to its exact corpus count plus one. This gives each word its own probability and bounds the size of
the matrices sent to tasks, while the counts stay in a table that grows with the corpus.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    inline,
    log10,
    monotonically_increasing_id,
    octet_length,
    struct,
    zeroifnull,
)

from hingeworks.llm import segments
from hingeworks.llm.chains import PackedSequences
from hingeworks.llm.texts import (
    TokenizedTexts,
    chunks,
    returning_memory,
    split_words,
    text_or_empty,
    with_computed_columns,
)
from hingeworks.operators.joins import lookup_join
from hingeworks.operators.rows import unique_column_name
from hingeworks.storage.scratch import stage

END = ""
SPELLING_CLASSES = 4096
# At most n words can each account for 1/n of all tokens. This keeps symbol ids within 16 bits and
# limits how many word counts are broadcast to tasks; all other counts are looked up with a join.
OWN_SYMBOL_RARITY = 50_000
SHIPPED_RARITY = 1_000_000
_BROADCAST_WORD_BYTES = 48
_OWN_SYMBOL_MIN_COUNT = 5
_CHUNK_TOKENS = 2**19
_COUNTED_BYTES = 6 * 2**20
_INITIAL_SELF_TRANSITION_PROB = 0.9


@dataclass(frozen=True)
class Alphabet:
    """The most frequent words and their counts. The first ``own`` words have dedicated symbols."""

    words: pa.Array
    counts: np.ndarray
    own: int

    @property
    def size(self) -> int:
        return self.own + SPELLING_CLASSES

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's symbol and count. The count is -1 for words not in the alphabet."""
        indices = pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()
        symbols = np.where(
            indices < self.own, indices, self.own + _spelling_classes(words)
        )
        return symbols.astype("<u2"), np.append(self.counts, -1)[indices]


class HmmParameters(NamedTuple):
    """Start, transition and emission probabilities or expected counts. The last axis indexes the
    state (the destination state for transitions)."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A trained HMM language model.

    ``lexicon`` holds every training ``word`` with its ``count``. ``masses`` is the sum of add-one
    smoothed word counts per symbol; each spelling class also reserves mass for one unseen word.
    ``log10_likelihoods`` tracks the likelihood of the training symbols before each iteration.
    """

    lexicon: DataFrame
    train_tokens: int
    distinct_tokens: int
    alphabet: Alphabet
    masses: np.ndarray
    parameters: HmmParameters
    log10_likelihoods: list[float]


def train_language_model(
    df: DataFrame,
    text: str = "text",
    num_states: int = 8,
    iterations: int = 5,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the full text of every row in ``df``, including duplicate rows.

    A null or blank text yields only the end token. Empty input gives an empty lexicon. Each
    iteration aggregates expected counts in one pass and collects only the summed matrices.
    """
    texts = df.select(text_or_empty(text).alias("text"))
    lexicon_df, num_tokens, vocab_size = _count_words(texts)
    alphabet = choose_alphabet(lexicon_df, num_tokens)
    masses, priors = _symbol_masses(lexicon_df, alphabet)

    def encode_symbols(chunk: pa.Array) -> list:
        tokenized = _tokens(chunk)
        symbols, _ = alphabet.look_up(tokenized.distinct)
        return [segments.as_binaries(symbols[tokenized.codes], tokenized.lengths)]

    encoded_df = with_computed_columns(
        texts, col("text"), "symbols binary", encode_symbols
    )
    sequences_df = stage(encoded_df.select("symbols"), "symbols")
    parameters = _initial_parameters(masses, num_states, seed)
    log_likelihoods = []
    for _ in range(iterations):
        counts, log_likelihood = _aggregate_expected_counts(sequences_df, parameters)
        parameters = _estimate_parameters(counts, priors)
        log_likelihoods.append(log_likelihood)
    return LanguageModel(
        lexicon_df,
        num_tokens,
        vocab_size,
        alphabet,
        masses,
        parameters,
        log_likelihoods,
    )


def score_texts(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Score each text, dropping the ``text`` column and adding or replacing these columns:

    - ``n_tokens``: the number of words plus the end token; 1 for a null or blank text.
    - ``n_known``: the number of tokens that were seen in training.
    - ``base_score``: the log10 probability under an add-one smoothed unigram baseline.
    - ``score``: the model's exact log10 probability of the full text, summed over all state paths.

    Rows are scored independently, so no key is required and duplicate rows are preserved.
    """
    row_id_col = unique_column_name(df, "_row")
    rare_col = unique_column_name(df, "_rare")
    schema = (
        "n_tokens long, n_known long, base_score double, score double,"
        f"{rare_col} array<struct<word: string, times: int>>"
    )
    score_batch = partial(
        _score_common_words, model.alphabet, model.masses, model.parameters
    )
    scored_df = with_computed_columns(
        df, text_or_empty(text), schema, score_batch
    ).drop(text)
    scored_df = stage(
        scored_df.withColumn(row_id_col, monotonically_increasing_id()), "scores"
    )

    rare_words_df = scored_df.select(row_id_col, inline(rare_col))
    known_count = F.sum("times").alias("known")
    weight = F.sum(col("times") * log10(col("count") + 1)).alias("weight")
    rare_totals_df = (
        lookup_join(
            rare_words_df, model.lexicon, ["word"], spread_by=[row_id_col], how="inner"
        )
        .groupBy(row_id_col)
        .agg(struct(known_count, weight).alias(rare_col))
    )
    rare_weight = zeroifnull(col(rare_col)["weight"])
    log_normalizer = math.log10(model.train_tokens + model.distinct_tokens + 1)
    final_columns = {
        "n_known": col("n_known") + zeroifnull(col(rare_col)["known"]),
        "base_score": col("base_score")
        + rare_weight
        - col("n_tokens") * log_normalizer,
        "score": col("score") + rare_weight,
    }
    return (
        scored_df.drop(rare_col)
        .join(rare_totals_df, row_id_col, "left")
        .withColumns(final_columns)
        .drop(row_id_col, rare_col)
    )


def compute_expected_counts(
    symbols: np.ndarray, lengths: np.ndarray, parameters: HmmParameters
) -> tuple[HmmParameters, float]:
    """Run the Baum-Welch E-step on a batch, returning expected counts and the log10 likelihood."""
    packed = PackedSequences(lengths)
    symbols = packed.by_step(symbols).astype(np.intp)
    state_probs = parameters.emissions.take(symbols, axis=0)
    scales = packed.forward(state_probs, parameters.start, parameters.transitions)
    transition_counts = packed.backward(state_probs, parameters.transitions)
    emission_counts = [
        np.bincount(symbols, probs, len(parameters.emissions))
        for probs in state_probs.T
    ]
    counts = HmmParameters(
        state_probs[packed.first_tokens].sum(axis=0),
        transition_counts,
        np.column_stack(emission_counts),
    )
    return counts, np.log10(scales).sum()


def _tokens(texts: pa.Array) -> TokenizedTexts:
    lengths, codes, vocab = split_words(texts)
    terminated_codes = np.insert(codes, np.cumsum(lengths), len(vocab))
    end_token = pa.array([END], vocab.type)
    return TokenizedTexts(
        lengths + 1, terminated_codes, pa.concat_arrays([vocab, end_token])
    )


def _spelling_classes(words: pa.Array) -> np.ndarray:
    """Hash each word's first byte and last three bytes into a spelling class."""
    offset_buffer, data_buffer = words.cast(pa.large_binary()).buffers()[1:]
    offsets = np.frombuffer(offset_buffer, np.int64)[
        words.offset : words.offset + len(words) + 1
    ]
    word_bytes = np.append(np.frombuffer(data_buffer or b"", np.uint8), np.uint8(0))
    starts, ends = offsets[:-1], offsets[1:]
    hash_keys = np.zeros(len(words), np.uint32)
    for pos in (starts, ends - 3, ends - 2, ends - 1):
        hash_keys = (
            hash_keys << 8
            | word_bytes[np.where((starts <= pos) & (pos < ends), pos, -1)]
        )
    return (segments.splitmix64_hash(hash_keys) % np.uint64(SPELLING_CLASSES)).astype(
        np.int32
    )


def _count_words(texts: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the staged lexicon, the total token count and the distinct token count."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            with returning_memory():
                for _, codes, words in map(
                    _tokens, chunks(batch["text"], _COUNTED_BYTES)
                ):
                    yield pa.record_batch({"word": words, "count": np.bincount(codes)})

    metrics = Observation()
    lexicon_df = stage(
        texts.mapInArrow(count_partition, "word string, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
        .observe(metrics, F.sum("count").alias("tokens"), count("*").alias("distinct")),
        "lexicon",
    )
    return lexicon_df, metrics.get["tokens"] or 0, metrics.get["distinct"]


def choose_alphabet(lexicon_df: DataFrame, num_tokens: int) -> Alphabet:
    """Select the words that are short and frequent enough to broadcast to every task."""
    is_short = octet_length("word") <= _BROADCAST_WORD_BYTES
    common_words = lexicon_df.filter(
        is_short & (col("count") >= math.ceil(num_tokens / SHIPPED_RARITY))
    ).toArrow()
    common_words = common_words.sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    counts = common_words["count"].to_numpy()
    num_word_symbols = np.count_nonzero(
        counts >= max(num_tokens / OWN_SYMBOL_RARITY, _OWN_SYMBOL_MIN_COUNT)
    )
    return Alphabet(
        common_words["word"].combine_chunks(), counts, int(num_word_symbols)
    )


def _symbol_masses(
    lexicon_df: DataFrame, alphabet: Alphabet
) -> tuple[np.ndarray, np.ndarray]:
    """Return each symbol's smoothed count and the pseudocount included in it."""

    def encode_symbols(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            symbols, _ = alphabet.look_up(batch["word"])
            yield pa.record_batch(
                {"symbol": symbols.astype(np.int32), "count": batch["count"]}
            )

    totals = (
        lexicon_df.mapInArrow(encode_symbols, "symbol int, count long")
        .groupBy("symbol")
        .agg(F.sum("count").alias("tokens"), count("*").alias("words"))
        .toArrow()
    )
    token_counts, priors = np.zeros((2, alphabet.size))
    token_counts[totals["symbol"].to_numpy()] = totals["tokens"].to_numpy()
    priors[totals["symbol"].to_numpy()] = totals["words"].to_numpy()
    priors[alphabet.own :] += 1
    return token_counts + priors, priors


def _initial_parameters(
    masses: np.ndarray, num_states: int, seed: int
) -> HmmParameters:
    """Initialize from noisy word counts. Strong self-transitions help states specialize quickly."""
    emissions = masses[:, None] * np.random.default_rng(seed).lognormal(
        size=(len(masses), num_states)
    )
    transitions = (
        _INITIAL_SELF_TRANSITION_PROB * np.eye(num_states)
        + (1 - _INITIAL_SELF_TRANSITION_PROB) / num_states
    )
    return HmmParameters(
        np.full(num_states, 1 / num_states),
        transitions,
        emissions / emissions.sum(axis=0),
    )


def _aggregate_expected_counts(
    sequences_df: DataFrame, parameters: HmmParameters
) -> tuple[HmmParameters, float]:
    """Sum ``compute_expected_counts`` over all sequences, as one matrix reduced by row index."""
    num_symbols, num_states = parameters.emissions.shape
    shape = (2 + num_states + num_symbols, num_states)
    state_cols = [f"state_{state}" for state in range(num_states)]

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            with returning_memory():
                for chunk in chunks(batch["symbols"], 2 * _CHUNK_TOKENS):
                    symbols = np.frombuffer(b"".join(chunk.to_pylist()), "<u2")
                    lengths = pc.binary_length(chunk).to_numpy() // 2
                    counts, log_likelihood = compute_expected_counts(
                        symbols, lengths, parameters
                    )
                    total[0, 0] += log_likelihood
                    total[1:] += np.vstack(counts)
        nonzero_rows = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *total[nonzero_rows].T], ["row", *state_cols]
        )

    summed = (
        sequences_df.mapInArrow(
            aggregate_partition,
            ", ".join(["row long", *(f"{name} double" for name in state_cols)]),
        )
        .groupBy("row")
        .agg(*[F.sum(name).alias(name) for name in state_cols])
        .toArrow()
    )
    total = np.zeros(shape)
    total[summed["row"].to_numpy()] = np.column_stack(
        [summed[name].to_numpy() for name in state_cols]
    )
    return HmmParameters(
        total[1], total[2 : 2 + num_states], total[2 + num_states :]
    ), float(total[0, 0])


def _estimate_parameters(counts: HmmParameters, priors: np.ndarray) -> HmmParameters:
    """Normalize smoothed counts (the M-step), splitting each symbol's prior by state occupancy."""
    occupancy = counts.emissions.sum(axis=0) + 1
    emissions = counts.emissions + np.outer(priors, occupancy / occupancy.sum())
    start = counts.start + 1
    transitions = counts.transitions + 1
    return HmmParameters(
        start / start.sum(),
        transitions / transitions.sum(axis=1, keepdims=True),
        emissions / emissions.sum(axis=0),
    )


def _score_common_words(
    alphabet: Alphabet, masses: np.ndarray, parameters: HmmParameters, texts: pa.Array
) -> list:
    """Score ``texts`` without rare words' log10(count + 1) terms, and list those words to join."""
    lengths, codes, vocab = _tokens(texts)
    symbols, counts = alphabet.look_up(vocab)
    packed = PackedSequences(lengths)
    potentials = (parameters.emissions / masses[:, None]).take(
        packed.by_step(symbols[codes]), 0
    )
    scales = packed.forward(potentials, parameters.start, parameters.transitions)
    weights = segments.sums(np.log10(np.maximum(counts, 0) + 1)[codes], lengths)
    scores = weights + segments.sums(packed.by_sequence(np.log10(scales)), lengths)

    is_rare = (counts < 0)[codes]
    text_word_keys = segments.owners(lengths)[is_rare] * len(vocab) + codes[is_rare]
    text_word_keys, occurrences = np.unique(text_word_keys, return_counts=True)
    text_ids, word_ids = np.divmod(text_word_keys, len(vocab))
    rare_words = pa.StructArray.from_arrays(
        [vocab.take(word_ids), occurrences], ["word", "times"]
    )
    rare_word_lists = segments.as_lists(
        rare_words, np.bincount(text_ids, minlength=len(lengths))
    )
    return [
        lengths,
        segments.sums((counts > 0)[codes], lengths),
        weights,
        scores,
        rare_word_lists,
    ]
