"""Word-level language identification with a linear-chain conditional random field (CRF).

Each word is scored per language from its affixes, character n-grams and lexicon membership, and
learned transition weights link adjacent labels. Forward-backward gives each word's posterior, so
a multilingual text is split into language spans and labelled overall with its dominant language.

Corpora provide only document-level labels, so the CRF is trained on synthetic code-switched
sequences, built by concatenating runs of words from documents with different labels.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    greatest,
    isnotnull,
    length,
    lit,
    make_valid_utf8,
    pmod,
    substring,
    xxhash64,
)

from hingeworks.llm import segments
from hingeworks.llm.chains import PackedSequences
from hingeworks.llm.texts import (
    chunks,
    split_words,
    text_or_empty,
    with_computed_columns,
)
from hingeworks.llm.word_features import NUM_FEATURES, Lexicon, Spellings
from hingeworks.operators.rows import unique_column_name

UNDETERMINED = "und"
MAX_LANGUAGES = 256
_CHUNK_BYTES_TIMES_LANGUAGES = 8 * 2**20
_SPANS_TYPE = "array<struct<first_word: long, last_word: long, language: string>>"


@dataclass(frozen=True)
class CrfTrainingConfig:
    """Sampling limits and hyperparameters for CRF training.

    Training samples at most ``max_documents`` labelled documents, balanced across languages, and a
    random excerpt of at most ``max_characters`` from each. Their product bounds the data collected.
    """

    max_documents: int = 4000
    max_characters: int = 600
    epochs: int = 3
    step: float = 0.1
    mean_run_words: int = 16
    sequence_words: int = 48
    batch_words: int = 4800
    min_listed_count: int = 3
    seed: int = 0


@dataclass(frozen=True)
class LanguageCrf:
    """A trained CRF with per-language feature weights and transition weights, in log space."""

    languages: tuple[str, ...]
    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray

    def posteriors(
        self, scores: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's language posteriors and the expected transition counts."""
        packed = PackedSequences(lengths)
        potentials = packed.by_step(_potentials(scores))
        transition_counts = self._smooth(packed, potentials)
        return packed.by_sequence(potentials), transition_counts

    def label(self, texts: pa.Array) -> list:
        """Return each text's predicted language, its mean word posterior and the language spans."""
        lengths, codes, vocab = split_words(texts)
        spellings = Spellings(vocab)
        scores = sum(
            segments.sums(self.weights.take(feature_ids, axis=0), counts)
            for counts, feature_ids in spellings.features(self.lexicon)
        )
        is_scorable = (spellings.letters > 0)[codes] & (
            self.languages != (UNDETERMINED,)
        )
        positions = segments.positions(lengths)[is_scorable]
        lengths = segments.sums(is_scorable, lengths)
        packed = PackedSequences(lengths)
        posteriors = _potentials(scores).take(
            packed.by_step(codes[is_scorable]), axis=0
        )
        self._smooth(packed, posteriors)
        posteriors = packed.by_sequence(posteriors)

        mean_probs = (
            segments.sums(posteriors, lengths) / np.maximum(lengths, 1)[:, None]
        )
        names = pa.array([*self.languages, UNDETERMINED])
        predictions = names.take(
            np.where(lengths > 0, mean_probs.argmax(axis=1), len(self.languages))
        )
        spans = _spans(posteriors.argmax(axis=1), positions, lengths, names)
        return [predictions, mean_probs.max(axis=1).clip(0, 1), spans]

    def chunks(self, texts: pa.Array) -> Iterator[pa.Array]:
        return chunks(
            texts, _CHUNK_BYTES_TIMES_LANGUAGES // max(4, len(self.languages))
        )

    def _smooth(self, packed: PackedSequences, potentials: np.ndarray) -> np.ndarray:
        transitions = np.exp(self.transitions)
        packed.forward(potentials, np.ones(len(transitions)), transitions)
        return packed.backward(potentials, transitions)


def train_language_crf(
    df: DataFrame,
    text: str = "text",
    language: str = "lang",
    config: CrfTrainingConfig = CrfTrainingConfig(),
) -> LanguageCrf:
    """Train a CRF on a bounded sample of the rows with a non-null language and text.

    Sampling is based on a hash of the text, so it is independent of row order and duplicates count
    once. If no rows qualify, the model predicts ``und`` for every text.
    """
    sample = _sample_training_texts(df, text, language, config)
    languages, labels = np.unique(sample["language"].to_pylist(), return_inverse=True)
    lengths, codes, vocab = split_words(sample["text"].combine_chunks())
    spellings = Spellings(vocab)
    has_letter = (spellings.letters > 0)[codes]
    codes = codes[has_letter]
    labels = np.repeat(labels, lengths)[has_letter]
    names = tuple(languages.tolist()) or (UNDETERMINED,)
    crf = LanguageCrf(
        names,
        Lexicon.learn(spellings.identities[codes], labels, config.min_listed_count),
        np.zeros((NUM_FEATURES, len(names)), np.float32),
        np.zeros((len(names), len(names))),
    )
    if len(codes):
        _fit_crf(crf, spellings, codes, labels, config)
    return crf


def identify_languages(
    df: DataFrame, field: LanguageCrf, text: str = "text"
) -> DataFrame:
    """Identify each text's languages without a shuffle, adding or replacing these columns:

    - ``lang_pred``: the dominant language of the full text, with ties broken alphabetically;
      ``und`` if the text is null or contains no letters.
    - ``score``: the expected fraction of words in that language; 0 for ``und``.
    - ``spans``: the single-language spans, with zero-based first and last word indices.
    """
    schema = f"lang_pred string, score double, spans {_SPANS_TYPE}"
    return with_computed_columns(
        df, text_or_empty(text), schema, field.label, field.chunks
    )


def filter_by_language_score(
    df: DataFrame, field: LanguageCrf, min_score: float = 0.5, text: str = "text"
) -> DataFrame:
    """Return the rows, unchanged, in which a known language scores at least ``min_score``."""
    language_col = unique_column_name(df, "_language")
    score_col = unique_column_name(df, "_score")
    predict = partial(_label_without_spans, field)
    schema = f"{language_col} string, {score_col} double"
    scored_df = with_computed_columns(
        df, text_or_empty(text), schema, predict, field.chunks
    )
    is_accepted = (col(language_col) != UNDETERMINED) & (col(score_col) >= min_score)
    return scored_df.filter(is_accepted).drop(language_col, score_col)


def _label_without_spans(field: LanguageCrf, texts: pa.Array) -> list:
    return field.label(texts)[:2]


def _potentials(scores: np.ndarray) -> np.ndarray:
    return np.exp(scores - scores.max(axis=1, keepdims=True), dtype=np.float64)


def _spans(
    labels: np.ndarray, positions: np.ndarray, lengths: np.ndarray, names: pa.Array
):
    is_span_start = (segments.positions(lengths) == 0) | (labels != np.roll(labels, 1))
    is_span_end = np.roll(is_span_start, -1)
    spans = pa.StructArray.from_arrays(
        [
            positions[is_span_start],
            positions[is_span_end],
            names.take(labels[is_span_start]),
        ],
        ["first_word", "last_word", "language"],
    )
    return segments.as_lists(spans, segments.sums(is_span_start, lengths))


def _sample_training_texts(
    df: DataFrame, text: str, language: str, config: CrfTrainingConfig
) -> pa.Table:
    labelled_df = df.filter(isnotnull(language)).select(
        col(language).cast("string").alias("language"), col(text).alias("text")
    )
    text_counts = labelled_df.groupBy("language").agg(approx_count_distinct("text"))
    text_counts = text_counts.limit(MAX_LANGUAGES + 1).collect()
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"{language} has more than {MAX_LANGUAGES} different values")
    count_map = create_map(
        *[lit(value) for row in text_counts or [("", 0)] for value in row]
    )

    # Estimate each text's rank in a random ordering of the distinct texts in its language.
    text_hash = xxhash64(lit(config.seed), "text")
    rank = (text_hash / 2.0**64 + 0.5) * count_map[col("language")]
    max_offset = greatest(length("text") - config.max_characters, lit(0))
    start = pmod(text_hash, max_offset + 1).cast("int") + 1
    excerpt = make_valid_utf8(substring("text", start, config.max_characters))
    return (
        labelled_df.filter(
            isnotnull("text") & (rank * len(text_counts) <= config.max_documents)
        )
        .select(rank.alias("turn"), "language", excerpt.alias("text"))
        .distinct()
        .orderBy("turn", "language", "text")
        .limit(config.max_documents)
        .toArrow()
    )


def _shuffle_word_runs(
    num_words: int, mean_run_words: int, rng: np.random.Generator
) -> np.ndarray:
    """Split word indices into random-length runs and return them with the runs shuffled."""
    run_ids = np.cumsum(rng.random(num_words) < 1 / mean_run_words)
    return np.argsort(rng.permutation(run_ids[-1] + 1)[run_ids], kind="stable")


def _fit_crf(
    field: LanguageCrf,
    spellings: Spellings,
    codes: np.ndarray,
    labels: np.ndarray,
    config: CrfTrainingConfig,
) -> None:
    """Maximize conditional likelihood by AdaGrad; gradients are observed minus expected counts."""
    counts, feature_ids = zip(*spellings.features(field.lexicon))
    word_order = np.argsort(
        np.concatenate([segments.owners(n) for n in counts]), kind="stable"
    )
    counts, feature_ids = sum(counts), np.concatenate(feature_ids)[word_order]
    offsets = segments.lengths_to_offsets(counts)
    weight_grad_sq_sum = np.ones_like(field.weights)
    transition_grad_sq_sum = np.ones_like(field.transitions)
    rng = np.random.default_rng(config.seed)

    for _ in range(config.epochs):
        order = _shuffle_word_runs(len(codes), config.mean_run_words, rng)
        for batch in np.array_split(order, -(-len(order) // config.batch_words)):
            word_ids, targets = codes[batch], labels[batch]
            sequence_ids = np.arange(len(batch)) // config.sequence_words
            feature_counts = counts[word_ids]
            active_features = feature_ids[
                np.repeat(offsets[word_ids], feature_counts)
                + segments.positions(feature_counts)
            ]
            scores = segments.sums(
                field.weights.take(active_features, axis=0), feature_counts
            )
            posteriors, expected_transitions = field.posteriors(
                scores, np.bincount(sequence_ids)
            )

            errors = -posteriors
            errors[np.arange(len(batch)), targets] += 1
            weight_grad = np.column_stack(
                [
                    np.bincount(
                        active_features, error.repeat(feature_counts), NUM_FEATURES
                    )
                    for error in errors.T
                ]
            )
            weight_grad_sq_sum += weight_grad**2
            field.weights[:] += config.step * weight_grad / np.sqrt(weight_grad_sq_sum)

            same_sequence = sequence_ids[1:] == sequence_ids[:-1]
            transition_grad = -expected_transitions
            np.add.at(
                transition_grad,
                (targets[:-1][same_sequence], targets[1:][same_sequence]),
                1,
            )
            transition_grad_sq_sum += transition_grad**2
            # Use a higher learning rate: a transition is one weight, but a word score sums dozens.
            field.transitions[:] += (
                5 * config.step * transition_grad / np.sqrt(transition_grad_sq_sum)
            )
