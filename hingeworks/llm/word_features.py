"""Vectorized extraction of hashed character n-gram, affix and lexicon features from words."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hingeworks.llm import segments

NUM_FEATURES = 2**17
_MAX_NGRAM_LENGTH = 3
_MAX_AFFIX_LENGTH = 4
_WORD_START, _WORD_END = ord("^"), ord("$")


class Spellings:
    """Each word's lowercase letters, with boundary markers. Digits and punctuation are ignored."""

    def __init__(self, words: pa.Array):
        lowercased = pc.utf8_lower(words)
        code_points = np.frombuffer(
            "".join(lowercased.to_pylist()).encode("utf-32-le"), "<u4"
        )
        is_letter = np.strings.isalpha(code_points.view("<U1"))
        self.letters = segments.sums(is_letter, pc.utf8_length(lowercased).to_numpy())
        self._lengths = self.letters + 2
        self._places = segments.positions(self._lengths).astype(np.int32)
        self._left = (
            np.repeat(self._lengths, self._lengths).astype(np.int32) - self._places
        )
        self._points = np.where(self._places == 0, _WORD_START, _WORD_END).astype(
            np.uint32
        )
        self._points[(self._places > 0) & (self._left > 1)] = code_points[is_letter]
        positional_hashes = segments.splitmix64_hash(
            self._places.astype(np.uint64) << 32 | self._points
        )
        self.identities = segments.sums(positional_hashes, self._lengths)

    def features(self, lexicon: "Lexicon") -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield per-word feature counts and flattened feature indices for each feature type."""
        ngram_hashes = segments.splitmix64_hash(self._points)
        for size in range(1, _MAX_AFFIX_LENGTH + 2):
            if size <= _MAX_NGRAM_LENGTH:
                mask = self._left >= size
            else:
                mask = (self._left == size) | (self._places == 0) & (self._left > size)
            yield segments.sums(mask, self._lengths), _to_feature_indices(
                ngram_hashes[mask]
            )
            ngram_hashes = segments.splitmix64_hash(
                ngram_hashes + np.roll(self._points, -size)
            )

        language_set_hashes = lexicon.lists_of(self.identities)
        yield np.ones_like(self._lengths), _to_feature_indices(language_set_hashes)
        yield (language_set_hashes != 0).astype(np.int64), _to_feature_indices(
            self.identities[language_set_hashes != 0]
        )


@dataclass(frozen=True)
class Lexicon:
    """A multilingual lexicon: sorted word hashes, and a hash of each word's set of languages."""

    identities: np.ndarray
    lists: np.ndarray

    @classmethod
    def learn(
        cls, word_hashes: np.ndarray, languages: np.ndarray, min_count: int
    ) -> "Lexicon":
        """Map each word to every language in which it occurs at least ``min_count`` times."""
        vocabulary, codes = np.unique(word_hashes, return_inverse=True)
        language_set_hashes = np.zeros_like(vocabulary)
        unique_languages = np.unique(languages)
        for language, language_hash in zip(
            unique_languages, segments.splitmix64_hash(~unique_languages)
        ):
            counts = np.bincount(
                codes[languages == language], minlength=len(vocabulary)
            )
            language_set_hashes[counts >= min_count] += language_hash
        return cls(
            vocabulary[language_set_hashes != 0],
            language_set_hashes[language_set_hashes != 0],
        )

    def lists_of(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return each word's language-set hash, or 0 for out-of-vocabulary words."""
        if not len(self.identities):
            return np.zeros_like(word_hashes)
        indices = self.identities.searchsorted(word_hashes).clip(
            max=len(self.identities) - 1
        )
        return self.lists[indices] * (self.identities[indices] == word_hashes)


def _to_feature_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(NUM_FEATURES - 1)).view(np.int64)
