"""Detect license text in documents using word-level template matching."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from hingeworks.llm.license_texts import BASE_PHRASES, TEMPLATES
from hingeworks.llm.templates import Automaton, tokenize_words
from hingeworks.llm.texts import text_or_empty, with_computed_columns

_PASSAGES_TYPE = "array<struct<label: string, start: long, end: long>>"

Passage = tuple[str, int, int]


class LicenseScanner:
    """Match precompiled, labelled templates, skipping any with a mandatory word not in the text."""

    def __init__(self, templates: Iterable[tuple[str, str]]):
        self._automata = [(label, Automaton(template)) for label, template in templates]

    def find(self, words: Sequence[bytes], word_set: set[bytes]) -> list[Passage]:
        matches = {
            (label, start, end)
            for label, automaton in self._automata
            if automaton.mandatory <= word_set
            for start, end in automaton.find(words)
        }
        return sorted(matches, key=lambda passage: (*passage[1:], passage[0]))


def scan_licenses(
    df: DataFrame,
    text: str = "text",
    templates: Iterable[tuple[str, str]] = TEMPLATES,
    phrases: Iterable[tuple[str, str]] = BASE_PHRASES,
) -> DataFrame:
    """Add license match columns to ``df`` without a shuffle, replacing any of the same name.

    - ``n_words``: the word count; 0 for null or empty text.
    - ``mentions``: every occurrence of one of ``phrases``.
    - ``notices``: passages that exactly match the mandatory wording of one of ``templates``.
    - ``coverage``: the fraction of words in a mention or notice; 0 if there are no words.

    Both arrays contain ``label``, ``start`` and ``end`` (zero-based word offsets, end exclusive),
    sorted by position. Passages may overlap, so a dual-licensed text matches both licenses.
    Duplicate rows are preserved.
    """
    scanners = LicenseScanner(phrases), LicenseScanner(templates)

    def scan_text(content: bytes) -> tuple:
        words = tokenize_words(content)
        word_set = set(words)
        mentions, notices = (scanner.find(words, word_set) for scanner in scanners)
        return (
            len(words),
            mentions,
            notices,
            _count_covered_words(mentions + notices) / max(len(words), 1),
        )

    def scan_batch(texts: pa.Array) -> list:
        return list(zip(*map(scan_text, texts.cast(pa.binary()).to_pylist())))

    schema = f"n_words long, mentions {_PASSAGES_TYPE}, notices {_PASSAGES_TYPE}, coverage double"
    return with_computed_columns(df, text_or_empty(text), schema, scan_batch)


def _count_covered_words(passages: list[Passage]) -> int:
    total = max_end = 0
    for start, end in sorted(passage[1:] for passage in passages):
        total += max(0, end - max(start, max_end))
        max_end = max(max_end, end)
    return total
