"""Expressions for tokenizing text and splitting delimited code lists."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    lit,
    lower,
    rtrim,
    split,
    when,
)

# The only characters that separate words: space, tab, LF, VT, FF and CR.
WORD_SEPARATORS = " \t\n\x0b\f\r"
LIST_SEPARATOR = ";"


def lower_or_empty(text: Column) -> Column:
    """Lowercase ``text``, treating null as an empty string."""
    return lower(coalesce(text, lit("")))


def word_tokens(text: Column) -> Column:
    """Lowercase ``text`` and split on each separator, matching Spark ML's ``Tokenizer``.

    Leading and consecutive separators produce empty tokens, which let a model detect blank lines;
    trailing separators are ignored. Null or empty text produces a single empty token.
    """
    trimmed = rtrim(lower_or_empty(text), lit(WORD_SEPARATORS))
    only_separators = text.rlike(rf"\A[{WORD_SEPARATORS}]++\z")
    empty_array = array().cast("array<string>")
    return when(only_separators, empty_array).otherwise(split(trimmed, r"\s"))


def list_codes(text: Column) -> Column:
    """Split a delimited list into lowercase, non-empty codes. Null yields an empty array."""
    return array_remove(split(lower_or_empty(text), LIST_SEPARATOR), "")
