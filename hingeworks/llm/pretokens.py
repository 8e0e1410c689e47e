"""BPE pre-tokenization: split texts into the spans within which byte pairs may merge."""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from hingeworks.llm import segments

# The pre-tokenization pattern used to train the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_OTHER, _LETTER, _NUMBER, _BLANK = range(4)
_UNICODE_PLANE_SIZE = 0x10000
_NUM_UNICODE_PLANES = 17


def split(
    texts: pa.Array, pattern: str = SPLIT_PATTERN
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the flattened matches of ``pattern`` in non-null ``texts`` and the count per text.

    The default pattern is vectorized across all texts as rules on adjacent characters. It uses
    Arrow's letter and number classes, whose Unicode version is closer to tiktoken's than that of
    ``regex``. Any other pattern falls back to ``regex``.
    """
    if pattern != SPLIT_PATTERN:
        find_matches = regex.compile(pattern).finditer
        matches = (
            [match[0] for match in find_matches(text)] for text in texts.to_pylist()
        )
        pretokens = pa.array(matches, pa.list_(pa.binary()))
        return pretokens.flatten(), pretokens.value_lengths().to_numpy()

    joined = b"".join(texts.cast(pa.binary()).to_pylist())
    offsets = segments.lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    is_start = _find_pretoken_starts(
        np.frombuffer(joined.decode().encode("utf-32-le"), "<u4"), offsets
    )
    utf8_bytes = np.frombuffer(joined, np.uint8)
    is_start_byte = (utf8_bytes & 0xC0) != 0x80
    is_start_byte[is_start_byte] = is_start
    lengths = np.diff(np.flatnonzero(is_start_byte), append=len(utf8_bytes))
    return segments.as_binaries(utf8_bytes, lengths), segments.sums(
        is_start, np.diff(offsets)
    )


def _find_pretoken_starts(code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag code points that start a ``SPLIT_PATTERN`` match in texts delimited by ``offsets``."""
    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[offsets] = True
    classes = _code_point_classes()[code_points]
    # The last whitespace character before a word starts a new pre-token, which includes the word
    # only if that character is an ASCII space.
    is_last_space = (
        (classes[:-1] == _BLANK) & (classes[1:] != _BLANK) & ~is_boundary[1:-1]
    )
    is_start = is_boundary.copy()
    is_start[1:-1] |= (classes[:-1] != classes[1:]) & ~(
        is_last_space & (code_points[:-1] == ord(" "))
    )
    is_start[:-2] |= is_last_space

    apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for position, letter in enumerate(contraction[1:], 1):
            matches = matches[~is_boundary[matches + position]]
            matches = matches[code_points[matches + position] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + len(contraction)] = True
    return is_start[:-1]


@cache
def _code_point_classes() -> np.ndarray:
    """Build a lookup table from Unicode code point to character class."""
    classes = np.full(_NUM_UNICODE_PLANES * _UNICODE_PLANE_SIZE, _OTHER, np.uint8)
    predicates = {
        _LETTER: pc.utf8_is_alpha,
        _NUMBER: pc.utf8_is_numeric,
        _BLANK: pc.utf8_is_space,
    }
    for plane_start in range(0, len(classes), _UNICODE_PLANE_SIZE):
        code_points = np.arange(
            plane_start, plane_start + _UNICODE_PLANE_SIZE, dtype="<u4"
        )
        code_points = code_points[(code_points < 0xD800) | (code_points > 0xDFFF)]
        characters = pa.array(code_points.view("<U1"))
        for char_class, predicate in predicates.items():
            classes[
                code_points[predicate(characters).to_numpy(zero_copy_only=False)]
            ] = char_class
    # Arrow treats the four information separators as whitespace; Unicode doesn't.
    classes[0x1C:0x20] = _OTHER
    return classes
