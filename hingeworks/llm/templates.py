"""Compile templates with optional and replaceable regions into word-level automata.

Templates use the SPDX license template markup:

- ``<<beginOptional>> ... <<endOptional>>`` may be omitted as a whole. Optional regions may nest.
- ``<<var;name="holder";match=".{1,12}">>`` is replaceable. ``match`` is either alternatives
  separated by ``|``, or a wildcard: ``.*``, ``.+`` or ``.{min,max}``. Wildcards count words.

Everything else is mandatory. Matching ignores ASCII case, punctuation and whitespace.
"""

import re
import string
from collections.abc import Sequence
from typing import NamedTuple

_MARKUP_PATTERN = re.compile(r"<<(.*?)>>", re.DOTALL)
_VAR_MATCH_PATTERN = re.compile(r'var\b.*;\s*match="(.*?)"', re.DOTALL)
_BOUNDED_WILDCARD_PATTERN = re.compile(r"\.\{(\d+),(\d+)\}")
_ANY_WORD = None
_START_STATE = 0
# Words consist of digits, letters and non-ASCII bytes; every other byte maps to a space.
_WORD_BYTES = bytes(
    byte if byte > 0x7F or chr(byte) in string.ascii_letters + string.digits else 0x20
    for byte in range(256)
).lower()


def tokenize_words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


class _Wildcard(NamedTuple):
    least: int
    most: int | None


class Automaton:
    """An NFA with one state per template word and no epsilon transitions.

    ``mandatory`` holds words that every match must contain.
    """

    def __init__(self, template: str):
        self.mandatory: set[bytes] = set()
        self._moves: list[dict[bytes | None, list[int]]] = [{}]
        end_states, optional_stack = {_START_STATE}, []
        for part in _parse_template(template):
            match part:
                case "beginOptional":
                    optional_stack.append(end_states)
                case "endOptional" if optional_stack:
                    end_states = end_states | optional_stack.pop()
                case _Wildcard():
                    end_states = self._add_wildcard(end_states, part)
                case list(alternatives):
                    end_states = set().union(
                        *(self._add_words(end_states, words) for words in alternatives)
                    )
                    if not optional_stack:
                        self.mandatory |= set.intersection(*map(set, alternatives))
                case _:
                    raise ValueError(f"unexpected <<{part}>> in a template")
        if optional_stack or not self.mandatory:
            raise ValueError(
                "a template must close its optional regions and have mandatory words"
            )
        self._accepting = end_states

    def find(self, words: Sequence[bytes]) -> list[tuple[int, int]]:
        """Return matches as half-open ``(start, end)`` word spans, in one pass over ``words``.

        Matching is leftmost-longest: among matches with the same end, the earliest start is kept,
        and each start is reported with its furthest end.
        """
        start_transitions = self._moves[_START_STATE]
        matches: dict[int, int] = {}
        active: dict[int, int] = {}
        for position, word in enumerate(words):
            if not (
                active or word in start_transitions or _ANY_WORD in start_transitions
            ):
                continue
            next_active: dict[int, int] = {}
            for state, start in (*active.items(), (_START_STATE, position)):
                transitions = self._moves[state]
                for target in (
                    *transitions.get(word, ()),
                    *transitions.get(_ANY_WORD, ()),
                ):
                    next_active[target] = min(start, next_active.get(target, start))
            active = next_active
            if accepting_states := self._accepting.intersection(active):
                matches[min(active[state] for state in accepting_states)] = position + 1
        return sorted(matches.items())

    def _add_words(
        self, end_states: set[int], words: Sequence[bytes | None]
    ) -> set[int]:
        for word in words:
            state = len(self._moves)
            self._moves.append({})
            for end_state in end_states:
                self._moves[end_state].setdefault(word, []).append(state)
            end_states = {state}
        return end_states

    def _add_wildcard(self, end_states: set[int], wildcard: _Wildcard) -> set[int]:
        end_states = last_states = self._add_words(
            end_states, [_ANY_WORD] * wildcard.least
        )
        if wildcard.most is None:
            (loop_state,) = self._add_words(last_states, [_ANY_WORD])
            self._moves[loop_state][_ANY_WORD] = [loop_state]
            return end_states | {loop_state}
        for _ in range(wildcard.least, wildcard.most):
            last_states = self._add_words(last_states, [_ANY_WORD])
            end_states = end_states | last_states
        return end_states


def _parse_template(template: str) -> list:
    """Parse a template into tag names, wildcards and lists of alternative word sequences.

    Leading and trailing wildcards are dropped, as they would only match the surrounding text.
    """
    parts = []
    for index, fragment in enumerate(_MARKUP_PATTERN.split(template)):
        if index % 2 == 0:
            if words := tokenize_words(fragment.encode()):
                parts.append([words])
        elif var_match := _VAR_MATCH_PATTERN.match(fragment):
            parts.append(_parse_match_pattern(var_match[1]))
        else:
            parts.append(fragment.partition(";")[0])
    while parts and isinstance(parts[0], _Wildcard):
        del parts[0]
    while parts and isinstance(parts[-1], _Wildcard):
        del parts[-1]
    return parts


def _parse_match_pattern(pattern: str) -> _Wildcard | list[list[bytes]]:
    if pattern in (".*", ".+"):
        return _Wildcard(int(pattern == ".+"), None)
    if bounds := _BOUNDED_WILDCARD_PATTERN.fullmatch(pattern):
        return _Wildcard(int(bounds[1]), int(bounds[2]))
    if set(pattern) & set("\\()[]{}*+?"):
        raise ValueError(
            f"match must be a wildcard or plain alternatives, not {pattern!r}"
        )
    return [tokenize_words(alternative.encode()) for alternative in pattern.split("|")]
