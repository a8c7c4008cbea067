r"""Vectorised pre-tokenisation: split text into the pre-tokens that byte-level BPE merges independently.

Pre-tokens are the matches of the split pattern used by GPT-2 and later tokenisers:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Every code point is assigned a character class, which also encodes the pattern's limited lookahead. Each
class defines a transition function of a small finite automaton. Function composition is associative,
so the state before every code point is computed with a parallel prefix scan instead of a loop.
"""

from __future__ import annotations

import sys
from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from twinarm.llm.batches import bytes_to_texts

# Contraction suffixes that may follow an apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# The code points with the Unicode property White_Space.
_WHITE_SPACE = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]


class _CharClass(IntEnum):
    LETTER = 0
    NUMBER = 1
    OTHER = 2
    WHITE = 3
    SPACE_BEFORE_TEXT = 4
    WHITE_BEFORE_TEXT = 5
    APOSTROPHE_BEFORE_ONE = 6
    APOSTROPHE_BEFORE_TWO = 7
    END_OF_TEXT = 8


class _State(IntEnum):
    BETWEEN = 0
    IN_LETTERS = 1
    IN_NUMBERS = 2
    IN_OTHERS = 3
    IN_WHITE = 4
    AFTER_SPACE = 5
    ONE_TO_GO = 6
    TWO_TO_GO = 7


# The state after the first code point of a pre-token.
_START_STATES = {
    _CharClass.LETTER: _State.IN_LETTERS,
    _CharClass.NUMBER: _State.IN_NUMBERS,
    _CharClass.OTHER: _State.IN_OTHERS,
    _CharClass.WHITE: _State.IN_WHITE,
    _CharClass.SPACE_BEFORE_TEXT: _State.AFTER_SPACE,
    _CharClass.WHITE_BEFORE_TEXT: _State.BETWEEN,
    _CharClass.APOSTROPHE_BEFORE_ONE: _State.ONE_TO_GO,
    _CharClass.APOSTROPHE_BEFORE_TWO: _State.TWO_TO_GO,
    _CharClass.END_OF_TEXT: _State.BETWEEN,
}

# The state in which each character class extends the current pre-token.
_CONTINUATION_STATES = {
    _CharClass.LETTER: _State.IN_LETTERS,
    _CharClass.NUMBER: _State.IN_NUMBERS,
    _CharClass.OTHER: _State.IN_OTHERS,
    _CharClass.WHITE: _State.IN_WHITE,
    _CharClass.APOSTROPHE_BEFORE_ONE: _State.IN_OTHERS,
    _CharClass.APOSTROPHE_BEFORE_TWO: _State.IN_OTHERS,
}

# Sentinel inserted between texts. It is not a valid code point, so it cannot occur in the input.
_SEPARATOR = sys.maxunicode + 1


def _transition(state: _State, char_class: _CharClass) -> tuple[_State, bool]:
    """Return the state after a code point and whether that code point starts a pre-token."""
    if state == _State.TWO_TO_GO:
        return _State.ONE_TO_GO, False
    if state == _State.ONE_TO_GO:
        return _State.BETWEEN, False
    if char_class in _CONTINUATION_STATES and state in (
        _CONTINUATION_STATES[char_class],
        _State.AFTER_SPACE,
    ):
        return _CONTINUATION_STATES[char_class], False
    return _START_STATES[char_class], True


@cache
def _build_automaton() -> tuple[np.ndarray, np.ndarray]:
    """Assign an id to every composition of transition functions, starting with those of the single classes.

    Returns the composition table, indexed by `[first, second]` in order of application, and a table that
    indicates whether a character class starts a pre-token after a prefix with a given transition function.
    """
    transitions = [
        tuple(_transition(state, char_class)[0] for state in _State)
        for char_class in _CharClass
    ]
    functions = list(transitions)
    for function in functions:
        for transition in transitions:
            if (
                composed := tuple(transition[state] for state in function)
            ) not in functions:
                functions.append(composed)
    function_ids = {function: index for index, function in enumerate(functions)}
    composition_table = [
        [function_ids[tuple(second[state] for state in first)] for second in functions]
        for first in functions
    ]
    start_table = [
        [
            _transition(function[_State.BETWEEN], char_class)[1]
            for char_class in _CharClass
        ]
        for function in functions
    ]
    return np.array(composition_table, np.uint16), np.array(start_table)


def _look_up(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return table.take(rows.astype(np.intp) * table.shape[1] + columns)


def _scan(function_ids: np.ndarray, composition_table: np.ndarray) -> np.ndarray:
    """Compute an inclusive prefix scan: compose adjacent pairs, scan them recursively, then fill the even indices."""
    if len(function_ids) < 2:
        return function_ids
    even = function_ids[0::2]
    odd = function_ids[1::2]
    prefixes = function_ids.astype(composition_table.dtype)
    prefixes[1::2] = pair_prefixes = _scan(
        _look_up(composition_table, even[: len(odd)], odd), composition_table
    )
    prefixes[2::2] = _look_up(
        composition_table, pair_prefixes[: len(even) - 1], even[1:]
    )
    return prefixes


def _code_point_offsets(utf8_bytes: np.ndarray) -> np.ndarray:
    """Return the byte offset of each code point in a UTF-8 buffer."""
    return np.flatnonzero((utf8_bytes & 0xC0) != 0x80)


@cache
def _class_table() -> np.ndarray:
    """Map each code point to its class, ignoring lookahead. Uses Arrow, whose Unicode data is newer than Python's."""
    code_points = np.r_[:0xD800, 0xE000:_SEPARATOR].astype("<u4")
    utf8_bytes = np.frombuffer(
        code_points.tobytes().decode("utf-32-le").encode(), np.uint8
    )
    characters = bytes_to_texts(
        utf8_bytes, np.append(_code_point_offsets(utf8_bytes), len(utf8_bytes))
    ).cast(pa.string())
    table = np.full(_SEPARATOR + 1, _CharClass.OTHER, np.uint8)
    table[code_points[np.asarray(pc.utf8_is_alpha(characters))]] = _CharClass.LETTER
    table[code_points[np.asarray(pc.utf8_is_numeric(characters))]] = _CharClass.NUMBER
    table[_WHITE_SPACE] = _CharClass.WHITE
    table[_SEPARATOR] = _CharClass.END_OF_TEXT
    return table


def _classify(code_points: np.ndarray) -> np.ndarray:
    """Return the character class of each code point, applying lookahead. The input must end with a separator."""
    classes = _class_table().take(code_points)
    is_whitespace = classes == _CharClass.WHITE.value
    run_ends = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & (code_points[1:] != _SEPARATOR)
    )
    classes[run_ends] = np.where(
        code_points[run_ends] == ord(" "),
        _CharClass.SPACE_BEFORE_TEXT,
        _CharClass.WHITE_BEFORE_TEXT,
    )

    apostrophes = np.flatnonzero(code_points == ord("'"))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[code_points[matches + offset] == ord(letter)]
        classes[matches] = (
            _CharClass.APOSTROPHE_BEFORE_ONE
            if len(suffix) == 1
            else _CharClass.APOSTROPHE_BEFORE_TWO
        )
    return classes


def pretoken_offsets(utf8_bytes: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offset of every pre-token in concatenated UTF-8 texts, followed by their total length."""
    char_offsets = _code_point_offsets(utf8_bytes)
    code_points = np.frombuffer(
        utf8_bytes.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    classes = _classify(
        np.insert(code_points, np.searchsorted(char_offsets, text_offsets), _SEPARATOR)
    )
    composition_table, start_table = _build_automaton()
    is_pretoken_start = _look_up(
        start_table, _scan(classes, composition_table)[:-1], classes[1:]
    )
    return np.append(
        char_offsets[is_pretoken_start[classes[1:] != _CharClass.END_OF_TEXT.value]],
        len(utf8_bytes),
    )
