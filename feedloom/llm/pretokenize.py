r"""Vectorized pre-tokenization for byte-level BPE, without a regular expression.

The pieces (pre-tokens) are the successive matches of this pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each character is assigned a class, which also encodes the limited lookahead the pattern needs. A
small finite automaton over the classes then detects where each piece starts. It is not run one
character at a time: each class is a state transition function, and composition is associative, so
a doubling prefix scan gives the state at every position (Hillis and Steele, "Data Parallel
Algorithms", 1986).
"""

from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedloom.llm.arrays import binary_array

# BLANK is whitespace followed by more whitespace or the end of the text. Whitespace directly
# before any other character is LEADING_SPACE if it is U+0020, and LONE_BLANK otherwise.
# Apostrophes are classified by the length of the contraction suffix that follows.
_CLASSES = range(8)
LETTER, NUMBER, OTHER, BLANK, LEADING_SPACE, LONE_BLANK, APOSTROPHE_1, APOSTROPHE_2 = (
    _CLASSES
)
# State of the current piece. OWES_1 and OWES_2 expect one or two more letters of a contraction.
_STATES = range(8)
IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_BLANKS, AFTER_SPACE, CLOSED, OWES_1, OWES_2 = (
    _STATES
)

# Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state for `char_class` and whether the character starts a new piece."""
    if char_class == LETTER and state in (OWES_1, OWES_2):
        return (CLOSED if state == OWES_1 else OWES_1), False
    if char_class == BLANK:
        return IN_BLANKS, state != IN_BLANKS
    if char_class in (LEADING_SPACE, LONE_BLANK):
        return (AFTER_SPACE if char_class == LEADING_SPACE else CLOSED), True
    run_state = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS}.get(char_class, IN_OTHERS)
    if state in (run_state, AFTER_SPACE):
        return run_state, False
    return {APOSTROPHE_1: OWES_1, APOSTROPHE_2: OWES_2}.get(char_class, run_state), True


class _Automaton(NamedTuple):
    """Transition functions by ID. For each state s, function s maps every state to s.

    `composed` and `starts_piece` are flat lookup tables indexed by `_pack_byte_pairs` output.
    """

    of_class: np.ndarray
    composed: np.ndarray
    starts_piece: np.ndarray


def _pack_byte_pairs(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high.astype(np.uint16) << 8 | low


@cache
def _build_automaton() -> _Automaton:
    transitions = [
        tuple(_transition(state, char_class)[0] for state in _STATES)
        for char_class in _CLASSES
    ]
    functions = list(
        dict.fromkeys([(state,) * len(_STATES) for state in _STATES] + transitions)
    )
    for function in functions:
        compositions = dict.fromkeys(
            tuple(transition[state] for state in function) for transition in transitions
        )
        functions += [
            composition for composition in compositions if composition not in functions
        ]
    composed = np.zeros((256, 256), np.uint8)
    starts_piece = np.zeros((len(_STATES), 256), bool)
    for row, first in enumerate(functions):
        for column, second in enumerate(functions):
            composed[row, column] = functions.index(
                tuple(second[state] for state in first)
            )
    for state in _STATES:
        starts_piece[state, _CLASSES] = [
            _transition(state, char_class)[1] for char_class in _CLASSES
        ]
    class_function_ids = np.array(
        [functions.index(transition) for transition in transitions], np.uint8
    )
    return _Automaton(class_function_ids, composed.ravel(), starts_piece.ravel())


def _character_starts(data: np.ndarray) -> np.ndarray:
    return np.flatnonzero(data & 0xC0 != 0x80)


@cache
def _build_char_class_table() -> np.ndarray:
    code_points = np.r_[0:0xD800, 0xE000:0x110000].astype("<u4")
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    characters = binary_array(np.append(_character_starts(data), len(data)), data).cast(
        pa.string()
    )
    table = np.full(0x110000, OTHER, np.uint8)
    for char_class, predicate in (
        (NUMBER, pc.utf8_is_numeric),
        (LETTER, pc.utf8_is_alpha),
    ):
        table[code_points[predicate(characters).to_numpy(zero_copy_only=False)]] = (
            char_class
        )
    table[list(map(ord, WHITE_SPACE))] = BLANK
    return table


def _classify_code_points(code_points: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
    """Classify each code point of concatenated texts that end at the offsets in `text_ends`."""
    classes = _build_char_class_table().take(code_points)
    is_whitespace = classes == BLANK
    ends_whitespace_run = is_whitespace & ~np.roll(is_whitespace, -1)
    ends_whitespace_run[text_ends - 1] = False
    run_ends = np.flatnonzero(ends_whitespace_run)
    classes[run_ends] = np.where(
        code_points[run_ends] == ord(" "), LEADING_SPACE, LONE_BLANK
    )

    apostrophes = np.flatnonzero(code_points == ord("'"))
    n_remaining = (
        text_ends[np.searchsorted(text_ends, apostrophes, "right")] - apostrophes - 1
    )
    for suffix in CONTRACTIONS:
        is_match = n_remaining >= len(suffix)
        for offset, letter in enumerate(suffix, 1):
            is_match &= code_points.take(apostrophes + offset, mode="clip") == ord(
                letter
            )
        classes[apostrophes[is_match]] = (
            APOSTROPHE_1 if len(suffix) == 1 else APOSTROPHE_2
        )
    return classes


def _scan_prefix_states(classes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return the state before each character, using a prefix scan.

    Transitions are composed over doubling spans until every function is constant.
    """
    automaton = _build_automaton()
    function_ids = np.roll(automaton.of_class.take(classes), 1)
    function_ids[text_starts] = CLOSED
    stride = 1
    while function_ids.max() >= len(_STATES):
        function_ids[stride:] = automaton.composed.take(
            _pack_byte_pairs(function_ids[:-stride], function_ids[stride:])
        )
        stride *= 2
    return function_ids


def piece_offsets(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of all pieces of the UTF-8 texts in `data` delimited by `offsets`."""
    if not len(data):
        return np.zeros(1, np.int64)
    char_starts = _character_starts(data)
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    text_bounds = np.unique(np.searchsorted(char_starts, offsets))
    classes = _classify_code_points(code_points, text_bounds[1:])
    states = _scan_prefix_states(classes, text_bounds[:-1])
    piece_starts = np.flatnonzero(
        _build_automaton().starts_piece.take(_pack_byte_pairs(states, classes))
    )
    return np.append(char_starts[piece_starts], len(data))
