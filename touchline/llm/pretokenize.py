r"""Split texts into pre-tokens for byte-level BPE without using a regular expression.

The pre-tokens are the matches of ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
Once characters are classified using lookahead, an eight-state finite-state machine finds these matches. Each
character defines a state transition function. Function composition is associative, so a prefix scan (Ladner and
Fischer, JACM 1980) computes the state at every character in a logarithmic number of array operations.
"""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from touchline.llm.arrays import binary_array, get_binary_buffers
from touchline.llm.words import to_code_points, map_code_points

CONTRACTIONS = ("s", "t", "m", "d", "re", "ve", "ll")
# Unicode whitespace characters outside the separator (Z) categories.
WHITESPACE_CONTROL_CHARS = "\t\n\v\f\r\x85"

# Character classes. LEADING_SPACE and LAST_BLANK directly precede a non-whitespace character. APOSTROPHE_1 and
# APOSTROPHE_2 start a one-letter and a two-letter contraction respectively.
CHAR_CLASSES = (
    LETTER,
    DIGIT,
    OTHER,
    BLANK,
    LEADING_SPACE,
    LAST_BLANK,
    APOSTROPHE_1,
    APOSTROPHE_2,
) = range(8)
# States. Each of the first four represents a run of the character class with the same value.
STATES = (
    IN_LETTERS,
    IN_DIGITS,
    IN_OTHERS,
    IN_BLANKS,
    AFTER_SPACE,
    CLOSED,
    ONE_TO_GO,
    TWO_TO_GO,
) = range(8)


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state for a character of this class, and whether the character starts a pre-token."""
    if char_class in (LEADING_SPACE, LAST_BLANK):
        return (AFTER_SPACE if char_class == LEADING_SPACE else CLOSED), True
    if char_class == LETTER and state in (ONE_TO_GO, TWO_TO_GO):
        return (CLOSED if state == ONE_TO_GO else ONE_TO_GO), False
    if char_class in (APOSTROPHE_1, APOSTROPHE_2):
        if state in (IN_OTHERS, AFTER_SPACE):
            return IN_OTHERS, False
        return (ONE_TO_GO if char_class == APOSTROPHE_1 else TWO_TO_GO), True
    return char_class, state not in (char_class, AFTER_SPACE)


class Pretokenizer:
    """Splits texts using a precomputed composition table of all transition functions a string can produce."""

    def __init__(self):
        functions = [
            tuple(_transition(state, char_class)[0] for state in STATES)
            for char_class in CHAR_CLASSES
        ]
        # Compute the closure under composition: the list grows during iteration until no new function appears.
        for first in functions:
            for second in functions[: len(CHAR_CLASSES)]:
                if (composed := _then(first, second)) not in functions:
                    functions.append(composed)
        self._composed = np.array(
            [[functions.index(_then(a, b)) for b in functions] for a in functions],
            np.uint16,
        )
        self._opens = np.array(
            [
                [_transition(fn[CLOSED], char_class)[1] for char_class in CHAR_CLASSES]
                for fn in functions
            ]
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the pre-tokens of all texts as byte slices, and the offsets that delimit each text's pre-tokens."""
        code_points, text_offsets = to_code_points(texts)
        classes = _classify_characters(code_points, text_offsets)
        # Shift by one, since a character's input state depends on those before it. Each text starts in state CLOSED.
        prev_classes = np.concatenate([np.zeros(1, np.uint16), classes])
        prev_classes[text_offsets] = LAST_BLANK
        starts = np.flatnonzero(
            self._opens.take(
                self._scan(prev_classes[:-1]) * len(CHAR_CLASSES) + classes
            )
        )
        data, _ = get_binary_buffers(texts)
        char_offsets = np.flatnonzero((data & 0xC0) != 0x80)
        return binary_array(
            data, np.append(char_offsets[starts], len(data))
        ), np.searchsorted(starts, text_offsets)

    def _scan(self, functions: np.ndarray) -> np.ndarray:
        """Compute an inclusive prefix scan: compose adjacent pairs, scan them recursively, then fill in the rest."""
        if len(functions) < 2:
            return functions
        prefixes = functions.copy()
        prefixes[1::2] = self._scan(self._compose(functions[:-1:2], functions[1::2]))
        prefixes[2::2] = self._compose(prefixes[1:-1:2], functions[2::2])
        return prefixes

    def _compose(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._composed.take(first * len(self._composed) + second)


def _then(first: tuple[int, ...], second: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _get_base_classes(characters: list[str]) -> np.ndarray:
    """Classify characters without lookahead.

    Letters and digits are detected with Arrow, whose Unicode tables are newer than Python's.
    """
    is_blank = [
        char in WHITESPACE_CONTROL_CHARS or unicodedata.category(char)[0] == "Z"
        for char in characters
    ]
    is_letter, is_digit = (
        fn(pa.array(characters)).to_pylist()
        for fn in (pc.utf8_is_alpha, pc.utf8_is_numeric)
    )
    return np.select(
        [np.array(is_blank), np.array(is_letter), np.array(is_digit)],
        [BLANK, LETTER, DIGIT],
        OTHER,
    )


def _classify_characters(
    code_points: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Classify every character, looking up to two characters ahead within the same text."""
    classes = map_code_points(code_points, _get_base_classes, np.uint8)
    is_non_blank = np.append(classes != BLANK, False)
    is_non_blank[text_offsets] = False
    last_blanks = np.flatnonzero((classes == BLANK) & is_non_blank[1:])
    classes[last_blanks] = np.where(
        code_points[last_blanks] == ord(" "), LEADING_SPACE, LAST_BLANK
    )

    apostrophes = np.flatnonzero(code_points == ord("'"))
    remaining_chars = (
        text_offsets[np.searchsorted(text_offsets, apostrophes, "right")]
        - apostrophes
        - 1
    )
    for suffix in CONTRACTIONS:
        matches = apostrophes[remaining_chars >= len(suffix)]
        for offset, letter in enumerate(suffix, 1):
            matches = matches[code_points[matches + offset] == ord(letter)]
        classes[matches] = APOSTROPHE_1 if len(suffix) == 1 else APOSTROPHE_2
    return classes
