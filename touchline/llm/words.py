"""Vectorised code point and word tokenisation for batches of texts."""

import unicodedata
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from touchline.llm.arrays import (
    RollingHash,
    lengths_to_offsets,
    get_binary_buffers,
    mix64,
)

# Kana and Chinese characters are written without spaces, so each is tokenised as a separate word.
CJK_CODE_POINTS = range(0x3040, 0xA000)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, and the offsets that delimit each text."""
    utf32_bytes = str(get_binary_buffers(texts)[0].data, "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def map_code_points(
    code_points: np.ndarray, convert: Callable[[list[str]], Sequence[int]], dtype: type
) -> np.ndarray:
    """Map each code point to a number through a lookup table. ``convert`` receives each distinct character once."""
    distinct_points = np.union1d(np.arange(256), code_points[code_points >= 256])
    lookup_table = np.zeros(distinct_points[-1] + 1, dtype)
    lookup_table[distinct_points] = convert(
        [chr(code_point) for code_point in distinct_points.tolist()]
    )
    return lookup_table.take(code_points)


def _fold_case(characters: list[str]) -> list[int]:
    """Return the lower-case code point for letters, marks and digits, and 0 for other characters."""
    return [
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LMN" else 0
        for char in characters
    ]


class TokenizedTexts:
    """Texts split into words: runs of letters, marks and digits, compared case-insensitively.

    ``starts`` and ``ends`` are word offsets into ``points``, the concatenated code points of all texts.
    ``text_bounds`` holds each text's offsets into the code points, and ``bounds`` its offsets into the words.
    """

    def __init__(self, texts: pa.Array):
        self.points, self.text_bounds = to_code_points(texts)
        folded = map_code_points(self.points, _fold_case, np.uint32)
        is_word_char = folded != 0
        is_joinable = is_word_char & (
            self.points - CJK_CODE_POINTS.start >= len(CJK_CODE_POINTS)
        )
        continues_word = np.zeros(len(is_word_char) + 1, bool)
        continues_word[1:-1] = is_joinable[1:] & is_joinable[:-1]
        continues_word[self.text_bounds] = False
        self.starts = np.flatnonzero(is_word_char & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_char & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.spelling = RollingHash(folded)
        self.hashes = mix64(self.spelling.of(self.starts, self.ends))

    def __len__(self) -> int:
        return len(self.starts)
