"""Represent a batch of texts as one code point array for vectorized word tokenization and hashing."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa

from twinsite.llm.batches import SLICE_BYTES, sizes_to_offsets, to_python_strings

LETTER = 1
CAPITAL = 2
MARK = 4
DIGIT = 8
PUNCTUATION = 16

_KIND_BY_CATEGORY = {
    "L": LETTER,
    "M": MARK,
    "N": DIGIT,
    "P": PUNCTUATION,
    "S": PUNCTUATION,
}
# There are no letters, numbers or punctuation beyond the first four Unicode planes.
_CLASSIFIED_CODE_POINTS = 0x40000
_HASH_BASE = 0x9E3779B97F4A7C15


class CharacterBatch:
    """Concatenated texts, with a newline before each text and after the last.

    ``bounds`` holds the offsets of those newlines, so no row is ever empty and no word spans two rows.
    ``lowered`` holds the lowercased code points.
    """

    def __init__(self, texts: pa.Array) -> None:
        strings = to_python_strings(texts)
        code_points = np.frombuffer(
            "\n".join(["", *strings, ""]).encode("utf-32-le"), "<u4"
        ).astype(np.intp)
        kind_table, lowercase_table = _code_point_tables()
        self.bounds = sizes_to_offsets(
            np.fromiter(map(len, strings), np.int64, len(strings)) + 1
        )
        self.kinds = kind_table.take(code_points)
        self.lowered = lowercase_table.take(code_points)

    def are(self, kind_flags: int) -> np.ndarray:
        """Return a boolean mask of the characters that match any of ``kind_flags``."""
        return (self.kinds & kind_flags) != 0

    def count(self, positions: np.ndarray) -> np.ndarray:
        """Count the positions in each row. ``positions`` must be sorted in ascending order."""
        return np.diff(np.searchsorted(positions, self.bounds))


def word_spans(is_word_char: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of true values. The first and last values must be false."""
    boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
    return boundaries[::2], boundaries[1::2]


class SpanHasher:
    """Compute a 64-bit polynomial hash of any code point span in constant time, after one prefix-sum pass."""

    def __init__(self, code_points: np.ndarray) -> None:
        powers, self._inverse_powers = _hash_base_powers(
            max(len(code_points), SLICE_BYTES).bit_length()
        )
        self._sums = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum(code_points * powers[: len(code_points)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@lru_cache(maxsize=1)
def _hash_base_powers(size_bits: int) -> tuple[np.ndarray, ...]:
    """Return the powers of the hash base and of its inverse modulo 2**64."""
    return tuple(
        np.cumprod(np.full(1 << size_bits, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )


@cache
def _code_point_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables for the character class flags and lowercase form of every code point."""
    categories = np.array(
        list(map(unicodedata.category, map(chr, range(_CLASSIFIED_CODE_POINTS))))
    )
    kind_table = np.zeros(sys.maxunicode + 1, np.uint8)
    for major_category, kind in _KIND_BY_CATEGORY.items():
        kind_table[np.flatnonzero(categories.astype("U1") == major_category)] = kind
    capitals = np.flatnonzero((categories == "Lu") | (categories == "Lt"))
    kind_table[capitals] |= CAPITAL
    lowercase_table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    lowercase_table[capitals] = [ord(chr(capital).lower()[0]) for capital in capitals]
    return kind_table, lowercase_table
