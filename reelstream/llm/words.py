"""Words of many texts at once: boundaries and 64-bit hashes as numpy arrays.

Texts stay in the Arrow buffer they arrived in. A word is a run of bytes that a
256-entry table marks, so any pattern of the form ``[^...]+`` over ASCII
separators works on UTF-8 bytes directly. Hashes are polynomials over random
byte values modulo 2**64, taken as differences of a running sum, so their cost
does not depend on the number or the length of the words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from reelstream.functions.shipping import ship_by_value

ship_by_value(__name__)

WHITE_SPACE = b" \t\n\v\f\r"
PIECE_BYTES = 1 << 20
GROUP_BYTES = 4 << 20
BYTE_STEP = 0x9E3779B97F4A7C13
WORD_STEP = 0xC2B2AE3D27D4EB4B


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def byte_table(members: bytes, inside: bool = True) -> np.ndarray:
    """A table that is ``inside`` for the given bytes and the opposite for others."""
    table = np.full(256, not inside)
    table[list(members)] = inside
    return table


IN_WORD = byte_table(WHITE_SPACE, inside=False)


def powers(step: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``step**i`` and its inverse modulo 2**64 for i < n."""
    out = []
    for base in (step, pow(step, -1, 1 << 64)):
        p = np.full(n, base, dtype=np.uint64)
        p[:1] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


@dataclass
class Words:
    """Words of consecutive texts: word i is ``data[starts[i]:ends[i]]``; text j has words ``first[j]:first[j + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """One 64-bit hash for each word, equal for equal bytes."""
        out = np.empty(len(self.starts), dtype=np.uint64)
        lo, n = 0, len(self.starts)
        up, down = powers(BYTE_STEP, PIECE_BYTES)
        while lo < n:
            base = self.starts[lo]
            hi = max(lo + 1, int(np.searchsorted(self.ends, base + PIECE_BYTES, side="right")))
            piece = self.data[base:self.ends[hi - 1]]
            if len(piece) > len(up):
                up, down = powers(BYTE_STEP, len(piece))
            total = np.zeros(len(piece) + 1, dtype=np.uint64)
            np.cumsum(BYTE_VALUES[piece] * up[:len(piece)], out=total[1:])
            s, e = self.starts[lo:hi] - base, self.ends[lo:hi] - base
            out[lo:hi] = mix((total[e] - total[s]) * down[s])
            lo = hi
        return out

    def per_text(self, of_byte: np.ndarray) -> np.ndarray:
        """Sum of a byte table's values over each text."""
        total = np.zeros(len(self.data) + 1, dtype=np.int64)
        np.cumsum(of_byte[self.data], out=total[1:])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


def range_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, step: int = WORD_STEP) -> np.ndarray:
    """Hash of the word hashes ``words[s:e]`` for each pair of ``starts`` and ``ends``."""
    up, down = powers(step, len(words) + 1)
    total = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * up[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def window_hashes(words: np.ndarray, size: int, step: int = WORD_STEP) -> np.ndarray:
    """Hash of each run of ``size`` consecutive word hashes (none when there are fewer words)."""
    n = max(0, len(words) - size + 1)
    return range_hashes(words, slice(0, n), slice(size, size + n), step)


def find_words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = IN_WORD) -> Words:
    """Words of the texts ``data[offsets[j]:offsets[j + 1]]``; no word crosses a text's end."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = in_word[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    ends = np.zeros(len(data) + 1, dtype=bool)
    ends[1:] = inside[:-1] & ~inside[1:]
    joined = offsets[1:-1]
    joined = joined[(joined > 0) & (joined < len(data))]
    starts[joined] |= inside[joined]
    ends[joined] |= inside[joined - 1]
    at = np.flatnonzero(starts[:-1])
    return Words(data, offsets, at, np.flatnonzero(ends), np.searchsorted(at, offsets))


def text_groups(texts: pa.Array, limit: int = GROUP_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive texts of about ``limit`` bytes together: (from row, to row, bytes, offsets). Null texts are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.empty(0, dtype=np.uint8)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, side="right")) - 1)
        yield lo, hi, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
        lo = hi
