"""Words of a text and 64-bit hashes of them, computed over whole arrays.

A word is a run of bytes other than the six ASCII white-space characters.
Texts are handled as UTF-8 bytes, in pieces, so that memory stays bounded
however long a text is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

PIECE_BYTES = 1 << 20

# White space after a visible character: every tokenizer separates words there.
_BREAK = re.compile(rb"(?<=[!-~])[ \t-\r]")
# Whether a byte belongs to a word: anything but ASCII white space, or letters,
# digits and all bytes of characters beyond ASCII.
VISIBLE = np.ones(256, bool)
VISIBLE[[9, 10, 11, 12, 13, 32]] = False
LETTERS = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])

# Odd multiplier of the rolling hash and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def pieces(text: bytes, size: int = PIECE_BYTES) -> Iterator[bytes]:
    """``text`` cut at white space into pieces of about ``size`` bytes."""
    start = 0
    while start < len(text):
        found = _BREAK.search(text, start + size)
        end = found.start() if found else len(text)
        yield text[start:end]
        start = end


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64."""
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


class PowerTable:
    """Powers of the hash base and of its inverse, grown when a longer text comes."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            self.up, self.down = _powers(_BASE, size), _powers(_INVERSE, size)
        return self.up, self.down


_POWERS = PowerTable()


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads the entropy of each value over all its bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def rolling(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rabin-Karp hashes of the slices ``values[start:end]``.

    One running sum of ``value * base**i`` serves every slice: the difference
    at its ends, divided by the power at its start, depends on its content only.
    """
    up, down = _POWERS.get(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values.astype(np.uint64) * up[: len(values)], out=total[1:])
    return mixed((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_bounds(piece: bytes, inside_word: np.ndarray = VISIBLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of ``piece`` as an array, and where its words start and end."""
    data = np.frombuffer(piece, np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = inside_word[data]
    edges = np.diff(inside)
    return data, np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word of ``text``, in order."""
    out = []
    for piece in pieces(text):
        data, starts, ends = word_bounds(piece)
        out.append(rolling(data.astype(np.uint64) + np.uint64(1), starts, ends))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)
