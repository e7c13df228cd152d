"""Words of whole texts as numpy arrays, for operators that hash or compare word sequences.

A word is a run of characters other than the space and the control characters from tab to carriage
return. A block holds several texts at once, so every step is one vectorised pass over its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

BLOCK_BYTES = 1 << 21

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


class SpanHasher:
    """Hashes any span of a sequence of 64-bit codes in constant time from running sums.

    A span's hash is the polynomial of its codes in an odd base, modulo 2**64, so it depends on the
    span's content and length only, not on where the span stands.
    """

    _powers = np.ones(1, dtype=np.uint64)
    _inverses = np.ones(1, dtype=np.uint64)

    def __init__(self, codes: np.ndarray):
        self._grow(len(codes) + 1)
        self._sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * self._powers[: len(codes)], out=self._sums[1:])

    @classmethod
    def _grow(cls, size: int) -> None:
        if len(cls._powers) < size:
            for name, base in (("_powers", _BASE), ("_inverses", pow(_BASE, -1, 2**64))):
                table = np.full(size, base, dtype=np.uint64)
                table[0] = 1
                setattr(cls, name, np.multiply.accumulate(table))

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sums = (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
        return mix(sums + (ends - starts).astype(np.uint64))


@dataclass
class WordBlock:
    """Several texts: their joined bytes, each word's byte range, and each text's range of words."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    first_word: np.ndarray

    def codes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return SpanHasher(_BYTE_CODES[np.frombuffer(self.data, dtype=np.uint8)]).spans(self.starts, self.ends)


def word_block(texts: list[bytes]) -> WordBlock:
    """Find the words of several UTF-8 texts."""
    data = b" ".join([*texts, b""])
    apart = _SEPARATOR[np.frombuffer(data, dtype=np.uint8)]
    change = np.flatnonzero(np.diff(apart, prepend=True))
    starts, ends = change[::2], change[1::2]
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return WordBlock(data, starts, ends, np.searchsorted(starts, text_starts))


def blocks(texts: list[bytes] | list[str], limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Cut a list of texts into ranges of about `limit` bytes; a longer text is a range of its own."""
    begin, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield begin, i
            begin, size = i, 0
        size += len(text) + 1
    if begin < len(texts):
        yield begin, len(texts)
