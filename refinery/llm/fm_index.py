"""A compressed full-text index over word sequences, searched backwards many sequences at a time.

The index keeps the Burrows-Wheeler transform of its words in a wavelet matrix (packed bits with one
running count per 64), and for every distinct `depth`-word window the smallest document it starts
in. Streaming a sequence from its last word to its first extends a match one word to the left per
step; once a match reaches `depth` words it is kept at that length, so each further step answers one
more window.
"""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Counts of a symbol before a position, in one packed bit per symbol bit."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self.levels = []
        for bit in reversed(range(max(1, int(alphabet - 1).bit_length()))):
            ones = ((symbols >> bit) & 1).astype(bool)
            packed = np.packbits(np.pad(ones, (0, 64 - len(ones) % 64)), bitorder="little").view(np.uint64)
            before = np.zeros(len(packed), dtype=np.int64)
            np.cumsum(np.bitwise_count(packed[:-1]), out=before[1:])
            self.levels.append((bit, packed, before, len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        self.origin = self._descend(np.arange(alphabet), np.zeros(alphabet, dtype=np.int64))

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for bit, packed, before, zeros in self.levels:
            block, offset = positions >> 6, (positions & 63).astype(np.uint64)
            below = packed[block] & ((np.uint64(1) << offset) - np.uint64(1))
            ones = before[block] + np.bitwise_count(below)
            positions = np.where((symbols >> bit) & 1, zeros + ones, positions - ones)
        return positions

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """How often each symbol stands before each position."""
        return self._descend(symbols, positions) - self.origin[symbols]


def _pair_ranks(ranks: np.ndarray, shift: int) -> tuple[np.ndarray, np.ndarray]:
    """Order positions by their rank, then by the rank `shift` further on; and the ranks that gives."""
    later = np.zeros_like(ranks)
    later[: len(ranks) - shift] = ranks[shift:]
    keys = ranks * (int(ranks.max()) + 1) + later
    order = np.argsort(keys)
    in_order = keys[order]
    merged = np.empty_like(ranks)
    merged[order] = np.cumsum(np.concatenate([[0], in_order[1:] != in_order[:-1]]))
    return merged, order


class FmIndex:
    """Index of word sequences; symbol 0 closes each sequence, and `owners` names each word's document."""

    def __init__(self, symbols: np.ndarray, owners: np.ndarray, depth: int):
        self.depth = depth
        size, alphabet = len(symbols), int(symbols.max()) + 1
        ranks, width = symbols.astype(np.int64), 1
        while width * 2 <= depth:
            ranks, _ = _pair_ranks(ranks, width)
            width *= 2
        _, order = _pair_ranks(ranks, min(depth + 1 - width, size))
        tail = np.zeros_like(ranks)
        tail[: max(size - (depth - width), 0)] = ranks[depth - width :]
        fresh = np.ones(size, dtype=bool)
        fresh[1:] = (np.diff(ranks[order]) != 0) | (np.diff(tail[order]) != 0)
        self.window_of = np.cumsum(fresh) - 1
        self.window_start = np.append(np.flatnonzero(fresh), size)
        self.first_owner = np.minimum.reduceat(owners[order], self.window_start[:-1])
        counts = np.bincount(symbols, minlength=alphabet)
        self.smaller = np.cumsum(counts) - counts
        self.transform = WaveletMatrix(symbols[order - 1], alphabet)

    def first_owners(self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each window of the sequences symbols[starts:ends], the smallest document it starts in.

        The sequences must be among the indexed ones, so that no match ever ends early. The result
        is aligned with `symbols`; positions that start no window hold -1.
        """
        found = np.full(len(symbols), -1, dtype=np.int64)
        longest_first = np.argsort(starts - ends, kind="stable")
        ends, lengths = ends[longest_first], (ends - starts)[longest_first]
        low = np.zeros(len(ends), dtype=np.int64)
        high = np.full(len(ends), len(self.window_of), dtype=np.int64)
        for step in range(int(lengths[0]) if len(lengths) else 0):
            active = int(np.searchsorted(-lengths, -step))
            at = ends[:active] - 1 - step
            word = symbols[at]
            both = self.transform.rank(np.concatenate([word, word]), np.concatenate([low[:active], high[:active]]))
            low, high = self.smaller[word] + both[:active], self.smaller[word] + both[active:]
            if step >= self.depth - 1:
                window = self.window_of[low]
                found[at] = self.first_owner[window]
                low, high = self.window_start[window], self.window_start[window + 1]
        return found
