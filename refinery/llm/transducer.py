"""A minimal acyclic transducer from words to token ids, kept in one flat file that processes can share.

Words are paths through states that branch at each byte, and words with equal endings share the states of
those endings. Every step carries a number; along a word's path the numbers add up to the word's place in
the list of id sequences.
"""

from __future__ import annotations

from itertools import takewhile

import numpy as np


def compile_words(words: dict[bytes, bytes]) -> bytes:
    """The transducer of at least one word and their ids (little-endian unsigned 32-bit), as a flat file."""
    known: dict[tuple, int] = {}
    below: list[int] = []
    # States along the last word, each with its finished steps; a state is numbered once no word can add to it.
    path: list[list] = [[False, []]]

    def finish(length: int, last: bytes) -> None:
        while len(path) > length + 1:
            final, steps = path.pop()
            state = known.setdefault((final, tuple(steps)), len(below))
            if state == len(below):
                below.append(final + sum(below[target] for _, target in steps))
            path[-1][1].append((last[len(path) - 1], state))

    last = b""
    ordered = sorted(words)
    for word in ordered:
        shared = sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(word, last)))
        finish(shared, last)
        path += [[False, []] for _ in word[shared:]]
        path[-1][0], last = True, word
    finish(0, last)
    known[path[0][0], tuple(path[0][1])] = len(below)

    keys, targets, numbers, final = [], [], [], []
    for (is_final, steps), state in known.items():
        place = int(is_final)
        final.append(place)
        for byte, target in steps:
            keys.append(state << 8 | byte)
            targets.append(target)
            numbers.append(place)
            place += below[target]
    first = np.cumsum([0, *(len(words[word]) for word in ordered)])
    parts = [np.array(part, dtype="<i8") for part in (keys, targets, numbers, final, first)]
    sizes = np.array([len(part) for part in parts], dtype="<i8")
    return b"".join([*(part.tobytes() for part in (sizes, *parts)), *(words[word] for word in ordered)])


class Transducer:
    """Looks many words up at once in a file that compile_words made; the file is mapped, not read."""

    def __init__(self, path: str):
        data = np.memmap(path, mode="r")
        sizes = data[:40].view("<i8")
        *parts, ids = np.split(data, np.cumsum([40, *(sizes * 8)]))[1:]
        self.keys, self.targets, self.numbers, self.final, self.first = (part.view("<i8") for part in parts)
        self.ids = memoryview(ids)

    def find(self, words: list[bytes]) -> list[bytes | None]:
        """The ids of each word, or None for words that were not compiled."""
        found: list[bytes | None] = [None] * len(words)
        text = np.frombuffer(b"".join(words), dtype=np.uint8)
        lengths = np.array([len(word) for word in words], dtype=np.int64)
        at = np.cumsum(lengths) - lengths
        word = np.arange(len(words))
        state, place = np.full(len(words), len(self.final) - 1), np.zeros(len(words), dtype=np.int64)
        while len(word):
            ended = lengths[word] == 0
            whole = ended & (self.final[state] == 1)
            number = place[whole]
            for i, begin, end in zip(word[whole].tolist(), self.first[number].tolist(), self.first[number + 1].tolist()):
                found[i] = bytes(self.ids[begin:end])
            word, state, place = word[~ended], state[~ended], place[~ended]
            key = state << 8 | text[at[word]]
            step = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            going = self.keys[step] == key
            word, step = word[going], step[going]
            state, place = self.targets[step], place[going] + self.numbers[step]
            at[word] += 1
            lengths[word] -= 1
        return found
