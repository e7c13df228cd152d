"""Packing of tokenized documents into fixed windows by the online sum-of-squares rule.

Each task packs the documents it reads, in one pass and without a shuffle. It keeps the open windows
by fill level, with the number of windows at each level in one array, and puts every document where
the sum of the squared level counts becomes smallest; that keeps the levels varied, so later documents
find a close fit. Documents longer than a window are cut into full windows first. When the input ends,
the emptiest open windows are dealt out over the gaps of the fullest, which leaves each task at most
one window with padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from string import ascii_letters, punctuation

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from refinery.llm.tables import kept_in_worker
from refinery.llm.words import blocks

WINDOW = 4096
END_ID = 2
VOCABULARY = "word_bpe_49k.json"
MEMO_WORDS = 1_000_000
WINDOWS_AT_ONCE = 1000

_ID = np.dtype("<u4")


class WordTokenizer:
    """Encodes texts word by word with a memo, for tokenizers that drop white space between pieces."""

    def __init__(self, definition: bytes, memo_words: int = MEMO_WORDS):
        self.memo_words = memo_words
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition.decode())
        self.tokenizer.encode_special_tokens = True
        self.memo: dict[str, bytes] = {}
        self.plain_words = self._splits_plain_words()

    def _splits_plain_words(self) -> bool:
        """Whether the tokenizer lower-cases ASCII letters and splits them from punctuation behind them."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if normalizer is None or splitter is None or normalizer.normalize_str(ascii_letters) != ascii_letters.lower():
            return False
        return all(splitter.pre_tokenize_str(f"word{mark}")[0][0] == "word" for mark in punctuation)

    def _learn(self, words: list[str]) -> None:
        """Add the ids of new words to the memo.

        A word of ASCII letters, perhaps with punctuation behind it, needs neither normalising nor
        splitting: its letters in lower case are one piece and the punctuation is another. Where the
        tokenizer works otherwise, it encodes every word itself.
        """
        plain, other = [], set()
        for word in words:
            letters = word.rstrip(punctuation)
            if self.plain_words and letters.isascii() and letters.isalpha():
                plain.append((word, letters.lower(), word[len(letters) :]))
                other.add(word[len(letters) :])
            else:
                other.add(word)
        other = [word for word in other if word not in self.memo]
        encoded = self.tokenizer.encode_batch_fast(other, add_special_tokens=False)
        self.memo.update((word, np.array(one.ids, dtype=_ID).tobytes()) for word, one in zip(other, encoded))
        split = self.tokenizer.model.tokenize
        for word, letters, tail in plain:
            ids = b"".join(token.id.to_bytes(_ID.itemsize, "little") for token in split(letters))
            self.memo[word] = ids + self.memo[tail]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        for begin, end in blocks(texts):
            # str.split also splits at these four control characters, which the tokenizer keeps.
            split = [
                [text] if any(mark in text for mark in "\x1c\x1d\x1e\x1f") else text.split() for text in texts[begin:end]
            ]
            if len(self.memo) > self.memo_words:
                self.memo.clear()
            self._learn(list(set().union(*split).difference(self.memo)))
            for words in split:
                yield b"".join(map(self.memo.__getitem__, words))


@dataclass
class Piece:
    """Consecutive ids of one document, from its id number `start`."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // _ID.itemsize

    def cut(self, length: int) -> tuple[Piece, Piece]:
        at = length * _ID.itemsize
        return (
            Piece(self.doc_id, self.doc_tokens, self.start, self.ids[:at]),
            Piece(self.doc_id, self.doc_tokens, self.start + length, self.ids[at:]),
        )


class Packer:
    """Open windows by fill level; yields a window's pieces as soon as it is full."""

    def __init__(self, window: int):
        self.window = window
        self.counts = np.zeros(window + 1, dtype=np.int64)
        self.open: dict[int, list[list[Piece]]] = {}

    def level_for(self, length: int) -> int:
        """The fill level (0 for a new window) that makes the sum of squared level counts smallest."""
        levels = np.flatnonzero(self.counts[: self.window - length + 1])
        levels = np.append(levels[::-1], 0)
        growth = 2 * self.counts[levels + length] + 1
        growth[levels + length == self.window] = 0
        growth -= np.where(levels > 0, 2 * self.counts[levels] - 1, 0)
        return int(levels[growth.argmin()])

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        while piece.length >= self.window:
            full, piece = piece.cut(self.window)
            yield [full]
        if not piece.length:
            return
        level = self.level_for(piece.length)
        pieces = self.open[level].pop() if level else []
        self.counts[level] -= level > 0
        pieces.append(piece)
        level += piece.length
        if level == self.window:
            yield pieces
        else:
            self.open.setdefault(level, []).append(pieces)
            self.counts[level] += 1

    def finish(self) -> Iterator[list[Piece]]:
        """Fill the gaps of the fullest windows from the emptiest ones, cutting pieces to fit."""
        left = [(level, pieces) for level in sorted(self.open) for pieces in self.open[level]]
        first = 0
        while len(left) > first:
            level, pieces = left.pop()
            while level < self.window and first < len(left):
                room, (giving, source) = self.window - level, left[first]
                piece = source.pop()
                if piece.length > room:
                    rest, piece = piece.cut(piece.length - room)
                    source.append(rest)
                pieces.append(piece)
                level += piece.length
                left[first] = (giving - piece.length, source)
                first += not source
            yield pieces


def _rows(windows: Sequence[list[Piece]], sequence_id: int) -> Iterator[tuple]:
    for number, pieces in enumerate(windows, sequence_id):
        offset = 0
        for piece in pieces:
            yield (piece.doc_id, piece.start, piece.length, piece.ids, piece.doc_tokens, number, offset)
            offset += piece.length


def read_tokenizer(path: str | None = None) -> bytes:
    """Contents of a tokenizer file; by default the word-based one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def pack_documents(
    docs: DataFrame, definition: bytes, window: int = WINDOW, end_id: int = END_ID, memo_words: int = MEMO_WORDS
) -> DataFrame:
    """Tokenize documents, close each with `end_id` and pack them into windows of at most `window` ids.

    Takes `doc_id` (long) and `text`; other columns are ignored. Returns one row per piece: doc_id,
    start (the document's ids before it), length, ids (binary, little-endian unsigned 32-bit),
    doc_tokens, sequence_id and offset (position in the window, without gaps). A NULL or empty text is
    its end id alone; repeated rows are packed as often as they come. Windows are filled within a task,
    so sequence ids are unique but not consecutive. A Python worker keeps the ids of up to `memo_words` words,
    at about 200 bytes each; fewer save memory and cost time.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, packer = kept_in_worker(WordTokenizer, definition, memo_words), Packer(window)
        end = np.array([end_id], dtype=_ID).tobytes()
        next_id = TaskContext.get().partitionId() << 40
        columns = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

        def frame(windows: Sequence[list[Piece]]) -> pd.DataFrame:
            return pd.DataFrame(list(_rows(windows, next_id)), columns=columns).astype({"doc_id": "Int64"})

        for batch in batches:
            full = []
            texts = batch["text"].fillna("").tolist()
            for doc_id, ids in zip(batch["doc_id"].astype("Int64"), tokenizer.encode(texts)):
                ids += end
                full.extend(packer.add(Piece(doc_id, len(ids) // _ID.itemsize, 0, ids)))
            yield frame(full)
            next_id += len(full)
        for last in batched(packer.finish(), WINDOWS_AT_ONCE):
            yield frame(last)
            next_id += len(last)

    return docs.select("doc_id", "text").mapInPandas(
        pack, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Where packing puts every piece of every document, with a checksum of the piece's ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pack_documents(docs, read_tokenizer()).selectExpr(
        "doc_id", "start", "length", "crc32(ids) as ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
