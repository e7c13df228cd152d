"""Byte-level BPE encoding and decoding with padded numpy matrices.

Pieces of text are grouped by length into matrices, one row per piece, padded to the group's width.
Each round, every row merges its leftmost pair of lowest rank, found through a hash table of pairs;
the row then closes up over the merged token, and rows without a pair left leave the matrix.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession

from refinery.llm.tables import kept_in_worker
from refinery.llm.words import blocks

#: How the vocabulary's tokenizer splits a text into pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"

MEMO_PIECES = 300_000
MATRIX_ROWS = 16_384
WIDEST_ROW = 256
_NONE = np.int64(2**40)


class PairTable:
    """Rank of each pair of tokens whose joined bytes are a token; a hash table with linear probing."""

    def __init__(self, pairs: dict[int, int], base: int):
        """pairs: left * base + right and the joined token for each pair; base is above all tokens by one at least."""
        self.base = base
        self.bits = max(len(pairs), 1).bit_length() + 2
        self.keys = np.full(1 << self.bits, -1, dtype=np.int64)
        self.ranks = np.full(1 << self.bits, _NONE)
        keys = np.fromiter(pairs, np.int64, len(pairs))
        slots = self._slots(keys)
        while len(keys):
            free = self.keys[slots] < 0
            self.keys[slots[free]] = keys[free]
            left = self.keys[slots] != keys
            keys, slots = keys[left], (slots[left] + 1) % len(self.keys)
        placed = np.flatnonzero(self.keys >= 0)
        self.ranks[placed] = [pairs[key] for key in self.keys[placed].tolist()]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.base + right
        slots = self._slots(keys)
        found = self.ranks[slots].copy()
        open_ = np.flatnonzero(self.keys[slots] != keys)
        found[open_] = _NONE
        open_ = open_[self.keys[slots[open_]] >= 0]
        while len(open_):
            slots[open_] = (slots[open_] + 1) % len(self.keys)
            at = self.keys[slots[open_]]
            hit = at == keys[open_]
            found[open_[hit]] = self.ranks[slots[open_[hit]]]
            open_ = open_[~hit & (at >= 0)]
        return found


def merge_pieces(pieces: list[bytes], of_byte: np.ndarray, pairs: PairTable) -> list[bytes]:
    """Ids of each piece, a few bytes long, after all merges of its pairs."""
    merged: list[bytes] = [b""] * len(pieces)
    by_width: dict[int, list[int]] = {}
    for i, piece in enumerate(pieces):
        by_width.setdefault(1 << (len(piece) - 1).bit_length(), []).append(i)
    for width, members in by_width.items():
        for begin in range(0, len(members), MATRIX_ROWS):
            rows = members[begin : begin + MATRIX_ROWS]
            for i, ids in zip(rows, _merge_rows([pieces[i] for i in rows], width, of_byte, pairs)):
                merged[i] = ids
    return merged


def _merge_rows(pieces: list[bytes], width: int, of_byte: np.ndarray, pairs: PairTable) -> list[bytes]:
    pad = pairs.base - 1
    padded = np.frombuffer(b"".join(piece.ljust(width, b"\0") for piece in pieces), dtype=np.uint8).reshape(-1, width)
    lengths = np.array([len(piece) for piece in pieces])
    ids = np.where(np.arange(width) < lengths[:, None], of_byte[padded], pad)
    ids = np.concatenate([ids, np.full((len(ids), 1), pad)], axis=1)
    ranks = pairs.lookup(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
    done, rows = ids.copy(), np.arange(len(ids))
    while len(rows):
        at = ranks.argmin(axis=1)
        each = np.arange(len(rows))
        merged = ranks[each, at]
        going = merged < _NONE
        if not going.all():
            done[rows[~going], : ids.shape[1]] = ids[~going]
            done[rows[~going], ids.shape[1] :] = pad
            rows, ids, ranks, at, merged = rows[going], ids[going], ranks[going], at[going], merged[going]
            each = np.arange(len(rows))
            if not len(rows):
                break
        ids[each, at] = merged
        keep = np.arange(ids.shape[1] - 1)
        ids = np.take_along_axis(ids, keep + (keep > at[:, None]), axis=1)
        keep = keep[:-1]
        ranks = np.take_along_axis(ranks, keep + (keep >= at[:, None]), axis=1)
        for left in (at - 1, at):
            there = np.flatnonzero((left >= 0) & (left < ranks.shape[1]))
            ranks[there, left[there]] = pairs.lookup(ids[there, left[there]], ids[there, left[there] + 1])
        if not ranks.shape[1]:
            done[rows, : ids.shape[1]] = ids
            done[rows, ids.shape[1] :] = pad
            break
    counts = (done != pad).sum(axis=1).tolist()
    data = done.astype("<u4")
    return [data[i, :count].tobytes() for i, count in enumerate(counts)]


class ByteBpe:
    """Encodes and decodes texts by a rank file: one base64 token and its rank per line."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.of_byte = np.array([self.ranks[bytes([byte])] for byte in range(256)], dtype=np.int64)
        self.split = regex.compile(SPLIT_PATTERN)
        self.memo: dict[str, bytes] = {}

    @cached_property
    def pairs(self) -> PairTable:
        base, ranks = max(self.ranks.values()) + 2, self.ranks
        pairs = {
            ranks[token[:cut]] * base + ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        return PairTable(pairs, base)

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        for begin, end in blocks(texts):
            split = [self.split.findall(text) for text in texts[begin:end]]
            if len(self.memo) > MEMO_PIECES:
                self.memo.clear()
            new = list(set().union(*split).difference(self.memo))
            self.memo.update(zip(new, self.encode_pieces([piece.encode() for piece in new])))
            for pieces in split:
                yield b"".join(map(self.memo.__getitem__, pieces))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece; a piece that is itself a token is that token."""
        encoded: list[bytes] = [b""] * len(pieces)
        left = []
        for i, piece in enumerate(pieces):
            if (rank := self.ranks.get(piece)) is not None:
                encoded[i] = rank.to_bytes(4, "little")
            elif len(piece) > WIDEST_ROW:
                encoded[i] = np.array(self._merge_long(piece), dtype="<u4").tobytes()
            else:
                left.append(i)
        for i, ids in zip(left, merge_pieces([pieces[i] for i in left], self.of_byte, self.pairs)):
            encoded[i] = ids
        return encoded

    def _merge_long(self, piece: bytes) -> list[int]:
        """The same merges for one very long piece, with a heap of pairs instead of a matrix row."""
        ids: list[int | None] = self.of_byte[np.frombuffer(piece, dtype=np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        joined = {}

        def rank(left: int) -> int | None:
            right = after[left]
            if right >= len(ids):
                return None
            pair = (ids[left], ids[right])
            if pair not in joined:
                joined[pair] = self.ranks.get(self.tokens[pair[0]] + self.tokens[pair[1]])
            return joined[pair]

        heap = [(found, left) for left in range(len(ids)) if (found := rank(left)) is not None]
        heapq.heapify(heap)
        while heap:
            lowest, left = heapq.heappop(heap)
            if ids[left] is None or rank(left) != lowest:
                continue
            right = after[left]
            ids[left], ids[right], after[left] = lowest, None, after[right]
            if after[left] < len(ids):
                before[after[left]] = left
            for changed in (before[left], left):
                if changed >= 0 and (found := rank(changed)) is not None:
                    heapq.heappush(heap, (found, changed))
        return [token for token in ids if token is not None]


def read_rank_file(path: str | None = None) -> bytes:
    """Contents of a rank file; by default the multilingual one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """doc_id and `ids` (binary, little-endian unsigned 32-bit) of each text; a NULL text is empty."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = kept_in_worker(ByteBpe, rank_file)
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for begin, end in blocks(texts):
                rows = batch[["doc_id"]].iloc[begin:end].astype({"doc_id": "Int64"})
                yield rows.assign(ids=list(codec.encode(texts[begin:end])))

    return docs.select("doc_id", "text").mapInPandas(encode, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """The rows of encode_documents with `bytes`, the UTF-8 bytes that the ids stand for."""

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = kept_in_worker(ByteBpe, rank_file)
        for batch in batches:
            for begin, end in blocks(batch["ids"].tolist()):
                rows = batch.iloc[begin:end].astype({"doc_id": "Int64"})
                yield rows.assign(bytes=[codec.decode(ids) for ids in rows["ids"]])

    return encoded.select("doc_id", "ids").mapInPandas(decode, "doc_id long, ids binary, bytes binary")


def check_byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again: doc_id, n_tokens, ids_sha256 and decoded_sha256."""
    rank_file = read_rank_file()
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return decode_documents(encode_documents(docs, rank_file), rank_file).selectExpr(
        "doc_id", "length(ids) div 4 as n_tokens", "sha2(ids, 256) as ids_sha256", "sha2(bytes, 256) as decoded_sha256"
    )
