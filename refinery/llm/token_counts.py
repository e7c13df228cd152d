"""Token counts of a unigram vocabulary without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at each character, and a dynamic
programme carries only the best score and its number of pieces. Ties go to the piece that starts
first, as the tokenizer's own search does, and a character without a piece of its own counts as its
UTF-8 bytes at a penalty below the lowest score.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from refinery.llm.tables import kept_in_worker

VOCABULARY = "piece_bpe_32k.model"
SPACE = "▁"
UNKNOWN_PENALTY = 10.0
MEMO_STRETCHES = 500_000

#: No piece holds a space after another character, so a text can be cut before each run of spaces.
_STRETCH = re.compile(" *[^ ]+| +")


class PieceCounter:
    """Counts the pieces of the best segmentation under a model's piece scores."""

    def __init__(self, model: bytes):
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        special = (pieces.is_byte, pieces.is_control, pieces.is_unknown, pieces.is_unused)
        usable = [i for i in range(pieces.get_piece_size()) if not any(test(i) for test in special)]
        self.automaton = ahocorasick.Automaton()
        for i in usable:
            piece = pieces.id_to_piece(i)
            if SPACE in piece.lstrip(SPACE):
                raise ValueError(f"piece {piece!r} has a space inside; texts can't be cut at spaces")
            self.automaton.add_word(piece, (len(piece), pieces.get_score(i)))
        self.automaton.make_automaton()
        self.unknown = min(pieces.get_score(i) for i in usable) - UNKNOWN_PENALTY
        self.memo: dict[str, tuple[int, float]] = {}

    def best(self, stretch: str) -> tuple[int, float]:
        """Pieces and score of the best segmentation of a stretch of text."""
        text = stretch.replace(" ", SPACE)
        scores, counts = [0.0], [0]
        matches = self.automaton.iter(text)
        match = next(matches, None)
        for end, char in enumerate(text):
            best, count, alone = None, 0, False
            while match is not None and match[0] == end:
                length, score = match[1]
                alone |= length == 1
                score += scores[end + 1 - length]
                if best is None or score > best:
                    best, count = score, counts[end + 1 - length] + 1
                match = next(matches, None)
            if not alone and (best is None or scores[end] + self.unknown > best):
                best, count = scores[end] + self.unknown, counts[end] + len(char.encode())
            scores.append(best)
            counts.append(count)
        return counts[-1], scores[-1]

    def count(self, text: str) -> tuple[int, float]:
        """Pieces and score of a whole text, which gets a leading space unless it is empty."""
        if not text:
            return 0, 0.0
        found = []
        for stretch in _STRETCH.findall(" " + text):
            if (known := self.memo.get(stretch)) is None:
                if len(self.memo) > MEMO_STRETCHES:
                    self.memo.clear()
                known = self.memo[stretch] = self.best(stretch)
            found.append(known)
        counts, scores = zip(*found)
        return sum(counts), sum(scores)


def read_model(path: str | None = None) -> bytes:
    """Contents of a piece model; by default the one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def with_token_counts(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id, n_tokens and log_score (the best segmentation's summed piece scores) of each text.

    Takes `doc_id` (long) and `text`; other columns are ignored. A NULL or empty text has no tokens;
    every row given comes back once.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = kept_in_worker(PieceCounter, model)
        for batch in batches:
            found = [counter.count(text) for text in batch["text"].fillna("")]
            result = pd.DataFrame(found, columns=["n_tokens", "log_score"]).astype({"n_tokens": "int64", "log_score": "float64"})
            result.insert(0, "doc_id", batch["doc_id"].astype("Int64").array)
            yield result

    return docs.select("doc_id", "text").mapInPandas(count, "doc_id long, n_tokens long, log_score double")


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under a unigram reading of the piece vocabulary, to budget training."""
    return with_token_counts(spark.read.parquet(f"{folder}/documents.parquet"), read_model())
