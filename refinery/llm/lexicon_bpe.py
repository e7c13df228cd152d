"""Byte-level BPE with a lexicon of the corpus's frequent words.

The words that fill most of a corpus are few. They are counted over all documents, encoded once and compiled
into a transducer, a file that every machine maps into memory once for all its tasks. Tasks look words up
there and merge only the rest. Texts are split, encoded and decoded as the tokenizers library does it.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from refinery.llm.byte_bpe import PairTable, merge_pieces
from refinery.llm.tables import kept_in_worker, stored
from refinery.llm.transducer import Transducer, compile_words
from refinery.llm.words import blocks
from refinery.workspace import new_run_dir

VOCABULARY = "byte_bpe_50k.json"
#: Most frequent words that the lexicon holds, and the length from which a word is never one of them.
LEXICON_WORDS = 50_000
LONGEST_WORD = 32
MEMO_WORDS = 300_000
LONG_PIECE = 256
GRADES_PER_DOUBLING = 16

#: A text can be cut before a single space between two other characters: no token reaches across.
_CUT = re.compile(r"(?<=\S)(?= \S)")
#: Latin letters and the punctuation behind them, which the tokenizer always splits like this.
_PLAIN_WORD = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ɏ]+)([!-&(-/:-@\[-`{-~]*)")


def _byte_characters() -> list[str]:
    """The character that stands for each byte in the vocabulary: printable ones for themselves."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = iter(range(256, 512))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


class MergeTable:
    """Vocabulary, merges and special tokens of a tokenizer file, and the exact merging of any text."""

    def __init__(self, definition: bytes):
        content = json.loads(definition)
        vocabulary, merges = content["model"]["vocab"], content["model"]["merges"]
        joined = [vocabulary[left + right] for left, right in merges]
        if joined != sorted(set(joined)):
            raise ValueError("the vocabulary's ids do not follow the order of its merges")
        self.splitter = Tokenizer.from_str(definition.decode()).pre_tokenizer
        characters = _byte_characters()
        self.byte_of = {character: byte for byte, character in enumerate(characters)}
        self.of_byte = np.array([vocabulary[character] for character in characters])
        self.base = max(vocabulary.values()) + 2
        self.merges = {vocabulary[left] * self.base + vocabulary[right]: token for (left, right), token in zip(merges, joined)}
        self.pairs = PairTable(self.merges, self.base)
        self.special = {token["content"]: token["id"] for token in content["added_tokens"]}

    def _pieces(self, word: str) -> list[bytes]:
        """The parts of a word that are merged each by itself."""
        if plain := _PLAIN_WORD.fullmatch(word):
            return [piece.encode() for piece in plain.groups() if piece]
        return [bytes(map(self.byte_of.__getitem__, piece)) for piece, _ in self.splitter.pre_tokenize_str(word)]

    def encode(self, words: list[str]) -> list[bytes]:
        """The ids of words without special tokens, as little-endian unsigned 32-bit integers."""
        pieces, ends = [], []
        for word in words:
            pieces += self._pieces(word)
            ends.append(len(pieces))
        long = {at: self._merge_long(piece) for at, piece in enumerate(pieces) if len(piece) > LONG_PIECE}
        for at in long:
            pieces[at] = b"."
        ids = merge_pieces(pieces, self.of_byte, self.pairs)
        for at, merged in long.items():
            ids[at] = merged
        return [ids[begin] if end == begin + 1 else b"".join(ids[begin:end]) for begin, end in zip([0, *ends], ends)]

    def _merge_long(self, piece: bytes) -> bytes:
        """The same merges with the pairs in a heap, so that the time grows with the length and not with its square."""
        ids: list[int | None] = self.of_byte[np.frombuffer(piece, dtype=np.uint8)].tolist()
        end = len(ids)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))

        def joined(left: int) -> int | None:
            """What the token at a place and the one behind it become."""
            if left < 0 or ids[left] is None or after[left] == end:
                return None
            return self.merges.get(ids[left] * self.base + ids[after[left]])

        waiting = [(token, at) for at in range(end) if (token := joined(at)) is not None]
        heapq.heapify(waiting)
        while waiting:
            lowest, left = heapq.heappop(waiting)
            if joined(left) != lowest:
                continue
            right = after[left]
            ids[left], ids[right], after[left] = lowest, None, after[right]
            if after[left] < end:
                before[after[left]] = left
            for changed in (before[left], left):
                if (token := joined(changed)) is not None:
                    heapq.heappush(waiting, (token, changed))
        return np.array([token for token in ids if token is not None], dtype="<u4").tobytes()


class Decoder:
    """The bytes behind each id of a tokenizer file."""

    def __init__(self, definition: bytes):
        content = json.loads(definition)
        byte_of = {character: byte for byte, character in enumerate(_byte_characters())}
        self.bytes_of = {number: bytes(map(byte_of.__getitem__, token)) for token, number in content["model"]["vocab"].items()}
        self.bytes_of |= {token["id"]: token["content"].encode() for token in content["added_tokens"]}

    def decode(self, ids: bytes) -> str:
        tokens = np.frombuffer(ids, dtype="<u4").tolist()
        return b"".join(map(self.bytes_of.__getitem__, tokens)).decode(errors="replace")


class LexiconEncoder:
    """Encodes texts, with the ids of frequent words from a transducer file."""

    def __init__(self, definition: bytes, lexicon: str):
        self.table, self.lexicon = MergeTable(definition), Transducer(SparkFiles.get(lexicon))
        self.special = re.compile("|".join(map(re.escape, sorted(self.table.special, key=len, reverse=True))) or "(?!)")
        self.memo: dict[str, bytes] = {}

    def _words(self, text: str) -> list[str]:
        if not self.special.search(text):
            return _CUT.split(text)
        words, begin = [], 0
        for token in self.special.finditer(text):
            words += [*_CUT.split(text[begin : token.start()]), token.group()]
            begin = token.end()
        return words + _CUT.split(text[begin:])

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        for begin, end in blocks(texts):
            split = [self._words(text) for text in texts[begin:end]]
            if len(self.memo) > MEMO_WORDS:
                self.memo.clear()
            new = list(set().union(*split).difference(self.memo))
            found = self.lexicon.find([word.encode() for word in new])
            self.memo.update((word, ids) for word, ids in zip(new, found) if ids is not None)
            unseen = [word for word, ids in zip(new, found) if ids is None]
            self.memo.update(zip(unseen, self.table.encode(unseen)))
            self.memo.update((token, number.to_bytes(4, "little")) for token, number in self.table.special.items())
            for words in split:
                yield b"".join(map(self.memo.__getitem__, words))


def frequent_words(docs: DataFrame, limit: int = LEXICON_WORDS) -> list[str]:
    """The most frequent words of all texts, at most `limit` of them, each behind a space.

    Words are counted over all documents, and the counts are graded. Only whole grades are taken, so the driver
    gets one row for each grade and the chosen words.
    """
    words = docs.select(F.explode(F.split("text", " ")).alias("word")).where(F.length("word").between(1, LONGEST_WORD - 1))
    grade = F.floor(F.log2("count") * GRADES_PER_DOUBLING).alias("grade")
    graded = stored(words.groupBy("word").count().where("count > 1").select("word", grade), "word-grades")
    lowest, taken = None, 0
    for row in sorted(graded.groupBy("grade").count().collect(), reverse=True):
        taken += row["count"]
        if taken > limit:
            break
        lowest = row["grade"]
    return [f" {row['word']}" for row in graded.where(F.col("grade") >= F.lit(lowest)).select("word").collect()]


def share_lexicon(docs: DataFrame, definition: bytes, limit: int = LEXICON_WORDS) -> str:
    """Compile the frequent words of documents and give every machine of the cluster the file; returns its name.

    The file lies in the shared folder, from which Spark also brings it to machines that join later.
    """
    spark, table = docs.sparkSession, MergeTable(definition)
    words = frequent_words(docs, limit) or [" "]
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{new_run_dir(spark, 'lexicon')}.words")
    file = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    file.write(bytearray(compile_words(dict(zip((word.encode() for word in words), table.encode(words))))))
    file.close()
    spark.sparkContext.addFile(path.toString())
    return path.getName()


def read_definition(path: str | None = None) -> bytes:
    """Contents of a tokenizer file; by default the byte-level one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def encode_with_lexicon(docs: DataFrame, definition: bytes, lexicon: str) -> DataFrame:
    """doc_id and `ids` (binary, little-endian unsigned 32-bit) of each text.

    Takes doc_id (long) and text; other columns are ignored. `lexicon` names a file of share_lexicon and only
    makes the work faster. Special tokens in a text are encoded as such. A NULL text is empty and has no ids.
    Repeated rows come back as often as given.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = kept_in_worker(LexiconEncoder, definition, lexicon)
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for begin, end in blocks(texts):
                rows = batch[["doc_id"]].iloc[begin:end].astype({"doc_id": "Int64"})
                yield rows.assign(ids=list(encoder.encode(texts[begin:end])))

    return docs.select("doc_id", "text").mapInPandas(encode, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, definition: bytes) -> DataFrame:
    """Rows of doc_id and `ids` with `text`, what the ids stand for, special tokens included."""

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decoder = kept_in_worker(Decoder, definition)
        for batch in batches:
            for begin, end in blocks(batch["ids"].tolist()):
                rows = batch.iloc[begin:end].astype({"doc_id": "Int64"})
                yield rows.assign(text=[decoder.decode(ids) for ids in rows["ids"]])

    return encoded.select("doc_id", "ids").mapInPandas(decode, "doc_id long, ids binary, text string")


def check_lexicon_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again: doc_id, n_tokens, ids_sha256 and decoded_sha256.

    The ids are stored in between, so that no machine runs encoders and decoders at the same time."""
    docs, definition = spark.read.parquet(f"{folder}/documents.parquet"), read_definition()
    lexicon = share_lexicon(docs, definition)
    encoded = stored(encode_with_lexicon(docs, definition, lexicon), "lexicon-ids")
    return decode_documents(encoded, definition).selectExpr(
        "doc_id", "length(ids) div 4 as n_tokens", "sha2(ids, 256) as ids_sha256", "sha2(text, 256) as decoded_sha256"
    )
