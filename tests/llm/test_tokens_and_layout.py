"""Tokenizers against their own libraries, and the layout of packed windows and shards."""

import json
import os
from zlib import crc32

import numpy as np
import tiktoken
from tokenizers import Tokenizer, models

from refinery.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, decode_documents, encode_documents, read_rank_file
from refinery.llm.packing import VOCABULARY, WordTokenizer, pack_documents, read_tokenizer
from refinery.llm.sharding import shard_documents
from refinery.llm.token_counts import PieceCounter, read_model, with_token_counts

TEXTS = [
    "Plain words, don't you think?", "", "   ", "a\x1cb \x85 c", "ΟΔΟΣ İstanbul H̱ 東京 🎉🎉 <|endoftext|>", "x" * 3000,
    "ab" * 2000 + " end", "word " * 6000, "1234 5,678.90\r\n\t--==", "naïve café — “quoted”",
]
ROWS = [(i, text) for i, text in enumerate(TEXTS)] + [(100, None), (None, "no id"), (1, ""), (1, "")]


def test_byte_bpe_encodes_as_tiktoken_and_decodes_back(documents):
    rank_file = read_rank_file()
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ByteBpe(rank_file).ranks, special_tokens={})
    encoded = decode_documents(encode_documents(documents(ROWS), rank_file), rank_file).collect()
    assert len(encoded) == len(ROWS)
    texts = {doc_id: text or "" for doc_id, text in ROWS}
    for row in encoded:
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode_ordinary(texts[row["doc_id"]])
        assert bytes(row["bytes"]) == texts[row["doc_id"]].encode()


def test_token_counts_match_the_unigram_search_of_the_library(documents):
    counter, model = PieceCounter(read_model()), read_model()
    pieces = [("<unk>", 0.0), *((piece, score) for piece, (_, score) in counter.automaton.items())]
    pieces += [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    library = Tokenizer(models.Unigram(pieces, 0, True))
    expected = {i: len(library.encode("▁" + text.replace(" ", "▁")).ids) if text else 0 for i, text in enumerate(TEXTS)}
    found = {row["doc_id"]: row["n_tokens"] for row in with_token_counts(documents(ROWS), model).collect()}
    assert {i: found[i] for i in expected} == expected and found[100] == 0


def test_packing_places_every_token_once_and_pads_little(documents):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    tokenizer.encode_special_tokens = True
    pieces = pack_documents(documents(ROWS).coalesce(1), read_tokenizer()).toPandas().sort_values(["sequence_id", "offset"])
    joined = pieces.sort_values(["doc_id", "start"]).drop_duplicates(["doc_id", "start"]).groupby("doc_id")["ids"].sum()
    for doc_id, text in ROWS:
        if doc_id is not None:
            ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
            assert np.frombuffer(joined[doc_id], "<u4").tolist() == ids
    windows = pieces.groupby("sequence_id")["length"]
    assert (pieces["offset"] == windows.cumsum() - pieces["length"]).all()
    assert (windows.sum() < 4096).sum() <= 1 and windows.sum().max() <= 4096


def test_words_keep_their_case_for_a_tokenizer_that_keeps_it():
    definition = json.dumps(json.loads(read_tokenizer()) | {"normalizer": None})
    library, text = Tokenizer.from_str(definition), "Mixed CASE words, and Others."
    ids = library.encode(text, add_special_tokens=False).ids
    assert ids != library.encode(text.lower(), add_special_tokens=False).ids
    assert np.frombuffer(next(WordTokenizer(definition.encode()).encode([text])), "<u4").tolist() == ids
    assert WordTokenizer(read_tokenizer()).plain_words


def test_packing_no_documents(documents):
    assert pack_documents(documents([]), read_tokenizer()).collect() == []


def test_shards_have_near_equal_bytes_and_gapless_slots(documents):
    rows = [(i, "é" * (i % 50)) for i in range(3000)] + [(None, None), (5, "é" * 5), (7000, "long" * 500)]
    placed = shard_documents(documents(rows), 7).toPandas()
    assert len(placed) == len(rows)
    assert (placed["size"] == [len((text or "").encode()) + 8 for text in placed["text"]]).all()
    sizes = placed.groupby("shard")["size"].sum()
    assert len(sizes) == 7 and sizes.max() - sizes.min() < 0.05 * sizes.mean()
    for _, shard in placed.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    again = shard_documents(documents(rows).repartition(3), 7).toPandas()
    crc = lambda frame: sorted((s, k, crc32((t or "").encode())) for s, k, t in zip(frame["shard"], frame["slot"], frame["text"]))
    assert crc(placed) == crc(again)
    assert shard_documents(documents([]), 7).collect() == []


def test_equal_texts_share_a_shard_unless_they_are_too_many(documents):
    rows = [(i, f"text {i // 3}") for i in range(6000)] + [(i, "copied by a third of all") for i in range(6000, 9000)]
    placed = shard_documents(documents(rows), 5).toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert len(sizes) == 5 and sizes.max() - sizes.min() < 0.06 * sizes.mean()
    shards = placed.groupby("text")["shard"].nunique()
    assert shards.pop("copied by a third of all") > 1 and (shards == 1).all()
    for _, shard in placed.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
