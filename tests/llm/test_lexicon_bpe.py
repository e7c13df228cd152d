"""Lexicon BPE against the tokenizers library, and its transducer against a dictionary."""

import random

import numpy as np
from tokenizers import Tokenizer

from refinery.llm.lexicon_bpe import (
    MergeTable, check_lexicon_round_trip, decode_documents, encode_with_lexicon, frequent_words, read_definition, share_lexicon
)
from refinery.llm.transducer import Transducer, compile_words

TEXTS = [
    "Plain words, don't you think? Plain words", "", "   ", "a\x1cb \x85 c\xa0 d 　e", "ΟΔΟΣ İstanbul 東京 🎉🎉", "x" * 3000,
    "one <|endoftext|> two<|endoftext|><|endoftext|>  three", "<|endoftext", "ab" * 2000 + " end", "word " * 6000,
    "1234 5,678.90\r\n\t--==  \n\n x", "naïve café — “quoted”\n", " lead", "trail  ", "a  b   c", "\x00 \x7f é",
]
ROWS = [(i, text) for i, text in enumerate(TEXTS)] + [(100, None), (None, "no id"), (1, ""), (1, "")]


def test_ids_and_texts_equal_those_of_the_library(documents):
    definition = read_definition()
    library = Tokenizer.from_str(definition.decode())
    docs = documents(ROWS)
    for lexicon in (share_lexicon(docs, definition), share_lexicon(docs.where("false"), definition)):
        found = decode_documents(encode_with_lexicon(docs, definition, lexicon), definition).collect()
        assert len(found) == len(ROWS)
        texts = {doc_id: text or "" for doc_id, text in ROWS}
        for row in found:
            expected = library.encode(texts[row["doc_id"]], add_special_tokens=False).ids
            assert np.frombuffer(row["ids"], "<u4").tolist() == expected
            assert row["text"] == library.decode(expected, skip_special_tokens=False)
        assert encode_with_lexicon(docs.where("false"), definition, lexicon).collect() == []


def test_merging_random_characters():
    definition, draw = read_definition(), random.Random(2)
    library, table = Tokenizer.from_str(definition.decode()), MergeTable(definition)
    for _ in range(2000):
        text = draw.choice([" ", "a", "é!"]) + "".join(chr(draw.choice([draw.randrange(32, 127), draw.randrange(1, 0xD800), draw.randrange(0xE000, 0x20000)])) for _ in range(12))
        assert np.frombuffer(table.encode([text])[0], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_frequent_words_of_all_texts(documents):
    docs = documents([(1, "b a a c"), (2, "x a b a b c"), (3, None), (4, "no " + "y" * 40 + " " + "y" * 40)])
    assert [sorted(frequent_words(docs, limit)) for limit in (0, 1, 2, 9)] == [[], [" a"], [" a", " b"], [" a", " b", " c"]]


def test_transducer_finds_its_words_only(tmp_path):
    draw = random.Random(1)
    words = {"".join(draw.choices("abc", k=draw.randint(0, 7))).encode(): draw.randbytes(4 * draw.randint(1, 3)) for _ in range(500)}
    (tmp_path / "words").write_bytes(compile_words(words))
    transducer = Transducer(str(tmp_path / "words"))
    asked = list(words) + ["".join(draw.choices("abcd", k=draw.randint(0, 9))).encode() for _ in range(500)]
    found = transducer.find(asked)
    assert found == [words.get(word) for word in asked]
    assert transducer.find([]) == []


def test_words_with_equal_endings_share_states():
    ends = {start + b"ingly": b"1234" for start in (b"a", b"b", b"c")}
    assert len(compile_words(ends)) < len(compile_words({b"aingly": b"1234", b"bother": b"1234", b"custom": b"1234"}))


def test_every_document_comes_back(spark, sf_small):
    texts = {row["doc_id"]: row["hash"] for row in spark.read.parquet(f"{sf_small}/documents.parquet").selectExpr("doc_id", "sha2(coalesce(text, ''), 256) as hash").collect()}
    assert {row["doc_id"]: row["decoded_sha256"] for row in check_lexicon_round_trip(spark, sf_small).collect()} == texts


def test_no_machine_encodes_and_decodes_at_once(spark, sf_small):
    plan = check_lexicon_round_trip(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInPandas") == 1
