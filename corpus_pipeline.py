"""From raw documents to packed training windows.

Each stage takes a session, the documents that the stage before it kept and the folder of raw tables.
All stages but the last return documents with the columns they were given; `run` writes each result to
the shared folder and reads it back for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.exact_dedup import find_copies_in_corpus, text_digest
from refinery.llm.language_id import UNDETERMINED, identify_languages, is_held_out, train_language_model
from refinery.llm.packing import pack_documents, read_tokenizer
from refinery.llm.simhash import near_duplicate_groups
from refinery.llm.substrings import without_repeated_spans
from refinery.llm.tables import free_name, stored

#: Words whose ids a Python worker keeps while packing.
MEMO_WORDS = 200_000


def keep_identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language: those without text or without a single letter."""
    model = train_language_model(docs.where(~is_held_out()).select("doc_id", "text", "lang"))
    language, certainty = free_name("lang_pred", docs.columns), free_name("score", docs.columns)
    identified = identify_languages(docs, model, results=(language, certainty))
    return identified.where(F.col(language) != UNDETERMINED).drop(language, certainty)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, the one with the largest doc_id; a repeated row stays once."""
    # Plain columns without NULL, so that the join and the removal of repeated rows share one exchange.
    row, digest = free_name("row", docs.columns), free_name("digest", docs.columns)
    no_id = F.lit(-(2**63))
    kept = find_copies_in_corpus(docs).where("kept").select(F.coalesce("doc_id", no_id).alias(row), F.col("digest").alias(digest))
    keyed = docs.withColumns({row: F.coalesce("doc_id", no_id), digest: text_digest()})
    return keyed.join(kept, [row, digest], "left_semi").dropDuplicates([row, digest]).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate group."""
    first = near_duplicate_groups(docs).where("doc_id <=> component_id").select(F.col("doc_id").alias("first_id"))
    return docs.join(first, docs["doc_id"].eqNullSafe(first["first_id"]), "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document holds; drop what is left empty."""
    cut = without_repeated_spans(docs).where("text <> ''")
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into windows of 4096 ids.

    The other stages run in the same Python workers, so these keep a small memo of words."""
    return pack_documents(docs, read_tokenizer(), memo_words=MEMO_WORDS)


STAGES = [
    ("language ID", keep_identified_languages),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("substring dedup", cut_repeated_passages),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every stage in turn over the documents table; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
