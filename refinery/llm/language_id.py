"""Language identification in two steps: first the language family, then the language within it.

Texts are described by hashed byte trigrams around letters. Families are told apart by linear support
vector machines, and so are the languages of one family, one machine for each pair. Closely related
languages thus get weights of their own instead of sharing them with unrelated ones. The machines are
trained side by side, each in a task of its own, on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from refinery.llm.tables import free_worker
from refinery.llm.words import blocks

#: Language families by ISO 639-1 code; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv", "yi"),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tr", "tk", "uz"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
}
UNDETERMINED = "und"
#: Labelled documents that the machines learn from, per language.
SAMPLE_PER_LANGUAGE = 400
CANDIDATES_PER_PLACE = 8
BUCKETS = 1 << 12
PASSES = 20

_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}
_LETTER = np.zeros(256, dtype=bool)
_LETTER[97:123] = True
_LETTER[128:] = True


def family_of(language: str) -> str:
    return _FAMILY_OF.get(language, f"only {language}")


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the trigram around every byte (BUCKETS where it is no letter), and where texts start."""
    lowered = [b" " + text.lower().encode() + b" " for text in texts]
    data = np.frombuffer(b"".join(lowered), dtype=np.uint8)
    letters = _LETTER[data]
    codes = np.where(letters, data, 32).astype(np.uint32)
    grams = np.zeros(len(data), dtype=np.uint32)
    grams[1:-1] = codes[:-2] | codes[1:-1] << np.uint32(8) | codes[2:] << np.uint32(16)
    bucket = (grams * np.uint32(2654435761)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
    starts = np.cumsum([0, *map(len, lowered[:-1])])
    return np.where(letters, bucket, BUCKETS), starts


def _features(texts: list[str]) -> np.ndarray:
    """Relative frequency of every trigram bucket, one row per text."""
    rows = np.zeros((len(texts), BUCKETS), dtype=np.float32)
    for row, text in zip(rows, texts):
        counts = np.bincount(_trigrams([text])[0], minlength=BUCKETS + 1)[:BUCKETS]
        row[:] = counts / max(counts.sum(), 1)
    return rows


def fit_svm(features: np.ndarray, signs: np.ndarray, penalty: float = 1.0, passes: int = PASSES) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear support vector machine, by dual coordinate descent."""
    scale = 1.0 / max(float(np.sqrt((features**2).sum(axis=1).mean())), 1e-12)
    rows = np.concatenate([features * scale, np.ones((len(features), 1), dtype=features.dtype)], axis=1)
    weights, duals = np.zeros(rows.shape[1]), np.zeros(len(rows))
    norms, order = (rows**2).sum(axis=1), np.random.Generator(np.random.PCG64(0))
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            new = min(max(duals[i] - (signs[i] * (rows[i] @ weights) - 1) / norms[i], 0.0), penalty)
            weights += (new - duals[i]) * signs[i] * rows[i]
            duals[i] = new
    return weights[:-1] * scale, float(weights[-1])


def _fit_duel(rows: pd.DataFrame) -> pd.DataFrame:
    """Train one machine; rows hold the duel, which side each text is on, and its features."""
    rows = rows.sort_values(["doc_id", "side"])
    features = np.stack([np.frombuffer(one, dtype=np.float32) for one in rows["features"]])
    weights, bias = fit_svm(features, np.where(rows["side"], 1.0, -1.0))
    first, second = rows["first"].iloc[0], rows["second"].iloc[0]
    return pd.DataFrame({"first": [first], "second": [second], "weights": [weights.tobytes()], "bias": [bias]})


class LanguageModel:
    """Machines between families and between the languages of each family."""

    def __init__(self, languages: list[str], machines: dict[tuple[str, str], tuple[np.ndarray, float]]):
        self.families: dict[str, list[str]] = {}
        for language in sorted(languages):
            self.families.setdefault(family_of(language), []).append(language)
        self.duels = list(machines)
        self.weights = np.zeros((BUCKETS + 1, len(machines)), dtype=np.float32)
        for column, (weights, _) in enumerate(machines.values()):
            self.weights[:BUCKETS, column] = weights
        self.bias = np.array([bias for _, bias in machines.values()])

    def _choose(self, options: list[str], margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the option that wins its duels most clearly, and its mean certainty."""
        if len(options) == 1:
            return np.zeros(len(margins), dtype=int), np.ones(len(margins))
        certainty = np.zeros((len(margins), len(options)))
        for (i, first), (j, second) in combinations(enumerate(options), 2):
            sure = 1 / (1 + np.exp(-2 * margins[:, self.duels.index((first, second))]))
            certainty[:, i] += sure
            certainty[:, j] += 1 - sure
        return certainty.argmax(axis=1), certainty.max(axis=1) / (len(options) - 1)

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """Language and certainty of each text; `und` and 0 where it has no letter."""
        languages, scores = np.full(len(texts), UNDETERMINED, dtype=object), np.zeros(len(texts))
        known = np.array([i for i, text in enumerate(texts) if any(map(str.isalpha, text))], dtype=int)
        if not len(known) or not self.families:
            return languages.tolist(), scores.tolist()
        buckets, starts = _trigrams([texts[i] for i in known])
        counts = np.maximum(np.add.reduceat(buckets < BUCKETS, starts, dtype=np.int64), 1)
        margins = np.stack(
            [np.add.reduceat(column[buckets], starts, dtype=np.float64) for column in self.weights.T.copy()], axis=1
        ) if self.duels else np.zeros((len(known), 0))
        margins = margins / counts[:, None] + self.bias
        names = list(self.families)
        family, sure = self._choose(names, margins)
        for number, name in enumerate(names):
            here = np.flatnonzero(family == number)
            language, within = self._choose(self.families[name], margins[here])
            languages[known[here]] = np.array(self.families[name], dtype=object)[language]
            scores[known[here]] = sure[here] * within
        return languages.tolist(), scores.tolist()


def train_language_model(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from rows of (doc_id, text, lang), at most `per_language` documents of each language.

    The sample is chosen by a hash of the ids, so it is the same for every partitioning. Rows without
    a language or text teach nothing.
    """
    spark = labelled.sparkSession
    ids = labelled.where("lang is not null and text is not null").select("doc_id", "lang")
    # Only ids with small hashes are ranked: several times as many as are wanted, however common the language.
    rows = F.broadcast(ids.groupBy("lang").agg(F.count(F.lit(1)).alias("rows")))
    share = (F.xxhash64("doc_id").cast("double") + 2.0**63) / 2.0**64
    few = ids.join(rows, "lang").where(share * F.col("rows") <= CANDIDATES_PER_PLACE * per_language).select("doc_id", "lang")
    ranked = few.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")))
    chosen = ranked.where(F.col("place") <= per_language).select(F.col("doc_id").alias("id"), F.col("lang").alias("label"))
    sample = labelled.join(F.broadcast(chosen), F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("lang") == F.col("label")))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            features = [row.tobytes() for row in _features(batch["text"].fillna("").tolist())]
            yield batch[["doc_id", "lang"]].astype({"doc_id": "Int64"}).assign(features=features)

    described = sample.select("doc_id", "text", "lang").mapInPandas(describe, "doc_id long, lang string, features binary")
    languages = sorted(row["label"] for row in chosen.select("label").distinct().collect())
    duels = list(combinations(sorted({family_of(language) for language in languages}), 2))
    duels += [pair for pair in combinations(languages, 2) if family_of(pair[0]) == family_of(pair[1])]
    if not duels:
        return LanguageModel(languages, {})
    sides = [
        (language, first, second, name == first)
        for first, second in duels
        for language in languages
        for name in (language, family_of(language))
        if name in (first, second)
    ]
    listed = F.broadcast(spark.createDataFrame(sides, "lang string, first string, second string, side boolean"))
    trained = described.join(listed, "lang").groupBy("first", "second").applyInPandas(
        _fit_duel, "first string, second string, weights binary, bias double"
    )
    found = {(row["first"], row["second"]): (np.frombuffer(row["weights"]), row["bias"]) for row in trained.collect()}
    return LanguageModel(languages, {duel: found[duel] for duel in duels})


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] | None = None, results: tuple[str, str] = ("lang_pred", "score")
) -> DataFrame:
    """Documents with lang_pred and score (0 to 1), predicted from their text alone.

    `keep` names the input columns to return (default: all) and `results` the two new ones, which replace
    input columns of these names. `und` with score 0 means a NULL text or one without any letter. Every row given
    comes back once.
    """
    names = [name for name in (keep or docs.columns) if name not in results]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker()
        for batch in batches:
            texts = [text or "" for text in batch["text"].to_pylist()]
            found = [model.predict(texts[begin:end]) for begin, end in blocks(texts)]
            languages = pa.array([language for part, _ in found for language in part], pa.string())
            scores = pa.array([score for _, part in found for score in part], pa.float64())
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in names), languages, scores], [*names, *results])

    schema = StructType([*(docs.schema[name] for name in names)]).add(results[0], "string").add(results[1], "double")
    return docs.select(*dict.fromkeys([*names, "text"])).mapInArrow(predict, schema)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, chosen by a checksum of the id, which models never learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def identify_corpus_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from the labels of four fifths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train_language_model(docs.where(~is_held_out()).select("doc_id", "text", "lang"))
    return identify_languages(docs, model, ["doc_id"]).select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
