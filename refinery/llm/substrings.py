"""Passages that repeat across documents, found with full-text indexes over shards of the corpus.

A window of `window` consecutive words repeats when its word sequence also starts in a document with
a smaller id. Every window is routed by the smallest hash among its short word groups, so equal
windows always meet in one shard whatever surrounds them. Neighbouring windows with one route travel
together as a run. Only routes that occur in more than one document reach a shard, each distinct run
once; there an FM-index over the runs gives, by backward search, the smallest document each window
starts in.

A route with very many different runs (a phrase that a large part of the corpus contains) is split:
its windows are routed by their whole content instead, which spreads them over all shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.fm_index import FmIndex
from refinery.llm.tables import free_name, free_worker, shuffle_partitions, stored, whole_groups
from refinery.llm.words import SpanHasher, blocks, mix, word_block

WINDOW = 50
GROUP_WORDS = 8
RUN_WINDOWS = 64
SHARD_RUNS = 4000
BUSY_ROUTE = 4000

_RUNS = "id_key long, version long, route long, content long, start int, windows int"


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every `width` consecutive ones."""
    span = 1
    while span * 2 <= width:
        values, span = np.minimum(values[:-span], values[span:]), span * 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if span < width else values


def _runs_of(texts: list[bytes], window: int) -> pd.DataFrame:
    """Runs of neighbouring windows that share a route."""
    block = word_block(texts)
    codes = block.codes()
    grams = min(GROUP_WORDS, window)
    count = len(codes) - window + 1
    if count <= 0:
        return pd.DataFrame({"text": [], "route": [], "content": [], "start": [], "windows": []})
    sequence = SpanHasher(codes)
    at = np.arange(len(codes) - grams + 1)
    routes = _sliding_min(sequence.spans(at, at + grams), window - grams + 1)
    text_of = np.repeat(np.arange(len(texts)), np.diff(block.first_word))
    inside = text_of[:count] == text_of[window - 1 :]
    fresh = np.ones(count, dtype=bool)
    fresh[1:] = (routes[1:] != routes[:-1]) | (text_of[1:count] != text_of[: count - 1]) | (inside[1:] != inside[:-1])
    first = np.maximum.accumulate(np.where(fresh, np.arange(count), 0))
    fresh |= (np.arange(count) - first) % RUN_WINDOWS == 0
    starts = np.flatnonzero(fresh)
    ends = np.append(starts[1:], count)
    kept = inside[starts]
    starts, ends = starts[kept], ends[kept]
    content = sequence.spans(starts, ends + window - 1)
    return pd.DataFrame(
        {
            "text": text_of[starts],
            "route": routes[starts].view(np.int64),
            "content": content.view(np.int64),
            "start": (starts - block.first_word[text_of[starts]]).astype(np.int32),
            "windows": (ends - starts).astype(np.int32),
        }
    )


def _find_runs(window: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        free_worker()
        for batch in batches:
            texts = batch["text"].tolist()
            for begin, end in blocks(texts):
                runs = _runs_of([text.encode() for text in texts[begin:end]], window)
                owner = runs.pop("text").to_numpy(dtype=np.int64) + begin
                runs.insert(0, "id_key", batch["id_key"].to_numpy()[owner])
                runs.insert(1, "version", batch["version"].to_numpy()[owner])
                yield runs

    return find


def _part_runs(window: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Make every window of the listed runs a run of its own, routed by its whole content."""

    def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for begin, end in blocks(texts):
                block = word_block([text.encode() for text in texts[begin:end]])
                listed = [
                    np.concatenate([np.arange(run["start"], run["start"] + run["windows"]) for run in runs])
                    for runs in batch["runs"].iloc[begin:end]
                ]
                owner = np.repeat(np.arange(end - begin), [len(starts) for starts in listed])
                start = np.concatenate(listed)
                at = block.first_word[owner] + start
                codes = block.codes()
                content = SpanHasher(codes).spans(at, at + window).view(np.int64)
                # A second hash of the same words, so that two windows must agree in 128 bits to meet.
                route = SpanHasher(mix(codes)).spans(at, at + window).view(np.int64)
                yield pd.DataFrame(
                    {
                        "id_key": batch["id_key"].to_numpy()[begin + owner],
                        "version": batch["version"].to_numpy()[begin + owner],
                        "route": route,
                        "content": content,
                        "start": start.astype(np.int32),
                        "windows": np.ones(len(start), dtype=np.int32),
                    }
                )

    return part


def _cut_runs(window: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Cut the words of each listed run out of its document."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        free_worker()
        for batch in batches:
            rows = []
            for owner, text, runs in zip(batch["id_key"], batch["text"], batch["runs"]):
                words = text.encode().split()
                for run in runs:
                    piece = b" ".join(words[run["start"] : run["start"] + run["windows"] + window - 1])
                    rows.append((run["route"], run["content"], owner, piece))
            yield pd.DataFrame(rows, columns=["route", "content", "owner", "words"])

    return cut


def _search_shards(window: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Index the runs of each shard and stream them through it."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        free_worker()
        for shard in whole_groups(batches, "route", SHARD_RUNS):
            block = word_block(shard["words"].tolist())
            symbols, _ = pd.factorize(block.codes())
            lengths = np.diff(block.first_word)
            ends = np.cumsum(lengths + 1) - 1
            starts = ends - lengths
            closed = np.insert(symbols + 1, block.first_word[1:], 0)
            index = FmIndex(closed, np.repeat(shard["owner"].to_numpy(), lengths + 1), window)
            first = index.first_owners(closed, starts, ends)
            run_of = np.repeat(np.arange(len(shard)), lengths + 1)
            at = np.flatnonzero(np.arange(len(closed)) <= (ends - window)[run_of])
            fresh = np.ones(len(at), dtype=bool)
            fresh[1:] = (run_of[at][1:] != run_of[at][:-1]) | (first[at][1:] != first[at][:-1])
            head = np.flatnonzero(fresh)
            yield pd.DataFrame(
                {
                    "route": shard["route"].to_numpy()[run_of[at[head]]],
                    "content": shard["content"].to_numpy()[run_of[at[head]]],
                    "offset": (at[head] - starts[run_of[at[head]]]).astype(np.int32),
                    "matched": np.diff(np.append(head, len(at))).astype(np.int32),
                    "first_owner": first[at[head]],
                }
            )

    return search


def with_repeated_spans(
    docs: DataFrame, window: int = WINDOW, busy_route: int = BUSY_ROUTE, result: str = "spans"
) -> DataFrame:
    """Documents with the word ranges that repeat a document with a smaller id.

    Takes `doc_id` (long), `text` and any other columns, and returns them with `result`, an array of
    (start, stop) word positions, one for each stretch of repeating windows; stretches may overlap.
    Documents without any have NULL. An input column called like `result` is replaced. A NULL text has no words; a row without doc_id neither matches nor is matched; repeated
    rows come back as often as given, with the same spans, and rows that share a doc_id never match
    each other. `busy_route` is the number of different runs from
    which a route is split; it changes how work is spread, not the result.
    """
    spark = docs.sparkSession
    # The other columns travel under names of their own, so that none of them clashes with those used here.
    given = {name: "text" if name == "text" else f"given_{i}" for i, name in enumerate(docs.columns) if name != result}
    keyed = docs.select(
        *(F.col(f"`{name}`").alias(alias) for name, alias in given.items()),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("id_key"),
        F.xxhash64("text").alias("version"),
    )
    named = keyed.where(F.col(given["doc_id"]).isNotNull() & F.col("text").isNotNull()).select("id_key", "version", "text")
    runs = stored(named.mapInPandas(_find_runs(window), _RUNS), "window-runs")
    runs = _split_busy_routes(runs, named, window, busy_route)

    distinct = runs.groupBy("route", "content").agg(F.min(F.struct("id_key", "version", "start", "windows")).alias("first"))
    shared = (
        runs.groupBy("route").agg(F.min("id_key").alias("low"), F.max("id_key").alias("high")).where("low < high")
    )
    wanted = (
        distinct.join(shared.select("route"), "route", "left_semi")
        .groupBy("first.id_key", "first.version")
        .agg(F.collect_list(F.struct("route", "content", "first.start", "first.windows")).alias("runs"))
    )
    # This join takes every column, as the last one does, so that both read one exchange of the texts.
    shards = (
        keyed.join(wanted, ["id_key", "version"])
        .mapInPandas(_cut_runs(window), "route long, content long, owner long, words binary")
        .repartition(shuffle_partitions(spark), "route")
        .sortWithinPartitions("route")
    )
    matches = shards.mapInPandas(
        _search_shards(window), "route long, content long, offset int, matched int, first_owner long"
    )
    spans = (
        runs.join(matches, ["route", "content"])
        .where("first_owner < id_key")
        .groupBy("id_key", "version")
        .agg(
            F.collect_list(
                F.struct(
                    (F.col("start") + F.col("offset")).alias("start"),
                    (F.col("start") + F.col("offset") + F.col("matched") + (window - 1)).alias("stop"),
                )
            ).alias("spans")
        )
    )
    found = keyed.join(spans, ["id_key", "version"], "left")
    return found.select(*(F.col(alias).alias(name) for name, alias in given.items()), F.col("spans").alias(result))


def _split_busy_routes(runs: DataFrame, named: DataFrame, window: int, busy_route: int) -> DataFrame:
    """Route the windows of busy routes, those with over `busy_route` different runs, by their whole content."""
    counts = runs.select("route", "content").distinct().groupBy("route").count()
    busy = stored(counts.where(F.col("count") > busy_route).select("route"), "busy-routes")
    if busy.isEmpty():
        return runs
    listed = runs.join(busy, "route", "left_semi").groupBy("id_key", "version").agg(
        F.collect_set(F.struct("start", "windows")).alias("runs")
    )
    alone = named.join(listed, ["id_key", "version"]).mapInPandas(_part_runs(window), _RUNS)
    return runs.join(busy, "route", "left_anti").unionByName(stored(alone, "busy-windows"))


def _removed(spans, count: int) -> np.ndarray:
    """Which of `count` words some span covers."""
    edges = np.zeros(count + 1, dtype=np.int64)
    for span in spans:
        edges[span["start"]] += 1
        edges[span["stop"]] -= 1
    return np.cumsum(edges[:-1]) > 0


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(batch["doc_id"], batch["text"], batch["spans"]):
            words = text.encode().split() if isinstance(text, str) else []
            count = len(words)
            if spans is not None:
                words = [words[i] for i in np.flatnonzero(~_removed(spans, count))]
            rows.append((doc_id, count, count - len(words), hashlib.sha256(b" ".join(words)).hexdigest()))
        result = pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept_sha256"])
        yield result.astype({"doc_id": "Int64"})


def _cut(text: str, spans) -> str:
    """A text without the words that some span covers; the white space after a removed word goes too."""
    block = word_block([text.encode()])
    removed = _removed(spans, len(block.starts))
    edges = np.flatnonzero(np.diff(removed, prepend=True, append=True))
    cuts = np.append(block.starts, len(block.data) - 1)[edges]
    return b"".join(block.data[a:b] for a, b in zip(cuts[::2], cuts[1::2])).decode().rstrip()


def _cut_spans(column: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = batch["text"].to_pylist(), batch[column].to_pylist()
            kept = [text if found is None else _cut(text, found) for text, found in zip(texts, spans)]
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(kept, pa.string())).drop_columns([column])

    return cut


def without_repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents with their repeating windows cut out of `text`; other spacing stays.

    Cases are as in with_repeated_spans; a document whose every word repeats keeps an empty text.
    """
    spans = free_name("spans", docs.columns)
    return with_repeated_spans(docs, window, result=spans).mapInArrow(_cut_spans(spans), docs.schema)


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What cutting passages of 50 words that an earlier document holds leaves of each document.

    Returns doc_id, n_words, n_removed and kept_sha256, the SHA-256 of the kept words joined by one
    space. A NULL text counts as no words.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return with_repeated_spans(docs.select("doc_id", "text")).mapInPandas(
        _digests, "doc_id long, n_words long, n_removed long, kept_sha256 string"
    )
