"""Balanced shards by histogram sort.

Rows are ordered by a hash of their text and then of their id, which mixes sources and keeps equal texts
side by side. Each round counts, over all partitions, the exact bytes below a set of probe keys and narrows
the range that holds each shard boundary. When every boundary is close enough to its target, boundaries
inside a group of equal texts move to its nearer end, unless the group is too large for that, and the rows
are exchanged once. Only the hash and the size of each row are read by the rounds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.llm.tables import stored

SHARDS = 24
TOLERANCE = 0.001
PROBES = 31
#: How far a boundary may move to keep equal texts together, as a share of a shard's bytes.
GROUP_SLACK = 0.01
CELL_ROWS = 10_000
#: Low bits of a position, which come from the id; the bits above them come from the text.
ID_BITS = 24

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1


def _histogram(probes: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Bytes and rows of a task between neighbouring probes."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size, rows = np.zeros(len(probes) + 1, dtype=np.int64), np.zeros(len(probes) + 1, dtype=np.int64)
        for batch in batches:
            interval = np.searchsorted(probes, batch["position"].to_numpy(), side="right")
            np.add.at(size, interval, batch["size"].to_numpy())
            np.add.at(rows, interval, 1)
        filled = np.flatnonzero(rows)
        yield pd.DataFrame({"interval": filled, "size": size[filled], "rows": rows[filled]})

    return count


def _bytes_below(keys: DataFrame, probes: list[int]) -> list[tuple[int, int, int]]:
    """Each of the ascending probes with the bytes and the rows of (position, size) below it."""
    counted = keys.mapInPandas(_histogram(np.array(probes, dtype=np.int64)), "interval int, size long, rows long")
    found = np.zeros((len(probes) + 1, 2), dtype=np.int64)
    for row in counted.groupBy("interval").agg(F.sum("size").alias("size"), F.sum("rows").alias("rows")).collect():
        found[row["interval"]] = row["size"], row["rows"]
    return [(probe, int(size), int(rows)) for probe, (size, rows) in zip(probes, np.cumsum(found, axis=0))]


def find_splitters(keys: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[int]:
    """Keys that cut rows of (position, size) into shards of near equal size.

    Shard i holds the positions from splitter i - 1 up to but not including splitter i. A boundary is
    settled when the bytes below it are within `tolerance` of a shard's size of its target, or when no
    row lies between the keys that enclose it.
    """
    totals = keys.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("size"), F.count(F.lit(1)).alias("rows")).first()
    targets = [totals["size"] * i / shards for i in range(1, shards)]
    # For each boundary: the enclosing keys, with the bytes and rows below each.
    low = [(_LOWEST, 0, 0)] * len(targets)
    high = [(_HIGHEST, totals["size"], totals["rows"])] * len(targets)
    allowed = tolerance * totals["size"] / shards

    def settled(i: int) -> bool:
        nearest = min(abs(low[i][1] - targets[i]), abs(high[i][1] - targets[i]))
        return nearest <= allowed or high[i][2] - low[i][2] <= 1 or high[i][0] - low[i][0] <= 1

    while wanted := [i for i in range(len(targets)) if not settled(i)]:
        probes = sorted(
            {low[i][0] + (high[i][0] - low[i][0]) * step // (PROBES + 1) for i in wanted for step in range(1, PROBES + 1)}
        )
        points = _bytes_below(keys, probes)
        for i in wanted:
            low[i] = max([low[i], *(point for point in points if point[1] <= targets[i])])
            high[i] = min([high[i], *(point for point in points if point[1] > targets[i])])
    return [min(low[i], high[i], key=lambda point, i=i: abs(point[1] - targets[i]))[0] for i in range(len(targets))]


def keep_groups_whole(keys: DataFrame, splitters: list[int], slack: float = GROUP_SLACK) -> list[int]:
    """Splitters moved to the nearer end of the group of equal texts that they cut.

    A splitter stays where it is if the move would leave it further from its target than `slack` of a shard's
    size and than one and a half of the group's rows. So pairs and triples stay whole in tables of any size, and
    otherwise only a group that is large beside a shard is cut.
    """
    total = keys.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    ends = [(at >> ID_BITS << ID_BITS, min((at >> ID_BITS) + 1 << ID_BITS, _HIGHEST)) for at in splitters]
    below = {probe: (size, rows) for probe, size, rows in _bytes_below(keys, sorted({end for pair in ends for end in pair}))}
    share, moved = total / (len(splitters) + 1), []
    for number, (splitter, pair) in enumerate(zip(splitters, ends), start=1):
        (first_size, first_rows), (last_size, last_rows) = (below[end] for end in pair)
        row = (last_size - first_size) / max(last_rows - first_rows, 1)
        away, end = min((abs(below[end][0] - share * number), end) for end in pair)
        moved.append(end if away <= max(slack * share, 1.5 * row) else splitter)
    return moved


def shard_documents(docs: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> DataFrame:
    """Put every document into one of `shards` shards with near equal bytes.

    Takes `doc_id` (long), `text` and any other columns, and returns them with size (UTF-8 bytes of
    the text plus eight for the id), shard (from 0) and slot (the row's place in its shard, from 0
    without gaps); columns of these names in the input are replaced. A NULL text has no bytes. Rows
    with equal texts share a shard, unless they are too many for shards of near equal size.
    """
    position = F.shiftleft(F.shiftright(F.xxhash64("text"), ID_BITS), ID_BITS) + F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - ID_BITS)
    placed = docs.withColumns({"size": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8, "slot": position})
    keys = stored(placed.select(F.col("slot").alias("position"), "size"), "shard-keys")
    splitters = find_splitters(keys, shards, tolerance)
    if splitters:
        splitters = keep_groups_whole(keys, splitters)

    def cell_of(position: Column) -> list[Column]:
        """Shard and cell of a position; cells are dealt by id, so that copies of one text fill many."""
        shard = sum(((position >= splitter).cast("int") for splitter in splitters), F.lit(0))
        return [shard.alias("s"), (position.bitwiseAND(2**ID_BITS - 1) % cells).alias("c")]

    # Slots are numbered within the cells of a shard, each after the rows of the cells before it.
    cells = keys.count() // (shards * CELL_ROWS) + 1
    before = Window.partitionBy("s").orderBy("c").rowsBetween(Window.unboundedPreceding, -1)
    sizes = keys.select(*cell_of(F.col("position"))).groupBy("s", "c").agg(F.count(F.lit(1)).alias("rows"))
    offsets = stored(sizes.select("s", "c", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before")), "shard-cells")
    row = placed.select(F.struct(*placed.columns).alias("row"), *cell_of(F.col("slot")))
    order = Window.partitionBy("s", "c").orderBy("row.slot", "row.doc_id")
    numbered = row.withColumn("place", F.row_number().over(order) - 1).join(offsets, ["s", "c"])
    kept = [F.col(f"row.`{name}`") for name in placed.columns if name not in ("shard", "slot")]
    return numbered.select(*kept, F.col("s").alias("shard"), (F.col("place") + F.col("rows_before")).alias("slot"))


def shard_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, with its size and a checksum of its text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    checked = docs.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary")))
    return shard_documents(checked).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
