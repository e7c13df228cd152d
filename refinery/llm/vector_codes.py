"""Compression of vectors to short codes, in exact whole numbers.

A vector is cut into equal parts, and each part is replaced by the number of the nearest entry in a small
codebook of its position. The entries are trained in rounds over all vectors: every part goes to its nearest
entry, and every entry moves to the mean of its parts.

Parts that lie close together mostly go to the same entry. Each position's parts are therefore sorted along a
Hilbert curve and cut into flat blocks that keep their smallest and largest components and their sums. In each
round, the distances from a block's box to the entries leave a short list of entries that can be nearest. A
block with one entry left moves as a whole by its sums; the others compare their parts with the listed entries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from refinery.llm.tables import stored

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
#: Components from this size on count as not finite: the squares of such distances would not fit a long.
LARGEST = 2.0**15

BLOCK_COMPONENTS = 512
_CURVE_BITS = 62
_CURVE_AXES = 12

_BLOCKS = "part int, rows int, points binary, low binary, high binary, sums binary"


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """Places of points along a Hilbert curve through their first axes, coarse enough for 62 bits."""
    axes = min(points.shape[1], _CURVE_AXES)
    bits = min(_CURVE_BITS // axes, 16)
    low, high = points[:, :axes].min(axis=0), points[:, :axes].max(axis=0)
    cells = list(((points[:, :axes] - low) * ((1 << bits) - 1) // np.maximum(high - low, 1)).T)
    # Undo the curve's turns from the coarsest bit down, then turn the cells into one Gray-coded number.
    for bit in reversed(range(1, bits)):
        below = (1 << bit) - 1
        for axis in range(axes):
            beyond = (cells[axis] >> bit & 1).astype(bool)
            swapped = np.where(beyond, 0, (cells[0] ^ cells[axis]) & below)
            cells[0] = np.where(beyond, cells[0] ^ below, cells[0] ^ swapped)
            if axis:
                cells[axis] = cells[axis] ^ swapped
    for axis in range(1, axes):
        cells[axis] = cells[axis] ^ cells[axis - 1]
    turned = np.zeros(len(points), dtype=np.int64)
    for bit in range(1, bits):
        turned ^= np.where(cells[-1] >> bit & 1, (1 << bit) - 1, 0)
    keys = np.zeros(len(points), dtype=np.int64)
    for bit in reversed(range(bits)):
        for cell in cells:
            keys = keys << 1 | ((cell ^ turned) >> bit & 1)
    return keys


class Blocks:
    """Parts of one position, block by block, with each block's box and sums."""

    def __init__(self, points: np.ndarray, rows: np.ndarray, low: np.ndarray, high: np.ndarray, sums: np.ndarray):
        self.points, self.rows, self.low, self.high, self.sums = points, rows, low, high, sums

    @classmethod
    def of(cls, points: np.ndarray) -> tuple[Blocks, np.ndarray]:
        """Blocks of the points along the curve, and the order in which they hold the points."""
        order = np.argsort(hilbert_keys(points), kind="stable")
        points = points[order]
        starts = np.arange(0, len(points), max(BLOCK_COMPONENTS // points.shape[1], 1))
        rows = np.diff(starts, append=len(points))
        boxes = (ufunc.reduceat(points, starts) for ufunc in (np.minimum, np.maximum, np.add))
        return cls(points, rows, *boxes), order

    def shortlists(self, entries: np.ndarray) -> np.ndarray:
        """For each block, which entries can be the nearest one of a point in its box."""
        below, above = self.low[:, None] - entries, entries - self.high[:, None]
        least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
        most = (np.maximum(abs(below), abs(above)) ** 2).sum(axis=2)
        return least <= most.min(axis=1, keepdims=True)

    def nearest(self, entries: np.ndarray, listed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each point's nearest listed entry, the first of equals."""
        listed = np.repeat(listed, self.rows, axis=0)
        number = np.zeros(len(self.points), dtype=np.int64)
        distance = np.full(len(self.points), np.iinfo(np.int64).max)
        for entry, position in enumerate(entries):
            at = np.flatnonzero(listed[:, entry])
            found = ((self.points[at] - position) ** 2).sum(axis=1)
            closer = found < distance[at]
            number[at[closer]], distance[at[closer]] = entry, found[closer]
        return number, distance

    def totals(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many points go to each entry, and their sums."""
        rows, sums = np.zeros(len(entries), dtype=np.int64), np.zeros(entries.shape, dtype=np.int64)
        listed = self.shortlists(entries)
        whole = listed.sum(axis=1) == 1
        only = listed[whole].argmax(axis=1)
        np.add.at(rows, only, self.rows[whole])
        np.add.at(sums, only, self.sums[whole])
        split = np.repeat(~whole, self.rows)
        rest = Blocks(self.points[split], self.rows[~whole], self.low[~whole], self.high[~whole], self.sums[~whole])
        number, _ = rest.nearest(entries, listed[~whole])
        np.add.at(rows, number, 1)
        np.add.at(sums, number, rest.points)
        return rows, sums


def _vectors(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """The vectors of a batch that is not empty, one in each row."""
    return batch[column].flatten().to_numpy().astype(np.int64).reshape(len(batch), -1)


def _make_blocks(column: str, parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            for part, points in enumerate(np.split(_vectors(batch, column), parts, axis=1)):
                blocks, _ = Blocks.of(points)
                pieces = np.split(blocks.points.astype(np.int32), np.cumsum(blocks.rows)[:-1])
                arrays = [np.full(len(pieces), part, np.int32), blocks.rows.astype(np.int32), [piece.tobytes() for piece in pieces]]
                arrays += [[row.tobytes() for row in box] for box in (blocks.low, blocks.high, blocks.sums)]
                yield pa.RecordBatch.from_arrays([pa.array(one) for one in arrays], ["part", "rows", "points", "low", "high", "sums"])

    return make


def _add_up(codebooks: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows and component sums of each entry over the blocks of a task."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, sums = np.zeros(codebooks.shape[:2], dtype=np.int64), np.zeros(codebooks.shape, dtype=np.int64)
        for batch in batches:
            of_part = batch["part"].to_numpy()
            for part in np.unique(of_part):
                here = batch.filter(pa.array(of_part == part))

                def read(name: str, kind: type, here: pa.RecordBatch = here) -> np.ndarray:
                    return np.frombuffer(b"".join(here[name].to_pylist()), kind).astype(np.int64).reshape(-1, codebooks.shape[2])

                boxes = (read(name, np.int64) for name in ("low", "high", "sums"))
                blocks = Blocks(read("points", np.int32), here["rows"].to_numpy(), *boxes)
                more_rows, more_sums = blocks.totals(codebooks[part])
                rows[part] += more_rows
                sums[part] += more_sums
        # A component's place in the codebooks tells its part, entry and position.
        place = np.flatnonzero(np.repeat(rows > 0, codebooks.shape[2]))
        counts = np.repeat(rows, codebooks.shape[2])[place]
        yield pa.RecordBatch.from_arrays([pa.array(one) for one in (place, counts, sums.ravel()[place])], ["place", "rows", "total"])

    return add_up


def whole_vectors(vectors: DataFrame, column: str = "embedding", scale: int = SCALE) -> DataFrame:
    """The rows whose vector can be compressed, with its components scaled and rounded down to whole numbers.

    A vector is left out if it is NULL or empty or holds a component that is NULL, not finite or 32768 or
    more in size, and if it is not as long as the one with the smallest vec_id among the others.
    """
    usable = F.forall(column, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    whole = F.transform(column, lambda x: F.floor(x.cast("double") * scale).cast("int"))
    kept = stored(vectors.where(usable & (F.size(column) > 0)).withColumn(column, whole), "whole-vectors")
    first = kept.orderBy("vec_id", column).select(F.size(column)).first()
    return kept.where(F.size(column) == F.lit(first[0] if first else 0))


def train_codebooks(
    vectors: DataFrame, column: str = "embedding", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> np.ndarray:
    """Entries of the codebooks for the rows of whole_vectors, by part, entry and position within the part.

    The entries start as the parts of the vectors with the smallest vec_ids; fewer vectors give fewer entries.
    The mean of an entry's parts is rounded down, and an entry that no part is nearest to stays. Only the
    codebooks and their sums pass through the driver.
    """
    first = [row[column] for row in vectors.orderBy("vec_id", column).limit(entries).select(column).collect()]
    if not first:
        return np.zeros((parts, 0, 0), dtype=np.int64)
    if len(first[0]) % parts:
        raise ValueError(f"vectors of {len(first[0])} components cannot be cut into {parts} equal parts")
    codebooks = np.array(first, dtype=np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2).copy()
    blocks = stored(vectors.select(column).mapInArrow(_make_blocks(column, parts), _BLOCKS), "vector-blocks")
    for _ in range(rounds):
        found = blocks.mapInArrow(_add_up(codebooks), "place long, rows long, total long").groupBy("place")
        for row in found.agg(F.sum("rows").alias("rows"), F.sum(F.col("total").cast("decimal(38, 0)")).alias("total")).collect():
            codebooks.flat[row["place"]] = int(row["total"]) // row["rows"]
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray, column: str = "embedding") -> DataFrame:
    """The rows of whole_vectors with `code` instead of the vector, and `error`.

    A code has one byte for each part, the number of its nearest entry; the first of equally near ones counts.
    error is the sum of the squared distances. Other columns stay, but for those called code or error.
    """
    names = [name for name in vectors.columns if name not in (column, "code", "error")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            codes, errors = np.zeros((len(batch), len(codebooks)), dtype=np.uint8), np.zeros(len(batch), dtype=np.int64)
            for part, points in enumerate(np.split(_vectors(batch, column), len(codebooks), axis=1)):
                blocks, order = Blocks.of(points)
                number, distance = blocks.nearest(codebooks[part], blocks.shortlists(codebooks[part]))
                codes[order, part] = number
                errors[order] += distance
            results = [pa.array([code.tobytes() for code in codes]), pa.array(errors)]
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in names), *results], [*names, "code", "error"])

    schema = StructType([vectors.schema[name] for name in names]).add("code", "binary").add("error", "long")
    return vectors.select(*names, column).mapInArrow(encode, schema)


def compress_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every usable embedding, its error, its label's total error and a checksum of the codebooks."""
    vectors = whole_vectors(spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label"))
    codebooks = train_codebooks(vectors)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    coded = stored(encode_vectors(vectors, codebooks), "vector-codes")
    totals = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
