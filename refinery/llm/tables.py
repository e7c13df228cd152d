"""Helpers that operators share: tables kept between jobs, objects kept by Python workers, column names
and grouped rows read in bounded blocks."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from refinery.workspace import new_run_dir

Made = TypeVar("Made")

_kept: dict = {}


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result that several jobs read to the shared folder, and read it back.

    Later jobs start from its files, so a lost executor repeats none of the work behind them.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    """Tasks of a stage whose rows are few but costly, which must not be merged by their size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def kept_in_worker(make: Callable[..., Made], *definition: Hashable) -> Made:
    """What `make` builds from a definition, kept for the next tasks of the same Python worker.

    A worker keeps one such object: the memo of one operator must not take the memory of the next.
    """
    if (make, definition) not in _kept:
        free_worker()
        _kept[make, definition] = make(*definition)
    return _kept[make, definition]


def free_worker() -> None:
    """Let go of what an earlier operator kept in this Python worker, and of memory that Arrow holds unused."""
    _kept.clear()
    pa.default_memory_pool().release_unused()


def free_name(name: str, columns: Iterable[str]) -> str:
    """A column name like `name` that none of the columns has."""
    taken = {column.lower() for column in columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def whole_groups(batches: Iterator[pd.DataFrame], key: str, rows: int) -> Iterator[pd.DataFrame]:
    """Join batches sorted by `key` into frames of about `rows` rows that never split a key's rows."""
    waiting: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        waiting.append(batch)
        if sum(map(len, waiting)) < rows:
            continue
        frame = pd.concat(waiting, ignore_index=True)
        keys = frame[key].to_numpy()
        fresh = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        begin = 0
        while len(later := fresh[fresh >= begin + rows]) or (len(fresh) and fresh[-1] > begin):
            end = int(later[0]) if len(later) else int(fresh[-1])
            yield frame.iloc[begin:end].reset_index(drop=True)
            begin = end
        waiting = [frame.iloc[begin:]]
    if waiting:
        yield pd.concat(waiting, ignore_index=True)
