"""Streaming jobs cut into several micro-batches, stopped and restarted: the final tables must
equal the expected answer over the whole input, whatever the cuts."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from refinery.sources.csv import land_exports
from refinery.sources.tables import read_table
from refinery.streaming.files import rating_file_stream, start_rating_file_staging


def _land_in_chunks(sf_dir: str, folder: str, chunks: int) -> list[str]:
    """Write rating_updates as several files in arrival order (received_at, then event_id), so a
    file stream sees them in order, one file per micro-batch."""
    table = pq.read_table(os.path.join(sf_dir, "rating_updates.parquet"))
    table = table.sort_by([("received_at", "ascending"), ("event_id", "ascending")])
    step = -(-table.num_rows // chunks)
    paths = []
    for i in range(chunks):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_file_staging_processes_each_file_once(spark, sf_small):
    from refinery.plans.exports import read_rating_exports

    scratch = tempfile.mkdtemp(prefix="files-")
    exports = read_table(spark, sf_small, "csv_exports")
    ids = sorted(r[0] for r in exports.where("dataset = 'ratings'").select("export_id").collect())
    incoming = f"{scratch}/incoming"
    for n, export_id in enumerate(ids):
        land_exports(exports.where(f"export_id = {export_id}"), "ratings", f"{scratch}/one-{export_id}")
        src = f"{scratch}/one-{export_id}/export_id={export_id}"
        os.makedirs(incoming, exist_ok=True)
        os.rename(src, f"{incoming}/export_id={export_id}")
        q = start_rating_file_staging(rating_file_stream(spark, incoming), f"{scratch}/staged", f"{scratch}/checkpoint")
        q.awaitTermination()
    staged = spark.read.parquet(f"{scratch}/staged")
    expected = read_rating_exports(spark, sf_small)
    assert sorted(map(tuple, staged.select("user_id", "isbn", "book_rating").collect()), key=repr) == sorted(
        map(tuple, expected.collect()), key=repr
    )
    assert set(staged.select("export_id").distinct().toPandas()["export_id"]) == set(ids)
