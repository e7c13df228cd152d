"""Incremental staging of rating export files as they land in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from refinery import presets
from refinery.sources.csv import EXPORT_PARTITION


def rating_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream rating export files landing under folder/export_id=<id>/ with the positional rating
    schema, in the export dialect. Each record keeps the export_id of its file."""
    schema = StructType(list(presets.RATINGS_SCHEMA.fields) + [StructField(EXPORT_PARTITION, LongType())])
    reader = spark.readStream.schema(schema).options(**presets.CSV_READ_OPTIONS, enforceSchema="true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(folder)


def start_rating_file_staging(
    stream: DataFrame, staged_path: str, checkpoint: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Append every landed file's records to the staged ratings with a load time per micro-batch.
    The file source records which files it has read in the checkpoint and the file sink commits
    each batch once, so a restart neither skips nor repeats a file."""
    rows = stream.select("user_id", "isbn", "book_rating", EXPORT_PARTITION, F.current_timestamp().alias("ingested_at"))
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("path", staged_path)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval or "1 minute")
    return writer.start()
