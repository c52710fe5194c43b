"""Streaming harvest of stored pages and decoding of dropped file lines.

Both are stateless per row, so each micro-batch is a scan-side transformation with no shuffle.
Page entries go to Spark's Parquet file sink, whose metadata log commits each batch once; decoded
file lines go through ``foreachBatch`` to two tables (entries and quarantine), in a folder per batch, so a
batch repeated after a restart writes over what it left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lexispark.sources.pages import harvest_glossary_pages
from lexispark.sources.raw_lines import classify_raw_lines, parse_raw_entry_lines, raw_line_quarantine
from lexispark.streaming.feed_stream import batch_folder


def read_landing(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Stream Parquet files landing in ``path``, oldest first, with a declared schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def start_page_harvest(
    pages: DataFrame, ranks: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append the entries of newly stored pages to a Parquet folder."""
    writer = (
        harvest_glossary_pages(pages, ranks)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    return writer.start(path)


def start_raw_line_ingest(
    lines: DataFrame,
    ranks: DataFrame,
    folder: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Decode arriving file lines into the table ``folder/entries``; rejected lines go to ``folder/quarantine``."""
    classified = classify_raw_lines(lines)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            parse_raw_entry_lines(batch, ranks).write.mode("overwrite").parquet(batch_folder(f"{folder}/entries", batch_id))
            raw_line_quarantine(batch).write.mode("overwrite").parquet(batch_folder(f"{folder}/quarantine", batch_id))
        finally:
            batch.unpersist()

    writer = classified.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
