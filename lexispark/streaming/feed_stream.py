"""Continuous maintenance of the feed lexicon, its category counts and the feed quarantine.

The feed arrives as files (or any streaming source) in ``ingested_at`` order, with late rows and
re-delivered copies. The lexicon keeps, per exact headword, the row with the smallest
``(source_rank, seq)`` seen so far, so a late row that is earlier in priority replaces the current
entry and a copy changes nothing. After the whole feed has been read the maintained lexicon equals
the batch feed lexicon, whatever the arrival order.

A streaming aggregation keyed by headword keeps the first-wins row in the state store. It is Spark's own
stateful operator: partial aggregation before the shuffle turns a headword holding a large share of
the feed into one row per input partition. Each micro-batch writes the current entry of every headword
that it touched to a partition folder of its own, so it costs as much as the batch, however long the
history is, and a batch repeated after a restart writes over its folder. Readers keep the first of a
headword's entries over all folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexispark.operators.curate import build_lexicon
from lexispark.operators.sessions import GAP_MINUTES, SILENCE_FACTOR, delivery_sessions, silent_sources
from lexispark.operators.stats import category_counts
from lexispark.schemas import ENTRIES
from lexispark.sinks.tables import stored_rows
from lexispark.sources.catalog import with_source_rank
from lexispark.sources.feed import is_valid_entry, rejection_reason
from lexispark.taxonomy import DEFAULT_TAXONOMY, Taxonomy


def valid_feed_entries(feed: DataFrame, ranks: DataFrame) -> DataFrame:
    """Valid feed rows as entries; works on streaming and batch feeds alike."""
    rows = feed.where(is_valid_entry()).select("source_id", "word", "explanation", "category", "seq")
    return with_source_rank(rows, ranks).select("word", "explanation", "category", "source_rank", "seq")


def lexicon_winners(feed: DataFrame, ranks: DataFrame) -> DataFrame:
    """Streaming current winner of each headword touched by a micro-batch (update mode).

    The struct orders by ``(source_rank, seq)`` first, which is unique per entry, so its minimum is
    the first-wins row; re-delivered copies are equal rows and change nothing.
    """
    entries = valid_feed_entries(feed, ranks)
    first = F.min(F.struct("source_rank", "seq", "explanation", "category")).alias("first")
    return entries.groupBy("word").agg(first).select(
        "word", "first.explanation", "first.category", "first.source_rank", "first.seq"
    )


def batch_folder(path: str, batch_id: int) -> str:
    """Where a micro-batch writes its rows below ``path``; a repeated batch writes over the same folder."""
    return f"{path}/batch={batch_id}"


def start_lexicon_stream(feed: DataFrame, ranks: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start maintaining the feed lexicon at ``path``; progress and state live in ``checkpoint``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(path, batch_id))

    writer = lexicon_winners(feed, ranks).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    return writer.foreachBatch(write_batch).trigger(**(trigger or {"availableNow": True})).start()


def maintained_lexicon(spark: SparkSession, path: str, taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """The lexicon that the stream maintains at ``path``; empty before its first batch."""
    return build_lexicon(stored_rows(spark, path, ENTRIES), taxonomy)


def maintained_category_counts(spark: SparkSession, path: str) -> DataFrame:
    """Words per category of the maintained lexicon, largest first."""
    return category_counts(maintained_lexicon(spark, path))


def _keep(rows: DataFrame, path: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Write each micro-batch to its folder. Nothing is held in state, so a row counts however late it arrives."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(path, batch_id))

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_writing_times(feed: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the source and time of writing of each feed row at ``path``, for ``recorded_sessions``."""
    return _keep(feed.where("recorded_at is not null").select("entry_id", "source_id", "recorded_at"), path, checkpoint, trigger)


def start_arrival_times(feed: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the source and time of arrival of each feed row at ``path``, for ``recorded_silences``."""
    return _keep(feed.select("source_id", "ingested_at"), path, checkpoint, trigger)


def recorded_sessions(spark: SparkSession, path: str, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Each source's working sessions over all rows that the stream has kept at ``path`` so far."""
    return delivery_sessions(stored_rows(spark, path, "entry_id long, source_id int, recorded_at timestamp"), gap_minutes)


def recorded_silences(spark: SparkSession, path: str, factor: int = SILENCE_FACTOR) -> DataFrame:
    """Long silences of each source up to now, also those that still last, over all arrivals kept at ``path``."""
    return silent_sources(stored_rows(spark, path, "source_id int, ingested_at timestamp"), factor)


def quarantine_stream(feed: DataFrame) -> DataFrame:
    """Invalid feed rows with their reason, each delivery once.

    Only rejected rows enter the de-duplication state, so state grows with the rejected share of
    the feed, not with the feed.
    """
    return (
        feed.where(~is_valid_entry())
        .select("entry_id", "source_id", "seq", rejection_reason().alias("reason"))
        .dropDuplicates(["entry_id"])
    )


def start_quarantine_stream(feed: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append rejected deliveries to a Parquet folder; the file sink's log makes it exactly-once."""
    writer = (
        quarantine_stream(feed)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    return writer.start(path)


def start_feed_maintenance(
    read_feed, ranks: DataFrame, folder: str, checkpoint_root: str, trigger: dict | None = None
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start both continuous feed jobs: the lexicon at ``folder/lexicon`` and the rejected rows at ``folder/quarantine``.

    ``read_feed()`` returns a new streaming DataFrame of the feed (one per query, as each query
    tracks its own progress); checkpoints live under ``checkpoint_root``.
    """
    lexicon = start_lexicon_stream(read_feed(), ranks, f"{folder}/lexicon", f"{checkpoint_root}/lexicon", trigger)
    quarantine = start_quarantine_stream(read_feed(), f"{folder}/quarantine", f"{checkpoint_root}/quarantine", trigger)
    return lexicon, quarantine
