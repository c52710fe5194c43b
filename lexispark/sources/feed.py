"""The flat entry feed: typed entries, quarantined deliveries and re-deliveries.

Feed rows arrive in ``ingested_at`` order, and a re-delivered row is an exact copy with the same
``entry_id``. Results never depend on arrival order: priority comes from ``(source_rank, seq)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexispark.schemas import ENTRY_COLUMNS
from lexispark.sources.catalog import with_source_rank

# Quarantine reasons, checked in this order: the first null field names the reason.
NULL_REASONS = (
    ("word", "null_word"),
    ("explanation", "null_explanation"),
    ("category", "null_category"),
)


def is_valid_entry() -> F.Column:
    """True when word, explanation and category are all present; empty strings are valid."""
    return F.col("word").isNotNull() & F.col("explanation").isNotNull() & F.col("category").isNotNull()


def rejection_reason() -> F.Column:
    """Name of the first null required field, or null for a valid row."""
    expr = None
    for column, reason in NULL_REASONS:
        cond = F.col(column).isNull()
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def ingest_entry_feed(feed: DataFrame, ranks: DataFrame, drop_copies: bool = True, *keep: str) -> DataFrame:
    """Valid feed rows as priority-ordered entries, with the columns named in ``keep``.

    Re-delivered copies are equal in every column and are dropped by a hash aggregation. Callers that immediately keep the first entry
    per headword may pass ``drop_copies=False``: copies are identical, share ``(source_rank, seq)``
    and are absorbed by that deduplication, which saves a full shuffle of the largest table.
    """
    rows = feed.where(is_valid_entry())
    if drop_copies:
        rows = rows.select("entry_id", "source_id", "word", "explanation", "category", "seq", *keep).distinct()
    return with_source_rank(rows.select("source_id", "word", "explanation", "category", "seq", *keep), ranks).select(
        *ENTRY_COLUMNS, *keep
    )


def quarantine_invalid_entries(feed: DataFrame) -> DataFrame:
    """One row per distinct delivery with a null required field, and the reason."""
    return (
        feed.where(~is_valid_entry())
        .select("entry_id", "source_id", "seq", rejection_reason().alias("reason"))
        .distinct()
    )


def quarantine_counts_by_source(quarantine: DataFrame) -> DataFrame:
    """Rejected deliveries per ``(source_id, reason)``."""
    return quarantine.groupBy("source_id", "reason").agg(F.count(F.lit(1)).alias("rejected"))


def redelivered_entries(feed: DataFrame) -> DataFrame:
    """Deliveries seen in two or more rows, valid or not, with their number of copies."""
    return (
        feed.groupBy("entry_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def late_replacements(feed: DataFrame, ranks: DataFrame) -> DataFrame:
    """Feed headwords whose first-wins entry arrived after another entry of the same headword.

    These are the headwords a continuously maintained feed lexicon had to change because of late
    data: it first held the entry that arrived earliest and was later replaced. One aggregation
    per headword over valid rows (partial before the shuffle, so a hot headword costs one row per
    map task): the winner is the smallest ``(source_rank, seq)`` (for re-delivered copies, the
    earliest arrival), and ``lag_seconds`` is the whole seconds between the headword's first
    arrival and its winner's arrival.
    """
    rows = with_source_rank(feed.where(is_valid_entry()).select("source_id", "word", "seq", "ingested_at"), ranks)
    per_word = rows.groupBy("word").agg(
        F.min(F.struct("source_rank", "seq", "ingested_at")).alias("_winner"),
        F.min("ingested_at").alias("first_arrival_at"),
    )
    winner_at = F.col("_winner.ingested_at")
    return per_word.where(winner_at > F.col("first_arrival_at")).select(
        "word",
        F.col("_winner.source_rank").alias("winner_rank"),
        F.col("_winner.seq").alias("winner_seq"),
        winner_at.alias("winner_ingested_at"),
        "first_arrival_at",
        F.expr("(unix_micros(_winner.ingested_at) - unix_micros(first_arrival_at)) div 1000000").alias("lag_seconds"),
    )


# Reference SQL (DuckDB) of the valid feed entries, over tables registered under their names.
FEED_ENTRIES_SQL = """
SELECT f.word, f.explanation, f.category, s.source_rank, f.seq
FROM (SELECT DISTINCT ON (entry_id) * FROM entry_feed
      WHERE word IS NOT NULL AND explanation IS NOT NULL AND category IS NOT NULL) f
JOIN lexicon_sources s ON s.source_id = f.source_id
"""

# Reference SQL (DuckDB) of the quarantined feed deliveries.
FEED_QUARANTINE_SQL = """
SELECT DISTINCT entry_id, source_id, seq,
       CASE WHEN word IS NULL THEN 'null_word'
            WHEN explanation IS NULL THEN 'null_explanation'
            ELSE 'null_category' END AS reason
FROM entry_feed
WHERE word IS NULL OR explanation IS NULL OR category IS NULL
"""

# Reference SQL (DuckDB) of rejected deliveries per source and reason.
QUARANTINE_COUNTS_SQL = """
SELECT source_id, reason, count(*)::BIGINT AS rejected
FROM feed_quarantine GROUP BY source_id, reason
"""

# Reference SQL (DuckDB) of deliveries that arrived more than once.
REDELIVERED_SQL = """
SELECT entry_id, count(*)::BIGINT AS copies FROM entry_feed GROUP BY entry_id HAVING count(*) >= 2
"""

# Reference SQL (DuckDB) of feed headwords whose winner arrived after their first arrival (UTC).
LATE_REPLACEMENTS_SQL = """
WITH v AS (
  SELECT f.word, s.source_rank, f.seq, f.ingested_at
  FROM entry_feed f JOIN lexicon_sources s ON s.source_id = f.source_id
  WHERE f.word IS NOT NULL AND f.explanation IS NOT NULL AND f.category IS NOT NULL),
first_arrival AS (SELECT word, min(ingested_at) AS first_arrival_at FROM v GROUP BY word),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY word ORDER BY source_rank, seq, ingested_at) AS rn FROM v)
SELECT r.word, r.source_rank AS winner_rank, r.seq AS winner_seq,
       r.ingested_at AT TIME ZONE 'UTC' AS winner_ingested_at,
       a.first_arrival_at AT TIME ZONE 'UTC' AS first_arrival_at,
       (epoch_us(r.ingested_at) - epoch_us(a.first_arrival_at)) // 1000000 AS lag_seconds
FROM ranked r JOIN first_arrival a ON a.word = r.word
WHERE r.rn = 1 AND r.ingested_at > a.first_arrival_at
"""
