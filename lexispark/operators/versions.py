"""Comparing lexicons: drift between two versions, and the effect of withdrawing a source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def category_drift(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Headwords that ``entered`` or ``left`` each category from one version of a lexicon to another.

    Either version has one row per word. A word that moved gives two rows, one that kept its category
    none. Both versions go through one aggregation, so nothing is joined.
    """
    sides = later.select("category", "word", F.lit(1).alias("side")).unionByName(earlier.select("category", "word", F.lit(-1).alias("side")))
    return (
        sides.groupBy("category", "word")
        .agg(F.sum("side").alias("side"))
        .where("side != 0")
        .select("category", "word", F.when(F.col("side") > 0, "entered").otherwise("left").alias("change"))
    )


def winners_without(combined: DataFrame, source_rank: int | None) -> DataFrame:
    """Per word: ``lost``, whether its first entry is of the source, and ``next``, the first of the others.

    ``next`` is null if no other source has the word. With no rank, no entry counts as the source's.
    """
    withdrawn = F.col("source_rank").eqNullSafe(F.lit(source_rank).cast("int"))
    return combined.groupBy("word").agg(
        F.min(F.struct("source_rank", "seq", withdrawn.alias("lost")))["lost"].alias("lost"),
        F.min(F.when(~withdrawn, F.struct("source_rank", "seq", "explanation", "category"))).alias("next"),
    )


# Reference SQL (DuckDB) of words entering or leaving categories of the feed lexicon since 2026 began (UTC).
FEED_CATEGORY_DRIFT_SQL = """
WITH entries AS (
  SELECT f.word, f.category, f.ingested_at, s.source_rank, f.seq
  FROM entry_feed f JOIN lexicon_sources s ON s.source_id = f.source_id
  WHERE f.word IS NOT NULL AND f.explanation IS NOT NULL AND f.category IS NOT NULL),
later AS (SELECT DISTINCT ON (word) category, word FROM entries ORDER BY word, source_rank, seq),
earlier AS (SELECT DISTINCT ON (word) category, word FROM entries
            WHERE ingested_at < TIMESTAMPTZ '2026-01-01 00:00:00+00' ORDER BY word, source_rank, seq)
SELECT *, 'entered' AS change FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier)
UNION ALL SELECT *, 'left' FROM (SELECT * FROM earlier EXCEPT SELECT * FROM later)
"""

# Reference SQL (DuckDB) of the words that source 21 had won, and what they fall to without it.
RETRACTED_WORDS_SQL = """
SELECT l.word, CASE WHEN n.word IS NULL THEN 'removed' ELSE 'replaced' END AS outcome,
       n.explanation, n.category, n.source_rank, n.seq
FROM lexicon l
LEFT JOIN (SELECT DISTINCT ON (word) * FROM combined
           WHERE source_rank NOT IN (SELECT source_rank FROM lexicon_sources WHERE source_id = 21)
           ORDER BY word, source_rank, seq) n ON n.word = l.word
WHERE l.source_rank IN (SELECT source_rank FROM lexicon_sources WHERE source_id = 21)
"""
