"""The lexicon over time: which entry it held for each headword, and how long explanations became."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _records(arrivals: DataFrame, *keys: Column | str) -> DataFrame:
    """Rows earlier in priority than all that arrived before them under the same ``keys``."""
    order = Window.partitionBy(*keys).orderBy("arrived_at", "source_rank", "seq")
    best = F.min(F.struct("source_rank", "seq")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    return arrivals.withColumn("best", best).where(F.col("best").isNull() | (F.struct("source_rank", "seq") < F.col("best"))).drop("best")


def lexicon_history(arrivals: DataFrame) -> DataFrame:
    """Every entry that the lexicon ever held, with the time from which and until which it did.

    At any time the lexicon holds, per exact headword, the first entry by ``(source_rank, seq)`` of those
    delivered by then. Only an entry that beats all earlier ones can be held. A headword's deliveries are
    first cut to those of each day that beat the day's earlier ones, which are very few, so even a
    headword with a large share of all rows is spread over as many tasks as it has days. ``valid_to`` is
    null for entries still held. Repeated deliveries of an entry change nothing.
    """
    daily = _records(arrivals, "word", F.to_date("arrived_at"))
    later = Window.partitionBy("word").orderBy("arrived_at")
    return _records(daily, "word").select(
        "word", "explanation", "category", "source_rank", "seq",
        F.col("arrived_at").alias("valid_from"), F.lead("arrived_at").over(later).alias("valid_to"),
    )


# Reference SQL (DuckDB) of the entries that the lexicon held, by comparing each with all that came before.
LEXICON_HISTORY_SQL = """
SELECT word, explanation, category, source_rank, seq, arrived_at AS valid_from,
       lead(arrived_at) OVER (PARTITION BY word ORDER BY arrived_at) AS valid_to
FROM (SELECT *, min(place) OVER (PARTITION BY word ORDER BY arrived_at) AS best
      FROM (SELECT *, row_number() OVER (ORDER BY source_rank, seq) AS place FROM arrivals))
WHERE place = best
"""
