"""Working sessions and silences of each source, from the times of its entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexispark.operators.ordering import with_position

GAP_MINUTES = 30
SILENCE_FACTOR = 10


def _joined(spans: DataFrame, gap_minutes: int, *keys: str) -> DataFrame:
    """Spans under the same ``keys`` that follow one another in less than the gap, as one."""
    order = Window.partitionBy(*keys).orderBy("started_at")
    pause = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(order))
    begun = spans.withColumn("begins", F.coalesce(pause >= gap_minutes * 60_000_000, F.lit(True)).cast("int"))
    numbered = begun.withColumn("number", F.sum("begins").over(order))
    return numbered.groupBy(*keys, "number").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("entries").alias("entries")
    ).drop("number")


def delivery_sessions(written: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """``(source_id, started_at, ended_at, entries)``: a source's entries with less than the gap between neighbours.

    ``written`` has ``entry_id``, ``source_id`` and ``recorded_at``; entries without a time belong to no session, and
    copies count once. Each day of a source is joined first, so a source with very many entries is spread
    over tasks, and only its days' sessions meet. Order of arrival changes nothing.
    """
    entries = written.where("recorded_at is not null").select("entry_id", "source_id", "recorded_at").distinct()
    times = entries.groupBy("source_id", F.col("recorded_at").alias("started_at")).agg(F.count("*").alias("entries"))
    times = times.withColumns({"ended_at": F.col("started_at"), "day": F.to_date("started_at")})
    return _joined(_joined(times, gap_minutes, "source_id", "day").drop("day"), gap_minutes, "source_id").select("source_id", "started_at", "ended_at", "entries")


def silent_sources(arrivals: DataFrame, factor: int = SILENCE_FACTOR) -> DataFrame:
    """``(source_id, silent_since, usual_gap_seconds)``: silences of over ``factor`` times a source's usual gap.

    ``arrivals`` has ``source_id`` and ``ingested_at``; equal times count once. The usual gap is the mean between
    arrivals so far, so the first arrival has none. A silence that still lasts is measured up to the latest
    arrival of any source. Arrivals are numbered in one global order, so no source gathers in one task.
    """
    times = arrivals.select("source_id", F.unix_micros("ingested_at").alias("at")).distinct()
    placed = with_position(times, ["source_id", "at"])
    begun = placed.groupBy("source_id").agg(F.min("pos").alias("first_pos"), F.min("at").alias("first_at"))
    following = placed.select("source_id", (F.col("pos") - 1).alias("pos"), F.col("at").alias("next_at"))
    latest = placed.agg(F.max("at")).first()[0]
    gaps = F.col("pos") - F.col("first_pos")
    silence = F.coalesce("next_at", F.lit(latest)) - F.col("at")
    rows = placed.join(begun, "source_id").join(following, ["source_id", "pos"], "left").where((gaps > 0) & (silence * gaps > factor * (F.col("at") - F.col("first_at"))))
    return rows.select("source_id", F.timestamp_micros("at").alias("silent_since"), ((F.col("at") - F.col("first_at")) / gaps / 1_000_000).alias("usual_gap_seconds"))


# Reference SQL (DuckDB) of silences of over ten times the usual gap (UTC).
SILENT_SOURCES_SQL = """
SELECT source_id, ingested_at AT TIME ZONE 'UTC' AS silent_since, (moment - first_at) / gaps / 1000000 AS usual_gap_seconds
FROM (SELECT source_id, ingested_at, epoch_us(ingested_at) AS moment, min(epoch_us(ingested_at)) OVER w AS first_at, row_number() OVER w - 1 AS gaps,
             coalesce(lead(epoch_us(ingested_at)) OVER w, (SELECT max(epoch_us(ingested_at)) FROM entry_feed)) AS until
      FROM (SELECT DISTINCT source_id, ingested_at FROM entry_feed) WINDOW w AS (PARTITION BY source_id ORDER BY ingested_at))
WHERE gaps > 0 AND (until - moment) * gaps > 10 * (moment - first_at)
"""

# Reference SQL (DuckDB) of working sessions half an hour apart (UTC).
DELIVERY_SESSIONS_SQL = """
SELECT source_id, min(recorded_at) AT TIME ZONE 'UTC' AS started_at, max(recorded_at) AT TIME ZONE 'UTC' AS ended_at, count(*) AS entries
FROM (SELECT *, sum(begins) OVER (PARTITION BY source_id ORDER BY recorded_at, entry_id ROWS UNBOUNDED PRECEDING) AS number
      FROM (SELECT *, CASE WHEN recorded_at - lag(recorded_at) OVER (PARTITION BY source_id ORDER BY recorded_at, entry_id) < INTERVAL 30 MINUTE
                      THEN 0 ELSE 1 END AS begins
            FROM (SELECT DISTINCT entry_id, source_id, recorded_at FROM entry_feed WHERE recorded_at IS NOT NULL)))
GROUP BY source_id, number
"""
