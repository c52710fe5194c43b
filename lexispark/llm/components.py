"""Connected components of a graph given as a table of links, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexispark.operators.ordering import ensure_checkpoint_dir


LINKS_PER_TASK = 250_000


def _stored(links: DataFrame) -> DataFrame:
    """Different links, checkpointed, and read by as few tasks as their number needs."""
    stored = links.distinct().checkpoint()
    return stored.coalesce(stored.count() // LINKS_PER_TASK + 1)


def _finished(links: DataFrame) -> bool:
    """Whether every id hangs below one other, which hangs below none."""
    ends = F.array(F.struct(F.col("hi").alias("id"), F.lit(1).alias("below")), F.struct(F.col("lo").alias("id"), F.lit(0).alias("below")))
    seen = links.select(F.inline(ends)).groupBy("id").agg(F.sum("below").alias("below"), F.min("below").alias("least"))
    return seen.where("below > 1 or below = 1 and least = 0").isEmpty()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(id, component)`` for every id of a link; the component is the smallest id reachable.

    Rounds of two steps hang each id below the smallest id it can see: first the larger neighbours
    of every id, then its smaller ones. Only minima and joins are needed, so an id with very many
    links is pre-aggregated before the shuffle and split by the adaptive skew join. The links never
    grow in number, and chains shorten by at least half each round. Each round's links are
    checkpointed, so a lost executor costs no more than one round. Links with a null end are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    current = _stored(links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")))
    while not _finished(current):
        both = current.unionByName(current.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        lowest = both.groupBy("hi").agg(F.least(F.min("lo"), F.col("hi")).alias("root"))
        larger = both.where("lo > hi").join(lowest, "hi").select(F.col("lo").alias("hi"), F.col("root").alias("lo"))
        lowest = larger.groupBy("hi").agg(F.min("lo").alias("root"))
        smaller = larger.join(lowest, "hi").where("lo != root").select(F.col("lo").alias("hi"), F.col("root").alias("lo"))
        current = _stored(smaller.unionByName(lowest.withColumnRenamed("root", "lo")))
    roots = current.select(F.col("lo").alias("id"), F.col("lo").alias("component")).distinct()
    return current.select(F.col("hi").alias("id"), F.col("lo").alias("component")).unionByName(roots)
