"""Small summaries that new deliveries are merged into, without reading old entries again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sizes of the sketches: about 0.8 % error of distinct counts, and 0.3 % of ranks.
DISTINCT_BITS = 15
RANK_SIZE = 1024


def headword_sketches(entries: DataFrame) -> DataFrame:
    """``(source_rank, sketch)``: a theta sketch of each source's different headwords."""
    return entries.groupBy("source_rank").agg(F.theta_sketch_agg("word", DISTINCT_BITS).alias("sketch"))


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """One sketch per source from those of several deliveries; a delivery that counts twice changes nothing."""
    return sketches.groupBy("source_rank").agg(F.theta_union_agg("sketch", DISTINCT_BITS).alias("sketch"))


def source_overlap(sketches: DataFrame, ranks: DataFrame) -> DataFrame:
    """For each two sources, about how many headwords both offer and how many at least one does.

    Only sketches are compared, one per source of the catalog; a source without entries shares nothing.
    """
    known = ranks.select("source_rank").join(sketches, "source_rank", "left")
    other = known.select(F.col("source_rank").alias("other_rank"), F.col("sketch").alias("other"))
    pairs = known.join(other, F.col("source_rank") < F.col("other_rank"))
    both = F.theta_sketch_estimate(F.theta_intersection("sketch", "other"))
    either = F.coalesce(F.theta_sketch_estimate(F.theta_union("sketch", "other", DISTINCT_BITS)), F.theta_sketch_estimate("sketch"), F.theta_sketch_estimate("other"), F.lit(0))
    return pairs.select("source_rank", "other_rank", F.coalesce(both, F.lit(0)).cast("long").alias("shared_words"), either.cast("long").alias("either_words"))


def complexity_sketches(arrivals: DataFrame) -> DataFrame:
    """``(category, month, entries, sketch)``: a rank sketch of explanation length per category and month of arrival."""
    month = F.trunc(F.to_date("arrived_at"), "month").alias("month")
    return arrivals.groupBy("category", month).agg(F.count("*").alias("entries"), F.kll_sketch_agg_bigint("complexity", RANK_SIZE).alias("sketch"))


def complexity_quantiles(sketches: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of explanation length per category and month, and over all months (null)."""
    total = sketches.groupBy("category").agg(
        F.lit(None).cast("date").alias("month"), F.sum("entries").alias("entries"), F.kll_merge_agg_bigint("sketch", RANK_SIZE).alias("sketch")
    )
    shares = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return sketches.unionByName(total).select(
        "category", "month", "entries", *[F.kll_sketch_get_quantile_bigint("sketch", F.lit(share)).alias(name) for name, share in shares.items()]
    )
