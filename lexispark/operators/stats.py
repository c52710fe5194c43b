"""Counts and summaries over merged entries and the lexicon.

All of them are partial-then-final aggregations: every map task combines its rows before the
shuffle, so skewed keys (one headword or category holding a large share) cost no more than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexispark.functions.labels import difficulty_tier
from lexispark.operators.ordering import with_position
from lexispark.taxonomy import DEFAULT_TAXONOMY, Taxonomy

# Relative standard deviation of the distinct-headword estimate (HyperLogLog++).
APPROX_RSD = 0.01


def category_counts(lexicon: DataFrame) -> DataFrame:
    """Words per category; ``pos`` orders by count descending, then label ascending."""
    counts = lexicon.groupBy("category").agg(F.count(F.lit(1)).alias("words"))
    ranked = with_position(counts, [F.col("words").desc(), F.col("category").asc()])
    return ranked.select(F.col("pos").cast("int"), "category", "words")


def distinct_categories(lexicon: DataFrame) -> DataFrame:
    """Distinct categories numbered in ascending code-point order."""
    cats = lexicon.select("category").distinct()
    return with_position(cats, [F.col("category").asc()]).select(F.col("pos").cast("int"), "category")


def summary_stats(lexicon: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """One row: words, distinct categories, cultural words and unrounded mean complexity."""
    return lexicon.agg(
        F.count(F.lit(1)).alias("total_words"),
        F.count_distinct("category").alias("categories"),
        F.count_if(F.col("has_cultural_aspect")).alias("cultural_words"),
        F.avg("complexity").cast("double").alias("mean_complexity"),
    )


def complexity_by_category(lexicon: DataFrame) -> DataFrame:
    """Per category: words, total and mean complexity."""
    return lexicon.groupBy("category").agg(
        F.count(F.lit(1)).alias("words"),
        F.sum("complexity").cast("long").alias("total_complexity"),
        (F.sum("complexity") / F.count(F.lit(1))).cast("double").alias("mean_complexity"),
    )


def cultural_counts_by_category(lexicon: DataFrame) -> DataFrame:
    """Cultural words per cultural category."""
    return lexicon.where(F.col("has_cultural_aspect")).groupBy("category").agg(F.count(F.lit(1)).alias("words"))


def tier_frame(spark: SparkSession, taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """The tiers in teaching order, one row each, from the taxonomy."""
    rows = [(name, i) for i, name in enumerate(taxonomy.tier_names, start=1)]
    return spark.createDataFrame(rows, T.StructType([T.StructField("tier", T.StringType()), T.StructField("tier_pos", T.IntegerType())]))


def difficulty_tier_counts(lexicon: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """Words per tier, every tier shown (0 when empty).

    The per-tier counts are a handful of rows, and the tier list is fixed by the taxonomy, so the
    final join is between two tiny tables.
    """
    counts = lexicon.groupBy(difficulty_tier("category", taxonomy).alias("tier")).agg(F.count(F.lit(1)).alias("words"))
    tiers = tier_frame(lexicon.sparkSession, taxonomy)
    return (
        tiers.join(F.broadcast(counts), "tier", "left")
        .select("tier", F.coalesce("words", F.lit(0)).cast("long").alias("words"), "tier_pos")
        .orderBy("tier_pos")
        .drop("tier_pos")
    )


def surviving_rows_by_source(combined: DataFrame, ranks: DataFrame) -> DataFrame:
    """Per source rank: entries offered to the merge and entries that won their headword.

    A headword is won by its smallest rank, so counts per word and rank are enough, and every source
    is read once. Every source of the catalog gets a row, with zeros when it gave nothing.
    """
    per_word = combined.groupBy("word", "source_rank").agg(F.count(F.lit(1)).alias("n"))
    first = F.min("source_rank").over(Window.partitionBy("word"))
    given = per_word.withColumn("won", (F.col("source_rank") == first).cast("long")).groupBy("source_rank").agg(
        F.sum("n").alias("offered"), F.sum("won").alias("kept")
    )
    return (
        ranks.select("source_rank")
        .distinct()
        .join(given, "source_rank", "left")
        .select("source_rank", F.coalesce("offered", F.lit(0)).alias("offered"), F.coalesce("kept", F.lit(0)).alias("kept"))
    )


def stage_counts(combined: DataFrame, ranks: DataFrame) -> DataFrame:
    """Rows per source rank after the union, all combined rows, and unique headwords.

    All three come from the few rows of ``surviving_rows_by_source`` and their total.
    """
    totals = surviving_rows_by_source(combined, ranks).rollup("source_rank").agg(
        F.sum("offered").alias("offered"), F.sum("kept").alias("kept"), F.grouping("source_rank").alias("all")
    )

    def stage(name: str, rows: str) -> Column:
        return F.struct(F.lit(name).alias("stage"), "source_rank", F.col(rows).alias("rows"))

    both = F.array(stage("combined", "offered"), stage("unique", "kept"))
    return totals.select(F.inline(F.when(F.col("all") == 1, both).otherwise(F.array(stage("source", "offered")))))


def unknown_sources(deliveries: DataFrame, ranks: DataFrame) -> DataFrame:
    """Delivered rows whose ``source_id`` is missing or not in the catalog, which no lexicon can rank."""
    return (
        deliveries.join(ranks.select("source_id"), "source_id", "left_anti")
        .groupBy("source_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.max("delivered_at").alias("last_delivered_at"))
    )


def duplicate_headwords(combined: DataFrame) -> DataFrame:
    """Headwords offered more than once: copies, distinct glosses and labels, and the winner.

    One aggregation per headword over the merged rows: the winner is the smallest
    ``(source_rank, seq)``, which is the row first-wins deduplication keeps, so the lexicon is not
    rebuilt and joined back. Distinct counts are planned as partial aggregations over
    ``(word, value)``, so a hot headword is spread over its distinct values before it is counted.
    """
    stats = combined.groupBy("word").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("explanation").alias("explanations"),
        F.count_distinct("category").alias("categories"),
        F.min(F.struct("source_rank", "seq")).alias("_first"),
    )
    return stats.where(F.col("entries") >= 2).select(
        "word",
        "entries",
        "explanations",
        "categories",
        F.col("_first.source_rank").alias("winner_rank"),
        F.col("_first.seq").alias("winner_seq"),
    )


def overridden_compounds(compounds: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compound entries that lost their headword to an earlier entry, with the winning row."""
    merged = compounds.where(F.col("explanation").isNotNull() & F.col("category").isNotNull())
    winners = lexicon.select(
        "word",
        F.col("source_rank").alias("winner_rank"),
        F.col("seq").alias("winner_seq"),
        F.col("category").alias("winner_category"),
    )
    return (
        merged.join(winners, "word", "inner")
        .where((F.col("source_rank") != F.col("winner_rank")) | (F.col("seq") != F.col("winner_seq")))
        .select("word", "source_rank", "seq", "winner_rank", "winner_seq", "winner_category")
    )


def source_category_agreement(combined: DataFrame, lexicon: DataFrame, ranks: DataFrame) -> DataFrame:
    """Per source rank: entries offered, entries that won, and entries labelled like the winner.

    ``agreeing`` counts offered entries whose category equals the category of the entry that won
    their headword (the winners themselves included), so ``agreement`` ranks sources by how often
    their labels match the curated outcome. Offered rows are first counted per
    ``(word, source_rank, category)``, which turns a headword holding a large share of all rows into
    a few rows per source before the join with the winners.
    """
    per_label = combined.groupBy("word", "source_rank", "category").agg(F.count(F.lit(1)).alias("n"))
    winners = lexicon.select("word", F.col("category").alias("winner_category"))
    offered = (
        per_label.join(winners, "word")
        .groupBy("source_rank")
        .agg(
            F.sum("n").alias("offered"),
            F.sum(F.when(F.col("category") == F.col("winner_category"), F.col("n")).otherwise(0)).alias("agreeing"),
        )
    )
    won = lexicon.groupBy("source_rank").agg(F.count(F.lit(1)).alias("won"))
    offered_n = F.coalesce("offered", F.lit(0)).cast("long")
    agreeing_n = F.coalesce("agreeing", F.lit(0)).cast("long")
    return (
        ranks.select("source_rank")
        .distinct()
        .join(offered, "source_rank", "left")
        .join(won, "source_rank", "left")
        .select(
            "source_rank",
            offered_n.alias("offered"),
            F.coalesce("won", F.lit(0)).cast("long").alias("won"),
            agreeing_n.alias("agreeing"),
            F.when(offered_n > 0, agreeing_n / offered_n).cast("double").alias("agreement"),
        )
    )


def stale_sources(catalog: DataFrame, combined: DataFrame, lexicon: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Catalogued sources none of whose entries wins a headword, with their last delivery time.

    ``deliveries`` holds ``(source_id, delivered_at)`` rows from the source tables; a source that
    never delivered has a null time. These are the candidates for retiring a dead or shadowed feed.
    """
    offered = combined.groupBy("source_rank").agg(F.count(F.lit(1)).alias("offered"))
    winning = lexicon.select("source_rank").distinct()
    last = deliveries.groupBy("source_id").agg(F.max("delivered_at").alias("last_delivered_at"))
    sources = catalog.where(F.col("source_id").isNotNull()).select("source_id", "source_name", "kind", "source_rank")
    return (
        sources.join(winning, "source_rank", "left_anti")
        .join(offered, "source_rank", "left")
        .join(last, "source_id", "left")
        .select(
            "source_id",
            "source_name",
            "kind",
            "source_rank",
            F.coalesce("offered", F.lit(0)).cast("long").alias("offered"),
            "last_delivered_at",
        )
    )


def approx_unique_headwords(combined: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """HyperLogLog estimate of the distinct headwords offered; one row."""
    return combined.agg(F.approx_count_distinct("word", rsd).cast("long").alias("unique_words"))


# Reference SQL (DuckDB) of words per category, largest first.
CATEGORY_COUNTS_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, category)::INTEGER AS pos, category, count(*)::BIGINT AS words
FROM lexicon GROUP BY category
"""

# Reference SQL (DuckDB) of the distinct categories in ascending order.
DISTINCT_CATEGORIES_SQL = """
SELECT row_number() OVER (ORDER BY category)::INTEGER AS pos, category FROM (SELECT DISTINCT category FROM lexicon)
"""

# Reference SQL (DuckDB) of the one-row lexicon summary.
SUMMARY_STATS_SQL = """
SELECT count(*)::BIGINT AS total_words, count(DISTINCT category)::BIGINT AS categories,
       count_if(has_cultural_aspect)::BIGINT AS cultural_words, avg(complexity)::DOUBLE AS mean_complexity
FROM lexicon
"""

# Reference SQL (DuckDB) of words and complexity per category.
COMPLEXITY_BY_CATEGORY_SQL = """
SELECT category, count(*)::BIGINT AS words, sum(complexity)::BIGINT AS total_complexity,
       (sum(complexity) / count(*))::DOUBLE AS mean_complexity
FROM lexicon GROUP BY category
"""

# Reference SQL (DuckDB) of cultural words per category.
CULTURAL_COUNTS_BY_CATEGORY_SQL = """
SELECT category, count(*)::BIGINT AS words FROM lexicon WHERE has_cultural_aspect GROUP BY category
"""

# Reference SQL (DuckDB) of words per learning tier, all tiers shown.
DIFFICULTY_TIER_COUNTS_SQL = """
SELECT t.tier, coalesce(c.words, 0)::BIGINT AS words
FROM (VALUES ('beginner', 1), ('intermediate', 2), ('advanced', 3)) t(tier, tier_pos)
LEFT JOIN (SELECT CASE WHEN category IN ('food', 'sensory', 'emotion') THEN 'beginner'
                       WHEN category IN ('kinship', 'time', 'space') THEN 'intermediate'
                       ELSE 'advanced' END AS tier, count(*) AS words
           FROM lexicon GROUP BY 1) c ON c.tier = t.tier
"""

# Reference SQL (DuckDB) of row counts per stage of the merge.
STAGE_COUNTS_SQL = """
SELECT 'source' AS stage, s.source_rank, coalesce(c.n, 0)::BIGINT AS rows
FROM (SELECT DISTINCT source_rank FROM lexicon_sources WHERE source_id IS NOT NULL) s
LEFT JOIN (SELECT source_rank, count(*) AS n FROM combined GROUP BY source_rank) c ON c.source_rank = s.source_rank
UNION ALL SELECT 'combined', NULL::INTEGER, count(*)::BIGINT FROM combined
UNION ALL SELECT 'unique', NULL::INTEGER, count(*)::BIGINT FROM lexicon
"""

# Reference SQL (DuckDB) of entries offered and kept per source.
SURVIVING_ROWS_BY_SOURCE_SQL = """
SELECT s.source_rank, coalesce(o.n, 0)::BIGINT AS offered, coalesce(k.n, 0)::BIGINT AS kept
FROM (SELECT DISTINCT source_rank FROM lexicon_sources WHERE source_id IS NOT NULL) s
LEFT JOIN (SELECT source_rank, count(*) AS n FROM combined GROUP BY source_rank) o ON o.source_rank = s.source_rank
LEFT JOIN (SELECT source_rank, count(*) AS n FROM lexicon GROUP BY source_rank) k ON k.source_rank = s.source_rank
"""

# Reference SQL (DuckDB) of headwords offered more than once.
DUPLICATE_HEADWORDS_SQL = """
SELECT c.word, count(*)::BIGINT AS entries, count(DISTINCT c.explanation)::BIGINT AS explanations,
       count(DISTINCT c.category)::BIGINT AS categories, min(l.source_rank) AS winner_rank, min(l.seq) AS winner_seq
FROM combined c JOIN lexicon l ON l.word = c.word
GROUP BY c.word HAVING count(*) >= 2
"""

# Reference SQL (DuckDB) of compound entries that lost their headword.
OVERRIDDEN_COMPOUNDS_SQL = """
SELECT c.word, c.source_rank, c.seq, l.source_rank AS winner_rank, l.seq AS winner_seq, l.category AS winner_category
FROM compound_entries c JOIN lexicon l ON l.word = c.word
WHERE c.explanation IS NOT NULL AND (c.source_rank <> l.source_rank OR c.seq <> l.seq)
"""

# Reference SQL (DuckDB) of label agreement with the winning entry per source.
SOURCE_CATEGORY_AGREEMENT_SQL = """
SELECT s.source_rank, coalesce(o.offered, 0)::BIGINT AS offered, coalesce(k.won, 0)::BIGINT AS won,
       coalesce(o.agreeing, 0)::BIGINT AS agreeing,
       CASE WHEN o.offered > 0 THEN o.agreeing::DOUBLE / o.offered END AS agreement
FROM (SELECT DISTINCT source_rank FROM lexicon_sources WHERE source_id IS NOT NULL) s
LEFT JOIN (SELECT c.source_rank, count(*) AS offered, count(*) FILTER (WHERE c.category = l.category) AS agreeing
           FROM combined c JOIN lexicon l ON l.word = c.word GROUP BY c.source_rank) o ON o.source_rank = s.source_rank
LEFT JOIN (SELECT source_rank, count(*) AS won FROM lexicon GROUP BY source_rank) k ON k.source_rank = s.source_rank
"""

# Reference SQL (DuckDB) of sources that win no headword, with their last delivery (UTC).
STALE_SOURCES_SQL = """
SELECT s.source_id, s.source_name, s.kind, s.source_rank, coalesce(o.n, 0)::BIGINT AS offered,
       d.last_delivered_at AT TIME ZONE 'UTC' AS last_delivered_at
FROM lexicon_sources s
LEFT JOIN (SELECT source_rank, count(*) AS n FROM combined GROUP BY source_rank) o ON o.source_rank = s.source_rank
LEFT JOIN (SELECT source_id, max(t) AS last_delivered_at FROM (
             SELECT source_id, ingested_at AS t FROM entry_feed
             UNION ALL SELECT source_id, updated_at FROM theme_groups
             UNION ALL SELECT source_id, fetched_at FROM glossary_pages
             UNION ALL SELECT source_id, found_at FROM compound_candidates
             UNION ALL SELECT source_id, received_at FROM raw_entry_lines) GROUP BY source_id) d ON d.source_id = s.source_id
WHERE s.source_id IS NOT NULL AND s.source_rank NOT IN (SELECT source_rank FROM lexicon)
"""

# Reference SQL (DuckDB) of delivered rows whose source is not in the catalog (UTC).
UNKNOWN_SOURCES_SQL = """
SELECT source_id, count(*) AS rows, max(t) AT TIME ZONE 'UTC' AS last_delivered_at
FROM (SELECT source_id, ingested_at AS t FROM entry_feed
      UNION ALL SELECT source_id, updated_at FROM theme_groups
      UNION ALL SELECT source_id, fetched_at FROM glossary_pages
      UNION ALL SELECT source_id, found_at FROM compound_candidates
      UNION ALL SELECT source_id, received_at FROM raw_entry_lines) d
WHERE NOT EXISTS (SELECT 1 FROM lexicon_sources s WHERE s.source_id = d.source_id)
GROUP BY source_id
"""
