"""Merging sources and building the lexicon: union, first-entry deduplication and enrichment.

Priority order is data, not row position: ``(source_rank, seq)`` is unique per entry, lower first.
Deduplication keeps, per exact headword, the whole row that comes first in that order, so the
result is independent of partitioning and file order, and applying it twice changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexispark.functions.labels import cultural_flag, difficulty_tier
from lexispark.functions.text import token_count, token_count_sql
from lexispark.schemas import ENTRY_COLUMNS, LEXICON_COLUMNS
from lexispark.taxonomy import DEFAULT_TAXONOMY, Taxonomy


def combine_sources(*sources: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Union of entry sources with repeats kept, minus rows lacking word, explanation or category.

    ``keep`` names columns beyond those of an entry. Each input already carries its ``source_rank``; the union itself is free (no shuffle).
    """
    if not sources:
        raise ValueError("combine_sources needs at least one source")
    union = reduce(
        lambda a, b: a.unionByName(b),
        [s.select(*ENTRY_COLUMNS, *keep) for s in sources],
    )
    return union.where(F.col("word").isNotNull() & F.col("explanation").isNotNull() & F.col("category").isNotNull())


def dedup_first(entries: DataFrame) -> DataFrame:
    """Keep the whole first row, by ``(source_rank, seq)``, of each exact headword.

    ``row_number() == 1`` lets Spark plan a partial ``WindowGroupLimit`` before the shuffle, so a
    headword that holds a large share of all rows leaves each map task as a single row.
    """
    first = Window.partitionBy("word").orderBy("source_rank", "seq")
    return (
        entries.withColumn("_rank_in_word", F.row_number().over(first))
        .where(F.col("_rank_in_word") == 1)
        .drop("_rank_in_word")
    )


def with_complexity(entries: DataFrame) -> DataFrame:
    """Add ``complexity``: whitespace tokens in the explanation (0 when empty or blank)."""
    return entries.withColumn("complexity", token_count("explanation"))


def with_cultural_flag(entries: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """Add ``has_cultural_aspect``: the category is exactly one of the cultural labels."""
    return entries.withColumn("has_cultural_aspect", cultural_flag("category", taxonomy))


def with_difficulty(entries: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """Add ``tier``, the learning tier of the exact category label."""
    return entries.withColumn("tier", difficulty_tier("category", taxonomy))


def build_lexicon(entries: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """First entry per headword with ``complexity`` and ``has_cultural_aspect``; one shuffle."""
    return (
        dedup_first(entries)
        .transform(with_complexity)
        .transform(lambda df: with_cultural_flag(df, taxonomy))
        .select(*LEXICON_COLUMNS)
    )


# Reference SQL (DuckDB) of the merged sources, over the per-source entry views.
COMBINED_SQL = """
SELECT * FROM (
  SELECT word, explanation, category, source_rank, seq FROM theme_entries
  UNION ALL SELECT word, explanation, category, source_rank, seq FROM page_entries
  UNION ALL SELECT word, explanation, category, source_rank, seq FROM compound_entries
  UNION ALL SELECT word, explanation, category, source_rank, seq FROM feed_entries
  UNION ALL SELECT word, explanation, category, source_rank, seq FROM raw_entries)
WHERE word IS NOT NULL AND explanation IS NOT NULL AND category IS NOT NULL
"""

# Reference SQL (DuckDB) of the first entry per exact headword.
DEDUP_FIRST_SQL = """
SELECT word, explanation, category, source_rank, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY word ORDER BY source_rank, seq) AS rn FROM combined)
WHERE rn = 1
"""

# Reference SQL (DuckDB) of the learning tier of a category column named category.
TIER_SQL = """CASE WHEN category IN ('food', 'sensory', 'emotion') THEN 'beginner'
     WHEN category IN ('kinship', 'time', 'space') THEN 'intermediate'
     ELSE 'advanced' END"""

# Reference SQL (DuckDB) of the cultural flag of a category column named category.
CULTURAL_SQL = "coalesce(category IN ('kinship', 'virtue', 'ritual', 'philosophy', 'social'), false)"

# Reference SQL (DuckDB) of the merged rows with their complexity.
WITH_COMPLEXITY_SQL = f"""
SELECT word, explanation, category, source_rank, seq, {token_count_sql('explanation')} AS complexity FROM combined
"""

# Reference SQL (DuckDB) of the merged rows with their cultural flag.
WITH_CULTURAL_FLAG_SQL = f"""
SELECT word, explanation, category, source_rank, seq, {CULTURAL_SQL} AS has_cultural_aspect FROM combined
"""

# Reference SQL (DuckDB) of the merged rows with their learning tier.
WITH_DIFFICULTY_SQL = f"""
SELECT word, explanation, category, source_rank, seq, {TIER_SQL} AS tier FROM combined
"""

# Reference SQL (DuckDB) of the curated lexicon.
LEXICON_SQL = f"""
SELECT word, explanation, category, {token_count_sql('explanation')} AS complexity,
       {CULTURAL_SQL} AS has_cultural_aspect, source_rank, seq
FROM first_entries
"""
