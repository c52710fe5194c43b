"""Filters, rankings and row listings over a built lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexispark.functions.labels import difficulty_tier
from lexispark.functions.text import token_count, token_count_sql
from lexispark.operators.ordering import first_rows, with_position
from lexispark.taxonomy import DEFAULT_TAXONOMY, Taxonomy


def by_complexity() -> list:
    """Ranking of entries by complexity: most tokens first, ties in priority order."""
    return [F.col("complexity").desc(), F.col("source_rank").asc(), F.col("seq").asc()]


def by_priority() -> list:
    """Priority order: lower source rank first, then lower position within the source."""
    return [F.col("source_rank").asc(), F.col("seq").asc()]


def filter_category(lexicon: DataFrame, category: str = "kinship") -> DataFrame:
    """Entries whose category equals ``category`` exactly (after deduplication)."""
    return lexicon.where(F.col("category") == F.lit(category))


def filter_cultural(lexicon: DataFrame) -> DataFrame:
    """Entries flagged as cultural, all columns kept."""
    return lexicon.where(F.col("has_cultural_aspect"))


def cultural_insights(lexicon: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """Cultural concepts with their significance and category, carrying the priority order."""
    return lexicon.where(F.col("category").isin(*taxonomy.cultural)).select(
        F.col("word").alias("concept"),
        F.col("explanation").alias("cultural_significance"),
        "category",
        "source_rank",
        "seq",
    )


def lexicon_with_tier(lexicon: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """Every entry's word, category and learning tier."""
    return lexicon.select("word", "category", difficulty_tier("category", taxonomy).alias("tier"))


def blank_explanations(lexicon: DataFrame) -> DataFrame:
    """Entries whose explanation has no tokens (empty or all whitespace)."""
    return lexicon.where(F.col("complexity") == 0).select("word", "explanation", "category")


def preview(lexicon: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` entries in priority order."""
    top = first_rows(lexicon, by_priority(), n)
    return top.select(F.col("pos").cast("int"), "word", "explanation", "category")


def sort_by_complexity(lexicon: DataFrame) -> DataFrame:
    """All entries ranked by complexity, highest first; ``pos`` is dense and unique."""
    ranked = with_position(lexicon.select("word", "explanation", "category", "complexity", "source_rank", "seq"), by_complexity())
    return ranked.select("pos", "word", "explanation", "category", "complexity")


def top_complex_entries(lexicon: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` entries with the most explanation tokens; a distributed top-k."""
    top = first_rows(lexicon, by_complexity(), k)
    return top.select(F.col("pos").cast("long"), "word", "explanation", "category", "complexity")


def top_complex_per_category(lexicon: DataFrame, k: int = 3) -> DataFrame:
    """Each category's ``k`` most complex entries.

    The rank filter becomes a partial ``WindowGroupLimit`` before the shuffle, so even a category
    holding most of the lexicon sends at most ``k`` rows per map task.
    """
    ranked = Window.partitionBy("category").orderBy(*by_complexity())
    return (
        lexicon.withColumn("pos", F.row_number().over(ranked))
        .where(F.col("pos") <= k)
        .select("category", F.col("pos").cast("int"), "word", "complexity")
    )


def headword_token_counts(lexicon: DataFrame) -> DataFrame:
    """Number of headwords per whitespace token count of the headword."""
    return (
        lexicon.groupBy(token_count("word").cast("int").alias("tokens"))
        .agg(F.count(F.lit(1)).alias("words"))
    )


# Reference SQL (DuckDB) of the kinship entries of the lexicon.
FILTER_CATEGORY_SQL = "SELECT * FROM lexicon WHERE category = 'kinship'"

# Reference SQL (DuckDB) of the cultural entries of the lexicon.
FILTER_CULTURAL_SQL = "SELECT * FROM lexicon WHERE has_cultural_aspect"

# Reference SQL (DuckDB) of the cultural insights.
CULTURAL_INSIGHTS_SQL = """
SELECT word AS concept, explanation AS cultural_significance, category, source_rank, seq
FROM lexicon WHERE category IN ('kinship', 'virtue', 'ritual', 'philosophy', 'social')
"""

# Reference SQL (DuckDB) of every entry with its tier.
LEXICON_WITH_TIER_SQL = """
SELECT word, category,
       CASE WHEN category IN ('food', 'sensory', 'emotion') THEN 'beginner'
            WHEN category IN ('kinship', 'time', 'space') THEN 'intermediate'
            ELSE 'advanced' END AS tier
FROM lexicon
"""

# Reference SQL (DuckDB) of the entries with a token-free explanation.
BLANK_EXPLANATIONS_SQL = "SELECT word, explanation, category FROM lexicon WHERE complexity = 0"

# Reference SQL (DuckDB) of the first ten entries in priority order.
PREVIEW_SQL = """
SELECT row_number() OVER (ORDER BY source_rank, seq)::INTEGER AS pos, word, explanation, category
FROM lexicon QUALIFY pos <= 10
"""

# Reference SQL (DuckDB) of the complexity ranking.
SORT_BY_COMPLEXITY_SQL = """
SELECT row_number() OVER (ORDER BY complexity DESC, source_rank, seq)::BIGINT AS pos,
       word, explanation, category, complexity
FROM lexicon
"""

# Reference SQL (DuckDB) of the ten most complex entries.
TOP_COMPLEX_ENTRIES_SQL = """
SELECT row_number() OVER (ORDER BY complexity DESC, source_rank, seq)::BIGINT AS pos,
       word, explanation, category, complexity
FROM lexicon QUALIFY pos <= 10
"""

# Reference SQL (DuckDB) of the three most complex entries per category.
TOP_COMPLEX_PER_CATEGORY_SQL = """
SELECT category, row_number() OVER (PARTITION BY category ORDER BY complexity DESC, source_rank, seq)::INTEGER AS pos,
       word, complexity
FROM lexicon QUALIFY pos <= 3
"""

# Reference SQL (DuckDB) of headwords per headword token count.
HEADWORD_TOKEN_COUNTS_SQL = f"""
SELECT {token_count_sql('word')}::INTEGER AS tokens, count(*)::BIGINT AS words FROM lexicon GROUP BY 1
"""
