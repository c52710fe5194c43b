"""The Markdown study guide as ordered text blocks.

A guide is a title, then for each category in ascending code-point order its heading and the
guide lines of its entries in priority order. Blocks carry sort keys as data, so the guide is one
distributed sort rather than a loop over categories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexispark.functions.text import guide_entry, guide_heading
from lexispark.operators.ordering import with_position
from lexispark.taxonomy import DEFAULT_GUIDE_TITLE


def block_order() -> list:
    """Guide order: title, then per category its heading (kind 0) before its entries (kind 1)."""
    return [
        F.col("category").asc_nulls_first(),
        F.col("kind").asc(),
        F.col("source_rank").asc(),
        F.col("seq").asc(),
    ]


def format_heading(lexicon: DataFrame) -> DataFrame:
    """Each distinct category and its ``## Title Case`` heading."""
    return lexicon.select("category").distinct().select("category", guide_heading("category").alias("heading"))


def format_entry(lexicon: DataFrame) -> DataFrame:
    """Each entry's ``**word**: explanation`` line, text unescaped."""
    return lexicon.select("word", guide_entry("word", "explanation").alias("line"))


def guide_blocks(lexicon: DataFrame, title: str = DEFAULT_GUIDE_TITLE) -> DataFrame:
    """Unordered blocks with sort keys ``(category, kind, source_rank, seq)``; the title has none."""
    spark = lexicon.sparkSession
    title_row = spark.createDataFrame(
        [(None, -1, None, None, f"# {title}")],
        "category string, kind int, source_rank int, seq long, block string",
    )
    headings = format_heading(lexicon).select(
        "category", F.lit(0).alias("kind"), F.lit(None).cast("int").alias("source_rank"),
        F.lit(None).cast("long").alias("seq"), F.col("heading").alias("block")
    )
    entries = lexicon.select(
        "category", F.lit(1).alias("kind"), "source_rank", "seq", guide_entry("word", "explanation").alias("block")
    )
    return title_row.unionByName(headings).unionByName(entries)


def ordered_guide(lexicon: DataFrame, title: str = DEFAULT_GUIDE_TITLE) -> DataFrame:
    """Blocks numbered from 1 in guide order."""
    return with_position(guide_blocks(lexicon, title), block_order()).select("pos", "block")


def guide_section(lexicon: DataFrame, category: str = "kinship") -> DataFrame:
    """One category's heading and entry lines, numbered from 1; empty if the category is absent.

    Only the entry lines are read from the lexicon and numbered. The heading is the same text for
    every row of an exact category, so it is taken from the first numbered line, which is already
    checkpointed; the section needs one pass over the lexicon, not a second one for a distinct.
    """
    lines = lexicon.where(F.col("category") == F.lit(category)).select(
        "source_rank", "seq", guide_entry("word", "explanation").alias("block")
    )
    numbered = with_position(lines, ["source_rank", "seq"])
    heading = numbered.where(F.col("pos") == 1).select(F.lit(1).cast("long").alias("pos"), guide_heading(F.lit(category)).alias("block"))
    return heading.unionByName(numbered.select((F.col("pos") + 1).alias("pos"), "block"))


# Reference SQL (DuckDB) of Python-style title case of a column named category.
TITLE_CASE_SQL = (
    "array_to_string(list_transform(regexp_extract_all(category, '\\p{L}+|\\P{L}+'), "
    "lambda x: upper(x[1]) || lower(x[2:])), '')"
)

# Reference SQL (DuckDB) of the category headings.
FORMAT_HEADING_SQL = f"SELECT category, '## ' || {TITLE_CASE_SQL} AS heading FROM (SELECT DISTINCT category FROM lexicon)"

# Reference SQL (DuckDB) of the entry lines.
FORMAT_ENTRY_SQL = "SELECT word, '**' || word || '**: ' || explanation AS line FROM lexicon"

# Reference SQL (DuckDB) of the whole guide as numbered blocks.
GUIDE_BLOCKS_SQL = f"""
SELECT row_number() OVER (ORDER BY category NULLS FIRST, kind, source_rank, seq)::BIGINT AS pos, block FROM (
  SELECT NULL AS category, -1 AS kind, NULL::INTEGER AS source_rank, NULL::BIGINT AS seq,
         '# Vietnamese Concepts Without Direct English Translation' AS block
  UNION ALL SELECT category, 0, NULL, NULL, '## ' || {TITLE_CASE_SQL} FROM (SELECT DISTINCT category FROM lexicon)
  UNION ALL SELECT category, 1, source_rank, seq, '**' || word || '**: ' || explanation FROM lexicon)
"""

# Reference SQL (DuckDB) of the kinship section of the guide.
GUIDE_SECTION_SQL = f"""
SELECT row_number() OVER (ORDER BY kind, source_rank, seq)::BIGINT AS pos, block FROM (
  SELECT DISTINCT 0 AS kind, NULL::INTEGER AS source_rank, NULL::BIGINT AS seq, '## ' || {TITLE_CASE_SQL} AS block
  FROM lexicon WHERE category = 'kinship'
  UNION ALL SELECT 1, source_rank, seq, '**' || word || '**: ' || explanation FROM lexicon WHERE category = 'kinship')
"""
