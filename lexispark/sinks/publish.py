"""Publishing a lexicon: CSV table, JSON study materials and a Markdown guide.

Every output is a folder of part files written by the executors, never a single file funnelled
through one task. Ordered outputs are range-sorted first, so reading the part files in name order
and their rows in file order gives the published order. A rerun replaces earlier files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexispark.operators.guide import ordered_guide
from lexispark.operators.materials import DEFAULT_PAGE_SPAN, group_by_category, group_by_difficulty
from lexispark.operators.ordering import with_position
from lexispark.operators.select import cultural_insights
from lexispark.taxonomy import DEFAULT_GUIDE_TITLE, DEFAULT_TAXONOMY, Taxonomy

# CSV dialect of the published lexicon: header in every file, '"' quoting with doubled quotes,
# values never trimmed, UTF-8, '\n' between records.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

# Reading the CSV back: records may span lines inside quotes. The null marker is a control
# character that lexicon text never holds, so a quoted empty field reads back as ''.
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "encoding": "UTF-8",
}

CSV_READ_SCHEMA = (
    "word string, explanation string, category string, complexity bigint, has_cultural_aspect string"
)

# Text between guide blocks: every block is followed by one blank line.
GUIDE_SEPARATOR = "\n\n"

MATERIALS_JSON = ("by_category", "difficulty_levels", "cultural_insights")


def lexicon_csv_rows(lexicon: DataFrame) -> DataFrame:
    """The CSV columns in priority order; the flag is written ``True`` or ``False``."""
    return lexicon.orderBy("source_rank", "seq").select(
        "word",
        "explanation",
        "category",
        "complexity",
        F.initcap(F.col("has_cultural_aspect").cast("string")).alias("has_cultural_aspect"),
    )


def write_lexicon_csv(lexicon: DataFrame, path: str) -> None:
    """Publish the lexicon as CSV files in ``path``."""
    lexicon_csv_rows(lexicon).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_lexicon_csv(spark: SparkSession, path: str) -> DataFrame:
    """A published CSV folder read back, with ``pos`` numbering data rows in file order."""
    rows = (
        spark.read.schema(CSV_READ_SCHEMA)
        .options(**CSV_READ_OPTIONS)
        .csv(path)
        .withColumn("_file", F.input_file_name())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    ranked = with_position(rows, [F.col("_file").asc(), F.col("_row").asc()])
    return ranked.select("pos", "word", "explanation", "category", "complexity", "has_cultural_aspect")


def materials_datasets(
    lexicon: DataFrame, page_span: int = DEFAULT_PAGE_SPAN, taxonomy: Taxonomy = DEFAULT_TAXONOMY
) -> dict[str, DataFrame]:
    """The three study-material datasets, each sorted into its published order."""
    by_category = group_by_category(lexicon, page_span).orderBy("cat_pos").select("category", "entries")
    tiers = group_by_difficulty(lexicon, page_span, taxonomy).orderBy("tier_pos").select("tier", "words")
    insights = (
        cultural_insights(lexicon, taxonomy)
        .orderBy("source_rank", "seq")
        .select("concept", "cultural_significance", "category")
    )
    return {"by_category": by_category, "difficulty_levels": tiers, "cultural_insights": insights}


def write_materials_json(
    lexicon: DataFrame,
    path: str,
    page_span: int = DEFAULT_PAGE_SPAN,
    taxonomy: Taxonomy = DEFAULT_TAXONOMY,
) -> None:
    """Publish the materials as three JSON Lines datasets (UTF-8, non-ASCII unescaped), one folder each in ``path``."""
    for section, df in materials_datasets(lexicon, page_span, taxonomy).items():
        df.write.mode("overwrite").options(encoding="UTF-8", ignoreNullFields="false").json(f"{path}/{section}")


def materials_section_counts(spark: SparkSession, path: str) -> DataFrame:
    """Rows per published section, read back from the files."""
    counts = None
    for section in MATERIALS_JSON:
        n = spark.read.json(f"{path}/{section}").agg(F.count(F.lit(1)).alias("items"))
        part = n.select(F.lit(section).alias("section"), "items")
        counts = part if counts is None else counts.unionByName(part)
    return counts


def write_markdown_guide(
    lexicon: DataFrame, path: str, title: str = DEFAULT_GUIDE_TITLE
) -> DataFrame:
    """Publish the guide as UTF-8 text in ``path``; returns the numbered blocks written."""
    blocks = ordered_guide(lexicon, title)
    text = blocks.sortWithinPartitions("pos").select("block")
    text.write.mode("overwrite").options(lineSep=GUIDE_SEPARATOR, encoding="UTF-8").text(path)
    return blocks
