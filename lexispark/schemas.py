"""Declared schemas of the source tables and of the tables the library produces.

Sources are always read with these schemas, never inferred, so a missing or retyped column fails
at read time instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import types as T

ENTRY_STRUCT = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("explanation", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)

LEXICON_SOURCES = T.StructType(
    [
        T.StructField("source_id", T.IntegerType()),
        T.StructField("source_name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("source_rank", T.IntegerType()),
        T.StructField("lang", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

ENTRY_FEED = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("source_id", T.IntegerType()),
        T.StructField("seq", T.LongType()),
        T.StructField("word", T.StringType()),
        T.StructField("explanation", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

THEME_GROUPS = T.StructType(
    [
        T.StructField("group_id", T.LongType()),
        T.StructField("source_id", T.IntegerType()),
        T.StructField("group_pos", T.IntegerType()),
        T.StructField("group_name", T.StringType()),
        T.StructField("items", T.ArrayType(ENTRY_STRUCT)),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

GLOSSARY_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("source_id", T.IntegerType()),
        T.StructField("url", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
    ]
)

COMPOUND_CANDIDATES = T.StructType(
    [
        T.StructField("cand_id", T.LongType()),
        T.StructField("source_id", T.IntegerType()),
        T.StructField("seq", T.LongType()),
        T.StructField("word", T.StringType()),
        T.StructField("explanation", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("miner_score", T.DoubleType()),
        T.StructField("found_at", T.TimestampType()),
    ]
)

RAW_ENTRY_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source_id", T.IntegerType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("fmt", T.StringType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

SOURCE_TABLES = {
    "lexicon_sources": LEXICON_SOURCES,
    "entry_feed": ENTRY_FEED,
    "theme_groups": THEME_GROUPS,
    "glossary_pages": GLOSSARY_PAGES,
    "compound_candidates": COMPOUND_CANDIDATES,
    "raw_entry_lines": RAW_ENTRY_LINES,
}

# Priority-ordered entries: (source_rank, seq) is unique per row and orders rows first to last.
ENTRIES = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("explanation", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("source_rank", T.IntegerType()),
        T.StructField("seq", T.LongType()),
    ]
)

ENTRY_COLUMNS = ("word", "explanation", "category", "source_rank", "seq")

LEXICON_COLUMNS = (
    "word",
    "explanation",
    "category",
    "complexity",
    "has_cultural_aspect",
    "source_rank",
    "seq",
)

# Priority order of entries: lower source rank first, then lower position within the source.
ORDER_COLUMNS = ("source_rank", "seq")
