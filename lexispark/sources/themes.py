"""Themed groups: nested entry lists, flattened in group order then item order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexispark.schemas import ENTRY_COLUMNS
from lexispark.sources.catalog import with_source_rank

# seq of an item = group_pos * GROUP_STRIDE + its position in the group, so seq orders by group,
# then item, and stays unique while groups hold fewer than 2^32 items.
GROUP_STRIDE = 1 << 32


def flatten_theme_groups(groups: DataFrame, ranks: DataFrame, *keep: str) -> DataFrame:
    """One entry per group item, fields as stored (nulls kept), with the columns of its group named in ``keep``.

    ``posexplode`` runs inside each scan task, so flattening never shuffles; a null or empty
    item list yields no rows.
    """
    items = groups.select(
        "source_id",
        "group_pos",
        *keep,
        F.posexplode("items").alias("pos", "item"),
    )
    entries = items.select(
        "source_id",
        F.col("item.word").alias("word"),
        F.col("item.explanation").alias("explanation"),
        F.col("item.category").alias("category"),
        (F.col("group_pos").cast("long") * F.lit(GROUP_STRIDE) + F.col("pos")).alias("seq"),
        *keep,
    )
    return with_source_rank(entries, ranks).select(*ENTRY_COLUMNS, *keep)


# Reference SQL (DuckDB) of the flattened themed groups.
THEME_ENTRIES_SQL = """
SELECT (g.item).word AS word, (g.item).explanation AS explanation, (g.item).category AS category,
       s.source_rank, g.group_pos::BIGINT * 4294967296 + g.pos AS seq
FROM (SELECT source_id, group_pos, unnest(items) AS item, generate_subscripts(items, 1) - 1 AS pos
      FROM theme_groups) g
JOIN lexicon_sources s ON s.source_id = g.source_id
"""
