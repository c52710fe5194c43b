"""Stored glossary pages: headword and gloss pairs harvested from definition lists.

An entry is ``<dt>`` or ``<dt data-cat="C">``, a headword without ``<``, ``</dt>``, then directly
``<dd>``, a gloss, and the first following ``</dd>``. Matches are taken left to right without
overlap; a term with no ``<dd>`` right after it, or a gloss never closed (a cut-off page), yields
nothing. Glosses keep their tags, entities and line breaks as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexispark.operators.ordering import with_position
from lexispark.schemas import ENTRY_COLUMNS
from lexispark.sources.catalog import with_source_rank

# One glossary entry. Groups: 1 category, 2 headword, 3 gloss. (?s) lets a gloss span lines.
ENTRY_PATTERN = r'(?s)<dt(?: data-cat="([^"]*)")?>([^<]*)</dt><dd>(.*?)</dd>'

# Opening of a term tag that carries a category.
CATEGORY_OPEN = '<dt data-cat="'

# seq of a harvested entry = page_id * PAGE_STRIDE + its match position in the page.
PAGE_STRIDE = 100_000


def match_fields(m: Column) -> tuple[Column, Column, Column]:
    """``(category, word, gloss)`` of one whole ``ENTRY_PATTERN`` match, by position.

    A match is ``<dt>`` or ``<dt data-cat="C">`` (C has no ``"``), a headword without ``<``,
    ``</dt><dd>``, the gloss, and ``</dd>``; so the fields are cut out with string offsets instead
    of matching the pattern again.
    """
    has_cat = m.startswith(CATEGORY_OPEN)
    category = F.when(has_cat, F.substring_index(m.substr(F.lit(len(CATEGORY_OPEN) + 1), F.length(m)), '"', 1))
    open_len = F.when(has_cat, F.length(category) + len(CATEGORY_OPEN) + 2).otherwise(F.lit(len("<dt>")))
    rest = m.substr(open_len + 1, F.length(m))
    word = F.substring_index(rest, "<", 1)
    gloss_start = F.length(word) + len("</dt><dd>") + 1
    gloss = rest.substr(gloss_start, F.length(rest) - gloss_start + 1 - len("</dd>"))
    return category, word, gloss


def harvest_glossary_pages(pages: DataFrame, ranks: DataFrame, *keep: str) -> DataFrame:
    """Entries of every page, in page then position order, with ``page_id`` and the columns named in ``keep``.

    The page is scanned once for whole matches; each match is then cut into its fields.
    Everything happens inside the scan task, so harvesting never shuffles.
    """
    pattern = F.lit(ENTRY_PATTERN)
    matches = pages.select(
        "page_id",
        "source_id",
        *keep,
        F.posexplode(F.regexp_extract_all("html", pattern, 0)).alias("pos", "m"),
    )
    category, word, gloss = match_fields(F.col("m"))
    entries = matches.select(
        "page_id",
        "source_id",
        *keep,
        word.alias("word"),
        gloss.alias("explanation"),
        category.alias("category"),
        (F.col("page_id") * F.lit(PAGE_STRIDE) + F.col("pos")).alias("seq"),
    )
    return with_source_rank(entries, ranks).select("page_id", *ENTRY_COLUMNS, *keep)


def page_entry_counts(pages: DataFrame) -> DataFrame:
    """Entries harvested per page, including pages that yield none."""
    return pages.select(
        "page_id",
        "lang",
        "url",
        F.size(F.regexp_extract_all("html", F.lit(ENTRY_PATTERN), 0)).cast("long").alias("entries"),
    )


def page_refetch_changes(pages: DataFrame, entries: DataFrame) -> DataFrame:
    """Words added, removed or changed each time a page was fetched again.

    Fetches of one exact url follow one another by ``(fetched_at, page_id)``; ``entries`` are the
    harvested entries of ``pages``, and of a word's entries in one fetch the first counts. Fetches are
    put in one global order, so a url fetched very often does not end up in one task.
    """
    fetches = with_position(pages.where("url is not null").select("url", "fetched_at", "page_id"), ["url", "fetched_at", "page_id"])
    before = fetches.select("url", (F.col("pos") + 1).alias("pos"), F.col("page_id").alias("previous_page_id"))
    pairs = fetches.select("url", "pos", "page_id").join(before, ["url", "pos"])
    sides = F.array(F.struct(F.col("page_id").alias("fetch"), F.lit(True).alias("later")), F.struct(F.col("previous_page_id").alias("fetch"), F.lit(False).alias("later")))
    sides = pairs.select("page_id", "previous_page_id", F.inline(sides))
    entry = F.struct("seq", "explanation", "category")
    words = entries.withColumnRenamed("page_id", "fetch").join(sides, "fetch").groupBy("page_id", "previous_page_id", "word").agg(
        F.min(F.when(~F.col("later"), entry)).alias("old"), F.min(F.when(F.col("later"), entry)).alias("new")
    )
    same = (F.col("old.explanation") == F.col("new.explanation")) & F.col("old.category").eqNullSafe(F.col("new.category"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(~same, "changed")
    columns = [F.col(f"{side}.{name}").alias(f"{side}_{name}") for name in ("explanation", "category") for side in ("old", "new")]
    return words.select("page_id", "previous_page_id", "word", change.alias("change"), *columns).where("change is not null")


# Reference SQL (DuckDB) of the harvested page entries; the pattern is ENTRY_PATTERN.
PAGE_ENTRIES_SQL = """
SELECT m.page_id,
       regexp_extract(m.m, '(?s)<dt(?: data-cat="([^"]*)")?>([^<]*)</dt><dd>(.*?)</dd>', 2) AS word,
       regexp_extract(m.m, '(?s)<dt(?: data-cat="([^"]*)")?>([^<]*)</dt><dd>(.*?)</dd>', 3) AS explanation,
       CASE WHEN starts_with(m.m, '<dt data-cat=')
            THEN regexp_extract(m.m, '(?s)<dt(?: data-cat="([^"]*)")?>([^<]*)</dt><dd>(.*?)</dd>', 1) END AS category,
       s.source_rank, m.page_id * 100000 + m.pos AS seq
FROM (SELECT page_id, source_id, unnest(ms) AS m, generate_subscripts(ms, 1) - 1 AS pos
      FROM (SELECT page_id, source_id,
                   regexp_extract_all(html, '(?s)<dt(?: data-cat="([^"]*)")?>([^<]*)</dt><dd>(.*?)</dd>') AS ms
            FROM glossary_pages)) m
JOIN lexicon_sources s ON s.source_id = m.source_id
"""

# Reference SQL (DuckDB) of harvested entries per page.
PAGE_ENTRY_COUNTS_SQL = """
SELECT page_id, lang, url,
       len(regexp_extract_all(html, '(?s)<dt(?: data-cat="([^"]*)")?>([^<]*)</dt><dd>(.*?)</dd>'))::BIGINT AS entries
FROM glossary_pages
"""

# Reference SQL (DuckDB) of the words that differ between one fetch of a page and the next.
PAGE_REFETCH_CHANGES_SQL = """
SELECT * FROM (
WITH pairs AS (
  SELECT * FROM (SELECT page_id, lag(page_id) OVER (PARTITION BY url ORDER BY fetched_at, page_id) AS previous_page_id
                 FROM glossary_pages WHERE url IS NOT NULL) WHERE previous_page_id IS NOT NULL),
firsts AS (SELECT DISTINCT ON (page_id, word) * FROM page_entries ORDER BY page_id, word, seq),
olds AS (SELECT p.page_id, p.previous_page_id, f.word, f.explanation, f.category FROM pairs p JOIN firsts f ON f.page_id = p.previous_page_id),
news AS (SELECT p.page_id, p.previous_page_id, f.word, f.explanation, f.category FROM pairs p JOIN firsts f ON f.page_id = p.page_id)
SELECT coalesce(n.page_id, o.page_id) AS page_id, coalesce(n.previous_page_id, o.previous_page_id) AS previous_page_id,
       coalesce(n.word, o.word) AS word,
       CASE WHEN o.word IS NULL THEN 'added' WHEN n.word IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.explanation AS old_explanation, n.explanation AS new_explanation, o.category AS old_category, n.category AS new_category
FROM news n FULL JOIN olds o ON o.page_id = n.page_id AND o.word = n.word
WHERE o.word IS NULL OR n.word IS NULL OR o.explanation <> n.explanation OR o.category IS DISTINCT FROM n.category)
"""
