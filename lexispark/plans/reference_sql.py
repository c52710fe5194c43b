"""Reference SQL of the lexicon jobs, for checking them against an independent engine (DuckDB).

Each query's reference SQL sits beside its Spark code as a constant over named relations: the raw
tables plus the derived views below. ``compose`` stacks the derived views as CTEs in front of a
query so that the result runs over the raw tables alone.
"""

from __future__ import annotations

from lexispark.operators.curate import COMBINED_SQL, DEDUP_FIRST_SQL, LEXICON_SQL
from lexispark.sources.compounds import COMPOUND_ENTRIES_SQL
from lexispark.sources.feed import FEED_ENTRIES_SQL, FEED_QUARANTINE_SQL
from lexispark.sources.pages import PAGE_ENTRIES_SQL
from lexispark.sources.raw_lines import RAW_ENTRIES_SQL, RAW_LINES_SQL
from lexispark.sources.themes import THEME_ENTRIES_SQL

# Reference SQL (DuckDB) of the first entry per headword of the feed alone.
FEED_FIRST_ENTRIES_SQL = DEDUP_FIRST_SQL.replace("FROM combined", "FROM feed_entries")

# Reference SQL (DuckDB) of the merged entries with the time at which each was delivered (UTC).
ARRIVALS_SQL = """
SELECT c.*, coalesce(t.updated_at, p.fetched_at, m.found_at, f.ingested_at, r.received_at) AT TIME ZONE 'UTC' AS arrived_at
FROM combined c JOIN lexicon_sources s ON s.source_rank = c.source_rank
LEFT JOIN theme_groups t ON s.kind = 'themed' AND t.source_id = s.source_id AND t.group_pos = c.seq // 4294967296
LEFT JOIN glossary_pages p ON s.kind = 'web' AND p.page_id = c.seq // 100000
LEFT JOIN compound_candidates m ON s.kind = 'compound' AND m.source_id = s.source_id AND m.seq = c.seq
LEFT JOIN (SELECT source_id, seq, min(ingested_at) AS ingested_at FROM entry_feed GROUP BY source_id, seq) f
  ON s.kind = 'feed' AND f.source_id = s.source_id AND f.seq = c.seq
LEFT JOIN raw_entry_lines r ON s.kind = 'raw' AND r.line_id = c.seq
"""

# Derived views in dependency order: name, then its SQL over earlier names and the raw tables.
DERIVED_VIEWS = (
    ("feed_entries", FEED_ENTRIES_SQL),
    ("feed_quarantine", FEED_QUARANTINE_SQL),
    ("theme_entries", THEME_ENTRIES_SQL),
    ("page_entries", PAGE_ENTRIES_SQL),
    ("compound_entries", COMPOUND_ENTRIES_SQL),
    ("raw_lines", RAW_LINES_SQL),
    ("raw_entries", RAW_ENTRIES_SQL),
    ("combined", COMBINED_SQL),
    ("first_entries", DEDUP_FIRST_SQL),
    ("lexicon", LEXICON_SQL),
    ("arrivals", ARRIVALS_SQL),
)

# The same views, with the lexicon built from the feed alone.
FEED_ONLY_VIEWS = (
    ("feed_entries", FEED_ENTRIES_SQL),
    ("first_entries", FEED_FIRST_ENTRIES_SQL),
    ("lexicon", LEXICON_SQL),
)


def compose(query: str, views: tuple[tuple[str, str], ...] = DERIVED_VIEWS) -> str:
    """``query`` preceded by the derived views as CTEs."""
    ctes = ",\n".join(f"{name} AS ({sql.strip()})" for name, sql in views)
    return f"WITH {ctes}\n{query.strip()}"
