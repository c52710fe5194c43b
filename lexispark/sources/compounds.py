"""Compound candidates: keep two-token headwords and label them ``compound``.

A token is a maximal run of non-whitespace (Python's ``str.split()``), so a hyphen or U+200B joins
two syllables into one token. The rule is a heuristic, so the compound source should rank after the
curated sources; curated categories then win the first-entry deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexispark.functions.text import token_count
from lexispark.schemas import ENTRY_COLUMNS
from lexispark.sources.catalog import with_source_rank

COMPOUND_LABEL = "compound"


def select_compounds(candidates: DataFrame, ranks: DataFrame, *keep: str, label: str = COMPOUND_LABEL) -> DataFrame:
    """Candidates whose headword has exactly two tokens, with ``category`` set to ``label``; ``keep`` names more columns."""
    kept = candidates.where(F.col("word").isNotNull() & (token_count("word") == 2)).select(
        "source_id", "word", "explanation", F.lit(label).alias("category"), "seq", *keep
    )
    return with_source_rank(kept, ranks).select(*ENTRY_COLUMNS, *keep)


# Reference SQL (DuckDB) of the selected compounds; the class is the whitespace set of TOKEN.
COMPOUND_ENTRIES_SQL = """
SELECT c.word, c.explanation, 'compound' AS category, s.source_rank, c.seq
FROM compound_candidates c JOIN lexicon_sources s ON s.source_id = c.source_id
WHERE c.word IS NOT NULL
  AND len(regexp_extract_all(c.word, '[^\\x09-\\x0D\\x1C-\\x20\\x85\\xA0\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+')) = 2
"""
