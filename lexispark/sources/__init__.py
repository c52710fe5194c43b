"""Entry sources: each turns one raw table into priority-ordered entries."""

from lexispark.sources.catalog import read_table, source_ranks, with_source_rank
from lexispark.sources.compounds import select_compounds
from lexispark.sources.feed import (
    ingest_entry_feed,
    quarantine_counts_by_source,
    quarantine_invalid_entries,
    redelivered_entries,
)
from lexispark.sources.files import load_entries, require_fields
from lexispark.sources.pages import harvest_glossary_pages, page_entry_counts
from lexispark.sources.raw_lines import (
    classify_raw_lines,
    parse_raw_entry_lines,
    raw_line_quarantine,
    raw_line_rejections_by_file,
)
from lexispark.sources.themes import flatten_theme_groups

__all__ = [
    "classify_raw_lines",
    "flatten_theme_groups",
    "harvest_glossary_pages",
    "ingest_entry_feed",
    "load_entries",
    "page_entry_counts",
    "parse_raw_entry_lines",
    "quarantine_counts_by_source",
    "quarantine_invalid_entries",
    "raw_line_quarantine",
    "raw_line_rejections_by_file",
    "read_table",
    "redelivered_entries",
    "require_fields",
    "select_compounds",
    "source_ranks",
    "with_source_rank",
]
