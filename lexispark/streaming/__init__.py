"""Structured Streaming jobs: the maintained feed lexicon, quarantine, page and file ingestion."""

from lexispark.streaming.feed_stream import (
    lexicon_winners,
    maintained_category_counts,
    maintained_lexicon,
    quarantine_stream,
    recorded_sessions,
    recorded_silences,
    start_arrival_times,
    start_feed_maintenance,
    start_lexicon_stream,
    start_quarantine_stream,
    start_writing_times,
)
from lexispark.streaming.file_streams import read_landing, start_page_harvest, start_raw_line_ingest

__all__ = [
    "lexicon_winners",
    "maintained_category_counts",
    "maintained_lexicon",
    "quarantine_stream",
    "read_landing",
    "recorded_sessions",
    "recorded_silences",
    "start_arrival_times",
    "start_feed_maintenance",
    "start_lexicon_stream",
    "start_page_harvest",
    "start_quarantine_stream",
    "start_raw_line_ingest",
    "start_writing_times",
]
