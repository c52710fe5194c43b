"""All entry sources of one lexicon, read from a folder of Parquet tables.

``LexiconInputs`` reads each table lazily with its declared schema and turns every source into
priority-ordered entries. Nothing is computed until a job acts on the result.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexispark.operators.curate import build_lexicon, combine_sources
from lexispark.sources.catalog import read_table, source_ranks
from lexispark.sources.compounds import select_compounds
from lexispark.sources.feed import ingest_entry_feed, quarantine_invalid_entries
from lexispark.sources.pages import harvest_glossary_pages
from lexispark.sources.raw_lines import classify_raw_lines, parse_raw_entry_lines, raw_line_quarantine
from lexispark.sources.themes import flatten_theme_groups
from lexispark.taxonomy import DEFAULT_TAXONOMY, Taxonomy

# When each row of a source table was delivered.
ARRIVAL_TIMES = {
    "entry_feed": "ingested_at",
    "theme_groups": "updated_at",
    "glossary_pages": "fetched_at",
    "compound_candidates": "found_at",
    "raw_entry_lines": "received_at",
}


@dataclass
class LexiconInputs:
    """The source tables under ``root`` and the entries derived from them."""

    spark: SparkSession
    root: str
    taxonomy: Taxonomy = DEFAULT_TAXONOMY
    _ranks: DataFrame | None = field(default=None, init=False, repr=False)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def ranks(self) -> DataFrame:
        """``(source_id, source_rank)`` of the catalog."""
        if self._ranks is None:
            self._ranks = source_ranks(self.table("lexicon_sources"))
        return self._ranks

    def feed_entries(self, drop_copies: bool = True) -> DataFrame:
        return ingest_entry_feed(self.table("entry_feed"), self.ranks, drop_copies)

    def feed_quarantine(self) -> DataFrame:
        return quarantine_invalid_entries(self.table("entry_feed"))

    def theme_entries(self) -> DataFrame:
        return flatten_theme_groups(self.table("theme_groups"), self.ranks)

    def page_entries(self) -> DataFrame:
        return harvest_glossary_pages(self.table("glossary_pages"), self.ranks)

    def compound_entries(self) -> DataFrame:
        return select_compounds(self.table("compound_candidates"), self.ranks)

    def classified_raw_lines(self) -> DataFrame:
        return classify_raw_lines(self.table("raw_entry_lines"))

    def raw_entries(self) -> DataFrame:
        return parse_raw_entry_lines(self.classified_raw_lines(), self.ranks)

    def raw_quarantine(self) -> DataFrame:
        return raw_line_quarantine(self.classified_raw_lines())

    def deliveries(self) -> DataFrame:
        """``(source_id, delivered_at)`` of every delivered row: arrival, update, fetch, mining or receipt time."""
        parts = [self.table(name).select("source_id", F.col(column).alias("delivered_at")) for name, column in ARRIVAL_TIMES.items()]
        return reduce(DataFrame.unionByName, parts)

    def arrivals(self, drop_feed_copies: bool = False) -> DataFrame:
        """Every source's valid entries with ``arrived_at``, when the row that holds each of them was delivered."""

        def arriving(name: str) -> DataFrame:
            return self.table(name).withColumnRenamed(ARRIVAL_TIMES[name], "arrived_at")

        lines = classify_raw_lines(arriving("raw_entry_lines"), "arrived_at")
        return combine_sources(
            flatten_theme_groups(arriving("theme_groups"), self.ranks, "arrived_at"),
            harvest_glossary_pages(arriving("glossary_pages"), self.ranks, "arrived_at"),
            select_compounds(arriving("compound_candidates"), self.ranks, "arrived_at"),
            ingest_entry_feed(arriving("entry_feed"), self.ranks, drop_feed_copies, "arrived_at"),
            parse_raw_entry_lines(lines, self.ranks, "arrived_at"),
            keep=("arrived_at",),
        )

    def combined(self, drop_feed_copies: bool = True) -> DataFrame:
        """Every source's valid entries, repeats kept.

        With ``drop_feed_copies=False`` re-delivered feed copies stay in; only use that when the
        next step keeps the first entry per headword, which absorbs them.
        """
        return combine_sources(
            self.theme_entries(),
            self.page_entries(),
            self.compound_entries(),
            self.feed_entries(drop_feed_copies),
            self.raw_entries(),
        )

    def lexicon(self) -> DataFrame:
        """The curated lexicon over all sources, built with a single shuffle on headword."""
        return build_lexicon(self.combined(drop_feed_copies=False), self.taxonomy)

    def feed_lexicon(self) -> DataFrame:
        """The lexicon of the flat feed alone."""
        return build_lexicon(self.feed_entries(drop_copies=False), self.taxonomy)
