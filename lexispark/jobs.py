"""Named lexicon jobs over a folder of source tables.

Every function takes a Spark session and the folder holding the source tables (``entry_feed``,
``theme_groups``, ``glossary_pages``, ``compound_candidates``, ``raw_entry_lines`` and
``lexicon_sources``, one Parquet table each) and returns a DataFrame. Jobs that store tables or
publish files write plain Spark folders below ``spark.lexispark.store``, or else below ``lexispark`` in
the SQL warehouse; a rerun replaces them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexispark import operators as ops
from lexispark.operators.flashcards import flashcard_lines, flashcards
from lexispark.operators.ordering import ensure_checkpoint_dir
from lexispark.plans import lexicon_jobs
from lexispark.plans.inputs import LexiconInputs
from lexispark.sinks import editions, publish
from lexispark.sinks.tables import output_folder, save_table
from lexispark.sources import feed as feed_source
from lexispark.sources import pages as page_source
from lexispark.sources import raw_lines


def _inputs(spark: SparkSession, root: str) -> LexiconInputs:
    return LexiconInputs(spark, root)


def _lexicon(spark: SparkSession, root: str) -> DataFrame:
    return _inputs(spark, root).lexicon()


def _reused_lexicon(spark: SparkSession, root: str) -> DataFrame:
    """The lexicon checkpointed once, for jobs that read it in several branches of one plan."""
    ensure_checkpoint_dir(spark)
    return _lexicon(spark, root).checkpoint(eager=True)


# Sources -------------------------------------------------------------------------------------


def ingest_entry_feed(spark: SparkSession, root: str) -> DataFrame:
    """Valid feed entries, re-deliveries counted once; rejected rows go to the quarantine table."""
    inputs = _inputs(spark, root)
    save_table(inputs.feed_quarantine(), output_folder(spark, "feed_quarantine"))
    return inputs.feed_entries()


def quarantine_invalid_entries(spark: SparkSession, root: str) -> DataFrame:
    """Feed deliveries rejected for a missing required field, with the reason."""
    return feed_source.quarantine_invalid_entries(_inputs(spark, root).table("entry_feed"))


def quarantine_counts_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Rejected feed deliveries per source and reason."""
    return feed_source.quarantine_counts_by_source(quarantine_invalid_entries(spark, root))


def redelivered_entries(spark: SparkSession, root: str) -> DataFrame:
    """Feed deliveries that arrived more than once, with their number of copies."""
    return feed_source.redelivered_entries(_inputs(spark, root).table("entry_feed"))


def late_replacements(spark: SparkSession, root: str) -> DataFrame:
    """Feed headwords whose winning entry arrived after another entry of the same headword."""
    inputs = _inputs(spark, root)
    return feed_source.late_replacements(inputs.table("entry_feed"), inputs.ranks)


def flatten_theme_groups(spark: SparkSession, root: str) -> DataFrame:
    """Themed-group items as entries, in group order then item order."""
    return _inputs(spark, root).theme_entries()


def harvest_glossary_pages(spark: SparkSession, root: str) -> DataFrame:
    """Headword and gloss pairs of the stored glossary pages."""
    return _inputs(spark, root).page_entries()


def page_entry_counts(spark: SparkSession, root: str) -> DataFrame:
    """Entries harvested per stored page, pages without entries included."""
    return page_source.page_entry_counts(_inputs(spark, root).table("glossary_pages"))


def page_refetch_changes(spark: SparkSession, root: str) -> DataFrame:
    """Words added, removed or changed each time a glossary page was fetched again."""
    inputs = _inputs(spark, root)
    return page_source.page_refetch_changes(inputs.table("glossary_pages"), inputs.page_entries())


def select_compounds(spark: SparkSession, root: str) -> DataFrame:
    """Two-token compound candidates labelled ``compound``."""
    return _inputs(spark, root).compound_entries()


def parse_raw_entry_lines(spark: SparkSession, root: str) -> DataFrame:
    """Entries decoded from dropped JSON Lines and CSV files; bad lines go to quarantine."""
    inputs = _inputs(spark, root)
    save_table(inputs.raw_quarantine(), output_folder(spark, "raw_line_quarantine"))
    return inputs.raw_entries()


def raw_line_rejections_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Lines read, header lines, accepted entries and rejected lines per dropped file."""
    inputs = _inputs(spark, root)
    return raw_lines.raw_line_rejections_by_file(inputs.classified_raw_lines(), inputs.ranks)


# Merging and the lexicon ---------------------------------------------------------------------


def combine_sources(spark: SparkSession, root: str) -> DataFrame:
    """All sources' valid entries in one priority-ordered table, repeats kept."""
    return _inputs(spark, root).combined()


def dedup_first(spark: SparkSession, root: str) -> DataFrame:
    """The first entry of each exact headword."""
    return ops.dedup_first(_inputs(spark, root).combined(drop_feed_copies=False))


def with_complexity(spark: SparkSession, root: str) -> DataFrame:
    """Merged entries with the token count of their explanation."""
    return ops.with_complexity(_inputs(spark, root).combined())


def with_cultural_flag(spark: SparkSession, root: str) -> DataFrame:
    """Merged entries with their cultural flag."""
    return ops.with_cultural_flag(_inputs(spark, root).combined())


def with_difficulty(spark: SparkSession, root: str) -> DataFrame:
    """Merged entries with their learning tier."""
    return ops.with_difficulty(_inputs(spark, root).combined())


def build_lexicon(spark: SparkSession, root: str) -> DataFrame:
    """The curated lexicon, stored as table ``lexicon`` and read back from it."""
    return save_table(_lexicon(spark, root), output_folder(spark, "lexicon"))


def build_feed_lexicon(spark: SparkSession, root: str) -> DataFrame:
    """The lexicon of the flat feed alone."""
    return _inputs(spark, root).feed_lexicon()


# Questions about the lexicon -----------------------------------------------------------------


def filter_category(spark: SparkSession, root: str, category: str = "kinship") -> DataFrame:
    """Lexicon entries of one exact category."""
    return ops.filter_category(_lexicon(spark, root), category)


def filter_cultural(spark: SparkSession, root: str) -> DataFrame:
    """Lexicon entries flagged as cultural."""
    return ops.filter_cultural(_lexicon(spark, root))


def cultural_insights(spark: SparkSession, root: str) -> DataFrame:
    """Cultural concepts with their significance, carrying the priority order."""
    return ops.cultural_insights(_lexicon(spark, root))


def lexicon_with_tier(spark: SparkSession, root: str) -> DataFrame:
    """Every lexicon word with its learning tier."""
    return ops.lexicon_with_tier(_lexicon(spark, root))


def blank_explanations(spark: SparkSession, root: str) -> DataFrame:
    """Lexicon entries whose explanation has no tokens."""
    return ops.blank_explanations(_lexicon(spark, root))


def preview(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ``n`` lexicon entries in priority order."""
    return ops.preview(_lexicon(spark, root), n)


def sort_by_complexity(spark: SparkSession, root: str) -> DataFrame:
    """All lexicon entries ranked by complexity."""
    return ops.sort_by_complexity(_lexicon(spark, root))


def top_complex_entries(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most complex lexicon entries."""
    return ops.top_complex_entries(_lexicon(spark, root), k)


def top_complex_per_category(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` most complex entries of each category."""
    return ops.top_complex_per_category(_lexicon(spark, root), k)


def headword_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Headwords per number of whitespace tokens in the headword."""
    return ops.headword_token_counts(_lexicon(spark, root))


def headword_variants(spark: SparkSession, root: str) -> DataFrame:
    """Headwords that collide once case, spacing and accent composition are folded."""
    return ops.headword_variants(_lexicon(spark, root))


def category_label_variants(spark: SparkSession, root: str) -> DataFrame:
    """Category labels that are case or spacing variants of a curated label."""
    return ops.category_label_variants(_lexicon(spark, root))


def headword_senses(spark: SparkSession, root: str) -> DataFrame:
    """Every different explanation offered for each headword, in priority order."""
    return ops.headword_senses(_inputs(spark, root).combined())


def compound_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """The parts of each compound headword, explained by the lexicon's own entries."""
    return ops.compound_breakdown(_reused_lexicon(spark, root))


def reverse_lookup_index(spark: SparkSession, root: str) -> DataFrame:
    """Index from the terms of explanations to headwords, stored in term order so that lookups skip files."""
    index = ops.reverse_lookup_index(_lexicon(spark, root))
    return save_table(index.orderBy("term", "word"), output_folder(spark, "reverse_lookup_index"))


# Statistics ----------------------------------------------------------------------------------


def category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words per category, largest first."""
    return ops.category_counts(_lexicon(spark, root))


def distinct_categories(spark: SparkSession, root: str) -> DataFrame:
    """Lexicon categories in ascending order."""
    return ops.distinct_categories(_lexicon(spark, root))


def summary_stats(spark: SparkSession, root: str) -> DataFrame:
    """One-row lexicon summary."""
    return ops.summary_stats(_lexicon(spark, root))


def complexity_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Words, total and mean complexity per category."""
    return ops.complexity_by_category(_lexicon(spark, root))


def cultural_counts_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Cultural words per cultural category."""
    return ops.cultural_counts_by_category(_lexicon(spark, root))


def difficulty_tier_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words per learning tier, all tiers shown."""
    return ops.difficulty_tier_counts(_lexicon(spark, root))


def stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per source after merging, all merged rows, and unique headwords."""
    inputs = _inputs(spark, root)
    return ops.stage_counts(inputs.combined(), inputs.ranks)


def surviving_rows_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Per source: entries offered to the merge and entries that won their headword."""
    inputs = _inputs(spark, root)
    return ops.surviving_rows_by_source(inputs.combined(), inputs.ranks)


def duplicate_headwords(spark: SparkSession, root: str) -> DataFrame:
    """Headwords offered more than once, with the winning source."""
    return ops.duplicate_headwords(_inputs(spark, root).combined())


def source_category_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Per source: entries offered, entries that won, and entries labelled like their winner."""
    inputs = _inputs(spark, root)
    return ops.source_category_agreement(inputs.combined(), inputs.lexicon(), inputs.ranks)


def stale_sources(spark: SparkSession, root: str) -> DataFrame:
    """Catalogued sources that win no headword, with what they offered and when they last delivered."""
    inputs = _inputs(spark, root)
    return ops.stale_sources(inputs.table("lexicon_sources"), inputs.combined(), inputs.lexicon(), inputs.deliveries())


def unknown_sources(spark: SparkSession, root: str) -> DataFrame:
    """Delivered rows of sources that the catalog lacks, which therefore stay out of the lexicon."""
    inputs = _inputs(spark, root)
    return ops.unknown_sources(inputs.deliveries(), inputs.ranks)


def overridden_compounds(spark: SparkSession, root: str) -> DataFrame:
    """Compound entries that lose their headword to an earlier source."""
    inputs = _inputs(spark, root)
    return ops.overridden_compounds(inputs.compound_entries(), inputs.lexicon())


def approx_unique_headwords(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct headwords offered across all sources."""
    return ops.approx_unique_headwords(_inputs(spark, root).combined(drop_feed_copies=False))


def lexicon_history(spark: SparkSession, root: str) -> DataFrame:
    """Every entry that the lexicon ever held, and from when to when."""
    return ops.lexicon_history(_inputs(spark, root).arrivals())


def near_headwords(spark: SparkSession, root: str) -> DataFrame:
    """Headwords one character apart, as likely misspellings."""
    return ops.near_headwords(_reused_lexicon(spark, root))


def word_families(spark: SparkSession, root: str) -> DataFrame:
    """For each headword, every longer headword built on it, directly or through others."""
    return ops.word_families(_lexicon(spark, root))


def source_trust(spark: SparkSession, root: str) -> DataFrame:
    """How reliable each source's categories are; each disputed word's likeliest category is stored."""
    inputs = _inputs(spark, root)
    ensure_checkpoint_dir(spark)
    claims = ops.source_claims(inputs.combined(drop_feed_copies=False)).checkpoint()
    sources, reliability = ops.trusted_sources(claims, inputs.ranks)
    save_table(ops.likeliest_categories(claims, reliability), output_folder(spark, "likeliest_categories"))
    return sources


def source_overlap(spark: SparkSession, root: str, deliveries: tuple[str, ...] = ("2025-01-01", "2026-01-01")) -> DataFrame:
    """About how many headwords each two sources share.

    ``deliveries`` are the dates at which a new delivery begins. Each one's entries are read once, and its
    sketches are stored apart, so a later delivery only adds its own and a repeated one replaces them.
    """
    inputs, folder = _inputs(spark, root), output_folder(spark, "headword_sketches")
    arrivals = inputs.arrivals()
    for number, start in enumerate(deliveries):
        part = arrivals if number == 0 else arrivals.where(F.col("arrived_at") >= start)
        part = part.where(F.col("arrived_at") < deliveries[number + 1]) if number + 1 < len(deliveries) else part
        save_table(ops.headword_sketches(part), f"{folder}/delivery={start}")
    stored = spark.read.parquet(*[f"{folder}/delivery={start}" for start in deliveries])
    return ops.source_overlap(ops.merge_sketches(stored), inputs.ranks)


def complexity_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Spread of explanation length per category and month of arrival; the sketches are stored."""
    lengths = ops.with_complexity(_inputs(spark, root).arrivals(drop_feed_copies=True))
    return ops.complexity_quantiles(save_table(ops.complexity_sketches(lengths), output_folder(spark, "complexity_sketches")))


# Study materials -----------------------------------------------------------------------------


def group_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Ordered entry list per category, with its place of first appearance."""
    return ops.group_by_category(_reused_lexicon(spark, root))


def category_entry_pages(spark: SparkSession, root: str, page_span: int = ops.materials.DEFAULT_PAGE_SPAN) -> DataFrame:
    """Category entry lists cut into bounded pages of priority order."""
    return ops.category_entry_pages(_lexicon(spark, root), page_span)


def group_by_difficulty(spark: SparkSession, root: str) -> DataFrame:
    """Ordered word list per learning tier, empty tiers included."""
    return ops.group_by_difficulty(_lexicon(spark, root))


def difficulty_word_pages(spark: SparkSession, root: str, page_span: int = ops.materials.DEFAULT_PAGE_SPAN) -> DataFrame:
    """Tier word lists cut into bounded pages of priority order."""
    return ops.difficulty_word_pages(_lexicon(spark, root), page_span)


def build_materials(spark: SparkSession, root: str) -> DataFrame:
    """The one-row study materials bundle."""
    return ops.build_materials(_reused_lexicon(spark, root))


def format_heading(spark: SparkSession, root: str) -> DataFrame:
    """Each category's guide heading."""
    return ops.format_heading(_lexicon(spark, root))


def format_entry(spark: SparkSession, root: str) -> DataFrame:
    """Each entry's guide line."""
    return ops.format_entry(_lexicon(spark, root))


def guide_section(spark: SparkSession, root: str, category: str = "kinship") -> DataFrame:
    """The guide blocks of one category."""
    return ops.guide_section(_lexicon(spark, root), category)


def flashcard_export(spark: SparkSession, root: str) -> DataFrame:
    """Flashcards of the lexicon, also published as a tab-separated import file set."""
    cards = flashcards(_reused_lexicon(spark, root))
    flashcard_lines(cards).write.mode("overwrite").text(output_folder(spark, "flashcards_tsv"))
    return cards


# Publishing ----------------------------------------------------------------------------------


def write_lexicon_csv(spark: SparkSession, root: str) -> DataFrame:
    """Publish the lexicon as CSV and return the published rows read back, numbered."""
    path = output_folder(spark, "lexicon_csv")
    publish.write_lexicon_csv(_reused_lexicon(spark, root), path)
    return publish.read_lexicon_csv(spark, path)


def write_materials_json(spark: SparkSession, root: str) -> DataFrame:
    """Publish the study materials as JSON and return the rows per section read back."""
    path = output_folder(spark, "materials_json")
    publish.write_materials_json(_reused_lexicon(spark, root), path)
    return publish.materials_section_counts(spark, path)


def write_markdown_guide(spark: SparkSession, root: str) -> DataFrame:
    """Publish the Markdown guide and return its numbered blocks."""
    return publish.write_markdown_guide(_reused_lexicon(spark, root), output_folder(spark, "guide_markdown"))


def lexicon_batch_job(spark: SparkSession, root: str) -> DataFrame:
    """End-to-end run: merge, store, publish and count; returns the stored lexicon."""
    return lexicon_jobs.lexicon_batch_job(_inputs(spark, root), output_folder(spark, "batch"))


def publish_editions(spark: SparkSession, root: str, series: str | None = None) -> DataFrame:
    """Publish the lexicon of entries before 2026, then that of all, as editions of a ``series``.

    Returns the lexicon entries in each output of each edition, read back. Without a ``series`` a new one begins.
    """
    folder = output_folder(spark, f"editions/{series or uuid.uuid4().hex}")
    numbers = lexicon_jobs.publish_editions(_inputs(spark, root), folder)
    return editions.edition_words(spark, folder, list(numbers))


def merge_new_entries(spark: SparkSession, root: str) -> DataFrame:
    """Feed lexicon stored from rows before the cutoff, then merged with the later rows."""
    return lexicon_jobs.merge_new_entries(_inputs(spark, root), output_folder(spark, "feed_lexicon"))


def category_drift(spark: SparkSession, root: str) -> DataFrame:
    """Words that entered or left each category of the feed lexicon when the new entries were merged."""
    return ops.category_drift(*lexicon_jobs.feed_lexicon_versions(_inputs(spark, root), output_folder(spark, "feed_lexicon_versions")))


def retract_source(spark: SparkSession, root: str, source_id: int = 21) -> DataFrame:
    """Words won by a withdrawn source with the entries they fall to; the lexicon without it is stored."""
    return lexicon_jobs.retract_source(_inputs(spark, root), output_folder(spark, "lexicon_retracted"), source_id)


def republish_after_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merged feed lexicon, with its CSV, JSON and Markdown outputs rebuilt."""
    return lexicon_jobs.republish_after_merge(_inputs(spark, root), output_folder(spark, "feed_publication"))
