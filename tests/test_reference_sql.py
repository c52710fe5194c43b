"""Every job with reference SQL returns exactly what DuckDB computes from the same tables.

Runs on the sf0.01 tables and on the small table copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from conftest import as_bag, duck
from lexispark import jobs
from lexispark.operators import curate, guide, review, select, senses, stats, versions
from lexispark.plans.reference_sql import FEED_ONLY_VIEWS, compose
from lexispark.sources import compounds, feed, pages, raw_lines, themes

LEXICON = "SELECT word, explanation, category, complexity, has_cultural_aspect, source_rank, seq FROM lexicon"

CASES = {
    "flatten_theme_groups": (jobs.flatten_theme_groups, themes.THEME_ENTRIES_SQL),
    "harvest_glossary_pages": (jobs.harvest_glossary_pages, pages.PAGE_ENTRIES_SQL),
    "page_entry_counts": (jobs.page_entry_counts, pages.PAGE_ENTRY_COUNTS_SQL),
    "select_compounds": (jobs.select_compounds, compounds.COMPOUND_ENTRIES_SQL),
    "quarantine_invalid_entries": (jobs.quarantine_invalid_entries, feed.FEED_QUARANTINE_SQL),
    "quarantine_counts_by_source": (jobs.quarantine_counts_by_source, compose(feed.QUARANTINE_COUNTS_SQL)),
    "redelivered_entries": (jobs.redelivered_entries, feed.REDELIVERED_SQL),
    "late_replacements": (jobs.late_replacements, feed.LATE_REPLACEMENTS_SQL),
    "parse_raw_entry_lines": (jobs.parse_raw_entry_lines, compose("SELECT * FROM raw_entries")),
    "raw_line_rejections_by_file": (jobs.raw_line_rejections_by_file, compose(raw_lines.RAW_REJECTIONS_SQL)),
    "combine_sources": (jobs.combine_sources, compose("SELECT * FROM combined")),
    "dedup_first": (jobs.dedup_first, compose(curate.DEDUP_FIRST_SQL)),
    "with_complexity": (jobs.with_complexity, compose(curate.WITH_COMPLEXITY_SQL)),
    "with_cultural_flag": (jobs.with_cultural_flag, compose(curate.WITH_CULTURAL_FLAG_SQL)),
    "with_difficulty": (jobs.with_difficulty, compose(curate.WITH_DIFFICULTY_SQL)),
    "build_lexicon": (jobs.build_lexicon, compose(LEXICON)),
    "build_feed_lexicon": (jobs.build_feed_lexicon, compose(LEXICON, FEED_ONLY_VIEWS)),
    "filter_category": (jobs.filter_category, compose(select.FILTER_CATEGORY_SQL)),
    "filter_cultural": (jobs.filter_cultural, compose(select.FILTER_CULTURAL_SQL)),
    "cultural_insights": (jobs.cultural_insights, compose(select.CULTURAL_INSIGHTS_SQL)),
    "lexicon_with_tier": (jobs.lexicon_with_tier, compose(select.LEXICON_WITH_TIER_SQL)),
    "blank_explanations": (jobs.blank_explanations, compose(select.BLANK_EXPLANATIONS_SQL)),
    "preview": (jobs.preview, compose(select.PREVIEW_SQL)),
    "sort_by_complexity": (jobs.sort_by_complexity, compose(select.SORT_BY_COMPLEXITY_SQL)),
    "top_complex_entries": (jobs.top_complex_entries, compose(select.TOP_COMPLEX_ENTRIES_SQL)),
    "top_complex_per_category": (jobs.top_complex_per_category, compose(select.TOP_COMPLEX_PER_CATEGORY_SQL)),
    "headword_token_counts": (jobs.headword_token_counts, compose(select.HEADWORD_TOKEN_COUNTS_SQL)),
    "category_counts": (jobs.category_counts, compose(stats.CATEGORY_COUNTS_SQL)),
    "distinct_categories": (jobs.distinct_categories, compose(stats.DISTINCT_CATEGORIES_SQL)),
    "summary_stats": (jobs.summary_stats, compose(stats.SUMMARY_STATS_SQL)),
    "complexity_by_category": (jobs.complexity_by_category, compose(stats.COMPLEXITY_BY_CATEGORY_SQL)),
    "cultural_counts_by_category": (jobs.cultural_counts_by_category, compose(stats.CULTURAL_COUNTS_BY_CATEGORY_SQL)),
    "difficulty_tier_counts": (jobs.difficulty_tier_counts, compose(stats.DIFFICULTY_TIER_COUNTS_SQL)),
    "stage_counts": (jobs.stage_counts, compose(stats.STAGE_COUNTS_SQL)),
    "surviving_rows_by_source": (jobs.surviving_rows_by_source, compose(stats.SURVIVING_ROWS_BY_SOURCE_SQL)),
    "duplicate_headwords": (jobs.duplicate_headwords, compose(stats.DUPLICATE_HEADWORDS_SQL)),
    "overridden_compounds": (jobs.overridden_compounds, compose(stats.OVERRIDDEN_COMPOUNDS_SQL)),
    "source_category_agreement": (jobs.source_category_agreement, compose(stats.SOURCE_CATEGORY_AGREEMENT_SQL)),
    "stale_sources": (jobs.stale_sources, compose(stats.STALE_SOURCES_SQL)),
    "format_heading": (jobs.format_heading, compose(guide.FORMAT_HEADING_SQL)),
    "format_entry": (jobs.format_entry, compose(guide.FORMAT_ENTRY_SQL)),
    "guide_section": (jobs.guide_section, compose(guide.GUIDE_SECTION_SQL)),
    "write_markdown_guide": (jobs.write_markdown_guide, compose(guide.GUIDE_BLOCKS_SQL)),
    "merge_new_entries": (jobs.merge_new_entries, compose(LEXICON, FEED_ONLY_VIEWS)),
    "headword_variants": (jobs.headword_variants, compose(review.HEADWORD_VARIANTS_SQL)),
    "category_label_variants": (jobs.category_label_variants, compose(review.CATEGORY_LABEL_VARIANTS_SQL)),
    "headword_senses": (jobs.headword_senses, compose(senses.HEADWORD_SENSES_SQL)),
    "compound_breakdown": (jobs.compound_breakdown, compose(senses.COMPOUND_BREAKDOWN_SQL)),
    "reverse_lookup_index": (jobs.reverse_lookup_index, compose(senses.REVERSE_LOOKUP_SQL)),
    "page_refetch_changes": (jobs.page_refetch_changes, compose(pages.PAGE_REFETCH_CHANGES_SQL)),
    "category_drift": (jobs.category_drift, versions.FEED_CATEGORY_DRIFT_SQL),
    "retract_source": (jobs.retract_source, compose(versions.RETRACTED_WORDS_SQL)),
    "unknown_sources": (jobs.unknown_sources, stats.UNKNOWN_SOURCES_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return data_dir / request.param


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folder, con, name):
    job, sql = CASES[name]
    got = job(spark, str(folder))
    expected = con.execute(sql)
    assert got.columns == [d[0] for d in expected.description]
    assert as_bag(got.collect()) == as_bag(expected.fetchall())


def test_approximate_distinct_headwords(spark, folder, con):
    estimate = jobs.approx_unique_headwords(spark, str(folder)).first()["unique_words"]
    exact = con.execute(compose("SELECT count(DISTINCT word) FROM combined")).fetchone()[0]
    assert abs(estimate - exact) <= 0.05 * exact
