"""DataFrame operators of lexicon curation: merge, deduplicate, enrich, select, count, group."""

from lexispark.operators.curate import (
    build_lexicon,
    combine_sources,
    dedup_first,
    with_complexity,
    with_cultural_flag,
    with_difficulty,
)
from lexispark.operators.families import word_families
from lexispark.operators.guide import format_entry, format_heading, guide_blocks, guide_section, ordered_guide
from lexispark.operators.history import lexicon_history
from lexispark.operators.materials import (
    build_materials,
    category_entry_pages,
    difficulty_word_pages,
    group_by_category,
    group_by_difficulty,
)
from lexispark.operators.ordering import ensure_checkpoint_dir, first_rows, with_position
from lexispark.operators.review import category_label_variants, headword_variants, near_headwords
from lexispark.operators.select import (
    blank_explanations,
    cultural_insights,
    filter_category,
    filter_cultural,
    headword_token_counts,
    lexicon_with_tier,
    preview,
    sort_by_complexity,
    top_complex_entries,
    top_complex_per_category,
)
from lexispark.operators.senses import compound_breakdown, headword_senses, reverse_lookup_index
from lexispark.operators.sessions import delivery_sessions, silent_sources
from lexispark.operators.stats import (
    approx_unique_headwords,
    category_counts,
    complexity_by_category,
    cultural_counts_by_category,
    difficulty_tier_counts,
    distinct_categories,
    duplicate_headwords,
    overridden_compounds,
    source_category_agreement,
    stage_counts,
    stale_sources,
    summary_stats,
    surviving_rows_by_source,
    unknown_sources,
)
from lexispark.operators.summaries import complexity_quantiles, complexity_sketches, headword_sketches, merge_sketches, source_overlap
from lexispark.operators.trust import likeliest_categories, source_claims, trusted_sources
from lexispark.operators.versions import category_drift, winners_without

__all__ = [
    "approx_unique_headwords",
    "blank_explanations",
    "build_lexicon",
    "build_materials",
    "category_counts",
    "category_drift",
    "category_label_variants",
    "category_entry_pages",
    "combine_sources",
    "complexity_by_category",
    "complexity_quantiles",
    "complexity_sketches",
    "compound_breakdown",
    "cultural_counts_by_category",
    "cultural_insights",
    "dedup_first",
    "delivery_sessions",
    "difficulty_tier_counts",
    "difficulty_word_pages",
    "distinct_categories",
    "duplicate_headwords",
    "ensure_checkpoint_dir",
    "filter_category",
    "filter_cultural",
    "first_rows",
    "format_entry",
    "format_heading",
    "group_by_category",
    "group_by_difficulty",
    "guide_blocks",
    "guide_section",
    "headword_senses",
    "headword_sketches",
    "headword_token_counts",
    "headword_variants",
    "lexicon_history",
    "lexicon_with_tier",
    "likeliest_categories",
    "merge_sketches",
    "near_headwords",
    "ordered_guide",
    "overridden_compounds",
    "preview",
    "reverse_lookup_index",
    "silent_sources",
    "sort_by_complexity",
    "source_category_agreement",
    "source_claims",
    "source_overlap",
    "stage_counts",
    "stale_sources",
    "summary_stats",
    "surviving_rows_by_source",
    "top_complex_entries",
    "top_complex_per_category",
    "trusted_sources",
    "unknown_sources",
    "winners_without",
    "with_complexity",
    "with_cultural_flag",
    "with_difficulty",
    "with_position",
    "word_families",
]
