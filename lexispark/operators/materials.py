"""Study materials: ordered entry lists per category, word lists per tier, cultural insights.

Lists are built in bounded pages first: rows are grouped by ``(key, source_rank, seq div
page_span)``, and since ``seq`` is unique within a source, a page never holds more than
``page_span`` rows. Pages are aggregated in parallel with map-side partial lists, and reading a
key's pages in ``(source_rank, page)`` order gives its whole list. The whole-list forms concatenate
the pages of one key into one row, which is only right when that list must be a single value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexispark.functions.labels import difficulty_tier
from lexispark.operators.ordering import with_position
from lexispark.operators.select import cultural_insights
from lexispark.operators.stats import tier_frame
from lexispark.taxonomy import DEFAULT_TAXONOMY, Taxonomy

DEFAULT_PAGE_SPAN = 10_000


def _page(page_span: int) -> Column:
    return F.expr(f"seq div {int(page_span)}").alias("page")


def _ordered(items: Column, fields: list[str]) -> Column:
    """Sort ``collect_list(struct(seq, ...))`` by seq and keep only ``fields``."""
    return F.transform(F.sort_array(items), lambda x: F.struct(*[x[f].alias(f) for f in fields]))


def category_entry_pages(lexicon: DataFrame, page_span: int = DEFAULT_PAGE_SPAN) -> DataFrame:
    """Per ``(category, source_rank, page)``: its ``{word, explanation}`` list in seq order."""
    return lexicon.groupBy("category", "source_rank", _page(page_span)).agg(
        _ordered(F.collect_list(F.struct("seq", "word", "explanation")), ["word", "explanation"]).alias("entries")
    )


def difficulty_word_pages(
    lexicon: DataFrame, page_span: int = DEFAULT_PAGE_SPAN, taxonomy: Taxonomy = DEFAULT_TAXONOMY
) -> DataFrame:
    """Per ``(tier, source_rank, page)``: its words in seq order."""
    pages = lexicon.groupBy(difficulty_tier("category", taxonomy).alias("tier"), "source_rank", _page(page_span)).agg(
        F.sort_array(F.collect_list(F.struct("seq", "word"))).alias("_items")
    )
    return pages.select("tier", "source_rank", "page", F.transform("_items", lambda x: x["word"]).alias("words"))


def _concat_pages(pages: DataFrame, key: str, payload: str) -> DataFrame:
    """Concatenate each key's pages in ``(source_rank, page)`` order into one list."""
    return pages.groupBy(key).agg(
        F.flatten(
            F.transform(
                F.sort_array(F.collect_list(F.struct("source_rank", "page", payload))),
                lambda x: x[payload],
            )
        ).alias(payload)
    )


def group_by_category(lexicon: DataFrame, page_span: int = DEFAULT_PAGE_SPAN) -> DataFrame:
    """One row per category: first-appearance place, size and ordered ``{word, explanation}`` list."""
    lists = _concat_pages(category_entry_pages(lexicon, page_span), "category", "entries")
    first = lexicon.groupBy("category").agg(F.min(F.struct("source_rank", "seq")).alias("_first"))
    placed = with_position(first, [F.col("_first").asc()], "cat_pos")
    return lists.join(placed.select("category", "cat_pos"), "category").select(
        "category",
        F.col("cat_pos").cast("int"),
        F.size("entries").cast("long").alias("words"),
        "entries",
    )


def group_by_difficulty(
    lexicon: DataFrame, page_span: int = DEFAULT_PAGE_SPAN, taxonomy: Taxonomy = DEFAULT_TAXONOMY
) -> DataFrame:
    """Exactly one row per tier with its ordered word list; an empty tier has an empty list."""
    lists = _concat_pages(difficulty_word_pages(lexicon, page_span, taxonomy), "tier", "words")
    tiers = tier_frame(lexicon.sparkSession, taxonomy)
    return tiers.join(lists, "tier", "left").select(
        "tier",
        "tier_pos",
        F.coalesce("words", F.array().cast("array<string>")).alias("words"),
    )


def build_materials(
    lexicon: DataFrame, page_span: int = DEFAULT_PAGE_SPAN, taxonomy: Taxonomy = DEFAULT_TAXONOMY
) -> DataFrame:
    """The one-row bundle: entries by category, words by tier and cultural insights.

    The three parts are tagged and unioned, then folded by a single global aggregation, so no join
    is needed; an empty lexicon gives an empty map, three empty lists and an empty array.
    """
    cats = group_by_category(lexicon, page_span).select(
        F.lit("c").alias("kind"), "cat_pos", "category", "entries"
    )
    tiers = group_by_difficulty(lexicon, page_span, taxonomy).select(F.lit("t").alias("kind"), "tier_pos", "tier", "words")
    insights = cultural_insights(lexicon, taxonomy).select(
        F.lit("i").alias("kind"), "source_rank", "seq", "concept", "cultural_significance", F.col("category").alias("insight_category")
    )
    parts = cats.unionByName(tiers, allowMissingColumns=True).unionByName(insights, allowMissingColumns=True)
    kind = F.col("kind")
    folded = parts.agg(
        F.sort_array(F.collect_list(F.when(kind == "c", F.struct("cat_pos", "category", "entries")))).alias("_cats"),
        F.collect_list(F.when(kind == "t", F.struct("tier", "words"))).alias("_tiers"),
        F.sort_array(
            F.collect_list(
                F.when(kind == "i", F.struct("source_rank", "seq", "concept", "cultural_significance", "insight_category"))
            )
        ).alias("_insights"),
    )

    def tier_words(name: str) -> Column:
        found = F.filter("_tiers", lambda x: x["tier"] == name)
        return F.coalesce(F.element_at(found, 1)["words"], F.array().cast("array<string>")).alias(name)

    return folded.select(
        F.map_from_entries(F.transform("_cats", lambda x: F.struct(x["category"], x["entries"]))).alias("by_category"),
        F.struct(*[tier_words(name) for name in taxonomy.tier_names]).alias("difficulty_levels"),
        F.transform(
            "_insights",
            lambda x: F.struct(
                x["concept"].alias("concept"),
                x["cultural_significance"].alias("cultural_significance"),
                x["insight_category"].alias("category"),
            ),
        ).alias("cultural_insights"),
    )
