"""Flashcards for spaced-repetition apps, one card per lexicon entry.

A card shows the headword on the front and the explanation on the back. Cards are grouped into
decks by category (title-cased for display) and tagged with the category label, the learning tier
and, for cultural entries, ``cultural``. ``card_id`` is a 128-bit hash of the headword, so re-exports keep
each card's identity and an app can update cards in place. The export is tab-separated, the
plain-text import format learning apps accept, with tabs and line breaks in text replaced by spaces
or ``<br>`` so that one card stays one record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexispark.functions.labels import difficulty_tier, tier_position
from lexispark.functions.text import title_case
from lexispark.taxonomy import DEFAULT_TAXONOMY, Taxonomy

# Deck title prefix: the deck of a card is "<prefix>::<Category>".
DEFAULT_DECK_PREFIX = "Lexicon"


def _tag(label: F.Column) -> F.Column:
    """A tag has no spaces: runs of whitespace in a label become '_'."""
    return F.regexp_replace(F.trim(label), r"\s+", "_")


def _one_line(text: F.Column) -> F.Column:
    return F.regexp_replace(F.regexp_replace(text, "\t", " "), "\r\n|\r|\n", "<br>")


def flashcards(lexicon: DataFrame, deck_prefix: str = DEFAULT_DECK_PREFIX, taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """One card per entry: id, deck, front, back, tags, tier and the entry's priority keys."""
    tier = difficulty_tier("category", taxonomy)
    tags = F.concat_ws(
        " ",
        _tag(F.col("category")),
        tier,
        F.when(F.col("has_cultural_aspect"), F.lit("cultural")),
    )
    return lexicon.select(
        F.md5("word").alias("card_id"),
        F.concat(F.lit(deck_prefix + "::"), title_case("category")).alias("deck"),
        F.col("word").alias("front"),
        F.col("explanation").alias("back"),
        tags.alias("tags"),
        tier.alias("tier"),
        tier_position(tier, taxonomy).alias("tier_pos"),
        "complexity",
        "source_rank",
        "seq",
    )


def flashcard_lines(cards: DataFrame) -> DataFrame:
    """Tab-separated import lines (card id, deck, front, back, tags), easiest tier first, then priority order."""
    return cards.orderBy("tier_pos", "source_rank", "seq").select(
        F.concat_ws("\t", "card_id", *[_one_line(F.col(c)) for c in ("deck", "front", "back", "tags")]).alias("value")
    )
