"""Review reports: headword variants after folding, and off-list category labels."""

from __future__ import annotations

from lexispark import operators as ops
from lexispark.schemas import ENTRIES

# Made-up headwords: case, padding, no-break space and combining-accent variants of one word.
ROWS = [
    ("má", "mother", "kinship", 0, 0),
    ("Má", "mother, capitalised", "Kinship", 0, 1),
    ("má", "mother, decomposed accent", "kinship ", 0, 2),
    (" má ", "mother, padded", " food", 0, 3),
    ("ma", "ghost", "ritual", 0, 4),
    ("bàn  ghế", "furniture", "compound", 0, 5),
    ("bàn ghế", "furniture again", "misc", 0, 6),
]


def test_headword_variants(spark):
    lexicon = ops.build_lexicon(spark.createDataFrame(ROWS, ENTRIES))
    got = sorted((r["variant_key"], r["word"], r["variants"]) for r in ops.headword_variants(lexicon).collect())
    assert got == sorted(
        [("má", w, 4) for w in ("má", "Má", "má", " má ")] + [("bàn ghế", w, 2) for w in ("bàn  ghế", "bàn ghế")]
    )


def test_category_label_variants(spark):
    lexicon = ops.build_lexicon(spark.createDataFrame(ROWS, ENTRIES))
    got = sorted(tuple(r) for r in ops.category_label_variants(lexicon).collect())
    assert got == [(" food", "food", 1), ("Kinship", "kinship", 1), ("kinship ", "kinship", 1)]
