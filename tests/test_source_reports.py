"""Source reports: label agreement with the winning entry, and sources that never win.

The catalog and entries are made up for the test: source 3 is shadowed by source 1 on its only
headword, source 4 is catalogued but never delivered, and one headword repeats across sources with
different labels.
"""

from __future__ import annotations

from datetime import datetime

from lexispark import operators as ops
from lexispark.schemas import ENTRY_COLUMNS

# (source_id, source_name, kind, source_rank)
CATALOG = [(1, "notes", "themed", 0), (2, "feed", "feed", 1), (3, "mirror", "web", 2), (4, "idle", "raw", 3)]
RANK_OF = {sid: rank for sid, _, _, rank in CATALOG}

# (source_id, word, explanation, category, seq)
ENTRIES = [
    (1, "má", "mother", "kinship", 1),
    (1, "phở", "noodle soup", "food", 2),
    (2, "má", "mum", "Kinship", 1),
    (2, "phở", "soup", "food", 2),
    (2, "phở", "soup", "food", 3),
    (2, "anh", "elder brother", "kinship", 4),
    (3, "má", "mother", "kinship", 9),
]

DELIVERIES = [(1, datetime(2025, 3, 1)), (2, datetime(2025, 4, 1)), (2, datetime(2025, 5, 2)), (3, datetime(2025, 2, 7))]


def frames(spark):
    catalog = spark.createDataFrame(
        [(sid, name, kind, rank, None, datetime(2025, 1, 1)) for sid, name, kind, rank in CATALOG],
        "source_id int, source_name string, kind string, source_rank int, lang string, added_at timestamp",
    )
    rows = [(w, e, c, RANK_OF[sid], seq) for sid, w, e, c, seq in ENTRIES]
    combined = spark.createDataFrame(rows, "word string, explanation string, category string, source_rank int, seq long")
    deliveries = spark.createDataFrame(DELIVERIES, "source_id int, delivered_at timestamp")
    ranks = catalog.select("source_id", "source_rank")
    return catalog, combined.select(*ENTRY_COLUMNS), ops.build_lexicon(combined), deliveries, ranks


def brute_winners():
    best = {}
    for sid, w, e, c, seq in ENTRIES:
        key = (RANK_OF[sid], seq)
        if w not in best or key < best[w][0]:
            best[w] = (key, c)
    return best


def test_agreement_matches_brute_force(spark):
    _, combined, lexicon, _, ranks = frames(spark)
    winners = brute_winners()
    expected = {}
    for _, _, _, rank in CATALOG:
        mine = [(w, c, seq) for sid, w, _, c, seq in ENTRIES if RANK_OF[sid] == rank]
        offered = len(mine)
        won = sum(1 for w, _, seq in mine if winners[w][0] == (rank, seq))
        agreeing = sum(1 for w, c, _ in mine if winners[w][1] == c)
        expected[rank] = (offered, won, agreeing, agreeing / offered if offered else None)
    got = {
        r["source_rank"]: (r["offered"], r["won"], r["agreeing"], r["agreement"])
        for r in ops.source_category_agreement(combined, lexicon, ranks).collect()
    }
    assert got == expected
    assert got[1] == (4, 1, 3, 0.75)
    assert got[3] == (0, 0, 0, None)


def test_stale_sources(spark):
    catalog, combined, lexicon, deliveries, _ = frames(spark)
    got = sorted(tuple(r) for r in ops.stale_sources(catalog, combined, lexicon, deliveries).collect())
    assert got == [(3, "mirror", "web", 2, 1, datetime(2025, 2, 7)), (4, "idle", "raw", 3, 0, None)]
