"""Merge, first-entry deduplication, enrichment and the lexicon questions on hand-written entries."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lexispark import operators as ops
from lexispark.schemas import ENTRIES

# Entries with conflicting duplicates, case and accent variants, quotes, tabs, line breaks and an
# empty explanation: (word, explanation, category, source_rank, seq).
ROWS = [
    ("ma", "a ghost", "ritual", 0, 0),
    ("má", "mother, in the south", "kinship", 0, 1),
    ("xôi", "sticky-rice/breakfast dish", "food", 0, 2),
    ("ma", "second gloss in the same source", "emotion", 0, 3),
    ("sân", 'a "front" yard', "space", 0, 4),
    ("má", "cheek", "body_part", 1, 0),
    ("Ma", " padded  gloss ", "social", 1, 1),
    ("trên", "up\tabove", "spatial", 1, 2),
    ("tay", "", "body_part", 1, 3),
    ("anh", "older\nbrother", "kinship", 1, 4),
    ("bàn ghế", "tables and chairs", "compound", 2, 0),
]


@pytest.fixture()
def entries(spark):
    return spark.createDataFrame(ROWS, ENTRIES)


@pytest.fixture()
def lexicon(entries):
    return ops.build_lexicon(entries)


def words_in_order(df):
    return [r["word"] for r in df.orderBy("source_rank", "seq").collect()]


def test_dedup_keeps_whole_first_row(entries):
    kept = ops.dedup_first(entries)
    assert words_in_order(kept) == ["ma", "má", "xôi", "sân", "Ma", "trên", "tay", "anh", "bàn ghế"]
    ma = kept.where(F.col("word") == "ma").first()
    assert (ma["explanation"], ma["category"]) == ("a ghost", "ritual")


def test_decomposed_accent_is_another_word(spark, entries):
    extra = spark.createDataFrame([("ma\u0301", "decomposed", "kinship", 3, 0)], ENTRIES)
    assert ops.dedup_first(entries.unionByName(extra)).count() == 10


def test_complexity_and_flag(lexicon):
    rows = lexicon.orderBy("source_rank", "seq").collect()
    assert [r["complexity"] for r in rows] == [2, 4, 2, 3, 2, 2, 0, 2, 3]
    assert [r["word"] for r in rows if r["has_cultural_aspect"]] == ["ma", "má", "Ma", "anh"]


def test_cultural_selections_agree(lexicon):
    flagged = {r["word"] for r in ops.filter_cultural(lexicon).collect()}
    insights = {r["concept"] for r in ops.cultural_insights(lexicon).collect()}
    assert flagged == insights == {"ma", "má", "Ma", "anh"}


def test_filter_after_dedup(lexicon):
    assert words_in_order(ops.filter_category(lexicon, "kinship")) == ["má", "anh"]
    assert ops.filter_category(lexicon, "emotion").count() == 0
    assert ops.filter_category(lexicon, "Kinship").count() == 0


def test_group_by_category_order(lexicon):
    rows = sorted(ops.group_by_category(lexicon, page_span=2).collect(), key=lambda r: r["cat_pos"])
    assert [r["category"] for r in rows] == [
        "ritual", "kinship", "food", "space", "social", "spatial", "body_part", "compound"
    ]
    kinship = [r for r in rows if r["category"] == "kinship"][0]
    assert [e["word"] for e in kinship["entries"]] == ["má", "anh"]
    assert kinship["words"] == 2


def test_group_by_difficulty(lexicon):
    tiers = {r["tier"]: list(r["words"]) for r in ops.group_by_difficulty(lexicon, page_span=2).collect()}
    assert tiers == {
        "beginner": ["xôi"],
        "intermediate": ["má", "sân", "anh"],
        "advanced": ["ma", "Ma", "trên", "tay", "bàn ghế"],
    }


def test_empty_tier_is_present(lexicon):
    without_food = lexicon.where(F.col("word") != "xôi")
    tiers = {r["tier"]: list(r["words"]) for r in ops.group_by_difficulty(without_food).collect()}
    assert tiers["beginner"] == []
    counts = {r["tier"]: r["words"] for r in ops.difficulty_tier_counts(without_food).collect()}
    assert counts == {"beginner": 0, "intermediate": 3, "advanced": 5}


def test_categories_and_counts(lexicon):
    assert [r["category"] for r in ops.distinct_categories(lexicon).orderBy("pos").collect()] == sorted(
        ["ritual", "kinship", "food", "space", "social", "spatial", "body_part", "compound"]
    )
    counts = ops.category_counts(lexicon).orderBy("pos").collect()
    assert (counts[0]["category"], counts[0]["words"]) == ("kinship", 2)
    assert [r["category"] for r in counts[1:]] == sorted(r["category"] for r in counts[1:])
    headings = {r["category"]: r["heading"] for r in ops.format_heading(lexicon).collect()}
    assert headings["body_part"] == "## Body_Part"


def test_stage_and_summary(spark, entries, lexicon):
    ranks = spark.createDataFrame([(10, 0), (11, 1), (12, 2), (13, 3)], "source_id int, source_rank int")
    stages = {(r["stage"], r["source_rank"]): r["rows"] for r in ops.stage_counts(entries, ranks).collect()}
    assert stages == {
        ("source", 0): 5, ("source", 1): 5, ("source", 2): 1, ("source", 3): 0,
        ("combined", None): 11, ("unique", None): 9,
    }
    s = ops.summary_stats(lexicon).first()
    assert (s["total_words"], s["categories"], s["cultural_words"]) == (9, 8, 4)
    assert s["mean_complexity"] == pytest.approx(20 / 9)


def test_sort_and_top_k(lexicon):
    ranked = ops.sort_by_complexity(lexicon).orderBy("pos").collect()
    assert [r["word"] for r in ranked[:3]] == ["má", "sân", "bàn ghế"]
    assert [r["pos"] for r in ranked] == list(range(1, 10))
    top = ops.top_complex_entries(lexicon, 2).orderBy("pos").collect()
    assert [r["word"] for r in top] == ["má", "sân"]
    preview = ops.preview(lexicon, 3).orderBy("pos").collect()
    assert [r["word"] for r in preview] == ["ma", "má", "xôi"]


def test_guide_blocks(lexicon):
    blocks = [r["block"] for r in ops.ordered_guide(lexicon, "T").orderBy("pos").collect()]
    assert len(blocks) == 18
    assert blocks[0] == "# T"
    assert blocks[1] == "## Body_Part"
    assert blocks[2] == "**tay**: "
    section = [r["block"] for r in ops.guide_section(lexicon, "kinship").orderBy("pos").collect()]
    assert section == ["## Kinship", "**má**: mother, in the south", "**anh**: older\nbrother"]
    assert ops.guide_section(lexicon, "Kinship").count() == 0


def test_empty_input_gives_empty_results(spark):
    empty = ops.build_lexicon(spark.createDataFrame([], ENTRIES))
    s = ops.summary_stats(empty).first()
    assert (s["total_words"], s["categories"], s["cultural_words"], s["mean_complexity"]) == (0, 0, 0, None)
    bundle = ops.build_materials(empty).first()
    assert bundle["by_category"] == {}
    assert bundle["difficulty_levels"].asDict() == {"beginner": [], "intermediate": [], "advanced": []}
    assert bundle["cultural_insights"] == []


def test_materials_bundle(lexicon):
    materials = ops.build_materials(lexicon, page_span=2)
    keys = materials.select(F.map_keys("by_category")).first()[0]
    assert keys == ["ritual", "kinship", "food", "space", "social", "spatial", "body_part", "compound"]
    bundle = materials.first()
    assert [e["word"] for e in bundle["by_category"]["kinship"]] == ["má", "anh"]
    assert bundle["difficulty_levels"]["beginner"] == ["xôi"]
    assert [i["concept"] for i in bundle["cultural_insights"]] == ["ma", "má", "Ma", "anh"]


# Property tests over generated entries: small alphabets force repeated words and categories.
entry_rows = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "A", "a ", "b c", ""]),
        st.sampled_from(["x", "x y", "", " ", "z\tz"]),
        st.sampled_from(["kinship", "food", "time", "Food", "misc"]),
        st.integers(0, 3),
    ),
    max_size=30,
)


def _entries(spark, rows):
    return spark.createDataFrame([(w, e, c, r, i) for i, (w, e, c, r) in enumerate(rows)], ENTRIES)


@settings(max_examples=15, deadline=None)
@given(entry_rows)
def test_dedup_properties(spark, rows):
    df = _entries(spark, rows)
    once = ops.dedup_first(df)
    twice = ops.dedup_first(once)
    shuffled = ops.dedup_first(df.repartition(5))
    key = lambda r: (r["source_rank"], r["seq"])
    a, b, c = (sorted(x.collect(), key=key) for x in (once, twice, shuffled))
    assert a == b == c
    expected = {}
    for i, (w, e, cat, r) in enumerate(rows):
        if w not in expected or (r, i) < expected[w]:
            expected[w] = (r, i)
    assert sorted(key(r) for r in a) == sorted(expected.values())


@settings(max_examples=10, deadline=None)
@given(entry_rows)
def test_tiers_partition_and_counts_sum(spark, rows):
    lexicon = ops.build_lexicon(_entries(spark, rows))
    n = lexicon.count()
    tiers = ops.group_by_difficulty(lexicon, page_span=3).collect()
    all_words = [w for t in tiers for w in t["words"]]
    assert sorted(all_words) == sorted(r["word"] for r in lexicon.collect())
    assert sum(r["words"] for r in ops.category_counts(lexicon).collect()) == n
    pages = ops.category_entry_pages(lexicon, page_span=3).collect()
    assert sum(len(p["entries"]) for p in pages) == n


def test_far_pages_are_numbered_exactly(spark):
    """Positions of groups above 3 million, whose seq is beyond what doubles hold exactly."""
    seqs = [(3_000_000 + i) * 2**32 + (i * 7919) % 10_000 for i in range(200)]
    rows = [(f"w{i}", "text", "food", 1, "x", seq) for i, seq in enumerate(seqs)]
    lexicon = spark.createDataFrame([(w, e, c, r, s) for w, e, c, r, _, s in rows], "word string, explanation string, category string, source_rank int, seq long")
    for pages, column in ((ops.category_entry_pages(lexicon), "entries"), (ops.difficulty_word_pages(lexicon), "words")):
        found = sorted((p["page"], len(p[column])) for p in pages.collect())
        expected: dict = {}
        for seq in seqs:
            expected[seq // 10_000] = expected.get(seq // 10_000, 0) + 1
        assert found == sorted(expected.items())
