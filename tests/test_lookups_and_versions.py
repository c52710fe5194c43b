"""Senses, compound parts, reverse lookup, refetched pages, drift, retraction and entry files.

All entries, pages and files are made up for the tests, and expected values are written out.
"""

from __future__ import annotations

from datetime import datetime

import pytest

from lexispark import operators as ops
from lexispark.sinks import save_table
from lexispark.sources.files import load_entries
from lexispark.sources.pages import harvest_glossary_pages, page_refetch_changes

ENTRIES = "word string, explanation string, category string, source_rank int, seq long"


def rows(df) -> list:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_senses_of_a_headword(spark):
    combined = spark.createDataFrame(
        [("má", "mum", "kin", 1, 1), ("má", "mother", "kinship", 0, 5), ("má", "mum", "family", 0, 9), ("má", "mum", "kin", 1, 2), ("anh", "", "x", 2, 1)], ENTRIES
    )
    assert rows(ops.headword_senses(combined)) == [
        ("anh", 1, "", "x", 2, 1, 1, 1), ("má", 1, "mother", "kinship", 0, 5, 1, 1), ("má", 2, "mum", "family", 0, 9, 3, 2)
    ]


def test_parts_of_compounds_and_reverse_lookup(spark):
    lexicon = spark.createDataFrame(
        [("bánh", "Cake; <b>a</b> cake&nbsp;roll", "food"), ("bánh bánh mì", "bread", "food"), ("x-y", "...", "food")], "word string, explanation string, category string"
    )
    assert rows(ops.compound_breakdown(lexicon)) == [
        ("bánh bánh mì", "bread", 1, "bánh", "Cake; <b>a</b> cake&nbsp;roll", "food"),
        ("bánh bánh mì", "bread", 2, "bánh", "Cake; <b>a</b> cake&nbsp;roll", "food"),
        ("bánh bánh mì", "bread", 3, "mì", None, None),
    ]
    assert rows(ops.reverse_lookup_index(lexicon)) == [("a", "bánh", 1), ("bread", "bánh bánh mì", 1), ("cake", "bánh", 2), ("roll", "bánh", 1)]


def test_changes_between_fetches(spark):
    def page(*entries):
        return "".join(f"<dt>{w}</dt><dd>{e}</dd>" for w, e in entries)

    pages = spark.createDataFrame(
        [
            (1, 1, "u", datetime(2025, 1, 1), page(("a", "1"), ("b", "1"), ("a", "later"))),
            (3, 1, "u", datetime(2025, 1, 2), page(("a", "1"), ("b", "2"), ("c", "1"))),
            (2, 1, "u", datetime(2025, 1, 3), ""),
            (4, 1, "v", datetime(2025, 1, 1), page(("a", "1"))),
            (5, 1, None, datetime(2025, 1, 4), page(("a", "1"))),
        ],
        "page_id long, source_id int, url string, fetched_at timestamp, html string",
    )
    entries = harvest_glossary_pages(pages, spark.createDataFrame([(1, 0)], "source_id int, source_rank int"))
    assert rows(page_refetch_changes(pages, entries)) == [
        (2, 3, "a", "removed", "1", None, None, None),
        (2, 3, "b", "removed", "2", None, None, None),
        (2, 3, "c", "removed", "1", None, None, None),
        (3, 1, "b", "changed", "1", "2", None, None),
        (3, 1, "c", "added", None, "1", None, None),
    ]


def test_drift_between_stored_versions(spark, store_root):
    schema = "category string, word string"
    before = save_table(spark.createDataFrame([("food", "a"), ("food", "b"), ("time", "c")], schema), f"{store_root}/version=1")
    after = save_table(spark.createDataFrame([("food", "a"), ("time", "b"), ("time", "d")], schema), f"{store_root}/version=2")
    assert rows(ops.category_drift(before, after)) == [("food", "b", "left"), ("time", "b", "entered"), ("time", "c", "left"), ("time", "d", "entered")]
    assert ops.category_drift(before, before).isEmpty()


def test_winners_without_a_source(spark):
    combined = spark.createDataFrame([("a", "x", "f", 0, 1), ("a", "y", "g", 1, 1), ("b", "x", "f", 0, 2), ("c", "x", "f", 1, 2), ("c", "z", "f", 2, 1)], ENTRIES)
    assert rows(ops.winners_without(combined, 0)) == [("a", True, (1, 1, "y", "g")), ("b", True, None), ("c", False, (1, 2, "x", "f"))]
    assert not any(r["lost"] or r["next"] is None for r in ops.winners_without(combined, None).collect())


def test_rows_of_unknown_sources_are_reported(spark):
    deliveries = spark.createDataFrame([(1, datetime(2025, 1, 1)), (7, datetime(2025, 1, 2)), (7, datetime(2025, 1, 3)), (None, datetime(2025, 1, 4))], "source_id int, delivered_at timestamp")
    ranks = spark.createDataFrame([(1, 0)], "source_id int, source_rank int")
    assert rows(ops.unknown_sources(deliveries, ranks)) == [(7, 2, datetime(2025, 1, 3)), (None, 1, datetime(2025, 1, 4))]


def test_source_counts(spark):
    combined = spark.createDataFrame([("a", "x", "f", 0, 1), ("a", "y", "g", 1, 1), ("a", "y", "g", 1, 2), ("b", "x", "f", 1, 3)], ENTRIES)
    ranks = spark.createDataFrame([(1, 0), (2, 1), (3, 2)], "source_id int, source_rank int")
    assert rows(ops.surviving_rows_by_source(combined, ranks)) == [(0, 1, 1), (1, 3, 1), (2, 0, 0)]
    assert rows(ops.stage_counts(combined, ranks)) == [("combined", None, 4), ("source", 0, 1), ("source", 1, 3), ("source", 2, 0), ("unique", None, 2)]


def _csv(folder, text: str) -> str:
    folder.mkdir()
    (folder / "entries.csv").write_text(text, encoding="utf-8", newline="")
    return str(folder)


def test_csv_entry_files(spark, tmp_path):
    path = _csv(tmp_path / "good", 'category,place,word,explanation\nfood,1," phở ",""\n"a ""b"", c",2,"x","two\nlines"\n')
    assert rows(load_entries(spark, path, 3, "csv", "place")) == [(" phở ", "", "food", 3, 1), ("x", "two\nlines", 'a "b", c', 3, 2)]
    with pytest.raises(Exception, match="null required field"):
        load_entries(spark, _csv(tmp_path / "missing", "word,explanation,category,seq\na,,food,1\n"), 0, "csv").collect()
    with pytest.raises(ValueError, match="lack the columns category"):
        load_entries(spark, _csv(tmp_path / "narrow", "word,explanation,seq\na,b,1\n"), 0, "csv")
