"""Published files read back exactly, in order; reruns replace; editions change as a whole."""

from __future__ import annotations

import csv
import glob
import json

import pytest
from pyspark.sql import functions as F

from lexispark import operators as ops
from lexispark.plans.inputs import LexiconInputs
from lexispark.plans.lexicon_jobs import lexicon_batch_job, merge_entries, merge_into_stored, publish_editions, store_in_parts
from lexispark.schemas import ENTRIES
from lexispark.sinks import current_edition, edition_folder, make_current, publish_edition, read_lexicon_csv, write_lexicon_csv
from lexispark.sinks.editions import edition_words
from lexispark.sinks.publish import materials_section_counts, write_markdown_guide, write_materials_json

# Entries whose text needs CSV quoting, keeps padding, and holds non-ASCII letters.
ROWS = [
    ("ma", "a ghost, or spirit", "ritual", 0, 0),
    ("má", 'mother "south"', "kinship", 0, 1),
    (" pad", " two  spaces ", "food", 0, 2),
    ("", "empty headword", "Kinship", 1, 0),
    ("tay", "", "body_part", 1, 1),
    ("anh", "older\nbrother", "kinship", 1, 2),
]


@pytest.fixture()
def lexicon(spark):
    return ops.build_lexicon(spark.createDataFrame(ROWS, ENTRIES).repartition(3))


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def part_files(path: str, suffix: str) -> list[str]:
    return sorted(glob.glob(f"{_local(path)}/part-*{suffix}"))


def test_csv_files_in_name_order_follow_priority(spark, lexicon, store_root):
    write_lexicon_csv(lexicon.repartition(4), store_root)
    records = []
    for f in part_files(store_root, ".csv"):
        with open(f, encoding="utf-8", newline="") as fh:
            rows = list(csv.reader(fh))
        assert rows[0] == ["word", "explanation", "category", "complexity", "has_cultural_aspect"]
        records += rows[1:]
    assert [r[0] for r in records] == ["ma", "má", " pad", "", "tay", "anh"]
    assert records[1] == ["má", 'mother "south"', "kinship", "2", "True"]
    assert records[2][1] == " two  spaces "
    assert records[5][1] == "older\nbrother"
    back = read_lexicon_csv(spark, store_root).orderBy("pos").collect()
    assert [r["pos"] for r in back] == list(range(1, 7))
    assert [r["word"] for r in back] == [r[0] for r in records]
    assert (back[3]["word"], back[4]["explanation"]) == ("", "")
    assert back[3]["has_cultural_aspect"] == "False"


def test_json_sections_read_back(spark, lexicon, store_root):
    write_materials_json(lexicon, store_root, page_span=1)
    text = "".join(open(f, encoding="utf-8").read() for f in part_files(f"{store_root}/by_category", ".json"))
    assert "má" in text and "\\u" not in text
    cats = [json.loads(line) for line in text.splitlines()]
    assert [c["category"] for c in cats] == ["ritual", "kinship", "food", "Kinship", "body_part"]
    assert [e["word"] for e in cats[1]["entries"]] == ["má", "anh"]
    tiers = [json.loads(line) for f in part_files(f"{store_root}/difficulty_levels", ".json") for line in open(f, encoding="utf-8")]
    assert [t["tier"] for t in tiers] == ["beginner", "intermediate", "advanced"]
    assert tiers[0]["words"] == [" pad"]
    counts = {r["section"]: r["items"] for r in materials_section_counts(spark, store_root).collect()}
    assert counts == {"by_category": 5, "difficulty_levels": 3, "cultural_insights": 3}


def test_markdown_text(spark, lexicon, store_root):
    blocks = write_markdown_guide(lexicon, store_root, title="Guide")
    text = "".join(open(f, encoding="utf-8").read() for f in part_files(store_root, ".txt"))
    ordered = [r["block"] for r in blocks.orderBy("pos").collect()]
    assert text == "".join(b + "\n\n" for b in ordered)
    assert ordered[:3] == ["# Guide", "## Kinship", "****: empty headword"]
    assert len(ordered) == 1 + 5 + 6


def test_rerun_replaces_files(spark, lexicon, store_root):
    write_lexicon_csv(lexicon, store_root)
    write_lexicon_csv(lexicon.where(F.col("word") != "ma"), store_root)
    assert read_lexicon_csv(spark, store_root).count() == 5


def test_a_stopped_run_leaves_the_current_edition(spark, lexicon, store_root):
    assert current_edition(spark, store_root) == 0
    publish_edition(lexicon, store_root, 1)
    failing = lexicon.where(F.assert_true(F.col("word") != "tay", "stop").isNull())
    with pytest.raises(Exception, match="stop"):
        publish_edition(failing, store_root, 2)
    write_lexicon_csv(lexicon, f"{edition_folder(store_root, 2)}/csv")
    assert current_edition(spark, store_root) == 1
    publish_edition(lexicon.where("word = 'ma'"), store_root, 2)
    publish_edition(lexicon.where("word = 'anh'"), store_root, 2)
    found = {(r["edition"], r["output"]): (r["words"], r["current"]) for r in edition_words(spark, store_root, [1, 2]).collect()}
    assert found == {(e, o): (6 if e == 1 else 1, e == 2) for e in (1, 2) for o in ("csv", "json", "markdown")}


def test_editions_hold_what_had_arrived(spark, data_dir, store_root):
    sizes = publish_editions(LexiconInputs(spark, str(data_dir / "sf0.001")), store_root)
    assert 0 < sizes[1] < sizes[2]
    found = edition_words(spark, store_root, [1, 2]).collect()
    assert len(found) == 6 and all(r["words"] == sizes[r["edition"]] and r["current"] == (r["edition"] == 2) for r in found)
    assert sizes[2] == LexiconInputs(spark, str(data_dir / "sf0.001")).lexicon().count()


def test_merge_is_first_wins_and_idempotent(spark, lexicon):
    batch = spark.createDataFrame(
        [("ma", "earlier", "virtue", 0, -1), ("má", "later", "food", 5, 0), ("new", "word", "time", 9, 9)], ENTRIES
    )
    once = merge_entries(lexicon, batch)
    twice = merge_entries(once, batch)
    got = {r["word"]: (r["explanation"], r["source_rank"]) for r in once.collect()}
    assert got["ma"] == ("earlier", 0)
    assert got["má"] == ('mother "south"', 0)
    assert got["new"] == ("word", 9)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert sorted(once.collect()) == sorted(ops.build_lexicon(spark.createDataFrame(ROWS, ENTRIES).unionByName(batch)).collect())


def test_merging_rewrites_only_parts_with_words_of_the_batch(spark, lexicon, store_root):
    store_in_parts(lexicon, store_root)
    before = set(glob.glob(f"{store_root}/part=*/*.parquet"))
    batch = spark.createDataFrame([("ma", "earlier", "virtue", 0, -1)], ENTRIES)
    merged = sorted(merge_into_stored(store_root, batch).collect())
    assert merged == sorted(merge_entries(lexicon, batch).collect())
    after = set(glob.glob(f"{store_root}/part=*/*.parquet"))
    assert len(before - after) == 1 and len(after) == len(before)
    assert sorted(merge_into_stored(store_root, batch).collect()) == merged
    assert sorted(merge_into_stored(store_root, batch.where("false")).collect()) == merged


def test_batch_job_writes_every_output(spark, data_dir, store_root):
    inputs = LexiconInputs(spark, str(data_dir / "sf0.001"))
    lexicon = lexicon_batch_job(inputs, store_root)
    n = lexicon.count()
    for name in ("lexicon", "category_counts", "stage_counts", "summary_stats", "feed_quarantine", "raw_line_quarantine"):
        assert spark.read.parquet(f"{edition_folder(store_root, 1)}/{name}").count() > 0, name
    assert spark.read.parquet(f"{edition_folder(store_root, 1)}/summary_stats").first()["total_words"] == n
    again = lexicon_batch_job(inputs, store_root)
    assert sorted(again.collect()) == sorted(lexicon.collect())
    assert {(r["words"], r["current"]) for r in edition_words(spark, store_root, [2]).collect()} == {(n, True)}
    make_current(spark, store_root, 1)
    assert current_edition(spark, store_root) == 2
