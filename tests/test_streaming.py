"""Streams over files landing in a folder: stop, restart, late rows, copies and exactly-once output.

The feed rows are made up for the test: a headword whose winner arrives late, a re-delivered copy,
and invalid rows, delivered in three files with a stop and restart between them.
"""

from __future__ import annotations

import os
import shutil
import time
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from lexispark import operators as ops
from lexispark.schemas import ENTRY_FEED, GLOSSARY_PAGES, RAW_ENTRY_LINES
from lexispark.sources.feed import ingest_entry_feed, quarantine_invalid_entries
from lexispark.sources.pages import harvest_glossary_pages
from lexispark.sources.raw_lines import classify_raw_lines, parse_raw_entry_lines
from lexispark.streaming import (
    maintained_category_counts,
    maintained_lexicon,
    read_landing,
    recorded_sessions,
    recorded_silences,
    start_arrival_times,
    start_feed_maintenance,
    start_lexicon_stream,
    start_page_harvest,
    start_quarantine_stream,
    start_raw_line_ingest,
    start_writing_times,
)

# Three arrivals; (entry_id, source_id, seq, word, explanation, category).
ARRIVALS = [
    [
        (1, 1, 50, "ma", "late loser", "food"),
        (2, 1, 51, "má", "mother", "kinship"),
        (3, 1, 52, None, "no word", "food"),
    ],
    [
        (4, 2, 1, "anh", "brother", "kinship"),
        (2, 1, 51, "má", "mother", "kinship"),
        (5, 1, 53, "ma", "still later", "time"),
        (6, 2, 2, "em", None, "kinship"),
    ],
    [
        (7, 1, 10, "ma", "earliest, arrives last", "ritual"),
        (3, 1, 52, None, "no word", "food"),
        (8, 2, 3, "", "empty headword", "food"),
    ],
]


@pytest.fixture()
def ranks(spark):
    return spark.createDataFrame([(1, 0), (2, 1)], "source_id int, source_rank int")


def land(spark, rows, schema, folder, index):
    """Write one arrival as a single Parquet file with a later modification time."""
    staged = f"{folder}/staged-{index}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staged)
    part = [f for f in os.listdir(staged) if f.endswith(".parquet")][0]
    os.makedirs(f"{folder}/landing", exist_ok=True)
    dst = f"{folder}/landing/arrival-{index}.parquet"
    shutil.copyfile(f"{staged}/{part}", dst)
    stamp = time.time() - 1000 + index
    os.utime(dst, (stamp, stamp))


def feed_rows(arrival):
    return [r + (None, None, 0) for r in arrival]


def test_lexicon_stream_survives_restart(spark, ranks, tmp_path):
    folder = str(tmp_path)
    path = f"{folder}/lexicon"
    assert maintained_lexicon(spark, path).isEmpty()

    def run():
        feed = read_landing(spark, f"{folder}/landing", ENTRY_FEED, files_per_batch=1)
        start_lexicon_stream(feed, ranks, path, f"{folder}/checkpoint").awaitTermination()

    land(spark, feed_rows(ARRIVALS[0]), ENTRY_FEED, folder, 0)
    land(spark, feed_rows(ARRIVALS[1]), ENTRY_FEED, folder, 1)
    run()
    mid = {r["word"]: r["category"] for r in maintained_lexicon(spark, path).collect()}
    assert mid == {"ma": "food", "má": "kinship", "anh": "kinship"}
    land(spark, feed_rows(ARRIVALS[2]), ENTRY_FEED, folder, 2)
    run()
    run()

    all_rows = [r for a in ARRIVALS for r in feed_rows(a)]
    batch = ops.build_lexicon(ingest_entry_feed(spark.createDataFrame(all_rows, ENTRY_FEED), ranks))
    assert sorted(maintained_lexicon(spark, path).collect()) == sorted(batch.collect())
    counts = {r["category"]: r["words"] for r in maintained_category_counts(spark, path).collect()}
    assert counts == {"ritual": 1, "kinship": 2, "food": 1}


def test_a_batch_costs_what_it_touches_and_replaces_itself(spark, ranks, tmp_path):
    """Many small made-up batches; the last one is repeated, as after a stop before its progress was saved."""
    folder = str(tmp_path)
    path, last = f"{folder}/lexicon", 11
    for i in range(last + 1):
        land(spark, feed_rows([(i, 1, 100 - i, "ma", f"version {i}", "food"), (100 + i, 1, 200 + i, f"word {i}", "x", "time")]), ENTRY_FEED, folder, i)

    def run():
        feed = read_landing(spark, f"{folder}/landing", ENTRY_FEED, files_per_batch=1)
        start_lexicon_stream(feed, ranks, path, f"{folder}/checkpoint").awaitTermination()

    run()
    written = spark.read.parquet(path).groupBy("batch").count().collect()
    assert {r["batch"]: r["count"] for r in written} == dict.fromkeys(range(last + 1), 2)
    for name in (f"commits/{last}", f"commits/.{last}.crc"):
        if os.path.exists(f"{folder}/checkpoint/{name}"):
            os.remove(f"{folder}/checkpoint/{name}")
    run()
    assert spark.read.parquet(path).count() == 2 * (last + 1)
    lexicon = {r["word"]: r["explanation"] for r in maintained_lexicon(spark, path).collect()}
    assert len(lexicon) == last + 2 and lexicon["ma"] == f"version {last}"


def test_late_entries_join_sessions_across_midnight(spark, tmp_path):
    """Made-up times in minutes before and after midnight; the last arrival closes the gap of source 1."""
    folder = str(tmp_path)

    def rows(*written):
        return [(i, source, i, None, None, None, None if at is None else datetime(2025, 1, 2) + timedelta(minutes=at), None, 0) for i, source, at in written]

    def run():
        start_writing_times(read_landing(spark, f"{folder}/landing", ENTRY_FEED, 1), f"{folder}/times", f"{folder}/ck").awaitTermination()
        found = recorded_sessions(spark, f"{folder}/times").collect()
        return sorted((r["source_id"], *[(r[c] - datetime(2025, 1, 2)).total_seconds() / 60 for c in ("started_at", "ended_at")], r["entries"]) for r in found)

    land(spark, rows((1, 1, -40), (2, 1, -20), (3, 1, 15), (3, 1, 15), (4, 2, 0), (5, 2, None)), ENTRY_FEED, folder, 0)
    assert run() == [(1, -40, -20, 2), (1, 15, 15, 1), (2, 0, 0, 1)]
    land(spark, rows((6, 1, 5), (7, 2, 30), (1, 1, -40)), ENTRY_FEED, folder, 1)
    assert run() == run() == [(1, -40, 15, 4), (2, 0, 0, 1), (2, 30, 30, 1)]


def test_a_silence_is_reported_while_it_lasts(spark, tmp_path):
    """Made-up hourly arrivals: source 1 falls silent after hour 3, source 2 goes on, source 3 arrives once."""
    folder, start = str(tmp_path), datetime(2025, 1, 1)

    def rows(*arrivals):
        return [(i, source, i, None, None, None, None, start + timedelta(hours=at), 0) for i, (source, at) in enumerate(arrivals)]

    def run():
        start_arrival_times(read_landing(spark, f"{folder}/landing", ENTRY_FEED, 1), f"{folder}/times", f"{folder}/ck").awaitTermination()
        return sorted((r["source_id"], (r["silent_since"] - start).total_seconds() / 3600, r["usual_gap_seconds"]) for r in recorded_silences(spark, f"{folder}/times").collect())

    land(spark, rows((1, 0), (1, 1), (1, 1), (1, 3), (2, 0), (2, 9), (3, 0)), ENTRY_FEED, folder, 0)
    assert run() == []
    land(spark, rows((2, 18.5)), ENTRY_FEED, folder, 1)
    assert run() == run() == [(1, 3.0, 5400.0)]
    land(spark, rows((1, 19), (2, 27)), ENTRY_FEED, folder, 2)
    assert run() == [(1, 3.0, 5400.0)]


def test_quarantine_stream_once_per_delivery(spark, tmp_path):
    folder = str(tmp_path)
    out, checkpoint = f"{folder}/quarantine", f"{folder}/checkpoint"

    def run():
        start_quarantine_stream(read_landing(spark, f"{folder}/landing", ENTRY_FEED, 1), out, checkpoint).awaitTermination()

    land(spark, feed_rows(ARRIVALS[0]), ENTRY_FEED, folder, 0)
    run()
    land(spark, feed_rows(ARRIVALS[1]), ENTRY_FEED, folder, 1)
    land(spark, feed_rows(ARRIVALS[2]), ENTRY_FEED, folder, 2)
    run()
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    all_rows = [r for a in ARRIVALS for r in feed_rows(a)]
    expected = sorted(tuple(r) for r in quarantine_invalid_entries(spark.createDataFrame(all_rows, ENTRY_FEED)).collect())
    assert got == expected == [(3, 1, 52, "null_word"), (6, 2, 2, "null_explanation")]


def test_page_and_raw_line_streams(spark, ranks, tmp_path):
    folder = str(tmp_path)
    pages = [
        (1, 1, None, "vi", None, '<dl><dt data-cat="food">phở</dt><dd>soup</dd></dl>'),
        (2, 2, None, "vi", None, "<dl><dt>a</dt><dd>b</dd><dt>c</dt><dd>d</dd></dl>"),
    ]
    land(spark, pages[:1], GLOSSARY_PAGES, f"{folder}/p", 0)

    def run_pages():
        src = read_landing(spark, f"{folder}/p/landing", GLOSSARY_PAGES, 1)
        start_page_harvest(src, ranks, f"{folder}/p/out", f"{folder}/p/ck").awaitTermination()

    run_pages()
    land(spark, pages[1:], GLOSSARY_PAGES, f"{folder}/p", 1)
    run_pages()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{folder}/p/out").collect())
    expected = sorted(tuple(r) for r in harvest_glossary_pages(spark.createDataFrame(pages, GLOSSARY_PAGES), ranks).collect())
    assert got == expected and len(got) == 3

    lines = [
        (1, 1, "f.csv", 0, "csv", "word,explanation,category", None),
        (2, 1, "f.csv", 1, "csv", "ma,ghost,ritual", None),
        (3, 1, "f.csv", 2, "csv", "bad,line", None),
        (4, 2, "g.jsonl", 0, "jsonl", '{"word": "má", "explanation": "mother", "category": "kinship"}', None),
        (5, 2, "g.jsonl", 1, "jsonl", "", None),
    ]
    land(spark, lines[:3], RAW_ENTRY_LINES, f"{folder}/r", 0)

    def run_raw():
        src = read_landing(spark, f"{folder}/r/landing", RAW_ENTRY_LINES, 1)
        start_raw_line_ingest(src, ranks, f"{folder}/r/out", f"{folder}/r/ck").awaitTermination()

    run_raw()
    land(spark, lines[3:], RAW_ENTRY_LINES, f"{folder}/r", 1)
    run_raw()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{folder}/r/out/entries").drop("batch").collect())
    batch = parse_raw_entry_lines(classify_raw_lines(spark.createDataFrame(lines, RAW_ENTRY_LINES)), ranks)
    assert got == sorted(tuple(r) for r in batch.collect())
    assert sorted(r["line_id"] for r in spark.read.parquet(f"{folder}/r/out/quarantine").collect()) == [3, 5]


def test_feed_maintenance_keeps_lexicon_and_quarantine(spark, ranks, tmp_path):
    folder = str(tmp_path)

    def run():
        for q in start_feed_maintenance(
            lambda: read_landing(spark, f"{folder}/landing", ENTRY_FEED, 2), ranks, folder, f"{folder}/ck"
        ):
            q.awaitTermination()

    land(spark, feed_rows(ARRIVALS[0]), ENTRY_FEED, folder, 0)
    run()
    land(spark, feed_rows(ARRIVALS[1]), ENTRY_FEED, folder, 1)
    land(spark, feed_rows(ARRIVALS[2]), ENTRY_FEED, folder, 2)
    run()
    all_rows = spark.createDataFrame([r for a in ARRIVALS for r in feed_rows(a)], ENTRY_FEED)
    assert sorted(maintained_lexicon(spark, f"{folder}/lexicon").collect()) == sorted(ops.build_lexicon(ingest_entry_feed(all_rows, ranks)).collect())
    rejected = sorted(tuple(r) for r in spark.read.parquet(f"{folder}/quarantine").collect())
    assert rejected == sorted(tuple(r) for r in quarantine_invalid_entries(all_rows).collect())
