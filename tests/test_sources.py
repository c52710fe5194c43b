"""Sources: file-line decoding, page harvesting, group flattening and compound selection.

Decoding and harvesting are checked against brute-force Python versions (json, csv, re) on small
lines and pages built here, including malformed ones.
"""

from __future__ import annotations

import json
import re
from datetime import datetime

import pytest

from lexispark.schemas import COMPOUND_CANDIDATES, ENTRY_FEED, GLOSSARY_PAGES, RAW_ENTRY_LINES, THEME_GROUPS
from lexispark.sources import (
    classify_raw_lines,
    flatten_theme_groups,
    harvest_glossary_pages,
    ingest_entry_feed,
    page_entry_counts,
    parse_raw_entry_lines,
    quarantine_invalid_entries,
    raw_line_rejections_by_file,
    select_compounds,
)
from lexispark.sources.feed import late_replacements
from lexispark.sources.files import load_entries


@pytest.fixture()
def ranks(spark):
    return spark.createDataFrame([(1, 0), (2, 1)], "source_id int, source_rank int")


# Made-up dropped-file lines, many of them malformed on purpose.
JSON_LINES = [
    '{"word": "ma", "explanation": "a ghost", "category": "ritual"}',
    '{"word": "má", "explanation": "say \\"hi\\"\\u00e9", "category": "kinship", "note": 1}',
    "",
    '{"word": "x", "category": "food"}',
    '{"word": "x", "explanation": null, "category": "food"}',
    '{"word": 5, "explanation": "n", "category": "food"}',
    '{"word": "cut", "explanation": "off',
    "[1, 2]",
    '  {"word": "sp", "explanation": "", "category": ""}  ',
    '{"word": "a"} trailing',
]
CSV_LINES = [
    "\ufeffword,explanation,category",
    "ma,a ghost,ritual",
    'sân,"a ""front"" yard, wide",space',
    'anh,"older\nbrother",kinship',
    "two,fields",
    "four,f,i,elds",
    '"unclosed,x,y',
    "empty,,food",
    'q,"",food',
    'bad,a "quoted" middle,food',
    "",
    " pad , x ,social ",
    'long,"' + "x " * 30000 + '""quoted"" tail",food',
]


def python_json(line: str):
    try:
        obj = json.loads(line)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    vals = [obj.get(k) for k in ("word", "explanation", "category")]
    return tuple(vals) if all(isinstance(v, str) for v in vals) else None


def rfc4180_record(line: str):
    """Fields of one RFC 4180 record of exactly three present fields, else None."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            i += 1
            buf = []
            while True:
                if i >= n:
                    return None
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(line[i])
                i += 1
            fields.append("".join(buf))
        else:
            j = i
            while j < n and line[j] not in ',"\r\n':
                j += 1
            if j < n and line[j] != ",":
                return None
            fields.append(None if j == i else line[i:j])
            i = j
        if i == n:
            break
        if line[i] != ",":
            return None
        i += 1
    if len(fields) != 3 or any(f is None for f in fields):
        return None
    return tuple(fields)


def test_raw_lines_match_python_parsers(spark, ranks):
    rows = [(i, 1, "a.jsonl", i, "jsonl", line) for i, line in enumerate(JSON_LINES)]
    rows += [(100 + i, 2, "b.csv", i, "csv", line) for i, line in enumerate(CSV_LINES)]
    lines = spark.createDataFrame([r + (None,) for r in rows], RAW_ENTRY_LINES)
    classified = classify_raw_lines(lines)
    got = {(r["seq"]): (r["word"], r["explanation"], r["category"]) for r in parse_raw_entry_lines(classified, ranks).collect()}
    expected = {}
    for i, line in enumerate(JSON_LINES):
        v = python_json(line)
        if v is not None and line.rstrip().endswith("}"):
            expected[i] = v
    for i, line in enumerate(CSV_LINES):
        if i == 0:
            continue
        v = rfc4180_record(line)
        if v is not None:
            expected[100 + i] = v
    assert got == expected
    assert got[1] == ("má", 'say "hi"é', "kinship")
    assert got[103] == ("anh", "older\nbrother", "kinship")
    assert got[111] == (" pad ", " x ", "social ")
    per_file = {r["file_name"]: r.asDict() for r in raw_line_rejections_by_file(classified, ranks).collect()}
    assert per_file["b.csv"]["header"] == 1
    assert per_file["b.csv"]["lines"] == per_file["b.csv"]["header"] + per_file["b.csv"]["accepted"] + per_file["b.csv"]["rejected"]
    assert per_file["a.jsonl"]["accepted"] == sum(1 for k in expected if k < 100)


# Made-up stored pages: a term with no gloss, a cut-off page, an untagged term, glosses with
# entities, inline tags and line breaks; page 3 holds an empty category, '>' inside a category and
# a headword, an empty headword and gloss, and a gloss that contains a closing term tag.
PAGES = [
    (
        0,
        '<html lang="vi"><dl><dt data-cat="food">phở</dt><dd>soup &amp; <b>noodles</b></dd>'
        "<dt>lone</dt><dt data-cat=\"kinship\">má</dt><dd>mother\nline</dd>"
        "<dt>bare</dt><dd>no category</dd></dl></html>",
    ),
    (1, '<html><dl><dt data-cat="x">a</dt><dd>gloss</dd><dt>cut</dt><dd>never closed'),
    (2, "<html><p>no entries</p></html>"),
    (
        3,
        '<dl><dt data-cat="">e</dt><dd>empty label</dd><dt data-cat="a>b">x>y</dt><dd>arrows</dd>'
        '<dt></dt><dd></dd><dt>t</dt><dd>ends </dt> here</dd><dt data-cat="c">\u00a0w </dt><dd> g </dd></dl>',
    ),
]


def test_harvest_matches_regex_scan(spark, ranks):
    pages = spark.createDataFrame([(pid, 1, None, "vi", None, html) for pid, html in PAGES], GLOSSARY_PAGES)
    got = sorted((r["seq"], r["word"], r["explanation"], r["category"]) for r in harvest_glossary_pages(pages, ranks).collect())
    pattern = re.compile(r'<dt(?: data-cat="([^"]*)")?>([^<]*)</dt><dd>(.*?)</dd>', re.S)
    expected = sorted(
        (pid * 100000 + i, m.group(2), m.group(3), m.group(1))
        for pid, html in PAGES
        for i, m in enumerate(pattern.finditer(html))
    )
    assert got == expected
    assert [g[1] for g in got][:4] == ["phở", "má", "bare", "a"]
    counts = {r["page_id"]: r["entries"] for r in page_entry_counts(pages).collect()}
    assert counts == {0: 3, 1: 1, 2: 0, 3: 5}


def test_flatten_groups_keeps_nulls_and_order(spark, ranks):
    groups = spark.createDataFrame(
        [
            (1, 1, 0, "Food", [("a", "x", "food"), (None, "y", "time")], None),
            (2, 1, 1, None, None, None),
            (3, 1, 2, "Empty", [], None),
            (4, 2, 0, "Other", [("b", None, None)], None),
        ],
        THEME_GROUPS,
    )
    got = sorted((r["source_rank"], r["seq"], r["word"], r["category"]) for r in flatten_theme_groups(groups, ranks).collect())
    assert got == [(0, 0, "a", "food"), (0, 1, None, "time"), (1, 0, "b", None)]


def test_select_compounds(spark, ranks):
    words = ["bàn ghế", "bàn  ghế", "bàn\tghế", "bàn\u00a0ghế", "bàn-ghế", "bàn\u200bghế", "a b c", None, "đơn"]
    cands = spark.createDataFrame(
        [(i, 1, i, w, "gloss", "food", 0.5, None) for i, w in enumerate(words)], COMPOUND_CANDIDATES
    )
    got = [r["word"] for r in select_compounds(cands, ranks).orderBy("seq").collect()]
    assert got == ["bàn ghế", "bàn  ghế", "bàn\tghế", "bàn\u00a0ghế"]
    assert {r["category"] for r in select_compounds(cands, ranks).collect()} == {"compound"}


def test_feed_copies_and_quarantine(spark, ranks):
    rows = [
        (1, 1, 10, "a", "x", "food"),
        (1, 1, 10, "a", "x", "food"),
        (2, 1, 11, None, None, "food"),
        (2, 1, 11, None, None, "food"),
        (3, 2, 12, "b", None, None),
        (4, 2, 13, "c", "", " "),
        (5, 9, 14, "unknown source", "x", "food"),
    ]
    feed = spark.createDataFrame([r + (None, None, 0) for r in rows], ENTRY_FEED)
    entries = sorted((r["word"], r["source_rank"], r["seq"]) for r in ingest_entry_feed(feed, ranks).collect())
    assert entries == [("a", 0, 10), ("c", 1, 13)]
    quarantine = sorted((r["entry_id"], r["reason"]) for r in quarantine_invalid_entries(feed).collect())
    assert quarantine == [(2, "null_word"), (3, "null_explanation")]


def test_late_replacements(spark, ranks):
    # Made-up arrivals: "ma"'s winner (seq 10) arrives four days after a loser, and an invalid row
    # arrives before both; "má"'s winner arrives after a lower-priority source; "anh"'s winner
    # arrives first; "em"'s winner arrives first and is re-delivered as an exact copy.
    def at(day, hour=0):
        return datetime(2025, 1, day, hour)

    rows = [
        (9, 1, 1, "ma", None, "food", at(1)),
        (1, 1, 50, "ma", "late loser", "food", at(1, 1)),
        (2, 1, 10, "ma", "earliest", "ritual", at(5, 1)),
        (4, 2, 5, "má", "mum", "kinship", at(1, 12)),
        (3, 1, 20, "má", "mother", "kinship", at(2)),
        (5, 1, 30, "anh", "brother", "kinship", at(1)),
        (6, 2, 1, "anh", "bro", "kinship", at(3)),
        (7, 1, 40, "em", "younger sibling", "kinship", at(2)),
        (7, 1, 40, "em", "younger sibling", "kinship", at(2)),
        (8, 2, 2, "em", "little one", "kinship", at(4)),
    ]
    feed = spark.createDataFrame([(e, s, q, w, x, c, None, t, 0) for e, s, q, w, x, c, t in rows], ENTRY_FEED)
    got = sorted(tuple(r) for r in late_replacements(feed, ranks).collect())
    assert got == [
        ("ma", 0, 10, at(5, 1), at(1, 1), 4 * 86400),
        ("má", 0, 20, at(2), at(1, 12), 12 * 3600),
    ]


def test_load_entries_rejects_nulls(spark, tmp_path):
    path = str(tmp_path / "entries")
    spark.createDataFrame([("a", "x", "food", 1), ("b", None, "food", 2)], "word string, explanation string, category string, seq long").write.parquet(path)
    with pytest.raises(Exception):
        load_entries(spark, path, 0).collect()
    ok = str(tmp_path / "ok")
    spark.createDataFrame([("a", "x", "food", 1)], "word string, explanation string, category string, seq long").write.json(ok)
    assert load_entries(spark, ok, 3, fmt="json").first()["source_rank"] == 3


def test_raw_lines_of_one_value_only(spark, ranks):
    """Made-up lines: more than one JSON value is malformed, and very many quotes or commas do no harm."""
    good = '{"word":"a","explanation":"b","category":"c"}'
    cases = [
        ("jsonl", good, None), ("jsonl", f" {good} ", None), ("jsonl", f"{good} {good}", "malformed"), ("jsonl", f"{good},{good}", "not_object"),
        ("jsonl", f"{good} junk }}", "malformed"), ("jsonl", "[1]", "not_object"), ("csv", 'a,"' + '""' * 100_000 + '",c', None), ("csv", "," * 100_000, "wrong_field_count"),
    ]
    lines = spark.createDataFrame(
        [(i, 1, "f", i + 1, fmt, line) for i, (fmt, line, _) in enumerate(cases)], "line_id long, source_id int, file_name string, line_no int, fmt string, line string"
    )
    found = {r["line_id"]: r["reason"] for r in classify_raw_lines(lines).select("line_id", "reason").collect()}
    for i, (_, line, reason) in enumerate(cases):
        assert (found[i] is None) == (reason is None), line[:80]
