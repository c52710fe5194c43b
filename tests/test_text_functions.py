"""Text expressions keep Python semantics: str.split() token counts and per-letter-run title case."""

from __future__ import annotations

import re
import sys

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lexispark.functions import guide_entry, guide_heading, title_case, token_count

PY_WHITESPACE = [chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace()]


def python_title(s: str) -> str:
    """Title case per maximal run of letters: first upper, rest lower."""
    return "".join(r[0].upper() + r[1:].lower() if r[0].isalpha() else r for r in re.findall(r"[^\W\d_]+|(?:[\W\d_])+", s))


def test_whitespace_class_matches_python(spark):
    rows = [(f"a{w}b",) for w in PY_WHITESPACE] + [("a\u200bb",), ("a-b/c",), ("",), ("   ",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(token_count("s")).collect()]
    assert got == [len(s.split()) for (s,) in rows]
    assert len(PY_WHITESPACE) == 29


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(["a", "é", "-", "\u200b", "\u0301"] + PY_WHITESPACE), max_size=12), min_size=1, max_size=20))
def test_token_count_equals_split(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(token_count("s")).collect()]
    assert got == [len(t.split()) for t in texts]


def test_title_case_per_letter_run(spark):
    labels = ["body_part", " food", "kinship", "KINSHIP", "place name", "máy", "3rd-way", "", "ăn_uống"]
    df = spark.createDataFrame([(x,) for x in labels], "c string")
    got = [r[0] for r in df.select(title_case("c")).collect()]
    assert got == [python_title(x) for x in labels]
    assert got[0] == "Body_Part" and got[1] == " Food"


def test_guide_lines(spark):
    df = spark.createDataFrame([("sân", 'a "front"\nyard', "space")], "w string, e string, c string")
    row = df.select(guide_heading("c").alias("h"), guide_entry("w", "e").alias("l")).first()
    assert row["h"] == "## Space"
    assert row["l"] == '**sân**: a "front"\nyard'
    assert df.select(F.lit(1)).count() == 1
