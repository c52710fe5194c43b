"""Curation review reports: near-duplicate headwords and off-list category labels.

Matching is exact everywhere else, on purpose: ``Kinship`` and ``kinship`` are different labels and
``má`` written with a combining accent is a different headword from the precomposed one. These
reports show curators where such variants occur so that sources can be fixed at the origin; they
never change the lexicon.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexispark.functions.text import WHITESPACE_CLASS
from lexispark.taxonomy import DEFAULT_LABELS

_EDGE_SPACE = "^[" + WHITESPACE_CLASS + "]+|[" + WHITESPACE_CLASS + "]+$"
_INNER_SPACE = "[" + WHITESPACE_CLASS + "]+"


def _nfc_series(text: pd.Series) -> pd.Series:
    return text.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


def nfc(c: Column) -> Column:
    """Unicode NFC composition (``e`` + combining acute becomes ``é``), Arrow-batched."""
    return F.pandas_udf(_nfc_series, "string")(c)


def folded(c: Column) -> Column:
    """Comparison key: NFC-composed, lower-cased, whitespace trimmed and collapsed to one space."""
    collapsed = F.regexp_replace(F.regexp_replace(c, _EDGE_SPACE, ""), _INNER_SPACE, " ")
    return F.lower(nfc(collapsed))


def headword_variants(lexicon: DataFrame) -> DataFrame:
    """Lexicon headwords that share a folded key with another headword.

    One row per such headword, with its key, priority keys and the number of headwords sharing the
    key. The lexicon holds each headword once, so a key only gathers the variants of one headword
    and the window over it stays small; the folding runs once per headword.
    """
    keyed = lexicon.select("word", "source_rank", "seq", folded(F.col("word")).alias("variant_key"))
    sharing = F.count(F.lit(1)).over(Window.partitionBy("variant_key"))
    return (
        keyed.withColumn("variants", sharing)
        .where(F.col("variants") >= 2)
        .select("variant_key", "word", "source_rank", "seq", "variants")
    )


def category_label_variants(lexicon: DataFrame, labels: tuple[str, ...] = DEFAULT_LABELS) -> DataFrame:
    """Lexicon categories that equal a curated label only after trimming and lower-casing."""
    counts = lexicon.groupBy("category").agg(F.count(F.lit(1)).alias("words"))
    canonical = F.lower(F.regexp_replace("category", _EDGE_SPACE, ""))
    return (
        counts.withColumn("canonical_label", canonical)
        .where(F.col("canonical_label").isin(*labels) & (F.col("category") != F.col("canonical_label")))
        .select("category", "canonical_label", "words")
    )


_WS = WHITESPACE_CLASS

# Reference SQL (DuckDB) of the headwords sharing a folded key.
_FOLDED_SQL = f"""
SELECT word, source_rank, seq,
       lower(nfc_normalize(regexp_replace(regexp_replace(word, '^[{_WS}]+|[{_WS}]+$', '', 'g'), '[{_WS}]+', ' ', 'g'))) AS variant_key
FROM lexicon"""
HEADWORD_VARIANTS_SQL = f"""
SELECT k.variant_key, k.word, k.source_rank, k.seq, s.variants
FROM ({_FOLDED_SQL}) k
JOIN (SELECT variant_key, count(*)::BIGINT AS variants FROM ({_FOLDED_SQL}) GROUP BY variant_key HAVING count(*) >= 2) s
  ON s.variant_key = k.variant_key
"""

# Reference SQL (DuckDB) of categories that are variants of a curated label.
CATEGORY_LABEL_VARIANTS_SQL = f"""
SELECT category, canonical_label, words FROM (
  SELECT category, lower(regexp_replace(category, '^[{_WS}]+|[{_WS}]+$', '', 'g')) AS canonical_label,
         count(*)::BIGINT AS words
  FROM lexicon GROUP BY category)
WHERE canonical_label IN ({", ".join("'" + x + "'" for x in DEFAULT_LABELS)}) AND category <> canonical_label
"""


def near_headwords(lexicon: DataFrame) -> DataFrame:
    """Pairs of headwords that differ by one inserted, removed or replaced character.

    Nothing is folded or trimmed, and two swapped characters are two changes. Such words become equal once
    one character is left out of either, or of the longer one only. So words are joined on hashes of what
    is left, never all with all, and every pair found is confirmed. ``word`` comes first in priority.
    """
    entry = F.struct("source_rank", "seq").alias("entry")
    at = lexicon.select(entry, "word", F.explode(F.sequence(F.lit(1), F.length("word"))).alias("at")).where("word != ''")
    start, rest = F.expr("substring(word, 1, at - 1)"), F.expr("substring(word, at + 1, length(word))")
    shorter = at.select("entry", "at", F.xxhash64(F.concat(start, rest)).alias("left"))
    replaced = shorter.join(shorter.withColumnRenamed("entry", "other"), ["at", "left"]).where("entry < other").select("entry", "other")
    whole = lexicon.select(entry.alias("other"), F.xxhash64("word").alias("left"))
    removed = shorter.select("entry", "left").distinct().join(whole, "left").select(F.least("entry", "other").alias("entry"), F.greatest("entry", "other").alias("other"))
    first = lexicon.select(entry, "word", "explanation")
    second = lexicon.select(entry.alias("other"), F.col("word").alias("near_word"), F.col("explanation").alias("near_explanation"))
    pairs = replaced.unionByName(removed).join(first, "entry").join(second, "other")
    return pairs.where(F.levenshtein("word", "near_word", 1) == 1).select("word", "near_word", "explanation", "near_explanation").distinct()


# Reference SQL (DuckDB) of headwords one character apart, by comparing all pairs of similar length.
NEAR_HEADWORDS_SQL = """
SELECT * FROM (
WITH w AS (SELECT *, list_transform(range(1, length(word) + 1), lambda i: unicode(substr(word, i, 1))) AS c FROM lexicon),
pairs AS (SELECT a.word, b.word AS near_word, a.explanation, b.explanation AS near_explanation,
                 CASE WHEN len(a.c) >= len(b.c) THEN a.c ELSE b.c END AS x, CASE WHEN len(a.c) >= len(b.c) THEN b.c ELSE a.c END AS y
          FROM w a JOIN w b ON abs(len(a.c) - len(b.c)) <= 1 AND (a.source_rank, a.seq) < (b.source_rank, b.seq)),
same AS (SELECT *, len(list_filter(range(1, len(y) + 1), lambda i: x[1:i] = y[1:i])) AS start,
                len(list_filter(range(1, len(y) + 1), lambda i: x[len(x) - i + 1:] = y[len(y) - i + 1:])) AS rest FROM pairs)
SELECT word, near_word, explanation, near_explanation FROM same WHERE start + rest >= len(x) - 1)
"""
