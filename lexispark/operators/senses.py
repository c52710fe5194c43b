"""Looking words up: all senses of a headword, the parts of a compound, and an index by meaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexispark.functions.text import TOKEN, token_count
from lexispark.operators.ordering import with_position

# Markup in explanations: a tag, or an HTML entity. It parts terms and holds none.
MARKUP = "<[^<>]+>|&#?[A-Za-z0-9]+;"

# A term is a maximal run of letters, combining marks and decimal digits.
TERM = r"[\p{L}\p{M}\p{Nd}]+"


def headword_senses(combined: DataFrame) -> DataFrame:
    """Every different explanation offered for a headword, numbered from 1 in priority order.

    Category and priority are those of the first entry that offers the explanation; ``entries`` and
    ``sources`` count all that do. Numbers come from one global order instead of a window per word,
    so a word with very many explanations is still spread over tasks.
    """
    per_source = combined.groupBy("word", "explanation", "source_rank").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("seq", "category")).alias("first")
    )
    senses = per_source.groupBy("word", "explanation").agg(
        F.min(F.struct("source_rank", "first.seq", "first.category")).alias("first"),
        F.sum("n").alias("entries"),
        F.count(F.lit(1)).alias("sources"),
    )
    placed = with_position(senses.select("word", "explanation", "first.*", "entries", "sources"), ["word", "source_rank", "seq"])
    starts = placed.groupBy("word").agg(F.min("pos").alias("start"))
    return placed.join(starts, "word").select(
        "word", (F.col("pos") - F.col("start") + 1).alias("sense_pos"), "explanation", "category", "source_rank", "seq", "entries", "sources"
    )


def compound_breakdown(lexicon: DataFrame) -> DataFrame:
    """Each token of every headword of two or more tokens, with the token's own lexicon entry if any."""
    parts = lexicon.where(token_count("word") >= 2).select(
        "word", "explanation", F.posexplode(F.regexp_extract_all("word", F.lit(TOKEN), 0)).alias("place", "part")
    )
    entries = lexicon.select(
        F.col("word").alias("part"), F.col("explanation").alias("part_explanation"), F.col("category").alias("part_category")
    )
    return parts.join(entries, "part", "left").select(
        "word", "explanation", (F.col("place") + 1).alias("part_pos"), "part", "part_explanation", "part_category"
    )


def reverse_lookup_index(lexicon: DataFrame) -> DataFrame:
    """How often each lower-cased term stands in the explanation of each headword."""
    plain = F.regexp_replace("explanation", MARKUP, " ")
    terms = lexicon.select(F.explode(F.regexp_extract_all(plain, F.lit(TERM), 0)).alias("term"), "word")
    return terms.groupBy(F.lower("term").alias("term"), "word").agg(F.count(F.lit(1)).alias("occurrences"))


# Reference SQL (DuckDB) of the different explanations of each headword.
HEADWORD_SENSES_SQL = """
SELECT word, row_number() OVER (PARTITION BY word ORDER BY f.source_rank, f.seq) AS sense_pos, explanation,
       f.category AS category, f.source_rank AS source_rank, f.seq AS seq, entries, sources
FROM (SELECT word, explanation, min(struct_pack(source_rank := source_rank, seq := seq, category := category)) AS f,
             count(*) AS entries, count(DISTINCT source_rank) AS sources
      FROM combined GROUP BY word, explanation)
"""

# Reference SQL (DuckDB) of the parts of compound headwords; the class is the whitespace set of TOKEN.
COMPOUND_BREAKDOWN_SQL = f"""
SELECT p.word, p.explanation, p.part_pos, p.part, l.explanation AS part_explanation, l.category AS part_category
FROM (SELECT word, explanation, unnest(parts) AS part, generate_subscripts(parts, 1)::INTEGER AS part_pos
      FROM (SELECT word, explanation, regexp_extract_all(word, '{TOKEN}') AS parts FROM lexicon) WHERE len(parts) >= 2) p
LEFT JOIN lexicon l ON l.word = p.part
"""

# Reference SQL (DuckDB) of the index from terms to headwords.
REVERSE_LOOKUP_SQL = f"""
SELECT lower(term) AS term, word, count(*) AS occurrences
FROM (SELECT word, unnest(regexp_extract_all(regexp_replace(explanation, '{MARKUP}', ' ', 'g'), '{TERM}')) AS term FROM lexicon)
GROUP BY ALL
"""
