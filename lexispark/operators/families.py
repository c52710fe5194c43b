"""Word families: for each headword, the longer headwords that are built on it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexispark.functions.text import TOKEN
from lexispark.operators.ordering import ensure_checkpoint_dir


def word_families(lexicon: DataFrame) -> DataFrame:
    """Every headword with each ``member`` that has all its tokens side by side and more, and in how many ``steps``.

    ``steps`` is the longest chain of headwords from one to the other. Parts of each headword are looked up
    among the headwords, so nothing is compared with all others. Chains grow by one headword a round, and
    there are fewer rounds than tokens in the longest headword. Headwords that differ in white space only
    are the same step, and each has rows of its own.
    """
    ensure_checkpoint_dir(lexicon.sparkSession)
    entries = lexicon.select("word", "explanation", F.regexp_extract_all("word", F.lit(TOKEN), 0).alias("tokens")).where("size(tokens) > 0")
    entries = entries.withColumn("key", F.array_join("tokens", " ")).checkpoint()
    keys = entries.select("key", "tokens").distinct()
    begun = keys.select("key", "tokens", F.explode(F.sequence(F.lit(1), F.size("tokens"))).alias("start"))
    parts = begun.select(F.col("key").alias("longer"), "tokens", "start", F.explode(F.sequence(F.lit(1), F.size("tokens") - F.col("start") + 1)).alias("size"))
    parts = parts.select(F.array_join(F.slice("tokens", F.col("start"), F.col("size")), " ").alias("key"), "longer").where("key != longer")
    built = parts.distinct().join(keys.select("key"), "key").checkpoint()
    rounds, chains = [built.withColumn("steps", F.lit(1))], built
    while not chains.isEmpty():
        onward = built.select(F.col("key").alias("longer"), F.col("longer").alias("longest"))
        chains = chains.join(onward, "longer").select("key", F.col("longest").alias("longer")).distinct().checkpoint()
        rounds.append(chains.withColumn("steps", F.lit(len(rounds) + 1)))
    steps = reduce(DataFrame.unionByName, rounds).groupBy("key", "longer").agg(F.max("steps").alias("steps"))
    members = entries.select(F.col("key").alias("longer"), F.col("word").alias("member"), "explanation")
    return steps.join(entries.select("key", "word"), "key").join(members, "longer").select("word", "member", "steps", "explanation")


# Reference SQL (DuckDB) of word families, by searching every headword in every other one.
WORD_FAMILIES_SQL = f"""
SELECT * FROM (
WITH RECURSIVE keyed AS (SELECT word, explanation, array_to_string(regexp_extract_all(word, '{TOKEN}'), ' ') AS key FROM lexicon),
keys AS (SELECT DISTINCT key FROM keyed WHERE key <> ''),
built AS (SELECT a.key, b.key AS longer FROM keys a JOIN keys b ON a.key <> b.key AND contains(' ' || b.key || ' ', ' ' || a.key || ' ')),
chain AS (SELECT key, longer, 1 AS steps FROM built
          UNION SELECT c.key, b.longer, c.steps + 1 FROM chain c JOIN built b ON b.key = c.longer)
SELECT a.word, b.word AS member, s.steps, b.explanation
FROM (SELECT key, longer, max(steps) AS steps FROM chain GROUP BY ALL) s JOIN keyed a ON a.key = s.key JOIN keyed b ON b.key = s.longer)
"""
