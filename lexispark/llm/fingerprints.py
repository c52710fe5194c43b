"""SimHash fingerprints of documents, and a search for all fingerprints within a Hamming radius.

Every word votes on the 64 bits of its hash, with a weight that grows with its length, since short
words are mostly frequent ones. Everything is built from Spark expressions.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
HEAVIEST = 8
_LANES = 0x0000000100000001


def fingerprints(texts: DataFrame, keys: list[str], text_column: str = "text") -> DataFrame:
    """``keys`` and ``fingerprint``, 16 hex digits, for each different value of ``keys``.

    Bit i is set if the words that have it set in their hash outweigh the others. The votes for bits i
    and i + 32 are summed in the two halves of one long, which holds for some 60 million words a text.
    Equal texts have equal fingerprints. A text without words, or null, has all bits zero. Rows that
    repeat the keys count as one text.
    """
    words = F.filter(F.split(F.coalesce(F.col(text_column).cast("string"), F.lit("")), "[ \\x09-\\x0D]+"), lambda x: x != "")
    each = texts.select(*keys, F.explode_outer(words).alias("_word"))
    size = F.least(F.length("_word"), F.lit(HEAVIEST)).cast("long")
    each = each.select(*keys, F.xxhash64("_word").alias("_hash"), F.when(F.col("_word").isNull(), 0).otherwise(size * size).alias("_weight"))
    votes = [F.sum(F.shiftrightunsigned("_hash", i).bitwiseAND(F.lit(_LANES)) * F.col("_weight")).alias(f"_{i}") for i in range(BITS // 2)]
    summed = each.groupBy(*keys).agg(F.sum("_weight").alias("_all"), *votes)

    def bit(i: int) -> Column:
        votes_for = F.col(f"_{i}").bitwiseAND(F.lit(0xFFFFFFFF)) if i < 32 else F.shiftrightunsigned(f"_{i - 32}", 32)
        return F.when(2 * votes_for > F.col("_all"), F.lit("1")).otherwise(F.lit("0"))

    digits = F.concat(*[bit(i) for i in reversed(range(BITS))])
    halves = [F.lpad(F.lower(F.conv(F.substring(digits, at, 32), 2, 16)), 8, "0") for at in (1, 33)]
    return summed.select(*keys, F.concat(*halves).alias("fingerprint"))


def as_long(fingerprint: Column | str) -> Column:
    """The fingerprint's 64 bits as a signed long."""
    high, low = (F.conv(F.substring(fingerprint, at, 8), 16, 10).cast("long") for at in (1, 9))
    return F.shiftleft(high, 32).bitwiseOR(low)


def distance(a: Column | str, b: Column | str) -> Column:
    """How many bits differ."""
    return F.bit_count(as_long(a).bitwiseXOR(as_long(b)))


def likeness(a: Column | str, b: Column | str) -> Column:
    """Share of equal bits, from 0 to 1; about 0.5 for unrelated texts."""
    return 1 - distance(a, b) / BITS


def within_radius(queries: DataFrame, table: DataFrame, radius: int = 3) -> DataFrame:
    """``(fingerprint, match, documents)``: all fingerprints of ``table`` within ``radius`` bits of a query's.

    Both have ``fingerprint``. Its bits are cut into ``2 * radius`` blocks. Two fingerprints within the
    radius agree in at least ``radius`` of them, so one table for each choice of that many blocks,
    keyed by them, finds every match: 20 tables for 3 bits, 70 for 4, and soon too many beyond. Equal fingerprints are merged first; ``documents`` counts them.
    """
    blocks = max(2 * radius, 1)
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    block_bits = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(block_bits, max(blocks - radius, 1))]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]

    def keyed(rows: DataFrame) -> DataFrame:
        tables = F.array(*[F.struct(F.lit(i).alias("table"), F.col("bits").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(signed)])
        return rows.withColumn("bits", as_long("fingerprint")).withColumn("x", F.explode(tables)).select("*", "x.*").drop("x")

    asked = keyed(queries.select("fingerprint").distinct())
    there = keyed(table.groupBy("fingerprint").agg(F.count("*").alias("documents"))).select(F.col("fingerprint").alias("match"), "documents", F.col("bits").alias("_bits"), "table", "key")
    near = asked.join(there, ["table", "key"]).where(F.bit_count(F.col("bits").bitwiseXOR(F.col("_bits"))) <= radius)
    return near.select("fingerprint", "match", "documents").distinct()
