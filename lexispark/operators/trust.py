"""How far to trust each source's categories, estimated together with the likeliest category of each word."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexispark.operators.ordering import ensure_checkpoint_dir

TOLERANCE = 1e-9


def source_claims(combined: DataFrame) -> DataFrame:
    """Per word of two or more sources its ``claims``: each source's rank and first category, by rank.

    Sources are as few as the catalog has, so a word's claims are few, however often it was delivered.
    """
    first = combined.groupBy("word", "source_rank").agg(F.min(F.struct("seq", "category"))["category"].alias("category"))
    claims = F.sort_array(F.collect_list(F.struct("source_rank", "category"))).alias("claims")
    return first.groupBy("word").agg(claims).where(F.size("claims") > 1)


def _support(reliability: list[float], some: Column, everyone: Column) -> Column:
    """Share of ``some`` places in ``reliability``, counted from 1, in that of ``everyone``."""
    known = F.lit(reliability)

    def total(places: Column) -> Column:
        return F.aggregate(places, F.lit(0.0), lambda x, place: x + F.element_at(known, place))

    return total(some) / total(everyone)


def trusted_sources(claims: DataFrame, ranks: DataFrame, tolerance: float = TOLERANCE) -> tuple[DataFrame, dict[int, float]]:
    """``(source_rank, words, reliability)`` per source of the catalog, and the reliabilities by rank.

    A category's weight for a word is the reliability of the sources claiming it, over that of all with a
    claim; a source's reliability is the mean weight of its claims. Both are renewed from all ones until
    no reliability changes by more than ``tolerance``. Only who agrees with whom matters, so words with
    the same pattern of agreement are counted once before the first round. A source without words that
    others claim too has no reliability.
    """
    ensure_checkpoint_dir(claims.sparkSession)
    sources = sorted(r[0] for r in ranks.select("source_rank").distinct().collect())
    place = F.array_position(F.lit(sources), F.col("claim.source_rank")).cast("int")
    agree = F.filter("claims", lambda c: c["category"] == F.col("claim.category"))
    places = [F.transform(some, lambda c: F.array_position(F.lit(sources), c["source_rank"]).cast("int")) for some in (agree, F.col("claims"))]
    each = claims.select("claims", F.explode("claims").alias("claim")).select(place.alias("place"), places[0].alias("agree"), places[1].alias("everyone"))
    patterns = each.groupBy("place", "agree", "everyone").agg(F.count("*").alias("n")).checkpoint()
    found, words, change = [1.0] * len(sources), [0] * len(sources), 1.0
    while change > tolerance:
        weight = _support(found, F.col("agree"), F.col("everyone"))
        rows = patterns.groupBy("place").agg(F.sum("n").alias("words"), (F.sum(weight * F.col("n")) / F.sum("n")).alias("reliability")).collect()
        change = max([abs(r["reliability"] - found[r["place"] - 1]) for r in rows], default=0.0)
        for r in rows:
            found[r["place"] - 1], words[r["place"] - 1] = r["reliability"], r["words"]
    known = [(r, n, x if n else None) for r, n, x in zip(sources, words, found)]
    return claims.sparkSession.createDataFrame(known, "source_rank int, words long, reliability double"), dict(zip(sources, found))


def likeliest_categories(claims: DataFrame, reliability: dict[int, float]) -> DataFrame:
    """``(word, category, weight)``: each word's category of the greatest weight, of equals the first source's."""
    sources = sorted(reliability)

    def places(some: Column) -> Column:
        return F.transform(some, lambda c: F.array_position(F.lit(sources), c["source_rank"]).cast("int"))

    each = claims.select("word", F.posexplode("claims").alias("place", "claim"), "claims")
    weight = _support([reliability[r] for r in sources], places(F.filter("claims", lambda c: c["category"] == F.col("claim.category"))), places(F.col("claims")))
    best = F.max(F.struct(weight.alias("weight"), (-F.col("place")).alias("place"), F.col("claim.category").alias("category"))).alias("best")
    return each.groupBy("word").agg(best).select("word", "best.category", "best.weight")
