"""URL filters: curated host and path rules, extended by association rules mined from what they label.

Frequent-pattern mining finds combinations of URL tokens that labelled URLs to block share. Rules of
enough support and confidence then judge every other URL; an inverted index on each rule's rarest
token finds the rules to try.
"""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexispark.sources.catalog import table_path

MIN_SUPPORT = 0.002
MIN_CONFIDENCE = 0.8
BLOCKED = "label:block"
# Host, path and verdict of the curated rules: most web pages in known sections.
CURATED = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def host_of(url: Column | str) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column | str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def match_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """``(host, path, rule, verdict)`` of the places that a rule fits; the longest rule wins.

    ``places`` has distinct ``host`` and ``path``. A rule fits its host and all subdomains if the path
    starts with its own. The join is on the host's domains, so large rule lists are fine.
    """
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    tried = places.select("host", "path", F.explode(domains).alias("_domain")).join(
        rules.select(F.col("host").alias("_domain"), F.col("path").alias("_path"), F.col("verdict").alias("_verdict")), "_domain"
    )
    fits = tried.where(F.startswith("path", "_path")).withColumn("_rule", F.concat("_domain", "_path"))
    best = F.max(F.struct(F.length("_rule").alias("size"), F.col("_rule").alias("rule"), F.col("_verdict").alias("verdict"))).alias("best")
    return fits.groupBy("host", "path").agg(best).select("host", "path", "best.rule", "best.verdict")


def url_tokens(host: str = "host", path: str = "path") -> Column:
    """The host's labels with their place from the right, and the path's parts; numbers count as one token."""
    labels = F.reverse(F.split(host, r"\."))
    hosts = F.transform(labels, lambda x, i: F.concat(F.lit("host"), i.cast("string"), F.lit(":"), x))
    parts = F.filter(F.split(F.regexp_replace(path, "[0-9]+", "#"), "[/._-]"), lambda x: x != "")
    return F.array_distinct(F.concat(hosts, F.transform(parts, lambda x: F.concat(F.lit("path:"), x))))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``(rule_id, tokens, index_token)`` of token combinations that mean ``block``.

    ``labelled`` has ``tokens`` and ``verdict``. A rule is left out if fewer tokens of it already
    reach the confidence. Without any row to block there are no rules.
    """
    items = labelled.select(F.when(F.col("verdict") == "block", F.concat("tokens", F.array(F.lit(BLOCKED)))).otherwise(F.col("tokens")).alias("items"))
    model = FPGrowth(minSupport=min_support, minConfidence=min_confidence).fit(items)
    rules = model.associationRules.where(F.element_at("consequent", 1) == BLOCKED).select(F.sort_array("antecedent").alias("tokens"))
    rules = rules.withColumn("rule_id", F.xxhash64("tokens"))
    smaller = rules.select(F.col("tokens").alias("_few"), F.element_at("tokens", 1).alias("_first"))
    covered = rules.select("rule_id", "tokens", F.explode("tokens").alias("_first")).join(smaller, "_first")
    covered = covered.where((F.size("_few") < F.size("tokens")) & (F.size(F.array_except("_few", "tokens")) == 0)).select("rule_id").distinct()
    kept = rules.join(covered, "rule_id", "left_anti")
    counts = model.freqItemsets.where(F.size("items") == 1).select(F.element_at("items", 1).alias("token"), "freq")
    rarest = kept.select("rule_id", F.explode("tokens").alias("token")).join(counts, "token").groupBy("rule_id").agg(F.min(F.struct("freq", "token")).alias("x"))
    return kept.join(rarest, "rule_id").select("rule_id", "tokens", F.col("x.token").alias("index_token"))


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``mined_rule`` in place of ``url``.

    Curated ``rules`` come first, and what they block are the labels for mining. All other urls count
    against a mined rule, covered or not, so one only arises where nearly everything alike is blocked.
    Mined rules block among the rest, and what neither covers is allowed. Each distinct host and path is judged once,
    however many pages share it. A null url, or one without ``://``, has an empty host and path and is allowed.
    """
    columns = [c for c in pages.columns if c not in ("url", "host", "path", "rule", "verdict", "mined_rule")]
    placed = pages.select(*columns, host_of("url").alias("host"), path_of("url").alias("path"))
    places = placed.select("host", "path").distinct()
    curated = match_rules(places, rules)
    tokens = places.withColumn("tokens", url_tokens())
    labelled = tokens.join(curated, ["host", "path"], "left")
    mined = mine_rules(labelled)
    rest = labelled.where("verdict is null").drop("rule", "verdict")
    found = rest.select("host", "path", F.col("tokens").alias("_own"), F.explode("tokens").alias("index_token")).join(mined, "index_token")
    found = found.where(F.size(F.array_except("tokens", "_own")) == 0).groupBy("host", "path").agg(F.min(F.array_join("tokens", " ")).alias("mined_rule"))
    verdict = F.coalesce("verdict", F.when(F.col("mined_rule").isNotNull(), "block"), F.lit("allow"))
    return placed.join(curated, ["host", "path"], "left").join(found, ["host", "path"], "left").select(*columns, "host", "path", "rule", verdict.alias("verdict"), "mined_rule")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page of a crawl by the curated rules and what can be learned from them."""
    rules = spark.createDataFrame(CURATED, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(table_path(folder, "pages")).select("page_id", "url"), rules)
