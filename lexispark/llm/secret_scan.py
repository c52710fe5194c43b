"""Secret scans: credential-like strings, with a random forest that removes false positives.

Everything runs as Spark expressions and Spark's own forest: one pattern finds candidates, and the
forest judges each by its length, character transitions, dictionary coverage, the document's path and
the words around it.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexispark.llm.linking import with_document
from lexispark.operators.ordering import ensure_checkpoint_dir
from lexispark.sources.catalog import table_path

_NAME = r"(?i:password|passwd|pwd|secret|token|api[_-]?key|credential)s?[\"']?\s{0,4}(?:=>|[:=]{1,3})\s{0,4}[\"']?"
# What follows a credential's name: up to the closing quote, or else up to white space. The first
# condition only spares most places the search for a name.
_NAMED = (
    rf"(?<=[:=>]\s{{0,4}}[\"']?)(?<={_NAME})(?!(?<=[:=])[:=>])"
    r"(?:(?<=\")[^\"\n]++(?=\")|(?<=')[^'\n]++(?=')|[^\s\"']\S*+)"
)
# Such values, and runs of at least 16 key characters with a digit among them.
CANDIDATE = _NAMED + r"|(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+"
# Formats that only credentials of well-known services have.
KNOWN_FORMAT = r"^(AKIA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36}|xox[abps]-[0-9A-Za-z-]{10,}|sk_live_[0-9A-Za-z]{16,}|AIza[0-9A-Za-z_-]{35})$"
NAMED_VALUE = _NAME + "$"
TEST_PATH = r"(?i)(^|[/._-])(tests?|examples?|samples?|docs?|fixtures?|mocks?)([/._-]|$)"
# Words that ordinary names and placeholders are made of.
DICTIONARY = (
    "access", "account", "admin", "api", "auth", "change", "client", "code", "config", "content", "data", "date", "default",
    "demo", "dummy", "example", "fake", "file", "foo", "from", "home", "html", "http", "image", "index", "insert", "item", "key",
    "local", "mail", "name", "number", "page", "pass", "path", "placeholder", "replace", "sample", "secret", "server", "string",
    "table", "test", "the", "this", "time", "token", "type", "user", "value", "version", "word", "www", "your",
)
PLACEHOLDER = r"(?i)(example|placeholder|changeme|your|dummy|sample|fake|x{6,}|0{8,}|12345678)"
FEATURES = ("length", "transitions", "digits", "capitals", "variety", "dictionary", "test_path", "named", "assigned", "placeholder_near")
CONTEXT = 48
TRAINING_FINDINGS = 50_000
MARK = "[SECRET]"


def find_candidates(documents: DataFrame) -> DataFrame:
    """One row per candidate: ``doc_id``, ``version`` (a hash of the text), ``n`` from 0, ``start``, ``value`` and features."""
    text = F.col("text").cast("string")
    path = F.col("source").cast("string") if "source" in documents.columns else F.lit(None).cast("string")
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), path.alias("path"), text.alias("text")).where(F.col("text").rlike(CANDIDATE))
    rows = rows.select(
        "doc_id", "path", F.xxhash64("text").alias("version"), F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("values"),
        F.split("text", CANDIDATE, -1).alias("gaps"),
    )
    steps = F.zip_with("values", F.slice("gaps", 1, F.size("values")), lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))
    starts = F.aggregate(
        steps,
        F.struct(F.array().cast("array<bigint>").alias("at"), F.lit(0).cast("bigint").alias("end")),
        lambda done, x: F.struct(
            F.concat(done["at"], F.array(done["end"] + F.length(x["gap"]))).alias("at"),
            (done["end"] + F.length(x["gap"]) + F.length(x["value"])).alias("end"),
        ),
    )["at"]
    found = F.transform(
        "values",
        lambda value, i: F.struct(i.alias("n"), value.alias("value"), F.right(F.get("gaps", i), F.lit(CONTEXT)).alias("before"), F.left(F.get("gaps", i + 1), F.lit(CONTEXT)).alias("after")),
    )
    rows = rows.select("doc_id", "path", "version", F.explode(F.arrays_zip(found.alias("found"), starts.alias("start"))).alias("x"))
    rows = rows.select("doc_id", "path", "version", "x.found.*", "x.start")
    size = F.length("value")

    def share(pattern: str) -> Column:
        return F.regexp_count("value", F.lit(pattern)) / size

    covered = size - F.length(F.regexp_replace(F.lower("value"), "|".join(sorted(DICTIONARY, key=len, reverse=True)), ""))
    features = {
        "length": size,
        "transitions": share("(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])|(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])"),
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "variety": F.size(F.array_distinct(F.split("value", ""))) / size,
        "dictionary": covered / size,
        "test_path": F.coalesce(F.col("path").rlike(TEST_PATH), F.lit(False)).cast("int"),
        "named": F.col("before").rlike(NAMED_VALUE).cast("int"),
        "assigned": F.col("before").rlike("[:=]\\s*[\"']?$").cast("int"),
        "placeholder_near": F.concat_ws(" ", "before", "value", "after").rlike(PLACEHOLDER).cast("int"),
    }
    return rows.select("doc_id", "version", "n", "start", "value", "before", "after", *[x.cast("double").alias(k) for k, x in features.items()])


def label_by_evidence(candidates: DataFrame) -> DataFrame:
    """``label`` 1 for known formats and values with a digit under a credential's name, 0 for unnamed numbers and placeholders, else null.

    Only a value that looks like a placeholder itself is one. Words around it are left to the forest,
    as are values under a credential's name that are only digits, or have none and can be ordinary prose.
    """
    certain = F.col("value").rlike(KNOWN_FORMAT) | (F.col("named") == 1) & F.col("value").rlike("[0-9]") & F.col("value").rlike("[^0-9]")
    harmless = (F.col("named") == 0) & F.col("value").rlike("^[0-9-]+$") | F.col("value").rlike(PLACEHOLDER)
    return candidates.withColumn("label", F.when(harmless, 0.0).when(certain, 1.0))


def train_forest(findings: DataFrame, most: int = TRAINING_FINDINGS) -> RandomForestClassificationModel | None:
    """A forest fitted on labelled findings, or none if they don't have both labels.

    ``findings`` has the candidates' features and ``label`` (0, 1 or null). About ``most`` of the
    labelled ones, chosen by a hash of their value, are used.
    """
    labelled = findings.where("label is not null")
    count, low, high = labelled.agg(F.count("*"), F.min("label"), F.max("label")).first()
    if not count or low == high:
        return None
    chosen = labelled.where(F.pmod(F.xxhash64("value", "doc_id", "n"), F.lit(1_000_000)) < 1_000_000 * most / count)
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(chosen).select("features", "label")
    return RandomForestClassifier(numTrees=20, maxDepth=6, seed=1).fit(vectors)


def scan_secrets(documents: DataFrame, findings: DataFrame | None = None) -> DataFrame:
    """Every candidate of ``documents`` with its ``score`` (0 to 1) and whether it ``is_secret``.

    ``findings`` are labelled candidates to learn from; without them the documents' own, labelled by
    evidence, serve. If those lack either label, the evidence alone decides. Null and empty texts
    have no candidates. Rows with a null ``doc_id`` are scanned like any other.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    candidates = find_candidates(documents).checkpoint()
    forest = train_forest(label_by_evidence(candidates) if findings is None else findings)
    if forest is None:
        scored = label_by_evidence(candidates).withColumn("score", F.coalesce("label", F.lit(0.5)))
    else:
        scored = forest.transform(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(candidates))
        scored = scored.withColumn("score", vector_to_array("probability")[1])
    return scored.select("doc_id", "version", "n", "start", "value", "before", "score", (F.col("score") >= 0.5).alias("is_secret"))


def mask_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with every secret in their texts replaced by ``MARK``; rows and columns unchanged."""
    secrets = scan_secrets(documents).where("is_secret").groupBy(F.col("doc_id").alias("id"), F.col("version").alias("scanned")).agg(F.collect_set("n").alias("hits"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("scanned"))
    values = F.regexp_extract_all("document.text", F.lit(CANDIDATE), F.lit(0))
    shown = F.transform(values, lambda value, i: F.when(F.array_contains("hits", i), MARK).otherwise(value))
    parts = F.zip_with(F.split("document.text", CANDIDATE, -1), shown, lambda gap, value: F.concat(gap, F.coalesce(value, F.lit(""))))
    text = F.when(F.col("hits").isNull(), F.col("document.text")).otherwise(F.array_join(parts, "")).alias("text")
    return with_document(documents).join(secrets, same, "left").select([text if c == "text" else F.col("document")[c].alias(c) for c in documents.columns])


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every credential-like string of a corpus with the forest's verdict."""
    return scan_secrets(spark.read.parquet(table_path(folder, "documents"))).drop("before")
