"""Quality rules: length and repetition of each text, and lines that recur across a host's documents.

Navigation, notices and other boilerplate show up as lines that many documents of one host share.
Normalised lines are hashed and counted per host; lines above the limits are removed, and documents
with too little left are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexispark.llm.linking import with_document
from lexispark.llm.text_arrays import LOWER, SEPARATOR, chunks, mix, windows
from lexispark.operators.ordering import ensure_checkpoint_dir
from lexispark.sources.catalog import table_path

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
# A line is boilerplate in more than this many documents of a host, and more than this share of them.
MIN_DOCUMENTS = 10
MIN_SHARE = 0.01
# A document is depleted when less than this share of its words is left.
LEAST_LEFT = 0.3

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_WORD_CHAR = ~SEPARATOR & ((np.arange(256) & 0xC0) != 0x80)
_FIELDS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _count_distinct(text: np.ndarray, values: np.ndarray, texts: int) -> np.ndarray:
    """How many different values each text has."""
    own = mix(values + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first = np.unique(own, return_index=True)
    return np.bincount(text[first], minlength=texts)


def _repeated_words(runs: np.ndarray, run_bounds: np.ndarray, word_bounds: np.ndarray) -> np.ndarray:
    """Per text, the words inside runs that the text has at least twice."""
    text = np.repeat(np.arange(len(run_bounds) - 1), np.diff(run_bounds))
    _, which, count = np.unique(mix(runs + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_inverse=True, return_counts=True)
    again = np.flatnonzero(count[which] > 1)
    begin = word_bounds[text[again]] + again - run_bounds[text[again]]
    steps = np.bincount(begin, minlength=word_bounds[-1] + WINDOW + 1).astype(np.int64)
    steps -= np.bincount(begin + WINDOW, minlength=len(steps))[:len(steps)]
    inside = np.concatenate([[0], np.cumsum(np.cumsum(steps) > 0)])
    return inside[word_bounds[1:]] - inside[word_bounds[:-1]]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch["text"]):
            n = len(chunk)
            text, number, starts, counts = chunk.lines()
            runs, run_bounds = windows(chunk.word_hashes(), chunk.bounds, WINDOW, short=True)
            per_text = np.bincount(text, minlength=n)
            measured = [
                np.diff(chunk.bounds),
                chunk.sums(_WORD_CHAR[chunk.data]),
                chunk.sums(_SYMBOL[chunk.data]),
                per_text - _count_distinct(text, chunk.raw_line_hashes(starts), n),
                _repeated_words(runs, run_bounds, chunk.bounds),
            ]
            lines = pa.StructArray.from_arrays(
                [pa.array(number, pa.int32()), pa.array(chunk.line_hashes(counts, chunk.word_hashes(LOWER)).view(np.int64)), pa.array(counts, pa.int32())],
                ["line", "hash", "words"],
            )
            bounds = np.concatenate([[0], np.cumsum(per_text)]).astype(np.int32)
            own = batch.slice(chunk.first, n)
            yield pa.RecordBatch.from_arrays(
                [own["id"], own["host"], own["version"], *[pa.array(x, pa.int64()) for x in measured], pa.ListArray.from_arrays(bounds, lines)],
                ["id", "host", "version", *_FIELDS, "lines"],
            )


def judge_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source") -> DataFrame:
    """One row per row of ``documents``: its measures, its boilerplate lines and the verdict.

    ``base_failed``: fewer than ``MIN_WORDS`` words, or over ``MAX_REPEATED_PERCENT`` % of the words in
    8-word runs that recur in the text. ``boilerplate``: numbers, from 0, of lines that recur across
    the host. ``kept``: neither ``base_failed`` nor depleted by removing those lines. ``version``, a
    hash of the text, and ``host`` tell apart rows that repeat an id.

    A line counts once for all exact copies of a document, so copies alone don't make boilerplate;
    documents that differ anywhere count each, however much they share. Line frequencies are
    pre-aggregated, so neither a large host nor a frequent line gathers in one task. A null text has
    no words and fails; rows with a null host form one host; a null id changes nothing.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    text = F.col(text_column).cast("string")
    rows = documents.select(
        F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(host_column).cast("string"), F.lit("")).alias("host"), F.xxhash64(text).alias("version"), text.alias("text")
    )
    schema = "id long, host string, version long, " + ", ".join(f"{x} long" for x in _FIELDS) + ", lines array<struct<line:int,hash:long,words:int>>"
    measured = rows.mapInArrow(_measure, schema).checkpoint().withColumn("row", F.monotonically_increasing_id())

    lines = measured.select("row", "host", "version", F.inline("lines"))
    hosts = measured.groupBy("host").agg(F.count("*").alias("documents"))
    common = lines.groupBy("host", "hash").agg(F.count("*").alias("n")).where(F.col("n") > MIN_DOCUMENTS).drop("n")
    recurring = lines.join(common, ["host", "hash"]).checkpoint()
    spread = recurring.select("host", "hash", "version").distinct().groupBy("host", "hash").agg(F.count("*").alias("n"))
    above = spread.join(hosts, "host").where((F.col("n") > MIN_DOCUMENTS) & (F.col("n") > MIN_SHARE * F.col("documents"))).select("host", "hash")
    removed = recurring.join(above, ["host", "hash"]).groupBy("row").agg(F.sum("words").alias("gone"), F.sort_array(F.collect_set("line")).alias("boilerplate"))

    left = F.col("n_words") - F.coalesce("gone", F.lit(0))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    depleted = (left < MIN_WORDS) | (left < LEAST_LEFT * F.col("n_words"))
    return measured.join(removed, "row", "left").select(
        F.col("id").alias(id_column), "version", *_FIELDS, failed.alias("base_failed"), (~failed & ~depleted).alias("kept"),
        F.coalesce("boilerplate", F.array().cast("array<int>")).alias("boilerplate"), "host",
    )


def apply_rules(documents: DataFrame) -> DataFrame:
    """``documents`` without rejected ones, and without boilerplate lines; columns unchanged.

    Rows that repeat an id are judged by their own text and host, and rows that repeat all three all stay.
    """
    verdicts = judge_documents(documents).where("kept").select(F.col("doc_id").alias("id"), F.col("version").alias("judged"), "host", "boilerplate").distinct()
    host = F.coalesce(F.col("document.source").cast("string"), F.lit(""))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("judged")) & (host == F.col("host"))
    rest = F.array_join(F.filter(F.split("document.text", "\n"), lambda _, i: ~F.array_contains("boilerplate", i)), "\n")
    text = F.when(F.size("boilerplate") == 0, F.col("document.text")).otherwise(rest).alias("text")
    return with_document(documents).join(verdicts, same).select([text if c == "text" else F.col("document")[c].alias(c) for c in documents.columns])


def document_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document of a corpus."""
    return judge_documents(spark.read.parquet(table_path(folder, "documents")))
