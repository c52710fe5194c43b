"""Language identification as a mixture: which languages a text holds, and in what proportions.

Character trigrams are counted per language over labelled documents. In a text, every word has a
likelihood under each language, and expectation-maximisation estimates the proportions that explain
all words best. The set of languages is the one with the best likelihood after a penalty for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexispark.llm.text_arrays import LOWER, TextChunk, chunks
from lexispark.sources.catalog import table_path

BUCKETS = 1 << 16
ROUNDS = 6
UNDETERMINED = "und"

# Letters stay, as do all bytes of other scripts; everything else ends a word alike.
_LETTER = LOWER.copy()
_LETTER[[i for i in range(128) if not chr(i).isalpha()]] = 0x20


def _trigrams(chunk: TextChunk) -> np.ndarray:
    """A bucket for each byte with its neighbours on either side."""
    data = np.full(len(chunk.data) + 2, 0x20, np.uint32)
    data[1:-1] = _LETTER[chunk.data]
    codes = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761)
    return codes >> np.uint32(16)


@dataclass
class LanguageModel:
    """Log-likelihood of each trigram bucket (rows) under each language (columns)."""

    languages: list[str]
    scores: np.ndarray


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows with a null in either are left out.

    Each task sums its own counts, so the driver gets ``BUCKETS`` numbers for each language, whatever
    the size of the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names, which = np.unique(np.array(batch["lang"].to_pylist(), object), return_inverse=True)
            for chunk in chunks(batch["text"]):
                codes = _trigrams(chunk)
                language = which[chunk.first:chunk.first + len(chunk)]
                edges = np.concatenate([[0], np.flatnonzero(np.diff(language)) + 1, [len(chunk)]])
                for a, b in zip(edges, edges[1:]):
                    total = totals.setdefault(names[language[a]], np.zeros(BUCKETS, np.int64))
                    total += np.bincount(codes[chunk.offsets[a]:chunk.offsets[b]], minlength=BUCKETS)
        for name, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(total[used])], ["lang", "bucket", "n"])

    usable = labelled.select("text", F.col("lang").cast("string").alias("lang")).where("text is not null and lang is not null")
    counts = usable.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.full((BUCKETS, len(languages)), 0.5)
    table[counts["bucket"], np.searchsorted(languages, counts["lang"])] += counts["n"]
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def _proportions(likely: np.ndarray, bounds: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions per text after some rounds of expectation-maximisation, and their log-likelihood."""
    counts = np.diff(bounds)
    text = np.repeat(np.arange(len(counts)), counts)
    for _ in range(ROUNDS):
        shares = likely * start[text]
        shares /= shares.sum(axis=1, keepdims=True)
        start = np.add.reduceat(shares, bounds[:-1], axis=0) / counts[:, None]
    return start, np.add.reduceat(np.log((likely * start[text]).sum(axis=1)), bounds[:-1])


def mixtures(chunk: TextChunk, model: LanguageModel) -> np.ndarray:
    """Language proportions of each text; all zero for a text without words."""
    result = np.zeros((len(chunk), len(model.languages)))
    filled = np.flatnonzero(np.diff(chunk.bounds) > 0)
    if not len(filled) or not model.languages:
        return result
    codes = _trigrams(chunk)
    sums = np.add.reduceat(model.scores[codes], chunk.starts, axis=0)
    likely = np.exp(np.maximum(sums - sums.max(axis=1, keepdims=True), -30)).astype(np.float64)
    bounds = np.append(chunk.bounds[filled], chunk.bounds[-1])
    even = np.full((len(filled), len(model.languages)), 1 / len(model.languages))
    full, _ = _proportions(likely, bounds, even)
    rank = np.argsort(np.argsort(-full, axis=1), axis=1)
    best = np.full(len(filled), -np.inf)
    for size in range(1, len(model.languages) + 1):
        allowed = np.where(rank < size, np.maximum(full, 1e-6), 0)
        shares, fit = _proportions(likely, bounds, allowed / allowed.sum(axis=1, keepdims=True))
        fit -= size * np.log(np.diff(bounds) + 1)
        better = fit > best
        best[better] = fit[better]
        result[filled[better]] = np.where(rank < size, shares, 0)[better]
    return result


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``languages`` (name and share, largest first) of every row.

    ``lang_pred`` is the language with the largest share, and ``score`` that share. A text that is
    null or has no letter is ``und`` with score 0, as is every text if nothing was learned.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"]):
                own = batch.slice(chunk.first, len(chunk))
                shares = mixtures(chunk, model) * np.array(own["has_letter"].to_pylist(), bool)[:, None]
                named = [sorted(((n, float(x)) for n, x in zip(model.languages, row) if x > 0), key=lambda y: (-y[1], y[0])) for row in shares]
                yield pa.RecordBatch.from_arrays(
                    [own["doc_id"], pa.array([x[0][0] if x else UNDETERMINED for x in named]), pa.array([min(x[0][1], 1.0) if x else 0.0 for x in named]),
                     pa.array([[{"lang": n, "share": s} for n, s in x] for x in named], pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())])))],
                    ["doc_id", "lang_pred", "score", "languages"],
                )

    text = F.col("text").cast("string")
    rows = documents.select(F.col("doc_id").cast("long"), text.alias("text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    return rows.mapInArrow(predict, "doc_id long, lang_pred string, score double, languages array<struct<lang:string,share:double>>")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of every document, learned from three quarters of the labelled ones.

    The others are ``held_out``: those whose id, as text, has a CRC-32 that leaves 2 when divided by 4.
    """
    documents = spark.read.parquet(table_path(folder, "documents"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = learn_languages(documents.where(~held_out & F.col("doc_id").isNotNull()).select("text", "lang"))
    return identify(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")
