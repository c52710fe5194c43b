"""Near-duplicate documents by MinHash with tensored banding.

A document is the set of its distinct word shingles. Usual banding computes hashes for every table
key. Here two small collections of sketches are computed, and each table key combines one sketch of
either collection, so m * m tables cost only 2 * m sketches. Documents sharing a key are compared on
their full sets, so no link rests on an estimate.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexispark.llm.linking import broadcast_if_small, groups_of, link_similar, overlaps, with_document
from lexispark.llm.text_arrays import LOWER, chunks, mix, multipliers, windows
from lexispark.operators.ordering import ensure_checkpoint_dir
from lexispark.sources.catalog import table_path

HASHES_PER_SKETCH = 3
RECALL = 0.995


def sketches_needed(similarity: float, hashes: int = HASHES_PER_SKETCH, recall: float = RECALL) -> int:
    """Sketches per collection so that a pair of exactly this similarity shares a key with `recall`."""
    one_side = 1 - math.sqrt(recall)
    chance = similarity**hashes
    return 1 if chance >= 1 else max(1, math.ceil(math.log(one_side) / math.log(1 - chance)))


def table_keys(flat: np.ndarray, starts: np.ndarray, sketches: int, hashes: int = HASHES_PER_SKETCH) -> np.ndarray:
    """One row of sketches * sketches keys for each non-empty set of 64-bit shingles."""
    odd = multipliers(2 * sketches * hashes + 2, seed=11)
    halves = np.zeros((2 * sketches, len(starts)), np.uint64)
    for i in range(2 * sketches):
        for j in range(hashes):
            halves[i] = mix(halves[i] * odd[-1] + np.minimum.reduceat(flat * odd[i * hashes + j], starts))
    left, right = halves[:sketches, None], halves[None, sketches:]
    tables = np.arange(sketches * sketches, dtype=np.uint64).reshape(sketches, sketches, 1)
    return mix(left * odd[-1] + right * odd[-2] + tables).reshape(sketches * sketches, -1).T


def _sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    for chunk in chunks(texts):
        runs, bounds = windows(chunk.word_hashes(LOWER), chunk.bounds, width, short=True)
        for i in range(len(chunk)):
            yield np.unique(runs[bounds[i]:bounds[i + 1]])


def similar_sets(texts: pa.Array, width: int, percent: int) -> np.ndarray:
    """For each text the first one that its shingle set is linked with, through others if need be."""
    sets = list(_sets(texts, width))
    sizes = np.array([len(x) for x in sets])
    common = overlaps(sets)
    union = sizes[:, None] + sizes[None, :] - common
    return groups_of((100 * common >= percent * union) & (common > 0))


def near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """``(id, n_shingles, component_id, version, kept)`` of every row of ``documents``.

    Words are lower-cased in A-Z. Two documents are linked if their shingle sets overlap by at least
    ``percent`` of their union. ``component_id`` is the smallest id reachable over links, and that
    document is kept. A document with fewer than ``width`` words has its whole sequence as its one
    shingle. A null text, or one without words, has no shingles and no links, and is kept. Rows
    with a null id have a null ``component_id`` and are kept. Rows that repeat an id are each placed by
    their own text, which ``version``, a hash of it, tells apart. Equal sets are merged before any comparison, so copies cost one row per task.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    sketches = sketches_needed(percent / 100)
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    rows = rows.withColumn("version", F.xxhash64("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                sets = list(_sets(part["text"], width))
                sizes = np.array([len(x) for x in sets])
                filled = sizes > 0
                keys = np.zeros((0, sketches * sketches), np.uint64)
                if filled.any():
                    starts = np.concatenate([[0], np.cumsum(sizes[filled])[:-1]])
                    keys = table_keys(np.concatenate(sets), starts, sketches)
                lists = pa.ListArray.from_arrays(
                    np.concatenate([[0], np.cumsum(filled * sketches * sketches)]).astype(np.int32), keys.reshape(-1).view(np.int64)
                )
                digests = [int.from_bytes(hashlib.blake2b(x.tobytes(), digest_size=8).digest(), "little", signed=True) if len(x) else None for x in sets]
                yield pa.RecordBatch.from_arrays(
                    [part["id"], part["version"], pa.array(sizes, pa.int64()), pa.array(digests, pa.int64()), lists], ["id", "version", "n_shingles", "same", "keys"]
                )

    described = rows.mapInArrow(describe, "id long, version long, n_shingles long, same long, keys array<long>").checkpoint()
    usable = described.where("id is not null and same is not null")
    first_of = usable.groupBy("same").agg(F.min(F.struct("id", "version")).alias("first"))
    keyed = usable.groupBy("same").agg(F.first("keys").alias("keys"), (F.first("n_shingles") * 8).alias("size")).withColumnRenamed("same", "id")

    def with_text(placed: DataFrame) -> DataFrame:
        at = placed.join(first_of.withColumnRenamed("same", "id"), "id").select("cluster", "block", "other", F.col("id").alias("same"), "first.*")
        return rows.join(broadcast_if_small(at), ["id", "version"]).drop("id").withColumnRenamed("same", "id")

    linked = link_similar(keyed, with_text, lambda texts: similar_sets(texts, width, percent))
    return _with_components(described, first_of, linked, id_column)


def _with_components(described: DataFrame, first_of: DataFrame, linked: DataFrame, id_column: str) -> DataFrame:
    own = first_of.select("same", F.col("first.id").alias("first"))
    members = linked.withColumnRenamed("id", "same").join(own, "same")
    smallest = members.groupBy("component").agg(F.min("first").alias("smallest"))
    placed = members.join(smallest, "component").select("same", "smallest")
    component = F.when(F.col("id").isNotNull(), F.coalesce("smallest", "first", "id"))
    return (
        described.select("id", "version", "n_shingles", "same")
        .join(own, "same", "left")
        .join(placed, "same", "left")
        .select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"), "version")
        .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True)))
    )


def one_of_each_group(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` without those that nearly repeat one of a smaller ``doc_id``; columns unchanged.

    Rows with a null ``doc_id`` stay. Of rows that repeat both ``doc_id`` and text, one stays.
    """
    rows = with_document(documents)
    repeats = near_duplicates(documents, width=width, percent=percent).where("not kept").select("doc_id", "version").distinct()
    kept = rows.join(repeats, ["doc_id", "version"], "left_anti")
    several = rows.where("doc_id is not null").groupBy("doc_id", "version").agg(F.count("*").alias("n")).where("n > 1").drop("n").checkpoint()
    once = kept.join(several, ["doc_id", "version"], "left_semi").dropDuplicates(["doc_id", "version"])
    return kept.join(several, ["doc_id", "version"], "left_anti").unionByName(once).select("document.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-copies over a whole corpus: 3-word shingles overlapping by 85 % or more."""
    documents = spark.read.parquet(table_path(folder, "documents"))
    return near_duplicates(documents, width=3, percent=85).drop("version")
