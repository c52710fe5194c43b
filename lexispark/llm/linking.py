"""Links between similar texts: candidates share a key, and every candidate pair is confirmed.

Texts that share a key, directly or through others, form a cluster. Inside a cluster all texts are
compared in full, in blocks of bounded size, and each block gives back at most one link per text
instead of all its pairs. A cluster of one block is finished after that. A larger one also has its
smallest text in every block; if that joins everything, it is finished too, at a cost that grows
with its rows. Only clusters that still fall apart have their blocks compared with one another.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexispark.llm.components import connected_components
from lexispark.operators.ordering import ensure_checkpoint_dir

BLOCK_ROWS = 800
BROADCAST_ROWS = 500_000
BLOCK_CHARS = 8 << 20
_COLUMNS = 4096


def stored_columns(rows: DataFrame) -> DataFrame:
    """``rows`` written below the session's checkpoint folder and read from there.

    Like a checkpoint, but by column: for many rows that are read again and again, a few columns at a time.
    """
    folder = f"{ensure_checkpoint_dir(rows.sparkSession)}/rows-{uuid.uuid4()}"
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def broadcast_if_small(rows: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """``rows`` stored, to be broadcast if there are at most ``most`` of them, and shuffled otherwise.

    For rows of a few numbers, that join a table of whole texts, which then stays where it is.
    """
    stored = rows.checkpoint()
    return F.broadcast(stored) if stored.limit(most + 1).count() <= most else stored


def with_document(documents: DataFrame) -> DataFrame:
    """Each row as one column ``document``, beside its ``doc_id`` and ``version``, a hash of its text.

    So columns that are joined to it can't clash with any that the documents have.
    """
    return documents.select(F.struct("*").alias("document"), F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.col("text").cast("string")).alias("version"))


def groups_of(near: np.ndarray) -> np.ndarray:
    """The smallest index that each index reaches, from a symmetric boolean matrix."""
    label = np.full(len(near), -1)
    for i in range(len(near)):
        if label[i] < 0:
            label[i], front = i, np.array([i])
            while len(front):
                front = np.flatnonzero(near[front].any(axis=0) & (label < 0))
                label[front] = i
    return label


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each pair of sets of distinct 64-bit values has in common."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        a, b = np.searchsorted(column, [first, first + _COLUMNS])
        part = np.zeros((len(sets), _COLUMNS), np.float32)
        part[owner[a:b], column[a:b] - first] = 1
        common += part @ part.T
    return common


def link_similar(
    keyed: DataFrame,
    with_text: Callable[[DataFrame], DataFrame],
    groups: Callable[[pa.Array], np.ndarray],
    block_rows: int = BLOCK_ROWS,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """``(id, component)`` of the texts linked with another one.

    ``keyed`` has one row per ``id`` with its ``keys`` and its text's length ``size``; ``with_text``
    adds the column ``text`` to rows with an ``id``. ``groups`` takes the texts of a block and returns for each the index of the
    first text that it is linked with, through others if need be.
    """
    shared = keyed.select("id", F.explode("keys").alias("key"))
    firsts = shared.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    candidates = shared.join(firsts.drop("n"), "key").where("id != first").select("id", "first")
    return confirm_candidates(candidates, keyed.select("id", "size"), with_text, groups, block_rows, block_chars)


def confirm_candidates(
    candidates: DataFrame,
    sizes: DataFrame,
    with_text: Callable[[DataFrame], DataFrame],
    groups: Callable[[pa.Array], np.ndarray],
    block_rows: int = BLOCK_ROWS,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Like ``link_similar``, for candidate pairs ``(id, first)`` found before and ``sizes`` ``(id, size)``."""
    clusters = connected_components(candidates, "id", "first").withColumnRenamed("component", "cluster")
    sized = clusters.join(sizes, "id")
    blocks = sized.groupBy("cluster").agg(
        F.greatest(F.ceil(F.count("*") / block_rows), F.ceil(F.sum("size") / block_chars), F.lit(1)).cast("int").alias("n_blocks")
    )
    members = clusters.join(blocks, "cluster").withColumn("block", F.pmod(F.xxhash64("id"), F.col("n_blocks")).cast("int"))

    def confirm(placed: DataFrame) -> DataFrame:
        def compare(table: pa.Table) -> pa.Table:
            table = table.sort_by("id")
            ids = table["id"].to_numpy()
            label = groups(table["text"].combine_chunks())
            linked = np.flatnonzero(label != np.arange(len(label)))
            return pa.table({"a": ids[linked], "b": ids[label[linked]]})

        read = with_text(placed).select("cluster", "block", "other", "id", "text")
        return read.groupBy("cluster", "block", "other").applyInArrow(compare, "a long, b long").checkpoint()

    everywhere = F.when(F.col("id") == F.col("cluster"), F.sequence(F.lit(0), F.col("n_blocks") - 1)).otherwise(F.array("block"))
    links = confirm(members.select("cluster", "id", F.explode(everywhere).alias("block")).withColumn("other", F.col("block")))
    found = connected_components(links, "a", "b")

    large = members.where("n_blocks > 1").join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    apart = large.groupBy("cluster").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y").select("cluster").checkpoint()
    if apart.isEmpty():
        return found
    crossed = (
        members.join(apart, "cluster")
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .where("with != block")
        .select("cluster", "id", F.least("block", "with").alias("block"), F.greatest("block", "with").alias("other"))
    )
    return connected_components(links.unionByName(confirm(crossed)), "a", "b")
