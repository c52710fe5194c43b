"""Hard negatives for contrastive training: rows of another label that score close below a positive.

Vectors are rounded to whole numbers, so scores (inner products) are exact and ties are real. Rows lie
in buckets of similar length, each with its rows sorted by every coordinate. A score that still counts
bounds the length of a partner, which rules out whole buckets, and the range of each of its
coordinates. The ranges of an anchor's largest coordinates are looked up in the sorted lists, only rows
inside all of them are candidates, and every candidate's score is computed in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexispark.operators.ordering import ensure_checkpoint_dir

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
# A negative scores between these shares, in percent, of the positive's score.
LOWEST_PERCENT = 30
HIGHEST_PERCENT = 90

BUCKET_ROWS = 8192
ANCHORS_AT_ONCE = 4096
FOCUS = 3
_ANY = 1 << 62


def whole_vectors(rows: DataFrame, id_column: str, vector_column: str, label_column: str, scale: int = SCALE) -> DataFrame:
    """``(id, label, vector)`` with components ``floor(scale * x)``.

    Rows with a null id, label or vector, or with a null or non-finite component, are left out.
    """
    x = F.col(vector_column).cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    chosen = rows.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & x.isNotNull() & finite)
    return chosen.select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("string").alias("label"), F.transform(x, lambda v: F.floor(v * scale)).alias("vector")
    )


def _matrix(vectors: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = np.diff(vectors.offsets.to_numpy())
    width = max(width, int(sizes.max(initial=0)), 1)
    found = np.zeros((len(sizes), width), np.int64)
    found[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return found


class Bucket:
    """Rows of similar length, with their order by each coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, order: np.ndarray):
        self.ids, self.labels, self.rows, self.order = ids, labels, rows, order
        self.largest = int(np.abs(rows).max(initial=0))
        self.exact = rows.astype(np.float64)
        self.longest = float(np.sqrt((self.exact**2).sum(1).max(initial=0)))

    def scores(self, which: np.ndarray | slice, anchor: np.ndarray) -> np.ndarray:
        """Exact inner products; floating point is used only where it holds every sum exactly."""
        if len(anchor) * self.largest * int(np.abs(anchor).max(initial=0)) < 1 << 52:
            return (self.exact[which] @ anchor.astype(np.float64)).astype(np.int64)
        return self.rows[which] @ anchor

    def candidates(self, anchor: np.ndarray, least: int) -> np.ndarray | slice | None:
        """Rows that can reach the score ``least`` as far as the anchor's largest coordinates tell."""
        size, longest = float(np.sqrt((anchor.astype(np.float64) ** 2).sum())), self.longest
        if least > size * longest * (1 + 1e-9):
            return None
        if least <= -size * longest or size == 0:
            return slice(None)
        ranges = []
        radius = np.sqrt(max(0.0, longest**2 - (least / size) ** 2))
        for at in np.argsort(-np.abs(anchor))[:FOCUS]:
            part = anchor[at] / size
            middle, reach = least * part / size, radius * np.sqrt(max(0.0, 1 - part**2))
            low = -longest if -longest * anchor[at] >= least else middle - reach
            high = longest if longest * anchor[at] >= least else middle + reach
            column = self.rows[:, at]
            first = np.searchsorted(column, np.floor(low - 1e-6 * longest), "left", sorter=self.order[at])
            last = np.searchsorted(column, np.ceil(high + 1e-6 * longest), "right", sorter=self.order[at])
            ranges.append((last - first, at, first, last))
        ranges.sort()
        if ranges[0][0] == len(self.rows):
            return slice(None)
        _, at, first, last = ranges[0]
        inside = np.zeros(len(self.rows), bool)
        inside[self.order[at][first:last]] = True
        for _, at, first, last in ranges[1:]:
            if last - first < len(self.rows):
                other = np.zeros(len(self.rows), bool)
                other[self.order[at][first:last]] = True
                inside &= other
        return np.flatnonzero(inside)


def length_buckets(vectors: DataFrame, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """``vectors`` in rows of up to about ``bucket_rows`` each, longest first, with their sorted coordinate lists."""
    ensure_checkpoint_dir(vectors.sparkSession)
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    parts = vectors.count() // bucket_rows + 1

    def build(batches):
        held = [b for b in batches if b.num_rows]
        table = pa.Table.from_batches(held) if held else None
        for first in range(0, table.num_rows if table else 0, 2 * bucket_rows):
            part = table.slice(first, 2 * bucket_rows)
            rows = _matrix(part["vector"])
            order = np.argsort(rows, axis=0, kind="stable").T.astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array([part["bucket"][0].as_py()], pa.int32()), pa.array([part["id"].to_pylist()], pa.list_(pa.int64())), pa.array([part["label"].to_pylist()], pa.list_(pa.string())),
                 pa.array([rows.tobytes()], pa.binary()), pa.array([order.tobytes()], pa.binary())],
                ["bucket", "ids", "labels", "rows", "orders"],
            )

    dealt = vectors.withColumn("length", length).repartitionByRange(parts, F.desc("length"), "id").drop("length")
    placed = dealt.select(F.spark_partition_id().alias("bucket"), "id", "label", "vector")
    return placed.mapInArrow(build, "bucket int, ids array<long>, labels array<string>, rows binary, orders binary").checkpoint()


def _scan(asked: DataFrame, buckets: DataFrame, numbers: list[int], same_label: bool, keep: int) -> DataFrame:
    """The best ``keep`` rows of each bucket for each ``(anchor, target)`` of ``asked``."""
    blocks = asked.select("anchor").distinct().count() // ANCHORS_AT_ONCE + 1

    def compare(data: pa.Table, anchors: pa.Table) -> pa.Table:
        found: list[np.ndarray] = []
        if not anchors.num_rows:
            return pa.table({name: pa.array([], pa.int64()) for name in ("anchor", "target", "id", "score")})
        anchors = anchors.sort_by("anchor")
        who, target = anchors["anchor"].to_numpy(), anchors["target"].to_numpy()
        floor, ceiling = anchors["floor"].to_numpy(), anchors["ceiling"].to_numpy()
        own = np.array(anchors["label"].to_pylist(), object)
        starts = np.flatnonzero(np.append(True, who[1:] != who[:-1]))
        vectors = _matrix(anchors["vector"].take(pa.array(starts)))
        for row in data.to_pylist():
            ids, labels = np.array(row["ids"], np.int64), np.array(row["labels"], object)
            rows = np.frombuffer(row["rows"], np.int64).reshape(len(ids), -1)
            bucket = Bucket(ids, labels, rows, np.frombuffer(row["orders"], np.int32).reshape(-1, len(ids)))
            for i, (first, last) in enumerate(zip(starts, np.append(starts[1:], len(who)))):
                anchor = np.zeros(rows.shape[1], np.int64)
                shared = min(len(anchor), vectors.shape[1])
                anchor[:shared] = vectors[i, :shared]
                some = bucket.candidates(anchor, int(floor[first:last].min()))
                if some is None:
                    continue
                fits = (labels[some] == own[first]) == same_label
                fits &= ids[some] != who[first]
                scores, names = bucket.scores(some, anchor)[fits], ids[some][fits]
                for k in range(first, last):
                    inside = np.flatnonzero((scores >= floor[k]) & (scores <= ceiling[k]))
                    if len(inside) > keep:
                        least = np.partition(scores[inside], len(inside) - keep)[len(inside) - keep]
                        inside = inside[scores[inside] >= least]
                    best = inside[np.lexsort((names[inside], -scores[inside]))[:keep]]
                    found.append(np.stack([np.full(len(best), who[k]), np.full(len(best), target[k]), names[best], scores[best]]))
        columns = np.concatenate(found, axis=1) if found else np.zeros((4, 0), np.int64)
        return pa.table(dict(zip(("anchor", "target", "id", "score"), columns)))

    every = F.array(*map(F.lit, numbers)) if len(numbers) < 2 else F.sequence(F.lit(numbers[0]), F.lit(numbers[-1]))
    sent = asked.withColumn("block", F.pmod(F.xxhash64("anchor"), F.lit(blocks)).cast("int")).withColumn("bucket", F.explode(every))
    data = buckets.where(F.col("bucket").between(numbers[0], numbers[-1])).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    schema = "anchor long, target long, id long, score long"
    return data.groupBy("bucket", "block").cogroup(sent.groupBy("bucket", "block")).applyInArrow(compare, schema)


def best_partners(asked: DataFrame, buckets: DataFrame, keep: int, same_label: bool) -> DataFrame:
    """``(anchor, target, id, score, rank)``: the first ``keep`` rows by score, then id, for each row of ``asked``.

    ``asked`` has ``anchor``, ``target`` (tells apart several rows of an anchor), ``label``, ``vector`` and
    the ``floor`` and ``ceiling`` of scores that count. The bucket of the longest rows is searched first:
    what it already offers raises the floor for all others.
    """
    last = buckets.agg(F.max("bucket"), F.min("bucket")).first()
    order = Window.partitionBy("anchor", "target").orderBy(F.desc("score"), "id")
    if last[0] is None:
        return asked.select("anchor", "target", F.lit(0).cast("long").alias("id"), F.lit(0).cast("long").alias("score"), F.lit(0).alias("rank")).where("false")
    found = _scan(asked, buckets, [last[1]], same_label, keep).checkpoint()
    if last[0] > last[1]:
        enough = found.groupBy("anchor", "target").agg(F.count("*").alias("n"), F.min("score").alias("least")).where(F.col("n") >= keep)
        raised = asked.join(enough.drop("n"), ["anchor", "target"], "left").withColumn("floor", F.greatest("floor", "least")).drop("least")
        found = found.unionByName(_scan(raised, buckets, [last[1] + 1, last[0]], same_label, keep))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    percent: tuple[int, int] = (LOWEST_PERCENT, HIGHEST_PERCENT),
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Anchors are the rows for which ``is_anchor`` holds. An anchor's positives are its best ``positives``
    other rows of the same label. For each, the best ``negatives`` rows of other labels follow whose score
    lies within ``percent`` of the positive's. Ties go to the smaller id. Rows with a null or non-finite
    part take no part (see ``whole_vectors``), vectors of different sizes compare as if zeros followed,
    rows that repeat an id count each but never as partners of that id, and anchors without positives,
    or positives without negatives, give no rows.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    buckets = length_buckets(whole_vectors(rows, id_column, vector_column, label_column), bucket_rows)
    anchors = whole_vectors(rows.where(is_anchor), id_column, vector_column, label_column).dropDuplicates(["id"])
    anchors = anchors.select(F.col("id").alias("anchor"), "label", "vector").checkpoint()
    any_score = anchors.select("*", F.lit(0).cast("long").alias("target"), F.lit(-_ANY).alias("floor"), F.lit(_ANY).alias("ceiling"))
    close = best_partners(any_score, buckets, positives, same_label=True)
    close = close.select("anchor", F.col("id").alias("target"), F.col("score").alias("positive_score")).where("positive_score >= 0").checkpoint()
    floor, ceiling = F.expr(f"({percent[0]} * positive_score + 99) div 100"), F.expr(f"{percent[1]} * positive_score div 100")
    asked = anchors.join(close.withColumns({"floor": floor, "ceiling": ceiling}).drop("positive_score").distinct(), "anchor")
    hard = best_partners(asked, buckets, negatives, same_label=False)
    return hard.join(close.distinct(), ["anchor", "target"]).select(
        F.col("anchor").alias("anchor_id"), F.col("target").alias("positive_id"), "rank",
        F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
    )
