"""Dense 1-based positions over a whole DataFrame in a given order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task. Instead the rows are
range-partitioned and sorted by the order, each row records its partition and its index inside the
partition, and a tiny table of per-partition counts (one row per partition, so its size is bounded
by the partition count and safe to broadcast) turns that into a global position. The tagged rows are
checkpointed to the session's reliable checkpoint folder first, which fixes the partitioning the
offsets were computed from and cuts the lineage, so a lost executor cannot renumber rows.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Bits monotonically_increasing_id() reserves for the row index inside a partition.
_ROW_BITS = 33


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Reliable checkpoint folder of the session.

    The cluster's ``spark.checkpoint.dir`` is used when set. Only a local session without one gets
    a fresh private folder; a cluster session without one is an error, because a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lexispark-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a shared folder; dense positions checkpoint there")


def with_position(df: DataFrame, order: list[Column | str], name: str = "pos") -> DataFrame:
    """Add ``name``, the row's 1-based place in ``order``; ``order`` should be unique per row."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    tagged = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_index", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    local_index = F.col("_index") - F.shiftleft(F.col("_part").cast("long"), _ROW_BITS)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + local_index + 1)
        .drop("_part", "_index", "_offset")
    )


def first_rows(df: DataFrame, order: list[Column | str], n: int, name: str = "pos") -> DataFrame:
    """The first ``n`` rows in ``order``, numbered 1 to ``n``; planned as a distributed top-k."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)))
