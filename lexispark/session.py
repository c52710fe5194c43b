"""A Spark session configured for lexicon jobs on a single machine.

Cluster deployments bring their own session; these settings mirror what the jobs expect there:
UTC timestamps, adaptive execution (partition coalescing and skew-join splitting) and no web UI.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def local_session(cores: int | None = None, shuffle_partitions: int | None = None, app: str = "lexispark") -> SparkSession:
    """Get or create a local session with ``cores`` threads."""
    n = cores or int(os.environ.get("LEXISPARK_CORES", "8"))
    parts = shuffle_partitions or n
    spark = (
        SparkSession.builder.master(f"local[{n}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.default.parallelism", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", os.environ.get("LEXISPARK_DRIVER_MEMORY", "8g"))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
