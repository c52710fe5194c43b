"""Reading source tables and attaching each source's priority.

Every entry source carries a ``source_id``; its priority (``source_rank``, lower wins) lives in the
small ``lexicon_sources`` catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexispark.schemas import SOURCE_TABLES


def table_path(root: str, name: str) -> str:
    """Location of a source table inside a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table from ``root`` with its declared schema."""
    return spark.read.schema(SOURCE_TABLES[name]).parquet(table_path(root, name))


def source_ranks(sources: DataFrame) -> DataFrame:
    """``(source_id, source_rank)`` of the catalog; Spark broadcasts it when it has few enough bytes."""
    return sources.select("source_id", "source_rank").where(F.col("source_id").isNotNull())


def with_source_rank(df: DataFrame, ranks: DataFrame) -> DataFrame:
    """Attach ``source_rank`` by ``source_id``; rows of an unknown source have no priority and drop."""
    return df.join(ranks, "source_id", "inner")
