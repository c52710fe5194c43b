"""Where jobs keep their tables and published files: plain Spark folders, replaced by a rerun.

A session names the output folder with ``spark.lexispark.store``; otherwise it is ``lexispark`` in the
SQL warehouse. Each output has a folder of its own in there, named by the job that writes it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

OUTPUT_SETTING = "spark.lexispark.store"


def output_folder(spark: SparkSession, name: str) -> str:
    """Folder of the output ``name``."""
    root = spark.conf.get(OUTPUT_SETTING, None) or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/lexispark"
    return f"{root.rstrip('/')}/{name}"


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as the Parquet table at ``path``, replacing an earlier one, and return the stored rows.

    Later steps read the stored table, so they never compute it again, also after the loss of an executor.
    """
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stored_rows(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet table at ``path``, over all its partition folders, or no rows if none was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
