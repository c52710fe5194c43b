"""Entry files: a flat source delivered as Parquet, JSON Lines or CSV files.

The caller names the column that gives each row's position within the source, because files carry
no row order of their own. Required fields are checked on every row with ``assert_true`` so that
column pruning can never drop the check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexispark.schemas import ENTRY_COLUMNS

REQUIRED = ("word", "explanation", "category")

# CSV dialect of entry files. An unquoted empty field is missing; a quoted one is an empty string,
# which needs a null marker that text never holds.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "emptyValue": "",
    "mode": "FAILFAST",
}


def load_entries(
    spark: SparkSession,
    path: str,
    source_rank: int,
    fmt: str = "parquet",
    seq_column: str = "seq",
    multi_line: bool = True,
) -> DataFrame:
    """Read an entry file set as priority-ordered entries of one source.

    Columns are found by name, whatever their order; others are ignored. A missing column or value
    fails the load, and no row is dropped. The CSV files of a set share one header. With
    ``multi_line=False`` large CSV files are read by several tasks, which needs fields without line breaks.
    """
    reader = spark.read.format(fmt)
    if fmt == "json":
        reader = reader.schema(f"word string, explanation string, category string, `{seq_column}` long")
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS, multiLine=multi_line)
        header = reader.load(path).schema
        reader = reader.schema(header).option("enforceSchema", False)
    files = reader.load(path)
    missing = [c for c in (*REQUIRED, seq_column) if c not in files.columns]
    if missing:
        raise ValueError(f"entry files in {path} lack the columns {', '.join(missing)}")
    entries = files.select(*REQUIRED, F.lit(source_rank).cast("int").alias("source_rank"), F.col(f"`{seq_column}`").cast("long").alias("seq"))
    return require_fields(entries).select(*ENTRY_COLUMNS)


def require_fields(df: DataFrame, columns: tuple[str, ...] = REQUIRED + ("seq",)) -> DataFrame:
    """Fail the job on the first row with a null in a required column."""
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
    message = "entry with a null required field: " + ", ".join(columns)
    return df.where(F.assert_true(present, F.lit(message)).isNull())
