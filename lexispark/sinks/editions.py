"""Editions: several outputs of one lexicon that readers see change together.

Each edition has a folder of its own, ``edition=<number>``. It becomes the current one only when a single
small file naming it is added to the folder ``current``, after all its outputs are complete. So readers see
the old edition whole or the new one whole, also after a run that stopped midway; the next run writes
over what such a run left. Earlier editions stay readable.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexispark.sinks.publish import CSV_READ_OPTIONS, CSV_READ_SCHEMA, GUIDE_SEPARATOR, write_lexicon_csv, write_markdown_guide, write_materials_json
from lexispark.sinks.tables import stored_rows
from lexispark.taxonomy import DEFAULT_TAXONOMY, Taxonomy


def current_edition(spark: SparkSession, folder: str) -> int:
    """Number of the edition that readers should use, 0 before the first."""
    return stored_rows(spark, f"{folder}/current", "edition int").agg(F.max("edition")).first()[0] or 0


def edition_folder(folder: str, edition: int) -> str:
    return f"{folder}/edition={edition}"


def make_current(spark: SparkSession, folder: str, edition: int) -> None:
    """Switch readers to a complete edition, in one step: a single file appears."""
    spark.createDataFrame([(edition,)], "edition int").coalesce(1).write.mode("append").parquet(f"{folder}/current")


def write_outputs(lexicon: DataFrame, path: str, taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> None:
    """Write the CSV, JSON and Markdown outputs of ``lexicon`` below ``path``."""
    write_lexicon_csv(lexicon, f"{path}/csv")
    write_materials_json(lexicon, f"{path}/materials", taxonomy=taxonomy)
    write_markdown_guide(lexicon, f"{path}/markdown")


def publish_edition(lexicon: DataFrame, folder: str, edition: int, taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> None:
    """Publish ``lexicon`` as ``edition`` and make it current; an edition published before stays as it is."""
    spark = lexicon.sparkSession
    if edition > current_edition(spark, folder):
        write_outputs(lexicon, edition_folder(folder, edition), taxonomy)
        make_current(spark, folder, edition)


def edition_words(spark: SparkSession, folder: str, editions: list[int]) -> DataFrame:
    """``(edition, output, words, current)``: lexicon entries in each output of some editions, counted in the files."""
    current = current_edition(spark, folder)
    parts = []
    for edition in editions:
        path = edition_folder(folder, edition)
        counts = {
            "csv": spark.read.schema(CSV_READ_SCHEMA).options(**CSV_READ_OPTIONS).csv(f"{path}/csv").agg(F.count("*")),
            "json": spark.read.schema("entries array<struct<word:string>>").json(f"{path}/materials/by_category").agg(F.coalesce(F.sum(F.size("entries")), F.lit(0))),
            "markdown": spark.read.option("lineSep", GUIDE_SEPARATOR).text(f"{path}/markdown").where(F.col("value").rlike(r"^\n*\*\*")).agg(F.count("*")),
        }
        for output, count in counts.items():
            parts.append(count.toDF("words").select(F.lit(edition).alias("edition"), F.lit(output).alias("output"), F.col("words").cast("long"), F.lit(edition == current).alias("current")))
    return reduce(DataFrame.unionByName, parts)
