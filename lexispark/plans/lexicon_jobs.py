"""Composed lexicon jobs: the end-to-end batch run, merging new feed entries, republishing.

Each job writes its lexicon as a table and reads it back for every later step. That cuts the lineage:
outputs built after it never recompute the merge, and a lost executor costs a re-read, not a rebuild.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexispark.operators.curate import build_lexicon, dedup_first, with_complexity, with_cultural_flag
from lexispark.operators.ordering import ensure_checkpoint_dir
from lexispark.operators.stats import category_counts, stage_counts, summary_stats
from lexispark.operators.versions import winners_without
from lexispark.plans.inputs import LexiconInputs
from lexispark.schemas import LEXICON_COLUMNS
from lexispark.sinks.editions import current_edition, edition_folder, make_current, publish_edition, write_outputs
from lexispark.sinks.tables import save_table
from lexispark.sources.feed import ingest_entry_feed
from lexispark.taxonomy import DEFAULT_TAXONOMY, Taxonomy

DEFAULT_CUTOFF = datetime(2026, 1, 1, tzinfo=timezone.utc)

# Parts of a lexicon that is merged into in place; a batch rewrites only those that its words fall into.
LEXICON_PARTS = 64


def lexicon_batch_job(inputs: LexiconInputs, folder: str) -> DataFrame:
    """Merge all sources, store the lexicon, publish it and store its statistics, as the next edition.

    All outputs lie in the edition's folder, and readers switch to it once all are complete. A rerun makes
    an equal edition; what a stopped run left is overwritten.
    """
    edition = current_edition(inputs.spark, folder) + 1
    path = edition_folder(folder, edition)
    save_table(inputs.feed_quarantine(), f"{path}/feed_quarantine")
    save_table(inputs.raw_quarantine(), f"{path}/raw_line_quarantine")
    lexicon = save_table(inputs.lexicon(), f"{path}/lexicon")
    write_outputs(lexicon, path, inputs.taxonomy)
    save_table(category_counts(lexicon), f"{path}/category_counts")
    save_table(stage_counts(inputs.combined(), inputs.ranks), f"{path}/stage_counts")
    save_table(summary_stats(lexicon), f"{path}/summary_stats")
    make_current(inputs.spark, folder, edition)
    return lexicon


def publish_editions(inputs: LexiconInputs, folder: str, cutoffs: tuple[datetime | None, ...] = (DEFAULT_CUTOFF, None)) -> dict[int, int]:
    """Publish one edition after another, each of the entries that arrived before its cutoff (None: of all).

    Returns the size of each edition's lexicon.
    """
    ensure_checkpoint_dir(inputs.spark)
    sizes = {}
    for edition, cutoff in enumerate(cutoffs, 1):
        arrived = inputs.arrivals() if cutoff is None else inputs.arrivals().where(F.col("arrived_at") < F.lit(cutoff))
        lexicon = build_lexicon(arrived.drop("arrived_at"), inputs.taxonomy).checkpoint()
        publish_edition(lexicon, folder, edition, inputs.taxonomy)
        sizes[edition] = lexicon.count()
    return sizes


def merge_entries(current: DataFrame, incoming: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY) -> DataFrame:
    """First-wins upsert of entries into a lexicon.

    The incoming batch is reduced to its first row per headword, then full-outer-joined with the
    lexicon on headword (one row per word on each side, so no key is skewed). A new word is
    inserted; an existing word is replaced only by a row earlier in ``(source_rank, seq)``.
    Merging the same batch twice gives the same lexicon.
    """
    batch = (
        dedup_first(incoming)
        .transform(with_complexity)
        .transform(lambda df: with_cultural_flag(df, taxonomy))
    )
    new = batch.select([F.col(c).alias(f"new_{c}") for c in LEXICON_COLUMNS])
    cur = current.select([F.col(c).alias(f"cur_{c}") for c in LEXICON_COLUMNS])
    joined = cur.join(new, F.col("cur_word") == F.col("new_word"), "full_outer")
    take_new = F.col("new_word").isNotNull() & (
        F.col("cur_word").isNull()
        | (F.col("new_source_rank") < F.col("cur_source_rank"))
        | ((F.col("new_source_rank") == F.col("cur_source_rank")) & (F.col("new_seq") < F.col("cur_seq")))
    )
    return joined.select(
        [F.when(take_new, F.col(f"new_{c}")).otherwise(F.col(f"cur_{c}")).alias(c) for c in LEXICON_COLUMNS]
    )


def _part(parts: int) -> Column:
    return F.pmod(F.xxhash64("word"), F.lit(parts)).cast("int").alias("part")


def store_in_parts(lexicon: DataFrame, path: str, parts: int = LEXICON_PARTS) -> None:
    """Store ``lexicon`` so that ``merge_into_stored`` can replace parts of it."""
    placed = lexicon.select(*LEXICON_COLUMNS, _part(parts))
    placed.repartition("part").write.mode("overwrite").partitionBy("part").parquet(path)


def merge_into_stored(
    path: str, incoming: DataFrame, taxonomy: Taxonomy = DEFAULT_TAXONOMY, parts: int = LEXICON_PARTS
) -> DataFrame:
    """Merge ``incoming`` entries into the lexicon at ``path`` and return its new content.

    Only the parts that hold a word of the batch are read and written. Merging again changes nothing, so a
    merge that stopped midway is simply repeated.
    """
    spark = incoming.sparkSession
    ensure_checkpoint_dir(spark)
    first = dedup_first(incoming).withColumn("part", _part(parts)).checkpoint()
    touched = [r["part"] for r in first.select("part").distinct().collect()]
    stored = spark.read.parquet(path)
    if touched:
        merged = merge_entries(stored.where(F.col("part").isin(touched)), first, taxonomy).withColumn("part", _part(parts)).checkpoint()
        merged.repartition("part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(path)
    return spark.read.schema(stored.schema).parquet(path).select(*LEXICON_COLUMNS)


def feed_before(inputs: LexiconInputs, cutoff: datetime) -> DataFrame:
    return inputs.table("entry_feed").where(F.col("ingested_at") < F.lit(cutoff))


def feed_from(inputs: LexiconInputs, cutoff: datetime) -> DataFrame:
    return inputs.table("entry_feed").where(F.col("ingested_at") >= F.lit(cutoff))


def merge_new_entries(inputs: LexiconInputs, path: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Store the feed lexicon of rows ingested before ``cutoff`` at ``path``, then merge the later rows in."""
    initial = build_lexicon(ingest_entry_feed(feed_before(inputs, cutoff), inputs.ranks, False), inputs.taxonomy)
    store_in_parts(initial, path)
    return merge_into_stored(path, ingest_entry_feed(feed_from(inputs, cutoff), inputs.ranks, False), inputs.taxonomy)


def feed_lexicon_versions(inputs: LexiconInputs, folder: str, cutoff: datetime = DEFAULT_CUTOFF) -> tuple[DataFrame, DataFrame]:
    """The feed lexicon before and after the rows from ``cutoff`` on, each stored as a version of its own."""
    initial = build_lexicon(ingest_entry_feed(feed_before(inputs, cutoff), inputs.ranks, False), inputs.taxonomy)
    before = save_table(initial, f"{folder}/version={cutoff:%Y-%m-%d}")
    batch = ingest_entry_feed(feed_from(inputs, cutoff), inputs.ranks, False)
    return before, save_table(merge_entries(before, batch, inputs.taxonomy), f"{folder}/version=latest")


def republish_after_merge(inputs: LexiconInputs, folder: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Merge new feed entries, then publish the merged lexicon as the next edition."""
    merged = merge_new_entries(inputs, f"{folder}/lexicon", cutoff)
    publish_edition(merged, folder, current_edition(inputs.spark, folder) + 1, inputs.taxonomy)
    return merged


def retract_source(inputs: LexiconInputs, path: str, source_id: int) -> DataFrame:
    """Store the lexicon without one source at ``path``, and return the words it had won with what they fall to.

    ``outcome`` is ``replaced``, or ``removed`` if no other source has the word. Retracting again stores
    the same lexicon, and so does an unknown source, which returns no rows.
    """
    ensure_checkpoint_dir(inputs.spark)
    known = inputs.ranks.where(F.col("source_id") == source_id).first()
    words = winners_without(inputs.combined(drop_feed_copies=False), known and known["source_rank"]).checkpoint()
    kept = words.where("next is not null").select("word", "next.*")
    save_table(with_cultural_flag(with_complexity(kept), inputs.taxonomy).select(*LEXICON_COLUMNS), path)
    outcome = F.when(F.col("next").isNull(), "removed").otherwise("replaced").alias("outcome")
    return words.where("lost").select("word", outcome, "next.explanation", "next.category", "next.source_rank", "next.seq")
