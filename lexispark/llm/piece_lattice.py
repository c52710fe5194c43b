"""SentencePiece encoding and decoding as joins against the table of pieces.

Texts are cut into units that no piece crosses, mostly words. Of each distinct unit all substrings up
to the longest piece are joined to the table of pieces, which gives a lattice of edges, and a fold
over the edges finds the unit's segmentation. The model's pieces are merge rules of byte-pair
encoding, so the fold takes edges by merge rank and joins two neighbouring symbols where an edge
spans exactly them; a path of best total score would give other pieces than the model does.

A unit that makes up at least one in ``COMMON_UNITS`` of all occurrences is common. There can't be more
than ``COMMON_UNITS`` of them (in natural language there are a tenth), so every task gets their ids. The
many rare spellings are folded where they stand, many at once, by the same edges in the same order: bringing
their ids back by a join would shuffle several times the size of the texts.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lexispark.operators.ordering import ensure_checkpoint_dir
from lexispark.sources.catalog import table_path

SPACE = "▁"
COMMON_UNITS = 1_000_000
LONG_UNIT = 64
RECENT_UNITS = 50_000
UNITS_AT_ONCE = 1 << 17
BATCH_IDS = 1 << 20
_UNIT = re.compile(f"[\n\t]|{SPACE}+[^{SPACE}\n\t]*|[^{SPACE}\n\t]+")


class TextUnits:
    """Cuts texts into units, and folds single units within a task."""

    def __init__(self, pieces: list[Row]):
        self.pieces = {p["piece"]: (p["rank"], p["id"]) for p in pieces if p["byte"] is None}
        self.first_byte = min((p["id"] for p in pieces if p["byte"] == 0), default=0)
        self.longest = max(map(len, self.pieces))
        self.beginnings = {p[:i] for p in self.pieces for i in range(1, len(p) + 1)}
        self.neighbours = {p[i:i + 2] for p in self.pieces for i in range(len(p) - 1)}
        self._number_beginnings()

    def _number_beginnings(self) -> None:
        """Number the beginnings of pieces, so that arrays of them can be looked up with one more character each."""
        number = {"": 0} | {p: i for i, p in enumerate(sorted(self.beginnings), 1)}
        steps = np.array([number[p[:-1]] << 21 | ord(p[-1]) for p in number if p], np.int64)
        order = np.argsort(steps)
        self.steps, self.reached = steps[order], order + 1
        self.piece_ids, self.piece_ranks = np.full(len(number), -1), np.zeros(len(number), np.int64)
        at = [number[p] for p in self.pieces]
        self.piece_ids[at] = [i for _, i in self.pieces.values()]
        self.piece_ranks[at] = np.unique([rank for rank, _ in self.pieces.values()], return_inverse=True)[1]

    def cut(self, text: str | None) -> list[str]:
        """Units of a text in order; longer ones are also cut between characters that no piece has side by side."""
        if not text:
            return []
        units = _UNIT.findall(SPACE + text.replace(" ", SPACE))
        if max(map(len, units)) <= self.longest:
            return units
        return list(chain.from_iterable([u] if len(u) <= self.longest else self._parts(u) for u in units))

    def _parts(self, unit: str) -> Iterator[str]:
        start = 0
        for i in range(1, len(unit)):
            if unit[i - 1:i + 1] not in self.neighbours:
                yield unit[start:i]
                start = i
        yield unit[start:]

    def fold(self, unit: str) -> list[int]:
        """Ids of one unit by the same lattice and order of merges as ``encode_units``, in time that grows with its length."""
        edges, find = [], self.pieces.get
        for at in range(len(unit) - 1):
            for end in range(at + 2, len(unit) + 1):
                part = unit[at:end]
                if part not in self.beginnings:
                    break
                if piece := find(part):
                    edges.append((piece[0], at, end - at))
        edges.sort()
        sizes = [1] * len(unit)
        for _, at, size in edges:
            left = sizes[at]
            if 0 < left < size and sizes[at + left] == size - left:
                sizes[at], sizes[at + left] = size, 0
        ids = []
        for at, size in enumerate(sizes):
            if size:
                known = self.pieces.get(unit[at:at + size])
                ids += [known[1]] if known else [self.first_byte + b for b in unit[at].encode()]
        return ids

    def _edges(self, codes: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, size and number of every piece in some characters, each with ``room`` characters up to its unit's end."""
        at, begun, found = np.arange(len(codes)), np.zeros(len(codes), np.int64), []
        for size in range(1, self.longest + 1):
            inside = room[at] >= size
            at = at[inside]
            step = begun[inside] << 21 | codes[at + size - 1]
            place = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            known = self.steps[place] == step
            at, begun = at[known], self.reached[place[known]]
            whole = self.piece_ids[begun] >= 0
            found.append((at[whole], np.full(np.count_nonzero(whole), size), begun[whole]))
        return tuple(map(np.concatenate, zip(*found)))

    def fold_all(self, units: list[str]) -> list[list[int]]:
        """Ids of each unit as ``fold`` gives them: the next edge of every unit is taken at the same time."""
        if not units:
            return []
        lengths = np.array([len(u) for u in units])
        ends = np.cumsum(lengths)
        unit = np.repeat(np.arange(len(units)), lengths)
        codes = np.frombuffer("".join(units).encode("utf-32-le"), np.uint32).astype(np.int64)
        at, size, piece = self._edges(codes, ends[unit] - np.arange(len(codes)))
        ids, single = np.full(len(codes), -1), size == 1
        ids[at[single]] = self.piece_ids[piece[single]]
        at, size, piece = at[~single], size[~single], piece[~single]
        place = (at - (ends - lengths)[unit[at]]) * (self.longest + 1) + size
        order = np.argsort((unit[at] * len(self.piece_ranks) + self.piece_ranks[piece]) * (lengths.max() * (self.longest + 1)) + place)
        at, size, piece = at[order], size[order], self.piece_ids[piece[order]]
        counts = np.bincount(unit[at], minlength=len(units))
        most_first = np.argsort(-counts)
        following, remaining = (np.cumsum(counts) - counts)[most_first], -counts[most_first]
        sizes = np.append(np.ones(len(codes), np.int64), 0)
        for turn in range(counts.max()):
            edge = following[:np.searchsorted(remaining, -turn)] + turn
            start, whole = at[edge], size[edge]
            left = sizes[start]
            fits = np.flatnonzero((left > 0) & (left < whole))
            fits = fits[sizes[start[fits] + left[fits]] == whole[fits] - left[fits]]
            start = start[fits]
            sizes[start + left[fits]] = 0
            sizes[start], ids[start] = whole[fits], piece[edge[fits]]
        stay = np.flatnonzero(sizes)
        bounds = np.searchsorted(stay, np.append(0, ends)).tolist()
        ids = ids[stay]
        spelled = set(unit[stay[ids < 0]].tolist())
        ids = ids.tolist()
        return [self.fold(u) if i in spelled else ids[a:b] for i, (u, a, b) in enumerate(zip(units, bounds, bounds[1:]))]


def read_pieces(spark: SparkSession, model_file: str) -> DataFrame:
    """``id``, ``piece``, ``rank`` (lower merges first), ``byte`` (null but for byte pieces) of a model; its vocabulary bounds the rows."""
    model = SentencePieceProcessor(model_file=model_file)
    rows = [
        (i, model.id_to_piece(i), -model.get_score(i), int(model.id_to_piece(i)[3:5], 16) if model.is_byte(i) else None)
        for i in range(model.get_piece_size()) if not model.is_control(i) and not model.is_unknown(i)
    ]
    return spark.createDataFrame(rows, "id int, piece string, rank double, byte int")


def encode_units(units: DataFrame, pieces: DataFrame) -> DataFrame:
    """``unit`` and its ``ids`` for each distinct ``unit``, none of them empty or null."""
    text_pieces = F.broadcast(pieces.where("byte is null").select("id", "piece", "rank"))
    first_byte, longest = pieces.agg(F.min(F.when(F.col("byte") == 0, F.col("id"))), F.max(F.when(F.col("byte").isNull(), F.length("piece")))).first()
    starts = units.select("unit", F.explode(F.sequence(F.lit(1), F.length("unit"))).alias("at"))
    spans = starts.select("unit", "at", F.explode(F.sequence(F.lit(1), F.least(F.lit(longest), F.length("unit") - F.col("at") + 1))).alias("size"))
    edges = spans.withColumn("piece", F.substring("unit", F.col("at"), F.col("size"))).join(text_pieces, "piece")
    lattice = units.join(edges.groupBy("unit").agg(F.sort_array(F.collect_list(F.struct("rank", "at", "size", "id"))).alias("edges")), "unit", "left")
    edges_or_none = F.coalesce("edges", F.array().cast("array<struct<rank:double,at:int,size:int,id:int>>"))

    def merge(sizes: Column, edge: Column) -> Column:
        left = F.get(sizes, edge["at"] - 1)
        right = F.get(sizes, edge["at"] - 1 + left)
        fits = (left > 0) & (left < edge["size"]) & (right > 0) & (left + right == edge["size"])
        joined = F.transform(sizes, lambda x, i: F.when(i == edge["at"] - 1, edge["size"]).when(i == edge["at"] - 1 + left, 0).otherwise(x))
        return F.when(fits, joined).otherwise(sizes)

    sizes = F.aggregate(edges_or_none, F.array_repeat(F.lit(1), F.length("unit")), merge)
    found = lattice.select("unit", edges_or_none.alias("edges"), sizes.alias("sizes"))
    ids = F.map_from_entries(F.transform("edges", lambda x: F.struct(x["at"] * 256 + x["size"], x["id"])))

    def of_symbol(size: Column, i: Column) -> Column:
        code = F.hex(F.encode(F.substring("unit", i + 1, F.lit(1)), "UTF-8"))
        each = F.transform(F.sequence(F.lit(1), F.length(code), F.lit(2)), lambda at: F.conv(F.substring(code, at, F.lit(2)), 16, 10).cast("int") + first_byte)
        known = F.element_at("ids", (i + 1) * 256 + size)
        return F.when(size == 0, F.array().cast("array<int>")).when(known.isNotNull(), F.array(known)).otherwise(each)

    return found.select("unit", "sizes", ids.alias("ids")).select("unit", F.flatten(F.transform("sizes", of_symbol)).alias("ids"))


def encode_texts(documents: DataFrame, pieces: DataFrame) -> DataFrame:
    """``doc_id``, ``version`` (a hash of the text) and ``ids`` of each document.

    A null or empty text has no ids. Each row gives one row, also where rows repeat an id or a text.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    cutter = TextUnits(pieces.collect())
    text = F.col("text").cast("string")
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("version"), text.alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for value in batch["text"]:
                found.update(cutter.cut(value.as_py()))
            found = {unit: n for unit, n in found.items() if len(unit) <= LONG_UNIT}
            yield pa.record_batch({"unit": pa.array(found.keys(), pa.string()), "n": pa.array(found.values(), pa.int64())})

    units = rows.select("text").mapInArrow(count, "unit string, n long").groupBy("unit").agg(F.sum("n").alias("n")).checkpoint()
    total = units.agg(F.sum("n")).first()[0] or 0
    coded = encode_units(units.where(F.col("n") * COMMON_UNITS >= total).select("unit"), pieces)
    common = {r["unit"]: r["ids"] for r in coded.toLocalIterator()}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = dict(common)
        for batch in batches:
            first, ends, ids, waiting, held = 0, [0], [], [], 0
            for i, value in enumerate(batch["text"]):
                waiting.append(cutter.cut(value.as_py()))
                held += len(waiting[-1])
                if held < UNITS_AT_ONCE and i + 1 < len(batch):
                    continue
                new = set().union(*waiting).difference(known)
                short = [unit for unit in new if len(unit) <= LONG_UNIT]
                known.update(zip(short, cutter.fold_all(short)))
                long = new.difference(short)
                known.update((unit, cutter.fold(unit)) for unit in long)
                for units in waiting:
                    ids += chain.from_iterable(map(known.__getitem__, units))
                    ends.append(len(ids))
                for unit in long:
                    del known[unit]
                if len(known) > len(common) + RECENT_UNITS:
                    known = dict(common)
                waiting, held = [], 0
                if len(ids) >= BATCH_IDS or i + 1 == len(batch):
                    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
                    yield pa.record_batch({"doc_id": batch["doc_id"][first:i + 1], "version": batch["version"][first:i + 1], "ids": lists})
                    first, ends, ids = i + 1, [0], []

    return rows.mapInArrow(encode, "doc_id long, version long, ids array<int>")


def decode_texts(encoded: DataFrame, pieces: DataFrame) -> DataFrame:
    """``doc_id``, ``version`` and ``text`` from ``ids``; the reverse of ``encode_texts``. Rows that repeat both id and text give one."""
    code = F.when(F.col("byte").isNotNull(), F.lpad(F.hex(F.col("byte").cast("long")), 2, "0")).otherwise(F.hex(F.encode("piece", "UTF-8")))
    codes = F.broadcast(pieces.select("id", code.alias("code")))
    each = encoded.dropDuplicates(["doc_id", "version"]).select("doc_id", "version", F.posexplode_outer("ids").alias("place", "id")).join(codes, "id", "left")
    parts = each.groupBy("doc_id", "version").agg(F.sort_array(F.collect_list(F.struct("place", "code"))).alias("parts"))
    joined = F.translate(F.decode(F.unhex(F.array_join(F.col("parts.code"), "")), "UTF-8"), SPACE, " ")
    return parts.select("doc_id", "version", F.substring(joined, F.lit(2), F.length(joined)).alias("text"))


def default_model() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document of a corpus."""
    return encode_texts(spark.read.parquet(table_path(folder, "documents")), read_pieces(spark, default_model())).drop("version")
