"""Packing tokenized documents into training sequences of several context sizes.

Documents go to the tier of the smallest context size that holds them. Long windows are packed first:
each starts with the longest document of its tier, and its gap is filled with the largest shorter
documents that fit, then with the beginning of one more. So every window is full except the last one
of a task. Each tier's windows are numbered into step groups of equal token counts.
"""

from __future__ import annotations

import os
from bisect import bisect_right, insort
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lexispark.llm.text_arrays import LOWER, SEPARATOR, TextChunk, chunks
from lexispark.sources.catalog import table_path

CONTEXTS = (512, 1024, 2048, 4096)
STEP_TOKENS = 32 * 4096
END_OF_DOCUMENT = 2
CACHED_WORDS = 1_000_000
CHUNK_BYTES = 3 << 20
POOL_TOKENS = 1 << 20
# A special token of the tokenizer that parts words encoded in one go.
_BETWEEN = " <|startoftext|> "
# Punctuation that makes a token of its own after a word of letters.
_STOPS = frozenset(".,;:!?)")
# Below this (Latin, Greek, Cyrillic) Python and the tokenizer agree on which characters are letters.
_SHARED_LETTERS_END = "\u0530"
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, context int, step_group long"


class WordTokenizer:
    """Token ids of whole texts, encoding each different word once.

    For tokenizers that drop white space and never join characters across it, so that a text's ids
    are those of its words in order.
    """

    def __init__(self, path: str):
        self.encoder = Tokenizer.from_file(path)
        self.between = self.encoder.token_to_id(_BETWEEN.strip())
        vocabulary = self.encoder.get_vocab()
        self.final = np.zeros(max(vocabulary.values()) + 1, bool)
        self.final[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        normalizer = self.encoder.normalizer
        self.lowers = normalizer is not None and normalizer.normalize_str(ascii_uppercase) == ascii_lowercase
        self.marks = np.zeros(256, bool)
        self.marks[[token.content.encode()[0] for token in self.encoder.get_added_tokens_decoder().values()]] = True
        self.hashes, self.starts, self.sizes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _word_hashes(self, chunk: TextChunk) -> np.ndarray:
        """Equal for words that have the same ids: A-Z count as a-z if the tokenizer lower-cases.

        Not so in words that may hold a special token, which is found before lower-casing.
        """
        if not self.lowers:
            return chunk.word_hashes()
        hashes, marks = chunk.word_hashes(LOWER), np.flatnonzero(self.marks[chunk.data])
        marks = marks[~SEPARATOR[chunk.data[marks]]]
        if len(marks):
            special = np.unique(np.searchsorted(chunk.starts, marks, "right") - 1)
            hashes[special] = chunk.word_hashes()[special]
        return hashes

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.encoder.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _cut(self, words: list[str], n_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of some words encoded in one go, and where each word's ids start and stop.

        ``n_ends`` tells the least number of word-final tokens per word, or is zero if that is unknown. If
        the total is no larger, each word has exactly that many. Else a special token parts the words.
        """
        if n_ends[0]:
            ids = self._encode(" ".join(words))
            ends = np.flatnonzero(self.final[ids]) + 1
            if len(ends) == n_ends.sum():
                stops = ends[np.cumsum(n_ends) - 1]
                return ids, np.concatenate([[0], stops[:-1]]), stops
        ids = self._encode(_BETWEEN.join([*words, ""]))
        marks = np.flatnonzero(ids == self.between)
        if len(marks) == len(words):
            return ids, np.concatenate([[0], marks[:-1] + 1]), marks
        tokens = [self._encode(word) for word in words]  # a word holds the mark itself
        stops = np.cumsum([len(x) for x in tokens])
        return np.concatenate(tokens), np.concatenate([[0], stops[:-1]]), stops

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        if len(self.hashes) + len(hashes) > CACHED_WORDS:
            self.hashes, self.starts, self.sizes, self.ids = self.hashes[:0], self.starts[:0], self.sizes[:0], self.ids[:0]
        n_ends = np.array([
            0 if max(x) >= _SHARED_LETTERS_END else 1 if x.isalpha() else 2 if x[-1] in _STOPS and x[:-1].isalpha() else 0
            for x in words
        ])
        starts, sizes, found, total = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), [self.ids], len(self.ids)
        for group in (np.flatnonzero(n_ends), np.flatnonzero(n_ends == 0)):
            for i in range(0, len(group), 4000):
                part = group[i:i + 4000]
                ids, first, stop = self._cut([words[k] for k in part.tolist()], n_ends[part])
                starts[part], sizes[part] = total + first, stop - first
                found.append(ids)
                total += len(ids)
        at = np.searchsorted(self.hashes, hashes)
        self.starts, self.sizes = np.insert(self.starts, at, starts), np.insert(self.sizes, at, sizes)
        self.hashes, self.ids = np.insert(self.hashes, at, hashes), np.concatenate(found)

    def encode(self, chunk: TextChunk) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a chunk one after another, and where each text's ids begin."""
        if not len(chunk.starts):
            return np.zeros(0, np.uint32), np.zeros(len(chunk) + 1, np.int64)
        different, first, which = np.unique(self._word_hashes(chunk), return_index=True, return_inverse=True)
        known = np.isin(different, self.hashes, assume_unique=True)
        if not known.all() and len(self.hashes) + (~known).sum() > CACHED_WORDS:
            known[:] = False
        if not known.all():
            data = chunk.data.tobytes()
            new = first[~known]
            self._learn(different[~known], [data[a:b].decode() for a, b in zip(chunk.starts[new].tolist(), chunk.ends[new].tolist())])
        at = np.searchsorted(self.hashes, different)
        starts, sizes = self.starts[at][which], self.sizes[at][which]
        ends = np.cumsum(sizes)
        ids = self.ids[np.arange(ends[-1]) + np.repeat(starts - (ends - sizes), sizes)]
        return ids, np.concatenate([[0], ends])[chunk.bounds]


class Packer:
    """Packs pieces of documents into full windows, holding back a bounded pool for later."""

    def __init__(self, part: int):
        self.base, self.sequences, self.windows = part << 32, 0, [0] * len(CONTEXTS)
        self.tiers: list[list[tuple]] = [[] for _ in CONTEXTS]
        self.held, self.order, self.rows = 0, 0, []

    def add(self, doc: int | None, ids: np.ndarray) -> None:
        """Take a document: full windows leave at once, the rest waits in its tier."""
        start, total = 0, len(ids)
        while total - start >= CONTEXTS[-1]:
            self._write([(doc, start, ids[start:start + CONTEXTS[-1]], total)], len(CONTEXTS) - 1)
            start += CONTEXTS[-1]
        if start < total:
            self._hold((doc, start, ids[start:].copy(), total))

    def _hold(self, piece: tuple) -> None:
        size = len(piece[2])
        tier = next(i for i, context in enumerate(CONTEXTS) if size <= context)
        self.order += 1
        insort(self.tiers[tier], (size, self.order, piece))
        self.held += size

    def _take(self, tier: int, at: int) -> tuple:
        size, _, piece = self.tiers[tier].pop(at)
        self.held -= size
        return piece

    def pack(self, last: bool = False) -> None:
        """Fill windows, the longest first, while there are enough tokens for them."""
        for tier in reversed(range(len(CONTEXTS))):
            while self.tiers[tier] and self._enough(tier):
                window, gap = [self._take(tier, -1)], CONTEXTS[tier]
                gap -= len(window[0][2])
                for other in reversed(range(tier + 1)):
                    while gap and (at := bisect_right(self.tiers[other], (gap, self.order + 1))):
                        window.append(self._take(other, at - 1))
                        gap -= len(window[-1][2])
                if gap:
                    longest = next(i for i in range(tier + 1) if self.tiers[i])
                    doc, start, ids, total = self._take(longest, 0)
                    window.append((doc, start, ids[:gap], total))
                    self._hold((doc, start + gap, ids[gap:], total))
                self._write(window, tier)
        if last:
            window, gap = [], CONTEXTS[-1]
            for piece in [x[2] for tier in self.tiers for x in tier]:
                doc, start, ids, total = piece
                while len(ids):
                    window.append((doc, start, ids[:gap], total))
                    start, ids, gap = start + len(window[-1][2]), ids[gap:], gap - len(window[-1][2])
                    if not gap:
                        self._write(window, len(CONTEXTS) - 1)
                        window, gap = [], CONTEXTS[-1]
            if window:
                self._write(window, len(CONTEXTS) - 1)

    def _enough(self, tier: int) -> bool:
        """Whether the documents that fit this tier fill another of its windows."""
        total = 0
        for size, _, _ in (x for shorter in self.tiers[tier::-1] for x in reversed(shorter)):
            total += size
            if total >= CONTEXTS[tier]:
                return True
        return False

    def _write(self, window: list[tuple], tier: int) -> None:
        group = self.base | tier << 28 | self.windows[tier] * CONTEXTS[tier] // STEP_TOKENS
        offset = 0
        for doc, start, ids, total in window:
            self.rows.append((doc, start, len(ids), ids.tobytes(), total, self.base | self.sequences, offset, CONTEXTS[tier], group))
            offset += len(ids)
        self.sequences += 1
        self.windows[tier] += 1

    def batch(self, schema: pa.Schema) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        return pa.RecordBatch.from_arrays([pa.array(x, field.type) for x, field in zip(zip(*rows), schema)], schema=schema)


_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
     ("sequence_id", pa.int64()), ("offset", pa.int64()), ("context", pa.int32()), ("step_group", pa.int64())]
)
_TOKENIZERS: dict[str, WordTokenizer] = {}


def pack_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Pieces of documents with their place in a sequence; ``ids`` holds 4 little-endian bytes a token.

    Every document ends with ``END_OF_DOCUMENT``; a null or empty text is only that. Each token lies in
    exactly one piece. A sequence is as long as its ``context``, or shorter if it is the last of its
    task, which no other task has to wait for: packing needs no shuffle and holds at most
    ``POOL_TOKENS`` tokens besides the texts being read. ``tokenizer`` is a file that every executor
    has. Rows that repeat an id, or have none, are packed like any other.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _TOKENIZERS:
            _TOKENIZERS[tokenizer] = WordTokenizer(tokenizer)
        encoder = _TOKENIZERS[tokenizer]
        packer = Packer(TaskContext.get().partitionId())
        end = np.array([END_OF_DOCUMENT], np.uint32)
        for batch in batches:
            for chunk in chunks(batch["text"], CHUNK_BYTES):
                ids, bounds = encoder.encode(chunk)
                docs = batch["doc_id"].slice(chunk.first, len(chunk)).to_pylist()
                for doc, a, b in zip(docs, bounds.tolist(), bounds[1:].tolist()):
                    packer.add(doc, np.concatenate([ids[a:b], end]))
                if packer.held > POOL_TOKENS:
                    packer.pack()
                if packer.rows:
                    yield packer.batch(_SCHEMA)
        packer.pack(last=True)
        if packer.rows:
            yield packer.batch(_SCHEMA)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECES)


def default_tokenizer() -> str:
    """The word-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of a packed corpus, with a CRC-32 of its token bytes in place of them."""
    pieces = pack_documents(spark.read.parquet(table_path(folder, "documents")), default_tokenizer())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
