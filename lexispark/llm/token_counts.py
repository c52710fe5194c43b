"""Token counts of texts under a byte-level byte-pair tokenizer, without encoding them one by one.

Texts are cut into pre-tokens, mostly words with the space before them, and no merge crosses those.
Pre-tokens not counted before are held together as one ragged array of symbols. Each round finds the
merge of lowest rank in every pre-token and applies it everywhere at once, until none is left; the
symbols that remain are the tokens.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lexispark.sources.catalog import table_path

CONTEXT_TOKENS = 1024

# The split pattern of the byte-level pre-tokenizer.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# Characters up to here have the same class in every version of Unicode in use.
_SETTLED = regex.compile(r"[^\x00-԰]")
_BEFORE_SPACE = regex.compile(r"(?<=\S)(?=\s)")

PIECE_CHARS = 1 << 20
# Counts remembered per task, of pre-tokens of at most so many characters. Neither changes a result.
REMEMBERED = 1 << 19
REMEMBERED_CHARS = 40
_NONE = np.iinfo(np.int64).max


class MergeTable:
    """The merges of a tokenizer file, looked up for whole arrays of neighbouring symbols."""

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)["model"]
        vocab = model["vocab"]
        merges = [x.split(" ") if isinstance(x, str) else x for x in model["merges"]]
        # Bytes that print stand for themselves in the vocabulary, the others for U+0100 and after.
        printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        letters = {b: chr(b) for b in printed}
        letters |= {b: chr(0x100 + i) for i, b in enumerate(sorted(set(range(256)) - set(printed)))}
        self.of_byte = np.array([vocab[letters[b]] for b in range(256)], np.int64)
        pairs = np.array([(vocab[a] << 32) | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks = pairs[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair of symbols, or the largest integer if there is none."""
        pairs = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.ranks[at], _NONE)

    def count(self, words: list[bytes]) -> np.ndarray:
        """Tokens of each of some non-empty pre-tokens."""
        counts = np.zeros(len(words), np.int64)
        sizes = np.array([len(w) for w in words], np.int64)
        word = np.arange(len(words))
        symbols = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        ranks = np.append(self.rank(symbols[:-1], symbols[1:]), _NONE)
        while len(word):
            ends = np.cumsum(sizes)
            ranks[ends - 1] = _NONE
            lowest = np.minimum.reduceat(ranks, ends - sizes)
            done = lowest == _NONE
            if done.any():
                counts[word[done]] = sizes[done]
                stay = np.repeat(~done, sizes)
                symbols, ranks = symbols[stay], ranks[stay]
                word, sizes, lowest = word[~done], sizes[~done], lowest[~done]
                if not len(word):
                    break
            chosen = np.flatnonzero(ranks == np.repeat(lowest, sizes))
            # In a run of equal symbols the pairs overlap: every second one counts, from the left.
            run = np.append(True, np.diff(chosen) > 1)
            place = np.arange(len(chosen))
            chosen = chosen[(place - np.maximum.accumulate(np.where(run, place, 0))) % 2 == 0]
            owner = np.searchsorted(np.cumsum(sizes), chosen, "right")
            symbols[chosen] = self.merged[ranks[chosen]]
            stay = np.ones(len(symbols), bool)
            stay[chosen + 1] = False
            symbols, ranks = symbols[stay], ranks[stay]
            chosen = chosen - np.arange(len(chosen))
            sizes = sizes - np.bincount(owner, minlength=len(sizes))
            changed = np.concatenate([chosen, np.maximum(chosen - 1, 0)])
            changed = changed[changed < len(symbols) - 1]
            ranks[changed] = self.rank(symbols[changed], symbols[changed + 1])
        return counts


class TokenCounter:
    """Counts tokens of texts and remembers those of short pre-tokens."""

    def __init__(self, tokenizer_json: str):
        self.merges = MergeTable(tokenizer_json)
        self.splitter = Tokenizer.from_str(tokenizer_json).pre_tokenizer
        added = [x["content"] for x in json.loads(tokenizer_json)["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True))) or r"(?!)")
        self.known: dict[str, int] = {}
        self.agreed: dict[str, bool] = {}

    def _agrees(self, char: str) -> bool:
        """Whether the pattern here puts a character into the same class as the library does."""
        if char not in self.agreed:
            probe = f"a{char}1{char}!{char}{char}"
            self.agreed[char] = [x[1] for x in self.splitter.pre_tokenize_str(probe)] == [m.span() for m in PRE_TOKEN.finditer(probe)]
        return self.agreed[char]

    def _split(self, text: str) -> list[str]:
        if all(map(self._agrees, set(_SETTLED.findall(text)))):
            return PRE_TOKEN.findall(text)
        return [text[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(text)]

    def _pieces(self, text: str) -> Iterator[list[str]]:
        """Pre-tokens of a text, a bounded part of it at a time; none crosses from text to white space."""
        first = 0
        while first < len(text):
            cut = _BEFORE_SPACE.search(text, first + PIECE_CHARS)
            last = cut.start() if cut else len(text)
            yield self._split(text[first:last])
            first = last

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text; a special string inside a text is one token."""
        totals = np.zeros(len(texts), np.int64)
        waiting: list[tuple[int, list[str]]] = []
        held = 0
        for i, text in enumerate(texts):
            parts = self.special.split(text)
            totals[i] += len(parts) - 1
            for part in parts:
                for words in self._pieces(part):
                    waiting.append((i, words))
                    held += len(words)
                    if held > PIECE_CHARS // 4:
                        self._add(totals, waiting)
                        waiting, held = [], 0
        self._add(totals, waiting)
        return totals

    def _add(self, totals: np.ndarray, waiting: list[tuple[int, list[str]]]) -> None:
        new = list(set().union(*(words for _, words in waiting)).difference(self.known))
        if new:
            self.known.update(zip(new, self.merges.count([w.encode() for w in new]).tolist()))
        for i, words in waiting:
            totals[i] += sum(map(self.known.__getitem__, words))
        if len(self.known) > REMEMBERED:
            self.known = {}
        elif new:
            for word in new:
                if len(word) > REMEMBERED_CHARS:
                    del self.known[word]


def count_tokens(documents: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id_column, n_bytes, n_tokens)`` of every row of ``documents``, whole texts, no shuffle.

    ``tokenizer_file`` is a JSON file of the tokenizers library with a byte-level byte-pair model. Counts
    equal the library's without added begin or end tokens. A null or empty text has no bytes and no
    tokens. Repeated rows and null ids are counted like any other; other columns are not looked at.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(tokenizer_json)
        for batch in batches:
            texts = pc.fill_null(batch["text"], "")
            tokens = np.zeros(len(texts), np.int64)
            for first in range(0, len(texts), 256):
                tokens[first:first + 256] = counter.count(texts.slice(first, 256).to_pylist())
            sizes = pc.binary_length(texts).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch["id"], sizes, pa.array(tokens)], ["id", "n_bytes", "n_tokens"])

    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(count, "id long, n_bytes long, n_tokens long").withColumnRenamed("id", id_column)


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_token_counts(spark: SparkSession, folder: str, context_tokens: int = CONTEXT_TOKENS) -> DataFrame:
    """Bytes and tokens of every document of a corpus, and whether it has more tokens than a context holds."""
    counts = count_tokens(spark.read.parquet(table_path(folder, "documents")), default_tokenizer())
    return counts.withColumn("over_limit", F.col("n_tokens") > context_tokens)
