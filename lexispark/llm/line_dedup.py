"""Fuzzy line deduplication: of lines that repeat with small edits, the corpus keeps one.

An edited word changes only the few runs of adjacent words that it is part of. So in any fixed order of all
runs, two lines with as many edits as allowed share one of their first runs, if enough of them are taken.
These runs are a line's keys, and no pair of alike lines is missed. Runs of long words come first, as they
are rare. Whether lines that share a key are alike is then decided on their words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexispark.llm.components import connected_components
from lexispark.llm.linking import broadcast_if_small, confirm_candidates, stored_columns, with_document
from lexispark.llm.text_arrays import LOWER, chunks, mix, windows
from lexispark.operators.ordering import ensure_checkpoint_dir
from lexispark.sources.catalog import table_path

MIN_WORDS = 5
SIMILARITY = 0.9
LONGEST_RUN = 3
KEYS_AT_ONCE = 1 << 19
KEYS_IN_GROUP = 1 << 19
GROUP_BYTES = 4 << 20
FEW_LINES = 32
BLOCK_LINES = 1024
PAIRS_AT_ONCE = 1 << 16
ROWS_TOGETHER = 1 << 17


def most_edits(words: np.ndarray, similarity: float) -> np.ndarray:
    """How many words of a line of so many may need an edit."""
    return np.floor((1 - similarity) * words + 1e-9).astype(np.int64)


def most_edits_of_any(words: np.ndarray, similarity: float) -> np.ndarray:
    """How many edits may lie between a line of so many words and any other line, also a longer one."""
    return most_edits(words / similarity, similarity)


def run_width(similarity: float) -> int:
    """Words in a run, so that edits, as many as allowed, leave at least one run of every line whole."""
    words = np.arange(MIN_WORDS, 1000)
    width = int(np.min(words // (most_edits_of_any(words, similarity) + 1)))
    if not width:
        raise ValueError(f"lines with a similarity of {similarity} can have no word in common")
    return min(width, LONGEST_RUN)


def line_keys(words: np.ndarray, sizes: np.ndarray, counts: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """The keys of lines of ``counts`` words, given by hash and size in bytes, and the number of each key's line.

    A run that occurs again in its line is a run of its own, so that repetitive lines have enough of them.
    """
    width = run_width(similarity)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    runs, first = windows(words, bounds, width, short=False)
    line = np.repeat(np.arange(len(counts)), np.diff(first))
    at = np.arange(len(runs)) + (bounds - first)[line]
    size = np.concatenate([[0], np.cumsum(sizes)])
    short = 255 - np.minimum(size[at + width] - size[at], 255)
    runs = short.astype(np.uint64) << np.uint64(56) | runs >> np.uint64(8)
    order = np.argsort(runs)
    runs = runs[order[np.argsort(line[order].astype(np.uint16 if len(counts) <= 65536 else np.int64), kind="stable")]]
    place = np.arange(len(runs))
    new = np.append(True, (runs[1:] != runs[:-1]) | (line[1:] != line[:-1]))[:len(runs)]
    again = place - np.maximum.accumulate(np.where(new, place, 0))
    chosen = place - first[line] <= (width * most_edits_of_any(counts, similarity))[line]
    return mix(runs[chosen] + again[chosen].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), line[chosen]


def line_marks(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A number per line that tells most unlike lines apart: its count of words, and 48 bits that each word flips one of."""
    bits = np.uint64(1) << (np.uint64(16) + words % np.uint64(48))
    return np.bitwise_xor.reduceat(bits, np.cumsum(counts) - counts) | np.minimum(counts, 65535).astype(np.uint64)


def long_marks(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per line 1,024 bits, each flipped by some of the words; they tell long lines apart, too."""
    line = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    bits = np.zeros((len(bounds) - 1) * 16, np.uint64)
    np.bitwise_xor.at(bits, line * 16 + (words >> np.uint64(6) & np.uint64(15)).astype(np.int64), np.uint64(1) << (words & np.uint64(63)))
    return bits.reshape(-1, 16)


def may_be_alike(a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
    """Whether lines with these marks can be alike: an edit changes the count by one at most, and two bits."""
    x, y = (a & np.uint64(65535)).astype(np.int64), (b & np.uint64(65535)).astype(np.int64)
    most = most_edits(np.maximum(x, y), similarity)
    return (np.abs(x - y) <= most) & (np.bitwise_count((a ^ b) >> np.uint64(16)) <= 2 * most)


def word_edits(a: list, b: list) -> int:
    """Fewest words to insert, drop or replace to turn one line into the other (bit-parallel)."""
    if not a:
        return len(b)
    places: dict = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full, top = (1 << len(a)) - 1, 1 << (len(a) - 1)
    up, down, edits = full, 0, len(a)
    for word in b:
        same = places.get(word, 0)
        across = (((same & up) + up) ^ up) | same
        more, less = (down | ~(across | up)) & full, up & across
        edits += bool(more & top) - bool(less & top)
        more, less = (more << 1 | 1) & full, less << 1 & full
        level = same | down
        up, down = (less | ~(level | more)) & full, more & level
    return edits


def alike(a: np.ndarray, b: np.ndarray, similarity: float) -> bool:
    """Whether at most ``1 - similarity`` of the longer line's words need an edit; lines are arrays of word hashes."""
    most = int(most_edits(np.array(max(len(a), len(b))), similarity))
    if abs(len(a) - len(b)) > most:
        return False
    if len(a) == len(b) and np.count_nonzero(a != b) <= most:
        return True
    short = min(len(a), len(b))
    apart = np.flatnonzero(a[:short] != b[:short])
    first = int(apart[0]) if len(apart) else short
    apart = np.flatnonzero(a[len(a) - short + first:][::-1] != b[len(b) - short + first:][::-1])
    last = int(apart[0]) if len(apart) else short - first
    return word_edits(a[first:len(a) - last].tolist(), b[first:len(b) - last].tolist()) <= most


def differ_in_few_places(words: list[np.ndarray], a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
    """Whether lines a and b have equally many words, and so few of them differ where they stand that the lines are alike."""
    sizes = np.array([len(x) for x in words], np.int64)
    found = (sizes[a] == sizes[b]) & (sizes[a] > 0)
    if found.any():
        left, right = (np.concatenate([words[i] for i in x[found].tolist()]) for x in (a, b))
        counts = sizes[a[found]]
        found[found] = np.add.reduceat(left != right, np.cumsum(counts) - counts, dtype=np.int64) <= most_edits(counts, similarity)
    return found


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text the place, hash and length of its lines with enough words."""
    for batch in batches:
        for chunk in chunks(batch["text"]):
            text, number, _, counts = chunk.lines()
            whole, enough = chunk.line_hashes(counts, chunk.word_hashes(LOWER)), counts >= MIN_WORDS
            own = pa.array(chunk.first + text[enough])
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(own), batch["version"].take(own), pa.array(number[enough], pa.int32()), pa.array(whole[enough].view(np.int64)), pa.array(counts[enough], pa.int32())],
                ["id", "version", "line", "hash", "n_words"],
            )


def _different(rows: np.ndarray) -> np.ndarray:
    """Each row of numbers once."""
    rows = rows[np.lexsort(rows.T)]
    return rows[np.append(True, (rows[1:] != rows[:-1]).any(axis=1))[:len(rows)]]


def _candidates(rows: DataFrame, keys: int, similarity: float) -> DataFrame:
    """``(id, first, mark, key)``: pairs of hashes of lines that share a key and may be alike, with the mark of ``id``.

    Of a key with more than ``FEW_LINES`` lines only pairs with its smallest line are listed, and beside them each of
    its other lines, with ``key`` and without ``first``. Keys are by far the most data here. So they travel as
    plain numbers, many to a row, and only once, to groups of a bounded size however many ``keys`` there are.
    """
    parts = keys // KEYS_IN_GROUP + 1

    def deal(found: list[np.ndarray]) -> pa.RecordBatch:
        keyed = np.concatenate(found)
        part = (keyed[:, 0] % np.uint64(parts)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        used, first = np.unique(part[order], return_index=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array([x.tobytes() for x in np.split(keyed[order], first[1:])], pa.binary())], ["part", "keyed"]
        )

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[np.ndarray] = []
        for batch in batches:
            for chunk in chunks(batch["text"]):
                _, _, _, counts = chunk.lines()
                words = chunk.word_hashes(LOWER)
                whole = chunk.line_hashes(counts, words)
                chosen = np.zeros(len(counts), bool)
                chosen[np.unique(whole, return_index=True)[1]] = True
                chosen &= (counts >= MIN_WORDS) & (most_edits_of_any(counts, similarity) > 0)
                if not chosen.any():
                    continue
                inside, own = np.repeat(chosen, counts), counts[chosen]
                words = words[inside]
                keys, line = line_keys(words, (chunk.ends - chunk.starts)[inside], own, similarity)
                found.append(np.stack([keys, whole[chosen][line], line_marks(words, own)[line]], axis=1))
                if sum(map(len, found)) >= KEYS_AT_ONCE:
                    yield deal(found)
                    found = []
        if found:
            yield deal(found)

    def link(table: pa.Table) -> pa.Table:
        keyed = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in table["keyed"]]).reshape(-1, 3)
        order = np.argsort(keyed[:, 0])
        again = np.diff(keyed[order, 0]) == 0
        keyed = keyed[order[np.append(again, False) | np.append(False, again)]]
        keyed = keyed[np.lexsort((keyed[:, 1], keyed[:, 0]))]
        keyed = keyed[np.append(True, (keyed[1:, :2] != keyed[:-1, :2]).any(axis=1))[:len(keyed)]]
        key, line, mark = keyed.T
        starts = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
        sizes = np.diff(np.append(starts, len(key)))
        first, end, many = np.repeat(starts, sizes), np.repeat(starts + sizes, sizes), np.repeat(sizes > FEW_LINES, sizes)
        others = np.flatnonzero(many & (first != np.arange(len(key))))

        def near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            alike = may_be_alike(mark[a], mark[b], similarity)
            return np.stack([line[a[alike]], line[b[alike]], mark[a[alike]]], axis=1)

        pairs, few = [near(others, first[others])], np.flatnonzero(~many)
        for apart in range(1, FEW_LINES):
            few = few[few + apart < end[few]]
            pairs.append(near(few + apart, few))
        pairs = _different(np.concatenate(pairs)).view(np.int64)
        return pa.table(
            {
                "id": np.concatenate([pairs[:, 0], line[others].view(np.int64)]),
                "first": pa.array(np.concatenate([pairs[:, 1], np.zeros(len(others), np.int64)]), mask=np.arange(len(pairs) + len(others)) >= len(pairs)),
                "mark": np.concatenate([pairs[:, 2], mark[others].view(np.int64)]),
                "key": np.concatenate([np.zeros(len(pairs), np.int64), key[others].view(np.int64)]),
            }
        )

    dealt = rows.select("text").mapInArrow(describe, "part int, keyed binary").groupBy("part")
    return dealt.applyInArrow(link, "id long, first long, mark long, key long")


def _long_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The long marks of lines, by ``id``."""
    for batch in batches:
        for chunk in chunks(batch["text"]):
            bits = long_marks(chunk.word_hashes(LOWER), chunk.bounds)
            yield pa.RecordBatch.from_arrays([batch["id"].slice(chunk.first, len(chunk)), pa.array([x.tobytes() for x in bits], pa.binary())], ["id", "bits"])


def _long_marks_alike(bits: np.ndarray, counts: np.ndarray, a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
    """Whether lines a and b can be alike by their long marks; the lowest 16 bits of ``counts`` are their counts of words."""
    most = most_edits(np.maximum(counts[a] & np.uint64(65535), counts[b] & np.uint64(65535)), similarity)
    return np.bitwise_count(bits[a] ^ bits[b]).sum(axis=1) <= 2 * most


class _Chains:
    """Joins numbered lines into chains, and tells which joins were needed."""

    def __init__(self, count: int):
        self.chain, self.members = np.arange(count), {}

    def join(self, line: int, others: np.ndarray) -> np.ndarray:
        """Put ``others`` into the chain of ``line``; returns one of them for each chain that was another before."""
        own = self.chain[line]
        chains, at = np.unique(self.chain[others], return_index=True)
        new = chains != own
        for chain in chains[new].tolist():
            moved = self.members.pop(chain, [chain])
            self.chain[moved] = own
            self.members.setdefault(own, [own]).extend(moved)
        return others[at[new]]


def _candidates_apart(shared: DataFrame, linked: DataFrame, with_text: Callable[[DataFrame], DataFrame], similarity: float) -> DataFrame:
    """``(id, first)``: pairs that chain up all lines that share a key in ``shared``, may be alike, and are not ``linked`` yet.

    Of lines that may all be alike, such as many copies of one with small edits, only as many pairs are given as
    chain them up, not each with each. Keys whose lines are all linked by now are finished. The lines of others
    meet in blocks of bounded size.
    """
    placed = shared.select("key", "id", "mark").join(linked, "id", "left").withColumn("component", F.coalesce("component", "id"))
    counts = placed.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.ceil(F.count("*") / BLOCK_LINES).alias("n"))
    unfinished = placed.join(counts.where("x != y").drop("x", "y"), "key").withColumn("own", F.pmod(F.xxhash64("id"), "n")).checkpoint()
    groups = unfinished.count() // ROWS_TOGETHER + 1
    marks = with_text(unfinished.select("id").distinct()).select("id", "text").mapInArrow(_long_marks, "id long, bits binary")
    met = unfinished.join(marks, "id").withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)))
    met = met.withColumn("a", F.least("own", "with")).withColumn("b", F.greatest("own", "with")).withColumn("group", F.pmod(F.xxhash64("key"), F.lit(groups)))

    def pair(table: pa.Table) -> pa.Table:
        crossed = table["a"][0] != table["b"][0]
        ids, component, own, key = (table[c].to_numpy() for c in ("id", "component", "own", "key"))
        order = np.argsort(key, kind="stable")
        component, own, key, mark = component[order], own[order], key[order], table["mark"].to_numpy().view(np.uint64)[order]
        ids, place, line = np.unique(ids, return_index=True, return_inverse=True)
        bits = np.frombuffer(b"".join(table["bits"].take(pa.array(place)).to_pylist()), np.uint64).reshape(-1, 16)
        line, ends, chains, found = line[order], np.searchsorted(key, key, "right"), _Chains(len(ids)), [np.zeros((0, 2), np.int64)]
        counts = np.zeros(len(ids), np.uint64)
        counts[line] = mark
        i = 0
        while i < len(key):
            end = ends[i]
            rows = slice(i, min(end, i + PAIRS_AT_ONCE // (end - i) + 1))
            near = (component[rows, None] != component[i:end]) & (np.arange(i, rows.stop)[:, None] < np.arange(i, end))
            near &= chains.chain[line[rows], None] != chains.chain[line[i:end]]
            if crossed:
                near &= own[rows, None] != own[i:end]
            a, b = line[i + np.stack(np.nonzero(near & may_be_alike(mark[rows, None], mark[i:end], similarity)))]
            alike = _long_marks_alike(bits, counts, a, b, similarity)
            a, b = a[alike], b[alike]
            for one, others in zip(a[np.flatnonzero(np.diff(a, prepend=-1))], np.split(b, np.flatnonzero(np.diff(a)) + 1)):
                joined = chains.join(one, others)
                found.append(np.stack([ids[joined], np.full(len(joined), ids[one])], axis=1))
            i = rows.stop
        return pa.table(dict(zip(("id", "first"), np.concatenate(found).T)))

    columns = met.select("group", "a", "b", "key", "own", "id", "mark", "component", "bits")
    return columns.groupBy("group", "a", "b").applyInArrow(pair, "id long, first long")


def _coded(texts: pa.ChunkedArray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Of each line the hashes of its words, its long marks, and its count of words."""
    words, bits = [], []
    for chunk in chunks(texts):
        hashes = chunk.word_hashes(LOWER)
        words += [hashes[a:b] for a, b in zip(chunk.bounds, chunk.bounds[1:])]
        bits.append(long_marks(hashes, chunk.bounds))
    return words, np.concatenate(bits), np.minimum([len(x) for x in words], 65535).astype(np.uint64)


def word_tallies(words: list[np.ndarray]) -> np.ndarray:
    """Per line how many of its words fall into each of 1,024 bins."""
    return np.stack([np.bincount((x & np.uint64(1023)).astype(np.int64), minlength=1024) for x in words]).astype(np.int32)


def alike_groups(texts: pa.Array, similarity: float) -> np.ndarray:
    """For each of some lines the index of the first one that it is alike with, through others if need be."""
    words, bits, counts = _coded(texts)
    group, tallies = np.full(len(words), -1), word_tallies(words)
    for first in range(len(words)):
        if group[first] < 0:
            group[first], front = first, [first]
            while front:
                line, others = front.pop(), np.flatnonzero(group < 0)
                others = others[_long_marks_alike(bits, counts, line, others, similarity)]
                more = tallies[others] - tallies[line]
                missing = np.maximum(np.maximum(more, 0).sum(axis=1), np.maximum(-more, 0).sum(axis=1))
                others = others[missing <= most_edits(np.maximum(counts[others], counts[line]), similarity)]
                found = [i for i in others.tolist() if alike(words[line], words[i], similarity)]
                group[found] = first
                front += found
    return group


def _links(candidates: DataFrame, with_text: Callable[[DataFrame], DataFrame], similarity: float) -> DataFrame:
    """The candidate pairs ``(id, first)`` whose lines are alike.

    Pairs travel in groups of about ``GROUP_BYTES`` of text. A first line with more partners than that is sent along
    with each part of them.
    """
    sized = candidates.select("id", "first", (F.col("mark").bitwiseAND(65535) * 8).alias("size")).distinct()
    sized = stored_columns(sized)
    total = sized.agg(F.sum("size")).first()[0] or 0
    groups = 2 * total // GROUP_BYTES + 1
    loads = sized.groupBy("first").agg(F.ceil(4 * F.sum("size") / GROUP_BYTES).alias("loads"))
    partners = sized.join(loads, "first").select("first", "id", F.pmod(F.xxhash64("id"), "loads").alias("load"))
    firsts = loads.select("first", F.col("first").alias("id"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("loads") - 1)).alias("load"))
    placed = partners.unionByName(firsts).withColumn("group", F.pmod(F.xxhash64("first", "load"), F.lit(groups)))

    def compare(table: pa.Table) -> pa.Table:
        ids, firsts = table["id"].to_numpy(), table["first"].to_numpy()
        words, bits, counts = _coded(table["text"])
        place = {firsts[i]: i for i in np.flatnonzero(ids == firsts)}
        others = np.flatnonzero(ids != firsts)
        own = np.array([place[x] for x in firsts[others]], np.int64)
        near = _long_marks_alike(bits, counts, own, others, similarity)
        own, others = own[near], others[near]
        found = differ_in_few_places(words, own, others, similarity)
        shifted = [i for first, i in zip(own[~found], others[~found]) if alike(words[first], words[i], similarity)]
        linked = np.concatenate([others[found], np.array(shifted, np.int64)])
        return pa.table({"id": ids[linked].astype(np.int64), "first": firsts[linked].astype(np.int64)})

    return with_text(placed).select("group", "first", "id", "text").groupBy("group").applyInArrow(compare, "id long, first long").checkpoint()


def repeated_lines(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``(doc_id, version, line)``, counted from 0, of every line that repeats or nearly repeats an earlier one.

    Of each group of alike lines the first occurrence, by ``doc_id``, ``version`` and place, is not listed.
    ``version`` is a hash of the text, which tells apart rows that repeat an id; rows that repeat both
    count as one document.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    text = F.col("text").cast("string")
    rows = documents.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64(text).alias("version"), text.alias("text")).where("id is not null")
    lines = stored_columns(rows.mapInArrow(_describe, "id long, version long, line int, hash long, n_words int"))
    place = F.struct("id", "version", "line")

    words = lines.agg(F.sum("n_words")).first()[0] or 0
    candidates = stored_columns(_candidates(rows, int(words * run_width(similarity) * (1 / similarity - 1)), similarity))
    used = candidates.select(F.explode(F.array("id", "first")).alias("hash")).distinct()
    firsts = stored_columns(lines.join(used, "hash").groupBy("hash").agg(F.min(place).alias("at"), F.max("n_words").alias("n_words")).select("hash", "at.*", "n_words"))

    def with_text(placed: DataFrame) -> DataFrame:
        at = firsts.drop("n_words").join(placed.select(F.col("id").alias("hash")).distinct(), "hash")
        split = rows.select("id", "version", F.posexplode(F.split("text", "\n")).alias("line", "text"))
        texts = split.join(broadcast_if_small(at), ["id", "version", "line"]).select(F.col("hash").alias("id"), "text")
        return placed.join(texts.dropDuplicates(["id"]), "id")

    links = _links(candidates.where("first is not null"), with_text, similarity)
    linked = connected_components(links, "id", "first")
    shared = candidates.where("first is null")
    if not shared.isEmpty():
        apart = _candidates_apart(shared, linked, with_text, similarity).checkpoint()
        sizes = firsts.select(F.col("hash").alias("id"), (8 * F.col("n_words")).alias("size"))
        more = confirm_candidates(apart, sizes, with_text, partial(alike_groups, similarity=similarity))
        linked = connected_components(linked.unionByName(more), "id", "component")
    linked = linked.select(F.col("id").alias("hash"), "component")
    several = lines.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash").unionByName(linked.select("hash")).distinct()
    found = lines.join(several, "hash").join(linked, "hash", "left").withColumn("component", F.coalesce("component", "hash"))
    first = found.groupBy("component").agg(F.min(place).alias("first"))
    return found.join(first, "component").where(place != F.col("first")).select(F.col("id").alias("doc_id"), "version", "line").distinct()


def without_repeated_lines(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``documents`` with ``n_dropped`` more: texts keep one occurrence of each group of alike lines.

    Lines end at ``\\n``. Lines of fewer than ``MIN_WORDS`` words, such as brackets or short
    headings, always stay, and so do all lines of rows without text or ``doc_id``. A text can end up empty.
    Rows that repeat an id lose only lines of their own text. A column ``n_dropped`` of ``documents`` is replaced.
    """
    dropped = repeated_lines(documents, similarity).groupBy("doc_id", "version").agg(F.collect_set("line").alias("lines"))
    kept = F.filter(F.split("document.text", "\n"), lambda _, i: ~F.array_contains("lines", i))
    text = F.when(F.col("lines").isNull(), F.col("document.text")).otherwise(F.array_join(kept, "\n")).alias("text")
    columns = [text if name == "text" else F.col("document")[name].alias(name) for name in documents.columns if name != "n_dropped"]
    return with_document(documents).join(dropped, ["doc_id", "version"], "left").select(*columns, F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_dropped"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The whole corpus with every repeated or nearly repeated line kept once."""
    return without_repeated_lines(spark.read.parquet(table_path(folder, "documents")))
