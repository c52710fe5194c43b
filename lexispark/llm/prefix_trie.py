"""The trie of all conversation openings, built by halving depths as a van Emde Boas layout does.

Turns are cut at half the greatest depth. Everything that begins alike up to the cut gets one name, so
the upper halves form one trie and what follows each named prefix forms a forest of lower tries. All of
them are cut again, in one step for a whole level, until single turns are left: these are the nodes. A
trie of depth d takes about log2(d) steps, and however many conversations share an opening, each step
handles it once. Totals of subtrees go back up the same cuts: the roots of lower tries are added to the
node that they hang from, again for a whole level at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexispark.operators.ordering import ensure_checkpoint_dir, with_position

WORD = r"[^\x20\x09-\x0D]+"
IDS_IN_STRING = 500
ROOT = bytes(16)
NO_ENDS = hashlib.sha256(b"").hexdigest()


def _name(*parts: Column | str) -> Column:
    """128 bits that stand for a sequence of names or one text."""
    return F.substring(F.unhex(F.sha2(F.concat(*parts), 256)), 1, 16)


def _placed_turns(turns: DataFrame) -> DataFrame:
    """``(conv_id, place, size, name, words)``: each turn's place from 0 and the turns of its conversation."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        _name(F.length(role).cast("string"), F.lit(":"), role, text).alias("name"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    placed = with_position(rows, ["conv_id", "turn", "name"])
    sizes = placed.groupBy("conv_id").agg(F.min("pos").alias("first"), F.count("*").alias("size"))
    return placed.join(sizes, "conv_id").select("conv_id", (F.col("pos") - F.col("first")).alias("place"), "size", "name", "words").checkpoint()


def _name_halves(placed: DataFrame, levels: int) -> tuple[list[DataFrame], DataFrame]:
    """Names for runs of turns, each made from those of its two halves, shortest runs first.

    Returns per level the table ``(name, left, right)``, and ``(conv_id, name, size)`` of whole conversations.
    """
    halves, whole = [], []
    runs = placed.select("conv_id", "place", "size", F.col("size").alias("runs"), "name")
    is_left = F.col("place") % 2 == 0
    for _ in range(levels):
        whole.append(runs.where("runs = 1").select("conv_id", "name", "size"))
        pairs = runs.where("runs > 1").groupBy("conv_id", "size", F.ceil(F.col("runs") / 2).alias("runs"), F.floor(F.col("place") / 2).alias("place")).agg(
            F.max(F.when(is_left, F.col("name"))).alias("left"), F.max(F.when(~is_left, F.col("name"))).alias("right")
        )
        runs = pairs.withColumn("name", F.coalesce(_name("left", "right"), "left")).checkpoint()
        halves.append(runs.where("right is not null").select("name", "left", "right").distinct())
    return halves, reduce(DataFrame.unionByName, [*whole, runs.where("runs = 1").select("conv_id", "name", "size")])


def _digests(members: DataFrame) -> DataFrame:
    """``(whole, ends_sha256)`` of the ids with the same ``name``, in ascending order and joined by commas.

    Ids are joined to strings where they lie after a range sort, so a name that very many share takes
    many tasks, and only its strings stream through the task that digests them.
    """

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, ids = batch["name"].to_pylist(), batch["conv_id"].to_pylist()
            starts = [i for i in range(len(ids)) if i % IDS_IN_STRING == 0 or names[i] != names[i - 1]]
            parts = [",".join(map(str, ids[a:b])) for a, b in zip(starts, [*starts[1:], len(ids)])]
            yield pa.RecordBatch.from_pydict({"name": [names[i] for i in starts], "first": [ids[i] for i in starts], "ids": parts}, pa.schema([("name", pa.binary()), ("first", pa.int64()), ("ids", pa.string())]))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("whole", pa.binary()), ("ends_sha256", pa.string())])
        name, state = None, None
        for batch in batches:
            done: list[tuple[bytes, str]] = []
            for other, ids in zip(batch["name"].to_pylist(), batch["ids"].to_pylist()):
                if state is not None and other == name:
                    state.update(b"," + ids.encode())
                    continue
                if state is not None:
                    done.append((name, state.hexdigest()))
                name, state = other, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pydict({"whole": [x[0] for x in done], "ends_sha256": [x[1] for x in done]}, schema)
        if state is not None:
            yield pa.RecordBatch.from_pydict({"whole": [name], "ends_sha256": [state.hexdigest()]}, schema)

    ordered = members.select("name", "conv_id").repartitionByRange("name", "conv_id").sortWithinPartitions("name", "conv_id")
    parts = ordered.mapInArrow(join_ids, "name binary, first long, ids string")
    return parts.repartition("name").sortWithinPartitions("name", "first").mapInArrow(digest, "whole binary, ends_sha256 string")


def _cut(members: DataFrame, halves: list[DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The nodes below the root, and which nodes end the lower half of a block that another one begins.

    A block is a run of ``size`` turns after the node ``parent``, which ``n`` conversations share; the
    smallest of them is ``first``. It leads to the node ``end``, if it is known yet. A node's name comes
    from the last block of a power of two that leads to it, and from the node before that, ``jump``. So it
    is the same for all conversations, whatever their length. ``whole`` is set where one ends.
    """
    root = F.lit(ROOT)
    keys = ["start", "parent", "name", "size", "end", "jump", "whole"]
    even = F.col("size").bitwiseAND(F.col("size") - 1) == 0
    wholes = members.groupBy("name", "size").agg(F.count("*").alias("n"), F.min("conv_id").alias("first"))
    blocks = wholes.select(
        F.lit(0).cast("long").alias("start"), root.alias("parent"), "name", "size",
        F.when(even, _name(root, "name")).alias("end"), F.when(even, root).alias("jump"), F.col("name").alias("whole"), "n", "first",
    )
    below = []
    for pairs in reversed(halves):
        cut = blocks.join(pairs, "name", "left").withColumn("half", F.expr("shiftleft(1L, length(bin(size - 1)) - 1)")).withColumn("middle", _name("parent", "left"))
        rest = F.col("size") - F.col("half")
        last = F.col("end").isNull() & (rest.bitwiseAND(rest - 1) == 0)
        none = F.lit(None).cast("binary")
        same = F.struct(*keys)
        upper = F.struct("start", "parent", F.col("left").alias("name"), F.col("half").alias("size"), F.col("middle").alias("end"), F.col("parent").alias("jump"), none.alias("whole"))
        lower = F.struct(
            (F.col("start") + F.col("half")).alias("start"), F.col("middle").alias("parent"), F.col("right").alias("name"), rest.alias("size"),
            F.when(last, _name("middle", "right")).otherwise(F.col("end")).alias("end"), F.when(last, F.col("middle")).otherwise(F.col("jump")).alias("jump"), "whole",
        )
        pieces = F.explode(F.when(F.col("left").isNull(), F.array(same)).otherwise(F.array(upper, lower))).alias("piece")
        blocks = cut.select(pieces, "n", "first").select("piece.*", "n", "first").groupBy(*keys).agg(F.sum("n").alias("n"), F.min("first").alias("first")).checkpoint()
        below.append(blocks.where("parent != jump").select(F.col("end").alias("node"), F.col("parent").alias("above")))
    nodes = blocks.groupBy(F.col("end").alias("node")).agg(
        (F.max("start") + 1).alias("depth"), F.min("first").alias("conv_id"), F.sum("n").alias("n_convs"), *[F.max(c).alias(c) for c in ("parent", "jump", "name", "whole")]
    )
    none = nodes.select("node", F.col("parent").alias("above")).where("false")
    return nodes, reduce(DataFrame.unionByName, below, none).distinct()


def _graft(nodes: DataFrame, above: DataFrame, rounds: int) -> DataFrame:
    """``(node, n_leaves, saved_tokens)``: sums over each node and all that ``above`` ``(node, above)`` hangs below it."""
    sums = [F.sum(c).alias(c) for c in ("n_leaves", "saved_tokens")]
    moved, parts = nodes, [nodes]
    for _ in range(rounds):
        moved = moved.join(above, "node").groupBy(F.col("above").alias("node")).agg(*sums).checkpoint()
        parts.append(moved)
    return reduce(DataFrame.unionByName, parts).groupBy("node").agg(*sums).checkpoint()


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct opening of the conversations in ``turns`` ``(conv_id, turn, role, text)``, as a node.

    A node is named by its ``depth``, the number of turns, and ``conv_id``, the smallest conversation that
    begins so. ``parent_conv_id`` names the node above (null at the root, depth 0). ``n_convs`` counts the
    conversations that begin so, ``n_children`` and ``n_leaves`` the nodes right below and the childless
    ones in the subtree. ``saved_tokens`` are the words that the subtree's turns would not repeat if each
    shared turn were stored once. ``ends_sha256`` digests the ids of conversations that end here.

    Turns stand in order of ``turn``, null first; ties follow a digest of role and text. A null role or
    text is empty, every row counts as a turn, and rows without ``conv_id`` are left out. ``conversations``
    may list more ``conv_id`` values, which have no turns and end at the root. Without any conversation
    there are no nodes. Other columns are not looked at.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    root = F.lit(ROOT)
    placed = _placed_turns(turns)
    ids = placed.select("conv_id").distinct()
    silent = ids.where("false") if conversations is None else (
        conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct().join(ids, "conv_id", "left_anti")
    )
    silent = silent.checkpoint()
    levels = ((placed.agg(F.max("size")).first()[0] or 1) - 1).bit_length()
    halves, members = _name_halves(placed, levels)
    members = members.checkpoint()
    below, spans = _cut(members, halves)
    every = members.select("conv_id").unionByName(silent).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    top = every.select(root.alias("node"), F.lit(0).cast("long").alias("depth"), "conv_id", "n_convs", root.alias("whole"), F.lit(0).cast("long").alias("words"))
    words = placed.select("name", "words").distinct()
    nodes = below.join(words, "name").drop("name").unionByName(top, allowMissingColumns=True).checkpoint()

    above = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    counted = nodes.join(above, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))).checkpoint()
    own = counted.select("node", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    within = _graft(own, nodes.where("depth > 0").select("node", F.col("jump").alias("above")), levels + 1)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    ends = _digests(members.select("name", "conv_id").unionByName(silent.select(root.alias("name"), "conv_id")))
    return (
        counted.join(_graft(within, spans.checkpoint(), levels), "node")
        .join(parents, "parent", "left")
        .join(ends, "whole", "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))
    )
