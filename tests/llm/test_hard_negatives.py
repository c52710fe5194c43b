"""Hard negatives against a comparison of all pairs, on vectors that the tests make up."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexispark.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, score int"


def made_up(count: int, seed: int, spread: float) -> list[tuple]:
    """Vectors of very different lengths around a few directions, so that scores prune and tie."""
    draw = random.Random(seed)
    centres = [[draw.gauss(0, 1) for _ in range(6)] for _ in range(3)]
    rows = []
    for i in range(count):
        size = draw.choice([0.1, 0.5, 1, 1, 2])
        rows.append((i, [size * (c + draw.gauss(0, spread)) for c in draw.choice(centres)], draw.randrange(4), "x", 1))
    return rows


def all_pairs(rows: list[tuple], step: int) -> set[tuple]:
    usable = [r for r in rows if r[1] is not None and r[2] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    vectors = {r[0]: [math.floor(256 * float(np.float32(x))) for x in r[1]] for r in usable}
    labels = {r[0]: r[2] for r in usable}
    found = set()
    for a in (i for i in vectors if i % step == 0):
        score = {b: sum(x * y for x, y in zip(vectors[a], vectors[b])) for b in vectors if b != a}
        best = sorted(score, key=lambda b: (-score[b], b))
        for p in [b for b in best if labels[b] == labels[a]][:5]:
            fits = [b for b in best if labels[b] != labels[a] and 30 * score[p] <= 100 * score[b] <= 90 * score[p]]
            found |= {(a, p, k, b, score[p], score[b]) for k, b in enumerate(fits[:10], 1)}
    return found


@pytest.mark.parametrize(("seed", "spread", "bucket_rows"), [(1, 0.1, 40), (2, 1.0, 25), (3, 0.0, 8192)])
def test_equals_all_pairs(spark, seed, spread, bucket_rows):
    rows = made_up(300, seed, spread)
    odd = [(300, None, 1, "x", 1), (301, [1.0] * 6, None, "x", 1), (302, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1, "x", 1), (303, [math.nan] * 6, 1, "x", 1),
           (304, [math.inf] * 6, 1, "x", 1), (305, [0.0] * 6, 1, "x", 1), (310, [], 2, "x", 1), (320, [2.0, 1.0], 2, "x", 1)]
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame([*rows, *odd], SCHEMA), F.col("vec_id") % 10 == 0, bucket_rows=bucket_rows)
    assert {tuple(r) for r in found.collect()} == all_pairs([*rows, *odd], 10)


def test_candidates_lose_no_row_that_reaches_the_score():
    draw = np.random.default_rng(4)
    rows = (draw.normal(size=(500, 8)) * 256).astype(np.int64)
    bucket = hard_negatives.Bucket(np.arange(500), np.zeros(500), rows, np.argsort(rows, axis=0).T)
    fewer = 0
    for anchor in (draw.normal(size=(60, 8)) * [900, 200, 9, 9, 9, 9, 9, 9]).astype(np.int64):
        scores = rows @ anchor
        for least in np.quantile(scores, [0, 0.3, 0.9, 0.99, 1]).astype(np.int64):
            some = bucket.candidates(anchor, int(least))
            assert set(np.flatnonzero(scores >= least)) <= set(np.arange(500)[some])
            fewer += len(np.arange(500)[some]) < 250
        assert bucket.candidates(anchor, 1 << 60) is None
    assert fewer > 50


def test_empty_tables_and_repeated_rows(spark):
    rows = spark.createDataFrame(made_up(30, 5, 0.1), SCHEMA)
    assert hard_negatives.mine_hard_negatives(rows.where("false"), F.col("vec_id") % 10 == 0).count() == 0
    assert hard_negatives.mine_hard_negatives(rows, F.lit(False)).count() == 0
    twice = hard_negatives.mine_hard_negatives(rows.unionByName(rows), F.col("vec_id") % 10 == 0).collect()
    assert all(r["anchor_id"] not in (r["positive_id"], r["negative_id"]) for r in twice)
