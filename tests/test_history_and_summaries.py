"""History, misspellings, trust in sources and mergeable summaries, against plain or exact versions."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from conftest import as_bag, duck
from lexispark import jobs
from lexispark import operators as ops
from lexispark.functions.text import token_count_sql
from lexispark.operators.families import WORD_FAMILIES_SQL
from lexispark.operators.history import LEXICON_HISTORY_SQL
from lexispark.operators.review import NEAR_HEADWORDS_SQL
from lexispark.plans.reference_sql import compose

ENTRIES = "word string, explanation string, category string, source_rank int, seq long"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_equals_comparing_with_all_earlier_entries(spark, data_dir, folder):
    got = jobs.lexicon_history(spark, str(data_dir / folder))
    expected = duck(data_dir / folder).execute(compose(LEXICON_HISTORY_SQL))
    assert got.columns == [d[0] for d in expected.description]
    assert as_bag(got.collect()) == as_bag(expected.fetchall())


def test_history_of_a_word_replaced_twice(spark):
    rows = [("ma", "late but first", "time", 0, 5, 4), ("ma", "oldest", "time", 3, 1, 1), ("ma", "better", "food", 1, 9, 2), ("ma", "worse", "food", 2, 1, 3),
            ("ma", "same moment", "food", 2, 7, 2), ("ma", "better", "food", 1, 9, 2), ("ba", "only", "food", 2, 2, 9)]
    arrivals = spark.createDataFrame(rows, ENTRIES + ", day int").selectExpr("*", "make_timestamp(2025, 1, day, 12, 0, 0) as arrived_at").drop("day")
    held = ops.lexicon_history(arrivals).selectExpr("word", "explanation", "day(valid_from)", "day(valid_to)").collect()
    assert sorted(map(tuple, held), key=str) == [("ba", "only", 9, None), ("ma", "better", 2, 4), ("ma", "late but first", 4, None), ("ma", "oldest", 1, 2)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_families_equal_searching_every_headword(spark, data_dir, folder):
    got = jobs.word_families(spark, str(data_dir / folder))
    expected = duck(data_dir / folder).execute(compose(WORD_FAMILIES_SQL))
    assert got.columns == [d[0] for d in expected.description]
    assert as_bag(got.collect()) == as_bag(expected.fetchall())


def test_steps_count_the_longest_chain(spark):
    words = ["a", "a b", "a  b", "b", "a b c", "x a b c", "c d", "", " "]
    lexicon = spark.createDataFrame([(w, f"about {w}", "c", 1, i) for i, w in enumerate(words)], ENTRIES)
    found = {(r["word"], r["member"]): r["steps"] for r in ops.word_families(lexicon).collect()}
    two = {("a", "a b"): 1, ("a", "a  b"): 1, ("b", "a b"): 1, ("b", "a  b"): 1}
    three = {("a", "a b c"): 2, ("b", "a b c"): 2, ("a b", "a b c"): 1, ("a  b", "a b c"): 1}
    assert found == two | three | {("a", "x a b c"): 3, ("b", "x a b c"): 3, ("a b", "x a b c"): 2, ("a  b", "x a b c"): 2, ("a b c", "x a b c"): 1}


def test_near_headwords_equal_all_pairs(spark, data_dir):
    got = jobs.near_headwords(spark, str(data_dir / "sf0.001"))
    expected = duck(data_dir / "sf0.001").execute(compose(NEAR_HEADWORDS_SQL))
    assert got.columns == [d[0] for d in expected.description]
    assert as_bag(got.collect()) == as_bag(expected.fetchall())


def test_near_headwords_count_every_character(spark):
    words = ["", "a", "aa", "aaa", "ab", "ba", "Ma", "ma", "ma ", "m😀", "é", "é", "abcd", "acbd", "x" * 3000, "x" * 2999 + "y"]
    lexicon = spark.createDataFrame([(w, "e", "c", 1, i) for i, w in enumerate(words)], ENTRIES)
    near = {(r["word"], r["near_word"]) for r in ops.near_headwords(lexicon).collect()}

    def one_change(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))

    assert near == {(a, b) for i, a in enumerate(words) for b in words[i + 1:] if one_change(a, b)}


def test_trust_finds_planted_reliabilities(spark):
    """Made-up sources that name a word's true category with a known chance."""
    draw, chances = random.Random(1), [0.95, 0.9, 0.6, 0.3]
    labels = [f"c{i}" for i in range(12)]
    rows = []
    for i in range(1500):
        true = draw.choice(labels)
        rows += [(f"w{i}", "e", true if draw.random() < chance else draw.choice(labels), rank, i) for rank, chance in enumerate(chances)]
    rows += [("alone", "e", "c1", 4, 1), ("w0", "e", "later claim", 0, 10**6)]
    ranks = spark.createDataFrame([(r, r) for r in range(6)], "source_id int, source_rank int")
    claims = ops.source_claims(spark.createDataFrame(rows + rows[:9], ENTRIES)).cache()
    sources, reliability = ops.trusted_sources(claims, ranks)
    found = {r["source_rank"]: (r["words"], r["reliability"]) for r in sources.collect()}
    assert found[4] == found[5] == (0, None)

    said, plain = defaultdict(dict), dict.fromkeys(range(4), 1.0)
    for word, _, category, rank, _ in rows[:6000]:
        said[word][rank] = category
    for _ in range(200):
        sums = dict.fromkeys(plain, 0.0)
        for c in said.values():
            for rank in c:
                sums[rank] += sum(plain[r] for r in c if c[r] == c[rank]) / sum(plain[r] for r in c)
        plain = {rank: total / len(said) for rank, total in sums.items()}
    assert all(found[r][0] == 1500 and abs(found[r][1] - plain[r]) < 1e-7 for r in plain)
    assert [r for r, _ in sorted(plain.items(), key=lambda x: -x[1])] == [0, 1, 2, 3]
    best = {r["word"]: r for r in ops.likeliest_categories(claims, reliability).collect()}
    assert len(best) == 1500 and best["w7"]["weight"] == pytest.approx(max(
        sum(plain[r] for r in said["w7"] if said["w7"][r] == c) / sum(plain.values()) for c in said["w7"].values()))


def test_no_claims_leave_all_sources_unrated(spark):
    ranks = spark.createDataFrame([(7, 0)], "source_id int, source_rank int")
    sources, _ = ops.trusted_sources(ops.source_claims(spark.createDataFrame([], ENTRIES)), ranks)
    assert [tuple(r) for r in sources.collect()] == [(0, 0, None)]


def test_overlap_is_near_exact_counts_and_repeats_change_nothing(spark, data_dir):
    folder = data_dir / "sf0.01"
    first = as_bag(jobs.source_overlap(spark, str(folder)).collect())
    assert first == as_bag(jobs.source_overlap(spark, str(folder)).collect())
    words = defaultdict(set)
    for rank, word in duck(folder).execute(compose("SELECT DISTINCT source_rank, word FROM combined")).fetchall():
        words[rank].add(word)
    ranks = [r for (r,) in duck(folder).execute("SELECT source_rank FROM lexicon_sources").fetchall()]
    assert {(a, b) for a, b, _, _ in first} == {(a, b) for a in ranks for b in ranks if a < b}
    for a, b, shared, either in first:
        most = 0.05 * len(words[a] | words[b])
        assert abs(either - len(words[a] | words[b])) <= most and abs(shared - len(words[a] & words[b])) <= most


def test_overlap_of_sources_without_entries_is_nothing(spark):
    ranks = spark.createDataFrame([(i, i) for i in range(3)], "source_id int, source_rank int")
    entries = spark.createDataFrame([("a", "e", "c", 0, 1), ("b", "e", "c", 0, 2)], ENTRIES)
    got = ops.source_overlap(ops.merge_sketches(ops.headword_sketches(entries)), ranks)
    assert sorted(map(tuple, got.collect())) == [(0, 1, 0, 2), (0, 2, 0, 2), (1, 2, 0, 0)]


def test_quantiles_are_within_one_percent_of_rank(spark, data_dir):
    folder = data_dir / "sf0.01"
    sql = f"SELECT category, date_trunc('month', arrived_at)::DATE, {token_count_sql('explanation')} FROM arrivals"
    exact = defaultdict(list)
    for category, month, complexity in duck(folder).execute(compose(sql)).fetchall():
        exact[category, month].append(complexity)
        exact[category, None].append(complexity)
    rows = jobs.complexity_quantiles(spark, str(folder)).collect()
    assert {(r["category"], r["month"]): r["entries"] for r in rows} == {k: len(v) for k, v in exact.items()}
    for r in rows:
        values = exact[r["category"], r["month"]]
        assert r["p50"] <= r["p90"] <= r["p99"]
        for share, value in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert value in values
            assert sum(v < value for v in values) <= (share + 0.01) * len(values)
            assert sum(v <= value for v in values) >= (share - 0.01) * len(values)
