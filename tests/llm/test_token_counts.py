"""Token counts against the tokenizers library, on texts that the tests make up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lexispark.llm import token_counts

SCHEMA = "doc_id long, text string, n_tokens string, id int"


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(token_counts.default_tokenizer())


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: mixed scripts, repeated letters, special strings, white space of every kind."""
    draw = random.Random(3)
    letters = [" ", " ", "\n", *"abcdeé'", "s", "1", "٣", "中", "文", "😀", " ", "\x85", "\x1c", "՘", "꟎", "!"]
    return [
        "", " ", "\n\n  two  spaces\t", "aaaaaaa aaaa aaa", "a<|endoftext|>b <|endoftext|><|endoftext|>", "it's we'll 'S 're",
        "x" * 9001, "中文字符" * 300, *["".join(draw.choices(letters, k=draw.randint(1, 400))) for _ in range(200)],
    ]


def test_counts_equal_the_library(spark, texts, library):
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate([*texts, None])], SCHEMA)
    found = {r["doc_id"]: r for r in token_counts.count_tokens(rows, token_counts.default_tokenizer()).collect()}
    assert [found[i]["n_tokens"] for i in range(len(texts))] == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    assert [found[i]["n_bytes"] for i in range(len(texts))] == [len(t.encode()) for t in texts]
    assert (found[len(texts)]["n_bytes"], found[len(texts)]["n_tokens"]) == (0, 0)


def test_long_texts_are_cut_without_changing_counts(texts, library, monkeypatch):
    monkeypatch.setattr(token_counts, "PIECE_CHARS", 7)
    monkeypatch.setattr(token_counts, "REMEMBERED", 50)
    with open(token_counts.default_tokenizer(), encoding="utf-8") as file:
        counter = token_counts.TokenCounter(file.read())
    assert counter.count(texts).tolist() == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]


def test_repeated_rows_null_ids_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, "one two", "x", 1), (7, "one two", "x", 1), (7, "one two", "x", 2)], SCHEMA)
    assert [r["n_tokens"] for r in token_counts.count_tokens(rows, token_counts.default_tokenizer()).collect()] == [2, 2, 2]
    assert token_counts.count_tokens(rows.where(F.lit(False)), token_counts.default_tokenizer()).count() == 0
