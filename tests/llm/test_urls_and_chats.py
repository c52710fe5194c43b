"""URL rules and chat formatting on small rows that the tests make up."""

from __future__ import annotations

import random

from lexispark.llm import chat_log, url_filter


def test_urls(spark):
    urls = [
        "http://a.COM/x", "https://example.com/en/1?q", "https://www.example.com/en/1", "http://b.net/es/", "http://b.net/es", "http://com", None, "no scheme", "http://é.org/en#x",
    ]
    bad = [f"http://pills{i}.shop.net/fr/buy/{i}" for i in range(40)] + [f"http://new{i}.shop.org/fr/buy/{i}" for i in range(2)]
    pages = spark.createDataFrame(list(enumerate(urls + bad)), "page_id long, url string")
    rules = spark.createDataFrame(url_filter.CURATED, "host string, path string, verdict string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, rules).collect()}
    assert [found[i] for i in range(9)] == [
        ("a.com", "/x", "com/", "allow"), ("example.com", "/en/1", "example.com/en/", "block"), ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("b.net", "/es/", "net/es/", "block"), ("b.net", "/es", None, "block"), ("com", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("é.org", "/en", None, "allow"),
    ]
    assert found[9 + 40][2:] == (None, "block"), "nearly all shop and buy pages, and pages below net, are blocked, so mined rules block others like them"
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_escaping_is_reversible():
    """Made-up texts from control strings and their parts."""
    draw = random.Random(1)
    parts = [*chat_log.CONTROL, "<", "|", "/", "s", ">", "\\", "[", "INST]", "a", "\n", "turn:"]
    for _ in range(20_000):
        role, text = ("".join(draw.choices(parts, k=draw.randrange(n))) for n in (3, 8))
        assert not any(c in chat_log.escape(text) for c in chat_log.CONTROL)
        assert chat_log.read_turn(chat_log.render(role, text)[0]) == (role, text)


def test_events_fold_into_final_messages(spark):
    """An invented log, out of order: streamed parts, a regenerated answer and an edited question."""
    log = [
        (1, 5, 1, "assistant", "regenerate", "Hel"), (1, 0, 0, "user", "delta", "Hi"), (1, 6, 1, "assistant", "delta", "lo"), (1, 1, 0, "user", "edit", "Hi!"),
        (1, 4, 1, "assistant", "delta", "wrong"), (2, 0, 0, "assistant", "delta", None), (None, 0, 0, None, "delta", "x"),
    ]
    events = spark.createDataFrame(log, "conv_id long, seq long, turn long, role string, event string, text string")
    found = {(r["conv_id"], r["turn"]): (*chat_log.read_turn(r["formatted"]), r["formatted"][r["loss_start"]:r["loss_end"]]) for r in chat_log.format_conversations(events).collect()}
    assert found == {(1, 0): ("user", "Hi!", ""), (1, 1): ("assistant", "Hello", "Hello"), (2, 0): ("assistant", "", ""), (None, 0): ("", "x", "")}
    assert chat_log.format_conversations(events.limit(0)).count() == 0
