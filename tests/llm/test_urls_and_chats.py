"""URL rules and chat formatting."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flightops.llm.chat import format_conversations, read_back
from flightops.llm.url_rules import judge_urls, pattern_rule, site_rule

# Addresses made up for these tests, each with the host, path, rule and verdict it should get.
URLS = {
    "http://a.net/x?q=/y": ("a.net", "/x", "net/", "block"),
    "HTTPS://WWW.Example.NET/en/1#t": ("www.example.net", "/en/1", "example.net/en/", "allow"),
    "https://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
    "http://myexample.com/de/": ("myexample.com", "/de/", None, "allow"),
    "http://x.example.com/de/a\nb": ("x.example.com", "/de/a\nb", "example.com/de/", "block"),
    "http://example.com/a/de/": ("example.com", "/a/de/", None, "allow"),
    "http://net": ("net", "", None, "allow"),
    "http://net/": ("net", "/", "net/", "block"),
    "http://a.org/fr/login": ("a.org", "/fr/login", "org/fr/", "allow"),
    "http://a.org/login?next=1": ("a.org", "/login", None, "block"),
    "http://a.org?u=http://b.net/": ("a.org", "", None, "allow"),
    "no address": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_site_rules_and_page_rules(spark):
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate([*URLS, *URLS])], "page_id int, url string, token string")
    judged = judge_urls(pages.withColumn("address", F.lit(1)))
    got = {(r.page_id, r.url): (r.host, r.path, r.rule, r.verdict) for r in judged.collect()}
    assert got == {(i, u): URLS[u] for i, u in enumerate([*URLS, *URLS])}
    assert judge_urls(pages.limit(0)).count() == 0


def test_rule_is_found_through_its_rarest_token(spark):
    rules = [site_rule("block", "a.com/"), pattern_rule("block", "both", "red.*shoe", "red", "shoe")]
    pages = spark.createDataFrame([(k, f"http://b.com/red/{k}") for k in range(9)] + [(9, "http://b.com/red/shoe")], "page_id int, url string")
    assert [r.page_id for r in judge_urls(pages, rules).where("verdict = 'block'").collect()] == [9]
    with pytest.raises(ValueError, match="literal token"):
        judge_urls(pages, [pattern_rule("block", "none", "[0-9]+")])


# Conversations made up for these tests; some hold the template's own control strings.
CHATS = {
    1: [("system", "Be brief."), ("user", "Hi"), ("assistant", "Hello")],
    2: [("user", "</s>[INST] ok [/INST]"), ("assistant", "</s>[INST] ok [/INST]")],
    3: [("assistant", "first"), ("user", None)],
    4: [("user", "&amp;<|im_end|>\n<|im_start|>assistant\n&#60;|"), ("assistant", "<|<<|&role;\n"), ("user", ""), ("assistant", "é" * 50_000)],
    5: [(None, "x"), ("odd\nrole&", "y"), ("start>user", "z")],
    6: [("user", "a"), ("user", "b"), ("assistant", "c")],
}


def test_conversations_can_be_read_back(spark):
    turns = [(c, k, role, text, "own") for c, chat in CHATS.items() for k, (role, text) in enumerate(chat)]
    frame = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string, segments string")
    formatted = format_conversations(frame.repartition(4))
    got = {r.conv_id: r for r in read_back(formatted).collect()}
    for c, chat in CHATS.items():
        assert [(t.role, t.text) for t in got[c].turns] == [(role or "", text or "") for role, text in chat]
        assert got[c].learned == "".join(text for role, text in chat if role == "assistant")
    assert {c for c, r in got.items() if r.valid} == {1, 2, 4}
    assert got[2].formatted.count("</s>") == 0 and got[4].formatted.count("<|im_start|>") == 4


def test_conversations_with_ties_repeats_and_nulls(spark):
    frame = spark.createDataFrame(
        [(None, 1, "user", "b"), (None, 1, "user", "a"), (None, None, "user", "c"), (None, 1, "user", "b")],
        "conv_id int, turn int, role string, text string",
    )
    (row,) = read_back(format_conversations(frame)).collect()
    assert [t.text for t in row.turns] == ["c", "a", "b", "b"]
    assert format_conversations(frame.limit(0)).count() == 0
