"""Decontamination, URL filter, web archives, subword pieces and tool calls on small rows made for these tests."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import os
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from leaguehouse.llm import leaks, pieces, urls, warc
from leaguehouse.llm.tool_calls import levels, link_tool_calls
from leaguehouse.session import fresh_subdir

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


# ---------------------------------------------------------------- decontamination

def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def test_contamination_matches_brute_force(spark):
    chance = random.Random(4)
    vocabulary = ["the", "of", "été", "Cat", "sat", "42", "ÉTÉ", "rare", "a"]
    passage = lambda n: " ".join(chance.choices(vocabulary, k=n))
    items = [(1, passage(14)), (2, passage(12)), (3, "short item"), (4, "Mat"), (5, None), (6, "!?"), (None, passage(10)), (1, passage(11))]
    texts = [passage(30) + ", " + items[i % 2][1] + "! " + passage(5) for i in range(20)]
    texts += [items[0][1] + " " + items[0][1], "a short ITEM, mat", None, "", "...", passage(4000), items[6][1], "mat " * 50]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(0, texts[0], 1), (None, texts[1], 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, row int")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    expected = []
    for doc_id, text, _ in rows:
        own, hit, found = words(text), set(), set()
        for item, item_text in items:
            test = words(item_text)
            for start in range(max(1, len(test) - 9)) if test else ():
                window = test[start: start + 10]
                for at in range(len(own) - len(window) + 1):
                    if own[at: at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        found.add("" if item is None else str(item))
        expected.append((doc_id, len(own), len(hit), sorted(found)))
    got = [(r.doc_id, r.n_words, r["n_hit"], list(r["items"])) for r in leaks.contamination(docs, benchmark).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert leaks.contamination(docs.limit(0), benchmark).count() == 0
    assert all(r.n_hit == 0 for r in leaks.contamination(docs, benchmark.limit(0)).collect())


def test_near_matches_allow_inserted_words(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    texts = [item, item.replace("delta", "delta more"), "alpha beta alpha", item.replace(" ", " x y "), item.removeprefix("alpha ")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(7, item)], "item_id bigint, text string")
    found = {r.doc_id: (r["items"], r.near_items) for r in leaks.contamination(docs, benchmark, slack=2).collect()}
    assert found[0] == (["7"], ["7"]) and found[1] == found[4] == ([], ["7"]) and found[2] == ([], [])


# ---------------------------------------------------------------- URLs

@pytest.mark.parametrize("url, expected", [
    ("https://WWW.Example.NET/en/1?x", ("www.example.net", "/en/1", "example.net/en/", "allow")),
    ("https://other.net/en/1", ("other.net", "/en/1", "net/", "block")),
    ("https://notexample.com/de/", ("notexample.com", "/de/", None, "allow")),
    ("https://example.net", ("example.net", "", None, "allow")),
    ("https://a.org/porn-videos", ("a.org", "/porn-videos", None, "block")),
    ("https://essex.org/adult", ("essex.org", "/adult", None, "allow")),
    ("https://a.org/adult/dating", ("a.org", "/adult/dating", None, "block")),
    ("https://a.org/adult/adult", ("a.org", "/adult/adult", None, "allow")),
    ("no address", ("", "", None, "allow")), ("", ("", "", None, "allow")), (None, ("", "", None, "allow")),
])
def test_urls_are_judged_by_the_longest_rule_then_the_vocabulary(url, expected):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block"}
    assert urls.UrlFilter(rules).judge(url)[:4] == expected


def test_url_column(spark):
    pages = spark.createDataFrame([(1, "https://a.org/xxx", "h"), (1, "https://a.org/xxx", "h"), (2, None, "h")], "page_id int, url string, host string")
    judged = pages.select("page_id", urls.judged(F.col("url"), urls.UrlFilter()).alias("j"))
    assert sorted((r.page_id, r.j.verdict) for r in judged.collect()) == [(1, "block"), (1, "block"), (2, "allow")]
    assert judged.limit(0).count() == 0


# ---------------------------------------------------------------- web archives

def test_archives_round_trip_for_any_split(spark):
    chance = random.Random(6)
    html = ["<p>one</p>", "<p>one</p>", None, "", "é" * 5000, chance.randbytes(40_000).hex(), "\x1f\x8b\x08 WARC/1.1\r\n\r\n", "<p>one</p>"]
    rows = [(i, f"https://a.org/{i}\r\nX: é", h, "x") for i, h in enumerate(html)] + [(None, None, "<p>one</p>", "x")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, digest string").repartition(2)
    files = warc.write_archives(warc.page_records(pages), fresh_subdir(spark, "warc"))
    first = {}
    for i, _, h, _ in rows:
        if i is not None:
            first[h or ""] = min(i, first.get(h or "", i))
    expected = []
    for i, _, h, _ in rows:
        data, revisit = (h or "").encode(), i is not None and i > first[h or ""]
        expected.append((f"urn:page:{'' if i is None else i}", "revisit" if revisit else "response", f"urn:page:{first[h or '']}" if revisit else None,
                         base64.b32encode(hashlib.sha1(data).digest()).decode(), len(data), None if revisit else data))
    for split_bytes in (700, 30_000, 1 << 30):
        found = [(r.record_id, r.record_type, r.refers_to, r.payload_digest, r.payload_bytes, None if r.payload is None else bytes(r.payload))
                 for r in warc.read_archives(files, split_bytes).collect()]
        assert sorted(found, key=str) == sorted(expected, key=str)
    path = files.first().path.removeprefix("file:")
    with gzip.open("/" + path.lstrip("/")) as archive:
        assert archive.read(10) == b"WARC/1.1\r\n"
    assert warc.read_archives(warc.write_archives(warc.page_records(pages.limit(0)), fresh_subdir(spark, "warc"))).count() == 0


# ---------------------------------------------------------------- pieces

@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_the_library_and_decode_back(spark, model):
    chance = random.Random(7)
    texts = ["", None, " ", "  two  spaces ", "line\nbreak\t", "<s> <0x41>", "漢字 👩‍👩‍👧", "a" * 3000, " " * 500, "\x00"]
    texts += ["".join(chance.choices("ab ▁\n.éß漢0xtheTHE", k=chance.randint(0, 60))) for _ in range(500)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(0, "", "x")], "doc_id int, text string, ids string")
    rows = docs.select("text", pieces.encoder(docs, model, F.col("text")).alias("p"), pieces.encoding_digests(docs, model, F.col("text")).alias("d")).collect()
    with open(model, "rb") as file:
        library = pieces.PieceCodec(file.read()).library
    for r in rows:
        ids = library.encode(r.text or "")
        assert r.p.ids == ids and r.p.decoded == library.decode(ids)
        assert r.d.n_tokens == len(ids) and r.d.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.d.decoded_sha256 == hashlib.sha256(r.p.decoded.encode()).hexdigest()
    assert docs.limit(0).select(pieces.encoder(docs, model, F.col("text"))).count() == 0


# ---------------------------------------------------------------- tool calls (the conversations are made up)

def test_tool_calls_are_linked_ordered_and_validated(spark):
    call = lambda name, arguments, call_id: json.dumps({"tool_calls": [{"id": call_id, "name": name, "arguments": arguments}]})
    answer = lambda call_id, content: json.dumps({"tool_call_id": call_id, "content": content})
    messages = [
        (1, 0, "user", "hello"), (1, 1, "assistant", call("search", {"query": "b", "limit": 2, "nested": {"z": 1, "a": [1, None]}}, "c1")),
        (1, 2, "tool", answer("c1", "first")), (1, 3, "tool", answer("c1", "second")),
        (1, 4, "assistant", call("search", {"query": "$result:c9", "limit": "x"}, "c2")), (1, 5, "assistant", call("search", {"query": "$result:c1"}, "c9")),
        (2, 0, "assistant", call("search", {"query": "$result:b"}, "a")), (2, 1, "assistant", call("search", {"query": "$result:a"}, "b")),
        (2, 2, "assistant", call("unheard", {}, "d")), (2, 3, "assistant", call("search", [1], "e")), (2, 4, "assistant", call("search", {}, "f")),
        (3, 0, "tool", answer("lost", "x")), (3, 1, "assistant", "not JSON"), (3, 2, "assistant", None), (None, None, None, None), (1, 0, "user", "hello"),
    ]
    messages = spark.createDataFrame(messages, "conv_id int, turn int, role string, text string")
    tools = spark.createDataFrame([("search", "query", "string", True), ("search", "limit", "integer", False)],
                                  "name string, parameter string, kind string, required boolean")
    found = {(r.conv_id, r.call_id): r for r in link_tool_calls(messages, tools).collect()}
    assert {k: r.level for k, r in found.items()} == {(1, "c1"): 0, (1, "c9"): 1, (1, "c2"): 2, (2, "a"): None, (2, "b"): None,
                                                      (2, "d"): 0, (2, "e"): 0, (2, "f"): 0, (3, "lost"): None}
    assert found[1, "c1"].json == '{"arguments":{"limit":2,"nested":{"a":[1,null],"z":1},"query":"b"},"id":"c1","name":"search","result":"first"}'
    assert {k: list(r.problems) for k, r in found.items() if r.problems} == {
        (1, "c1"): ["unknown nested"], (1, "c2"): ["wrong type of limit"], (2, "d"): ["unknown tool"], (2, "e"): ["arguments are no object"],
        (2, "f"): ["missing query"], (3, "lost"): ["result without a call"]}
    assert link_tool_calls(messages.limit(0), tools).count() == 0


def test_levels_of_chains_circles_and_calls_with_several_needs(spark):
    chance = random.Random(5)
    needs = {("chain", i): [i - 1] if i else [] for i in range(40)}
    needs |= {("circle", i): [(i + 1) % 5] if i < 5 else [i - 1] for i in range(9)}
    needs |= {("mixed", i): chance.sample(range(i), min(i, chance.choice([0, 1, 1, 1, 2, 3]))) for i in range(60)}
    needs |= {("odd", 0): [0], ("odd", 1): [99], ("odd", 2): [1, 3], ("odd", 3): [], ("odd", 4): [3]}
    rows = [(group, str(i), "{" + ",".join(f'"{n}":"$result:{n}"' for n in of) + "}") for (group, i), of in needs.items()]
    found = {(r.conv_id, int(r.call_id)): r.level for r in
             levels(spark.createDataFrame(rows + rows[:3], "conv_id string, call_id string, arguments string")).collect()}
    expected, grown = {}, True
    while grown:
        ready = {k: max((expected[k[0], n] + 1 for n in of), default=0) for k, of in needs.items()
                 if k not in expected and all((k[0], n) in expected for n in of)}
        expected, grown = expected | ready, bool(ready)
    assert found == expected
