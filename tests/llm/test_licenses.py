"""The license scan against a version that tries every rule at every word, on texts made for these tests."""

from __future__ import annotations

import re
import string

from leaguehouse.llm import licenses

SCHEMA = "doc_id bigint, text string, w string, labels int"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

TEXTS = [
    None, "", " ...\n", "no terms here", "MIT License", "mit-license, mit license; MIT: License!", "mit licensex", "remit license",
    "Licensed under the Apache License, Version 2.0 (the \"License\"); see the GNU Lesser General Public License v2.1 or later",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and the MIT license",
    "GNU General Public License as published by the Free Software Foundation, either version 3. All rights reserved.",
    "Licensed under the Foo Bar license. Licensed under the terms of the general public license", "Ünlicense ÉTÉ mit license été",
    "BSD 3-Clause License / cc by-nc-sa 4.0 / Creative Commons Attribution 4.0 / SPDX-License-Identifier: MIT",
    "word " * 9000 + "Mozilla Public License 2.0 " + "word " * 9000 + "apache license", "mit license " * 200 + "gpl v3 " * 200,
]


def brute(text, rules, phrases):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    named = sorted((i, label) for phrase, label in phrases.items() for i in range(len(words))
                   if words[i: i + len(phrase.split())] == phrase.split())
    found = []
    for i in range(len(words)):
        following, here = " ".join(words[i: i + licenses.REACH]), []
        for place, rule in enumerate(rules):
            if match := re.match(f"(?:{rule.pattern})(?![^ ])", following):
                here.append((licenses.CLASSES[rule.kind], len(match[0].split()), -place, i, rule.label))
        found += [max(here)] if here else []

    def nested(a, b):
        return a[3] >= b[3] and a[3] + a[1] <= b[3] + b[1]

    near = lambda d: [e for e in found if abs(e[3] - d[3]) <= licenses.REACH]
    stay = [d for d in found if not any((nested(d, e) or nested(e, d)) and e[:3] > d[:3] for e in near(d))]
    return len(words), named, [(d[3], d[1], d[4], d[0]) for d in stay]


def test_scan_matches_trying_every_rule_everywhere(spark):
    rows = [(i, text, "x", i) for i, text in enumerate(TEXTS)] + [(None, TEXTS[4], None, None), (4, TEXTS[4], "x", 4)]
    rules = licenses.parse_rules()
    found = licenses.scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()
    seen = [(r.doc_id, r.n_words, [tuple(p) for p in r.phrases], [tuple(d) for d in r.licenses]) for r in found]
    expected = [(doc_id, *brute(text, rules, licenses.PHRASES)) for doc_id, text, *_ in rows]
    assert sorted(seen, key=str) == sorted(expected, key=str)


def test_every_rule_finds_its_own_wording(spark):
    """Each pattern without its optional parts is found somewhere, by that rule or by a stronger one at the same words."""
    rules = licenses.parse_rules()
    assert len(rules) > 200 and len({(r.label, r.pattern) for r in rules}) == len(rules)
    plain = [re.sub(r"\(([^()|]*)[^()]*\)(?:\{[^}]*\})?", r"\1", re.sub(r"\((?:[^()]|\([^()]*\))*\)\?|.\?", "", r.pattern)) for r in rules]
    plain = [re.sub(r"\[([^]^])[^]]*\]", r"\1", p).replace("[^ ]+", "word") for p in plain]
    docs = spark.createDataFrame([(i, p, "", 0) for i, p in enumerate(plain)], SCHEMA)
    found = {r.doc_id: r.licenses for r in licenses.scan_licenses(docs).collect()}
    assert [(rules[i].pattern, plain[i]) for i in range(len(rules)) if not found[i]] == []


def test_an_empty_table_gives_an_empty_result(spark):
    assert licenses.scan_licenses(spark.createDataFrame([], SCHEMA)).collect() == []
