"""License scan: ordered signature rules over the words of each text.

Each rule is a pattern that begins with a keyword (see ``license_rules``). Only where a keyword stands
are its few patterns tried, on the words that follow, so the cost of a text grows with its length and
not with the number of rules. Overlapping detections are settled in two steps: of the rules that hold
at one word the strongest stays, and of two detections one inside the other the weaker is dropped.
A rule is stronger by its class, then by the length of its match, then by its place in the list.

Apart from the rules, fixed phrases are looked up whose every place counts, whatever else is found there.

A text's words are runs of ASCII letters, digits and all characters beyond ASCII, A-Z in lower case. Only
DataFrame functions are used, each row is scanned on its own, and nothing is shuffled. Null and empty
texts have no words and no detections; repeated rows give repeated results; other columns are ignored.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaguehouse.llm.leaks import words
from leaguehouse.llm.license_rules import RULES

# How sure a detection of each class makes that the license applies.
CLASSES = {"text": 1.0, "notice": 0.9, "name": 0.6, "hint": 0.2}
# Phrases whose places are counted, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Words that a pattern may span.
REACH = 32


@dataclass(frozen=True)
class Rule:
    kind: str
    label: str
    pattern: str

    @property
    def keyword(self) -> str:
        """The plain word that the pattern begins with; empty if there is none."""
        found = re.match(r"[a-z0-9]+(?=$|\(| [^?])", self.pattern)
        return found[0] if found else ""


def parse_rules(text: str = RULES) -> list[Rule]:
    """Rules from lines of class, label and pattern."""
    lines = [line.partition(": ") for line in text.splitlines() if line.strip()]
    rules = [Rule(*head.split(" "), pattern) for head, _, pattern in lines]
    bad = [r for r in rules if r.kind not in CLASSES or not r.keyword]
    if bad:
        raise ValueError(f"rules need a known class and a plain first word: {bad}")
    return rules


def _by_keyword(rules: list[Rule]) -> Column:
    """A constant map from each keyword to its rules."""
    entries: dict[str, list[Column]] = {}
    for place, rule in enumerate(rules):
        entries.setdefault(rule.keyword, []).append(F.struct(
            F.lit(CLASSES[rule.kind]).alias("confidence"), F.lit(-place).alias("priority"), F.lit(rule.label).alias("label"),
            F.lit(f"^(?:{rule.pattern})(?![^ ])").alias("pattern")))
    return F.create_map(*[part for word, found in entries.items() for part in (F.lit(word), F.array(*found))])


def _strongest(following: Column, rules: Column) -> Column:
    """The strongest rule that holds at the start of ``following``, or null. Its fields are in order of strength."""
    matched = F.transform(rules, lambda r: F.struct(
        r["confidence"].alias("confidence"),
        F.size(F.filter(F.split(F.call_function("regexp_extract", following, r["pattern"], F.lit(0)), " "), lambda w: w != "")).alias("n"),
        r["priority"].alias("priority"), r["label"].alias("label")))
    return F.array_max(F.filter(matched, lambda m: m["n"] > 0))


def _weaker_inside(found: Column) -> Column:
    """Detections that neither lie in a stronger one nor hold a stronger one. At most one begins at each word."""
    strength = lambda d: F.struct(d["confidence"], d["n"], d["priority"])
    inside = lambda a, b: (a["start"] >= b["start"]) & (a["start"] + a["n"] <= b["start"] + b["n"])

    def stays(d: Column, i: Column) -> Column:
        near = F.slice(found, F.greatest(i + 1 - REACH, F.lit(1)), F.lit(2 * REACH))
        return ~F.exists(near, lambda e: (inside(d, e) | inside(e, d)) & (strength(e) > strength(d)))

    return F.filter(found, stays)


def scan_licenses(docs: DataFrame, rules: list[Rule] | None = None, phrases: dict[str, str] | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``phrases`` and ``licenses``.

    ``phrases`` lists every place of a phrase (``start``, ``label``), ``licenses`` the detections that remain
    (``start``, ``n`` words, ``label``, ``confidence``), both by place. Words are numbered from 0.
    """
    rules, phrases = parse_rules() if rules is None else rules, PHRASES if phrases is None else phrases
    split = {phrase: phrase.split(" ") for phrase in phrases}
    first_words = sorted({r.keyword for r in rules} | {p[0] for p in split.values()})

    texts = docs.select("doc_id", words(F.col("text")).alias("w"))
    places = F.filter(F.transform("w", lambda w, i: F.when(w.isin(first_words), i)), lambda i: i.isNotNull())
    placed = texts.select("doc_id", "w", F.size("w").cast("bigint").alias("n_words"), places.alias("places"))

    def phrases_at(i: Column) -> Column:
        stands = [F.when(F.slice("w", i + 1, len(p)) == F.array(*map(F.lit, p)),
                         F.struct(i.alias("start"), F.lit(phrases[phrase]).alias("label"))) for phrase, p in split.items()]
        return F.filter(F.array(*stands), lambda p: p.isNotNull())

    by_keyword = _by_keyword(rules)
    strongest = lambda i: _strongest(F.concat_ws(" ", F.slice("w", i + 1, REACH)), F.try_element_at(by_keyword, F.get("w", i)))
    detected = F.transform("places", lambda i: F.struct(i.alias("start"), strongest(i).alias("m")))
    found = placed.select("doc_id", "n_words", F.flatten(F.transform("places", phrases_at)).alias("phrases"),
                          F.filter(detected, lambda d: d["m"].isNotNull()).alias("found"))
    flat = F.transform("found", lambda d: F.struct(d["start"].alias("start"), d["m"]["n"].alias("n"), d["m"]["label"].alias("label"),
                                                   d["m"]["confidence"].alias("confidence"), d["m"]["priority"].alias("priority")))
    settled = found.select("doc_id", "n_words", "phrases", flat.alias("found"))
    return settled.select("doc_id", "n_words", "phrases", F.transform(_weaker_inside(F.col("found")), lambda d: F.struct(
        d["start"].alias("start"), d["n"].alias("n"), d["label"].alias("label"), d["confidence"].alias("confidence"))).alias("licenses"))
