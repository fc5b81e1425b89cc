"""Toxicity, language and language-model scores on small texts made for these tests."""

from __future__ import annotations

import collections
import math
import random
import string

import pytest
from pyspark.sql import functions as F

from leaguehouse.llm import language, lm, toxicity

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


# ---------------------------------------------------------------- toxicity (insults below are invented words)

@pytest.fixture(scope="module")
def grammar():
    return toxicity.Grammar({"zorbel": 1.0, "quimpf*": 1.0})


def test_clauses_are_weighed_by_what_surrounds_the_insult(grammar):
    aimed, plain = grammar.clause("you are a zorbel"), grammar.clause("what a zorbel")
    denied, reported = grammar.clause("that is not a zorbel"), grammar.clause("somebody said zorbel")
    assert aimed > plain > reported > denied > 0
    assert grammar.clause("a fine day") == 0
    assert grammar.clause("i will hurt you") < grammar.clause("you, i will hurt you")


def test_matches_are_whole_clauses_and_whole_words(grammar):
    text = "A fine day. You are a Zorbel! Unzorbel. Quimpfling"
    assert [text[a:b] for a, b, _ in grammar.matches(text)] == [" You are a Zorbel", " Quimpfling"]
    assert grammar.raw("") == 0


def test_composed_transducer_equals_running_both():
    first, second = toxicity._negation(), toxicity._reported()
    symbols = toxicity._SYMBOLS
    both, chance = toxicity.compose(first, second, symbols), random.Random(5)
    for _ in range(200):
        a = b = c = 0
        for symbol in chance.choices(symbols, k=8):
            a, between = first.step(a, symbol)
            b, expected = second.step(b, between)
            c, found = both.step(c, symbol)
            assert found == expected


def test_insults_are_learned_from_labels(spark):
    chance = random.Random(1)
    words = ["".join(chance.choices("abcdefgh", k=5)) for _ in range(400)]
    docs, labels = [(None, None, 0), (9999, None, 0)], [(None, 1), (9999, 0)]
    for i in range(400):
        text, toxic = chance.choices(words, k=40), i % 4 == 0
        if toxic:
            for _ in range(3):
                text.insert(chance.randrange(40), "zorbel")
        docs.append((i, " ".join(text), 1))
        labels.append((i, int(toxic)))
    docs, labels = spark.createDataFrame(docs, "doc_id bigint, text string, toxic int"), spark.createDataFrame(labels, "doc_id bigint, toxic int")
    learned = toxicity.learn(docs.where("doc_id % 3 <> 1"), labels.where("doc_id % 3 <> 1"))
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.toxicity(F.col("text"), learned).alias("s")).collect()}
    assert all((scores[i] >= 0.7) == (i % 4 == 0) for i in range(400) if i % 3 == 1)
    assert scores[None] == scores[9999] < 0.5
    nothing = toxicity.learn(docs.limit(0), labels.limit(0))
    assert nothing.insults == {} and 0 <= nothing.score("zorbel") < 0.5


# ---------------------------------------------------------------- language

def test_network_tells_languages_apart(spark):
    chance = random.Random(2)
    parts = {"aa": ["the", "ing", "and", "er"], "bb": ["ß", "sch", "ung", "ei"], "cc": ["ão", "nh", "lh", "os"]}

    def text(lang, n):
        return " ".join("".join(chance.choices(parts[lang], k=3)) for _ in range(n))

    rows = [(i, text(lang, chance.randint(3, 80)), lang) for i, lang in enumerate(chance.choices("aa bb cc".split(), [8, 1, 1], k=900))]
    odd = [(1000, None, "aa"), (1001, "", "bb"), (1002, "12 -- ½ ² ①", None), (None, text("bb", 5000), None), (1, *rows[1][1:])]
    docs = spark.createDataFrame(rows + odd, "doc_id bigint, text string, lang string")
    network = language.learn(docs.where("doc_id % 3 <> 1"))
    found = docs.select("doc_id", "lang", language.language(F.col("text"), network).alias("l")).select("doc_id", "lang", "l.*").collect()
    by_id = {r.doc_id: r for r in found}
    assert len(found) == len(rows) + len(odd)
    assert all(by_id[i].lang_pred == "und" and by_id[i].score == 0 for i in (1000, 1001, 1002))
    assert by_id[None].lang_pred == "bb"
    held_out = [r for r in found if r.doc_id is not None and r.doc_id % 3 == 1 and r.doc_id < 1000]
    assert sum(r.lang == r.lang_pred for r in held_out) >= 0.97 * len(held_out)
    assert language.learn(docs.limit(0)).predict(["text"]) == (["und"], [0.0])


# ---------------------------------------------------------------- language model

def test_base_scores_match_brute_force_and_the_model_is_a_distribution(spark):
    chance = random.Random(3)
    texts = [" ".join(chance.choices(["The", "cat", "été", "sat", "on", "a\tmat", "ÉTÉ"], k=chance.randint(1, 30))) for _ in range(300)]
    texts += [None, "", " \n", "unseen words here", "x" * 50_000]
    rows = [(i, t, 0.0) for i, t in enumerate(texts)] + [(0, texts[0], 0.0), (None, "the cat", 0.0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score double")
    held_out = F.coalesce(F.col("doc_id") % 5 == 3, F.lit(False))
    tokens = lambda t: (t or "").translate(LOWER).split() + [""]
    counts = collections.Counter(w for i, t, _ in rows if i is None or i % 5 != 3 for w in tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    expected = sorted(((i, len(tokens(t)), sum(w in counts for w in tokens(t)), total,
                        sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in tokens(t))) for i, t, _ in rows), key=str)
    found = sorted((tuple(r) for r in lm.language_model_scores(docs, held_out).collect()), key=str)
    assert [r[:4] for r in found] == [e[:4] for e in expected]
    assert all(math.isclose(r[4], e[4], rel_tol=1e-9) and -math.inf < r[5] < 0 for r, e in zip(found, expected))
    assert lm.language_model_scores(docs.limit(0), held_out).count() == 0
    assert lm.language_model_scores(docs.limit(5), F.lit(True)).count() == 5


def test_ngrams_are_counted_under_their_exact_context(spark):
    chance = random.Random(7)
    words = ["".join(chance.choices("abcdefghijklmnopqrstuvwxyzäöüßéè", k=chance.randint(1, 9))) for _ in range(20_000)]
    counts = [(w, chance.randint(0, 5), chance.randint(0, 2)) for w in dict.fromkeys(words)]
    lists = spark.createDataFrame(counts, "word string, counted bigint, deleted bigint").mapInArrow(
        lm._lists, "list bigint, words array<string>, counted array<bigint>, deleted array<bigint>, all_counted bigint, all_seen bigint, distinct bigint")
    found = lists.select("list", "words", "counted", "deleted").mapInArrow(lm._asked, "list bigint, gram bigint, counted bigint, deleted bigint")
    expected = collections.Counter()
    for word, counted, _ in counts:
        data = [None] * 4 + list(word.encode()) + [10]
        for end in range(5, len(data) + 1):
            expected[tuple(data[end - 5:end])] += counted
    assert len(expected) > 1 << 14
    rows = found.groupBy("gram").agg(F.sum("counted")).collect()
    assert sorted(n for _, n in rows) == sorted(expected.values())


def test_the_order_of_words_counts(spark):
    chance = random.Random(5)
    nouns, verbs = ["cat", "dog", "owl", "fox"], ["sees", "hears", "likes"]
    sentence = lambda: ["the", chance.choice(nouns), chance.choice(verbs), "a", chance.choice(nouns)]
    texts = [" ".join(w for _ in range(chance.randint(1, 4)) for w in sentence()) for _ in range(500)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(1000, "the cat sees a dog"), (1001, "dog a sees cat the")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    by_id = {r.doc_id: r for r in lm.language_model_scores(docs, F.col("doc_id") >= 1000).collect()}
    assert math.isclose(by_id[1000].base_score, by_id[1001].base_score)
    assert by_id[1000].score > by_id[1001].score + 3
    # The best that can be told: two of four nouns and one of three verbs.
    assert -3.5 < by_id[1000].score < math.log10(1 / 48)
