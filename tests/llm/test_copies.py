"""Exact and near duplicates against brute force on small rows made for these tests."""

from __future__ import annotations

import collections
import hashlib
import itertools
import string

import numpy as np
import pytest
import xxhash

from leaguehouse.llm import copies, near_copies

SCHEMA = "doc_id bigint, text string, kept string, key int"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
LONG = " ".join(f"word{i}" for i in range(3000))


def rows():
    """Made up: equal texts in other case, near copies, repeated rows, nulls, blanks and a long text."""
    texts = ["One two three four", "one TWO three four", "ÉTÉ un", "été un", None, "", " \t\n", "a", "A", LONG, LONG + " end",
             LONG.replace("word7 ", "other "), "x y z", "x y z"]
    out = [(i, t, "no", i) for i, t in enumerate(texts)]
    return out + [out[0], (None, "one two three four", "no", 0), (None, "only without an id", "no", 0)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA)


def test_copy_groups_match_brute_force(docs):
    groups = collections.defaultdict(list)
    for doc_id, text, *_ in rows():
        groups[(text or "").translate(LOWER)].append(doc_id)
    expected = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        expected += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    for capacity in (1, 100_000):
        found = [tuple(r) for r in copies.copy_groups(docs, capacity).collect()]
        assert sorted(found, key=str) == sorted(expected, key=str)


def test_one_row_of_each_group_stays_with_all_columns(docs):
    kept = copies.drop_copies(docs)
    assert kept.columns == docs.columns
    texts = [(r.text or "").translate(LOWER) for r in kept.collect()]
    assert sorted(texts) == sorted({(t or "").translate(LOWER) for _, t, *_ in rows()})


def test_directory_splits_only_overfull_buckets(spark):
    keys = spark.createDataFrame([(k,) for k in [1, 2, 3, 4, -1]], "key bigint")
    buckets = {(r.depth, r.prefix): r.texts for r in copies.directory(keys, 4).collect()}
    assert buckets == {(1, 0): 4, (1, 1): 1}
    assert [(r.depth, r.prefix, r.texts) for r in copies.directory(keys, 5).collect()] == [(0, 0, 5)]


def simhash(text: str | None, shingle: int) -> int:
    words = [w for w in (text or "").translate(LOWER).replace("\t", " ").replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[i: i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copy_groups_match_brute_force(docs):
    prints = [(i, simhash(t, 3)) for i, t, *_ in rows()]
    group = {p: {p} for _, p in prints}
    for a, b in itertools.combinations(list(group), 2):
        if (a ^ b).bit_count() <= 3 and group[a] is not group[b]:
            merged = group[a] | group[b]
            group |= dict.fromkeys(merged, merged)
    expected = [(i, f"{p:016x}", min((j for j, q in prints if q in group[p] and j is not None), default=None)) for i, p in prints]
    found = [tuple(r) for r in near_copies.near_copy_groups(docs).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_links_connect_exactly_the_close_fingerprints():
    random = np.random.default_rng(3)
    centres = random.integers(0, 1 << 64, 30, np.uint64, endpoint=False)
    prints = np.unique(np.concatenate([centres ^ np.uint64(sum(1 << int(b) for b in random.integers(0, 64, 1))) for _ in range(12)]))
    sets = random.integers(0, 2, len(prints))

    def classes(links):
        label = {int(p): int(p) for p in prints}
        for a, b in links:
            old, new = label[int(a)], label[int(b)]
            label = {p: new if at == old else at for p, at in label.items()}
        groups = collections.defaultdict(set)
        for p, at in label.items():
            groups[at].add(p)
        return sorted(map(sorted, groups.values()))

    close = [(a, b) for (i, a), (j, b) in itertools.combinations(enumerate(prints), 2)
             if sets[i] == sets[j] and int(a ^ b).bit_count() <= 3]
    found = list(zip(*near_copies.link_sets(sets, prints, 3)))
    assert len(close) > len(found) and classes(found) == classes(close)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert copies.copy_groups(empty).count() == 0
    assert copies.drop_copies(empty).count() == 0
    assert near_copies.near_copy_groups(empty).count() == 0
