"""The Merkle manifest against a plain recursive tree, on small rows made for these tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from leaguehouse.llm import manifest

SCHEMA = "doc_id bigint, lang string, text string, tree int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def brute(nodes):
    """The root over ``nodes`` and, for each, its siblings from the bottom up."""
    if len(nodes) <= 1:
        return nodes[0], [[]]
    pairs = [nodes[i: i + 2] for i in range(0, len(nodes), 2)]
    root, above = brute([sha("".join(pair)) for pair in pairs])
    return root, [pair[:k] + pair[k + 1:] + above[i] for i, pair in enumerate(pairs) for k in range(len(pair))]


def rows(count):
    """Made up: one large group, small ones, a null group and texts that are null, empty or not ASCII."""
    languages = ["en", "en", "en", "de", "é", None]
    texts = ["a text", None, "", "Ünï", "x" * 5000]
    out = [(i, languages[i % 6] if i % 50 else "rare", texts[i % 5], i) for i in range(count)]
    return out + [(count + 1, "single", "alone", 0)]


@pytest.mark.parametrize("count, levels", [(0, 13), (1, 13), (90, 13), (90, 2)])
def test_manifest_matches_a_recursive_tree(spark, count, levels):
    data = rows(count)
    leaves = {r[0]: sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r[:3])) for r in data}
    groups = {}
    for doc_id, lang, *_ in data:
        groups.setdefault(lang, []).append(doc_id)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    subroots = {g: brute([leaves[i] for i in groups[g]]) for g in names}
    root, tops = brute([subroots[g][0] for g in names])
    expected = {i: (leaves[i], subroots[g][0], root, sha("".join(subroots[g][1][k] + tops[n])))
                for n, g in enumerate(names) for k, i in enumerate(groups[g])}

    docs = spark.createDataFrame(data, SCHEMA)
    changed = F.when(F.col("doc_id") % 4 == 1, "forged").otherwise(F.col("text"))
    found = manifest.verify(docs.select("*", manifest.leaf(F.col("doc_id"), F.col("lang"), F.col("text")).alias("leaf"),
                                        manifest.leaf(F.col("doc_id"), F.col("lang"), changed).alias("current")), "lang", levels).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in found} == expected
    assert all(r.verified == (r.doc_id % 4 != 1) == (r.folded_root == root) for r in found)
    assert all(manifest.fold(r.leaf, r.proof) == root for r in found)


def test_repeated_rows_and_null_ids_are_leaves_of_their_own(spark):
    docs = spark.createDataFrame([(None, "en", "a", 0), (1, "en", "b", 0), (1, "en", "b", 0), (None, None, None, 0)], SCHEMA)
    leaf = manifest.leaf(F.col("doc_id"), F.col("text"))
    found = manifest.verify(docs.select("*", leaf.alias("leaf"), leaf.alias("current")), "lang").collect()
    assert len(found) == 4 and all(r.verified for r in found)
    assert manifest.verify(docs.where("false").select("*", leaf.alias("leaf"), leaf.alias("current")), "lang").collect() == []
