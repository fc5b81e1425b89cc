"""Hard negatives against a comparison of all pairs, on vectors made for these tests."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from leaguehouse.llm import negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string"


def brute(rows, is_anchor, positives, hardest, band):
    def usable(r):
        return None not in r[:3] and None not in r[1] and all(map(math.isfinite, r[1]))

    found = {}
    for vec_id, vector, label, _ in filter(usable, rows):
        row = (label, tuple(math.floor(256 * x) for x in vector))
        found[vec_id] = min(row, found.get(vec_id, row))
    out = []
    for a, (label, v) in found.items():
        if is_anchor(a):
            ranked = sorted((-sum(map(int.__mul__, v, w)), i, other) for i, (other, w) in found.items() if i != a)
            for p_score, p, _ in [r for r in ranked if r[2] == label][:positives]:
                inside = [r for r in ranked if r[2] != label and band[0] * -p_score <= 100 * -r[0] <= band[1] * -p_score]
                out += [(a, p, k, n, -p_score, -n_score) for k, (n_score, n, _) in enumerate(inside[:hardest], 1)]
    return out


def vectors(count, size=8):
    """Made up: directions around a few centres, repeated vectors and rows that take no part."""
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(size)] for _ in range(5)]
    rows = []
    for i in range(count):
        centre = centres[i % 5]
        # Halves are exact as floats, so both sides round the same numbers.
        rows.append((i, [round(c * 64 + rng.gauss(0, 30)) / 128 for c in centre], (i % 5 + (i % 7 == 0)) % 5, "x"))
    rows += [(count + i, rows[3][1], i % 3, "x") for i in range(12)]
    odd = [(None, rows[0][1], 1, "x"), (9001, None, 1, "x"), (9002, rows[0][1], None, "x"), (9003, [None] * size, 1, "x"),
           (9004, [float("nan")] * size, 1, "x"), (9005, [float("inf")] * size, 1, "x"), (9006, [0.0] * size, 1, "x"), (9010, [], 2, "x"),
           (9007, rows[0][1][:3], 1, "x"), rows[5], (rows[6][0], rows[7][1], 0, "x"), (9020, [1.0] * size, 77, "x")]
    return rows + odd


@pytest.mark.parametrize("most", [16_384, 30])
def test_hard_negatives_match_all_pairs(spark, monkeypatch, most):
    monkeypatch.setattr(negatives, "ANCHORS", most)
    monkeypatch.setattr(negatives, "MEMBERS", 8)
    rows = vectors(700)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = negatives.hard_negatives(docs, F.col("vec_id") % 10 == 0, 3, 4, (30, 90)).collect()
    assert sorted(map(tuple, found)) == sorted(brute(rows, lambda i: i % 10 == 0, 3, 4, (30, 90)))
    assert len(found) > 500


def test_no_rows_and_no_anchors(spark):
    docs = spark.createDataFrame(vectors(20), SCHEMA)
    assert negatives.hard_negatives(docs.where("false"), F.lit(True)).collect() == []
    assert negatives.hard_negatives(docs, F.lit(False)).collect() == []
