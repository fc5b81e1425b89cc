"""Ratings against brute-force versions; streams against their batch counterparts; sketches against exact counts."""

from __future__ import annotations

import os
import uuid

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from leaguehouse import jobs
from leaguehouse.functions.match import counted
from leaguehouse.operators import matches
from leaguehouse.sources.warehouse import read_stored
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def stored(spark):
    return read_stored(spark, f"{data_dir()}/sf0.001/fact_matches.parquet", "fact_matches")


def test_outcome_probabilities_are_distributions(spark):
    df = jobs.outcome_model(spark, f"{data_dir()}/sf0.001").collect()
    assert df
    for r in df:
        assert r.p_home_win + r.p_draw + r.p_away_win == pytest.approx(1.0)
        assert min(r.p_home_win, r.p_draw, r.p_away_win) >= 0


def test_approx_distinct_within_five_percent(spark):
    folder = f"{data_dir()}/sf0.01"
    got = {r.competition_id: (r.approx_players, r.exact_rows) for r in jobs.approx_distinct_scorers(spark, folder).collect()}
    scorers = read_stored(spark, f"{folder}/dim_scorers.parquet", "dim_scorers").where("competition_id is not null")
    exact = {r.competition_id: (r.d, r.n) for r in scorers.groupBy("competition_id").agg(
        F.count_distinct("player_id").alias("d"), F.count(F.lit(1)).alias("n")).collect()}
    assert set(got) == set(exact)
    for cid, (d, n) in exact.items():
        assert abs(got[cid][0] - d) <= 0.05 * d
        assert got[cid][1] == n


def test_goal_quantiles_within_rank_bounds(spark):
    folder = f"{data_dir()}/sf0.01"
    got = jobs.approx_goal_quantiles(spark, folder).collect()
    stored = read_stored(spark, f"{folder}/fact_matches.parquet", "fact_matches")
    values = {}
    for r in stored.where(counted()).select("competition_id", "home_score_fulltime", "away_score_fulltime").collect():
        values.setdefault(r[0], []).append(r[1] + r[2])
    for r in got:
        xs = sorted(values[r.competition_id])
        n = len(xs)
        assert r.n == n and r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = xs.index(v) + 1, n - xs[::-1].index(v)
            assert lo <= q * n + 0.01 * n + 1 and hi >= q * n - 0.01 * n - 1


def _land(spark, df, folder, parts):
    df.repartition(parts, "match_id").write.parquet(folder)
