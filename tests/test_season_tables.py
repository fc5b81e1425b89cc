"""Season tables in time and with ties, against plain recomputation on small made-up leagues."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import json
import random
import uuid

import pytest

from leaguehouse.operators import results, tables
from leaguehouse.plans import season_tables, upsert
from leaguehouse.schemas import FACT_MATCHES, FEED_RESPONSES
from leaguehouse.sources import feed as feed_src
from tests.test_flatten import response

RUNS = [dt.datetime(2026, 10, d, 6) for d in (5, 12, 12, 19)]
RUNS[2] += dt.timedelta(hours=4)


def row(i, home, away, score, day=1, league=(1, 26), loaded=dt.datetime(2026, 10, 1), status="FINISHED"):
    date = dt.date(2026, 9 + (i % 4 == 0), day)
    values = dict(match_id=i, competition_id=league[0], season_id=league[1], status=status, match_date=date, home_team_id=home, away_team_id=away,
                  home_score_fulltime=score and score[0], away_score_fulltime=score and score[1], loaded_at=loaded)
    return tuple(values.get(c) for c in FACT_MATCHES.fieldNames())


def order(teams, matches):
    """Teams level on points, ranked by the table of their own meetings, over and over."""
    def table(of):
        sums = {t: [0, 0, 0] for t in of}
        for h, a, (x, y) in matches:
            if h in sums and a in sums:
                for t, f, g in ((h, x, y), (a, y, x)):
                    sums[t] = [sums[t][0] + 3 * (f > g) + (f == g), sums[t][1] + f - g, sums[t][2] + f]
        return sums

    whole = table(teams)

    def split(group):
        own = table(group)
        parts = [list(g) for _, g in itertools.groupby(sorted(group, key=lambda t: own[t], reverse=True), key=lambda t: own[t])]
        if len(parts) == 1:
            return sorted(group, key=lambda t: (-whole[t][1], -whole[t][2], t))
        return [t for part in parts for t in split(part)]

    level = itertools.groupby(sorted(teams, key=lambda t: -whole[t][0]), key=lambda t: whole[t][0])
    return [t for _, group in level for t in split(list(group))]


def test_ties_are_broken_by_own_meetings(spark):
    rng, rows, expected = random.Random(4), [], set()
    for league in [*((1, s) for s in range(25)), (None, 3), (None, None)]:
        teams, played = range(1, rng.randint(3, 8)), []
        for h, a in itertools.permutations(teams, 2):
            if rng.random() < 0.8:
                played.append((h, a, (rng.randint(0, 1), rng.randint(0, 1))))
        rows += [row(len(rows) + i, *m, league=league) for i, m in enumerate(played)]
        there = {t for h, a, _ in played for t in (h, a)}
        expected |= {(*league, t, n) for n, t in enumerate(order(sorted(there), played), 1)}
    rows += [row(10_000, 1, None, (0, 0), league=(2, 1)), row(10_001, 5, 6, None, league=(1, 1))]
    found = tables.head_to_head_table(spark.createDataFrame(rows, FACT_MATCHES)).collect()
    assert {tuple(r)[:4] for r in found} == expected | {(2, 1, 1, 1)} and len(found) == len(expected) + 1
    assert tables.head_to_head_table(spark.createDataFrame([], FACT_MATCHES)).collect() == []


@pytest.fixture(scope="module")
def story(spark):
    """Stored matches and four runs: late results, corrections, a postponement, a match that changes its league."""
    rng = random.Random(9)
    state = {i: dict(id=i, h=rng.randint(1, 5), a=rng.randint(6, 9), score=(rng.randint(0, 3), rng.randint(0, 3)), day=rng.randint(1, 28), season=26 + i % 2)
             for i in range(30)}
    stored = [row(i, m["h"], m["a"], m["score"] if i % 3 else None, m["day"], (1, m["season"]), dt.datetime(2026, 10, 1 + 7 * (i % 2)),
                  "FINISHED" if i % 3 else "TIMED") for i, m in state.items()]
    answers = []
    for n, run in enumerate(RUNS):
        listed = []
        for i in rng.sample(sorted(state), 12) if n != 2 else []:
            m = state[i]
            if rng.random() < 0.4:
                m["score"] = (rng.randint(0, 3), rng.randint(0, 3))
            if rng.random() < 0.1:
                m |= {"season": 53 - m["season"], "day": 10}
            listed.append({"id": i, "status": "FINISHED" if rng.random() < 0.9 else "POSTPONED", "utcDate": f"2026-{9 + (i % 4 == 0):02}-{m['day']:02}T15:00:00Z",
                           "season": {"id": m["season"]}, "homeTeam": {"id": m["h"]}, "awayTeam": {"id": m["a"]},
                           "score": {"fullTime": dict(zip(("home", "away"), m["score"]))}})
        answers.append(response(n + 1, "matches", json.dumps({"competition": {"id": 1}, "matches": listed}), run=run))
    checked = feed_src.checked(spark.createDataFrame(answers, FEED_RESPONSES)).checkpoint()
    return spark.createDataFrame(stored, FACT_MATCHES), checked


def plain_table(matches):
    return {(r.competition_id, r.season_id, r.team_id): r for r in results.season_table(matches).collect()}


COLUMNS = ["position", "played", "won", "drawn", "lost", "goals_for", "goals_against", "goal_difference", "points"]


def differences(old, new, columns):
    pick = lambda r: r and tuple(r[c] for c in columns)
    return {key: pick(new.get(key)) or (None,) * len(columns) for key in old.keys() | new.keys()
            if old.get(key) is None or new.get(key) is None or any(old[key][c] != new[key][c] for c in COLUMNS)}


def test_changes_equal_full_recomputation_after_every_run(spark, scratch, story):
    stored, checked = story
    target = f"{scratch}/season-tables-{uuid.uuid4().hex[:8]}"
    season_tables.update_season_tables(stored, checked.where(f"run_started_at < '{RUNS[1]}'"), target)  # stopped after the first run
    found = collections.defaultdict(dict)
    for r in season_tables.update_season_tables(stored, checked, target).collect():
        assert (r.competition_id, r.season_id, r.team_id) not in found[r.run_started_at]
        found[r.run_started_at][r.competition_id, r.season_id, r.team_id] = tuple(r[c] for c in COLUMNS)
    before = plain_table(stored)
    for run in RUNS:
        now = plain_table(upsert.merge_versions(stored, checked.where(f"run_started_at <= '{run}'")))
        assert found[run] == differences(before, now, COLUMNS)
        before = now
    last = season_tables.read_season_tables(spark, target, RUNS[-1]).collect()
    assert {tuple(r[:3]): tuple(r[c] for c in COLUMNS) for r in last} == {k: tuple(r[c] for c in COLUMNS) for k, r in before.items()}


def test_restated_tables_equal_recomputation_for_every_pair_of_days(spark, story):
    stored, checked = story
    versions = [r.asDict(recursive=True) for r in upsert.match_versions(stored, checked).collect()]
    versions = [v | {"precedence": tuple(-1 if x is None else x for x in v["precedence"].values())} for v in versions]
    days = sorted({v["as_of"].date() for v in versions})

    def table(day, known):
        best = {}
        for v in sorted(versions, key=lambda v: v["precedence"]):
            if v["as_of"].date() <= known:
                best[v["match_id"]] = v
        rows = collections.defaultdict(lambda: dict.fromkeys(COLUMNS, 0))
        for v in best.values():
            x, y = v["home_score_fulltime"], v["away_score_fulltime"]
            if v["status"] == "FINISHED" and None not in (x, y) and v["match_date"] and v["match_date"] <= day:
                for t, f, g in ((v["home_team_id"], x, y), (v["away_team_id"], y, x)):
                    r = rows[v["competition_id"], v["season_id"], t]
                    for c, n in (("played", 1), ("won", f > g), ("drawn", f == g), ("lost", f < g), ("goals_for", f), ("goals_against", g),
                                 ("goal_difference", f - g), ("points", 3 * (f > g) + (f == g))):
                        r[c] += n
        for league in {k[:2] for k in rows}:
            ranked = sorted((k for k in rows if k[:2] == league), key=lambda k: (-rows[k]["points"], -rows[k]["goal_difference"], -rows[k]["goals_for"], k[2]))
            for n, k in enumerate(ranked, 1):
                rows[k]["position"] = n
        return rows

    expected, shown = set(), ["position", "played", "goal_difference", "points"]
    for day, (before, known) in itertools.product(days, itertools.pairwise(days)):
        if day < known:
            expected |= {(day, known, *k, *v) for k, v in differences(table(day, before), table(day, known), shown).items()}
    found = [tuple(r) for r in tables.restated_tables(stored, checked).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and expected
