"""Title odds, match history and report arguments on hand-made matches (all made up for the test)."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest

from leaguehouse.operators import odds, results, standings
from leaguehouse.plans import upsert
from leaguehouse.schemas import FACT_MATCHES, FEED_RESPONSES, STANDINGS_SNAPSHOT
from leaguehouse.sources import feed as feed_src
from tests.test_flatten import response


def stored_match(number, home, away, score=None, status=None, season=2026, day=1):
    at = dt.datetime(2026, 9, day, 15)
    values = {"match_id": number, "competition_id": 1, "season_id": season, "match_timestamp": at, "utc_date": f"{at:%Y-%m-%dT%H:%M:%SZ}",
              "status": status or ("FINISHED" if score else "TIMED"), "home_team_id": home, "away_team_id": away,
              "home_score_fulltime": score and score[0], "away_score_fulltime": score and score[1], "loaded_at": dt.datetime(2026, 10, 1)}
    return tuple(values.get(name) for name in FACT_MATCHES.fieldNames())


def test_title_odds_against_every_outcome(spark):
    played = [(1, 2, (2, 0)), (2, 3, (1, 1)), (3, 1, (0, 1)), (4, 2, (0, 3))]
    pending = [(2, 1), (3, 2), (1, 3)]
    rows = [stored_match(i, h, a, s, day=i + 1) for i, (h, a, s) in enumerate(played)]
    rows += [stored_match(10 + i, h, a, day=20) for i, (h, a) in enumerate(pending)]
    rows += [stored_match(20, 1, 2, (0, 5), season=2025)]
    rows += [stored_match(21, 1, 2, None, "POSTPONED", day=25)]
    got = {r.team_id: r for r in odds.title_odds(spark.createDataFrame(rows, FACT_MATCHES)).collect()}
    start, share = {1: 6, 2: 4, 3: 1, 4: 0}, {(3, 0): 1 / 4, (1, 1): 1 / 4, (0, 3): 2 / 4}
    title, mean = dict.fromkeys(start, 0.0), dict.fromkeys(start, 0.0)
    for outcome in itertools.product(share, repeat=len(pending)):
        points, p = dict(start), 1.0
        for (home, away), (h, a) in zip(pending, outcome):
            points[home] += h
            points[away] += a
            p *= share[h, a]
        first = [t for t in points if points[t] == max(points.values())]
        for t in points:
            mean[t] += p * points[t]
            title[t] += p * (t in first) / len(first)
    assert {t: r.points for t, r in got.items()} == start
    assert {t: r.remaining for t, r in got.items()} == {1: 2, 2: 2, 3: 2, 4: 0}
    for t, r in got.items():
        assert r.expected_points == pytest.approx(mean[t])
        assert r.title_probability == pytest.approx(title[t], abs=0.02)
    assert got[4].title_probability == 0
    assert sum(r.title_probability for r in got.values()) == pytest.approx(1)


def test_a_returning_state_opens_a_new_period(spark):
    def seen(number, month, status):
        return response(number, "matches", {"competition": {"id": 1}, "matches": [
            {"id": 1, "status": status, "utcDate": "2026-09-01T15:00:00Z"}]}, run=dt.datetime(2026, month, 1))

    feed = spark.createDataFrame([seen(1, 11, "TIMED"), seen(2, 12, "POSTPONED"), seen(3, 12, "TIMED"), seen(4, 9, "POSTPONED")], FEED_RESPONSES)
    history = upsert.match_history(spark.createDataFrame([stored_match(1, 1, 2)], FACT_MATCHES), feed_src.checked(feed))
    # In December the later of two responses counts, and it repeats the known state.
    assert [(r.version, r.valid_from.month, r.valid_to and r.valid_to.month, r.status) for r in history.orderBy("version").collect()] == [
        (1, 9, 10, "POSTPONED"), (2, 10, None, "TIMED")]


def test_head_to_head_of_named_teams(spark):
    rows = [stored_match(1, 1, 2, (2, 0)), stored_match(2, 2, 1, (1, 1), day=3), stored_match(3, 1, 3, (0, 4)), stored_match(4, 2, 1)]
    matches = spark.createDataFrame(rows, FACT_MATCHES)
    assert [tuple(r)[:8] for r in results.head_to_head(matches, 2, 1).collect()] == [(1, 2, 2, 1, 0, 1, 3, 1)]
    assert results.head_to_head(matches, 1).count() == 2


def test_standings_as_of_a_day(spark):
    def row(number, day, points):
        values = {"id": number, "competition_id": 1, "standing_type": "TOTAL", "team_id": 5, "points": points, "loaded_at": dt.datetime(2026, 9, day)}
        return tuple(values.get(name) for name in STANDINGS_SNAPSHOT.fieldNames())

    table = spark.createDataFrame([row(1, 1, 3), row(2, 8, 6)], STANDINGS_SNAPSHOT)
    assert [r.points for r in standings.current_standings(table).collect()] == [6]
    assert [r.points for r in standings.current_standings(table, as_of=dt.datetime(2026, 9, 7)).collect()] == [3]
