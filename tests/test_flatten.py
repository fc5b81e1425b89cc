"""Flattening and payload checks on hand-built responses.

All teams, players, referees and competitions below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import tracemalloc

import pyarrow as pa
import pytest

from leaguehouse.operators import flatten, formats, quality
from leaguehouse.schemas import FEED_RESPONSES
from leaguehouse.sources import feed as feed_src

RUN = dt.datetime(2026, 11, 10, 6, 0)


def response(rid, resource, body, code="TST", status=200, seq=None, run=RUN, endpoint=None):
    text = body if isinstance(body, str) else json.dumps(body)
    return (rid, run, seq or rid, resource, code, None, endpoint or f"competitions/{code}/{resource}/{rid}",
            run + dt.timedelta(seconds=rid), status, text)


TEAMS = {
    "competition": {"id": 1, "name": "Test League"},
    "teams": [
        {"id": 11, "name": "Alder Town", "shortName": "Alder", "tla": "ALD", "area": {"name": "Norland"},
         "founded": 1901, "venue": "Alder Park", "clubColors": "Red", "website": "https://alder.example"},
        {"id": 12, "name": "Birch Rovers"},
        {"id": 13, "name": "Cedar City", "shortName": None, "area": None, "founded": None},
        {"id": 14, "name": "Dunmore", "area": {"name": None}, "tla": "dün "},
        {"name": "No Id United"},
    ],
}

MATCHES = {
    "competition": {"id": 1, "name": None},
    "matches": [
        {"id": 101, "utcDate": "2025-02-28T23:45:10Z", "status": "AWARDED", "matchday": 24, "stage": "PLAY_OFF",
         "season": {"id": 2024}, "homeTeam": {"id": 11, "name": "Alder Town"},
         "awayTeam": {"id": 12, "name": "Birch Rovers"},
         "score": {"winner": "AWAY_TEAM", "duration": "EXTRA_TIME", "fullTime": {"home": 3, "away": 5},
                   "halfTime": {"home": 0, "away": 2}},
         "referees": [{"id": 4, "name": "Cy Whistle"}, {"id": 5, "name": "Di Flag"}]},
        {"id": 102, "utcDate": "2024-12-31T00:05:00Z", "status": "IN_PLAY", "matchday": 19,
         "homeTeam": {"id": 13}, "awayTeam": {"id": 14, "name": "Dunmore"},
         "score": {"fullTime": {"home": 4, "away": 4}}},
        {"id": 103, "utcDate": "2026-11-31T25:61:00Z", "status": "SCHEDULED", "score": None,
         "referees": [{"name": "Ann Official"}, {"id": 7}, {"name": "Bo Linesman"}]},
        {"id": 104, "utcDate": "07/11/2026 15:00", "status": "TIMED", "season": None,
         "homeTeam": None, "referees": None},
        {"id": 105, "status": "POSTPONED", "matchday": 2, "stage": "", "utcDate": None},
    ],
}

STANDINGS = {
    "competition": {"id": 1, "name": "Test League"},
    "season": {"id": 2026, "startDate": "2026-08-01", "endDate": "2027-05-31"},
    "standings": [
        {"type": "TOTAL", "group": "A", "table": [
            {"position": 1, "team": {"id": 11, "name": "Alder Town"}, "playedGames": 2, "won": 2, "draw": 0,
             "lost": 0, "points": 6, "goalsFor": 4, "goalsAgainst": 1, "goalDifference": 3, "form": "W,W"},
            {"position": None, "team": {"id": 12, "name": "Birch Rovers"}, "playedGames": 2, "won": 0,
             "draw": 0, "lost": 2, "points": 0, "goalsFor": 1, "goalsAgainst": 4, "goalDifference": -3,
             "form": None},
        ]},
        {"table": [{"team": {"name": "Cedar City"}}]},
        {"type": "AWAY", "table": []},
        {"type": "HOME"},
    ],
}

SCORERS = {
    "competition": {"id": 1, "name": "Test League"},
    "season": {"id": 2026},
    "scorers": [
        {"player": {"id": 501, "name": "Eli Striker", "nationality": "Norland"}, "team": {"id": 11, "name": "Alder"},
         "goals": 3, "assists": 1, "penalties": 0, "playedMatches": 2},
        {"player": {"name": "Fay Forward"}, "team": {"id": 12}, "goals": 1},
    ],
}


@pytest.fixture(scope="module")
def checked(spark):
    rows = [
        response(1, "teams", TEAMS),
        response(2, "matches", MATCHES),
        response(3, "standings", STANDINGS),
        response(4, "scorers", SCORERS),
        response(5, "matches", {"competition": {"id": 1}, "matches": []}),
        response(6, "matches", {"competition": {"id": 1}, "matches": None}),
        response(7, "matches", {"competition": {"id": 1}}),
        response(8, "matches", {"matches": {"id": 1}}),
        response(9, "matches", '{"matches": [{"id": 1'),
        response(10, "matches", "[]"),
        response(11, "matches", "42"),
        response(12, "teams", {"message": "Too many requests"}, status=429),
        response(13, "team", {"id": 11, "name": "Alder Town"}, code=None),
        response(14, "competitions", {"competitions": [{"id": 1}]}, code=None),
        response(14, "competitions", {"competitions": [{"id": 1}]}, code=None),
    ]
    feed = spark.createDataFrame(rows, FEED_RESPONSES)
    return feed_src.checked(feed_src.distinct_responses(feed)).cache()


def by(rows, key):
    return {r[key]: r for r in rows}


def test_payload_verdicts(checked):
    got = {r["response_id"]: (r["verdict"], r["record_count"], r["body_kind"])
           for r in checked.select("response_id", "verdict", "record_count", "body_kind").collect()}
    assert got[1] == ("ok", 5, "object")
    assert got[5] == ("empty_list", None, "object")
    assert got[6] == ("empty_list", None, "object")
    assert got[7] == ("missing_key", None, "object")
    assert got[8] == ("empty_list", None, "object")
    assert got[9] == ("not_object", None, "invalid")
    assert got[10] == ("not_object", None, "array")
    assert got[11] == ("not_object", None, "other")
    assert got[12][0] == "http_error"
    assert got[13] == ("ok", None, "object")
    assert got[14] == ("ok", 1, "object")
    assert len(got) == 14


@pytest.mark.parametrize("body", [
    "", "  ", '{"matches": [{"id": 1}]}]', '{"matches": [{"id": 1}]}] text', '{"matches": [{"id": 1}]},{"end_mark":0}]',
    '{"matches": [{"id": 1}]},', '{"matches": [{"id": 1}]} trailing', '{"matches": [{"id": 1}]}{"matches": [{"id": 2}]}',
    '{"matches": [{"id": 1}]},{"matches": [{"id": 2}]}', "{'matches': [{'id': 1}]}", '{"matches": [{"id": NaN}]}',
    '{"matches": [{"id": 1, "id": 2}]}'])
def test_broken_bodies_are_rejected(spark, body):
    feed = spark.createDataFrame([response(1, "matches", body)], FEED_RESPONSES)
    row = feed_src.checked(feed).first()
    assert (row.verdict, row.body_kind, row.record_count) == ("not_object", "invalid", None)


def test_teams_defaults_and_nulls(checked):
    rows = by(flatten.flatten_teams(checked).collect(), "team_id")
    assert len(rows) == 5
    full = rows[11]
    assert (full.short_name, full.tla, full.country, full.founded, full.stadium) == (
        "Alder", "ALD", "Norland", 1901, "Alder Park")
    bare = rows[12]
    assert (bare.short_name, bare.tla, bare.country, bare.stadium, bare.club_colors, bare.website) == ("",) * 6
    assert bare.founded is None
    nulls = rows[13]
    assert nulls.short_name is None and nulls.country == "" and nulls.founded is None
    assert rows[14].country is None and rows[14].tla == "dün "
    assert rows[None].team_name == "No Id United"
    assert full.loaded_at == RUN


def test_matches_fields(checked):
    rows = by(flatten.flatten_matches(checked).collect(), "match_id")
    assert len(rows) == 5
    win = rows[101]
    assert (win.day, win.month, win.year, win.day_of_week) == (28, 2, 2025, 6)
    assert win.match_date == dt.date(2025, 2, 28)
    assert win.match_timestamp == dt.datetime(2025, 2, 28, 23, 45, 10)
    assert win.referees == "Cy Whistle, Di Flag" and win.duration == "EXTRA_TIME" and win.winner == "AWAY_TEAM"
    assert (win.home_score_fulltime, win.away_score_fulltime, win.home_score_halftime) == (3, 5, 0)
    assert win.competition_name is None and win.competition_id == 1 and win.season_id == 2024
    draw = rows[102]
    assert draw.referees == "" and draw.home_team_name == "" and draw.stage == "" and draw.winner is None
    assert draw.duration == "REGULAR"
    bad = rows[103]
    assert bad.match_timestamp is None and bad.match_date is None and bad.day is None
    assert bad.utc_date == "2026-11-31T25:61:00Z"
    assert bad.referees == "Ann Official, , Bo Linesman"
    assert bad.home_score_fulltime is None and bad.duration == "REGULAR"
    other = rows[104]
    assert other.match_date is None and other.referees == "" and other.home_team_id is None
    assert other.home_team_name == "" and other.season_id is None
    assert rows[105].utc_date is None and rows[105].stage == "" and rows[105].matchday == 2


def test_standings_entries(checked):
    rows = flatten.flatten_standings(checked).collect()
    assert len(rows) == 3
    first = [r for r in rows if r.team_id == 11][0]
    assert (first.standing_type, first.position, first.points, first.form) == ("TOTAL", 1, 6, "W,W")
    assert (first.season_start, first.season_end, first.season_id) == ("2026-08-01", "2027-05-31", 2026)
    second = [r for r in rows if r.team_id == 12][0]
    assert second.position is None and second.form == ""
    default = [r for r in rows if r.team_name == "Cedar City"][0]
    assert default.standing_type == "TOTAL" and default.team_id == 0 and default.position == 0
    assert default.played_games == 0 and default.form == ""


def test_scorers(checked):
    rows = flatten.flatten_scorers(checked).collect()
    assert len(rows) == 2
    nameless = [r for r in rows if r.player_id is None][0]
    assert nameless.player_name == "Fay Forward" and nameless.nationality == "" and nameless.team_name == ""
    assert nameless.assists is None and nameless.played_matches is None and nameless.goals == 1


def test_key_checks_agree_with_flattened_rows(checked):
    checks = {r.response_id: r for r in quality.key_checks(checked).collect()}
    assert checks[1].row_count == 5 and checks[1].null_keys == 1 and checks[1].result == "null_key"
    assert checks[2].result == "ok" and checks[2].row_count == 5
    assert checks[3].row_count == 3 and checks[3].null_keys == 0
    assert checks[4].result == "null_key"
    flattened = {}
    for fn, key in ((flatten.flatten_teams, "team_id"), (flatten.flatten_matches, "match_id"),
                    (flatten.flatten_standings, "team_id"), (flatten.flatten_scorers, "player_id")):
        for r in fn(checked).collect():
            n, z = flattened.get(r.response_id, (0, 0))
            flattened[r.response_id] = (n + 1, z + (r[key] is None))
    for rid, (n, z) in flattened.items():
        assert (checks[rid].row_count, checks[rid].null_keys) == (n, z)


def test_date_dimension(checked):
    dates = flatten.date_dimension(flatten.flatten_matches(checked)).orderBy("date_id").collect()
    assert [(d.date_id, d.matchday) for d in dates] == [(20241231, 19), (20250228, 24)]
    assert [d.day_of_week for d in dates] == [3, 6]


def test_date_dimension_merged_prefers_lowest_matchday(spark):
    rows = [(dt.date(2024, 1, 6), 6, 1, 2024, 7, m) for m in (None, 3, 2)] + [
        (dt.date(2024, 1, 7), 7, 1, 2024, 1, None)]
    df = spark.createDataFrame(rows, "match_date date, day int, month int, year int, day_of_week int, matchday int")
    merged = {r.date_id: r.matchday for r in flatten.date_dimension_merged(df).collect()}
    assert merged == {20240106: 2, 20240107: None}
    assert flatten.date_dimension(df).count() == 4


def test_constraint_checks(spark):
    long_name = "X" * 101
    body = {"competition": {"id": 1}, "teams": [
        {"id": 3000000000, "name": "Big Id"}, {"id": 21, "name": long_name, "tla": "ABCDEFGHIJK"},
        {"id": 22, "name": "Twice"}, {"id": 22, "name": "Twice"}, {"id": 23, "name": "Ünïcödé" * 14}]}
    feed = spark.createDataFrame([response(1, "teams", body)], FEED_RESPONSES)
    checked = feed_src.checked(feed)
    got = {(r.check_name, r.column_name): r.violations for r in quality.constraint_checks(checked).collect()}
    assert got == {("out_of_range", "team_id"): 1, ("too_long", "team_name"): 1, ("too_long", "tla"): 1,
                   ("duplicate_key", "team_id"): 2}
    clean = quality.clean_rows(flatten.team_rows(checked), "teams").select("team_id").collect()
    assert sorted(r.team_id for r in clean) == [23]


def test_integers_beyond_64_bits_are_reported(spark):
    huge = 10 ** 20 - 1
    body = {"competition": {"id": 1}, "matches": [{"id": huge, "matchday": -huge}, {"id": huge}, {"id": 5, "matchday": 3}]}
    checked = feed_src.checked(spark.createDataFrame([response(1, "matches", body)], FEED_RESPONSES))
    got = {(r.check_name, r.column_name): r.violations for r in quality.constraint_checks(checked).collect()}
    assert got == {("out_of_range", "match_id"): 2, ("out_of_range", "matchday"): 1, ("duplicate_key", "match_id"): 2}


def test_competition_status_reason_is_lowest_request(spark):
    good = {"competition": {"id": 1}, "teams": [{"id": 1, "name": "A"}]}
    rows = [
        response(1, "teams", good, code="AAA", seq=1),
        response(2, "matches", {"competition": {"id": 1}, "matches": [{"status": "FINISHED"}]}, code="AAA", seq=2),
        response(3, "standings", {"standings": []}, code="AAA", seq=3),
        response(4, "teams", good, code="BBB", seq=4),
        response(5, "teams", "{", code="CCC", seq=5),
        # A repeat of the same endpoint later in the run is ignored.
        response(6, "teams", "{", code="BBB", seq=6, endpoint="competitions/BBB/teams/4"),
    ]
    feed = spark.createDataFrame(rows, FEED_RESPONSES)
    status = {r.competition_code: (r.status, r.reason, r.responses)
              for r in quality.run_competition_status(feed).collect()}
    # The payload failure is named before the key failure of the earlier request.
    assert status == {"AAA": ("skipped", "empty_list", 3), "BBB": ("loaded", None, 1),
                      "CCC": ("skipped", "not_object", 1)}


def test_team_defaults_against_plain_python(spark):
    """Randomly drawn teams (made up for the test): each text key absent, null or set; the area
    object absent, null, empty or set. The flattener must apply the same rule as plain Python."""
    import random

    rng = random.Random(7)
    text_keys = {"shortName": "short_name", "tla": "tla", "venue": "stadium", "clubColors": "club_colors",
                 "website": "website"}
    teams = []
    for i in range(300):
        t = {"id": i, "name": f"Team {i}"}
        for key in text_keys:
            choice = rng.choice(["absent", "null", "value"])
            if choice != "absent":
                t[key] = None if choice == "null" else f"{key}-{i}-ü"
        founded = rng.choice(["absent", "null", "value"])
        if founded != "absent":
            t["founded"] = None if founded == "null" else 1850 + i
        area = rng.choice(["absent", "null", "empty", "name-null", "value"])
        if area == "null":
            t["area"] = None
        elif area == "empty":
            t["area"] = {}
        elif area == "name-null":
            t["area"] = {"name": None}
        elif area == "value":
            t["area"] = {"name": f"Land {i}"}
        teams.append(t)
    feed = spark.createDataFrame([response(1, "teams", {"teams": teams})], FEED_RESPONSES)
    rows = by(flatten.flatten_teams(feed_src.checked(feed)).collect(), "team_id")

    def expected_text(obj, key):
        return "" if key not in obj else obj[key]

    for t in teams:
        got = rows[t["id"]]
        for key, column in text_keys.items():
            assert got[column] == expected_text(t, key), (t, column)
        assert got.founded == t.get("founded")
        area = t.get("area")
        assert got.country == ("" if not isinstance(area, dict) or "name" not in area else area["name"]), t


def test_paths_of_many_bodies_are_found_in_little_memory():
    """Made-up bodies of one format, 20 MB together: only one at a time is held as text."""
    bodies = pa.array(['{"teams": [{"id": 1}]}' + " " * 1_000_000] * 20)
    tracemalloc.start()
    paths = formats._paths(bodies)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(paths) == 20 and {p["path"] for p in paths[19].as_py()} == {"teams", "teams[]", "teams[].id"}
    assert peak < 5_000_000
