"""Clashes, duplicate teams, format changes and turning points, each against a plain version on made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

from leaguehouse.operators import clashes, duplicates, formats, turning_points
from leaguehouse.schemas import DIM_TEAMS, FEED_RESPONSES
from leaguehouse.sources import feed as feed_src
from tests.test_flatten import response

DAY2 = dt.datetime(2026, 11, 11, 6)


def test_clashes_equal_comparing_all_pairs(spark):
    rng, start = random.Random(2), dt.datetime(2026, 11, 1, 12)
    made = [{"id": i, "utcDate": (start + dt.timedelta(minutes=30 * rng.randint(0, 60))).strftime("%Y-%m-%dT%H:%M:%SZ"), "status": rng.choice(["TIMED", "TIMED", "CANCELLED", None]),
             "homeTeam": {"id": rng.randint(1, 12)}, "awayTeam": rng.choice([{"id": rng.randint(1, 12)}, {}, None]),
             "referees": rng.choice([[{"id": rng.randint(1, 9)}, {"id": 3}, {"id": 3}, {"name": "x"}], None, []])} for i in range(80)]
    older = [m | {"status": "TIMED", "utcDate": "2026-11-01T12:00:00Z"} for m in made]
    body = lambda listed: {"competition": {"id": 1}, "matches": listed}
    feed = [response(1, "matches", body(older + [{"id": None, "utcDate": "2026-11-01T12:00:00Z", "homeTeam": {"id": 1}}])), response(2, "matches", body(made)),
            response(3, "matches", body([{"id": 5, "utcDate": "soon"}]))]
    made[5] = {"id": 5, "utcDate": "soon"}
    booked = {}
    for m in made:
        if m.get("status") != "CANCELLED" and m["utcDate"] != "soon":
            at = dt.datetime.strptime(m["utcDate"], "%Y-%m-%dT%H:%M:%SZ")
            ids = {("team", (m[s] or {}).get("id")) for s in ("homeTeam", "awayTeam")} | {("referee", r.get("id")) for r in m["referees"] or []}
            for key in ids:
                booked.setdefault(key, []).append((at, m["id"]))
    expected = {(*key, a[1], b[1], a[0], b[0]) for key, all_of in booked.items() if key[1] is not None
                for a, b in itertools.combinations(sorted(all_of), 2) if b[0] - a[0] < dt.timedelta(hours=2)}
    found = [tuple(r) for r in clashes.schedule_clashes(feed_src.checked(spark.createDataFrame(feed, FEED_RESPONSES))).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and len(expected) > 20


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, old[j] + 1, old[j - 1] + (x != y)))
    return row[-1]


def test_duplicate_teams_equal_comparing_all_names(spark):
    rng, names = random.Random(6), ["Alder Town", "Birch", "Ünder 𝒳 FC", "AB", "A", "aab", "Cedar  City "]
    listed = []
    for i in range(90):
        name = rng.choice(names)
        at = rng.randrange(len(name))
        name = rng.choice([name, name.upper(), name[:at] + name[at + 1:], name[:at] + "é" + name[at:], name[:at] + "𝒴" + name[at + 1:]])
        listed.append((rng.randint(1, 60), name, rng.choice(["Norland", "norland ", "Sudland"])))
    listed += [(99, " ", "Norland"), (98, "Birch", ""), (97, None, "Norland"), (96, "Birch", None)]
    stored = {i: (i, n, c) for i, n, c in listed[:40]}
    teams = spark.createDataFrame([tuple({"team_id": i, "team_name": n, "country": c}.get(f) for f in DIM_TEAMS.fieldNames()) for i, n, c in stored.values()], DIM_TEAMS)
    body = {"teams": [{"id": i, "name": n, "area": {"name": c}} for i, n, c in listed[40:]]}
    checked = feed_src.checked(spark.createDataFrame([response(1, "teams", body), response(2, "teams", body)], FEED_RESPONSES))
    plain = [(i, " ".join(n.lower().split()), c.lower().strip()) for i, n, c in [*stored.values(), *listed[40:]] if n and c and n.strip() and c.strip()]
    expected = {}
    for (a, n, c), (b, m, d) in itertools.permutations(plain, 2):
        if a < b and c == d and (e := edits(n, m)) <= 1:
            expected[a, b] = min(e, expected.get((a, b), 1))
    found = duplicates.duplicate_teams(teams, checked).collect()
    assert {tuple(r) for r in found} == {(a, b, e, a in stored and b in stored) for (a, b), e in expected.items()} and len(found) == len(expected) > 50


def test_format_changes(spark):
    rows = [response(1, "teams", {"teams": [{"id": 1, "a.b": None, "x": None}, {"id": 2, "old": True}], "n": 10 ** 400}),
            response(2, "matches", {"matches": []}), response(3, "teams", "[]"), response(4, "teams", {"gone": 1}, status=404),
            response(5, "teams", {"teams": [{"id": "1", "a.b": [[1]], "x": 5}, {"id": 2}], "n": 1.5}, run=DAY2), response(6, "teams", '{"more": 1}]', run=DAY2)]
    found = {tuple(r) for r in formats.api_format_changes(spark.createDataFrame(rows + rows[:1], FEED_RESPONSES)).collect()}
    assert found == {("teams", DAY2, *change) for change in [
        ("teams[].id", "type_changed", "number", "number,string"), ("teams[].old", "vanished", "boolean", None),
        ("teams[].a.b[]", "appeared", None, "array"), ("teams[].a.b[][]", "appeared", None, "number")]}


def test_cuts_equal_trying_every_segmentation():
    def cost(months, starts):
        everything = [g for month in months for g in month]
        mean = sum(everything) / len(everything)
        price = 2 * sum((g - mean) ** 2 for g in everything) / len(everything) * math.log(len(months))
        total = 0
        for a, b in zip(starts, [*starts[1:], len(months)]):
            part = [g for month in months[a:b] for g in month]
            total += sum((g - sum(part) / len(part)) ** 2 for g in part) + price
        return round(total, 7)

    rng, several = random.Random(8), 0
    for _ in range(150):
        months = [[rng.randint(0, 2) + 4 * (i // 3 % 2) * rng.randint(0, 1) for _ in range(rng.randint(1, 6))] for i in range(rng.randint(1, 8))]
        ways = [[0, *cuts] for k in range(len(months)) for cuts in itertools.combinations(range(1, len(months)), k)]
        best = min(ways, key=lambda s: (cost(months, s), len(s), s))
        several += len(best) > 1
        assert turning_points.cut([(len(m), sum(m), sum(g * g for g in m)) for m in months]) == best
    assert several > 10
