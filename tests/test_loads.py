"""Incremental loads: first-version-wins keys, once-a-day snapshots, ids, reruns and restarts.

The feed below is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import glob
import uuid

import pytest
from pyspark.sql import functions as F

from leaguehouse.operators import quality
from leaguehouse.plans import dashboard, etl, repair, upsert
from leaguehouse.schemas import FACT_MATCHES, FEED_RESPONSES
from leaguehouse.sources import feed as feed_src
from leaguehouse.sources.warehouse import Warehouse
from leaguehouse.streaming import ingest
from tests.conftest import data_dir
from tests.test_flatten import response

DAY1 = dt.datetime(2026, 11, 10, 6, 0)
DAY2 = dt.datetime(2027, 1, 5, 6, 0)
DAY2_LATE = dt.datetime(2027, 1, 5, 9, 30)


def team(i, name):
    return {"id": i, "name": name, "area": {"name": "Norland"}}


def match(i, status, home=11, away=12, score=None, date="2026-11-01T15:00:00Z", matchday=1):
    m = {"id": i, "status": status, "utcDate": date, "matchday": matchday, "season": {"id": 2026},
         "homeTeam": {"id": home, "name": "H"}, "awayTeam": {"id": away, "name": "A"}}
    if score:
        m["score"] = {"fullTime": {"home": score[0], "away": score[1]}}
    return m


def competition(code, cid, run, seq0, teams, matches, table_points, scorer_goals):
    comp = {"id": cid, "name": f"League {code}"}
    return [
        response(seq0 + 1, "teams", {"competition": comp, "teams": teams}, code=code, run=run, seq=seq0 + 1,
                 endpoint=f"competitions/{code}/teams"),
        response(seq0 + 2, "matches", {"competition": comp, "matches": matches}, code=code, run=run,
                 seq=seq0 + 2, endpoint=f"competitions/{code}/matches"),
        response(seq0 + 3, "standings", {"competition": comp, "season": {"id": 2026}, "standings": [
            {"type": "TOTAL", "table": [{"position": 1, "team": {"id": 11}, "points": table_points}]}]},
                 code=code, run=run, seq=seq0 + 3, endpoint=f"competitions/{code}/standings"),
        response(seq0 + 4, "scorers", {"competition": comp, "season": {"id": 2026}, "scorers": [
            {"player": {"id": 900 + cid, "name": "P"}, "team": {"id": 11}, "goals": scorer_goals}]},
                 code=code, run=run, seq=seq0 + 4, endpoint=f"competitions/{code}/scorers"),
    ]


def feed_rows():
    rows = []
    rows += competition("AAA", 1, DAY1, 0, [team(11, "Alder"), team(12, "Birch")],
                        [match(101, "SCHEDULED"), match(102, "FINISHED", score=(1, 0), matchday=2)], 3, 1)
    rows += competition("BBB", 2, DAY1, 10, [team(11, "Alder Again"), team(13, "Cedar")],
                        [match(201, "FINISHED", 11, 13, (2, 2), "2026-11-01T18:00:00Z", 1)], 1, 2)
    # Day 2: match 101 now finished (stored version must stay), new match 103, team 14.
    rows += competition("AAA", 1, DAY2, 100, [team(11, "Alder"), team(14, "Dunmore")],
                        [match(101, "FINISHED", score=(3, 3)), match(103, "TIMED", 14, 11, None,
                                                                       "2027-01-10T15:00:00Z", 3)], 4, 3)
    # Day 2, later run: BBB's snapshot for this day is new; AAA's is already stored by the 06:00 run.
    rows += competition("BBB", 2, DAY2_LATE, 200, [team(13, "Cedar")], [match(201, "FINISHED", 11, 13, (2, 2))], 2, 2)
    rows += competition("AAA", 1, DAY2_LATE, 300, [team(11, "Alder")], [match(104, "SCHEDULED", 12, 14)], 9, 9)
    return rows


@pytest.fixture(scope="module")
def feed(spark):
    rows = feed_rows()
    # Re-number response ids so that they are unique across runs.
    rows = [(i + 1,) + r[1:] for i, r in enumerate(rows)]
    return spark.createDataFrame(rows, FEED_RESPONSES)


def fresh(spark, scratch):
    return Warehouse(spark, f"{scratch}/wh-{uuid.uuid4().hex[:8]}")


def report_dict(report):
    return {(r.run_started_at, r.table_name): r.rows_written for r in report.collect()}


def test_first_load_and_rerun(spark, scratch, feed):
    wh = fresh(spark, scratch)
    first = report_dict(etl.load_feed(spark, feed, wh).report)
    assert first[(DAY1, "dim_teams")] == 3            # 11 (first seen as 'Alder'), 12, 13
    assert first[(DAY2, "dim_teams")] == 1            # 14
    assert first[(DAY1, "fact_matches")] == 3
    assert first[(DAY2, "fact_matches")] == 1         # 103 only; 101 keeps its first version
    assert first[(DAY2_LATE, "fact_matches")] == 1    # 104
    assert first[(DAY1, "standings_snapshot")] == 2
    assert first[(DAY2, "standings_snapshot")] == 1
    assert first[(DAY2_LATE, "standings_snapshot")] == 1   # BBB only: AAA already has 2027-01-05
    teams = {r.team_id: r.team_name for r in wh.read("dim_teams").collect()}
    assert teams[11] == "Alder"
    m101 = wh.read("fact_matches").where("match_id = 101").collect()[0]
    assert m101.status == "SCHEDULED" and m101.loaded_at == DAY1
    dates = {r.date_id: r.matchday for r in wh.read("dim_dates").collect()}
    assert dates[20261101] == 1 and dates[20270110] == 3

    again = report_dict(etl.load_feed(spark, feed, wh).report)
    assert all(v == 0 for v in again.values())
    counts = {r.table_name: (r.row_count, r.distinct_keys) for r in etl.table_counts(wh).collect()}
    assert all(n == k for n, k in counts.values())
    assert counts["dim_teams"][0] == sum(first[(run, "dim_teams")] for run in (DAY1, DAY2, DAY2_LATE))


def test_snapshot_ids_unique_and_increasing(spark, scratch, feed):
    wh = fresh(spark, scratch)
    etl.load_feed(spark, feed, wh)
    rows = wh.read("standings_snapshot").select("id", "loaded_at").collect()
    assert len({r.id for r in rows}) == len(rows)
    by_run = {}
    for r in rows:
        by_run.setdefault(r.loaded_at, []).append(r.id)
    runs = sorted(by_run)
    for a, b in zip(runs, runs[1:]):
        assert max(by_run[a]) < min(by_run[b])
    assert min(r.id for r in rows) >= 1


def test_restart_after_partial_first_run(spark, scratch, feed):
    full = fresh(spark, scratch)
    etl.load_feed(spark, feed, full)
    restarted = fresh(spark, scratch)
    first_run = feed.where(F.col("run_started_at") == F.lit(DAY1))
    etl.load_feed(spark, first_run, restarted, tables=("dim_teams", "fact_matches"))
    etl.load_feed(spark, feed, restarted)
    a = sorted(tuple(r) for r in etl.table_counts(full).collect())
    b = sorted(tuple(r) for r in etl.table_counts(restarted).collect())
    assert a == b


def test_rerun_latest_writes_nothing(spark, scratch, feed):
    wh = fresh(spark, scratch)
    etl.load_feed(spark, feed, wh)
    before = {r.table_name: r.row_count for r in etl.table_counts(wh).collect()}
    rerun = {r.table_name: (r.rows_written, r.row_count) for r in etl.rerun_latest(spark, feed, wh).collect()}
    assert {t: w for t, (w, _) in rerun.items()} == {t: 0 for t in before}
    assert {t: n for t, (_, n) in rerun.items()} == before


def test_append_new_then_again(spark, scratch, feed):
    wh = fresh(spark, scratch)
    added = etl.append_new(spark, feed, wh, "fact_matches")
    assert sorted(r.match_id for r in added.collect()) == [101, 102, 103, 104, 201]
    again = etl.append_new(spark, feed, wh, "fact_matches")
    assert again.count() == 0
    assert wh.read("fact_matches").count() == 5


def test_skipped_competition_is_not_loaded(spark, scratch):
    bad = competition("ZZZ", 9, DAY1, 0, [team(31, "Zed")], [{"status": "FINISHED"}], 1, 1)
    wh = fresh(spark, scratch)
    result = etl.load_feed(spark, spark.createDataFrame(bad, FEED_RESPONSES), wh)
    written = report_dict(result.report)
    assert all(v == 0 for v in written.values())
    assert {r.skipped_codes for r in result.report.collect()} == {1}
    rejects = spark.read.parquet(f"{wh.root}/load_rejects").collect()
    assert [(r.resource, r.reason) for r in rejects] == [("matches", "null_key")]
    etl.load_feed(spark, spark.createDataFrame(bad, FEED_RESPONSES), wh)
    assert spark.read.parquet(f"{wh.root}/load_rejects").count() == 1


def test_set_based_load_equals_run_by_run(spark, scratch):
    """Loading every run in one plan writes what applying the runs one after another writes."""
    feed = spark.read.parquet(f"{data_dir()}/sf0.01/feed_responses.parquet")
    together = fresh(spark, scratch)
    report = report_dict(etl.load_feed(spark, feed, together).report)
    one_by_one = fresh(spark, scratch)
    runs = [r[0] for r in feed.select("run_started_at").distinct().orderBy("run_started_at").collect()]
    stepwise = {}
    for run in runs:
        stepwise.update(report_dict(etl.load_feed(spark, feed.where(F.col("run_started_at") == run), one_by_one).report))
    assert report == stepwise
    for table in ("dim_teams", "fact_matches", "dim_dates"):
        a = together.read(table)
        b = one_by_one.read(table)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, table
    for table in ("standings_snapshot", "dim_scorers"):
        a = together.read(table).drop("id")
        b = one_by_one.read(table).drop("id")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, table


def test_responses_that_share_an_endpoint_all_load(spark, scratch):
    """Two groups of one competition, fetched from the same endpoint."""
    rows = competition("AAA", 1, DAY1, 0, [team(11, "Alder")], [match(101, "SCHEDULED")], 3, 1)
    rows += competition("AAA", 1, DAY1, 10, [team(12, "Birch")], [match(102, "SCHEDULED")], 1, 2)
    feed = spark.createDataFrame(rows, FEED_RESPONSES)
    wh = fresh(spark, scratch)
    result = etl.load_feed(spark, feed, wh)
    assert result.success
    assert report_dict(result.report) == {(DAY1, t): n for t, n in zip(etl.TABLE_ORDER, (2, 2, 2, 2, 1))}
    single = fresh(spark, scratch)
    assert sorted(r.match_id for r in etl.append_new(spark, feed, single, "fact_matches").collect()) == [101, 102]
    # A snapshot that is appended on its own takes one response per endpoint.
    assert [r.points for r in etl.append_new(spark, feed, single, "standings_snapshot").collect()] == [3]


def test_requested_competitions(spark, scratch):
    rows = competition("AAA", 1, DAY1, 0, [team(11, "Alder")], [match(101, "SCHEDULED"), match(102, "SCHEDULED")], 3, 1)
    rows += competition("BBB", 2, DAY1, 10, [team(12, "Birch")], [{"status": "TIMED"}], 3, 1)    # a match without an id
    rows += competition("CCC", 3, DAY1, 20, [team(13, "Cedar")], [match(301, "SCHEDULED")], 3, 1)
    rows += competition("DDD", 4, DAY1, 30, [team(14, "Dunmore")], [match(401, "SCHEDULED")], 3, 1)    # nobody asked for it
    asked = [(i, DAY1, r[2], r[3], r[4]) for i, r in enumerate(rows) if r[4] != "DDD"]
    asked.append((99, DAY1, 99, "matches", "CCC"))    # never answered
    requests = spark.createDataFrame(
        asked, "request_id bigint, run_started_at timestamp, request_seq int, resource string, competition_code string")
    feed, wh = spark.createDataFrame(rows, FEED_RESPONSES), fresh(spark, scratch)
    got = {r.competition_code: tuple(r)[2:] for r in etl.load_requested(requests, feed, wh).collect()}
    assert got == {"AAA": ("loaded", 4, 0, 2, False), "BBB": ("failed", 4, 0, 0, False), "CCC": ("missing", 5, 1, 0, False)}
    assert [r.team_id for r in wh.read("dim_teams").collect()] == [11]
    with pytest.raises(ValueError):
        etl.load_requested(requests.where("competition_code = 'none'"), feed, wh)


def test_repair_appends_only_missing_snapshot_rows(spark, scratch):
    comp = {"id": 1, "name": "League"}
    table = [{"position": i, "team": {"id": 10 + i}, "points": 9 - i} for i in (1, 2, 3)]
    feed = spark.createDataFrame([response(1, "standings", {"competition": comp, "season": {"id": 2026}, "standings": [
        {"type": "TOTAL", "table": table}]}, run=DAY1)], FEED_RESPONSES)
    whole, partial = fresh(spark, scratch), fresh(spark, scratch)
    etl.load_feed(spark, feed, whole)
    partial.create_all()
    partial.append("standings_snapshot", whole.read("standings_snapshot").where("team_id = 12"))
    expected = [("standings_snapshot", 1, DAY1.date(), 1, 3, 2)]
    assert [tuple(r) for r in repair.repair_snapshots(feed, partial).collect()] == expected
    assert [tuple(r)[3:] for r in repair.repair_snapshots(feed, partial).collect()] == [(3, 3, 0)]
    ids = [r.id for r in partial.read("standings_snapshot").collect()]
    assert len(set(ids)) == 3


def test_merged_matches_replace_the_stored_table(spark, scratch, feed):
    wh = Warehouse(spark, f"{scratch}/wh-{uuid.uuid4().hex[:8]}")
    etl.load_feed(spark, feed, wh)
    before = {r.match_id: r.status for r in wh.read("fact_matches").collect()}
    assert before[101] == "SCHEDULED"
    checked = feed_src.checked(feed_src.distinct_responses(feed))
    upsert.merge_matches(wh, wh.read("fact_matches"), checked)
    merged = sorted(wh.read("fact_matches").collect())
    assert {r.match_id for r in merged} == set(before)
    assert {r.match_id: r.status for r in merged}[101] == "FINISHED"
    # Loads go on from the merged table, and a second merge changes nothing.
    etl.load_feed(spark, feed, wh)
    upsert.merge_matches(wh, wh.read("fact_matches"), checked)
    assert sorted(wh.read("fact_matches").collect()) == merged


def test_rows_that_the_tables_would_reject_are_not_stored(spark, scratch):
    """Integers of any length count as out of range, in the report as well as in loads and merges."""
    made = [match(601, "TIMED", matchday=10 ** 19), match(602, "TIMED", matchday=10 ** 45), match(603, "TIMED"),
            match(-10 ** 30, "TIMED"), match(604, "FINISHED", score=(2 ** 31, 0))]
    teams = [team(11, "Alder"), team(12, "Birch") | {"founded": 10 ** 25}, team(10 ** 40, "Far")]
    feed = spark.createDataFrame(competition("DDD", 4, DAY1, 60, teams, made, 3, 1), FEED_RESPONSES)
    checked = feed_src.checked(feed)
    found = {(r.check_name, r.column_name): r.violations for r in quality.constraint_checks(checked).collect()}
    assert found == {("out_of_range", "matchday"): 2, ("out_of_range", "match_id"): 1, ("out_of_range", "home_score_fulltime"): 1,
                     ("out_of_range", "founded"): 1, ("out_of_range", "team_id"): 1}
    wh = fresh(spark, scratch)
    assert [r.match_id for r in upsert.merge_versions(wh.read("fact_matches"), checked).collect()] == [603]
    # A null key fails a whole competition, so ids beyond 64 bits are left out of the feed to load.
    feed = spark.createDataFrame(competition("DDD", 4, DAY1, 60, teams[:2], made[:3] + made[4:], 3, 1), FEED_RESPONSES)
    etl.load_feed(spark, feed, wh)
    assert [r.match_id for r in wh.read("fact_matches").collect()] == [603]
    assert [r.team_id for r in wh.read("dim_teams").collect()] == [11]


def test_streamed_matches_stored_under_another_competition_are_known(spark, scratch):
    wh = fresh(spark, scratch)
    old = spark.createDataFrame(competition("AAA", 1, DAY1, 0, [team(11, "Alder")], [match(701, "TIMED"), match(702, "TIMED")], 3, 1), FEED_RESPONSES)
    etl.load_feed(spark, old, wh)
    stored = wh.read("fact_matches").withColumn("competition_id", F.when(F.col("match_id") == 701, F.lit(9)))
    wh.publish("fact_matches", stored)
    landing = f"{scratch}/landing-{uuid.uuid4().hex[:8]}"
    spark.createDataFrame(competition("AAA", 1, DAY2, 0, [team(11, "Alder")], [match(i, "FINISHED", score=(1, 0)) for i in (701, 702, 703)], 3, 1),
                          FEED_RESPONSES).write.parquet(landing)
    ingest.start_ingest(spark, landing, wh, f"{landing}-checkpoint").awaitTermination()
    assert sorted((r.match_id, r.status) for r in wh.read("fact_matches").collect()) == [(701, "TIMED"), (702, "TIMED"), (703, "FINISHED")]


def test_dashboard_parses_the_feed_once_and_writes_few_files(spark, scratch, feed, monkeypatch):
    parsed = []
    parse = feed_src.parse
    monkeypatch.setattr(feed_src, "parse", lambda responses: parsed.append(1) or parse(responses))
    folder = f"{scratch}/dashboard-{uuid.uuid4().hex[:8]}"
    sums = dashboard.refresh(spark, feed, Warehouse(spark, f"{folder}/warehouse"), f"{folder}/reports")
    assert len(parsed) == 1
    rows = {(r.report_name, r.competition_id): r.row_count for r in sums.collect()}
    assert rows["home_away_performance", 1] > 0 and rows["home_away_performance", 2] > 0
    # Files follow from a report's size, not from its number of leagues.
    assert len(glob.glob(f"{folder}/reports/home_away_performance/**/*.parquet", recursive=True)) == 1


def test_latest_versions_carry_only_the_columns_asked_for(spark, feed):
    stored = spark.createDataFrame([], FACT_MATCHES)
    checked = feed_src.checked(feed_src.distinct_responses(feed))
    latest = upsert.merge_versions(stored, checked, ["match_id", "status"])
    assert latest.columns == ["match_id", "status"]
    assert dict(latest.collect())[101] == "FINISHED"
