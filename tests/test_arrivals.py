"""Fetching, polling and streamed snapshots: every answer counts once, however the work is cut up or repeated.

The competitions, requests and responses below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from leaguehouse.plans import fetch
from leaguehouse.schemas import FEED_REQUESTS, FEED_RESPONSES
from leaguehouse.sources.versions import latest_versions
from leaguehouse.sources.warehouse import Warehouse
from leaguehouse.streaming import polling, snapshots
from tests.test_flatten import response
from tests.test_loads import DAY2, DAY2_LATE, competition, fresh, match, team


def saved_api(feed, asked):
    """An API that answers from saved responses and notes what it was asked."""
    def answer(requests):
        asked.extend(r.request_id for r in requests.select("request_id").collect())
        return feed.join(requests.select("run_started_at", "request_seq").distinct(), ["run_started_at", "request_seq"], "left_semi")

    return answer


def test_fetch_and_load_lands_once_and_loads_whole_competitions(spark, scratch):
    run = dt.datetime(2027, 1, 5, 6, 0, tzinfo=dt.timezone.utc)
    requests = fetch.requests_for(spark, ["AAA", "BBB", "CCC"], run)
    assert requests.count() == 12 and requests.first().endpoint == "competitions/AAA/teams"
    rows = competition("AAA", 1, DAY2, 0, [team(11, "Alder"), team(12, "Birch")], [match(801, "TIMED"), match(802, "TIMED")], 3, 1)
    rows += competition("BBB", 2, DAY2, 4, [team(13, "Cedar")], [], 3, 1)  # no matches: the competition fails
    rows += competition("CCC", 3, DAY2, 8, [team(14, "Dune")], [match(803, "TIMED")], 3, 1)[:3]  # scorers never answered
    rows += competition("DDD", 4, DAY2, 12, [team(15, "Elm")], [match(804, "TIMED")], 3, 1)  # not asked for
    feed, asked = spark.createDataFrame(rows + rows[:2], FEED_RESPONSES), []
    wh, landing = fresh(spark, scratch), f"{scratch}/landed-{uuid.uuid4().hex[:8]}"
    found = fetch.fetch_and_load(requests, saved_api(feed, asked), wh, landing)
    assert {r.competition_code: (r.outcome, r.run_success) for r in found.runs.collect()} == {
        "AAA": ("loaded", False), "BBB": ("failed", False), "CCC": ("missing", False)}
    assert {r.response_id: (r.loaded, r.rows_written) for r in found.answers.collect()} == {
        1: (True, 2), 2: (True, 2), 3: (True, 1), 4: (True, 1), **{i: (False, 0) for i in range(5, 12)}}
    again = fetch.fetch_and_load(requests, saved_api(feed, asked), wh, landing)
    assert {r.rows_written for r in again.answers.collect()} == {0} and sorted(asked) == list(range(1, 13))
    with pytest.raises(ValueError):
        fetch.requests_for(spark, [])


def test_polling_goes_on_after_a_stop_without_asking_twice(spark, scratch):
    folder, asked = f"{scratch}/polling-{uuid.uuid4().hex[:8]}", []
    feed = spark.createDataFrame([response(i, "teams", "{}", seq=i // 2 + 1, status=200 if i % 2 else 404) for i in range(1, 9)], FEED_RESPONSES)
    requests = spark.createDataFrame([(10 + i, feed.first().run_started_at, i, "teams", "TST", None, f"teams/{i}") for i in range(1, 9)], FEED_REQUESTS)
    failing = [True]

    def fetch_once_broken(batch):
        found = saved_api(feed, asked)(batch)
        if failing and batch.where("request_id = 16").count():
            failing.clear()
            asked.clear()
            raise ConnectionError("the line broke")
        return found

    for part in (F.col("request_id") < 15, F.col("request_id") >= 15):
        requests.where(part).coalesce(1).write.mode("append").parquet(f"{folder}/requests")
        for _ in range(2):
            query = polling.start_polling(spark, f"{folder}/requests", fetch_once_broken, f"{folder}/landed", f"{folder}/checkpoint")
            try:
                query.awaitTermination()
            except Exception as error:
                assert "the line broke" in str(error)
    found = polling.read_answers(spark, f"{folder}/landed").select("request_id", "response_id", "http_status").collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(11, 1, 200), *[(10 + i // 2 + 1, i, 200 if i % 2 else 404) for i in range(2, 9)], (16, None, None), (17, None, None), (18, None, None)], key=str)
    assert sorted(asked) == [15, 16, 17, 18]  # the second half was asked again only after it failed


def test_streamed_snapshots_keep_the_first_run_of_a_day(spark, scratch, monkeypatch):
    made = lambda cid, run, seq, points: competition(f"C{cid}", cid, run, seq, [team(1, "A")], [match(1, "TIMED")], points, points)[2:]
    first, second = made(1, DAY2, 0, 3) + made(2, DAY2, 10, 5), made(1, DAY2_LATE, 20, 9) + made(3, DAY2_LATE, 30, 7)
    # The run's second standings response arrives after a later run's.
    late = [response(90, "standings", {"competition": {"id": 1}, "standings": [{"table": [{"team": {"id": 12}, "points": 1}]}]}, run=DAY2)]
    folder, wh = f"{scratch}/snapshots-{uuid.uuid4().hex[:8]}", fresh(spark, scratch)
    wh.create_if_absent("standings_snapshot")
    stored = spark.createDataFrame([(1, 2, DAY2)], "id bigint, competition_id bigint, loaded_at timestamp")
    wh.append("standings_snapshot", stored.select(*[F.col(c) if c in stored.columns else F.lit(None).alias(c) for c in wh.read("standings_snapshot").columns]))

    def run():
        snapshots.start_snapshot_ingest(spark, f"{folder}/landing", wh, f"{folder}/checkpoint").awaitTermination()

    append, broken = Warehouse.append, []

    def append_then_fail(self, table, rows):
        append(self, table, rows)
        if not broken and table == "dim_scorers":
            broken.append(True)
            raise OSError("stopped after writing")

    monkeypatch.setattr(Warehouse, "append", append_then_fail)
    spark.createDataFrame(first + first[:1], FEED_RESPONSES).coalesce(1).write.parquet(f"{folder}/landing")
    with pytest.raises(Exception, match="stopped after writing"):
        run()
    spark.createDataFrame(second + late + first[:1], FEED_RESPONSES).coalesce(1).write.mode("append").parquet(f"{folder}/landing")
    run()
    rows = wh.read("standings_snapshot").where("id > 1").collect()
    assert sorted((r.competition_id, r.team_id, r.points) for r in rows) == [(1, 11, 3), (1, 12, 1), (3, 11, 7)]
    assert len({r.id for r in rows}) == 3
    assert sorted((r.competition_id, r.goals) for r in wh.read("dim_scorers").collect()) == [(1, 3), (2, 5), (3, 7)]
    assert latest_versions(spark, f"{folder}/checkpoint-staged/dim_scorers")
