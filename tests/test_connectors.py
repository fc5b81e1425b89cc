"""The API data source, the Parquet warehouse and the JDBC round trip.

Response bodies and table rows below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import io
import json
import os
import urllib.error
import urllib.parse
import uuid

from pyspark.sql import functions as F

from leaguehouse.plans import warehouse_ops
from leaguehouse.schemas import DIM_TEAMS, WAREHOUSE_TABLES
from leaguehouse.sources import feed as feed_src
from leaguehouse.sources import rest
from leaguehouse.sources.warehouse import Warehouse
from tests.conftest import data_dir


def test_endpoints_of_each_resource():
    assert rest.endpoint_of({"resource": "competitions"}) == "competitions"
    assert rest.endpoint_of({"resource": "competition", "code": "PD"}) == "competitions/PD"
    assert rest.endpoint_of({"resource": "matches", "code": "BL1", "season": 2024}) == \
        "competitions/BL1/matches?season=2024"
    assert rest.endpoint_of({"resource": "matches"}) == "competitions/PL/matches"
    assert rest.endpoint_of({"resource": "team", "team_id": 57}) == "teams/57"
    assert rest.endpoint_of({"resource": "scorers", "code": "PL"}) == "competitions/PL/scorers"


def test_api_source_reads_saved_responses(spark, scratch):
    folder = f"{scratch}/api-{uuid.uuid4().hex[:8]}"
    os.makedirs(folder)
    saved = {
        "competitions/TST/teams": {"competition": {"id": 1}, "teams": [{"id": 1, "name": "Alder"}]},
        "competitions/TST/matches?season=2025": {"competition": {"id": 1}, "matches": [{"id": 9}]},
    }
    for endpoint, body in saved.items():
        with open(os.path.join(folder, urllib.parse.quote(endpoint, safe="")), "w") as fh:
            json.dump(body, fh)
    requests = [{"resource": "teams", "code": "TST"}, {"resource": "matches", "code": "TST", "season": 2025},
                {"resource": "standings", "code": "TST"}]
    rest.register(spark)
    df = (spark.read.format("football_api").option("base_url", f"file://{folder}")
          .option("requests", json.dumps(requests)).option("run_started_at", "2027-01-05T06:00:00+00:00").load())
    rows = {r.endpoint: r for r in df.collect()}
    assert rows["competitions/TST/teams"].http_status == 200
    assert rows["competitions/TST/standings"].http_status == 404
    assert {r.request_seq for r in rows.values()} == {1, 2, 3}
    assert rows["competitions/TST/matches?season=2025"].season == 2025
    assert all(r.run_started_at == dt.datetime(2027, 1, 5, 6, 0) for r in rows.values())
    verdicts = {r.endpoint: r.verdict for r in feed_src.checked(df).collect()}
    assert verdicts == {"competitions/TST/teams": "ok", "competitions/TST/matches?season=2025": "ok",
                        "competitions/TST/standings": "http_error"}


def test_fetch_sends_the_token_and_returns_failures_as_rows(monkeypatch):
    asked = []

    class Reply(io.BytesIO):
        status = 200

    def answer(request, timeout):
        asked.append((request.full_url, request.get_header("X-auth-token"), timeout))
        if request.full_url.endswith("teams/1"):
            raise urllib.error.HTTPError(request.full_url, 429, "too many", {}, io.BytesIO(b'{"message": "wait"}'))
        if request.full_url.endswith("teams/2"):
            raise TimeoutError("no answer")
        return Reply(b'{"id": 3}')

    monkeypatch.setattr(rest.urllib.request, "urlopen", answer)
    fetch = lambda path, token: rest._fetch("https://api.invalid/v4/", path, token, 7.5)
    assert fetch("teams/3", "made-up-token") == (200, '{"id": 3}')
    assert fetch("teams/1", None) == (429, '{"message": "wait"}')
    assert fetch("teams/2", None) == (0, '{"message": "no answer"}')
    assert asked == [("https://api.invalid/v4/teams/3", "made-up-token", 7.5), ("https://api.invalid/v4/teams/1", None, 7.5),
                     ("https://api.invalid/v4/teams/2", None, 7.5)]


def test_missing_table_reads_empty_and_is_created_once(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh-{uuid.uuid4().hex[:8]}")
    assert not wh.exists("dim_teams")
    assert wh.read("dim_teams").count() == 0
    assert wh.create_if_absent("dim_teams") is True
    assert wh.create_if_absent("dim_teams") is False
    described = warehouse_ops.describe(spark, {"dim_teams": wh.read("dim_teams").schema}).orderBy("position").collect()
    assert [r.column_name for r in described] == DIM_TEAMS.fieldNames()
    assert [r.max_length for r in described][:5] == [None, 100, 50, 10, 50]
    assert [r.is_key for r in described][0] is True


def test_partitioned_round_trip_keeps_values(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh-{uuid.uuid4().hex[:8]}")
    source = spark.read.schema(WAREHOUSE_TABLES["fact_matches"]).parquet(f"{data_dir()}/odd/fact_matches.parquet")
    back = warehouse_ops.round_trip(wh, source, "fact_matches")
    assert back.columns == source.columns
    assert back.exceptAll(source).count() == 0 and source.exceptAll(back).count() == 0
    assert wh.read("fact_matches").where(F.col("competition_id") == 7301).count() == \
        source.where(F.col("competition_id") == 7301).count()


def test_landed_files_read_as_feed_rows(spark, scratch):
    folder = f"{scratch}/landed-{uuid.uuid4().hex[:8]}"
    os.makedirs(folder)
    bodies = {
        "competitions/TST/teams": {"competition": {"id": 1}, "teams": [{"id": 1, "name": "Alder"}]},
        "competitions/TST/matches?season=2025": {"competition": {"id": 1}, "matches": []},
        "teams/57": {"id": 57, "name": "Birch"},
        "competitions": {"competitions": [{"id": 1}]},
    }
    for endpoint, body in bodies.items():
        with open(os.path.join(folder, urllib.parse.quote(endpoint, safe="")), "w") as fh:
            json.dump(body, fh)
    rows = {r.endpoint: r for r in feed_src.read_landed_files(spark, folder, "2027-01-05 06:00:00").collect()}
    assert set(rows) == set(bodies)
    assert rows["competitions/TST/matches?season=2025"].resource == "matches"
    assert rows["competitions/TST/matches?season=2025"].season == 2025
    assert rows["competitions/TST/teams"].competition_code == "TST"
    assert rows["teams/57"].resource == "team" and rows["teams/57"].competition_code is None
    assert rows["competitions"].resource == "competitions"
    assert sorted(r.request_seq for r in rows.values()) == [1, 2, 3, 4]
    assert json.loads(rows["teams/57"].body) == bodies["teams/57"]


def test_declared_schemas_match_stored_tables(spark):
    for scale in ("sf0.001", "odd"):
        for table, schema in WAREHOUSE_TABLES.items():
            stored = spark.read.parquet(f"{data_dir()}/{scale}/{table}.parquet").schema
            assert [f.name for f in stored.fields] == schema.fieldNames(), (scale, table)
            assert [f.dataType for f in stored.fields] == [f.dataType for f in schema.fields], (scale, table)
