"""Physical-plan properties: no Python in the flatteners and reports, filters reach the scan."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from leaguehouse import jobs
from leaguehouse.operators import flatten
from leaguehouse.schemas import FACT_MATCHES
from leaguehouse.sources import feed as feed_src
from leaguehouse.sources.warehouse import Warehouse, read_stored
from tests.conftest import data_dir

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["flatten_matches", "flatten_teams", "flatten_standings", "flatten_scorers",
                                  "key_checks", "constraint_checks", "team_performance", "head_to_head",
                                  "recent_form", "current_standings", "top_scorers", "compare_leagues"])
def test_no_python_evaluation(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, f"{data_dir()}/sf0.001"))
    assert not any(op in plan for op in PYTHON_OPERATORS), name


def test_competition_filter_reaches_the_scan(spark):
    plan = plan_of(jobs.filter_leagues(spark, f"{data_dir()}/sf0.001"))
    assert "PushedFilters: [IsNotNull(competition_id), EqualTo(competition_id,7301)]" in plan


def test_warehouse_read_prunes_competition_folders(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh-{uuid.uuid4().hex[:8]}")
    wh.replace_from("fact_matches", read_stored(spark, f"{data_dir()}/sf0.001/fact_matches.parquet", "fact_matches"))
    df = wh.read("fact_matches").where(F.col("competition_id") == 7301).select("match_id")
    plan = plan_of(df)
    assert "PartitionFilters: [isnotnull(competition_id" in plan
    assert "ReadSchema: struct<match_id:bigint>" in plan


def test_many_folders_are_listed_in_few_tasks(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh-{uuid.uuid4().hex[:8]}")
    given = {"match_id", "competition_id"}
    wh.replace_from("fact_matches", spark.range(80).select(*[
        (F.col("id") if f.name in given else F.lit(None).cast(f.dataType)).alias(f.name) for f in FACT_MATCHES.fields]))
    spark.sparkContext.setJobGroup("listing", "reading a table of many folders")
    assert wh.exists("fact_matches")
    tracker = spark.sparkContext.statusTracker()
    assert not tracker.getJobIdsForGroup("listing")
    stored = wh.read("fact_matches")
    tasks = [tracker.getStageInfo(stage).numTasks for job in tracker.getJobIdsForGroup("listing")
             for stage in tracker.getJobInfo(job).stageIds]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < max(tasks) < 80
    assert stored.count() == 80


def test_dates_read_two_leaves_of_a_match(spark):
    """Dates are the same as those of whole match rows."""
    checked = feed_src.checked(feed_src.read_feed(spark, f"{data_dir()}/sf0.001/feed_responses.parquet"))
    dates = flatten.match_dates(checked)
    assert "homeTeam" in plan_of(flatten.match_rows(checked)) and "homeTeam" not in plan_of(dates)
    whole = flatten.match_rows(checked).select(*dates.columns)
    assert dates.count() > 0 and dates.exceptAll(whole).isEmpty() and whole.exceptAll(dates).isEmpty()
