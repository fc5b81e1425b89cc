"""Report tables for a league dashboard, rebuilt after every load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguehouse.operators import results, scorers, standings
from leaguehouse.plans import etl, upsert
from leaguehouse.sources.versions import clustered
from leaguehouse.sources.warehouse import Warehouse

# What the refresh report adds up for each report table.
MEASURES = {"current_standings": "points", "top_scorers": "goals", "home_away_performance": "points",
            "head_to_head": "meetings", "recent_form": "points"}


def refresh(spark: SparkSession, feed: DataFrame, warehouse: Warehouse, target: str) -> DataFrame:
    """Load the feed, bring matches up to date and write five report tables below the new folder ``target``.

    Reports with a competition are ordered by it, so that a reader of one league skips most of
    a report. The feed is parsed once, for the load and for the later results. Returns rows and the sum of the main figure per report and competition.
    """
    responses = etl.load_feed(spark, feed, warehouse).responses
    latest = upsert.merge_matches(Warehouse(spark, target), warehouse.read("fact_matches"), responses)
    reports = {
        "current_standings": standings.current_standings(warehouse.read("standings_snapshot")),
        "top_scorers": scorers.top_scorers(warehouse.read("dim_scorers")),
        "home_away_performance": results.home_away_performance(latest),
        "head_to_head": results.head_to_head(latest),
        "recent_form": results.recent_form(latest),
    }
    sums = []
    for name, report in reports.items():
        path, by_league = f"{target}/{name}", "competition_id" in report.columns
        (clustered(report, "competition_id") if by_league else report).write.parquet(path)
        league = F.col("competition_id") if by_league else F.lit(None).cast("bigint")
        written = spark.read.schema(report.schema).parquet(path)
        sums.append(written.groupBy(league.alias("competition_id")).agg(
            F.count("*").alias("row_count"), F.coalesce(F.sum(MEASURES[name]), F.lit(0)).cast("bigint").alias("total"))
            .select(F.lit(name).alias("report_name"), "competition_id", "row_count", "total"))
    return reduce(DataFrame.unionByName, sums)
