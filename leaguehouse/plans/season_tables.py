"""Season tables kept up to date run by run.

A run's responses change some matches. For these alone, the old result is taken back from the tables and the
new one added; then the seasons concerned are ranked again and compared with what they were. Each run publishes
its changed rows, then its tables, so a job that is stopped goes on with the first run whose tables are missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguehouse.operators.tables import SUMS, contributions, position
from leaguehouse.plans.upsert import MATCH_COLUMNS, match_versions
from leaguehouse.session import stored
from leaguehouse.sources.versions import latest_version, publish

_ROW = ["position", *SUMS]


def _ranked(sums: DataFrame) -> DataFrame:
    difference = F.col("goals_for") - F.col("goals_against")
    return sums.select("league", "team_id", position(["league"], F.col("points"), difference, F.col("goals_for")).alias("position"), *SUMS)


def _sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy("league", "team_id").agg(*[F.sum(c).alias(c) for c in SUMS]).where("played > 0")


def _latest(versions: DataFrame) -> DataFrame:
    return versions.groupBy("match_id").agg(F.max_by(F.struct(*MATCH_COLUMNS), "precedence").alias("m"), F.max("precedence").alias("precedence"))


def update_season_tables(matches: DataFrame, checked: DataFrame, target: str) -> DataFrame:
    """Apply every run of ``checked`` responses to the season tables of ``matches``, and return all changed rows.

    Tables and changes lie below ``target``, a folder per run. A changed row has the values that hold from the
    run on, or nulls if the team has no result left.
    """
    spark = matches.sparkSession
    runs = [r["run_started_at"] for r in checked.select("run_started_at").distinct().orderBy("run_started_at").collect()]
    folder = lambda run: f"{target}/run-{run:%Y%m%dT%H%M%S%f}"
    if not latest_version(spark, f"{target}/start"):
        publish(_ranked(_sums(contributions(matches))), f"{target}/start")
    now = latest_version(spark, f"{target}/start")
    # The feed's versions are few beside the stored matches: parsed once, they serve every run.
    fed = stored(match_versions(matches.limit(0), checked), "fed-versions")

    changes = []
    for run in runs:
        place = folder(run)
        if not latest_version(spark, f"{place}/tables"):
            table = spark.read.parquet(now)
            new = _latest(fed.where(F.col("as_of") == F.lit(run)))
            touched = new.select("match_id")
            known = fed.where(F.col("as_of") < F.lit(run)).join(touched, "match_id", "left_semi").unionByName(
                match_versions(matches.join(touched, "match_id", "left_semi"), checked.limit(0)))
            old = _latest(known).select("match_id", F.col("m").alias("old"), F.col("precedence").alias("before"))
            moved = stored(new.join(old, "match_id", "left").where(F.col("before").isNull() | (F.col("precedence") > F.col("before"))), "moved-matches")
            taken_back = contributions(moved.where("old is not null").select("old.*")).select("league", "team_id", *[(-F.col(c)).alias(c) for c in SUMS])
            moves = stored(taken_back.unionByName(contributions(moved.select("m.*"))).groupBy("league", "team_id").agg(
                *[F.sum(c).alias(c) for c in SUMS]).where(" or ".join(f"{c} <> 0" for c in SUMS)), "table-moves")
            concerned = moves.select("league").distinct()
            before = table.join(concerned, "league", "left_semi")
            after = stored(_ranked(_sums(before.drop("position").unionByName(moves))), "ranked-again")
            pairs = after.select("league", "team_id", F.struct(*_ROW).alias("new")).join(
                before.select("league", "team_id", F.struct(*_ROW).alias("old")), ["league", "team_id"], "full")
            publish(pairs.where(~F.col("new").eqNullSafe(F.col("old"))).select("league", "team_id", "new.*"), f"{place}/changes")
            publish(table.join(concerned, "league", "left_anti").unionByName(after), f"{place}/tables")
        now = latest_version(spark, f"{place}/tables")
        changes.append((run, latest_version(spark, f"{place}/changes")))
    rows = [spark.read.parquet(path).select(F.lit(run).alias("run_started_at"), *_columns()) for run, path in changes]
    empty = spark.read.parquet(now).limit(0).select(F.lit(None).cast("timestamp").alias("run_started_at"), *_columns())
    for part in rows:
        empty = empty.unionByName(part)
    return empty


def _columns() -> list:
    return ["league.*", "team_id", "position", "played", "won", "drawn", "lost", "goals_for", "goals_against",
            (F.col("goals_for") - F.col("goals_against")).alias("goal_difference"), "points"]


def read_season_tables(spark, target: str, run) -> DataFrame:
    """The season tables as they stood after a run."""
    return spark.read.parquet(latest_version(spark, f"{target}/run-{run:%Y%m%dT%H%M%S%f}/tables")).select(*_columns())
