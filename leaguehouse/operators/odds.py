"""Chances of winning a running season, by playing its remaining matches many times.

A season's remaining matches are drawn with the season's own shares of home wins, draws and
away wins. Only teams that can still reach the leader's points take part in the draws. The
draws of a competition are split over several tasks, whose shares are then averaged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaguehouse.functions.match import DRAW_POINTS, WIN_POINTS, counted, sides, with_result

# With 40,000 draws a share is off by 0.0025 on average at most.
PARTS, DRAWS = 20, 2_000
# What the chances follow from.
MATCH_COLUMNS = ["match_id", "competition_id", "season_id", "status", "match_timestamp", "home_team_id", "away_team_id",
                 "home_score_fulltime", "away_score_fulltime", "home_score_halftime", "away_score_halftime"]
_DRAWN = "competition_id bigint, season_id bigint, team_id bigint, share double"


def running_seasons(matches: DataFrame) -> DataFrame:
    """Matches of each competition's latest season that count or are still to play (``pending``)."""
    known = matches.where(F.col("competition_id").isNotNull() & F.col("season_id").isNotNull()
                          & F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull())
    latest = known.groupBy("competition_id").agg(F.max(F.struct("match_timestamp", "season_id"))["season_id"].alias("season_id"))
    pending = F.col("status").isin("SCHEDULED", "TIMED")
    return (known.join(latest, ["competition_id", "season_id"], "left_semi")
            .where(counted() | pending).withColumn("pending", pending))


def _play(part: pd.DataFrame) -> pd.DataFrame:
    """Share of ``DRAWS`` seasons that each team wins. Rows: a team with its points, or a pending match."""
    competition, season, number = (int(part[c].iloc[0]) for c in ("competition_id", "season_id", "part"))
    rng = np.random.default_rng([competition & (2**63 - 1), season & (2**63 - 1), number])
    rows = part.sort_values(["is_match", "match_id", "home_team_id"])
    table, games = rows[~rows["is_match"]], rows[rows["is_match"]]
    teams = table["home_team_id"].to_numpy()
    points = np.repeat(table["points"].to_numpy(np.int32)[:, None], DRAWS, axis=1)
    place = {team: i for i, team in enumerate(teams.tolist())}
    for home, away, win, draw in games[["home_team_id", "away_team_id", "home_share", "draw_share"]].itertuples(index=False):
        drawn = rng.random(DRAWS)
        even = (drawn >= win) & (drawn < win + draw)
        if home in place:
            points[place[home]] += np.where(drawn < win, WIN_POINTS, np.where(even, DRAW_POINTS, 0))
        if away in place:
            points[place[away]] += np.where(drawn >= win + draw, WIN_POINTS, np.where(even, DRAW_POINTS, 0))
    first = points == points.max(axis=0)
    return pd.DataFrame({"competition_id": competition, "season_id": season, "team_id": teams, "share": (first / first.sum(axis=0)).mean(axis=1)})


def title_odds(matches: DataFrame) -> DataFrame:
    """Per team of a running season: points, matches left, expected final points and the chance of the title.

    Teams level at the top share the title. Seasons without a finished match are left out.
    """
    season = ["competition_id", "season_id"]
    rows = running_seasons(matches)
    played = ~F.col("pending")
    home, away = F.col("home_score_fulltime"), F.col("away_score_fulltime")
    shares = rows.where(played).groupBy(*season).agg(
        F.avg((home > away).cast("int")).alias("home_share"), F.avg((home == away).cast("int")).alias("draw_share"),
        F.avg((home < away).cast("int")).alias("away_share"))
    of_team = with_result(sides(rows, *season, "pending"))
    left_at = lambda venue: F.count_if(F.col("pending") & (F.col("venue") == venue))
    teams = (of_team.groupBy(*season, "team_id")
             .agg(F.coalesce(F.sum(F.when(played, F.col("points"))), F.lit(0)).cast("bigint").alias("points"),
                  left_at("HOME").alias("home_left"), left_at("AWAY").alias("away_left"))
             .join(shares, season)
             .withColumn("remaining", F.col("home_left") + F.col("away_left"))
             .withColumn("open", F.col("points") + WIN_POINTS * F.col("remaining") >= F.max("points").over(Window.partitionBy(*season))))
    expected = (F.col("points") + DRAW_POINTS * F.col("draw_share") * F.col("remaining")
                + WIN_POINTS * (F.col("home_share") * F.col("home_left") + F.col("away_share") * F.col("away_left")))

    contenders = teams.where("open").select(*season, F.lit(False).alias("is_match"), F.lit(0).cast("bigint").alias("match_id"),
                                            F.col("team_id").alias("home_team_id"), F.col("team_id").alias("away_team_id"), "points",
                                            "home_share", "draw_share")
    games = rows.where("pending").join(shares, season).select(
        *season, F.lit(True).alias("is_match"), "match_id", "home_team_id", "away_team_id", F.lit(0).cast("bigint").alias("points"),
        "home_share", "draw_share")
    part = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part")
    drawn = (contenders.unionByName(games).select("*", part).groupBy(*season, "part").applyInPandas(_play, _DRAWN)
             .groupBy(*season, "team_id").agg(F.avg("share").alias("share")))
    return teams.join(drawn, [*season, "team_id"], "left").select(
        *season, "team_id", "points", "remaining", expected.alias("expected_points"), F.coalesce("share", F.lit(0.0)).alias("title_probability"))
