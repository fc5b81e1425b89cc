"""Match-level expressions shared by the league reports.

A match *counts* for results when its status is ``FINISHED`` and both
full-time scores are known. A win is worth 3 points and a draw 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIN_POINTS = 3
DRAW_POINTS = 1


def counted() -> Column:
    """True for a finished match with both full-time scores."""
    return (
        (F.col("status") == "FINISHED")
        & F.col("home_score_fulltime").isNotNull()
        & F.col("away_score_fulltime").isNotNull()
    )


def counted_matches(matches: DataFrame) -> DataFrame:
    return matches.where(counted())


def result_of(goals_for: Column, goals_against: Column) -> Column:
    """'W', 'D' or 'L' from one side's goals."""
    return F.when(goals_for > goals_against, "W").when(goals_for == goals_against, "D").otherwise("L")


def points_of(goals_for: Column, goals_against: Column) -> Column:
    return (
        F.when(goals_for > goals_against, WIN_POINTS)
        .when(goals_for == goals_against, DRAW_POINTS)
        .otherwise(0)
    )


def total_goals() -> Column:
    return F.col("home_score_fulltime") + F.col("away_score_fulltime")


def sides(matches: DataFrame, *extra: str) -> DataFrame:
    """Two rows per match, one per side, made in a single pass over the input.

    Output columns: ``venue`` ('HOME'/'AWAY'), ``team_id``, ``opponent_id``,
    ``goals_for``, ``goals_against``, ``ht_for``, ``ht_against`` and the
    ``extra`` columns copied from the match. Sides with a null team id are
    dropped. No shuffle: the two rows come from an ``inline`` generator.
    """
    keep = list(dict.fromkeys(extra))

    def side(venue: str, team: str, opp: str, gf: str, ga: str, hf: str, ha: str) -> Column:
        return F.struct(
            F.lit(venue).alias("venue"),
            F.col(team).alias("team_id"),
            F.col(opp).alias("opponent_id"),
            F.col(gf).alias("goals_for"),
            F.col(ga).alias("goals_against"),
            F.col(hf).alias("ht_for"),
            F.col(ha).alias("ht_against"),
        )

    home = side("HOME", "home_team_id", "away_team_id", "home_score_fulltime",
                "away_score_fulltime", "home_score_halftime", "away_score_halftime")
    away = side("AWAY", "away_team_id", "home_team_id", "away_score_fulltime",
                "home_score_fulltime", "away_score_halftime", "home_score_halftime")
    return (
        matches.select(*[F.col(c) for c in keep], F.inline(F.array(home, away)))
        .where(F.col("team_id").isNotNull())
    )


def with_result(team_rows: DataFrame) -> DataFrame:
    """Adds ``result`` and ``points`` to rows made by :func:`sides`."""
    gf, ga = F.col("goals_for"), F.col("goals_against")
    return team_rows.withColumn("result", result_of(gf, ga)).withColumn("points", points_of(gf, ga))
