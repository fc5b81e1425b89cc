"""Months in which a competition's scoring level changed lastingly."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguehouse.functions.match import counted_matches, total_goals
from leaguehouse.session import ship_by_value

ship_by_value(__name__)


def cut(months: list[tuple[int, int, int]]) -> list[int]:
    """Where the cheapest segmentation of months begins its segments.

    A month is its matches, goals and squared goals. A segment costs the squared distance of its matches
    from their mean, plus a fixed price. The best way to cut the months from each one on follows from the best ways for later ones;
    of equal costs, fewer segments win, then the earlier cut.
    """
    n, goals, squares = map(sum, zip(*months))
    price = 2 * (n * squares - goals ** 2) / n ** 2 * math.log(len(months))
    equal = 1e-9 * (1 + squares)
    best: list[tuple[float, int, int]] = [(0.0, 0, 0)] * (len(months) + 1)  # cost, segments and next cut from a month on
    for start in range(len(months) - 1, -1, -1):
        n = goals = squares = 0
        chosen = None
        for end in range(start, len(months)):
            n, goals, squares = (a + b for a, b in zip((n, goals, squares), months[end]))
            later = best[end + 1]
            cost, count = (n * squares - goals ** 2) / n + price + later[0], later[1] + 1
            if chosen is None or cost < chosen[0] - equal or (cost <= chosen[0] + equal and count < chosen[1]):
                chosen = (cost, count, end + 1)
        best[start] = chosen
    starts = [0]
    while best[starts[-1]][2] < len(months):
        starts.append(best[starts[-1]][2])
    return starts


def _segments(months: pd.DataFrame) -> pd.DataFrame:
    """Segments of one competition; there is one row per month, so a group is bounded by the calendar."""
    months = months.sort_values("month").reset_index(drop=True)
    starts = cut(list(months[["matches", "goals", "squares"]].itertuples(index=False, name=None)))
    rows = []
    for number, (start, end) in enumerate(zip(starts, [*starts[1:], len(months)]), 1):
        part = months.iloc[start:end]
        rows.append((months["competition_id"].iloc[0], number, part["month"].iloc[0], part["month"].iloc[-1], part["matches"].sum(),
                     part["goals"].sum() / part["matches"].sum()))
    return pd.DataFrame(rows, columns=["competition_id", "segment", "from_month", "to_month", "matches", "goals_per_match"])


def scoring_turning_points(matches: DataFrame) -> DataFrame:
    """Each competition's months in segments of one scoring level, with the goals per match of each."""
    goals = total_goals().cast("bigint")
    months = (counted_matches(matches).where("match_date is not null and competition_id is not null")
              .groupBy("competition_id", F.trunc("match_date", "month").alias("month"))
              .agg(F.count("*").alias("matches"), F.sum(goals).alias("goals"), F.sum(goals * goals).alias("squares")))
    return months.groupBy("competition_id").applyInPandas(
        _segments, "competition_id bigint, segment int, from_month date, to_month date, matches bigint, goals_per_match double")
