"""Season tables beyond the plain one: ties broken by the teams' own meetings, and tables as they were known on past days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaguehouse.functions.match import counted_matches, sides, with_result
from leaguehouse.operators.results import season_table
from leaguehouse.plans.upsert import match_versions
from leaguehouse.session import stored

# What a team's results add up to; a season table's other columns follow from these.
SUMS = ["played", "won", "drawn", "lost", "goals_for", "goals_against", "points"]


def league() -> Column:
    """Competition and season as one value, in which null ids equal each other."""
    return F.struct("competition_id", "season_id").alias("league")


def contributions(matches: DataFrame, *extra: str) -> DataFrame:
    """What each counted match adds to the table rows of its two teams."""
    rows = with_result(sides(counted_matches(matches), "competition_id", "season_id", *extra))
    one = lambda result: (F.col("result") == result).cast("bigint")
    return rows.select(*extra, league(), "team_id", F.lit(1).cast("bigint").alias("played"), one("W").alias("won"), one("D").alias("drawn"),
                       one("L").alias("lost"), *[F.col(c).cast("bigint") for c in ("goals_for", "goals_against", "points")])


def position(group: list[str], points: Column, difference: Column, goals: Column) -> Column:
    """Place in a season table: by points, goal difference and goals, then by team id."""
    return F.row_number().over(Window.partitionBy(*group).orderBy(points.desc(), difference.desc(), goals.desc(), "team_id"))


def head_to_head_table(matches: DataFrame) -> DataFrame:
    """Season tables in which teams level on points are ranked by their own meetings first.

    Each team has a path: its points, then its rank in each smaller group that it was part of. A round ranks
    all groups that are still tied by the meetings within them; a group that stays whole is done. Rounds
    work on tied teams and their meetings only, and few groups need more than two.
    """
    teams = season_table(matches).select(league(), "team_id", "points", "goal_difference", "goals_for",
                                         F.array(-F.col("points")).alias("path"))
    teams = stored(teams, "season-tables")
    met = with_result(sides(counted_matches(matches), "competition_id", "season_id")).select(
        league(), "team_id", "opponent_id", "goals_for", "goals_against", F.col("points").alias("won_points"))

    def within_groups(meetings: DataFrame, groups: DataFrame) -> DataFrame:
        """Meetings of teams of one group."""
        other = groups.select("league", F.col("team_id").alias("opponent_id"), "path")
        return meetings.join(groups.select("league", "team_id", "path"), ["league", "team_id"]).join(other, ["league", "opponent_id", "path"])

    def still_tied(groups: DataFrame) -> DataFrame:
        return groups.withColumn("level", F.count("*").over(Window.partitionBy("league", "path"))).where("level > 1").drop("level")

    tied = stored(still_tied(teams.select("league", "team_id", "path")), "tied-teams")
    met = stored(within_groups(met, tied).drop("path"), "meetings-of-tied-teams")
    paths = tied.limit(0)
    while not tied.isEmpty():
        own = within_groups(met, tied).groupBy("league", "team_id").agg(
            F.sum("won_points").alias("p"), F.sum(F.col("goals_for") - F.col("goals_against")).alias("d"), F.sum("goals_for").alias("g"))
        group = Window.partitionBy("league", "path")
        best = [F.coalesce(c, F.lit(0)).desc() for c in ("p", "d", "g")]
        ranked = tied.join(own, ["league", "team_id"], "left").withColumn("rank", F.dense_rank().over(group.orderBy(*best)).cast("bigint"))
        split = stored(ranked.select("league", "team_id", "path", "rank", (F.max("rank").over(group) > 1).alias("split")), "split-groups")
        deeper = split.where("split").select("league", "team_id", F.concat("path", F.array("rank")).alias("path"))
        paths = paths.unionByName(deeper)
        tied = stored(still_tied(deeper), "tied-teams")
    # The longest path of a team is its last.
    last = paths.groupBy("league", "team_id").agg(F.max_by("path", F.size("path")).alias("deepest"))
    place = Window.partitionBy("league").orderBy(F.coalesce("deepest", "path"), F.desc("goal_difference"), F.desc("goals_for"), "team_id")
    return teams.join(last, ["league", "team_id"], "left").select(
        "league.*", "team_id", F.row_number().over(place).alias("position"), "points", "goal_difference", "goals_for")


def restated_tables(matches: DataFrame, checked: DataFrame) -> DataFrame:
    """Rows of a past day's season tables that changed when late or corrected results became known.

    A version of a match is known from the day it arrived until the next one. It enters the tables on the first
    day and leaves them on the second, so results are summed over two axes: the day from which they were known,
    and the first day whose table they belong to. Both are cut to the days on which anything arrived, which bounds
    the sums by teams and days, and only seasons with a change are added up.
    """
    state = ["competition_id", "season_id", "match_date", "status", "home_team_id", "away_team_id", "home_score_fulltime",
             "away_score_fulltime", "home_score_halftime", "away_score_halftime"]
    versions = match_versions(matches, checked).groupBy("match_id", F.to_date("as_of").alias("known")).agg(
        F.max_by(F.struct(*state), "precedence").alias("v"))
    until = F.lead("known").over(Window.partitionBy("match_id").orderBy("known"))
    versions = stored(versions.select("match_id", "known", until.alias("until"), "v.*"), "match-versions")

    # One row per day: bounded by the calendar.
    days = stored(versions.select(F.col("known").alias("day")).distinct(), "days")
    before = F.lag("day").over(Window.orderBy("day"))
    calendar = days.select("day", before.alias("before")).select(
        F.col("day").alias("table_from"), F.when(F.col("before").isNotNull(), F.date_add("before", 1)).alias("after"), "day")
    opening = calendar.where("after is null").select(F.col("day").alias("opening"))
    calendar = calendar.where("after is not null").select("table_from", F.explode(F.sequence("after", "day")).alias("match_date"))
    dated = (versions.where("match_date is not null").join(calendar, "match_date", "left").join(opening, F.col("match_date") <= F.col("opening"), "left")
             .withColumn("table_from", F.coalesce("table_from", "opening")).where("table_from is not null"))

    results = contributions(dated, "known", "until", "table_from")
    arrives = results.select("league", "team_id", "table_from", "known", *SUMS)
    leaves = results.where("until is not null").select("league", "team_id", "table_from", F.col("until").alias("known"), *[(-F.col(c)).alias(c) for c in SUMS])
    moves = arrives.unionByName(leaves).groupBy("league", "team_id", "table_from", "known").agg(*[F.sum(c).alias(c) for c in SUMS])
    moves = stored(moves.where(" or ".join(f"{c} <> 0" for c in SUMS)), "table-moves")

    changed = moves.select("league", "table_from", F.col("known").alias("known_day")).distinct().join(
        days.withColumnRenamed("day", "table_day"), F.expr("table_day >= table_from and table_day < known_day")).select("league", "table_day", "known_day").distinct()
    earlier = F.col("known") < F.col("known_day")
    sums = [F.sum(c).alias(c) for c in SUMS] + [F.coalesce(F.sum(F.when(earlier, F.col(c))), F.lit(0)).alias(f"old_{c}") for c in SUMS]
    rows = (moves.join(changed, "league").where("table_from <= table_day and known <= known_day")
            .groupBy("table_day", "known_day", "league", "team_id").agg(*sums))

    def table(prefix: str) -> Column:
        """A team's row of the new or the old table; null if it has no match there."""
        c = lambda name: F.col(prefix + name)
        difference, listed = c("goals_for") - c("goals_against"), c("played") > 0
        # Teams without a match stand behind all others.
        group = Window.partitionBy("table_day", "known_day", "league").orderBy(listed.desc(), c("points").desc(), difference.desc(), c("goals_for").desc(), "team_id")
        return F.when(listed, F.struct(F.row_number().over(group).alias("position"), c("played").alias("played"), difference.alias("goal_difference"),
                                       c("points").alias("points"), *[c(n).alias(n) for n in ("won", "drawn", "lost", "goals_for", "goals_against")]))

    both = rows.select("table_day", "known_day", "league", "team_id", table("").alias("new"), table("old_").alias("old"))
    return both.where(~F.col("new").eqNullSafe(F.col("old"))).select(
        "table_day", "known_day", "league.*", "team_id", "new.position", "new.played", "new.goal_difference", "new.points")
