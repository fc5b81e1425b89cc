"""One row per team and season combining results, the stored table and the team's top scorer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguehouse.operators.results import SIDES_SQL, season_table
from leaguehouse.operators.scorers import LATEST_LISTING_SQL, latest_listing
from leaguehouse.operators.standings import CURRENT_STANDINGS_SQL, current_standings

KEYS = ["competition_id", "season_id", "team_id"]


def team_season_summary(matches: DataFrame, teams: DataFrame, standings: DataFrame,
                        scorers: DataFrame) -> DataFrame:
    """Per competition, season and team with counted results.

    Results and position come from the matches; ``stored_position`` from the
    competition's latest stored TOTAL table (NULL when that table is of another
    season or lacks the team); the top scorer is the team's player with most
    goals in the latest scorer snapshot of that competition and season (ties
    to the lower player id). Every input is first reduced to one row per team
    and season, so the joins are between small tables.
    """
    table = season_table(matches).select(*KEYS, "position", "played", "points", "goals_for", "goals_against")
    stored = current_standings(standings).select(*KEYS, F.col("position").alias("stored_position"))
    listed = latest_listing(scorers).where(F.col("team_id").isNotNull())
    best = listed.groupBy(*KEYS).agg(F.min_by(F.struct("player_id", "player_name", "goals"),
                                              F.struct(F.coalesce(-F.col("goals"), F.lit(1 << 30)),
                                                       F.col("player_id"))).alias("top"))
    names = teams.select("team_id", "team_name")
    out = (table.join(names, "team_id", "left").join(stored, KEYS, "left").join(best, KEYS, "left"))
    return out.select(*KEYS, "team_name", "position", "stored_position", "played", "points", "goals_for",
                      "goals_against", F.col("top.player_id").alias("top_scorer_id"),
                      F.col("top.player_name").alias("top_scorer_name"), F.col("top.goals").alias("top_scorer_goals"))


TEAM_SEASON_SUMMARY_SQL = """
with t0 as (
  select competition_id, season_id, team_id, count(*) as played, cast(sum(points) as bigint) as points,
         cast(sum(goals_for) as bigint) as goals_for, cast(sum(goals_against) as bigint) as goals_against
  from (""" + SIDES_SQL + """) s group by all
),
t as (select *, cast(row_number() over (partition by competition_id, season_id
                     order by points desc, goals_for - goals_against desc, goals_for desc, team_id) as integer)
                as position from t0),
c as (""" + CURRENT_STANDINGS_SQL + """),
b as (""" + LATEST_LISTING_SQL + """),
top as (select competition_id, season_id, team_id, player_id, player_name, goals,
               row_number() over (partition by competition_id, season_id, team_id
                                  order by goals desc nulls last, player_id) as k
        from b where team_id is not null)
select t.competition_id, t.season_id, t.team_id, d.team_name, t.position, c.position as stored_position,
       t.played, t.points, t.goals_for, t.goals_against, top.player_id as top_scorer_id,
       top.player_name as top_scorer_name, top.goals as top_scorer_goals
from t
left join dim_teams d on d.team_id = t.team_id
left join c on c.competition_id = t.competition_id and c.season_id = t.season_id and c.team_id = t.team_id
left join top on top.k = 1 and top.competition_id = t.competition_id and top.season_id = t.season_id
  and top.team_id = t.team_id
"""
