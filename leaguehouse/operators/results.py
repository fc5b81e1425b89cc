"""Team-level league reports built from match results.

Every report starts from the *team-match view*: two rows per counted match,
one per side, made in a single scan with an ``inline`` generator (no union, no
self-join). Group keys lead with the team, whose match count is bounded by the
season length, so windows never hold a whole competition's matches.

The ``*_SQL`` constants state the same results in DuckDB SQL over the stored
tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaguehouse.functions.match import counted_matches, sides, with_result

GROUP = ["competition_id", "season_id", "team_id"]


def _side_rows(matches: DataFrame, *extra: str) -> DataFrame:
    return with_result(sides(counted_matches(matches), *extra))


# ---------------------------------------------------------------- team-match view

def team_match_view(matches: DataFrame) -> DataFrame:
    rows = _side_rows(matches, "match_id", "competition_id", "season_id", "matchday", "match_date")
    return rows.select(
        "match_id", "venue", "team_id", "opponent_id", "competition_id", "season_id", "matchday",
        "match_date", "goals_for", "goals_against", "result", F.col("points").cast("int").alias("points"),
    )


SIDES_SQL = """
select match_id, 'HOME' as venue, home_team_id as team_id, away_team_id as opponent_id,
       competition_id, season_id, matchday, match_date, match_timestamp,
       home_score_fulltime as goals_for, away_score_fulltime as goals_against,
       case when home_score_fulltime > away_score_fulltime then 'W'
            when home_score_fulltime = away_score_fulltime then 'D' else 'L' end as result,
       case when home_score_fulltime > away_score_fulltime then 3
            when home_score_fulltime = away_score_fulltime then 1 else 0 end as points
from fact_matches
where status = 'FINISHED' and home_score_fulltime is not null and away_score_fulltime is not null
  and home_team_id is not null
union all
select match_id, 'AWAY', away_team_id, home_team_id, competition_id, season_id, matchday, match_date,
       match_timestamp, away_score_fulltime, home_score_fulltime,
       case when away_score_fulltime > home_score_fulltime then 'W'
            when home_score_fulltime = away_score_fulltime then 'D' else 'L' end,
       case when away_score_fulltime > home_score_fulltime then 3
            when home_score_fulltime = away_score_fulltime then 1 else 0 end
from fact_matches
where status = 'FINISHED' and home_score_fulltime is not null and away_score_fulltime is not null
  and away_team_id is not null
"""

TEAM_MATCH_VIEW_SQL = """
select match_id, venue, team_id, opponent_id, competition_id, season_id, matchday, match_date,
       goals_for, goals_against, result, cast(points as integer) as points
from (""" + SIDES_SQL + """) s
"""


# ---------------------------------------------------------------- season tables

def _totals(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("result") == "W").alias("won"),
        F.count_if(F.col("result") == "D").alias("drawn"),
        F.count_if(F.col("result") == "L").alias("lost"),
        F.sum("goals_for").cast("bigint").alias("goals_for"),
        F.sum("goals_against").cast("bigint").alias("goals_against"),
        F.sum("points").cast("bigint").alias("points"),
    )


def home_away_performance(matches: DataFrame) -> DataFrame:
    t = _totals(_side_rows(matches, "competition_id", "season_id"), GROUP + ["venue"])
    return t.select(*GROUP, "venue", "played", "won", "drawn", "lost", "goals_for", "goals_against",
                    "points", (F.col("won") / F.col("played")).alias("win_rate"))


HOME_AWAY_PERFORMANCE_SQL = """
with v as (""" + TEAM_MATCH_VIEW_SQL + """)
select competition_id, season_id, team_id, venue, count(*) as played,
       count(*) filter (where result = 'W') as won, count(*) filter (where result = 'D') as drawn,
       count(*) filter (where result = 'L') as lost, cast(sum(goals_for) as bigint) as goals_for,
       cast(sum(goals_against) as bigint) as goals_against, cast(sum(points) as bigint) as points,
       (count(*) filter (where result = 'W')) / count(*) as win_rate
from v group by all
"""


def season_table(matches: DataFrame) -> DataFrame:
    """Per competition, season and team: results, goals, points and position."""
    t = _totals(_side_rows(matches, "competition_id", "season_id"), GROUP)
    t = t.withColumn("goal_difference", F.col("goals_for") - F.col("goals_against"))
    order = Window.partitionBy("competition_id", "season_id").orderBy(
        F.col("points").desc(), F.col("goal_difference").desc(), F.col("goals_for").desc(), F.col("team_id"))
    return t.withColumn("position", F.row_number().over(order))


def team_performance(matches: DataFrame, teams: DataFrame) -> DataFrame:
    table = season_table(matches)
    names = teams.select("team_id", "team_name")
    return table.join(names, "team_id", "left").select(
        *GROUP, "team_name", "position", "played", "won", "drawn", "lost", "goals_for",
        "goals_against", "goal_difference", "points")


TEAM_PERFORMANCE_SQL = """
with v as (""" + TEAM_MATCH_VIEW_SQL + """),
t as (
  select competition_id, season_id, team_id, count(*) as played,
         count(*) filter (where result = 'W') as won, count(*) filter (where result = 'D') as drawn,
         count(*) filter (where result = 'L') as lost, cast(sum(goals_for) as bigint) as goals_for,
         cast(sum(goals_against) as bigint) as goals_against,
         cast(sum(goals_for) - sum(goals_against) as bigint) as goal_difference,
         cast(sum(points) as bigint) as points
  from v group by all
)
select t.competition_id, t.season_id, t.team_id, d.team_name,
       cast(row_number() over (partition by t.competition_id, t.season_id
            order by points desc, goal_difference desc, goals_for desc, t.team_id) as integer) as position,
       played, won, drawn, lost, goals_for, goals_against, goal_difference, points
from t left join dim_teams d on d.team_id = t.team_id
"""


def team_performance_by_matchday(matches: DataFrame) -> DataFrame:
    rows = _side_rows(matches.where(F.col("matchday").isNotNull()), "competition_id", "season_id", "matchday")
    per_day = rows.groupBy(*GROUP, "matchday").agg(
        F.count(F.lit(1)).alias("played"), F.sum("points").alias("points"),
        F.sum("goals_for").alias("goals_for"), F.sum("goals_against").alias("goals_against"))
    running = Window.partitionBy(*GROUP).orderBy("matchday").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select(
        *GROUP, "matchday",
        *[F.sum(c).over(running).cast("bigint").alias(c) for c in ("played", "points", "goals_for", "goals_against")])


TEAM_PERFORMANCE_BY_MATCHDAY_SQL = """
with v as (""" + TEAM_MATCH_VIEW_SQL + """),
d as (select competition_id, season_id, team_id, matchday, count(*) as played, sum(points) as points,
             sum(goals_for) as goals_for, sum(goals_against) as goals_against
      from v where matchday is not null group by all)
select competition_id, season_id, team_id, matchday,
       cast(sum(played) over w as bigint) as played, cast(sum(points) over w as bigint) as points,
       cast(sum(goals_for) over w as bigint) as goals_for, cast(sum(goals_against) over w as bigint) as goals_against
from d window w as (partition by competition_id, season_id, team_id order by matchday
                    rows between unbounded preceding and current row)
"""


# ---------------------------------------------------------------- form

def _last_results(matches: DataFrame, n: int) -> DataFrame:
    timed = matches.where(F.col("match_timestamp").isNotNull())
    rows = _side_rows(timed, "competition_id", "season_id", "match_timestamp", "match_id")
    newest = Window.partitionBy(*GROUP).orderBy(F.col("match_timestamp").desc(), F.col("match_id").desc())
    # row_number() <= n lets Spark keep only n rows per team before the shuffle.
    return rows.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") <= n)


def recent_form(matches: DataFrame, n: int = 5) -> DataFrame:
    last = _last_results(matches, n)
    agg = last.groupBy(*GROUP).agg(
        F.sort_array(F.collect_list(F.struct("_rn", "result"))).alias("_r"),
        F.sum("points").cast("int").alias("points"),
        F.count(F.lit(1)).cast("int").alias("matches_used"))
    return agg.select(*GROUP, F.array_join(F.transform("_r", lambda x: x["result"]), ",").alias("form"),
                      "points", "matches_used")


RECENT_FORM_SQL = """
with v as (
  select *, row_number() over (partition by competition_id, season_id, team_id
                               order by match_timestamp desc, match_id desc) as rn
  from (""" + SIDES_SQL + """) s
  where match_timestamp is not null
)
select competition_id, season_id, team_id, string_agg(result, ',' order by rn) as form,
       cast(sum(points) as integer) as points, cast(count(*) as integer) as matches_used
from v where rn <= 5 group by all
"""

FORM_TABLE_SQL = """
with v as (
  select *, row_number() over (partition by competition_id, season_id, team_id
                               order by match_timestamp desc, match_id desc) as rn
  from (""" + SIDES_SQL + """) s
  where match_timestamp is not null
),
f as (
  select competition_id, season_id, team_id, cast(sum(points) as integer) as form_points,
         cast(sum(goals_for - goals_against) as integer) as form_goal_difference,
         cast(count(*) as integer) as matches_used
  from v where rn <= 5 group by all
)
select competition_id, season_id, team_id,
       cast(row_number() over (partition by competition_id, season_id
            order by form_points desc, form_goal_difference desc, team_id) as integer) as form_rank,
       form_points, form_goal_difference, matches_used
from f
"""


def form_table(matches: DataFrame, n: int = 5) -> DataFrame:
    last = _last_results(matches, n)
    agg = last.groupBy(*GROUP).agg(
        F.sum("points").cast("int").alias("form_points"),
        F.sum(F.col("goals_for") - F.col("goals_against")).cast("int").alias("form_goal_difference"),
        F.count(F.lit(1)).cast("int").alias("matches_used"))
    order = Window.partitionBy("competition_id", "season_id").orderBy(
        F.col("form_points").desc(), F.col("form_goal_difference").desc(), F.col("team_id"))
    return agg.select(*GROUP, F.row_number().over(order).alias("form_rank"), "form_points",
                      "form_goal_difference", "matches_used")


def longest_streaks(matches: DataFrame) -> DataFrame:
    """Longest winning and unbeaten runs, as gaps-and-islands over one sort per team."""
    timed = matches.where(F.col("match_timestamp").isNotNull())
    rows = _side_rows(timed, "competition_id", "season_id", "match_timestamp", "match_id")
    so_far = Window.partitionBy(*GROUP).orderBy("match_timestamp", "match_id").rowsBetween(
        Window.unboundedPreceding, 0)
    marked = rows.select(
        *GROUP, "result",
        F.sum(F.when(F.col("result") != "W", 1).otherwise(0)).over(so_far).alias("_non_wins"),
        F.sum(F.when(F.col("result") == "L", 1).otherwise(0)).over(so_far).alias("_losses"))
    # Each row joins at most two islands: a run of wins (constant count of
    # non-wins so far) and an unbeaten run (constant count of losses so far).
    member = F.array(
        F.struct(F.lit("P").alias("kind"), F.lit(0).cast("bigint").alias("island")),
        F.when(F.col("result") == "W",
               F.struct(F.lit("W").alias("kind"), F.col("_non_wins").cast("bigint").alias("island"))),
        F.when(F.col("result") != "L",
               F.struct(F.lit("U").alias("kind"), F.col("_losses").cast("bigint").alias("island"))),
    )
    islands = (marked.select(*GROUP, F.explode(F.filter(member, lambda x: x.isNotNull())).alias("m"))
               .groupBy(*GROUP, "m.kind", "m.island").agg(F.count(F.lit(1)).alias("n")))
    return islands.groupBy(*GROUP).agg(
        F.sum(F.when(F.col("kind") == "P", F.col("n"))).cast("bigint").alias("played"),
        F.coalesce(F.max(F.when(F.col("kind") == "W", F.col("n"))), F.lit(0)).cast("int").alias("longest_win_streak"),
        F.coalesce(F.max(F.when(F.col("kind") == "U", F.col("n"))), F.lit(0)).cast("int")
        .alias("longest_unbeaten_streak"))


LONGEST_STREAKS_SQL = """
with v as (
  select competition_id, season_id, team_id, result,
         sum(case when result <> 'W' then 1 else 0 end) over w as non_wins,
         sum(case when result = 'L' then 1 else 0 end) over w as losses
  from (""" + SIDES_SQL + """) s
  where match_timestamp is not null
  window w as (partition by competition_id, season_id, team_id order by match_timestamp, match_id
               rows between unbounded preceding and current row)
),
wins as (select competition_id, season_id, team_id, max(n) as w from
         (select competition_id, season_id, team_id, non_wins, count(*) as n from v where result = 'W' group by all)
         group by all),
unb as (select competition_id, season_id, team_id, max(n) as u from
        (select competition_id, season_id, team_id, losses, count(*) as n from v where result <> 'L' group by all)
        group by all),
p as (select competition_id, season_id, team_id, count(*) as played from v group by all)
select p.competition_id, p.season_id, p.team_id, p.played,
       cast(coalesce(wins.w, 0) as integer) as longest_win_streak,
       cast(coalesce(unb.u, 0) as integer) as longest_unbeaten_streak
from p
left join wins on wins.competition_id is not distinct from p.competition_id
  and wins.season_id is not distinct from p.season_id and wins.team_id = p.team_id
left join unb on unb.competition_id is not distinct from p.competition_id
  and unb.season_id is not distinct from p.season_id and unb.team_id = p.team_id
"""


def clean_sheets(matches: DataFrame) -> DataFrame:
    rows = _side_rows(matches, "competition_id", "season_id")
    agg = rows.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("goals_against") == 0).alias("clean_sheets"),
        F.count_if(F.col("goals_for") == 0).alias("failed_to_score"))
    return agg.withColumn("clean_sheet_rate", F.col("clean_sheets") / F.col("played"))


CLEAN_SHEETS_SQL = """
with v as (""" + TEAM_MATCH_VIEW_SQL + """)
select competition_id, season_id, team_id, count(*) as played,
       count(*) filter (where goals_against = 0) as clean_sheets,
       count(*) filter (where goals_for = 0) as failed_to_score,
       (count(*) filter (where goals_against = 0)) / count(*) as clean_sheet_rate
from v group by all
"""


def comebacks(matches: DataFrame) -> DataFrame:
    with_ht = matches.where(F.col("home_score_halftime").isNotNull() & F.col("away_score_halftime").isNotNull())
    rows = _side_rows(with_ht, "competition_id", "season_id").where(F.col("ht_for") < F.col("ht_against"))
    return rows.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("trailing_at_half"),
        F.count_if(F.col("result") == "W").alias("came_back_won"),
        F.count_if(F.col("result") == "D").alias("came_back_drew"))


COMEBACKS_SQL = """
with s as (
  select competition_id, season_id, home_team_id as team_id, home_score_halftime as hf, away_score_halftime as ha,
         home_score_fulltime as gf, away_score_fulltime as ga from fact_matches
  where status = 'FINISHED' and home_score_fulltime is not null and away_score_fulltime is not null
    and home_score_halftime is not null and away_score_halftime is not null
  union all
  select competition_id, season_id, away_team_id, away_score_halftime, home_score_halftime,
         away_score_fulltime, home_score_fulltime from fact_matches
  where status = 'FINISHED' and home_score_fulltime is not null and away_score_fulltime is not null
    and home_score_halftime is not null and away_score_halftime is not null
)
select competition_id, season_id, team_id, count(*) as trailing_at_half,
       count(*) filter (where gf > ga) as came_back_won, count(*) filter (where gf = ga) as came_back_drew
from s where team_id is not null and hf < ha group by all
"""


def rest_days(matches: DataFrame) -> DataFrame:
    """Days since each team's previous finished match, across all competitions."""
    finished = matches.where((F.col("status") == "FINISHED") & F.col("match_date").isNotNull())
    rows = sides(finished, "match_id", "match_date", "match_timestamp")
    order = Window.partitionBy("team_id").orderBy(
        "match_date", F.col("match_timestamp").asc_nulls_first(), "match_id")
    prev = F.lag("match_date").over(order)
    return rows.select("match_id", "team_id", "match_date",
                       F.date_diff("match_date", prev).cast("int").alias("rest_days"))


REST_DAYS_SQL = """
with s as (
  select match_id, home_team_id as team_id, match_date, match_timestamp from fact_matches
  where status = 'FINISHED' and match_date is not null
  union all
  select match_id, away_team_id, match_date, match_timestamp from fact_matches
  where status = 'FINISHED' and match_date is not null
)
select match_id, team_id, match_date,
       cast(match_date - lag(match_date) over (partition by team_id
            order by match_date, match_timestamp nulls first, match_id) as integer) as rest_days
from s where team_id is not null
"""


def head_to_head(matches: DataFrame, *teams: int) -> DataFrame:
    """Every pair of teams that met; only the meetings of two teams, or of one with any other, if ``teams`` names them."""
    for team in teams:
        matches = matches.where((F.col("home_team_id") == team) | (F.col("away_team_id") == team))
    m = counted_matches(matches).where(F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull())
    h, a = F.col("home_team_id"), F.col("away_team_id")
    hg, ag = F.col("home_score_fulltime"), F.col("away_score_fulltime")
    home_is_a = h <= a
    a_goals = F.when(home_is_a, hg).otherwise(ag)
    b_goals = F.when(home_is_a, ag).otherwise(hg)
    pairs = m.select(F.least(h, a).alias("team_a"), F.greatest(h, a).alias("team_b"),
                     a_goals.alias("ga"), b_goals.alias("gb"), "match_date")
    return pairs.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("meetings"),
        F.count_if(F.col("ga") > F.col("gb")).alias("team_a_wins"),
        F.count_if(F.col("gb") > F.col("ga")).alias("team_b_wins"),
        F.count_if(F.col("ga") == F.col("gb")).alias("draws"),
        F.sum("ga").cast("bigint").alias("team_a_goals"),
        F.sum("gb").cast("bigint").alias("team_b_goals"),
        F.max("match_date").alias("last_meeting"))


HEAD_TO_HEAD_SQL = """
with m as (
  select least(home_team_id, away_team_id) as team_a, greatest(home_team_id, away_team_id) as team_b,
         case when home_team_id <= away_team_id then home_score_fulltime else away_score_fulltime end as ga,
         case when home_team_id <= away_team_id then away_score_fulltime else home_score_fulltime end as gb,
         match_date
  from fact_matches
  where status = 'FINISHED' and home_score_fulltime is not null and away_score_fulltime is not null
    and home_team_id is not null and away_team_id is not null
)
select team_a, team_b, count(*) as meetings, count(*) filter (where ga > gb) as team_a_wins,
       count(*) filter (where gb > ga) as team_b_wins, count(*) filter (where ga = gb) as draws,
       cast(sum(ga) as bigint) as team_a_goals, cast(sum(gb) as bigint) as team_b_goals,
       max(match_date) as last_meeting
from m group by all
"""


def home_advantage_trend(matches: DataFrame) -> DataFrame:
    m = counted_matches(matches)
    hg, ag = F.col("home_score_fulltime"), F.col("away_score_fulltime")
    hp = F.when(hg > ag, 3).when(hg == ag, 1).otherwise(0)
    ap = F.when(ag > hg, 3).when(hg == ag, 1).otherwise(0)
    agg = m.groupBy("competition_id", "season_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg(hp).alias("home_points_per_match"), F.avg(ap).alias("away_points_per_match"),
        F.avg(hg).alias("home_goals_per_match"), F.avg(ag).alias("away_goals_per_match"))
    return agg.withColumn("advantage", F.col("home_points_per_match") - F.col("away_points_per_match"))


HOME_ADVANTAGE_TREND_SQL = """
with m as (
  select competition_id, season_id, home_score_fulltime as hg, away_score_fulltime as ag,
         case when home_score_fulltime > away_score_fulltime then 3
              when home_score_fulltime = away_score_fulltime then 1 else 0 end as hp,
         case when away_score_fulltime > home_score_fulltime then 3
              when home_score_fulltime = away_score_fulltime then 1 else 0 end as ap
  from fact_matches
  where status = 'FINISHED' and home_score_fulltime is not null and away_score_fulltime is not null
)
select competition_id, season_id, count(*) as matches, avg(hp) as home_points_per_match,
       avg(ap) as away_points_per_match, avg(hg) as home_goals_per_match, avg(ag) as away_goals_per_match,
       avg(hp) - avg(ap) as advantage
from m group by all
"""


def points_gap_to_leader(matches: DataFrame) -> DataFrame:
    """Each team's points behind its group leader and behind the team just above it.

    A window over one competition and season's table rows (one row per team),
    so its size is bounded by the number of teams, not matches.
    """
    table = season_table(matches)
    w = Window.partitionBy("competition_id", "season_id")
    above = Window.partitionBy("competition_id", "season_id").orderBy("position")
    return table.select(
        *GROUP, "position", "points",
        (F.max("points").over(w) - F.col("points")).alias("behind_leader"),
        F.coalesce(F.lag("points").over(above) - F.col("points"), F.lit(0)).cast("bigint").alias("behind_next"))


POINTS_GAP_TO_LEADER_SQL = """
with t as (
  select competition_id, season_id, team_id, cast(sum(points) as bigint) as points,
         cast(sum(goals_for) - sum(goals_against) as bigint) as gd, cast(sum(goals_for) as bigint) as gf
  from (""" + SIDES_SQL + """) s group by all
),
p as (
  select *, cast(row_number() over (partition by competition_id, season_id
                                    order by points desc, gd desc, gf desc, team_id) as integer) as position
  from t
)
select competition_id, season_id, team_id, position, points,
       max(points) over (partition by competition_id, season_id) - points as behind_leader,
       cast(coalesce(lag(points) over (partition by competition_id, season_id order by position) - points, 0)
            as bigint) as behind_next
from p
"""
