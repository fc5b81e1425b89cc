"""Reports over stored standings snapshots.

Snapshot tables hold every standing type and every load day, so readers first
pick one type and the latest UTC day. The latest day is found with an
aggregate joined back (not a window over the competition), which stays
balanced when one competition holds a large share of the rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaguehouse.functions.match import counted_matches, sides, with_result

STANDING_FIELDS = ["season_id", "position", "team_name", "played_games", "won", "draw", "lost",
                   "goals_for", "goals_against", "goal_difference", "points", "form"]


def latest_day_rows(rows: DataFrame, group: list[str]) -> DataFrame:
    """Rows whose UTC load day is the latest of their group; adds ``snapshot_date``."""
    dated = rows.withColumn("snapshot_date", F.to_date("loaded_at"))
    latest = dated.groupBy(*group).agg(F.max("snapshot_date").alias("_latest"))
    cond = [dated[c].eqNullSafe(latest[c]) for c in group] + [dated["snapshot_date"] == latest["_latest"]]
    return dated.join(latest, cond, "left_semi")


def one_per(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``keys``: the greatest loaded_at, then the greatest id (partial aggregate)."""
    others = [c for c in rows.columns if c not in keys]
    best = F.max_by(F.struct(*others), F.struct("loaded_at", "id"))
    return rows.groupBy(*keys).agg(best.alias("_r")).select(*keys, "_r.*")


def current_standings(standings: DataFrame, standing_type: str = "TOTAL", as_of: dt.datetime | None = None) -> DataFrame:
    """Each competition's latest stored table of one type, of those loaded up to ``as_of`` if it is given."""
    rows = standings.where((F.col("standing_type") == standing_type) & F.col("competition_id").isNotNull())
    if as_of is not None:
        rows = rows.where(F.col("loaded_at") <= F.lit(as_of))
    latest = latest_day_rows(rows, ["competition_id"])
    best = one_per(latest.select("competition_id", "team_id", "snapshot_date", "loaded_at", "id", *STANDING_FIELDS),
                   ["competition_id", "team_id"])
    return best.select("competition_id", "team_id", "snapshot_date", *STANDING_FIELDS)


CURRENT_STANDINGS_SQL = """
with r as (
  select *, cast(loaded_at as date) as snapshot_date from standings_snapshot
  where standing_type = 'TOTAL' and competition_id is not null
),
l as (select * from r where snapshot_date = (select max(snapshot_date) from r r2
                                             where r2.competition_id = r.competition_id)),
b as (select *, row_number() over (partition by competition_id, team_id order by loaded_at desc, id desc) as rn
      from l)
select competition_id, team_id, snapshot_date, season_id, position, team_name, played_games, won, draw, lost,
       goals_for, goals_against, goal_difference, points, form
from b where rn = 1
"""


def standings_top_n(standings: DataFrame, n: int = 5) -> DataFrame:
    cur = current_standings(standings)
    order = Window.partitionBy("competition_id").orderBy(F.col("position").asc_nulls_last(), F.col("team_id"))
    top = cur.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return top.select("competition_id", F.col("rank").cast("int").alias("rank"), "position", "team_id",
                      "team_name", "points")


STANDINGS_TOP_N_SQL = """
with c as (""" + CURRENT_STANDINGS_SQL + """),
t as (select *, row_number() over (partition by competition_id order by position nulls last, team_id) as rank from c)
select competition_id, cast(rank as integer) as rank, position, team_id, team_name, points from t where rank <= 5
"""


def standings_movement(standings: DataFrame) -> DataFrame:
    rows = standings.where((F.col("standing_type") == "TOTAL") & F.col("competition_id").isNotNull()
                           & F.col("season_id").isNotNull() & F.col("team_id").isNotNull())
    keys = ["competition_id", "season_id", "team_id", "snapshot_date"]
    daily = one_per(rows.select("competition_id", "season_id", "team_id", "position", "points", "loaded_at", "id",
                                F.to_date("loaded_at").alias("snapshot_date")), keys)
    w = Window.partitionBy("competition_id", "season_id", "team_id").orderBy("snapshot_date")
    return daily.select(
        *keys, "position", "points",
        (F.lag("position").over(w) - F.col("position")).alias("position_change"),
        (F.col("points") - F.lag("points").over(w)).alias("points_change"))


STANDINGS_MOVEMENT_SQL = """
with r as (
  select competition_id, season_id, team_id, cast(loaded_at as date) as snapshot_date, position, points,
         row_number() over (partition by competition_id, season_id, team_id, cast(loaded_at as date)
                            order by loaded_at desc, id desc) as rn
  from standings_snapshot
  where standing_type = 'TOTAL' and competition_id is not null and season_id is not null and team_id is not null
)
select competition_id, season_id, team_id, snapshot_date, position, points,
       cast(lag(position) over w - position as integer) as position_change,
       cast(points - lag(points) over w as integer) as points_change
from r where rn = 1
window w as (partition by competition_id, season_id, team_id order by snapshot_date)
"""


def standings_consistency(standings: DataFrame) -> DataFrame:
    c = F.col
    checks = F.array(
        F.struct(F.lit("games").alias("check_name"), (c("won") + c("draw") + c("lost")).alias("expected"),
                 c("played_games").alias("actual")),
        F.struct(F.lit("goal_difference").alias("check_name"), (c("goals_for") - c("goals_against")).alias("expected"),
                 c("goal_difference").alias("actual")),
        F.struct(F.lit("points").alias("check_name"), (c("won") * 3 + c("draw")).alias("expected"),
                 c("points").alias("actual")),
    )
    rows = standings.select("id", "competition_id", "team_id", "standing_type", "loaded_at",
                            F.inline(checks))
    return rows.where(F.col("expected").isNotNull() & F.col("actual").isNotNull()
                      & (F.col("expected") != F.col("actual"))).select(
        "id", "check_name", "competition_id", "team_id", "standing_type", "loaded_at",
        F.col("expected").cast("int").alias("expected"), F.col("actual").cast("int").alias("actual"))


STANDINGS_CONSISTENCY_SQL = """
with c as (
  select id, 'games' as check_name, competition_id, team_id, standing_type, loaded_at,
         won + draw + lost as expected, played_games as actual from standings_snapshot
  union all
  select id, 'goal_difference', competition_id, team_id, standing_type, loaded_at,
         goals_for - goals_against, goal_difference from standings_snapshot
  union all
  select id, 'points', competition_id, team_id, standing_type, loaded_at, 3 * won + draw, points
  from standings_snapshot
)
select id, check_name, competition_id, team_id, standing_type, loaded_at, cast(expected as integer) as expected,
       cast(actual as integer) as actual
from c where expected is not null and actual is not null and expected <> actual
"""


def standings_vs_results(standings: DataFrame, matches: DataFrame) -> DataFrame:
    cur = current_standings(standings)
    cutoff = cur.select("competition_id", "snapshot_date").distinct()
    rows = with_result(sides(counted_matches(matches), "competition_id", "season_id", "match_date"))
    # One snapshot day per competition: a small table, joined to every side row.
    before = rows.join(cutoff, "competition_id").where(F.col("match_date") < F.col("snapshot_date"))
    computed = before.groupBy("competition_id", "season_id", "team_id").agg(
        F.count(F.lit(1)).alias("computed_played"), F.sum("points").cast("bigint").alias("computed_points"))
    keys = ["competition_id", "season_id", "team_id"]
    # A null season on the stored row matches no match results.
    joined = cur.join(computed, keys, "left").select(
        *keys, "played_games", "points", "computed_played", "computed_points")
    cp = F.coalesce("computed_played", F.lit(0)).cast("bigint")
    pts = F.coalesce("computed_points", F.lit(0)).cast("bigint")
    agrees = F.coalesce((F.col("played_games") == cp) & (F.col("points") == pts), F.lit(False))
    return joined.select("competition_id", "team_id", "season_id",
                         F.col("played_games").alias("snapshot_played"), F.col("points").alias("snapshot_points"),
                         cp.alias("computed_played"), pts.alias("computed_points"), agrees.alias("agrees"))


STANDINGS_VS_RESULTS_SQL = """
with c as (""" + CURRENT_STANDINGS_SQL + """),
s as (
  select competition_id, season_id, home_team_id as team_id, match_date,
         case when home_score_fulltime > away_score_fulltime then 3
              when home_score_fulltime = away_score_fulltime then 1 else 0 end as points
  from fact_matches where status = 'FINISHED' and home_score_fulltime is not null
    and away_score_fulltime is not null and home_team_id is not null
  union all
  select competition_id, season_id, away_team_id, match_date,
         case when away_score_fulltime > home_score_fulltime then 3
              when home_score_fulltime = away_score_fulltime then 1 else 0 end
  from fact_matches where status = 'FINISHED' and home_score_fulltime is not null
    and away_score_fulltime is not null and away_team_id is not null
),
k as (
  select c.competition_id, c.team_id, c.season_id, c.played_games, c.points,
         (select count(*) from s where s.competition_id = c.competition_id and s.season_id = c.season_id
            and s.team_id = c.team_id and s.match_date < c.snapshot_date) as cp,
         (select coalesce(sum(points), 0) from s where s.competition_id = c.competition_id
            and s.season_id = c.season_id and s.team_id = c.team_id and s.match_date < c.snapshot_date) as pts
  from c
)
select competition_id, team_id, season_id, played_games as snapshot_played, points as snapshot_points,
       cast(cp as bigint) as computed_played, cast(pts as bigint) as computed_points,
       coalesce(played_games = cp and points = pts, false) as agrees
from k
"""
