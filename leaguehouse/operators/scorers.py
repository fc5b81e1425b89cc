"""Reports over stored scorer snapshots.

Rows are the listed players of each competition, season and load day. The
rankings read the latest UTC day per competition and season; a player listed
twice that day keeps the greatest ``loaded_at``, then the greatest ``id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaguehouse.operators.standings import latest_day_rows, one_per

GROUP = ["competition_id", "season_id"]
PLAYER_FIELDS = ["player_name", "team_id", "team_name", "goals", "assists", "penalties"]


def latest_listing(scorers: DataFrame) -> DataFrame:
    """One row per competition, season and player from the latest scorer snapshot day."""
    rows = scorers.where(F.col("competition_id").isNotNull() & F.col("season_id").isNotNull()
                         & F.col("player_id").isNotNull())
    latest = latest_day_rows(rows, GROUP)
    return one_per(latest.select(*GROUP, "player_id", "loaded_at", "id", *PLAYER_FIELDS),
                   GROUP + ["player_id"])


LATEST_LISTING_SQL = """
with r as (
  select *, cast(loaded_at as date) as snapshot_date from dim_scorers
  where competition_id is not null and season_id is not null and player_id is not null
),
l as (select * from r where snapshot_date = (select max(snapshot_date) from r r2
      where r2.competition_id = r.competition_id and r2.season_id = r.season_id)),
b as (select *, row_number() over (partition by competition_id, season_id, player_id
                                   order by loaded_at desc, id desc) as rn from l)
select * from b where rn = 1
"""


def _ranked(scorers: DataFrame, by: str, n: int) -> DataFrame:
    rows = latest_listing(scorers)
    order = Window.partitionBy(*GROUP).orderBy(F.col(by).desc_nulls_last())
    return rows.withColumn("rank", F.rank().over(order).cast("int")).where(F.col("rank") <= n)


def top_scorers(scorers: DataFrame, n: int = 10) -> DataFrame:
    return _ranked(scorers, "goals", n).select(
        *GROUP, "player_id", "rank", "player_name", "team_id", "team_name", "goals", "assists", "penalties")


TOP_SCORERS_SQL = """
with b as (""" + LATEST_LISTING_SQL + """),
k as (select *, cast(rank() over (partition by competition_id, season_id order by goals desc nulls last)
                     as integer) as rank from b)
select competition_id, season_id, player_id, rank, player_name, team_id, team_name, goals, assists, penalties
from k where rank <= 10
"""


def top_assisters(scorers: DataFrame, n: int = 10) -> DataFrame:
    return _ranked(scorers, "assists", n).select(
        *GROUP, "player_id", "rank", "player_name", "team_id", "assists", "goals")


TOP_ASSISTERS_SQL = """
with b as (""" + LATEST_LISTING_SQL + """),
k as (select *, cast(rank() over (partition by competition_id, season_id order by assists desc nulls last)
                     as integer) as rank from b)
select competition_id, season_id, player_id, rank, player_name, team_id, assists, goals
from k where rank <= 10
"""


def scorer_progression(scorers: DataFrame) -> DataFrame:
    rows = scorers.where(F.col("competition_id").isNotNull() & F.col("season_id").isNotNull()
                         & F.col("player_id").isNotNull())
    keys = GROUP + ["player_id", "snapshot_date"]
    daily = one_per(rows.select(*GROUP, "player_id", "goals", "loaded_at", "id",
                                F.to_date("loaded_at").alias("snapshot_date")), keys)
    w = Window.partitionBy(*GROUP, "player_id").orderBy("snapshot_date")
    return daily.select(
        *keys, "goals",
        (F.col("goals") - F.lag("goals").over(w)).cast("int").alias("goals_gained"),
        F.date_diff("snapshot_date", F.lag("snapshot_date").over(w)).cast("int").alias("days_since"))


SCORER_PROGRESSION_SQL = """
with r as (
  select competition_id, season_id, player_id, cast(loaded_at as date) as snapshot_date, goals,
         row_number() over (partition by competition_id, season_id, player_id, cast(loaded_at as date)
                            order by loaded_at desc, id desc) as rn
  from dim_scorers where competition_id is not null and season_id is not null and player_id is not null
)
select competition_id, season_id, player_id, snapshot_date, goals,
       cast(goals - lag(goals) over w as integer) as goals_gained,
       cast(snapshot_date - lag(snapshot_date) over w as integer) as days_since
from r where rn = 1
window w as (partition by competition_id, season_id, player_id order by snapshot_date)
"""


def scorer_team_share(scorers: DataFrame, standings: DataFrame) -> DataFrame:
    players = latest_listing(scorers)
    table = standings.where((F.col("standing_type") == "TOTAL") & F.col("competition_id").isNotNull()
                            & F.col("season_id").isNotNull())
    latest = latest_day_rows(table.select(*GROUP, "team_id", "goals_for", "loaded_at", "id"), GROUP)
    team = one_per(latest.drop("snapshot_date"), GROUP + ["team_id"]).select(
        *GROUP, "team_id", F.col("goals_for").alias("team_goals"))
    joined = players.join(team, GROUP + ["team_id"], "left")
    share = F.when(F.col("team_goals") != 0, F.col("goals") / F.col("team_goals"))
    return joined.select(*GROUP, "player_id", "team_id", "goals", "team_goals", share.alias("share"))


SCORER_TEAM_SHARE_SQL = """
with b as (""" + LATEST_LISTING_SQL + """),
r as (select *, cast(loaded_at as date) as d from standings_snapshot
      where standing_type = 'TOTAL' and competition_id is not null and season_id is not null),
l as (select * from r where d = (select max(d) from r r2 where r2.competition_id = r.competition_id
                                 and r2.season_id = r.season_id)),
t as (select competition_id, season_id, team_id, goals_for,
             row_number() over (partition by competition_id, season_id, team_id order by loaded_at desc, id desc) rn
      from l)
select b.competition_id, b.season_id, b.player_id, b.team_id, b.goals, t.goals_for as team_goals,
       case when t.goals_for <> 0 then b.goals / t.goals_for end as share
from b left join t on t.rn = 1 and t.competition_id = b.competition_id and t.season_id = b.season_id
  and t.team_id = b.team_id
"""


def approx_distinct_scorers(scorers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct players per competition from a HyperLogLog++ sketch (mergeable, bounded memory)."""
    rows = scorers.where(F.col("competition_id").isNotNull())
    return rows.groupBy("competition_id").agg(
        F.approx_count_distinct("player_id", rsd).cast("double").alias("approx_players"),
        F.count(F.lit(1)).alias("exact_rows"))
