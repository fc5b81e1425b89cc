"""What was known about a match before its kick-off.

Facts become known at a time: a table position when its snapshot was loaded, form and
meetings with every finished match. ``as_known`` puts matches and facts of the same teams
in one order of time and carries the latest earlier fact to each match. A window then holds
one team's season, or the meetings of two teams, never a competition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaguehouse.functions.match import counted_matches, sides, with_result

FORM_MATCHES = 5


def as_known(rows: DataFrame, facts: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """``rows`` with the latest fact of each name in ``names`` from before their ``match_timestamp``.

    ``facts`` has ``keys``, its time ``at``, ``tie`` (the greater one counts among equal times) and a
    struct per name, null where the row states another fact.
    """
    both = rows.withColumn("at", F.col("match_timestamp")).unionByName(
        facts.withColumn("is_fact", F.lit(True)), allowMissingColumns=True)
    # A match comes before the facts of its own moment.
    order = Window.partitionBy(*keys).orderBy("at", F.col("is_fact").isNotNull(), "tie")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = [F.last(name, ignorenulls=True).over(so_far).alias(name) for name in names]
    return both.select(*rows.columns, "is_fact", *known).where("is_fact is null").drop("is_fact")


def _team_facts(matches: DataFrame, standings: DataFrame) -> DataFrame:
    """Positions in total tables, and points of the last matches after each finished one."""
    played = with_result(sides(matches, "competition_id", "season_id", "match_timestamp", "match_id"))
    last = Window.partitionBy("competition_id", "season_id", "team_id").orderBy("match_timestamp", "match_id").rowsBetween(
        1 - FORM_MATCHES, Window.currentRow)
    form = played.select("competition_id", "season_id", "team_id", F.col("match_timestamp").alias("at"), F.col("match_id").alias("tie"),
                         F.struct(F.sum("points").over(last).alias("points")).alias("form"))
    places = standings.where((F.col("standing_type") == "TOTAL") & F.col("competition_id").isNotNull() & F.col("season_id").isNotNull()
                             & F.col("team_id").isNotNull()).select(
        "competition_id", "season_id", "team_id", F.col("loaded_at").alias("at"), F.col("id").alias("tie"),
        F.struct("position").alias("place"))
    return form.unionByName(places, allowMissingColumns=True)


def _meeting_facts(matches: DataFrame) -> DataFrame:
    """Meetings of two teams and the wins of each, counted up to every finished match."""
    both = matches.where(F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull())
    so_far = Window.partitionBy("low", "high").orderBy("match_timestamp", "match_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    home, away = F.col("home_score_fulltime"), F.col("away_score_fulltime")
    winner = F.when(home > away, F.col("home_team_id")).when(away > home, F.col("away_team_id"))
    count = lambda condition: F.count_if(condition).over(so_far)
    return both.select("*", *_pair(), winner.alias("winning")).select(
        "low", "high", F.col("match_timestamp").alias("at"), F.col("match_id").alias("tie"),
        F.struct(count(F.lit(True)).alias("meetings"), count(F.col("winning") == F.col("low")).alias("low_wins"),
                 count(F.col("winning") == F.col("high")).alias("high_wins")).alias("met"))


def _pair() -> list[Column]:
    return [F.least("home_team_id", "away_team_id").alias("low"), F.greatest("home_team_id", "away_team_id").alias("high")]


def match_preview(matches: DataFrame, standings: DataFrame) -> DataFrame:
    """One row per dated match with two teams: their positions, recent points and earlier meetings.

    Matches that start at the same time don't know of each other.
    """
    timed = matches.where(F.col("match_timestamp").isNotNull())
    earlier = counted_matches(timed)
    rows = timed.where(F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull()).select(
        "match_id", "match_timestamp", "competition_id", "season_id", "home_team_id", "away_team_id", *_pair())
    facts = _team_facts(earlier, standings)
    for side in ("home", "away"):
        of_side = facts.select("competition_id", "season_id", F.col("team_id").alias(f"{side}_team_id"), "at", "tie",
                               F.col("place").alias(f"{side}_place"), F.col("form").alias(f"{side}_form"))
        rows = as_known(rows, of_side, ["competition_id", "season_id", f"{side}_team_id"], [f"{side}_place", f"{side}_form"])
    rows = as_known(rows, _meeting_facts(earlier), ["low", "high"], ["met"])
    number = lambda c, kind: F.coalesce(c, F.lit(0)).cast(kind)
    wins = lambda side: F.when(F.col(f"{side}_team_id") == F.col("low"), F.col("met.low_wins")).otherwise(F.col("met.high_wins"))
    return rows.select(
        "match_id", F.col("home_place.position").alias("home_position"), F.col("away_place.position").alias("away_position"),
        number(F.col("home_form.points"), "int").alias("home_form_points"), number(F.col("away_form.points"), "int").alias("away_form_points"),
        number(F.col("met.meetings"), "bigint").alias("meetings"), number(wins("home"), "bigint").alias("home_team_wins"),
        number(wins("away"), "bigint").alias("away_team_wins"))


# Reference SQL (DuckDB): every fact looked up match by match.
MATCH_PREVIEW_SQL = """
with e as (select * from fact_matches where status = 'FINISHED' and home_score_fulltime is not null
           and away_score_fulltime is not null and match_timestamp is not null),
s as (
  select competition_id, season_id, match_timestamp, match_id, home_team_id as team_id,
         case when home_score_fulltime > away_score_fulltime then 3 when home_score_fulltime = away_score_fulltime then 1 else 0 end as p
  from e
  union all
  select competition_id, season_id, match_timestamp, match_id, away_team_id,
         case when away_score_fulltime > home_score_fulltime then 3 when home_score_fulltime = away_score_fulltime then 1 else 0 end
  from e
),
m as (select * from fact_matches where match_timestamp is not null and home_team_id is not null and away_team_id is not null),
t as (select match_id, match_timestamp, competition_id, season_id, home_team_id as team_id, true as home from m
      union all select match_id, match_timestamp, competition_id, season_id, away_team_id, false from m),
place as (
  select t.match_id, t.home, arg_max(coalesce(x.position, -1), (x.loaded_at, x.id)) as position
  from t join standings_snapshot x on x.standing_type = 'TOTAL' and x.competition_id = t.competition_id
    and x.season_id = t.season_id and x.team_id = t.team_id and x.loaded_at < t.match_timestamp
  group by all
),
form as (
  select match_id, home, sum(p) as points from (
    select t.match_id, t.home, s.p, row_number() over (partition by t.match_id, t.home
                                                       order by s.match_timestamp desc, s.match_id desc) as k
    from t join s on s.team_id = t.team_id and s.competition_id is not distinct from t.competition_id
      and s.season_id is not distinct from t.season_id and s.match_timestamp < t.match_timestamp)
  where k <= 5 group by all
),
met as (
  select m.match_id, count(*) as meetings,
         count(*) filter (where case when e.home_score_fulltime > e.away_score_fulltime then e.home_team_id
                                     when e.home_score_fulltime < e.away_score_fulltime then e.away_team_id end = m.home_team_id) as h,
         count(*) filter (where case when e.home_score_fulltime > e.away_score_fulltime then e.home_team_id
                                     when e.home_score_fulltime < e.away_score_fulltime then e.away_team_id end = m.away_team_id) as a
  from m join e on least(e.home_team_id, e.away_team_id) = least(m.home_team_id, m.away_team_id)
    and greatest(e.home_team_id, e.away_team_id) = greatest(m.home_team_id, m.away_team_id)
    and e.home_team_id is not null and e.away_team_id is not null and e.match_timestamp < m.match_timestamp
  group by all
)
select m.match_id, nullif(hp.position, -1) as home_position, nullif(ap.position, -1) as away_position,
       cast(coalesce(hf.points, 0) as integer) as home_form_points, cast(coalesce(af.points, 0) as integer) as away_form_points,
       coalesce(met.meetings, 0) as meetings, coalesce(met.h, 0) as home_team_wins, coalesce(met.a, 0) as away_team_wins
from m left join place hp on hp.match_id = m.match_id and hp.home left join place ap on ap.match_id = m.match_id and not ap.home
  left join form hf on hf.match_id = m.match_id and hf.home left join form af on af.match_id = m.match_id and not af.home
  left join met on met.match_id = m.match_id
"""
