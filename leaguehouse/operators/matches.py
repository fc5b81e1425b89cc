"""Match-level reports over the stored match table.

Each report is one or two aggregations keyed by competition (and season or
calendar grain). Aggregations are partial, so a competition holding a large
share of all matches costs one row per map task in the shuffle, not its rows.
Top-k reports use ``row_number() <= k``, which Spark turns into a per-task
group limit before the shuffle.

The ``*_SQL`` constants state the same results in DuckDB SQL over the stored
tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaguehouse.functions.match import counted, counted_matches, total_goals

COUNTED_SQL = ("status = 'FINISHED' and home_score_fulltime is not null "
               "and away_score_fulltime is not null")


# ---------------------------------------------------------------- filters

def filter_leagues(matches: DataFrame, competitions: list[int]) -> DataFrame:
    """Match rows of the chosen competitions (pruned by the competition layout)."""
    return matches.where(F.col("competition_id").isin(list(competitions))).select(
        "match_id", "competition_id", "season_id", "status", "match_date")


FILTER_LEAGUES_SQL = """
select match_id, competition_id, season_id, status, match_date from fact_matches
where competition_id in (7301)
"""


def filter_league_teams(matches: DataFrame, teams: DataFrame, competitions: list[int]) -> DataFrame:
    """Stored teams that play (home or away) in the chosen competitions."""
    m = matches.where(F.col("competition_id").isin(list(competitions)))
    ids = m.select(F.explode(F.array("home_team_id", "away_team_id")).alias("team_id"))
    return teams.join(ids, "team_id", "left_semi").select("team_id", "team_name", "country")


FILTER_LEAGUE_TEAMS_SQL = """
select team_id, team_name, country from dim_teams
where team_id in (select home_team_id from fact_matches where competition_id in (7301) and home_team_id is not null
                  union select away_team_id from fact_matches where competition_id in (7301)
                  and away_team_id is not null)
"""


# ---------------------------------------------------------------- trends

def _trend(matches: DataFrame, grain: str) -> DataFrame:
    m = counted_matches(matches)
    ht_known = F.col("home_score_halftime").isNotNull() & F.col("away_score_halftime").isNotNull()
    ht = F.when(ht_known, F.col("home_score_halftime") + F.col("away_score_halftime"))
    ft_with_ht = F.when(ht_known, total_goals())
    agg = m.groupBy("competition_id", "season_id", grain).agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum(total_goals()).cast("bigint").alias("goals"),
        F.sum(ht).alias("_ht"), F.sum(ft_with_ht).alias("_ft"))
    return agg.select(
        "competition_id", "season_id", grain, "matches", "goals",
        (F.col("goals") / F.col("matches")).alias("goals_per_match"),
        F.when(F.col("_ft") != 0, F.col("_ht") / F.col("_ft")).alias("first_half_share"))


def scoring_trends_by_matchday(matches: DataFrame) -> DataFrame:
    return _trend(matches, "matchday")


def scoring_trends_by_month(matches: DataFrame) -> DataFrame:
    return _trend(matches, "month")


def scoring_trends_by_weekday(matches: DataFrame) -> DataFrame:
    return _trend(matches, "day_of_week")


def trend_sql(grain: str) -> str:
    return f"""
select competition_id, season_id, {grain}, count(*) as matches,
       cast(sum(home_score_fulltime + away_score_fulltime) as bigint) as goals,
       sum(home_score_fulltime + away_score_fulltime) / count(*) as goals_per_match,
       case when coalesce(sum(case when home_score_halftime is not null and away_score_halftime is not null
                                   then home_score_fulltime + away_score_fulltime end), 0) = 0 then null
            else sum(case when home_score_halftime is not null and away_score_halftime is not null
                          then home_score_halftime + away_score_halftime end)
                 / sum(case when home_score_halftime is not null and away_score_halftime is not null
                            then home_score_fulltime + away_score_fulltime end) end as first_half_share
from fact_matches where {COUNTED_SQL}
group by all
"""


SCORING_TRENDS_BY_MATCHDAY_SQL = trend_sql("matchday")
SCORING_TRENDS_BY_MONTH_SQL = trend_sql("month")
SCORING_TRENDS_BY_WEEKDAY_SQL = trend_sql("day_of_week")


def compare_leagues(matches: DataFrame) -> DataFrame:
    """Per competition and overall: goals per match and result shares (one rollup)."""
    m = counted_matches(matches)
    hg, ag = F.col("home_score_fulltime"), F.col("away_score_fulltime")
    agg = m.rollup("competition_id").agg(
        F.grouping("competition_id").alias("_g"),
        F.count(F.lit(1)).alias("matches"),
        F.sum(total_goals()).alias("_goals"),
        F.count_if(hg > ag).alias("_h"), F.count_if(hg == ag).alias("_d"), F.count_if(hg < ag).alias("_a"))
    n = F.col("matches")
    return agg.select(
        "competition_id", (F.col("_g") == 1).alias("is_overall"), "matches",
        (F.col("_goals") / n).alias("goals_per_match"), (F.col("_h") / n).alias("home_win_rate"),
        (F.col("_d") / n).alias("draw_rate"), (F.col("_a") / n).alias("away_win_rate"))


COMPARE_LEAGUES_SQL = f"""
select case when grouping(competition_id) = 1 then null else competition_id end as competition_id,
       grouping(competition_id) = 1 as is_overall, count(*) as matches,
       sum(home_score_fulltime + away_score_fulltime) / count(*) as goals_per_match,
       (count(*) filter (where home_score_fulltime > away_score_fulltime)) / count(*) as home_win_rate,
       (count(*) filter (where home_score_fulltime = away_score_fulltime)) / count(*) as draw_rate,
       (count(*) filter (where home_score_fulltime < away_score_fulltime)) / count(*) as away_win_rate
from fact_matches where {COUNTED_SQL}
group by rollup (competition_id)
"""


def scoreline_frequency(matches: DataFrame) -> DataFrame:
    m = counted_matches(matches)
    lines = m.groupBy("competition_id", F.col("home_score_fulltime").alias("home_goals"),
                      F.col("away_score_fulltime").alias("away_goals")).agg(F.count(F.lit(1)).alias("matches"))
    # Shares need each competition's total: a window over the (small) scoreline table.
    total = F.sum("matches").over(Window.partitionBy("competition_id"))
    return lines.withColumn("share", F.col("matches") / total)


SCORELINE_FREQUENCY_SQL = f"""
select competition_id, home_score_fulltime as home_goals, away_score_fulltime as away_goals,
       count(*) as matches, count(*) / sum(count(*)) over (partition by competition_id) as share
from fact_matches where {COUNTED_SQL}
group by competition_id, home_score_fulltime, away_score_fulltime
"""


def biggest_wins(matches: DataFrame, n: int = 10) -> DataFrame:
    m = counted_matches(matches).where(F.col("home_score_fulltime") != F.col("away_score_fulltime"))
    margin = F.abs(F.col("home_score_fulltime") - F.col("away_score_fulltime"))
    order = Window.partitionBy("competition_id").orderBy(
        margin.desc(), total_goals().desc(), F.col("match_id"))
    ranked = m.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.select(
        "competition_id", F.col("rank").cast("int").alias("rank"), "match_id", "match_date",
        "home_team_id", "away_team_id", F.col("home_score_fulltime").alias("home_goals"),
        F.col("away_score_fulltime").alias("away_goals"), margin.cast("int").alias("margin"))


BIGGEST_WINS_SQL = f"""
select * from (
  select competition_id,
         cast(row_number() over (partition by competition_id order by
              abs(home_score_fulltime - away_score_fulltime) desc,
              home_score_fulltime + away_score_fulltime desc, match_id) as integer) as rank,
         match_id, match_date, home_team_id, away_team_id, home_score_fulltime as home_goals,
         away_score_fulltime as away_goals, cast(abs(home_score_fulltime - away_score_fulltime) as integer) as margin
  from fact_matches where {COUNTED_SQL} and home_score_fulltime <> away_score_fulltime
) where rank <= 10
"""


def approx_goal_quantiles(matches: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of goals per match, from a mergeable sketch."""
    m = counted_matches(matches)
    q = F.percentile_approx(total_goals(), [0.5, 0.9, 0.99], accuracy)
    agg = m.groupBy("competition_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("competition_id", "n", *[F.col("q")[i].cast("int").alias(name)
                                               for i, name in enumerate(("p50", "p90", "p99"))])


# ---------------------------------------------------------------- table health

def season_progress(matches: DataFrame) -> DataFrame:
    """Per competition and season: teams, matches by state, goals and date range.

    Each match is seen from both sides in one pass; match-level counts use the
    home row only, and the distinct team count is a rewritten distinct aggregate.
    """
    rows = matches.select(
        "competition_id", "season_id", "status", "match_date", counted().alias("_counted"),
        total_goals().alias("_goals"),
        F.inline(F.array(F.struct(F.lit(True).alias("_first"), F.col("home_team_id").alias("_team")),
                         F.struct(F.lit(False).alias("_first"), F.col("away_team_id").alias("_team")))))
    first = F.col("_first")
    pending = F.col("status").isin("SCHEDULED", "TIMED")
    agg = rows.groupBy("competition_id", "season_id").agg(
        F.count_distinct("_team").alias("teams"),
        F.count_if(first).alias("matches"),
        F.count_if(first & F.col("_counted")).alias("finished"),
        F.count_if(first & F.coalesce(pending, F.lit(False))).alias("pending"),
        F.sum(F.when(first & F.col("_counted"), F.col("_goals"))).cast("bigint").alias("goals"),
        F.min("match_date").alias("first_date"), F.max("match_date").alias("last_date"))
    return agg.select(
        "competition_id", "season_id", "teams", "matches", "finished", "pending",
        (F.col("matches") - F.col("finished") - F.col("pending")).alias("other_status"),
        F.coalesce("goals", F.lit(0)).cast("bigint").alias("goals"), "first_date", "last_date")


SEASON_PROGRESS_SQL = f"""
with t as (
  select competition_id, season_id, count(distinct team_id) as teams from (
    select competition_id, season_id, home_team_id as team_id from fact_matches
    union all select competition_id, season_id, away_team_id from fact_matches) group by all
)
select m.competition_id, m.season_id, coalesce(t.teams, 0) as teams, count(*) as matches,
       count(*) filter (where {COUNTED_SQL}) as finished,
       count(*) filter (where status in ('SCHEDULED', 'TIMED')) as pending,
       count(*) - count(*) filter (where {COUNTED_SQL})
         - count(*) filter (where status in ('SCHEDULED', 'TIMED')) as other_status,
       cast(coalesce(sum(case when {COUNTED_SQL} then home_score_fulltime + away_score_fulltime end), 0)
            as bigint) as goals,
       min(match_date) as first_date, max(match_date) as last_date
from fact_matches m left join t on t.competition_id is not distinct from m.competition_id
  and t.season_id is not distinct from m.season_id
group by m.competition_id, m.season_id, t.teams
"""


def load_lag(matches: DataFrame) -> DataFrame:
    timed = matches.where(F.col("match_timestamp").isNotNull())
    before = F.col("loaded_at") < F.col("match_timestamp")
    lag_days = F.floor((F.unix_micros("loaded_at") - F.unix_micros("match_timestamp")) / F.lit(86_400_000_000))
    return timed.groupBy("competition_id", "season_id").agg(
        F.count_if(before).alias("before_kickoff"),
        F.count_if(~before).alias("after_kickoff"),
        F.max(F.when(~before, lag_days)).cast("int").alias("max_lag_days"),
        F.count_if(before & F.col("status").isin("SCHEDULED", "TIMED")).alias("stale_unplayed"))


LOAD_LAG_SQL = """
select competition_id, season_id,
       count(*) filter (where loaded_at < match_timestamp) as before_kickoff,
       count(*) filter (where not (loaded_at < match_timestamp)) as after_kickoff,
       cast(max(case when not (loaded_at < match_timestamp)
                then floor((epoch_us(loaded_at) - epoch_us(match_timestamp)) / 86400000000) end) as integer)
         as max_lag_days,
       count(*) filter (where loaded_at < match_timestamp and status in ('SCHEDULED', 'TIMED')) as stale_unplayed
from fact_matches where match_timestamp is not null
group by all
"""


def multi_matchday_dates(matches: DataFrame) -> DataFrame:
    m = matches.where(F.col("match_date").isNotNull() & F.col("matchday").isNotNull())
    agg = m.groupBy("match_date").agg(
        F.count_distinct("matchday").alias("matchdays"), F.min("matchday").alias("min_matchday"),
        F.max("matchday").alias("max_matchday"), F.count(F.lit(1)).alias("matches"))
    return agg.where(F.col("matchdays") >= 2)


MULTI_MATCHDAY_DATES_SQL = """
select match_date, count(distinct matchday) as matchdays, min(matchday) as min_matchday,
       max(matchday) as max_matchday, count(*) as matches
from fact_matches where match_date is not null and matchday is not null
group by all having count(distinct matchday) >= 2
"""


def referee_workload(matches: DataFrame) -> DataFrame:
    names = F.filter(F.array_distinct(F.split(F.col("referees"), ", ", -1)), lambda x: x != "")
    rows = matches.select("competition_id", counted().alias("_counted"),
                          F.col("home_score_fulltime").alias("_h"), F.col("away_score_fulltime").alias("_a"),
                          F.explode(names).alias("referee_name"))
    fin = F.col("_counted")
    agg = rows.groupBy("referee_name", "competition_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(fin).alias("finished"),
        F.sum(F.when(fin, F.col("_h") + F.col("_a"))).alias("_goals"),
        F.count_if(fin & (F.col("_h") > F.col("_a"))).alias("_home_wins"))
    f = F.col("finished")
    return agg.select("referee_name", "competition_id", "matches", "finished",
                      F.when(f > 0, F.col("_goals") / f).alias("goals_per_match"),
                      F.when(f > 0, F.col("_home_wins") / f).alias("home_win_rate"))


REFEREE_WORKLOAD_SQL = f"""
with r as (
  select distinct match_id, competition_id, unnest(string_split(referees, ', ')) as referee_name,
         ({COUNTED_SQL}) as fin, home_score_fulltime as h, away_score_fulltime as a
  from fact_matches where referees is not null
)
select referee_name, competition_id, count(*) as matches, count(*) filter (where fin) as finished,
       case when count(*) filter (where fin) > 0
            then sum(case when fin then h + a end) / count(*) filter (where fin) end as goals_per_match,
       case when count(*) filter (where fin) > 0
            then (count(*) filter (where fin and h > a)) / count(*) filter (where fin) end as home_win_rate
from r where referee_name <> ''
group by all
"""


def shared_teams(matches: DataFrame) -> DataFrame:
    links = matches.where(F.col("competition_id").isNotNull()).select(
        "match_id", "competition_id", F.explode(F.array("home_team_id", "away_team_id")).alias("team_id")
    ).where(F.col("team_id").isNotNull())
    agg = links.groupBy("team_id").agg(
        F.count_distinct("competition_id").alias("competitions"),
        F.min_by("competition_id", "match_id").alias("first_competition_id"))
    return agg.where(F.col("competitions") >= 2)


SHARED_TEAMS_SQL = """
with l as (
  select match_id, competition_id, home_team_id as team_id from fact_matches
  where competition_id is not null and home_team_id is not null
  union all
  select match_id, competition_id, away_team_id from fact_matches
  where competition_id is not null and away_team_id is not null
)
select team_id, count(distinct competition_id) as competitions, arg_min(competition_id, match_id) as first_competition_id
from l group by all having count(distinct competition_id) >= 2
"""


def orphan_team_refs(matches: DataFrame, standings: DataFrame, scorers: DataFrame, teams: DataFrame) -> DataFrame:
    refs = (
        matches.select(F.lit("fact_matches").alias("source_table"),
                       F.explode(F.array("home_team_id", "away_team_id")).alias("team_id"))
        .unionByName(standings.select(F.lit("standings_snapshot").alias("source_table"), "team_id"))
        .unionByName(scorers.select(F.lit("dim_scorers").alias("source_table"), "team_id"))
        .where(F.col("team_id").isNotNull())
    )
    counts = refs.groupBy("source_table", "team_id").agg(F.count(F.lit(1)).alias("refs"))
    return counts.join(teams.select("team_id"), "team_id", "left_anti").select("source_table", "team_id", "refs")


ORPHAN_TEAM_REFS_SQL = """
with r as (
  select 'fact_matches' as source_table, home_team_id as team_id from fact_matches
  union all select 'fact_matches', away_team_id from fact_matches
  union all select 'standings_snapshot', team_id from standings_snapshot
  union all select 'dim_scorers', team_id from dim_scorers
)
select source_table, team_id, count(*) as refs from r
where team_id is not null and team_id not in (select team_id from dim_teams where team_id is not null)
group by all
"""


def data_freshness(matches: DataFrame, standings: DataFrame, scorers: DataFrame) -> DataFrame:
    """Per competition: when each table last received rows, and how far snapshots trail results.

    ``standings_lag_days`` is the number of days from the latest finished
    match to the latest standings snapshot day (negative when the snapshot is
    older than the latest result). Three partial aggregates, joined on the
    competition id (one row per competition on each side).
    """
    m = matches.where(F.col("competition_id").isNotNull()).groupBy("competition_id").agg(
        F.max("loaded_at").alias("matches_loaded_at"),
        F.max(F.when(counted(), F.col("match_date"))).alias("last_result_date"))
    s = standings.where(F.col("competition_id").isNotNull()).groupBy("competition_id").agg(
        F.max("loaded_at").alias("standings_loaded_at"))
    c = scorers.where(F.col("competition_id").isNotNull()).groupBy("competition_id").agg(
        F.max("loaded_at").alias("scorers_loaded_at"))
    out = m.join(s, "competition_id", "full").join(c, "competition_id", "full")
    return out.select(
        "competition_id", "matches_loaded_at", "standings_loaded_at", "scorers_loaded_at", "last_result_date",
        F.date_diff(F.to_date("standings_loaded_at"), F.col("last_result_date")).alias("standings_lag_days"))


DATA_FRESHNESS_SQL = f"""
with m as (select competition_id, max(loaded_at) as matches_loaded_at,
                  max(case when {COUNTED_SQL} then match_date end) as last_result_date
           from fact_matches where competition_id is not null group by all),
s as (select competition_id, max(loaded_at) as standings_loaded_at from standings_snapshot
      where competition_id is not null group by all),
c as (select competition_id, max(loaded_at) as scorers_loaded_at from dim_scorers
      where competition_id is not null group by all),
ids as (select competition_id from m union select competition_id from s union select competition_id from c)
select ids.competition_id, m.matches_loaded_at, s.standings_loaded_at, c.scorers_loaded_at, m.last_result_date,
       cast(cast(s.standings_loaded_at as date) - m.last_result_date as integer) as standings_lag_days
from ids left join m using (competition_id) left join s using (competition_id) left join c using (competition_id)
"""
