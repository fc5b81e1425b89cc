"""Bringing stored matches up to date with the feed.

The match table is insert-only: a match stored before kick-off keeps its
scheduled state. ``merge_matches`` builds a merged table in which every match
shows its latest known version (stored row as of its ``loaded_at``, feed row as
of its run), and publishes it as a new version of the warehouse's match table;
readers always open the newest complete version, so they see the old table or
the new one, never a mix. Merging the merged table with the same feed again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaguehouse.operators import flatten, quality
from leaguehouse.schemas import FACT_MATCHES
from leaguehouse.sources.warehouse import Warehouse

REPORT_COLUMNS = ["match_id", "competition_id", "season_id", "status", "match_timestamp", "home_team_id",
                  "away_team_id", "home_score_fulltime", "away_score_fulltime", "winner", "source", "as_of"]

MATCH_COLUMNS = FACT_MATCHES.fieldNames()


# ---------------------------------------------------------------- merge

_INT_COLUMNS = {"matchday", "home_score_fulltime", "away_score_fulltime", "home_score_halftime",
                "away_score_halftime"}


def _feed_versions(checked: DataFrame) -> DataFrame:
    """Flattened feed matches the warehouse would accept, with their arrival order."""
    rows = quality.clean_rows(flatten.match_rows(checked, limited=True), "matches").where(F.col("match_id").isNotNull())
    typed = [F.col(c).try_cast("int").alias(c) if c in _INT_COLUMNS else F.col(c) for c in MATCH_COLUMNS]
    return rows.select(*typed, F.lit("feed").alias("source"), F.col("run_started_at").alias("as_of"),
                       F.lit(1).alias("_rank"), "request_seq", "pos")


def match_versions(stored: DataFrame, checked: DataFrame) -> DataFrame:
    """Every known version of each match, with its ``source``, its time ``as_of`` and its ``precedence``.

    The greatest precedence is the latest; ties go to the feed, then later request, then later list position.
    """
    old = stored.select(*MATCH_COLUMNS, F.lit("stored").alias("source"), F.col("loaded_at").alias("as_of"),
                        F.lit(0).alias("_rank"), F.lit(None).cast("int").alias("request_seq"),
                        F.lit(None).cast("bigint").alias("pos"))
    return _feed_versions(checked).unionByName(old).withColumn(
        "precedence", F.struct("as_of", "_rank", "request_seq", "pos"))


def merge_versions(stored: DataFrame, checked: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per match_id, the latest version: ``columns`` of it, or all with its ``source`` and ``as_of``.

    One partial aggregate keyed by match_id: each map task sends at most one
    candidate version per match across the shuffle.
    """
    payload = F.struct(*[c for c in columns or [*MATCH_COLUMNS, "source", "as_of"] if c != "match_id"])
    return (match_versions(stored, checked).groupBy("match_id").agg(F.max_by(payload, "precedence").alias("v"))
            .select("match_id", "v.*"))


def merge_matches(warehouse: Warehouse, stored: DataFrame, checked: DataFrame) -> DataFrame:
    """Merge, publish the result as the warehouse's match table, and read it back with ``source`` and ``as_of``."""
    merged = merge_versions(stored, checked).withColumn("loaded_at", F.col("as_of"))
    warehouse.publish("fact_matches", merged.select(*MATCH_COLUMNS, "source", "as_of"))
    return warehouse.spark.read.schema(merged.schema).parquet(warehouse.path("fact_matches"))


STATE = ["status", "utc_date", "home_score_fulltime", "away_score_fulltime"]


def match_history(stored: DataFrame, checked: DataFrame) -> DataFrame:
    """Every state of each match with the time from which, and up to which, it was the known one.

    A version that repeats the state before it opens no row; a state that returns later does.
    """
    known = match_versions(stored, checked).groupBy("match_id", "as_of").agg(F.max_by(F.struct(*STATE), "precedence").alias("state"))
    in_time = Window.partitionBy("match_id").orderBy("as_of")
    changes = known.withColumn("before", F.lag("state").over(in_time)).where(~F.col("state").eqNullSafe(F.col("before")))
    return changes.select("match_id", F.row_number().over(in_time).alias("version"), F.col("as_of").alias("valid_from"),
                          F.lead("as_of").over(in_time).alias("valid_to"), "state.*")


# ---------------------------------------------------------------- feed comparisons

def latest_feed_rows(rows: DataFrame, key: str) -> DataFrame:
    """Per key, the row of the latest response (run, then request, then later list position)."""
    others = [c for c in rows.columns if c != key]
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.max_by(F.struct(*others), F.struct("run_started_at", "request_seq", "pos")).alias("r")
    ).select(key, "r.*")


def stale_scheduled_matches(matches: DataFrame, checked: DataFrame, as_of: str) -> DataFrame:
    """Stored matches still scheduled after kick-off, with the feed's newest status."""
    cutoff = F.to_timestamp(F.lit(as_of))
    stale = matches.where(F.col("status").isin("SCHEDULED", "TIMED") & F.col("match_timestamp").isNotNull()
                          & (F.col("match_timestamp") < cutoff))
    feed = latest_feed_rows(flatten.match_rows(checked).select(
        "match_id", "run_started_at", "request_seq", "pos", "status"), "match_id")
    return stale.select("match_id", "competition_id", "season_id", "match_timestamp", "status", "loaded_at").join(
        feed.select("match_id", F.col("status").alias("feed_status")), "match_id", "left")


ATTRIBUTES = ["team_name", "short_name", "tla", "country", "founded", "stadium", "club_colors", "website"]


def team_attribute_changes(teams: DataFrame, checked: DataFrame) -> DataFrame:
    """Attributes where the feed's latest team row differs from the stored first-seen row."""
    feed = latest_feed_rows(flatten.team_rows(checked).select(
        "team_id", "run_started_at", "request_seq", "pos", *ATTRIBUTES), "team_id")

    def as_text(c: str) -> Column:
        return F.col(c).cast("string")

    s = teams.select("team_id", F.array(*[F.struct(F.lit(c).alias("column_name"), as_text(c).alias("value"))
                                          for c in ATTRIBUTES]).alias("s"))
    f = feed.select("team_id", F.array(*[F.struct(F.lit(c).alias("column_name"), as_text(c).alias("value"))
                                         for c in ATTRIBUTES]).alias("f"))
    both = s.join(f, "team_id")
    pairs = both.select("team_id", F.inline(F.arrays_zip("s", "f")))
    return pairs.where(~F.col("s.value").eqNullSafe(F.col("f.value"))).select(
        "team_id", F.col("s.column_name").alias("column_name"), F.col("s.value").alias("stored_value"),
        F.col("f.value").alias("feed_value"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _listed_sql(resource: str, fields: str) -> str:
    """Listed elements of passing responses with their run, request and list position."""
    from leaguehouse.operators.flatten import sql_passing

    return f"""
select response_id, run_started_at, request_seq, pos, {fields} from (
  select o.response_id, o.run_started_at, o.request_seq, unnest(l) as e, generate_subscripts(l, 1) as pos
  from (select o.*, json_extract(o.doc, '$.{resource}[*]') as l from {sql_passing(resource)} o) o
)"""


def _stale_scheduled_sql() -> str:
    from leaguehouse.operators.flatten import sql_int, sql_text

    listed = _listed_sql("matches", f"{sql_int('e', '$.id')} as match_id, {sql_text('e', '$.status', None)} as status")
    return f"""
with f as ({listed}),
latest as (select match_id, arg_max(status, (run_started_at, request_seq, pos)) as feed_status
           from f where match_id is not null group by match_id)
select m.match_id, m.competition_id, m.season_id, m.match_timestamp, m.status, m.loaded_at, latest.feed_status
from fact_matches m left join latest using (match_id)
where m.status in ('SCHEDULED', 'TIMED') and m.match_timestamp is not null
  and m.match_timestamp < timestamptz '2027-01-05 06:00:00+00'
"""


def _team_attribute_changes_sql() -> str:
    from leaguehouse.operators.flatten import sql_int, sql_text

    fields = ", ".join([
        f"{sql_int('e', '$.id')} as team_id",
        f"{sql_text('e', '$.name', None)} as team_name",
        f"{sql_text('e', '$.shortName')} as short_name",
        f"{sql_text('e', '$.tla')} as tla",
        f"{sql_text('e', '$.area.name')} as country",
        f"cast({sql_int('e', '$.founded', None, 'integer')} as varchar) as founded",
        f"{sql_text('e', '$.venue')} as stadium",
        f"{sql_text('e', '$.clubColors')} as club_colors",
        f"{sql_text('e', '$.website')} as website",
    ])
    pairs = " union all ".join(
        f"select d.team_id, '{c}' as column_name, cast(d.{c} as varchar) as stored_value, f.{c} as feed_value "
        f"from dim_teams d join latest f using (team_id) where cast(d.{c} as varchar) is distinct from f.{c}"
        for c in ATTRIBUTES)
    return f"""
with f as ({_listed_sql("teams", fields)}),
latest as (select * from (select *, row_number() over (partition by team_id
                                                       order by run_started_at desc, request_seq desc, pos desc) as k
                          from f where team_id is not null) where k = 1)
{pairs}
"""


# Reference SQL (DuckDB) of the stale-match and team-attribute reports.
STALE_SCHEDULED_MATCHES_SQL = _stale_scheduled_sql()
TEAM_ATTRIBUTE_CHANGES_SQL = _team_attribute_changes_sql()


def _versions_sql() -> str:
    from leaguehouse.operators.flatten import flatten_matches_sql
    from leaguehouse.operators.quality import DUPLICATE_KEY, FLATTENERS, INTEGER_COLUMNS
    from leaguehouse.schemas import INT32_MAX, INT32_MIN, table_text_limits

    conds = [f"coalesce(length({c}) > {n}, false)" for c, n in table_text_limits(FLATTENERS["matches"][2]).items()]
    conds += [f"coalesce({c} < {INT32_MIN} or {c} > {INT32_MAX}, false)" for c in INTEGER_COLUMNS["matches"]]
    conds.append(f"(count(*) over (partition by response_id, {DUPLICATE_KEY['matches']}) > 1)")
    cols = f"{_MERGED}, utc_date"
    return f"""
with w as (select *, ({" or ".join(conds)}) as bad
           from ({flatten_matches_sql("bigint", order=True)}) f where match_id is not null),
v as (
  select {cols.replace("home_score_fulltime, away_score_fulltime",
                       "cast(home_score_fulltime as integer) as home_score_fulltime, "
                       "cast(away_score_fulltime as integer) as away_score_fulltime")},
         'feed' as source, run_started_at as as_of, 1 as r, request_seq, pos
  from w where not bad
  union all
  select {cols}, 'stored', loaded_at, 0, null, null from fact_matches
)"""


_MERGED = ("match_id, competition_id, season_id, status, match_timestamp, home_team_id, away_team_id, "
           "home_score_fulltime, away_score_fulltime, winner")

# Reference SQL (DuckDB): each match's latest version across the stored table and the feed.
UPSERT_MATCHES_SQL = f"""{_versions_sql()},
k as (select *, row_number() over (partition by match_id
                                   order by as_of desc, r desc, request_seq desc nulls last, pos desc nulls last) as n
      from v)
select {_MERGED}, source, as_of from k where n = 1
"""

# Reference SQL (DuckDB): the periods in which a match's state was the known one.
MATCH_HISTORY_SQL = f"""{_versions_sql()},
k as (select *, row_number() over (partition by match_id, as_of
                                   order by r desc, request_seq desc nulls last, pos desc nulls last) as n from v),
s as (select match_id, as_of, status, utc_date, home_score_fulltime, away_score_fulltime,
             concat_ws('|', coalesce(status, '-'), coalesce(utc_date, '-'), coalesce(home_score_fulltime, -1),
                       coalesce(away_score_fulltime, -1)) as state from k where n = 1),
c as (select *, lag(state) over (partition by match_id order by as_of) as before from s)
select match_id, cast(row_number() over w as integer) as version, as_of as valid_from, lead(as_of) over w as valid_to,
       status, utc_date, home_score_fulltime, away_score_fulltime
from c where state is distinct from before window w as (partition by match_id order by as_of)
"""
