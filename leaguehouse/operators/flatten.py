"""Flatteners: one flat, typed row per listed team, match, standing or scorer.

Each flattener takes checked responses (``sources.feed.checked``) and keeps
those of its resource with verdict 'ok'. Rows are produced with ``posexplode``
over the parsed list, so the whole step is column expressions inside the JVM
and one response is one row until it is exploded.

Every flattener has two shapes:

* ``*_rows`` - the internal shape: integers as 64-bit, so that range checks can see
  overflow (longer ones too, if ``limited``: see ``functions.json.number``), plus ``run_started_at``, ``request_seq``, ``competition_code`` and
  ``pos`` (list position) for ordering and status joins;
* ``flatten_*`` - the public shape with the warehouse's column types.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaguehouse.functions.json import elements, node, number, text, value

ORIGIN = ["response_id", "run_started_at", "request_seq", "competition_code", "pos"]

UTC_KICKOFF_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"


def _ok(checked: DataFrame, resource: str) -> DataFrame:
    return checked.where((F.col("resource") == resource) & (F.col("verdict") == "ok"))


def _explode(df: DataFrame, items: Column, leaves: Callable[[Column], list[Column]], *keep: Column | str, pos: str = "pos") -> DataFrame:
    """One row per list element with its ``leaves`` as columns.

    Response-level values are computed before the explode and passed in ``keep``, so the
    parsed body is never copied per row. Leaves are read inside the list, by a function of
    the element: as columns of their own they would make the stage's code too large to compile.
    """
    read = F.transform(items, lambda e: F.struct(*leaves(e)))
    return df.select(*ORIGIN[:4], *keep, F.posexplode(read).alias(pos, "e")).select("*", "e.*").drop("e")


def _int(c: Column) -> Column:
    return c.try_cast("int")


# ---------------------------------------------------------------- teams

def team_rows(checked: DataFrame, limited: bool = False) -> DataFrame:
    name_missing = F.raise_error(F.lit("a listed team has no name"))

    def leaves(e: Column) -> list[Column]:
        return [
            number(e, "id", limited=limited).alias("team_id"),
            F.when(node(e, "name").isNull(), name_missing).otherwise(value(e, "name", "string")).alias("team_name"),
            text(e, "shortName").alias("short_name"),
            text(e, "tla").alias("tla"),
            text(e, "area.name").alias("country"),
            number(e, "founded", limited=limited).alias("founded"),
            text(e, "venue").alias("stadium"),
            text(e, "clubColors").alias("club_colors"),
            text(e, "website").alias("website"),
        ]

    return _explode(_ok(checked, "teams"), F.col("items"), leaves).withColumn("loaded_at", F.col("run_started_at"))


TEAM_COLUMNS = ["team_id", "team_name", "short_name", "tla", "country", "founded",
                "stadium", "club_colors", "website", "loaded_at"]


def team_output(rows: DataFrame, with_response: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    cols = [F.col(c) if c != "founded" else _int(F.col(c)).alias(c) for c in TEAM_COLUMNS]
    return rows.select(*keep, *(["response_id"] if with_response else []), *cols)


def flatten_teams(checked: DataFrame) -> DataFrame:
    return team_output(team_rows(checked))


# ---------------------------------------------------------------- matches

def kickoff(utc_date: Column) -> Column:
    """UTC kick-off instant from 'yyyy-MM-ddTHH:mm:ssZ' text; NULL when not valid."""
    return F.when(
        utc_date.rlike(UTC_KICKOFF_PATTERN),
        F.try_to_timestamp(utc_date, F.lit("yyyy-MM-dd'T'HH:mm:ssX")),
    )


def match_rows(checked: DataFrame, carry: tuple[str, ...] = (), limited: bool = False,
               more: Callable[[Column], list[Column]] | None = None) -> DataFrame:
    """Internal match rows; ``carry`` names extra response columns to keep, ``more`` reads extra leaves of a match."""
    comp = F.col("doc.competition")

    def leaves(e: Column) -> list[Column]:
        referee_names = F.transform(elements(e, "referees"), lambda r: F.coalesce(value(r, "name", "string"), F.lit("")))
        return [
            number(e, "id", limited=limited).alias("match_id"),
            number(e, "season.id", limited=limited).alias("season_id"),
            number(e, "matchday", limited=limited).alias("matchday"),
            text(e, "stage").alias("stage"),
            text(e, "utcDate", None).alias("utc_date"),
            text(e, "status", None).alias("status"),
            number(e, "homeTeam.id", limited=limited).alias("home_team_id"),
            text(e, "homeTeam.name").alias("home_team_name"),
            number(e, "awayTeam.id", limited=limited).alias("away_team_id"),
            text(e, "awayTeam.name").alias("away_team_name"),
            number(e, "score.fullTime.home", limited=limited).alias("home_score_fulltime"),
            number(e, "score.fullTime.away", limited=limited).alias("away_score_fulltime"),
            number(e, "score.halfTime.home", limited=limited).alias("home_score_halftime"),
            number(e, "score.halfTime.away", limited=limited).alias("away_score_halftime"),
            text(e, "score.winner", None).alias("winner"),
            text(e, "score.duration", "REGULAR").alias("duration"),
            F.coalesce(F.array_join(referee_names, ", "), F.lit("")).alias("referees"),
            *(more(e) if more else []),
        ]

    base = _explode(_ok(checked, "matches"), F.col("items"), leaves, *carry, number(comp, "id", limited=limited).alias("competition_id"),
                    text(comp, "name").alias("competition_name")).withColumn("loaded_at", F.col("run_started_at"))
    return _dated(base)


def match_dates(checked: DataFrame) -> DataFrame:
    """The dates and matchdays of :func:`match_rows`; no other leaf of a match is read."""
    return _dated(_explode(_ok(checked, "matches"), F.col("items"), lambda e: [
        number(e, "matchday").alias("matchday"), text(e, "utcDate", None).alias("utc_date")]))


def _dated(matches: DataFrame) -> DataFrame:
    """Adds the kick-off of ``utc_date`` and the parts of its date."""
    ts = kickoff(F.col("utc_date"))
    # The date is the one written in the text, independent of the session zone.
    date = F.when(ts.isNotNull(), F.to_date(F.substring("utc_date", 1, 10)))
    dated = matches.select("*", ts.alias("match_timestamp"), date.alias("match_date"))
    d = F.col("match_date")
    return dated.select("*", F.dayofmonth(d).alias("day"), F.month(d).alias("month"), F.year(d).alias("year"),
                        F.dayofweek(d).alias("day_of_week"))


MATCH_COLUMNS = [
    "match_id", "competition_id", "competition_name", "season_id", "matchday", "stage",
    "utc_date", "match_date", "match_timestamp", "status", "home_team_id", "home_team_name",
    "away_team_id", "away_team_name", "home_score_fulltime", "away_score_fulltime",
    "home_score_halftime", "away_score_halftime", "winner", "duration", "referees",
    "day", "month", "year", "day_of_week", "loaded_at",
]
_MATCH_INTS = {"matchday", "home_score_fulltime", "away_score_fulltime",
               "home_score_halftime", "away_score_halftime"}


def match_output(rows: DataFrame, with_response: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    cols = [_int(F.col(c)).alias(c) if c in _MATCH_INTS else F.col(c) for c in MATCH_COLUMNS]
    return rows.select(*keep, *(["response_id"] if with_response else []), *cols)


def flatten_matches(checked: DataFrame) -> DataFrame:
    return match_output(match_rows(checked))


# ---------------------------------------------------------------- standings

def standing_rows(checked: DataFrame, limited: bool = False) -> DataFrame:
    comp, season = F.col("doc.competition"), F.col("doc.season")
    groups = _ok(checked, "standings").select(
        *ORIGIN[:4],
        number(comp, "id", 0, limited=limited).alias("competition_id"),
        text(comp, "name").alias("competition_name"),
        number(season, "id", 0, limited=limited).alias("season_id"),
        text(season, "startDate").alias("season_start"),
        text(season, "endDate").alias("season_end"),
        F.posexplode(F.col("items")).alias("group_pos", "g"),
    )
    g = F.col("g")
    stats = [("position", "position"), ("played_games", "playedGames"), ("won", "won"),
             ("draw", "draw"), ("lost", "lost"), ("goals_for", "goalsFor"),
             ("goals_against", "goalsAgainst"), ("goal_difference", "goalDifference"),
             ("points", "points")]

    def leaves(t: Column) -> list[Column]:
        return [number(t, "team.id", 0, limited=limited).alias("team_id"),
                text(t, "team.name").alias("team_name"),
                *[number(t, src, 0, limited=limited).alias(dst) for dst, src in stats],
                F.coalesce(value(t, "form", "string"), F.lit("")).alias("form")]

    kept = [c for c in groups.columns if c not in (*ORIGIN, "g")]
    entries = _explode(groups, elements(F.col("g"), "table"), leaves, *kept, text(F.col("g"), "type", "TOTAL").alias("standing_type"), pos="entry_pos")
    # Position in the response: standings element first, then table entry.
    return entries.select("*", F.struct("group_pos", "entry_pos").alias("pos"), F.col("run_started_at").alias("loaded_at")).drop("group_pos", "entry_pos")


STANDING_COLUMNS = [
    "competition_id", "competition_name", "season_id", "season_start", "season_end",
    "standing_type", "position", "team_id", "team_name", "played_games", "won", "draw",
    "lost", "goals_for", "goals_against", "goal_difference", "points", "form", "loaded_at",
]
_STANDING_INTS = {"position", "played_games", "won", "draw", "lost", "goals_for",
                  "goals_against", "goal_difference", "points"}


def standing_output(rows: DataFrame, with_response: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    cols = [_int(F.col(c)).alias(c) if c in _STANDING_INTS else F.col(c) for c in STANDING_COLUMNS]
    return rows.select(*keep, *(["response_id"] if with_response else []), *cols)


def flatten_standings(checked: DataFrame) -> DataFrame:
    out = standing_output(standing_rows(checked))
    order = ["response_id", "competition_id", "competition_name", "season_id", "season_start",
             "season_end", "standing_type", "position", "team_id", "team_name", "played_games",
             "won", "draw", "lost", "goals_for", "goals_against", "goal_difference", "points",
             "form", "loaded_at"]
    return out.select(*order)


# ---------------------------------------------------------------- scorers

def scorer_rows(checked: DataFrame, limited: bool = False) -> DataFrame:
    comp, season = F.col("doc.competition"), F.col("doc.season")

    def leaves(e: Column) -> list[Column]:
        return [
            number(e, "player.id", limited=limited).alias("player_id"),
            text(e, "player.name").alias("player_name"),
            text(e, "player.nationality").alias("nationality"),
            number(e, "team.id", limited=limited).alias("team_id"),
            text(e, "team.name").alias("team_name"),
            number(e, "goals", limited=limited).alias("goals"),
            number(e, "assists", limited=limited).alias("assists"),
            number(e, "penalties", limited=limited).alias("penalties"),
            number(e, "playedMatches", limited=limited).alias("played_matches"),
        ]

    return _explode(_ok(checked, "scorers"), F.col("items"), leaves, number(comp, "id", limited=limited).alias("competition_id"),
                    text(comp, "name").alias("competition_name"), number(season, "id", limited=limited).alias("season_id")
                    ).withColumn("loaded_at", F.col("run_started_at"))


SCORER_COLUMNS = [
    "competition_id", "competition_name", "season_id", "player_id", "player_name",
    "nationality", "team_id", "team_name", "goals", "assists", "penalties",
    "played_matches", "loaded_at",
]
_SCORER_INTS = {"goals", "assists", "penalties", "played_matches"}


def scorer_output(rows: DataFrame, with_response: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    cols = [_int(F.col(c)).alias(c) if c in _SCORER_INTS else F.col(c) for c in SCORER_COLUMNS]
    return rows.select(*keep, *(["response_id"] if with_response else []), *cols)


def flatten_scorers(checked: DataFrame) -> DataFrame:
    return scorer_output(scorer_rows(checked))


# ---------------------------------------------------------------- dates

DATE_COLUMNS = ["date_id", "full_date", "day", "month", "year", "day_of_week", "matchday"]


def date_dimension(matches: DataFrame) -> DataFrame:
    """Distinct dated (date, parts, matchday) rows with their yyyymmdd key.

    A date played on several matchdays gives several rows sharing ``date_id``.
    """
    return (
        matches.where(F.col("match_date").isNotNull())
        .select(
            F.col("match_date").alias("full_date"), "day", "month", "year", "day_of_week",
            _int(F.col("matchday")).alias("matchday"),
        )
        .distinct()
        .withColumn(
            "date_id",
            (F.col("year").cast("bigint") * 10000 + F.col("month") * 100 + F.col("day")),
        )
        .select(*DATE_COLUMNS)
    )


def one_row_per_date(dates: DataFrame, *order_first: Column) -> DataFrame:
    """One row per date_id: the lowest matchday, a null one only when alone.

    ``order_first`` columns are compared before the matchday (e.g. the run of
    first appearance). A partial aggregate, so repeated dates combine map-side.
    """
    ordering = F.struct(*order_first, F.col("matchday").isNull().alias("_nulls"), F.col("matchday"))
    row = F.struct(*[F.col(c) for c in DATE_COLUMNS if c != "date_id"])
    return (
        dates.groupBy("date_id")
        .agg(F.min_by(row, ordering).alias("r"))
        .select("date_id", "r.*")
        .select(*DATE_COLUMNS)
    )


def date_dimension_merged(matches: DataFrame) -> DataFrame:
    return one_row_per_date(date_dimension(matches))


# ---------------------------------------------------------------- reference SQL (DuckDB)
#
# The same flattening stated with DuckDB's JSON functions, used by the tests.
# ``json_extract`` returns NULL for an absent key (or a path through a null
# parent) and JSON ``null`` for an explicit null, so the absent-versus-null
# defaults read the same as in the Spark flatteners.

def sql_text(e: str, path: str, default: str | None = "''") -> str:
    x = f"json_extract({e}, '{path}')"
    if default is None:
        return f"json_extract_string({e}, '{path}')"
    return f"(case when {x} is null then {default} else json_extract_string({e}, '{path}') end)"


def sql_int(e: str, path: str, default: str | None = None, dtype: str = "bigint") -> str:
    v = f"try_cast(json_extract_string({e}, '{path}') as {dtype})"
    if default is None:
        return v
    return f"(case when json_extract({e}, '{path}') is null then cast({default} as {dtype}) else {v} end)"


def sql_passing(resource: str) -> str:
    from leaguehouse.sources.feed import PAYLOAD_CHECKS_SQL

    return f"""(select r.*, r.body::json as doc from (select distinct * from feed_responses) r
       join ({PAYLOAD_CHECKS_SQL}) c using (response_id)
       where c.verdict = 'ok' and r.resource = '{resource}')"""


def _listed(source: str, key: str, alias: str) -> str:
    """Each element of ``source``'s list ``key`` with its 0-based position."""
    return (f"(select o.*, unnest(l) as {alias}, generate_subscripts(l, 1) - 1 as pos "
            f"from (select o.*, json_extract(o.doc, '$.{key}[*]') as l from {source} o) o)")


def flatten_teams_sql(int_type: str = "integer", source: str | None = None, order: bool = False) -> str:
    """``source`` replaces the passing responses; ``order`` adds request_seq, pos and run_started_at."""
    cols = ", ".join([
        "e.response_id",
        f"{sql_int('e.t', '$.id')} as team_id",
        f"{sql_text('e.t', '$.name', None)} as team_name",
        f"{sql_text('e.t', '$.shortName')} as short_name",
        f"{sql_text('e.t', '$.tla')} as tla",
        f"{sql_text('e.t', '$.area.name')} as country",
        f"{sql_int('e.t', '$.founded', None, int_type)} as founded",
        f"{sql_text('e.t', '$.venue')} as stadium",
        f"{sql_text('e.t', '$.clubColors')} as club_colors",
        f"{sql_text('e.t', '$.website')} as website",
        "e.run_started_at as loaded_at",
        *(["e.request_seq", "e.pos", "e.run_started_at"] if order else []),
    ])
    return f"select {cols} from {_listed(source or sql_passing('teams'), 'teams', 't')} e"


def flatten_matches_sql(int_type: str = "integer", source: str | None = None, order: bool = False) -> str:
    """``source`` replaces the passing responses; ``order`` adds request_seq, pos and run_started_at."""
    ts = ("(case when regexp_full_match(utc_date, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}Z') "
          "then try_strptime(utc_date, '%Y-%m-%dT%H:%M:%SZ') end)")
    refs = ("coalesce(array_to_string(list_transform(json_extract(e.m, '$.referees[*]'), "
            "lambda r: coalesce(json_extract_string(r, '$.name'), '')), ', '), '')")
    inner = ", ".join([
        "e.response_id",
        f"{sql_int('e.m', '$.id')} as match_id",
        f"{sql_int('e.doc', '$.competition.id')} as competition_id",
        f"{sql_text('e.doc', '$.competition.name')} as competition_name",
        f"{sql_int('e.m', '$.season.id')} as season_id",
        f"{sql_int('e.m', '$.matchday', None, int_type)} as matchday",
        f"{sql_text('e.m', '$.stage')} as stage",
        f"{sql_text('e.m', '$.utcDate', None)} as utc_date",
        f"{sql_text('e.m', '$.status', None)} as status",
        f"{sql_int('e.m', '$.homeTeam.id')} as home_team_id",
        f"{sql_text('e.m', '$.homeTeam.name')} as home_team_name",
        f"{sql_int('e.m', '$.awayTeam.id')} as away_team_id",
        f"{sql_text('e.m', '$.awayTeam.name')} as away_team_name",
        f"{sql_int('e.m', '$.score.fullTime.home', None, int_type)} as home_score_fulltime",
        f"{sql_int('e.m', '$.score.fullTime.away', None, int_type)} as away_score_fulltime",
        f"{sql_int('e.m', '$.score.halfTime.home', None, int_type)} as home_score_halftime",
        f"{sql_int('e.m', '$.score.halfTime.away', None, int_type)} as away_score_halftime",
        f"{sql_text('e.m', '$.score.winner', None)} as winner",
        f"{sql_text('e.m', '$.score.duration', chr(39) + 'REGULAR' + chr(39))} as duration",
        f"{refs} as referees",
        "e.run_started_at as loaded_at",
        "e.request_seq", "e.pos", "e.run_started_at",
    ])
    extra = ", request_seq, pos, run_started_at" if order else ""
    return f"""with x as (select {inner} from {_listed(source or sql_passing('matches'), 'matches', 'm')} e),
y as (select *, {ts} as ts from x)
select response_id, match_id, competition_id, competition_name, season_id, matchday, stage, utc_date,
       cast(ts as date) as match_date, ts as match_timestamp, status, home_team_id, home_team_name,
       away_team_id, away_team_name, home_score_fulltime, away_score_fulltime, home_score_halftime,
       away_score_halftime, winner, duration, referees,
       cast(day(ts) as integer) as day, cast(month(ts) as integer) as month, cast(year(ts) as integer) as year,
       cast(dayofweek(ts) + 1 as integer) as day_of_week, loaded_at{extra}
from y"""


def flatten_standings_sql(int_type: str = "integer", source: str | None = None) -> str:
    stats = [("position", "position"), ("played_games", "playedGames"), ("won", "won"), ("draw", "draw"),
             ("lost", "lost"), ("goals_for", "goalsFor"), ("goals_against", "goalsAgainst"),
             ("goal_difference", "goalDifference"), ("points", "points")]
    cols = ", ".join([
        "e.response_id",
        f"{sql_int('e.doc', '$.competition.id', '0')} as competition_id",
        f"{sql_text('e.doc', '$.competition.name')} as competition_name",
        f"{sql_int('e.doc', '$.season.id', '0')} as season_id",
        f"{sql_text('e.doc', '$.season.startDate')} as season_start",
        f"{sql_text('e.doc', '$.season.endDate')} as season_end",
        f"{sql_text('e.g', '$.type', chr(39) + 'TOTAL' + chr(39))} as standing_type",
        f"{sql_int('e.t', '$.position', '0', int_type)} as position",
        f"{sql_int('e.t', '$.team.id', '0')} as team_id",
        f"{sql_text('e.t', '$.team.name')} as team_name",
        *[f"{sql_int('e.t', '$.' + src, '0', int_type)} as {dst}" for dst, src in stats if dst != "position"],
        "coalesce(json_extract_string(e.t, '$.form'), '') as form",
        "e.run_started_at as loaded_at",
    ])
    return f"""select {cols} from (
  select g.*, unnest(json_extract(g.g, '$.table[*]')) as t
  from (select o.*, unnest(json_extract(o.doc, '$.standings[*]')) as g
        from {source or sql_passing('standings')} o) g) e"""


def flatten_scorers_sql(int_type: str = "integer", source: str | None = None) -> str:
    cols = ", ".join([
        "e.response_id",
        f"{sql_int('e.doc', '$.competition.id')} as competition_id",
        f"{sql_text('e.doc', '$.competition.name')} as competition_name",
        f"{sql_int('e.doc', '$.season.id')} as season_id",
        f"{sql_int('e.s', '$.player.id')} as player_id",
        f"{sql_text('e.s', '$.player.name')} as player_name",
        f"{sql_text('e.s', '$.player.nationality')} as nationality",
        f"{sql_int('e.s', '$.team.id')} as team_id",
        f"{sql_text('e.s', '$.team.name')} as team_name",
        *[f"{sql_int('e.s', '$.' + src, None, int_type)} as {dst}" for dst, src in
          (("goals", "goals"), ("assists", "assists"), ("penalties", "penalties"), ("played_matches", "playedMatches"))],
        "e.run_started_at as loaded_at",
    ])
    return f"""select {cols} from (select o.*, unnest(json_extract(o.doc, '$.scorers[*]')) as s
                   from {source or sql_passing('scorers')} o) e"""


FLATTEN_TEAMS_SQL = flatten_teams_sql()
FLATTEN_MATCHES_SQL = flatten_matches_sql()
FLATTEN_STANDINGS_SQL = flatten_standings_sql()
FLATTEN_SCORERS_SQL = flatten_scorers_sql()

DATE_DIMENSION_SQL = f"""
select distinct cast(year * 10000 + month * 100 + day as bigint) as date_id, match_date as full_date, day, month,
       year, day_of_week, matchday
from ({FLATTEN_MATCHES_SQL}) f where match_date is not null
"""

DATE_DIMENSION_MERGED_SQL = f"""
select date_id, full_date, day, month, year, day_of_week, matchday from (
  select *, row_number() over (partition by date_id order by matchday nulls last) as k from ({DATE_DIMENSION_SQL}) d
) where k = 1
"""
