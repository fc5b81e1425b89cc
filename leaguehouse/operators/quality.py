"""Validation before anything is written.

* key checks: is a flattened response empty, or does it hold null keys?
* constraint checks: values the warehouse columns would reject - keys repeated
  within one response, over-long text and integers outside 32 bits;
* competition status: per run and competition code, is the code loaded or
  skipped, and why.

Key checks and competition status read the parsed lists directly (one pass,
no explode); constraint checks aggregate the flattened rows. None collects data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaguehouse.functions.json import elements, number
from leaguehouse.operators import flatten
from leaguehouse.schemas import INT32_MAX, INT32_MIN, table_text_limits
from leaguehouse.sources import feed as feed_src

# resource -> (row builder, key column, warehouse table)
FLATTENERS = {
    "teams": (flatten.team_rows, "team_id", "dim_teams"),
    "matches": (flatten.match_rows, "match_id", "fact_matches"),
    "standings": (flatten.standing_rows, "team_id", "standings_snapshot"),
    "scorers": (flatten.scorer_rows, "player_id", "dim_scorers"),
}

# Integer columns of each flattened shape, checked against the 32-bit range.
INTEGER_COLUMNS = {
    "teams": ["team_id", "founded"],
    "matches": ["match_id", "competition_id", "season_id", "matchday", "home_team_id",
                "away_team_id", "home_score_fulltime", "away_score_fulltime",
                "home_score_halftime", "away_score_halftime"],
    "standings": ["competition_id", "season_id", "position", "team_id", "played_games", "won",
                  "draw", "lost", "goals_for", "goals_against", "goal_difference", "points"],
    "scorers": ["competition_id", "season_id", "player_id", "team_id", "goals", "assists",
                "penalties", "played_matches"],
}

# Resources whose key must be unique within one response.
DUPLICATE_KEY = {"teams": "team_id", "matches": "match_id"}


def _list_counts(resource: str) -> tuple[Column, Column]:
    """(rows, null keys) of a response's list, computed on the parsed list without exploding it.

    The key of each flattened row is read with the same expression the
    flattener uses, so the counts equal those of the flattened rows.
    """
    items = F.col("items")
    if resource == "standings":
        tables = F.transform(items, lambda g: F.coalesce(elements(g, "table"), F.array().cast("array<variant>")))
        rows = F.aggregate(tables, F.lit(0), lambda acc, t: acc + F.size(t))
        nulls = F.aggregate(tables, F.lit(0), lambda acc, t: acc + F.size(
            F.filter(t, lambda e: number(e, "team.id", 0).isNull())))
        return rows, nulls
    key = {"teams": "id", "matches": "id", "scorers": "player.id"}[resource]
    return F.size(items), F.size(F.filter(items, lambda e: number(e, key).isNull()))


def key_checks(checked: DataFrame) -> DataFrame:
    """Per passing response of the four list resources: rows, null keys, result.

    One pass over the parsed responses: counts come from higher-order
    functions on each parsed list, with no explode, union or shuffle.
    """
    ok = checked.where((F.col("verdict") == "ok") & F.col("resource").isin(*FLATTENERS))
    rows, nulls = F.lit(0), F.lit(0)
    for resource in FLATTENERS:
        r, n = _list_counts(resource)
        rows = F.when(F.col("resource") == resource, r).otherwise(rows)
        nulls = F.when(F.col("resource") == resource, n).otherwise(nulls)
    out = ok.select("response_id", "resource", F.coalesce(rows, F.lit(0)).cast("bigint").alias("row_count"),
                    F.coalesce(nulls, F.lit(0)).cast("bigint").alias("null_keys"))
    return out.withColumn(
        "result",
        F.when(F.col("row_count") == 0, "no_rows").when(F.col("null_keys") > 0, "null_key").otherwise("ok"),
    )


def _violations(resource: str) -> Column:
    """An array with a struct of check and column for each value of a row that its column would reject.

    The row is checked by a function of a struct: some thirty conditions as columns of their
    own would make the stage's code too large to compile.
    """
    limits, integers = table_text_limits(FLATTENERS[resource][2]), INTEGER_COLUMNS[resource]

    def rejected(row: Column) -> Column:
        finding = lambda check, column: F.struct(F.lit(check).alias("check_name"), F.lit(column).alias("column_name"))
        long = [F.when(F.length(row[c]) > limit, finding("too_long", c)) for c, limit in limits.items()]
        wide = [F.when((row[c] < INT32_MIN) | (row[c] > INT32_MAX), finding("out_of_range", c)) for c in integers]
        return F.filter(F.array(*long, *wide), lambda x: x.isNotNull())

    return F.get(F.transform(F.array(F.struct(*limits, *integers)), rejected), F.lit(0))


def flag_rows(rows: DataFrame, resource: str) -> DataFrame:
    """Adds ``violations`` (array of check/column structs) to flattened rows, read with ``limited`` integers.

    A repeated key is found with a window over (response, key): each key occurs
    a handful of times per response, so no partition grows large.
    """
    out = rows.withColumn("violations", _violations(resource))
    if resource in DUPLICATE_KEY:
        key = DUPLICATE_KEY[resource]
        w = Window.partitionBy("response_id", key)
        repeated = F.col(key).isNotNull() & (F.count(F.lit(1)).over(w) > 1)
        dup = F.struct(F.lit("duplicate_key").alias("check_name"), F.lit(key).alias("column_name"))
        out = out.withColumn(
            "violations",
            F.when(repeated, F.concat(F.array(dup), F.col("violations"))).otherwise(F.col("violations")),
        )
    return out


def clean_rows(rows: DataFrame, resource: str) -> DataFrame:
    """Flattened rows the warehouse would accept (no constraint violation)."""
    return flag_rows(rows, resource).where(F.size("violations") == 0).drop("violations")


def constraint_checks(checked: DataFrame) -> DataFrame:
    """Counts of rejected values per response, check and column.

    Text and range violations are counted per row; repeated keys come from a
    (response, key) aggregate, which combines map-side instead of sorting rows.
    Integers of any length are seen.
    """
    parts = []
    for resource, (rows_of, _key, _table) in FLATTENERS.items():
        rows = rows_of(checked, limited=True)
        parts.append(
            rows.select("response_id", F.explode(_violations(resource)).alias("v"))
            .groupBy("response_id", "v.check_name", "v.column_name")
            .agg(F.count(F.lit(1)).alias("violations"))
        )
        if resource in DUPLICATE_KEY:
            key = DUPLICATE_KEY[resource]
            repeated = (rows.where(F.col(key).isNotNull()).groupBy("response_id", key)
                        .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))
            parts.append(repeated.groupBy("response_id").agg(F.sum("n").alias("violations")).select(
                "response_id", F.lit("duplicate_key").alias("check_name"), F.lit(key).alias("column_name"),
                "violations"))
    return reduce(DataFrame.unionByName, parts)


def response_reasons(checked: DataFrame) -> DataFrame:
    """Checked responses of the list resources with the ``reason`` they fail for, or NULL."""
    base = checked.where(F.col("resource").isin(*FLATTENERS))
    rows, nulls = F.lit(0), F.lit(0)
    for resource in FLATTENERS:
        r, n = _list_counts(resource)
        rows = F.when(F.col("resource") == resource, r).otherwise(rows)
        nulls = F.when(F.col("resource") == resource, n).otherwise(nulls)
    key_result = F.when(F.coalesce(rows, F.lit(0)) == 0, "no_rows").when(F.coalesce(nulls, F.lit(0)) > 0, "null_key")
    return base.withColumn(
        "reason", F.when(F.col("verdict") != "ok", F.col("verdict")).otherwise(key_result))


def run_competition_status(feed: DataFrame) -> DataFrame:
    """Per run and competition code: loaded or skipped, with the reason."""
    return competition_status(response_reasons(feed_src.checked(feed)))


def competition_status(reasons: DataFrame) -> DataFrame:
    """Status of each run's competition codes from :func:`response_reasons`, one response per endpoint.

    A payload failure is reported before any key failure. Only narrow columns are
    shuffled, so repeated deliveries are dropped here and not by comparing bodies.
    """
    kept = feed_src.first_per_endpoint(reasons.select(
        "run_started_at", "endpoint", "request_seq", "response_id", "competition_code", "reason",
        (F.col("verdict") == "ok").alias("payload_ok"))).where(F.col("competition_code").isNotNull())
    first_failure = F.min_by(F.col("reason"), F.when(F.col("reason").isNotNull(),
                                                     F.struct("payload_ok", "request_seq", "response_id")))
    out = kept.groupBy("run_started_at", "competition_code").agg(
        F.count_if(F.col("reason").isNotNull()).alias("_failures"),
        first_failure.alias("_reason"),
        F.count(F.lit(1)).cast("int").alias("responses"),
    )
    return out.select(
        "run_started_at", "competition_code",
        F.when(F.col("_failures") > 0, "skipped").otherwise("loaded").alias("status"),
        F.when(F.col("_failures") > 0, F.col("_reason")).alias("reason"),
        "responses",
    )


def _key_checks_sql() -> str:
    from leaguehouse.operators.flatten import (FLATTEN_MATCHES_SQL, FLATTEN_SCORERS_SQL, FLATTEN_STANDINGS_SQL,
                                               FLATTEN_TEAMS_SQL)
    from leaguehouse.sources.feed import PAYLOAD_CHECKS_SQL

    parts = " union all ".join(
        f"select response_id, count(*) as n, count(*) filter (where {key} is null) as z from ({sql}) f group by 1"
        for sql, key in ((FLATTEN_TEAMS_SQL, "team_id"), (FLATTEN_MATCHES_SQL, "match_id"),
                         (FLATTEN_STANDINGS_SQL, "team_id"), (FLATTEN_SCORERS_SQL, "player_id")))
    return f"""
with ok as (select response_id, resource from ({PAYLOAD_CHECKS_SQL}) c
            where verdict = 'ok' and resource in ('teams', 'matches', 'standings', 'scorers')),
f as ({parts})
select ok.response_id, ok.resource, coalesce(f.n, 0) as row_count, coalesce(f.z, 0) as null_keys,
       case when coalesce(f.n, 0) = 0 then 'no_rows' when coalesce(f.z, 0) > 0 then 'null_key' else 'ok' end
         as result
from ok left join f using (response_id)
"""


# Reference SQL (DuckDB) of the key checks, built on the flatteners' reference SQL.
KEY_CHECKS_SQL = _key_checks_sql()


def _run_competition_status_sql() -> str:
    from leaguehouse.sources.feed import PAYLOAD_CHECKS_SQL

    return f"""
with kept as (
  select * from (select *, row_number() over (partition by run_started_at, endpoint
                                              order by request_seq, response_id) as k
                 from (select distinct * from feed_responses) r) where k = 1
),
c as ({PAYLOAD_CHECKS_SQL}),
kc as ({KEY_CHECKS_SQL}),
x as (
  select kept.run_started_at, kept.competition_code, kept.request_seq, kept.response_id,
         c.verdict = 'ok' as payload_ok,
         case when c.verdict <> 'ok' then c.verdict when kc.result <> 'ok' then kc.result end as reason
  from kept join c using (response_id) left join kc using (response_id)
  where kept.resource in ('teams', 'matches', 'standings', 'scorers') and kept.competition_code is not null
)
select run_started_at, competition_code,
       case when count(reason) > 0 then 'skipped' else 'loaded' end as status,
       arg_min(reason, (payload_ok, request_seq, response_id)) filter (where reason is not null) as reason,
       cast(count(*) as integer) as responses
from x group by all
"""


# Reference SQL (DuckDB) of the per-run competition status.
RUN_COMPETITION_STATUS_SQL = _run_competition_status_sql()


def _constraint_checks_sql() -> str:
    from leaguehouse.operators import flatten as fl

    wide = {"teams": fl.flatten_teams_sql("bigint"), "matches": fl.flatten_matches_sql("bigint"),
            "standings": fl.flatten_standings_sql("bigint"), "scorers": fl.flatten_scorers_sql("bigint")}
    parts = []
    for resource, sql in wide.items():
        table = FLATTENERS[resource][2]
        for column, limit in table_text_limits(table).items():
            parts.append(f"select response_id, 'too_long' as check_name, '{column}' as column_name, count(*) as n "
                         f"from ({sql}) w where length({column}) > {limit} group by 1")
        for column in INTEGER_COLUMNS[resource]:
            parts.append(f"select response_id, 'out_of_range', '{column}', count(*) from ({sql}) w "
                         f"where {column} < {INT32_MIN} or {column} > {INT32_MAX} group by 1")
        if resource in DUPLICATE_KEY:
            key = DUPLICATE_KEY[resource]
            parts.append(f"select response_id, 'duplicate_key', '{key}', sum(n) from "
                         f"(select response_id, {key}, count(*) as n from ({sql}) w where {key} is not null "
                         f"group by 1, 2 having count(*) > 1) d group by 1")
    union = " union all ".join(parts)
    return f"select response_id, check_name, column_name, cast(n as bigint) as violations from ({union}) c"


# Reference SQL (DuckDB) of the constraint report, over 64-bit flattened rows.
CONSTRAINT_CHECKS_SQL = _constraint_checks_sql()
