"""Incremental loads: what is new, and what to append.

Keyed tables (teams, matches, dates) take a key only once: the first version
seen wins and stored rows are never changed. Snapshot tables (standings,
scorers) take each competition at most once per UTC day. Every function here is
lazy and set-based: all runs of a batch are handled in one plan, ordered by
``run_started_at``, so the number of Spark jobs does not grow with the number
of runs or competitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaguehouse.operators import flatten, quality
from leaguehouse.sources import feed as feed_src

RUN_ORDER = ["run_started_at", "request_seq", "response_id", "pos"]


# ---------------------------------------------------------------- inputs

def judged_responses(feed: DataFrame) -> DataFrame:
    """Every distinct response of the list resources, parsed, with the ``reason`` it fails for."""
    return quality.response_reasons(feed_src.checked(feed_src.distinct_responses(feed)))


def loaded_responses(responses: DataFrame, status: DataFrame) -> DataFrame:
    """Responses of competition codes that their run loads."""
    loaded = status.where(F.col("status") == "loaded").select("run_started_at", "competition_code")
    return responses.join(loaded, ["run_started_at", "competition_code"], "left_semi")


def one_per_endpoint(responses: DataFrame) -> DataFrame:
    """Of responses that share an endpoint within a run, the one with the lowest request_seq."""
    kept = feed_src.first_per_endpoint(responses.select("run_started_at", "endpoint", "request_seq", "response_id"))
    return responses.join(kept.select("response_id"), "response_id", "left_semi")


# ---------------------------------------------------------------- keyed tables

def existing_keys_scan(keys: dict[str, DataFrame]) -> DataFrame:
    """(table_name, key_value) for every stored key of the keyed tables."""
    parts = [df.select(F.lit(name).alias("table_name"), F.col(df.columns[0]).cast("bigint").alias("key_value"))
             for name, df in keys.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def new_records(matches: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """(response_id, match_id) of flattened matches whose id is not stored.

    Null ids never match a stored key, so they are kept; nothing is deduplicated.
    """
    cond = matches["match_id"] == stored_keys["match_id"]
    return matches.join(stored_keys, cond, "left_anti").select("response_id", "match_id")


def first_versions(rows: DataFrame, key: str, columns: list[str], stored_keys: DataFrame) -> DataFrame:
    """Per non-null key absent from ``stored_keys``: the earliest row.

    Earliest means lowest (run_started_at, request_seq, response_id, list position). The
    versions of a key combine in a partial aggregate, so only one row per key
    and map task crosses the shuffle; stored keys are then removed from the
    result, which is already laid out by key.
    """
    first = F.min_by(F.struct(*[F.col(c) for c in columns if c != key]), F.struct(*RUN_ORDER))
    versions = rows.where(F.col(key).isNotNull()).groupBy(key).agg(first.alias("r"))
    return versions.join(stored_keys.select(key), key, "left_anti").select(key, "r.*").select(*columns)


def new_teams(loaded: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """New teams, with the response that each comes from."""
    rows = quality.clean_rows(flatten.team_rows(loaded, limited=True), "teams")
    cols = ["response_id", *flatten.TEAM_COLUMNS]
    return flatten.team_output(first_versions(rows, "team_id", cols, stored_keys))


def new_matches(loaded: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """New matches, with the response that each comes from and the competition code that it was requested by."""
    rows = quality.clean_rows(flatten.match_rows(loaded, limited=True), "matches")
    cols = ["competition_code", "response_id", *flatten.MATCH_COLUMNS]
    return flatten.match_output(first_versions(rows, "match_id", cols, stored_keys), keep=("competition_code",))


def new_dates(loaded: DataFrame, stored_keys: DataFrame, by_run: bool = False) -> DataFrame:
    """Date rows for date keys not yet stored.

    With ``by_run`` the date row comes from the earliest run that saw the date
    (as when runs are applied one after another); otherwise from all runs
    together. Either way the lowest matchday wins, a null one only when alone.
    """
    matches = flatten.match_dates(loaded).where(F.col("match_date").isNotNull())
    extra = ["run_started_at"] if by_run else []
    dates = (
        matches.select(*extra, F.col("match_date").alias("full_date"), "day", "month", "year",
                       "day_of_week", F.col("matchday").try_cast("int").alias("matchday"))
        .distinct()
        .withColumn("date_id", F.col("year").cast("bigint") * 10000 + F.col("month") * 100 + F.col("day"))
    )
    dates = dates.join(stored_keys.select("date_id"), "date_id", "left_anti")
    ordering = F.struct(*[F.col(c) for c in extra], F.col("matchday").isNull(), F.col("matchday"))
    row = F.struct(*[F.col(c) for c in flatten.DATE_COLUMNS + extra if c != "date_id"])
    return dates.groupBy("date_id").agg(F.min_by(row, ordering).alias("r")).select("date_id", "r.*")


# ---------------------------------------------------------------- snapshots

def _null_safe(left: DataFrame, right: DataFrame, *cols: str) -> Column:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def new_snapshots(rows: DataFrame, stored_days: DataFrame) -> DataFrame:
    """Snapshot rows to append: a competition at most once per UTC day.

    ``rows`` carry ``run_started_at`` and ``competition_id``; ``stored_days``
    is (competition_id, day) of stored rows. A (competition, day) already
    stored is skipped; otherwise the earliest run of that day supplies all of
    the competition's rows. Competition ids compare null-safely, so a rerun of
    rows without an id is skipped too.
    """
    cand = (
        rows.select("run_started_at", "competition_id").distinct()
        .withColumn("day", F.to_date("run_started_at"))
    )
    days = stored_days.select("competition_id", "day").distinct()
    cand = cand.join(days, _null_safe(cand, days, "competition_id", "day"), "left_anti")
    first = cand.groupBy("competition_id", "day").agg(F.min("run_started_at").alias("run_started_at"))
    return rows.join(first.drop("day"), _null_safe(rows, first, "competition_id", "run_started_at"), "left_semi")


def stored_snapshot_days(stored: DataFrame) -> DataFrame:
    """(competition_id, day) from a stored snapshot table's rows."""
    return stored.select("competition_id", F.to_date("loaded_at").alias("day"))


def new_standings(loaded: DataFrame, stored_days: DataFrame) -> DataFrame:
    return new_snapshots(flatten.standing_rows(loaded), stored_days)


def new_scorers(loaded: DataFrame, stored_days: DataFrame) -> DataFrame:
    return new_snapshots(flatten.scorer_rows(loaded), stored_days)


def snapshot_guard(checked: DataFrame, standings_days: DataFrame, scorers_days: DataFrame) -> DataFrame:
    """Per run and competition in a passing snapshot response: is today's snapshot stored?"""
    comp = feed_src.body_competition_id()
    pairs = (
        checked.where(F.col("resource").isin("standings", "scorers") & (F.col("verdict") == "ok"))
        .select("run_started_at", comp.alias("competition_id"))
        .where(F.col("competition_id").isNotNull())
        .distinct()
        .withColumn("run_date", F.to_date("run_started_at"))
    )

    def flag(days: DataFrame, name: str) -> DataFrame:
        d = days.select("competition_id", F.col("day").alias("run_date")).distinct().withColumn(name, F.lit(True))
        return d

    out = pairs.join(flag(standings_days, "standings_exists"), ["competition_id", "run_date"], "left")
    out = out.join(flag(scorers_days, "scorers_exists"), ["competition_id", "run_date"], "left")
    return out.select(
        "run_started_at", "competition_id", "run_date",
        F.coalesce("standings_exists", F.lit(False)).alias("standings_exists"),
        F.coalesce("scorers_exists", F.lit(False)).alias("scorers_exists"),
    )


def assign_ids(rows: DataFrame, base_id: int, run_col: str = "run_started_at",
               order: tuple[str, ...] = ("response_id", "pos"), buckets: int = 64) -> DataFrame:
    """Adds ``id``: unique, above ``base_id``, and increasing from run to run.

    Rows are spread over ``buckets`` hash buckets per run so no window
    partition holds a whole run (or a whole hot competition). Counts per
    (run, bucket) form a small table whose running sum gives each bucket its
    first id; rows are numbered within their bucket by ``order``, which must be
    unique so that a re-executed task assigns the same ids.
    """
    keyed = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    sizes = keyed.groupBy(run_col, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # runs x buckets rows: tiny, so one window partition is fine here.
    offsets = sizes.withColumn(
        "_offset",
        F.sum("_n").over(Window.orderBy(run_col, "_bucket").rowsBetween(Window.unboundedPreceding, -1)),
    ).select(run_col, "_bucket", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    w = Window.partitionBy(run_col, "_bucket").orderBy(*order)
    numbered = keyed.withColumn("_rn", F.row_number().over(w))
    return (
        numbered.join(offsets, [run_col, "_bucket"])
        .withColumn("id", F.lit(base_id).cast("bigint") + F.col("_offset") + F.col("_rn"))
        .drop("_bucket", "_offset", "_rn")
    )


def max_id(stored: DataFrame) -> int:
    """Largest stored snapshot id, 0 for an empty table."""
    row = stored.agg(F.max("id").alias("m")).collect()[0]
    return int(row["m"] or 0)


def _new_records_sql() -> str:
    from leaguehouse.operators.flatten import FLATTEN_MATCHES_SQL

    return f"""
select f.response_id, f.match_id from ({FLATTEN_MATCHES_SQL}) f
where not exists (select 1 from fact_matches s where s.match_id = f.match_id)
"""


# Reference SQL (DuckDB): flattened matches whose id is not stored (null ids kept).
NEW_RECORDS_SQL = _new_records_sql()


def _snapshot_guard_sql() -> str:
    from leaguehouse.sources.feed import PAYLOAD_CHECKS_SQL

    return f"""
with ok as (
  select distinct r.run_started_at,
         try_cast(json_extract(r.body::json, '$.competition.id') as bigint) as competition_id
  from (select distinct * from feed_responses) r join ({PAYLOAD_CHECKS_SQL}) c using (response_id)
  where c.verdict = 'ok' and r.resource in ('standings', 'scorers')
)
select run_started_at, competition_id, cast(run_started_at as date) as run_date,
       exists (select 1 from standings_snapshot s where s.competition_id = ok.competition_id
               and cast(s.loaded_at as date) = cast(ok.run_started_at as date)) as standings_exists,
       exists (select 1 from dim_scorers s where s.competition_id = ok.competition_id
               and cast(s.loaded_at as date) = cast(ok.run_started_at as date)) as scorers_exists
from ok where competition_id is not null
"""


# Reference SQL (DuckDB): per run and competition, whether today's snapshots are stored.
SNAPSHOT_GUARD_SQL = _snapshot_guard_sql()
