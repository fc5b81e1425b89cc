"""The warehouse load: landed responses -> five warehouse tables.

``load_feed`` applies every run of a feed batch, in ``run_started_at`` order,
to a :class:`~leaguehouse.sources.warehouse.Warehouse`:

1. one parse of every distinct body, checkpointed to the shared folder so that
   the checks, the five flatteners and the writes reuse it and a lost executor
   does not force a re-parse;
2. payload and key checks decide, per run and competition code, whether the
   code loads; failing responses are written with their reason to the
   ``load_rejects`` folder;
3. teams, matches and dates append keys never stored before (first version
   wins); standings and scorers append each competition at most once per UTC
   day, with fresh snapshot ids that increase from run to run.

Every check runs before the first write. Runs are handled set-wise, so the
plan is one append job per table however many runs or competitions the batch
holds, and a rerun of the same batch appends nothing.

``load_requested`` loads only the competitions that each run asked for, and
tells a lost response from a competition that nobody requested.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaguehouse.operators import flatten
from leaguehouse.operators import incremental as inc
from leaguehouse.operators import quality
from leaguehouse.session import stored
from leaguehouse.sources.warehouse import Warehouse

TABLE_ORDER = ["dim_teams", "fact_matches", "standings_snapshot", "dim_scorers", "dim_dates"]

KEYED_TABLES = ("dim_teams", "fact_matches", "dim_dates")


@dataclass
class LoadResult:
    """``success`` is false when no competition of the batch could be loaded; ``responses`` are all parsed and judged ones."""

    success: bool
    report: DataFrame
    responses: DataFrame


def prepare(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parsed and judged responses, and the status of each run's competitions (both checkpointed)."""
    responses = inc.judged_responses(feed).checkpoint(eager=True)
    return responses, quality.competition_status(responses).checkpoint(eager=True)


def append_responses(responses: DataFrame, status: DataFrame, warehouse: Warehouse,
                     tables: tuple[str, ...] = tuple(TABLE_ORDER), parallel_writes: int = 5) -> dict[str, DataFrame]:
    """Append what the ``loaded`` competitions of ``status`` bring; returns each table's appended rows.

    The appends are independent Spark jobs and are submitted concurrently. A table's
    new rows are stored before they are appended, so they are computed once and can be
    counted afterwards.
    """
    warehouse.create_all()
    loaded = inc.loaded_responses(responses, status)
    rejects = responses.where(F.col("reason").isNotNull()).select(
        "response_id", "run_started_at", "request_seq", "resource", "competition_code", "endpoint", "reason")
    # A rerun logs each rejected response once.
    logged = warehouse.read_log("load_rejects", rejects.schema)
    rejects = rejects.join(logged.select("response_id"), "response_id", "left_anti")

    def write(table: str) -> DataFrame:
        rows = stored(new_rows(loaded, warehouse, table, dates_by_run=True), f"new-{table}")
        warehouse.append(table, rows)
        return rows

    with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
        futures = {t: pool.submit(write, t) for t in TABLE_ORDER if t in tables}
        logging = pool.submit(lambda: rejects.write.mode("append").parquet(f"{warehouse.root}/load_rejects"))
        written = {table: future.result() for table, future in futures.items()}
        logging.result()
    return written


def load_feed(spark: SparkSession, feed: DataFrame, warehouse: Warehouse,
              tables: tuple[str, ...] = tuple(TABLE_ORDER), parallel_writes: int = 5) -> LoadResult:
    """Load a batch of landed responses into ``warehouse``; report rows per run and table.

    Every response of a loaded competition counts, also where several share an endpoint.
    """
    runs = feed.select("run_started_at").distinct().checkpoint(eager=True)
    responses, status = prepare(feed)
    written = append_responses(responses, status, warehouse, tables, parallel_writes)

    # Dates carry the run that first saw them; the other tables carry loaded_at.
    counts = [rows.groupBy(F.col("run_started_at" if t == "dim_dates" else "loaded_at").alias("run_started_at"))
              .count().withColumn("table_name", F.lit(t)) for t, rows in written.items()]
    skipped = status.groupBy("run_started_at").agg(F.count_if(F.col("status") == "skipped").alias("skipped"))
    report = (runs.withColumn("table_name", F.explode(F.array(*map(F.lit, TABLE_ORDER))))
              .join(reduce(DataFrame.unionByName, counts), ["run_started_at", "table_name"], "left")
              .join(skipped, "run_started_at", "left")
              .select("run_started_at", "table_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("rows_written"),
                      F.coalesce("skipped", F.lit(0)).cast("int").alias("skipped_codes")))
    return LoadResult(not status.where(F.col("status") == "loaded").isEmpty(), report, responses)


def load_answers(requests: DataFrame, feed: DataFrame, warehouse: Warehouse) -> tuple[DataFrame, DataFrame, dict[str, DataFrame]]:
    """Load the answers of the requested competitions that are complete and pass every check.

    An answer is a response with the run and ``request_seq`` of a request. A competition is
    ``missing`` if a request of it has no answer, ``failed`` if an answer fails a check, and
    else ``loaded``. Returns each run's competitions with their ``status``, the judged answers, and
    the rows appended to each table. Raises ``ValueError`` if the requests name no competition.
    """
    asked = requests.where(F.col("competition_code").isNotNull() & F.col("resource").isin(*quality.FLATTENERS)).select(
        "request_id", "run_started_at", "request_seq", "competition_code").distinct()
    if asked.isEmpty():
        raise ValueError("the requests name no competition")
    place = ["run_started_at", "request_seq"]
    answers = (inc.judged_responses(feed).drop("competition_code")
               .join(asked.select(*place, "competition_code").distinct(), place).checkpoint(eager=True))

    answered = answers.groupBy(*place, "competition_code").agg(F.count("reason").alias("failures"))
    unanswered = F.count_if(F.col("failures").isNull())
    status = (asked.join(answered, [*place, "competition_code"], "left")
              .groupBy("run_started_at", "competition_code")
              .agg(F.count("*").alias("requests"), unanswered.alias("unanswered"),
                   F.when(unanswered > 0, "missing").when(F.sum("failures") > 0, "failed").otherwise("loaded").alias("status"))
              .checkpoint(eager=True))
    return status, answers, append_responses(answers, status, warehouse)


def load_requested(requests: DataFrame, feed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load only the competitions that each run requested; report what became of each (see ``load_answers``).

    ``run_success`` is true if the run loaded all that it requested.
    """
    status, _, written = load_answers(requests, feed, warehouse)
    matches = (written["fact_matches"].groupBy(F.col("loaded_at").alias("run_started_at"), "competition_code")
               .agg(F.count("*").alias("matches")))
    return with_success(status.join(matches, ["run_started_at", "competition_code"], "left").select(
        "run_started_at", "competition_code", F.col("status").alias("outcome"), "requests", "unanswered",
        F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches_written")))


def with_success(outcomes: DataFrame) -> DataFrame:
    """``outcomes`` with ``run_success``: whether the run loaded every competition that it requested."""
    return outcomes.withColumn("run_success", F.every(F.col("outcome") == "loaded").over(Window.partitionBy("run_started_at")))


def _with_ids(rows: DataFrame, stored: DataFrame) -> DataFrame:
    return inc.assign_ids(rows, inc.max_id(stored))


def new_rows(loaded: DataFrame, warehouse: Warehouse, table: str, dates_by_run: bool = False) -> DataFrame:
    """Rows of ``table`` that a load of ``loaded`` responses would append."""
    if table == "dim_teams":
        return inc.new_teams(loaded, warehouse.keys("dim_teams"))
    if table == "fact_matches":
        return inc.new_matches(loaded, warehouse.keys("fact_matches"))
    if table == "dim_dates":
        return inc.new_dates(loaded, warehouse.keys("dim_dates"), by_run=dates_by_run)
    # A snapshot takes only responses that passed every check.
    loaded = loaded.where(F.col("reason").isNull())
    # The once-a-day guard only needs stored rows of the batch's run days.
    days = [r["d"] for r in loaded.select(F.to_date("run_started_at").alias("d")).distinct().collect()]
    if table == "standings_snapshot":
        rows = inc.new_standings(loaded, warehouse.snapshot_days(table, days))
        typed = flatten.standing_output
    elif table == "dim_scorers":
        rows = inc.new_scorers(loaded, warehouse.snapshot_days(table, days))
        typed = flatten.scorer_output
    else:
        raise ValueError(f"unknown warehouse table {table!r}")
    return typed(_with_ids(rows, warehouse.read(table)), keep=("id",))


def append_new(spark: SparkSession, feed: DataFrame, warehouse: Warehouse, table: str) -> DataFrame:
    """Append to one table the rows a load of ``feed`` adds, and return exactly those rows.

    The rows are checkpointed before the write, so the returned frame is what
    was appended even though the table now holds it. A second call appends
    nothing. Keyed tables take their rows from every response of the loaded
    competitions, snapshots from one response per endpoint and run.
    """
    warehouse.create_if_absent(table)
    responses, status = prepare(feed)
    loaded = inc.loaded_responses(responses, status)
    if table not in KEYED_TABLES:
        loaded = inc.one_per_endpoint(loaded)
    rows = new_rows(loaded, warehouse, table).checkpoint(eager=True)
    warehouse.append(table, rows)
    return rows


def rerun_latest(spark: SparkSession, feed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load the latest run's responses again; report rows written and table sizes after it."""
    latest = feed.agg(F.max("run_started_at").alias("m")).collect()[0]["m"]
    second = load_feed(spark, feed.where(F.col("run_started_at") == F.lit(latest)), warehouse).report
    written = second.groupBy("table_name").agg(F.sum("rows_written").alias("rows_written"))
    counts = table_counts(warehouse).select("table_name", "row_count")
    return written.join(counts, "table_name", "right").select(
        "table_name", F.coalesce("rows_written", F.lit(0)).cast("bigint").alias("rows_written"), "row_count")


def table_counts(warehouse: Warehouse) -> DataFrame:
    """Row count and distinct natural keys of each warehouse table."""
    parts = []
    for table in TABLE_ORDER:
        df = warehouse.read(table)
        if table == "dim_teams":
            key = F.col("team_id")
        elif table == "fact_matches":
            key = F.col("match_id")
        elif table == "dim_dates":
            key = F.col("date_id")
        elif table == "standings_snapshot":
            key = F.struct("competition_id", F.to_date("loaded_at"), "standing_type", "team_id")
        else:
            key = F.struct("competition_id", F.to_date("loaded_at"), "player_id", "team_id")
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"),
                            F.count_distinct(key).alias("distinct_keys"))
                     .select(F.lit(table).alias("table_name"), "row_count", "distinct_keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
