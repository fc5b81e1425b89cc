"""Fetch competitions from the API, land the answers and load them, in one call."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguehouse.plans import etl
from leaguehouse.schemas import FEED_REQUESTS, FEED_RESPONSES
from leaguehouse.sources.rest import endpoint_of
from leaguehouse.sources.versions import latest_version, latest_versions, publish
from leaguehouse.sources.warehouse import Warehouse

DEFAULT_COMPETITIONS = ("PL", "PD", "BL1")
RESOURCES = ("teams", "matches", "standings", "scorers")


@dataclass
class FetchResult:
    """``runs`` has each run's competitions with ``outcome`` and ``run_success``; ``answers`` what each response brought."""

    runs: DataFrame
    answers: DataFrame


def requests_for(spark: SparkSession, competitions: Iterable[str] = DEFAULT_COMPETITIONS, run_started_at: dt.datetime | None = None) -> DataFrame:
    """The requests of one run: four resources of every competition. Raises ``ValueError`` if there is none."""
    codes = list(dict.fromkeys(competitions))
    if not codes:
        raise ValueError("no competition to fetch")
    run = run_started_at or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    wanted = [(code, resource) for code in codes for resource in RESOURCES]
    return spark.createDataFrame([(seq, run, seq, resource, code, None, endpoint_of({"resource": resource, "code": code}))
                                  for seq, (code, resource) in enumerate(wanted, 1)], FEED_REQUESTS)


def fetch_and_load(requests: DataFrame, fetch: Callable[[DataFrame], DataFrame], warehouse: Warehouse, landing: str) -> FetchResult:
    """Send the requests of one or more runs, land every answer below ``landing`` and load the landed answers.

    ``fetch`` turns requests into answers (``sources.rest.fetcher`` asks the live API). A run whose answers are landed is
    not fetched again, so a call repeated after a failure goes on from there, and one repeated after success writes nothing.
    All answers are landed before any is checked, and checked before the first write.
    """
    spark = requests.sparkSession
    asked = requests.where(F.col("competition_code").isNotNull() & F.col("resource").isin(*RESOURCES))
    runs = [r["run_started_at"] for r in asked.select("run_started_at").distinct().orderBy("run_started_at").collect()]
    if not runs:
        raise ValueError("the requests name no competition")
    folders = {run: f"{landing}/run-{run:%Y%m%dT%H%M%S%f}" for run in runs}
    for run, folder in folders.items():
        if not latest_version(spark, folder):
            publish(fetch(asked.where(F.col("run_started_at") == F.lit(run))).select(*FEED_RESPONSES.fieldNames()).distinct(), folder)
    landed = spark.read.schema(FEED_RESPONSES).parquet(*[latest_version(spark, folder) for folder in folders.values()])

    status, answers, written = etl.load_answers(requests, landed, warehouse)
    outcomes = etl.with_success(status.withColumnRenamed("status", "outcome"))
    counts = reduce(DataFrame.unionByName, [rows.select("response_id") for table, rows in written.items() if table != "dim_dates"])
    loaded = status.where("status = 'loaded'").select("run_started_at", "competition_code")
    taken = answers.join(loaded, ["run_started_at", "competition_code"], "left_semi").select("response_id", F.lit(True).alias("taken")).distinct()
    report = (landed.select("response_id", "run_started_at", "resource").distinct()
              .join(taken, "response_id", "left").join(counts.groupBy("response_id").count(), "response_id", "left")
              .select("response_id", "run_started_at", "resource", F.coalesce("taken", F.lit(False)).alias("loaded"),
                      F.coalesce("count", F.lit(0)).cast("bigint").alias("rows_written")))
    return FetchResult(outcomes, report)


def landed_answers(spark: SparkSession, landing: str) -> DataFrame:
    """Every answer landed by ``fetch_and_load``, as feed rows."""
    return spark.read.schema(FEED_RESPONSES).parquet(*latest_versions(spark, landing))
