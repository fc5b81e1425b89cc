"""Continuous polling of the API: requests arrive as a stream, and every answer is landed once.

``fetch`` turns a table of requests into their answers: ``sources.rest.fetcher`` asks the live API from
Spark tasks. The answers of a micro-batch are published together. When the stream repeats a batch after
a stop, requests whose answers are already landed are not sent again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leaguehouse.schemas import FEED_REQUESTS, FEED_RESPONSES
from leaguehouse.sources.versions import latest_version, latest_versions, publish

Fetch = Callable[[DataFrame], DataFrame]

DUE = ["run_started_at", "request_seq", "request_id"]


def with_answers(requests: DataFrame, fetch: Fetch) -> DataFrame:
    """Every request with its answers, one row each; a request without an answer has one row.

    An answer belongs to the requests with its ``run_started_at`` and ``request_seq``.
    """
    place = ["run_started_at", "request_seq"]
    answers = fetch(requests).select(*place, "response_id", *[c for c in FEED_RESPONSES.fieldNames() if c not in (*place, "response_id")])
    return requests.select("request_id", *place).distinct().join(answers.distinct(), place, "left")


def start_polling(spark: SparkSession, requests: str, fetch: Fetch, landing: str, checkpoint: str,
                  available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Start the stream from ``requests`` (Parquet files, oldest first) to answers below the folder ``landing``."""

    def process(batch: DataFrame, batch_id: int) -> None:
        place = f"{landing}/batch-{batch_id}"
        if not latest_version(spark, place):
            publish(with_answers(batch.orderBy(*DUE), fetch), place)

    stream = spark.readStream.schema(FEED_REQUESTS).option("maxFilesPerTrigger", files_per_batch).parquet(requests)
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_answers(spark: SparkSession, landing: str) -> DataFrame:
    """All landed requests and answers: ``request_id`` and the columns of the feed."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FEED_RESPONSES)
    return spark.read.schema(f"request_id bigint, {columns}").parquet(*latest_versions(spark, landing))
