"""Continuous ingestion of match responses into the match table.

Landed responses are read as a file stream. Each micro-batch is validated,
flattened and anti-joined against the match table, and its unseen matches
are appended. The match table itself is the record of what was ingested, so
a micro-batch replayed after a failure appends nothing twice, and a restart
from the checkpoint continues with the files not yet processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leaguehouse.operators import flatten, quality
from leaguehouse.schemas import FEED_RESPONSES
from leaguehouse.sources import feed as feed_src
from leaguehouse.sources.warehouse import Warehouse
from leaguehouse.streaming import BATCH_BYTES

ARRIVAL = ["fetched_at", "response_id", "pos"]


def batch_rows(batch: DataFrame) -> DataFrame:
    """Accepted match rows of one batch of responses (flattened, checked, with arrival order)."""
    checked = feed_src.checked(feed_src.distinct_responses(batch))
    rows = quality.clean_rows(flatten.match_rows(checked, carry=("fetched_at",), limited=True), "matches")
    return rows.where(F.col("match_id").isNotNull())


def stored_keys_for(rows: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Stored match ids that can collide with ``rows``.

    Files keep the least and greatest id of each row group, so limiting the read to the
    batch's id range skips most of them. All competitions are read: a match may be
    stored under another competition than the one it now arrives with, or under none.
    """
    low, high = rows.agg(F.min("match_id"), F.max("match_id")).first()
    return warehouse.keys("fact_matches").where(F.col("match_id").between(low, high))


def new_matches_in_batch(batch_matches: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Matches of one batch that are not stored yet; first arrival wins."""
    fresh = batch_matches.join(stored_keys.select("match_id"), "match_id", "left_anti")
    first = F.min_by(F.struct(*[c for c in flatten.MATCH_COLUMNS if c != "match_id"]), F.struct(*ARRIVAL))
    out = fresh.groupBy("match_id").agg(first.alias("r")).select("match_id", "r.*")
    return flatten.match_output(out, with_response=False)


def start_ingest(spark: SparkSession, landing: str, warehouse: Warehouse, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Start the stream from ``landing`` (Parquet files of responses) into ``warehouse``."""
    warehouse.create_if_absent("fact_matches")

    def process(batch: DataFrame, batch_id: int) -> None:
        # Checkpointed so the batch is parsed once for both the bounds and the append.
        rows = batch_rows(batch).checkpoint(eager=True)
        warehouse.append("fact_matches", new_matches_in_batch(rows, stored_keys_for(rows, warehouse)))

    stream = (spark.readStream.schema(FEED_RESPONSES).option("maxBytesPerTrigger", BATCH_BYTES)
              .parquet(landing))
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
