"""Continuous ingestion of standings and scorer snapshots, one a day and competition.

Each response is judged as it arrives. Keyed state (table, competition and UTC day) remembers which
run supplies the day's snapshot: the one whose response arrived first. Later responses of that run are
let through, however the stream was batched; other runs and repeated deliveries are not.

Rows get their ids when a micro-batch is staged, and staged rows are appended unless their id is stored.
A batch that is repeated after a failure therefore completes what it had begun and adds nothing twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from leaguehouse.functions.json import number
from leaguehouse.operators import flatten, quality
from leaguehouse.operators import incremental as inc
from leaguehouse.schemas import FEED_RESPONSES
from leaguehouse.session import ship_by_value
from leaguehouse.sources import feed as feed_src
from leaguehouse.sources.versions import latest_version, publish
from leaguehouse.sources.warehouse import Warehouse

ship_by_value(__name__)

# Each resource's table, the rows of its responses and their stored shape.
SNAPSHOTS = {"standings": ("standings_snapshot", flatten.standing_rows, flatten.standing_output),
             "scorers": ("dim_scorers", flatten.scorer_rows, flatten.scorer_output)}
_COLUMNS = FEED_RESPONSES.fieldNames()


def take_first_run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Responses of the run that supplies a competition's snapshot of one day; the state holds the run and the responses taken."""
    arrived = pd.concat(list(batches)).sort_values(["fetched_at", "response_id"])
    if state.exists:
        run, taken = state.get[0], set(state.get[1])
    elif arrived["day_is_stored"].any():
        return
    else:
        run, taken = int(arrived["run"].iloc[0]), set()
    new = arrived[(arrived["run"] == run) & ~arrived["response_id"].isin(taken)].drop_duplicates("response_id")
    state.update((run, sorted(taken | set(new["response_id"].tolist()))))
    yield new[_COLUMNS]


def snapshot_responses(feed: DataFrame, stored_days: DataFrame) -> DataFrame:
    """The responses of a stream that supply snapshots, as feed rows.

    ``stored_days`` lists each ``resource``, ``competition_id`` and ``day`` that had a snapshot before this stream.
    """
    judged = quality.response_reasons(feed_src.checked(feed.withColumn("text", F.col("body"))))
    competition = F.when(F.col("resource") == "standings", number(F.col("doc.competition"), "id", 0)).otherwise(number(F.col("doc.competition"), "id"))
    good = (judged.where(F.col("resource").isin(*SNAPSHOTS) & F.col("reason").isNull())
            .select(*[c for c in _COLUMNS if c != "body"], F.col("text").alias("body"), F.unix_micros("run_started_at").alias("run"),
                    competition.alias("competition_id"), F.to_date("run_started_at").alias("day"))
            .where(F.col("competition_id").isNotNull()))
    flagged = good.join(stored_days.distinct().withColumn("day_is_stored", F.lit(True)), ["resource", "competition_id", "day"], "left")
    return (flagged.withColumn("day_is_stored", F.coalesce("day_is_stored", F.lit(False)))
            .groupBy("resource", "competition_id", "day")
            .applyInPandasWithState(take_first_run, FEED_RESPONSES, "run bigint, responses array<bigint>", "append", "NoTimeout"))


def _staged(spark: SparkSession, staging: str, table: str) -> DataFrame:
    """All rows that this stream has staged for a table."""
    rows = spark.read.schema("competition_id bigint, loaded_at timestamp").option("recursiveFileLookup", True)
    return rows.parquet(f"{staging}/{table}")


def _days_of_others(warehouse: Warehouse, staging: str, resource: str) -> DataFrame:
    """Days stored by other loads; those of this stream are in its state."""
    table = SNAPSHOTS[resource][0]
    own = inc.stored_snapshot_days(_staged(warehouse.spark, staging, table)).distinct()
    days = warehouse.snapshot_days(table).distinct().join(own, ["competition_id", "day"], "left_anti")
    return days.select(F.lit(resource).alias("resource"), "competition_id", "day")


def start_snapshot_ingest(spark: SparkSession, landing: str, warehouse: Warehouse, checkpoint: str,
                          available_now: bool = True, files_per_batch: int = 16) -> StreamingQuery:
    """Start the stream from ``landing`` (Parquet files of responses) into the two snapshot tables of ``warehouse``."""
    staging = f"{checkpoint}-staged"
    for table, *_ in SNAPSHOTS.values():
        warehouse.create_if_absent(table)
        if not latest_version(spark, f"{staging}/{table}/start"):
            publish(spark.createDataFrame([], "competition_id bigint, loaded_at timestamp"), f"{staging}/{table}/start")

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.count()  # the stream keeps its state only if the whole batch is read, also where all rows are staged
        checked = feed_src.checked(batch)
        for table, rows_of, output in SNAPSHOTS.values():
            place = f"{staging}/{table}/batch-{batch_id}"
            if not latest_version(spark, place):
                flat = rows_of(checked).persist()
                rows = inc.assign_ids(flat, inc.max_id(warehouse.read(table)))
                publish(output(rows, with_response=False, keep=("id",)), place)
                flat.unpersist()
            rows = spark.read.parquet(latest_version(spark, place))
            warehouse.append(table, rows.join(warehouse.read(table).select("id"), "id", "left_anti"))
        batch.unpersist()

    feed = spark.readStream.schema(FEED_RESPONSES).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    days = reduce(DataFrame.unionByName, map(partial(_days_of_others, warehouse, staging), SNAPSHOTS))
    writer = snapshot_responses(feed, days).writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
