"""Matches that book one team or referee at overlapping times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguehouse.functions.json import elements, number
from leaguehouse.operators import flatten
from leaguehouse.operators.incremental import RUN_ORDER

# How long a match takes its teams and officials.
MATCH_SECONDS = 2 * 3600


def schedule_clashes(checked: DataFrame) -> DataFrame:
    """Pairs of matches that need the same team or official at once, by each match's latest listing.

    Bookings are put in time buckets as long as a match. A booking can only overlap with those of its own
    bucket and the next, so the join compares neighbours in time and never all matches of a busy referee.
    """
    referees = lambda e: [F.transform(elements(e, "referees"), lambda r: number(r, "id")).alias("referee_ids")]
    listings = flatten.match_rows(checked, more=referees).where("match_id is not null")
    latest = listings.groupBy("match_id").agg(F.max_by(
        F.struct("status", "match_timestamp", "home_team_id", "away_team_id", "referee_ids"), F.struct(*RUN_ORDER)).alias("m"))
    planned = latest.select("match_id", "m.*").where("match_timestamp is not null and coalesce(status, '') not in ('POSTPONED', 'CANCELLED')")
    start = F.unix_seconds("match_timestamp")
    booked = [planned.select("match_id", "match_timestamp", start.alias("start"), F.lit(kind).alias("kind"), F.explode(F.array_distinct(ids)).alias("booked_id"))
              for kind, ids in (("team", F.array("home_team_id", "away_team_id")), ("referee", F.col("referee_ids")))]
    bookings = booked[0].unionByName(booked[1]).where("booked_id is not null").withColumn("bucket", F.floor(F.col("start") / MATCH_SECONDS))
    first = bookings.select("kind", "booked_id", F.explode(F.array("bucket", F.col("bucket") + 1)).alias("bucket"), F.col("match_id").alias("first_match_id"),
                            F.col("match_timestamp").alias("first_kickoff"), F.col("start").alias("first_start"))
    second = bookings.withColumnsRenamed({"match_id": "second_match_id", "match_timestamp": "second_kickoff"})
    in_order = (F.col("first_start") < F.col("start")) | ((F.col("first_start") == F.col("start")) & (F.col("first_match_id") < F.col("second_match_id")))
    return (first.join(second, ["kind", "booked_id", "bucket"]).where(in_order & (F.col("start") < F.col("first_start") + MATCH_SECONDS))
            .select("kind", "booked_id", "first_match_id", "second_match_id", "first_kickoff", "second_kickoff"))
