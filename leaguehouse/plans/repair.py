"""Completing snapshots that an interrupted load left partial.

The once-a-day guard takes any stored row of a competition's day for a whole snapshot.
``repair_snapshots`` compares each stored snapshot with what the feed brought that day and
appends the rows that are missing.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguehouse.operators import flatten
from leaguehouse.operators import incremental as inc
from leaguehouse.session import stored
from leaguehouse.sources.warehouse import Warehouse

# Per snapshot table: its flattener, the table's column types, and what tells its rows apart.
SNAPSHOTS = {
    "standings_snapshot": (flatten.standing_rows, flatten.standing_output, ["season_id", "team_id", "standing_type"]),
    "dim_scorers": (flatten.scorer_rows, flatten.scorer_output, ["season_id", "team_id", "player_id"]),
}


def repair_snapshots(feed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append missing snapshot rows; report stored, landed and appended rows per table, competition and day.

    A day's snapshot is that of its earliest run with rows of the competition. Stored rows stay
    as they are, and a second repair appends nothing.
    """
    responses = inc.judged_responses(feed).where(
        F.col("resource").isin("standings", "scorers") & F.col("reason").isNull()).checkpoint(eager=True)
    reports = []
    for table, (rows_of, output, keys) in SNAPSHOTS.items():
        day = ["competition_id", "snapshot_date"]
        have = warehouse.read(table).where("competition_id is not null").withColumn("snapshot_date", F.to_date("loaded_at"))
        before = stored(have.groupBy(*day).agg(F.count("*").alias("stored_rows")), "stored-snapshots")
        landed = rows_of(responses).withColumn("snapshot_date", F.to_date("run_started_at")).join(before, day, "left_semi")
        first = landed.groupBy(*day).agg(F.min("run_started_at").alias("run_started_at"))
        landed = stored(landed.join(first, [*day, "run_started_at"], "left_semi"), "landed-snapshots")
        same = reduce(and_, [landed[c].eqNullSafe(have[c]) for c in [*day, *keys]])
        missing = stored(inc.assign_ids(landed.join(have, same, "left_anti"), inc.max_id(warehouse.read(table))), "missing-rows")
        warehouse.append(table, output(missing, with_response=False, keep=("id",)))
        count = lambda rows, name: rows.groupBy(*day).agg(F.count("*").alias(name))
        reports.append(before.join(count(landed, "landed_rows"), day).join(count(missing, "appended_rows"), day, "left").select(
            F.lit(table).alias("table_name"), *day, "stored_rows", "landed_rows",
            F.coalesce("appended_rows", F.lit(0)).cast("bigint").alias("appended_rows")))
    return reduce(DataFrame.unionByName, reports)
