"""Schemas of the landed feed and of the five warehouse tables.

Every table schema is declared, in the stored column order, so that nothing is
inferred from data. Text limits and keys are the warehouse's column rules: the
constraint report and the loads use them to reject rows that the warehouse
columns could not hold.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INT32_MIN = -2147483648
INT32_MAX = 2147483647


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# One row per HTTP response received from the football API.
FEED_RESPONSES = _struct(
    ("response_id", LongType()),
    ("run_started_at", TimestampType()),
    ("request_seq", IntegerType()),
    ("resource", StringType()),
    ("competition_code", StringType()),
    ("season", IntegerType()),
    ("endpoint", StringType()),
    ("fetched_at", TimestampType()),
    ("http_status", IntegerType()),
    ("body", StringType()),
)

FEED_REQUESTS = _struct(
    ("request_id", LongType()),
    ("run_started_at", TimestampType()),
    ("request_seq", IntegerType()),
    ("resource", StringType()),
    ("competition_code", StringType()),
    ("season", IntegerType()),
    ("endpoint", StringType()),
)

DIM_TEAMS = _struct(
    ("team_id", LongType()),
    ("team_name", StringType()),
    ("short_name", StringType()),
    ("tla", StringType()),
    ("country", StringType()),
    ("founded", IntegerType()),
    ("stadium", StringType()),
    ("club_colors", StringType()),
    ("website", StringType()),
    ("loaded_at", TimestampType()),
)

FACT_MATCHES = _struct(
    ("match_id", LongType()),
    ("competition_id", LongType()),
    ("competition_name", StringType()),
    ("season_id", LongType()),
    ("matchday", IntegerType()),
    ("stage", StringType()),
    ("utc_date", StringType()),
    ("match_date", DateType()),
    ("match_timestamp", TimestampType()),
    ("status", StringType()),
    ("home_team_id", LongType()),
    ("home_team_name", StringType()),
    ("away_team_id", LongType()),
    ("away_team_name", StringType()),
    ("home_score_fulltime", IntegerType()),
    ("away_score_fulltime", IntegerType()),
    ("home_score_halftime", IntegerType()),
    ("away_score_halftime", IntegerType()),
    ("winner", StringType()),
    ("duration", StringType()),
    ("referees", StringType()),
    ("day", IntegerType()),
    ("month", IntegerType()),
    ("year", IntegerType()),
    ("day_of_week", IntegerType()),
    ("loaded_at", TimestampType()),
)

STANDINGS_SNAPSHOT = _struct(
    ("id", LongType()),
    ("competition_id", LongType()),
    ("competition_name", StringType()),
    ("season_id", LongType()),
    ("season_start", StringType()),
    ("season_end", StringType()),
    ("standing_type", StringType()),
    ("position", IntegerType()),
    ("team_id", LongType()),
    ("team_name", StringType()),
    ("played_games", IntegerType()),
    ("won", IntegerType()),
    ("draw", IntegerType()),
    ("lost", IntegerType()),
    ("goals_for", IntegerType()),
    ("goals_against", IntegerType()),
    ("goal_difference", IntegerType()),
    ("points", IntegerType()),
    ("form", StringType()),
    ("loaded_at", TimestampType()),
)

DIM_SCORERS = _struct(
    ("id", LongType()),
    ("competition_id", LongType()),
    ("competition_name", StringType()),
    ("season_id", LongType()),
    ("player_id", LongType()),
    ("player_name", StringType()),
    ("nationality", StringType()),
    ("team_id", LongType()),
    ("team_name", StringType()),
    ("goals", IntegerType()),
    ("assists", IntegerType()),
    ("penalties", IntegerType()),
    ("played_matches", IntegerType()),
    ("loaded_at", TimestampType()),
)

DIM_DATES = _struct(
    ("date_id", LongType()),
    ("full_date", DateType()),
    ("day", IntegerType()),
    ("month", IntegerType()),
    ("year", IntegerType()),
    ("day_of_week", IntegerType()),
    ("matchday", IntegerType()),
)

# The five warehouse tables, in load order.
WAREHOUSE_TABLES: dict[str, StructType] = {
    "dim_teams": DIM_TEAMS,
    "fact_matches": FACT_MATCHES,
    "standings_snapshot": STANDINGS_SNAPSHOT,
    "dim_scorers": DIM_SCORERS,
    "dim_dates": DIM_DATES,
}

# Key column of each table: natural keys for the keyed tables, the load
# sequence id for the two snapshot tables.
TABLE_KEYS = {
    "dim_teams": "team_id",
    "fact_matches": "match_id",
    "dim_dates": "date_id",
    "standings_snapshot": "id",
    "dim_scorers": "id",
}

# Text limits (characters) of the warehouse columns, listed by limit; every
# other *_name column and stadium hold 100.
_LIMIT_GROUPS = {
    50: ("short_name", "country", "club_colors", "stage", "utc_date", "nationality"),
    10: ("tla",),
    200: ("website", "referees"),
    20: ("status", "winner", "duration", "season_start", "season_end", "standing_type", "form"),
}


def max_length(column: str) -> int | None:
    """Text limit of a warehouse column, or None when it is not text.

    Listed columns take their listed limit first (``short_name`` is 50 even
    though it ends in ``_name``); other ``*_name`` columns and ``stadium`` hold 100.
    """
    for limit, names in _LIMIT_GROUPS.items():
        if column in names:
            return limit
    if column.endswith("_name") or column == "stadium":
        return 100
    return None


def table_text_limits(table: str) -> dict[str, int]:
    """Column -> limit for every text column of a warehouse table."""
    out = {}
    for field in WAREHOUSE_TABLES[table].fields:
        limit = max_length(field.name)
        if isinstance(field.dataType, StringType) and limit is not None:
            out[field.name] = limit
    return out


# Tables are laid out on storage by these columns. Snapshot tables are split by
# the UTC day of loaded_at, which the once-a-day guard filters on, so the guard
# reads only one day's folders.
PARTITION_COLUMNS = {
    "fact_matches": ("competition_id",),
    "standings_snapshot": ("snapshot_date",),
    "dim_scorers": ("snapshot_date",),
}
