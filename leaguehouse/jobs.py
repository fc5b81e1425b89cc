"""Ready-to-run jobs over a folder of exported tables.

Each job takes a session and ``tables``, a folder holding the feed and the
warehouse tables as ``<name>.parquet``, and returns a lazy DataFrame. Jobs that
write (table round trips, merges, first loads) write only into new folders
under the session's shared scratch folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leaguehouse.operators import (clashes, duplicates, flatten, formats, incremental, matches, odds, preview, quality, ratings,
                                   results, scorers, standings, summary, turning_points)
from leaguehouse.operators import tables as season
from leaguehouse.plans import etl, season_tables, upsert, warehouse_ops
from leaguehouse.schemas import WAREHOUSE_TABLES
from leaguehouse.session import configure, fresh_subdir, stored
from leaguehouse.sources import feed as feed_src
from leaguehouse.sources import jdbc
from leaguehouse.sources.warehouse import Warehouse, read_stored, read_stored_or_empty, stored_schema

# Default competition filter of the league-filter reports: the regional league.
DEFAULT_COMPETITIONS = [7301]


def _feed(spark: SparkSession, tables: str) -> DataFrame:
    configure(spark)
    return feed_src.read_feed(spark, f"{tables}/feed_responses.parquet")


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    configure(spark)
    return read_stored(spark, f"{tables}/{name}.parquet", name)


def _checked(spark: SparkSession, tables: str) -> DataFrame:
    return feed_src.checked(feed_src.distinct_responses(_feed(spark, tables)))


# ---------------------------------------------------------------- landed payloads

def landed_payload_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Typed payload rows, one per distinct response: kind of body, competition id, list key and size."""
    return feed_src.landed_payload_scan(_feed(spark, tables))


def payload_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """One row per response id with the number of times it was delivered."""
    return feed_src.payload_dedup(_feed(spark, tables))


def payload_checks(spark: SparkSession, tables: str) -> DataFrame:
    """A pass/fail verdict per distinct response (HTTP error, not an object, missing or empty list)."""
    return feed_src.payload_checks(_feed(spark, tables))


def latest_payload_per_endpoint(spark: SparkSession, tables: str) -> DataFrame:
    """The newest passing response of every endpoint, with how many passed."""
    return feed_src.latest_payload_per_endpoint(_feed(spark, tables))


def run_competition_status(spark: SparkSession, tables: str) -> DataFrame:
    """Per run and competition code: loaded or skipped, and the reason for a skip."""
    return quality.run_competition_status(_feed(spark, tables))


# ---------------------------------------------------------------- flattening and checks

def flatten_teams(spark: SparkSession, tables: str) -> DataFrame:
    """One flat row per listed team, with the warehouse's defaults for absent keys."""
    return flatten.flatten_teams(_checked(spark, tables))


def flatten_matches(spark: SparkSession, tables: str) -> DataFrame:
    """One flat row per listed match, with kick-off parsed and referees joined."""
    return flatten.flatten_matches(_checked(spark, tables))


def flatten_standings(spark: SparkSession, tables: str) -> DataFrame:
    """One flat row per standing type and table entry."""
    return flatten.flatten_standings(_checked(spark, tables))


def flatten_scorers(spark: SparkSession, tables: str) -> DataFrame:
    """One flat row per listed scorer."""
    return flatten.flatten_scorers(_checked(spark, tables))


def date_dimension(spark: SparkSession, tables: str) -> DataFrame:
    """Date rows for every dated match in the feed; a date on several matchdays gives several rows."""
    return flatten.date_dimension(flatten.flatten_matches(_checked(spark, tables)))


def date_dimension_merged(spark: SparkSession, tables: str) -> DataFrame:
    """One date row per date key, the lowest matchday winning."""
    return flatten.date_dimension_merged(flatten.flatten_matches(_checked(spark, tables)))


def key_checks(spark: SparkSession, tables: str) -> DataFrame:
    """Per passing list response: flattened rows, null keys and a result."""
    return quality.key_checks(_checked(spark, tables))


def constraint_checks(spark: SparkSession, tables: str) -> DataFrame:
    """Values the warehouse columns would reject: repeated keys, over-long text, 32-bit overflow."""
    return quality.constraint_checks(_checked(spark, tables))


# ---------------------------------------------------------------- warehouse reads and keys

def existing_keys_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Stored keys of the keyed tables; a table that does not exist contributes nothing."""
    configure(spark)

    def keys(name: str, key: str) -> DataFrame:
        return read_stored_or_empty(spark, f"{tables}/{name}.parquet", name).select(key)

    return incremental.existing_keys_scan({
        "dim_teams": keys("dim_teams", "team_id"),
        "fact_matches": keys("fact_matches", "match_id"),
        "dim_dates": keys("dim_dates", "date_id"),
    })


def new_records(spark: SparkSession, tables: str) -> DataFrame:
    """Flattened matches whose id is not stored yet."""
    flat = flatten.flatten_matches(_checked(spark, tables))
    return incremental.new_records(flat, _table(spark, tables, "fact_matches").select("match_id"))


def snapshot_guard(spark: SparkSession, tables: str) -> DataFrame:
    """Per run and competition: are that UTC day's standings and scorer snapshots already stored?"""
    return incremental.snapshot_guard(
        _checked(spark, tables),
        incremental.stored_snapshot_days(_table(spark, tables, "standings_snapshot")),
        incremental.stored_snapshot_days(_table(spark, tables, "dim_scorers")))


def warehouse_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Columns of the five stored tables; absent tables are created, empty, in a new scratch warehouse."""
    wh, schemas = Warehouse(spark, fresh_subdir(spark, "warehouse")), {}
    for name in WAREHOUSE_TABLES:
        schemas[name] = stored_schema(spark, f"{tables}/{name}.parquet")
        if schemas[name] is None:
            wh.create_if_absent(name)
            schemas[name] = wh.read(name).schema
    return warehouse_ops.describe(spark, schemas)


def table_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Write the stored match table to a new warehouse folder and read it back."""
    wh = Warehouse(spark, fresh_subdir(spark, "round-trip"))
    back = warehouse_ops.round_trip(wh, _table(spark, tables, "fact_matches"), "fact_matches")
    return back.select("match_id", "competition_id", "season_id", "status", "utc_date", "match_date",
                       "match_timestamp", "home_team_name", "home_score_fulltime", "referees", "loaded_at")


def jdbc_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Write matches and teams through JDBC to an in-process database and compare what comes back."""
    url = jdbc.embedded_url(fresh_subdir(spark, "jdbc").rsplit("/", 1)[-1])
    return jdbc.round_trip_report(spark, url, {
        "fact_matches": _table(spark, tables, "fact_matches"),
        "dim_teams": _table(spark, tables, "dim_teams"),
    })


def etl_first_run(spark: SparkSession, tables: str) -> DataFrame:
    """Load every feed run into a warehouse that does not exist yet."""
    wh = Warehouse(spark, fresh_subdir(spark, "warehouse"))
    return etl.load_feed(spark, _feed(spark, tables), wh).report


def upsert_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the match table with every match at its latest known version, feed results included."""
    target = Warehouse(spark, fresh_subdir(spark, "merged-matches"))
    merged = upsert.merge_matches(target, _table(spark, tables, "fact_matches"), _checked(spark, tables))
    return merged.select(*upsert.REPORT_COLUMNS)


def match_history(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return every known state of each match with its period of validity."""
    return stored(upsert.match_history(_table(spark, tables, "fact_matches"), _checked(spark, tables)), "match-history")


def title_odds(spark: SparkSession, tables: str) -> DataFrame:
    """Each team's chance to win its running season, and its expected final points."""
    merged = upsert.merge_versions(_table(spark, tables, "fact_matches"), _checked(spark, tables), odds.MATCH_COLUMNS)
    return odds.title_odds(stored(merged, "latest-matches"))


def stale_scheduled_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Stored matches still scheduled after kick-off, with the feed's newest status."""
    return upsert.stale_scheduled_matches(_table(spark, tables, "fact_matches"), _checked(spark, tables),
                                          as_of="2027-01-05 06:00:00")


def team_attribute_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Team attributes where the feed's latest value differs from the stored first-seen one."""
    return upsert.team_attribute_changes(_table(spark, tables, "dim_teams"), _checked(spark, tables))


# ---------------------------------------------------------------- league reports

def current_standings(spark: SparkSession, tables: str) -> DataFrame:
    """Each competition's latest stored TOTAL table."""
    return standings.current_standings(_table(spark, tables, "standings_snapshot"))


def standings_top_n(spark: SparkSession, tables: str) -> DataFrame:
    """The top five of each competition's latest TOTAL table."""
    return standings.standings_top_n(_table(spark, tables, "standings_snapshot"))


def standings_movement(spark: SparkSession, tables: str) -> DataFrame:
    """Position and points change of each team between consecutive snapshot days."""
    return standings.standings_movement(_table(spark, tables, "standings_snapshot"))


def standings_consistency(spark: SparkSession, tables: str) -> DataFrame:
    """Stored standings rows whose games, goal difference or points contradict each other."""
    return standings.standings_consistency(_table(spark, tables, "standings_snapshot"))


def standings_vs_results(spark: SparkSession, tables: str) -> DataFrame:
    """Latest stored table against the table computed from stored results before its day."""
    return standings.standings_vs_results(_table(spark, tables, "standings_snapshot"),
                                          _table(spark, tables, "fact_matches"))


def top_scorers(spark: SparkSession, tables: str) -> DataFrame:
    """Players ranked by goals in each competition's and season's latest scorer snapshot."""
    return scorers.top_scorers(_table(spark, tables, "dim_scorers"))


def top_assisters(spark: SparkSession, tables: str) -> DataFrame:
    """Players ranked by assists in each competition's and season's latest scorer snapshot."""
    return scorers.top_assisters(_table(spark, tables, "dim_scorers"))


def scorer_progression(spark: SparkSession, tables: str) -> DataFrame:
    """Goals each listed player added between consecutive scorer snapshots."""
    return scorers.scorer_progression(_table(spark, tables, "dim_scorers"))


def scorer_team_share(spark: SparkSession, tables: str) -> DataFrame:
    """Each listed scorer's share of the team's league goals."""
    return scorers.scorer_team_share(_table(spark, tables, "dim_scorers"),
                                     _table(spark, tables, "standings_snapshot"))


def approx_distinct_scorers(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct players per competition from a HyperLogLog++ sketch, with exact row counts."""
    return scorers.approx_distinct_scorers(_table(spark, tables, "dim_scorers"))


def _matches(spark: SparkSession, tables: str) -> DataFrame:
    return _table(spark, tables, "fact_matches")


def team_match_view(spark: SparkSession, tables: str) -> DataFrame:
    """Two rows per finished match, one per side: the base of the team reports."""
    return results.team_match_view(_matches(spark, tables))


def home_away_performance(spark: SparkSession, tables: str) -> DataFrame:
    """Every team's results at home and away per competition and season."""
    return results.home_away_performance(_matches(spark, tables))


def team_performance(spark: SparkSession, tables: str) -> DataFrame:
    """Season tables from match results, with positions and stored team names."""
    return results.team_performance(_matches(spark, tables), _table(spark, tables, "dim_teams"))


def team_performance_by_matchday(spark: SparkSession, tables: str) -> DataFrame:
    """Every team's running season totals after each matchday."""
    return results.team_performance_by_matchday(_matches(spark, tables))


def recent_form(spark: SparkSession, tables: str) -> DataFrame:
    """Each team's last five results, newest first, with points."""
    return results.recent_form(_matches(spark, tables))


def form_table(spark: SparkSession, tables: str) -> DataFrame:
    """Teams ranked within competition and season by their last five results."""
    return results.form_table(_matches(spark, tables))


def longest_streaks(spark: SparkSession, tables: str) -> DataFrame:
    """Each team's longest winning and unbeaten runs per competition and season."""
    return results.longest_streaks(_matches(spark, tables))


def clean_sheets(spark: SparkSession, tables: str) -> DataFrame:
    """Matches each team finished without conceding, and without scoring."""
    return results.clean_sheets(_matches(spark, tables))


def comebacks(spark: SparkSession, tables: str) -> DataFrame:
    """Matches a team trailed at half-time and still won or drew."""
    return results.comebacks(_matches(spark, tables))


def rest_days(spark: SparkSession, tables: str) -> DataFrame:
    """Days since each team's previous finished match, across competitions."""
    return results.rest_days(_matches(spark, tables))


def head_to_head(spark: SparkSession, tables: str) -> DataFrame:
    """Per pair of teams that met: meetings, wins each, draws, goals each, last meeting."""
    return results.head_to_head(_matches(spark, tables))


def home_advantage_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Home against away points and goals per match, per competition and season."""
    return results.home_advantage_trend(_matches(spark, tables))


def filter_leagues(spark: SparkSession, tables: str) -> DataFrame:
    """Match rows of the chosen competitions."""
    return matches.filter_leagues(_matches(spark, tables), DEFAULT_COMPETITIONS)


def filter_league_teams(spark: SparkSession, tables: str) -> DataFrame:
    """Stored teams that play in the chosen competitions."""
    return matches.filter_league_teams(_matches(spark, tables), _table(spark, tables, "dim_teams"),
                                       DEFAULT_COMPETITIONS)


def scoring_trends_by_matchday(spark: SparkSession, tables: str) -> DataFrame:
    """Matches, goals and first-half share per matchday."""
    return matches.scoring_trends_by_matchday(_matches(spark, tables))


def scoring_trends_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Matches, goals and first-half share per calendar month."""
    return matches.scoring_trends_by_month(_matches(spark, tables))


def scoring_trends_by_weekday(spark: SparkSession, tables: str) -> DataFrame:
    """Matches, goals and first-half share per weekday."""
    return matches.scoring_trends_by_weekday(_matches(spark, tables))


def compare_leagues(spark: SparkSession, tables: str) -> DataFrame:
    """Goals per match and result shares per competition, plus an overall row."""
    return matches.compare_leagues(_matches(spark, tables))


def scoreline_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """How often each full-time scoreline occurs in each competition."""
    return matches.scoreline_frequency(_matches(spark, tables))


def biggest_wins(spark: SparkSession, tables: str) -> DataFrame:
    """The ten widest winning margins in each competition."""
    return matches.biggest_wins(_matches(spark, tables))


def approx_goal_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Median, 90th and 99th percentile of goals per finished match, from a mergeable sketch."""
    return matches.approx_goal_quantiles(_matches(spark, tables))


def season_progress(spark: SparkSession, tables: str) -> DataFrame:
    """Per competition and season: teams, matches by state, goals and date range."""
    return matches.season_progress(_matches(spark, tables))


def load_lag(spark: SparkSession, tables: str) -> DataFrame:
    """How matches were first stored relative to kick-off."""
    return matches.load_lag(_matches(spark, tables))


def multi_matchday_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Dates on which matches of more than one matchday were played."""
    return matches.multi_matchday_dates(_matches(spark, tables))


def referee_workload(spark: SparkSession, tables: str) -> DataFrame:
    """Matches and results per referee and competition."""
    return matches.referee_workload(_matches(spark, tables))


def shared_teams(spark: SparkSession, tables: str) -> DataFrame:
    """Teams that play in more than one competition."""
    return matches.shared_teams(_matches(spark, tables))


def orphan_team_refs(spark: SparkSession, tables: str) -> DataFrame:
    """Team ids referenced by matches, standings or scorers but missing from the team table."""
    return matches.orphan_team_refs(_matches(spark, tables), _table(spark, tables, "standings_snapshot"),
                                    _table(spark, tables, "dim_scorers"), _table(spark, tables, "dim_teams"))


def elo_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Elo ratings from replaying all finished matches in kick-off order."""
    return ratings.elo_ratings(_matches(spark, tables))


def colley_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Colley ratings per competition and season."""
    return ratings.colley_ratings(_matches(spark, tables))


def team_strength_poisson(spark: SparkSession, tables: str) -> DataFrame:
    """Poisson attack and defence strengths per team, with a home factor."""
    return ratings.team_strength_poisson(_matches(spark, tables))


def outcome_model(spark: SparkSession, tables: str) -> DataFrame:
    """Home, draw and away probabilities for matches not played yet."""
    return ratings.outcome_model(_matches(spark, tables), _table(spark, tables, "standings_snapshot"))


def match_preview(spark: SparkSession, tables: str) -> DataFrame:
    """Table positions, recent points and earlier meetings of both teams, as known before kick-off."""
    return preview.match_preview(_matches(spark, tables), _table(spark, tables, "standings_snapshot"))


def points_gap_to_leader(spark: SparkSession, tables: str) -> DataFrame:
    """Points behind the group leader and behind the team just above."""
    return results.points_gap_to_leader(_matches(spark, tables))


def data_freshness(spark: SparkSession, tables: str) -> DataFrame:
    """When each table last received rows per competition, and how far snapshots trail results."""
    return matches.data_freshness(_matches(spark, tables), _table(spark, tables, "standings_snapshot"),
                                  _table(spark, tables, "dim_scorers"))


def team_season_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per team and season: results, computed and stored position, and top scorer."""
    return summary.team_season_summary(_matches(spark, tables), _table(spark, tables, "dim_teams"),
                                       _table(spark, tables, "standings_snapshot"),
                                       _table(spark, tables, "dim_scorers"))


# ---------------------------------------------------------------- season tables in time

def head_to_head_table(spark: SparkSession, tables: str) -> DataFrame:
    """Season tables in which teams level on points are ranked by their own meetings first."""
    return season.head_to_head_table(_table(spark, tables, "fact_matches"))


def restated_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Rows of past days' season tables that changed when late or corrected results became known."""
    return season.restated_tables(_table(spark, tables, "fact_matches"), _checked(spark, tables))


def season_table_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Season table rows that each load run changed, corrected results taken back."""
    checked = _checked(spark, tables).checkpoint()
    return season_tables.update_season_tables(_table(spark, tables, "fact_matches"), checked, fresh_subdir(spark, "season-tables"))


# ---------------------------------------------------------------- watching the feed

def schedule_clashes(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of matches that book the same team or referee at overlapping times."""
    return clashes.schedule_clashes(_checked(spark, tables))


def duplicate_teams(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of team ids that seem to be one team, despite different spellings."""
    return duplicates.duplicate_teams(_table(spark, tables, "dim_teams"), _checked(spark, tables))


def api_format_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Keys of the API's responses that appeared, vanished or changed type since the previous run."""
    return formats.api_format_changes(_feed(spark, tables))


def scoring_turning_points(spark: SparkSession, tables: str) -> DataFrame:
    """Months in which each competition's scoring level changed lastingly, and the level in between."""
    return turning_points.scoring_turning_points(_table(spark, tables, "fact_matches"))
