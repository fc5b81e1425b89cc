"""Every league report equals its reference SQL run by DuckDB over the same stored tables."""

from __future__ import annotations

import pytest

from leaguehouse import jobs
from leaguehouse.operators import (flatten, incremental, matches, preview, quality, results, scorers, standings,
                                   summary)
from leaguehouse.plans import upsert
from leaguehouse.sources import feed
from tests.conftest import assert_same_rows, data_dir, duck

CASES = {
    "team_match_view": results.TEAM_MATCH_VIEW_SQL,
    "home_away_performance": results.HOME_AWAY_PERFORMANCE_SQL,
    "team_performance": results.TEAM_PERFORMANCE_SQL,
    "team_performance_by_matchday": results.TEAM_PERFORMANCE_BY_MATCHDAY_SQL,
    "recent_form": results.RECENT_FORM_SQL,
    "form_table": results.FORM_TABLE_SQL,
    "longest_streaks": results.LONGEST_STREAKS_SQL,
    "clean_sheets": results.CLEAN_SHEETS_SQL,
    "comebacks": results.COMEBACKS_SQL,
    "rest_days": results.REST_DAYS_SQL,
    "head_to_head": results.HEAD_TO_HEAD_SQL,
    "home_advantage_trend": results.HOME_ADVANTAGE_TREND_SQL,
    "filter_leagues": matches.FILTER_LEAGUES_SQL,
    "filter_league_teams": matches.FILTER_LEAGUE_TEAMS_SQL,
    "scoring_trends_by_matchday": matches.SCORING_TRENDS_BY_MATCHDAY_SQL,
    "scoring_trends_by_month": matches.SCORING_TRENDS_BY_MONTH_SQL,
    "scoring_trends_by_weekday": matches.SCORING_TRENDS_BY_WEEKDAY_SQL,
    "compare_leagues": matches.COMPARE_LEAGUES_SQL,
    "scoreline_frequency": matches.SCORELINE_FREQUENCY_SQL,
    "biggest_wins": matches.BIGGEST_WINS_SQL,
    "season_progress": matches.SEASON_PROGRESS_SQL,
    "load_lag": matches.LOAD_LAG_SQL,
    "multi_matchday_dates": matches.MULTI_MATCHDAY_DATES_SQL,
    "referee_workload": matches.REFEREE_WORKLOAD_SQL,
    "shared_teams": matches.SHARED_TEAMS_SQL,
    "orphan_team_refs": matches.ORPHAN_TEAM_REFS_SQL,
    "current_standings": standings.CURRENT_STANDINGS_SQL,
    "standings_top_n": standings.STANDINGS_TOP_N_SQL,
    "standings_movement": standings.STANDINGS_MOVEMENT_SQL,
    "standings_consistency": standings.STANDINGS_CONSISTENCY_SQL,
    "standings_vs_results": standings.STANDINGS_VS_RESULTS_SQL,
    "top_scorers": scorers.TOP_SCORERS_SQL,
    "top_assisters": scorers.TOP_ASSISTERS_SQL,
    "scorer_progression": scorers.SCORER_PROGRESSION_SQL,
    "scorer_team_share": scorers.SCORER_TEAM_SHARE_SQL,
    "points_gap_to_leader": results.POINTS_GAP_TO_LEADER_SQL,
    "data_freshness": matches.DATA_FRESHNESS_SQL,
    "team_season_summary": summary.TEAM_SEASON_SUMMARY_SQL,
    "payload_checks": feed.PAYLOAD_CHECKS_SQL,
    "landed_payload_scan": feed.LANDED_PAYLOAD_SCAN_SQL,
    "payload_dedup": feed.PAYLOAD_DEDUP_SQL,
    "latest_payload_per_endpoint": feed.LATEST_PAYLOAD_PER_ENDPOINT_SQL,
    "flatten_teams": flatten.FLATTEN_TEAMS_SQL,
    "flatten_matches": flatten.FLATTEN_MATCHES_SQL,
    "flatten_standings": flatten.FLATTEN_STANDINGS_SQL,
    "flatten_scorers": flatten.FLATTEN_SCORERS_SQL,
    "date_dimension": flatten.DATE_DIMENSION_SQL,
    "date_dimension_merged": flatten.DATE_DIMENSION_MERGED_SQL,
    "key_checks": quality.KEY_CHECKS_SQL,
    "new_records": incremental.NEW_RECORDS_SQL,
    "run_competition_status": quality.RUN_COMPETITION_STATUS_SQL,
    "match_history": upsert.MATCH_HISTORY_SQL,
    "match_preview": preview.MATCH_PREVIEW_SQL,
    "snapshot_guard": incremental.SNAPSHOT_GUARD_SQL,
    "stale_scheduled_matches": upsert.STALE_SCHEDULED_MATCHES_SQL,
    "team_attribute_changes": upsert.TEAM_ATTRIBUTE_CHANGES_SQL,
    "constraint_checks": quality.CONSTRAINT_CHECKS_SQL,
    "upsert_matches": upsert.UPSERT_MATCHES_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, name, scale):
    folder = f"{data_dir()}/{scale}"
    df = getattr(jobs, name)(spark, folder)
    expected = duck(CASES[name], folder)
    assert_same_rows([tuple(r) for r in df.collect()], expected)
