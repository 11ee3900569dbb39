"""Check each query that can be expressed in SQL against its reference statement in DuckDB."""

import pytest

from tests.support.compare import assert_matches_sql
from touchline.analytics import queries as analytics
from touchline.operators import queries as operators
from touchline.plans import queries as jobs
from touchline.quality import queries as quality
from touchline.steps import requests as request_steps
from touchline.steps import storing as storing_steps
from touchline.streaming import queries as streaming

QUERIES = [
    operators.request_rejects,
    operators.request_grid,
    operators.stored_scope_counts,
    operators.new_games,
    operators.assign_batches,
    operators.load_counts,
    operators.team_name_variants,
    operators.team_name_history,
    jobs.compact_store,
    jobs.upsert_corrected_games,
    quality.store_integrity_audit,
    quality.season_coverage,
    quality.arrival_lag,
    quality.score_reconciliation,
    quality.report_rule_violations,
    quality.report_column_profile,
    analytics.match_results,
    analytics.league_table,
    analytics.standings_by_gameweek,
    analytics.team_season_stats,
    analytics.team_form,
    analytics.head_to_head,
    analytics.team_streaks,
    analytics.home_advantage,
    analytics.expected_points,
    analytics.team_pools,
    analytics.stat_correlations,
    request_steps.split_request_lists,
    request_steps.check_competition_ids,
    request_steps.check_seasons,
    request_steps.check_max_gameweek,
    request_steps.page_urls,
    request_steps.table_ids,
    request_steps.page_scan,
    request_steps.page_lookup,
    storing_steps.scope_filter,
    storing_steps.stored_game_ids,
    storing_steps.stored_team_ids,
    storing_steps.new_rows_by_id,
    storing_steps.games_projection,
    storing_steps.batch_bounds,
    storing_steps.home_away_union,
    storing_steps.distinct_teams,
    storing_steps.check_team_nulls,
    storing_steps.append_teams,
]
STREAMING_QUERIES = {
    "current_calendar": streaming.stream_current_calendar,
    "game_page_pairs": streaming.stream_game_page_pairs,
    "capture_health": streaming.stream_capture_health,
    "league_totals": streaming.stream_league_table,
}


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_batch_query_matches_sql(spark, folder, query):
    assert_matches_sql(query(spark, folder.path), folder.path, query.__name__)


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_streaming_query_matches_sql_across_restarts(spark, folder, name):
    assert_matches_sql(STREAMING_QUERIES[name](spark, folder.path), folder.path, name)
