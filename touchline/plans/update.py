"""Incremental update that loads new data for the requested competitions and seasons."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from touchline.operators import requests, schedules
from touchline.operators.keys import look_up
from touchline.operators.requests import Scope
from touchline.plans import loading, preflight
from touchline.plans.loading import LoadCounts
from touchline.runtime import run_concurrently, materialize
from touchline.schemas import SEASON_KEY
from touchline.sources.store import Store


class UpdateRefused(ValueError):
    """Raised before any write when a strict update finds an invalid argument, page or game."""

    def __init__(self, request_id: int, outcome: str):
        super().__init__(f"Request {request_id} cannot be loaded: {outcome}")
        self.request_id = request_id
        self.outcome = outcome


def update(
    store: Store,
    schedule_pages: DataFrame,
    match_pages: DataFrame,
    competition_ids: Sequence[int | str],
    seasons: Sequence[str],
    max_gameweek: int | str | None = None,
    strict: bool = False,
) -> LoadCounts:
    """Run ``update_all`` for a single request."""
    request = requests.build_single_request(
        store.spark, competition_ids, seasons, max_gameweek
    )
    return update_all(store, request, schedule_pages, match_pages, strict)


def update_all(
    store: Store,
    load_requests: DataFrame,
    schedule_pages: DataFrame,
    match_pages: DataFrame,
    strict: bool = False,
) -> LoadCounts:
    """Process a table of requests in one pass. A game covered by multiple requests is loaded once.

    Invalid requests, pages and rows are quarantined and the rest is loaded. A ``strict`` update
    reads only each schedule's latest clean capture, and raises ``UpdateRefused`` before any write
    unless every request passes ``preflight.outcomes``.
    """
    expanded_requests = requests.expand_requests(load_requests)
    gameweek_caps = materialize(requests.get_max_gameweek_caps(expanded_requests))
    if strict:
        checked_captures = preflight.get_current_schedules(
            load_requests, schedule_pages
        )
        _raise_on_failure(
            preflight.outcomes(
                load_requests, checked_captures, match_pages, store.games.read()
            )
        )
    else:
        checked_captures = schedules.check(
            schedules.filter_requested_captures(schedule_pages, gameweek_caps)
        )
    captures_with_caps = look_up(checked_captures, gameweek_caps, SEASON_KEY, "inner")
    counts, _ = run_concurrently(
        store.spark,
        lambda: _load(store, captures_with_caps, col("max_gameweek"), match_pages),
        lambda: store.quarantine("requests").append_new(
            requests.find_invalid_items(load_requests)
        ),
    )
    return counts


def load_captured(
    store: Store,
    schedule_pages: DataFrame,
    match_pages: DataFrame,
    scope: Scope = Scope(),
) -> LoadCounts:
    """Load every captured season in ``scope`` without a request. Can also be used to bootstrap a new store."""
    return _load(
        store,
        schedules.check(schedules.captures(schedule_pages, scope)),
        scope.max_gameweek,
        match_pages,
    )


def _load(
    store: Store,
    checked_captures: DataFrame,
    max_gameweek: int | Column,
    match_pages: DataFrame,
) -> LoadCounts:
    return loading.process_new_games(
        store,
        checked_captures,
        max_gameweek,
        lambda new_games: loading.load_games(store, new_games, match_pages),
    )


def _raise_on_failure(outcomes: DataFrame) -> None:
    failure = (
        outcomes.where(~col("outcome").isin(*preflight.PASSING_OUTCOMES))
        .orderBy("request_id")
        .first()
    )
    if failure:
        raise UpdateRefused(failure["request_id"], failure["outcome"])
