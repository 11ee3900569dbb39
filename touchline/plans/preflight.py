"""Read-only checks of whether a strict update would succeed and which pages are missing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    struct,
    when,
)

from touchline import settings
from touchline.functions import addresses
from touchline.operators import calendars, reports, requests, schedules
from touchline.operators.keys import look_up, semi_join, unseen, with_presence
from touchline.runtime import run_concurrently, materialize

PASSING_OUTCOMES = ("ok", "nothing_new")
ARGUMENTS = list(requests.ITEM_PATTERNS)


def check_requested_schedules(
    load_requests: DataFrame, schedule_pages: DataFrame
) -> DataFrame:
    """Validate the captures of the schedules named by valid requests. The result may include other schedules too."""
    return schedules.check(
        schedules.filter_requested_captures(
            schedule_pages, requests.expand_requests(load_requests)
        )
    )


def get_current_schedules(
    load_requests: DataFrame, schedule_pages: DataFrame
) -> DataFrame:
    """Return the latest clean capture of each requested schedule, which represents the page's current state."""
    latest_captures = schedules.get_latest_clean_captures(
        check_requested_schedules(load_requests, schedule_pages)
    )
    return materialize(
        semi_join(latest_captures, requests.expand_requests(load_requests), ["url"])
    )


def outcomes(
    load_requests: DataFrame,
    current_schedules: DataFrame,
    match_pages: DataFrame,
    games: DataFrame,
) -> DataFrame:
    """Validate each request independently against ``current_schedules`` and the stored ``games``.

    The ``outcome`` is the first match among invalid_request, bad_schedule (a schedule has no
    clean capture), nothing_new, bad_game (a new game has invalid ids or no usable match page) and ok.
    Requests with identical arguments are validated only once.
    """
    keyed_requests = load_requests.withColumn("arguments", struct(*ARGUMENTS))
    distinct_requests = keyed_requests.groupBy("arguments").agg(
        F.min("request_id").alias("request_id")
    )
    requested_urls = requests.expand_requests(
        distinct_requests.select("request_id", "arguments.*")
    ).select("request_id", "url", "max_gameweek")
    requested_pages = requested_urls.distinct().join(
        current_schedules.select("url", "page_id"), "url", "left"
    )
    outcome = (
        when(bool_or("unreadable"), "bad_schedule")
        .when(F.sum("new_games") == 0, "nothing_new")
        .when(bool_or("bad"), "bad_game")
        .otherwise("ok")
    )
    outcomes_by_arguments = (
        _compute_request_findings(
            requested_pages, _new_games_by_page(current_schedules, match_pages, games)
        )
        .groupBy("request_id")
        .agg(outcome.alias("outcome"), F.sum("new_games").alias("new_games"))
        .join(distinct_requests, "request_id")
        .drop("request_id")
    )
    return keyed_requests.join(outcomes_by_arguments, "arguments", "left").select(
        "request_id",
        coalesce("outcome", lit("invalid_request")).alias("outcome"),
        when(col("outcome") != "bad_schedule", col("new_games")).alias("new_games"),
    )


def _compute_request_findings(
    requested_pages: DataFrame, new_games: DataFrame
) -> DataFrame:
    """Return partial ``new_games`` counts per request, with flags for ``bad`` games and ``unreadable`` pages.

    Games are pre-aggregated by page and gameweek cap before the join to requests. Only ids listed on multiple pages
    are joined individually, since they must be counted once per request.
    """
    new_games = materialize(new_games)
    new_games = with_presence(
        new_games,
        new_games.groupBy("id").count().where("count > 1").select("id"),
        "shared",
    )
    join_keys = ["page_id", "max_gameweek"]
    gameweek_counts = new_games.groupBy("page_id", "gameweek").agg(
        expr("count_if(NOT shared) own"), expr("min(bad_from) bad_from")
    )
    within_cap = (
        requested_pages.select(join_keys)
        .distinct()
        .join(gameweek_counts, "page_id")
        .where("gameweek <= max_gameweek")
    )
    page_counts = within_cap.groupBy(join_keys).agg(
        expr("sum(own) new_games"), expr("any(bad_from <= max_gameweek) bad")
    )
    page_findings = look_up(requested_pages, page_counts, join_keys).selectExpr(
        "request_id", "new_games", "bad", "page_id IS NULL unreadable"
    )
    shared_games = requested_pages.join(new_games.where("shared"), "page_id").where(
        "gameweek <= max_gameweek"
    )
    shared_counts = shared_games.groupBy("request_id").agg(
        count_distinct("id").alias("new_games")
    )
    return page_findings.fillna(0, "new_games").unionByName(
        shared_counts, allowMissingColumns=True
    )


def _new_games_by_page(
    current_schedules: DataFrame, match_pages: DataFrame, games: DataFrame
) -> DataFrame:
    """For each page and new game id, return the first ``gameweek`` it is listed in and the first with a bad row."""
    new_games = materialize(
        unseen(schedules.calendar(current_schedules, max_gameweek=None), games)
    )
    games_without_page = reports.find_games_without_usable_page(
        new_games, reports.parse_pages_for_games(new_games, match_pages)
    )
    bad_rows = games_without_page.unionByName(
        new_games.where(~calendars.is_loadable())
    ).select("page_id", "pos")
    return (
        with_presence(new_games, bad_rows, "bad")
        .groupBy("page_id", "id")
        .agg(
            F.min("gameweek").alias("gameweek"),
            expr("min(gameweek) FILTER (WHERE bad) AS bad_from"),
        )
    )


def find_pages_to_fetch(
    load_requests: DataFrame,
    schedule_pages: DataFrame,
    staged_rows: DataFrame,
    match_pages: DataFrame,
    games: DataFrame,
) -> DataFrame:
    """Return the URLs that loads still need, each with its failed capture count and last fetch time."""
    spark = load_requests.sparkSession

    def find_schedule_urls() -> DataFrame:
        clean_captures = check_requested_schedules(load_requests, schedule_pages).where(
            schedules.is_clean()
        )
        return unseen(
            requests.expand_requests(load_requests).select("url").distinct(),
            clean_captures,
            ["url"],
        )

    def find_match_urls() -> DataFrame:
        new_games = materialize(
            unseen(calendars.get_first_listings(staged_rows), games)
        )
        pending_games = reports.waiting(
            new_games, reports.read_attempts(new_games, match_pages)
        )
        return pending_games.select(
            addresses.match_url(settings.get_site_url(spark), col("id")).alias("url")
        )

    schedule_urls, match_urls = run_concurrently(
        spark, find_schedule_urls, find_match_urls
    )
    return _with_failed_captures(schedule_urls, schedule_pages, "schedule").unionByName(
        _with_failed_captures(match_urls, match_pages, "match")
    )


def _with_failed_captures(urls: DataFrame, pages: DataFrame, kind: str) -> DataFrame:
    capture_stats = pages.groupBy("url").agg(
        count("*").alias("failed_captures"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return (
        urls.withColumn("kind", lit(kind))
        .join(capture_stats, "url", "left")
        .fillna(0, "failed_captures")
    )
