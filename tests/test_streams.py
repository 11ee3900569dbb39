"""Streaming queries return the same result regardless of the arrival order of their increments."""

import datetime

import pytest
from pyspark.sql import DataFrameWriter

from tests.support.builders import (
    START_TIME,
    create_df,
    game,
    match,
    pages,
    build_staged_row,
    write_dataset,
)
from tests.support.compare import (
    assert_matches_sql,
    list_files,
    get_final_plan,
    collect_sorted_tuples,
)
from touchline.streaming import ledgers, queries


@pytest.fixture(params=["-{}", "hash({}, 1)"], ids=["reversed", "shuffled"])
def other_order(request, monkeypatch) -> None:
    for name, order_expr in queries.ARRIVAL_ORDER.items():
        monkeypatch.setitem(
            queries.ARRIVAL_ORDER, name, request.param.format(order_expr)
        )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.stream_current_calendar, "current_calendar"),
        (queries.stream_game_page_pairs, "game_page_pairs"),
        (queries.stream_league_table, "league_totals"),
    ],
)
def test_result_is_independent_of_arrival_order(
    spark, open_folder, other_order, query, statement
):
    data_dir = open_folder("awkward").path
    assert_matches_sql(query(spark, data_dir), data_dir, statement)


@pytest.fixture
def latest_first(tmp_path, monkeypatch) -> str:
    """Write three runs that arrive in reverse order. Game b has no score in run 3, and game c is already stored."""
    rows = [
        build_staged_row(10 * run_id + index, game_id, run_id=run_id)
        for run_id in (1, 2, 3)
        for index, game_id in enumerate("abc")
    ]
    rows[7]["score"] = None
    monkeypatch.setitem(queries.ARRIVAL_ORDER, "calendar_rows", "-run_id")
    return write_dataset(tmp_path, calendar_rows=rows, games=[game("c")])


def test_new_game_comes_from_first_increment_with_valid_row(spark, latest_first):
    assert collect_sorted_tuples(
        queries.stream_new_games(spark, latest_first), "id", "row_id"
    ) == [("a", 30), ("b", 21)]


def test_late_row_with_lower_id_only_updates_first_staged_at(spark, latest_first):
    current_rows = collect_sorted_tuples(
        queries.stream_current_calendar(spark, latest_first),
        "id",
        "row_id",
        "first_staged_at",
    )
    first_run_time = START_TIME + datetime.timedelta(days=3)
    assert current_rows == [
        ("a", 30, first_run_time),
        ("b", 21, first_run_time),
        ("c", 32, first_run_time),
    ]


def test_micro_batch_joins_use_aqe_for_skew_handling(spark, latest_first, monkeypatch):
    plans = []
    monkeypatch.setattr(
        ledgers.NewGameDeduplicator,
        "load",
        lambda _, df: plans.append(get_final_plan(df.join(df, "id"))),
    )
    queries.stream_new_games(spark, latest_first)
    assert len(plans) == 3 and all("AdaptiveSparkPlan" in plan for plan in plans)


def test_reloading_batch_is_idempotent(spark, store, tmp_path):
    deduplicator = ledgers.NewGameDeduplicator(store.games, str(tmp_path))
    batch = [build_staged_row(1, "a")] * 2
    deduplicator.load(create_df(spark, "calendar_rows", batch))
    files_before = list_files(tmp_path)
    deduplicator.load(create_df(spark, "calendar_rows", batch))
    assert list_files(tmp_path) == files_before
    assert deduplicator.table.read().count() == 1


class ReplaysPrepared(Exception):
    """Raised to abort a query once its replays are written. The replays are available in ``args``."""


@pytest.mark.parametrize(
    "query",
    [
        queries.stream_capture_health,
        queries.stream_weekly_ingest,
        queries.stream_page_ingest,
    ],
)
def test_pages_are_split_into_increments_without_sorting(
    spark, tmp_path, monkeypatch, query
):
    def abort_with_replays(_, replays):
        raise ReplaysPrepared(*replays)

    monkeypatch.setattr(queries, "run_replays", abort_with_replays)
    monkeypatch.setattr(
        DataFrameWriter,
        "partitionBy",
        lambda *_: pytest.fail("A partitioned write sorts its rows."),
    )
    with pytest.raises(ReplaysPrepared) as exc_info:
        query(spark, write_dataset(tmp_path, match_pages=pages(*[match()] * 6)))
    schedule_replay, match_replay = exc_info.value.args
    assert not list_files(schedule_replay.folder)
    pending_df = spark.read.parquet(f"{match_replay.folder}/due")
    assert collect_sorted_tuples(pending_df, "page_id", "increment") == [
        (1, 0),
        (2, 0),
        (3, 1),
        (4, 1),
        (5, 2),
        (6, 2),
    ]
