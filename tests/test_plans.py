"""Test Spark execution plans: column pruning, filter pushdown, shuffles and where intermediate results are stored."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.support.builders import (
    SEASON,
    create_arrow_table,
    fixture,
    create_df,
    game,
    match,
    create_pages_df,
    pages,
    build_request,
    build_schedule_page,
    build_staged_row,
    write_dataset,
)
from tests.support.compare import (
    list_files,
    get_final_plan,
    get_join_row_counts,
    collect_sorted_tuples,
)
from touchline import runtime, schemas
from touchline.analytics import queries as analytics
from touchline.operators import calendars, schedules
from touchline.operators import queries as operators
from touchline.operators.requests import Scope
from touchline.plans import preflight, update
from touchline.quality import queries as quality
from touchline.sources import page_files
from touchline.sources.pages import PageTable
from touchline.sources.tables import read_table, read_tables
from touchline.steps import requests as request_steps
from touchline.steps import storing


@pytest.fixture
def data_dir(open_folder, configure, monkeypatch) -> str:
    """Return a small dataset's path, disabling auto-broadcast and small-input repartitioning to mimic large-scale plans."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 10_000)
    monkeypatch.setattr(runtime, "ROW_GROUP_BYTES", 0)
    return open_folder("sf0.001").path


@pytest.mark.parametrize(
    "query",
    [
        operators.html_table_rows,
        operators.html_table_cells,
        operators.listing_endpoints,
        operators.zip_by_position,
        operators.footer_totals,
        operators.keeper_totals,
        quality.footer_player_reconciliation,
    ],
)
def test_pages_are_parsed_once_without_shuffle(spark, data_dir, query):
    plan = get_final_plan(query(spark, data_dir))
    assert plan.count("MapInArrow") == 1
    assert "Exchange" not in plan


def test_scope_filter_is_pushed_down_to_schedule_pages_scan(spark, data_dir):
    captures_df = schedules.captures(
        read_table(spark, data_dir, "schedule_pages"), Scope([9])
    )
    plan = get_final_plan(schedules.calendar(schedules.check(captures_df)))
    assert "StringStartsWith(url,https://stats.example/en/comps/9/)" in plan
    assert "Exchange" not in plan


def test_match_pages_are_filtered_by_broadcast_join_before_parsing(spark, data_dir):
    plan = get_final_plan(operators.read_staged_attempts(spark, data_dir))
    pre_parse_plan = re.search(r"(?s)MapInArrow(.*?)FileScan", plan)[1]
    assert "BroadcastHashJoin" in pre_parse_plan
    assert "Exchange" not in pre_parse_plan


def spy_on_calls(monkeypatch, module, name: str) -> list[DataFrame]:
    """Patch a function and return a list that records the first argument of each subsequent call."""
    calls, original = [], getattr(module, name)
    monkeypatch.setattr(
        module, name, lambda df, *args: calls.append(df) or original(df, *args)
    )
    return calls


def corrupt_html_column(path: Path) -> None:
    """Corrupt a Parquet file's html column so that reading it fails while the other columns stay readable."""
    chunk = (
        pq.read_metadata(path).row_group(0).column(schemas.PAGES.names.index("html"))
    )
    with path.open("r+b") as file:
        file.seek(chunk.dictionary_page_offset or chunk.data_page_offset)
        file.write(b"\xff" * chunk.total_compressed_size)


def test_update_reads_html_only_from_files_with_matching_pages(
    spark, store, tmp_path, configure, monkeypatch
):
    captures = {
        "schedule_pages": [
            build_schedule_page(fixture("c3")),
            *(build_schedule_page(season=f"{year}") for year in range(2020, 2026)),
        ],
        "match_pages": [
            match("c3"),
            *(match(f"{game_id}") for game_id in ("b0", "c1", "c2", "c4", "c5", "d0")),
        ],
    }
    for name, (target_page, *other_pages) in captures.items():
        (tmp_path / f"{name}.parquet").mkdir()
        for file_index, file_pages in enumerate(
            [[target_page, other_pages[0]], other_pages[1::2], other_pages[2::2]]
        ):
            path = tmp_path / f"{name}.parquet" / f"{file_index}.parquet"
            pq.write_table(
                create_arrow_table(name, pages(*file_pages, first_id=10 * file_index)),
                path,
            )
            if file_index:
                corrupt_html_column(path)
    configure("spark.sql.maxMetadataStringLength", 10_000)
    check_inputs = spy_on_calls(monkeypatch, schedules, "check")
    assert (
        update.update(
            store, *read_tables(spark, str(tmp_path), *captures), [9], [SEASON]
        ).games
        == 1
    )
    assert "StringStartsWith(url,https://stats.example/en/comps/9/)" in get_final_plan(
        check_inputs[0]
    )

    archive = PageTable(spark, str(tmp_path / "match_pages.parquet"))
    assert collect_sorted_tuples(
        archive.captures_of(create_pages_df(spark, match("c3"))), "url", "html"
    ) == [match("c3")]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        archive.read().collect()


def test_import_does_not_shuffle_html(spark, data_dir, tmp_path):
    page_files.export_pages(
        create_pages_df(spark, match("c1"), match("c2")), str(tmp_path)
    )
    (tmp_path / "html" / "2.html").write_text(
        "Corrupted on purpose, so that reading it would fail."
    )
    manifest_df = page_files.read_manifest(spark, str(tmp_path)).where("page_id = 1")
    plan = get_final_plan(
        page_files.read_pages(
            PageTable(spark, str(tmp_path)).clustered(manifest_df, 1), str(tmp_path)
        )
    )
    assert "Exchange" not in plan.partition("MapInArrow")[0]


def test_page_lookup_uses_skew_join_for_hot_url(spark, data_dir, tmp_path, configure):
    for name in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        configure(f"spark.sql.adaptive.{name}", "1k")
    write_dataset(tmp_path, load_requests=[build_request(1)])
    captures_df = create_pages_df(spark, *[build_schedule_page()] * 3000).repartition(4)
    assert (
        PageTable(spark, str(tmp_path / "schedule_pages.parquet")).prepare_unseen(
            captures_df
        )()
        == 3000
    )
    assert "skew=true" in get_final_plan(
        request_steps.page_lookup(spark, str(tmp_path))
    )


def test_season_filter_is_pushed_down_to_games_scan(spark, data_dir):
    assert re.search(
        r"PushedFilters: \[[^\n]*In\(season",
        get_final_plan(storing.stored_game_ids(spark, data_dir)),
    )


def test_materializes_only_stored_games_matching_staged_rows(
    spark, data_dir, monkeypatch
):
    materialized_dfs = spy_on_calls(monkeypatch, calendars, "materialize")
    staged_df = create_df(
        spark,
        "calendar_rows",
        [
            build_staged_row(1, "1"),
            build_staged_row(2, "2", run_id=2, competition_id=11),
        ],
    )
    stored_df = create_df(spark, "games", [game(str(i)) for i in range(500)])
    assert collect_sorted_tuples(
        calendars.find_new_rows_per_run(staged_df, stored_df), "id"
    ) == [("2",)]
    assert max(df.count() for df in materialized_dfs) == 2


def test_preflight_avoids_join_fan_out_between_requests_and_new_games(spark, data_dir):
    requests_df = create_df(
        spark,
        "load_requests",
        [
            build_request(gameweek, max_gameweek=str(gameweek))
            for gameweek in range(1, 21)
        ],
    )
    schedule_pages_df = create_pages_df(
        spark, build_schedule_page(*(fixture(f"{i:x}") for i in range(100)))
    )
    current_df = preflight.get_current_schedules(requests_df, schedule_pages_df)
    stored_df = create_df(spark, "games", [])
    outcomes_df = preflight.outcomes(
        requests_df, current_df, create_pages_df(spark), stored_df
    )
    assert set(collect_sorted_tuples(outcomes_df, "outcome", "new_games")) == {
        ("bad_game", 100)
    }
    assert 0 < max(get_join_row_counts(outcomes_df)) <= 100


def test_approx_hot_urls_reads_only_url_column(spark, data_dir):
    assert set(
        re.findall(
            r"ReadSchema: (\S+)",
            get_final_plan(quality.approx_hot_urls(spark, data_dir)),
        )
    ) == {"struct<url:string>"}


def test_read_played_games_shuffles_each_table_once(spark, data_dir):
    assert (
        get_final_plan(analytics.read_played_games(spark, data_dir)).count("Exchange")
        == 2
    )


def test_intermediate_results_are_written_to_configured_shared_dir(spark, shared_dir):
    files_before = list_files(shared_dir)
    materialized_df = runtime.materialize(spark.range(3))
    assert list_files(shared_dir) - files_before
    assert materialized_df.count() == 3
    assert runtime.new_scratch_dir(spark, "test").startswith(shared_dir)
