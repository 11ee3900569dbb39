"""Interrupted, repeated or rejected loads leave the store consistent. All pages are synthetic test data."""

import datetime

import pytest

from tests.support.builders import (
    SEASON,
    build_report_pair,
    fixture,
    create_df,
    game,
    match,
    create_pages_df,
    pages,
    build_player_row,
    build_request,
    build_schedule_page,
    build_staged_row,
    write_dataset,
)
from tests.support.compare import list_files, collect_dicts, collect_sorted_tuples
from touchline import schemas, settings
from touchline.operators import reports
from touchline.plans import loading, maintenance, update, weekly
from touchline.plans import queries as jobs
from touchline.plans.backfill import Backfill, Progress
from touchline.plans.loading import LoadCounts
from touchline.quality import audits
from touchline.sources.store import Store
from touchline.streaming import feeds, ingest


def read_stored_ids(store: Store) -> dict[str, list[str]]:
    return {
        name: [row[0] for row in collect_sorted_tuples(table.read(), "id")]
        for name, table in store.tables().items()
    }


def expected_stored_ids(*game_ids: str) -> dict[str, list[str]]:
    """Return the expected ``read_stored_ids`` result after loading these games between the two default teams."""
    report_ids = sorted(
        f"{game_id}_{team}" for game_id in game_ids for team in ("a1", "b1")
    )
    return {
        "teams": ["a1", "b1"],
        "game_reports": report_ids,
        "games": sorted(game_ids),
    }


def test_update_stores_parsed_page_data(spark, store):
    schedules = create_pages_df(
        spark,
        build_schedule_page(
            fixture(name="Hill &amp; Vale", week="21"), fixture("c2", week="22")
        ),
    )
    matches = create_pages_df(
        spark, match(keepers=(("3", "2", "0.75"), ("1", "1", ""))), match("c2")
    )
    assert update.update(
        store, schedules, matches, [9], [SEASON], 21, strict=True
    ) == LoadCounts(1, 2, 2, 1)
    assert collect_sorted_tuples(store.teams.read()) == [
        ("a1", "Hill & Vale"),
        ("b1", "Team b1"),
    ]
    assert collect_sorted_tuples(store.games.read()) == [
        ("c1", 9, datetime.date(2023, 8, 12), SEASON, 21)
    ]
    columns = "id location goals goals_against possession pens_scored xg pens_conceded gk_saves gk_psxg".split()
    assert collect_sorted_tuples(store.game_reports.read(), *columns) == [
        ("c1_a1", "home", 2, 1, 0.55, 101, 106.0, 142, 3, 0.75),
        ("c1_b1", "away", 1, 2, 1 - 0.55, 201, 206.0, 242, 2, 0.75),
    ]


def test_update_quarantines_invalid_input_and_loads_game_once_page_is_valid(
    spark, store
):
    requests_df = create_df(
        spark,
        "load_requests",
        [build_request(1), build_request(2), build_request(3, seasons="2023")],
    )
    rows = fixture(), fixture("c2"), fixture("c3"), fixture("c4", "a1", "a1")
    unrequested_page = build_schedule_page(competition=8, headers=())
    schedules = create_pages_df(
        spark,
        build_schedule_page(fixture(date="2023-02-30")),
        build_schedule_page(*rows),
        unrequested_page,
    )
    captures = [match(), match("c2", shots="7.0")]
    assert update.update_all(
        store, requests_df, schedules, create_pages_df(spark, *captures)
    ) == LoadCounts(3, 2, 2, 1)
    assert collect_sorted_tuples(store.quarantine("requests").read()) == [
        (3, "seasons", 0, "2023")
    ]
    assert collect_sorted_tuples(
        store.quarantine("schedule_pages").read(), "page_id", "fault"
    ) == [(1, "bad_value")]
    assert collect_sorted_tuples(store.quarantine("schedule_rows").read()) == [
        (2, 3, "away_id", "same_team")
    ]
    assert collect_sorted_tuples(store.quarantine("match_pages").read()) == [
        (2, "c2", "stats_a1_summary", "bad_value")
    ]
    assert collect_sorted_tuples(loading.waiting_games(store)) == [
        ("c2", "rejected"),
        ("c3", "pending"),
    ]

    files_before = list_files(store.root)
    assert update.update_all(
        store, requests_df, schedules, create_pages_df(spark, *captures)
    ) == LoadCounts(2, 0, 0, 0)
    assert list_files(store.root) == files_before

    update.update_all(
        store, requests_df, schedules, create_pages_df(spark, *captures, match("c2"))
    )
    assert read_stored_ids(store) == expected_stored_ids("c1", "c2")
    assert collect_sorted_tuples(loading.waiting_games(store)) == [("c3", "pending")]


@pytest.mark.parametrize(
    ("competitions", "outcome"),
    [(["9.0"], "invalid_request"), ([9, 11], "bad_schedule"), ([9], "bad_game")],
)
def test_strict_update_raises_with_reason_and_writes_nothing(
    spark, store, competitions, outcome
):
    schedules = create_pages_df(spark, build_schedule_page(fixture(), fixture("c2")))
    matches = create_pages_df(spark, match())
    with pytest.raises(update.UpdateRefused, match=outcome):
        update.update(store, schedules, matches, competitions, [SEASON], strict=True)
    assert not list_files(store.root)


def test_backfill_commits_whole_batches_and_resumes_without_schedules(
    spark, store, tmp_path
):
    game_ids = [f"{number:02x}" for number in range(23)]
    later_fixtures = [*map(fixture, game_ids[7:])]
    earlier_fixtures = [*map(fixture, game_ids[:7]), fixture("ff", week="31")]
    unrequested_page = build_schedule_page(fixture(), competition=8)
    schedules = create_pages_df(
        spark,
        build_schedule_page(*later_fixtures),
        build_schedule_page(*earlier_fixtures, season="2023"),
        unrequested_page,
    )
    matches = create_pages_df(spark, *map(match, [*game_ids, "ff", "c1"]))
    backfill_dir = str(tmp_path / "backfill")
    progress = Backfill(store, backfill_dir).run(
        schedules, matches, [9], ["2023", SEASON], 30, stop_after=1
    )
    assert progress == Progress(1, 3)
    assert read_stored_ids(store) == expected_stored_ids(*game_ids[:10])
    assert (
        Backfill(store, backfill_dir)
        .run(create_pages_df(spark), matches, commits=1)
        .finished
    )
    assert read_stored_ids(store) == expected_stored_ids(*game_ids)
    assert collect_sorted_tuples(
        Backfill(store, backfill_dir).progress(), "batch_no", "loaded"
    ) == [(1, 10), (2, 10), (3, 3)]


def test_commit_parses_only_pages_in_its_batches(spark, store, tmp_path, monkeypatch):
    game_ids = [f"{number:02x}" for number in range(15)]
    parsed_ids = []
    original_read_sheets = reports.read_sheets

    def spy_read_sheets(pages_df):
        parsed_ids.append(
            [game_id for (game_id,) in collect_sorted_tuples(pages_df, "game_id")]
        )
        return original_read_sheets(pages_df)

    monkeypatch.setattr(reports, "read_sheets", spy_read_sheets)
    page_dfs = create_pages_df(
        spark, build_schedule_page(*map(fixture, game_ids))
    ), create_pages_df(spark, *map(match, game_ids))
    Backfill(store, str(tmp_path / "backfill")).run(*page_dfs, stop_after=1)
    assert parsed_ids == [game_ids[:10]]
    Backfill(store, str(tmp_path / "backfill")).run(*page_dfs)
    assert parsed_ids == [game_ids[:10], game_ids[10:]]
    assert read_stored_ids(store) == expected_stored_ids(*game_ids)


def test_oversized_character_reference_is_quarantined_in_batch_and_streaming(
    spark, store, tmp_path
):
    captures = [build_schedule_page(fixture())], [
        match(scores=(f"&#{'1' * 5000};", "0"))
    ]
    page_dfs = [create_pages_df(spark, *source_pages) for source_pages in captures]
    update.load_captured(store, *page_dfs)
    streaming_store = Store.empty(spark)
    source_dirs = [str(tmp_path / name) for name in ("schedules", "matches")]
    for df, source_dir in zip(page_dfs, source_dirs):
        df.write.parquet(source_dir)
    job = ingest.PageIngest(streaming_store, str(tmp_path / "ingest"))
    job.start(
        *(
            feeds.read_file_stream(spark, source_dir, schemas.PAGES)
            for source_dir in source_dirs
        )
    ).awaitTermination()
    for target_store in (store, streaming_store):
        assert collect_sorted_tuples(target_store.quarantine("match_pages").read()) == [
            (1, "c1", "scorebox", "bad_value")
        ]


def test_extractions_quarantine_rejects_in_given_store(spark, store, tmp_path):
    data_dir = write_dataset(
        tmp_path / "data",
        schedule_pages=pages(
            build_schedule_page(fixture(week="Final")), build_schedule_page(fixture())
        ),
        match_pages=pages(match(shots="n/a"), match()),
        calendar_rows=[build_staged_row(1, "c1")],
    )
    assert collect_sorted_tuples(
        jobs.season_calendar(spark, data_dir, store=store), "page_id"
    ) == [(2,)]
    assert jobs.extract_game_reports(spark, data_dir, store).count() == 2
    assert collect_sorted_tuples(
        store.quarantine("schedule_pages").read(), "page_id", "fault"
    ) == [(1, "bad_value")]
    assert collect_sorted_tuples(store.quarantine("match_pages").read()) == [
        (1, "c1", "stats_a1_summary", "bad_value")
    ]


def test_annulled_game_retraction_and_player_load_are_idempotent(spark, tmp_path):
    initial_tables = {
        "games": [game("c1"), game("c1"), game("c2")],
        "game_reports": build_report_pair("c1", "a1", "b1"),
    }
    store = Store.copy_of(spark, write_dataset(tmp_path, **initial_tables))
    schedules = create_pages_df(
        spark,
        build_schedule_page(fixture(), fixture("c2")),
        build_schedule_page(fixture(notes="Annulled"), fixture()),
    )
    matches = create_pages_df(
        spark,
        match(
            players=build_player_row("f1", "Ana", shots="", xg="0.5")
            + build_player_row("f1", "Again", shots=9)
        ),
    )
    for expected_appended in (1, 0):
        retained_tables = maintenance.retract_annulled_games(store, schedules)
        assert [
            collect_sorted_tuples(table.read(), "id") for table in retained_tables
        ] == [[("c2",)], []]
        assert (
            collect_sorted_tuples(store.quarantine("struck_games").read(), "id", "note")
            == [("c1", "Annulled")] * 2
        )
        assert loading.load_players(store, matches) == expected_appended
    assert collect_sorted_tuples(
        store.player_reports.read(), "player_name", "shots", "xg", "fouls"
    ) == [("Ana", 0, 0.5, None)]


def test_weekly_steps_are_idempotent_and_postponed_game_loads_later(
    spark, store, tmp_path, configure
):
    captures = [
        build_schedule_page(
            fixture(), fixture("c2", notes="Match Postponed"), fixture("c3", week="22")
        )
    ]
    match_pages = pages(match(), match("c2"), match("c3"))
    data_dir = write_dataset(
        tmp_path / "first", schedule_pages=pages(*captures), match_pages=match_pages
    )
    for step in weekly.STEPS:
        for _ in range(2):
            getattr(weekly.WeeklyJob(store, data_dir), step)()
    assert read_stored_ids(store) == expected_stored_ids("c1")

    schedule_pages = pages(
        *captures, build_schedule_page(fixture(), fixture("c2", date="2025-01-01"))
    )
    data_dir = write_dataset(
        tmp_path / "later", schedule_pages=schedule_pages, match_pages=match_pages
    )
    configure(settings.DATA_DIR_CONF, data_dir)
    configure(settings.STORE_DIR_CONF, store.root)
    assert weekly.main() == 1
    assert read_stored_ids(store) == expected_stored_ids("c1", "c2")


def test_pages_are_joined_across_restarts_and_batch_replay_is_idempotent(
    spark, store, tmp_path
):
    increments = [
        (
            [build_schedule_page(fixture("c1"))],
            [match("c2", shots=""), match("c2"), match("c1", scores=())],
        ),
        (
            [build_schedule_page(fixture("c1", week="9"), fixture("c2"))],
            [match("c1"), match("c2"), match("c3")],
        ),
    ]
    source_dirs = [str(tmp_path / name) for name in ("schedules", "matches")]
    for index, increment in enumerate(increments):
        page_dfs = [
            create_df(spark, "match_pages", pages(*captures, first_id=10 * index))
            for captures in increment
        ]
        for df, source_dir in zip(page_dfs, source_dirs):
            df.write.mode("append").parquet(source_dir)
        job = ingest.PageIngest(store, str(tmp_path / "ingest"))
        job.start(
            *(
                feeds.read_file_stream(spark, source_dir, schemas.PAGES)
                for source_dir in source_dirs
            )
        ).awaitTermination()
    assert read_stored_ids(store) == expected_stored_ids("c1", "c2")
    assert collect_sorted_tuples(job.sources.read()) == [("c1", 0, 10), ("c2", 10, 1)]
    assert collect_sorted_tuples(store.quarantine("match_pages").read(), "page_id") == [
        (0,),
        (2,),
    ]

    files_before = list_files(tmp_path)
    job.load(ingest.parse_pages(*page_dfs))
    assert list_files(tmp_path) == files_before


def test_repair_appends_only_missing_report_and_records_unrepairable_ones(
    spark, tmp_path
):
    initial_tables = {
        "games": [game("c1"), game("c2")],
        "game_reports": build_report_pair("c1", "a1", "b1")[:1],
    }
    store = Store.copy_of(spark, write_dataset(tmp_path, **initial_tables))
    calendar_df = create_df(
        spark,
        "calendar_rows",
        [build_staged_row(row_id, f"c{row_id}") for row_id in (1, 2, 3)],
    )
    for expected_appended in (1, 0):
        assert (
            maintenance.repair_reports(
                store, calendar_df, create_pages_df(spark, match(), match("c3"))
            )
            == expected_appended
        )
    assert read_stored_ids(store)["game_reports"] == ["c1_a1", "c1_b1"]
    assert collect_sorted_tuples(maintenance.missing_reports_table(store).read()) == [
        ("c2", "away"),
        ("c2", "home"),
    ]


def test_compaction_deduplicates_ids_and_is_idempotent(spark, store, open_folder):
    source = Store(spark, open_folder("awkward").path)
    first_results = maintenance.compact(source, store)
    assert maintenance.compact(source, store) == first_results
    violations_df = audits.find_integrity_violations(
        store.games.read(), store.teams.read(), store.game_reports.read()
    )
    assert not {row["fault"] for row in collect_dicts(violations_df)} & {
        "repeated_row",
        "conflicting_rows",
    }
    noop_results = [
        maintenance.Compaction(
            result.table_name, result.rows_after, 0, 0, result.rows_after
        )
        for result in first_results
    ]
    assert maintenance.compact(store, Store.empty(spark)) == noop_results
    with pytest.raises(ValueError, match="new store"):
        maintenance.compact(store, store)
