"""Tests for the store tables that loads write to."""

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import assert_true, col

from tests.support.builders import create_arrow_table, create_df, game, write_dataset
from tests.support.compare import list_files, collect_sorted_tuples
from touchline import schemas
from touchline.operators.requests import Scope
from touchline.sources import files, tables
from touchline.sources.store import Store


def teams(spark, **names):
    return create_df(
        spark,
        "teams",
        [{"id": team_id, "name": name} for team_id, name in names.items()],
    )


def test_missing_table_reads_as_empty_and_is_not_created_by_empty_append(spark, store):
    assert store.games.read().schema == schemas.GAMES_SCHEMA
    assert store.games.in_scope(Scope([9], ["2023"])).isEmpty()
    assert store.teams.append_new(teams(spark)) == 0
    assert not list_files(store.root)


def test_unreadable_table_raises(spark, tmp_path):
    (tmp_path / "teams.parquet").write_text(
        "Made up for the test: this is no Parquet file."
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        Store(spark, str(tmp_path)).teams.append_new(teams(spark, a="A"))


@pytest.mark.parametrize(
    "small_table_bytes", [0, tables.SMALL_TABLE_BYTES], ids=["large", "small"]
)
def test_appends_only_new_keys(spark, store, monkeypatch, small_table_bytes):
    monkeypatch.setattr(tables, "SMALL_TABLE_BYTES", small_table_bytes)
    assert store.teams.append_new(teams(spark, a="A", b="B")) == 2
    assert store.teams.append_new(teams(spark, b="Renamed", c="C")) == 1
    files_before = list_files(store.root)
    assert store.teams.append_new(teams(spark, a="A", c="C")) == 0
    assert list_files(store.root) == files_before
    assert collect_sorted_tuples(store.teams.read()) == [
        ("a", "A"),
        ("b", "B"),
        ("c", "C"),
    ]
    assert ("b", "B") in collect_sorted_tuples(
        store.teams.around(teams(spark, b="").select("id"))
    )


def test_writing_to_copy_does_not_modify_source(spark, tmp_path):
    source_dir = write_dataset(tmp_path, teams=[{"id": "a", "name": "A"}] * 2)
    files_before = list_files(source_dir)
    store_copy = Store.copy_of(spark, source_dir)
    store_copy.teams.append_new(teams(spark, a="Renamed", b="B"))
    assert collect_sorted_tuples(store_copy.teams.read()) == [
        ("a", "A"),
        ("a", "A"),
        ("b", "B"),
    ]
    assert list_files(source_dir) == files_before


def test_uncommitted_files_from_interrupted_write_are_never_published(spark, store):
    store.teams.append_new(teams(spark, a="A"))
    (data_file,) = (
        path for path in list_files(store.root) if path.suffix == ".parquet"
    )
    task_temp_dir = data_file.parent / "_temporary" / "0" / "task_0"
    task_temp_dir.mkdir(parents=True)
    shutil.copy(data_file, task_temp_dir)
    store.teams.prepare(teams(spark, c="Written aside, but never appended"))
    store.teams.append_new(teams(spark, b="B"))
    for df in (store.teams.read(), spark.read.parquet(store.teams.path)):
        assert collect_sorted_tuples(df) == [("a", "A"), ("b", "B")]


def test_interrupted_file_to_directory_conversion_loses_no_data(
    spark, tmp_path, monkeypatch
):
    table = Store(
        spark, write_dataset(tmp_path, teams=[{"id": "a", "name": "A"}])
    ).teams
    original_move = files.move

    def fail_on_second_move(session, path: str, new_path: str) -> None:
        if new_path == table.path:
            raise InterruptedError
        original_move(session, path, new_path)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(files, "move", fail_on_second_move)
        table.append_new(teams(spark, b="B"))
    assert table.append_new(teams(spark, a="Renamed", b="B")) == 1
    assert collect_sorted_tuples(spark.read.parquet(table.path)) == [
        ("a", "A"),
        ("b", "B"),
    ]


def test_append_preserves_existing_partition_layout(spark, store):
    create_df(spark, "games", [game("a")]).write.partitionBy(
        "competition_id", "season"
    ).parquet(store.games.path)
    assert (
        store.games.append_new(
            create_df(
                spark, "games", [game("a"), game("b", competition_id=11, season="1 %/")]
            )
        )
        == 1
    )
    for df in (store.games.read(), spark.read.parquet(store.games.path)):
        assert collect_sorted_tuples(df, "id", "competition_id", "season") == [
            ("a", 9, "2023-2024"),
            ("b", 11, "1 %/"),
        ]
    assert collect_sorted_tuples(
        store.games.in_scope(Scope([9], ["2023-2024"])), "id"
    ) == [("a",)]


def test_game_strings_round_trip_alongside_externally_written_files(spark, tmp_path):
    (tmp_path / "games.parquet").mkdir()
    pq.write_table(
        create_arrow_table("games", [game("earlier", season="2023")]),
        tmp_path / "games.parquet" / "0.parquet",
    )
    games = Store(spark, str(tmp_path)).games
    seasons = {"00000012": "2023", "1e5": "0007", "7": "été 100%", "8": ""}
    games.append_new(
        create_df(
            spark,
            "games",
            [game(game_id, season=season) for game_id, season in seasons.items()],
        )
    )
    assert dict(collect_sorted_tuples(games.read(), "id", "season")) == seasons | {
        "earlier": "2023"
    }
    assert collect_sorted_tuples(
        games.in_scope(Scope([9], ["2023", "été 100%"])), "id"
    ) == [("00000012",), ("7",), ("earlier",)]


def test_season_read_prunes_files_from_other_years(spark, store):
    rows = [
        game("a"),
        game("b", competition_id=11),
        game("c", season="2023"),
        game("d", season="2019-2020"),
    ]
    store.games.append_new(create_df(spark, "games", rows))
    other_year_files = [
        path for path in list_files(store.root) if path.name.startswith("from2019-")
    ]
    assert other_year_files
    for path in other_year_files:
        path.write_text("Corrupted on purpose, so that reading it would fail.")
    assert collect_sorted_tuples(
        store.games.in_scope(Scope([9], ["2023-2024"])), "id"
    ) == [("a",)]


def test_failed_write_preserves_previous_version(spark, store):
    view = store.view("names", schemas.TEAMS_SCHEMA)
    view.replace(teams(spark, a="A"))
    failing_df = spark.range(100).select(
        col("id").cast("string"), assert_true(col("id") < 99).cast("string")
    )
    with pytest.raises(SparkRuntimeException):
        view.replace(failing_df.toDF("id", "name"))
    assert collect_sorted_tuples(view.read()) == [("a", "A")]
    view.replace(teams(spark, b="B"))
    assert collect_sorted_tuples(view.read()) == [("b", "B")]


def test_upserts_apply_in_order_across_rewrites(spark, tmp_path):
    view = tables.VersionedTable(
        spark, str(tmp_path), schemas.TEAMS_SCHEMA, max_change_sets=2
    )
    assert view.read().isEmpty()
    expected = {}
    for changes in (
        {"a": "1", "b": "1"},
        {"a": "2"},
        {"b": "3", "c": "3"},
        {},
        {"a": "5"},
    ):
        view.upsert(teams(spark, **changes))
        expected |= changes
        assert collect_sorted_tuples(view.read()) == sorted(expected.items())
