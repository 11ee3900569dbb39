"""CLI tests, from importing a directory of HTML files to querying a league table. All pages are synthetic."""

import inspect

import pytest

from tests.support.builders import (
    SEASON,
    fixture,
    match,
    create_pages_df,
    build_schedule_page,
    write_dataset,
)
from tests.support.compare import collect_sorted_tuples
from touchline import cli
from touchline.sources import page_files


def test_end_to_end_from_html_files_to_league_table(spark, tmp_path, capsys):
    def run_cli(*arguments: object) -> str:
        cli.main([*map(str, arguments), "--data", str(tmp_path / "data")])
        return capsys.readouterr().out.strip()

    pages_by_table = {
        "schedule_pages": [
            build_schedule_page(
                fixture(), fixture("c2", week="2"), fixture("c3", week="3")
            )
        ],
        "match_pages": [match(), match("c2", scores=("0", "0")), match("c3")],
    }
    for table, rows in pages_by_table.items():
        page_files.export_pages(create_pages_df(spark, *rows), str(tmp_path / table))
        assert run_cli("import-pages", tmp_path / table, table) == str(len(rows))
    assert (
        run_cli("update", "9,11", SEASON, 1)
        == "LoadCounts(new_games=1, teams=2, game_reports=2, games=1)"
    )
    assert (
        run_cli("backfill", tmp_path / "backfill", "--max-gameweek", 2)
        == "Progress(committed=1, batches=1)"
    )
    run_cli("ingest", tmp_path / "ingest")
    assert "rejects" in run_cli("quarantine")
    run_cli("query", "league_table", "--output", tmp_path / "table")
    table = spark.read.parquet(str(tmp_path / "table"))
    assert collect_sorted_tuples(table, "place", "team_name", "points") == [
        (1, "Team a1", 7),
        (2, "Team b1", 1),
    ]


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["9", "2023"], "'2023' is not valid in seasons"),
        (["9", SEASON, "--strict"], "bad_schedule"),
    ],
)
def test_rejected_update_exits_with_error_message(
    spark, tmp_path, arguments, complaint
):
    with pytest.raises(SystemExit, match=complaint):
        cli.main(["update", *arguments, "--data", write_dataset(tmp_path)])


@pytest.mark.parametrize(
    "line",
    [
        "serve-requests",
        "weekly --step store_teams",
        "load-staged",
        "repair",
        "compact to",
    ]
    + ["backfill at --commits 3", "load-players", "retract", "archive to"],
)
def test_parsed_arguments_match_command_signature(line):
    arguments = vars(cli.build_parser().parse_args(line.split()))
    assert {*inspect.signature(arguments["method"]).parameters} ^ {*arguments} == {
        "self",
        "method",
        "data",
        "store",
    }
