"""Tests that compaction compares and shuffles only rows with potentially duplicate ids. All rows are synthetic."""

import math

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import collect_set

from tests.support.builders import create_df, game, build_report, write_dataset
from tests.support.compare import (
    assert_rows_equal,
    get_final_plan,
    collect_sorted_tuples,
)
from touchline import settings
from touchline.operators import merging
from touchline.plans.maintenance import Compaction, compact
from touchline.sources.store import Store


def test_reports_with_unique_ids_are_not_compared_or_shuffled(
    spark, store, tmp_path, monkeypatch
):
    source = Store(spark, str(tmp_path / "source"))
    compared_ids = []
    split_conflicts = merging.split_conflicts
    for team_id in ("a1", "b1"):
        rows = [
            build_report("twice", "c1"),
            *(build_report(f"{i}", team_id) for i in range(50)),
        ]
        create_df(spark, "game_reports", rows).coalesce(1).write.mode("append").parquet(
            source.game_reports.path
        )

    def spy_split_conflicts(df, *args):
        compared_ids.extend(collect_sorted_tuples(df, "id"))
        return split_conflicts(df, *args)

    monkeypatch.setattr(merging, "split_conflicts", spy_split_conflicts)
    assert Compaction("game_reports", 102, 1, 0, 101) in compact(source, store)
    assert compared_ids == [("twice_c1",)] * 2
    teams_by_file_df = (
        store.game_reports.read()
        .groupBy("_metadata.file_name")
        .agg(collect_set("team_id").alias("teams"))
    )
    assert collect_sorted_tuples(teams_by_file_df, "teams") == [
        (["a1"],),
        (["b1"],),
        (["c1"],),
    ]


def test_append_skips_sort_when_table_has_no_sort_order(spark, store, monkeypatch):
    appended_dfs = []
    write_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda self, path: appended_dfs.append(self._df) or write_parquet(self, path),
    )
    assert (
        store.game_reports.append_new(
            create_df(
                spark,
                "game_reports",
                [build_report("c1", "a1"), build_report("c1", "b1")],
            )
        )
        == 2
    )
    assert "Sort" not in get_final_plan(appended_dfs[0])


def test_hot_id_versions_are_distributed_across_tasks_before_final_aggregation(spark):
    games_df = create_df(spark, "games", [game("hot", day) for day in range(100)] * 2)
    _, conflicts_df = merging.split_conflicts(
        games_df, create_df(spark, "games", [game("hot")])
    )
    assert conflicts_df.count() == 100
    plan = get_final_plan(conflicts_df)
    assert (
        plan[: plan.index("Exchange hashpartitioning(_mark")].count("HashAggregate")
        == 2
    )


@pytest.mark.parametrize("filter_words", [1, 1_000_000], ids=["crowded", "roomy"])
def test_compacts_null_duplicate_and_hot_ids_with_any_bloom_filter_size(
    spark, store, tmp_path, configure, filter_words
):
    configure(settings.KEY_FILTER_WORDS_CONF, filter_words)
    retained = {
        "teams": [
            {"id": None, "name": "A"},
            {"id": "", "name": ""},
            {"id": "a1", "name": None},
        ],
        "game_reports": [
            build_report("c1", "a1", xg=math.nan, shots=None),
            build_report("c1", "b1", id=None),
        ],
        "games": [game(f"{i}", gameweek=None) for i in range(300)],
    }
    quarantined = {
        "teams": [{"id": None, "name": "B"}, {"id": "a1", "name": "A"}],
        "game_reports": [
            build_report("c2", "a1", shots=None),
            build_report("c2", "a1", passes=None),
        ],
        "games": [game(None, day) for day in range(100)],
    }
    duplicates = {
        "teams": quarantined["teams"],
        "game_reports": retained["game_reports"][:1] * 100,
        "games": retained["games"][:20],
    }
    inputs = {
        name: retained[name] + quarantined[name] + duplicates[name] for name in retained
    }
    expected_counts = [
        Compaction(
            name,
            *(len(rows[name]) for rows in (inputs, duplicates, quarantined, retained)),
        )
        for name in retained
    ]
    assert (
        compact(Store(spark, write_dataset(tmp_path / "source", **inputs)), store)
        == expected_counts
    )
    for name, table in store.tables().items():
        assert_rows_equal(table.read(), retained[name])
        assert_rows_equal(
            store.quarantine(f"conflicting_{name}").read(), quarantined[name]
        )
