"""Test model output validity on all datasets, holdout accuracy on the largest dataset, and reproducibility."""

import datetime
import math
import random
from collections import Counter
from operator import itemgetter
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests.support.brute_force import group_rows
from tests.support.builders import (
    build_report_pair,
    create_df,
    game,
    build_report,
    write_dataset,
)
from tests.support.compare import (
    assert_rows_equal,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)
from touchline.analytics.queries import read_played_games
from touchline.models import anomalies, forecasts, imputation, queries, styles
from touchline.schemas import TEAM_SEASON_KEY
from touchline.statements import render_sql

SIDES = ("home", "away")
profile_key = itemgetter(*TEAM_SEASON_KEY)


@pytest.fixture(scope="module")
def large(open_folder):
    return open_folder("sf0.1")


def split_train_test(folder):
    """Split played games into training and test sets by date."""
    by_period = group_rows(
        folder.stated("match_results"),
        lambda game: game["date"] < datetime.date(2024, 7, 1),
    )
    return by_period[True], by_period[False]


def compute_style_vectors(folder):
    """Return the standardised feature vector and game count for each profile."""
    rows = folder.stated("style_profiles")
    return {
        profile_key(row): (
            np.array([row[name] for name in styles.STYLE_FEATURES]),
            row["games"],
        )
        for row in rows
    }


def checked_outcomes(spark, folder):
    rows = collect_dicts(queries.match_outcome_model(spark, folder.path))
    expected = sorted(
        (game["id"], game["result"]) for game in split_train_test(folder)[1]
    )
    assert sorted((row["game_id"], row["result"]) for row in rows) == expected
    for row in rows:
        probabilities = row["p_home"], row["p_draw"], row["p_away"]
        assert min(probabilities) > 0 and sum(probabilities) == pytest.approx(
            1, abs=1e-12
        )
    return rows


def checked_goals(spark, folder):
    rows = collect_dicts(queries.goals_forecast_model(spark, folder.path))
    expected = [
        (game["id"], game[f"{side}_id"], side, game[f"{side}_goals"])
        for game in split_train_test(folder)[1]
        for side in SIDES
    ]
    assert sorted(
        map(itemgetter("game_id", "team_id", "location", "goals"), rows)
    ) == sorted(expected)
    assert all(0 < row["forecast"] < math.inf for row in rows)
    return rows


def checked_xg(spark, folder):
    estimates_df = queries.impute_missing_xg(spark, folder.path)
    assert_rows_equal(
        estimates_df.drop("estimate"),
        run_sql(folder.path, render_sql("xg_roles")).to_pylist(),
    )
    rows = collect_dicts(estimates_df)
    assert all(0 <= row["estimate"] < math.inf for row in rows)
    return rows


def checked_clusters(spark, folder):
    """Validate the clusters and return each profile's distances to all centroids and to its assigned centroid."""
    profiles = compute_style_vectors(folder)
    rows = collect_dicts(queries.team_style_clusters(spark, folder.path))
    assert sorted((profile_key(row), row["games"]) for row in rows) == sorted(
        (k, v[1]) for k, v in profiles.items()
    )
    clusters = group_rows(rows, itemgetter("cluster"))
    assert set(clusters) <= {0, 1, 2, 3}
    assert len(clusters) == min(
        4, len({tuple(vector) for vector, _ in profiles.values()})
    )
    centroids = {
        key: np.mean([profiles[profile_key(row)][0] for row in members], axis=0)
        for key, members in clusters.items()
    }
    distances = [
        {
            key: math.dist(profiles[profile_key(row)][0], centroid)
            for key, centroid in centroids.items()
        }
        for row in rows
    ]
    assigned_distances = [
        by_cluster[row["cluster"]] for row, by_cluster in zip(rows, distances)
    ]
    assert [row["distance"] for row in rows] == pytest.approx(
        assigned_distances, abs=1e-9
    )
    return distances, assigned_distances


def neighbour_recall(folder, neighbours_df):
    profiles = compute_style_vectors(folder)
    rows = collect_dicts(neighbours_df)
    by_profile = group_rows(rows, profile_key)
    hits = 0
    vectors = np.array([vector for vector, _ in profiles.values()])
    teams = np.array([key[2] for key in profiles])
    for key, (vector, _) in profiles.items():
        exact_distances = np.sort(
            np.linalg.norm(vectors[teams != key[2]] - vector, axis=1)
        )[:5]
        neighbours = sorted(by_profile[key], key=itemgetter("neighbour_no"))
        other_keys, distances = [
            itemgetter(*styles.OTHER_KEY)(row) for row in neighbours
        ], [row["distance"] for row in neighbours]
        assert [row["neighbour_no"] for row in neighbours] == list(
            range(1, len(exact_distances) + 1)
        )
        assert len(
            {other_key for other_key in other_keys if other_key[2] != key[2]}
        ) == len(exact_distances)
        assert distances == sorted(distances)
        assert distances == pytest.approx(
            [math.dist(vector, profiles[other_key][0]) for other_key in other_keys],
            abs=1e-9,
        )
        hits += sum(distance <= exact_distances[-1] + 1e-9 for distance in distances)
    return hits / len(rows) if rows else 1


@pytest.mark.parametrize(
    "check", [checked_outcomes, checked_goals, checked_xg, checked_clusters]
)
def test_results_are_complete_and_well_formed(spark, folder, check):
    check(spark, folder)


def test_neighbour_recall_is_near_exact_on_small_datasets(spark, folder):
    assert (
        neighbour_recall(folder, queries.similar_team_seasons(spark, folder.path))
        >= 0.99
    )


def test_outcome_model_beats_class_prior_baseline(spark, large):
    rows = checked_outcomes(spark, large)
    class_counts = Counter(game["result"] for game in split_train_test(large)[0])
    log_loss = fmean(
        -math.log(row[f"p_{forecasts.OUTCOMES[row['result']]}"]) for row in rows
    )
    assert log_loss <= 0.98 * fmean(
        -math.log(class_counts[row["result"]] / class_counts.total()) for row in rows
    )


def test_goals_model_beats_home_away_mean_baseline(spark, large):
    rows = checked_goals(spark, large)
    means = {
        side: fmean(game[f"{side}_goals"] for game in split_train_test(large)[0])
        for side in SIDES
    }
    mse = fmean((row["forecast"] - row["goals"]) ** 2 for row in rows)
    assert mse <= 0.97 * fmean(
        (means[row["location"]] - row["goals"]) ** 2 for row in rows
    )
    assert fmean(row["forecast"] for row in rows) == pytest.approx(
        fmean(row["goals"] for row in rows), rel=0.1
    )


def test_forecasts_do_not_leak_same_day_or_future_stats(spark, open_folder):
    folder = open_folder("sf0.01")
    holdout_games = sorted(split_train_test(folder)[1], key=itemgetter("date"))
    cutoff = holdout_games[len(holdout_games) // 2]["date"]
    played_df = read_played_games(spark, folder.path, forecasts.FEATURE_STATS)
    inflated_home = (
        col("home").withField("goals", lit(9).cast("bigint")).withField("xg", lit(9.0))
    )
    perturbed_df = played_df.withColumn(
        "home", when(col("date") >= cutoff, inflated_home).otherwise(col("home"))
    )
    baseline_forecasts, perturbed_forecasts = (
        forecasts.forecast_goals(df).rows.drop("goals")
        for df in (played_df, perturbed_df)
    )
    up_to_cutoff = col("game_id").isin(
        [game["id"] for game in holdout_games if game["date"] <= cutoff]
    )
    assert_rows_equal(
        perturbed_forecasts.where(up_to_cutoff),
        collect_dicts(baseline_forecasts.where(up_to_cutoff)),
    )
    assert (
        not perturbed_forecasts.where(~up_to_cutoff)
        .exceptAll(baseline_forecasts)
        .isEmpty()
    )


def test_xg_imputation_beats_training_mean_baseline(spark, large):
    by_role = group_rows(checked_xg(spark, large), itemgetter("role"))
    mean = fmean(row["xg"] for row in by_role["train"])
    mse = fmean((row["estimate"] - row["xg"]) ** 2 for row in by_role["test"])
    assert mse <= 0.4 * fmean((mean - row["xg"]) ** 2 for row in by_role["test"])


def test_clusters_are_compact(spark, large):
    distances, assigned_distances = checked_clusters(spark, large)
    assert fmean(distance**2 for distance in assigned_distances) <= 0.55 * len(
        styles.STYLE_FEATURES
    )
    assert (
        fmean(
            distance == min(by_cluster.values())
            for distance, by_cluster in zip(assigned_distances, distances)
        )
        >= 0.98
    )


def test_neighbour_recall_stays_high_with_deep_trees(spark, large):
    profiles_df = styles.style_profiles(
        read_played_games(spark, large.path, styles.STYLE_FEATURES)
    )
    assert (
        neighbour_recall(
            large, styles.find_nearest_neighbours(profiles_df, leaf_size=128)
        )
        >= 0.9
    )


def forecast_goals(spark, tmp_path, scores: list[tuple[int, int]]) -> dict[str, float]:
    """Forecast goals for a later game between two teams, given their head-to-head scores with alternating home sides."""
    games = [game("later", 400)]
    reports = build_report_pair("later", "a", "b")
    for day, goals in enumerate(scores):
        games.append(game(str(day), day))
        reports += build_report_pair(
            str(day), *"ab"[:: (-1) ** day], *goals[:: (-1) ** day]
        )
    data_dir = write_dataset(tmp_path, games=games, game_reports=reports)
    (probabilities,) = collect_sorted_tuples(
        queries.match_outcome_model(spark, data_dir), "p_home", "p_draw", "p_away"
    )
    assert min(probabilities) > 0 and sum(probabilities) == pytest.approx(1)
    return dict(
        collect_sorted_tuples(
            queries.goals_forecast_model(spark, data_dir), "team_id", "forecast"
        )
    )


@pytest.mark.parametrize("games", [10, 49])
def test_forecasts_distinguish_teams_with_small_training_set(spark, tmp_path, games):
    forecast = forecast_goals(spark, tmp_path, [(3, 0)] * games)
    assert forecast["a"] > 2 > 1 > forecast["b"]


@pytest.mark.parametrize("goals", [30, 3000])
def test_forecasts_scale_to_extreme_goal_counts(spark, tmp_path, goals):
    assert forecast_goals(spark, tmp_path, [(goals, 1)] * 40)["a"] == pytest.approx(
        goals, rel=0.2
    )


def test_xg_imputation_uses_count_features_with_small_training_set(spark):
    labelled = [
        build_report(f"{shots}f", "a", shots=shots, xg=shots / 10)
        for shots in (5, 10, 15, 20)
    ]
    unlabelled = [
        build_report(f"{shots}e", "a", shots=shots, xg=None) for shots in (8, 18)
    ]
    imputed_df = imputation.estimate_xg(
        create_df(spark, "game_reports", labelled + unlabelled)
    ).rows.where("role = 'missing'")
    assert [
        estimate for (estimate,) in collect_sorted_tuples(imputed_df, "estimate")
    ] == pytest.approx([0.8, 1.8], abs=0.02)


def test_finds_near_neighbours_for_profiles_in_dense_same_team_cluster(spark):
    rng = random.Random(3)
    centres = (
        [("crowd", 0.0)] * 1500
        + [(f"near {n}", 1.0) for n in range(9)]
        + [(f"far {n}", 50.0) for n in range(30)]
    )
    rows = [
        (9, str(n), team, *(rng.gauss(mean, 0.1) for _ in styles.STYLE_FEATURES))
        for n, (team, mean) in enumerate(centres)
    ]
    profiles_df = spark.createDataFrame(
        rows, [*TEAM_SEASON_KEY, *styles.STYLE_FEATURES]
    )
    neighbours = collect_sorted_tuples(
        styles.find_nearest_neighbours(profiles_df, leaf_size=16).where(
            "team_id = 'crowd'"
        ),
        "other_team_id",
    )
    assert len(neighbours) == 5 * 1500
    assert all(team.startswith("near") for (team,) in neighbours)


@pytest.mark.parametrize(
    "query",
    [
        queries.impute_missing_xg,
        queries.team_style_clusters,
        queries.goals_forecast_model,
        queries.match_outcome_model,
    ],
)
def test_results_are_independent_of_partitioning(spark, open_folder, configure, query):
    expected = collect_dicts(query(spark, open_folder("sf0.01").path))
    configure("spark.sql.shuffle.partitions", 5)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert_rows_equal(query(spark, open_folder("sf0.01").path), expected)


def test_ranks_all_reports_by_descending_anomaly_score(spark, folder):
    rows = sorted(
        collect_dicts(queries.report_anomaly_scores(spark, folder.path)),
        key=itemgetter("rank"),
    )
    assert [row["rank"] for row in rows] == list(range(1, len(rows) + 1))
    assert sorted(row["id"] for row in rows) == sorted(folder.ids("game_reports"))
    scores = [row["score"] for row in rows]
    assert all(map(math.isfinite, scores)) and scores == sorted(scores, reverse=True)


def test_injected_anomalies_rank_high_and_identify_corrupted_stat(spark, open_folder):
    folder = open_folder("sf0.01")
    reports = {row["id"]: dict(row) for row in folder.table("game_reports")}
    complete_ids = sorted(
        key for key, row in reports.items() if None not in row.values()
    )
    corrupted_stats = dict(
        zip(
            random.Random(5).sample(complete_ids, 30),
            ["touches", "carries", "touches_mid_3rd"] * 10,
        )
    )
    for key, stat in corrupted_stats.items():
        # Deliberately corrupt the value by dropping its last digit.
        reports[key][stat] //= 10
    ranked_df = anomalies.rank_report_anomalies(
        create_df(spark, "games", []),
        create_df(spark, "game_reports", reports.values()),
    )
    top_anomalies = {
        row["id"]: row["stat"]
        for row in collect_dicts(ranked_df.where(col("rank") <= len(reports) // 20))
    }
    assert (
        sum(top_anomalies.get(key) == stat for key, stat in corrupted_stats.items())
        >= 27
    )
