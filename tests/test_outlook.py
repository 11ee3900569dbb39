"""Test that simulations of a large synthetic season are distributed across tasks."""

import pytest
from pyspark.sql.functions import spark_partition_id

from touchline.analytics import outlook


def test_large_season_runs_all_simulations_across_multiple_tasks(spark):
    games_df = spark.range(1300).selectExpr(
        "9L AS competition_id",
        "'2023-2024' AS season",
        "string(id % 4) AS home_id",
        "string((id + 1) % 4) AS away_id",
        "0.4D AS p_home",
        "0.2D AS p_draw",
        "false AS over",
    )
    simulations_pdf = (
        outlook._simulate_seasons(games_df)
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert simulations_pdf["task"].nunique() > 1
    assert (simulations_pdf.groupby("team_id")["firsts"].nunique() > 2).all()
    probabilities = (
        simulations_pdf.groupby("team_id")[["firsts", "lasts"]].sum().to_numpy()
        / outlook.NUM_SIMULATIONS
    )
    assert probabilities.sum(axis=0) == pytest.approx(1)
    assert probabilities == pytest.approx(0.25, abs=0.02)
