"""Pre-match forecasts of goals and results.

A Poisson regression predicts a team's goals from its location (home or away) and both teams' stats on
earlier dates. Result probabilities are derived from the two forecasts. A ridge penalty limits overfitting
on small training sets. The forecast is constant only if the training set is empty or its labels are all equal.
"""

import datetime

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    log,
    struct,
    unix_date,
    when,
)

from touchline.analytics import results
from touchline.analytics.results import SIDES
from touchline.functions.poisson import outcome_probabilities
from touchline.functions.values import finite_or_null
from touchline.models.fitting import (
    ROUNDING_DECIMALS,
    Predictions,
    evaluate,
    fit_and_predict,
)
from touchline.runtime import materialize

TRAINING_END_DATE = datetime.date(2024, 7, 1)
FEATURE_STATS = ("xg", "possession")

# Team averages use a two-year window, smoothed with a few pseudo-games at the prior means for teams with little history.
HISTORY_DAYS = 730
PRIOR_GAMES = 4
PRIOR_MEANS = {
    "scored": 1.35,
    "conceded": 1.35,
    "xg": 1.35,
    "xg_against": 1.35,
    "possession": 0.5,
}

# Lower bound that stops forecasts and probabilities from rounding to zero.
EPSILON = 10.0**-ROUNDING_DECIMALS
OUTCOMES = {"H": "home", "D": "draw", "A": "away"}


def _to_non_negative(value: Column) -> Column:
    """Clip at zero, since a Poisson model is undefined for the negative values a faulty report may contain."""
    return greatest(value, lit(0.0))


def with_team_history(
    played_games: DataFrame, history_days: int = HISTORY_DAYS
) -> DataFrame:
    """Add a ``record`` field to ``home`` and ``away``: smoothed means of the ``PRIOR_MEANS`` stats on earlier dates.

    Games are pre-aggregated by team and date, so each window partition has at most one row per day.
    """
    stat_exprs = {
        "scored": col("own.goals"),
        "conceded": col("other.goals"),
        "xg": coalesce(finite_or_null("own.xg"), "own.goals"),
        "xg_against": coalesce(finite_or_null("other.xg"), "other.goals"),
        "possession": F.expr(
            "IF(own.possession BETWEEN 0 AND 1, own.possession, 0.5D)"
        ),
    }
    daily_totals = (
        results.explode_team_games(played_games)
        .groupBy("team_id", "date")
        .agg(
            count("*").alias("games"),
            *(
                F.sum(_to_non_negative(expr)).alias(name)
                for name, expr in stat_exprs.items()
            ),
        )
    )
    team_window = Window.partitionBy("team_id").orderBy(unix_date("date"))

    def rolling_sum(name: str) -> Column:
        sum_to_yesterday, sum_before_window = (
            coalesce(
                F.sum(name).over(
                    team_window.rangeBetween(Window.unboundedPreceding, -lag_days)
                ),
                lit(0),
            )
            for lag_days in (1, history_days + 1)
        )
        return _to_non_negative(sum_to_yesterday - sum_before_window)

    smoothed_means = (
        (
            (rolling_sum(name) + PRIOR_GAMES * prior_mean)
            / (rolling_sum("games") + PRIOR_GAMES)
        ).alias(name)
        for name, prior_mean in PRIOR_MEANS.items()
    )
    team_history = daily_totals.select(
        "team_id", "date", struct(*smoothed_means).alias("record")
    )
    for side, _ in SIDES:
        joined = played_games.withColumn("team_id", col(f"{side}.team_id")).join(
            team_history, ["team_id", "date"]
        )
        played_games = joined.withColumn(
            side, col(side).withField("record", col("record"))
        ).drop("team_id", "record")
    return played_games


def _forecast_sides(
    played_games: DataFrame, training_end_date: datetime.date
) -> tuple[DataFrame, Row]:
    """Return a ``forecast`` for each team in each held-out game, and summary statistics of the training games."""
    played_games = materialize(played_games)
    is_train = col("date") < training_end_date
    home_goals, away_goals = (
        _to_non_negative(col(f"{side}.goals")) for side, _ in SIDES
    )
    summary = played_games.where(is_train).agg(
        count("*").alias("games"),
        coalesce(
            F.min(least(home_goals, away_goals)), lit(PRIOR_MEANS["scored"])
        ).alias("fewest"),
        coalesce(
            F.max(greatest(home_goals, away_goals)), lit(PRIOR_MEANS["scored"])
        ).alias("most"),
        *(avg(f"{side}.goals").alias(side) for side, _ in SIDES),
        *(avg((results.result() == code).cast("int")).alias(code) for code in OUTCOMES),
    )
    train_stats = summary.first()
    is_home = (col("location") == "home").cast("double")
    history_features = (
        log(f"{team}.record.{name}")
        for team in ("own", "other")
        for name in PRIOR_MEANS
    )
    team_games = results.explode_team_games(with_team_history(played_games)).select(
        "game_id",
        "team_id",
        "location",
        "date",
        "own.goals",
        _to_non_negative(col("own.goals")).alias("label"),
        array(is_home, *history_features).alias("features"),
    )
    if train_stats["fewest"] == train_stats["most"]:
        predictions = team_games.withColumn("prediction", lit(train_stats["most"]))
    else:
        estimator = GeneralizedLinearRegression(
            family="poisson", regParam=0.5 / train_stats["games"], tol=1e-4
        )
        predictions = fit_and_predict(estimator, team_games, is_train)
    forecast = greatest("prediction", lit(EPSILON))
    return predictions.where(~is_train).withColumn("forecast", forecast), train_stats


def forecast_goals(
    played_games: DataFrame, training_end_date: datetime.date = TRAINING_END_DATE
) -> Predictions:
    """Forecast each team's goals from ``training_end_date`` on. The baseline is the training mean for its location."""
    forecasts, train_stats = _forecast_sides(played_games, training_end_date)
    baseline = when(col("location") == "home", lit(train_stats["home"])).otherwise(
        lit(train_stats["away"])
    )
    losses = (
        (prediction - col("goals")) ** 2 for prediction in (col("forecast"), baseline)
    )
    return evaluate(
        "Squared error of goals",
        forecasts,
        *losses,
        ["game_id", "team_id", "location", "goals", "forecast"],
    )


def forecast_results(
    played_games: DataFrame, training_end_date: datetime.date = TRAINING_END_DATE
) -> Predictions:
    """Forecast result probabilities from ``training_end_date`` on. The baseline is each result's training frequency."""
    team_forecasts, train_stats = _forecast_sides(played_games, training_end_date)
    game_forecasts = materialize(
        team_forecasts.withColumn("side", struct("goals", "forecast"))
        .groupBy("game_id")
        .agg(
            *(
                F.expr(f"first(side) FILTER (WHERE location = '{side}') AS {side}")
                for side, _ in SIDES
            )
        )
        .withColumn(
            "chances", outcome_probabilities(col("home.forecast"), col("away.forecast"))
        )
        .select(
            "game_id",
            results.result().alias("result"),
            *(
                (col(f"chances.{name}") * (1 - 3 * EPSILON) + EPSILON).alias(
                    f"p_{name}"
                )
                for name in OUTCOMES.values()
            ),
        )
    )

    def log_loss(probs: dict[str, Column]) -> Column:
        return -log(
            coalesce(
                *(when(col("result") == code, prob) for code, prob in probs.items())
            )
        )

    model_probs = {code: col(f"p_{outcome}") for code, outcome in OUTCOMES.items()}
    baseline_probs = {code: lit(train_stats[code]).cast("double") for code in OUTCOMES}
    return evaluate(
        "Log loss of results",
        game_forecasts,
        log_loss(model_probs),
        log_loss(baseline_probs),
        game_forecasts.columns,
    )
