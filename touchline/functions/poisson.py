"""Game outcome probabilities, modelling each side's goals as an independent Poisson variable."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    ceil,
    exp,
    greatest,
    lit,
    sequence,
    sqrt,
    struct,
    tanh,
    when,
)

# Above this mean, the probability of zero goals underflows and the goal difference is approximately normal.
MAX_EXACT_MEAN = 700


def outcome_probabilities(home_mean: Column, away_mean: Column) -> Column:
    """Return a struct with the probabilities of a ``home`` win, a ``draw`` and an ``away`` win.

    Sums over the higher of the two scores until the remaining tail probability is below 1e-15.
    """
    max_mean = greatest(home_mean, away_mean)
    goal_counts = sequence(lit(1), ceil(max_mean + 9 * sqrt(max_mean) + 10))

    def build_struct(**fields: Column) -> Column:
        return struct(*(value.alias(name) for name, value in fields.items()))

    def accumulate(acc: Column, next_count: Column) -> Column:
        """Advance by one goal. For the current count k, ``*_at`` is P(goals = k) and ``*_below`` is P(goals < k)."""
        home_pmf = acc["home_at"]
        away_pmf = acc["away_at"]
        return build_struct(
            home=acc["home"] + home_pmf * acc["away_below"],
            draw=acc["draw"] + home_pmf * away_pmf,
            away=acc["away"] + away_pmf * acc["home_below"],
            home_below=acc["home_below"] + home_pmf,
            away_below=acc["away_below"] + away_pmf,
            home_at=home_pmf * home_mean / next_count,
            away_at=away_pmf * away_mean / next_count,
        )

    zeros = dict.fromkeys(
        ("home", "draw", "away", "home_below", "away_below"), lit(0.0)
    )
    initial_state = build_struct(
        **zeros, home_at=exp(-home_mean), away_at=exp(-away_mean)
    )
    exact_probabilities = aggregate(
        goal_counts,
        initial_state,
        accumulate,
        lambda acc: build_struct(home=acc["home"], draw=acc["draw"], away=acc["away"]),
    )
    stddev = sqrt(home_mean + away_mean)
    p_home, p_away = (
        _normal_cdf((mean_diff - 0.5) / stddev)
        for mean_diff in (home_mean - away_mean, away_mean - home_mean)
    )
    return when(max_mean <= MAX_EXACT_MEAN, exact_probabilities).otherwise(
        build_struct(home=p_home, draw=1 - p_home - p_away, away=p_away)
    )


def _normal_cdf(z_score: Column) -> Column:
    """Approximate the standard normal CDF to within 0.0002 (Page, Applied Statistics 1977)."""
    return (1 + tanh(0.7988 * z_score * (1 + 0.04417 * z_score**2))) / 2
