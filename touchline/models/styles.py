"""Playing style models: team-season profiles, k-means clustering and nearest neighbour search."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    explode,
    get,
    lit,
    percentile_approx,
    sequence,
    sqrt,
    stddev_pop,
    struct,
    xxhash64,
)

from touchline.analytics import results
from touchline.operators.keys import look_up
from touchline.runtime import run_concurrently, materialize, written
from touchline.schemas import TEAM_SEASON_KEY

STYLE_FEATURES = [
    "passes",
    "crosses",
    "tackles",
    "interceptions",
    "aerials_won",
    "clearances",
    "take_ons",
    "shots",
]
MIN_GAMES = 5

NUM_CLUSTERS = 4
SEEDS = (1, 2, 3)
PROFILES_PER_TASK = 500_000

NUM_NEIGHBOURS = 5
NUM_TREES = 8
LEAF_SIZE = 1024
# Each task processes a subtree of 2^4 leaves locally, which saves one shuffle per level.
LEVELS_IN_TASK = 4
OTHER_KEY = [f"other_{name}" for name in TEAM_SEASON_KEY]
NEIGHBOUR_PAIR_SCHEMA = (
    "competition_id bigint, season string, team_id string, "
    "other_competition_id bigint, other_season string, other_team_id string, distance double"
)


def style_profiles(played_games: DataFrame) -> DataFrame:
    """Return the game count and standardised ``STYLE_FEATURES`` means per team-season with enough complete reports."""
    season_means = materialize(
        results.explode_team_games(played_games)
        .select(*TEAM_SEASON_KEY, *(f"own.{name}" for name in STYLE_FEATURES))
        .dropna(subset=STYLE_FEATURES)
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            count("*").alias("games"),
            *(avg(name).alias(name) for name in STYLE_FEATURES),
        )
        .where(col("games") >= MIN_GAMES)
    )
    feature_stats = season_means.agg(
        *(
            struct(avg(name), stddev_pop(name), F.min(name) < F.max(name))
            for name in STYLE_FEATURES
        )
    )
    return season_means.withColumns(
        {
            name: (col(name) - mean) / stddev if has_variance else lit(0.0)
            for name, (mean, stddev, has_variance) in zip(
                STYLE_FEATURES, feature_stats.first()
            )
        }
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Return each profile's k-means ``cluster`` and distance to its centroid, using the best of several seeds."""
    profile_count = profiles.count()
    if profile_count:
        # k-means initialisation samples per partition, so the partitioning must depend only on the data.
        num_partitions = max(math.ceil(profile_count / PROFILES_PER_TASK), num_clusters)
        points = materialize(
            profiles.repartition(num_partitions, *TEAM_SEASON_KEY).sortWithinPartitions(
                *TEAM_SEASON_KEY
            )
        )
        points = points.withColumn("features", array_to_vector(array(*STYLE_FEATURES)))
        estimators = (
            KMeans(
                k=num_clusters,
                seed=seed,
                initSteps=num_clusters,
                maxIter=100,
                predictionCol="cluster",
            )
            for seed in SEEDS
        )
        models = run_concurrently(
            profiles.sparkSession,
            *(partial(estimator.fit, points) for estimator in estimators),
        )
        clustered = min(models, key=_model_selection_key).transform(points)
    else:
        clustered = profiles.withColumn("cluster", lit(0))
    centroids = clustered.groupBy("cluster").agg(
        *(avg(name).alias(f"mean_{name}") for name in STYLE_FEATURES)
    )
    distance = sqrt(
        sum((col(name) - col(f"mean_{name}")) ** 2 for name in STYLE_FEATURES)
    )
    return clustered.join(broadcast(centroids), "cluster").select(
        *TEAM_SEASON_KEY,
        "games",
        col("cluster").cast("bigint").alias("cluster"),
        distance.alias("distance"),
    )


def _model_selection_key(model: KMeansModel) -> tuple[int, float]:
    """Rank by fewest empty clusters, then training cost. Costs that differ only by summation order are tied."""
    return -np.count_nonzero(model.summary.clusterSizes), np.float32(
        model.summary.trainingCost
    )


def find_nearest_neighbours(
    profiles: DataFrame,
    num_neighbours: int = NUM_NEIGHBOURS,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Find each profile's approximate nearest neighbours among other teams, with exact distances.

    Several random projection trees (Dasgupta and Freund, 2008) each bisect the profiles until a leaf holds
    about ``leaf_size`` of them. Each task searches a few leaves and emits only the top ``num_neighbours``
    candidates per profile. If one team dominates a leaf, the search expands to an ancestor branch.
    """
    levels = range(math.ceil(math.log2(max(profiles.count(), 1) / leaf_size)))
    points = profiles.select(*TEAM_SEASON_KEY, *STYLE_FEATURES)
    tree_points = points.withColumn(
        "tree", explode(sequence(lit(0), lit(NUM_TREES - 1 if levels else 0)))
    )
    tree_points = tree_points.withColumn("branch", lit(0).cast("bigint"))
    branch_key = ["tree", "branch"]
    for level in levels[:-LEVELS_IN_TASK]:
        projected = tree_points.withColumn("height", _random_projection(level))
        medians = projected.groupBy(*branch_key).agg(
            percentile_approx("height", 0.5, 1000).alias("median")
        )
        split_points = _split_at_median(
            look_up(projected, medians, branch_key), num_neighbours
        )
        tree_points = written(split_points.select(*tree_points.columns))
    projections = {
        f"height_{level}": _random_projection(level)
        for level in levels[-LEVELS_IN_TASK:]
    }

    def search_branch(branch: pd.DataFrame) -> pd.DataFrame:
        leaves = _split_into_leaves(
            branch, branch, list(branch.filter(like="height_")), num_neighbours
        )
        return pd.concat(
            _search_leaf(leaf, search_scope, num_neighbours)
            for leaf, search_scope in leaves
        )

    distance_window = Window.partitionBy(*TEAM_SEASON_KEY).orderBy(
        "distance", *OTHER_KEY
    )
    return (
        tree_points.withColumns(projections)
        .groupBy(*branch_key)
        .applyInPandas(search_branch, NEIGHBOUR_PAIR_SCHEMA)
        .repartition(*TEAM_SEASON_KEY)
        .dropDuplicates([*TEAM_SEASON_KEY, *OTHER_KEY])
        .withColumn("neighbour_no", F.row_number().over(distance_window).cast("bigint"))
        .where(col("neighbour_no") <= num_neighbours)
        .select(*TEAM_SEASON_KEY, "neighbour_no", *OTHER_KEY, "distance")
    )


def _random_projection(level: int) -> Column:
    """Project a profile onto its tree's random direction for this level. Successive directions are orthogonal."""
    num_features = len(STYLE_FEATURES)
    seed, axis = divmod(level, num_features)
    bases, _ = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(NUM_TREES, num_features, num_features))
    )
    direction = get(lit(bases[:, axis].tolist()), "tree")
    # A tiny jitter breaks ties, so the median can split any number of identical profiles.
    jitter = xxhash64(lit(level), "tree", *TEAM_SEASON_KEY) * 1e-25
    return sum(
        (col(name) * direction[i] for i, name in enumerate(STYLE_FEATURES)), jitter
    )


def _split_at_median(points: DataFrame, num_neighbours: int) -> DataFrame:
    """Split each branch at its ``median`` and replicate the profiles closest to the split into the sibling branch.

    At most ``num_neighbours`` of the ``2 * num_neighbours`` replicas come from any one team, so every profile
    retains ``num_neighbours`` candidates from other teams in its branch.
    """
    margin = F.abs(col("height") - col("median"))
    is_above = col("height") > col("median")
    split_points = replicas = points.withColumn(
        "branch", col("branch") * 2 + is_above.cast("int")
    )
    for group_cols, limit in ((["team_id"], num_neighbours), ([], 2 * num_neighbours)):
        row_number = F.row_number().over(
            Window.partitionBy("tree", "branch", *group_cols).orderBy(
                margin, *TEAM_SEASON_KEY
            )
        )
        replicas = (
            replicas.withColumn("nth", row_number)
            .where(col("nth") <= limit)
            .drop("nth")
        )
    return split_points.unionByName(
        replicas.withColumn("branch", col("branch").bitwiseXOR(1))
    )


def _split_into_leaves(
    branch: pd.DataFrame,
    search_scope: pd.DataFrame,
    projection_cols: list[str],
    num_neighbours: int,
) -> Iterator[tuple]:
    """Bisect by each projection. Yield each leaf with the smallest enclosing branch that has enough candidates."""
    if len(branch) - branch["team_id"].value_counts().max() >= num_neighbours:
        search_scope = branch
    if not projection_cols or len(branch) == 1:
        yield branch, search_scope
    else:
        sorted_branch = branch.sort_values(projection_cols[0])
        for child in (
            sorted_branch.iloc[: len(branch) // 2],
            sorted_branch.iloc[len(branch) // 2 :],
        ):
            yield from _split_into_leaves(
                child, search_scope, projection_cols[1:], num_neighbours
            )


def _search_leaf(
    leaf: pd.DataFrame, search_scope: pd.DataFrame, num_neighbours: int
) -> pd.DataFrame:
    candidates = pd.concat([leaf, search_scope.drop(leaf.index)])
    vectors = candidates[STYLE_FEATURES].to_numpy()
    team_codes = pd.factorize(candidates["team_id"])[0]
    distance_scores = (vectors**2).sum(axis=1) - 2 * vectors[: len(leaf)] @ vectors.T
    distance_scores[team_codes[: len(leaf), None] == team_codes] = np.inf
    k = min(num_neighbours, len(candidates))
    query_idx = np.arange(len(leaf)).repeat(k)
    neighbour_idx = np.argpartition(distance_scores, k - 1)[:, :k].ravel()
    pairs = pd.DataFrame(
        {
            **{
                name: candidates[name].to_numpy()[query_idx] for name in TEAM_SEASON_KEY
            },
            **{
                f"other_{name}": candidates[name].to_numpy()[neighbour_idx]
                for name in TEAM_SEASON_KEY
            },
            "distance": np.linalg.norm(
                vectors[query_idx] - vectors[neighbour_idx], axis=1
            ),
        }
    )
    return pairs[team_codes[query_idx] != team_codes[neighbour_idx]]
