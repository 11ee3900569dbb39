"""Table-level profiling. Each task computes partial aggregates or sketches before any shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnull,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    map_from_arrays,
    posexplode,
    stddev_pop,
)

from touchline.functions.values import finite_or_null, null_if_empty
from touchline.operators import vectors
from touchline.operators.keys import look_up
from touchline.schemas import NUMERIC_COLUMNS, SEASON_KEY

PERCENTILES = (5, 25, 50, 75, 95, 99)
# A KLL sketch of this size has a rank error below 0.15% with 99% confidence.
QUANTILE_SKETCH_SIZE = 2000
# 2^14 HLL registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14


def profile_columns(games: DataFrame, game_reports: DataFrame) -> DataFrame:
    """Compute null and zero counts, min, max, mean and standard deviation per numeric report column and season.

    Identical reports are counted once.
    """
    game_seasons = games.groupBy(col("id").alias("game_id")).agg(
        F.min("season").alias("season")
    )
    with_season = look_up(
        vectors.build_report_vectors(game_reports), game_seasons, ["game_id"]
    ).fillna("unknown", "season")
    values = vectors.values(with_season, "season")
    profile = values.groupBy("season", "column_no").agg(
        count("*").alias("reports"),
        count_if(isnull("value")).alias("missing"),
        count_if(col("value") == 0).alias("zeros"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
        avg("value").alias("mean"),
        stddev_pop("value").alias("deviation"),
    )
    return profile.withColumn("column_no", vectors.column_name()).withColumnRenamed(
        "column_no", "column_name"
    )


def estimate_stat_quantiles(
    game_reports: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of the finite values in each numeric report column, per location."""
    sketch_exprs = (
        f"kll_sketch_agg_double({name}, {QUANTILE_SKETCH_SIZE})"
        for name in NUMERIC_COLUMNS
    )
    estimates = kll_sketch_get_quantile_double(
        "sketch", lit([percentile / 100 for percentile in percentiles])
    )
    by_percentile = map_from_arrays(
        lit(list(percentiles)).cast("array<bigint>"), estimates
    )
    return (
        game_reports.select(
            "location", *(finite_or_null(name).alias(name) for name in NUMERIC_COLUMNS)
        )
        .groupBy("location")
        .agg(expr(f"array({', '.join(sketch_exprs)}) AS sketches"))
        .select("location", posexplode("sketches").alias("column_no", "sketch"))
        .withColumns(
            {"stat": vectors.column_name(), "n": kll_sketch_get_n_double("sketch")}
        )
        .where("n > 0")
        .select(
            "location", "stat", "n", explode(by_percentile).alias("percent", "estimate")
        )
        .select("location", "stat", "percent", "n", "estimate")
    )


def estimate_distinct_counts(calendar_rows: DataFrame) -> DataFrame:
    """Count rows and estimate distinct games and teams per competition, per season and overall.

    The input is scanned once to build HLL sketches per competition and season, which are merged for each grain.
    """

    def build_sketch(column: str) -> Column:
        return hll_sketch_agg(null_if_empty(col(column)), SKETCH_BITS)

    sketches = calendar_rows.groupBy(*SEASON_KEY).agg(
        count("*").alias("row_count"),
        build_sketch("id").alias("games"),
        hll_union(build_sketch("home_id"), build_sketch("away_id")).alias("teams"),
    )
    rollup_aggs = [
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        *(
            hll_sketch_estimate(hll_union_agg(name, True)).alias(name)
            for name in ("games", "teams")
        ),
    ]
    grains = expr(
        "stack(2, 'competition', string(competition_id), 'season', season) AS (grain, group_key)"
    )
    overall = sketches.agg(
        lit("all").alias("grain"), lit("all").alias("group_key"), *rollup_aggs
    )
    return (
        sketches.select("*", grains)
        .groupBy("grain", "group_key")
        .agg(*rollup_aggs)
        .unionByName(overall)
    )


def find_frequent_urls(pages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every URL with at least ``min_share`` of all captures, and none with less than half that share.

    A frequent-items sketch with k counters has an error of at most 3.5 / k of the row count; k is chosen to
    keep that below a quarter of ``min_share``. Each task shuffles at most one sketch.
    """
    num_counters = math.ceil(16 / min_share)
    top_k = pages.agg(
        expr(f"approx_top_k(url, {math.ceil(2 / min_share)}, {num_counters})").alias(
            "top"
        ),
        count("*").alias("total"),
    )
    estimates = top_k.select(inline("top").alias("url", "captures"), "total")
    return estimates.where(col("captures") >= 0.75 * min_share * col("total"))
