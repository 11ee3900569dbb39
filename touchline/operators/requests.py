"""Validate user-entered load requests and expand them into the pages to read."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    forall,
    inline,
    lit,
    posexplode,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    when,
)

from touchline import settings
from touchline.functions import addresses
from touchline.functions.values import INTEGER_PATTERN, matches
from touchline.operators.keys import look_up
from touchline.schemas import SEASON_KEY

DEFAULT_MAX_GAMEWEEK = 100
MAX_SCOPE_PAIRS = 1000

# Validation patterns for the items of each request argument.
PADDED_INTEGER_PATTERN = rf"\s*{INTEGER_PATTERN}\s*"
ITEM_PATTERNS = {
    "competition_ids": PADDED_INTEGER_PATTERN,
    "seasons": "[0-9]{4}-[0-9]{4}",
    "max_gameweek": PADDED_INTEGER_PATTERN,
}


@dataclass(frozen=True)
class Scope:
    """Every listed competition in every listed season, up to a gameweek. ``None`` in place of a list matches all."""

    competition_ids: Sequence[int] | None = None
    seasons: Sequence[str] | None = None
    max_gameweek: int = DEFAULT_MAX_GAMEWEEK

    def covers(self) -> Column:
        """Return whether a row's ``competition_id`` and ``season`` are in scope."""
        predicate = lit(True)
        for column, allowed_values in zip(
            SEASON_KEY, (self.competition_ids, self.seasons)
        ):
            if allowed_values is not None:
                predicate &= col(column).isin(list(allowed_values))
        return predicate


def build_single_request(
    spark: SparkSession,
    competition_ids: Sequence[int | str],
    seasons: Sequence[str],
    max_gameweek: int | str | None = None,
) -> DataFrame:
    """Build a single-row request DataFrame from command arguments, without validating them."""
    return spark.range(1).select(
        col("id").alias("request_id"),
        lit(",".join(map(str, competition_ids))).alias("competition_ids"),
        lit(",".join(seasons)).alias("seasons"),
        lit(max_gameweek).cast("string").alias("max_gameweek"),
    )


def _split_argument(argument: str) -> Column:
    """Split an argument into items. A null list yields one null item; a null gameweek cap yields an empty array."""
    if argument == "max_gameweek":
        return array_compact(array(argument))
    return coalesce(split(argument, ","), array(lit(None)))


def _is_valid_item(argument: str, item: Column) -> Column:
    return item.isNotNull() & matches(item, ITEM_PATTERNS[argument])


def _parse_integer(item: Column | str) -> Column:
    return regexp_extract(item, INTEGER_PATTERN, 0).try_cast("bigint")


def is_valid() -> Column:
    """Return whether every item of every request argument is valid."""

    def all_items_valid(argument: str) -> Column:
        return forall(
            _split_argument(argument), lambda item: _is_valid_item(argument, item)
        )

    return (
        all_items_valid("competition_ids")
        & all_items_valid("seasons")
        & all_items_valid("max_gameweek")
    )


def explode_request_items(
    requests: DataFrame, arguments: Sequence[str] = tuple(ITEM_PATTERNS)
) -> DataFrame:
    """Return one row per request, argument and untrimmed comma-separated item, with the validity flag ``good``."""

    def build_item_structs(argument: str) -> Column:
        return transform(
            _split_argument(argument),
            lambda item, position: struct(
                lit(argument).alias("argument"),
                position.cast("bigint").alias("item_no"),
                item.alias("item"),
                _is_valid_item(argument, item).alias("good"),
            ),
        )

    return requests.select(
        "request_id", inline(concat(*map(build_item_structs, arguments)))
    )


def find_invalid_items(
    requests: DataFrame, arguments: Sequence[str] = tuple(ITEM_PATTERNS)
) -> DataFrame:
    """Return the request items that fail validation."""
    return explode_request_items(requests, arguments).where(~col("good")).drop("good")


def expand_requests(requests: DataFrame) -> DataFrame:
    """Expand each valid request into one row per competition and season, with the URL and table id to read."""
    competition = col("competition_id")
    season = col("season")
    return (
        requests.where(is_valid())
        .select(
            "request_id",
            coalesce(_parse_integer("max_gameweek"), lit(DEFAULT_MAX_GAMEWEEK)).alias(
                "max_gameweek"
            ),
            _split_argument("seasons").alias("seasons"),
            posexplode(
                transform(_split_argument("competition_ids"), _parse_integer)
            ).alias("nth", "competition_id"),
        )
        .withColumn("pairs_before", col("nth").cast("bigint") * size("seasons"))
        .select("*", posexplode("seasons").alias("season_no", "season"))
        .select(
            "request_id",
            (col("pairs_before") + col("season_no")).alias("pair_no"),
            competition,
            season,
            "max_gameweek",
            addresses.schedule_url(
                settings.get_site_url(requests.sparkSession), competition, season
            ).alias("url"),
            addresses.schedule_table_id(competition, season).alias("table_id"),
        )
    )


def get_covering_scope(request_grid: DataFrame) -> Scope:
    """Return a scope covering all requested pairs for predicate pushdown; unrestricted above ``MAX_SCOPE_PAIRS``."""
    value_aggs = (array_sort(collect_set(name)).alias(name) for name in SEASON_KEY)
    pair_count, *value_lists = (
        request_grid.select(SEASON_KEY)
        .distinct()
        .limit(MAX_SCOPE_PAIRS + 1)
        .agg(count("*"), *value_aggs)
        .first()
    )
    return Scope(*value_lists) if pair_count <= MAX_SCOPE_PAIRS else Scope()


def get_max_gameweek_caps(request_grid: DataFrame) -> DataFrame:
    """Return the highest requested gameweek cap for each competition and season."""
    return request_grid.groupBy(*SEASON_KEY).agg(
        F.max("max_gameweek").alias("max_gameweek")
    )


def count_stored_games(request_grid: DataFrame, games: DataFrame) -> DataFrame:
    """Count stored games per requested competition and season, in total and within the gameweek cap.

    Games are pre-aggregated by gameweek and requests are deduplicated by cap before the join, so a
    season shared by many requests is counted once.
    """
    latest_aggs = [F.max(name).alias(name) for name in ("last_gameweek", "last_date")]
    gameweek_counts = (
        games.groupBy(*SEASON_KEY, "id")
        .agg(
            F.min("gameweek").alias("gameweek"),
            F.max("gameweek").alias("last_gameweek"),
            F.max("date").alias("last_date"),
        )
        .groupBy(*SEASON_KEY, "gameweek")
        .agg(count("*").alias("games"), *latest_aggs)
    )
    key_cols = [*SEASON_KEY, "max_gameweek"]
    counts = (
        request_grid.select(*key_cols)
        .distinct()
        .join(gameweek_counts, SEASON_KEY)
        .groupBy(*key_cols)
        .agg(
            F.sum("games").alias("stored_games"),
            F.sum(when(col("gameweek") <= col("max_gameweek"), col("games"))).alias(
                "within_cap"
            ),
            *latest_aggs,
        )
    )
    return (
        look_up(
            request_grid.select("request_id", *key_cols).distinct(), counts, key_cols
        )
        .fillna(0, ["stored_games", "within_cap"])
        .select(
            "request_id",
            *SEASON_KEY,
            "stored_games",
            "within_cap",
            "last_gameweek",
            "last_date",
        )
    )
