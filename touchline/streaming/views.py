"""Streaming aggregations for use with ``sinks.start_upsert_query``."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    octet_length,
    struct,
    when,
)

from touchline import schemas
from touchline.operators import calendars

LISTED_COLUMNS = ["row_id", *schemas.CALENDAR.names]


def current_calendar(staged: DataFrame) -> DataFrame:
    """Return each game's latest loadable row by ``row_id``, with the time the game was first staged."""
    latest_df = (
        staged.where(calendars.is_loadable())
        .groupBy("id")
        .agg(
            max_by(struct(*LISTED_COLUMNS), "row_id").alias("latest"),
            F.min("staged_at").alias("first_staged_at"),
        )
    )
    return latest_df.select("latest.*", "first_staged_at")


def capture_health(**pages_by_kind: DataFrame) -> DataFrame:
    """Count captures, failures (empty, truncated or missing a table) and total bytes per page kind and day."""
    tagged_dfs = (
        df.withColumn("kind", lit(kind)) for kind, df in pages_by_kind.items()
    )
    size_bytes = coalesce(octet_length("html"), lit(0))

    def contains_tag(tag: str) -> Column:
        return col("html").contains(tag) | col("html").rlike(f"(?i){tag}")

    failure_type = (
        when(size_bytes == 0, "empty")
        .when(~contains_tag("</html>"), "cut_off")
        .when(~contains_tag("<table"), "without_table")
    )
    return (
        reduce(DataFrame.unionByName, tagged_dfs)
        .withColumns(
            {
                "fetch_date": col("fetched_at").cast("date"),
                "failure": failure_type,
                "size": size_bytes,
            }
        )
        .groupBy("kind", "fetch_date")
        .agg(
            count("*").alias("captures"),
            *(
                count_if(col("failure") == name).alias(name)
                for name in ("empty", "cut_off", "without_table")
            ),
            F.sum("size").alias("n_bytes"),
        )
    )
