"""Schema drift tracking for the site's tables. Renamed columns are the most common cause of load failures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    map_keys,
    regexp_extract,
)

from touchline.operators import matches, schedules
from touchline.schemas import FOOTER_STATS
from touchline.sources import html

SCHEDULE_KIND = "schedule"
# Columns required by loads, keyed by table kind: the schedule or a section of a match page.
REQUIRED_COLUMNS = {
    SCHEDULE_KIND: schedules.REQUIRED_HEADERS,
    **{
        section: [stat.cell for stat in stats]
        for section, stats in FOOTER_STATS.items()
    },
}


def summarize_observed_columns(
    schedule_captures: DataFrame, match_captures: DataFrame
) -> DataFrame:
    """For each table kind and column, return the table count, first and last fetch times, and whether it's required."""
    header_columns = schedules.schedule_rows(schedule_captures).select(
        "fetched_at",
        lit(SCHEDULE_KIND).alias("table_kind"),
        array_distinct("headers").alias("names"),
    )
    footer_columns = (
        html.extract_page_fields(
            match_captures.select("page_id", "fetched_at", "html"),
            footers=matches.STATS_TABLE_PATTERN,
        )
        .select("fetched_at", explode("footers").alias("table_id", "totals"))
        .select(
            "fetched_at",
            regexp_extract("table_id", matches.STATS_TABLE_PATTERN, 2),
            map_keys("totals"),
        )
    )
    required_columns = map_from_arrays(
        lit([*REQUIRED_COLUMNS]), lit([*REQUIRED_COLUMNS.values()])
    )[col("table_kind")]
    return (
        header_columns.union(footer_columns)
        .select("fetched_at", "table_kind", explode("names").alias("column_name"))
        .where("column_name != ''")
        .groupBy("table_kind", "column_name")
        .agg(
            count("*").alias("tables"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
        .withColumn(
            "needed",
            array_contains(required_columns, col("column_name")).eqNullSafe(True),
        )
    )
