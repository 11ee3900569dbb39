"""Flatten tables extracted by ``touchline.sources.html`` into rows or cells, without a shuffle."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    inline,
    posexplode,
    struct,
    transform,
)

from touchline.functions import tables
from touchline.functions.values import null_if_placeholder, null_if_empty

# Column spans are exploded in chunks of this size, so a very wide cell cannot exhaust a task's memory.
COLUMNS_AT_ONCE = 65_536


def explode_with_position(
    rows: DataFrame, array: Column, position_col: str, item: str
) -> DataFrame:
    """Explode ``array`` into the column ``item``, with each element's 0-based index in ``position_col``."""
    exploded = rows.select("*", posexplode(array).alias(position_col, item))
    return exploded.withColumn(position_col, col(position_col).cast("bigint"))


def data_rows() -> Column:
    """Return the body rows from ``html.extract_table_rows``, followed by the footer rows."""
    return concat("body", "foot")


def extract_rows_by_header(
    parsed_tables: DataFrame, column_headers: Mapping[str, str]
) -> DataFrame:
    """Return the body rows that contain data. ``column_headers`` maps each output column to its table header."""
    value_cols = (
        tables.value_by_header(col("row"), header).alias(name)
        for name, header in column_headers.items()
    )
    with_positions = parsed_tables.withColumn(
        "positions", tables.header_positions(column_headers.values())
    )
    rows = explode_with_position(
        with_positions, F.filter("body", tables.is_filled), "row_no", "row"
    )
    return rows.select("page_id", "row_no", *value_cols)


def positions(parsed_tables: DataFrame) -> DataFrame:
    """Return ``data_rows`` in long format, with one row per column position that a cell spans."""
    header = tables.text_at(col("headers"), col("header_ends"), col("col_no"))
    return (
        explode_with_position(parsed_tables, data_rows(), "row_no", "row")
        .select("*", inline(tables.cell_spans(col("row"))))
        .withColumn("start", expr(f"explode(sequence(first, last, {COLUMNS_AT_ONCE}))"))
        .withColumn(
            "col_no",
            expr(
                f"explode(sequence(start, start + least(last - start, {COLUMNS_AT_ONCE - 1})))"
            ),
        )
        .select(
            "page_id",
            "row_no",
            "col_no",
            null_if_empty(header).alias("header"),
            null_if_placeholder(col("text")).alias("cell_text"),
        )
    )


def filter_flagged_rows(rows: Column, header: str, value: str) -> Column:
    """Return each ``row`` with ``value`` under ``header``, and its ``row_no``. The header must be in ``positions``."""
    numbered = transform(
        rows,
        lambda row, index: struct(
            row.alias("row"), index.cast("bigint").alias("row_no")
        ),
    )
    return F.filter(
        numbered, lambda entry: tables.value_by_header(entry["row"], header) == value
    )


def explode_body_rows(
    parsed_tables: DataFrame, skip: Callable[[Column], Column]
) -> DataFrame:
    """Return each body ``row`` that does not match ``skip``. ``row_no`` is assigned before filtering."""
    rows = explode_with_position(parsed_tables, col("body"), "row_no", "row")
    return rows.where(~skip(col("row"))).select("page_id", "row_no", "row")


def cells(rows: DataFrame) -> DataFrame:
    """Return each cell's attributes, text and first link, given ``explode_body_rows`` of ``html.extract_table_cells``."""
    return explode_with_position(rows, col("row.cells"), "cell_no", "cell").select(
        "page_id",
        "row_no",
        "cell_no",
        "cell.tag",
        col("row.classes").alias("row_class"),
        col("cell.classes").alias("cell_class"),
        col("cell.stat").alias("data_stat"),
        null_if_empty(col("cell.text")).alias("cell_text"),
        "cell.href",
    )
