"""Report the invalid values that make a match page unusable. Validation is row-local, so it needs no shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    concat,
    expr,
    flatten,
    inline,
    lit,
    map_values,
    regexp_extract,
    size,
    struct,
    transform,
    transform_values,
    when,
)

from touchline import schemas
from touchline.functions import values
from touchline.operators import matches
from touchline.schemas import FOOTER_STATS, KEEPER_STATS, Stat
from touchline.sources import html


def bad_cells(match_pages: DataFrame) -> DataFrame:
    """Return one row per invalid value in ``matches.captures``, with its ``element``, report column and ``fault``.

    The fault is absent, blank or malformed; ``cell_text`` holds the malformed value. ``cell_no`` is the 0-based index
    among the scores, or among a keeper table's cells in one column. An element that is missing entirely produces no row.
    """
    pages = match_pages.select("page_id", "game_id", "html")
    page_fields = html.extract_page_fields(
        pages,
        matches.HEADER_PATHS,
        footers=matches.SECTION_TABLE_PATTERN,
        cells=matches.KEEPER_TABLE_PATTERN,
    )

    def validate_possession(text: Column, index: Column) -> Column:
        return _validation_error(
            lit("possession"),
            lit("possession"),
            index,
            text,
            values.percent_to_fraction(text).isNotNull(),
        )

    def validate_score(text: Column, index: Column) -> Column:
        return _validation_error(
            lit("scorebox"),
            lit("goals"),
            index,
            text,
            values.matches(text, values.INTEGER_PATTERN),
        )

    errors = concat(
        transform(F.slice("possession", 1, 1), validate_possession),
        transform(
            F.slice("scores", 1, when(size("scores") >= 2, 2).otherwise(0)),
            validate_score,
        ),
        flatten(
            array_compact(
                map_values(transform_values("footers", _validate_footer_cells))
            )
        ),
        flatten(map_values(transform_values("cells", _validate_keeper_cells))),
    )
    return page_fields.select("page_id", "game_id", inline(array_compact(errors)))


def _validation_error(
    element: Column, column_name: Column, index: Column, text: Column, is_valid: Column
) -> Column:
    """Return a struct describing the error, or null if the value is valid."""
    fault = (
        when(text.isNull(), "absent").when(text == "", "blank").otherwise("malformed")
    )
    error = struct(
        element.alias("element"),
        column_name.alias("column_name"),
        index.cast("bigint").alias("cell_no"),
        fault.alias("fault"),
        values.null_if_empty(text).alias("cell_text"),
    )
    return when(~is_valid.eqNullSafe(True), error)


def _stats_array_sql(stats: Sequence[Stat]) -> str:
    template = "named_struct('column', '{}', 'cell', '{}', 'decimal', {})"
    return f"array({', '.join(template.format(stat.column, stat.cell, stat.type == schemas.DECIMAL) for stat in stats)})"


def _matches_stat_type(text: Column, stat: Column) -> Column:
    return when(
        stat["decimal"], values.matches(text, values.DECIMAL_PATTERN)
    ).otherwise(values.matches(text, values.INTEGER_PATTERN))


def _validate_footer_cells(table_id: Column, totals: Column) -> Column:
    def validate_stat(stat: Column) -> Column:
        text = totals[stat["cell"]]
        return _validation_error(
            table_id, stat["column"], lit(0), text, _matches_stat_type(text, stat)
        )

    map_args = ", ".join(
        f"'{name}', {_stats_array_sql(stats)}" for name, stats in FOOTER_STATS.items()
    )
    expected_stats = expr(f"map({map_args})")[
        regexp_extract(table_id, rf"{matches.SECTION_TABLE_PATTERN}\z", 2)
    ]
    return when(totals.isNotNull(), transform(expected_stats, validate_stat))


def _validate_keeper_cells(table_id: Column, rows: Column) -> Column:
    def validate_column(stat: Column) -> Column:
        def validate_cell(text: Column, index: Column) -> Column:
            return _validation_error(
                table_id,
                stat["column"],
                index,
                text,
                (text == "") | _matches_stat_type(text, stat),
            )

        return transform(
            F.filter(flatten(rows), lambda cell: cell["stat"] == stat["cell"])["text"],
            validate_cell,
        )

    return flatten(transform(expr(_stats_array_sql(KEEPER_STATS)), validate_column))
