"""Column expressions over the table rows extracted by ``touchline.sources.html``."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    exists,
    get,
    lit,
    nullif,
    size,
    struct,
    transform,
    when,
)

from touchline.functions.values import null_if_placeholder


def header_positions(headers: Iterable[str]) -> Column:
    """Return a struct with the column index of each header's first occurrence in a table's ``headers``.

    Store the result as ``positions`` to use it with ``value_by_header``.
    """

    def get_position(header: str) -> Column:
        cell_index = nullif(array_position("headers", header), lit(0)).cast("int") - 1
        return cell_start_column(col("header_ends"), cell_index).alias(header)

    return struct(*map(get_position, headers))


def cell_start_column(ends: Column, cell_index: Column) -> Column:
    """Return the index of the table column where the given cell starts."""
    return when(ends.isNull() | (cell_index == 0), cell_index.cast("bigint")).otherwise(
        get(ends, cell_index - 1)
    )


def text_at(texts: Column, ends: Column, column_index: Column) -> Column:
    """Return the text of the cell that spans the given table column, or null."""
    cell_index = when(
        column_index.isNotNull(), size(F.filter(ends, lambda end: end <= column_index))
    )
    return get(
        texts, when(ends.isNull(), column_index.try_cast("int")).otherwise(cell_index)
    )


def value_by_header(row: Column, header: str) -> Column:
    """Return the row's value for one of the headers in ``positions``, or null."""
    return null_if_placeholder(
        text_at(row["texts"], row["ends"], col("positions")[header])
    )


def cell_spans(row: Column) -> Column:
    """Return each cell's ``text`` with the ``first`` and ``last`` table column it spans."""

    def build_span(text: Column, cell_index: Column) -> Column:
        start, next_start = (
            cell_start_column(row["ends"], i) for i in (cell_index, cell_index + 1)
        )
        return struct(
            text.alias("text"), start.alias("first"), (next_start - 1).alias("last")
        )

    return F.filter(
        transform(row["texts"], build_span),
        lambda x: x["text"].isNotNull() & (x["first"] <= x["last"]),
    )


def has_classes(row: Column, *names: str) -> Column:
    """Check whether the row's class attribute contains each of ``names`` as a whole word."""
    lookaheads = "".join(rf"(?=.*(?<!\S){name}(?!\S))" for name in names)
    return row["classes"].rlike(rf"(?s)\A{lookaheads}").eqNullSafe(True)


def is_filled(row: Column) -> Column:
    """Check whether a row contains data, i.e. is neither blank nor a header repeated in the table body."""
    return row["has_td"] & exists(
        row["texts"], lambda text: null_if_placeholder(text).isNotNull()
    )
