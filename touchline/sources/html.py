"""Replace the ``html`` column of a page table with the raw text fields that a job needs.

Each page is parsed once, in the task that scans it, and produces one row. Casting and validation are
left to Spark. Spark cannot push predicates down through this step, so filter the pages first.
"""

import re
from collections import deque
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, try_element_at
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_schema

from touchline.runtime import limit_arrow_batch_size, repartition_if_needed
from touchline.sources.markup import Elements, map_distinct_values

# Approximate limit on the bytes of HTML parsed at a time, regardless of the session's Arrow batch size.
CHUNK_BYTES = 8 * 1024 * 1024
MAX_COLUMN_INDEX = 2**63 - 1

Columns = dict[str, pa.Array]


class ColumnSpan(NamedTuple):
    """A range of adjacent columns in a row that is occupied by one cell, or is a gap if ``cell`` is None."""

    start: int
    end: int
    cell: int | None


def extract_table_rows(
    pages: DataFrame,
    table_id: Column | None = None,
    stat_classes: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add the ``headers``, ``body`` and ``foot`` of the table with ``table_id`` (default: the first); null if absent.

    Each row has ``classes``, ``has_td`` and the ``texts`` of its cells from left to right, including cells that
    extend into it through ``rowspan``, with null for gaps. ``ends`` holds each cell's exclusive end column, and is
    null if every cell occupies one column. ``headers`` and ``header_ends`` come from the last header row.

    ``stat_classes`` maps ``data-stat`` names to CSS classes. Each name adds a row field for the first matching
    ``td``, containing its ``sole_text`` flag and the ``href`` and ``link_text`` of its first link.
    """

    def parse_rows(rows: Elements) -> pa.Array:
        cells = rows.parts("th", "td")
        data_cells = _filter_by_tag(cells, "td")
        fields = {
            "classes": rows.attribute("class"),
            "has_td": pc.invert(data_cells.first().absent),
            **_compute_row_layout(cells),
        }
        if stat_classes:
            candidates = _filter_by_stat(data_cells, stat_classes)
            for stat, class_name in stat_classes.items():
                cell = _filter_by_class(
                    _filter_by_stat(candidates, [stat]), class_name
                ).first()
                fields[stat] = _build_struct_array(
                    cell, sole_text=cell.has_sole_text(), **_extract_link(cell)
                )
        return rows.per_parent(_build_struct_array(rows, **fields))

    def parse_table(table: Elements) -> Columns:
        head, body, foot = _split_table_sections(table)
        head_rows = head.per_parent(
            _build_struct_array(head, **_compute_row_layout(head.parts("th", "td")))
        )
        return {"head": head_rows, "body": parse_rows(body), "foot": parse_rows(foot)}

    last_header = try_element_at("head", lit(-1))
    extracted = _extract_table(pages, table_id, parse_table)
    return extracted.withColumns(
        {"headers": last_header["texts"], "header_ends": last_header["ends"]}
    ).drop("head")


def extract_table_cells(pages: DataFrame, table_id: Column | None = None) -> DataFrame:
    """Add a table's ``body``, with each row's ``classes`` and its raw ``cells``. Spans are not resolved."""

    def parse_table(table: Elements) -> Columns:
        _, rows, _ = _split_table_sections(table)
        cells = rows.parts("th", "td")
        cell_structs = _build_struct_array(
            cells,
            tag=cells.name(),
            classes=cells.attribute("class"),
            stat=cells.attribute("data-stat"),
            text=cells.text(),
            href=cells.find_all("a").first().attribute("href"),
        )
        row_structs = _build_struct_array(
            rows, classes=rows.attribute("class"), cells=cells.per_parent(cell_structs)
        )
        return {"body": rows.per_parent(row_structs)}

    return _extract_table(pages, table_id, parse_table)


def extract_page_fields(
    pages: DataFrame,
    texts: Mapping[str, Sequence[str]] | None = None,
    **table_id_patterns: str
) -> DataFrame:
    """Add text selected from anywhere on a page, and data from tables whose cells are keyed by ``data-stat``.

    ``texts`` maps output columns to paths of ``#id``, ``tag`` or ``tag.class`` selectors. Each selector descends
    into its first match, except the last, which returns the text of all its matches.

    Each additional keyword argument is a regex for table ids, and adds a map column from the matching ids to:

    - ``footers``: the first footer's text by stat name, keeping the first of any duplicates; null without a footer.
    - ``lines``: for each body row, its ``texts`` in the same form, and the ``href`` and ``link_text`` of its first cell.
    - ``cells``: for every row, the ``stat`` and ``text`` of all its cells that have a ``data-stat``.
    """
    extractors = {
        "footers": _extract_footer_stats,
        "lines": _extract_stat_rows,
        "cells": _extract_stat_cells,
    }

    def parse_page(page: Elements) -> Columns:
        elements_with_id = page.identified()
        columns = {
            name: _select_texts(page, elements_with_id, selectors)
            for name, selectors in (texts or {}).items()
        }
        for column_name, pattern in table_id_patterns.items():
            tables = _filter_by_id(_filter_by_tag(elements_with_id, "table"), pattern)
            columns[column_name] = _build_map_array(
                tables, tables.attribute("id"), extractors[column_name](tables)
            )
        return columns

    return _extract_from_html(pages, parse_page)


def _filter_by_tag(elements: Elements, name: str) -> Elements:
    return elements[np.asarray(pc.equal(elements.name(), name))]


def _filter_by_id(elements: Elements, pattern: str) -> Elements:
    return elements.where(
        elements.attribute("id"), re.compile(pattern, re.DOTALL).fullmatch
    )


def _filter_by_class(elements: Elements, name: str) -> Elements:
    return elements.where(
        elements.attribute("class"), lambda classes: name in classes.split()
    )


def _filter_by_stat(cells: Elements, stats: Collection[str]) -> Elements:
    return cells.where(cells.attribute("data-stat"), lambda stat: stat in stats)


def _build_struct_array(elements: Elements, **fields: pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(
        list(fields.values()), list(fields), mask=elements.absent
    )


def _build_map_array(elements: Elements, keys: pa.Array, values: pa.Array) -> pa.Array:
    return pa.MapArray.from_arrays(
        elements.per_parent(keys).offsets, keys, values, mask=elements.within.absent
    )


def _extract_link(cell: Elements) -> Columns:
    link = cell.find_all("a").first()
    return {"href": link.attribute("href"), "link_text": link.text()}


def _select_texts(
    page: Elements, elements_with_id: Elements, selectors: Sequence[str]
) -> pa.Array:
    scope = page
    for selector in selectors:
        tag, _, class_name = selector.partition(".")
        matches = (
            _filter_by_id(elements_with_id, re.escape(selector[1:]))
            if selector.startswith("#")
            else scope.find_all(tag)
        )
        matches = _filter_by_class(matches, class_name) if class_name else matches
        scope = matches.first()
    return matches.per_parent(matches.text()).fill_null([])


def _split_table_sections(table: Elements) -> tuple[Elements, Elements, Elements]:
    """Split a table's rows into header, body and footer rows."""
    rows = table.parts("tr")
    in_head, in_foot = (
        np.isin(rows.starts, table.parts(tag).parts("tr").starts)
        for tag in ("thead", "tfoot")
    )
    return rows[in_head], rows[~in_head & ~in_foot], rows[in_foot]


def _map_text_by_stat(cells: Elements) -> pa.Array:
    stat_cells = cells.first_by("data-stat")
    return _build_map_array(
        stat_cells, stat_cells.attribute("data-stat"), stat_cells.text()
    )


def _extract_footer_stats(table: Elements) -> pa.Array:
    return _map_text_by_stat(table.parts("tfoot").first().parts("td"))


def _extract_stat_rows(table: Elements) -> pa.Array:
    _, rows, _ = _split_table_sections(table)
    cells = rows.parts("th", "td")
    return rows.per_parent(
        _build_struct_array(
            rows,
            texts=_map_text_by_stat(_filter_by_tag(cells, "td")),
            **_extract_link(cells.first())
        )
    )


def _extract_stat_cells(table: Elements) -> pa.Array:
    rows = table.parts("tr")
    cells = rows.parts("td")
    stat_cells = cells[np.asarray(cells.attribute("data-stat").is_valid())]
    return rows.per_parent(
        stat_cells.per_parent(
            _build_struct_array(
                stat_cells,
                stat=stat_cells.attribute("data-stat"),
                text=stat_cells.text(),
            )
        )
    )


def _compute_row_layout(cells: Elements) -> Columns:
    """Compute each row's ``texts`` and ``ends``. Cells are not repeated per column, so ``colspan`` costs no memory."""
    colspans = _parse_spans(cells, "colspan")
    rowspans = _parse_spans(cells, "rowspan")
    cells_by_row = cells.per_parent(pa.array(np.arange(len(cells))))
    table_by_row = cells.within.parents
    spans_by_row: dict[int, list[ColumnSpan]] = {}
    for row in np.unique(cells.parents[(colspans > 1) | (rowspans > 1)]).tolist():
        carried_spans = []
        while row not in spans_by_row:
            spans_by_row[row] = _place_row_cells(
                [(cell, int(colspans[cell])) for cell in cells_by_row[row].as_py()],
                carried_spans,
            )
            occupied_spans = (
                span for span in spans_by_row[row] if span.cell is not None
            )
            carried_spans = [
                span
                for span in occupied_spans
                if row + 1 - cells.parents[span.cell] < rowspans[span.cell]
            ]
            if (
                carried_spans
                and row + 1 < len(cells_by_row)
                and table_by_row[row + 1] == table_by_row[row]
            ):
                row += 1
    take_indices = np.arange(len(cells_by_row))
    take_indices[list(spans_by_row)] = len(cells_by_row) + np.arange(len(spans_by_row))
    cell_indices = pa.array(
        [[span.cell for span in spans] for spans in spans_by_row.values()],
        cells_by_row.type,
    )
    ends = pa.array(
        [
            [min(span.end, MAX_COLUMN_INDEX) for span in spans]
            for spans in spans_by_row.values()
        ],
        cells_by_row.type,
    )
    cell_indices = pa.concat_arrays([cells_by_row, cell_indices]).take(take_indices)
    return {
        "texts": pa.ListArray.from_arrays(
            cell_indices.offsets, cells.text().take(cell_indices.values)
        ),
        "ends": pa.concat_arrays(
            [pa.nulls(len(cells_by_row), cells_by_row.type), ends]
        ).take(take_indices),
    }


def _parse_spans(cells: Elements, attribute: str) -> np.ndarray:
    def parse_span(raw_value: str) -> int:
        match = re.fullmatch(r"(?a)\s*0*([1-9][0-9]{0,19})[0-9]*\s*", raw_value)
        return min(int(match[1]), MAX_COLUMN_INDEX) if match else 1

    return (
        map_distinct_values(cells.attribute(attribute), parse_span, pa.int64())
        .fill_null(1)
        .to_numpy()
    )


def _place_row_cells(
    row_cells: list[tuple[int, int]], carried_spans: list[ColumnSpan]
) -> list[ColumnSpan]:
    """Assign a row's ``(cell, width)`` pairs to the columns not occupied by rowspans from earlier rows."""
    spans = []
    pending = deque(carried_spans)
    column = 0
    for cell, width in row_cells:
        while width:
            if pending and pending[0].start == column:
                spans.append(pending.popleft())
            else:
                spans.append(
                    ColumnSpan(
                        column,
                        (
                            min(column + width, pending[0].start)
                            if pending
                            else column + width
                        ),
                        cell,
                    )
                )
                width -= spans[-1].end - column
            column = spans[-1].end
    for span in pending:
        spans += (
            [ColumnSpan(column, span.start, None), span]
            if span.start > column
            else [span]
        )
        column = span.end
    return spans


def _extract_table(
    pages: DataFrame,
    table_id: Column | None,
    parse_table: Callable[[Elements], Columns],
) -> DataFrame:
    if table_id is None:
        return _extract_from_html(
            pages, lambda page: parse_table(page.find_all("table").first())
        )

    def parse_table_by_id(page: Elements, target_ids: pa.Array) -> Columns:
        tables = _filter_by_tag(page.identified(), "table")
        is_target = pc.equal(
            tables.attribute("id"), target_ids.take(tables.parents)
        ).fill_null(False)
        return parse_table(tables[np.asarray(is_target)].first())

    return _extract_from_html(
        pages.withColumn("table_id", table_id), parse_table_by_id, "table_id"
    )


def _extract_from_html(
    pages: DataFrame, parse_page: Callable[..., Columns], *arg_columns: str
) -> DataFrame:
    """Replace ``html`` and the string columns in ``arg_columns`` with the columns ``parse_page`` derives from them."""
    limit_arrow_batch_size(pages.sparkSession)
    input_columns = ["html", *arg_columns]
    passthrough_schema = StructType(
        [field for field in pages.schema if field.name not in input_columns]
    )

    def parse_chunk(html: pa.Array, *args: pa.Array) -> Columns:
        return parse_page(Elements.pages(html), *args)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_ids = (
                pc.binary_length(batch["html"]).fill_null(0).to_numpy().cumsum()
                // CHUNK_BYTES
            )
            for start, end in pairwise(
                [*np.unique(chunk_ids, return_index=True)[1], len(batch)]
            ):
                chunk = batch[start:end]
                parsed_columns = parse_chunk(*(chunk[name] for name in input_columns))
                yield pa.record_batch(
                    {name: chunk[name] for name in passthrough_schema.names}
                    | parsed_columns
                )

    # Infer the schema of the added columns by parsing an empty batch.
    parsed_schema = pa.record_batch(
        parse_chunk(*(pa.array([], pa.string()) for _ in input_columns))
    ).schema
    return repartition_if_needed(pages, "page_id").mapInArrow(
        parse_batches,
        StructType([*passthrough_schema, *from_arrow_schema(parsed_schema)]),
    )
