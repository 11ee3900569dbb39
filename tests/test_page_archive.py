"""Test that the page archive avoids redundant scans of its input. All pages are synthetic."""

import pytest

from tests.support.builders import create_df, match, create_pages_df, pages
from tests.support.compare import (
    assert_rows_equal,
    with_read_counter,
    list_files,
    collect_sorted_tuples,
)
from touchline.sources import tables
from touchline.sources.pages import PageTable


@pytest.fixture(params=[0, tables.SMALL_TABLE_BYTES], ids=["large", "small"])
def archived(request, spark, tmp_path, monkeypatch) -> PageTable:
    """Return a page table containing captures 1 and 2."""
    monkeypatch.setattr(tables, "SMALL_TABLE_BYTES", request.param)
    table = PageTable(spark, str(tmp_path / "match_pages.parquet"))
    table.append_new(create_pages_df(spark, match("c1"), match("c2")))
    return table


def test_already_archived_batch_is_scanned_once(spark, archived):
    batch_df, rows_read = with_read_counter(
        create_pages_df(spark, match("c1"), match("c2"))
    )
    assert archived.append_new(batch_df) == 0
    assert rows_read.value == 2


def test_append_scans_batch_once_before_write_and_lookup_scans_urls_once(
    spark, archived
):
    batch_df, rows_read = with_read_counter(
        create_pages_df(spark, match("c1"), match("c2"), match("c3"))
    )
    assert archived.append_new(batch_df) == 1
    assert rows_read.value == 2 * 3
    urls_df, urls_read = with_read_counter(
        create_pages_df(spark, match("c3")).select("url")
    )
    assert collect_sorted_tuples(archived.around(urls_df), "url", "html") == [
        match("c3")
    ]
    assert urls_read.value == 1


def test_append_handles_null_empty_and_duplicate_captures(spark, archived):
    null_html_rows = pages((None, None), ("", None), first_id=3)
    empty_html_rows = pages((None, ""), first_id=5)
    null_id_rows = [empty_html_rows[0] | {"page_id": None}]
    batches = [
        null_html_rows * 2,
        pages(match("d1")) + empty_html_rows,
        null_id_rows,
        null_id_rows,
    ]
    assert [
        archived.append_new(create_df(spark, "match_pages", rows)) for rows in batches
    ] == [2, 1, 1, 1]
    files_before = list_files(archived.path)
    assert archived.append_new(create_pages_df(spark)) == 0
    assert list_files(archived.path) == files_before
    assert_rows_equal(
        archived.read(),
        pages(match("c1"), match("c2"))
        + null_html_rows
        + empty_html_rows
        + null_id_rows * 2,
    )
    assert_rows_equal(
        archived.captures_of(create_df(spark, "match_pages", empty_html_rows)),
        null_html_rows[:1] + empty_html_rows + null_id_rows * 2,
    )
