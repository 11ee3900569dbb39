"""Test that captures are unchanged by a file export/import round trip. All pages are synthetic."""

import datetime

import pytest

from tests.support.builders import create_df, pages
from tests.support.compare import assert_rows_equal, list_files
from touchline.sources import page_files
from touchline.sources.pages import PageTable

HTML_BODIES = ["<p>a\r\nb\rc\n</p>\n", "﻿Åskby 𝒜 \x00", "", None, " ", "<p>" * 400_000]
SPECIAL_CHARS_URL = 'https://stats.example/?q="a,b"\n\t\\'


def test_round_trip_appends_only_new_captures(spark, tmp_path):
    captures = pages(*((SPECIAL_CHARS_URL, body) for body in HTML_BODIES), first_id=-1)
    captures[0]["fetched_at"] += datetime.timedelta(microseconds=1)
    table = PageTable(spark, str(tmp_path / "table"))
    for name, rows, expected_count in (
        ("some pages", captures[2:4], 2),
        ("all", captures, 4),
    ):
        page_files.export_pages(
            create_df(spark, "schedule_pages", rows), str(tmp_path / name)
        )
        assert page_files.import_pages(str(tmp_path / name), table) == expected_count
    files_before = list_files(table.path)
    assert page_files.import_pages(str(tmp_path / "all"), table) == 0
    assert list_files(table.path) == files_before
    assert_rows_equal(table.read(), captures)


def test_import_fails_on_truncated_file(spark, tmp_path):
    page_files.export_pages(
        create_df(spark, "schedule_pages", pages((SPECIAL_CHARS_URL, "<p>whole</p>"))),
        str(tmp_path),
    )
    (tmp_path / "html" / "1.html").write_text("<p>wh")
    table = PageTable(spark, str(tmp_path / "table"))
    with pytest.raises(Exception, match="1.html is missing or differs in size"):
        page_files.import_pages(str(tmp_path), table)
    assert not list_files(table.path)
