"""Test that Arrow batches of pages are capped at a few megabytes regardless of partition size. All pages are synthetic."""

import pyarrow as pa
import pytest

from tests.support.builders import fixture, match, create_pages_df, pages
from touchline import runtime
from touchline.sources import html


class PythonStageReached(Exception):
    """Raised to abort a job just before it would pass its pages to Python."""


@pytest.fixture(autouse=True)
def plain_session(spark, configure) -> None:
    configure(runtime.ARROW_BATCH_BYTES_CONF, 1)
    spark.conf.unset(runtime.ARROW_BATCH_BYTES_CONF)


def test_arrow_batch_size_is_bounded(spark):
    page_bytes = 256 * 1024
    pages_df = spark.range(160).selectExpr(
        "id AS page_id", f"repeat('x', {page_bytes}) AS html"
    )
    rows = html._extract_from_html(
        pages_df,
        lambda batch: {"held": pa.array([len(batch)] * len(batch), pa.int64())},
    ).collect()
    assert sorted(row.page_id for row in rows) == list(range(160))
    assert max(row.held for row in rows) * page_bytes <= 4 * 1024 * 1024 + page_bytes


def test_preserves_session_arrow_batch_limit(spark):
    spark.conf.set(runtime.ARROW_BATCH_BYTES_CONF, 12345)
    html.extract_table_rows(create_pages_df(spark, match()))
    assert spark.conf.get(runtime.ARROW_BATCH_BYTES_CONF) == "12345"
