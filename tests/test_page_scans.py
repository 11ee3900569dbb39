"""Test that Parquet scans decode pages in small batches regardless of file size. All pages are synthetic."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from touchline import runtime, schemas
from touchline.sources.tables import read_table, get_table_path
from touchline.streaming import feeds, sinks

BATCH_SIZE_KEY = "spark.sql.parquet.columnarReaderBatchSize"


@pytest.fixture(autouse=True)
def plain_session(spark, configure) -> None:
    configure(BATCH_SIZE_KEY, 1)
    spark.conf.unset(BATCH_SIZE_KEY)


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    """Write a pages table and a teams table, each as a single file of 2,048 rows, and return their directory."""
    ids_df = spark.range(0, 2048, numPartitions=1)
    base_dir = str(tmp_path)
    ids_df.selectExpr("id AS page_id", "'<p>' AS html").write.parquet(
        get_table_path(base_dir, "match_pages")
    )
    ids_df.selectExpr("string(id) AS id", "'Rovers' AS name").write.parquet(
        get_table_path(base_dir, "teams")
    )
    return base_dir


def count_scan_batches(spark, data_dir: str, table_name: str) -> int:
    df = read_table(spark, data_dir, table_name)
    assert len(df.collect()) == 2048
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .child()
        .metrics()
        .apply("numInputBatches")
        .value()
    )


def test_page_table_scan_uses_small_batches(spark, data_dir):
    assert count_scan_batches(spark, data_dir, "teams") == 1
    assert count_scan_batches(spark, data_dir, "match_pages") == 4


def test_preserves_session_reader_batch_size(spark, data_dir):
    spark.conf.set(BATCH_SIZE_KEY, 1024)
    assert count_scan_batches(spark, data_dir, "match_pages") == 2


def test_page_stream_uses_small_reader_batches(spark, data_dir):
    def record_batch(batch_df):
        batch_stats.append(
            (batch_df.count(), batch_df.sparkSession.conf.get(BATCH_SIZE_KEY))
        )

    batch_stats = []
    stream_df = feeds.read_file_stream(
        spark, get_table_path(data_dir, "match_pages"), schemas.PAGES
    )
    sinks.start_foreach_batch_query(
        stream_df, record_batch, f"{data_dir}/progress"
    ).awaitTermination()
    assert batch_stats == [(2048, "512")]


def test_replay_writes_small_row_groups(spark, monkeypatch):
    monkeypatch.setattr(runtime, "ROW_GROUP_BYTES", 0)
    high_entropy_expr = "array_join(transform(sequence(1, 64), part -> sha2(concat(id, '-', part), 512)), '')"
    single_partition_df = spark.range(0, 4000, numPartitions=1).selectExpr(
        "id AS page_id", f"{high_entropy_expr} AS html"
    )
    (file,) = Path(
        urlparse(feeds.Replay.of(single_partition_df, "page_id", 1).folder).path
    ).rglob("*.parquet")
    metadata = pq.read_metadata(file)
    assert metadata.num_rows == 4000
    assert (
        max(
            metadata.row_group(i).total_byte_size
            for i in range(metadata.num_row_groups)
        )
        < 20 * 1024 * 1024
    )
