"""Append-only tables of captured pages, laid out so that selective reads skip unrelated HTML bodies."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    lit,
    octet_length,
    sha2,
    struct,
)
from pyspark.sql.types import StructType

from touchline import schemas
from touchline.operators.keys import prune_files_by_key, semi_join
from touchline.runtime import materialize, written
from touchline.sources.tables import AppendOnlyTable, get_table_path

# Target size of the uncompressed HTML in each file.
HTML_BYTES_PER_FILE = 256 * 1024 * 1024
PAGE_KINDS = ("schedule", "match")


@dataclass(frozen=True)
class PageTable(AppendOnlyTable):
    """A table with one row per capture. Appends are sorted by URL, so a URL spans few files and row groups."""

    schema: StructType = field(default_factory=lambda: schemas.PAGES)
    key: Sequence[str] = ("page_id",)

    WRITE_OPTIONS = {"parquet.block.size": 16 * 1024 * 1024}

    def around(self, keys: DataFrame) -> DataFrame:
        """Read HTML bodies only from files that contain one of ``keys``. The keys are materialized once."""
        return prune_files_by_key(self.read(), materialize(keys), keys.columns)

    def unseen(
        self, rows: DataFrame, existing_ids: DataFrame | None = None
    ) -> DataFrame:
        """Anti-join ``rows`` against ``existing_ids``, which are computed first if not provided.

        There are usually few of them, in which case Spark broadcasts them and avoids shuffling HTML bodies.
        """
        return rows.join(
            self._repeated_ids(rows) if existing_ids is None else existing_ids,
            list(self.key),
            "left_anti",
        )

    def prepare(self, rows: DataFrame) -> Callable[[], int]:
        """Stage new captures. One pass records ids and sizes; ``rows`` is rescanned only if some are new."""
        rows = rows.select(*self.schema.names)
        sizes = materialize(
            rows.select(*self.key, octet_length("html").alias("n_bytes"))
        )
        existing_ids = self._repeated_ids(sizes)
        count, total_bytes = (
            self.unseen(sizes, existing_ids).agg(F.count("*"), F.sum("n_bytes")).first()
        )
        if not count:
            return lambda: 0
        new_rows = self.unseen(rows, existing_ids)
        return self.prepare_unseen(
            self.clustered(new_rows, total_bytes or 0).dropDuplicates(self._row_order())
        )

    def clustered(self, rows: DataFrame, html_bytes: int) -> DataFrame:
        """Range-partition ``rows`` to match the table's file layout. HTML bodies can be added afterwards."""
        return rows.repartitionByRange(
            max(math.ceil(html_bytes / HTML_BYTES_PER_FILE), 1), *self._row_order()
        )

    def captures_of(self, urls: DataFrame) -> DataFrame:
        """Return exactly the captures of the given URLs."""
        return semi_join(self.around(urls.select("url")), urls, ["url"])

    def _repeated_ids(self, rows: DataFrame) -> DataFrame:
        ids = rows.select(*self.key)
        return written(semi_join(super().around(ids).select(*self.key), ids, self.key))

    def _in_files(self, rows: DataFrame) -> DataFrame:
        return rows

    def _row_order(self) -> list[str]:
        return ["url", "page_id"]


def archive(spark: SparkSession, archive_dir: str) -> dict[str, PageTable]:
    """Return the page tables in ``archive_dir`` by page kind. Any job can use it as its data directory."""
    return {
        kind: PageTable(spark, get_table_path(archive_dir, f"{kind}_pages"))
        for kind in PAGE_KINDS
    }


def summarize_captures(pages: DataFrame) -> DataFrame:
    """Return the capture count, distinct body count, total bytes and latest capture for each URL.

    Only hashes of the HTML bodies are shuffled.
    """
    hashed_pages = pages.select(
        "url", "page_id", "fetched_at", sha2("html", 256).alias("sha256"), "html"
    )
    latest_capture = F.max(
        struct(
            *(
                col(name).alias(f"last_{name}")
                for name in ("page_id", "fetched_at", "sha256")
            )
        )
    )
    summaries = hashed_pages.groupBy("url").agg(
        F.count("*").alias("captures"),
        count_distinct("sha256").alias("distinct_bodies"),
        F.sum(coalesce(octet_length("html"), lit(0))).alias("n_bytes"),
        latest_capture.alias("last"),
    )
    return summaries.select("*", "last.*").drop("last")
