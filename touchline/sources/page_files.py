"""Export and import captures between a page table and a directory of HTML files.

The directory contains UTF-8 ``html/<page_id>.html`` files and a JSON Lines manifest under ``manifest/``.
A capture with a null body appears in the manifest without a file name.
"""

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, octet_length, when
from pyspark.sql.types import StructType

from touchline import schemas
from touchline.runtime import materialize, repartition_if_needed
from touchline.schemas import INTEGER, TEXT, TIME, struct
from touchline.sources import files
from touchline.sources.pages import PageTable

MANIFEST_SCHEMA = struct(
    page_id=INTEGER, url=TEXT, fetched_at=TIME, file_name=TEXT, n_bytes=INTEGER
)
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"
FILES_PER_BATCH = 64


def export_pages(pages: DataFrame, output_dir: str) -> None:
    """Export ``pages`` to a new directory. A capture is added to the manifest only after its file is fully written."""
    html_uri = files.qualify_path(pages.sparkSession, f"{output_dir}/html")

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(html_uri)
        fs.create_dir(path)
        for batch in batches:
            for name, body in zip(batch["file_name"].to_pylist(), batch["html"]):
                if name is not None:
                    temp_path = f"{path}/.{uuid.uuid4().hex}"
                    with fs.open_output_stream(temp_path) as stream:
                        stream.write(body.as_buffer())
                    fs.move(temp_path, f"{path}/{name}")
            yield batch.select(MANIFEST_SCHEMA.names)

    export_df = repartition_if_needed(pages, "page_id").withColumns(
        {
            "file_name": when(
                col("html").isNotNull(), format_string("%d.html", "page_id")
            ),
            "n_bytes": octet_length("html").cast("bigint"),
        }
    )
    manifest = export_df.mapInArrow(write_files, MANIFEST_SCHEMA)
    manifest.write.option("timestampNTZFormat", TIMESTAMP_FORMAT).json(
        f"{output_dir}/manifest"
    )


def read_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory's manifest, failing on any record that does not match the schema."""
    reader = spark.read.schema(MANIFEST_SCHEMA).options(
        mode="FAILFAST", timestampNTZFormat=TIMESTAMP_FORMAT
    )
    return reader.json(f"{input_dir}/manifest")


def read_pages(manifest: DataFrame, input_dir: str) -> DataFrame:
    """Load each manifest entry's file into the ``html`` column. A task opens only the files for its own rows.

    Fails if a file is missing or its size differs from the manifest.
    """
    html_uri = files.qualify_path(manifest.sparkSession, f"{input_dir}/html")

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(html_uri)

        def read_file(name: str, expected_size: int | None) -> bytes:
            if (
                file_info := fs.get_file_info(f"{path}/{name}")
            ).size is None or expected_size not in (None, file_info.size):
                raise OSError(f"{name} is missing or differs in size from the manifest")
            with fs.open_input_file(file_info.path) as file:
                return file.read()

        for batch in batches:
            for chunk in (
                batch[offset : offset + FILES_PER_BATCH]
                for offset in range(0, len(batch), FILES_PER_BATCH)
            ):
                bodies = [
                    row["file_name"] and read_file(row["file_name"], row["n_bytes"])
                    for row in chunk.to_pylist()
                ]
                yield chunk.append_column("html", pa.array(bodies, pa.binary()))

    pages = manifest.select(*MANIFEST_SCHEMA.names).mapInArrow(
        read_files, StructType([*MANIFEST_SCHEMA]).add("html", "binary")
    )
    return pages.withColumn("html", col("html").cast("string")).select(
        *schemas.PAGES.names
    )


def import_pages(input_dir: str, table: PageTable) -> int:
    """Append the captures not yet in ``table`` and return their count. Only the manifest is shuffled."""
    new_entries = materialize(
        table.unseen(read_manifest(table.spark, input_dir)).dropDuplicates(["page_id"])
    )
    count, total_bytes = new_entries.agg(F.count("*"), F.sum("n_bytes")).first()
    if not count:
        return 0
    return table.prepare_unseen(
        read_pages(table.clustered(new_entries, total_bytes or 0), input_dir)
    )()
