"""Helpers for building test corpora. Generated texts are synthetic, with words sampled from invented syllables."""

import os
import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "aa": "ka lo mi nu pe ra so ti vu wa".split(),
    "bb": "brö dsch fen gär hul jeß krü lent mög nitz".split(),
    "cc": "да ко ли мы не по ру сто ве жи".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "?!",
    "12 345",
    "a",
    "\x00",
    "𝒜𝒜 中文 İß é",
    "x" * 70_000,
]


def generate_text(num_words: int, seed: object, language: str = "aa") -> str:
    rng = random.Random(repr(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_words(text: str, one_in_n: int, seed: object) -> str:
    """Return the text with one in ``one_in_n`` words replaced at random."""
    words = text.split()
    rng = random.Random(repr(seed))
    for i in rng.sample(range(len(words)), len(words) // one_in_n):
        words[i] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def create_text_df(
    spark: SparkSession, rows: Iterable[tuple], id_column: str = "doc_id"
) -> DataFrame:
    """Create a DataFrame with three partitions from (id, text) pairs."""
    schema = pa.schema({id_column: pa.int64(), "text": pa.string()})
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    return spark.createDataFrame(arrow_table).repartition(3)


def create_documents_df(
    spark: SparkSession, texts: Iterable[str | None], id_column: str = "doc_id"
) -> DataFrame:
    """Create a DataFrame of texts with sequential IDs starting at 0."""
    return create_text_df(spark, enumerate(texts), id_column)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus some whose names collide with operators' internal columns or need quoting."""
    return df.withColumns(
        {name: lit("extra") for name in (*names, "id", "count", "col", "a.b")}
    )


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect values ordered by ``doc_id``, as scalars for one column or tuples for several."""
    data = df.select("doc_id", *columns).toArrow().sort_by("doc_id").to_pydict()
    return (
        data[columns[0]]
        if len(columns) == 1
        else list(zip(*(data[name] for name in columns)))
    )


def data_dir(name: str = "sf0.001") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def table(name: str, dataset: str = "sf0.001") -> dict[str, list]:
    """Read a sample table into a dict of column values, with rows sorted by the first column."""
    arrow_table = pq.read_table(f"{data_dir(dataset)}/{name}.parquet")
    return arrow_table.sort_by(arrow_table.column_names[0]).to_pydict()
