"""Five-stage pipeline that converts raw documents into token IDs for training.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages except the last
preserve their input columns, and every stage returns an empty DataFrame for empty input.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from touchline.llm import bpe, decontamination, jaccard, language, secrets
from touchline.llm.queries import read_corpus_table, read_documents, read_vocabulary
from touchline.runtime import limit_arrow_batch_size, written
from touchline.settings import build_session

MIN_LANGUAGE_SHARE = 0.5


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter to documents where at least half the words belong to one of the corpus languages.

    Null texts and texts with no letters are dropped. The model is trained on the ``lang`` labels. Unlabelled documents
    are scored like any other, but the result is empty if no document is labelled. Duplicate rows are preserved.
    """
    limit_arrow_batch_size(spark)
    return language.filter_by_language_score(
        docs, language.fit_language_model(docs), MIN_LANGUAGE_SHARE
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each near-duplicate cluster.

    Duplicate rows collapse to one row, as do all null and empty texts. Rows with a null ID are dropped.
    """
    limit_arrow_batch_size(spark)
    return jaccard.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a ``benchmark`` item. Null texts and uncontaminated duplicate rows are preserved."""
    limit_arrow_batch_size(spark)
    return decontamination.drop_leaks(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``. No rows are dropped, and null texts stay null."""
    limit_arrow_batch_size(spark)
    return secrets.redact_secrets(docs, secrets.fit_tagger(docs)).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as packed token IDs and flag whether they decode losslessly. Null texts yield no tokens."""
    limit_arrow_batch_size(spark)
    encoded_df = bpe.round_trip(
        docs.select("doc_id", "text", "lang", "source"), read_vocabulary()
    )
    is_lossless = col("decoded") == coalesce("text", lit("")).cast("binary")
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "packed_ids",
        is_lossless.alias("lossless"),
    )


PIPELINE_STAGES = [
    ("language_id", keep_identified),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each stage's output as Parquet for the next."""
    docs = read_documents(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    data_folder, output_folder = sys.argv[1:]
    run(build_session(), data_folder).write.parquet(output_folder)
