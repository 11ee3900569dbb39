"""Queries that run each corpus operator on a full table from a data folder, using production parameters."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_set,
    crc32,
    greatest,
    length,
    lit,
    sha2,
    size,
    struct,
)

from touchline.llm import (
    bpe,
    decontamination,
    jaccard,
    language,
    licenses,
    neighbours,
    repeats,
    toxicity,
)
from touchline.runtime import limit_arrow_batch_size, repartition_if_needed
from touchline.sources.tables import get_table_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOXICITY_THRESHOLD = 0.3


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the tables ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``conversations``."""
    return spark.read.parquet(get_table_path(folder, name))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table, repartitioning it if there are too few files to use all cores."""
    limit_arrow_batch_size(spark)
    return repartition_if_needed(
        read_corpus_table(spark, folder, "documents"), "doc_id"
    )


def read_vocabulary(folder: str | None = None) -> bpe.Vocabulary:
    """Read the multilingual vocabulary from ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return bpe.Vocabulary.read(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity. A quarter of the documents are held out from all training."""
    docs = read_documents(spark, sf_dir)
    labels = read_corpus_table(spark, sf_dir, "labels")
    model = toxicity.fit_toxicity(
        docs.where(~_is_held_out()), labels.where(~_is_held_out())
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the benchmark items that each document contains, either verbatim or paraphrased."""
    docs = read_documents(spark, sf_dir)
    leaks = decontamination.find_leaks(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    leaks_by_doc = leaks.groupBy("doc_id").agg(
        F.max("overlap").alias("overlap"),
        array_sort(collect_set(struct("item_id", "start", "end"))).alias("items"),
    )
    return (
        docs.select("doc_id")
        .join(leaks_by_doc, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "items IS NOT NULL contaminated",
            "nvl(overlap, 0) overlap",
            "nvl(items, array()) items",
        )
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and match count (Jaccard >= 0.8 on five-word shingles)."""
    return jaccard.jaccard_join(read_documents(spark, sf_dir))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language and count its language switches. A quarter are held out from training."""
    docs = read_documents(spark, sf_dir)
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.where(~_is_held_out()))
    )
    num_switches = (
        greatest(size("lang_spans") - 1, lit(0)).cast("bigint").alias("n_switches")
    )
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score", num_switches
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect the licences declared in each document and report their most restrictive terms."""
    scanned_docs = licenses.scan_licenses(read_documents(spark, sf_dir))
    return scanned_docs.select(
        "doc_id", "licenses", "license_terms", "license_sentences"
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning digests of the token ids and decoded bytes."""
    return bpe.round_trip(read_documents(spark, sf_dir), read_vocabulary()).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 100-byte substrings that also occur earlier in the corpus, and hash each document's remaining bytes."""
    return repeats.remove_duplicate_substrings(read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding by quantised inner product."""
    vectors = read_corpus_table(spark, sf_dir, "embeddings").withColumn(
        "vector", neighbours.quantise("embedding")
    )
    return neighbours.top_k(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2
