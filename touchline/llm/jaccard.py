"""Similarity self-join of documents on the Jaccard similarity of their word shingles, using an LSH forest.

1. Sketch every document in one pass. Documents with identical shingle sets are collapsed into one row with a count.
2. Split the forest into buckets (branches) at the shortest prefix that can be needed. Buckets with the same minimum
   id form a group, so near-duplicates that share many buckets are shuffled only a few times.
3. Each task finds and verifies candidate pairs in one group, or in two blocks of a large group. It returns each
   member's link count and one connected member, so the row count is never quadratic in the group size.
4. Compute connected components to get the clusters.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from touchline.llm import corpus
from touchline.llm.arrays import list_array, struct_array
from touchline.llm.lsh_forest import LshForest, ShingleSets
from touchline.operators.components import (
    connected_components,
    local_connected_components,
)
from touchline.operators.keys import look_up, bloom_prefilter
from touchline.runtime import written

# Approximate limits per block, in bytes of text and in documents.
BLOCK_BYTES = 1 << 20
BLOCK_DOCUMENTS = 128
FINGERPRINT_COLUMNS = ["high", "low"]


def jaccard_join(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    forest: LshForest = LshForest(),
) -> DataFrame:
    """Cluster near-duplicates and return one row per document with its integer id, ``class_id`` and ``n_links``.

    Two documents are linked if their similarity is at least the forest's threshold. ``n_links`` is the number of
    linked documents, including exact duplicates, and ``class_id`` is the minimum id in the connected component.

    Full texts are compared by words, ignoring case and punctuation. A text without words (null is treated as empty)
    is linked only to identical texts. Rows with a null id are dropped, and rows with the same id are deduplicated,
    keeping the greatest text. All other columns are ignored.
    """
    clusters = _cluster_documents(
        corpus.deduplicate_by_id(docs, id_column, text), id_column, text, forest
    )
    return clusters.withColumnRenamed("id", id_column)


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    forest: LshForest = LshForest(),
) -> DataFrame:
    """Keep the row with the minimum id in each ``jaccard_join`` cluster, preserving all columns."""
    docs = corpus.deduplicate_by_id(docs, id_column, text)
    return corpus.exclude_ids(
        docs,
        id_column,
        _cluster_documents(docs, id_column, text, forest).where("id != class_id"),
    )


def _cluster_documents(
    docs: DataFrame, id_column: str, text: str, forest: LshForest
) -> DataFrame:
    texts = docs.select(
        col(id_column).cast("bigint").alias("id"), corpus.readable(text).alias("text")
    )
    sketch = corpus.apply_text_udf(
        partial(_compute_sketches, forest),
        "high bigint, low bigint, branches array<bigint>",
        "text",
    )
    sketches = written(
        corpus.expand_struct(
            texts.withColumn("bytes", octet_length("text")), sketch
        ).drop("text")
    )
    agg_exprs = (
        "min(id) AS id",
        "count(*) AS copies",
        "max(bytes) AS bytes",
        "any_value(branches) AS branches",
    )
    distinct_sets = written(
        sketches.groupBy(FINGERPRINT_COLUMNS).agg(*map(expr, agg_exprs))
    )

    def search_block_pair(block_pair: pa.Table) -> pa.Table:
        return _search(forest, block_pair)

    block_pairs = _replicate_to_block_pairs(
        written(_get_bucket_members(distinct_sets)), texts
    ).groupBy("leader", "row", "column")
    links = written(
        block_pairs.applyInArrow(
            search_block_pair, "id bigint, links bigint, connected bigint"
        )
    )

    components = written(connected_components(links.select("id", "connected")))
    min_ids = components.groupBy("component").agg(F.min("node").alias("class_id"))
    clusters = look_up(components, min_ids, ["component"]).select(
        col("node").alias("id"), "class_id"
    )
    degrees = links.groupBy("id").agg(F.sum("links").alias("links"))
    set_clusters = distinct_sets.join(clusters, "id", "left").join(
        degrees, "id", "left"
    )
    set_clusters = set_clusters.selectExpr(
        *FINGERPRINT_COLUMNS,
        "coalesce(class_id, id) class_id",
        "copies - 1 + nvl(links, 0) n_links"
    )
    return look_up(
        sketches.select("id", *FINGERPRINT_COLUMNS), set_clusters, FINGERPRINT_COLUMNS
    ).select("id", "class_id", "n_links")


def _compute_sketches(forest: LshForest, texts: pa.Array) -> pa.StructArray:
    shingle_sets = ShingleSets(texts, forest.shingle_words)
    high, low = shingle_sets.fingerprints()
    branches = list_array(
        forest.branches(shingle_sets).ravel(), np.arange(len(texts) + 1) * forest.trees
    )
    return struct_array(high=high, low=low, branches=branches)


def _get_bucket_members(distinct_sets: DataFrame) -> DataFrame:
    """Return one row per ``leader`` (minimum id in a bucket) and shingle set, skipping singleton buckets.

    ``trees`` is a bitmask of the trees in which the set has that leader.
    """
    assignments = distinct_sets.select(
        "id", "copies", "bytes", posexplode("branches").alias("tree", "branch")
    )
    shared_buckets = (
        assignments.groupBy("branch")
        .agg(F.min("id").alias("leader"), count("*").alias("sets"))
        .where("sets > 1")
    )
    members = look_up(assignments, shared_buckets.drop("sets"), ["branch"], "inner")
    return members.groupBy("leader", "id", "copies", "bytes").agg(
        expr("bit_or(1L << tree) AS trees")
    )


def _replicate_to_block_pairs(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Join members to their texts and replicate each to every block pair (``row``, ``column``) containing its block."""
    group_bytes = F.sum(greatest("bytes", lit(BLOCK_BYTES // BLOCK_DOCUMENTS)))
    block_counts = members.groupBy("leader").agg(
        least(ceil(group_bytes / BLOCK_BYTES), count("*")).alias("blocks")
    )
    return (
        look_up(members, block_counts, ["leader"])
        .join(bloom_prefilter(texts, members, ["id"]), "id")
        .withColumn("block", pmod(xxhash64("id"), col("blocks")))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"row": least("block", "other"), "column": greatest("block", "other")}
        )
        .drop("bytes", "blocks", "other")
    )


def _search(forest: LshForest, block_pair: pa.Table) -> pa.Table:
    """Return the link count and minimum connected id of each linked member, within one block pair.

    Link counts include each neighbour's exact duplicates.
    """
    block_pair = block_pair.sort_by("id")
    ids, copies, trees, block = (
        block_pair[name].to_numpy() for name in ("id", "copies", "trees", "block")
    )
    is_same_block = block_pair["row"][0] == block_pair["column"][0]
    pair_mask = (
        np.less.outer(ids, ids) if is_same_block else np.less.outer(block, block)
    )
    src, dst = forest.links(
        ShingleSets(block_pair["text"].combine_chunks(), forest.shingle_words),
        pair_mask,
        trees,
    )
    link_counts = np.bincount(
        np.append(src, dst), copies[np.append(dst, src)], len(ids)
    ).astype(np.int64)
    component_ids = ids[local_connected_components(src, dst, len(ids))]
    return pa.table(
        {"id": ids, "links": link_counts, "connected": component_ids}
    ).filter(link_counts > 0)
