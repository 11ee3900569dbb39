"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration every node merges into its lowest-hash neighbour, which shrinks the graph by a
constant factor, so even long chains need only a logarithmic number of iterations. Here a node's
neighbours are all nodes reachable within one batch of edges, which speeds up convergence further.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct, xxhash64

from touchline import settings
from touchline.operators.keys import look_up
from touchline.runtime import written, write_and_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected ``node`` with the root of its ``component``. ``edges`` has two columns of the same type."""
    edges, edge_count = write_and_count(_deduplicate_edges(edges))
    proposal_schema = "node {0}, leader {0}, rank bigint".format(edges.dtypes[0][1])
    batch_size = settings.get_max_group_rows(edges.sparkSession)
    root_mappings = []
    while edge_count or not root_mappings:
        ranked = edges.withColumns(
            {
                f"rank_{endpoint}": xxhash64(lit(len(root_mappings)), endpoint)
                for endpoint in "ab"
            }
        )
        batched = ranked.coalesce(edge_count // batch_size + 1)
        proposals = written(
            batched.mapInPandas(
                partial(_propose_component_roots, batch_size), proposal_schema
            )
        )
        min_rank_root = F.min(struct("rank", "leader"))["leader"].alias("component")
        root_mappings.append(
            roots := written(proposals.groupBy("node").agg(min_rank_root))
        )
        partly_contracted = proposals.join(roots.toDF("node", "a"), "node")
        contracted = look_up(partly_contracted, roots.toDF("leader", "b"), ["leader"])
        edges, edge_count = write_and_count(
            _deduplicate_edges(contracted.select("a", "b"))
        )
    components = root_mappings.pop()
    for roots in reversed(root_mappings):
        merged = look_up(
            roots, components.toDF("component", "merged_into"), ["component"]
        )
        components = merged.select(
            "node", coalesce("merged_into", "component").alias("component")
        )
    return components


def local_connected_components(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the lowest node index in each node's component, computed in memory from the ``src``-``dst`` edges."""
    parent = np.arange(num_nodes)
    while (parent[src] != parent[dst]).any():
        np.minimum.at(
            parent,
            np.maximum(parent[src], parent[dst]),
            np.minimum(parent[src], parent[dst]),
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.toDF("a", "b")
        .where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _coalesce_batches(
    min_rows: int, parts: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Concatenate small Arrow batches until they reach ``min_rows`` rows. The last batch may be smaller."""
    buffer = []
    for part in parts:
        buffer.append(part)
        if sum(map(len, buffer)) >= min_rows:
            yield pd.concat(buffer)
            buffer = []
    if buffer:
        yield pd.concat(buffer)


def _propose_component_roots(
    batch_size: int, parts: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """For each node in a batch of edges, yield the lowest-ranked node reachable within that batch."""
    for edges in _coalesce_batches(batch_size, parts):
        endpoints = pd.concat(
            edges[[endpoint, f"rank_{endpoint}"]].set_axis(["node", "rank"], axis=1)
            for endpoint in "ab"
        )
        nodes = endpoints.drop_duplicates().sort_values(
            ["rank", "node"], ignore_index=True
        )
        src, dst = pd.Index(nodes["node"]).get_indexer(endpoints["node"]).reshape(2, -1)
        root_idx = local_connected_components(src, dst, len(nodes))
        yield nodes.assign(
            leader=nodes["node"].to_numpy()[root_idx],
            rank=nodes["rank"].to_numpy()[root_idx],
        )
