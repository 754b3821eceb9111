"""Connected components using distributed union-find.

Each task runs union-find on its local edges and emits one edge per node, to the smallest node in its local component.
Between passes, a node's parents are linked to the smallest of them, and each edge is redirected to its grandparent.
These are the small-star and large-star steps of Kiveris et al. (2014), so even long chains converge in few passes.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showtide.functions.arrays import flatten_values, list_lengths
from showtide.llm.batches import slice_by_size
from showtide.llm.tables import broadcast_if_small, skew_aware_join, store
from showtide.sources.scratch import release

FOREST_SCHEMA = "node long, root long"

_LINKS_AT_ONCE = 500_000


def connected_components(forest: DataFrame) -> DataFrame:
    """Return `(node, root)` for every connected non-root node, where `root` is the smallest node in its component.

    `forest` is the output of `merge_links` or `merge_partners` from any number of tasks. Those run in the same tasks
    that generate the edges, so a dense cluster's full edge list is never shuffled or written.
    """
    forest = store(forest)
    while not (unresolved := store(_find_unresolved_nodes(forest))).isEmpty():
        leaves = forest.join(
            broadcast_if_small(unresolved).select(F.col("root").alias("node")),
            "node",
            "left_anti",
        )
        internal_nodes = unresolved.select("root", F.array_min("above")).toDF(
            "node", "root"
        )
        joined = skew_aware_join(
            leaves.unionByName(internal_nodes), unresolved, ["root"], spread=["node"]
        )
        edges = joined.select(
            "node", F.array(F.coalesce(F.array_min("above"), "root")).alias("partners")
        )
        parent_edges = unresolved.select(
            F.array_min("above").alias("node"), F.col("above").alias("partners")
        )
        previous_forest = forest
        forest = store(merge_partners(edges.unionByName(parent_edges)))
        release(previous_forest, unresolved)
    release(unresolved)
    return forest


def merge_partners(df: DataFrame) -> DataFrame:
    """Apply `merge_links` to each partition of an adjacency list with a long `node` and a `partners` array."""

    def iter_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for rows in slice_by_size(list_lengths(batch["partners"]), _LINKS_AT_ONCE):
                nodes = batch["node"][rows].to_numpy()
                neighbors = batch["partners"][rows]
                yield np.stack(
                    [
                        np.repeat(nodes, list_lengths(neighbors)),
                        flatten_values(neighbors),
                    ]
                )

    return df.select("node", "partners").mapInArrow(
        lambda batches: merge_links(iter_edges(batches)), FOREST_SCHEMA
    )


def merge_links(edge_batches: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Reduce edges, given as (2, n) arrays of node ids, to `FOREST_SCHEMA` rows with the same connectivity."""
    buffer, count = [np.zeros((2, 0), np.int64)], 0
    for edges in edge_batches:
        buffer.append(edges)
        count += edges.shape[1]
        if count >= _LINKS_AT_ONCE:
            buffer = [_union_find(np.hstack(buffer))]
            count = 0
            if buffer[0].shape[1] >= _LINKS_AT_ONCE:
                yield pa.record_batch(list(buffer[0]), ["node", "root"])
                buffer = [buffer[0][:, :0]]
    yield pa.record_batch(list(_union_find(np.hstack(buffer))), ["node", "root"])


def _find_unresolved_nodes(forest: DataFrame) -> DataFrame:
    """Find nodes with multiple parent edges or with both a parent and a child, listing their parents in `above`.

    Each merge emits one edge per node, so a node's parent count is bounded by the number of merges.
    """
    sources = forest.select(F.col("node").alias("root"), F.col("root").alias("above"))
    endpoints = sources.unionByName(forest.select("root"), allowMissingColumns=True)
    node_stats = endpoints.groupBy("root").agg(
        F.collect_set("above").alias("above"), F.count("*").alias("links")
    )
    return node_stats.filter((F.size("above") > 0) & (F.col("links") > 1)).drop("links")


def _union_find(edges: np.ndarray) -> np.ndarray:
    """Run union-find on a (2, n) edge array and return a (2, m) array of non-root nodes and their roots."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parents = np.arange(len(nodes))
    while (is_unmerged := endpoints[0] != endpoints[1]).any():
        endpoints = endpoints[:, is_unmerged]
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
    return np.stack([nodes, nodes[parents]])[:, parents != np.arange(len(nodes))]
