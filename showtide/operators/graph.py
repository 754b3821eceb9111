"""Degree-normalised bipartite graphs between shows and another node kind, and vector propagation over them.

Node vectors are DataFrames with columns (kind, id, vec). `kind` distinguishes a user from a show with the same id.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showtide.columns import SHOW, USER
from showtide.functions.arrays import iter_dense_blocks, to_list_array, to_matrix
from showtide.functions.vectors import is_finite_vector, scale_vector, vector_sum, zeros
from showtide.operators.tiles import TILE, hash_to_block, map_tiles, tiles_for
from showtide.sources.scratch import materialize

USER_KIND = "user"
SHOW_KIND = "show"
NODE_KEY = ["kind", "id"]

LINKS_PER_TILE = 500_000

# Nodes with more links than this are salted across multiple tiles to limit skew.
LINKS_PER_PIECE = 16_384


def node(kind: str, id_col: str) -> Column:
    """Build a (kind, id) node struct, taking the id from `id_col`."""
    return F.struct(F.lit(kind).alias("kind"), F.col(id_col).alias("id"))


def to_node_vectors(vectors: DataFrame, kind: str, key: str) -> DataFrame:
    """Convert a (key, vec) DataFrame to node vectors."""
    return vectors.select(F.lit(kind).alias("kind"), F.col(key).alias("id"), "vec")


def select_node_kind(vectors: DataFrame, kind: str, key: str) -> DataFrame:
    """Return the node vectors of the given kind as a (key, vec) DataFrame."""
    return vectors.filter(F.col("kind") == kind).select(F.col("id").alias(key), "vec")


def to_bidirectional_edges(
    links: DataFrame, left: Column, right: Column, weight: str
) -> DataFrame:
    """Expand each link into two directed edges (src, dst, weight), one per direction."""
    directions = [
        F.struct(src.alias("src"), dst.alias("dst"))
        for src, dst in ((left, right), (right, left))
    ]
    return links.select(F.inline(F.array(*directions)), F.col(weight).alias("weight"))


def normalized_links(pairs: DataFrame, key: str, raw_weight: Column) -> DataFrame:
    """Divide the `raw_weight` of each (`key`, show) pair by the square root of the product of their weighted degrees.

    Output columns: id, tv_show_id, weight, and links (the link count for that id).
    """
    links = pairs.select(
        F.col(key).alias("id"), SHOW, raw_weight.cast("double").alias("weight")
    )
    key_degrees = links.groupBy("id").agg(
        F.sum("weight").alias("_degree"), F.count("*").alias("links")
    )
    show_degrees = links.groupBy(SHOW).agg(F.sum("weight").alias("_show_degree"))
    weight = F.col("weight") / F.sqrt(F.col("_degree") * F.col("_show_degree"))
    return (
        links.join(key_degrees, "id")
        .join(show_degrees, SHOW)
        .select("id", SHOW, weight.alias("weight"), "links")
    )


def normalized_adjacency(matrix: DataFrame) -> DataFrame:
    """Build bidirectional edges between users and watched shows, weighted by degree-normalised view counts."""
    links = normalized_links(matrix, USER, F.col("views"))
    edges = to_bidirectional_edges(
        links, node(USER_KIND, "id"), node(SHOW_KIND, SHOW), "weight"
    )
    return edges.select("src.*", "dst.*", "weight").toDF(
        "src_kind", "src_id", "dst_kind", "dst_id", "weight"
    )


@dataclass(frozen=True)
class ShowGraph:
    """Normalised links between shows and nodes of `kind`, partitioned into tiles. `routes` lists each tile's nodes."""

    kind: str
    links: DataFrame
    routes: DataFrame
    tiles: int

    @classmethod
    def build(
        cls, pairs: DataFrame, kind: str, key: str, raw_weight: Column
    ) -> "ShowGraph":
        """Build the graph from a materialised DataFrame of distinct pairs.

        Each show's links are spread across all tiles, so a high-degree show is never concentrated in one partition.
        """
        num_tiles = tiles_for(pairs.sparkSession, pairs.count(), LINKS_PER_TILE)
        salt = F.pmod(F.xxhash64(SHOW), F.ceil(F.col("links") / LINKS_PER_PIECE))
        tiled_links = normalized_links(pairs, key, raw_weight).withColumn(
            TILE, hash_to_block(num_tiles, "id", salt)
        )
        links = materialize(tiled_links.drop("links"))
        endpoints = links.select(
            TILE, F.inline(F.array(node(kind, "id"), node(SHOW_KIND, SHOW)))
        )
        return cls(kind, links, materialize(endpoints.distinct()), num_tiles)

    @classmethod
    def of_viewing(cls, matrix: DataFrame) -> "ShowGraph":
        """Build the user-show graph, weighted by view count."""
        return cls.build(matrix, USER_KIND, USER, F.col("views"))

    @property
    def nodes(self) -> DataFrame:
        """The distinct nodes (kind, id) with at least one link."""
        return self.routes.select(*NODE_KEY).distinct()

    def propagate(self, vectors: DataFrame, dim: int, hops: int) -> DataFrame:
        """Run `smooth` with missing or invalid input vectors initialised to zero, returning one row per node."""
        valid = vectors.filter(is_finite_vector("vec", dim)).withColumn(
            "vec", F.col("vec").cast("array<double>")
        )
        initial = self.nodes.join(valid, NODE_KEY, "left").withColumn(
            "vec", F.coalesce("vec", zeros(dim))
        )
        return self.smooth(materialize(initial), dim, hops)

    def smooth(self, vectors: DataFrame, dim: int, hops: int) -> DataFrame:
        """Propagate the materialised `vectors` along weighted links and average layers 0 to `hops` for each node.

        A missing row represents a zero vector in both the input and the output. Layers are summed as
        x + A(x + A(x + ...)), so none has to be stored. Each vector is shuffled once per tile, not once per link.
        """
        initial = layer_sum = vectors.select(*NODE_KEY, "vec")
        other_kind = self.kind
        for _ in range(hops):
            messages = map_tiles(
                self.links,
                self.routes.join(layer_sum, NODE_KEY),
                self.tiles,
                lambda links, node_vectors: _propagate_tile(
                    links, node_vectors, other_kind
                ),
                "kind string, id long, vec array<double>",
            )
            layer_sum = (
                messages.unionByName(initial)
                .groupBy(*NODE_KEY)
                .agg(vector_sum("vec", dim).alias("vec"))
            )
        return layer_sum.withColumn("vec", scale_vector("vec", 1 / (hops + 1)))


def _propagate_tile(
    links: pa.Table, node_vectors: pa.Table, other_kind: str
) -> Iterator[list]:
    """Yield each node's weighted sum of neighbour vectors within one tile, propagating in both directions."""
    links = links.sort_by("id")
    other_ids, row_lengths = np.unique(links["id"].to_numpy(), return_counts=True)
    show_ids, col_indices = np.unique(links[SHOW].to_numpy(), return_inverse=True)
    src_ids = node_vectors["id"].to_numpy()
    vectors = to_matrix(node_vectors["vec"])
    is_show = pc.equal(node_vectors["kind"], SHOW_KIND).to_numpy()

    other_vecs = np.zeros((len(other_ids), vectors.shape[1]))
    show_vecs = np.zeros((len(show_ids), vectors.shape[1]))
    other_vecs[np.searchsorted(other_ids, src_ids[~is_show])] = vectors[~is_show]
    show_vecs[np.searchsorted(show_ids, src_ids[is_show])] = vectors[is_show]

    other_sums = np.zeros_like(other_vecs)
    show_sums = np.zeros_like(show_vecs)
    for rows, cols, weights in iter_dense_blocks(
        row_lengths, col_indices, links["weight"].to_numpy()
    ):
        other_sums[rows] = weights @ show_vecs[cols]
        show_sums[cols] += weights.T @ other_vecs[rows]
    yield [pa.repeat(other_kind, len(other_ids)), other_ids, to_list_array(other_sums)]
    yield [pa.repeat(SHOW_KIND, len(show_ids)), show_ids, to_list_array(show_sums)]
