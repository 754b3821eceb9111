"""Feature tables that describe shows: term weights, reduced text vectors and the knowledge graph."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showtide.columns import SHOW
from showtide.concurrency import run_concurrently
from showtide.functions.vectors import zeros
from showtide.models import graph_encoder
from showtide.models.graph_encoder import GraphAttention
from showtide.operators import knowledge, similarity, terms
from showtide.operators.embeddings import reduce_vectors, filter_valid_vectors
from showtide.settings import EMBEDDING_DIM, REDUCED_TEXT_DIM, TEXT_DIM
from showtide.sources.scratch import materialize
from showtide.sources.stages import Workspace


@dataclass
class Content:
    """Content inputs for shows: the catalogue, text encoder vectors and optional precomputed model embeddings."""

    catalog: DataFrame
    text_vectors: DataFrame
    embeddings: DataFrame | None = None

    @cached_property
    def usable_text(self) -> DataFrame:
        """The text vectors that are complete and not all zero."""
        return filter_valid_vectors(self.text_vectors, TEXT_DIM)

    @cached_property
    def profiles(self) -> DataFrame:
        """The per-show features used to compute content similarity."""
        return similarity.build_show_profiles(self.catalog, self.text_vectors)

    @cached_property
    def version(self) -> int | None:
        """A checksum of the catalogue and text vector rows, used to detect changes."""
        hashes = [
            table.select(F.xxhash64(*table.columns).alias("row"))
            for table in (self.catalog, self.text_vectors)
        ]
        return hashes[0].union(hashes[1]).agg(F.bit_xor("row")).first()[0]


def store_tfidf(workspace: Workspace, catalog: DataFrame, min_df: int = 5) -> DataFrame:
    """Overwrite the TF-IDF weights of every show's terms."""
    return workspace.features("tfidf").write(
        terms.tfidf(materialize(terms.count_show_terms(catalog)), min_df)
    )


def store_bm25(
    workspace: Workspace, catalog: DataFrame, k1: float = 1.2, b: float = 0.75
) -> DataFrame:
    """Overwrite the BM25 weights of every show's terms."""
    return workspace.features("bm25").write(
        terms.bm25(materialize(terms.count_show_terms(catalog)), k1, b)
    )


def store_reduced_text(workspace: Workspace, valid_vectors: DataFrame) -> DataFrame:
    """Overwrite the dimensionality-reduced text vectors used as model input."""
    return workspace.features("text").write(
        reduce_vectors(valid_vectors, TEXT_DIM, REDUCED_TEXT_DIM)
    )


def store_knowledge_graph(
    workspace: Workspace, catalog: DataFrame, airings: DataFrame
) -> DataFrame:
    """Write the knowledge graph's edges and node id mapping, and return the edges."""
    graph = knowledge.build_graph(catalog, airings)
    workspace.features("graph_nodes").write(graph.nodes)
    return workspace.features("graph_edges").write(graph.edges)


def store_graph_vectors(
    workspace: Workspace, catalog: DataFrame, airings: DataFrame, embeddings: DataFrame
) -> DataFrame:
    """Smooth precomputed show embeddings over the knowledge graph and write the result."""
    edges = store_knowledge_graph(workspace, catalog, airings)
    return workspace.features("graph_smoothed").write(
        knowledge.smooth_show_vectors(edges, embeddings)
    )


def store_learned_graph_vectors(
    workspace: Workspace,
    catalog: DataFrame,
    airings: DataFrame,
    model: GraphAttention = GraphAttention(),
) -> DataFrame:
    """Train show vectors on the knowledge graph alone and write the result."""
    edges = store_knowledge_graph(workspace, catalog, airings)
    return workspace.features("graph_learned").write(
        graph_encoder.show_vectors(edges, model)
    )


def store_show_vectors(
    workspace: Workspace, content: Content, airings: DataFrame
) -> DataFrame:
    """Write each show's ranker features: its reduced text vector, followed by its smoothed embedding if provided."""
    if content.embeddings is None:
        return workspace.show_vectors.write(
            store_reduced_text(workspace, content.usable_text)
        )
    text_df, smoothed_df = run_concurrently(
        workspace.spark,
        lambda: store_reduced_text(workspace, content.usable_text),
        lambda: store_graph_vectors(
            workspace, content.catalog, airings, content.embeddings
        ).toDF(SHOW, "smoothed"),
    )
    combined_vec = F.concat(
        F.coalesce("vec", zeros(REDUCED_TEXT_DIM)),
        F.coalesce("smoothed", zeros(EMBEDDING_DIM)),
    )
    return workspace.show_vectors.write(
        text_df.join(smoothed_df, SHOW, "full").select(SHOW, combined_vec.alias("vec"))
    )
