"""The knowledge graph linking shows to their genres, actors, directors and channels."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showtide.columns import CHANNEL, SHOW
from showtide.functions.text import labels
from showtide.operators import graph
from showtide.operators.ordering import number_rows
from showtide.settings import EMBEDDING_DIM
from showtide.sources.scratch import materialize

ENTITY_KIND = "entity"


@dataclass(frozen=True)
class KnowledgeGraph:
    """A graph stored as `edges` (tv_show_id, relation, entity, show_idx, entity_idx) and `nodes` (kind, name, idx)."""

    edges: DataFrame
    nodes: DataFrame


def build_graph(catalog: DataFrame, airings: DataFrame) -> KnowledgeGraph:
    """Build the graph from distinct (show, relation, entity) triples. Shows and entities share one 0-based index.

    Entities are keyed by relation and name, so a person who both acts and directs becomes two nodes.
    """

    def to_entity_structs(relation: str, names: Column | str) -> Column:
        relation_col = F.lit(relation).alias("relation")
        return F.transform(
            labels(names), lambda name: F.struct(relation_col, name.alias("entity"))
        )

    entities = F.concat(
        to_entity_structs("genre", "genres"),
        to_entity_structs("actor", "actors"),
        to_entity_structs("director", F.array("director")),
    )
    channels = airings.select(
        SHOW,
        F.lit("channel").alias("relation"),
        F.col(CHANNEL).cast("string").alias("entity"),
    )
    links = materialize(
        catalog.select(SHOW, F.inline(entities)).unionByName(channels.distinct())
    )

    endpoints = links.select(F.lit("show"), F.col(SHOW).cast("string")).union(
        links.select("relation", "entity")
    )
    nodes = number_rows(
        endpoints.toDF("kind", "name").distinct(), ["kind", "name"], "idx"
    )
    shows = (
        nodes.filter(F.col("kind") == "show")
        .select(F.col("name").try_cast("long"), "idx")
        .toDF(SHOW, "show_idx")
    )
    edges = links.join(shows, SHOW).join(
        nodes.toDF("relation", "entity", "entity_idx"), ["relation", "entity"]
    )
    return KnowledgeGraph(
        edges.select(SHOW, "relation", "entity", "show_idx", "entity_idx"), nodes
    )


def build_adjacency(edges: DataFrame) -> graph.ShowGraph:
    """Build the degree-normalised graph between shows and entity indices from the materialized `edges`."""
    return graph.ShowGraph.build(edges, ENTITY_KIND, "entity_idx", F.lit(1))


def smooth_show_vectors(
    edges: DataFrame, shows: DataFrame, dim: int = EMBEDDING_DIM, hops: int = 2
) -> DataFrame:
    """Propagate show vectors over shared entities without training (Wu et al. 2019), so cold-start shows get one."""
    smoothed = build_adjacency(edges).propagate(
        graph.to_node_vectors(shows, graph.SHOW_KIND, SHOW), dim, hops
    )
    return graph.select_node_kind(smoothed, graph.SHOW_KIND, SHOW)
