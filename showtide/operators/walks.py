"""Random walks over a symmetric graph, given as edges (src, dst, weight) with integer weights.

Edges are sampled by cumulative weight. Each unit of weight has a global offset (a "ticket"), and a node's edges cover
a contiguous range. A step samples an offset in that range and finds its edge with an equi-join. No adjacency list is
built, the cost of a step is independent of degree, and walks at a hub are spread over its whole range, limiting skew.

Walks have the schema (start, walk, path, codes). `path` lists the visited nodes, and `codes` holds a unique 64-bit
id for each of them.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showtide.columns import SESSION, SHOW, USER
from showtide.functions.draws import random_int, random_uniform
from showtide.operators.graph import SHOW_KIND, USER_KIND, to_bidirectional_edges, node
from showtide.operators.ordering import running_total
from showtide.operators.sequences import number_views, with_preceding
from showtide.operators.tiles import num_blocks, broadcast_if_small
from showtide.settings import SEED
from showtide.sources.scratch import materialize

EDGES_PER_CELL = 2

# Maximum number of cells that one row is exploded into at a time.
_CELLS_PER_RUN = 4096

# Estimated size of one edge in a join's hash table.
_EDGE_BYTES = 128


def build_viewing_graph(matrix: DataFrame) -> DataFrame:
    """Build the bipartite graph of users and the shows they watched, weighted by view count."""
    return to_bidirectional_edges(
        matrix, node(USER_KIND, USER), node(SHOW_KIND, SHOW), "views"
    )


def build_transition_graph(views: DataFrame) -> DataFrame:
    """Materialize the graph of in-session transitions between different shows, weighted by count in both directions."""
    lagged_df = with_preceding(number_views(views, SESSION), SESSION, SHOW, depth=1)
    pairs = lagged_df.select(
        F.get("preceding", 0).alias("previous"), SHOW, F.lit(1).alias("weight")
    )
    edges = to_bidirectional_edges(
        pairs.filter(F.col("previous") != F.col(SHOW)),
        F.col("previous"),
        F.col(SHOW),
        "weight",
    )
    return materialize(edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight")))


@dataclass(frozen=True)
class _Tickets:
    """Cumulative-weight index for sampling edges.

    `nodes` holds each node's first offset (`code`) and total weight (`tickets`). `exits` indexes the edges by cell.
    """

    nodes: DataFrame
    exits: DataFrame
    per_cell: int
    edge_count: int

    @classmethod
    def issue(cls, edges: DataFrame) -> "_Tickets":
        edge_offsets = running_total(edges, ["src", "dst"], "weight", "_first")
        node_totals = edge_offsets.groupBy(F.col("src").alias("node")).agg(
            F.min("_first").alias("code"),
            F.sum("weight").alias("tickets"),
            F.count("*").alias("_edges"),
        )
        nodes = materialize(node_totals)
        total_weight, edge_count = (
            total or 1 for total in nodes.agg(F.sum("tickets"), F.sum("_edges")).first()
        )
        cell_width = num_blocks(total_weight * EDGES_PER_CELL, edge_count)

        # A heavily weighted edge spans many cells. Split its range into chunks and repartition before exploding them.
        dst_nodes = nodes.select("node", "code", "tickets").toDF(
            "dst", "_code", "_tickets"
        )
        last_offset = (F.col("_first") + F.col("weight") - 1).alias("_last")
        edge_ranges = edge_offsets.join(dst_nodes, "dst").select(
            "_first", last_offset, "dst", "_code", "_tickets"
        )
        first_cell = _cell(F.col("_first"), cell_width)
        last_cell = _cell(F.col("_last"), cell_width)
        chunk_starts = F.sequence(
            first_cell, last_cell, F.lit(_CELLS_PER_RUN).cast("long")
        )
        chunks = edge_ranges.withColumn("_run", F.explode(chunk_starts))
        cells = F.explode(
            F.sequence("_run", F.least(F.col("_run") + _CELLS_PER_RUN - 1, last_cell))
        )
        edge_index = materialize(
            chunks.repartition("_run").withColumn("_cell", cells).drop("_run")
        )
        return cls(nodes.drop("_edges"), edge_index, cell_width, edge_count)

    def walkers(self, walks_per_node: int) -> DataFrame:
        return self.nodes.select(
            F.col("node").alias("start"),
            F.explode(F.sequence(F.lit(1), F.lit(walks_per_node))).alias("walk"),
            F.array("node").alias("path"),
            F.array("code").alias("codes"),
            "tickets",
        )

    def propose(self, walkers: DataFrame, seed: int, *keys: Column | str) -> DataFrame:
        """Sample a neighbour of each row's current node by edge weight, adding `dst`, `_code` and `_tickets`."""
        offset = F.element_at("codes", -1) + random_int(
            F.col("tickets"), seed, "move", "start", "walk", *keys
        )
        samples = walkers.withColumn("_ticket", offset).withColumn(
            "_cell", _cell(F.col("_ticket"), self.per_cell)
        )
        edge_index = broadcast_if_small(self.exits, 2 * self.edge_count * _EDGE_BYTES)
        matched_df = samples.join(edge_index, "_cell").filter(
            F.col("_ticket").between(F.col("_first"), F.col("_last"))
        )
        return matched_df.select(*walkers.columns, "dst", "_code", "_tickets")


def weighted_walks(
    edges: DataFrame, walks_per_node: int = 5, num_steps: int = 10, seed: int = SEED
) -> DataFrame:
    """Generate walks from every node, sampling each step in proportion to weight (DeepWalk, Perozzi et al. 2014)."""
    sampler = _Tickets.issue(edges)
    walkers = sampler.walkers(walks_per_node)
    for step in range(num_steps):
        walkers = _advance_walkers(sampler.propose(walkers, seed, F.lit(step)))
    return walkers.drop("tickets")


def second_order_walks(
    edges: DataFrame,
    walks_per_node: int = 5,
    num_steps: int = 10,
    return_bias: float = 0.5,
    outward_bias: float = 2.0,
    seed: int = SEED,
    num_proposals: int = 12,
) -> DataFrame:
    """Generate second-order biased random walks (node2vec, Grover and Leskovec 2016).

    From the second step on, a weight is multiplied by `return_bias` for the previous node, by 1 for that node's
    neighbours and by `outward_bias` for all others. Weighting every neighbour would take a row per walker and
    neighbour, so steps use rejection sampling: a walker draws `num_proposals` first-order samples and takes the first
    one accepted. If all are rejected, it stays in place and retries. The distribution is exact and all walks complete.
    """
    sampler = _Tickets.issue(edges)
    adjacency = edges.select(
        F.col("src").alias("_previous"), "dst", F.lit(1.0).alias("_linked")
    )
    adjacency = broadcast_if_small(adjacency, sampler.edge_count * _EDGE_BYTES)
    bias = F.when(F.col("dst") == F.col("_previous"), return_bias).otherwise(
        F.coalesce("_linked", F.lit(outward_bias))
    )
    is_active = F.size("path") <= num_steps

    def attempt_step(walkers: DataFrame, attempt: int) -> DataFrame:
        trial_ids = F.explode(
            F.sequence(F.lit(1), F.when(is_active, num_proposals).otherwise(1))
        )
        trials = walkers.withColumns(
            {"_try": trial_ids, "_previous": F.try_element_at("path", F.lit(-2))}
        )
        proposals = sampler.propose(trials, seed, F.lit(attempt), "_try").join(
            adjacency, ["_previous", "dst"], "left"
        )
        draw = random_uniform(
            seed, "accept", "start", "walk", F.lit(attempt), "_try"
        ) * max(return_bias, 1.0, outward_bias)
        accepted_id = F.when(
            is_active & (F.col("_previous").isNull() | (draw < bias)), F.col("_try")
        )
        step_cols = [
            F.min_by(column, "_passed").alias(column)
            for column in ("dst", "_code", "_tickets")
        ]
        return _advance_walkers(
            proposals.withColumn("_passed", accepted_id)
            .groupBy(*walkers.columns)
            .agg(*step_cols)
        )

    walkers, walks, attempt = sampler.walkers(walks_per_node), None, 0
    remaining_steps = num_steps
    while remaining_steps is not None:
        for _ in range(remaining_steps + 1):
            walkers, attempt = attempt_step(walkers, attempt), attempt + 1
        walkers = materialize(walkers)
        completed_df = walkers.filter(~is_active).drop("tickets")
        walks = completed_df if walks is None else walks.unionByName(completed_df)
        walkers = walkers.filter(is_active)
        remaining_steps = walkers.agg(F.max(num_steps + 1 - F.size("path"))).first()[0]
    return walks


def _advance_walkers(walkers: DataFrame) -> DataFrame:
    """Advance each walk to `dst`, leaving it unchanged if `dst` is null."""
    return walkers.selectExpr(
        "start",
        "walk",
        "if(dst IS NULL, path, concat(path, array(dst))) AS path",
        "if(dst IS NULL, codes, concat(codes, array(_code))) AS codes",
        "coalesce(_tickets, tickets) AS tickets",
    )


def _cell(offset: Column, cell_width: int) -> Column:
    return F.floor(offset / cell_width)
