"""Community detection with a parallel Louvain method (Blondel, Guillaume, Lambiotte and Lefebvre 2008).

Unlike label propagation, Louvain compares edge weights with those expected from community size alone, so hubs
do not collapse the whole network into one community.

Each level takes dozens of sweeps, so its edges are partitioned into blocks once and cached. A sweep shuffles only
node labels and community volumes.
"""

import logging
import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenwharf.functions.totals import sum_where
from tokenwharf.graph import blocks
from tokenwharf.graph.components import find_connected_components
from tokenwharf.graph.network import (
    Network,
    add_reverse_edges,
    relabel,
    drop_self_loops,
)
from tokenwharf.operators.skew import lookup
from tokenwharf.sources.storage import HIGH_COMPRESSION_CODEC, ScratchSpace, materialize

# Use one block per core, as long as the edge count per block stays within these bounds.
_MIN_BLOCK_EDGES = 200_000
_MAX_BLOCK_EDGES = 2_000_000
# A node with more edges than this would skew its block, so its candidate moves are aggregated across all tasks.
_HUB_EDGES = 2_000_000
# Modularity changes below this threshold are treated as floating-point error.
_EPSILON = 1e-9

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _Level:
    """A graph partitioned into `width` blocks: per-block `edges`, cross-block node `requests` and `hub_edges`."""

    width: int
    edges: DataFrame
    requests: DataFrame
    hub_edges: DataFrame | None


def address_communities(transfers: DataFrame) -> DataFrame:
    """Assign each address in the largest connected component to a `community`, identified by its minimum address.

    `community_size` is the number of addresses, and `cohesion` is the fraction of their edge weight (distinct
    transfers) that stays within the community. Each level moves nodes until modularity stops improving, then
    contracts every community into one node. The algorithm stops when a level yields no gain.
    """
    with ScratchSpace(
        transfers.sparkSession, "communities", codec=HIGH_COMPRESSION_CODEC
    ) as scratch:
        network = Network.of(transfers, scratch, weighted=True)
        # Ranks preserve the sort order of the hashes they replace, and compress to a third of the size.
        sorted_nodes = network.addresses.select("node").orderBy("node")
        ranks = scratch.keep(
            sorted_nodes.withColumn("label", F.monotonically_increasing_id())
        )
        graph, levels = _coarsen_graph(
            scratch.keep(_summed(relabel(network.edges, ranks))), scratch
        )
        members = _resolve_membership(network.addresses, [ranks, *levels], scratch)
        sizes = members.groupBy("node").agg(
            F.min("address").alias("community"), F.count("*").alias("community_size")
        )
        communities = _with_main_component(
            sizes.join(_compute_strengths(graph), "node"), graph, scratch
        )
        cohesion = (F.col("inside") / F.col("strength")).alias("cohesion")
        community_stats = communities.select(
            "node", "community", "community_size", cohesion
        )
        return materialize(lookup(members, community_stats, "node").drop("node"))


def _coarsen_graph(
    graph: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the graph with one node per final community, and each level's `node` to `label` mapping."""
    levels = []
    total, modularity = _compute_weight_and_modularity(graph)
    while total:
        level, gain = _optimize_labels(graph, total, scratch)
        if not gain:
            break
        graph = scratch.supersede(graph, _summed(relabel(graph, level)))
        modularity = modularity + gain
        levels.append(level)
    log.info(
        "communities reach a modularity of %.3f after %d levels",
        modularity,
        len(levels),
    )
    return graph, levels


def _optimize_labels(
    graph: DataFrame, total: int, scratch: ScratchSpace
) -> tuple[DataFrame, float]:
    """Run one level from singleton communities, and return the `label` of each `node` and the modularity gain.

    Moves that improve modularity individually can reduce it when applied together, so the best labels so far are
    kept. The level ends once a sweep in each direction has failed to improve on them.
    """
    nodes = scratch.keep(_compute_strengths(graph))
    with _cache_blocks(graph, nodes, scratch) as level:
        state = scratch.supersede(
            nodes,
            _build_sweep_state(
                level, nodes.withColumns({"label": nodes.node, "merit": F.lit(0.0)})
            ),
        )
        best_state, best_sweep, scores = state, 0, []
        while (sweep := len(scores)) <= best_sweep + 2:
            prev_state, stale_states = state, {state, best_state}
            state = scratch.keep(
                _build_sweep_state(
                    level, _moved(level, prev_state, total, downward=sweep % 2 == 0)
                )
            )
            scores.append(state.agg(F.sum("merit")).first()[0])
            if scores[sweep] > scores[best_sweep] + _EPSILON:
                best_state, best_sweep = prev_state, sweep
            scratch.release(*stale_states - {best_state})
        labels = scratch.keep(
            _extract_assignments(_with_volumes(level, best_state)).select(
                "node", "label"
            )
        )
    scratch.release(best_state, state)
    log.debug("a level settled after %d sweeps", best_sweep)
    return labels, scores[best_sweep] - scores[0]


@contextmanager
def _cache_blocks(
    graph: DataFrame, nodes: DataFrame, scratch: ScratchSpace
) -> Iterator[_Level]:
    """Cache the graph partitioned by block for reuse across sweeps. Lost partitions reload from scratch storage."""
    spark = graph.sparkSession
    edges = add_reverse_edges(graph)
    num_edges, hubs = nodes.agg(
        F.sum("edges"), F.collect_list(F.when(nodes.edges > _HUB_EDGES, nodes.node))
    ).first()
    cores = min(
        spark.sparkContext.defaultParallelism, math.ceil(num_edges / _MIN_BLOCK_EDGES)
    )
    num_blocks = max(cores, math.ceil(num_edges / _MAX_BLOCK_EDGES))
    is_hub = F.col("source").isin(hubs)
    edge_messages = edges.filter(~is_hub).mapInArrow(
        lambda batches: blocks.send_edges(batches, num_blocks), blocks.MESSAGE_SCHEMA
    )
    by_block = edge_messages.repartitionById(num_blocks, "block").groupBy("block")
    indexed = scratch.keep(
        by_block.applyInArrow(
            lambda messages: blocks.index_block_edges(messages, num_blocks),
            blocks.MESSAGE_SCHEMA,
        )
    )
    block_edges = indexed.filter(F.col("sender") == blocks.SELF_SENDER)
    requests = scratch.reopen(indexed, spark).filter(
        F.col("sender") != blocks.SELF_SENDER
    )
    cached = [
        df.repartitionById(num_blocks, "block").persist()
        for df in (block_edges, requests)
    ]
    try:
        # Spark only uses a cache's partitioning once the cache is materialized.
        for df in cached:
            df.count()
        yield _Level(
            num_blocks, *cached, drop_self_loops(edges.filter(is_hub)) if hubs else None
        )
    finally:
        for df in cached:
            df.unpersist()
    scratch.release(indexed)


def _moved(level: _Level, state: DataFrame, total: int, downward: bool) -> DataFrame:
    """Run one sweep, choosing for each node the neighbouring community with the highest modularity gain.

    All nodes move simultaneously, so two could swap labels indefinitely. To prevent this, a sweep allows moves
    only to lower labels or only to higher ones. `merit` is a node's modularity contribution in its previous
    community. Summed over all nodes, it equals the modularity before the sweep, up to a constant.
    """
    messages = _with_volumes(level, state)
    requests_with_state = level.requests.groupBy("block").cogroup(
        messages.groupBy("block")
    )
    responses = requests_with_state.applyInArrow(
        blocks.answer_requests, blocks.MESSAGE_SCHEMA
    ).repartitionById(level.width, "block")
    edges_with_responses = level.edges.groupBy("block").cogroup(
        responses.groupBy("block")
    )
    moves = edges_with_responses.applyInArrow(
        lambda edges, updates: blocks.choose_moves(edges, updates, total, downward),
        blocks.MOVE_SCHEMA,
    )
    if level.hub_edges is None:
        return moves
    return moves.unionByName(
        _choose_hub_moves(
            level.hub_edges, _extract_assignments(messages), total, downward
        )
    )


def _choose_hub_moves(
    edges: DataFrame, assignments: DataFrame, total: int, downward: bool
) -> DataFrame:
    """Choose the best move for each hub node, whose edges are distributed across all tasks."""
    self_loops = edges.select(
        "source", F.col("source").alias("target"), F.lit(0).alias("weight")
    ).distinct()
    own_strength = F.max(
        F.when(F.col("source") == F.col("node"), F.col("strength"))
    ).alias("own_strength")
    neighbors = (
        edges.unionByName(self_loops)
        .withColumnRenamed("target", "node")
        .join(assignments, "node")
    )
    community_weights = neighbors.groupBy("source", "label", "volume").agg(
        F.sum("weight").alias("weight"), own_strength
    )
    is_current = F.isnotnull("own_strength")
    label = F.col("label")
    hubs = community_weights.filter(is_current).select(
        "source", F.col("own_strength").alias("strength")
    )
    weight = F.col("weight")
    volume = F.col("volume")
    strength = F.col("strength").cast("double")
    gain = weight * float(total) - strength * (
        volume - F.coalesce("own_strength", F.lit(0))
    )
    best_label = F.max_by(label, F.struct(gain, is_current, label))
    current_label = F.max(F.when(is_current, label))
    new_label = (
        F.least(current_label, best_label)
        if downward
        else F.greatest(current_label, best_label)
    )
    contribution = (
        F.max(F.when(is_current, weight - strength * (volume / total))) / total
    )
    candidates = community_weights.join(F.broadcast(hubs), "source").groupBy(
        F.col("source").alias("node"), "strength"
    )
    return candidates.agg(new_label.alias("label"), contribution.alias("merit"))


def _build_sweep_state(level: _Level, moves: DataFrame) -> DataFrame:
    """Encode moves as the block messages that hold the state between sweeps."""
    num_blocks = level.width
    return moves.mapInArrow(
        lambda batches: blocks.send_moves(batches, num_blocks), blocks.MESSAGE_SCHEMA
    )


def _with_volumes(level: _Level, state: DataFrame) -> DataFrame:
    """Return node labels and their community volumes, partitioned by block."""
    is_local = F.col("sender") == blocks.SELF_SENDER
    partial_volumes = state.filter(~is_local).repartitionById(level.width, "block")
    volumes = partial_volumes.groupBy("block").applyInArrow(
        blocks.answer_volumes, blocks.MESSAGE_SCHEMA
    )
    return volumes.unionByName(state.filter(is_local)).repartitionById(
        level.width, "block"
    )


def _extract_assignments(messages: DataFrame) -> DataFrame:
    return messages.groupBy("block").applyInArrow(
        blocks.list_places, blocks.ASSIGNMENT_SCHEMA
    )


def _resolve_membership(
    addresses: DataFrame, levels: list[DataFrame], scratch: ScratchSpace
) -> DataFrame:
    """Map each `address` to its `node` in the last level, joining the smaller upper levels first."""
    mapping = levels[-1]
    for level in reversed([addresses, *levels[:-1]]):
        joined = lookup(
            level.toDF("member", "node"), mapping.toDF("node", "label"), "node"
        )
        mapping = scratch.supersede(mapping, joined.select("member", "label"))
    return mapping.toDF("address", "node")


def _with_main_component(
    communities: DataFrame, graph: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Filter to the largest component. Communities never span components, so the small coarsened graph suffices."""
    with_components = scratch.keep(
        communities.join(find_connected_components(graph, scratch), "node")
    )
    components = with_components.groupBy("part").agg(
        F.sum("community_size").alias("size"), F.min("community").alias("name")
    )
    return with_components.join(
        components.orderBy(components.size.desc(), "name").limit(1), "part", "left_semi"
    )


def _summed(edges: DataFrame) -> DataFrame:
    """Sum weights into one undirected edge per node pair."""
    endpoints = F.least("source", "target").alias("source"), F.greatest(
        "source", "target"
    ).alias("target")
    return edges.groupBy(*endpoints).agg(F.sum("weight").alias("weight"))


def _compute_strengths(graph: DataFrame) -> DataFrame:
    """Compute each node's degree (`edges`), `strength` and self-loop weight (`inside`). Self-loops count twice."""
    self_loop_weight = sum_where(F.col("source") == F.col("target"), "weight").alias(
        "inside"
    )
    by_node = add_reverse_edges(graph).groupBy(F.col("source").alias("node"))
    return by_node.agg(
        F.count("*").alias("edges"), F.sum("weight").alias("strength"), self_loop_weight
    )


def _compute_weight_and_modularity(graph: DataFrame) -> tuple[int, float]:
    """Return the total weight and the modularity with each node in its own community."""
    sums = _compute_strengths(graph).agg(
        F.sum("strength"), F.sum("inside"), F.sum(F.pow("strength", 2))
    )
    total, internal_weight, sum_of_squares = sums.first()
    return (
        (total, internal_weight / total - sum_of_squares / total**2)
        if total
        else (0, 0.0)
    )
