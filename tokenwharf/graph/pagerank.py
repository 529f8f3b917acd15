"""PageRank of addresses, iterated until every score is provably within a tolerance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenwharf.graph.network import Network
from tokenwharf.operators.sizing import estimate_task_count
from tokenwharf.operators.skew import HotKeys
from tokenwharf.session import create_isolated_session
from tokenwharf.sources.storage import ScratchSpace, materialize

# Number of iterations that run as one Spark job between checkpoints.
_STEPS_PER_JOB = 12


def address_pagerank(
    transfers: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute each linked address's `score`. Scores average 1, with a relative error of at most `tolerance`.

    Dangling nodes (addresses that send nothing) distribute their score uniformly. This scales all scores by
    the same factor, so the loop ignores it and the result is normalized once at the end.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "damping must be at least 0 and below 1, and the tolerance positive"
        )
    spark = transfers.sparkSession
    with ScratchSpace(spark, "pagerank") as scratch:
        network = Network.of(transfers, scratch)
        ranks = scratch.reopen(
            _iterate_to_convergence(
                network, damping, tolerance / (1 + tolerance), scratch
            ),
            spark,
        )
        (mean,) = ranks.agg(F.avg("rank")).first()
        score = (F.col("rank") / (mean or 1.0)).alias("score")
        return materialize(
            network.addresses.join(ranks, "node").select("address", score)
        )


def _iterate_to_convergence(
    network: Network, damping: float, max_error: float, scratch: ScratchSpace
) -> DataFrame:
    """Sum the walks of length 0, 1, 2, ... that end at each node. `gain` is the last iteration's increment."""
    hubs = HotKeys.find(network.edges, ["source"], estimate_task_count(network.edges))
    transitions = _cache_transitions(
        scratch.keep(_build_transitions(network, hubs, damping)), hubs, scratch
    )
    initial_rank = F.lit(1.0 - damping)
    nodes = scratch.reopen(network.addresses, transitions.sparkSession)
    ranks = nodes.select("node", initial_rank.alias("rank"), initial_rank.alias("gain"))
    error_bound = 1.0
    try:
        while error_bound > max_error:
            prev_ranks, ranks = ranks, scratch.keep(
                _advance_ranks(ranks, transitions, hubs, damping)
            )
            error_bound = _relative_error_bound(prev_ranks, ranks, damping)
            scratch.release(prev_ranks)
    finally:
        transitions.unpersist()
    return ranks


def _build_transitions(network: Network, hubs: HotKeys, damping: float) -> DataFrame:
    """Compute each edge's `share` of its source's rank. Zero-weight self-loops keep every node in the aggregation."""
    shares = network.edges.groupBy("source").agg(
        (damping / F.count("*")).alias("share")
    )
    node = network.addresses.node
    self_loops = network.addresses.select(
        node.alias("source"), node.alias("target"), F.lit(0.0).alias("share")
    )
    return hubs.join(network.edges, shares).unionByName(self_loops)


def _cache_transitions(
    transitions: DataFrame, hubs: HotKeys, scratch: ScratchSpace
) -> DataFrame:
    """Cache the transitions partitioned by source, in a session whose aggregations use the same partitioning.

    This avoids shuffling the edges in each iteration. A lost cache partition is rebuilt from the stored table.
    """
    settings = {
        "spark.sql.shuffle.partitions": str(estimate_task_count(transitions)),
        "spark.sql.adaptive.enabled": "false",
        # All iterations have the same plan, and can reuse generated code if class names omit the stage ID.
        "spark.sql.codegen.useIdInClassName": "false",
    }
    reopened = scratch.reopen(
        transitions, create_isolated_session(transitions.sparkSession, settings)
    )
    return hubs.scatter(reopened).repartition(*hubs.join_keys).persist()


def _advance_ranks(
    ranks: DataFrame, transitions: DataFrame, hubs: HotKeys, damping: float
) -> DataFrame:
    rank = (1.0 - damping + F.sum(F.col("share") * F.col("rank"))).alias("rank")
    gain = F.sum(F.col("share") * F.col("gain")).alias("gain")
    for _ in range(_STEPS_PER_JOB):
        source_ranks = hubs.replicate(ranks.withColumnRenamed("node", "source")).hint(
            "shuffle_hash"
        )
        ranks = (
            transitions.join(source_ranks, hubs.join_keys)
            .groupBy(F.col("target").alias("node"))
            .agg(rank, gain)
        )
    return ranks


def _relative_error_bound(
    prev_ranks: DataFrame, ranks: DataFrame, damping: float
) -> float:
    """Return an upper bound on the relative error of any node's rank.

    If all gains decay by some factor during a job, they do so in every later job, and the remaining error is
    bounded by a geometric series on that job's growth. Any gain in excess of this decay propagates like the
    initial rank, so it adds at most the same fraction to every rank. The bound holds for any factor below 1.
    """
    decay_factors = [damping ** (_STEPS_PER_JOB * rate) for rate in (0.75, 1, 1.5)]
    maxima = ranks.join(
        prev_ranks.toDF("node", "earlier_rank", "earlier_gain"), "node"
    ).agg(
        F.max(1 - F.col("earlier_rank") / F.col("rank")),
        *[
            F.max(F.col("gain") - factor * F.col("earlier_gain"))
            for factor in decay_factors
        ],
    )
    growth, *excesses = [max(value or 0.0, 0.0) for value in maxima.first()]
    return min(
        (factor * growth + excess / (1 - damping)) / (1 - factor)
        for factor, excess in zip(decay_factors, excesses)
    )
