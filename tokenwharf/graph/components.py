"""Connected components by randomised contraction (Bögeholz, Brand and Todor 2020).

Before each iteration, every task contracts its own edges locally, which eliminates most of the iterations.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenwharf.graph.network import Network, relabel, drop_self_loops
from tokenwharf.operators.skew import lookup
from tokenwharf.sources.storage import ScratchSpace, materialize

# At the default 10,000 rows per Arrow batch, a task holds two million edges at a time.
_BATCHES_PER_CHUNK = 200


def address_components(transfers: DataFrame) -> DataFrame:
    """Return each linked address with its `component` (the component's minimum address) and `component_size`."""
    with ScratchSpace(transfers.sparkSession, "components") as scratch:
        network = Network.of(transfers, scratch)
        members = materialize(
            network.addresses.join(
                find_connected_components(network.edges, scratch), "node"
            )
        )
    components = members.groupBy("part").agg(
        F.min("address").alias("component"), F.count("*").alias("component_size")
    )
    return lookup(members, components, "part").select(
        "address", "component", "component_size"
    )


def find_connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Label each `node` in `edges` with the ID of its connected component, in the `part` column.

    Every node is merged into its minimum neighbour, and this repeats on the contracted graph until no edges
    remain. Merged nodes are relabelled with a hash that is bijective on 64-bit integers. This randomises their
    order, so each iteration removes a constant fraction of the nodes and even a path takes O(log n) iterations.
    """
    merged_id = F.xxhash64(F.min("target")).alias("merged")
    merges = []
    star_edges = scratch.keep(_to_star_edges(edges))
    while not merges or not star_edges.isEmpty():
        merges.append(
            scratch.keep(
                star_edges.groupBy(F.col("source").alias("node")).agg(merged_id)
            )
        )
        star_edges = scratch.supersede(
            star_edges,
            _to_star_edges(drop_self_loops(relabel(star_edges, merges[-1])).distinct()),
        )
    return _resolve_components(merges)


def _resolve_components(merges: list[DataFrame]) -> DataFrame:
    """Compose the merge mappings. A component is identified by its final node and the iteration that produced it."""
    first, *remaining = merges
    component_id = F.struct(F.lit(len(remaining)).alias("steps_left"), "merged")
    if not remaining:
        return first.select("node", component_id.alias("part"))
    joined = lookup(
        first, _resolve_components(remaining).toDF("merged", "part"), "merged", "left"
    )
    return joined.select("node", F.coalesce("part", component_id).alias("part"))


def _to_star_edges(edges: DataFrame) -> DataFrame:
    """Link each node to the minimum node of its task-local component, preserving connectivity."""

    # Nested functions are pickled by value, so executors do not need this package installed.
    def link_to_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _BATCHES_PER_CHUNK):
            endpoints = np.concatenate(
                [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
            )
            nodes, indices = np.unique(endpoints, return_inverse=True)
            links = indices.reshape(2, -1)
            roots = np.arange(len(nodes))
            while links.size:
                np.minimum.at(roots, links.max(axis=0), links.min(axis=0))
                while (roots != roots[roots]).any():
                    roots = roots[roots]
                links = roots[links]
                links = links[:, links[0] != links[1]]
            yield pa.record_batch({"source": nodes, "target": nodes[roots]})

    return edges.select("source", "target").mapInArrow(
        link_to_roots, "source bigint, target bigint"
    )
