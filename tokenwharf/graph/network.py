"""The transfer network, with addresses encoded as integer IDs so iterations shuffle 8 bytes instead of 42."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenwharf.functions.addresses import is_account
from tokenwharf.functions.rows import seeded_hash
from tokenwharf.operators.merge import frequent_keys, filter_by_keys
from tokenwharf.operators.skew import lookup
from tokenwharf.sources.storage import ScratchSpace

# Hashes are non-negative, which reserves negative IDs for addresses with hash collisions.
HASH_BITS = 63

_ENDPOINT_COLUMNS = ["source", "target"]


@dataclass(frozen=True)
class Network:
    """A graph stored as two tables: `addresses` (`address`, `node`) and `edges` (node IDs `source`, `target`)."""

    addresses: DataFrame
    edges: DataFrame

    @classmethod
    def of(
        cls, transfers: DataFrame, scratch: ScratchSpace, weighted: bool = False
    ) -> Network:
        """Build a network with one edge per sender and recipient pair, excluding self-transfers.

        Mints and burns are also excluded, as they would connect unrelated accounts. If `weighted` is set, each
        edge has a `weight` equal to its number of distinct transfers.
        """
        is_link = (
            is_account("from_address")
            & is_account("to_address")
            & (F.col("from_address") != F.col("to_address"))
        )
        links = transfers.filter(is_link)
        endpoint = F.explode(F.array("from_address", "to_address")).alias("address")
        addresses = scratch.keep(links.select(endpoint).distinct())
        collision_ids = _assign_collision_ids(addresses, scratch)
        encoded = _with_node_id(
            _with_node_id(links, "from_address", "source", collision_ids),
            "to_address",
            "target",
            collision_ids,
        )
        if weighted:
            edges = encoded.groupBy(_ENDPOINT_COLUMNS).agg(
                F.count_distinct(seeded_hash(links.schema, seed=0)).alias("weight")
            )
        else:
            edges = encoded.select(_ENDPOINT_COLUMNS).distinct()
        return cls(
            scratch.supersede(
                addresses, _with_node_id(addresses, "address", "node", collision_ids)
            ),
            scratch.keep(edges),
        )


def relabel(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Relabel both endpoints of each edge using `mapping`, whose two columns are the old and the new label."""
    relabelled = edges
    for endpoint in _ENDPOINT_COLUMNS:
        joined = lookup(
            relabelled, mapping.toDF(endpoint, "new_label"), endpoint, skewed_like=edges
        )
        relabelled = joined.withColumn(endpoint, F.col("new_label")).select(
            edges.columns
        )
    return relabelled


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    return edges.unionByName(
        edges.withColumns({"source": edges.target, "target": edges.source})
    )


def drop_self_loops(edges: DataFrame) -> DataFrame:
    return edges.filter(F.col("source") != F.col("target"))


def _with_node_id(
    rows: DataFrame, address: str, node: str, collision_ids: DataFrame | None
) -> DataFrame:
    """Add a node ID column: the address's collision ID if it has one, otherwise its hash, which needs no join."""
    if collision_ids is None:
        return rows.withColumn(node, _hash_address(address))
    joined = lookup(rows, collision_ids.toDF(address, "spare"), address, "left")
    return joined.withColumn(node, F.coalesce("spare", _hash_address(address))).drop(
        "spare"
    )


def _assign_collision_ids(
    addresses: DataFrame, scratch: ScratchSpace
) -> DataFrame | None:
    """Assign a unique negative ID to each address whose hash collides. Return None if none do (the usual case)."""
    hashed = addresses.withColumn("node", _hash_address("address"))
    colliding_hashes = scratch.keep(frequent_keys(hashed, ["node"]))
    if colliding_hashes.isEmpty():
        return None
    sorted_collisions = filter_by_keys(hashed, colliding_hashes).orderBy("address")
    return scratch.keep(
        sorted_collisions.select(
            "address", (-1 - F.monotonically_increasing_id()).alias("spare")
        )
    )


def _hash_address(address: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(address), 64 - HASH_BITS)
