"""Vectorized steps of a community detection iteration, each run by one task on its block of nodes.

Nodes are partitioned into blocks by ID modulo the block count, and communities likewise by label. Blocks
exchange messages: rows that each contain a few compressed integer columns, using a few bytes per node.
"""

import struct
import sys
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

MESSAGE_SCHEMA = "block int, sender int, content binary, merit double"
MOVE_SCHEMA = "node bigint, label bigint, strength bigint, merit double"
ASSIGNMENT_SCHEMA = "node bigint, label bigint, strength bigint, volume bigint"
# Sentinel sender ID for messages that contain a block's own state.
SELF_SENDER = -1

_ARROW_MESSAGE_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "sender": pa.int32(),
        "content": pa.binary(),
        "merit": pa.float64(),
    }
)
_SHAPE_HEADER_FORMAT = "<2q"
# At the default 10,000 rows per Arrow batch, a task holds two million rows in memory at a time.
_BATCHES_PER_CHUNK = 200


def send_edges(
    batches: Iterator[pa.RecordBatch], num_blocks: int
) -> Iterator[pa.RecordBatch]:
    """Route each edge to the block that owns its source node."""
    for edges in _iter_chunks(batches, "source", "target", "weight"):
        yield from _to_message_table(
            _route_to_blocks(edges, num_blocks, SELF_SENDER)
        ).to_batches()


def index_block_edges(mail: pa.Table, num_blocks: int) -> pa.Table:
    """Return the block's edges remapped to local node indices, plus lookup requests for the nodes they reference.

    Every source node gets a zero-weight self-loop so that its current community is always a candidate.
    """
    block, (sources, targets, weights) = mail["block"][0].as_py(), _merge_messages(mail)
    local_nodes = np.unique(sources)
    required_nodes, endpoints = np.unique(
        np.concatenate([sources, local_nodes, targets, local_nodes]),
        return_inverse=True,
    )
    edges = _sort_by_first_column(
        np.vstack(
            [endpoints.reshape(2, -1), np.append(weights, np.zeros_like(local_nodes))]
        )
    )
    return _to_message_table(
        [
            _encode_message(block, SELF_SENDER, edges),
            *_route_to_blocks([required_nodes], num_blocks, block),
        ]
    )


def send_moves(
    batches: Iterator[pa.RecordBatch], num_blocks: int
) -> Iterator[pa.RecordBatch]:
    """Emit each block's labels and modularity contribution (`merit`), plus its total node strength per community."""
    for nodes, labels, strengths, modularity in _iter_chunks(
        batches, "node", "label", "strength", "merit"
    ):
        for block, idx in _group_by_block(nodes, num_blocks):
            state = _encode_message(
                block, SELF_SENDER, [nodes[idx], labels[idx], strengths[idx]]
            ) | {"merit": modularity[idx].sum()}
            yield from _to_message_table(
                [
                    state,
                    *_route_to_blocks(
                        _sum_by_key(labels[idx], strengths[idx]), num_blocks, block
                    ),
                ]
            ).to_batches()


def answer_volumes(shares: pa.Table) -> pa.Table:
    """Send each community's volume (the total strength of its members) to the blocks that contribute to it."""
    return _build_responses(shares, np.array(_sum_by_key(*_merge_messages(shares))))


def answer_requests(requests: pa.Table, mail: pa.Table) -> pa.Table:
    """Respond to lookup requests with each node's community label and that community's volume."""
    nodes, labels, _, volumes = _decode_assignments(mail)
    return _build_responses(requests, np.array([nodes, labels, volumes]))


def list_places(mail: pa.Table) -> pa.Table:
    """Return the block's community assignments, one row per node."""
    return pa.table(
        _decode_assignments(mail), names=["node", "label", "strength", "volume"]
    )


def choose_moves(
    edges: pa.Table, responses: pa.Table, total_weight: int, downward: bool
) -> pa.Table:
    """Choose each node's next label by modularity gain. Ties prefer the current label, then the highest one."""
    sources, targets, weights = _merge_messages(edges)
    nodes, labels, volumes = _merge_messages(responses)
    unique_labels, first_idx, codes = np.unique(
        labels, return_index=True, return_inverse=True
    )
    candidate_keys, weight = _sum_by_key(
        sources * len(unique_labels) + codes[targets], weights * (sources != targets)
    )
    node_idx, code = np.divmod(candidate_keys, len(unique_labels))
    strength = np.bincount(sources, weights)[node_idx]
    volume = volumes[first_idx][code]
    is_current = code == codes[node_idx]

    gain = weight * float(total_weight) - strength * (volume - is_current * strength)
    starts = _find_run_starts(node_idx)
    is_best = gain == np.repeat(
        np.maximum.reduceat(gain, starts), np.diff(starts, append=len(gain))
    )
    current = code[is_current]
    best = np.where(
        is_best[is_current],
        current,
        np.maximum.reduceat(np.where(is_best, code, -1), starts),
    )
    return pa.table(
        {
            "node": nodes[node_idx[is_current]],
            "label": unique_labels[
                np.minimum(current, best) if downward else np.maximum(current, best)
            ],
            "strength": strength[is_current].astype(np.int64),
            "merit": (weight - strength * (volume / total_weight))[is_current]
            / total_weight,
        }
    )


def _decode_assignments(mail: pa.Table) -> list[np.ndarray]:
    is_local = mail["sender"].to_numpy() == SELF_SENDER
    nodes, labels, strengths = _merge_messages(mail.filter(is_local))
    communities, volumes = _merge_messages(mail.filter(~is_local))
    return [nodes, labels, strengths, volumes[np.searchsorted(communities, labels)]]


def _build_responses(requests: pa.Table, lookup: np.ndarray) -> pa.Table:
    """Respond to each request with the `lookup` entries for the keys in the request's first column."""
    return _to_message_table(
        _encode_message(
            msg["sender"],
            msg["block"],
            lookup[:, np.searchsorted(lookup[0], _decode_message(msg["content"])[0])],
        )
        for msg in requests.to_pylist()
    )


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], *column_names: str
) -> Iterator[list[np.ndarray]]:
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        yield [
            column.to_numpy()
            for column in pa.Table.from_batches(chunk).select(column_names).columns
        ]


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> list[np.ndarray]:
    keys, values = _sort_by_first_column(np.array([keys, values]))
    starts = _find_run_starts(keys)
    return [keys[starts], np.add.reduceat(values, starts)]


def _find_run_starts(keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(keys, prepend=-1))


def _sort_by_first_column(columns: np.ndarray) -> np.ndarray:
    return columns.take(np.argsort(columns[0], kind="stable"), axis=1)


def _group_by_block(
    keys: np.ndarray, num_blocks: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Partition the keys into (block ID, indices) pairs, with each block's indices sorted by key."""
    order = np.lexsort((keys, keys % num_blocks))
    block_ids = keys[order] % num_blocks
    starts = _find_run_starts(block_ids)
    return zip(block_ids[starts].tolist(), np.split(order, starts[1:]))


def _route_to_blocks(
    columns: list[np.ndarray], num_blocks: int, sender: int
) -> Iterator[dict]:
    """Yield one message per destination block, using the first column as the partition key."""
    for block, idx in _group_by_block(columns[0], num_blocks):
        yield _encode_message(block, sender, [column[idx] for column in columns])


def _encode_message(
    block: int, sender: int, columns: list[np.ndarray] | np.ndarray
) -> dict:
    """Compress columns into a message. Delta-encoding the sorted first column and byte shuffling reduce its size."""
    values = np.array(columns, "<i8", order="C")
    values[0] = np.diff(values[0], prepend=0)
    byte_planes = values.view(np.uint8).reshape(-1, 8).T.tobytes()
    content = struct.pack(_SHAPE_HEADER_FORMAT, *values.shape) + pa.compress(
        byte_planes, "zstd", asbytes=True
    )
    return {"block": block, "sender": sender, "content": content}


def _to_message_table(messages: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(messages), _ARROW_MESSAGE_SCHEMA)


def _decode_message(content: bytes) -> np.ndarray:
    num_cols, num_rows = struct.unpack_from(_SHAPE_HEADER_FORMAT, content)
    byte_planes = np.frombuffer(
        pa.decompress(
            content[struct.calcsize(_SHAPE_HEADER_FORMAT) :],
            8 * num_cols * num_rows,
            "zstd",
        ),
        np.uint8,
    )
    values = byte_planes.reshape(8, -1).T.copy().view("<i8").reshape(num_cols, num_rows)
    values[0] = np.cumsum(values[0])
    return values


def _merge_messages(mail: pa.Table) -> np.ndarray:
    """Decode and concatenate the messages, sorting the result by its first column."""
    return _sort_by_first_column(
        np.hstack([_decode_message(content) for content in mail["content"].to_pylist()])
    )


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
