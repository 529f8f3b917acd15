"""Vectorized traversal of the transfer chains within one slice, run by a single task."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# An arrival records that the address is reachable from a mint in `hops` transfers, from position `received` onward.
ARRIVAL_SCHEMA = (
    "slice int, token_address binary, address binary, "
    "received struct<block_number: bigint, log_index: bigint>, hops int"
)

_UNREACHED = 2**31


def follow_chains(links: pa.Table) -> pa.Table:
    """Return the reachable arrivals per token and address that are Pareto-optimal in arrival time and hop count."""
    token_ids = np.tile(_dictionary_encode(links["token_address"]), 2)
    senders, receivers = _ranks(
        token_ids, _dictionary_encode(links["sender"], links["address"])
    ).reshape(2, -1)
    log_positions = pa.chunked_array(
        links["sent"].cast(links["received"].type).chunks + links["received"].chunks
    )
    sent, received = _ranks(
        *(field.to_numpy() for field in log_positions.flatten())
    ).reshape(2, -1)

    order = np.lexsort((sent, senders))
    stride = 2 * len(links)
    sort_keys = (senders * stride + sent)[order]
    receivers = receivers[order]
    received = received[order]
    hops = _compute_min_hops(
        starts=np.flatnonzero(links["sender"].is_null().to_numpy()[order]),
        lengths=links["hops"].to_numpy()[order],
        first_onward=np.searchsorted(sort_keys, receivers * stride + received, "right"),
        end_onward=np.searchsorted(sort_keys, (receivers + 1) * stride),
    )

    reached = np.flatnonzero(hops < _UNREACHED)
    pareto_front = reached[
        _find_running_minima(receivers[reached], received[reached], hops[reached])
    ]
    arrivals = links.select(["slice", "token_address", "address", "received"]).take(
        order[pareto_front]
    )
    return arrivals.append_column("hops", pa.array(hops[pareto_front], pa.int32()))


def _compute_min_hops(
    starts: np.ndarray,
    lengths: np.ndarray,
    first_onward: np.ndarray,
    end_onward: np.ndarray,
) -> np.ndarray:
    """Return, for each link, the hop count of the shortest path from any of `starts` that ends with that link.

    Links are sorted by sender and time, so each link's successors form a contiguous range. Each iteration relaxes
    the successors of the links whose distance just decreased, until convergence.
    """
    distances = np.full(len(lengths), _UNREACHED)
    frontier = starts
    distances[starts] = 0
    while frontier.size:
        active = frontier[first_onward[frontier] < end_onward[frontier]]
        active = active[
            distances[active] + lengths[active] < distances[first_onward[active]]
        ]
        active = active[
            _find_running_minima(
                end_onward[active],
                first_onward[active],
                distances[active] + lengths[active],
            )
        ]
        range_starts = first_onward[active]
        range_sizes = (
            np.minimum(end_onward[active], np.append(range_starts[1:], len(lengths)))
            - range_starts
        )
        successors = np.arange(range_sizes.sum()) + np.repeat(
            range_starts - np.cumsum(range_sizes) + range_sizes, range_sizes
        )
        new_distances = np.repeat(distances[active] + lengths[active], range_sizes)
        is_shorter = new_distances < distances[successors]
        frontier = successors[is_shorter]
        distances[frontier] = new_distances[is_shorter]
    return distances + lengths


def _find_running_minima(
    groups: np.ndarray, times: np.ndarray, hops: np.ndarray
) -> np.ndarray:
    """Return indices of entries with fewer hops than all earlier ones in their group, sorted by group and time."""
    order = np.lexsort((hops, times, groups))
    # Offset each group's values below the previous group's, so a single running minimum resets at every group.
    running_min = np.minimum.accumulate(hops[order] - groups[order] * _UNREACHED)
    return order[np.diff(running_min, prepend=_UNREACHED) < 0]


def _dictionary_encode(*columns: pa.ChunkedArray) -> np.ndarray:
    concatenated = pa.concat_arrays([column.combine_chunks() for column in columns])
    return pc.dictionary_encode(concatenated, null_encoding="encode").indices.to_numpy()


def _ranks(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    """Return the dense rank of each (major, minor) pair in lexicographic order."""
    major_ranks, minor_ranks = (
        np.unique(values, return_inverse=True)[1] for values in (major, minor)
    )
    return np.unique(major_ranks * len(minor) + minor_ranks, return_inverse=True)[1]


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
