"""Test graph algorithms against brute-force implementations on small synthetic graphs."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby, pairwise

import numpy as np
import pytest

from tests.comparison import assert_same_rows
from tests.rows import ZERO_ADDRESS, make_df, transfer
from tokenwharf.graph import communities, network, queries, tracing
from tokenwharf.graph.communities import address_communities
from tokenwharf.graph.components import address_components
from tokenwharf.graph.pagerank import address_pagerank
from tokenwharf.graph.tracing import trace_mints
from tokenwharf.schemas import TRANSFERS_SCHEMA
from tokenwharf.session import overridden
from tokenwharf.sources.tables import InputTables

NON_EDGE_PAIRS = [
    (ZERO_ADDRESS, "lonely"),
    ("lonely", ZERO_ADDRESS),
    ("lonely", "lonely"),
    (None, "lonely"),
    ("lonely", None),
]


def make_transfers_df(spark, edges):
    rows = [
        transfer(from_address=sender, to_address=receiver)
        for sender, receiver in edges + NON_EDGE_PAIRS
    ]
    return make_df(spark, TRANSFERS_SCHEMA, rows)


def make_mixed_network():
    """Build an edge list with a long shuffled chain, a hub, a cycle with an inbound edge, random edges, duplicates and edge-case addresses."""
    rng = random.Random(4)
    chain_edges = list(pairwise(f"chain{i}" for i in rng.sample(range(200), 200)))
    hub_edges = [("hub", f"n{i}") for i in range(150)] + [
        (f"n{i}", "hub") for i in range(0, 150, 2)
    ]
    cycle_edges = [("r1", "r2"), ("r2", "r3"), ("r3", "r1"), ("n1", "r1")]
    random_edges = [tuple(f"s{i}" for i in rng.sample(range(80), 2)) for _ in range(50)]
    return (
        chain_edges
        + hub_edges
        + cycle_edges * 2
        + random_edges
        + [("", "HUB"), ("🪙", "￿")]
    )


@pytest.mark.parametrize(
    "hash_bits", [network.HASH_BITS, 9], ids=["unique hashes", "colliding hashes"]
)
def test_connected_components_match_brute_force(
    spark, without_broadcast, monkeypatch, hash_bits
):
    monkeypatch.setattr(network, "HASH_BITS", hash_bits)
    edges, components = make_mixed_network(), {}
    for edge in edges:
        merged = set().union(*[components.get(address, {address}) for address in edge])
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (address, min(component), len(component))
        for address, component in components.items()
    ]
    # Disable partition coalescing so that, as on a cluster, no single task sees the whole graph.
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(address_components(make_transfers_df(spark, edges)), expected)


def exact_pagerank(edges):
    address_index = {
        address: index
        for index, address in enumerate(
            sorted({vertex for edge in edges for vertex in edge})
        )
    }
    adjacency = np.zeros((len(address_index),) * 2)
    for sender, receiver in edges:
        adjacency[address_index[receiver], address_index[sender]] = 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    scores = np.linalg.solve(
        np.eye(len(address_index)) - 0.85 * adjacency / adjacency.sum(axis=0),
        np.full(len(address_index), 0.15),
    )
    return dict(zip(address_index, scores))


def collect_edges(spark, data_dir):
    """Return one (sender, receiver) pair per distinct transfer, excluding self-transfers and null or zero addresses."""
    pairs = (
        InputTables(spark, data_dir)
        .transfers()
        .distinct()
        .select("from_address", "to_address")
        .collect()
    )
    return [tuple(pair) for pair in pairs if len(set(pair) - {None, ZERO_ADDRESS}) == 2]


def test_pagerank_is_within_one_percent_with_salted_hubs(spark, without_broadcast):
    scores = dict(
        address_pagerank(make_transfers_df(spark, make_mixed_network())).collect()
    )
    assert scores == pytest.approx(exact_pagerank(make_mixed_network()), rel=0.01)


def test_pagerank_is_within_one_percent_on_sample_data(spark, sample_dir):
    scores = dict(queries.address_pagerank(spark, sample_dir).collect())
    assert scores == pytest.approx(
        exact_pagerank(collect_edges(spark, sample_dir)), rel=0.01
    )


def test_communities_recover_planted_cliques_in_largest_component(
    spark, without_broadcast
):
    cliques = [
        [f"m{member}-{clique_id}" for member in range(7)] for clique_id in range(5)
    ]
    edges = [edge for clique in cliques for edge in combinations(clique, 2)]
    edges += [(left[0], right[1]) for left, right in pairwise(cliques)] + [
        ("a", "b"),
        ("b", "c"),
    ]
    result = address_communities(make_transfers_df(spark, edges)).collect()
    assert {row.address: row.community for row in result} == {
        address: clique[0] for clique in cliques for address in clique
    }
    assert all(row.community_size == 7 and row.cohesion > 0.9 for row in result)


def test_communities_have_high_modularity_on_sample_data(spark, sample_dir):
    result = queries.address_communities(spark, sample_dir).collect()
    labels = {row.address: row.community for row in result}
    degrees, internal_degrees = Counter(), Counter()
    for sender, receiver in collect_edges(spark, sample_dir):
        assert (sender in labels) == (receiver in labels)
        if sender in labels:
            degrees.update([labels[sender], labels[receiver]])
            internal_degrees[labels[sender]] += 2 * (labels[sender] == labels[receiver])
    assert internal_degrees.total() / degrees.total() > 0.5
    assert (
        sum(
            internal_degrees[label] / degrees.total()
            - (degrees[label] / degrees.total()) ** 2
            for label in degrees
        )
        > 0.45
    )
    assert all(
        row.cohesion
        == pytest.approx(internal_degrees[row.community] / degrees[row.community])
        for row in result
    )


def test_each_level_iterates_until_modularity_stops_improving(spark, monkeypatch):
    iterations = []
    original_moved = communities._moved

    def record_modularity(*args, **kwargs):
        result_df = original_moved(*args, **kwargs)
        rows = result_df.collect()
        iterations.append((len(rows), round(sum(row.merit for row in rows), 9)))
        return result_df

    monkeypatch.setattr(communities, "_moved", record_modularity)
    rng = random.Random(3)
    address_communities(
        make_transfers_df(
            spark, [tuple(map(str, rng.sample(range(60), 2))) for _ in range(150)]
        )
    )
    scores_by_level = [
        [score for _, score in level]
        for _, level in groupby(iterations, key=lambda iteration: iteration[0])
    ]
    assert all(
        max(scores[-2:]) <= max(scores[:-2]) == scores[-3] for scores in scores_by_level
    )
    assert (
        len(scores_by_level[0]) > 5
        and max(scores_by_level[-1]) == scores_by_level[-1][0]
    )


def test_communities_are_independent_of_block_size_and_iterations_do_not_shuffle_edges(
    spark, monkeypatch
):
    rng = random.Random(5)
    plans = []
    original_moved = communities._moved
    edges = [tuple(map(str, rng.sample(range(16), 2))) for _ in range(20)] + [
        ("hub", str(n)) for n in range(9)
    ]
    single_block_df = address_communities(make_transfers_df(spark, edges))

    def record_plan(level, *args, **kwargs):
        result_df = original_moved(level, *args, **kwargs)
        plans.append((level, result_df._jdf.queryExecution().executedPlan().toString()))
        return result_df

    monkeypatch.setattr(communities, "_moved", record_plan)
    monkeypatch.setattr(communities, "_MAX_BLOCK_EDGES", 14)
    monkeypatch.setattr(communities, "_HUB_EDGES", 8)
    assert_same_rows(
        address_communities(make_transfers_df(spark, edges)), single_block_df
    )
    assert plans[0][0].width > 3 and plans[0][0].hub_edges is not None
    plans_without_hubs = [
        plan for level, plan in plans if level.width > 1 and level.hub_edges is None
    ]
    assert plans_without_hubs and not any(
        re.search("Exchange .*ENSURE_REQUIREMENTS", plan) for plan in plans_without_hubs
    )


def brute_force_traces(transfers):
    """Return the minimum hop count and earliest block per token and receiver, using breadth-first search from mints."""
    hops = {edge: 1 for edge in transfers if edge[1] == ZERO_ADDRESS}
    frontier = set(hops)
    while frontier:
        reached = {
            next_edge: hops[edge] + 1
            for edge in frontier
            for next_edge in transfers
            if next_edge not in hops
            and next_edge[:2] == (edge[0], edge[2])
            and next_edge[3:] > edge[3:]
        }
        hops, frontier = hops | reached, set(reached)
    arrivals = defaultdict(list)
    for (token, _, receiver, block, _), hop_count in hops.items():
        arrivals[token, receiver].append((hop_count, block))
    return [
        (*key, *map(min, zip(*candidates)))
        for key, candidates in arrivals.items()
        if key[1] != ZERO_ADDRESS
    ]


def run_mint_trace(spark, transfers, slices=None):
    columns = [
        "token_address",
        "from_address",
        "to_address",
        "block_number",
        "log_index",
    ]
    return trace_mints(
        make_df(
            spark,
            TRANSFERS_SCHEMA,
            [transfer(**dict(zip(columns, row))) for row in transfers],
        ),
        slices,
    )


@pytest.mark.parametrize("blocks", [3, 60])
def test_traces_match_brute_force_when_a_token_spans_all_slices(spark, blocks):
    rng = random.Random(blocks)
    addresses = [f"a{i}" for i in range(70)] + [ZERO_ADDRESS]
    transfers = [
        (
            rng.choice(["hot"] * 8 + ["b", "c"]),
            *rng.choices(addresses, k=2),
            rng.randrange(blocks),
            rng.randrange(3),
        )
        for _ in range(900)
    ]
    assert_same_rows(
        run_mint_trace(spark, transfers), brute_force_traces(set(transfers))
    )


def test_trace_covers_long_chain_and_applies_later_shortcut(spark):
    addresses = [ZERO_ADDRESS, *[f"a{i}" for i in range(1, 1001)]]
    transfers = [
        ("t", *edge, block, 0)
        for block, edge in enumerate(pairwise(addresses), start=1)
    ]
    expected = [("t", f"a{i}", 1 if i == 500 else i, i) for i in range(1, 1001)]
    assert_same_rows(
        run_mint_trace(
            spark,
            [*transfers, ("t", ZERO_ADDRESS, "a500", 2000, 0), ("t", None, "x", 1, 1)],
        ),
        expected,
    )


@pytest.mark.parametrize(("slices", "instalments"), [(4, 1), (12, 1), (36, 1), (36, 2)])
def test_chain_iteration_count_does_not_grow_with_slice_count(
    spark, monkeypatch, slices, instalments
):
    iterations, original_swept = [], tracing._swept
    monkeypatch.setattr(
        tracing, "_swept", lambda *args: iterations.append(1) or original_swept(*args)
    )
    addresses = [ZERO_ADDRESS, *[f"a{i}" for i in range(1, 241)]]
    transfers = [
        ("t", *edge, block, n)
        for block, edge in enumerate(pairwise(addresses), 1)
        for n in range(instalments)
    ]
    traces_df = run_mint_trace(
        spark, [*transfers, ("t", "stranger", "a100", 1, 1)], slices
    )
    assert_same_rows(traces_df, [("t", f"a{i}", i, i) for i in range(1, 241)])
    assert len(iterations) <= 2 + instalments


def test_shortcut_joins_for_hot_token_exclude_other_tokens(spark, monkeypatch):
    join_row_counts = []
    original_lookup = tracing.lookup
    monkeypatch.setattr(
        tracing,
        "lookup",
        lambda df, *args: join_row_counts.append(df.count())
        or original_lookup(df, *args),
    )
    addresses = [ZERO_ADDRESS, *[f"0x{i:02x}" for i in range(1, 9)]]
    transfers = [
        ("0xaa", *edge, block, 0)
        for block, edge in enumerate(pairwise(addresses), start=1)
    ]
    traces_df = run_mint_trace(
        spark,
        transfers + [(f"t{i}", ZERO_ADDRESS, "0x0A", 1, 0) for i in range(12)],
        slices=6,
    )
    expected_chain = [("0xaa", addresses[i], i, i) for i in range(1, 9)]
    assert_same_rows(
        traces_df, expected_chain + [(f"t{i}", "0x0A", 1, 1) for i in range(12)]
    )
    assert max(join_row_counts) == len(transfers)


@pytest.mark.parametrize("slices", [1, 9])
def test_traces_match_brute_force_with_hubs_and_intermediaries(
    spark, without_broadcast, slices
):
    rng = random.Random(9)
    transfers = [("t", "ring1", "ring2", 5, 0), ("t", "ring2", "ring1", 6, 0)]
    for path_id in range(60):
        path = [
            rng.choice([ZERO_ADDRESS, "hub", "hub", "a", "b"]),
            *[f"w{path_id}-{n}" for n in range(rng.randrange(9))],
        ]
        block = rng.randrange(-50, 50)
        for edge in pairwise(
            [*path, rng.choice(["hub", "a", "b", f"w{rng.randrange(60)}-2"])]
        ):
            block += rng.choice([-1, 0, 1, 1, 2, 2, 3, 5])
            transfers += [
                ("t", *edge, block + offset, rng.randrange(2))
                for offset in [0, -3, 40][: 1 + path_id % 3]
            ]
    assert_same_rows(
        run_mint_trace(spark, transfers, slices), brute_force_traces(set(transfers))
    )


@pytest.mark.parametrize(
    "query",
    [queries.address_components, queries.address_pagerank, queries.address_communities],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
