"""Test single-task and join-based graph components, settlement waves and reachability against brute force."""

from collections import Counter
from functools import cache

import pytest

from ledgerfold.graph.components import find_cycle_groups, find_netting_sets
from ledgerfold.graph.dependencies import (
    compute_failure_reach,
    compute_settlement_waves,
)
from tests import brute_force
from tests.support import assert_same_rows, flows, parse_flows, collect_rows, create_df


def make_chain_edges(product: str, length: int) -> list[tuple]:
    return [(product, f"N{i}", f"N{i + 1}", 1.0) for i in range(length)]


EDGES = [
    *brute_force.as_rows(
        brute_force.edges(brute_force.random_flows(11, books=4, accounts=24, rows=34))
    ),
    *make_chain_edges("CHAIN", 60),
    *make_chain_edges("RING", 40),
    ("RING", "N40", "N0", 2.0),
    *parse_flows("A>B 1, B>C 1, C>A 1", "BALANCED"),
]
DISTANCES = brute_force.distances([edge[:3] for edge in EDGES])
STRONG_COMPONENTS = {
    (p, a): frozenset(b for b in reachable if a in DISTANCES[p, b])
    for (p, a), reachable in DISTANCES.items()
}


@pytest.fixture(params=[5, 10_000], ids=["by joins", "in a task"])
def edges(spark, group_limit, request):
    with group_limit(request.param):
        yield flows(spark, EDGES)


def test_netting_sets(edges):
    undirected_distances = brute_force.distances(
        [route for p, a, b, _ in EDGES for route in ((p, a, b), (p, b, a))]
    )
    assert_same_rows(
        find_netting_sets(edges),
        [
            (*key, min(members), len(members))
            for key, members in undirected_distances.items()
        ],
    )


def test_cycle_groups(edges):
    volumes = Counter()
    for product, sender, receiver, quantity in EDGES:
        volumes[product, STRONG_COMPONENTS[product, sender]] += (
            quantity if receiver in STRONG_COMPONENTS[product, sender] else 0
        )
    expected = [
        (p, a, min(scc), len(scc), volumes[p, scc])
        for (p, a), scc in STRONG_COMPONENTS.items()
        if len(scc) > 1
    ]
    assert_same_rows(find_cycle_groups(edges), expected)


def test_settlement_waves(edges):
    @cache
    def compute_wave(product, scc) -> int:
        predecessors = (
            STRONG_COMPONENTS[p, a]
            for p, a, b, _ in EDGES
            if p == product and b in scc and a not in scc
        )
        return 1 + max(
            (compute_wave(product, predecessor) for predecessor in predecessors),
            default=0,
        )

    assert_same_rows(
        compute_settlement_waves(edges),
        [(p, a, compute_wave(p, scc)) for (p, a), scc in STRONG_COMPONENTS.items()],
    )


def test_failure_reach(edges):
    balances = brute_force.balances(EDGES)
    failing_accounts = dict(
        sorted(
            balances,
            key=lambda position: (balances[position], position[1]),
            reverse=True,
        )
    )
    expected = [
        (p, b, a, hops)
        for p, a in failing_accounts.items()
        for b, hops in DISTANCES[p, a].items()
        if hops
    ]
    assert_same_rows(compute_failure_reach(edges), expected)


def test_failure_reach_from_specified_accounts(spark):
    failing_accounts_df = create_df(
        spark,
        "product_id string, failing_account string",
        [("CHAIN", "N58"), ("RING", "stranger")],
    )
    reachable_df = compute_failure_reach(flows(spark, EDGES), failing_accounts_df)
    assert_same_rows(
        reachable_df, [("CHAIN", "N59", "N58", 1), ("CHAIN", "N60", "N58", 2)]
    )


def test_handles_chain_longer_than_recursion_limit(spark):
    waves = collect_rows(
        compute_settlement_waves(flows(spark, make_chain_edges("P", 20_000)))
    )
    assert {(account, wave) for _, account, wave in waves} == {
        (f"N{i}", i + 1) for i in range(20_001)
    }
