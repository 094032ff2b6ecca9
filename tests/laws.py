"""Invariant checks for results whose exact rows are unspecified."""

from collections import Counter

from tests import brute_force


def assert_only_cycles_reduced(flows, result) -> None:
    edges = brute_force.edges(flows)
    reachable = brute_force.distances(edges)
    remaining = {tuple(route): quantity for *route, quantity in result}
    assert len(remaining) == len(result)
    assert all(
        1e-10 < quantity <= float(edges[route]) + 1e-12
        for route, quantity in remaining.items()
    )
    for (product, sender, receiver), quantity in edges.items():
        if sender not in reachable[product, receiver]:
            assert abs(remaining[product, sender, receiver] - float(quantity)) < 1e-12
    assert brute_force.mismatches(brute_force.as_rows(edges), result) == 0


def assert_no_cycle(result) -> None:
    reachable = brute_force.distances([row[:3] for row in result])
    assert not [row for row in result if row[1] in reachable[row[0], row[2]]]


def assert_settles_directly(flows, result) -> None:
    assert_settles_balances(brute_force.as_rows(brute_force.edges(flows)), result)


def assert_settles_balances(edges, result) -> None:
    balances = brute_force.balances(edges)
    assert len({row[:3] for row in result}) == len(result)
    assert all(
        balances[p, sender] < 0 < balances[p, receiver] and q > 1e-10
        for p, sender, receiver, q in result
    )
    assert brute_force.mismatches(edges, result) == 0
    account_counts = Counter(product for product, _ in balances)
    assert all(
        row_count < account_counts[product]
        for product, row_count in Counter(row[0] for row in result).items()
    )
