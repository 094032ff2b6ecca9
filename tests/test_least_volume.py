"""Tests for cancelling cycles of any length and computing the minimum-volume plan."""

import pytest

from ledgerfold import schemas
from ledgerfold.graph import least_volume
from ledgerfold.graph.acyclic import cancel_all_cycles
from ledgerfold.graph.least_volume import compute_min_volume_plan
from ledgerfold.queries import graph
from tests import brute_force, laws
from tests.support import (
    assert_same_rows,
    flows,
    parse_flows,
    collect_rows,
    read_parquet_rows,
)

# Cancelling the 3-cycle reduces volume by 3, but cancelling the 4-cycle that shares an edge with it reduces it by 4.
TRAP = parse_flows("A>B 1, B>C 1, C>A 1, B>D 1, D>E 1, E>A 1", "TRAP")


def random_edges(**kwargs) -> list[tuple]:
    return brute_force.as_rows(
        brute_force.edges(brute_force.random_flows(17, **kwargs))
    )


def total_volume(rows, product) -> float:
    return float(
        sum(brute_force.to_fraction(row[3]) for row in rows if row[0] == product)
    )


def assert_least_volume(edges, plan) -> None:
    laws.assert_only_cycles_reduced(edges, plan)
    laws.assert_no_cycle(plan)
    assert not brute_force.has_negative_cost_cycle(brute_force.edges(edges), plan)


def test_optimality_check_rejects_greedy_plan():
    assert brute_force.has_negative_cost_cycle(
        brute_force.edges(TRAP), brute_force.net(TRAP)
    )


def test_min_volume_plan_cancels_longer_cycle_on_shared_edge(spark):
    assert_same_rows(
        compute_min_volume_plan(flows(spark, TRAP)), parse_flows("B>C 1, C>A 1", "TRAP")
    )


@pytest.mark.parametrize(("books", "accounts", "rows"), [(150, 8, 22), (3, 80, 300)])
def test_invariants_hold_for_random_books(spark, books, accounts, rows):
    edges = random_edges(books=books, accounts=accounts, rows=rows)
    assert_least_volume(
        edges, collect_rows(compute_min_volume_plan(flows(spark, edges)))
    )
    acyclic_edges = collect_rows(cancel_all_cycles(flows(spark, edges)))
    laws.assert_only_cycles_reduced(edges, acyclic_edges)
    laws.assert_no_cycle(acyclic_edges)


def test_min_volume_plan_handles_oversized_cycle_groups(spark, group_limit):
    linked_cycle = parse_flows("E>X 7, X>Y 2, Y>Z 3, Z>X 4", "TRAP")
    edges = [*TRAP, *linked_cycle, *random_edges(books=2, accounts=6, rows=14)]
    with group_limit(4):
        assert_least_volume(
            edges, collect_rows(compute_min_volume_plan(flows(spark, edges)))
        )


def test_moderately_oversized_group_is_solved_without_push_relabel(
    spark, group_limit, monkeypatch
):
    monkeypatch.delattr(least_volume, "_push_relabel")
    edges = random_edges(books=1, accounts=40, rows=280)
    with group_limit(100):
        assert_least_volume(
            edges, collect_rows(compute_min_volume_plan(flows(spark, edges)))
        )


def test_plan_for_large_quantities_is_independent_of_group_limit(spark, group_limit):
    edges_df = flows(
        spark,
        parse_flows("A>B 3e22, B>C 0.25, C>A 2")
        + parse_flows("A>B 3e22, B>C 3e22, C>A 5e22", "ALL"),
    )
    single_task_plan = collect_rows(compute_min_volume_plan(edges_df))
    with group_limit(2):
        assert_same_rows(compute_min_volume_plan(edges_df), single_task_plan)


def test_cancels_cycles_in_oversized_books_by_subgraph(spark, group_limit):
    edges = random_edges(books=2, accounts=25, rows=110)
    with group_limit(40):
        acyclic_edges = collect_rows(cancel_all_cycles(flows(spark, edges)))
    laws.assert_only_cycles_reduced(edges, acyclic_edges)
    laws.assert_no_cycle(acyclic_edges)


def test_cancels_cycle_longer_than_group_limit(spark, group_limit):
    cycle_edges = [("P", f"N{i}", f"N{(i + 1) % 30}", 2.5 + i % 2) for i in range(30)]
    with group_limit(8):
        assert_same_rows(
            cancel_all_cycles(flows(spark, cycle_edges)),
            [(*edge[:3], 1.0) for edge in cycle_edges[1::2]],
        )


def test_cycle_cancellation_and_min_volume_queries(spark, ledger):
    input_rows = read_parquet_rows(ledger, "paired_flows", schemas.FLOWS_SCHEMA)
    acyclic_edges = collect_rows(graph.drain_all_cycles(spark, ledger))
    laws.assert_only_cycles_reduced(input_rows, acyclic_edges)
    laws.assert_no_cycle(acyclic_edges)

    edges = brute_force.as_rows(brute_force.edges(input_rows))
    plan = collect_rows(compute_min_volume_plan(flows(spark, edges)))
    assert_least_volume(edges, plan)
    volumes = [
        (product, total_volume(edges, product), total_volume(plan, product))
        for product in {edge[0] for edge in edges}
    ]
    assert_same_rows(graph.least_volume_netting(spark, ledger), volumes)
