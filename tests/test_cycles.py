"""Test cycle detection and cancellation against a brute-force reference on every execution path."""

import pytest

from ledgerfold.graph.cycles import count_cycles, compute_cycle_bottlenecks, find_cycles
from ledgerfold.graph.drain import drain_cycles, build_cancellation_log
from tests import brute_force
from tests.support import assert_same_rows, flows, parse_flows, collect_rows

SMALL_BOOK = parse_flows("A>B 2, B>C 3, C>A 4", "SMALL")
EDGES = (
    brute_force.as_rows(
        brute_force.edges(brute_force.random_flows(5, books=3, accounts=9, rows=60))
    )
    + SMALL_BOOK
)


@pytest.mark.parametrize("depth", [3, 4, 7])
def test_finds_each_cycle_once_with_edge_quantities(spark, depth):
    quantities = {row[:3]: row[3] for row in EDGES}
    expected = [
        (
            product,
            len(path),
            path,
            [quantities[route] for route in brute_force.cycle_routes(product, path)],
        )
        for product, path in brute_force.cycles(quantities, depth)
    ]
    assert_same_rows(find_cycles(flows(spark, EDGES), depth), expected)


def test_depth_below_three_fails_detection_and_cancels_nothing(spark):
    with pytest.raises(ValueError, match="at least 3"):
        find_cycles(flows(spark, SMALL_BOOK), 2)
    assert_same_rows(drain_cycles(flows(spark, SMALL_BOOK), 2), SMALL_BOOK)


def test_bottleneck_is_zero_when_edge_is_missing(spark):
    cycles_df = find_cycles(flows(spark, SMALL_BOOK))
    assert collect_rows(
        compute_cycle_bottlenecks(cycles_df, flows(spark, SMALL_BOOK[1:]))
    ) == [("SMALL", 3, ["A", "B", "C"], 0.0)]


@pytest.mark.parametrize(
    ("depth", "limit"), [(3, 3), (3, 25), (4, 4), (5, 30), (5, 10_000), (6, 10_000)]
)
def test_cancellation_matches_sequential_result_for_any_group_limit(
    spark, group_limit, depth, limit
):
    with group_limit(limit):
        assert set(collect_rows(drain_cycles(flows(spark, EDGES), depth))) == set(
            brute_force.net(EDGES, depth)
        )


@pytest.mark.parametrize(("depth", "limit"), [(3, 3), (3, 10_000), (4, 10_000)])
def test_cancellation_log_matches_sequential_result(spark, group_limit, depth, limit):
    with group_limit(limit):
        assert_same_rows(
            build_cancellation_log(flows(spark, EDGES), depth),
            brute_force.drain(EDGES, depth)[1],
        )


def test_cancels_thousands_of_triangles_sharing_an_edge_in_parallel(spark, group_limit):
    client_flows = ", ".join(f"H2>C{n} {1 + n % 3}, C{n}>H1 2.5" for n in range(3000))
    edges = parse_flows(f"H1>H2 4000.25, {client_flows}")
    with group_limit(1):
        assert set(collect_rows(drain_cycles(flows(spark, edges)))) == set(
            brute_force.net(edges)
        )


def test_hub_accounts_do_not_cause_join_explosion(spark):
    """The graph has ten billion paths through the hubs but only five cycles."""
    client_edges_df = spark.range(100_000).selectExpr(
        "'P' AS product_id",
        "stack(4, 'A' || id, 'H1', 'H1', 'B' || id, 'B' || id, 'H2', 'H2', 'C' || id) AS (acc_from, acc_to)",
        "1D AS quantity",
    )
    edges_df = client_edges_df.unionByName(
        flows(spark, ", ".join(f"B{n}>A{n} 1" for n in range(5)))
    )
    assert sorted(row[2] for row in collect_rows(find_cycles(edges_df, 5))) == [
        [f"A{n}", "H1", f"B{n}"] for n in range(5)
    ]


def test_counts_cycles_without_enumerating_them(spark):
    client_edges_df = spark.range(50_000).selectExpr(
        "'P' AS product_id",
        "stack(4, 'H1', 'A' || id, 'A' || id, 'H2', 'H2', 'B' || id, 'B' || id, 'H1') AS (acc_from, acc_to)",
        "1D AS quantity",
    )
    edges_df = client_edges_df.unionByName(flows(spark, "H1>H2 1"))
    assert collect_rows(count_cycles(edges_df)) == [("P", 200_001, 50_000, 50_000**2)]
