"""Tests for direct settlement between net deliverers and net receivers."""

import random
from collections import Counter, defaultdict

import pytest

from ledgerfold import schemas
from ledgerfold.operators.balances import book_balances
from ledgerfold.operators.settlement import fewest_transfers, multilateral_settlement
from ledgerfold.queries import graph
from tests import brute_force, laws
from tests.support import flows, parse_flows, collect_rows, read_parquet_rows

LEDGER = brute_force.random_flows(
    23, books=80, accounts=10, rows=7, decimals=0, largest=5
)


def test_chain_settles_as_single_transfer(spark):
    transfers_df = multilateral_settlement(
        book_balances(flows(spark, "A>B 5, B>C 5, C>D 5"))
    )
    assert collect_rows(transfers_df) == parse_flows("A>D 5")


def test_join_based_settlement_matches_single_task_settlement(spark, group_limit):
    edge_case_flows = parse_flows(
        ", ".join(f"H>C{n} {n % 7 + 0.01}" for n in range(300)) + ", X>Y 8e14", "HUB"
    )
    edge_case_flows += parse_flows("A>B 0.01, B>C 7e11, C>D 6e11, U>V 3e22", "VAST")
    edge_case_flows += parse_flows("A>B 0.5, C>D 2, U>V 1e300", "MORE")
    balances_df = book_balances(flows(spark, LEDGER + edge_case_flows))
    single_task_rows = collect_rows(multilateral_settlement(balances_df))
    laws.assert_settles_directly(LEDGER + edge_case_flows, single_task_rows)
    with group_limit(3):
        assert sorted(
            collect_rows(multilateral_settlement(balances_df)), key=repr
        ) == sorted(single_task_rows, key=repr)


def test_transfer_count_is_optimal_for_small_books(spark):
    balances = defaultdict(list)
    for (product, _), balance in brute_force.balances(LEDGER).items():
        balances[product].append(balance)
    transfers = collect_rows(fewest_transfers(flows(spark, LEDGER)))
    laws.assert_settles_directly(LEDGER, transfers)
    assert Counter(row[0] for row in transfers) == {
        p: brute_force.fewest_transfers(b) for p, b in balances.items()
    }


def test_transfer_count_is_independent_of_account_names_and_group_limit(
    spark, group_limit
):
    ledger = brute_force.random_flows(
        29, books=3, accounts=200, rows=120, decimals=0, largest=30
    )
    renamed = [
        (product, *(str(random.Random(account).random()) for account in route), qty)
        for product, *route, qty in ledger
    ]
    expected_counts = Counter(
        row[0] for row in collect_rows(fewest_transfers(flows(spark, ledger)))
    )
    with group_limit(60):
        transfers = collect_rows(fewest_transfers(flows(spark, renamed)))
    laws.assert_settles_directly(renamed, transfers)
    assert Counter(row[0] for row in transfers) == expected_counts


@pytest.mark.parametrize("limit", [2, 10, 10_000])
def test_equal_balances_are_paired_in_books_of_any_size(spark, group_limit, limit):
    hub_routes = ", ".join(
        f"S{n}>H {n % 9 + 1}, H>R{n} {n % 9 + 1}" for n in range(200)
    )
    ledger = parse_flows(f"{hub_routes}, X>Y 0.5, X>Z 0.25")
    with group_limit(limit):
        transfers = collect_rows(fewest_transfers(flows(spark, ledger)))
    laws.assert_settles_directly(ledger, transfers)
    assert len(transfers) == 202


@pytest.mark.parametrize("limit", [36, 10_000])
def test_finds_zero_sum_subsets_in_large_book(spark, group_limit, limit):
    rng = random.Random(5)
    ledger = [
        ("P", f"G{group:02d}", f"M{member}-{group:02d}", rng.randrange(10**11) / 100)
        for group, receiver_count in enumerate([2, 3, 2, 3, 2, 3, 3, 4, 5] * 2)
        for member in range(receiver_count)
    ]
    with group_limit(limit):
        assert sorted(collect_rows(fewest_transfers(flows(spark, ledger)))) == ledger


def test_settlement_queries_satisfy_invariants(spark, ledger):
    input_rows = read_parquet_rows(ledger, "paired_flows", schemas.FLOWS_SCHEMA)
    direct_transfers = collect_rows(graph.multilateral_settlement(spark, ledger))
    min_transfers = collect_rows(graph.fewest_transfers(spark, ledger))
    laws.assert_settles_directly(input_rows, direct_transfers)
    inter_account_flows = [
        flow for flow in input_rows if None not in flow[1:3] and flow[1] != flow[2]
    ]
    laws.assert_settles_balances(inter_account_flows, min_transfers)
    assert Counter(row[0] for row in min_transfers) <= Counter(
        route[0] for route in {flow[:3] for flow in inter_account_flows}
    )
    assert len(min_transfers) < len(direct_transfers)


def test_large_ledger_settlement_preserves_balances_with_no_more_transfers_than_routes(
    spark, large_ledger
):
    input_rows = read_parquet_rows(large_ledger, "paired_flows", schemas.FLOWS_SCHEMA)
    inter_account_flows = [
        flow for flow in input_rows if None not in flow[1:3] and flow[1] != flow[2]
    ]
    min_transfers = collect_rows(graph.fewest_transfers(spark, large_ledger))
    laws.assert_settles_balances(inter_account_flows, min_transfers)
    assert Counter(row[0] for row in min_transfers) <= Counter(
        route[0] for route in {flow[:3] for flow in inter_account_flows}
    )
