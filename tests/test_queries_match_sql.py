"""Check that every query with a deterministic result matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerfold.queries import (
    balances,
    balances_sql,
    continuous,
    continuous_sql,
    graph,
    graph_sql,
    insights,
    insights_sql,
    legs,
    legs_sql,
    netting,
    netting_sql,
)
from tests.support import assert_matches_sql

CASES = [
    (legs.cast_quantity, legs_sql.TYPED_LEGS),
    (legs.resolve_accounts, legs_sql.RESOLVED_LEGS),
    (legs.pair_legs, legs_sql.PAIRED_TRANSFERS),
    (legs.count_sides, legs_sql.SIDE_COUNTS),
    (legs.pair_legs_strict, legs_sql.STRICT_PAIRS),
    (legs.broken_pairs, legs_sql.BROKEN_PAIRS),
    (legs.unmapped_portfolios, legs_sql.UNMAPPED_PORTFOLIOS),
    (legs.quarantine_legs, legs_sql.LEG_STATUSES),
    (legs.repeated_legs, legs_sql.DUPLICATE_LEGS),
    (legs.match_orphan_legs, legs_sql.ORPHAN_MATCHES),
    (legs.portfolio_positions, legs_sql.PORTFOLIO_POSITIONS),
    (legs.remap_impact, legs_sql.REMAP_IMPACT),
    (legs.internal_transfers, legs_sql.INTERNAL_TRANSFERS),
    (netting.net_transfers, netting_sql.NETTED_TRANSFERS),
    (netting.net_transfers_reproducible, netting_sql.NETTED_TRANSFERS),
    (netting.net_transfers_deep, netting_sql.NETTED_TO_DEPTH_FOUR),
    (netting.net_product, netting_sql.NETTED_BUSIEST_PRODUCT),
    (netting.net_combined_ledgers, netting_sql.NETTED_COMBINED_LEDGERS),
    (netting.netting_summary, netting_sql.NETTING_SUMMARY),
    (netting.netting_efficiency, netting_sql.NETTING_EFFICIENCY),
    (netting.transfer_lineage, netting_sql.TRANSFER_LINEAGE),
    (netting.top_exposures, netting_sql.TOP_EXPOSURES),
    (netting.read_flows_parquet, netting_sql.FLOWS),
    (netting.concat_flows, netting_sql.COMBINED_FLOWS),
    (netting.drop_self_transfers, netting_sql.FLOWS_BETWEEN_ACCOUNTS),
    (netting.drop_dust, netting_sql.FLOWS_ABOVE_EPSILON),
    (netting.aggregate_routes, netting_sql.SUMMED_ROUTES),
    (netting.dropped_routes, netting_sql.DROPPED_ROUTES),
    (netting.signed_pairs, netting_sql.SIGNED_PAIRS),
    (netting.orient_net_flows, netting_sql.BILATERAL_EDGES),
    (netting.net_bilateral, netting_sql.BILATERAL_EDGES),
    (balances.active_accounts, balances_sql.ACTIVE_ACCOUNTS),
    (balances.account_outflows, balances_sql.ACCOUNT_OUTFLOWS),
    (balances.account_inflows, balances_sql.ACCOUNT_INFLOWS),
    (balances.account_flows, balances_sql.ACCOUNT_FLOWS),
    (balances.net_balances, balances_sql.NUMBERED_BALANCES),
    (balances.sort_balances, balances_sql.SORTED_BALANCES),
    (balances.balance_magnitude, balances_sql.BALANCE_MAGNITUDE),
    (balances.daily_balances, balances_sql.DAILY_BALANCES),
    (balances.audit_netting, balances_sql.NETTING_AUDIT),
    (balances.check_balances, balances_sql.BALANCE_CHECK),
    (balances.check_magnitude, balances_sql.MAGNITUDE_CHECK),
    (balances.reconcile_ledgers, balances_sql.RECONCILIATION),
    (balances.balance_diff, balances_sql.BALANCE_DIFFERENCES),
    (balances.explain_balance_breaks, balances_sql.TRANSFERS_BEHIND_BREAKS),
    (graph.product_graph_sizes, graph_sql.GRAPH_SIZES),
    (graph.find_cycles, graph_sql.RANKED_TRIANGLES),
    (graph.find_cycles_deep, graph_sql.RANKED_CYCLES_TO_DEPTH_FIVE),
    (graph.dedupe_cycles, graph_sql.DISTINCT_CYCLES_TO_DEPTH_FIVE),
    (graph.rank_cycles, graph_sql.RANKED_CYCLES_TO_DEPTH_FOUR),
    (graph.cycle_bottlenecks, graph_sql.TRIANGLE_BOTTLENECKS),
    (graph.cycle_counts, graph_sql.CYCLE_COUNTS),
    (graph.drain_cycles, netting_sql.NETTED_TRANSFERS),
    (graph.cycle_drain_log, graph_sql.DRAIN_LOG),
    (graph.netting_sets, graph_sql.NETTING_SETS),
    (graph.cycle_groups, graph_sql.CYCLE_GROUPS),
    (graph.settlement_waves, graph_sql.SETTLEMENT_WAVES),
    (graph.failure_reach, graph_sql.FAILURE_REACH),
    (continuous.incremental_netting, netting_sql.NETTED_TRANSFERS),
    (continuous.stream_pair_legs, continuous_sql.COMPLETED_TRANSFERS),
    (continuous.stream_net_legs, continuous_sql.FEED_OBLIGATIONS),
    (continuous.stream_overdue_transfers, continuous_sql.OVERDUE_TRANSFERS),
    (continuous.stream_feed_quality, continuous_sql.HOURLY_QUALITY),
    (continuous.stream_balances, continuous_sql.BALANCE_ACTIVITY),
    (continuous.stream_daily_netting, continuous_sql.NETTED_BY_DAY),
    (insights.busiest_routes, insights_sql.BUSIEST_ROUTES),
    (insights.unusual_quantities, insights_sql.UNUSUAL_QUANTITIES),
]


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Yield a future per selected test ID. Comparisons run concurrently, since one small query leaves most cores idle."""
    params_by_test_id = {
        item.nodeid: item.callspec.params
        for item in request.session.items
        if item.module is request.module
    }

    def compare(folder, query, sql):
        assert_matches_sql(query(spark, folder), folder, sql)

    pool = ThreadPoolExecutor(4)
    yield {
        test_id: pool.submit(
            compare,
            request.getfixturevalue(params["name"]),
            params["query"],
            params["sql"],
        )
        for test_id, params in params_by_test_id.items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("query", "sql"), CASES, ids=[query.__name__ for query, _ in CASES]
)
@pytest.mark.parametrize("name", ["sample_ledger", "odd_ledger", "empty_ledger"])
def test_query_matches_sql(comparisons, request, name, query, sql):
    comparisons[request.node.nodeid].result()
