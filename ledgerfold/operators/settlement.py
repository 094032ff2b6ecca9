"""Direct settlement between net deliverers and net receivers, not restricted to existing routes.

*Balances* have the book columns, ``account`` and a non-zero ``balance``, as returned by ``book_balances``
for flows between non-null accounts.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, xxhash64

from ledgerfold.functions.exact import EXACT_DECIMAL, exact_sum, from_attos, to_attos
from ledgerfold.graph.books import (
    VERTEX_KEY,
    join_vertex_attribute,
    explode_endpoints,
    pack_book_key,
    wrap_with_book_key,
    unpack_book_key,
)
from ledgerfold.graph.components import find_netting_sets
from ledgerfold.operators.balances import book_balances
from ledgerfold.operators.flows import (
    PAIR,
    drop_negligible,
    drop_self_transfers,
    orient_net_flows,
    signed_pairs,
)
from ledgerfold.plans.groups import dispatch_by_group_size, map_groups
from ledgerfold.plans.joins import null_safe_join, union_all
from ledgerfold.plans.ordering import number_rows, running_sums
from ledgerfold.plans.workspace import materialize
from ledgerfold.schemas import BY_PRODUCT, EDGE_VALUES_SCHEMA, ROUTE

# Cumulative sums are split by this modulus into a quotient (double) and a remainder (exact decimal).
# This avoids overflow for large quantities and keeps small ones exact alongside them.
_CUMULATIVE_SUM_MODULUS = 10**12

# Number of accounts per batch in the exhaustive subset search.
_SUBSET_SEARCH_SIZE = 14


def multilateral_settlement(
    balances: DataFrame, by: Sequence[str] = BY_PRODUCT
) -> DataFrame:
    """Return deliverer-to-receiver transfers that reproduce the balances, with fewer transfers than accounts per book.

    On each side, the cumulative sum of amounts gives every account an interval, and each overlap between
    a deliverer and a receiver is a transfer. Amounts are sorted ascending, so rounding only affects the largest.
    """
    balances = balances.select(*by, "account", "balance")
    return drop_negligible(
        dispatch_by_group_size(
            balances,
            by,
            _overlaps_in_task,
            EDGE_VALUES_SCHEMA,
            wrap_with_book_key(_overlaps_by_joins, by),
        )
    )


def fewest_transfers(flows: DataFrame, by: Sequence[str] = BY_PRODUCT) -> DataFrame:
    """Heuristically minimize the number of transfers while preserving balances.

    All flows between non-null accounts count toward the balances, including negative ones.

    A zero-sum group of n accounts settles with n - 1 transfers. Maximizing the number of groups is NP-hard,
    so three kinds are used, regardless of book size: netting sets (connected components), account pairs with
    equal and opposite balances, and zero-sum subsets within batches of each set's remaining accounts.
    The row count never exceeds the number of input routes and is independent of names and configuration.
    """
    book_key = ["book"]
    pairs = signed_pairs(
        drop_self_transfers(pack_book_key(flows, by)), book_key
    ).groupBy(*book_key, *PAIR)
    net_pairs = pairs.agg(exact_sum("quantity").alias("quantity")).filter(
        "quantity != 0"
    )
    edges = materialize(orient_net_flows(net_pairs, book_key))
    balances = materialize(
        book_balances(edges, book_key).join(
            find_netting_sets(edges, book_key).drop("set_size"), VERTEX_KEY
        )
    )

    within_set_matches = materialize(
        _match_equal_amounts(balances, ["book", "set_id"], ["account"])
    )
    unmatched = balances.join(explode_endpoints(within_set_matches), VERTEX_KEY, "anti")
    # Order sets by a hash of their unmatched balances, so names only break ties between sets with the same balances.
    set_hashes = unmatched.groupBy("book", "set_id").agg(
        expr("sum(cast(xxhash64(balance) AS decimal(20))) AS contents")
    )
    candidates = null_safe_join(unmatched, set_hashes, ["book", "set_id"])
    cross_set_matches = materialize(
        _match_equal_amounts(candidates, book_key, ["contents", "set_id", "account"])
    )

    # Merge sets linked by a cross-set match, since their remaining balances only sum to zero together.
    set_edges = join_vertex_attribute(cross_set_matches, balances, "set_id").selectExpr(
        "book", "from_set_id acc_from", "to_set_id acc_to"
    )
    merged_sets = find_netting_sets(set_edges, book_key).selectExpr(
        "book", "account AS set_id", "set_id AS merged"
    )
    remaining = unmatched.join(
        explode_endpoints(cross_set_matches), VERTEX_KEY, "anti"
    ).join(merged_sets, ["book", "set_id"], "left")
    grouped = _assign_zero_sum_groups(
        remaining.selectExpr(
            *VERTEX_KEY, "balance", "coalesce(merged, set_id) AS set_id"
        )
    )
    group_transfers = multilateral_settlement(grouped, ["book", "set_id", "group"])
    return unpack_book_key(
        union_all(
            df.select("book", *ROUTE, "quantity")
            for df in (within_set_matches, cross_set_matches, group_transfers)
        )
    )


def _match_equal_amounts(
    balances: DataFrame, partition_by: list[str], order_by: list[str]
) -> DataFrame:
    """Create a transfer from the n-th deliverer of each amount to the n-th receiver of the same amount."""
    ranked = number_rows(balances, [*partition_by, "balance"], order_by, "turn")
    pairs = ranked.groupBy(
        *partition_by, F.abs("balance").alias("quantity"), "turn"
    ).agg(
        expr("max(if(balance < 0, account, NULL)) AS acc_from"),
        expr("max(if(balance > 0, account, NULL)) AS acc_to"),
    )
    return pairs.dropna(subset=ROUTE).select("book", *ROUTE, "quantity")


def _assign_zero_sum_groups(balances: DataFrame) -> DataFrame:
    """Split each set into batches (``hand``) ordered by balance hash, and number each zero-sum ``group`` in them."""
    set_key = ["book", "set_id"]
    ranked = number_rows(balances, [*set_key, "balance"], ["account"], "turn")
    hash_ordered = number_rows(
        ranked.withColumn("draw", xxhash64("balance", "turn")),
        set_key,
        ["draw", "account"],
        "place",
    )
    batches = hash_ordered.selectExpr(
        *set_key, f"(place - 1) div {_SUBSET_SEARCH_SIZE} AS hand", "balance", "account"
    )
    grouped = map_groups(
        batches,
        [*set_key, "hand"],
        _find_zero_sum_groups,
        "balance double, account string, group int",
    )
    return grouped.withColumn("group", expr(f"hand * {_SUBSET_SEARCH_SIZE} + group"))


def _find_zero_sum_groups(hand: list[tuple]) -> Iterator[tuple]:
    """Group a batch of accounts using the longest chain of nested zero-sum subsets, represented as bitmasks."""
    subset_sums = np.zeros(1, dtype=object)
    for balance, _ in hand:
        subset_sums = np.concatenate([subset_sums, subset_sums + to_attos(balance)])
    masks = np.flatnonzero(subset_sums == 0)
    chain_lengths = np.zeros(len(masks), dtype=int)
    chains = [[]]
    for index, mask in enumerate(masks[1:], 1):
        predecessor = np.where(
            masks[:index] & ~mask, -1, chain_lengths[:index]
        ).argmax()
        chain_lengths[index] = chain_lengths[predecessor] + 1
        chains.append([*chains[predecessor], mask])
    longest_chain = chains[chain_lengths.argmax()]
    for bit, row in enumerate(hand):
        yield *row, next(
            (group for group, mask in enumerate(longest_chain) if mask >> bit & 1), None
        )


def _overlaps_by_joins(balances: DataFrame) -> DataFrame:
    """Compute the overlaps between deliverer and receiver intervals using joins.

    Each account's interval ends inside one interval of the other side, found by counting the preceding endpoints.
    """
    remainder_exprs = (
        f"try_cast(abs(balance) AS {decimal_type}) % {_CUMULATIVE_SUM_MODULUS}BD"
        for decimal_type in (EXACT_DECIMAL, "decimal(38, 0)")
    )
    amounts = balances.selectExpr(
        *VERTEX_KEY,
        "balance > 0 AS receives",
        "abs(balance) AS amount",
        f"coalesce({', '.join(remainder_exprs)}, 0) AS beyond",
    )
    sum_exprs = {
        "laps": f"rint((amount - beyond) / {_CUMULATIVE_SUM_MODULUS})",
        "rest": f"cast(beyond AS {EXACT_DECIMAL})",
        "turn": "1L",
    }
    cumulative_sums = running_sums(
        amounts, ["book", "receives"], ["amount", "account"], sum_exprs
    )
    interval_end_sql = f"struct(laps + rest div {_CUMULATIVE_SUM_MODULUS} AS laps, rest % {_CUMULATIVE_SUM_MODULUS}BD AS rest) AS finish"
    intervals = materialize(
        cumulative_sums.selectExpr(*VERTEX_KEY, "receives", "turn", interval_end_sql)
    )
    ranked_ends = materialize(
        number_rows(intervals, ["book"], ["finish", "receives", "turn"], "place")
    )
    starts = ranked_ends.selectExpr("book", "place + 1 AS place", "finish AS start")
    overlaps = ranked_ends.join(starts, ["book", "place"], "left").selectExpr(
        "*", "place - turn + 1 AS facing"
    )
    counterparties = intervals.selectExpr(
        "book", "NOT receives AS receives", "turn AS facing", "account AS partner"
    )
    quotient_diff = "(finish.laps - nvl(start.laps, 0))"
    remainder_diff = "(finish.rest - nvl(start.rest, 0))"
    exact_quantity_sql = f"try_cast(try_cast({quotient_diff} AS bigint) * {_CUMULATIVE_SUM_MODULUS}BD AS decimal(21, 0)) + {remainder_diff}"
    return overlaps.join(counterparties, ["book", "receives", "facing"]).selectExpr(
        "book",
        "if(receives, partner, account) AS acc_from",
        "if(receives, account, partner) AS acc_to",
        f"coalesce(double({exact_quantity_sql}), {quotient_diff} * {_CUMULATIVE_SUM_MODULUS} + {remainder_diff}) AS quantity",
    )


def _overlaps_in_task(balances: list[tuple]) -> Iterator[tuple]:
    deliverers = sorted(
        ([to_attos(-balance), account] for account, balance in balances if balance < 0),
        reverse=True,
    )
    receivers = sorted(
        ([to_attos(balance), account] for account, balance in balances if balance > 0),
        reverse=True,
    )
    while deliverers and receivers:
        amount = min(deliverers[-1][0], receivers[-1][0])
        yield deliverers[-1][1], receivers[-1][1], from_attos(amount)
        for side in (deliverers, receivers):
            side[-1][0] -= amount
            if not side[-1][0]:
                side.pop()
