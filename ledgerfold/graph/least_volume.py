"""Minimum-volume netting: minimize the total quantity moved without adding a route or increasing an edge.

This is a minimum-cost flow in which every edge has unit cost and its own quantity as capacity.
The optimal flow is acyclic, since cancelling a cycle would lower the cost.

Each account has a *surplus* still to be delivered, or a deficit, and surplus is routed along shortest paths only.
A path may use the reverse arc of an edge with planned flow, at a cost of -1. Edges between cycle groups (strongly
connected components) cannot change.

A plan is optimal if and only if there are node *prices* (potentials) that satisfy complementary slackness: edges
along which the price rises by more than one are saturated, and those along which it rises by less have zero flow.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from decimal import Decimal
from fractions import Fraction
from heapq import heappop, heappush

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from ledgerfold.functions.exact import (
    EXACT_DECIMAL,
    exact_difference,
    exact_sum,
    from_attos,
    to_attos,
)
from ledgerfold.graph.books import (
    EDGE_KEY,
    VERTEX_KEY,
    join_vertex_attribute,
    wrap_with_book_key,
    propagate_min_labels,
)
from ledgerfold.graph.components import GROUP_KEY, split_edges_by_cycle_group
from ledgerfold.graph.traversal import assign_component_ids
from ledgerfold.operators.balances import to_postings
from ledgerfold.operators.flows import drop_negligible
from ledgerfold.plans.groups import dispatch_by_group_size, map_group_chunks
from ledgerfold.plans.joins import null_safe_join, union_with_source
from ledgerfold.plans.ordering import running_sums
from ledgerfold.plans.workspace import (
    iterate_until_converged,
    materialize,
    materialize_with_count,
)
from ledgerfold.schemas import BY_PRODUCT, EDGE_VALUES_SCHEMA, ROUTE

_PRICED_EDGE_SCHEMA = f"""acc_from string, acc_to string, spare {EXACT_DECIMAL}, planned {EXACT_DECIMAL},
    from_price bigint, to_price bigint"""
_VIOLATES_OPTIMALITY = "(to_price - from_price > 1 AND spare > 0 OR to_price - from_price < 1 AND planned > 0)"

# Fall back to push-relabel after this many slice passes without a new minimum in the optimality violation count.
_MAX_STALLED_PASSES = 3


def compute_min_volume_plan(
    edges: DataFrame, by: Sequence[str] = BY_PRODUCT
) -> DataFrame:
    """Compute the transfers on the given edges that preserve every balance and minimize the total quantity.

    Small books are solved in one task and large books per cycle group. A cycle group that is too large
    for one task uses the distributed solver.
    """
    edges = edges.select(*by, *ROUTE, "quantity")
    return drop_negligible(
        dispatch_by_group_size(
            edges,
            by,
            _solve_min_volume_local,
            EDGE_VALUES_SCHEMA,
            wrap_with_book_key(_solve_per_cycle_group, by),
        )
    )


def compare_volumes(
    edges: DataFrame, plan: DataFrame, by: Sequence[str] = BY_PRODUCT
) -> DataFrame:
    """Return each book's total quantity in the edges (``edge_volume``) and in the plan (``least_volume``)."""
    volumes = (
        exact_sum("quantity", f"source = '{name}'").alias(f"{name}_volume")
        for name in ("edge", "least")
    )
    return union_with_source(edge=edges, least=plan).groupBy(*by).agg(*volumes)


def _solve_per_cycle_group(edges: DataFrame) -> DataFrame:
    cross_edges, internal_edges = split_edges_by_cycle_group(edges)
    rekeyed_edges = internal_edges.select(
        struct(*GROUP_KEY).alias("book"), *ROUTE, "quantity"
    )
    group_plans = dispatch_by_group_size(
        rekeyed_edges,
        ["book"],
        _solve_min_volume_local,
        EDGE_VALUES_SCHEMA,
        _solve_min_volume_distributed,
    )
    return cross_edges.unionByName(group_plans.select("book.book", *ROUTE, "quantity"))


def _solve_min_volume_local(edges: list[tuple]) -> Iterator[tuple]:
    component_ids = assign_component_ids(edges)
    internal_edges = [
        edge for edge in edges if component_ids[edge[0]] == component_ids[edge[1]]
    ]
    residuals, _ = _solve_min_cost_flow(
        [
            (sender, receiver, 0, to_attos(quantity))
            for sender, receiver, quantity in internal_edges
        ]
    )
    yield from (
        edge for edge in edges if component_ids[edge[0]] != component_ids[edge[1]]
    )
    yield from (
        (sender, receiver, from_attos(planned))
        for (sender, receiver, _), planned in zip(internal_edges, residuals[1::2])
    )


def _improve_slice(edges: list[tuple]) -> Iterator[tuple]:
    """Re-solve a slice of a book's edges, then lower node prices until no edge in it violates optimality."""
    residuals, out_arcs = _solve_min_cost_flow(
        [
            (*edge[:2], *(int(Fraction(amount) * 10**18) for amount in edge[2:4]))
            for edge in edges
        ]
    )
    prices = {
        account: price for edge in edges for account, price in zip(edge[:2], edge[4:])
    }
    queue = list(prices)
    for node in queue:
        for arc, neighbour, arc_cost in out_arcs[node]:
            if residuals[arc] and prices[node] + arc_cost < prices[neighbour]:
                prices[neighbour] = prices[node] + arc_cost
                queue.append(neighbour)
    for (sender, receiver, *_), *amounts in zip(edges, residuals[::2], residuals[1::2]):
        yield sender, receiver, *(
            Decimal(f"{attos // 1000}e-15") for attos in amounts
        ), prices[sender], prices[receiver]


def _solve_min_cost_flow(edges: list[tuple]) -> tuple[list[int], dict]:
    """Find the minimum-cost flow with the same balances as the given plan.

    ``edges`` holds (sender, receiver, spare, planned) tuples with integer amounts. Arc ``2 * i`` is the
    forward arc of edge i and arc ``2 * i + 1`` its reverse. Returns the residual capacity of each arc (the
    edge's new spare and planned amounts, respectively) and the outgoing arcs of each account.
    """
    residuals = []
    out_arcs = defaultdict(list)
    surplus = Counter()
    for sender, receiver, spare, planned in edges:
        out_arcs[sender].append((len(residuals), receiver, 1))
        out_arcs[receiver].append((len(residuals) + 1, sender, -1))
        residuals += [spare + planned, 0]
        surplus[sender] += planned
        surplus[receiver] -= planned
    prices = dict.fromkeys(out_arcs, 0)
    while sources := [account for account, amount in surplus.items() if amount > 0]:
        admissible_arcs = _find_shortest_path_arcs(sources, out_arcs, residuals, prices)
        for source in sources:
            _route_surplus(source, admissible_arcs, residuals, surplus)
    return residuals, out_arcs


def _find_shortest_path_arcs(
    sources: list[str], out_arcs: dict, residuals: list[int], prices: dict[str, int]
) -> dict[str, list]:
    """Return the arcs on minimum-cost paths from the sources, breaking ties by hop count.

    ``prices`` is updated in place and keeps the reduced costs non-negative for Dijkstra's algorithm.
    """
    distances = dict.fromkeys(sources, (0, 0))
    queue = sorted((0, 0, source) for source in sources)
    predecessors = defaultdict(list)
    while queue:
        cost, hops, node = heappop(queue)
        if distances[node] == (cost, hops):
            for arc, neighbour, arc_cost in out_arcs[node]:
                if residuals[arc]:
                    candidate = (
                        cost + arc_cost + prices[node] - prices[neighbour],
                        hops + 1,
                    )
                    if neighbour not in distances or candidate < distances[neighbour]:
                        distances[neighbour], predecessors[neighbour] = candidate, []
                        heappush(queue, (*candidate, neighbour))
                    if candidate == distances[neighbour]:
                        predecessors[neighbour].append((node, arc))
    admissible_arcs = defaultdict(list)
    for neighbour, in_arcs in predecessors.items():
        prices[neighbour] += distances[neighbour][0]
        for node, arc in in_arcs:
            admissible_arcs[node].append((arc, neighbour))
    return admissible_arcs


def _route_surplus(
    source: str,
    admissible_arcs: dict[str, list],
    residuals: list[int],
    surplus: Counter,
) -> None:
    """Route the source's surplus along admissible arcs to deficit accounts until it is exhausted or blocked."""
    path, path_arcs = [source], []
    while path and surplus[source]:
        node = path[-1]
        if surplus[node] < 0:
            amount = min(
                surplus[source], -surplus[node], *(residuals[arc] for arc in path_arcs)
            )
            for arc in path_arcs:
                residuals[arc] -= amount
                residuals[arc ^ 1] += amount
            surplus[source] -= amount
            surplus[node] += amount
            path, path_arcs = [source], []
        elif not admissible_arcs[node]:
            del path[-1], path_arcs[-1:]
        else:
            arc, neighbour = admissible_arcs[node][-1]
            if residuals[arc] and (
                surplus[neighbour] < 0 or admissible_arcs[neighbour]
            ):
                path.append(neighbour)
                path_arcs.append(arc)
            else:
                admissible_arcs[node].pop()


def _solve_min_volume_distributed(edges: DataFrame) -> DataFrame:
    """Improve the plan in task-sized slices, falling back to push-relabel if progress stalls."""
    bounds = materialize(_compute_reduction_bounds(edges))
    amount_exprs = (
        f"cast(0 AS {EXACT_DECIMAL}) AS spare",
        f"cast(movable / unit AS {EXACT_DECIMAL}) AS planned",
    )
    plan = bounds.selectExpr(
        *EDGE_KEY, *amount_exprs, "0L AS from_price", "0L AS to_price"
    )
    violation_counts = []
    while 0 not in violation_counts:
        if (
            violation_counts
            and violation_counts.index(min(violation_counts))
            < len(violation_counts) - _MAX_STALLED_PASSES
        ):
            plan = _push_relabel(plan)
            break
        plan, count = materialize_with_count(
            _improve_in_slices(plan, seed=len(violation_counts)), _VIOLATES_OPTIMALITY
        )
        violation_counts.append(count)
    quantity = exact_difference(
        "quantity", "if(planned = 0 AND spare > 0, movable, double(spare) * unit)"
    )
    return plan.join(bounds, EDGE_KEY).select(*EDGE_KEY, quantity.alias("quantity"))


def _improve_in_slices(plan: DataFrame, seed: int) -> DataFrame:
    """Run one improvement pass, co-locating the edges that could improve the plan in the same slices."""
    is_candidate = f"{_VIOLATES_OPTIMALITY} OR spare > 0 AND planned > 0"
    sort_key = f"struct(NOT ({is_candidate}), abs(to_price - from_price - 1), xxhash64(acc_from, acc_to, {seed})) AS turn"
    improved_plan = materialize(
        map_group_chunks(
            plan.selectExpr("*", sort_key),
            ["book"],
            "turn",
            _improve_slice,
            _PRICED_EDGE_SCHEMA,
        )
    )
    candidate_prices = improved_plan.selectExpr(
        "book", "stack(2, acc_from, from_price, acc_to, to_price) AS (account, price)"
    )
    prices = materialize(
        candidate_prices.groupBy(*VERTEX_KEY).agg(F.min("price").alias("price"))
    )
    return join_vertex_attribute(
        improved_plan.drop("from_price", "to_price"), prices, "price"
    ).select(plan.columns)


def _push_relabel(priced_edges: DataFrame) -> DataFrame:
    """Saturate or zero the edges that violate optimality, then rebalance the flow with push-relabel.

    Each round marks the shortest-path arcs and pushes surplus along them until it is blocked. ``step`` is
    1 if an edge's forward arc is on a shortest path, -1 if its reverse arc is, and 0 otherwise.
    """
    flow_delta = (
        f"if({_VIOLATES_OPTIMALITY}, if(to_price > from_price, spare, -planned), 0)"
    )
    pseudoflow = priced_edges.selectExpr(
        *EDGE_KEY,
        f"cast(spare - {flow_delta} AS {EXACT_DECIMAL}) AS spare",
        f"cast(planned + {flow_delta} AS {EXACT_DECIMAL}) AS planned",
    )
    plan = materialize(_mark_shortest_path_arcs(pseudoflow))
    return iterate_until_converged(
        plan,
        lambda marked_plan: _mark_shortest_path_arcs(
            iterate_until_converged(marked_plan, _push_surplus, "moved")
        ),
        "step != 0",
    )


def _compute_reduction_bounds(edges: DataFrame) -> DataFrame:
    """Compute an upper bound on each edge's reduction, and a scale ``unit`` that fits their book total in a decimal.

    An edge cannot be reduced by more than its sender's inflow or its receiver's outflow. A single very large
    quantity therefore costs the others no precision, and the unit is 1 unless consecutive edges are very large.
    """
    totals = (
        to_postings(edges)
        .groupBy(*VERTEX_KEY)
        .agg(
            exact_sum("quantity", "receives").alias("inflow"),
            exact_sum("quantity", "NOT receives").alias("outflow"),
        )
    )
    throughput = materialize(
        totals.selectExpr(*VERTEX_KEY, "least(inflow, outflow) AS through")
    )
    bounds = join_vertex_attribute(edges, throughput, "through").selectExpr(
        *EDGE_KEY,
        "quantity",
        "least(quantity, 2 * from_through, 2 * to_through) AS movable",
    )
    unit = expr("pow(10, greatest(ceil(log10(sum(movable / 1e21))), 0)) AS unit")
    return null_safe_join(bounds, bounds.groupBy("book").agg(unit), ["book"])


def _compute_surpluses(plan: DataFrame) -> DataFrame:
    postings = plan.selectExpr(
        "book", "stack(2, acc_from, spare, acc_to, -spare) AS (account, owed)"
    )
    return postings.groupBy(*VERTEX_KEY).agg(
        expr(f"cast(sum(owed) AS {EXACT_DECIMAL}) AS surplus")
    )


def _mark_shortest_path_arcs(plan: DataFrame) -> DataFrame:
    arcs_expr = "stack(2, acc_from, acc_to, 1, spare, acc_to, acc_from, -1, planned) AS (before, account, cost, room)"
    residual_arcs = plan.selectExpr("book", arcs_expr).filter("room > 0")

    def propose_labels(labels: DataFrame) -> Iterator[DataFrame]:
        extended_label = (
            "struct(label.cost + cost AS cost, label.hops + 1 AS hops) AS label"
        )
        yield labels.filter("changed").join(residual_arcs, VERTEX_KEY).selectExpr(
            "book", "before AS account", extended_label
        )

    deficit_labels = (
        _compute_surpluses(plan)
        .filter("surplus < 0")
        .selectExpr(*VERTEX_KEY, "struct(0 AS cost, 0 AS hops) AS label")
    )
    step_expr = """CASE
        WHEN from_label.cost - to_label.cost != 1 THEN 0
        WHEN abs(from_label.hops - to_label.hops) = 1 THEN from_label.hops - to_label.hops
        ELSE 0
    END AS step"""
    return join_vertex_attribute(
        plan, propagate_min_labels(deficit_labels, propose_labels), "label", "left"
    ).selectExpr(*EDGE_KEY, "spare", "planned", step_expr)


def _push_surplus(plan: DataFrame) -> DataFrame:
    """Push each account's surplus along its shortest-path arcs, saturating them in route order."""
    admissible_arcs = plan.filter("step != 0").selectExpr(
        *EDGE_KEY,
        "if(step > 0, acc_from, acc_to) AS account",
        "if(step > 0, spare, planned) AS room",
    )
    active_arcs = null_safe_join(
        admissible_arcs.filter("room > 0"),
        _compute_surpluses(plan).filter("surplus > 0"),
        VERTEX_KEY,
    )
    cumulative_capacity = running_sums(
        active_arcs, VERTEX_KEY, ROUTE, {"filled": "room"}
    )
    amount_expr = f"least(room, surplus - cast(cast(filled AS {EXACT_DECIMAL}) - room AS {EXACT_DECIMAL})) AS amount"
    pushes = cumulative_capacity.selectExpr(*EDGE_KEY, amount_expr).filter("amount > 0")
    flow_delta = f"cast(coalesce(if(step > 0, amount, -amount), 0) AS {EXACT_DECIMAL})"
    return plan.join(pushes, EDGE_KEY, "left").selectExpr(
        *EDGE_KEY,
        f"cast(spare - {flow_delta} AS {EXACT_DECIMAL}) AS spare",
        f"cast(planned + {flow_delta} AS {EXACT_DECIMAL}) AS planned",
        "step",
        "amount IS NOT NULL AS moved",
    )
