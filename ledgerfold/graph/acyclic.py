"""Cancel cycles of any length, in no particular order.

Cycles can be cancelled independently in any subset of the edges. Since most cycles are local, a book too
large for one task is partitioned into neighbourhoods that each fit in one. The remaining edges are split into
cycle groups, and groups that are still too large are processed again with different neighbourhoods.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from ledgerfold.functions.exact import exact_sum, from_attos, to_attos
from ledgerfold.graph.books import (
    EDGE_KEY,
    VERTEX_KEY,
    join_vertex_attribute,
    explode_endpoints,
    wrap_with_book_key,
    propagate_min_labels,
)
from ledgerfold.graph.components import GROUP_KEY, split_edges_by_cycle_group
from ledgerfold.operators.flows import drop_negligible
from ledgerfold.plans.groups import (
    dispatch_by_group_size,
    map_groups,
    map_group_chunks,
    split_by_group_size,
)
from ledgerfold.plans.joins import null_safe_join, union_all
from ledgerfold.plans.workspace import materialize, materialize_with_count
from ledgerfold.schemas import BY_PRODUCT, EDGE_VALUES_SCHEMA, ROUTE

_NEIGHBOURHOOD_RADIUS = 3

# An account's label only propagates to neighbours with at least this fraction of its degree.
# Otherwise a hub would pull every account into one neighbourhood.
_PEER_SHARE = 0.25


def cancel_all_cycles(edges: DataFrame, by: Sequence[str] = BY_PRODUCT) -> DataFrame:
    """Cancel every cycle and return the remaining edges. Balances and edges on no cycle are unchanged."""
    edges = edges.select(*by, *ROUTE, "quantity")
    return drop_negligible(
        dispatch_by_group_size(
            edges,
            by,
            _cancel_cycles_local,
            EDGE_VALUES_SCHEMA,
            wrap_with_book_key(_cancel_cycles_distributed, by),
        )
    )


def _cancel_cycles_distributed(edges: DataFrame) -> DataFrame:
    results = []
    for seed in count():
        locally_netted = map_group_chunks(
            _assign_neighbourhoods(edges, seed),
            ["book"],
            "centre",
            _cancel_cycles_local,
            EDGE_VALUES_SCHEMA,
        )
        residual_edges, cancelled_count = materialize_with_count(
            locally_netted, "quantity = 0"
        )
        acyclic_edges, cyclic_edges = split_edges_by_cycle_group(
            drop_negligible(residual_edges)
        )
        small_groups, oversized_groups = split_by_group_size(cyclic_edges, GROUP_KEY)
        results += [
            acyclic_edges,
            map_groups(
                small_groups, GROUP_KEY, _cancel_cycles_local, EDGE_VALUES_SCHEMA
            ).drop("label"),
        ]
        if oversized_groups is None:
            break
        edges = oversized_groups.drop("label")
        if not cancelled_count:
            edges = materialize(_cancel_long_cycles(edges))
    return union_all(results)


def _assign_neighbourhoods(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each edge the ``centre`` of its lower-degree endpoint: the minimum hash among nearby accounts."""
    degrees = materialize(
        explode_endpoints(edges).groupBy(*VERTEX_KEY).agg(F.count("*").alias("degree"))
    )
    bidirectional_expr = """stack(2, acc_from, acc_to, to_degree / from_degree, acc_to, acc_from, from_degree / to_degree)
        AS (account, next, share)"""
    links = join_vertex_attribute(edges, degrees, "degree").selectExpr(
        "book", bidirectional_expr
    )
    eligible_links = materialize(links.filter(col("share") >= _PEER_SHARE))

    def send_messages(labels: DataFrame) -> Iterator[DataFrame]:
        frontier = labels.filter(
            f"changed AND label.hops < {_NEIGHBOURHOOD_RADIUS}"
        ).join(eligible_links, VERTEX_KEY)
        yield frontier.selectExpr(
            "book",
            "next AS account",
            "struct(label.centre, label.hops + 1 AS hops) AS label",
        )

    initial_labels = degrees.selectExpr(
        *VERTEX_KEY, f"struct(xxhash64(account, {seed}) AS centre, 0 AS hops) AS label"
    )
    centres = propagate_min_labels(initial_labels, send_messages).join(
        degrees, VERTEX_KEY
    )
    assignments = materialize(
        centres.selectExpr(*VERTEX_KEY, "struct(degree, label.centre) AS home")
    )
    return join_vertex_attribute(edges, assignments, "home").selectExpr(
        *EDGE_KEY, "quantity", "least(from_home, to_home).centre AS centre"
    )


def _cancel_long_cycles(edges: DataFrame) -> DataFrame:
    """Cancel the cycles formed by each account's largest outgoing edge.

    This is the fallback for cycles too long for any neighbourhood. Within a cycle group those edges
    form at least one cycle, and the cycles are edge-disjoint.
    """
    largest_edges = edges.groupBy("book", "acc_from").agg(
        expr("max(struct(quantity, acc_to)) AS edge")
    )
    _, cyclic_edges = split_edges_by_cycle_group(
        materialize(largest_edges.select("book", "acc_from", "edge.*"))
    )
    bottlenecks = cyclic_edges.groupBy(*GROUP_KEY).agg(
        F.min("quantity").alias("bottleneck")
    )
    deltas = null_safe_join(cyclic_edges, bottlenecks, GROUP_KEY).selectExpr(
        *EDGE_KEY, "-bottleneck AS quantity"
    )
    return drop_negligible(
        edges.unionByName(deltas)
        .groupBy(*EDGE_KEY)
        .agg(exact_sum("quantity").alias("quantity"))
    )


def _cancel_cycles_local(edges: list[tuple]) -> Iterator[tuple]:
    """Run a depth-first search over non-zero edges, cancelling each cycle found and then backtracking."""
    residuals = {
        (sender, receiver): to_attos(quantity) for sender, receiver, quantity in edges
    }
    unexplored = defaultdict(list)
    for sender, receiver in residuals:
        unexplored[sender].append(receiver)
    for start in list(unexplored):
        path, path_index = [start], {start: 0}
        while path:
            current = path[-1]
            if not unexplored[current]:
                del path_index[path.pop()]
            elif (
                not residuals[current, (neighbour := unexplored[current][-1])]
                or not unexplored[neighbour]
            ):
                unexplored[current].pop()
            elif neighbour not in path_index:
                path_index[neighbour] = len(path)
                path.append(neighbour)
            else:
                cycle = path[path_index[neighbour] :]
                routes = list(zip(cycle, [*cycle[1:], neighbour]))
                bottleneck_route = min(routes, key=residuals.get)
                amount = residuals[bottleneck_route]
                for route in routes:
                    residuals[route] -= amount
                while path[-1] != bottleneck_route[0]:
                    del path_index[path.pop()]
    return ((*route, from_attos(amount)) for route, amount in residuals.items())
