"""The third netting pass: cycle cancellation.

Each cycle is visited once, ordered by length and then by path, and its bottleneck (the smallest
current quantity) is subtracted from all its edges. Cycles can share edges, so the result depends
on the order; a fixed order makes runs deterministic.

Three strategies produce the same result and are chosen per book by size:

* If a book's edges fit in one task, its triangles are cancelled locally.
* Longer cycles, and those of larger books, are enumerated by joins and cancelled locally if they
  fit in one task.
* Otherwise all cycles are cancelled in parallel passes, each by the amount it is guaranteed
  regardless of earlier cycles. The first cycle is always cancelled in full, and in practice most
  are, so the remainder fits in one task after a few passes.

A *cancellations* table has the book columns, ``hops``, ``path`` and the cancelled amount, ``drained``.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, expr

from ledgerfold.functions.exact import (
    exact_difference,
    exact_sum,
    from_attos,
    combine_parts,
    split_quantity,
    to_attos,
)
from ledgerfold.graph.cycles import (
    CYCLE_ORDER,
    MIN_CYCLE_LENGTH,
    MIN_DUPLICATE_CYCLE_LENGTH,
    explode_cycle_edges,
    find_distinct_cycles,
    rank_cycles,
    flag_dead_ends,
)
from ledgerfold.plans.groups import (
    dispatch_by_group_size,
    map_groups,
    split_by_group_size,
)
from ledgerfold.plans.joins import null_safe_join, union_all
from ledgerfold.plans.ordering import running_sums
from ledgerfold.plans.workspace import materialize
from ledgerfold.schemas import (
    BY_PRODUCT,
    DEFAULT_DEPTH,
    EDGE_VALUES_SCHEMA,
    EPSILON,
    ROUTE,
)

_CANCELLATION_SCHEMA = "hops int, path array<string>, drained double"


def drain_cycles(
    edges: DataFrame,
    depth: int = DEFAULT_DEPTH,
    by: Sequence[str] = BY_PRODUCT,
    epsilon: float = EPSILON,
) -> DataFrame:
    """Cancel cycles of up to ``depth`` accounts and return the residual edges."""
    edges = edges.select(*by, *ROUTE, "quantity")
    if depth < MIN_CYCLE_LENGTH:
        return edges

    def cancel_distributed(book_edges: DataFrame) -> DataFrame:
        cancellations = _cancel_listed_cycles(
            find_distinct_cycles(book_edges, depth, by), by, epsilon
        )
        deltas = explode_cycle_edges(cancellations).selectExpr(
            *by, *ROUTE, "-drained AS quantity"
        )
        residual_edges = (
            book_edges.unionByName(deltas)
            .groupBy(*by, *ROUTE)
            .agg(exact_sum("quantity").alias("quantity"))
        )
        return residual_edges.filter(col("quantity") > epsilon)

    # Cancelling triangles first breaks most longer cycles before they are enumerated. It would also hide
    # which of two cycles over the same accounts survives deduplication, so deeper searches enumerate them all.
    if depth < MIN_DUPLICATE_CYCLE_LENGTH:
        small_books, oversized_books = split_by_group_size(edges, by)
        edges = _cancel_triangles_in_tasks(small_books, by, epsilon)
        if oversized_books is not None:
            edges = edges.unionByName(cancel_distributed(oversized_books))
    return cancel_distributed(materialize(edges)) if depth > MIN_CYCLE_LENGTH else edges


def _cancel_triangles_in_tasks(
    edges: DataFrame, by: Sequence[str], epsilon: float
) -> DataFrame:
    """Cancel each book's triangles in one task. Dead-end edges cannot be on a cycle and bypass the Python workers."""
    flagged_edges = flag_dead_ends(edges, by)
    dead_end_edges, candidate_edges = (
        flagged_edges.filter(predicate).drop("dead_end")
        for predicate in ("dead_end", "NOT dead_end")
    )
    residual_edges = map_groups(
        candidate_edges,
        by,
        partial(_compute_residual_edges, epsilon=epsilon),
        EDGE_VALUES_SCHEMA,
    )
    return residual_edges.unionByName(dead_end_edges.filter(col("quantity") > epsilon))


def build_cancellation_log(
    edges: DataFrame,
    depth: int = DEFAULT_DEPTH,
    by: Sequence[str] = BY_PRODUCT,
    epsilon: float = EPSILON,
) -> DataFrame:
    """Return the cancellations that ``drain_cycles`` applies, numbered per book as ``step_no``.

    Cycles that are already exhausted when visited are omitted.
    """
    edges = edges.select(*by, *ROUTE, "quantity")

    def build_log_distributed(book_edges: DataFrame) -> DataFrame:
        cancellations = _cancel_listed_cycles(
            find_distinct_cycles(book_edges, depth, by), by, epsilon
        )
        cycle_totals = cancellations.groupBy(*by, *CYCLE_ORDER).agg(
            exact_sum("drained").alias("drained")
        )
        return rank_cycles(cycle_totals, by, "step_no")

    if depth != MIN_CYCLE_LENGTH:
        return build_log_distributed(materialize(edges))
    return dispatch_by_group_size(
        edges,
        by,
        partial(_build_triangle_log, epsilon=epsilon),
        f"{_CANCELLATION_SCHEMA}, step_no bigint",
        build_log_distributed,
    )


def _cancel_listed_cycles(
    cycles: DataFrame, by: Sequence[str], epsilon: float
) -> DataFrame:
    """Return the cancellations for the given cycles. A cycle cancelled over several passes has several rows."""
    cancellations = []
    while True:
        small_books, oversized_books = split_by_group_size(cycles, by, weight="hops")
        cancellations.append(
            map_groups(
                small_books,
                by,
                partial(_cancel_listed_cycles_local, epsilon=epsilon),
                _CANCELLATION_SCHEMA,
            )
        )
        if oversized_books is None:
            return union_all(cancellations)
        cycle_edges = explode_cycle_edges(oversized_books).selectExpr(
            *by,
            *CYCLE_ORDER,
            *ROUTE,
            "place",
            "quantities[place] AS quantity",
            "array_min(quantities) AS claim",
        )
        cancellations.append(
            materialize(_compute_safe_cancellations(cycle_edges, by, epsilon))
        )
        cycles = _get_remaining_cycles(cycle_edges, cancellations[-1], by, epsilon)


def _compute_safe_cancellations(
    cycle_edges: DataFrame, by: Sequence[str], epsilon: float
) -> DataFrame:
    """Compute how much each cycle can cancel even if every earlier cycle cancels its full current bottleneck.

    Applying this amount out of order leaves enough for all earlier cycles, so no cycle's total changes.
    """
    claim_parts = split_quantity("claim")
    cumulative_claims = running_sums(
        cycle_edges, [*by, *ROUTE], CYCLE_ORDER, claim_parts
    )
    prior_claims = combine_parts(
        **{name: f"({name} - {part_expr})" for name, part_expr in claim_parts.items()}
    )
    spare_capacity = cumulative_claims.withColumn("ahead", prior_claims).withColumn(
        "spare", exact_difference("quantity", "ahead")
    )
    safe_cancellations = spare_capacity.groupBy(*by, *CYCLE_ORDER).agg(
        F.min("spare").alias("drained")
    )
    return safe_cancellations.filter(col("drained") > epsilon)


def _get_remaining_cycles(
    cycle_edges: DataFrame, cancellations: DataFrame, by: Sequence[str], epsilon: float
) -> DataFrame:
    """Return the cycles with no exhausted edge after the cancellations, with updated quantities."""
    cancelled_per_edge = (
        explode_cycle_edges(cancellations)
        .groupBy(*by, *ROUTE)
        .agg(exact_sum("drained").alias("taken"))
    )
    residual_edges = null_safe_join(
        cycle_edges, cancelled_per_edge, [*by, *ROUTE], "left"
    ).withColumn("quantity", exact_difference("quantity", "coalesce(taken, 0D)"))
    ordered_quantities = expr(
        "sort_array(collect_list(struct(place, quantity))).quantity AS quantities"
    )
    return (
        residual_edges.groupBy(*by, *CYCLE_ORDER)
        .agg(ordered_quantities)
        .filter(array_min("quantities") > epsilon)
    )


def _path_to_edges(path: list[str]) -> list[tuple[str, str]]:
    return list(zip(path, [*path[1:], path[0]]))


def _cancel_paths(
    residuals: dict[tuple, int], paths: Iterable[list[str]], epsilon: float
) -> list[tuple]:
    """Cancel the paths sequentially, updating ``residuals`` in place, and return the cancellations."""
    epsilon_attos = to_attos(epsilon)
    cancellations = []
    for path in paths:
        routes = _path_to_edges(path)
        bottleneck = min(map(residuals.get, routes))
        if bottleneck > epsilon_attos:
            for route in routes:
                residuals[route] -= bottleneck
            cancellations.append((len(path), path, from_attos(bottleneck)))
    return cancellations


def _cancel_listed_cycles_local(cycles: list[tuple], epsilon: float) -> list[tuple]:
    quantities = {
        route: quantity
        for _, path, path_quantities in cycles
        for route, quantity in zip(_path_to_edges(path), path_quantities)
    }
    residuals = {route: to_attos(quantity) for route, quantity in quantities.items()}
    return _cancel_paths(residuals, (path for _, path, _ in cycles), epsilon)


def _iter_triangles(residuals: dict[tuple, int]) -> Iterator[list[str]]:
    """Yield triangles in cancellation order, skipping those whose first edge is exhausted. Edges must be sorted."""
    receivers = defaultdict(set)
    senders = defaultdict(set)
    for sender, receiver in residuals:
        receivers[sender].add(receiver)
        if sender > receiver:
            senders[receiver].add(sender)
    for first, second in residuals:
        if first < second:
            for third in sorted(receivers[second] & senders[first]):
                if not residuals[first, second]:
                    break
                yield [first, second, third]


def _cancel_triangles_local(
    edges: list[tuple], epsilon: float
) -> tuple[dict[tuple, int], list[tuple]]:
    residuals = {
        (sender, receiver): to_attos(quantity) for sender, receiver, quantity in edges
    }
    return residuals, _cancel_paths(residuals, _iter_triangles(residuals), epsilon)


def _compute_residual_edges(edges: list[tuple], epsilon: float) -> list[tuple]:
    residuals, _ = _cancel_triangles_local(edges, epsilon)
    epsilon_attos = to_attos(epsilon)
    return [
        (*route, from_attos(amount))
        for route, amount in residuals.items()
        if amount > epsilon_attos
    ]


def _build_triangle_log(edges: list[tuple], epsilon: float) -> list[tuple]:
    _, cancellations = _cancel_triangles_local(edges, epsilon)
    return [
        (*cancellation, step_no)
        for step_no, cancellation in enumerate(cancellations, 1)
    ]
