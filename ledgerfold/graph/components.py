"""Weakly connected components (netting sets) and strongly connected components (cycle groups) of accounts."""

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from ledgerfold.functions.exact import (
    from_attos,
    merge_sum_states,
    exact_sum_state,
    finalize_sum_state,
    to_attos,
)
from ledgerfold.graph.books import (
    EDGE_KEY,
    VERTEX_KEY,
    join_vertex_attribute,
    explode_endpoints,
    wrap_with_book_key,
    propagate_min_labels,
)
from ledgerfold.graph.traversal import (
    build_adjacency_lists,
    breadth_first_search,
    assign_component_ids,
)
from ledgerfold.plans.groups import (
    dispatch_by_group_size,
    map_groups,
    split_by_group_size,
)
from ledgerfold.plans.joins import null_safe_join, union_all
from ledgerfold.plans.workspace import materialize
from ledgerfold.schemas import BY_PRODUCT, ROUTE

GROUP_KEY = ["book", "label"]

_NETTING_SET_SCHEMA = "account string, set_id string, set_size bigint"
_CYCLE_GROUP_SCHEMA = (
    "account string, group_id string, group_size bigint, group_volume double"
)


def find_netting_sets(edges: DataFrame, by: Sequence[str] = BY_PRODUCT) -> DataFrame:
    """Return each account with the smallest account (``set_id``) and size of its weakly connected component."""
    return dispatch_by_group_size(
        edges.select(*by, *ROUTE),
        by,
        _find_netting_sets_local,
        _NETTING_SET_SCHEMA,
        wrap_with_book_key(_find_netting_sets_distributed, by),
    )


def find_cycle_groups(edges: DataFrame, by: Sequence[str] = BY_PRODUCT) -> DataFrame:
    """Return each account on a cycle with the id, size and internal volume of its strongly connected component."""
    edges = edges.select(*by, *ROUTE, "quantity")
    return dispatch_by_group_size(
        edges,
        by,
        _find_cycle_groups_local,
        _CYCLE_GROUP_SCHEMA,
        wrap_with_book_key(_find_cycle_groups_distributed, by),
    )


def _find_netting_sets_local(edges: list[tuple]) -> Iterator[tuple]:
    receivers, senders = build_adjacency_lists(edges)
    neighbours = {
        account: successors + senders[account]
        for account, successors in receivers.items()
    }
    visited: set[str] = set()
    for root in sorted(neighbours):
        if root not in visited:
            members = breadth_first_search(root, neighbours, visited)
            yield from ((account, root, len(members)) for account in members)


def _find_cycle_groups_local(edges: list[tuple]) -> Iterator[tuple]:
    component_ids = assign_component_ids(edges)
    sizes = Counter(component_ids.values())
    volumes = Counter()
    for sender, receiver, quantity in edges:
        if component_ids[sender] == component_ids[receiver]:
            volumes[component_ids[sender]] += to_attos(quantity)
    for account, component_id in component_ids.items():
        if sizes[component_id] > 1:
            yield account, component_id, sizes[component_id], from_attos(
                volumes[component_id]
            )


def _summarise_components(
    labels: DataFrame, prefix: str, *extra_aggs: Column
) -> DataFrame:
    """Return the smallest account, the account count and any extra aggregates for each label."""
    return labels.groupBy(*GROUP_KEY).agg(
        F.min("account").alias(f"{prefix}_id"),
        F.count("*").alias(f"{prefix}_size"),
        *extra_aggs,
    )


def _find_netting_sets_distributed(edges: DataFrame, level: int = 0) -> DataFrame:
    """Contract each account into its lowest-hash neighbour and recurse until the book fits in one task.

    Every level removes a constant fraction of the accounts, even for a single long chain.
    """
    incident_edges = edges.selectExpr(
        "book", "explode(array(acc_from, acc_to)) AS account", *ROUTE
    )
    candidates_sql = ", ".join(
        f"struct(xxhash64({endpoint}, {level}) AS draw, {endpoint} AS account)"
        for endpoint in ROUTE
    )
    leaders = materialize(
        incident_edges.groupBy(*VERTEX_KEY).agg(
            expr(f"min(least({candidates_sql})).account AS leader")
        )
    )
    contracted_edges = (
        join_vertex_attribute(edges, leaders, "leader")
        .filter("from_leader != to_leader")
        .selectExpr(
            "book",
            "least(from_leader, to_leader) AS acc_from",
            "greatest(from_leader, to_leader) AS acc_to",
        )
        .distinct()
    )
    leader_sets = dispatch_by_group_size(
        contracted_edges,
        ["book"],
        _find_netting_sets_local,
        _NETTING_SET_SCHEMA,
        lambda df: _find_netting_sets_distributed(df, level + 1),
    )
    labels = leaders.join(
        leader_sets.selectExpr("book", "account AS leader", "set_id"),
        ["book", "leader"],
        "left",
    )
    labels = materialize(
        labels.selectExpr(*VERTEX_KEY, "coalesce(set_id, leader) AS label")
    )
    return null_safe_join(labels, _summarise_components(labels, "set"), GROUP_KEY).drop(
        "label"
    )


def _find_cycle_groups_distributed(edges: DataFrame) -> DataFrame:
    _, cyclic_edges = split_edges_by_cycle_group(edges)
    by_sender = cyclic_edges.groupBy(*GROUP_KEY, col("acc_from").alias("account"))
    members = materialize(by_sender.agg(exact_sum_state("quantity").alias("sent")))
    groups = _summarise_components(
        members, "group", merge_sum_states("sent").alias("volume")
    )
    labelled = null_safe_join(members, groups, GROUP_KEY)
    return labelled.select(
        *VERTEX_KEY,
        "group_id",
        "group_size",
        finalize_sum_state("volume").alias("group_volume"),
    )


def split_edges_by_cycle_group(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split edges keyed by ``book`` into those on no cycle and the rest, which get their cycle group's ``label``."""
    labelled = join_vertex_attribute(edges, label_strong_components(edges), "label")
    acyclic_edges = labelled.filter("from_label != to_label").select(
        *EDGE_KEY, "quantity"
    )
    return acyclic_edges, labelled.filter("from_label = to_label").selectExpr(
        *EDGE_KEY, "quantity", "from_label AS label"
    )


def label_strong_components(edges: DataFrame) -> DataFrame:
    """Return each account with a ``label`` identifying its strongly connected component.

    Takes edges keyed by the ``book`` struct and handles books of any size. Label propagation finds the
    lowest-ranked account upstream and downstream of each account. If the two match, that account labels
    the component. Accounts that differ in either cannot share a component, so the remaining graph splits
    into subgraphs, which are each solved in one task or split again with a new hash seed.
    """
    label_dfs = [
        explode_endpoints(edges).selectExpr(*VERTEX_KEY, "string(NULL) AS label")
    ]
    remaining_edges = edges.select(*EDGE_KEY)
    subgraph_key = ["book", "from_marks"]
    for iteration in count():
        min_labels = _propagate_min_labels_bidirectional(remaining_edges, iteration)
        label_dfs.append(
            min_labels.filter("marks.up = marks.down").selectExpr(
                *VERTEX_KEY, "marks.up AS label"
            )
        )
        subgraphs = join_vertex_attribute(remaining_edges, min_labels, "marks").filter(
            "from_marks = to_marks AND to_marks.up != to_marks.down"
        )
        small_groups, oversized_groups = split_by_group_size(
            subgraphs.select(*subgraph_key, *ROUTE), subgraph_key
        )
        local_labels = map_groups(
            small_groups,
            subgraph_key,
            lambda rows: assign_component_ids(rows).items(),
            "account string, label string",
        )
        label_dfs.append(local_labels.drop("from_marks"))
        if oversized_groups is None:
            break
        remaining_edges = oversized_groups.select(*EDGE_KEY)
    return materialize(
        union_all(label_dfs)
        .groupBy(*VERTEX_KEY)
        .agg(expr("coalesce(max(label), account) AS label"))
    )


def _propagate_min_labels_bidirectional(edges: DataFrame, seed: int) -> DataFrame:
    join_key = ["book", "forward", "account"]
    links = edges.selectExpr("*", "explode(array(true, false)) AS forward").selectExpr(
        "book",
        "forward",
        "if(forward, acc_from, acc_to) AS account",
        "if(forward, acc_to, acc_from) AS next",
    )
    # High-degree accounts rank lowest, so a book's largest component, which contains its hubs,
    # is usually found in the first iteration.
    label_expr = f"struct(-floor(log(4, count + 2)) AS quietness, xxhash64(account, {seed}) AS draw, account) AS label"
    initial_labels = (
        explode_endpoints(edges)
        .groupBy(*VERTEX_KEY)
        .count()
        .selectExpr(*VERTEX_KEY, "explode(array(true, false)) AS forward", label_expr)
    )

    def send_messages(labels: DataFrame) -> Iterator[DataFrame]:
        yield labels.filter("changed").join(links, join_key).selectExpr(
            "book", "forward", "next AS account", "label"
        )
        # Pointer jumping: also adopting the label's own label covers a long chain in a logarithmic number of steps.
        pointers = labels.selectExpr(
            "book", "forward", "label.account AS account", "account AS next"
        )
        yield pointers.join(labels, join_key).selectExpr(
            "book", "forward", "next AS account", "label"
        )

    label_pair_expr = "struct(max(if(forward, label.account, NULL)) AS up, max(if(forward, NULL, label.account)) AS down) AS marks"
    return materialize(
        propagate_min_labels(initial_labels, send_messages, join_key)
        .groupBy(*VERTEX_KEY)
        .agg(expr(label_pair_expr))
    )
