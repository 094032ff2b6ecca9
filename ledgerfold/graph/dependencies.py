"""Settlement dependencies: settlement order and the downstream impact of a failure to deliver."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ledgerfold.graph.books import (
    VERTEX_KEY,
    join_vertex_attribute,
    wrap_with_book_key,
    propagate_min_labels,
)
from ledgerfold.graph.components import label_strong_components
from ledgerfold.graph.traversal import (
    build_adjacency_lists,
    breadth_first_search,
    find_strong_components,
)
from ledgerfold.operators.balances import book_balances
from ledgerfold.plans.groups import dispatch_by_group_size
from ledgerfold.plans.joins import null_safe_join
from ledgerfold.plans.workspace import materialize
from ledgerfold.schemas import BY_PRODUCT, ROUTE

_MAX_SHORTCUT_LENGTH = 1 << 29


def compute_settlement_waves(
    edges: DataFrame, by: Sequence[str] = BY_PRODUCT
) -> DataFrame:
    """Assign each account a ``wave``: the maximum wave of its senders plus one. Accounts on a cycle share a wave."""
    routes = edges.select(*by, *ROUTE)
    return dispatch_by_group_size(
        routes,
        by,
        _compute_waves_local,
        "account string, wave int",
        wrap_with_book_key(_compute_waves_distributed, by),
    )


def find_largest_deliverers(
    edges: DataFrame, by: Sequence[str] = BY_PRODUCT
) -> DataFrame:
    """Return each book's account with the largest net outflow (rounded to six decimals) as ``failing_account``."""
    deliverers = (
        book_balances(edges, by)
        .withColumn("balance", F.round("balance", 6))
        .filter("balance < 0")
    )
    return deliverers.groupBy(*by).agg(
        expr("min(struct(balance, account)).account AS failing_account")
    )


def compute_failure_reach(
    edges: DataFrame,
    failing_accounts: DataFrame | None = None,
    by: Sequence[str] = BY_PRODUCT,
) -> DataFrame:
    """Return the accounts downstream of each book's failing account, with their shortest distance in ``hops``.

    ``failing_accounts`` has one ``failing_account`` per book and defaults to the largest net deliverers.
    """
    failing_accounts = (
        find_largest_deliverers(edges, by)
        if failing_accounts is None
        else failing_accounts
    )
    candidate_edges = null_safe_join(
        edges.select(*by, *ROUTE), failing_accounts.select(*by, "failing_account"), by
    )
    output_schema = "account string, failing_account string, hops int"
    return dispatch_by_group_size(
        candidate_edges,
        by,
        _compute_reach_local,
        output_schema,
        wrap_with_book_key(_compute_reach_distributed, by),
    )


def _compute_waves_local(edges: list[tuple]) -> Iterator[tuple]:
    receivers, senders = build_adjacency_lists(edges)
    waves: dict[str, int] = {}
    for component in find_strong_components(receivers, senders):
        max_upstream_wave = max(
            (
                waves.get(sender, 0)
                for account in component
                for sender in senders[account]
            ),
            default=0,
        )
        waves.update(dict.fromkeys(component, max_upstream_wave + 1))
    return iter(waves.items())


def _compute_reach_local(edges: list[tuple]) -> Iterator[tuple]:
    receivers, _ = build_adjacency_lists(edges)
    failing_account = edges[0][-1]
    distances = (
        breadth_first_search(failing_account, receivers, set())
        if failing_account in receivers
        else {}
    )
    return (
        (account, failing_account, hops) for account, hops in distances.items() if hops
    )


def _join_origin_labels(labels: DataFrame, vertices: DataFrame) -> DataFrame:
    """Join each row of ``vertices`` to the label of its ``label.origin`` vertex, aliased as ``beyond``."""
    origins = labels.selectExpr("book", "account AS origin", "label AS beyond")
    return vertices.selectExpr(*VERTEX_KEY, "label", "label.origin").join(
        origins, ["book", "origin"]
    )


def _compute_waves_distributed(edges: DataFrame) -> DataFrame:
    """Compute waves as longest paths in the DAG of strongly connected components.

    Each label holds the negated length and the origin of a known path. Pointer jumping joins
    each path to that of its origin, doubling it, so long chains converge in few iterations.
    """
    components = label_strong_components(edges)
    cross_edges = join_vertex_attribute(edges, components, "label").filter(
        "from_label != to_label"
    )
    dag_edges = materialize(
        cross_edges.selectExpr(
            "book", "from_label AS account", "to_label AS next"
        ).distinct()
    )

    def propose_labels(labels: DataFrame) -> Iterator[DataFrame]:
        extended_label = "struct(label.minus - 1 AS minus, label.origin) AS label"
        yield labels.filter("changed").join(dag_edges, VERTEX_KEY).selectExpr(
            "book", "next AS account", extended_label
        )
        shortcut_label = (
            "struct(label.minus + beyond.minus AS minus, beyond.origin) AS label"
        )
        yield _join_origin_labels(labels, labels).selectExpr(
            *VERTEX_KEY, shortcut_label
        )

    initial_labels = components.filter("account = label").selectExpr(
        *VERTEX_KEY, "struct(0 AS minus, account AS origin) AS label"
    )
    waves = propagate_min_labels(initial_labels, propose_labels).selectExpr(
        "book", "1 - label.minus AS wave", "account AS label"
    )
    return components.join(waves, ["book", "label"]).drop("label")


def _compute_reach_distributed(edges: DataFrame) -> DataFrame:
    """Run a distributed breadth-first search from each book's failing account.

    A reached account's label holds its distance. An unreached (``waiting``) account's label holds the
    negated length and the origin of some path to it. Pointer jumping doubles these paths on every
    iteration, so the search covers a long chain quickly once it reaches it.
    """
    failing_accounts = materialize(edges.select("book", "failing_account").distinct())
    out_edges = edges.selectExpr("book", "acc_from AS account", "acc_to AS next")

    def build_label_expr(waiting: str, hops: str, origin: str = "''") -> str:
        return (
            f"struct({waiting} AS waiting, {hops} AS hops, {origin} AS origin) AS label"
        )

    def propose_labels(labels: DataFrame) -> Iterator[DataFrame]:
        frontier = labels.filter("changed AND NOT label.waiting").join(
            out_edges, VERTEX_KEY
        )
        yield frontier.selectExpr(
            "book", "next AS account", build_label_expr("false", "label.hops + 1")
        )
        shortcuts = _join_origin_labels(
            labels,
            labels.filter(f"label.waiting AND label.hops > -{_MAX_SHORTCUT_LENGTH}"),
        )
        hops_expr = "beyond.hops + if(beyond.waiting, label.hops, -label.hops)"
        yield shortcuts.filter(f"abs(beyond.hops) < {_MAX_SHORTCUT_LENGTH}").selectExpr(
            *VERTEX_KEY, build_label_expr("beyond.waiting", hops_expr, "beyond.origin")
        )

    candidate_labels = failing_accounts.selectExpr(
        "book", "failing_account AS account", build_label_expr("false", "0")
    ).unionByName(
        edges.selectExpr(
            "book", "acc_to AS account", build_label_expr("true", "-1", "acc_from")
        )
    )
    initial_labels = materialize(
        candidate_labels.groupBy(*VERTEX_KEY).agg(F.min("label").alias("label"))
    )
    reached = propagate_min_labels(
        initial_labels, propose_labels, unsettled="changed AND NOT label.waiting"
    ).filter("label.hops > 0")
    return reached.join(failing_accounts, "book").select(
        *VERTEX_KEY, "failing_account", "label.hops"
    )
