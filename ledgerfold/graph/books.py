"""Helpers for join-based graph algorithms.

These algorithms pack the book columns into one struct, ``book``. Structs with null fields compare equal, so
it is an ordinary join key however many columns identify a book and whether or not they are null.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from ledgerfold.plans.joins import union_all
from ledgerfold.plans.workspace import iterate_until_converged

VERTEX_KEY = ["book", "account"]
EDGE_KEY = ["book", "acc_from", "acc_to"]


def pack_book_key(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Pack the ``by`` columns into a ``book`` struct."""
    return df.select(
        struct(*by).alias("book"), *(name for name in df.columns if name not in by)
    )


def unpack_book_key(df: DataFrame) -> DataFrame:
    """Flatten the ``book`` struct, reversing ``pack_book_key``."""
    return df.select("book.*", *(name for name in df.columns if name != "book"))


def wrap_with_book_key(
    transform: Callable[[DataFrame], DataFrame], by: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Wrap a transform that uses the ``book`` struct so that it accepts and returns flat book columns."""
    return lambda df: unpack_book_key(transform(pack_book_key(df, by)))


def explode_endpoints(edges: DataFrame, by: Sequence[str] = ("book",)) -> DataFrame:
    """Return one row per edge endpoint, with the endpoint as ``account``."""
    return edges.selectExpr(*by, "explode(array(acc_from, acc_to)) AS account")


def join_vertex_attribute(
    edges: DataFrame, vertices: DataFrame, column: str, how: str = "inner"
) -> DataFrame:
    """Join a column of ``vertices`` to both endpoints of each edge, as ``from_<column>`` and ``to_<column>``.

    ``vertices`` should be materialized, which lets adaptive query execution split partitions skewed by a hub.
    """
    for endpoint in ("from", "to"):
        endpoint_values = vertices.selectExpr(
            "book", f"account AS acc_{endpoint}", f"{column} AS {endpoint}_{column}"
        )
        edges = edges.join(endpoint_values, ["book", f"acc_{endpoint}"], how)
    return edges


def propagate_min_labels(
    labels: DataFrame,
    send_messages: Callable[[DataFrame], Iterable[DataFrame]],
    keys: Sequence[str] = tuple(VERTEX_KEY),
    unsettled: str = "changed",
) -> DataFrame:
    """Update each key's ``label`` to the minimum of its own and those it receives, until convergence.

    ``send_messages`` takes the current labels, with ``changed`` marking the updated ones. Messages are
    combined map-side before the shuffle, so a hub with millions of neighbours receives one per task.
    """

    def step(state: DataFrame) -> DataFrame:
        existing = state.selectExpr(*keys, "label", "false AS changed")
        candidates = (
            messages.selectExpr(*keys, "label", "true AS changed")
            for messages in send_messages(state)
        )
        min_labels = (
            union_all([existing, *candidates])
            .groupBy(*keys)
            .agg(expr("min(struct(label, changed)) AS best"))
        )
        return min_labels.select(*keys, "best.*")

    return iterate_until_converged(
        labels.selectExpr(*keys, "label", "true AS changed"), step, unsettled
    ).drop("changed")
