"""The first two netting passes: route aggregation and bilateral netting.

A *flow* moves ``quantity`` from ``acc_from`` to ``acc_to``. Flows are only netted within a *book*,
identified by the grouping columns ``by``; null is treated as a regular key value.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from ledgerfold.functions.exact import exact_difference, exact_sum
from ledgerfold.functions.labels import first_label
from ledgerfold.functions.quantities import snap_to_zero
from ledgerfold.plans.joins import union_all
from ledgerfold.schemas import BY_PRODUCT, EPSILON, FLOW_COLUMNS, ROUTE

PAIR = ("acc_low", "acc_high")


def concat_flows(*ledgers: DataFrame) -> DataFrame:
    """Union the flows of several ledgers, keeping duplicates."""
    return union_all(ledger.select(*FLOW_COLUMNS) for ledger in ledgers)


def stamp_batch_id(flows: DataFrame, batch_id: str | None = None) -> DataFrame:
    """Set ``transfer_id`` on every row to ``batch_id``, defaulting to a single new UUID."""
    return flows.withColumn("transfer_id", lit(batch_id or str(uuid.uuid4())))


def drop_self_transfers(flows: DataFrame) -> DataFrame:
    """Keep only the flows between two different, non-null accounts."""
    return flows.filter("acc_from != acc_to")


def drop_negligible(
    df: DataFrame,
    column: str = "quantity",
    epsilon: float = EPSILON,
    *,
    signed: bool = False,
) -> DataFrame:
    """Keep rows where ``column`` exceeds ``epsilon`` and is not NaN. If ``signed``, compare the absolute value."""
    value_sql = f"abs({column})" if signed else column
    return df.filter(f"{value_sql} > {epsilon!r}D AND NOT isnan({column})")


def route_totals(flows: DataFrame, by: Sequence[str] = BY_PRODUCT) -> DataFrame:
    """Return the flow count and sum of finite quantities for every directed route, including invalid routes.

    The totals produce the same netted transfers and balances as the original flows, so a job can
    persist them instead when the flows are expensive to compute.
    """
    return flows.groupBy(*by, *ROUTE).agg(
        count("*").alias("flows"), exact_sum("quantity").alias("quantity")
    )


def aggregate_routes(
    flows: DataFrame, by: Sequence[str] = BY_PRODUCT, epsilon: float = EPSILON
) -> DataFrame:
    """Aggregate to one flow per directed route (first pass). Routes with a negative sum are dropped, not reversed."""
    return drop_negligible(
        route_totals(drop_self_transfers(flows), by).drop("flows"), epsilon=epsilon
    )


def dropped_routes(
    flows: DataFrame, by: Sequence[str] = BY_PRODUCT, epsilon: float = EPSILON
) -> DataFrame:
    """Return the routes dropped by the first pass, each with its ``reason``."""
    drop_conditions = {
        "null_account": "acc_from IS NULL OR acc_to IS NULL",
        "self_transfer": "acc_from = acc_to",
        "negative": "quantity < 0",
        "dust": "quantity = 0",
    }
    totals = route_totals(flows, by).withColumn(
        "quantity", snap_to_zero("quantity", epsilon)
    )
    return totals.select(
        *by, *ROUTE, first_label(drop_conditions).alias("reason"), "flows", "quantity"
    ).dropna(subset="reason")


def with_account_pair(flows: DataFrame) -> DataFrame:
    """Add ``acc_low`` and ``acc_high``, a direction-independent key for the account pair."""
    return flows.selectExpr(
        "*",
        "least(acc_from, acc_to) AS acc_low",
        "greatest(acc_from, acc_to) AS acc_high",
    )


def signed_pairs(routes: DataFrame, by: Sequence[str] = BY_PRODUCT) -> DataFrame:
    """Key each route by its account pair; the quantity is positive from ``acc_low`` to ``acc_high``."""
    return with_account_pair(routes).selectExpr(
        *by, *PAIR, "if(acc_from < acc_to, quantity, -quantity) AS quantity"
    )


def orient_net_flows(pairs: DataFrame, by: Sequence[str] = BY_PRODUCT) -> DataFrame:
    """Derive each flow's direction from the sign of its quantity. Inverse of ``signed_pairs``."""
    return pairs.selectExpr(
        *by,
        "if(quantity > 0, acc_low, acc_high) AS acc_from",
        "if(quantity > 0, acc_high, acc_low) AS acc_to",
        "abs(quantity) AS quantity",
    )


def net_pair_quantities(
    flows: DataFrame, by: Sequence[str] = BY_PRODUCT, epsilon: float = EPSILON
) -> DataFrame:
    """Return each account pair's net quantity: the low-to-high total minus the high-to-low total.

    Requires one shuffle. The two directions are summed separately rather than as one signed total,
    because each counts only if its own sum is positive.
    """
    group_keys = dict.fromkeys([*by, *PAIR])
    direction_totals = (
        with_account_pair(drop_self_transfers(flows).drop(*PAIR))
        .withColumn("ascends", expr("acc_from < acc_to"))
        .groupBy(*group_keys)
        .agg(
            exact_sum("quantity", "ascends").alias("up"),
            exact_sum("quantity", "NOT ascends").alias("down"),
        )
    )
    positive_totals = (
        f"if({direction} > {epsilon!r}D, {direction}, 0D)"
        for direction in ("up", "down")
    )
    return direction_totals.select(
        *group_keys, exact_difference(*positive_totals).alias("quantity")
    )


def net_bilateral(
    flows: DataFrame, by: Sequence[str] = BY_PRODUCT, epsilon: float = EPSILON
) -> DataFrame:
    """Run the first two passes, leaving at most one positive flow (an *edge*) per account pair."""
    return orient_net_flows(
        drop_negligible(
            net_pair_quantities(flows, by, epsilon), epsilon=epsilon, signed=True
        ),
        by,
    )
