"""Ledger netting and reports on its results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from ledgerfold.functions.exact import exact_sum
from ledgerfold.functions.labels import first_label
from ledgerfold.graph.drain import drain_cycles
from ledgerfold.operators.balances import book_balances
from ledgerfold.operators.flows import (
    aggregate_routes,
    drop_negligible,
    drop_self_transfers,
    net_bilateral,
    route_totals,
)
from ledgerfold.plans.joins import null_safe_join, union_all, union_with_source
from ledgerfold.plans.workspace import materialize
from ledgerfold.schemas import BY_PRODUCT, DEFAULT_DEPTH, EPSILON, ROUTE


def net_transfers(
    flows: DataFrame,
    depth: int = DEFAULT_DEPTH,
    by: Sequence[str] = BY_PRODUCT,
    epsilon: float = EPSILON,
) -> DataFrame:
    """Net each book: aggregate routes, offset opposite ones and cancel cycles of up to ``depth`` accounts.

    Cycle cancellation never adds a route, reverses one or increases its quantity. Netting is
    idempotent, and the result is independent of row order and partitioning.
    """
    return drain_cycles(net_bilateral(flows, by, epsilon), depth, by, epsilon)


def net_product(
    flows: DataFrame, product_id: str | None, depth: int = DEFAULT_DEPTH
) -> DataFrame:
    """Run ``net_transfers`` for a single product. The filter is pushed down to the scan."""
    return net_transfers(flows.filter(col("product_id").eqNullSafe(product_id)), depth)


def busiest_product(flows: DataFrame) -> str | None:
    """Return the non-null product with the most flows, or None if there is none. Ties go to the lowest id."""
    flow_counts = flows.filter("product_id IS NOT NULL").groupBy("product_id").count()
    top_row = flow_counts.orderBy(desc("count"), "product_id").first()
    return top_row.product_id if top_row else None


def netting_summary(
    before: DataFrame, after: DataFrame, weight: str = "1"
) -> DataFrame:
    """Return one row with product, input and output counts and the percentage removed (null for empty input).

    ``weight`` is a SQL expression for the number of transfers that each row of ``before`` represents.
    """
    product_counts = before.groupBy("product_id").agg(expr(f"sum({weight}) AS count"))
    input_counts = product_counts.selectExpr("true AS is_input", "count")
    totals = input_counts.unionByName(
        after.selectExpr("false AS is_input", "1L AS count")
    ).selectExpr(
        "count_if(is_input) AS products",
        "coalesce(sum(if(is_input, count, 0)), 0) AS transfers_in",
        "count_if(NOT is_input) AS transfers_out",
    )
    removed_percent_sql = "round(try_divide(100D * (transfers_in - transfers_out), transfers_in), 2) AS removed_percent"
    return totals.selectExpr("*", removed_percent_sql)


def netting_efficiency(flows: DataFrame, depth: int = DEFAULT_DEPTH) -> DataFrame:
    """Return each product's transfer count and volume after each pass, and the lower bound on its netted volume."""
    totals = materialize(route_totals(flows))
    routes = drop_negligible(drop_self_transfers(totals))
    edges = materialize(net_bilateral(routes))
    passes = {
        "input": totals.selectExpr(
            "product_id", "flows AS transfers", "0D AS quantity"
        ),
        "routes": routes.selectExpr("product_id", "1L AS transfers", "quantity"),
        "edges": edges.selectExpr("product_id", "1L AS transfers", "quantity"),
        "output": drain_cycles(edges, depth).selectExpr(
            "product_id", "1L AS transfers", "quantity"
        ),
        "floor": book_balances(edges).selectExpr(
            "product_id", "0L AS transfers", "greatest(balance, 0) AS quantity"
        ),
    }
    count_sources = {
        "flows": "input",
        "routes": "routes",
        "edges": "edges",
        "transfers_out": "output",
    }
    volume_sources = {
        "route_volume": "routes",
        "edge_volume": "edges",
        "volume_out": "output",
        "floor_volume": "floor",
    }
    product_groups = union_with_source(**passes).groupBy("product_id")
    return product_groups.agg(
        *(
            expr(f"sum(if(source = '{source}', transfers, 0)) AS {name}")
            for name, source in count_sources.items()
        ),
        *(
            exact_sum("quantity", f"source = '{source}'").alias(name)
            for name, source in volume_sources.items()
        ),
    )


def transfer_lineage(transfers: DataFrame, depth: int = DEFAULT_DEPTH) -> DataFrame:
    """Trace each paired transfer to the pass that removed it, or to the final quantity of its edge."""
    route_key = ["product_id", *ROUTE]
    transfers = materialize(transfers.select("transfer_id", *route_key, "quantity"))
    routes = materialize(aggregate_routes(transfers))
    edges = net_bilateral(routes)
    passes = (routes, edges, drain_cycles(edges, depth))
    route_outcomes = (
        union_all(
            df.selectExpr("*", f"{pass_number} AS passed")
            for pass_number, df in enumerate(passes, 1)
        )
        .groupBy(*route_key)
        .agg(
            expr("max(if(passed = 3, quantity, NULL)) AS final_quantity"),
            expr("max(passed) AS passed"),
        )
    )
    outcome_conditions = {
        "broken": "acc_from IS NULL OR acc_to IS NULL",
        "self_transfer": "acc_from = acc_to",
        "dropped": "passed IS NULL",
        "offset": "passed = 1",
        "drained": "passed = 2",
    }
    lineage = null_safe_join(transfers, route_outcomes, route_key, "left")
    return lineage.select(
        "transfer_id",
        *route_key,
        first_label(outcome_conditions, "carried").alias("outcome"),
        "final_quantity",
    )


def top_exposures(edges: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each product's ``top_n`` largest edges with their share of its volume.

    Spark applies the rank limit before the shuffle, so even a large product shuffles few rows.
    """
    rank_window = Window.partitionBy("product_id").orderBy(
        F.round("quantity", 6).desc(), *ROUTE
    )
    top_edges = edges.withColumn(
        "exposure_rank", row_number().over(rank_window)
    ).filter(f"exposure_rank <= {top_n}")
    volumes = edges.groupBy("product_id").agg(F.sum("quantity").alias("volume"))
    return null_safe_join(top_edges, volumes, ["product_id"]).selectExpr(
        *top_edges.columns, "quantity / volume AS volume_share"
    )
