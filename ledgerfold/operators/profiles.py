"""Low-cost statistics for profiling a ledger before a run. Aggregation state per product has a fixed size."""

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, percentile_approx

from ledgerfold.functions.quantities import is_finite
from ledgerfold.operators.flows import drop_self_transfers
from ledgerfold.schemas import ROUTE

USUAL_QUANTILES = MappingProxyType({"p50": 0.5, "p90": 0.9, "p99": 0.99})


def _approx_distinct(column: str, precision: int) -> Column:
    """Estimate the distinct count with a HyperLogLog sketch, which stays compact at low cardinality.

    Values are hashed first because the sketch ignores empty strings.
    """
    hash_sql = f"if({column} IS NULL, NULL, xxhash64({column}))"
    return expr(f"hll_sketch_estimate(hll_sketch_agg({hash_sql}, {precision}))")


def ledger_profile(legs: DataFrame, precision: int = 13) -> DataFrame:
    """Return each product's leg count and approximate distinct counts of transfers and portfolios.

    The standard error is about ``1.04 / sqrt(2 ** precision)``, or 1.2% by default.
    """
    return legs.groupBy("product_id").agg(
        count("*").alias("legs"),
        _approx_distinct("transfer_id", precision).alias("transfers"),
        _approx_distinct("portfolio_number", precision).alias("portfolios"),
    )


def quantity_quantiles(
    flows: DataFrame,
    quantiles: Mapping[str, float] = USUAL_QUANTILES,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Return the count and approximate quantiles of each product's positive, finite quantities."""
    estimates = percentile_approx(
        "quantity", list(quantiles.values()), round(1 / rank_error)
    )
    positive_flows = flows.filter(is_finite("quantity")).filter("quantity > 0")
    product_stats = positive_flows.groupBy("product_id").agg(
        count("*").alias("flows"), estimates.alias("estimates")
    )
    quantile_exprs = (
        f"estimates[{index}] AS {name}" for index, name in enumerate(quantiles)
    )
    return product_stats.selectExpr("product_id", "flows", *quantile_exprs)


def busiest_routes(flows: DataFrame, min_share: float = 0.00025) -> DataFrame:
    """Return the directed routes with at least ``min_share`` of all flows between accounts, across all products.

    Counts are exact: there are far fewer routes than flows and they are partially aggregated before
    the shuffle, so a sketch would save nothing.
    """
    route_counts = (
        drop_self_transfers(flows).groupBy(*ROUTE).agg(count("*").alias("flows"))
    )
    return route_counts.filter(
        col("flows") >= route_counts.selectExpr(f"sum(flows) * {min_share!r}D").scalar()
    )
