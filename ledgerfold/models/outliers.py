"""Detect legs whose quantity is an outlier for their product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, ln, stddev_samp

from ledgerfold.operators.pairing import cast_quantity
from ledgerfold.plans.joins import null_safe_join
from ledgerfold.plans.workspace import materialize


def _with_log_quantity(legs: DataFrame) -> DataFrame:
    """Add ``size``, the natural log of the quantity. It is null unless the quantity is finite and positive."""
    return cast_quantity(legs).withColumn("size", ln("quantity"))


def compute_quantity_stats(legs: DataFrame, min_legs: int = 30) -> DataFrame:
    """Return the log quantity's ``mean`` and standard ``deviation`` per product with enough legs and some variance."""
    by_product = _with_log_quantity(legs).groupBy("product_id")
    stats = by_product.agg(
        avg("size").alias("mean"),
        stddev_samp("size").alias("deviation"),
        expr(f"count(size) >= {min_legs} AND min(size) < max(size) AS learnable"),
    )
    return stats.filter("learnable").drop("learnable")


def find_quantity_outliers(
    legs: DataFrame, stats: DataFrame | None = None, threshold: float = 4.0
) -> DataFrame:
    """Return legs whose log quantity is more than ``threshold`` standard deviations from the product's mean.

    By default, ``stats`` is computed from the same legs. It is materialized first so that Spark knows
    its size when deciding whether to broadcast it or shuffle the legs.
    """
    stats = materialize(compute_quantity_stats(legs)) if stats is None else stats
    scored = null_safe_join(_with_log_quantity(legs), stats, ["product_id"]).selectExpr(
        "leg_no",
        "product_id",
        "quantity",
        "exp(mean) AS usual_quantity",
        "try_divide(size - mean, deviation) AS score",
    )
    return scored.filter(F.abs("score") > threshold)
