"""Detection of orphan (unpaired) legs and their likely matches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

from ledgerfold.functions.times import MICROS_PER_SECOND
from ledgerfold.operators.pairing import cast_quantity, first_of_side
from ledgerfold.plans.joins import null_safe_join
from ledgerfold.plans.workspace import materialize
from ledgerfold.schemas import BUY, SELL, TRANSFER_KEY

_MATCH_KEY = ("product_id", "quantity", "instant")


def orphan_legs(legs: DataFrame) -> DataFrame:
    """Return the legs whose transfer key (id and product) occurs only once."""
    non_key_aggs = (
        F.max(name).alias(name) for name in legs.columns if name not in TRANSFER_KEY
    )
    groups = legs.groupBy(*TRANSFER_KEY).agg(count("*").alias("_legs"), *non_key_aggs)
    return groups.filter("_legs = 1").select(*legs.columns)


def match_orphan_legs(legs: DataFrame, tolerance_seconds: int = 600) -> DataFrame:
    """Match each orphan SELL leg to the orphan BUY leg with the same product and quantity booked nearest in time.

    ``candidates`` counts all such legs within ``tolerance_seconds``; ties go to the lowest ``leg_no``.
    """
    orphans = materialize(
        cast_quantity(orphan_legs(legs.filter("product_id IS NOT NULL")))
        .filter(
            f"side IN ('{SELL}', '{BUY}') AND quantity IS NOT NULL AND booked_at IS NOT NULL"
        )
        .selectExpr(
            "leg_no",
            "side",
            "product_id",
            "quantity",
            "unix_micros(booked_at) AS instant",
        )
    )
    buy_counts = orphans.groupBy(*_MATCH_KEY).agg(
        expr(f"count_if(side = '{BUY}') AS buys"),
        first_of_side("leg_no", BUY).alias("first_buy"),
    )
    matches = null_safe_join(
        orphans.filter(f"side = '{SELL}'"),
        _find_nearby_buys(buy_counts, tolerance_seconds),
        _MATCH_KEY,
    )
    return matches.selectExpr(
        "leg_no AS sell_leg_no", "buy_leg_no", "product_id", "candidates"
    )


def _find_nearby_buys(buy_counts: DataFrame, tolerance_seconds: int) -> DataFrame:
    """Return the nearest BUY leg and candidate count for each match key that has BUY legs within the tolerance.

    To avoid a range join, timestamps are split into buckets as wide as the tolerance. Rows with BUY legs
    are replicated to both adjacent buckets, and running window aggregates are computed within each bucket.
    """
    tolerance_micros = tolerance_seconds * MICROS_PER_SECOND
    bucket_width = max(tolerance_micros, 1)
    bucketed = buy_counts.selectExpr(
        "*", f"(instant - pmod(instant, {bucket_width})) div {bucket_width} AS home"
    )
    replicated = bucketed.selectExpr(
        "*",
        "explode(if(buys > 0, array(home - 1, home, home + 1), array(home))) AS slot",
    )

    bucket_window = Window.partitionBy("product_id", "quantity", "slot")
    asc_window = bucket_window.orderBy("instant")
    desc_window = bucket_window.orderBy(desc("instant"))
    windowed = replicated.withColumns(
        {
            "until_end": F.sum("buys").over(
                asc_window.rangeBetween(Window.unboundedPreceding, tolerance_micros)
            ),
            "before_start": F.sum("buys").over(
                asc_window.rangeBetween(
                    Window.unboundedPreceding, -tolerance_micros - 1
                )
            ),
            "earlier": expr("max(if(buys > 0, struct(instant, first_buy), NULL))").over(
                asc_window
            ),
            "later": expr("min(if(buys > 0, struct(instant, first_buy), NULL))").over(
                desc_window
            ),
        }
    )
    candidate_exprs = (
        f"if({neighbor} IS NULL, NULL, struct(abs(instant - {neighbor}.instant) AS gap, {neighbor}.first_buy))"
        for neighbor in ("earlier", "later")
    )
    nearest_buys = windowed.filter("slot = home").selectExpr(
        *_MATCH_KEY,
        f"least({', '.join(candidate_exprs)}).first_buy AS buy_leg_no",
        "until_end - coalesce(before_start, 0) AS candidates",
    )
    return nearest_buys.filter("candidates > 0")
