"""Reconstruction of transfers from their SELL and BUY legs.

Pairing uses an aggregation rather than a self-join, so a skewed id shared by millions of legs, such
as a placeholder or null, is partially aggregated to one row per task before the shuffle.

The functions take raw legs, whose quantity is a string, and ``accounts`` with one row per portfolio.
Accounts are looked up after pairing: the two legs of a transfer are usually adjacent in the input and
combine map-side, which would not be possible after a join had repartitioned them by portfolio.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, explode, expr, lit

from ledgerfold.functions.labels import all_labels, first_label
from ledgerfold.functions.quantities import to_finite_number
from ledgerfold.operators.accounts import resolve_transfer_accounts
from ledgerfold.schemas import BUY, FLOW_COLUMNS, ROUTE, SELL, TRANSFER_KEY


def cast_quantity(legs: DataFrame) -> DataFrame:
    """Cast ``quantity`` from a string to a number, or to null if it is not a finite number."""
    return legs.withColumn("quantity", to_finite_number("quantity"))


def first_of_side(column: str, side: str, order: str = "leg_no") -> Column:
    """Build an aggregate that returns ``column`` from the earliest leg of ``side``, even if the value is null."""
    return expr(f"min_by({column}, if(side = '{side}', {order}, NULL))")


def _has_side(side: str) -> Column:
    return expr(f"bool_or(side <=> '{side}')")


def _with_unexpected_sides(legs: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Append one row flagged ``odd_side`` for each distinct transfer and unexpected side.

    Only those few rows are deduplicated, so ``_count_distinct_sides`` needs no second shuffle for the rest.
    """
    unexpected_sides = (
        legs.filter(f"side NOT IN ('{SELL}', '{BUY}')")
        .select(*group_keys, "side")
        .distinct()
    )
    return legs.unionByName(
        unexpected_sides.withColumn("odd_side", lit(True)), allowMissingColumns=True
    )


def _count_distinct_sides() -> Column:
    base_count_sql = " + ".join(
        f"int(bool_or(side <=> {value}))" for value in (f"'{SELL}'", f"'{BUY}'", "NULL")
    )
    return expr(f"{base_count_sql} + count(odd_side) AS pair_count")


def transfer_fields(order: str = "leg_no") -> list[Column]:
    """Build aggregates for the portfolios of the first SELL and BUY legs and the quantity of the first leg."""
    return [
        first_of_side("portfolio_number", SELL, order).alias("portfolio_from"),
        first_of_side("portfolio_number", BUY, order).alias("portfolio_to"),
        expr(f"min_by(quantity, {order}) AS quantity"),
    ]


def pair_legs(
    legs: DataFrame,
    accounts: DataFrame,
    order: str = "leg_no",
    within: Sequence[str] = (),
) -> DataFrame:
    """Build one transfer per id and product, from the first SELL leg's account to the first BUY leg's.

    Extra legs and quantity mismatches are ignored, and a missing side or account leaves that endpoint
    null. ``pair_count`` counts the distinct sides. ``order`` is a SQL expression for the arrival order.
    ``within`` lists extra grouping keys; those present in ``accounts`` are also join keys for the lookup.
    """
    group_keys = [*within, *TRANSFER_KEY]
    flagged_legs = _with_unexpected_sides(
        legs.withColumn("arrival", expr(order)), group_keys
    )
    transfers = flagged_legs.groupBy(*group_keys).agg(
        _count_distinct_sides(), *transfer_fields("arrival")
    )
    return _resolve_transfer_accounts(transfers, accounts, within).select(
        *group_keys, "pair_count", *ROUTE, "quantity"
    )


def paired_flows(
    legs: DataFrame,
    accounts: DataFrame,
    order: str = "leg_no",
    within: Sequence[str] = (),
) -> DataFrame:
    """Pair legs like ``pair_legs``, but skip the side count and return only the columns needed for netting."""
    transfers = legs.groupBy(*TRANSFER_KEY, *within).agg(*transfer_fields(order))
    return _resolve_transfer_accounts(transfers, accounts, within).select(
        *within, *FLOW_COLUMNS
    )


def _resolve_transfer_accounts(
    transfers: DataFrame, accounts: DataFrame, within: Sequence[str]
) -> DataFrame:
    return resolve_transfer_accounts(
        cast_quantity(transfers),
        accounts,
        [name for name in within if name in accounts.columns],
    )


def count_sides(legs: DataFrame) -> DataFrame:
    """Count the distinct sides of each transfer, including null and unexpected values."""
    return (
        _with_unexpected_sides(legs, TRANSFER_KEY)
        .groupBy(*TRANSFER_KEY)
        .agg(_count_distinct_sides())
    )


def pair_legs_strict(legs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Pair each transfer id with exactly two mapped, opposite legs of equal quantity, or report why it is rejected."""
    typed_legs = cast_quantity(legs)
    transfers = typed_legs.groupBy("transfer_id").agg(
        count("*").alias("legs"),
        count("quantity").alias("quantities"),
        first_of_side("product_id", SELL).alias("product_id"),
        first_of_side("portfolio_number", SELL).alias("portfolio_from"),
        first_of_side("portfolio_number", BUY).alias("portfolio_to"),
        first_of_side("quantity", BUY).alias("bought"),
        first_of_side("quantity", SELL).alias("quantity"),
    )
    reject_conditions = {
        "leg_count": "legs != 2",
        "bad_quantity": "quantities != 2",
        "missing_side": "quantity IS NULL OR bought IS NULL",
        "unequal_quantity": "quantity != bought",
        "unmapped": "acc_from IS NULL OR acc_to IS NULL",
    }
    flow_exprs = (
        f"if(status = 'paired', {name}, NULL) AS {name}" for name in FLOW_COLUMNS
    )
    validated = resolve_transfer_accounts(transfers, accounts).withColumn(
        "status", first_label(reject_conditions, "paired")
    )
    return validated.selectExpr("transfer_id", "legs", "status", *flow_exprs)


def broken_pairs(legs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one row per transfer and data quality problem that ``pair_legs`` silently ignores."""
    typed_legs = cast_quantity(legs)
    transfers = typed_legs.groupBy(*TRANSFER_KEY).agg(
        count("*").alias("legs"),
        _has_side(SELL).alias("has_sell"),
        _has_side(BUY).alias("has_buy"),
        expr("min(quantity) != max(quantity) AS unequal"),
        *transfer_fields(),
    )
    problem_conditions = {
        "no_sell": "NOT has_sell",
        "no_buy": "NOT has_buy",
        "unmapped_sell": "has_sell AND acc_from IS NULL",
        "unmapped_buy": "has_buy AND acc_to IS NULL",
        "extra_legs": "legs > 2",
        "no_quantity": "quantity IS NULL",
        "unequal_quantity": "unequal",
    }
    resolved = resolve_transfer_accounts(transfers, accounts)
    return resolved.select(
        *TRANSFER_KEY, explode(all_labels(problem_conditions)).alias("problem"), "legs"
    )
