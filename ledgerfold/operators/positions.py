"""Portfolio-level reports. Legs are aggregated before they are joined to the account map."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ledgerfold.functions.exact import (
    exact_sum,
    merge_sum_states,
    exact_sum_state,
    finalize_sum_state,
)
from ledgerfold.functions.quantities import snap_to_zero
from ledgerfold.operators.accounts import (
    find_remapped_portfolios,
    resolve_accounts,
    resolve_transfer_accounts,
)
from ledgerfold.operators.pairing import cast_quantity, transfer_fields
from ledgerfold.plans.joins import null_safe_join
from ledgerfold.schemas import BUY, SELL, TRANSFER_KEY

_HOLDING_KEY = ("product_id", "portfolio_number")


def _trades(legs: DataFrame) -> DataFrame:
    """Filter raw legs to BUY and SELL legs with a portfolio, and add the signed position ``change``."""
    trade_legs = legs.filter(
        f"portfolio_number IS NOT NULL AND side IN ('{BUY}', '{SELL}')"
    )
    return cast_quantity(trade_legs).selectExpr(
        "*", f"if(side = '{BUY}', quantity, -quantity) AS change"
    )


def portfolio_positions(legs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return bought, sold and net quantities per product and portfolio, with the account. Legs are not paired."""
    metrics = {
        "bought": exact_sum("quantity", f"side = '{BUY}'"),
        "sold": exact_sum("quantity", f"side = '{SELL}'"),
        "net_quantity": exact_sum("change"),
    }
    holdings = (
        _trades(legs)
        .groupBy(*_HOLDING_KEY)
        .agg(
            count("quantity").alias("legs"),
            *(snap_to_zero(total).alias(name) for name, total in metrics.items()),
        )
        .filter("legs > 0")
    )
    return resolve_accounts(holdings, accounts).select(
        *_HOLDING_KEY, "account", *metrics
    )


def remap_impact(legs: DataFrame, entries: DataFrame) -> DataFrame:
    """Summarize the positions that move between accounts because later map entries override earlier ones."""
    holdings = (
        _trades(legs)
        .groupBy(*_HOLDING_KEY)
        .agg(count("quantity").alias("legs"), exact_sum_state("change").alias("net"))
    )
    remapped = null_safe_join(
        holdings.filter("legs > 0"),
        find_remapped_portfolios(entries),
        ["portfolio_number"],
    )
    remap_totals = remapped.groupBy("product_id", "old_account", "new_account").agg(
        count("*").alias("portfolios"),
        F.sum("legs").alias("legs"),
        merge_sum_states("net").alias("net"),
    )
    return remap_totals.withColumn(
        "net_quantity", snap_to_zero(finalize_sum_state("net"))
    ).drop("net")


def internal_transfers(legs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate the transfers between different portfolios of the same account, which netting drops."""
    group_keys = ("product_id", "portfolio_from", "portfolio_to")
    transfer_totals = (
        cast_quantity(legs.groupBy(*TRANSFER_KEY).agg(*transfer_fields()))
        .filter("portfolio_from != portfolio_to")
        .groupBy(*group_keys)
        .agg(
            count("*").alias("transfers"),
            snap_to_zero(exact_sum("quantity")).alias("quantity"),
        )
    )
    internal_totals = resolve_transfer_accounts(transfer_totals, accounts).filter(
        "acc_from = acc_to"
    )
    return internal_totals.selectExpr(
        *group_keys, "acc_from AS account", "transfers", "quantity"
    )
