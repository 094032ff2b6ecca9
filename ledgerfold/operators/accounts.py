"""Build the portfolio-to-account mapping and apply it to legs and transfers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, max_by, min_by

from ledgerfold.plans.joins import null_safe_join


def get_current_accounts(entries: DataFrame, order_by: str = "entry_no") -> DataFrame:
    """Return one row per portfolio with the account from its latest entry, even if that account is null."""
    valid_entries = entries.filter("portfolio_number IS NOT NULL")
    return valid_entries.groupBy("portfolio_number").agg(
        max_by("account", order_by).alias("account")
    )


def resolve_accounts(
    legs: DataFrame, accounts: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Add each leg's ``account``, or null if its portfolio is unmapped.

    ``accounts`` must have one row per combination of portfolio and ``extra_keys``.
    The mapping grows with the business, so it is broadcast only if Spark finds it small enough.
    """
    join_keys = [*extra_keys, "portfolio_number"]
    return null_safe_join(
        legs, accounts.select(*join_keys, "account"), join_keys, "left"
    )


def resolve_transfer_accounts(
    transfers: DataFrame, accounts: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Like ``resolve_accounts``: add ``acc_from`` and ``acc_to`` for ``portfolio_from`` and ``portfolio_to``."""
    for suffix in ("from", "to"):
        lookup = accounts.selectExpr(
            *extra_keys,
            f"portfolio_number AS portfolio_{suffix}",
            f"account AS acc_{suffix}",
        )
        transfers = null_safe_join(
            transfers, lookup, [*extra_keys, f"portfolio_{suffix}"], "left"
        )
    return transfers


def find_unmapped_portfolios(legs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return portfolios that have legs but no account, with the reason and the affected leg and product counts."""
    usage = (
        legs.filter("portfolio_number IS NOT NULL")
        .groupBy("portfolio_number")
        .agg(
            count("*").alias("legs"),
            count_distinct("product_id").alias("products"),
            F.min("leg_no").alias("first_leg_no"),
        )
    )
    lookup = accounts.selectExpr("*", "true AS listed")
    unmapped = usage.join(lookup, "portfolio_number", "left").filter("account IS NULL")
    reason_sql = "if(listed, 'null_account', 'no_entry') AS reason"
    return unmapped.selectExpr(
        "portfolio_number", reason_sql, "legs", "products", "first_leg_no"
    )


def find_remapped_portfolios(entries: DataFrame) -> DataFrame:
    """Return portfolios whose account differs between their first and latest entries."""
    history = entries.groupBy("portfolio_number").agg(
        min_by("account", "entry_no").alias("old_account"),
        max_by("account", "entry_no").alias("new_account"),
    )
    return history.filter("NOT old_account <=> new_account")
