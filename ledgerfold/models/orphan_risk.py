"""Estimate the probability that a leg is never matched by an opposite leg.

Most portfolios have too few legs for a reliable orphan rate, so the model uses hierarchical smoothing:
portfolio rates shrink towards the account rate, and account rates towards the overall rate. The result
is then adjusted by the relative orphan odds of legs with the same missing fields (defects). Training
takes a few aggregations, and the model is a set of tables that are joined to the legs for scoring.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, date_diff, expr, lit

from ledgerfold.functions.times import utc_date
from ledgerfold.operators.accounts import resolve_accounts
from ledgerfold.operators.pairing import cast_quantity
from ledgerfold.plans.joins import null_safe_join
from ledgerfold.plans.workspace import materialize
from ledgerfold.schemas import BUY, SELL, TRANSFER_KEY

# Prior strength: the weight that each level gives to its parent rate, as a pseudo-count of legs.
ACCOUNT_PRIOR = 20
PORTFOLIO_PRIOR = 40
DEFECT_PRIOR = 10

_DEFECTS = "struct(coalesce(product_id, '') = '' AS product, quantity IS NULL AS quantity, account IS NULL AS account)"


class OrphanRates(NamedTuple):
    """The overall orphan rate, and counts of ``legs`` and ``orphans`` per account, portfolio and defect pattern."""

    overall: float
    accounts: DataFrame
    portfolios: DataFrame
    defects: DataFrame


def label_orphans(legs: DataFrame) -> DataFrame:
    """Return dated BUY and SELL legs that have a transfer id, with ``is_orphan`` if no opposite leg is among them."""
    legs = legs.filter(
        f"transfer_id IS NOT NULL AND booked_at IS NOT NULL AND side IN ('{BUY}', '{SELL}')"
    )
    transfer_labels = legs.groupBy(*TRANSFER_KEY).agg(
        expr(f"count_if(side = '{BUY}') IN (0, count(1)) AS is_orphan")
    )
    orphans = materialize(transfer_labels.filter("is_orphan"))
    return null_safe_join(legs, orphans, TRANSFER_KEY, "left").fillna(
        {"is_orphan": False}
    )


def learn_orphan_rates(labelled_legs: DataFrame) -> OrphanRates:
    """Train on labelled legs that have an ``account`` and a numeric quantity."""
    grouped = labelled_legs.groupBy(
        "account", "portfolio_number", expr(f"{_DEFECTS} AS defects")
    )
    counts = materialize(
        grouped.agg(count("*").alias("legs"), count_if("is_orphan").alias("orphans"))
    )

    def sum_counts_by(column: str) -> DataFrame:
        non_null_groups = counts.dropna(subset=column).groupBy(column)
        return non_null_groups.agg(
            F.sum("legs").alias("legs"), F.sum("orphans").alias("orphans")
        )

    overall_rate = counts.selectExpr(
        "(zeroifnull(sum(orphans)) + 1) / (zeroifnull(sum(legs)) + 2)"
    ).first()[0]
    return OrphanRates(
        overall_rate,
        sum_counts_by("account"),
        sum_counts_by("portfolio_number"),
        sum_counts_by("defects"),
    )


def score_orphan_risk(resolved_legs: DataFrame, rates: OrphanRates) -> DataFrame:
    """Add ``risk``, between 0 and 1. Each leg is scored independently, without looking at its opposite leg."""

    def add_smoothed_rate(
        legs: DataFrame,
        counts: DataFrame,
        output_column: str,
        prior_column: str,
        prior_weight: int,
    ) -> DataFrame:
        rate_sql = f"(zeroifnull(orphans) + {prior_weight} * {prior_column}) / (zeroifnull(legs) + {prior_weight}) AS {output_column}"
        return null_safe_join(legs, counts, counts.columns[:1], "left").selectExpr(
            *legs.columns, rate_sql
        )

    legs = resolved_legs.selectExpr(
        "*", f"{_DEFECTS} AS defects", f"{rates.overall!r}D AS overall"
    )
    legs = add_smoothed_rate(
        legs, rates.accounts, "by_account", "overall", ACCOUNT_PRIOR
    )
    legs = add_smoothed_rate(
        legs, rates.portfolios, "by_portfolio", "by_account", PORTFOLIO_PRIOR
    )
    legs = add_smoothed_rate(legs, rates.defects, "by_defects", "overall", DEFECT_PRIOR)
    orphan_score_sql = "by_portfolio * by_defects / overall"
    paired_score_sql = "(1 - by_portfolio) * (1 - by_defects) / (1 - overall)"
    return legs.selectExpr(
        *resolved_legs.columns,
        f"{orphan_score_sql} / ({orphan_score_sql} + {paired_score_sql}) AS risk",
    )


def predict_orphan_legs(
    legs: DataFrame, accounts: DataFrame, days: int = 7
) -> DataFrame:
    """Score the legs of the last ``days`` UTC dates with a model trained on all earlier ones."""
    resolved_legs = resolve_accounts(
        cast_quantity(label_orphans(legs).drop("transfer_id", "side")), accounts
    )
    labelled_legs = materialize(resolved_legs.withColumn("day", utc_date("booked_at")))
    last_day = labelled_legs.selectExpr("max(day)").first()[0]
    is_recent = date_diff(lit(last_day).cast("date"), "day") < days
    scored = score_orphan_risk(
        labelled_legs.filter(is_recent),
        learn_orphan_rates(labelled_legs.filter(~is_recent)),
    )
    return scored.select("leg_no", "account", "is_orphan", "risk")
