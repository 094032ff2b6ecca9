"""Approximate and machine learning queries: profiling, outlier detection, risk scoring and segmentation."""

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.models import account_suggestions, orphan_risk, outliers, segments
from ledgerfold.operators import profiles
from ledgerfold.queries.legs import feed_accounts
from ledgerfold.sources.parquet import LedgerFolder


def ledger_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the leg count and approximate transfer and portfolio counts per product in the leg feed."""
    return profiles.ledger_profile(LedgerFolder(spark, folder).legs())


def quantity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return transfer quantity quantiles per product."""
    return profiles.quantity_quantiles(LedgerFolder(spark, folder).flows())


def busiest_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the routes on which a netting agreement would save the most transfers."""
    return profiles.busiest_routes(LedgerFolder(spark, folder).flows())


def unusual_quantities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the legs with outlier quantities that suggest a data entry error."""
    return outliers.find_quantity_outliers(LedgerFolder(spark, folder).legs())


def predict_orphan_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Score the last week's legs by their risk of remaining unmatched."""
    return orphan_risk.predict_orphan_legs(
        LedgerFolder(spark, folder).legs(), feed_accounts(spark, folder)
    )


def account_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Group the accounts into five segments, from occasional clients to clearing hubs."""
    return segments.segment_accounts(LedgerFolder(spark, folder).flows())


def suggest_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the most likely account for each unmapped portfolio."""
    return account_suggestions.suggest_accounts(
        LedgerFolder(spark, folder).legs(), feed_accounts(spark, folder)
    )
