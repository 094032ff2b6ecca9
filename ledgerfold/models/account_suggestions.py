"""Suggest the most likely account for each unmapped portfolio.

Two types of evidence are used, and the first takes precedence when both exist:

``spelling``
    The portfolio number matches a mapped one, ignoring case, whitespace, punctuation and leading zeros.
``trading``
    The portfolio's *features* (products, counterparties, and both combined with the side) also occur in an
    account's mapped portfolios. A feature's weight for an account is its log lift: the logarithm of the account's
    share of that feature over its share of all features. At or below that base rate, the feature is ignored.

A feature shared by many accounts, such as a clearing account, would make the join nearly Cartesian. As long as
such features combined cannot outscore a known candidate, they are skipped during candidate generation and only
scored for candidates found through other features (Turtle and Flood's MaxScore, 1995). The best account is unchanged.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr

from ledgerfold.operators.accounts import (
    resolve_transfer_accounts,
    find_unmapped_portfolios,
)
from ledgerfold.operators.pairing import transfer_fields
from ledgerfold.plans.joins import null_safe_join
from ledgerfold.plans.workspace import materialize, materialize_with_count
from ledgerfold.schemas import BUY, SELL, TRANSFER_KEY

_LETTERS_AND_DIGITS = r"regexp_replace(upper(portfolio_number), r'[^\p{L}\p{N}]', '')"
_NORMALISED_SPELLING = rf"regexp_replace({_LETTERS_AND_DIGITS}, r'(?<!\d)0+(?=\d)', '')"

# Features shared by more accounts than this may be pruned. This affects the plan, not the result.
_COMMON_FEATURE_THRESHOLD = 100
_ROUNDING_TOLERANCE = 1e-6


def suggest_accounts(legs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one row per unmapped portfolio with its ``legs``, ``suggested_account``, ``evidence`` and ``confidence``.

    The confidence, between 0 and 1, is the suggested account's share of the total score across all accounts.
    If there is no evidence, the last three columns are null.
    """
    accounts = materialize(accounts)
    unmapped = materialize(
        find_unmapped_portfolios(legs, accounts).select("portfolio_number", "legs")
    )
    spelling = _as_evidence(_score_by_spelling(unmapped, accounts), "spelling")
    trading = _as_evidence(_score_by_trading(legs, accounts), "trading")
    joined = unmapped.join(spelling, "portfolio_number", "left").join(
        trading, "portfolio_number", "left"
    )
    return joined.withColumn("best", coalesce("spelling", "trading")).select(
        "portfolio_number", "legs", "best.*"
    )


def _as_evidence(best_matches: DataFrame, evidence_type: str) -> DataFrame:
    fields_sql = f"account AS suggested_account, '{evidence_type}' AS evidence, round(score / mass, 6) AS confidence"
    return best_matches.selectExpr(
        "portfolio_number", f"struct({fields_sql}) AS {evidence_type}"
    )


def _score_by_spelling(unmapped: DataFrame, accounts: DataFrame) -> DataFrame:
    """Match on the normalised portfolio number, ignoring numbers that map to more than one account."""
    normalised = accounts.filter("account IS NOT NULL").selectExpr(
        f"{_NORMALISED_SPELLING} AS plain", "account"
    )
    by_spelling = normalised.groupBy("plain").agg(
        F.min("account").alias("account"), F.max("account").alias("last")
    )
    unambiguous = by_spelling.filter("plain != '' AND account = last")
    matches = null_safe_join(
        unmapped.selectExpr("portfolio_number", f"{_NORMALISED_SPELLING} AS plain"),
        unambiguous,
        ["plain"],
    )
    return matches.selectExpr(
        "portfolio_number", "account", "1D AS score", "1D AS mass"
    )


def _extract_trading_features(legs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each portfolio's distinct combinations of product, side and ``counterparty`` account."""
    transfers = (
        legs.filter("transfer_id IS NOT NULL")
        .groupBy(*TRANSFER_KEY)
        .agg(*transfer_fields())
    )
    routes = resolve_transfer_accounts(
        transfers.select("product_id", "portfolio_from", "portfolio_to").distinct(),
        accounts,
    )
    unpivot_sql = f"""stack(2, '{SELL}', portfolio_from, acc_from, acc_to, '{BUY}', portfolio_to, acc_to, acc_from)
        AS (side, portfolio_number, account, counterparty)"""
    unpivoted = routes.selectExpr("product_id", unpivot_sql)
    return unpivoted.filter("portfolio_number IS NOT NULL").distinct()


def _score_by_trading(legs: DataFrame, accounts: DataFrame) -> DataFrame:
    trades = materialize(_extract_trading_features(legs, accounts))
    features_sql = """explode(array(
        if(product_id IS NULL, NULL, xxhash64('product', product_id)),
        if(counterparty IS NULL, NULL, xxhash64('counterparty', counterparty)),
        if(counterparty IS NULL, NULL, xxhash64(side, product_id, counterparty))
    )) AS clue"""
    features = materialize(
        trades.selectExpr("portfolio_number", "account", features_sql)
        .dropna(subset="clue")
        .distinct()
    )

    # Portfolios with identical features get the same result, so score only one representative.
    unmapped_features = features.filter("account IS NULL").drop("account")
    profiles = unmapped_features.groupBy("portfolio_number").agg(
        expr("sum(cast(clue AS decimal(20))) AS profile")
    )
    representatives = materialize(
        profiles.groupBy("profile").agg(
            F.min("portfolio_number").alias("portfolio_number")
        )
    )
    # An account rarely trades with itself, so exclude a portfolio's counterparties from its candidates.
    excluded = trades.join(representatives, "portfolio_number").selectExpr(
        "profile", "counterparty AS account"
    )
    query_features = unmapped_features.join(representatives, "portfolio_number").select(
        "profile", "clue"
    )
    best_matches = _select_best_accounts(
        query_features,
        materialize(_compute_feature_weights(features)),
        materialize(excluded),
    )
    return null_safe_join(profiles, best_matches, ["profile"])


def _compute_feature_weights(features: DataFrame) -> DataFrame:
    counts, total_count = materialize_with_count(
        features.filter("account IS NOT NULL").groupBy("clue", "account").count(),
        "count",
    )
    feature_totals = counts.groupBy("clue").agg(F.sum("count").alias("total"))
    base_rates = counts.groupBy("account").agg(
        (F.sum("count") / total_count).alias("base_rate")
    )
    joined = null_safe_join(
        null_safe_join(counts, feature_totals, ["clue"]), base_rates, ["account"]
    )
    return joined.selectExpr(
        "clue", "account", "ln(count / total / base_rate) AS weight"
    ).filter("weight > 0")


def _select_best_accounts(
    query_features: DataFrame, weights: DataFrame, excluded: DataFrame
) -> DataFrame:
    """Return each profile's account with the highest ``score``, and the total score of all accounts as ``mass``."""
    candidate_keys = ["profile", "account"]
    feature_stats = weights.groupBy("clue").agg(
        expr("max(struct(weight, account)) AS top"),
        count("*").alias("holders"),
        F.sum("weight").alias("mass"),
    )
    query_features = materialize(
        null_safe_join(query_features, feature_stats, ["clue"])
    )
    lower_bounds = (
        query_features.select("profile", "top.*")
        .join(excluded, candidate_keys, "anti")
        .groupBy(*candidate_keys)
        .sum("weight")
    )
    thresholds = lower_bounds.groupBy("profile").agg(
        (F.max("sum(weight)") - _ROUNDING_TOLERANCE).alias("bar")
    )

    frequency_window = Window.partitionBy("profile").orderBy(desc("holders"), "clue")
    common_features = query_features.filter(
        col("holders") > _COMMON_FEATURE_THRESHOLD
    ).withColumn("most", F.sum("top.weight").over(frequency_window))
    pruned_features = materialize(
        common_features.join(thresholds, "profile")
        .filter("most < bar")
        .select("profile", "clue")
    )
    candidate_weights = (
        query_features.join(pruned_features, ["profile", "clue"], "anti")
        .join(weights, "clue")
        .join(excluded, candidate_keys, "anti")
    )
    partial_scores = materialize(
        candidate_weights.groupBy(*candidate_keys).agg(F.sum("weight").alias("weight"))
    )
    pruned_weights = (
        partial_scores.drop("weight")
        .join(pruned_features, "profile")
        .join(weights, ["clue", "account"])
        .drop("clue")
    )

    scores = (
        partial_scores.unionByName(pruned_weights)
        .groupBy(*candidate_keys)
        .agg(F.sum("weight").alias("score"))
    )
    best_matches = scores.groupBy("profile").agg(
        expr("min(struct(-round(score, 9), account, score)) AS best")
    )
    total_scores = query_features.groupBy("profile").agg(F.sum("mass").alias("mass"))
    return best_matches.join(total_scores, "profile").select(
        "profile", "best.account", "best.score", "mass"
    )
