"""Cluster accounts by trading activity."""

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr, lit

from ledgerfold.operators.flows import drop_self_transfers
from ledgerfold.plans.ordering import number_rows
from ledgerfold.plans.workspace import materialize, materialize_with_count
from ledgerfold.schemas import ROUTE

FEATURE_COLUMNS = ("sent", "received", "products", "counterparties")

_FEATURE_VECTOR_SQL = "array({})".format(
    ", ".join(f"log1p({feature})" for feature in FEATURE_COLUMNS)
)
_CONVERGENCE_THRESHOLD = 0.02


def compute_account_activity(flows: DataFrame) -> DataFrame:
    """Count each account's flows sent and received, distinct products and distinct counterparties."""
    routes = drop_self_transfers(flows).groupBy("product_id", *ROUTE).count()
    unpivoted = routes.selectExpr(
        "product_id",
        "stack(2, acc_from, acc_to, count, 0L, acc_to, acc_from, 0L, count) AS (account, other, sent, received)",
    )
    return unpivoted.groupBy("account").agg(
        expr("sum(sent) AS sent"),
        expr("sum(received) AS received"),
        expr("count(DISTINCT product_id) + max(int(product_id IS NULL)) AS products"),
        expr("count(DISTINCT other) AS counterparties"),
    )


def segment_accounts(flows: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return account activity with a ``segment`` from k-means on the log-scaled counts (0 is the least active).

    MLlib initialises k-means with random centroids, which are sensitive to a few outlying hub accounts
    and depend on the partitioning. This implementation uses plain aggregations instead, and keeps the
    lower-inertia result of two deterministic initialisations: equal-frequency bins of the flow count, and
    equal-width bins of its logarithm. Accounts with the same four counts collapse into one weighted point.
    """
    activity, num_accounts = materialize_with_count(compute_account_activity(flows))
    if not num_accounts:
        return activity.withColumn("segment", lit(0))
    features = activity.selectExpr(
        "*", f"{_FEATURE_VECTOR_SQL} AS point", "sent + received AS flows"
    )
    max_flows = features.selectExpr("max(flows)").first()[0]
    initial_labels_sql = f"array((place - 1) * {num_segments} div {num_accounts}, floor({num_segments} * ln(flows) / ln({max_flows} + 1)))"
    labelled = number_rows(features, [], ["flows", "account"], "place").selectExpr(
        "point", f"{initial_labels_sql} AS starts"
    )
    points = materialize(labelled.groupBy("point", "starts").count())

    centroids = sorted(_fit_kmeans(points), key=sum)
    return features.select(
        *activity.columns, expr(f"{_nearest_centroid_sql(centroids)} AS segment")
    )


def _nearest_centroid_sql(centroids: list[list[float]]) -> str:
    """Return SQL for the index of the centroid nearest to ``point``."""
    centroids_sql = "array({})".format(
        ", ".join(f"{value!r}D" for centroid in centroids for value in centroid)
    )
    squared_distance_sql = " + ".join(
        f"pow(point[{axis}] - {centroids_sql}[i * {len(FEATURE_COLUMNS)} + {axis}], 2)"
        for axis in range(len(FEATURE_COLUMNS))
    )
    return f"array_min(transform(sequence(0, {len(centroids) - 1}), i -> struct({squared_distance_sql} AS gap, i AS centre))).centre"


def _fit_kmeans(points: DataFrame) -> list[list[float]]:
    """Run Lloyd's algorithm for all initialisations at once, until almost no account changes cluster."""

    def build_labels_sql(fits: list[Row]) -> str:
        return "array({})".format(
            ", ".join(_nearest_centroid_sql(fit.means) for fit in fits)
        )

    previous_fits = _summarise_clusters(points, "starts", "starts")
    current_fits = _summarise_clusters(
        points, build_labels_sql(previous_fits), "starts"
    )
    while True:
        next_fits = _summarise_clusters(
            points, build_labels_sql(current_fits), build_labels_sql(previous_fits)
        )
        if all(fit.moved <= _CONVERGENCE_THRESHOLD for fit in next_fits):
            # The current assignments have converged. Return the previous centroids, which produced them.
            return previous_fits[
                min(current_fits, key=lambda fit: fit.scatter).start
            ].means
        previous_fits = current_fits
        current_fits = next_fits


def _summarise_clusters(
    points: DataFrame, labels_sql: str, previous_labels_sql: str
) -> list[Row]:
    """Return each initialisation's centroids (``means``), inertia (``scatter``) and reassignment rate (``moved``).

    ``labels_sql`` and ``previous_labels_sql`` give a point's current and previous cluster under each initialisation.
    """
    mean_exprs = [
        f"sum(count * point[{axis}]) / sum(count)"
        for axis in range(len(FEATURE_COLUMNS))
    ]
    sum_sq_exprs = [
        f"sum(count * pow(point[{axis}], 2))" for axis in range(len(FEATURE_COLUMNS))
    ]
    inertia_sql = " + ".join(
        f"{sum_sq} - sum(count) * pow({mean}, 2)"
        for sum_sq, mean in zip(sum_sq_exprs, mean_exprs)
    )
    labelled = points.selectExpr(
        "*",
        f"{previous_labels_sql} AS earlier",
        f"posexplode({labels_sql}) AS (start, segment)",
    )
    cluster_stats = labelled.groupBy("start", "segment").agg(
        expr(f"array({', '.join(mean_exprs)}) AS mean"),
        expr(f"{inertia_sql} AS scatter"),
        expr("sum(if(segment = earlier[start], 0, count)) AS moved"),
        expr("sum(count) AS accounts"),
    )
    fits = cluster_stats.groupBy("start").agg(
        expr("sort_array(collect_list(struct(segment, mean))).mean AS means"),
        expr("sum(scatter) AS scatter"),
        expr("sum(moved) / sum(accounts) AS moved"),
    )
    return sorted(fits.collect())
