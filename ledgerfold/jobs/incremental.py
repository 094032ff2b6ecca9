"""A netted ledger that is updated incrementally, one batch at a time."""

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from ledgerfold.functions.exact import (
    EXACT_SUM_STATE_TYPE,
    merge_sum_states,
    exact_sum_state,
    finalize_sum_state,
)
from ledgerfold.operators.flows import PAIR, drop_self_transfers
from ledgerfold.operators.netting import net_transfers
from ledgerfold.plans.workspace import materialize, scratch_scope
from ledgerfold.schemas import DEFAULT_DEPTH, EDGE_VALUES_SCHEMA, ROUTE, to_ddl
from ledgerfold.sources.store import Batch, KeyedTable

PRODUCT_BOOKS = MappingProxyType({"product_id": "string"})


class IncrementalLedger:
    """Maintains netted transfers that match a full recompute over all applied batches.

    Cycle cancellation is not reversible, so the state is the running sum of every directed route, including
    negative and negligible sums. Each batch upserts the affected routes and re-nets their books. It reads
    the stored routes once, scanning only the buckets of those books.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        books: Mapping[str, str] = PRODUCT_BOOKS,
        depth: int = DEFAULT_DEPTH,
    ):
        """``books`` maps the grouping columns within which flows are netted to their SQL types."""
        self.spark = spark
        self.by = list(books)
        self.depth = depth
        route_schema = f"{to_ddl(books)}, acc_from string, acc_to string, total {EXACT_SUM_STATE_TYPE}"
        self.routes = KeyedTable(
            spark, f"{path}/routes", route_schema, [*books, *ROUTE]
        )
        is_book_key_unique = set(PAIR) <= set(books)
        transfer_schema = f"{to_ddl(books)}, {EDGE_VALUES_SCHEMA}"
        self.transfers = KeyedTable(
            spark,
            f"{path}/transfers",
            transfer_schema,
            self.by,
            unique=is_book_key_unique,
        )

    def apply(self, flows: DataFrame, batch: Batch) -> None:
        """Apply a batch of flows idempotently. A retry only performs the writes that were not yet committed."""
        if self.transfers.commits.has(batch):
            return
        route_key = self.routes.key
        with scratch_scope(self.spark):
            batch_totals = materialize(
                drop_self_transfers(flows)
                .groupBy(*route_key)
                .agg(exact_sum_state("quantity").alias("total"))
            )
            affected_books = stale_books = batch_totals.select(*self.by).distinct()
            routes = self.routes.read(affected_books)
            if not self.routes.commits.has(batch):
                combined_routes = routes.unionByName(
                    batch_totals.withColumn("changed", lit(True)),
                    allowMissingColumns=True,
                )
                agg_exprs = merge_sum_states("total").alias("total"), F.max(
                    "changed"
                ).alias("changed")
                routes = materialize(
                    combined_routes.groupBy(*route_key).agg(
                        *agg_exprs, expr("bool_or(changed IS NULL) AS stored")
                    )
                )
                self.routes.upsert(
                    routes.filter("changed").drop("changed", "stored"), batch
                )
                # A new book has no transfers to delete.
                stale_books = routes.filter("stored").select(*self.by).distinct()

            totals = routes.select(
                *route_key, finalize_sum_state("total").alias("quantity")
            )
            self.transfers.upsert(
                net_transfers(totals, self.depth, self.by), batch, clear=stale_books
            )

    def read(self) -> DataFrame:
        """Return the netted transfers for all batches applied so far."""
        return self.transfers.read()
