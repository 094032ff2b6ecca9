"""Queries on each product's obligation graph after bilateral netting."""

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.graph import (
    acyclic,
    components,
    cycles,
    dependencies,
    drain,
    least_volume,
)
from ledgerfold.operators import settlement
from ledgerfold.operators.balances import book_balances
from ledgerfold.plans.workspace import materialize, new_temp_folder
from ledgerfold.queries.netting import net_bilateral
from ledgerfold.schemas import DEFAULT_DEPTH
from ledgerfold.sources.parquet import LedgerFolder
from ledgerfold.sources.store import Table

_BOTTLENECK = "array_min(quantities) AS bottleneck"


def _materialize_edges(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(net_bilateral(spark, folder))


def _expand_path_columns(df: DataFrame, depth: int, *extra_columns: str) -> DataFrame:
    """Expand a cycle's path into the columns ``account_1``, ``account_2`` and so on."""
    account_columns = (
        f"get(path, {index}) AS account_{index + 1}" for index in range(depth)
    )
    return df.selectExpr("product_id", *account_columns, *extra_columns)


def product_graph_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Return size statistics for each product's graph."""
    return cycles.compute_graph_stats(net_bilateral(spark, folder))


def find_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Return every triangle with its bottleneck and its rank in the processing order."""
    triangles = cycles.rank_cycles(
        cycles.find_cycles(_materialize_edges(spark, folder))
    )
    return _expand_path_columns(triangles, DEFAULT_DEPTH, _BOTTLENECK, "cycle_rank")


def find_cycles_deep(spark: SparkSession, folder: str, depth: int = 5) -> DataFrame:
    """Return one cycle per set of up to ``depth`` accounts, with its bottleneck and rank in the processing order."""
    ranked_cycles = cycles.rank_cycles(
        cycles.find_distinct_cycles(_materialize_edges(spark, folder), depth)
    )
    return _expand_path_columns(ranked_cycles, depth, "hops", _BOTTLENECK, "cycle_rank")


def dedupe_cycles(spark: SparkSession, folder: str, depth: int = 5) -> DataFrame:
    """Deduplicate cycles by account set, keeping the smallest. Duplicates only occur with five or more accounts."""
    all_cycles = cycles.find_cycles(_materialize_edges(spark, folder), depth)
    return _expand_path_columns(cycles.dedupe_cycles(all_cycles), depth, "hops")


def rank_cycles(spark: SparkSession, folder: str, depth: int = 4) -> DataFrame:
    """Rank the cycles in the order that netting at the given depth processes them."""
    ranked_cycles = cycles.rank_cycles(
        cycles.find_distinct_cycles(_materialize_edges(spark, folder), depth)
    )
    return _expand_path_columns(ranked_cycles, depth, "hops", "cycle_rank")


def cycle_bottlenecks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the maximum quantity that could be canceled from each triangle in isolation."""
    edges = _materialize_edges(spark, folder)
    return _expand_path_columns(
        cycles.compute_cycle_bottlenecks(cycles.find_cycles(edges), edges),
        DEFAULT_DEPTH,
        "bottleneck",
    )


def cycle_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the three- and four-account cycles per product, to help choose a search depth."""
    return cycles.count_cycles(_materialize_edges(spark, folder))


def drain_cycles(
    spark: SparkSession, folder: str, depth: int = DEFAULT_DEPTH
) -> DataFrame:
    """Return the edges remaining after cycle cancellation, the third netting pass."""
    return drain.drain_cycles(net_bilateral(spark, folder), depth)


def cycle_drain_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the triangles canceled in the third netting pass, with their step number and canceled quantity."""
    return _expand_path_columns(
        drain.build_cancellation_log(net_bilateral(spark, folder)),
        DEFAULT_DEPTH,
        "step_no",
        "drained",
    )


def drain_all_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the edges remaining after canceling cycles of every length."""
    return acyclic.cancel_all_cycles(net_bilateral(spark, folder))


def least_volume_netting(spark: SparkSession, folder: str) -> DataFrame:
    """Write the minimum-volume plan and return each product's volume before and after applying it."""
    edges = _materialize_edges(spark, folder)
    plan_table = Table(spark, new_temp_folder(spark, "least-volume"))
    plan_table.overwrite(least_volume.compute_min_volume_plan(edges))
    return least_volume.compare_volumes(edges, plan_table.read())


def netting_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sets of accounts that can be netted and settled independently (connected components)."""
    return components.find_netting_sets(net_bilateral(spark, folder))


def cycle_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return the groups of accounts with circular obligations (strongly connected components)."""
    return components.find_cycle_groups(net_bilateral(spark, folder))


def settlement_waves(spark: SparkSession, folder: str) -> DataFrame:
    """Return a topological settlement order in which accounts receive before they deliver."""
    return dependencies.compute_settlement_waves(net_bilateral(spark, folder))


def failure_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Return the downstream accounts affected if a product's largest net deliverer fails."""
    return dependencies.compute_failure_reach(net_bilateral(spark, folder))


def multilateral_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """Return direct transfers from each product's net deliverers to its net receivers."""
    return settlement.multilateral_settlement(
        book_balances(net_bilateral(spark, folder))
    )


def fewest_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Minimize the number of transfers (best effort) while preserving the ledger's balances."""
    return settlement.fewest_transfers(LedgerFolder(spark, folder).flows())
