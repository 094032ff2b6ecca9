"""Queries that net the ledger of paired flows, one pass at a time or end to end."""

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.jobs.ledgers import net_ledger
from ledgerfold.operators import flows, netting
from ledgerfold.plans.workspace import new_temp_folder
from ledgerfold.queries.legs import feed_flows, pair_legs
from ledgerfold.sources import transfer_xml
from ledgerfold.sources.parquet import LedgerFolder


def read_flows_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Read the four flow columns of the paired flows table, raising an error if any is missing."""
    return LedgerFolder(spark, folder).flows()


def concat_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Union the leg feed's transfers and the paired flows into one ledger."""
    return flows.concat_flows(
        feed_flows(spark, folder), read_flows_parquet(spark, folder)
    )


def stamp_batch_id(spark: SparkSession, folder: str) -> DataFrame:
    """Assign the same new transfer ID to every flow in the ledger."""
    return flows.stamp_batch_id(read_flows_parquet(spark, folder))


def write_transfers_xml(spark: SparkSession, folder: str) -> DataFrame:
    """Export the unnetted ledger as XML and read it back, treating empty strings as null."""
    output_path = new_temp_folder(spark, "export")
    transfer_xml.write_transfers_xml(stamp_batch_id(spark, folder), output_path)
    return transfer_xml.read_transfers_xml(spark, output_path, empty_as_null=True)


def drop_self_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Keep only flows between two distinct, non-null accounts."""
    return flows.drop_self_transfers(read_flows_parquet(spark, folder))


def drop_dust(spark: SparkSession, folder: str) -> DataFrame:
    """Keep only flows whose quantity exceeds ``EPSILON`` and is not NaN."""
    return flows.drop_negligible(read_flows_parquet(spark, folder))


def aggregate_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the ledger to one flow per product and directed route (the first netting pass)."""
    return flows.aggregate_routes(read_flows_parquet(spark, folder))


def dropped_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the routes dropped by the first netting pass, with the reason for each."""
    return flows.dropped_routes(read_flows_parquet(spark, folder))


def signed_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Key the aggregated routes by account pair, encoding direction in the quantity's sign."""
    return flows.signed_pairs(aggregate_routes(spark, folder))


def orient_net_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each account pair's signed net quantity to a directed flow."""
    net_quantities = flows.net_pair_quantities(aggregate_routes(spark, folder))
    return flows.orient_net_flows(flows.drop_negligible(net_quantities, signed=True))


def net_bilateral(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's remaining obligations after bilateral netting (the second pass)."""
    return flows.net_bilateral(read_flows_parquet(spark, folder))


def net_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Run all three netting passes, audit the result against the input and log the outcome."""
    return net_ledger(spark, LedgerFolder(spark, folder).flows_path).transfers


def net_transfers_reproducible(spark: SparkSession, folder: str) -> DataFrame:
    """Run all three netting passes without the audit. The output rows are deterministic."""
    return netting.net_transfers(read_flows_parquet(spark, folder))


def net_transfers_deep(spark: SparkSession, folder: str, depth: int = 4) -> DataFrame:
    """Net the ledger, canceling cycles of up to ``depth`` accounts."""
    return netting.net_transfers(read_flows_parquet(spark, folder), depth)


def net_product(
    spark: SparkSession, folder: str, product: str | None = None
) -> DataFrame:
    """Net the transfers of a single product, by default the one with the most flows."""
    ledger = read_flows_parquet(spark, folder).filter("product_id IS NOT NULL")
    return netting.net_product(
        ledger, netting.busiest_product(ledger) if product is None else product
    )


def net_combined_ledgers(spark: SparkSession, folder: str) -> DataFrame:
    """Net the leg feed and the paired flows together so that they can offset each other."""
    return netting.net_transfers(concat_flows(spark, folder))


def netting_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Net the ledger and return summary metrics."""
    ledger = read_flows_parquet(spark, folder)
    return netting.netting_summary(ledger, netting.net_transfers(ledger))


def netting_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Return flow counts and volumes per product after each netting pass."""
    return netting.netting_efficiency(read_flows_parquet(spark, folder))


def transfer_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the netting outcome of each transfer in the leg feed."""
    return netting.transfer_lineage(pair_legs(spark, folder))


def top_exposures(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's three largest obligations after bilateral netting."""
    return netting.top_exposures(net_bilateral(spark, folder))
