"""Streaming jobs on transfers that are already paired."""

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.functions.times import utc_date
from ledgerfold.jobs.incremental import IncrementalLedger
from ledgerfold.operators.balances import POSITION, balance_activity
from ledgerfold.schemas import DEFAULT_DEPTH, FLOW_COLUMNS, FLOWS_SCHEMA, to_ddl
from ledgerfold.sources.store import KeyedTable, Table
from ledgerfold.streaming.job import StreamingJob


class LiveBalances(StreamingJob):
    """Maintains the net position and flow count per account and product. Each batch upserts only changed rows."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = "product_id string, account string, net_balance double, flows bigint"
        self.balances = KeyedTable(spark, f"{path}/balances", schema, POSITION)

    def transform(self, stream: DataFrame) -> DataFrame:
        return balance_activity(stream)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.balances.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.balances.read()


class DailyNetting(StreamingJob):
    """Nets each UTC day independently.

    A late-arriving flow restates its product for its booking date. Undated flows go to a separate table.
    """

    def __init__(self, spark: SparkSession, path: str, depth: int = DEFAULT_DEPTH):
        super().__init__(spark, path)
        self.ledger = IncrementalLedger(
            spark, path, {"booked_on": "date", "product_id": "string"}, depth
        )
        self.undated = Table(spark, f"{path}/undated", to_ddl(FLOWS_SCHEMA))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.undated.append(
            batch_df.filter("booked_at IS NULL").select(*FLOW_COLUMNS), batch_id
        )
        self.ledger.apply(
            batch_df.filter("booked_at IS NOT NULL").withColumn(
                "booked_on", utc_date("booked_at")
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.ledger.read()
