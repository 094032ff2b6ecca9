"""Streaming jobs on the raw leg feed.

Transfers are tracked by built-in streaming aggregations. These partially aggregate the legs of a hot key before
the shuffle and keep one small state row for it, whereas a per-key Python handler would have to process every leg.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, min_by, unix_micros

from ledgerfold.functions.times import MICROS_PER_HOUR
from ledgerfold.jobs.incremental import IncrementalLedger
from ledgerfold.operators.accounts import resolve_transfer_accounts
from ledgerfold.operators.feed_checks import (
    QUALITY_COUNTS,
    add_quality_counts,
    hourly_quality,
)
from ledgerfold.operators.flows import PAIR, with_account_pair
from ledgerfold.operators.pairing import cast_quantity, first_of_side
from ledgerfold.plans.joins import null_safe_join
from ledgerfold.plans.workspace import materialize
from ledgerfold.schemas import BUY, FLOW_COLUMNS, SELL, TRANSFER_KEY, to_ddl
from ledgerfold.sources.store import HighWaterMark, KeyedTable, Table
from ledgerfold.streaming.job import StreamingJob

_PAIRED_SCHEMA = {
    "transfer_id": "string",
    "product_id": "string",
    "sell_leg_no": "bigint",
    "buy_leg_no": "bigint",
    "acc_from": "string",
    "acc_to": "string",
    "quantity": "double",
}
_ALERT_SCHEMA = {
    "transfer_id": "string",
    "product_id": "string",
    "opened_at": "timestamp",
    "missing_side": "string",
    "completed_late": "boolean",
}


class _PairingJob(StreamingJob):
    """Emits each transfer once, in the batch where its second side arrives. Legs must arrive in ``leg_no`` order."""

    def __init__(self, spark: SparkSession, path: str, accounts: DataFrame):
        """``accounts`` is the static portfolio-to-account mapping, with one row per portfolio."""
        super().__init__(spark, path)
        self.accounts = accounts
        self.completed = HighWaterMark(spark, f"{path}/completed")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        legs_by_transfer = cast_quantity(stream_df).groupBy(*TRANSFER_KEY)
        sides_df = legs_by_transfer.agg(
            first_of_side("struct(leg_no, portfolio_number)", SELL).alias("sell"),
            first_of_side("struct(leg_no, portfolio_number)", BUY).alias("buy"),
            min_by("quantity", "leg_no").alias("quantity"),
        )
        return sides_df.filter("sell IS NOT NULL AND buy IS NOT NULL").selectExpr(
            *TRANSFER_KEY,
            "sell.leg_no AS sell_leg_no",
            "buy.leg_no AS buy_leg_no",
            "sell.portfolio_number AS portfolio_from",
            "buy.portfolio_number AS portfolio_to",
            "quantity",
        )

    def _new_transfers(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Advance the high-water mark and return the transfers completed by a leg above its previous value.

        The account mapping is joined here rather than in the stream, where a skewed portfolio key could not be split.
        """
        completing_leg_expr = "greatest(sell_leg_no, buy_leg_no)"
        last_leg_no, _ = self.completed.advance(batch_df, completing_leg_expr, batch_id)
        new_df = (
            batch_df
            if last_leg_no is None
            else batch_df.filter(expr(completing_leg_expr) > last_leg_no)
        )
        return resolve_transfer_accounts(new_df, self.accounts).select(*_PAIRED_SCHEMA)


class LegPairing(_PairingJob):
    """Appends each transfer to a table as soon as both of its sides have arrived."""

    def __init__(self, spark: SparkSession, path: str, accounts: DataFrame):
        super().__init__(spark, path, accounts)
        self.transfers = Table(spark, f"{path}/transfers", to_ddl(_PAIRED_SCHEMA))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.transfers.append(self._new_transfers(batch_df, batch_id), batch_id)

    def read(self) -> DataFrame:
        return self.transfers.read()


class LiveObligations(_PairingJob):
    """Maintains bilaterally netted obligations. Each batch rewrites only the affected account pairs."""

    def __init__(self, spark: SparkSession, path: str, accounts: DataFrame):
        super().__init__(spark, path, accounts)
        self.ledger = IncrementalLedger(
            spark, path, dict.fromkeys(["product_id", *PAIR], "string"), depth=2
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.ledger.apply(
            with_account_pair(self._new_transfers(batch_df, batch_id)), batch_id
        )

    def read(self) -> DataFrame:
        return self.ledger.read().select(*FLOW_COLUMNS)


class OverdueAlerts(StreamingJob):
    """Maintains an alert for each transfer whose second side is not booked within ``hours_allowed`` of the first.

    The current event time is the latest booking timestamp seen. ``waiting`` holds incomplete transfers that are
    not yet overdue. It is bounded by the allowed window and is the only table scanned as event time advances.
    A late-arriving leg marks its alert as completed, or retracts it if the leg was booked within the deadline.
    """

    def __init__(self, spark: SparkSession, path: str, hours_allowed: int = 24):
        super().__init__(spark, path)
        self.allowed = hours_allowed * MICROS_PER_HOUR
        self.clock = HighWaterMark(spark, f"{path}/clock")
        self.waiting = Table(spark, f"{path}/waiting", to_ddl(_ALERT_SCHEMA))
        self.alerts = KeyedTable(
            spark, f"{path}/alerts", to_ddl(_ALERT_SCHEMA), TRANSFER_KEY
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.filter(
            f"transfer_id IS NOT NULL AND booked_at IS NOT NULL AND side IN ('{SELL}', '{BUY}')"
        )
        transfers_df = valid_df.groupBy(*TRANSFER_KEY).agg(
            expr(f"min(if(side = '{SELL}', unix_micros(booked_at), NULL)) AS sold"),
            expr(f"min(if(side = '{BUY}', unix_micros(booked_at), NULL)) AS bought"),
            expr("max(unix_micros(booked_at)) AS latest"),
        )
        missing_side_expr = f"""CASE
            WHEN sold IS NULL OR sold - bought > {self.allowed} THEN '{SELL}'
            WHEN bought IS NULL OR bought - sold > {self.allowed} THEN '{BUY}'
        END"""
        return transfers_df.selectExpr(
            *TRANSFER_KEY,
            "timestamp_micros(least(sold, bought)) AS opened_at",
            f"{missing_side_expr} AS missing_side",
            "sold IS NOT NULL AND bought IS NOT NULL AS completed_late",
            "latest",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_time, current_time = self.clock.advance(batch_df, "latest", batch_id)
        deadline = unix_micros("opened_at") + self.allowed
        unchanged_df = null_safe_join(
            self.waiting.read(), batch_df, TRANSFER_KEY, "anti"
        )
        candidates_df = materialize(
            unchanged_df.unionByName(
                batch_df.filter("missing_side IS NOT NULL").select(*_ALERT_SCHEMA)
            )
        )

        # Only a transfer whose deadline had already passed can have an alert to retract, so skip reading the alerts.
        retracted_df = batch_df.filter("missing_side IS NULL").filter(
            deadline < previous_time
        )
        self.alerts.upsert(
            candidates_df.filter(deadline < current_time), batch_id, clear=retracted_df
        )
        self.waiting.overwrite(candidates_df.filter(deadline >= current_time), batch_id)

    def read(self) -> DataFrame:
        return self.alerts.read()


class FeedQuality(StreamingJob):
    """Maintains hourly leg and error counts. Hours have low cardinality, so the stored table is the only state."""

    def __init__(self, spark: SparkSession, path: str, accounts: DataFrame):
        super().__init__(spark, path)
        self.accounts = accounts
        schema = to_ddl(
            {"hour_start": "timestamp", **dict.fromkeys(QUALITY_COUNTS, "bigint")}
        )
        self.hours = Table(spark, f"{path}/hours", schema)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        counts_df = hourly_quality(batch_df, self.accounts).unionByName(
            self.hours.read()
        )
        self.hours.overwrite(add_quality_counts(counts_df), batch_id)

    def read(self) -> DataFrame:
        return self.hours.read()
