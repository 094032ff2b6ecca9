"""Tests for streaming jobs across micro-batches, including recovery from mid-batch failures."""

import re
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from ledgerfold import schemas
from ledgerfold.sources.filesystem import Location
from ledgerfold.streaming.backfill import split_into_batches, read_landing_folder
from ledgerfold.streaming.files import InboxIngestion, LegFileIngestion
from ledgerfold.streaming.flows import DailyNetting, LiveBalances
from ledgerfold.streaming.legs import (
    FeedQuality,
    LegPairing,
    LiveObligations,
    OverdueAlerts,
)
from tests.odd_ledger import legs_to_xml
from tests.support import (
    assert_same_rows,
    timestamp_at,
    parse_flows,
    collect_rows,
    stop,
    create_df,
)

ONE_LEG_XML = legs_to_xml(
    [dict(zip(schemas.LEG_COLUMNS, ["P", "F1", "BUY", "t", "5"]))]
)


class BatchFeeder:
    """Feeds batches to a streaming job, restarting it from the same checkpoint for each batch."""

    def __init__(self, spark, base_dir, columns, job_type, *job_args):
        self.spark = spark
        self.columns = columns
        self.landing = f"{base_dir}/landing"
        self.new_job = lambda: job_type(spark, f"{base_dir}/job", *job_args)
        self.leg_numbers = count(1)

    def send(self, rows, stop_at=None):
        """Process ``rows`` as one batch and return the job's output.

        If ``stop_at`` is set, inject a failure into the first attempt and then retry. Pass a table
        name to fail on that table's commit, or "stored" to fail after all writes complete.
        """
        create_df(self.spark, self.columns, rows).write.parquet(
            self.landing, mode="append"
        )
        if stop_at:
            failing_job = self.new_job()
            if stop_at == "stored":
                original_store = failing_job.store
                failing_job.store = lambda *batch_args: stop(
                    original_store(*batch_args)
                )
            else:
                getattr(failing_job, stop_at).commits.publish = stop
            with pytest.raises(StreamingQueryException):
                self._run(failing_job)
        return self._run(self.new_job()).read()

    def send_legs(self, text, stop_at=None):
        """Parse and send comma-separated legs like ``"t1 SELL F1 5 0"``; the last field is the booking hour."""
        legs = (leg.split() for leg in text.split(","))
        rows = [
            (
                next(self.leg_numbers),
                "P",
                portfolio,
                side,
                transfer_id,
                quantity,
                timestamp_at(hours=int(hour)),
            )
            for transfer_id, side, portfolio, quantity, hour in legs
        ]
        return self.send(rows, stop_at)

    def _run(self, job):
        job.start(
            read_landing_folder(self.spark, self.landing, schemas.to_ddl(self.columns))
        ).awaitTermination()
        return job


@pytest.fixture
def accounts(spark):
    return create_df(
        spark,
        "portfolio_number string, account string",
        [("F1", "A"), ("F2", "B"), ("F3", "C")],
    )


def test_batches_are_ordered_and_preserve_all_rows(spark):
    values = [None, *[1] * 50, *range(2, 60)]
    batches = split_into_batches(
        create_df(spark, "n bigint", [(value,) for value in values]), "n", 5
    )
    assert [
        value
        for batch_df in batches
        for (value,) in collect_rows(batch_df.orderBy("n"))
    ] == values


def test_transfer_is_emitted_once_when_second_leg_arrives(spark, tmp_path, accounts):
    feeder = BatchFeeder(spark, tmp_path, schemas.LEGS_SCHEMA, LegPairing, accounts)
    assert feeder.send_legs("t1 HOLD F3 7 0, t1 BUY F2 5 0, t2 SELL F9 1 0").isEmpty()
    first_transfer = ("t1", "P", 4, 2, "A", "B", 7.0)
    assert_same_rows(
        feeder.send_legs("t1 SELL F1 5 900", stop_at="stored"), [first_transfer]
    )
    transfers_df = feeder.send_legs(
        "t1 SELL F3 5 0, t2 SELL F1 1 0, t2 BUY F2 1 0", stop_at="transfers"
    )
    assert_same_rows(transfers_df, [first_transfer, ("t2", "P", 3, 7, None, "B", 1.0)])


@pytest.mark.parametrize("job_type", [LegPairing, LiveObligations])
def test_duplicate_leg_is_ignored_after_clock_moves_backward(
    spark, tmp_path, accounts, job_type
):
    feeder = BatchFeeder(spark, tmp_path, schemas.LEGS_SCHEMA, job_type, accounts)
    feeder.send_legs("t1 SELL F1 5 0, t1 BUY F2 5 0, t2 SELL F1 2 0")
    # Move the first batch's checkpoint timestamp one day ahead so the clock appears to go backward.
    offset_file = Location(spark, f"{tmp_path}/job/checkpoint/offsets/0")
    timestamp_pattern = re.compile(rb'(?<="batchTimestampMs":)\d+')
    updated_content, match_count = timestamp_pattern.subn(
        lambda match: b"%d" % (int(match[0]) + 86_400_000), offset_file.read()
    )
    assert match_count == 1
    offset_file.write(updated_content, overwrite=True)
    result_df = feeder.send_legs("t1 BUY F2 5 0, t2 BUY F3 2 0")
    assert_same_rows(
        result_df.select(*schemas.FLOW_COLUMNS), parse_flows("A>B 5, A>C 2")
    )


def test_obligations_are_inserted_reversed_and_deleted(spark, tmp_path, accounts):
    feeder = BatchFeeder(
        spark, tmp_path, schemas.LEGS_SCHEMA, LiveObligations, accounts
    )
    initial_df = feeder.send_legs(
        "t1 SELL F1 5 0, t1 BUY F2 5 0, t2 SELL F2 8 0, t3 SELL F1 -2 0, t3 BUY F3 -2 0"
    )
    assert_same_rows(initial_df, parse_flows("A>B 5"))
    assert_same_rows(
        feeder.send_legs("t2 BUY F1 8 0, t1 BUY F2 5 0", stop_at="stored"),
        parse_flows("B>A 3"),
    )
    final_df = feeder.send_legs(
        "t4 SELL F1 3 0, t4 BUY F2 3 0, t5 SELL F1 6 0, t5 BUY F3 6 0"
    )
    assert_same_rows(final_df, parse_flows("A>C 4"))


def test_default_session_uses_rocksdb_and_writes_no_tombstones_for_new_pairs(
    spark, tmp_path
):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    default_session = spark.newSession()
    default_session.conf.unset(provider_key)
    accounts_df = create_df(
        default_session,
        "portfolio_number string, account string",
        [("F1", "A"), ("F2", "B")],
    )
    feeder = BatchFeeder(
        default_session, tmp_path, schemas.LEGS_SCHEMA, LiveObligations, accounts_df
    )
    assert_same_rows(
        feeder.send_legs("t1 SELL F1 5 0, t1 BUY F2 5 0, t2 SELL F2 5 0"),
        parse_flows("A>B 5"),
    )
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "job/checkpoint/offsets/0").read_text()
    )
    assert default_session.conf.get(provider_key, None) is None
    assert (
        default_session.read.parquet(
            *feeder.new_job().ledger.transfers.commits.current()
        ).count()
        == 1
    )
    assert feeder.send_legs("t2 BUY F1 5 0").isEmpty()


def test_alerts_are_raised_updated_and_retracted(spark, tmp_path):
    feeder = BatchFeeder(spark, tmp_path, schemas.LEGS_SCHEMA, OverdueAlerts)
    assert feeder.send_legs(
        "a SELL F1 1 0, b BUY F1 1 0, c SELL F1 1 24, c BUY F2 1 24"
    ).isEmpty()
    alerts_df = feeder.send_legs("d SELL F1 1 30", stop_at="alerts")
    assert_same_rows(
        alerts_df,
        [
            ("a", "P", timestamp_at(hours=0), "BUY", False),
            ("b", "P", timestamp_at(hours=0), "SELL", False),
        ],
    )
    updated_alerts_df = feeder.send_legs(
        "a BUY F2 1 25, b SELL F2 1 24, c SELL F1 1 -1", stop_at="alerts"
    )
    assert_same_rows(
        updated_alerts_df,
        [
            ("a", "P", timestamp_at(hours=0), "BUY", True),
            ("c", "P", timestamp_at(hours=-1), "BUY", True),
        ],
    )
    assert len(collect_rows(feeder.send_legs("e SELL F1 1 60", stop_at="waiting"))) == 3
    assert_same_rows(feeder.new_job().waiting.read().select("transfer_id"), [("e",)])


def test_quality_counts_are_idempotent_on_batch_replay(spark, tmp_path, accounts):
    feeder = BatchFeeder(spark, tmp_path, schemas.LEGS_SCHEMA, FeedQuality, accounts)
    feeder.send_legs("a SELL F1 1 0, a HOLD F9 1 1")
    counts_df = feeder.send_legs("b SELL F1 many 0", stop_at="stored")
    assert_same_rows(
        counts_df,
        [
            (timestamp_at(hours=0), 2, 0, 0, 1, 0),
            (timestamp_at(hours=1), 1, 0, 1, 0, 1),
        ],
    )


def test_balances_are_idempotent_on_batch_replay(spark, tmp_path):
    feeder = BatchFeeder(spark, tmp_path, schemas.FLOWS_SCHEMA, LiveBalances)
    feeder.send(parse_flows("A>B 5, C>C 1"))
    feeder.send(parse_flows("B>A 2"), stop_at="stored")
    assert_same_rows(
        feeder.send(parse_flows("B>A 3")),
        [("P", "A", 0.0, 3), ("P", "B", 0.0, 3), ("P", "C", 0.0, 1)],
    )


def test_late_arriving_flow_updates_netting_for_its_booking_date(spark, tmp_path):
    def parse_dated_flows(text, booked_at):
        return [(*flow, booked_at) for flow in parse_flows(text)]

    feeder = BatchFeeder(spark, tmp_path, schemas.DATED_FLOWS_SCHEMA, DailyNetting)
    feeder.send(
        parse_dated_flows("A>B 5, B>C 5", timestamp_at(days=0))
        + parse_dated_flows("C>A 5", timestamp_at(days=9))
    )
    daily_df = feeder.send(
        parse_dated_flows("C>A 6", timestamp_at(hours=23))
        + parse_dated_flows("A>B 1", None),
        stop_at="stored",
    )
    assert_same_rows(
        daily_df,
        [
            (timestamp_at(days=0).date(), "P", "C", "A", 1.0),
            (timestamp_at(days=9).date(), "P", "C", "A", 5.0),
        ],
    )
    assert_same_rows(feeder.new_job().undated.read(), parse_flows("A>B 1"))


def test_files_are_ingested_or_quarantined_exactly_once(spark, tmp_path):
    feeder = BatchFeeder(spark, tmp_path, schemas.LEG_FILES_SCHEMA, LegFileIngestion)
    feeder.send([(1, None, ONE_LEG_XML)])
    # The truncated file is synthetic test data.
    legs_df = feeder.send(
        [(2, None, ONE_LEG_XML[:-5]), (3, None, ONE_LEG_XML)], stop_at="legs"
    )
    assert_same_rows(
        legs_df, [(file_id, 0, "P", "F1", "BUY", "t", 5.0) for file_id in (1, 3)]
    )
    assert_same_rows(
        feeder.new_job().quarantine.read(), [(2, "xml_malformed", None, None)]
    )


def test_inbox_files_of_any_size_are_ingested_or_quarantined_on_arrival(
    spark, tmp_path
):
    (tmp_path / "in").mkdir()
    job = InboxIngestion(
        spark, f"{tmp_path}/job", f"{tmp_path}/in", split_above=len(ONE_LEG_XML)
    )
    large_xml = legs_to_xml(
        [dict(zip(schemas.LEG_COLUMNS, ["P", "F1", "BUY", "t", "5"]))] * 10_000
    )
    for new_files in (
        {"a.xml": ONE_LEG_XML, "e.xml": ""},
        {"f.xml": ""},
        {"[1] b.XML": ONE_LEG_XML, "c.xml": large_xml},
    ):
        for name, text in new_files.items():
            (tmp_path / "in" / name).write_text(text)
        job.watch().awaitTermination()
    ingested = sorted(
        (file[-5:], index) for file, index, *_ in collect_rows(job.read())
    )
    assert ingested == [
        ("a.xml", 0),
        ("b.XML", 0),
        *(("c.xml", index) for index in range(10_000)),
    ]
    quarantined = sorted(
        (file[-5:], error_code)
        for file, error_code, *_ in collect_rows(job.quarantine.read())
    )
    assert quarantined == [("e.xml", "xml_malformed"), ("f.xml", "xml_malformed")]
