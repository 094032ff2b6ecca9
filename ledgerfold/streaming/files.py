"""Streaming ingestion of delivered XML files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerfold.operators.file_checks import VALID_LEG_FILE, find_leg_file_faults
from ledgerfold.operators.pairing import cast_quantity
from ledgerfold.plans.workspace import materialize
from ledgerfold.sources.documents import (
    normalize_file_uri,
    literal_path,
    read_files,
    suffix_options,
)
from ledgerfold.sources.leg_files import SPLIT_ABOVE_BYTES, read_leg_files
from ledgerfold.sources.leg_xml import parse_leg_files, raw_legs
from ledgerfold.sources.store import Table
from ledgerfold.streaming.job import StreamingJob

_LEGS_SCHEMA = """leg_index int, product_id string, portfolio_number string, side string,
    transfer_id string, quantity double"""
_FAULTS_SCHEMA = "fault string, leg_index int, field string"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class LegFileIngestion(StreamingJob):
    """Appends the legs of valid ``(file_id, xml_text)`` rows and quarantines invalid files with their first fault."""

    def __init__(self, spark: SparkSession, path: str, id_type: str = "bigint"):
        """``id_type`` is the SQL data type of ``file_id``."""
        super().__init__(spark, path)
        self.legs = Table(spark, f"{path}/legs", f"file_id {id_type}, {_LEGS_SCHEMA}")
        self.quarantine = Table(
            spark, f"{path}/quarantine", f"file_id {id_type}, {_FAULTS_SCHEMA}"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return parse_leg_files(stream.select("file_id", "xml_text")).drop(
            "first_blocker"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.append(
            find_leg_file_faults(batch_df).filter("fault IS NOT NULL"), batch_id
        )
        self.legs.append(
            cast_quantity(raw_legs(batch_df.filter(VALID_LEG_FILE))), batch_id
        )

    def read(self) -> DataFrame:
        return self.legs.read()


class InboxIngestion(LegFileIngestion):
    """Ingests ``.xml`` files as they arrive in a folder, identified by URI. Uses the same reader as the batch job.

    The stream contains only file names, so that a large file can be parsed in parallel.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        inbox: str,
        split_above: int = SPLIT_ABOVE_BYTES,
    ):
        super().__init__(spark, path, id_type="string")
        self.inbox = inbox
        self.split_above = split_above

    def watch(self, files_per_batch: int = 10_000, **trigger) -> StreamingQuery:
        """Start the streaming query with the inbox as its source."""
        reader = self.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        file_stream = reader.load(
            self.inbox, maxFilesPerTrigger=files_per_batch, **suffix_options("xml")
        )
        return self.start(
            file_stream.select(normalize_file_uri().alias("file_id")), **trigger
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # A zero-byte file triggers a micro-batch but produces no row in it.
        empty_files = read_files(self.spark, self.inbox, "xml").filter("length = 0")
        empty_files = empty_files.selectExpr("path AS file_id", "'' AS xml_text")
        parsed = materialize(
            parse_leg_files(empty_files.join(self.quarantine.read(), "file_id", "anti"))
        )
        if paths := [literal_path(row.file_id) for row in batch_df.collect()]:
            parsed = parsed.unionByName(
                read_leg_files(self.spark, paths, self.split_above)
            )
        super().store(parsed, batch_id)
