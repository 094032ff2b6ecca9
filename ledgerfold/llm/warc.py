"""Write indexed WARC archives and read records through the index.

An archive folder contains ``records/*.warc.gz`` and the Parquet table ``index``, which stores each record's file,
offset, length, URL and digest. Readers select rows from the index. The rows are sorted, nearby records are
coalesced into byte ranges, and only those ranges are fetched.

Tasks write the files directly, so the folder must be accessible to PyArrow on every executor. Each task
attempt uses unique file names, and only the successful attempt commits its rows to the index, so files
orphaned by a lost executor are never read.
"""

import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain, islice

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lag,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerfold.llm.batches import slice_batches
from ledgerfold.llm.corpus import deduplicate_by_id
from ledgerfold.llm.warc_records import RecordWriter, parse_record
from ledgerfold.plans.joins import null_safe_join
from ledgerfold.plans.workspace import materialize, scratch_scope
from ledgerfold.sources.filesystem import Location

INDEX_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string, "
    "file string, offset long, length long"
)
_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload binary"
)
_ROWS_PER_BATCH = 10_000


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Map each duplicate page of at least ``min_bytes`` to the largest page id with the same payload."""
    large_pages = pages.where(F.length("payload") >= min_bytes)
    digests = materialize(
        large_pages.select("page_id", unhex(sha2("payload", 256)).alias("digest"))
    )
    canonical_ids = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"))
    return (
        null_safe_join(digests, canonical_ids, ["digest"])
        .where("page_id != refers_to")
        .drop("digest")
    )


def coalesce_byte_ranges(
    index_rows: DataFrame, max_gap: int = 64 << 10, max_read: int = 4 << 20
) -> DataFrame:
    """Coalesce index rows into byte ranges: file, start, end, and the ``records`` (offset, length) in each.

    Records at most ``max_gap`` bytes apart are read together if they start in the same block of
    ``max_read`` bytes. Rows are repartitioned by file and block, so many tasks can read one large file.
    """
    block_keys = ["file", "stretch"]
    num_partitions = int(
        index_rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    records = index_rows.selectExpr(
        "file", "offset", "length", f"offset div {max_read} AS stretch"
    )
    offset_window = Window.partitionBy(*block_keys).orderBy("offset")
    end = col("offset") + col("length")
    starts_new_range = when(
        col("offset") - lag(end).over(offset_window) <= max_gap, 0
    ).otherwise(1)
    return (
        records.repartition(num_partitions, *block_keys)
        .withColumn("opens", starts_new_range)
        .withColumn("read", F.sum("opens").over(offset_window))
        .groupBy(*block_keys, "read")
        .agg(
            F.min("offset").alias("start"),
            F.max(end).alias("end"),
            sort_array(collect_set(struct("offset", "length"))).alias("records"),
        )
        .drop("stretch", "read")
    )


class WarcArchive:
    """An indexed WARC archive stored in a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._index = f"{folder}/index"
        self._records = (
            Location(spark, f"{folder}/records").uri().replace("s3a://", "s3://")
        )

    def write(
        self,
        pages: DataFrame,
        min_revisit_bytes: int = 1000,
        max_file_bytes: int = 1 << 30,
    ) -> None:
        """Write one record per page (page_id, url, html), plus the index. Fail if the archive already exists.

        Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes
        a response record and the others become revisit records. Null html is written as an empty payload. The index
        stores URLs unchanged; records store them percent-encoded, or ``about:blank`` if missing. Rows are
        deduplicated by id, keeping the greatest html and url. Rows with a null id are dropped, other columns are
        ignored, and empty input produces an empty index.
        """
        writer = RecordWriter(
            uuid.uuid4(), datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        records_uri = self._records
        schema = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))

        def write_files(rows: Iterator[tuple]) -> Iterator[tuple]:
            fs, folder = pyarrow.fs.FileSystem.from_uri(records_uri)
            for first_row in rows:
                fs.create_dir(folder)
                filename = f"{uuid.uuid4().hex}.warc.gz"
                with fs.open_output_stream(
                    f"{folder}/{filename}", compression=None, buffer_size=1 << 20
                ) as out:
                    offset = out.write(writer.opening(filename))
                    for page_id, url, payload, refers_to in chain([first_row], rows):
                        digest, record_type = hashlib.sha1(payload).digest(), (
                            "response" if refers_to is None else "revisit"
                        )
                        length = out.write(
                            writer.page(page_id, url, payload, digest, refers_to)
                        )
                        yield page_id, url, record_type, refers_to, digest.hex(), filename, offset, length
                        offset += length
                        if offset >= max_file_bytes:
                            break

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            entries = write_files(
                row
                for batch in slice_batches(batches, "payload")
                for row in zip(*batch.to_pydict().values())
            )
            while chunk := list(islice(entries, _ROWS_PER_BATCH)):
                yield pa.record_batch(list(zip(*chunk)), schema=schema)

        pages = pages.selectExpr(
            "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
        )
        pages = deduplicate_by_id(pages, "page_id", ("payload", "url"))
        with scratch_scope(self._spark):
            with_revisits = pages.join(
                materialize(_find_revisits(pages, min_revisit_bytes)), "page_id", "left"
            )
            with_revisits.mapInArrow(write_partition, INDEX_SCHEMA).write.parquet(
                self._index
            )

    def index(self) -> DataFrame:
        """Return the archive index, with one row per page."""
        return self._spark.read.schema(INDEX_SCHEMA).parquet(self._index)

    def read(self, index_rows: DataFrame, **range_options) -> DataFrame:
        """Read the page_id, url, record_type, refers_to and payload for each distinct row of ``index_rows``.

        A revisit gets the payload of its response, even if that was not selected. A corrupt record fails the job.
        """
        revisit_rows = index_rows.where("record_type = 'revisit'")
        referenced_rows = self.index().join(
            revisit_rows.selectExpr("refers_to AS page_id").distinct(),
            "page_id",
            "semi",
        )
        payloads = self._fetch(referenced_rows, range_options).selectExpr(
            "page_id AS refers_to", "payload"
        )
        revisits = (
            self._fetch(revisit_rows, range_options)
            .drop("payload")
            .join(payloads, "refers_to")
        )
        return self._fetch(
            index_rows.where("record_type = 'response'"), range_options
        ).unionByName(revisits)

    def _fetch(self, index_rows: DataFrame, range_options: dict[str, int]) -> DataFrame:
        records_uri = self._records
        schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, folder = pyarrow.fs.FileSystem.from_uri(records_uri)
            for byte_range in (
                batch.slice(i, 1).to_pylist()[0]
                for batch in batches
                for i in range(batch.num_rows)
            ):
                with fs.open_input_file(f"{folder}/{byte_range['file']}") as source:
                    content = memoryview(
                        source.read_at(
                            byte_range["end"] - byte_range["start"], byte_range["start"]
                        )
                    )
                members = (
                    content[record["offset"] - byte_range["start"] :][
                        : record["length"]
                    ]
                    for record in byte_range["records"]
                )
                yield pa.record_batch(
                    list(zip(*map(parse_record, members))), schema=schema
                )

        return coalesce_byte_ranges(index_rows, **range_options).mapInArrow(
            read_partition, _RECORD_SCHEMA
        )
