"""Read input files into DataFrames and parse them in Arrow batches."""

import re
from collections.abc import Callable, Iterator
from itertools import pairwise
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerfold.errors import InvalidInputError
from ledgerfold.plans.settings import set_defaults
from ledgerfold.sources.filesystem import listed_files

# Spark's default file open cost of 4 MB would create a separate task for every few small files.
SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "16k"}

_MAX_BATCH_BYTES = 2 << 20
_ARROW_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(_MAX_BATCH_BYTES)
}


def parse_documents(
    files: DataFrame, input_column: str, parse: Callable[..., tuple], parsed_schema: str
) -> DataFrame:
    """Apply ``parse`` to each document, replacing ``input_column`` with the columns in ``parsed_schema`` (DDL).

    Workers hold several Arrow batches in memory, so batches are capped at 2 MB unless the session already sets a
    limit. Spark reads that setting at execution time, so it remains set on the session after this call.
    """
    set_defaults(files.sparkSession, _ARROW_BATCH_SETTINGS)
    passthrough = files.drop(input_column)
    schema = StructType(
        [*passthrough.schema, *StructType.fromDDL(parsed_schema)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_per_slice = 1 + batch.num_rows * _MAX_BATCH_BYTES // (batch.nbytes + 1)
            for start in range(0, batch.num_rows, rows_per_slice):
                *passthrough_columns, documents = batch.slice(
                    start, rows_per_slice
                ).columns
                parsed = (parse(document.as_py() or "") for document in documents)
                yield pa.record_batch(
                    [*passthrough_columns, *zip(*parsed)], schema=arrow_schema
                )

    return files.select(*passthrough.columns, input_column).mapInArrow(
        parse_batches, schema
    )


def normalize_file_uri(path_column: str = "_metadata.file_path") -> Column:
    """Normalize file URIs, since Spark returns both ``file:/x`` and ``file:///x``."""
    return regexp_replace(path_column, r"^(\w+):///", "$1:/")


def literal_path(uri: str) -> str:
    """Decode a URI and escape its glob characters so that Spark reads it as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def suffix_options(suffix: str) -> dict[str, str]:
    """Return reader options that recursively match files with the suffix, ignoring case."""
    suffix_glob = "".join(f"[{letter.lower()}{letter.upper()}]" for letter in suffix)
    return {"pathGlobFilter": f"*.{suffix_glob}", "recursiveFileLookup": "true"}


def read_files(spark: SparkSession, path: str | list[str], suffix: str) -> DataFrame:
    """Read ``(path, length, content)`` for each file with the suffix. ``path`` may be a file, directory or glob.

    Zero-byte files, which Spark's readers skip, are included so that they can be reported.
    """
    no_files_error = InvalidInputError(f"Expected .{suffix} files at {path}")
    try:
        scan = spark.read.format("binaryFile").load(path, **suffix_options(suffix))
    except AnalysisException as error:
        raise no_files_error from error
    uris = listed_files(scan)
    if not uris:
        raise no_files_error
    files = scan.select(normalize_file_uri().alias("path"), "length", "content")
    listing = spark.createDataFrame(pa.table({"uri": uris})).select(
        normalize_file_uri("uri").alias("path")
    )
    empty_files = listing.join(files, "path", "anti").selectExpr(
        "path", "0L AS length", "X'' AS content"
    )
    return files.unionByName(empty_files)


def read_delimited_records(
    spark: SparkSession, paths: list[str], separator: bytes, **options
) -> DataFrame:
    """Split files on ``separator`` and return each record's file path, block start offset and bytes."""
    records = spark.read.options(**options).text(paths, lineSep=separator.decode())
    return records.selectExpr(
        "_metadata.file_path", "_metadata.file_block_start", "binary(value)"
    )


def reassemble_chunks(
    batches: Iterator[pa.RecordBatch], separator: bytes
) -> Iterator[tuple[tuple, bytes]]:
    """Concatenate ``read_delimited_records`` output into chunks, prefixing each record with the separator.

    Yields ``((path, block), content)`` for each run of records from the same file block within a batch.
    """
    for batch in batches:
        *key_columns, records = batch.columns
        run_ends = (
            pc.run_end_encode(column).run_ends.to_pylist() for column in key_columns
        )
        for start, end in pairwise(sorted({0}.union(*run_ends))):
            joined = pc.binary_join(
                pa.ListArray.from_arrays([start, end], records), separator
            )
            yield tuple(
                column[start].as_py() for column in key_columns
            ), separator + joined[0].as_py()
