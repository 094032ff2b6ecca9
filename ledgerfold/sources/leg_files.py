"""Read XML leg files of any size from a file system.

A small file is parsed whole by one task. A large file is split into *parts* after ``</Transfer>`` tags, and the
parts are parsed in parallel. Each is wrapped in the file's *envelope* to form a standalone document: the prolog
(with its encoding and document type) and the root's start and end tags. If all of these documents are well-formed,
so is the file, and they contain exactly its legs.

A split inside a comment or a nested element makes the preceding part fail, so it is retried together with the next.
A file that still fails is either malformed or not splittable, and one task streams through it to determine which.
"""

import re
from collections.abc import Iterator
from itertools import groupby
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, expr, length, lit, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerfold.plans.settings import with_defaults
from ledgerfold.plans.workspace import materialize, materialize_with_count
from ledgerfold.schemas import ROW_TAG
from ledgerfold.sources.documents import (
    SMALL_FILE_SETTINGS,
    normalize_file_uri,
    literal_path,
    read_files,
    read_delimited_records,
    reassemble_chunks,
)
from ledgerfold.sources.leg_xml import (
    PARSED_SCHEMA,
    LegReader,
    parse_leg_files,
    with_validation_columns,
)
from ledgerfold.sources.parquet import is_bundle, read_bundle

SPLIT_ABOVE_BYTES = 16 << 20

_PART_BYTES = 1 << 19
_ROW_END_TAG = f"</{ROW_TAG}>".encode()

# Spark reads a file as delimited records and can be configured to skip oversized ones. Splitting on the row end tag
# gives the fewest records. A file with skipped records is reread and split on a byte that every element contains.
_SKIP_LONG_PIECES = {"mapreduce.input.linerecordreader.line.maxlength": 16 << 20}
_SLASH = b"/"

_START_TAG = re.compile(rb"""<([^\s>/]+)(?:[^"'>]|"[^"]*"|'[^']*')*>""")

# A part is identified by the file, the block that a task read and its index within the block.
_PART_KEY = ["file_id", "block", "part"]
_RAW_SCHEMA = "file_id string, block bigint, part int, opening binary, closing binary, content binary"
_PRECEDING_WINDOW = "OVER (PARTITION BY file_id ORDER BY block, part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def read_leg_files(
    spark: SparkSession, path: str | list[str], split_above: int = SPLIT_ABOVE_BYTES
) -> DataFrame:
    """Parse every ``.xml`` file at the path once and return the parsed files, with each file's URI as ``file_id``.

    ``split_above`` only affects parallelism, never the result. Files in a bundle are not split.
    """
    if is_bundle(path, "xml"):
        return materialize(
            parse_leg_files(read_bundle(spark, path).toDF("file_id", "xml_text"))
        )
    files = read_files(spark, path, "xml")
    small_files = files.where(f"length <= {split_above}").selectExpr(
        "path AS file_id", "content AS xml_text"
    )
    large_files = files.where(f"length > {split_above}").selectExpr(
        "path AS file_id", "length"
    )
    with with_defaults(spark, SMALL_FILE_SETTINGS):
        parsed, large_files = materialize(parse_leg_files(small_files)), materialize(
            large_files
        )
    for separator in (_ROW_END_TAG, _SLASH):
        if not (paths := [literal_path(row.file_id) for row in large_files.collect()]):
            break
        raw = materialize(_read_parts(spark, paths, separator), wide=True)
        envelopes = materialize(_file_envelopes(raw, large_files, separator))
        parsed = parsed.unionByName(
            _with_file_status(_parse_parts(_with_envelopes(raw, envelopes)))
        )
        large_files = large_files.join(envelopes, "file_id", "anti")
    return parsed


def _extract_envelope(start: bytes) -> tuple[bytes | None, bytes | None]:
    """Given a file's leading bytes, return everything through the root's start tag, and the matching end tag."""
    parser, tag_offsets = expat.ParserCreate(), []
    parser.StartElementHandler = lambda *_: tag_offsets.append(parser.CurrentByteIndex)
    try:
        parser.Parse(start)
    except (expat.ExpatError, LookupError, ValueError):
        return None, None
    root = tag_offsets and _START_TAG.match(start, tag_offsets[0])
    return (
        (start[: root.end()], b"</%s>" % root[1])
        if root and _ROW_END_TAG in start
        else (None, None)
    )


def _split_block(
    chunks: Iterator[bytes], separator: bytes, is_first_block: bool
) -> Iterator[bytes]:
    """Split a block into parts. The first ends as early as possible when it only completes the previous block."""
    buffer = bytearray()
    min_size = _PART_BYTES * is_first_block
    skip_bytes = len(separator) * is_first_block
    for chunk in chunks:
        buffer = buffer + chunk[skip_bytes:]
        skip_bytes = 0
        while (tag_offset := buffer.find(_ROW_END_TAG, min_size)) >= 0 or len(
            buffer
        ) > 4 * _PART_BYTES:
            end = tag_offset + len(_ROW_END_TAG) if tag_offset >= 0 else _PART_BYTES
            min_size = _PART_BYTES
            yield bytes(buffer[:end])
            del buffer[:end]
    head, end_tag, remainder = buffer.rpartition(_ROW_END_TAG)
    yield from map(bytes, [head + end_tag, remainder] if end_tag else [remainder])


def _read_parts(spark: SparkSession, paths: list[str], separator: bytes) -> DataFrame:
    """Return each part's ``content`` and size. A file's first part also includes the file's envelope."""
    schema = to_arrow_schema(StructType.fromDDL(_RAW_SCHEMA))

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (path, block), chunks in groupby(
            reassemble_chunks(batches, separator), lambda keyed_chunk: keyed_chunk[0]
        ):
            for part, content in enumerate(
                _split_block((chunk for _, chunk in chunks), separator, block == 0)
            ):
                values = (
                    path,
                    block,
                    part,
                    *(
                        _extract_envelope(content)
                        if block == part == 0
                        else (None, None)
                    ),
                    content,
                )
                yield pa.record_batch([[value] for value in values], schema=schema)

    raw = read_delimited_records(
        spark,
        paths,
        separator,
        **(_SKIP_LONG_PIECES if separator == _ROW_END_TAG else {}),
    ).mapInArrow(split_partition, _RAW_SCHEMA)
    return raw.withColumns(
        {"file_id": normalize_file_uri("file_id"), "bytes": length("content")}
    )


def _file_envelopes(raw: DataFrame, files: DataFrame, separator: bytes) -> DataFrame:
    """Return the envelope and the last part's position for each file that was read completely.

    The text reader drops a three-byte byte order mark, which is harmless, and a trailing separator.
    """
    file_summaries = raw.groupBy("file_id").agg(
        expr(
            "struct(max(opening) AS opening, max(closing) AS closing, max(struct(block, part)) AS last) AS file"
        ),
        F.sum("bytes").alias("bytes"),
    )
    dropped = when(expr("length - bytes IN (0, 3)"), b"")
    if separator == _SLASH:
        dropped = dropped.otherwise(_SLASH)
    return (
        file_summaries.join(files, "file_id")
        .select("file_id", "file", dropped.alias("dropped"))
        .dropna(subset="dropped")
    )


def _with_envelopes(raw: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Add the ``opening`` and ``closing`` bytes that make each part a standalone document."""
    return raw.join(envelopes, "file_id").selectExpr(
        *_PART_KEY,
        "if(block = 0 AND part = 0, X'', file.opening) AS opening",
        "content",
        "if(struct(block, part) = file.last, dropped, file.closing) AS closing",
    )


def _parse_parts(raw: DataFrame) -> DataFrame:
    """Parse each part, retry failed parts with their successors, then reparse in full any file that still fails."""
    documents = raw.select(
        *_PART_KEY, concat("opening", "content", "closing").alias("xml_text")
    )
    parts, error_count = materialize_with_count(
        parse_leg_files(documents), "error IS NOT NULL"
    )
    for run_id in (
        expr(f"count(if(error IS NULL, 1, NULL)) {_PRECEDING_WINDOW}"),
        lit(0),
    ):
        if not error_count:
            break
        runs = parts.select(*_PART_KEY, "error").withColumn("run", run_id)
        runs = runs.withColumn(
            "errors", count("error").over(Window.partitionBy("file_id", "run"))
        )
        retry_keys = materialize(runs.where("errors > 0").select(*_PART_KEY, "run"))
        reparsed, error_count = materialize_with_count(
            _parse_runs(raw.join(retry_keys, _PART_KEY)), "error IS NOT NULL"
        )
        parts = parts.join(retry_keys, _PART_KEY, "anti").unionByName(reparsed)
    return parts


def _parse_runs(raw: DataFrame) -> DataFrame:
    """Parse each ``run`` of consecutive parts as a single document, streaming one part at a time."""
    output_ddl = f"file_id string, block bigint, part int, {PARSED_SCHEMA}"
    schema = to_arrow_schema(StructType.fromDDL(output_ddl))

    def parse_run(parts: Iterator[dict]) -> Iterator[tuple]:
        reader, part = LegReader(), next(parts)
        reader.read(part["opening"] or b"")
        while part:
            next_part = next(parts, None)
            error, legs = reader.read(
                part["content"] + (b"" if next_part else part["closing"] or b""),
                not next_part,
            )
            yield *map(part.get, _PART_KEY), error, legs
            part = None if error else next_part

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(batch.num_rows)
        )
        for _, parts in groupby(rows, lambda row: (row["file_id"], row["run"])):
            yield from (
                pa.record_batch([[value] for value in values], schema=schema)
                for values in parse_run(parts)
            )

    return with_validation_columns(
        raw.repartition("file_id", "run")
        .sortWithinPartitions(*_PART_KEY)
        .mapInArrow(parse_partition, output_ddl)
    )


def _with_file_status(parts: DataFrame) -> DataFrame:
    """Return the parts that contain legs, with file-level validation results.

    A file that is malformed or has no legs yields one row. Each window partition holds only one narrow row
    per half megabyte of the file.
    """
    file_window = Window.partitionBy("file_id")
    error = F.max("error").over(file_window)

    def first_fault_in_file(column: str) -> Column:
        reindexed_fault = col(column).withField(
            "leg_index", expr(f"first_index + {column}.leg_index")
        )
        return when(error.isNull(), F.min(reindexed_fault).over(file_window)).alias(
            column
        )

    indexed_parts = parts.withColumn(
        "first_index", expr(f"int(nvl(sum(leg_count) {_PRECEDING_WINDOW}, 0))")
    )
    leg_count = when(error.isNull(), F.sum("leg_count").over(file_window))
    statuses = indexed_parts.select(
        *_PART_KEY,
        "first_index",
        when(leg_count > 0, col("leg_count") > 0)
        .otherwise(expr("block = 0 AND part = 0"))
        .alias("wanted"),
        error.alias("error"),
        leg_count.alias("leg_count"),
        first_fault_in_file("first_fault"),
        first_fault_in_file("first_blocker"),
    )
    output_parts = parts.select(*_PART_KEY, "legs").join(
        materialize(statuses.where("wanted")), _PART_KEY
    )
    return output_parts.withColumn("legs", expr("if(error IS NULL, legs, NULL)")).drop(
        "block", "part", "wanted"
    )
