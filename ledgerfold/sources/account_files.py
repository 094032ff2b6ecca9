"""Read JSON account map files of any size.

Small files are parsed whole by a single task. Large files are read in parallel as *chunks* that start at commas.
Running totals of the quote and bracket counts give each chunk's initial parser state (inside a string or not, and
nesting depth), which is used to find its first top-level comma. The file is split at those commas into *parts*, which
are parsed as standalone documents. The file is well-formed if and only if every part is.
"""

import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, length, max_by, struct

from ledgerfold.plans.settings import with_defaults
from ledgerfold.plans.workspace import materialize
from ledgerfold.sources.account_json import is_bad_entry, parse_account_files
from ledgerfold.sources.documents import (
    SMALL_FILE_SETTINGS,
    normalize_file_uri,
    literal_path,
    parse_documents,
    read_files,
    read_delimited_records,
    reassemble_chunks,
)
from ledgerfold.sources.parquet import is_bundle, read_bundle

SPLIT_ABOVE_BYTES = 16 << 20

_ESCAPE = re.compile(rb"\\.", re.DOTALL)
_STRUCTURAL_TOKEN = re.compile(rb'\\.|["{}\[\],]', re.DOTALL)

_FILE_KEY = "account_file_id"
_CHUNK_SCHEMA = (
    "path string, block bigint, number bigint, content binary, "
    "quotes bigint, outside bigint, inside bigint, opens_array boolean"
)

# Each window partition covers one file and holds only one small row per Arrow batch.
_PRECEDING_WINDOW = f"OVER (PARTITION BY {_FILE_KEY} ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
_FILE_WINDOW = f"OVER (PARTITION BY {_FILE_KEY})"


def read_account_files(
    spark: SparkSession, path: str, split_above: int = SPLIT_ABOVE_BYTES
) -> DataFrame:
    """Parse each ``.json`` file at ``path`` once and return parsed maps, with the file URI as ``account_file_id``.

    ``split_above`` only affects read parallelism, never the result. Bundled files are always parsed whole.
    """
    if is_bundle(path, "json"):
        return materialize(
            parse_account_files(read_bundle(spark, path).toDF(_FILE_KEY, "json_text"))
        )
    files = read_files(spark, path, "json").withColumnsRenamed(
        {"path": _FILE_KEY, "content": "json_text"}
    )
    with with_defaults(spark, SMALL_FILE_SETTINGS):
        parsed_maps = materialize(
            parse_account_files(files.filter(f"length <= {split_above}").drop("length"))
        )
        large_files = materialize(
            files.filter(f"length > {split_above}").drop("json_text")
        )
    if not (paths := [literal_path(row[_FILE_KEY]) for row in large_files.collect()]):
        return parsed_maps
    chunks = materialize(_read_chunks(spark, paths), wide=True)
    boundaries = materialize(
        _find_boundaries(chunks, materialize(_starting_states(chunks, large_files)))
    )
    parts = materialize(parse_account_files(_build_json_parts(chunks, boundaries)))
    return parsed_maps.unionByName(_merge_parsed_parts(parts, large_files))


def _depth_change(unquoted: bytes) -> int:
    return sum(map(unquoted.count, b"{[")) - sum(map(unquoted.count, b"}]"))


def _read_chunks(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read chunks, each with its quote count and its depth change if it starts ``outside`` or ``inside`` a string."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (path, block), block_chunks in groupby(
            reassemble_chunks(batches, b","), lambda stretch: stretch[0]
        ):
            for index, (_, content) in enumerate(block_chunks):
                content = content[1:] if block == index == 0 else content
                spans = _ESCAPE.sub(b"", content).split(b'"')
                row = {
                    "path": path,
                    "block": block,
                    "number": index,
                    "content": content,
                    "quotes": len(spans) - 1,
                }
                row |= {
                    "outside": _depth_change(b"".join(spans[::2])),
                    "inside": _depth_change(b"".join(spans[1::2])),
                }
                yield pa.RecordBatch.from_pylist(
                    [row | {"opens_array": content.lstrip().startswith(b"[")}]
                )

    metadata = {
        _FILE_KEY: normalize_file_uri("path"),
        "place": struct("block", "number"),
        "bytes": length("content"),
    }
    return (
        read_delimited_records(spark, paths, b",")
        .mapInArrow(scan_batches, _CHUNK_SCHEMA)
        .withColumns(metadata)
    )


def _starting_states(chunks: DataFrame, files: DataFrame) -> DataFrame:
    """Compute each chunk's initial parser state (``in_string`` and ``depth``), dropping clearly malformed files.

    A file is dropped if it has an unterminated string, unbalanced brackets or a byte count mismatch. A mismatch occurs
    when the text reader strips a byte order mark or a trailing comma.
    """
    flagged = chunks.join(files, _FILE_KEY).selectExpr(
        "*", f"nvl(sum(quotes) {_PRECEDING_WINDOW}, 0) % 2 = 1 AS in_string"
    )
    depth_sum = "sum(if(in_string, inside, outside))"
    states = flagged.selectExpr(
        _FILE_KEY,
        "place",
        "in_string",
        f"nvl({depth_sum} {_PRECEDING_WINDOW}, 0) AS depth",
        f"max(opens_array) {_FILE_WINDOW} AS is_array",
        f"sum(quotes) {_FILE_WINDOW} % 2 = 0 AND {depth_sum} {_FILE_WINDOW} = 0 AND sum(bytes) {_FILE_WINDOW} = length AS balanced",
    )
    return states.filter("balanced").drop("balanced")


def _find_first_boundary(stretch: dict) -> tuple[int | None]:
    in_string = stretch["in_string"]
    depth = stretch["depth"]
    for token in _STRUCTURAL_TOKEN.finditer(stretch["content"]):
        if token[0] == b'"':
            in_string = not in_string
        elif not in_string:
            if token[0] == b"," and depth == 1:
                return (token.start(),)
            depth += _depth_change(token[0])
    return (None,)


def _find_boundaries(chunks: DataFrame, states: DataFrame) -> DataFrame:
    """Find each chunk's first top-level comma (``border``), if any. Bytes before it belong to part ``open_part``."""
    chunk_states = chunks.join(states, [_FILE_KEY, "place"])
    chunk_states = chunk_states.selectExpr(
        _FILE_KEY, "place", "is_array", "(content, in_string, depth) AS stretch"
    )
    return parse_documents(
        chunk_states, "stretch", _find_first_boundary, "border int"
    ).selectExpr(
        "*",
        f"count(border) {_PRECEDING_WINDOW} AS open_part",
        f"count(border) {_FILE_WINDOW} AS last_part",
    )


def _build_json_parts(chunks: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Assemble each ``part`` into a standalone JSON document by adding its missing brackets.

    Top-level arrays are padded with dummy elements, which is safe because only their parse status is used.
    """
    head = "struct(open_part AS part, substr(content, 1, nvl(border, bytes)) AS half)"
    tail = "struct(open_part + 1 AS part, substr(content, border + 2) AS half)"
    fragments = chunks.join(boundaries, [_FILE_KEY, "place"]).selectExpr(
        "*", f"inline(array({head}, {tail}))"
    )
    parts = fragments.filter("half IS NOT NULL").groupBy(
        _FILE_KEY, "part", "last_part", "is_array"
    )
    prefix = "binary(if(part = 0, '', if(is_array, '[0,', '{')))"
    suffix = "binary(if(part = last_part, '', if(is_array, ',0]', '}')))"
    sorted_fragments = parts.agg(
        expr("sort_array(collect_list((place, half))).half AS halves")
    )
    content = "aggregate(halves, X'', (so_far, half) -> concat(so_far, half))"
    return sorted_fragments.selectExpr(
        _FILE_KEY, "part", f"concat({prefix}, {content}, {suffix}) AS json_text"
    )


def _merge_parsed_parts(parts: DataFrame, files: DataFrame) -> DataFrame:
    """Return one status row per file, plus one row per deduplicated entry of each valid file.

    An empty part in a multi-part file indicates an extra comma, so the file is marked malformed.
    """
    status_expr = """CASE
        WHEN count(status) = 0 OR any(status = 'malformed') OR any(status = 'empty') AND count(1) > 1 THEN 'malformed'
        WHEN any(status = 'too_deep') THEN 'too_deep'
        ELSE max(status)
    END AS status"""
    statuses = (
        files.join(parts, _FILE_KEY, "left").groupBy(_FILE_KEY).agg(expr(status_expr))
    )
    valid = parts.join(statuses.filter("status = 'ok'"), _FILE_KEY, "semi").select(
        "*", explode("entries").alias("entry")
    )
    latest = materialize(
        valid.groupBy(_FILE_KEY, "entry.portfolio_number").agg(
            max_by("entry", "part").alias("entry")
        )
    )
    counts = latest.groupBy(_FILE_KEY).agg(
        count("*").alias("found"), F.max(is_bad_entry(col("entry"))).alias("bad")
    )
    file_summaries = statuses.join(counts, _FILE_KEY, "left").selectExpr(
        _FILE_KEY,
        "status",
        "if(status = 'empty', 0, found) AS portfolios",
        "bad AS has_bad_entry",
    )
    entries = latest.selectExpr(_FILE_KEY, "array(entry) AS entries")
    return materialize(file_summaries).unionByName(entries, allowMissingColumns=True)
