"""Test helpers for building small DataFrames and comparing results."""

import math
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerfold import schemas

START_TIME = datetime(2025, 3, 3, tzinfo=timezone.utc)


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def stop(*_args, **_kwargs):
    raise SimulatedCrash


def timestamp_at(**offset) -> datetime:
    return START_TIME + timedelta(**offset)


def create_df(spark, columns: dict[str, str] | str, rows) -> DataFrame:
    schema = StructType.fromDDL(
        columns if isinstance(columns, str) else schemas.to_ddl(columns)
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def parse_flows(text: str, product: str | None = "P") -> list[tuple]:
    """Parse flow rows from a string such as ``"A>B 5, B>C 2.5"``."""
    items = (item.split() for item in text.split(",") if item.strip())
    return [(product, *route.split(">"), float(quantity)) for route, quantity in items]


def flows(spark, rows) -> DataFrame:
    return create_df(
        spark,
        schemas.FLOWS_SCHEMA,
        parse_flows(rows) if isinstance(rows, str) else rows,
    )


def collect_rows(result) -> list[tuple]:
    """Collect a DataFrame or Arrow table as tuples, with timestamps normalized to UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if not isinstance(result, pa.Table):
        return [tuple(row) for row in result]
    utc_type = pa.timestamp("us", "UTC")
    columns = (
        column.cast(utc_type) if pa.types.is_timestamp(column.type) else column
        for column in result.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def read_parquet_rows(data_dir: str, table_name: str, columns) -> list[tuple]:
    return collect_rows(
        pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        (value != value, value if value == value else 0)
        for value in row
        if isinstance(value, float)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates, within floating-point tolerance."""
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    mismatches = [
        (a, e)
        for a, e in zip(actual, expected)
        if len(a) != len(e) or not all(map(_values_match, a, e))
    ]
    assert (
        not mismatches
    ), f"{len(actual)} rows for {len(expected)}; first difference: {mismatches[0]}"
    assert len(actual) == len(expected)


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)
