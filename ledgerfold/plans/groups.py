"""Apply sequential functions to size-limited groups.

Some steps, such as canceling cycles in a fixed order, are sequential within a book. Nearly all
books are small, and one shuffle followed by a short loop is the cheapest way to process them.
``split_by_group_size`` separates those from the books too large for one task, which callers
process with distributed joins instead.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerfold.plans.joins import null_safe_join
from ledgerfold.plans.ordering import number_rows
from ledgerfold.plans.workspace import materialize_with_count

MAX_GROUP_ROWS = "spark.ledgerfold.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 500_000

_MAX_BROADCAST_KEYS = 50_000
_ROWS_PER_BATCH = 10_000

GroupFunction = Callable[[list[tuple]], Iterable[tuple]]


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a single task may hold."""
    limit = int(spark.conf.get(MAX_GROUP_ROWS, str(DEFAULT_MAX_GROUP_ROWS)))
    if limit < 1:
        raise ValueError(f"{MAX_GROUP_ROWS} must be at least 1, not {limit}")
    return limit


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], weight: str = "1"
) -> tuple[DataFrame, DataFrame | None]:
    """Materialize ``df`` and split it into groups that fit in one task and oversized groups.

    The second result is None if no group is oversized. ``weight`` is a SQL expression for each
    row's contribution to its group size, so a wide row can count as several rows.
    """
    limit = max_group_rows(df.sparkSession)
    df, total_weight = materialize_with_count(df, weight)
    if total_weight <= limit:
        return df, None
    group_sizes = df.groupBy(*keys).agg(expr(f"sum({weight}) AS _size"))
    oversized_keys, num_oversized = materialize_with_count(
        group_sizes.where(f"_size > {limit}").select(*keys)
    )
    if not num_oversized:
        return df, None
    if num_oversized <= _MAX_BROADCAST_KEYS:
        oversized_keys = broadcast(oversized_keys)
    return null_safe_join(df, oversized_keys, keys, "anti"), null_safe_join(
        df, oversized_keys, keys, "semi"
    )


def map_groups(
    df: DataFrame, keys: Sequence[str], func: GroupFunction, result_schema: str
) -> DataFrame:
    """Apply ``func`` to each group. Every group must fit in one task (see ``split_by_group_size``).

    ``func`` receives the non-key columns as a sorted list of tuples, so its result does not
    depend on shuffle order, and yields tuples matching ``result_schema``. Groups share Arrow
    batches, which for millions of small books is far cheaper than one DataFrame per group.
    """
    num_keys = len(keys)
    value_columns = [column for column in df.columns if column not in keys]
    schema = StructType(
        [*(df.schema[key] for key in keys), *StructType.fromDDL(result_schema)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        results = (
            key + result
            for key, group in groupby(rows, lambda row: row[:num_keys])
            for result in func(sorted(row[num_keys:] for row in group))
        )
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return (
        df.select(*keys, *value_columns)
        .repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )


def map_group_chunks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    func: GroupFunction,
    result_schema: str,
    chunk_size: int | None = None,
) -> DataFrame:
    """Split groups of any size into chunks that fit in one task and apply ``map_groups`` to the chunks.

    ``func`` must be valid on any subset of a group. Each chunk holds consecutive rows sorted by the
    ``order_by`` column, which is not passed to ``func``.
    """
    limit = max_group_rows(df.sparkSession)
    value_columns = [column for column in df.columns if column not in (*keys, order_by)]
    numbered = number_rows(df, keys, [order_by, *value_columns], "_place")
    chunks = numbered.selectExpr(
        *keys,
        f"(_place - 1) div {min(limit, chunk_size or limit)} AS _slice",
        *value_columns,
    )
    return map_groups(chunks, [*keys, "_slice"], func, result_schema).drop("_slice")


def dispatch_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    local_func: GroupFunction,
    result_schema: str,
    distributed_func: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``local_func`` to each group that fits in one task and ``distributed_func`` to all others at once."""
    small_groups, oversized_groups = split_by_group_size(df, keys)
    result = map_groups(small_groups, keys, local_func, result_schema)
    return (
        result
        if oversized_groups is None
        else result.unionByName(distributed_func(oversized_groups))
    )
