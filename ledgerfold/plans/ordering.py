"""Running sums and row numbers for groups of any size.

A window function processes a whole group in one task. Here rows are first range-partitioned into
blocks of roughly equal size, so a large group spans several blocks. Each block is summed
independently and then offset by the total of the group's preceding blocks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, spark_partition_id

from ledgerfold.plans.joins import null_safe_join
from ledgerfold.plans.workspace import materialize


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sum_exprs: Mapping[str, str],
) -> DataFrame:
    """Add a per-group running sum, including the current row, for each ``name: SQL expression`` entry.

    Each sum has the type of its expression. ``order_by`` must uniquely identify the rows within a group.
    """
    blocks = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_block", spark_partition_id()
        )
    )
    block_key = [*keys, "_block"]

    # This window runs over one aggregated row per group and block, never over the input rows.
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        blocks.groupBy(*block_key)
        .agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in sum_exprs.items()))
        .select(
            *block_key,
            *(
                F.sum(name).over(preceding_blocks).alias(f"_before_{name}")
                for name in sum_exprs
            ),
        )
        .dropna("all", subset=[f"_before_{name}" for name in sum_exprs])
    )

    running_window = (
        Window.partitionBy(*block_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    types = dict(
        df.selectExpr(*(f"{expr} AS {name}" for name, expr in sum_exprs.items())).dtypes
    )

    def build_running_sum(name: str) -> Column:
        block_sum = (
            F.expr(f"sum({sum_exprs[name]})").over(running_window).cast(types[name])
        )
        return (
            (block_sum + F.expr(f"cast(coalesce(_before_{name}, 0) AS {types[name]})"))
            .cast(types[name])
            .alias(name)
        )

    # Only a block's first group can start in an earlier block, so `offsets` has at most one row per partition.
    with_offsets = null_safe_join(blocks, broadcast(offsets), block_key, "left")
    return with_offsets.select(*df.columns, *map(build_running_sum, sum_exprs))


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add a 1-based row number per group in the given order. Without keys, the whole table is one group."""
    return running_sums(df, keys, order_by, {output_column: "1L"})
