"""Join and union helpers for tables with nullable or skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti equi-join, keeping one copy of the join keys.

    Null-safe keys also force a separate shuffle of ``right`` when it was just aggregated on them.
    Adaptive query execution (AQE) needs that to split a skewed key of ``left`` across tasks, which it
    cannot do in a plain join with an aggregate. AQE broadcasts ``right`` instead if it is small enough.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, tables)


def union_with_source(**tables: DataFrame) -> DataFrame:
    """Union the tables with each one's name in a ``source`` column. Aggregate the result to avoid outer joins."""
    return union_all(
        table.selectExpr("*", f"'{name}' AS source") for name, table in tables.items()
    )
