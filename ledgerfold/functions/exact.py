"""Sums of doubles that do not depend on row order.

A plain floating-point sum varies with partitioning and task retries, and over millions of rows
its error exceeds the tolerances: cancelled routes leave residuals and audits report false positives.
Here each quantity is split into a *sum state* of three integer-valued parts (units, millionths and
10^-18ths), which add up without rounding, and only the total is rounded.

Integers stay exact up to 9e15, and quantities with up to six decimal places up to 4e9. Beyond that,
sums are as precise as ordinary doubles; unlike decimals they do not overflow, and they use only
primitive arithmetic in generated code.

The Spark functions take column names or SQL expressions as strings.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr

EXACT_SUM_PARTS = ("units", "micros", "attos")
EXACT_SUM_STATE_TYPE = "struct<units:double,micros:double,attos:double>"

# For algorithms that repeatedly compare and subtract running totals. Spark adds two values of this
# type without rounding; a value of 1e22 or more raises an overflow error.
EXACT_DECIMAL = "decimal(37, 15)"

# Below this, a quantity expressed in millionths is an integer that a double represents exactly.
_MICRO_RANGE = "4e9"


def _combine_units_and_micros(units: str, micros: str) -> str:
    return f"if(abs({units}) < {_MICRO_RANGE}, ({units} * 1e6 + {micros}) / 1e6, {units} + {micros} / 1e6)"


def split_quantity(quantity: str) -> dict[str, str]:
    """Return a SQL expression for each part of a finite quantity's sum state."""
    units = f"rint({quantity})"
    micros = f"rint((({quantity}) - {units}) * 1e6)"
    attos = f"rint((({quantity}) - {_combine_units_and_micros(units, micros)}) * 1e18)"
    return {"units": units, "micros": micros, "attos": attos}


def combine_parts(units: str, micros: str, attos: str) -> Column:
    """Combine the three parts of a sum state into a quantity."""
    return expr(f"{_combine_units_and_micros(units, micros)} + {attos} / 1e18")


def _sum_parts(quantity: str, where: str) -> dict[str, str]:
    predicate = f"({where}) AND abs({quantity}) < double('inf')"
    return {
        name: f"coalesce(sum(if({predicate}, {part}, 0D)), 0D)"
        for name, part in split_quantity(quantity).items()
    }


def _to_sum_state(parts: dict[str, str]) -> Column:
    return expr(
        "struct({})".format(
            ", ".join(f"{part} AS {name}" for name, part in parts.items())
        )
    )


def exact_sum(quantity: str, where: str = "true") -> Column:
    """Aggregate function: sum the finite quantities of rows matching ``where``, or return 0 if there are none."""
    return combine_parts(**_sum_parts(quantity, where))


def exact_sum_state(quantity: str) -> Column:
    """Aggregate function: like ``exact_sum``, but return the unrounded state so it can be stored and merged."""
    return _to_sum_state(_sum_parts(quantity, "true"))


def merge_sum_states(column: str) -> Column:
    """Aggregate function: merge sum states into one."""
    return _to_sum_state({name: f"sum({column}.{name})" for name in EXACT_SUM_PARTS})


def finalize_sum_state(column: str) -> Column:
    """Convert a sum state to a quantity."""
    return combine_parts(*(f"{column}.{name}" for name in EXACT_SUM_PARTS))


def exact_difference(left: str, right: str) -> Column:
    """Return ``left - right``, without floating-point residue when both have at most six decimal places."""
    left, right = f"({left})", f"({right})"
    exact_in_micros = " AND ".join(
        f"abs({q}) < {_MICRO_RANGE} AND rint({q} * 1e6) / 1e6 = {q}"
        for q in (left, right)
    )
    return expr(
        f"if({exact_in_micros}, (rint({left} * 1e6) - rint({right} * 1e6)) / 1e6, {left} - {right})"
    )


def to_attos(quantity: float) -> int:
    """Convert a quantity's decimal ``repr`` to an integer number of 10^-18ths, for Python code inside tasks."""
    return round(Decimal(repr(quantity)).scaleb(18))


def from_attos(attos: int) -> float:
    """Convert the result of ``to_attos`` back to a quantity."""
    return attos / 10**18
