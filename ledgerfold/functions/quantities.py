"""Parse and validate quantities.

A number is an optionally signed decimal in ASCII digits with an optional exponent, or ``nan``,
``inf`` or ``infinity`` (case-insensitive), with optional surrounding whitespace. Spark's own cast is
more lenient (``1d``, ``0x1p3``), so text is matched against a regex before it is cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nanvl, regexp_extract, when

from ledgerfold.schemas import EPSILON

_SPACE = r"\p{IsWhite_Space}*+"
_DECIMAL = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:e[+-]?+[0-9]++)?+"
NUMBER_PATTERN = rf"(?i)\A{_SPACE}([+-]?+(?:{_DECIMAL}|nan|infinity|inf)){_SPACE}\z"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_number(text: Column | str) -> Column:
    """Return whether the text is a number, finite or not. Null input returns null."""
    return _to_column(text).rlike(NUMBER_PATTERN)


def to_finite_number(text: Column | str) -> Column:
    """Parse the text as a double, returning null unless it is a finite number."""
    value = regexp_extract(text, NUMBER_PATTERN, 1).try_cast("double")
    # Modulo infinity preserves finite values and turns the rest into NaN, so the text is parsed only once.
    return nanvl(value % float("inf"), lit(None))


def is_finite(quantity: Column | str) -> Column:
    """Return false for the infinities and for NaN, which Spark orders above them. Null input returns null."""
    return F.abs(quantity) < float("inf")


def snap_to_zero(quantity: Column | str, epsilon: float = EPSILON) -> Column:
    """Return the quantity, or 0 if it is null or within ``epsilon`` of zero."""
    quantity = _to_column(quantity)
    return when(F.abs(quantity) > epsilon, quantity).otherwise(0.0)
