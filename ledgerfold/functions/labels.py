"""Build status columns from ordered rules."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, expr, lit, when

Rules = Mapping[str, Column | str]


def _build_label_columns(rules: Rules) -> list[Column]:
    return [
        when(expr(rule) if isinstance(rule, str) else rule, label)
        for label, rule in rules.items()
    ]


def first_label(rules: Rules, default: str | None = None) -> Column:
    """Return the label of the first matching rule. A rule is a boolean column or a SQL expression string."""
    return coalesce(*_build_label_columns(rules), lit(default))


def all_labels(rules: Rules) -> Column:
    """Return an array of the labels of all matching rules."""
    return array_compact(array(*_build_label_columns(rules)))
