"""Validation rules for the legs in an XML file.

Each rule is a SQL predicate over a struct named ``leg``, in which a missing child element is null
and an element without text is the empty string.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr

from ledgerfold.functions.quantities import NUMBER_PATTERN
from ledgerfold.schemas import BUY, LEG_ELEMENTS, SELL


class ValidationRule(NamedTuple):
    field: str
    fault: str
    broken: str


PRESENCE_RULES = tuple(
    ValidationRule(element, fault, f"leg.{column} {condition}")
    for element, column in LEG_ELEMENTS.items()
    for fault, condition in (("missing", "IS NULL"), ("empty", "= ''"))
)
QUANTITY_RULE = ValidationRule(
    "Quantity",
    "not_number",
    f"leg.quantity != '' AND leg.quantity NOT RLIKE r'{NUMBER_PATTERN}'",
)
SIDE_RULE = ValidationRule(
    "Side", "bad_side", f"leg.side NOT IN ('', '{BUY}', '{SELL}')"
)

# All rules enforced in pedantic mode, in reporting order.
STRICT_RULES = (*PRESENCE_RULES, QUANTITY_RULE, SIDE_RULE)

# Violating these prevents the whole file from loading. Empty fields and unknown sides only invalidate a pair.
LOADING_RULES = (
    *(rule for rule in PRESENCE_RULES if rule.fault == "missing"),
    QUANTITY_RULE,
)


def first_fault(rules: Sequence[ValidationRule]) -> Column:
    """Return ``(leg_index, field, fault)`` for the first violation in ``legs``, indexed from ``first_index``."""
    cases = " ".join(
        f"WHEN {predicate} THEN struct(first_index + i AS leg_index, '{field}' AS field, '{fault}' AS fault)"
        for field, fault, predicate in rules
    )
    return expr(f"array_min(transform(legs, (leg, i) -> CASE {cases} END))")


def has_violation(rules: Sequence[ValidationRule]) -> Column:
    """Return whether ``leg`` violates any of the rules."""
    return expr(" OR ".join(f"({rule.broken})" for rule in rules))


def all_violations(rules: Sequence[ValidationRule]) -> Column:
    """Return an array of ``(field, fault, found_text)`` for every rule that ``leg`` violates."""
    violations = ", ".join(
        f"if({rule.broken}, struct('{rule.field}' AS field, '{rule.fault}' AS fault,"
        f" nullif(leg.{LEG_ELEMENTS[rule.field]}, '') AS found_text), NULL)"
        for rule in rules
    )
    return expr(f"array_compact(array({violations}))")
