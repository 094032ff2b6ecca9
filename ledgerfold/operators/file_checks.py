"""Input file validation. Each check returns a DataFrame of findings; ``require_no_faults`` raises on any fault."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, inline

from ledgerfold.errors import InvalidInputError
from ledgerfold.functions.labels import all_labels, first_label
from ledgerfold.functions.leg_rules import (
    STRICT_RULES,
    ValidationRule,
    all_violations,
    has_violation,
)
from ledgerfold.plans.joins import null_safe_join
from ledgerfold.plans.workspace import materialize
from ledgerfold.schemas import LEG_COLUMNS
from ledgerfold.sources.account_json import map_entries, account_file_statuses
from ledgerfold.sources.leg_xml import explode_legs, one_row_per_file, raw_legs

VALID_LEG_FILE = "leg_count > 0 AND first_fault IS NULL"
LOADABLE_LEG_FILE = "error IS NULL AND first_blocker IS NULL"


def check_leg_files(parsed: DataFrame) -> DataFrame:
    """Return each XML file's ``status`` (ok, no_legs or malformed) and leg count."""
    status = first_label(
        {"malformed": "error IS NOT NULL", "no_legs": "leg_count = 0"}, "ok"
    )
    return one_row_per_file(parsed).select(
        "file_id", status.alias("status"), expr("leg_count AS legs")
    )


def check_leg_fields(
    parsed: DataFrame, rules: Sequence[ValidationRule] = STRICT_RULES
) -> DataFrame:
    """Return one row per leg and violated rule, with the offending text."""
    invalid_legs = explode_legs(parsed).filter(has_violation(rules))
    return invalid_legs.select("file_id", "leg_index", inline(all_violations(rules)))


def check_account_files(parsed_maps: DataFrame) -> DataFrame:
    """Return each JSON file's ``status`` and portfolio count."""
    return account_file_statuses(parsed_maps).select(
        "account_file_id", "status", "portfolios"
    )


def check_account_entries(parsed_maps: DataFrame) -> DataFrame:
    """Return one row per mapping entry and fault. Portfolio and account must both be non-empty strings."""
    fault_conditions = {
        "empty_portfolio": "portfolio_number = ''",
        "account_not_string": "account IS NULL",
        "empty_account": "account = ''",
    }
    entries = map_entries(parsed_maps)
    return entries.select(
        "account_file_id",
        "portfolio_number",
        explode(all_labels(fault_conditions)).alias("fault"),
    )


def find_leg_file_faults(parsed: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each XML file's first pedantic-mode ``fault`` (null if valid), with its leg index and field."""
    fault_sql = """CASE
        WHEN error IS NOT NULL THEN 'xml_malformed'
        WHEN leg_count = 0 THEN 'no_legs'
        ELSE first_fault.fault
    END"""
    files = one_row_per_file(parsed)
    return files.selectExpr(
        "file_id",
        *extra_columns,
        f"{fault_sql} AS fault",
        "first_fault.leg_index",
        "first_fault.field",
    )


def account_file_faults(parsed_maps: DataFrame) -> DataFrame:
    """Return each JSON file's first pedantic-mode ``fault`` (null if valid)."""
    fault_sql = "CASE WHEN status != 'ok' THEN 'map_' || status WHEN has_bad_entry THEN 'map_bad_entry' END"
    return account_file_statuses(parsed_maps).selectExpr(
        "account_file_id", f"{fault_sql} AS fault"
    )


def validate_deliveries(parsed: DataFrame, parsed_maps: DataFrame) -> DataFrame:
    """Return each delivery's first fault, checking its XML file and then the account file it references."""
    map_faults = account_file_faults(parsed_maps).selectExpr(
        "account_file_id", "fault AS map_fault", "true AS has_map"
    )
    deliveries = null_safe_join(
        find_leg_file_faults(parsed, "account_file_id"),
        map_faults,
        ["account_file_id"],
        "left",
    )
    fault_sql = "coalesce(fault, if(has_map, map_fault, 'map_absent')) AS fault"
    return deliveries.selectExpr("file_id", fault_sql, "leg_index", "field")


def require_no_faults(faults: DataFrame) -> None:
    """Raise ``InvalidInputError`` describing the fault of the earliest invalid file, if any."""
    file_column = faults.columns[0]
    first_fault = faults.filter("fault IS NOT NULL").orderBy(file_column).first()
    if first_fault is not None:
        location = (
            f" in field {first_fault.field} of leg {first_fault.leg_index}"
            if first_fault.asDict().get("field")
            else ""
        )
        raise InvalidInputError(
            f"File {first_fault[file_column]}: {first_fault.fault}{location}"
        )


def unloadable_leg_files(parsed: DataFrame) -> DataFrame:
    """Return ``(kind, file, reason)`` for the XML files that are rejected even in the default mode."""
    blocker_sql = "concat(first_blocker.fault, ': ', first_blocker.field, ' of leg ', first_blocker.leg_index)"
    rejected_files = one_row_per_file(parsed).filter(f"NOT ({LOADABLE_LEG_FILE})")
    return rejected_files.selectExpr(
        "'legs' AS kind",
        "string(file_id) AS file",
        f"coalesce('malformed: ' || error, {blocker_sql}) AS reason",
    )


def unloadable_account_files(parsed_maps: DataFrame) -> DataFrame:
    """Return ``(kind, file, reason)`` for the account files that are not a single JSON object."""
    rejected_files = parsed_maps.filter("status NOT IN ('ok', 'empty')")
    return rejected_files.selectExpr(
        "'accounts' AS kind", "string(account_file_id) AS file", "status AS reason"
    )


def resent_deliveries(parsed: DataFrame) -> DataFrame:
    """Find files that duplicate legs from earlier files, with the duplicate count and the earliest source file."""
    leg_counts = materialize(raw_legs(parsed).groupBy("file_id", *LEG_COLUMNS).count())
    origins = leg_counts.groupBy(*LEG_COLUMNS).agg(
        F.min("file_id").alias("origin"), count("*").alias("files")
    )
    legs_with_origin = null_safe_join(
        leg_counts, origins.filter("files > 1"), LEG_COLUMNS, "left"
    )
    file_stats = legs_with_origin.groupBy("file_id").agg(
        expr("sum(count) AS legs"),
        expr("sum(if(origin < file_id, count, 0)) AS resent_legs"),
        expr("min(origin) AS first_file_id"),
    )
    return file_stats.filter("resent_legs > 0")
