"""Parse account maps from JSON documents, each a single object mapping portfolios to accounts.

Spark's JSON functions accept text after the closing brace and cannot distinguish the number 1 from the
string "1" in an object with duplicate keys, so documents are parsed strictly in Python on the executors.

The result, called *parsed maps* throughout the library, has one row per file with a ``status``
(ok, empty, not_object, malformed, or too_deep for thousands of nested levels), its ``entries``, the entry count
(``portfolios``) and a ``has_bad_entry`` flag. If a file is too large for one row, its entries are stored in additional
rows with a null status. Duplicate keys keep their last value, and non-string values produce a null account.
"""

import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, coalesce, exists, lit

from ledgerfold.sources.documents import parse_documents

_PARSED_SCHEMA = (
    "status string, entries array<struct<portfolio_number: string, account: string>>"
)

# JSON escapes can encode unpaired surrogates, which are invalid in UTF-8.
_SURROGATE_ESCAPE = re.compile(r"\\u[dD][89a-fA-F]")
_SURROGATE = re.compile("[\ud800-\udfff]")


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def parse_map(document: str | bytes) -> tuple[str, list[tuple] | None]:
    """Parse one JSON account map and return ``(status, entries)``."""
    try:
        text = document.decode() if isinstance(document, bytes) else document
        value = json.loads(text, parse_int=float, parse_constant=_reject_constant)
    except ValueError:
        return "malformed", None
    except RecursionError:
        return "too_deep", None
    if not isinstance(value, dict):
        return "not_object", None
    entries = {
        key: account if isinstance(account, str) else None
        for key, account in value.items()
    }
    if _SURROGATE_ESCAPE.search(text):
        entries = {
            _SURROGATE.sub("\ufffd", key): account and _SURROGATE.sub("\ufffd", account)
            for key, account in entries.items()
        }
    return "ok" if entries else "empty", list(entries.items())


def is_bad_entry(entry: Column) -> Column:
    """Check whether an entry has an empty portfolio number or a null or empty account."""
    return (entry["portfolio_number"] == "") | (
        coalesce(entry["account"], lit("")) == ""
    )


def parse_account_files(files: DataFrame) -> DataFrame:
    """Parse the ``json_text`` column (string or binary) of a DataFrame with an ``account_file_id``."""
    metrics = {
        "portfolios": array_size("entries").cast("long"),
        "has_bad_entry": exists("entries", is_bad_entry),
    }
    return parse_documents(files, "json_text", parse_map, _PARSED_SCHEMA).withColumns(
        metrics
    )


def account_file_statuses(parsed_maps: DataFrame) -> DataFrame:
    """Return the status row for each file."""
    return parsed_maps.filter("status IS NOT NULL")


def map_entries(parsed_maps: DataFrame) -> DataFrame:
    """Explode entries to one row per file and portfolio: ``account_file_id``, ``portfolio_number``, ``account``."""
    return parsed_maps.selectExpr("account_file_id", "inline(entries)")
