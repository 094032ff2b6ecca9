"""Parse legs from XML documents.

Spark's built-in XML reader cannot validate a delivery: it accepts a file truncated between two
records, reads ``Transfer`` elements at any depth and matches names case-insensitively. Documents are
therefore parsed in Python on the executors, and all later steps use built-in Spark functions.

The result, called *parsed files* throughout the library, has these columns:

``error``
    the parse error, or null if the file is well-formed
``leg_count``, ``first_fault``, ``first_blocker``
    the file's leg count, its first fault under strict validation and its first fault that prevents loading
``legs``, ``first_index``
    an array of legs and the index of its first leg within the file

A document from a table produces one row. A large file on disk produces several, each with the
file-level validation results, so a filter can accept or reject a file without a shuffle.
"""

import re
from collections.abc import Iterable, Iterator
from xml.etree import ElementTree

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from ledgerfold.functions.leg_rules import LOADING_RULES, STRICT_RULES, first_fault
from ledgerfold.schemas import LEG_COLUMNS, LEG_ELEMENTS, ROW_TAG
from ledgerfold.sources.documents import parse_documents

PARSED_SCHEMA = "error string, legs array<struct<{}>>".format(
    ", ".join(f"{name}: string" for name in LEG_ELEMENTS.values())
)

_FEED_SIZE = 1 << 16

# Fast path for the layout that senders export: five children in order, containing text that needs no decoding.
_SPACE = r"[ \t\r\n]*"
_PLAIN_TEXT = r"[^<>&\x00-\x08\x0b-\x1f\ufffe\uffff]*"
_PLAIN_CHILDREN = "".join(
    f"<{element}>({_PLAIN_TEXT})</{element}>{_SPACE}" for element in LEG_ELEMENTS
)
_PLAIN_LEG = re.compile(f"<{ROW_TAG}>{_SPACE}{_PLAIN_CHILDREN}</{ROW_TAG}>{_SPACE}")
_PLAIN_HEAD = re.compile(
    rf'(?:<\?xml version="1\.0" encoding="(?:UTF|utf)-8"\?>)?{_SPACE}<([A-Za-z]+)>{_SPACE}'
)


def parse_legs(document: str | bytes) -> tuple[str | None, list[tuple] | None]:
    """Parse one document and return ``(error, legs)``."""
    legs = _parse_plain_legs(document)
    return (None, legs) if legs else LegReader().read(document, last=True)


def _parse_plain_legs(document: str | bytes) -> list[tuple] | None:
    """Extract legs by regex if the document has only a root and plain legs. Much cheaper than an XML parser."""
    try:
        tokens = _PLAIN_LEG.split(
            document.decode() if isinstance(document, bytes) else document
        )
    except UnicodeDecodeError:
        return None
    stride = len(LEG_ELEMENTS) + 1
    unmatched, *fields = (tokens[start::stride] for start in range(stride))
    header = _PLAIN_HEAD.fullmatch(unmatched[0])
    if (
        header
        and not any(unmatched[1:-1])
        and unmatched[-1].rstrip(" \t\r\n") == f"</{header[1]}>"
    ):
        return list(zip(*fields))
    return None


class LegReader:
    """Incremental parser for one document. The tree is pruned during parsing to keep memory bounded.

    Namespaces are ignored, as long as a leg's fields share the leg's namespace.
    """

    def __init__(self):
        builder = ElementTree.TreeBuilder()
        self._holder = builder.start("document", {})
        self._parser = ElementTree.XMLParser(target=builder)

    def read(
        self, text: str | bytes, last: bool = False
    ) -> tuple[str | None, list[tuple] | None]:
        """Parse the next chunk and return ``(error, legs)`` with the legs confirmed complete since the last call."""
        legs = []
        try:
            for start in range(0, len(text), _FEED_SIZE):
                self._parser.feed(text[start : start + _FEED_SIZE])
                legs += self._take(slice(-1))
            if last:
                self._parser.close()
                legs += self._take(slice(None))
        except (ElementTree.ParseError, LookupError, ValueError) as error:
            return str(error), None
        return None, legs

    def _take(self, completed: slice) -> Iterator[tuple]:
        for root in self._holder:
            yield from (
                tuple(map(child.findtext, tags))
                for child in root[completed]
                if (tags := _field_tags(child.tag))
            )
            del root[completed]
            open_elements = [child for child in root if not _field_tags(child.tag)]
            while open_elements:
                del open_elements[0][:-1]
                open_elements = open_elements[0][:]


def _field_tags(tag: str) -> Iterable[str]:
    """Return the field tags for a leg's tag, or an empty tuple for any other tag."""
    if tag == ROW_TAG:
        return LEG_ELEMENTS
    return (
        [tag.removesuffix(ROW_TAG) + name for name in LEG_ELEMENTS]
        if tag.endswith("}" + ROW_TAG)
        else ()
    )


def with_validation_columns(parts: DataFrame) -> DataFrame:
    """Add validation columns computed from each row's own ``legs``, indexed as if they started the file."""
    return parts.withColumn("first_index", lit(0)).withColumns(
        {
            "leg_count": expr("bigint(array_size(legs))"),
            "first_fault": first_fault(STRICT_RULES),
            "first_blocker": first_fault(LOADING_RULES),
        }
    )


def parse_leg_files(files: DataFrame) -> DataFrame:
    """Parse the ``xml_text`` column (string or binary) of a table with a ``file_id``, preserving other columns."""
    return with_validation_columns(
        parse_documents(files, "xml_text", parse_legs, PARSED_SCHEMA)
    )


def one_row_per_file(parsed: DataFrame) -> DataFrame:
    """Return one row per parsed file, without its legs."""
    return parsed.filter("first_index = 0").drop("legs", "first_index")


def explode_legs(parsed: DataFrame, *keep: str) -> DataFrame:
    """Return one row per leg with ``file_id``, the ``keep`` columns, ``leg_index`` and the ``leg`` struct."""
    exploded = parsed.selectExpr(
        "file_id", *keep, "first_index", "posexplode(legs) AS (position, leg)"
    )
    return exploded.selectExpr(
        "file_id", *keep, "first_index + position AS leg_index", "leg"
    )


def raw_legs(parsed: DataFrame, *keep: str) -> DataFrame:
    """Return one row per leg with its five fields as untrimmed strings. Missing or empty fields are null."""
    fields = (f"nullif(leg.{name}, '') AS {name}" for name in LEG_COLUMNS)
    return explode_legs(parsed, *keep).selectExpr(
        "file_id", *keep, "leg_index", *fields
    )
