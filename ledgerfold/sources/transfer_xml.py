"""Read and write transfers as XML documents: a ``Transfers`` root with one ``Transfer`` element per row.

Published documents are always in ``<output>/current``, where any program can read them. Each run is staged
in ``drafts/`` and replaces ``current`` only when complete. The previous run is archived in ``earlier/``.
"""

import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace, when

from ledgerfold.functions.quantities import is_finite
from ledgerfold.schemas import ROOT_TAG, ROW_TAG, TRANSFER_ELEMENTS
from ledgerfold.sources.filesystem import Location

# Cap the document size, because Spark reads each XML document in a single task.
TRANSFERS_PER_DOCUMENT = 20_000

# Matches any character that XML 1.0 does not allow.
_INVALID_XML_CHARS = r"[^\t\n\r\x{20}-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]"


def _element_value(column: str) -> Column:
    if column == "quantity":
        return when(is_finite(column), col(column))
    return regexp_replace(column, _INVALID_XML_CHARS, "\ufffd")


def write_transfers_xml(
    transfers: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> str:
    """Publish stamped transfers to ``<path>/current``, replacing any previous output, and return that folder.

    Null fields and non-finite quantities are omitted. ``partition_by`` lists additional
    columns that partition the output into subfolders.
    """
    spark = transfers.sparkSession
    elements = (
        _element_value(column).alias(element)
        for element, column in TRANSFER_ELEMENTS.items()
    )
    writer = transfers.select(*partition_by, *elements).write.partitionBy(*partition_by)

    run_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex}"
    staging_path = f"{path}/drafts/{run_id}"
    writer.option("maxRecordsPerFile", TRANSFERS_PER_DOCUMENT).xml(
        staging_path, rootTag=ROOT_TAG, rowTag=ROW_TAG
    )
    # Spark writes a zero-byte file for an empty first partition, which is not valid XML.
    for part_path in Location(
        spark, f"{staging_path}/part-00000-*.xml"
    ).empty_matches():
        Location(spark, part_path).write(f"<{ROOT_TAG}/>\n".encode(), overwrite=True)

    current = Location(spark, f"{path}/current")
    archive = Location(spark, f"{path}/earlier/until-{run_id}")
    if has_previous_output := current.exists():
        current.rename(archive)
    try:
        Location(spark, staging_path).rename(current)
    except Exception:
        if has_previous_output:
            archive.rename(current)
        raise
    return f"{path}/current"


def read_transfers_xml(
    spark: SparkSession, path: str, *, empty_as_null: bool = False
) -> DataFrame:
    """Read the transfers most recently published at ``path``.

    Text is not trimmed. An empty element is read as an empty string, which is a valid account.
    Set ``empty_as_null`` to read it as null instead, as is done for legs.
    """
    if not Location(spark, f"{path}/current").exists():
        raise FileNotFoundError(f"Nothing has been published at {path}")
    raw_transfers = (
        spark.read.schema(
            ", ".join(f"{element} string" for element in TRANSFER_ELEMENTS)
        )
        .options(
            rowTag=ROW_TAG,
            ignoreSurroundingSpaces=False,
            mode="FAILFAST",
            recursiveFileLookup=True,
        )
        .xml(f"{path}/current")
    )
    transfers = raw_transfers.withColumnsRenamed(TRANSFER_ELEMENTS)
    if empty_as_null:
        transfers = transfers.replace("", None)
    return transfers.withColumn("quantity", col("quantity").cast("double"))
