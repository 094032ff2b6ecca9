"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is written as Parquet to the shared checkpoint
directory and read back by the next stage, so losing an executor recomputes at most part of one stage. All stages
but the last return documents and preserve every input column, regardless of its name.

Every stage treats null text as empty, treats rows that share a ``doc_id`` as one document, drops rows with a null
``doc_id``, and returns no rows for empty input.

When run as a script, the pipeline persists each stage's output and can resume after an application restart.
"""

import argparse
import json
import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from ledgerfold.errors import InvalidInputError
from ledgerfold.llm.corpus import WORD
from ledgerfold.llm.line_dedup import drop_repeated_lines
from ledgerfold.llm.near_dedup import drop_near_duplicates
from ledgerfold.llm.packing import pack_documents
from ledgerfold.llm.quality import drop_low_quality
from ledgerfold.llm.queries import read_documents
from ledgerfold.llm.secret_scan import redact_secrets
from ledgerfold.plans.workspace import materialize_and_clean_up, scratch_scope
from ledgerfold.session import build_session
from ledgerfold.sources.filesystem import Location


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or likely to be low quality."""
    return drop_low_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence, and drop documents left with only whitespace."""
    return drop_repeated_lines(docs).filter(col("text").rlike(WORD))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of near-duplicates, linked by sharing 80% of their five-word shingles."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. No documents are dropped."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and its position in a 4096-token sequence."""
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("minhash_near_dedup", dedup_documents),
    ("secret_scans", remove_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs


def run_resumably(spark: SparkSession, corpus: str, output: str) -> dict[str, int]:
    """Write each stage's output to the Parquet table ``<output>/<stage>`` and return each table's row count.

    A table is renamed to its final path only once complete, and a stage whose table exists is skipped. The documents
    must not change between runs, and an output directory initialized for a different corpus is rejected.
    """
    docs = read_documents(spark, corpus)
    _claim_output_dir(spark, corpus, output)
    row_counts = {"documents": docs.count()}
    for name, stage in STAGES:
        table_path = f"{output}/{name}"
        staging_path = f"{output}/drafts/{name}-{uuid.uuid4().hex}"
        if not Location(spark, table_path).exists():
            with scratch_scope(spark):
                stage(spark, docs, corpus).write.parquet(staging_path)
            Location(spark, staging_path).rename(Location(spark, table_path))
        docs = spark.read.parquet(table_path)
        row_counts[name] = docs.count()
    return row_counts


def _claim_output_dir(spark: SparkSession, corpus: str, output: str) -> None:
    marker_file = Location(spark, f"{output}/source.txt")
    source_uri = Location(spark, corpus).uri()
    if not marker_file.exists():
        marker_file.write(source_uri.encode())
    if (recorded_uri := marker_file.read().decode()) != source_uri:
        raise InvalidInputError(
            f"{output} holds the results for {recorded_uri}, not for {source_uri}"
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline and print each stage's row count as JSON."""
    parser = argparse.ArgumentParser(
        description="Clean and deduplicate documents, and pack them into sequences."
    )
    parser.add_argument(
        "--corpus", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="the folder for the stages' tables; give it again to resume",
    )
    args = parser.parse_args(argv)
    print(
        json.dumps(
            run_resumably(
                SparkSession.getActiveSession() or build_session(), **vars(args)
            )
        )
    )


if __name__ == "__main__":
    main()
