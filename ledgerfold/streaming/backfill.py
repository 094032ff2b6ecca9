"""Backfill a streaming job from a stored table, in batches small enough to retry."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerfold.streaming.job import StreamingJob

DEFAULT_BATCHES = 3


def read_landing_folder(
    spark: SparkSession, path: str, schema: StructType | str, **options
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder. Options such as ``maxFilesPerTrigger`` go to the reader."""
    return spark.readStream.schema(schema).options(**options).parquet(path)


def split_into_batches(
    df: DataFrame, order_by: str, num_batches: int = DEFAULT_BATCHES
) -> list[DataFrame]:
    """Split ``df`` into ascending, roughly equal-sized ranges of the integer SQL expression ``order_by``.

    Nulls go to the first batch.
    """
    if num_batches < 2:
        return [df]
    quantiles = ", ".join(f"{i / num_batches}D" for i in range(1, num_batches))
    bounds = sorted(
        set(
            df.selectExpr(
                f"percentile_approx({order_by}, array({quantiles}), 100)"
            ).first()[0]
            or [0]
        )
    )
    predicates = [
        f"{order_by} IS NULL OR {order_by} <= {bounds[0]}",
        *(
            f"{order_by} > {low} AND {order_by} <= {high}"
            for low, high in pairwise(bounds)
        ),
        f"{order_by} > {bounds[-1]}",
    ]
    return [df.filter(predicate) for predicate in predicates]


def backfill(
    job: StreamingJob, df: DataFrame, order_by: str, num_batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Stream a whole table through a new job in the given order, and return the job's result.

    Each batch is written to ``<job folder>/landing``. The job starts and stops once per batch, so every
    batch after the first resumes from the checkpoint.
    """
    landing_path = f"{job.path}/landing"
    for index, batch in enumerate(split_into_batches(df, order_by, num_batches)):
        batch.write.parquet(landing_path, mode="append" if index else "errorifexists")
        job.start(
            read_landing_folder(job.spark, landing_path, df.schema)
        ).awaitTermination()
    return job.read()
