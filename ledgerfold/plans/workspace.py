"""Intermediate tables in the cluster's shared checkpoint folder.

Results that are read more than once, and the state of iterative jobs, are written as Parquet
under ``spark.checkpoint.dir``. This truncates their lineage, protects against executor loss and
gives the optimizer accurate size statistics. They are removed when their ``scratch_scope`` ends,
or at application exit if there is no scope.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from ledgerfold.sources.filesystem import Location

CHECKPOINT_DIR = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Spark reads thousands of rows per batch, but never more than one row group. When a single row holds all
# of a document's records, row groups must be small for a batch to fit in task memory.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": 1 << 20,
    "parquet.page.size.row.check.min": 4,
}

_scope_folders: ContextVar[list[str] | None] = ContextVar("made_in_scope", default=None)


@cache
def _local_checkpoint_folder() -> str:
    folder = tempfile.mkdtemp(prefix="ledgerfold-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file://{folder}"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. It must be configured unless Spark runs in local mode."""
    folder = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    return _local_checkpoint_folder()


def new_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, spark: SparkSession | None = None, *, wide: bool = False
) -> DataFrame:
    """Eagerly write ``df`` to Parquet and read it back in ``spark`` (by default its own session).

    Set ``wide`` if individual rows can be large. Rows with arrays of structs are always treated as wide.
    """
    spark = spark or df.sparkSession
    folder = new_temp_folder(spark, "scratch")
    if (temp_folders := _scope_folders.get()) is not None:
        temp_folders.append(folder)
    has_wide_rows = wide or any(
        dtype.startswith("array<struct") for _, dtype in df.dtypes
    )
    df.write.options(**(_SMALL_ROW_GROUPS if has_wide_rows else {})).parquet(folder)
    if temp_folders is None:
        Location(spark, folder).remove_at_exit()
    return spark.read.schema(df.schema).parquet(folder)


def materialize_with_count(
    df: DataFrame, count_expr: str = "1"
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and sum ``count_expr``, a boolean or integer SQL expression, in the same job."""
    observation = Observation()
    materialized = materialize(
        df.observe(observation, expr(f"sum(bigint({count_expr})) AS total"))
    )
    return materialized, observation.get["total"] or 0


@contextmanager
def _track_temp_folders() -> Iterator[list[str]]:
    temp_folders: list[str] = []
    token = _scope_folders.set(temp_folders)
    try:
        yield temp_folders
    finally:
        _scope_folders.reset(token)


def _remove_folders(spark: SparkSession, folders: list[str]) -> None:
    for folder in folders:
        Location(spark, folder).remove()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Remove the tables materialized inside the block when it ends.

    DataFrames that read them must not be used afterwards.
    """
    with _track_temp_folders() as temp_folders:
        try:
            yield
        finally:
            _remove_folders(spark, temp_folders)


def _defer_cleanup(spark: SparkSession, folders: list[str]) -> None:
    """Defer removing the folders until the enclosing scope ends, or until application exit if there is none."""
    if (outer_scope_folders := _scope_folders.get()) is not None:
        outer_scope_folders.extend(folders)
    else:
        for folder in folders:
            Location(spark, folder).remove_at_exit()


def materialize_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and remove its intermediate tables and shuffle files.

    Intended for expensive steps with small results, so only one step's shuffle data is on disk at a time.
    """
    previous_cleanup_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch_scope(spark):
            df = build_df()
            with _track_temp_folders() as result_folders:
                result = materialize(df)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_cleanup_setting)
    _defer_cleanup(spark, result_folders)
    return result


def iterate_until_converged(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], pending_condition: str
) -> DataFrame:
    """Apply ``step`` until no result row matches ``pending_condition``, keeping only the latest state on disk."""
    previous_folders: list[str] = []
    while True:
        with _track_temp_folders() as current_folders:
            state, num_pending = materialize_with_count(step(state), pending_condition)
        _remove_folders(state.sparkSession, previous_folders)
        previous_folders = current_folders
        if not num_pending:
            _defer_cleanup(state.sparkSession, current_folders)
            return state
