"""Output tables with atomic commits and exactly-once batch writes.

Spark writes every change to a new folder under ``data/``. A small numbered file under ``commits/`` then makes
it visible, so an interrupted job leaves the previous contents intact. The cost of finding the latest commit, or
checking whether a batch was committed, does not grow with the history. A table supports one writer at a time.

This module never deletes data. Folders that ``CommitLog.current`` no longer lists can be expired by
the storage system's retention rules.
"""

import json
import uuid
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from ledgerfold.plans.joins import null_safe_join
from ledgerfold.sources.filesystem import Location

STATE_BUCKETS = "spark.ledgerfold.stateBuckets"
DEFAULT_STATE_BUCKETS = 16

_FOLDERS_PER_COMMIT = 256

Batch = int | str


class Commit(NamedTuple):
    """A table snapshot: the contents of commit ``earlier``, if any, plus ``folders`` and their active buckets."""

    version: int = 0
    batch: str | None = None
    folders: tuple[tuple[str, list[int]], ...] = ()
    earlier: int = 0
    buckets: int = 0


class CommitLog:
    """Tracks the committed data folders of one output location."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def latest(self) -> Commit:
        """Return the latest commit. The ``latest`` file only hints where to start, as it may be stale or empty."""
        hint = self._at("latest")
        version = int(hint.read() or 0) if hint.exists() else 0
        while self._at(version + 1).exists():
            version += 1
        return self._read(version)

    def current(self) -> list[str]:
        """Return the data folders of the current snapshot, oldest first."""
        chain = [self.latest()]
        while chain[-1].earlier:
            chain.append(self._read(chain[-1].earlier))
        return [
            self.folder(name)
            for commit in reversed(chain)
            for name, _ in commit.folders
        ]

    def has(self, batch_id: Batch | None) -> bool:
        return batch_id is not None and (
            self._taken(batch_id).exists() or self.latest().batch == str(batch_id)
        )

    def folder(self, name: str) -> str:
        return f"{self.path}/data/_change={name}"

    def publish(self, after: Commit, batch_id: Batch | None, **contents) -> Commit:
        """Commit the given contents as the version following ``after``. Fails if that version already exists."""
        if after.batch is not None:
            self._taken(after.batch).write(overwrite=True)
        commit = Commit(
            after.version + 1, None if batch_id is None else str(batch_id), **contents
        )
        staging_file = self._at(f"draft-{uuid.uuid4().hex}")
        staging_file.write(json.dumps(commit).encode())
        staging_file.rename(self._at(commit.version))
        self._at("latest").write(b"%d" % commit.version, overwrite=True)
        return commit

    def _at(self, name: int | str) -> Location:
        return Location(self.spark, f"{self.path}/commits/{name}")

    def _taken(self, batch_id: Batch) -> Location:
        return self._at(f"batch-{quote(str(batch_id), safe='')}")

    def _read(self, version: int) -> Commit:
        return Commit(*json.loads(self._at(version).read())) if version else Commit()


class Table:
    """A Parquet table that supports appends and full overwrites."""

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        """With a ``schema``, a table that was never written reads as empty; without one, reading it fails."""
        self.commits = CommitLog(spark, path)
        self.schema = schema
        self._written_schema: StructType | None = None

    def append(self, rows: DataFrame, batch_id: Batch) -> int:
        """Append a batch unless it is already committed. Return the number of rows written."""
        latest = self.commits.latest()
        base_commit = (
            latest
            if len(latest.folders) < _FOLDERS_PER_COMMIT
            else Commit(earlier=latest.version)
        )
        return self._write(rows, batch_id, latest, base_commit)

    def overwrite(self, rows: DataFrame, batch_id: Batch | None = None) -> int:
        """Overwrite the table and return the number of rows written."""
        return self._write(rows, batch_id, self.commits.latest(), Commit())

    @contextmanager
    def replacing(self, rows: DataFrame) -> Iterator[DataFrame]:
        """Stage new contents and yield a scan of them. They are committed only if the ``with`` block succeeds."""
        name = uuid.uuid4().hex
        rows.write.parquet(self.commits.folder(name))
        yield self.commits.spark.read.schema(rows.schema).parquet(
            self.commits.folder(name)
        )
        self.commits.publish(self.commits.latest(), None, folders=((name, []),))
        self._written_schema = rows.schema

    def read(self) -> DataFrame:
        spark = self.commits.spark
        folders = self.commits.current()
        schema = self.schema or self._written_schema
        if folders:
            return (spark.read.schema(schema) if schema else spark.read).parquet(
                *folders
            )
        if schema is None:
            raise FileNotFoundError(
                f"Nothing has been published at {self.commits.path}"
            )
        return _empty_dataframe(spark, schema)

    def _write(
        self, rows: DataFrame, batch_id: Batch | None, latest: Commit, kept: Commit
    ) -> int:
        if self.commits.has(batch_id):
            return 0
        observation = Observation()
        name = uuid.uuid4().hex
        rows.observe(observation, expr("count(1) AS written")).write.parquet(
            self.commits.folder(name)
        )
        self.commits.publish(
            latest, batch_id, folders=(*kept.folders, (name, [])), earlier=kept.earlier
        )
        self._written_schema = rows.schema
        return observation.get["written"]


class KeyedTable:
    """A merge-on-read Parquet table that upserts by key without rewriting other rows.

    Rows are partitioned into buckets by a hash of the first key column, and a lookup scans only the matching
    buckets. Reads return the latest version of each key. A bucket is compacted once it accumulates more than
    ``compact_after`` changes. The number of buckets is fixed by the first write, from
    the ``spark.ledgerfold.stateBuckets`` setting.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        *,
        unique: bool = True,
        compact_after: int = 24,
    ):
        """``unique`` declares that each key has at most one row, which makes reads cheaper."""
        self.commits = CommitLog(spark, path)
        self.schema = schema
        self.key = list(key)
        self.unique = unique
        self.compact_after = compact_after

    def upsert(
        self, rows: DataFrame, batch_id: Batch, clear: DataFrame | None = None
    ) -> None:
        """Insert or replace all rows for the keys in ``rows``. Keys in ``clear`` but not in ``rows`` are deleted."""
        if self.commits.has(batch_id):
            return
        changes = rows.withColumn("_present", lit(True))
        if clear is not None:
            changes = changes.unionByName(
                clear.selectExpr(*self.key, "false AS _present"),
                allowMissingColumns=True,
            )
        commit = self._write(changes, self.commits.latest(), batch_id, replaced=set())
        change_counts = Counter(
            bucket for _, buckets in commit.folders for bucket in buckets
        )
        if buckets_to_compact := {
            bucket
            for bucket, count in change_counts.items()
            if count > self.compact_after
        }:
            compacted = self._newest(
                self._changes(commit, buckets_to_compact)
            ).withColumn("_present", lit(True))
            self._write(compacted, commit, None, replaced=buckets_to_compact)

    def read(self, lookup_keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to ``lookup_keys``, a DataFrame of leading key columns."""
        commit = self.commits.latest()
        if lookup_keys is None or not commit.folders:
            return self._newest(self._changes(commit, set(range(commit.buckets))))
        buckets = {
            row[0]
            for row in lookup_keys.select(self._bucket(commit.buckets))
            .distinct()
            .collect()
        }
        return self._newest(
            null_safe_join(
                self._changes(commit, buckets), lookup_keys, lookup_keys.columns, "semi"
            )
        )

    def _bucket(self, buckets: int) -> Column:
        return expr(f"int(pmod(xxhash64(string({self.key[0]})), {buckets}))")

    def _changes(self, commit: Commit, buckets: set[int]) -> DataFrame:
        spark = self.commits.spark
        schema = f"{self.schema}, _present boolean, _version bigint"
        partitions = [
            (name, bucket)
            for name, active in commit.folders
            for bucket in buckets.intersection(active)
        ]
        if not partitions:
            return _empty_dataframe(spark, schema)
        reader = spark.read.schema(f"{schema}, _change string, _bucket int")
        folders = {self.commits.folder(name) for name, _ in partitions}
        changes = reader.option("basePath", f"{self.commits.path}/data").parquet(
            *folders
        )
        partition_literals = ", ".join(
            f"'{name}/{bucket}'" for name, bucket in partitions
        )
        return changes.filter(
            f"concat(_change, '/', _bucket) IN ({partition_literals})"
        ).drop("_change", "_bucket")

    def _newest(self, changes: DataFrame) -> DataFrame:
        if self.unique:
            value_columns = ", ".join(
                column for column in changes.columns if column not in self.key
            )
            latest_row = expr(
                f"max_by(struct({value_columns}), struct(_version, _present)) AS _row"
            )
            latest = (
                changes.groupBy(*self.key).agg(latest_row).select(*self.key, "_row.*")
            )
        else:
            latest_versions = changes.groupBy(*self.key).agg(
                F.max("_version").alias("_version")
            )
            latest = null_safe_join(
                changes, latest_versions, latest_versions.columns, "semi"
            )
        return latest.filter("_present").select(*changes.columns[:-2])

    def _write(
        self,
        changes: DataFrame,
        after: Commit,
        batch_id: Batch | None,
        replaced: set[int],
    ) -> Commit:
        spark, name = self.commits.spark, uuid.uuid4().hex
        buckets = after.buckets or int(
            spark.conf.get(STATE_BUCKETS, str(DEFAULT_STATE_BUCKETS))
        )
        bucketed = changes.withColumns(
            {
                "_version": expr(f"{after.version + 1}L"),
                "_bucket": self._bucket(buckets),
            }
        )
        # Rebalancing writes a small bucket as one file and splits a skewed bucket across tasks.
        bucketed.hint("rebalance", "_bucket").write.partitionBy("_bucket").parquet(
            self.commits.folder(name)
        )
        entries = Location(spark, self.commits.folder(name)).names()
        written = [
            int(entry.removeprefix("_bucket="))
            for entry in entries
            if entry.startswith("_bucket=")
        ]
        folders = [
            *(
                (folder, sorted(set(active) - replaced))
                for folder, active in after.folders
            ),
            (name, written),
        ]
        active_folders = tuple((folder, active) for folder, active in folders if active)
        return self.commits.publish(
            after, batch_id, folders=active_folders, buckets=buckets
        )


class HighWaterMark:
    """Tracks the maximum integer value seen across batches."""

    def __init__(self, spark: SparkSession, path: str):
        self._marks = Table(spark, path, "previous bigint, latest bigint")

    def advance(
        self, rows: DataFrame, value_expr: str, batch_id: Batch
    ) -> tuple[int | None, int | None]:
        """Update the mark and return the maximum of the SQL ``value_expr`` before and after this batch.

        Retrying the batch returns the same result.
        """
        previous_mark = self._marks.read().selectExpr("latest AS previous", "latest")
        candidates = previous_mark.unionByName(
            rows.selectExpr(f"{value_expr} AS latest"), allowMissingColumns=True
        )
        self._marks.overwrite(
            candidates.selectExpr("max(previous) AS previous", "max(latest) AS latest"),
            batch_id,
        )
        return tuple(self._marks.read().first())


def _empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    return spark.createDataFrame([], schema).limit(0)
