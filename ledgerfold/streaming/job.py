"""Base class for streaming jobs, providing an output folder, a checkpoint and exactly-once output."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerfold.plans.settings import with_defaults
from ledgerfold.plans.workspace import materialize, scratch_scope

# Spark's default state store keeps all state on the executor heaps, copies it for every batch and replays it on every
# start. These jobs keep a state row for each transfer ever seen, so use RocksDB to store the state on disk.
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamingJob(ABC):
    """A streaming query and the tables that it maintains under one folder.

    Spark replays an interrupted micro-batch with the same batch ID. Table writes are idempotent per
    batch ID, so restarting the job on the same folder neither loses nor duplicates rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations. For an aggregation, ``store`` receives the rows each batch updated."""
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of transformed rows to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the query.

        Keyword arguments go to ``DataStreamWriter.trigger``. By default, process the available input and stop.
        """
        transformed = self.transform(stream)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Compute a transformed batch exactly once, even if it is already stored, so that its state is committed.
            # Reading it back in the job's own session restores adaptive execution, which stateful queries disable.
            with scratch_scope(self.spark):
                self.store(
                    (
                        batch_df
                        if transformed is stream
                        else materialize(batch_df, self.spark)
                    ),
                    batch_id,
                )

        writer = transformed.writeStream.outputMode("update").foreachBatch(
            process_batch
        )
        checkpointed_writer = writer.option(
            "checkpointLocation", f"{self.path}/checkpoint"
        )
        with with_defaults(stream.sparkSession, _ROCKSDB_SETTINGS):
            return checkpointed_writer.trigger(
                **(trigger or {"availableNow": True})
            ).start()
