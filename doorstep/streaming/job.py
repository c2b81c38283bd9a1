"""The base class for checkpointed streaming jobs, and a helper to backfill them from archived data."""

from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from doorstep.incremental.deliveries import split_in_order
from doorstep.scratch import new_scratch_path, scratch_scope
from doorstep.session import configured, run_concurrently

# No job uses a watermark, because late data must never be dropped. State therefore grows with the
# input and is kept in RocksDB rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_START_LOCK = Lock()


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in ``folder`` and resumes from there on restart."""

    output_mode = "update"
    # The raw columns that the job reads. Empty means all columns.
    input_columns: Collection[str] = ()

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def stream(self, *landing_dirs: str) -> DataFrame:
        """Build the stream of new or changed rows from the files in the landing directories."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of ``stream``. Implementations must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    def start(
        self,
        *landing_dirs: str,
        every: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the streaming query.

        By default it processes all available files and stops. Set ``every`` to a trigger interval such as
        "5 minutes" to keep it running. ``state_partitions`` defaults to the session's shuffle partitions and
        cannot be changed after the first start.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        partition_conf = (
            {"spark.sql.shuffle.partitions": str(state_partitions)}
            if state_partitions
            else {}
        )
        writer = (
            self.stream(*landing_dirs)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._run_batch)
            .option("checkpointLocation", f"{self.folder}/_checkpoint")
            .trigger(**trigger)
        )
        # A streaming query copies the session configuration when it starts.
        with _START_LOCK, configured(self.spark, {**STATE_SETTINGS, **partition_conf}):
            return writer.start()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.store(batch_df, batch_id)


def replay(
    job: StreamJob, archives: Sequence[DataFrame], arrival_col: str, num_runs: int = 2
) -> DataFrame:
    """Backfill a new job from one archived table per input, and return its stored result.

    Each archive is split into ``num_runs`` batches ordered by ``arrival_col``. The batches are written to the
    landing directories one run at a time, and the job runs to completion after each, as it would under a scheduler.
    """
    spark = job.spark
    landing_dirs = [f"{new_scratch_path(spark, 'landing')}.parquet" for _ in archives]
    num_partitions = max(archive.rdd.getNumPartitions() for archive in archives)

    def write_to_landing(df: DataFrame, folder: str) -> None:
        unused_columns = set(df.columns) - set(job.input_columns or df.columns)
        df.drop(*unused_columns).write.mode("append").parquet(folder)

    for batches in zip(
        *(split_in_order(archive, arrival_col, num_runs) for archive in archives)
    ):
        run_concurrently(
            spark,
            (
                partial(write_to_landing, df, folder)
                for df, folder in zip(batches, landing_dirs)
            ),
        )
        job.start(
            *landing_dirs, state_partitions=max(num_partitions, 1)
        ).awaitTermination()
    return job.read()
