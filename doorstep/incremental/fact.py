"""Incremental loading of the trip fact table by source file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from doorstep.layers.silver import silver_trips
from doorstep.layers.star import trip_fact
from doorstep.sinks.batches import BatchLog


class IncrementalFact:
    """A stored trip fact table with a manifest of loaded source files.

    Each run writes its rows before updating the manifest. If it is interrupted in between, the next run
    recovers the missing entries from the stored rows, so each file is loaded exactly once.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._rows = BatchLog(spark, f"{base_dir}/trip_fact")
        self._files = BatchLog(spark, f"{base_dir}/loaded_files")

    def load(self, raw_trips: DataFrame) -> None:
        """Clean and append the rows of every ``source_file`` not yet loaded, regardless of their dates."""
        run_ids = self._rows.batch_ids()
        for run_id in sorted(set(run_ids) - set(self._files.batch_ids())):
            self._record_files(run_id)

        new_trips = (
            raw_trips.join(self.loaded_files(), "source_file", "left_anti")
            if run_ids
            else raw_trips
        )
        fact = trip_fact(
            silver_trips(new_trips.withColumnRenamed("source_file", "file")), "file"
        )
        run_id = max(run_ids, default=0) + 1
        self._rows.append(fact.withColumnRenamed("file", "source_file"), run_id)
        self._record_files(run_id)

    def read(self) -> DataFrame:
        """Return all fact rows with their ``source_file``."""
        return self._rows.read()

    def loaded_files(self) -> DataFrame:
        """Return the manifest: each ``source_file`` with its number of ``trips`` and the ``run`` that loaded it."""
        return self._files.read()

    def daily_totals(self) -> DataFrame:
        """Return trip totals and the number of distinct source files per promised date."""
        return (
            self.read()
            .groupBy("date_key")
            .agg(
                count("*").alias("trips"),
                F.sum("is_on_time").alias("on_time"),
                F.sum("is_undelivered").alias("undelivered"),
                count_distinct("source_file").alias("files"),
            )
        )

    def _record_files(self, run_id: int) -> None:
        file_counts = (
            self._rows.read([run_id])
            .groupBy("source_file")
            .agg(count("*").alias("trips"))
        )
        self._files.append(file_counts.withColumn("run", lit(run_id)), run_id)
