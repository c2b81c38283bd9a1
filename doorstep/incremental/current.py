"""The current state of every sub-order, maintained by upserting batches of changed rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct, when

from doorstep.operators.columns import all_not_null
from doorstep.operators.duplicates import deduplicate_keep_last, get_latest_records
from doorstep.scratch import materialize, scratch_scope
from doorstep.session import configured, run_concurrently
from doorstep.sinks.batches import BatchLog, KeyedTable

START = 0
# Origin of a sub-order: the sheet only, both the sheet and updates, or updates only.
KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"
# Keep input partitions small: each task sorts its trips, which expand to about 15x their Parquet size.
_SORTABLE_SPLITS = {"spark.sql.files.maxPartitionBytes": "24m"}


class CurrentTrips:
    """A table with one row per sub-order: its latest update, or its last sheet row if it has no updates."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._table = KeyedTable(spark, f"{base_dir}/current_trips", ["suborder_id"])
        self._quarantine = BatchLog(spark, f"{base_dir}/updates_without_suborder")

    def start(self, trips: DataFrame) -> None:
        """Run the initial load, storing the last silver row of each sub-order as batch ``START``."""
        deduplicated = deduplicate_keep_last(
            trips.filter(all_not_null("suborder_id")), ["suborder_id"], "row_id"
        )
        initial_metadata = {
            "update_id": lit(None).cast("bigint"),
            "changed_at": lit(None).cast("timestamp_ntz"),
            "origin": lit(KEPT),
        }
        with configured(self._spark, _SORTABLE_SPLITS):
            self._table.upsert(
                deduplicated.drop("row_id", "copies").withColumns(initial_metadata),
                START,
            )

    def merge(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert cleaned updates with the columns passed to ``start``. ``batch_id`` must exceed all earlier IDs.

        An update replaces the whole row if it is newer by ``changed_at``, then ``update_id``. Stale and
        duplicate updates are therefore ignored, and an interrupted batch is safe to retry. Updates with
        a null ``suborder_id`` are quarantined.
        """
        with scratch_scope(self._spark):
            upserts = self._winners(
                updates.filter(all_not_null("suborder_id")), batch_id
            )
            run_concurrently(
                self._spark,
                [
                    lambda: self._quarantine.append(
                        updates.filter(isnull("suborder_id")), batch_id
                    ),
                    lambda: self._table.upsert(upserts, batch_id),
                ],
            )

    def read(self) -> DataFrame:
        """Return the current rows with their ``update_id``, ``changed_at`` and ``origin`` metadata."""
        return self._table.read(in_first_batch=col("origin") == UPDATED)

    def quarantined(self) -> DataFrame:
        """Return the distinct updates quarantined for a null ``suborder_id``."""
        return self._quarantine.read().distinct()

    def batch_ids(self) -> list[int]:
        """Return the IDs of all merged batches, beginning with ``START``."""
        return self._table.changes.batch_ids()

    def changes(self, batch_id: int) -> DataFrame:
        """Return a batch's changelog: upserted rows with ``sign`` 1 and the rows they replaced with -1."""
        upserted = self._table.changes.read([batch_id])
        additions = upserted.withColumn("sign", lit(1))
        if batch_id == START:
            return additions
        replaced = self._table.look_up(upserted.select("suborder_id"), before=batch_id)
        return additions.unionByName(replaced.withColumn("sign", lit(-1)))

    def _winners(self, updates: DataFrame, batch_id: int) -> DataFrame:
        """Select the rows to upsert. The batch's keys are materialized because the lookup reads them three times."""
        lookup_keys = materialize(updates.select("suborder_id").distinct())
        stored = self._table.look_up(
            lookup_keys, before=batch_id, columns=["changed_at", "update_id", "origin"]
        )
        version = struct("changed_at", "update_id")
        origin = col("origin")
        stored_versions = stored.select(
            "suborder_id", version.alias("stored_version"), "origin"
        )
        return (
            get_latest_records(updates, ["suborder_id"], version)
            .join(stored_versions, "suborder_id", "left")
            .filter(
                origin.isNull() | (origin == KEPT) | (version > col("stored_version"))
            )
            .withColumn("origin", when(origin != INSERTED, UPDATED).otherwise(INSERTED))
            .select(self._table.columns(before=batch_id))
        )
