"""Streaming file sources for landing directories, and their expected schemas."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from doorstep.sheets import RETURNS, TRIPS, Sheet

# Approximate input size of each micro-batch when processing a backlog.
MAX_BYTES_PER_BATCH = 64 * 2**30
# By default Spark silently skips files modified over a week before the newest file, e.g. after a move or restore.
_FILE_SOURCE_OPTIONS = {
    "maxBytesPerTrigger": MAX_BYTES_PER_BATCH,
    "maxFileAge": "36500d",
}


def _cells(sheet: Sheet) -> str:
    return ", ".join(f"{name} string" for name in sheet.raw_names)


TRIP_SCHEMA = f"row_id bigint, {_cells(TRIPS)}"
RETURN_SCHEMA = f"row_id bigint, {_cells(RETURNS)}"
UPDATE_SCHEMA = f"update_id bigint, changed_at timestamp_ntz, received_at timestamp_ntz, {_cells(TRIPS)}"
FILE_ARCHIVE_SCHEMA = "file_id bigint, file_name string, content binary"


def read_parquet_stream(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, reading each once regardless of its modification time."""
    return (
        spark.readStream.schema(schema).options(**_FILE_SOURCE_OPTIONS).parquet(folder)
    )


def read_binary_file_stream(
    spark: SparkSession, folder: str, pattern: str
) -> DataFrame:
    """Stream the ``path`` and ``content`` of matching files under ``folder``, regardless of modification time."""
    return (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(
            pathGlobFilter=pattern, recursiveFileLookup=True, **_FILE_SOURCE_OPTIONS
        )
        .load(folder)
    )


def deduplicate_messages(updates_df: DataFrame) -> DataFrame:
    """Deduplicate on ``update_id``, no matter how late a duplicate arrives. Only the IDs are kept in state.

    Spark's streaming deduplication has no map-side combine, so each task deduplicates its own Arrow batches
    before the shuffle. This prevents partition skew when a producer keeps resending the same message.
    """
    return updates_df.mapInArrow(
        _deduplicate_within_batches, updates_df.schema
    ).dropDuplicates(["update_id"])


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, first_indexes = np.unique(batch["update_id"].to_numpy(), return_index=True)
        yield batch.take(first_indexes)
