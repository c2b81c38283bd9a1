"""Assign rows to contiguous shards of nearly equal size using global prefix sums."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    octet_length,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from doorstep.llm.corpus import store
from doorstep.operators.columns import literal_name


def stored_size() -> Column:
    """Return a document's stored size in bytes: its UTF-8 text length (0 if null) plus one separator."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    shards: int,
    size: Column | None = None,
    order: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add each row's ``size``, zero-based ``shard`` and consecutive ``slot`` within that shard.

    Rows are sorted by ``order``, the cumulative size is split into equal ranges, and each row is assigned to the
    range containing its midpoint. A shard therefore differs from the mean size by at most the largest row, and can
    be empty if rows are few or very large. Prefix sums are computed within range partitions, so only the partition
    totals are shuffled to a single partition.

    All rows and columns are preserved. Nulls in ``order`` sort first, ties are broken by a row hash, and duplicate
    rows each get a slot. ``size`` defaults to ``stored_size``; nulls and values below 1 count as 1. Empty input
    returns no rows.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    row = struct(*map(literal_name, docs.drop("size", "shard", "slot").columns))
    size = greatest((stored_size() if size is None else size).cast("long"), lit(1))
    sort_key = struct(*map(literal_name, order))
    ordered = docs.select(row.alias("row"), size.alias("size"), sort_key.alias("key"))
    ordered = ordered.repartitionByRange("key", "size").sortWithinPartitions(
        "key", "size", xxhash64(to_json("row"))
    )
    ordered = ordered.select("row", "size", spark_partition_id().alias("part"))

    # Range boundaries are sampled, so the totals and the rows must be read from the same materialized result.
    schema = StructType(
        [*ordered.schema, *StructType.fromDDL("bytes_before long, rows_before long")]
    )
    local_sums = store(ordered.mapInArrow(_local_prefix_sums, schema))
    preceding = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = local_sums.groupBy("part").agg(
        F.sum("size").alias("bytes"), count("*").alias("rows")
    )
    partition_offsets = totals.select(
        "part",
        *(
            coalesce(F.sum(name).over(preceding), lit(0)).alias(f"{name}_origin")
            for name in ("bytes", "rows")
        ),
        F.sum("bytes").over(Window.partitionBy()).alias("total"),
    )

    # Both broadcast tables are small: one row per partition and one row per shard.
    twice_midpoint = "cast(2 * (bytes_origin + bytes_before) + size as decimal(20))"
    assigned = local_sums.join(broadcast(partition_offsets), "part").withColumns(
        {
            "shard": expr(f"{twice_midpoint} * {shards} div (2 * total)").cast("int"),
            "rank": col("rows_origin") + col("rows_before"),
        }
    )
    shard_offsets = assigned.groupBy("shard").agg(F.min("rank").alias("first"))
    slot = col("rank") - col("first")
    return assigned.join(broadcast(shard_offsets), "shard").select(
        "row.*", "size", "shard", slot.alias("slot")
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard, with each file sorted by slot. Fails if ``path`` exists."""
    assigned.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _local_prefix_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    byte_offset = row_offset = 0
    for batch in batches:
        sizes = batch["size"].to_numpy()
        batch = batch.append_column(
            "bytes_before", pa.array(byte_offset + np.cumsum(sizes) - sizes)
        )
        yield batch.append_column(
            "rows_before", pa.array(row_offset + np.arange(len(sizes)))
        )
        byte_offset = byte_offset + sizes.sum()
        row_offset = row_offset + len(sizes)
