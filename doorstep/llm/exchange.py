"""Shuffle large numbers of small records, such as one per word, by a hashed key.

Using one Spark row per record would cost several times the record's size. Instead, each block of documents sends
one *packed row* of array columns to each *shard* of the key space, and each task then processes one whole shard.

With very many shards, a packed row would hold only one or two records. Each task therefore writes to at most
``FAN_OUT`` partitions. Above that, the shuffle has two stages: a task near the destination shard repacks the records.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from doorstep.llm.arrays import to_list_array, hash64, run_start_mask
from doorstep.llm.corpus import map_blocks

RECORDS_PER_SHARD = 1_500_000
# Approximate break-even point between the overhead of small packed rows and the cost of a second shuffle.
FAN_OUT = 16_384
# Spark's maximum number of shuffle partitions. Beyond this limit, shards get larger instead.
_MAX_SHARDS = 1 << 24
_BOUND_FOR = "bound_for"

Records = dict[str, np.ndarray]


def shard_count(spark: SparkSession, records: float) -> int:
    """Return the shard count for an estimated number of records, at least ``spark.sql.shuffle.partitions``."""
    required_shards = min(math.ceil(records / RECORDS_PER_SHARD), _MAX_SHARDS)
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), required_shards)


def map_reduce(
    docs: DataFrame,
    emit: Callable[[pa.RecordBatch], tuple[np.ndarray, Records]],
    record_types: dict[str, str],
    shards: int,
    reduce: Callable[[Records], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``emit`` to each block of ``docs``, shuffle the records into shards, and ``reduce`` each shard.

    ``emit`` also returns a 64-bit partition key per record; equal keys go to the same shard. Documents are sorted
    first so that a retried task produces the same blocks and partitions every record deterministically.
    """
    packed_df = map_blocks(
        docs.sortWithinPartitions("doc_id"),
        *make_partitioner(emit, record_types, shards),
    )
    return reduce_shards(packed_df, shards, reduce, schema)


def make_partitioner(
    emit: Callable, record_types: dict[str, str], shards: int
) -> tuple[Callable, str]:
    """Return a function that packs the output of ``emit`` into one row per shard, and the schema of those rows."""
    stride = _relay_stride(shards)
    column_types = record_types | ({_BOUND_FOR: "int"} if stride > 1 else {})
    columns_ddl = ", ".join(
        f"{name} array<{data_type}>" for name, data_type in column_types.items()
    )
    return partial(_partition_block, emit, shards, stride), f"shard int, {columns_ddl}"


def reduce_shards(
    packed_df: DataFrame, shards: int, reduce: Callable, schema: str
) -> DataFrame:
    """Repartition packed rows by shard and apply ``reduce`` to each shard's records."""
    packed_df = packed_df.repartitionById(shards, "shard")
    if _relay_stride(shards) > 1:
        relayed_df = packed_df.mapInArrow(
            partial(_reduce_partition, _relay_records),
            packed_df.drop(_BOUND_FOR).schema,
        )
        packed_df = relayed_df.repartitionById(shards, "shard")
    return packed_df.mapInArrow(partial(_reduce_partition, reduce), schema)


def combine_routes(
    group_ids: np.ndarray, key: np.ndarray, salt: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return partition keys and pre-aggregated counts that prevent skew from hot keys.

    The first record of each group in a block is partitioned by ``key`` and carries the count for the whole group.
    The rest are known duplicates, so they get a count of 0 and are spread across shards by their ``salt``.
    """
    is_first = ~pd.Series(group_ids).duplicated().to_numpy()
    counts = np.where(is_first, np.bincount(group_ids)[group_ids], 0).astype(np.int32)
    return (
        np.where(is_first, key.view(np.uint64), hash64(salt) ^ key.view(np.uint64)),
        counts,
    )


def factorize_rows(*columns: np.ndarray) -> np.ndarray:
    """Assign each distinct row a zero-based integer code, in order of first appearance."""
    codes = pd.factorize(columns[0])[0]
    for column in columns[1:]:
        codes = pd.factorize(codes * len(column) + pd.factorize(column)[0])[0]
    return codes


def _relay_stride(shards: int) -> int:
    """Return the number of adjacent shards that share a packed row in the first shuffle stage."""
    return math.ceil(shards / FAN_OUT)


def _partition_block(
    emit: Callable, shards: int, stride: int, block: pa.RecordBatch | Records
) -> pa.RecordBatch:
    partition_keys, records = emit(block)
    hashes = hash64(partition_keys)
    shard = (hashes % np.uint64(shards)).astype(np.int32)
    if stride == 1:
        return _pack_by_shard(shard, records)
    relay_offset = int(hashes.sum()) % stride
    return _pack_by_shard(
        (shard // stride * stride + relay_offset) % shards,
        records | {_BOUND_FOR: shard},
    )


def _relay_records(records: Records) -> pa.RecordBatch:
    return _pack_by_shard(records.pop(_BOUND_FOR), records)


def _pack_by_shard(shard: np.ndarray, records: Records) -> pa.RecordBatch:
    order = np.argsort(
        shard.astype(np.min_scalar_type(shard.max(initial=0))), kind="stable"
    )
    shard_starts = np.flatnonzero(run_start_mask(shard[order]))
    offsets = np.append(shard_starts, len(order))
    list_columns = {
        name: to_list_array(offsets, column[order]) for name, column in records.items()
    }
    return pa.record_batch({"shard": shard[order[shard_starts]], **list_columns})


def _reduce_partition(
    reduce: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    column_chunks = {}
    for batch in batches:
        for name in batch.schema.names[1:]:
            column_chunks.setdefault(name, []).append(
                pc.list_flatten(batch[name]).to_numpy(zero_copy_only=False)
            )
    if column_chunks:
        yield reduce(
            {
                name: np.concatenate(column_chunks.pop(name))
                for name in list(column_chunks)
            }
        )
