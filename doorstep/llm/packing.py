"""Pack tokenized documents into training sequences using best-fit vector bin packing.

The two scoring heuristics follow Panigrahy, Talwar, Uyeda and Wieder, "Heuristics for Vector Bin Packing" (2011).
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from doorstep.llm.corpus import map_blocks, store, deduplicate_texts_by_id
from doorstep.llm.tokens import Encoder
from doorstep.operators.columns import literal_name

POOL_PIECES = 8192

# Score bins (lower is better) from the space left after placement and the piece's demand, as fractions of capacity.
BIN_SCORES = {
    "norm": lambda residual, demand, weights: weights @ residual**2,
    "dot": lambda residual, demand, weights: (weights * demand) @ residual,
}


class SequenceCapacity(NamedTuple):
    """Capacity limits for one sequence. A piece's ``attention`` cost is the square of its length."""

    tokens: int = 2048
    documents: int = 128
    attention: int = 2048**2


def split_into_pieces(
    docs: DataFrame,
    max_tokens: int = 2048,
    end_id: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize and split documents, returning one row per ``piece`` with its ``start``, ``length`` and ``ids``.

    ``end_id`` is appended to each document's tokens, and ``ids`` stores them as little-endian uint32. Only documents
    longer than ``max_tokens`` are split: the first piece holds the remainder and the rest are full length.

    A null or empty text yields only ``end_id``. Null and duplicate ids are handled by ``corpus.deduplicate_by_id``,
    and other columns are ignored. Texts are never truncated, and empty input returns no rows.
    """
    split_block = partial(
        _cut, Encoder(docs.sparkSession, tokenizer_path), max_tokens, end_id
    )
    return map_blocks(
        deduplicate_texts_by_id(docs),
        split_block,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    score: str = "norm",
    weights: tuple[float, float, float] = (1.0, 0.05, 0.05),
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Add ``sequence_id`` and a contiguous ``offset`` to the output of ``split_into_pieces``, keeping other columns.

    Pieces are hash-partitioned into pools of about ``pool_pieces``, so each pool follows the corpus's length
    distribution regardless of source. Each pool is packed longest first, with ties broken by id. A piece goes to
    the lowest-scoring sequence that fits it in every dimension. The score is the weighted ``norm`` of the residual
    capacity, or the weighted ``dot`` product of that residual and the piece's demand. Raises ``ValueError`` if a
    piece does not fit an empty sequence. Empty input returns no rows.
    """
    if score not in BIN_SCORES:
        raise ValueError(f"score must be one of {', '.join(BIN_SCORES)}")
    pieces = store(pieces.drop("sequence_id", "offset"))
    num_pieces, max_length = pieces.agg(
        count("*"), coalesce(F.max("length"), lit(0))
    ).first()
    if any(
        demand > limit
        for demand, limit in zip((max_length, 1, max_length**2), capacity)
    ):
        raise ValueError(f"A piece of {max_length} tokens exceeds {capacity}")

    num_pools = max(1, math.ceil(num_pieces / pool_pieces))
    pool_id = pmod(xxhash64("doc_id", "piece"), lit(num_pools)).cast("int")
    pooled = pieces.select(
        pool_id.alias("pool"), struct(*map(literal_name, pieces.columns)).alias("row")
    )
    schema = StructType(
        [*pieces.schema, *StructType.fromDDL("sequence_id long, offset long")]
    )
    pack = partial(_pack_pool, capacity, score, weights)
    return (
        pooled.repartitionById(num_pools, "pool")
        .groupBy("pool")
        .applyInArrow(lambda table: pack(table), schema)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's token ``ids``, plus the ``doc_ids`` and ``lengths`` of its pieces for building masks."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    columns = [
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
        ids.alias("ids"),
    ]
    return (
        packed.groupBy("sequence_id").agg(sorted_pieces).select("sequence_id", *columns)
    )


def best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity, score: str, weights: tuple
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each piece a bin and an offset, in input order. Ties go to the earliest opened bin."""
    limits = np.array(capacity, np.int64)
    weights = np.array(weights)
    remaining = np.tile(limits[:, None], len(lengths))
    bins = np.zeros(len(lengths), np.int64)
    offsets = np.zeros(len(lengths), np.int64)
    num_bins = 0
    for piece, demand in enumerate(
        np.column_stack([lengths, np.ones_like(lengths), lengths**2])
    ):
        feasible_bins = np.flatnonzero(
            (remaining[:, :num_bins] >= demand[:, None]).all(axis=0)
        )
        if len(feasible_bins):
            residual = (
                remaining.take(feasible_bins, axis=1) - demand[:, None]
            ) / limits[:, None]
            best_bin = feasible_bins[
                BIN_SCORES[score](residual, demand / limits, weights).argmin()
            ]
        else:
            best_bin, num_bins = num_bins, num_bins + 1
        bins[piece], offsets[piece] = best_bin, capacity.tokens - remaining[0, best_bin]
        remaining[:, best_bin] -= demand
    return bins, offsets


def _cut(
    encoder: Encoder, max_tokens: int, end_id: int, block: pa.RecordBatch
) -> pa.RecordBatch:
    rows = []
    for doc_id, text in zip(
        block["doc_id"].to_pylist(), pc.fill_null(block["text"], "").to_pylist()
    ):
        ids = np.append(encoder.ids(text), end_id).astype("<u4")
        ends = range(len(ids), 0, -max_tokens)[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            rows.append((doc_id, piece, start, end - start, ids[start:end].tobytes()))
    types = {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
    return pa.record_batch(list(zip(*rows)), pa.schema(types))


def _pack_pool(
    capacity: SequenceCapacity, score: str, weights: tuple, pool: pa.Table
) -> pa.Table:
    sort_keys = [
        ("length", "descending"),
        ("doc_id", "ascending"),
        ("piece", "ascending"),
    ]
    pieces = pa.Table.from_struct_array(pool["row"]).sort_by(sort_keys)
    bins, offsets = best_fit(
        pieces["length"].to_numpy().astype(np.int64), capacity, score, weights
    )
    pieces = pieces.append_column(
        "sequence_id", pa.array(pool["pool"][0].as_py() << 32 | bins)
    )
    return pieces.append_column("offset", pa.array(offsets))
