"""Blocking keys for edit-distance joins: if two lines are within k edits, one of k + 1 segments matches exactly.

The scheme is that of Li, Deng, Wang and Feng, "Pass-Join: a partition-based method for similarity joins" (VLDB 2011).
"""

from collections.abc import Iterator
from functools import partial
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    count_distinct,
    least,
    lit,
    reverse,
    substr,
    when,
)

from doorstep.llm.arrays import GOLDEN_GAMMA, hash64
from doorstep.llm.corpus import map_blocks, store
from doorstep.llm.edit_distance import code_points
from doorstep.operators.columns import union_all
from doorstep.operators.joins import lookup_join

# Stop splitting an oversized bucket once more than this many consecutive splits have failed to halve it.
_PATIENCE = 2


def probe_plan(max_edits: int) -> Iterator[tuple[int, int, int]]:
    """Enumerate the probes needed to match the segments of lines that are up to ``max_edits`` shorter.

    Yields (length difference, segment index, shift). Of ``max_edits + 1`` segments, one is unchanged and has at
    most as many edits as segments before it, and likewise after it. That bounds its shift.
    """
    for length_diff in range(max_edits + 1):
        for segment in range(max_edits + 1):
            segments_after = max_edits - segment
            for shift in range(
                max(-segment, length_diff - segments_after),
                min(segment, length_diff + segments_after) + 1,
            ):
                yield length_diff, segment, shift


def allowed_edits(length: np.ndarray, max_edits: int, min_length: int) -> np.ndarray:
    """Return the edit threshold for the shorter line of a pair: ``max_edits``, prorated below ``min_length``."""
    return np.where(
        length >= min_length, max_edits, length * max_edits // max(min_length, 1)
    )


def segment_keys(
    lines: pa.Array, max_edits: int, min_length: int
) -> tuple[np.ndarray, ...]:
    """Build join keys for indexed segments and probes from the indexed length, segment index and content.

    An indexed line has ``allowed_edits + 1`` segments, or none if it is too short for any edit. Returns arrays of
    the line index, the key, whether the entry is an indexed segment, and its start and end offsets in the line.
    """
    points, offsets = code_points(lines)
    plan = [
        (edits, *probe)
        for edits in (*range(1, max_edits), max_edits)
        for probe in probe_plan(edits)
    ]
    edits, length_diff, segment, shift = np.array(plan).T
    length = np.diff(offsets)[:, None] - length_diff
    start, end = (
        shift + length * boundary // (edits + 1) for boundary in (segment, segment + 1)
    )
    applies = (length >= 0) & (allowed_edits(length, max_edits, min_length) == edits)
    line_idx, probe_idx = valid = np.nonzero(
        applies & (start >= 0) & (end <= length + length_diff)
    )
    content_hash = _substring_hashes(
        points, offsets[line_idx] + start[valid], offsets[line_idx] + end[valid]
    )
    key = hash64(
        content_hash, length[valid] * (max_edits + 1) + segment[probe_idx]
    ).view(np.int64)
    return (
        line_idx,
        key,
        ((length_diff == 0) & (shift == 0))[probe_idx],
        start[valid],
        end[valid],
    )


def filter_candidate_buckets(records: DataFrame) -> DataFrame:
    """Return ``bucket``, ``tag`` and ``size`` for each line in a bucket with an indexed segment and multiple lines."""
    members = store(
        records.groupBy("bucket", "tag").agg(F.max("indexed").alias("indexed"))
    )
    buckets = members.groupBy("bucket").agg(
        count("*").alias("size"), F.max("indexed").alias("indexed")
    )
    buckets = buckets.filter(col("indexed") & (col("size") > 1))
    return lookup_join(members, buckets, ["bucket"], "inner").drop("indexed")


def by_finer_segments(max_edits: int, small: int, crowds: DataFrame) -> DataFrame:
    """Split oversized buckets by reapplying the segment join, without losing any matching pair.

    The edits between two lines lie outside their bucket's common prefix and suffix, and outside the segment they
    matched on. Those parts are stripped and the remainder is segmented again, until buckets have at most ``small``
    lines or stop halving.
    """
    pending = crowds.withColumn("stalls", lit(0))
    finished = []
    while not pending.isEmpty():
        min_max_aggs = [
            agg_fn(column)
            for column in ("text", reverse("text"))
            for agg_fn in (F.min, F.max)
        ]
        stats = pending.groupBy("bucket").agg(
            array(*min_max_aggs).alias("extremes"),
            F.min(F.length("text")).alias("shortest"),
            count_distinct("tag").alias("former"),
        )
        stats = stats.withColumn(
            "common", arrow_udf(_common_affixes, "array<long>")("extremes")
        ).drop("extremes")
        prefix_len = col("common")[0]
        middle_len = F.length("text") - least(prefix_len + col("common")[1], "shortest")
        trimmed = lookup_join(pending, stats, ["bucket"]).withColumn(
            "text", substr("text", prefix_len + 1, middle_len)
        )

        schema = "bucket long, tag long, indexed boolean, text string, former long, stalls int"
        records = store(map_blocks(trimmed, partial(_remainders, max_edits), schema))
        history = records.groupBy("bucket").agg(
            F.max("former").alias("former"), F.max("stalls").alias("stalls")
        )
        stalls = when(2 * col("size") > col("former"), col("stalls") + 1).otherwise(0)
        members = store(
            lookup_join(
                filter_candidate_buckets(records), history, ["bucket"]
            ).withColumn("stalls", stalls)
        )
        needs_split = (col("size") > small) & (col("stalls") <= _PATIENCE)
        finished.append(members.filter(~needs_split).select("bucket", "tag", "size"))
        oversized = members.filter(needs_split).select("bucket", "tag", "stalls")
        pending = store(
            oversized.join(
                records.select("bucket", "tag", "text"), ["bucket", "tag"]
            ).distinct()
        )
    return union_all(finished)


def _common_affixes(extremes: pa.Array) -> pa.Array:
    """Return each bucket's common prefix and suffix lengths.

    A prefix shared by the lexicographic min and max is shared by all texts. The reversed texts give the suffix.
    """
    lengths = [
        [len(commonprefix(texts[:2])), len(commonprefix(texts[2:]))]
        for texts in extremes.to_pylist()
    ]
    return pa.array(lengths, pa.list_(pa.int64()))


def _remainders(max_edits: int, block: pa.RecordBatch) -> pa.RecordBatch:
    """Emit one row per segment and probe, with its sub-bucket key and the text with that substring removed."""
    line_idx, key, indexed, start, end = segment_keys(block["text"], max_edits, 0)
    texts = block["text"].to_pylist()
    bucket = hash64(key, block["bucket"].to_numpy()[line_idx]).view(np.int64)
    remainders = pa.array(
        [
            texts[row][:low] + texts[row][high:]
            for row, low, high in zip(line_idx, start, end)
        ],
        pa.string(),
    )
    tag, parent_size, stalls = (
        block[name].take(line_idx) for name in ("tag", "former", "stalls")
    )
    return pa.record_batch(
        dict(
            bucket=bucket,
            tag=tag,
            indexed=indexed,
            text=remainders,
            former=parent_size,
            stalls=stalls,
        )
    )


def _substring_hashes(
    points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute polynomial substring hashes from prefix sums, each normalized by the power at its start offset."""
    powers = np.full(len(points) + 1, GOLDEN_GAMMA).cumprod()
    sums = np.zeros(len(points) + 1, dtype=np.uint64)
    np.cumsum(points * powers[:-1], out=sums[1:])
    return hash64(
        (sums[ends] - sums[starts])
        * powers[len(points) - starts]
        * np.uint64(pow(int(powers[-1]), -1, 2**64))
    )
