"""Cluster candidate buckets into verified near-duplicate components without enumerating every pair in a bucket.

1. Compare each bucket member with the bucket's *pivot*: the member whose buckets have the largest total size,
   and so the likely source of the other texts. This takes linear time and merges a group of duplicates
   of any size.
2. If a bucket still spans several components, use the members outside the largest one as *probes* and compare
   them with all members. No edge is missed: any two texts in a bucket are either compared or already connected.
3. A group with too many probes is *oversized*, e.g. pages that share only a template. It is not compared directly
   but split into finer buckets by a caller-supplied exact filter, and those buckets go through steps 1 and 2.

Buckets with the same pivot are merged, so a text is shuffled once rather than once per bucket. Comparisons run in
bounded-size tiles distributed across all tasks, and each task emits only the edges that merge components.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from doorstep.llm.arrays import concat_ranges, run_start_mask
from doorstep.llm.corpus import store
from doorstep.operators.components import connected_components, find_local_components
from doorstep.operators.joins import lookup_join

TILE_SIDE_BYTES = 1 << 19
# Minimum size counted per row when batching tiles, which bounds the number of pairs per batch.
_MIN_ROW_BYTES = 512


class ComparisonLimits(NamedTuple):
    """Approximate rows per tile side (``tile_rows``) and the probe count above which a group is oversized (``crowd``).

    Both affect performance only, not the result.
    """

    tile_rows: int = 128
    crowd: int = 4096


Verify = Callable[[pa.Array, np.ndarray, np.ndarray], np.ndarray]
Refine = Callable[[DataFrame], DataFrame]


def cluster_candidates(
    members: DataFrame,
    texts: DataFrame,
    verify: Verify,
    refine: Refine | None,
    limits: ComparisonLimits,
) -> DataFrame:
    """Return each matched ``node`` with the smallest node in its connected component as ``component``.

    ``texts`` is a materialized table of ``node``, ``tag`` and ``text``. ``members`` maps each ``tag`` to a ``bucket``
    and that bucket's ``size``. ``verify(texts, left, right)`` returns whether each pair of indices into a text array
    is a match. ``refine`` maps the ``bucket``, ``tag`` and ``text`` of oversized groups to finer bucket memberships.
    """
    tile_fraction = least(
        greatest(octet_length("text") / TILE_SIDE_BYTES, lit(1 / limits.tile_rows)),
        lit(1.0),
    )
    nodes = members.join(
        texts.select("tag", "node", tile_fraction.alias("share")), "tag"
    )
    pivot_priority = struct(
        F.sum("size").over(Window.partitionBy("tag")).alias("company"), "node"
    )
    members = store(
        nodes.select(
            "bucket", "size", "node", "share", pivot_priority.alias("standing")
        )
    )

    pivot_components = store(
        connected_components(
            _compare_candidates(
                _with_tile_grid(store(_group_by_pivot(members))), texts, verify
            )
        )
    )
    unresolved = store(_group_unresolved(members, pivot_components))
    is_oversized = (col("probes") > limits.crowd) & lit(refine is not None)
    merged = connected_components(
        _compare_candidates(
            _with_tile_grid(unresolved).filter(~is_oversized), texts, verify
        )
    )
    if _tile_grid_sizes(unresolved).filter(is_oversized).count():
        oversized = (
            _with_tile_grid(unresolved)
            .filter(is_oversized)
            .join(texts, "node")
            .withColumnRenamed("group", "bucket")
        )
        refined = cluster_candidates(
            refine(store(oversized.select("bucket", "tag", "text"))),
            texts,
            verify,
            None,
            limits,
        )
        return connected_components(pivot_components.union(merged).union(refined))

    relabelled = lookup_join(
        pivot_components, merged.toDF("component", "merged"), ["component"]
    )
    assignments = relabelled.select(
        "node", coalesce("merged", "component").alias("component")
    ).unionByName(merged)
    return assignments.groupBy("node").agg(F.min("component").alias("component"))


def _group_by_pivot(members: DataFrame) -> DataFrame:
    """Build comparison groups with the pivot as the only probe."""
    pivots = members.groupBy("bucket").agg(F.max("standing")["node"].alias("group"))
    grouped = (
        lookup_join(members, pivots, ["bucket"], "inner")
        .select("group", "node", "share")
        .distinct()
    )
    return grouped.withColumns(
        {"label": col("node"), "probe": col("node") == col("group")}
    )


def _group_unresolved(members: DataFrame, components: DataFrame) -> DataFrame:
    """Build groups whose probes lie outside the largest component. The pivot pass already resolved buckets of two."""
    labelled = members.filter(col("size") > 2).join(components, "node", "left")
    labelled = labelled.withColumn("label", coalesce("component", "node"))
    component_stats = labelled.groupBy("bucket", "label").agg(
        count("*").alias("count"), F.max("standing").alias("hub")
    )
    largest = F.max(struct("count", "hub", "label"))["label"].alias("largest")
    bucket_stats = component_stats.groupBy("bucket").agg(
        largest, F.max("hub").alias("hub"), count("*").alias("classes")
    )
    grouped = lookup_join(
        labelled, bucket_stats.filter(col("classes") > 1), ["bucket"], "inner"
    )
    group_key = xxhash64("hub", "largest")
    is_probe = col("label") != col("largest")
    return grouped.select(
        group_key.alias("group"), "node", "share", "label", is_probe.alias("probe")
    ).distinct()


def _tile_grid_sizes(groups: DataFrame) -> DataFrame:
    """Return each group's number of ``probes`` and the ``height`` and ``width`` of its tile grid."""
    # Decimal sums are order-independent, so a retried task computes the same grid.
    tile_fraction = col("share").cast("decimal(7, 6)")
    return groups.groupBy("group").agg(
        count_if("probe").alias("probes"),
        ceil(F.sum(when(col("probe"), tile_fraction))).cast("long").alias("height"),
        ceil(F.sum(tile_fraction)).cast("long").alias("width"),
    )


def _with_tile_grid(groups: DataFrame) -> DataFrame:
    return lookup_join(groups, _tile_grid_sizes(groups), ["group"], "inner")


def _compare_candidates(
    groups: DataFrame, texts: DataFrame, verify: Verify
) -> DataFrame:
    """Compare the probes of each ``_with_tile_grid`` group with all its members and return edges between labels."""

    def assign_tile(row: Column, column: Column, is_probe: bool) -> Column:
        return struct(
            xxhash64("group", row, column).alias("tile"), lit(is_probe).alias("asks")
        )

    row, column = (
        pmod(xxhash64("node"), col(dimension)) for dimension in ("height", "width")
    )
    member_tiles = transform(
        sequence(lit(0), col("height") - 1), lambda i: assign_tile(i, column, False)
    )
    probe_tiles = transform(
        sequence(lit(0), col("width") - 1), lambda j: assign_tile(row, j, True)
    )
    assignments = when(col("probe"), concat(member_tiles, probe_tiles)).otherwise(
        member_tiles
    )

    with_text = groups.join(texts.select("node", "text"), "node")
    tiles = (
        with_text.select("node", "label", "text", inline(assignments))
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    label_type = groups.schema["label"].dataType.simpleString()
    return tiles.mapInArrow(
        partial(_emit_verified_edges, verify), f"node {label_type}, root {label_type}"
    )


def _emit_verified_edges(
    verify: Verify, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_tile(batches):
        tile_ids, is_probe = batch["tile"].to_numpy(), batch["asks"].to_numpy(
            zero_copy_only=False
        )
        probes, members = np.flatnonzero(is_probe), np.flatnonzero(~is_probe)
        starts, ends = (
            np.searchsorted(tile_ids[members], tile_ids[probes], side)
            for side in ("left", "right")
        )
        left = np.repeat(probes, ends - starts)
        right = members[concat_ranges(starts, ends - starts)]

        labels, nodes = (
            batch[name].dictionary_encode().indices.to_numpy()
            for name in ("label", "node")
        )
        labels_differ = labels[left] != labels[right]
        left = nodes[left[labels_differ]].astype(np.int64)
        right = nodes[right[labels_differ]].astype(np.int64)
        left, right = np.divmod(
            np.unique(np.minimum(left, right) * len(nodes) + np.maximum(left, right)),
            len(nodes),
        )

        unique_nodes = batch.take(np.unique(nodes, return_index=True)[1])
        is_match = verify(unique_nodes["text"], left, right)
        if is_match.any():
            edges = {
                "a": unique_nodes["label"].take(left[is_match]),
                "b": unique_nodes["label"].take(right[is_match]),
            }
            yield find_local_components(pa.table(edges))


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by tile so that small tiles share a batch and no tile is split across batches."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        row_bytes = np.maximum(
            pc.binary_length(buffer["text"]).to_numpy(), _MIN_ROW_BYTES
        )
        tile_starts = np.flatnonzero(run_start_mask(buffer["tile"].to_numpy()))
        batch_starts = tile_starts[
            run_start_mask(np.cumsum(row_bytes)[tile_starts] // (2 * TILE_SIDE_BYTES))
        ]
        yield from (
            buffer[start:end] for start, end in zip(batch_starts, batch_starts[1:])
        )
        buffer = buffer[batch_starts[-1] :]
    if buffer is not None:
        yield buffer
