"""Remove duplicate and near-duplicate lines with a segment-partitioned edit distance join.

Candidates are bucketed by keys from ``segments``, verified by ``edit_distance`` and clustered by ``linking``.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    lit,
    sort_array,
    struct,
)

from doorstep.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    parent_indices,
    segmented_sum,
)
from doorstep.llm.corpus import (
    annotate,
    flag_ids,
    select_id_and_text,
    join_ids,
    map_blocks,
    store,
    deduplicate_texts_by_id,
)
from doorstep.llm.edit_distance import MAX_EDITS, within_edits
from doorstep.llm.exchange import (
    Records,
    combine_routes,
    factorize_rows,
    map_reduce,
    shard_count,
)
from doorstep.llm.linking import ComparisonLimits, cluster_candidates
from doorstep.llm.segments import (
    allowed_edits,
    by_finer_segments,
    probe_plan,
    segment_keys,
    filter_candidate_buckets,
)
from doorstep.llm.words import compute_digests, has_words
from doorstep.operators.joins import lookup_join

# A line's digest is split into two halves, ``tag`` and ``tail``. Candidate generation needs only the tag.
_SEGMENT_RECORD = {
    "bucket": "long",
    "tag": "long",
    "indexed": "boolean",
    "shared": "boolean",
}
_KEEP_ORDER = ("yields", "doc_id", "line")


def find_repeated_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_length: int = 30,
    min_count: int = 2,
    limits: ComparisonLimits = ComparisonLimits(),
    yielding: DataFrame | None = None,
) -> DataFrame:
    """Return the sorted, zero-based numbers of the lines to drop as ``removed``, for each affected document.

    Lines are split on ``\\n``. Two lines match if their edit distance is at most ``max_edits`` and both have at
    least ``min_length`` code points. Below that length an edit changes more of the meaning, so the threshold scales
    with the shorter line: by default, one edit from 15 code points and none below 15. Clusters are the connected
    components of these matches. If a cluster has at least ``min_count`` occurrences in the corpus, only the first
    by id and line number is kept. Documents whose ``doc_id`` is in ``yielding`` sort after all others.

    ``docs`` must be deduplicated with ``corpus.deduplicate_by_id``; other columns are ignored. Blank lines are
    always kept, and null or empty texts have no lines. Exact duplicates are identified by a 128-bit digest and
    aggregated, so a line may occur in any number of documents. Lines are never truncated, and empty input returns
    no rows.
    """
    if not 0 <= max_edits <= min(MAX_EDITS, min_length - 1):
        raise ValueError(
            f"max_edits must be from 0 to {MAX_EDITS}, and below min_length"
        )
    docs = select_id_and_text(docs)
    lines = store(
        map_blocks(
            docs, _line_occurrences, "doc_id long, line int, tag long, tail long"
        )
    )
    members = store(_bucket_members(docs, lines.count(), max_edits, min_length))

    # From here on, only the small subset of lines that are duplicated or share a segment is shuffled.
    duplicate_tags = lines.groupBy("tag").count().filter(col("count") > 1).select("tag")
    candidates = store(
        lines.join(duplicate_tags.union(members.select("tag")), "tag", "left_semi")
    )
    if yielding is None:
        candidates = candidates.withColumn("yields", lit(False))
    else:
        candidates = flag_ids(candidates, yielding, "yields")
    clusters = _cluster_lines(docs, candidates, members, max_edits, min_length, limits)
    clustered_lines = lookup_join(
        candidates,
        clusters.filter(col("occurrences") >= min_count),
        ["tag", "tail"],
        "inner",
    )
    duplicates = clustered_lines.filter(struct(*_KEEP_ORDER) != col("keeper"))
    return store(
        duplicates.groupBy("doc_id").agg(
            sort_array(collect_list("line")).alias("removed")
        )
    )


def remove_lines(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """Drop the ``removed`` lines from each ``text``, and add ``n_lines`` (the original count) and ``n_removed``.

    ``docs`` must be the id-deduplicated input to ``find_repeated_lines``. Other columns and null texts are preserved.
    """
    # A hash join streams the texts against each partition's small table of line numbers; a merge join would sort them.
    joined = docs.drop("removed").join(removed.hint("shuffle_hash"), "doc_id", "left")
    return annotate(
        joined,
        _drop_lines_from_texts,
        "n_lines long, n_removed long, text string",
        coalesce("removed", array()),
    )


def deduplicate_lines(docs: DataFrame, **options: int) -> DataFrame:
    """Drop the lines found by ``find_repeated_lines``, returning ``n_lines``, ``n_removed`` and ``text`` per document.

    Null and duplicate ids are handled by ``corpus.deduplicate_by_id``. Null texts stay null.
    """
    docs = deduplicate_texts_by_id(docs)
    return remove_lines(docs, find_repeated_lines(docs, **options)).drop("removed")


def _bucket_members(
    docs: DataFrame, lines: int, max_edits: int, min_length: int
) -> DataFrame:
    num_shards = shard_count(
        docs.sparkSession, lines * len(list(probe_plan(max_edits)))
    )
    emit = partial(_segment_records, max_edits, min_length)
    members = map_reduce(
        docs,
        emit,
        _SEGMENT_RECORD,
        num_shards,
        _shared_segments,
        "bucket long, tag long, indexed boolean",
    )
    return filter_candidate_buckets(members)


def _cluster_lines(
    docs: DataFrame,
    lines: DataFrame,
    members: DataFrame,
    max_edits: int,
    min_length: int,
    limits: ComparisonLimits,
) -> DataFrame:
    """Return each distinct line with its cluster's total ``occurrences`` and the occurrence to retain (``keeper``)."""
    first_occurrence = F.min(struct(*_KEEP_ORDER)).alias("first")
    distinct_lines = lines.groupBy("tag", "tail").agg(
        count("*").alias("count"), first_occurrence
    )
    distinct_lines = store(
        distinct_lines.withColumn("node", concat_ws(":", F.hex("tag"), F.hex("tail")))
    )

    candidates_by_doc = distinct_lines.join(members, "tag", "left_semi").groupBy(
        "first.doc_id"
    )
    line_refs = store(
        candidates_by_doc.agg(
            collect_list(struct("node", "tag", "first.line")).alias("wanted")
        )
    )
    source_docs = join_ids(docs, line_refs.select("doc_id"), "left_semi").join(
        line_refs, "doc_id"
    )
    texts = store(
        map_blocks(
            source_docs, _extract_candidate_lines, "node string, tag long, text string"
        )
    )
    refine = partial(by_finer_segments, max_edits, limits.crowd)
    components = cluster_candidates(
        members,
        texts,
        partial(_verify_line_pairs, max_edits, min_length),
        refine,
        limits,
    )

    labelled = store(
        distinct_lines.join(components, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
    )
    cluster_stats = labelled.groupBy("component").agg(
        F.sum("count").alias("occurrences"), F.min("first").alias("keeper")
    )
    return lookup_join(labelled, cluster_stats, ["component"], "inner").select(
        "tag", "tail", "occurrences", "keeper"
    )


def _verify_line_pairs(
    max_edits: int,
    min_length: int,
    lines: pa.Array,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Return a mask of the pairs whose edit distance is within ``allowed_edits`` for the shorter line."""
    lengths = pc.utf8_length(lines).to_numpy()
    thresholds = allowed_edits(
        np.minimum(lengths[left], lengths[right]), max_edits, min_length
    )
    is_match = np.zeros(len(left), dtype=bool)
    for threshold in np.unique(thresholds).tolist():
        pair_mask = thresholds == threshold
        is_match[pair_mask] = within_edits(
            threshold, lines, left[pair_mask], right[pair_mask]
        )
    return is_match


def _split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened lines of all texts and the text offsets into that array."""
    is_nonempty = pc.fill_null(pc.binary_length(texts), 0).to_numpy() > 0
    lines = pc.split_pattern(texts.filter(is_nonempty), "\n")
    counts = np.zeros(len(texts), dtype=np.int64)
    counts[is_nonempty] = lines.value_lengths().to_numpy()
    return lines.flatten(), lengths_to_offsets(counts)


def _digest_halves(lines: pa.Array) -> np.ndarray:
    return compute_digests(lines.cast(pa.binary())).view(np.int64).T


def _line_occurrences(block: pa.RecordBatch) -> pa.RecordBatch:
    lines, offsets = _split_lines(block["text"])
    nonblank_indices = np.flatnonzero(has_words(lines))
    doc_indices = parent_indices(np.diff(offsets))[nonblank_indices]
    tag, tail = _digest_halves(lines.take(nonblank_indices))
    line_numbers = (nonblank_indices - offsets[doc_indices]).astype(np.int32)
    return pa.record_batch(
        {
            "doc_id": block["doc_id"].take(doc_indices),
            "line": line_numbers,
            "tag": tag,
            "tail": tail,
        }
    )


def _segment_records(
    max_edits: int, min_length: int, block: pa.RecordBatch
) -> tuple[np.ndarray, Records]:
    lines, _ = _split_lines(block["text"])
    lines = pc.unique(lines.filter(has_words(lines)))
    line_indices, bucket, indexed, *_ = segment_keys(lines, max_edits, min_length)
    tag = _digest_halves(lines)[0][line_indices]
    partition_keys, counts = combine_routes(factorize_rows(bucket), bucket, tag)
    return partition_keys, {
        "bucket": bucket,
        "tag": tag,
        "indexed": indexed,
        "shared": counts != 1,
    }


def _shared_segments(records: Records) -> pa.RecordBatch:
    """Keep the records whose bucket key is shared by distinct lines."""
    group_ids = factorize_rows(records["bucket"])
    reference_tags = np.zeros(len(group_ids), dtype=np.int64)
    reference_tags[group_ids] = records["tag"]
    is_shared = (
        np.bincount(
            group_ids, records["shared"] | (records["tag"] != reference_tags[group_ids])
        )[group_ids]
        > 0
    )
    return pa.record_batch(
        {name: records[name][is_shared] for name in ("bucket", "tag", "indexed")}
    )


def _extract_candidate_lines(block: pa.RecordBatch) -> pa.RecordBatch:
    lines, offsets = _split_lines(block["text"])
    node, tag, line_numbers = block["wanted"].flatten().flatten()
    doc_indices = parent_indices(pc.list_value_length(block["wanted"]).to_numpy())
    return pa.record_batch(
        {
            "node": node,
            "tag": tag,
            "text": lines.take(offsets[doc_indices] + line_numbers.to_numpy()),
        }
    )


def _drop_lines_from_texts(texts: pa.Array, removed: pa.ListArray) -> pa.StructArray:
    lines, offsets = _split_lines(texts)
    n_removed = removed.value_lengths().to_numpy().astype(np.int64)
    keep_mask = np.ones(len(lines), dtype=bool)
    keep_mask[offsets[parent_indices(n_removed)] + removed.flatten().to_numpy()] = False
    text = pc.binary_join(
        to_list_array(
            lengths_to_offsets(segmented_sum(keep_mask, offsets)),
            lines.filter(keep_mask),
        ),
        "\n",
    )
    return to_struct_array(
        n_lines=np.diff(offsets),
        n_removed=n_removed,
        text=pc.if_else(texts.is_valid(), text, None),
    )
