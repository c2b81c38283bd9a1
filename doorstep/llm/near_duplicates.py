"""Near-duplicate detection using fast similarity sketching, LSH banding and exact verification.

The sketch follows Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (FOCS 2017).
"""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    row_number,
    xxhash64,
)

from doorstep.llm.arrays import (
    GOLDEN_GAMMA,
    hash64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    segmented_sum,
)
from doorstep.llm.corpus import join_ids, map_blocks, store, deduplicate_texts_by_id
from doorstep.llm.linking import ComparisonLimits, cluster_candidates
from doorstep.llm.words import WordSpans
from doorstep.operators.joins import lookup_join

_EMPTY = np.iinfo(np.uint64).max
_VALUE_BITS = 40


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_similarity_pct: int = 80,
    bands: int = 40,
    band_rows: int = 5,
    limits: ComparisonLimits = ComparisonLimits(),
) -> DataFrame:
    """Return each document's ``n_shingles``, ``component_id`` (the smallest id in its cluster) and ``kept`` flag.

    Texts are split on ASCII whitespace, with A to Z lowercased. Each document becomes a set of shingles of
    ``shingle_words`` words; a shorter document is a single shingle. Two documents match if their exact Jaccard
    similarity is at least ``min_similarity_pct`` percent, and clusters are the connected components of the matches.
    The default bands miss one in eight million pairs at exactly 80% similarity, and fewer at higher similarity.

    A null, empty or blank text has no shingles, matches nothing and is kept. Null and duplicate ids are handled by
    ``corpus.deduplicate_by_id``, and other columns are ignored. Identical shingle sets are deduplicated by
    aggregation before bucketing, so exact duplicates need no comparisons. Texts are never truncated, and empty
    input returns no rows.
    """
    docs = deduplicate_texts_by_id(docs)
    sketch_block = partial(_band_keys, shingle_words, bands, band_rows)
    sketches = store(
        map_blocks(
            docs,
            sketch_block,
            "doc_id long, n_shingles long, digest binary, keys array<long>",
        )
    )
    non_empty = sketches.where(col("n_shingles") > 0)
    representatives = store(
        non_empty.groupBy("digest").agg(F.min("doc_id").alias("node"))
    )

    tagged = non_empty.select(col("doc_id").alias("tag"), "keys")
    entries = tagged.join(
        representatives.select(col("node").alias("tag")), "tag", "left_semi"
    )
    entries = entries.select("tag", explode("keys").alias("bucket"))
    shared_buckets = (
        entries.groupBy("bucket").agg(count("*").alias("size")).where(col("size") > 1)
    )
    members = store(lookup_join(entries, shared_buckets, ["bucket"], "inner"))

    candidates = join_ids(docs, members.select(col("tag").alias("doc_id")), "left_semi")
    texts = store(candidates.selectExpr("doc_id AS node", "doc_id AS tag", "text"))
    verify, refine = (
        partial(func, shingle_words, min_similarity_pct)
        for func in (similar_pairs, _refine_by_prefix_filter)
    )
    components = cluster_candidates(members, texts, verify, refine, limits)

    labels = representatives.join(components, "node", "left").select(
        "digest", coalesce("component", "node").alias("label")
    )
    labelled = lookup_join(sketches.drop("keys"), labels, ["digest"])
    component = coalesce("label", "doc_id")
    is_canonical = col("doc_id") == component
    return labelled.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        is_canonical.alias("kept"),
    )


def similarity_sketches(
    set_indices: np.ndarray, elements: np.ndarray, num_sets: int, size: int
) -> np.ndarray:
    """Compute a sketch of ``size`` bins per set from the hashed ``elements`` and their ``set_indices``.

    Each round hashes every element to a bin and a value, and a bin keeps the minimum value from the first round
    that hits it. A set is finished once all its bins are filled, which takes a single round for large sets. After
    ``size`` rounds, each remaining empty bin gets a dedicated round in which all elements hash to it.
    """
    sketches = np.full((num_sets, size), _EMPTY)
    unfinished = np.bincount(set_indices, minlength=num_sets) > 0
    for round_index in range(size):
        if not len(elements):
            return sketches
        hashes = hash64(elements, round_index)
        bins = ((hashes >> _VALUE_BITS) * np.uint64(size) >> (64 - _VALUE_BITS)).view(
            np.int64
        )
        np.minimum.at(
            sketches.reshape(-1),
            set_indices * size + bins,
            _ranked(round_index, hashes),
        )
        has_empty_bins = (sketches[unfinished] == _EMPTY).any(axis=1)
        if not has_empty_bins.all():
            unfinished[unfinished] = has_empty_bins
            set_indices, elements = (
                set_indices[unfinished[set_indices]],
                elements[unfinished[set_indices]],
            )

    element_indices, bins = np.nonzero(sketches[set_indices] == _EMPTY)
    values = _ranked(size, hash64(elements[element_indices], size + bins))
    np.minimum.at(
        sketches.reshape(-1), set_indices[element_indices] * size + bins, values
    )
    return sketches


def similar_pairs(
    width: int, min_pct: int, texts: pa.Array, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs that meet the Jaccard threshold. Shingles are compared by words, not by hash."""
    words = WordSpans(texts, lower=True)
    starts = _shingle_starts(words, width)
    text_indices, shingles = np.divmod(
        pd.unique(words.owners[starts] << 32 | words.window_ids(starts, width)), 1 << 32
    )
    sizes = np.bincount(text_indices, minlength=len(texts))

    # A shingle that occurs in only one text cannot be part of any intersection.
    is_shared = np.bincount(shingles)[shingles] > 1
    shingles = shingles[is_shared]
    counts = np.bincount(text_indices[is_shared], minlength=len(texts))
    offsets = lengths_to_offsets(counts)

    def meets_threshold(overlap: np.ndarray) -> np.ndarray:
        return (overlap > 0) & (
            100 * overlap >= min_pct * (sizes[left] + sizes[right] - overlap)
        )

    candidates = np.flatnonzero(
        meets_threshold(np.minimum(counts[left], counts[right]))
    )
    overlap = np.zeros(len(left), dtype=np.int64)
    in_left = np.zeros(len(starts), dtype=bool)
    for pairs in np.split(candidates, np.flatnonzero(run_start_mask(left[candidates])))[
        1:
    ]:
        left_shingles = shingles[offsets[left[pairs[0]]] : offsets[left[pairs[0]] + 1]]
        right_indices = right[pairs]
        in_left[left_shingles] = True
        matches = in_left[
            shingles[concat_ranges(offsets[right_indices], counts[right_indices])]
        ]
        overlap[pairs] = segmented_sum(
            matches, lengths_to_offsets(counts[right_indices])
        )
        in_left[left_shingles] = False
    return meets_threshold(overlap)


def _refine_by_prefix_filter(width: int, min_pct: int, crowds: DataFrame) -> DataFrame:
    """Split oversized groups into finer buckets by lossless prefix filtering (Xiao, Wang, Lin and Yu, WWW 2008).

    With a group's shingles sorted by ascending frequency, the overlap of two documents lies at or after their first
    shared shingle. A document therefore joins a shingle's bucket only if its suffix from that shingle is long enough.
    """
    schema = "crowd long, tag long, n_shingles long, shingle long"
    shingles = store(map_blocks(crowds, partial(_shingle_rows, width), schema))
    keys = ["crowd", "shingle"]
    size = col("n_shingles")
    shared_shingles = shingles.groupBy(keys).count().where(col("count") > 1)
    suffix_length = row_number().over(
        Window.partitionBy("crowd", "tag").orderBy(desc("count"), "shingle")
    )
    ranked = lookup_join(shingles, shared_shingles, keys, "inner").withColumn(
        "left", suffix_length
    )
    prefixes = store(
        ranked.where(100 * col("left") >= min_pct * size).withColumn(
            "bucket", xxhash64(*keys)
        )
    )

    # The smaller set of a matching pair must also have a suffix long enough to match a set of its own size.
    can_be_smaller = F.max((100 + min_pct) * col("left") >= 2 * min_pct * size).alias(
        "can_be_smaller"
    )
    buckets = prefixes.groupBy("bucket").agg(count("*").alias("size"), can_be_smaller)
    buckets = buckets.where(col("can_be_smaller") & (col("size") > 1))
    return lookup_join(prefixes, buckets, ["bucket"], "inner").select(
        "bucket", "tag", "size"
    )


def _shingle_rows(width: int, block: pa.RecordBatch) -> pa.RecordBatch:
    text_indices, shingles = _shingle_sets(WordSpans(block["text"], lower=True), width)
    group_ids = block["bucket"].take(text_indices)
    tags = block["tag"].take(text_indices)
    sizes = np.bincount(text_indices)[text_indices]
    return pa.record_batch(
        {
            "crowd": group_ids,
            "tag": tags,
            "n_shingles": sizes,
            "shingle": shingles.view(np.int64),
        }
    )


def _ranked(round_index: int, hashes: np.ndarray) -> np.ndarray:
    """Store the round in the high bits of each hash so that a later round never overwrites an earlier one."""
    return hashes & np.uint64((1 << _VALUE_BITS) - 1) | np.uint64(
        round_index << _VALUE_BITS
    )


def _shingle_starts(words: WordSpans, width: int) -> np.ndarray:
    return concat_ranges(
        words.offsets[:-1], np.maximum(words.counts - width + 1, words.counts > 0)
    )


def _shingle_sets(words: WordSpans, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text indices and hashes of each text's distinct shingles."""
    starts = _shingle_starts(words, width)
    hashes = words.hashes()
    text_indices = words.owners[starts]
    word_counts = words.counts[text_indices]
    shingles = np.zeros(len(starts), dtype=np.uint64)
    for offset in range(width):
        shingles = shingles * GOLDEN_GAMMA + hashes.take(
            starts + offset, mode="clip"
        ) * (offset < word_counts)
    is_first = (
        ~pd.Series(shingles + hash64(np.arange(len(words.counts)))[text_indices])
        .duplicated()
        .to_numpy()
    )
    return text_indices[is_first], shingles[is_first]


def _band_keys(
    width: int, bands: int, band_rows: int, block: pa.RecordBatch
) -> pa.RecordBatch:
    """Compute each document's shingle set size, a 128-bit digest of the set and one bucket key per band."""
    text_indices, shingles = _shingle_sets(WordSpans(block["text"], lower=True), width)
    set_sizes = np.bincount(text_indices, minlength=len(block))
    sketch_size = bands * band_rows
    digest_halves = [
        segmented_sum(
            hash64(shingles, 2 * sketch_size + half).view(np.int64),
            lengths_to_offsets(set_sizes),
        )
        for half in (0, 1)
    ]
    bin_hashes = hash64(
        similarity_sketches(text_indices, shingles, len(block), sketch_size),
        np.arange(sketch_size),
    )
    keys = bin_hashes.reshape(-1, band_rows).sum(axis=1).view(np.int64)
    return pa.record_batch(
        {
            "doc_id": block["doc_id"],
            "n_shingles": set_sizes,
            "digest": pa.array(map(bytes, np.column_stack(digest_halves)), pa.binary()),
            "keys": pa.FixedSizeListArray.from_arrays(keys, bands).cast(
                pa.list_(pa.int64())
            ),
        }
    )
