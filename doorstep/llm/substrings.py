"""Substring deduplication: remove long repeated passages using a count-min prefilter followed by exact grouping.

**First pass.** Each partition sketches its windows, and the sketches are merged. The sketch of a large corpus does
not fit on one machine, so it is split along its width into tiles. Partitions shuffle their sparse part of each tile
to a reducer, which merges it and estimates the counts of that tile's windows. Nothing is collected or broadcast.

Each window is keyed by a locality-sensitive hash: the minimum hash of its n-grams of ``anchor_words`` words.
Identical windows map to the same counters, so the estimate of a repeated window is at least 2. Overlapping windows
usually share an anchor and are counted and shuffled as one record, which makes this pass several times smaller.

**Second pass.** Only the candidate windows get a 128-bit fingerprint and are grouped by it. Most are true duplicates,
so the grouping emits the false positives instead. Each block of documents shuffles each distinct window only once.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, struct

from doorstep.llm.arrays import (
    to_list_array,
    to_struct_array,
    merge_spans,
    hash64,
    parent_indices,
    concat_ranges,
    run_start_mask,
    segmented_sum,
    window_hashes,
)
from doorstep.llm.corpus import Corpus, build_corpus, map_blocks, store
from doorstep.llm.count_min import CountMinSketch
from doorstep.llm.exchange import (
    Records,
    combine_routes,
    factorize_rows,
    map_reduce,
    shard_count,
)
from doorstep.llm.words import WordSpans

_BYTES_PER_WORD = 5
_SKETCH_RECORD = {
    "key": "long",
    "count": "int",
    "doc_id": "long",
    "start": "int",
    "windows": "int",
}
_WINDOW_RECORD = {
    "key": "long",
    "tail": "long",
    "count": "int",
    "doc_id": "long",
    "start": "int",
}
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, text string, removed array<struct<start: long, end: long>>"


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 50,
    anchor_words: int = 20,
    depth: int = 4,
    counters_per_key: float = 3.0,
) -> DataFrame:
    """Return each document's ``n_words``, ``n_removed``, deduplicated ``text`` and ``removed`` code-point spans.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it lies in a window
    of ``window_words`` words that also occurs elsewhere, including in the same document. All occurrences are removed,
    so no tie-breaking is needed. The remaining words are joined by single spaces. The other parameters tune the
    sketch and affect only performance; if ``anchor_words`` equals ``window_words``, each window is counted separately.

    A null or empty text yields no words and an empty text. Null and duplicate ids are resolved by
    ``corpus.deduplicate_by_id``, and other columns are ignored. A passage may occur in any number of documents, since
    each block of documents shuffles it only once. Texts are never truncated, and empty input returns no rows.
    """
    corpus = build_corpus(docs)
    runs = collect_list(struct("start", "windows")).alias("runs")
    candidate_runs = find_candidate_repeats(
        corpus, window_words, anchor_words, depth, counters_per_key
    )
    candidates = store(
        candidate_runs.groupBy("doc_id").agg(runs, F.sum("windows").alias("windows"))
    )

    num_shards = shard_count(
        docs.sparkSession, candidates.agg(F.sum("windows")).first()[0] or 0
    )
    candidate_docs = corpus.docs.join(candidates, "doc_id")
    mapper = partial(_fingerprint_windows, window_words)
    unique_windows = map_reduce(
        candidate_docs,
        mapper,
        _WINDOW_RECORD,
        num_shards,
        _select_unique_windows,
        "doc_id long, start int",
    )
    false_positives = store(
        unique_windows.groupBy("doc_id").agg(collect_list("start").alias("cleared"))
    )
    annotated_docs = corpus.docs.join(candidates, "doc_id", "left").join(
        false_positives, "doc_id", "left"
    )
    return map_blocks(annotated_docs, partial(_cut, window_words), _RESULT_SCHEMA)


def find_candidate_repeats(
    corpus: Corpus,
    window_words: int,
    anchor_words: int,
    depth: int,
    counters_per_key: float,
) -> DataFrame:
    """Return runs of candidate ``windows`` from word ``start`` of ``doc_id``, with no false negatives."""
    anchor_words = min(anchor_words, window_words)
    estimated_anchors = (
        corpus.text_bytes / _BYTES_PER_WORD * 2 / (window_words - anchor_words + 2)
    )
    mapper = partial(_block_sketch, window_words, anchor_words)
    reducer = partial(_merge_tile, depth, counters_per_key)
    num_tiles = shard_count(corpus.docs.sparkSession, estimated_anchors)
    return map_reduce(
        corpus.docs,
        mapper,
        _SKETCH_RECORD,
        num_tiles,
        reducer,
        "doc_id long, start int, windows int",
    )


def _block_sketch(
    width: int, anchor_words: int, block: pa.RecordBatch
) -> tuple[np.ndarray, Records]:
    """Build a block's sparse sketch. Each entry also records the run of windows that its estimate applies to."""
    words = WordSpans(block["text"])
    starts = words.window_starts(width)
    hashes = window_hashes(words.hashes(), anchor_words)
    anchors = _minimizer_positions(hashes, width - anchor_words + 1)[starts]
    run_starts = np.flatnonzero(run_start_mask(hashes[anchors], words.owners[starts]))
    run_lengths = np.diff(run_starts, append=len(starts)).astype(np.int32)
    key = hashes[anchors[run_starts]].view(np.int64)
    positions = _get_word_positions(block, words, starts[run_starts])

    # In repetitive text, one entry can cover several occurrences of its anchor.
    group_ids = factorize_rows(key)
    occurrences = segmented_sum(
        run_start_mask(anchors), np.append(run_starts, len(starts))
    )
    routes, entry_counts = combine_routes(
        group_ids, key, hash64(positions["doc_id"], positions["start"])
    )
    counts = np.where(
        entry_counts > 0, np.bincount(group_ids, occurrences)[group_ids], 0
    ).astype(np.int32)
    return routes, {"key": key, "count": counts, **positions, "windows": run_lengths}


def _minimizer_positions(hashes: np.ndarray, span: int) -> np.ndarray:
    """Return the argmin of each window of ``span`` hashes, comparing the upper 32 bits. Ties go to the first."""
    packed = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < span:
        step = min(covered, span - covered)
        packed = np.minimum(packed[:-step], packed[step:])
        covered += step
    return (packed & 0xFFFFFFFF).view(np.int64)


def _merge_tile(
    depth: int, counters_per_key: float, entries: Records
) -> pa.RecordBatch:
    sketch = CountMinSketch(
        depth, 1 + int(counters_per_key * np.count_nonzero(entries["count"]))
    )
    sketch.merge(entries["key"], entries["count"])
    is_candidate = (entries["count"] == 0) | (sketch.estimate(entries["key"]) > 1)
    return pa.record_batch(
        {name: entries[name][is_candidate] for name in ("doc_id", "start", "windows")}
    )


def _candidate_start_mask(block: pa.RecordBatch, words: WordSpans) -> np.ndarray:
    """Return a mask of the words in the block that start a candidate duplicate window."""
    run_starts, run_lengths = (
        field.to_numpy() for field in block["runs"].flatten().flatten()
    )
    is_candidate = np.zeros(len(words.starts), dtype=bool)
    is_candidate[
        concat_ranges(
            words.offsets[_get_list_parent_indices(block["runs"])] + run_starts,
            run_lengths,
        )
    ] = True
    return is_candidate


def _fingerprint_windows(
    width: int, block: pa.RecordBatch
) -> tuple[np.ndarray, Records]:
    """Emit the fingerprint, count and first position of each distinct candidate window in a block."""
    words = WordSpans(block["text"])
    starts = np.flatnonzero(_candidate_start_mask(block, words))
    key, tail = (
        window_hashes(words.hashes(half), width)[starts].view(np.int64)
        for half in (0, 1)
    )
    _, first_idx, counts = np.unique(
        factorize_rows(key, tail), return_index=True, return_counts=True
    )
    positions = _get_word_positions(block, words, starts[first_idx])
    return key[first_idx], {
        "key": key[first_idx],
        "tail": tail[first_idx],
        "count": counts.astype(np.int32),
        **positions,
    }


def _select_unique_windows(windows: Records) -> pa.RecordBatch:
    group_ids = factorize_rows(windows["key"], windows["tail"])
    is_unique = np.bincount(group_ids, windows["count"])[group_ids] == 1
    return pa.record_batch(
        {name: windows[name][is_unique] for name in ("doc_id", "start")}
    )


def _cut(width: int, block: pa.RecordBatch) -> pa.RecordBatch:
    words = WordSpans(block["text"])
    is_duplicate = _candidate_start_mask(block, words)
    is_duplicate[
        words.offsets[_get_list_parent_indices(block["cleared"])]
        + block["cleared"].flatten().to_numpy()
    ] = False
    starts = np.flatnonzero(is_duplicate)
    span_starts, span_ends = merge_spans(starts, starts + width)
    is_removed = np.zeros(len(words.starts), dtype=bool)
    is_removed[concat_ranges(span_starts, span_ends - span_starts)] = True
    start, end = words.character_spans(span_starts, span_ends)
    return pa.record_batch(
        {
            "doc_id": block["doc_id"],
            "n_words": words.counts,
            "n_removed": segmented_sum(is_removed, words.offsets),
            "text": words.joined(~is_removed).view(pa.string()),
            "removed": to_list_array(
                np.searchsorted(span_starts, words.offsets),
                to_struct_array(start=start, end=end),
            ),
        }
    )


def _get_word_positions(
    block: pa.RecordBatch, words: WordSpans, starts: np.ndarray
) -> Records:
    doc_idx = words.owners[starts]
    return {
        "doc_id": block["doc_id"].to_numpy()[doc_idx],
        "start": (starts - words.offsets[doc_idx]).astype(np.int32),
    }


def _get_list_parent_indices(lists: pa.ListArray) -> np.ndarray:
    return parent_indices(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())
