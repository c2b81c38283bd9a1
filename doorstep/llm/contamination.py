"""Detect test set contamination in documents with an Aho-Corasick automaton.

Each word is encoded as the two digits of its index in the test item vocabulary. This makes the automaton several
times smaller than a character-level one, and limits the transitions per state, which are searched linearly.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    lit,
    md5,
    octet_length,
    pmod,
    xxhash64,
)

from doorstep.llm.arrays import (
    to_list_array,
    to_struct_array,
    merge_spans,
    segmented_sum,
)
from doorstep.llm.corpus import annotate, store
from doorstep.llm.words import ASCII_NON_ALPHANUMERIC, WordSpans
from doorstep.operators.columns import literal_name, union_all
from doorstep.operators.joins import lookup_join

# An automaton and its item lists use about 100 times the size of the source text in each Python worker.
MAX_AUTOMATON_TEXT_BYTES = 2 << 20

_HIT_FIELDS = {
    "item_ids": "array<string>",
    "spans": "array<struct<start: long, end: long, first_word: long, words: long>>",
}


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = 10,
    max_automaton_bytes: int = MAX_AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, the sorted ``item_ids``, the matched ``spans`` and a ``contaminated`` flag.

    ``items`` contains an ``item_id`` and the ``fields`` to search for, such as a question and its answer. Both
    inputs are tokenized by lowercasing A-Z and splitting on non-alphanumeric ASCII characters. A window is
    ``window_words`` consecutive words of a field, or the whole field if it is shorter. A document word counts as a
    hit if it falls within a matched window. ``spans`` gives hit positions in original code points and in words.

    Null and empty texts have no words. Items with a null id still match but are omitted from ``item_ids``, and
    duplicate items count once. All rows and columns of ``docs`` are preserved. Texts are never truncated, and
    empty input returns no rows.

    The item text size is computed before items are collected and broadcast. Up to ``max_automaton_bytes``, the
    documents are scanned once without a shuffle. Larger item sets are hash-partitioned into parts of about that
    size, with one scan per part. Merging the hits from those scans gives the same result.
    """
    texts = explode(array(*(literal_name(field).cast("string") for field in fields)))
    items = items.select(col("item_id").cast("string"), texts.alias("text"))
    num_parts = math.ceil(
        (items.agg(F.sum(octet_length("text"))).first()[0] or 1) / max_automaton_bytes
    )
    schema = ", ".join(
        ["n_words long, n_hit long", *map(" ".join, _HIT_FIELDS.items())]
    )

    def scan(df: DataFrame, part: int, earlier: Sequence[Column]) -> DataFrame:
        part_items = (
            items.filter(pmod(xxhash64("item_id", "text"), lit(num_parts)) == part)
            .distinct()
            .toArrow()
        )
        automaton_broadcast = docs.sparkSession.sparkContext.broadcast(
            _build_automaton(part_items, window_words)
        )
        return annotate(
            df, partial(_find_matches, automaton_broadcast), schema, *earlier
        )

    no_hits = [array().cast(data_type) for data_type in _HIT_FIELDS.values()]
    if num_parts == 1:
        return scan(docs, 0, no_hits).withColumn("contaminated", col("n_hit") > 0)

    keyed = docs.withColumn("_digest", md5("text"))
    hits = (
        scan(keyed, part, no_hits).filter("n_hit > 0").select("_digest", *_HIT_FIELDS)
        for part in range(1, num_parts)
    )
    merged_hits = (
        union_all(map(store, hits))
        .groupBy("_digest")
        .agg(*(flatten(collect_set(x)).alias(x) for x in _HIT_FIELDS))
    )
    docs_with_hits = lookup_join(
        keyed.drop(*_HIT_FIELDS), merged_hits, ["_digest"]
    ).drop("_digest")
    return scan(
        docs_with_hits, 0, list(map(coalesce, _HIT_FIELDS, no_hits))
    ).withColumn("contaminated", col("n_hit") > 0)


def _tokenize_normalized(texts: pa.Array) -> WordSpans:
    return WordSpans(texts, ASCII_NON_ALPHANUMERIC, lower=True)


def _encode_words(words: WordSpans, vocabulary: pa.Array) -> list[str]:
    """Encode each text as two characters per word, using disjoint ranges so that no match can start mid-word.

    All out-of-vocabulary words share one encoding.
    """
    base = math.isqrt(len(vocabulary)) + 1
    high, low = np.divmod(
        pc.fill_null(pc.index_in(words.values, vocabulary), -1).to_numpy() + 1, base
    )
    encoded = (
        np.column_stack([high, base + low]).astype("<u4").tobytes().decode("utf-32-le")
    )
    return [
        encoded[2 * start : 2 * end]
        for start, end in zip(words.offsets, words.offsets[1:])
    ]


def _build_automaton(
    items: pa.Table, window_words: int
) -> tuple[ahocorasick.Automaton | None, pa.Array, np.ndarray, pa.Array]:
    """Return an automaton that yields window ids, the vocabulary, and each window's word count and item ids."""
    words = _tokenize_normalized(items["text"].combine_chunks())
    items_by_window = defaultdict(list)
    for item_id, text in zip(
        items["item_id"].to_pylist(), _encode_words(words, words.vocabulary)
    ):
        starts = range(0, max(len(text) - 2 * window_words + 1, bool(text)), 2)
        for window in {text[start : start + 2 * window_words] for start in starts}:
            items_by_window[window].append(item_id)

    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for window_id, window in enumerate(items_by_window):
        automaton.add_word(window, window_id)
    automaton.make_automaton()
    widths = np.array(list(map(len, items_by_window))) // 2
    item_ids = pa.array(items_by_window.values(), pa.list_(pa.string()))
    return automaton if items_by_window else None, words.vocabulary, widths, item_ids


def _find_matches(
    shared: Broadcast,
    texts: pa.Array,
    earlier_items: pa.ListArray,
    earlier: pa.ListArray,
) -> pa.StructArray:
    automaton, vocabulary, widths, items_by_window = shared.value
    words = _tokenize_normalized(texts)
    _, _, first_word, span_lengths = (
        field.to_numpy() for field in earlier.flatten().flatten()
    )
    match_starts = [
        np.repeat(words.offsets[:-1], earlier.value_lengths().to_numpy()) + first_word
    ]
    match_ends = [match_starts[0] + span_lengths]
    item_ids = earlier_items.to_pylist()
    for row, text in enumerate(_encode_words(words, vocabulary) if automaton else ()):
        last_char_indices, window_ids = np.fromiter(
            automaton.iter(text), (np.int64, 2)
        ).T
        if len(window_ids):
            match_ends.append(words.offsets[row] + last_char_indices // 2 + 1)
            match_starts.append(match_ends[-1] - widths[window_ids])
            item_ids[row] += (
                items_by_window.take(np.unique(window_ids))
                .flatten()
                .unique()
                .drop_null()
                .to_pylist()
            )

    word_starts, word_ends = merge_spans(
        np.concatenate(match_starts), np.concatenate(match_ends)
    )
    start, end = words.character_spans(word_starts, word_ends)
    offsets = np.searchsorted(word_starts, words.offsets)
    first_word = word_starts - np.repeat(words.offsets[:-1], np.diff(offsets))
    return to_struct_array(
        n_words=words.counts,
        n_hit=segmented_sum(word_ends - word_starts, offsets),
        item_ids=pa.array(
            [sorted(set(ids)) for ids in item_ids], pa.list_(pa.string())
        ),
        spans=to_list_array(
            offsets,
            to_struct_array(
                start=start,
                end=end,
                first_word=first_word,
                words=word_ends - word_starts,
            ),
        ),
    )
