import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from doorstep.llm.corpus import build_corpus
from doorstep.llm.count_min import CountMinSketch
from doorstep.llm.queries import substring_dedup
from doorstep.llm.substrings import find_candidate_repeats, remove_repeated_passages
from doorstep.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    assign_doc_ids,
    generate_text,
    split_words,
)


def brute_force(texts, width):
    words_by_doc = {doc_id: split_words(text) for doc_id, text in texts.items()}
    windows = {
        doc_id: [" ".join(words[i : i + width]) for i in range(len(words) - width + 1)]
        for doc_id, words in words_by_doc.items()
    }
    counts = Counter(
        window for doc_windows in windows.values() for window in doc_windows
    )
    result = {}
    for doc_id, words in words_by_doc.items():
        removed = {
            i + offset
            for i, window in enumerate(windows[doc_id])
            if counts[window] > 1
            for offset in range(width)
        }
        result[doc_id] = (
            len(words),
            len(removed),
            " ".join(word for i, word in enumerate(words) if i not in removed),
        )
    return result


@pytest.mark.parametrize(
    "sketch",
    [{"anchor_words": 5}, {"anchor_words": 12, "depth": 1, "counters_per_key": 0.01}],
)
def test_matches_brute_force_regardless_of_sketch_config(spark, small_blocks, sketch):
    rng = random.Random(2)
    passages = [generate_text(rng, n_words) for n_words in (11, 12, 13, 40, 90)]
    pages = [
        " ".join(
            [
                generate_text(rng, rng.randrange(30)),
                rng.choice(passages),
                generate_text(rng, 9),
            ]
        )
        for _ in range(80)
    ]
    repeated = generate_text(rng, 12)
    suffix = generate_text(rng, 12)
    special_cases = [
        "la " * 12,
        "lo " * 13,
        "a b c " * 200,
        f"{repeated} x {repeated}",
        suffix,
        f"{generate_text(rng, 40_000)} {suffix}",
    ]
    texts = assign_doc_ids(
        [*EDGE_CASE_TEXTS, *pages, *special_cases, passages[3].upper()]
    )
    result = remove_repeated_passages(make_docs_df(spark, texts), 12, **sketch)
    assert collect_by_id(result, "n_words", "n_removed", "text") == brute_force(
        texts, 12
    )


def test_removed_spans_index_into_original_text(spark):
    texts = {1: "é😀  ñ uno\tdos\ntres fin", 2: "uno dos tres"}
    spans = collect_by_id(
        remove_repeated_passages(make_docs_df(spark, texts, 1), 3), "removed"
    )
    removed_passages = {
        doc_id: [texts[doc_id][start:end] for start, end in doc_spans]
        for doc_id, (doc_spans,) in spans.items()
    }
    assert removed_passages == {1: ["uno\tdos\ntres"], 2: ["uno dos tres"]}


def test_prefilter_has_low_false_positive_rate(spark):
    rng = random.Random(3)
    corpus = build_corpus(
        make_docs_df(
            spark, assign_doc_ids([generate_text(rng, 1000) for _ in range(40)])
        )
    )
    assert (
        sum(
            row.windows
            for row in find_candidate_repeats(corpus, 35, 20, 4, 3.0).collect()
        )
        < 0.03 * 40_000
    )


def test_merged_sketches_never_underestimate():
    keys = np.random.default_rng(0).zipf(1.3, 20_000)
    merged = CountMinSketch(3, 500)
    single_pass = CountMinSketch(3, 500)
    for partition in np.array_split(keys, 7):
        merged.merge(*np.unique(partition, return_counts=True))
    distinct_keys, counts = np.unique(keys, return_counts=True)
    single_pass.merge(distinct_keys, counts)
    assert (
        np.array_equal(merged.counters, single_pass.counters)
        and (merged.estimate(distinct_keys) >= counts).all()
    )


def test_substring_dedup_matches_brute_force_on_sample_corpus(spark, sample_dir):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    deduplicated = brute_force(texts, 35).items()
    expected = {
        doc_id: (n_words, n_removed, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, (n_words, n_removed, text) in deduplicated
    }
    assert (
        collect_by_id(
            substring_dedup(spark, sample_dir), "n_words", "n_removed", "kept_sha256"
        )
        == expected
    )
