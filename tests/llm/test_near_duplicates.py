import random

import numpy as np
import pytest

from doorstep.llm.arrays import hash64
from doorstep.llm.linking import ComparisonLimits
from doorstep.llm.near_duplicates import find_near_duplicates, similarity_sketches
from doorstep.llm.queries import near_dedup
from doorstep.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    make_docs_df,
    mutate_text,
    assign_doc_ids,
    generate_text,
    brute_force_components,
    split_words,
)

COLUMNS = ("n_shingles", "component_id", "kept")


def brute_force(texts, width):
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(ascii_lower(text))
        shingles[doc_id] = {
            " ".join(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }

    def is_near_duplicate(a, b):
        min_size, max_size = sorted((len(shingles[a]), len(shingles[b])))
        if not min_size or 100 * min_size < 80 * max_size:
            return False
        overlap = len(shingles[a] & shingles[b])
        return 100 * overlap >= 80 * (min_size + max_size - overlap)

    labels = brute_force_components(list(texts), is_near_duplicate)
    return {
        doc_id: (len(shingles[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id in texts
    }


@pytest.mark.parametrize("most_strays", [3, 4096])
def test_components_match_brute_force(spark, small_blocks, most_strays):
    rng = random.Random(1)
    original = generate_text(rng, 120)
    long_text = generate_text(rng, 30_000)
    chain = [generate_text(rng, 100)]
    for _ in range(25):
        chain.append(mutate_text(rng, chain[-1], 2))
    variants = [mutate_text(rng, original, rng.randrange(6)) for _ in range(90)]
    mutated_variants = [mutate_text(rng, text, 1) for text in variants[:30]]
    others = [generate_text(rng, rng.randrange(1, 90)) for _ in range(40)] + [
        long_text,
        mutate_text(rng, long_text, 300),
        long_text[:60_000],
    ]
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            *chain,
            *variants,
            *mutated_variants,
            *others,
        ]
    )
    result = find_near_duplicates(
        make_docs_df(spark, texts), limits=ComparisonLimits(8, most_strays)
    )
    assert collect_by_id(result, *COLUMNS) == brute_force(texts, 5)


def test_jaccard_threshold_is_inclusive_at_80_percent(spark):
    def make_numbered_text(prefix, n_words):
        return " ".join(f"{prefix}{i}" for i in range(n_words))

    texts = {
        1: make_numbered_text("a", 104),
        2: make_numbered_text("A", 84),
        3: make_numbered_text("b", 104),
        4: make_numbered_text("b", 83),
    }
    expected = {
        1: (100, 1, True),
        2: (80, 1, False),
        3: (100, 3, True),
        4: (79, 4, True),
    }
    assert (
        collect_by_id(find_near_duplicates(make_docs_df(spark, texts)), *COLUMNS)
        == expected
    )


def test_near_dedup_matches_brute_force_on_sample_corpus(spark, sample_dir):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    assert collect_by_id(near_dedup(spark, sample_dir), *COLUMNS) == brute_force(
        texts, 4
    )


@pytest.mark.parametrize("union", [5, 50, 5000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(union):
    n_pairs = 100
    sketch_size = 200
    overlap = union * 4 // 5
    sets = [
        np.arange(pair * union, pair * union + length)
        for pair in range(n_pairs)
        for length in (union, overlap)
    ]
    set_indices = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    sketches = similarity_sketches(
        set_indices, hash64(np.concatenate(sets), 99), len(sets), sketch_size
    )
    match_rates = (sketches[::2] == sketches[1::2]).mean(axis=1)
    assert (sketches != np.iinfo(np.uint64).max).all()
    assert abs(match_rates.mean() - 0.8) < 0.01
    assert match_rates.std() < 1.2 * np.sqrt(0.8 * 0.2 / sketch_size)
