import hashlib
import random
import re
from collections import defaultdict

import pytest

from doorstep.llm.contamination import MAX_AUTOMATON_TEXT_BYTES, find_contamination
from doorstep.llm.queries import decontamination
from doorstep.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    make_docs_df,
    assign_doc_ids,
    generate_text,
)


def split_normalized_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def brute_force(texts, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split_normalized_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[words[start : start + 10]] |= {str(item_id)} - {"None"}
    ngram_sizes = set(map(len, ngram_index))
    result = {}
    for doc_id, text in texts.items():
        words = split_normalized_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if words[start : start + size] in ngram_index:
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= ngram_index[words[start : start + size]]
        result[doc_id] = (
            len(words),
            len(matched_positions),
            sorted(matched_item_ids),
            bool(matched_positions),
        )
    return result


@pytest.mark.parametrize("automaton_bytes", [MAX_AUTOMATON_TEXT_BYTES, 600])
def test_find_contamination_matches_brute_force(spark, small_blocks, automaton_bytes):
    rng = random.Random(9)
    items = [
        (item_id, generate_text(rng, num_words))
        for item_id, num_words in enumerate(
            [1, 2, 3, 9, 10, 11, 40, 40, 25, 12, 12, 30]
        )
    ]
    items += [
        items[6],
        (20, items[6][1]),
        (21, None),
        (22, "?!"),
        (None, "one two"),
        (23, "la la"),
    ]

    def random_excerpt():
        text = rng.choice(items[:12])[1]
        return rng.choice(
            [
                text,
                text.upper(),
                text.replace(" ", " -- "),
                text[rng.randrange(30) :],
                text[:-1],
            ]
        )

    docs = [
        f"{generate_text(rng, rng.randrange(9))} {random_excerpt()}{rng.choice(' .x')}{random_excerpt()}"
        for _ in range(120)
    ]
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *docs,
            "la " * 500,
            f"{generate_text(rng, 30_000)} {items[7][1]}",
        ]
    )
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    result = find_contamination(
        make_docs_df(spark, texts), benchmark, max_automaton_bytes=automaton_bytes
    )
    assert collect_by_id(
        result, "n_words", "n_hit", "item_ids", "contaminated"
    ) == brute_force(texts, items)


def test_spans_locate_questions_and_answers_in_original_text(spark):
    # This benchmark item is synthetic.
    item = ("q1", "Which ñandú is tallest?", "The grey one")
    items = spark.createDataFrame([item], ["item_id", "question", "answer"])
    texts = {0: "é é", 1: "😀 é: WHICH  ñandú -- is\ntallest?! Oh, the Grey one."}
    (spans,) = collect_by_id(
        find_contamination(
            make_docs_df(spark, texts, 1), items, ["question", "answer"]
        ),
        "spans",
    )[1]
    assert [texts[1][span.start : span.end] for span in spans] == [
        "WHICH  ñandú -- is\ntallest",
        "the Grey one",
    ]
    assert [(span.first_word, span.words) for span in spans] == [(2, 4), (7, 3)]


def test_decontamination_matches_brute_force_on_sample_corpus(spark, sample_dir):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    reference = brute_force(
        texts,
        read_table(spark, sample_dir, "benchmark").select("item_id", "text").collect(),
    )
    expected = {
        doc_id: (
            num_words,
            num_matched,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, (
            num_words,
            num_matched,
            item_ids,
            contaminated,
        ) in reference.items()
    }
    columns = ("n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert collect_by_id(decontamination(spark, sample_dir), *columns) == expected
