"""Tests for the learned quality rules and the ordinal classifier."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from doorstep.llm.ordinal import OrdinalModel, fit_ordinal, grade_documents
from doorstep.llm.queries import CLEAN, JUNK, TOXIC, graded_ratings
from doorstep.llm.rules import (
    Condition,
    Rule,
    apply_rules,
    learn_rules,
    sequential_covering,
)
from doorstep.llm.words import WordSpans
from doorstep.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    assign_doc_ids,
    generate_text,
    split_words,
)

HOLDOUT_FILTER = "pmod(xxhash64(doc_id), 4) = 0"


@pytest.fixture(scope="module")
def labelled(spark, data_root):
    return [
        read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    ]


def compute_expected_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
        not failed,
    )


def test_text_statistics_and_base_check_match_reference(spark, small_blocks):
    rng = random.Random(8)
    noise = [
        "".join(rng.choices(["a ", "b ", "é\n", "\n", "#", "<|", " ", "\r\n"], k=150))
        for _ in range(40)
    ]
    boundary_cases = [
        " ".join(map(str, range(n_unique))) + " x" * n_repeated
        for n_unique, n_repeated in ((49, 0), (50, 0), (30, 30), (30, 31))
    ]
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *noise,
            *boundary_cases,
            *boundary_cases,
            generate_text(rng, 50_000),
        ]
    )
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    expected = {doc_id: compute_expected_counts(text) for doc_id, text in texts.items()}
    assert (
        collect_by_id(apply_rules(make_docs_df(spark, texts), []), *columns) == expected
    )


def test_sequential_covering_recovers_true_rules_despite_label_noise():
    rng = np.random.default_rng(0)
    train, holdout = (
        pd.DataFrame(rng.random((4000, 4)), columns=list("abcd")) for _ in range(2)
    )
    true_predicate = "a > 0.9 or (b > 0.6 and c <= 0.3)"
    rules = sequential_covering(
        train, train.eval(true_predicate) ^ (rng.random(4000) < 0.02), 0.8, 10
    )
    rejected = np.any([rule.holds(holdout) for rule in rules], axis=0)
    assert (rejected == holdout.eval(true_predicate)).mean() > 0.99 and len(rules) <= 4


def test_rejected_by_reports_first_matching_rule(spark):
    uppercase_rule = Rule(
        (Condition("capital_share", True, 0.5), Condition("words", False, 2))
    )
    symbol_rule = Rule((Condition("symbols_per_word", True, 0.25),))
    result = apply_rules(
        make_docs_df(spark, {1: "LOUD #", 2: "VERY LOUD #", 3: "calm"}),
        [uppercase_rule, symbol_rule],
        min_words=1,
    )
    assert collect_by_id(result, "rejected_by", "kept") == {
        1: ("capital_share > 0.5 and words <= 2", False),
        2: ("symbols_per_word > 0.25", False),
        3: (None, True),
    }


def test_learned_rules_generalize_to_holdout_set(labelled):
    docs, labels = labelled
    rules = learn_rules(docs, labels.where(f"not {HOLDOUT_FILTER}"))
    result = apply_rules(
        docs.join(labels.where(HOLDOUT_FILTER), "doc_id"), rules
    ).where("not base_failed")
    keep_rates = dict(
        result.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.15


def test_ordinal_model_generalizes_to_holdout_set(labelled):
    docs = labelled[0]
    ratings = graded_ratings(labelled[1])
    model = fit_ordinal(docs, ratings.where(f"not {HOLDOUT_FILTER}"), 3)
    graded = grade_documents(
        docs.join(ratings.where(HOLDOUT_FILTER), "doc_id"), model, CLEAN
    )
    means = (
        graded.select("grade", "expected_grade", "kept")
        .toPandas()
        .groupby("grade")
        .mean()
    )
    assert (
        means.kept[CLEAN] > 0.99
        and means.kept[TOXIC] < 0.07
        and means.kept[JUNK] < 0.03
    )
    assert np.abs(means.expected_grade - means.index).max() < 0.25


@pytest.mark.parametrize("length", [1, 3, 8])
def test_stems_are_byte_prefixes_and_skip_short_words(length):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(3), 200),
        "the final character",
    ]
    row_indices, stems = WordSpans(pa.array(texts)).stems(length)
    words = [
        (row, word.encode())
        for row, text in enumerate(texts)
        for word in split_words(text)
    ]
    actual = [
        (row, stem.to_bytes(length, "little"))
        for row, stem in zip(row_indices.tolist(), stems.tolist())
    ]
    assert actual == [
        (row, word[:length]) for row, word in words if len(word) >= length
    ]


def test_ordinal_model_generalizes_to_unseen_word_forms(spark):
    rng = random.Random(5)
    texts = {
        n: f"{generate_text(rng, 30)} {('grumbl', 'delight')[n % 2]}{n}"
        for n in range(200)
    }
    ratings = spark.createDataFrame(
        [(n, n % 2) for n in range(100)], "doc_id long, grade int"
    )
    docs = make_docs_df(spark, texts)
    predictions = grade_documents(
        docs.where("doc_id >= 100"), fit_ordinal(docs, ratings, 2), min_grade=1
    )
    assert collect_by_id(predictions, "kept") == {
        n: (n % 2 == 1,) for n in range(100, 200)
    }


def test_scoring_does_not_truncate_long_text(spark):
    model = OrdinalModel(np.random.default_rng(2).normal(size=1 << 16), np.zeros(1))
    body = generate_text(random.Random(14), 100_000)
    scores = collect_by_id(
        grade_documents(
            make_docs_df(spark, {1: f"{body} a", 2: f"{body} b", 3: f"{body} a"}),
            model,
            1,
        ),
        "score",
    )
    assert scores[1] == scores[3] != scores[2]


def test_fit_ordinal_recovers_cumulative_link_probabilities(spark):
    rng = np.random.default_rng(1)
    scores = {"poor": -2.0, "fair": 0.0, "fine": 1.5}
    thresholds = np.array([-1, 0.5, 2])
    texts = dict(enumerate(rng.choice(list(scores), 6000).tolist()))
    grades = [
        (doc_id, int((scores[text] + rng.logistic() > thresholds).sum()))
        for doc_id, text in texts.items()
    ]
    model = fit_ordinal(
        make_docs_df(spark, texts),
        spark.createDataFrame(grades, "doc_id long, grade int"),
        4,
    )
    assert np.diff(model.thresholds) == pytest.approx(np.diff(thresholds), abs=0.12)
    for row in grade_documents(
        make_docs_df(spark, dict(enumerate(scores))), model, min_grade=2
    ).collect():
        tail_probs = 1 / (1 + np.exp(thresholds - scores[row.text]))
        assert (row.expected_grade, row.tail_probability) == pytest.approx(
            (tail_probs.sum(), tail_probs[1]), abs=0.06
        )
        assert row.kept == (row.text == "fine")
