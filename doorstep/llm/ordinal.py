"""Ordinal quality classifier using cumulative-link regression on hashed text features.

A single weight vector scores each document, and ordered thresholds map scores to grades:
P(grade > g) = sigmoid(score - thresholds[g]), as in McCullagh, "Regression Models for Ordinal Data" (1980).
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from doorstep.llm.arrays import to_list_array, to_struct_array, hash64, run_start_mask
from doorstep.llm.corpus import annotate, sample_labelled_docs
from doorstep.llm.words import (
    ASCII_NON_ALPHANUMERIC,
    TextBuffer,
    WordSpans,
    build_byte_class,
)

_PUNCTUATION = build_byte_class(string.punctuation.encode())
# Non-word term ids: punctuation bytes below 256, then two word-shape features, then the length classes.
_ENDS_IN_CAPITAL = 256
_ECHOES_PREVIOUS = 257
_LENGTH_CLASSES = 258
# Feature values grow linearly up to roughly this relative term frequency, and with its square root above it.
_DAMPED_FROM = 0.01
# Prefix lengths used as stems, so that inflected forms of a word share learned weights.
STEM_BYTES = (3, 5, 7)
_FULL_STEP_EVERY = 10
_CELLS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def tail_probabilities(self, scores: np.ndarray) -> np.ndarray:
        """Return P(grade >= g) for each score and each grade g, starting from 0."""
        return _sigmoid(scores[:, None] - np.append(-np.inf, self.thresholds))


class _Cells(NamedTuple):
    """Sparse document-term matrix in COO format. Products are computed in batches to limit memory use."""

    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def by_row(self, weights: np.ndarray) -> np.ndarray:
        """Return the sum of each row's values, weighted by term."""
        sums = (
            np.bincount(rows, values * weights[terms], self.shape[0])
            for rows, terms, values in self._slices()
        )
        return sum(sums, np.zeros(self.shape[0]))

    def by_term(self, weights: np.ndarray) -> np.ndarray:
        """Return the sum of each term's values, weighted by row."""
        sums = (
            np.bincount(terms, values * weights[rows], self.shape[1])
            for rows, terms, values in self._slices()
        )
        return sum(sums, np.zeros(self.shape[1]))

    def of_terms(self, term_mask: np.ndarray) -> "_Cells":
        entry_mask = term_mask[self.terms]
        return _Cells(
            self.rows[entry_mask],
            self.terms[entry_mask],
            self.values[entry_mask],
            self.shape,
        )

    def _slices(self) -> Iterator[list[np.ndarray]]:
        for start in range(0, len(self.rows), _CELLS_PER_BATCH):
            yield [
                column[start : start + _CELLS_PER_BATCH]
                for column in (self.rows, self.terms, self.values)
            ]


def fit_ordinal(
    docs: DataFrame,
    ratings: DataFrame,
    grades: int,
    max_training_rows: int = 8000,
    buckets: int = 1 << 20,
    lasso: float = 0.02,
    ridge: float = 0.0001,
    steps: int = 300,
) -> OrdinalModel:
    """Fit a model to ``ratings`` with columns ``doc_id`` and ``grade``, from 0 (worst) to ``grades - 1``.

    Samples at most ``max_training_rows`` rated documents (see ``corpus.sample_labelled_docs``) and collects only
    their hashed terms. Maximizes the likelihood, with ``lasso`` and ``ridge`` penalties on the weights, using
    ``steps`` accelerated proximal gradient steps. Out-of-range grades are ignored. With no ratings, all grades are
    equally likely for every text.
    """
    rated = sample_labelled_docs(
        docs,
        ratings.filter(ratings["grade"].between(0, grades - 1)),
        "grade",
        max_training_rows,
    )
    sample = annotate(
        rated, partial(_term_lists, buckets), "terms array<int>, values array<float>"
    )
    matrix, used_buckets, labels = _build_training_matrix(
        sample.drop("text").toArrow().sort_by("doc_id"), buckets
    )
    weights = np.zeros(buckets, np.float32)
    weights[used_buckets], thresholds = _fit_parameters(
        matrix, labels, grades, lasso, ridge, steps
    )
    return OrdinalModel(weights, thresholds)


def grade_documents(
    docs: DataFrame, model: OrdinalModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Add ``score``, ``expected_grade``, ``tail_probability`` (of ``min_grade`` or higher) and ``kept`` columns.

    A document is kept if that probability is at least ``min_probability``. A null or empty text has only the length
    feature. All rows and columns are preserved, and identical texts get identical results. The fixed-size model is
    broadcast, so no shuffle is needed. Texts are never truncated, and empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.weights, model.thresholds)
    )
    predict = partial(_predict_grades, broadcast_model, min_grade, min_probability)
    return annotate(
        docs,
        predict,
        "score double, expected_grade double, tail_probability double, kept boolean",
    )


def hashed_terms(
    texts: pa.Array, buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse matrix of damped relative term frequencies as (rows, hash buckets, values).

    Terms are lowercased words, punctuation marks, two word-shape features and the text's length class. Each word
    also counts towards its stems, so word forms not seen in training still contribute to the score.
    """
    words = WordSpans(texts, ASCII_NON_ALPHANUMERIC, lower=True)
    punctuation_positions = np.flatnonzero(words.within(_PUNCTUATION))
    uppercase_end_rows = words.owners[
        TextBuffer(texts).data[words.ends - 1] != words.data[words.ends - 1]
    ]
    repeated_word_rows = words.owners[~run_start_mask(words.ids, words.owners)]
    extra_features = [
        (
            np.searchsorted(words.bounds, punctuation_positions, "right") - 1,
            words.data[punctuation_positions],
        ),
        (uppercase_end_rows, np.full(len(uppercase_end_rows), _ENDS_IN_CAPITAL)),
        (repeated_word_rows, np.full(len(repeated_word_rows), _ECHOES_PREVIOUS)),
        (np.arange(len(texts)), _LENGTH_CLASSES + np.frexp(words.counts)[1]),
    ]
    totals = words.counts + sum(
        np.bincount(text_indices, minlength=len(texts))
        for text_indices, _ in extra_features
    )
    extra_features += map(words.stems, STEM_BYTES)
    rows = np.concatenate(
        [words.owners, *(text_indices for text_indices, _ in extra_features)]
    )
    hashes = np.concatenate(
        [
            words.hashes(),
            *(hash64(terms.astype(np.int64)) for _, terms in extra_features),
        ]
    )
    flat_indices, counts = np.unique(
        rows * buckets + (hashes % np.uint64(buckets)).view(np.int64),
        return_counts=True,
    )
    frequencies = counts / totals[flat_indices // buckets]
    return (
        flat_indices // buckets,
        flat_indices % buckets,
        frequencies / np.sqrt(frequencies + _DAMPED_FROM),
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _term_lists(buckets: int, texts: pa.Array) -> pa.StructArray:
    rows, terms, values = hashed_terms(texts, buckets)
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return to_struct_array(
        terms=to_list_array(offsets, terms.astype(np.int32)),
        values=to_list_array(offsets, np.float32(values)),
    )


def _predict_grades(
    shared: Broadcast, min_grade: int, min_probability: float, texts: pa.Array
) -> pa.StructArray:
    model = OrdinalModel(*shared.value)
    rows, terms, values = hashed_terms(texts, len(model.weights))
    scores = np.bincount(rows, values * model.weights[terms])
    tail_probs = model.tail_probabilities(scores)
    tail_prob = tail_probs[:, min_grade]
    expected = tail_probs[:, 1:].sum(axis=1)
    return to_struct_array(
        score=scores,
        expected_grade=expected,
        tail_probability=tail_prob,
        kept=tail_prob >= min_probability,
    )


def _build_training_matrix(
    sample: pa.Table, buckets: int
) -> tuple[_Cells, np.ndarray, np.ndarray]:
    """Return the sample's feature matrix restricted to the buckets it uses, a mask of those buckets and the labels."""
    rows = np.repeat(
        np.arange(len(sample), dtype=np.int32),
        pc.list_value_length(sample["terms"]).to_numpy(),
    )
    terms, values = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("terms", "values")
    )
    used_buckets = np.zeros(buckets, dtype=bool)
    used_buckets[terms] = True
    bucket_to_column = np.cumsum(used_buckets, dtype=np.int32) - 1
    matrix = _Cells(
        rows, bucket_to_column[terms], values, (len(sample), int(used_buckets.sum()))
    )
    return matrix, used_buckets, sample["label"].to_numpy().astype(np.int64)


def _fit_parameters(
    matrix: _Cells,
    labels: np.ndarray,
    grades: int,
    lasso: float,
    ridge: float,
    steps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and thresholds. Each parameter's step size is the inverse of a bound on its local curvature.

    The lasso penalty keeps most weights at 0, so only periodic full steps evaluate every term. The steps in between
    use the active set: the terms with a nonzero weight after the last full step.
    """
    n_samples, n_features = matrix.shape
    cumulative_priors = np.cumsum(np.bincount(labels, minlength=grades) + 1)[:-1] / (
        n_samples + grades
    )
    row_norms = 1 + matrix.by_row(np.ones(n_features))
    params = lookahead = np.concatenate(
        [np.zeros(n_features), np.log(cumulative_priors / (1 - cumulative_priors))]
    )

    def sum_by_threshold(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
        return (
            np.bincount(labels, lower, grades)[1:]
            + np.bincount(labels, upper, grades)[:-1]
        )

    for step in range(steps):
        is_full_step = step % _FULL_STEP_EVERY == 0
        if is_full_step:
            active = matrix
        scores = active.by_row(lookahead)
        cutpoints = np.concatenate([[-np.inf], lookahead[n_features:], [np.inf]])
        p_below = _sigmoid(cutpoints[labels] - scores)
        p_above = _sigmoid(scores - cutpoints[labels + 1])
        gap_gradient = 1 / np.expm1(np.clip(np.diff(cutpoints), 1e-3, 50))[labels]
        if is_full_step:
            row_curvature = row_norms * (
                p_below * (1 - p_below) + p_above * (1 - p_above) + 0.001
            )
            weight_curvature = matrix.by_term(row_curvature) + ridge
        threshold_curvature = row_curvature + 2 * gap_gradient * (1 + gap_gradient)

        weight_gradient = (
            active.by_term(p_above - p_below) + ridge * lookahead[:n_features]
        )
        weights = lookahead[:n_features] - weight_gradient / weight_curvature
        weights = np.sign(weights) * np.maximum(
            np.abs(weights) - lasso / weight_curvature, 0
        )
        threshold_gradient = sum_by_threshold(
            p_below + gap_gradient, -p_above - gap_gradient
        )
        thresholds = cutpoints[1:-1] - threshold_gradient / (
            sum_by_threshold(threshold_curvature, threshold_curvature) + 1
        )
        new_params = np.concatenate([weights, np.maximum.accumulate(thresholds)])
        params, lookahead = new_params, new_params + step / (step + 3) * (
            new_params - params
        )
        if is_full_step:
            active = matrix.of_terms(lookahead != 0)
    return params[:n_features], params[n_features:]
