"""Interpretable quality rules learned from labelled documents by sequential covering.

Rules are grown and pruned as in Cohen, "Fast Effective Rule Induction" (ICML 1995).
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from doorstep.llm.corpus import sample_labelled_docs
from doorstep.llm.text_statistics import quality_features, add_text_statistics


class Condition(NamedTuple):
    """A threshold test on one of the ``quality_features``: ``>`` if ``above`` is true, otherwise ``<=``."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"

    def holds(
        self, features: pd.DataFrame | Mapping[str, Column]
    ) -> pd.Series | Column:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


class Rule(NamedTuple):
    """A rule that rejects documents matching all of its conditions."""

    conditions: tuple[Condition, ...]

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))

    def holds(
        self, features: pd.DataFrame | Mapping[str, Column]
    ) -> pd.Series | Column:
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )


def learn_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    min_precision: float = 0.8,
    min_support: int = 3,
) -> list[Rule]:
    """Learn an ordered list of rejection rules from ``labels`` (``doc_id``, ``quality``), where quality 0 is bad.

    Samples at most ``max_training_rows`` labelled documents (see ``corpus.sample_labelled_docs``) and collects only
    their features. Returns no rules unless there are both good and bad examples.
    """
    sample = add_text_statistics(
        sample_labelled_docs(docs, labels, "quality", max_training_rows)
    )
    features = [value.alias(name) for name, value in quality_features().items()]
    examples = (
        sample.select("doc_id", "label", *features)
        .toArrow()
        .sort_by("doc_id")
        .drop("doc_id")
        .to_pandas()
    )
    return sequential_covering(
        examples, examples.pop("label") == 0, min_precision, min_support
    )


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    min_words: int = 50,
    max_repeat_pct: int = 50,
) -> DataFrame:
    """Add the ``add_text_statistics`` columns, ``base_failed``, ``rejected_by`` (first matching rule) and ``kept``.

    A text fails the base check if it has fewer than ``min_words`` words (including null or empty text) or more than
    ``max_repeat_pct`` percent repeated words. A document is kept if it passes and no rule matches. All rows and
    columns are preserved, and identical texts get identical results. No shuffle is needed. Texts are never
    truncated, and empty input returns no rows.
    """
    base_failed = (col("n_words") < min_words) | (
        100 * col("n_repeat_words") > max_repeat_pct * col("n_words")
    )
    evaluated = add_text_statistics(docs).withColumns(
        {"base_failed": base_failed, "rejected_by": first_matching_rule(rules)}
    )
    return evaluated.withColumn(
        "kept", ~col("base_failed") & col("rejected_by").isNull()
    )


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Build a CASE expression over the ``add_text_statistics`` columns that returns the first matching rule or null."""
    features = quality_features()
    case_expr = when(lit(False), lit(""))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def sequential_covering(
    features: pd.DataFrame, is_bad: pd.Series, min_precision: float, min_support: int
) -> list[Rule]:
    """Grow a rule on two thirds of the examples, prune it on the rest, remove the covered examples and repeat.

    Stops at the first rule that covers fewer than ``min_support`` bad examples, has precision below
    ``min_precision``, or does not exceed 50% precision on the held-out examples.
    """
    rules = []
    while is_bad.any() and not is_bad.all():
        held_out = is_bad.groupby(is_bad).cumcount() % 3 == 2
        conditions = _grow_rule(features[~held_out], is_bad[~held_out])
        if not conditions:
            break
        rule = _prune_rule(conditions, features[held_out], is_bad[held_out])
        covered = rule.holds(features)
        passes_validation = is_bad[covered & held_out].mean() > 0.5
        if (
            not passes_validation
            or is_bad[covered].sum() < min_support
            or is_bad[covered].mean() < min_precision
        ):
            break
        rules.append(rule)
        features = features[~covered]
        is_bad = is_bad[~covered]
    return rules


def _grow_rule(features: pd.DataFrame, is_bad: pd.Series) -> tuple[Condition, ...]:
    """Greedily add the highest-gain condition until no good example is covered or no condition has positive gain."""
    conditions = []
    while not is_bad.all():
        candidates = (
            _find_best_split(features[name], is_bad, above)
            for name in features
            for above in (True, False)
        )
        gain, condition = max(candidates, key=lambda candidate: candidate[0])
        if gain <= 0:
            break
        conditions.append(condition)
        covered = condition.holds(features)
        features, is_bad = features[covered], is_bad[covered]
    return tuple(conditions)


def _find_best_split(
    feature: pd.Series, is_bad: pd.Series, above: bool
) -> tuple[float, Condition | None]:
    """Return the highest FOIL information gain and its condition, with the threshold midway between two values."""
    order = np.argsort(-feature.to_numpy() if above else feature.to_numpy())
    values = feature.to_numpy()[order]
    true_positives = np.cumsum(is_bad.to_numpy()[order])
    splits = np.flatnonzero((values[:-1] != values[1:]) & (true_positives[:-1] > 0))
    if not len(splits):
        return 0.0, None
    gains = true_positives[splits] * np.log2(
        true_positives[splits] / (splits + 1) / is_bad.mean()
    )
    best_split = splits[gains.argmax()]
    return gains.max(), Condition(
        feature.name, above, float(values[best_split : best_split + 2].mean())
    )


def _prune_rule(
    conditions: tuple[Condition, ...], features: pd.DataFrame, is_bad: pd.Series
) -> Rule:
    """Keep the shortest prefix of the conditions that maximizes true minus false positives on held-out examples."""
    candidates = (Rule(conditions[:length]) for length in range(1, len(conditions) + 1))
    return max(
        candidates, key=lambda rule: (2 * is_bad[rule.holds(features)] - 1).sum()
    )
