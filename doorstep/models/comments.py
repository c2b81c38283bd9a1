"""Classify the cause of a failed delivery from the courier's free-text comment.

The model is naive Bayes over the unigrams and bigrams of each comment. It consists of two weight tables, trained by
aggregation and applied with a join, so it scales to any number of causes and terms.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_union,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    lit,
    log,
    log1p,
    md5,
    regexp_extract_all,
    size,
    struct,
    zip_with,
)

from doorstep.functions.outcomes import route_day, stated_cause
from doorstep.functions.text import is_blank, match_key
from doorstep.models import store
from doorstep.operators.columns import literal_name, all_not_null
from doorstep.operators.joins import lookup_join
from doorstep.scratch import materialize
from doorstep.sinks.warehouse import Warehouse

# Total pseudo-count used to smooth each cause's term distribution towards the corpus-wide distribution.
SMOOTHING_TERMS = 100


def classify_failure_comments(
    trips: DataFrame, cutoff: date, model_dir: str
) -> DataFrame:
    """Train on the comments with a stated cause before ``cutoff``, save the model, and classify all others."""
    comments = materialize(
        trips.filter((col("is_undelivered") == 1) & ~is_blank(col("failure_comment")))
        .withColumn("stated_cause", stated_cause())
        .select(
            "row_id",
            "failure_comment",
            "stated_cause",
            (
                all_not_null("stated_cause", "route_started_at")
                & (route_day() < cutoff)
            ).alias("is_example"),
        )
    )
    fit_comment_model(comments.filter("is_example"), model_dir)
    classified = classify_comments(comments.filter(~col("is_example")), model_dir)
    scores = store.save_scores(
        classified.select("row_id", "stated_cause", "predicted_cause"), model_dir
    )
    store.save_report(evaluate_comment_predictions(scores), model_dir)
    return scores


def fit_comment_model(train_df: DataFrame, model_dir: str) -> None:
    """Fit the model and save it as the ``causes`` and ``terms`` tables.

    A cause's score is its ``prior``, plus ``per_term`` for each in-vocabulary term of the comment, plus the
    ``weight`` of each of those terms that occurred with the cause in training.
    """
    comment_counts = train_df.groupBy(
        col("stated_cause").alias("cause"), "failure_comment"
    ).count()
    # Materialize so that Spark does not re-tokenize each comment for every filter and table derived from the terms.
    tokenized = materialize(
        comment_counts.withColumn("words", _tokenize_comment()).select(
            "cause", "count", _extract_terms().alias("terms")
        )
    )
    exploded_terms = tokenized.select("cause", "count", explode("terms").alias("term"))
    term_counts = materialize(
        exploded_terms.groupBy("cause", "term").agg(F.sum("count").alias("count"))
    )
    corpus_counts = term_counts.groupBy("term").agg(F.sum("count").alias("anywhere"))
    pseudo_count = (
        SMOOTHING_TERMS * col("anywhere") / term_counts.agg(F.sum("count")).scalar()
    )
    weight = log1p(col("count") / pseudo_count).alias("weight")
    per_term = -log1p(F.sum(size("terms") * col("count")) / SMOOTHING_TERMS)
    tables = {
        "causes": tokenized.groupBy("cause").agg(
            log(F.sum("count")).alias("prior"), per_term.alias("per_term")
        ),
        "terms": lookup_join(term_counts, corpus_counts, ["term"]).select(
            "term", "cause", weight
        ),
    }
    Warehouse(train_df.sparkSession, model_dir).publish_tables(tables)


def classify_comments(trips: DataFrame, model_dir: str) -> DataFrame:
    """Add ``predicted_cause`` based only on the comment text, ignoring case, accents and whitespace.

    Predicts the highest-scoring cause that shares a term with the comment, falling back to the most frequent cause.
    The prediction is null if the model has no causes.
    """
    causes, terms = (
        Warehouse(trips.sparkSession, model_dir)
        .scan_tables(["causes", "terms"])
        .values()
    )
    keyed_trips = trips.withColumn(
        "_wording", md5(array_join(_tokenize_comment(), " "))
    )
    distinct_comments = keyed_trips.select(
        "_wording", _tokenize_comment().alias("words")
    ).distinct()
    exploded_terms = distinct_comments.select(
        "_wording", explode(_extract_terms()).alias("term")
    )
    known_terms = materialize(
        lookup_join(
            exploded_terms, terms.select("term").distinct(), ["term"], "left_semi"
        )
    )

    weight_sums = (
        known_terms.join(terms, "term")
        .groupBy("_wording", "cause")
        .agg(F.sum("weight").alias("weight"))
    )
    candidates = weight_sums.join(known_terms.groupBy("_wording").count(), "_wording")
    # Round for determinism: floating-point sums depend on summation order.
    score = F.round(col("prior") + col("count") * col("per_term") + col("weight"), 6)
    best_causes = (
        lookup_join(candidates, causes, ["cause"])
        .groupBy("_wording")
        .agg(_argmax_cause(score).alias("_cause"))
    )
    predicted_cause = coalesce(
        "_cause", causes.agg(_argmax_cause(col("prior"))).scalar()
    ).alias("predicted_cause")
    return lookup_join(keyed_trips, best_causes, ["_wording"]).select(
        *map(literal_name, trips.columns), predicted_cause
    )


def evaluate_comment_predictions(scores: DataFrame) -> DataFrame:
    """Return one row with the accuracy on labelled comments and the number of unlabelled ones given a prediction."""
    return scores.agg(
        count("stated_cause").alias("held_out"),
        avg((col("predicted_cause") == col("stated_cause")).cast("int")).alias(
            "accuracy"
        ),
        count_if(isnull("stated_cause") & all_not_null("predicted_cause")).alias(
            "filled_in"
        ),
    )


def _tokenize_comment() -> Column:
    return regexp_extract_all(
        match_key(col("failure_comment")), lit(r"[\p{L}\p{N}]+"), 0
    )


def _extract_terms() -> Column:
    """Return the distinct unigrams and bigrams of the ``words`` column."""
    # The lambda must not reference ``words``: if Spark inlines that column, it re-tokenizes the comment for each word.
    next_words = F.slice("words", 2, greatest(size("words"), lit(0)))
    bigrams = zip_with(
        "words", next_words, lambda word, next_word: concat_ws(" ", word, next_word)
    )
    return array_union("words", bigrams)


def _argmax_cause(score: Column) -> Column:
    return F.min(struct(-score, "cause"))["cause"]
