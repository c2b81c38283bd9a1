"""Additive effects model for trip predictions, with one coefficient per vehicle, locality, size bucket and so on.

Categorical features (``traits``) are hashed into a fixed number of slots, which bounds the model size. Unseen values
contribute nothing, and L2 regularization shrinks the coefficients of rare values towards zero.
"""

from collections.abc import Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, HashingTF, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, floor, lit, log2, pmod

from doorstep.models.store import load_model, save_model
from doorstep.operators.columns import all_not_null
from doorstep.scratch import materialize
from doorstep.sinks.warehouse import Warehouse

# Size of the hashed feature space. With n distinct feature values, the collision rate is about n / HASH_SLOTS.
HASH_SLOTS = 2**20
# Training stops when the relative loss improvement over the last iterations falls below this tolerance.
# Reaching MAX_ITERATIONS is recorded as not converged.
TOLERANCE = 1e-4
MAX_ITERATIONS = 500


def traits(**values: Column) -> Column:
    """Return an array with one hash per named feature. Null is treated as its own category."""
    return array(*(F.hash(lit(name), value) for name, value in values.items())).alias(
        "traits"
    )


def log2_bucket(value: Column) -> Column:
    """Bucket a value on a log2 scale so that data entry errors cannot dominate. Non-positive values give null."""
    return floor(log2(value))


def fit_effects_model(
    examples: DataFrame,
    feature_hashes: Column,
    label: Column,
    estimator: LogisticRegression | LinearRegression,
    l2_penalty: float,
    pseudo_example_labels: Sequence[float],
    model_dir: str,
    weight: Column | None = None,
    hash_slots: int = HASH_SLOTS,
) -> None:
    """Fit ``estimator`` on the labelled examples, using ``feature_hashes`` built by ``traits``, and save the model.

    ``l2_penalty`` is relative to the summed loss, so frequent feature values are shrunk less. One featureless
    row is added per entry in ``pseudo_example_labels`` to keep the fit well defined when the training data is
    empty or has a constant label. Convergence statistics are written to the ``fit`` table.
    """
    spark = examples.sparkSession
    weight = lit(1.0) if weight is None else weight
    train_df = examples.select(
        label.cast("double").alias("label"), weight.alias("weight"), feature_hashes
    )
    train_df = materialize(train_df).filter(all_not_null("label"))
    pseudo_examples = spark.range(1, numPartitions=1).select(
        explode(lit(list(pseudo_example_labels))), lit(1.0), traits()
    )
    row_count = train_df.count() + len(pseudo_example_labels)

    encoders = _fit_encoders(train_df, hash_slots)
    encoded = PipelineModel(encoders).transform(train_df.union(pseudo_examples))
    estimator = (
        estimator.setRegParam(l2_penalty / row_count)
        .setStandardization(False)
        .setWeightCol("weight")
    )
    model = estimator.setTol(TOLERANCE).setMaxIter(MAX_ITERATIONS).fit(encoded)
    save_model(PipelineModel([*encoders, model]), model_dir)

    iterations = model.summary.totalIterations
    fit_stats = {
        "examples": row_count - len(pseudo_example_labels),
        "iterations": iterations,
        "converged": iterations < MAX_ITERATIONS,
    }
    fit_stats_df = spark.range(1, numPartitions=1).select(
        *(lit(value).alias(name) for name, value in fit_stats.items())
    )
    Warehouse(spark, model_dir).replace_table(fit_stats_df, "fit")


def apply_effects_model(
    df: DataFrame, feature_hashes: Column, model_dir: str
) -> DataFrame:
    """Add the saved model's output columns to ``df``. ``feature_hashes`` must be built as it was for training."""
    return load_model(model_dir).transform(df.select("*", feature_hashes))


def _fit_encoders(train_df: DataFrame, hash_slots: int) -> list[Transformer]:
    """Return the pipeline stages that encode ``traits`` as ``features``.

    Each training iteration collects and broadcasts one value per feature. Unused hash slots have no
    effect, so when most are empty, only the occupied slots become features.
    """
    occupied_slots = (
        train_df.select(explode("traits").alias("trait"))
        .select(pmod(F.hash("trait"), hash_slots))
        .distinct()
    )
    if not 0 < occupied_slots.count() <= hash_slots // 2:
        return [
            HashingTF(inputCol="traits", outputCol="features", numFeatures=hash_slots)
        ]
    slots_sql = f"transform(traits, trait -> string(pmod(hash(trait), {hash_slots})))"
    hasher = SQLTransformer(statement=f"SELECT *, {slots_sql} AS _slots FROM __THIS__")
    vectorizer = CountVectorizer(
        inputCol="_slots", outputCol="features", vocabSize=hash_slots
    )
    return [hasher, vectorizer.fit(hasher.transform(train_df))]
