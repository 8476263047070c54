"""Logistic regression over column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.operators.joins import skew_safe_join
from fieldwork.session import materialize

# Every track record starts as if it had this many trials at the overall rate.
_PRIOR_TRIALS = 5
# Rates are stretched by this factor, so that one step of a feature is two percentage points.
_RATE_SCALE = 5


def fit_probability_column(
    examples: DataFrame,
    outcome: str,
    features: Sequence[Column],
    copies: str | None = None,
) -> Column:
    """Fit on all ``examples`` and return the chance of ``outcome`` as a native expression.

    A feature may be a number or a condition, and null counts as zero. Features are taken to the nearest
    tenth, so that equal examples merge into one weighted row and the optimiser's many passes do not
    read them all again. With nothing to learn from, the chance is one half. ``copies``, if named, is
    the number of examples that a row stands for.
    """
    inputs = [
        F.rint(F.zeroifnull(feature.cast("double")) * 10) / 10 for feature in features
    ]
    names = [f"input_{number}" for number in range(len(inputs))]
    count = F.col(copies) if copies else F.lit(1)
    training = materialize(
        examples.select(F.col(outcome).cast("double"), count, *inputs)
        .toDF("label", "count", *names)
        .groupBy("label", *names)
        .agg(F.sum("count").alias("count"))
    )
    if training.isEmpty():
        return F.lit(0.5)
    learner = LogisticRegression(
        family="binomial", weightCol="count", regParam=1e-3, maxIter=50, tol=1e-3
    )
    model = learner.fit(
        training.withColumn("features", array_to_vector(F.array(*names)))
    )
    terms = (
        weight * value
        for weight, value in zip(model.coefficients.toArray().tolist(), inputs)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def with_target_encoding(
    rows: DataFrame, keys: Sequence[str], outcomes: Sequence[str]
) -> tuple[DataFrame, list[Column]]:
    """Join each key's history to the rows, and return them with a feature per key and outcome.

    ``outcomes`` are 0 or 1 in the examples and null in all other rows. A feature says how far the key's
    rate lies above the overall rate, drawn towards zero while the key has few examples. An example's own
    outcome is left out of its features, or the model would learn to read it off.
    """
    examples = rows.dropna(subset=outcomes[0])
    own_trials = F.isnotnull(outcomes[0]).cast("int")
    overall_rates = examples.agg(
        *(F.zeroifnull(F.avg(outcome)) for outcome in outcomes)
    ).first()
    features = []
    for key in keys:
        history = examples.groupBy(key).agg(
            F.count("*").alias(f"{key}_trials"),
            *(F.sum(name).alias(f"{key}_{name}") for name in outcomes),
        )
        rows = skew_safe_join(rows, history, [key])
        trials = F.col(f"{key}_trials") - own_trials
        for name, rate in zip(outcomes, overall_rates):
            hits = F.col(f"{key}_{name}") - F.zeroifnull(name)
            features.append(
                _RATE_SCALE * (hits - rate * trials) / (trials + _PRIOR_TRIALS)
            )
    return rows, features
