"""Member segmentation by clustering, to complement the rule-based statuses."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.functions.dates import days_since
from fieldwork.session import materialize


def segment_members(
    summary: DataFrame, as_of: datetime, n_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Assign each member a 1-based ``segment`` using k-means on volume, turnout, tenure and recency."""
    features = {
        "volume": F.log1p("total_signups"),
        "turnout": F.col("total_attendances") / F.col("total_signups"),
        "tenure": days_since("date_joined", as_of),
        "recency": F.col("days_since_last_signup"),
    }
    members = materialize(
        summary.dropna(
            subset=["email", "date_joined", "days_since_last_signup"]
        ).select(
            "hub", "email", *(feature.alias(name) for name, feature in features.items())
        )
    )
    count, *moments = members.agg(
        F.count("*"), *(F.array(F.avg(name), F.stddev_pop(name)) for name in features)
    ).first()
    if count == 0:
        return members.select("hub", "email", F.lit(1).alias("segment"))

    standardised = (
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(features, moments)
    )
    points = members.withColumn("features", array_to_vector(F.array(*standardised)))
    # The block solver fails when there are fewer distinct members than segments.
    model = KMeans(k=n_segments, seed=seed, maxIter=30, tol=0.01, solver="row").fit(
        points
    )
    return model.transform(points).select(
        "hub", "email", (F.col("prediction") + 1).alias("segment")
    )
