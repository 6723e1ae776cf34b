"""How likely viewers are to come back, from when and how often they came."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.operators.sessions import clean_sessions

#: A viewer comes back by visiting within so many days.
RETURN_DAYS = 14
HABITS = ("days_away", "days_known", "active_7", "active_28", "active")


def viewer_habits(loaded: DataFrame, at: datetime) -> DataFrame:
    """Habits at the time ``at`` of every viewer with a cleaned session before it.

    All are logarithms: days since the last and the first visit, and days with visits
    among the last 7, the last 28 and all.  Only visits before ``at`` count.
    """
    past = loaded.filter(F.col("ts") < F.lit(at))
    age = (F.unix_seconds(F.lit(at)) - F.unix_seconds("ts")) / 86400
    # One row per viewer and day first, so that an account with very many visits stays small.
    days = past.select("user_id", age.alias("age")).groupBy("user_id", F.floor("age").alias("day")).agg(
        F.min("age").alias("newest"), F.max("age").alias("oldest"))
    habits = days.groupBy("user_id").agg(
        F.min("newest").alias("days_away"), F.max("oldest").alias("days_known"),
        F.count_if(F.col("day") < 7).alias("active_7"), F.count_if(F.col("day") < 28).alias("active_28"), F.count(F.lit(1)).alias("active"))
    viewers = clean_sessions(past).select("user_id").distinct()
    return viewers.join(habits, "user_id").select("user_id", *[F.log1p(h).alias(h) for h in HABITS])


def with_outcome(viewers: DataFrame, loaded: DataFrame, at: datetime) -> DataFrame:
    """``viewers`` with ``came_back``: 1.0 if they visit within :data:`RETURN_DAYS` days from ``at``, else 0.0."""
    later = loaded.filter((F.col("ts") >= F.lit(at)) & (F.col("ts") < F.lit(at + timedelta(days=RETURN_DAYS))))
    back = later.select("user_id").distinct().withColumn("came_back", F.lit(1.0))
    return viewers.join(back, "user_id", "left").fillna(0.0, ["came_back"])


def fit_return_model(habits: DataFrame) -> dict[str, float]:
    """Weights of a logistic regression on ``came_back``, and its ``intercept``.

    Where all viewers or none came back, only their share counts, drawn a little towards one half.
    """
    n, back = habits.agg(F.count(F.lit(1)), F.coalesce(F.sum("came_back"), F.lit(0.0))).first()
    if not 0 < back < n:
        return dict.fromkeys(HABITS, 0.0) | {"intercept": math.log((back + 1) / (n - back + 1))}
    rows = VectorAssembler(inputCols=list(HABITS), outputCol="features").transform(habits)
    model = LogisticRegression(labelCol="came_back", regParam=1e-3).fit(rows)
    return dict(zip(HABITS, model.coefficients.toArray().tolist())) | {"intercept": model.intercept}


def return_probability(weights: dict[str, float]) -> Column:
    """The chance to come back of a row of :func:`viewer_habits`."""
    score = sum((F.col(h) * weights[h] for h in HABITS), F.lit(weights["intercept"]))
    return 1 / (1 + F.exp(-score))


def squared_errors(scored: DataFrame) -> DataFrame:
    """One row: the mean squared error of ``probability`` and that of giving everyone the share who came back."""
    share = F.avg("came_back")
    return scored.agg(F.count(F.lit(1)).alias("n_viewers"), F.avg((F.col("probability") - F.col("came_back")) ** 2).alias("error"),
                      (share * (1 - share)).alias("error_of_share"))
