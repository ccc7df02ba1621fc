"""Predict the probability that a new hold is confirmed.

Uses logistic regression on the holder's and the resource's confirmation history and the time of day.
"""

import math
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    cos,
    count,
    count_if,
    exp,
    isnotnull,
    lit,
    log,
    pmod,
    sin,
    unix_micros,
)

from event_refinery.functions.periods import DAY, to_micros
from event_refinery.lineage import materialize
from event_refinery.operators.holds import build_hold_lifecycles
from event_refinery.operators.joins import join_salted, salt, build_salted_summaries

# Pseudo-counts that smooth each target encoding towards the base rate. Resources vary less than holders.
_PRIOR_HOLDS = {"holderRef": 4, "resourceId": 15}
_FEATURES = ["holderRef_record", "resourceId_record", "daytime_sin", "daytime_cos"]
_REGULARIZATION = 0.01


def _is_confirmed() -> Column:
    return col("status") == "confirmed"


def _build_training_examples(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Return labelled holds whose outcome was known at ``cutoff``: already ended or past their expiry time."""
    holds = build_hold_lifecycles(events.filter(col("occurredAt") < cutoff)).filter(
        isnotnull("created_at")
    )
    has_outcome = col("ended_at").isNotNull() | (col("expires_at") < cutoff)
    return holds.filter(has_outcome).withColumn("label", _is_confirmed().cast("int"))


def _with_target_encoding(
    holds: DataFrame, source: DataFrame, key: str, base_rate: float
) -> DataFrame:
    """Append a leave-one-out target encoding of ``key``, as the smoothed log-odds of confirmation."""
    salt_col = salt("holdId")
    label_counts = build_salted_summaries(
        source,
        key,
        salt_col,
        count_if(col("label") == 1).alias("_yes"),
        count_if(col("label") == 0).alias("_no"),
    )

    def smoothed_count(count_col: str, label: int, prior_rate: float) -> Column:
        own_count = col("label").eqNullSafe(label).cast("int")
        return col(count_col) - own_count + _PRIOR_HOLDS[key] * prior_rate

    log_odds = log(
        smoothed_count("_yes", 1, base_rate) / smoothed_count("_no", 0, 1 - base_rate)
    )
    joined = join_salted(holds, label_counts, key, salt_col)
    return joined.withColumn(f"{key}_record", log_odds).drop("_yes", "_no")


def _with_features(holds: DataFrame, base_rate: float) -> DataFrame:
    encoded = holds
    for key in _PRIOR_HOLDS:
        encoded = _with_target_encoding(encoded, holds, key, base_rate)
    angle = pmod(unix_micros("created_at"), lit(to_micros(DAY))) * (
        math.tau / to_micros(DAY)
    )
    return encoded.withColumns({"daytime_sin": sin(angle), "daytime_cos": cos(angle)})


def _fit_log_odds(examples: DataFrame) -> Column:
    """Fit the model and return its log-odds expression. Rounding masks floating-point noise from task order."""
    training = examples.select(
        "label", array_to_vector(array(*_FEATURES)).alias("features")
    )
    model = LogisticRegression(regParam=_REGULARIZATION, tol=1e-4).fit(training)
    terms = (
        col(name) * round(weight, 6)
        for name, weight in zip(_FEATURES, model.coefficients)
    )
    return sum(terms, lit(round(model.intercept, 6)))


def score_new_holds(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on events before ``cutoff`` and predict a confirmation ``probability`` for each hold created since.

    ``confirmed`` is the observed outcome. It is included for evaluation and does not affect the score.
    """
    input_cols = ["holdId", "holderRef", "resourceId", "created_at"]
    new_holds = build_hold_lifecycles(events).filter(col("created_at") >= cutoff)
    holds = materialize(
        _build_training_examples(events, cutoff)
        .select(*input_cols, "label")
        .unionByName(
            new_holds.select(*input_cols, _is_confirmed().alias("confirmed")),
            allowMissingColumns=True,
        )
    )
    num_examples, num_confirmed = holds.agg(
        count("label"), count_if(col("label") == 1)
    ).first()
    base_rate = (num_confirmed + 1) / (num_examples + 2)

    probability = lit(base_rate)
    if 0 < num_confirmed < num_examples:
        holds = materialize(_with_features(holds, base_rate).drop(*_PRIOR_HOLDS))
        probability = 1 / (1 + exp(-_fit_log_odds(holds.filter(isnotnull("label")))))
    return holds.filter(isnotnull("confirmed")).select(
        "holdId", "confirmed", probability.alias("probability")
    )
