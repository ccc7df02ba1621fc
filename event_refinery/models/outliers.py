"""Detect users with anomalous behaviour, such as repeatedly letting holds expire.

Each signal is a z-score. A user's rates are compared with baseline rates by a likelihood-ratio test,
which accounts for the many users with few events: three expiries out of three score far lower
than ninety out of a hundred. Signals are scaled by their interquartile range over all users,
which is robust to outliers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    log,
    log2,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
)

from event_refinery.contract.reservations import (
    ATTEMPT_EVENT_TYPES,
    TERMINAL_EVENT_TYPES,
    EXPIRED,
    REJECTED,
    RELEASED,
)
from event_refinery.lineage import materialize

# The numerator and denominator columns of each rate signal.
_RATES = {
    "expiry_rate": ("expired", "endings"),
    "release_rate": ("released", "endings"),
    "rejection_rate": ("rejected", "attempts"),
}
_SIGNALS = [*_RATES, "volume"]

# The interquartile range of a standard normal distribution.
_NORMAL_IQR = 1.349


def _aggregate_holder_counts(events: DataFrame) -> DataFrame:
    event_type = col("eventType")
    return events.groupBy("holderRef").agg(
        count_if(event_type.isin(*ATTEMPT_EVENT_TYPES)).alias("attempts"),
        count_if(event_type == REJECTED).alias("rejected"),
        count_if(event_type.isin(*TERMINAL_EVENT_TYPES)).alias("endings"),
        count_if(event_type == EXPIRED).alias("expired"),
        count_if(event_type == RELEASED).alias("released"),
    )


def _deviance_residual(outcomes: Column, trials: Column, rate: float) -> Column:
    """Return the signed square root of the binomial deviance, or null if there are no trials."""

    def deviance_term(observed: Column, expected: Column) -> Column:
        return coalesce(observed * log(try_divide(observed, expected)), lit(0.0))

    deviance = 2 * (
        deviance_term(outcomes, trials * rate)
        + deviance_term(trials - outcomes, trials * (1 - rate))
    )
    return when(trials > 0, signum(outcomes - trials * rate) * sqrt(F.abs(deviance)))


def _with_raw_signals(users: DataFrame) -> DataFrame:
    # Weight users equally so that one high-volume account does not dominate the baseline.
    volume = log2(col("attempts") + 1)
    mean_rates = (avg(try_divide(*cols)).alias(name) for name, cols in _RATES.items())
    baseline = users.agg(*mean_rates, avg(volume).alias("volume")).fillna(0).first()
    residuals = {
        name: _deviance_residual(*map(col, cols), baseline[name])
        for name, cols in _RATES.items()
    }
    return users.withColumns(residuals | {"volume": volume - baseline["volume"]})


def _standardize_signals(users: DataFrame) -> DataFrame:
    def standardize(signal: str, q1: float = 0, q3: float = 0) -> Column:
        # Never scale a signal up: sampling noise alone gives a z-score a standard deviation of 1.
        return coalesce(col(signal) / max(1.0, (q3 - q1) / _NORMAL_IQR), lit(0.0))

    quartiles = users.approxQuantile(_SIGNALS, [0.25, 0.75], 0.001)
    scores = {
        f"{name}_z": standardize(name, *iqr_bounds)
        for name, iqr_bounds in zip(_SIGNALS, quartiles)
    }
    return users.withColumns(scores).drop(*_SIGNALS)


def score_holders(events: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Return one row per user with counts, a z-score per signal, and the maximum as ``outlier_score``.

    Users with no signal above the baseline score 0. ``main_signal`` names the signal behind the
    score, and ``is_outlier`` is true when the highest z-score is at least ``threshold``.
    """
    users = _standardize_signals(
        _with_raw_signals(materialize(_aggregate_holder_counts(events)))
    )
    top_signal = greatest(
        *(
            struct(col(f"{name}_z").alias("z"), lit(name).alias("name"))
            for name in _SIGNALS
        )
    )
    return users.withColumns(
        {
            "outlier_score": greatest(top_signal["z"], lit(0.0)),
            "main_signal": when(top_signal["z"] > 0, top_signal["name"]),
            "is_outlier": top_signal["z"] >= threshold,
        }
    )
