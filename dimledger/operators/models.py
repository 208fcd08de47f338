"""Change prediction and anomaly detection models fitted on a history."""

from collections.abc import Sequence
from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimledger.functions.columns import column, columns
from dimledger.functions.days import to_epoch_day
from dimledger.operators.versions import current_rows
from dimledger.spec import HistorySpec

_RECENT_DAYS = 365
_LOOKBACK_DAYS = 3 * _RECENT_DAYS

# Features are logarithms of day counts capped at _LOOKBACK_DAYS, grouped into bins of this width. Each
# takes at most 29 values, so there are under 25,000 combinations regardless of the number of keys.
_FEATURE_STEP = 0.25
_FEATURES = ("_recent", "_remembered", "_age")

_RIDGE_PENALTY = 1.0
_NEWTON_STEPS = 25


def predict_change_probability(
    history: DataFrame, spec: HistorySpec, cutoff: date, horizon_days: int
) -> DataFrame:
    """Predict the probability (`score`) of a new version within the horizon for each key valid on `cutoff`.

    A logistic regression is trained on all complete horizons in the year up to `cutoff` to avoid
    seasonal bias, and uses no later data. `recent_versions` counts the key's versions in that year;
    `changed` is the actual outcome.
    """
    num_horizons = max(_RECENT_DAYS // horizon_days, 1)
    training_days = [
        cutoff - timedelta(days=horizon_days * offset)
        for offset in range(1, num_horizons + 1)
    ]
    training = _build_observations(history, spec, training_days, horizon_days)
    bin_counts = (
        training.groupBy(*_FEATURES).agg(F.count("*"), F.count_if("changed")).collect()
    )
    intercept, *weights = _fit_logistic(
        np.array(sorted(bin_counts), dtype=float).reshape(-1, len(_FEATURES) + 2)
    )

    logit = sum(
        (weight * F.col(name) for weight, name in zip(weights, _FEATURES)),
        F.lit(intercept),
    )
    return _build_observations(history, spec, [cutoff], horizon_days).select(
        *columns(spec.keys),
        "recent_versions",
        "changed",
        (1 / (1 + F.exp(-logit))).alias("score"),
    )


def _build_observations(
    history: DataFrame, spec: HistorySpec, days: Sequence[date], horizon_days: int
) -> DataFrame:
    """Build point-in-time features and the `changed` label for each key valid on each of `days`."""

    def to_log_bin(count: Column) -> Column:
        return (
            F.floor(F.log1p(F.least(count, F.lit(_LOOKBACK_DAYS))) / _FEATURE_STEP)
            * _FEATURE_STEP
        )

    def build_observation(day: date) -> Column:
        days_ago = to_epoch_day(day) - spec.first_day()
        n_recent, n_lookback = (
            F.count_if(days_ago.between(0, span - 1))
            for span in (_RECENT_DAYS, _LOOKBACK_DAYS)
        )
        return F.struct(
            F.bool_or(spec.reaches(day, day)).alias("_valid"),
            n_recent.alias("recent_versions"),
            F.bool_or(days_ago.between(-horizon_days, -1)).alias("changed"),
            *(
                to_log_bin(count).alias(name)
                for name, count in zip(
                    _FEATURES, (n_recent, n_lookback, F.max(days_ago))
                )
            ),
        )

    keys = columns(spec.keys)
    observations = history.groupBy(*keys).agg(
        F.array(*map(build_observation, days)).alias("_seen")
    )
    return observations.select(*keys, F.inline("_seen")).filter("_valid")


def _fit_logistic(bin_counts: np.ndarray) -> list[float]:
    """Fit a logistic regression by Newton's method and return the intercept and weights.

    Each input row is (features..., key count, changed key count). The ridge penalty keeps the fit
    finite when the input is empty or has only one class.
    """
    features = np.column_stack([np.ones(len(bin_counts)), bin_counts[:, :-2]])
    totals = bin_counts[:, -2]
    positives = bin_counts[:, -1]
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        predicted = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = (
            features.T @ (positives - totals * predicted) - _RIDGE_PENALTY * weights
        )
        hessian = (features.T * totals * predicted * (1 - predicted)) @ features
        weights += np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(len(weights)), gradient
        )
    return weights.tolist()


def score_changes(
    source: DataFrame,
    history: DataFrame,
    spec: HistorySpec,
    measure: str,
    threshold: float = 4.0,
) -> DataFrame:
    """Score each incoming change of a positive measure against the historical changes.

    A change is measured as the log ratio of `new_value` to `old_value`. Its `score` is the absolute
    z-score of that log ratio, and it is flagged as `suspect` above `threshold`. The score is null if
    the history has fewer than two distinct log ratios.
    """
    keys, value = columns(spec.keys), column(measure)
    old, new = F.col("old_value"), F.col("new_value")
    log_ratio = F.when(
        (old > 0) & (new > 0) & (old != new),
        F.log(new.cast("double") / old.cast("double")),
    )

    transitions = history.select(
        value.alias("new_value"), F.lag(value).over(spec.by_start()).alias("old_value")
    )
    stddev = F.when(F.min(log_ratio) < F.max(log_ratio), F.stddev_samp(log_ratio))
    baseline = transitions.agg(
        F.struct(F.avg(log_ratio).alias("mean"), stddev.alias("spread"))
    ).scalar()

    current = (
        current_rows(history, spec)
        .groupBy(*keys)
        .agg(F.max_by(value, spec.first_day()).alias("old_value"))
    )
    score = F.try_divide(
        F.abs(log_ratio - F.col("_usual.mean")), F.col("_usual.spread")
    )
    return (
        current.join(source.select(*keys, value.alias("new_value")), list(spec.keys))
        .filter(log_ratio.isNotNull())
        .withColumn("_usual", baseline)
        .select(
            *keys,
            old,
            new,
            score.alias("score"),
            F.coalesce(score > threshold, F.lit(False)).alias("suspect"),
        )
    )
