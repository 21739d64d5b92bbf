"""Model the expected delay from commit to broker in order to detect slow publishing.

The model is linear in the wait for the publisher's next trigger and the number of events in the commit.
Outages and replays add delays of days, which would dominate ordinary least squares. The fit therefore
assumes Cauchy errors and uses iteratively reweighted least squares (Lange, Little and Taylor, 1989).
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, unix_micros

from changeflow.contract import Contract
from changeflow.functions.times import elapsed_ms
from changeflow.operators.feed import distinct_events

logger = logging.getLogger(__name__)

MODEL_COLUMNS = ("trigger_ms", "base_ms", "wait_factor", "ms_per_event")

MAX_ITERATIONS = 20
_MIN_SCALE_MS = 1.0

# The fit has converged when an iteration changes the residual scale by at most this fraction.
_CONVERGENCE_TOLERANCE = 0.1


def compute_commit_delays(
    feed: DataFrame, accepted: DataFrame, contract: Contract
) -> DataFrame:
    """Return `event_count`, `committed_at` and the delay to the first enqueued message (`actual_ms`) per published commit."""
    arrivals = accepted.groupBy("event_id").agg(
        F.min("enqueued_time").alias("_arrived")
    )
    return (
        distinct_events(feed, contract)
        .join(arrivals, "event_id", "left")
        .groupBy("commit_version")
        .agg(
            count("*").alias("event_count"),
            F.min("commit_timestamp").alias("committed_at"),
            elapsed_ms(F.min("commit_timestamp"), F.min("_arrived")).alias("actual_ms"),
        )
        .filter(col("actual_ms").isNotNull())
    )


def fit_delay_model(
    commits: DataFrame, trigger_ms: float, max_passes: int = MAX_ITERATIONS
) -> DataFrame:
    """Fit the model, scanning `commits` once per pass, and return one row of `MODEL_COLUMNS`.

    With no commits, it predicts 0. If it does not converge within `max_passes`, a warning is logged and `settled` is false.
    """
    features = _features(trigger_ms)
    coefficients, scale, converged = np.zeros(len(features)), float(trigger_ms), True
    for _ in range(max_passes):
        residual = col("actual_ms") - _linear_combination(coefficients, features)
        moments = _weighted_moments(commits, [*features, residual], scale)
        total_weight = moments[0, 0]
        gram_matrix = moments[:-1, :-1]
        cross_moments = moments[:-1, -1]
        if not total_weight:
            break
        step = np.linalg.lstsq(gram_matrix, cross_moments, rcond=None)[0]
        coefficients += step
        weighted_rss = max(moments[-1, -1] - step @ cross_moments, 0.0)
        previous_scale = scale
        scale = max(float(np.sqrt(weighted_rss / total_weight)), _MIN_SCALE_MS)
        if abs(scale - previous_scale) <= _CONVERGENCE_TOLERANCE * previous_scale:
            break
    else:
        converged = False
        logger.warning(
            "the publish delay model has not settled after %d passes", max_passes
        )
    values = (
        lit(float(value)).alias(name)
        for name, value in zip(MODEL_COLUMNS, (trigger_ms, *coefficients))
    )
    return commits.sparkSession.range(1, numPartitions=1).select(
        *values, lit(converged).alias("settled")
    )


def predict_delays(commits: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted_ms`, using only each commit's event count and timestamp."""
    trigger_ms, *coefficients = model.select(*MODEL_COLUMNS).first()
    return commits.withColumn(
        "predicted_ms", _linear_combination(coefficients, _features(trigger_ms))
    )


def _features(trigger_ms: float) -> list[Column]:
    wait_ms = (
        trigger_ms
        - pmod(unix_micros("committed_at"), lit(int(trigger_ms * 1000))) / 1000
    )
    return [lit(1.0), wait_ms, col("event_count").cast("double")]


def _linear_combination(
    coefficients: Iterable[float], features: list[Column]
) -> Column:
    return sum(
        float(coefficient) * feature
        for coefficient, feature in zip(coefficients, features)
    )


def _weighted_moments(
    commits: DataFrame, terms: list[Column], scale: float
) -> np.ndarray:
    """Sum all pairwise products of `terms`, down-weighting commits with a large residual (the last term).

    Decimal sums do not depend on summation order, which makes the fit deterministic.
    """
    values = commits.select(
        *(term.alias(f"term_{index}") for index, term in enumerate(terms))
    )
    weighted = values.withColumn(
        "trust", 1 / (1 + F.pow(col(values.columns[-1]) / scale, 2))
    )
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    sums = weighted.selectExpr(
        *(
            f"sum(cast(trust * term_{i} * term_{j} as decimal(38, 14)))"
            for i, j in pairs
        )
    )
    moments = np.zeros((len(terms), len(terms)))
    for (i, j), value in zip(pairs, sums.first()):
        moments[i, j] = moments[j, i] = value or 0
    return moments
