"""Train the two monitoring models on data before a cutoff, save them, and score later data with the saved models."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from changeflow.contract import FEED_TIME, Contract
from changeflow.functions.checks import is_finite
from changeflow.functions.times import timestamp_literal
from changeflow.operators.deliveries import filter_accepted_deliveries
from changeflow.operators.feed import distinct_events
from changeflow.operators.normal_ranges import fit_normal_ranges, score_readings
from changeflow.operators.publish_delay import (
    compute_commit_delays,
    fit_delay_model,
    predict_delays,
)
from changeflow.plans.reuse import materialize
from changeflow.sources.folders import write_table
from changeflow.streaming.runner import TRIGGER_SECONDS


def detect_value_anomalies(
    feed: DataFrame,
    contract: Contract,
    group: str,
    value: str,
    train_before: datetime,
    model_path: str,
) -> DataFrame:
    """Fit the normal range of `value` for each `group`, then score later events that have a finite value."""
    finite = feed.filter(is_finite(col(value)))
    is_train = col(FEED_TIME) < timestamp_literal(train_before)
    ranges = write_table(
        fit_normal_ranges(
            distinct_events(finite.filter(is_train), contract), group, value
        ),
        model_path,
    )
    scoring_events = distinct_events(finite.filter(~is_train), contract).select(
        "event_id", group, value
    )
    return score_readings(scoring_events, ranges, group, value)


def predict_publish_delays(
    feed: DataFrame,
    deliveries: DataFrame,
    contract: Contract,
    train_before: datetime,
    model_path: str,
    trigger_seconds: float = TRIGGER_SECONDS,
) -> DataFrame:
    """Fit a commit-to-broker latency model and return the actual and predicted delay of each later commit."""
    commits = materialize(
        compute_commit_delays(
            feed, filter_accepted_deliveries(deliveries, contract), contract
        )
    )
    is_train = col("committed_at") < timestamp_literal(train_before)
    saved_model = write_table(
        fit_delay_model(commits.filter(is_train), 1000.0 * trigger_seconds), model_path
    )
    return predict_delays(commits.filter(~is_train), saved_model).drop("committed_at")
