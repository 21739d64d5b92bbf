"""Fit the normal range of a value per group and score readings against it to detect outliers.

Median and median absolute deviation (MAD) are used because the training data contains the outliers to be detected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from changeflow.functions.checks import null_as_false
from changeflow.plans.percentiles import exact_percentiles, build_sorted_histogram
from changeflow.plans.skew import lookup_join

# Scales a median absolute deviation to the standard deviation of a normal distribution.
MAD_SCALE_FACTOR = 1.4826

# Standard outlier threshold for the modified z-score (Iglewicz and Hoaglin, 1993).
ALERT_THRESHOLD = 3.5


def fit_normal_ranges(readings: DataFrame, group: str, value: str) -> DataFrame:
    """Compute each group's exact median (`centre`) and scaled median absolute deviation (`spread`)."""
    histogram = build_sorted_histogram(readings, [group], col(value), lit(1))
    with_median = lookup_join(
        histogram,
        exact_percentiles(histogram, [group], {"centre": 50}),
        [group],
        ["value"],
    )
    keys = [group, "centre"]
    deviation_histogram = build_sorted_histogram(
        with_median, keys, F.abs(col("value") - col("centre")), col("weight")
    )
    median_deviations = exact_percentiles(deviation_histogram, keys, {"deviation": 50})
    return median_deviations.select(
        *keys, (MAD_SCALE_FACTOR * col("deviation")).alias("spread")
    )


def score_readings(
    readings: DataFrame,
    ranges: DataFrame,
    group: str,
    value: str,
    alert_threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Add the group's `centre` and `spread`, the absolute modified z-score (`score`) and `is_alert`.

    Readings must have an `event_id`. If the range is missing or its spread is zero, `score` is null and `is_alert` is false.
    """
    return (
        lookup_join(readings, ranges, [group], ["event_id"], "left")
        .select(*readings.columns, "centre", "spread")
        .withColumn(
            "score", try_divide(F.abs(col(value) - col("centre")), col("spread"))
        )
        .withColumn("is_alert", null_as_false(col("score") > alert_threshold))
    )
