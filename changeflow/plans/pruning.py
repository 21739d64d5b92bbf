"""Prune reads of a sorted Parquet table to the pages that a batch could match."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import Column

from changeflow.functions.checks import any_true

# Parquet skips whole pages using min/max statistics, so lookup tables are written with small pages.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "256"}

_MAX_RANGES = 48


def within_ranges(
    value: Column, ranges: Iterable[tuple[int, int]], gap_threshold: int = 1
) -> Column:
    """Build a bounded-size predicate that covers all the inclusive ranges and excludes the widest gaps between them."""
    sorted_ranges = sorted(ranges)
    lows = [low for low, _ in sorted_ranges]
    highs = list(accumulate((high for _, high in sorted_ranges), max))
    gaps = sorted(
        ((lows[i] - highs[i - 1], i) for i in range(1, len(lows))), reverse=True
    )[: _MAX_RANGES - 1]
    boundaries = sorted(
        {0, len(lows), *(i for width, i in gaps if width > gap_threshold)}
    )
    return any_true(
        value.between(lows[start], highs[end - 1])
        for start, end in zip(boundaries, boundaries[1:])
    )
