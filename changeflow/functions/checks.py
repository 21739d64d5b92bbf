"""Build the verdict and error columns that operators return from named conditions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, lit, when


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false, so that a null never passes a validation rule."""
    return coalesce(condition, lit(False))


def is_distinct_from(left: Column, right: Column | str) -> Column:
    """Check null-safe inequality, where null equals null and NaN equals NaN."""
    return ~left.eqNullSafe(right)


def is_finite(number: Column) -> Column:
    """Check that the number is not null, infinite or NaN. Spark orders NaN above infinity."""
    return null_as_false(F.abs(number) < float("inf"))


def any_true(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(or_, conditions, lit(False))


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of all true conditions in order, or an empty string if none are true."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def first_true_name(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the name of the first true condition, or `default`. Evaluation short-circuits on the first match."""
    (name, condition), *rest = conditions.items()
    case_expr = when(condition, name)
    for name, condition in rest:
        case_expr = case_expr.when(condition, name)
    return case_expr.otherwise(default)


def null_as_zero(count: Column | str) -> Column:
    """Coalesce a null count, such as one from an outer join or an empty sum, to 0."""
    return coalesce(count, lit(0))
