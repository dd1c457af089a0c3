"""Helpers for conditional expressions and for avoiding repeated evaluation of expensive ones."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(operator.and_, conditions)


def first_match(
    cases: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Build a CASE WHEN expression from ordered ``(condition, result)`` pairs."""
    (condition, result), *remaining_cases = cases
    case_expr = F.when(condition, result)
    for condition, result in remaining_cases:
        case_expr = case_expr.when(condition, result)
    return case_expr.otherwise(otherwise)


def label_at(index: Column, labels: Sequence[str]) -> Column:
    """Return the label at a zero-based index."""
    return F.get(F.lit(list(labels)), index)


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` so it is evaluated once per row. Use the result only as a top-level column.

    Catalyst's predicate pushdown inlines a column's definition into every filter on it, so a
    parser would run many times per line. A generator acts as a pushdown barrier.
    """
    return F.explode(F.array(expr))
