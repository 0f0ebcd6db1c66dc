"""General-purpose expressions."""

import json
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def threshold_bucket(
    column: ColumnOrName, buckets: Sequence[tuple[Any, str]], default: str
) -> Column:
    """Return the label of the first ``(lower bound, label)`` bucket whose bound the value meets.

    Values below every bound, and nulls, get ``default``.
    """
    value = as_column(column)
    labels = [F.when(value >= F.lit(bound), label) for bound, label in buckets]
    return F.coalesce(*labels, F.lit(default))


def coalesce_default(column: ColumnOrName, fallback: Any) -> Column:
    """Replace null with ``fallback``, which is a literal or another column."""
    return F.coalesce(as_column(column), F.lit(fallback))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of true conditions, in order; an empty string if none."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def explode_symmetric_pairs(a: str, b: str, first: str, second: str) -> Column:
    """Explode each row into (a, b) and (b, a), with output columns ``first`` and ``second``."""
    pairs = [
        F.struct(F.col(x).alias(first), F.col(y).alias(second))
        for x, y in ((a, b), (b, a))
    ]
    return F.inline(F.array(*pairs))


def array_literal(values: list, data_type: str) -> Column:
    """Build an array literal that is sent to the JVM in one call, regardless of its length."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def bucket_index(value: Column, bounds: list, element_type: str) -> Column:
    """Count the ascending ``bounds`` that are at most ``value``, using binary search."""
    if not bounds:
        return F.lit(0)
    bounds_array = array_literal(bounds, f"array<{element_type}>")
    steps = [1 << power for power in reversed(range(len(bounds).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    return F.aggregate(array_literal(steps, "array<int>"), F.lit(0), advance)


def stable_uniform(column: ColumnOrName, seed: int) -> Column:
    """Return a pseudo-random number in [0, 1) that depends only on the value and the seed."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), as_column(column)), 11) / float(
        1 << 53
    )
